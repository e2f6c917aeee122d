"""Daily checks on the access-log collection: recency, the record contract and the newest records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import jsonvalue as J
from ledgerline.functions.text import INTEGER_PATTERN

# The record contract, in report order: these two fields must be integers, the others JSON strings.
INTEGER_FIELDS = ("status", "bytes")
TIME_FIELD = "current_time"
CONTRACT_ORDER = ("ip", "timestamp", "method", "url", "protocol", "status", "bytes", "current_time")

DEFAULT_LOOKBACK = dt.timedelta(minutes=10)


def document_fields(logs: DataFrame) -> DataFrame:
    """_id and the document's top-level fields, NULL unless it is exactly one JSON object.

    The generator keeps the parse in one place; as a plain column it would be
    copied into every expression and filter that reads a field.
    """
    J.accept_repeated_names(logs)
    doc = F.col("doc")
    return logs.select("_id", F.explode_outer(F.array(F.when(J.is_alone(doc), J.object_fields(doc)))).alias("fields"))


def _integer_like(v: Column) -> Column:
    t = J.json_type(v)
    d = F.try_variant_get(v, "$", "double")
    s = F.variant_get(v, "$", "string")
    whole_number = (t == "number") & (J.is_integer_literal(v) | (~F.isnan(d) & ~d.isin(float("inf"), float("-inf"))
                                                                 & (d == F.floor(d))))
    return F.coalesce(whole_number | ((t == "string") & s.rlike(INTEGER_PATTERN)), F.lit(False))


def record_contract(logs: DataFrame) -> DataFrame:
    """Failing contract fields of every document, in contract order; ['doc'] if not an object."""
    fields = F.col("fields")
    checks = []
    for name in CONTRACT_ORDER:
        v = fields[name]
        ok = _integer_like(v) if name in INTEGER_FIELDS else F.coalesce(J.json_type(v) == "string", F.lit(False))
        checks.append(F.when(~ok, F.lit(name)))
    errors = F.when(fields.isNull(), F.array(F.lit("doc"))).otherwise(F.array_compact(F.array(*checks)))
    return document_fields(logs).select("_id", errors.alias("errors"))


def cutoff_text(as_of: dt.datetime, lookback: dt.timedelta = DEFAULT_LOOKBACK) -> str:
    """as_of minus lookback, in UTC, written 'YYYY-MM-DD HH:MM:SS'."""
    t = as_of.astimezone(dt.timezone.utc) if as_of.tzinfo else as_of
    return (t - lookback).strftime("%Y-%m-%d %H:%M:%S")


def recent_filter(logs: DataFrame, as_of: dt.datetime, lookback: dt.timedelta = DEFAULT_LOOKBACK) -> DataFrame:
    """Documents whose current_time text is at or after the cutoff, compared as text."""
    v = F.col("fields")[TIME_FIELD]
    stamp = F.when(J.json_type(v) == "string", F.variant_get(v, "$", "string"))
    return (document_fields(logs).select("_id", stamp.alias("current_time"))
            .filter(F.col("current_time") >= F.lit(cutoff_text(as_of, lookback))))


def freshness_check(logs: DataFrame, as_of: dt.datetime, lookback: dt.timedelta = DEFAULT_LOOKBACK) -> DataFrame:
    """One row: how many documents are recent, and whether any is."""
    return (recent_filter(logs, as_of, lookback).agg(F.count(F.lit(1)).cast("bigint").alias("recent"))
            .withColumn("fresh", F.col("recent") > 0))


def latest_records(logs: DataFrame, n: int = 5) -> DataFrame:
    """The n documents with the greatest _id, rank 1 being the newest.

    `row_number() <= n` is planned as a per-partition top-n before the single
    final exchange, so only n rows per input partition meet in one task; an
    orderBy/limit under a later aggregate would sort the whole collection.
    """
    ranked = logs.select(F.row_number().over(Window.orderBy(F.col("_id").desc())).cast("int").alias("rank"),
                         "_id", "doc")
    return ranked.filter(F.col("rank") <= n)


def validation_gate(logs: DataFrame, n: int = 5) -> DataFrame:
    """Check the n newest documents against the contract; pass if none is checked or all are valid."""
    checked = record_contract(latest_records(logs, n).select("_id", "doc"))
    return (checked.agg(F.count(F.lit(1)).cast("int").alias("checked"),
                        F.count_if(F.size("errors") == 0).cast("int").alias("valid"),
                        F.count_if(F.size("errors") > 0).cast("int").alias("invalid"))
            .withColumn("passed", (F.col("checked") == 0) | ((F.col("valid") > 0) & (F.col("invalid") == 0))))


def daily_log_check(logs: DataFrame, as_of: dt.datetime, lookback: dt.timedelta = DEFAULT_LOOKBACK) -> DataFrame:
    """Freshness and validation of the collection in one row.

    Both checks are one-row aggregates; they are stacked and folded with
    `max` (each column is non-NULL in exactly one of the two rows).
    """
    names = ["recent", "fresh", "checked", "valid", "invalid", "passed"]
    fresh = freshness_check(logs, as_of, lookback)
    gate = validation_gate(logs)
    both = (fresh.select(*[F.col(c) if c in fresh.columns else F.lit(None).alias(c) for c in names])
            .unionByName(gate.select(*[F.col(c) if c in gate.columns else F.lit(None).alias(c) for c in names]),
                         allowMissingColumns=False))
    return both.agg(*[F.max(c).alias(c) for c in names])


# DuckDB statement of the five newest documents, for tests.
LATEST_RECORDS_SQL = """
SELECT row_number() OVER (ORDER BY _id DESC)::INT AS rank, _id, doc
FROM log_records
ORDER BY _id DESC
LIMIT 5
"""
