"""Typed rows to keyed JSON messages.

The message value is a JSON object of the row's bound columns in bound order,
surplus header columns included as strings, NULL and non-finite fields left
out.  The key is the filing id for keyed tables and NULL otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import specs


def row_json(spec: specs.TableSpec) -> Column:
    """JSON object text of a classified row's bound columns."""
    fields = []
    for i, (name, kind) in enumerate(spec.columns):
        c = F.col("c_" + name)
        if kind == "double":
            c = F.when(~F.isnan(c) & ~c.isin(float("inf"), float("-inf")), c)
        fields.append(F.when(F.lit(i) < F.col("width"), c).alias(name))
    declared = F.to_json(F.struct(*fields))
    extra = F.to_json(F.map_from_entries(F.filter(F.col("surplus"), lambda s: s["value"].isNotNull())))
    inner = F.concat_ws(",", F.nullif(F.substring(declared, 2, F.length(declared) - 2), F.lit("")),
                        F.nullif(F.substring(extra, 2, F.length(extra) - 2), F.lit("")))
    return F.concat(F.lit("{"), inner, F.lit("}"))


MESSAGE_SCHEMA = "topic string, key string, value string, path string, line_no int"


def outgoing_messages(classified: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """One message per typed row: topic, key, value, path, line_no."""
    key = F.col("c_adsh") if spec.keyed else F.lit(None).cast("string")
    return (classified.filter(F.col("reason").isNull())
            .select(F.lit(spec.topic).alias("topic"), key.alias("key"), row_json(spec).alias("value"),
                    "path", "line_no"))


def sample_rows(classified: DataFrame, spec: specs.TableSpec, n: int = 3) -> DataFrame:
    """The first n typed rows of the table in each file, as JSON."""
    from ledgerline.operators.profile import first_rows

    typed = classified.filter(F.col("reason").isNull())
    return (first_rows(typed, ["path"], [F.col("line_no")], n)
            .select("path", F.lit(spec.name).alias("table_name"), "line_no", row_json(spec).alias("row")))


def row_count_gate(classified: DataFrame, spec: specs.TableSpec, messages: DataFrame) -> DataFrame:
    """Per file: typed rows of the table and messages published for it; an empty table publishes nothing."""
    typed = (classified.filter(F.col("reason").isNull()).groupBy("path")
             .agg(F.count(F.lit(1)).alias("typed_rows")))
    sent = (messages.filter(F.col("topic") == spec.topic).groupBy("path")
            .agg(F.count(F.lit(1)).alias("published")))
    members = classified.select("path").distinct()
    return (members.join(typed, "path", "left").join(sent, "path", "left")
            .select("path", F.lit(spec.name).alias("table_name"),
                    F.coalesce("typed_rows", F.lit(0)).cast("bigint").alias("typed_rows"),
                    F.coalesce("published", F.lit(0)).cast("bigint").alias("published"))
            .withColumn("gate_open", F.col("typed_rows") > 0))


def json_roundtrip(classified: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """Parse every outgoing message back and compare it with its typed row.

    One row per file: messages, how many parse back to their row, the value
    length range and field count range.  Non-finite numbers, which the JSON
    leaves out, compare as absent.
    """
    typed = classified.filter(F.col("reason").isNull())
    value = row_json(spec)
    back = F.from_json(value, "map<string,variant>")
    checks = []
    for i, (name, kind) in enumerate(spec.columns):
        c = F.when(F.lit(i) < F.col("width"), F.col("c_" + name))
        if kind == "double":
            c = F.when(~F.isnan(c) & ~c.isin(float("inf"), float("-inf")), c)
        ddl = {"int": "int", "double": "double", "boolean": "boolean"}.get(kind, "string")
        checks.append(F.try_variant_get(back[name], "$", ddl).eqNullSafe(c))
    for_surplus = F.forall(F.col("surplus"), lambda s: F.try_variant_get(back[s["name"]], "$", "string")
                           .eqNullSafe(s["value"]))
    same = F.lit(True)
    for c in checks:
        same = same & c
    same = same & for_surplus
    rows = typed.select("path", value.alias("_v"), same.alias("_same"))
    return rows.groupBy("path").agg(
        F.lit(spec.topic).alias("topic"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if("_same").alias("round_trips"),
        F.min(F.length("_v")).alias("min_length"),
        F.max(F.length("_v")).alias("max_length"),
        F.min(F.size(F.json_object_keys("_v"))).alias("min_fields"),
        F.max(F.size(F.json_object_keys("_v"))).alias("max_fields"),
    )
