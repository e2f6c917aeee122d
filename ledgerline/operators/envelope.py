"""Envelope files: unpack, route and size their members.

An envelope is one JSON object per file whose values are whole TSV tables.
`parse_envelopes` turns each file into one row with an ordered array of its
members (name, JSON kind, decoded body); every other operator here works on
that row without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.functions import jsonvalue as J
from ledgerline.functions.text import line_count
from ledgerline.operators import largefiles

MEMBER_TYPE = "array<struct<member:string,kind:string,body:string>>"
PARSED_TYPE = f"path string, modification_time timestamp, length bigint, readable boolean, members {MEMBER_TYPE}"
# Spark's variant reader takes files up to this size for certain; larger ones are read by their structure.
NATIVE_BYTES = 16_000_000


# Every explode here is explode_outer followed by a filter on the generated column:
# for a plain explode Spark infers a size(array) > 0 filter and pushes it below the
# projections, copying the whole JSON parse into it.


def _known_names() -> Column:
    return F.array(*[F.lit(t.member) for t in specs.TABLES])


def parse_envelopes(files: DataFrame) -> DataFrame:
    """Parse every envelope file once.  One row per file: path, modification_time, length, readable, members.

    A file is readable when its content is non-empty UTF-8 holding one JSON
    object and nothing but white space around it.  `members` lists the
    object's names in file order, the last value winning for a repeated name;
    `body` is the decoded text for string members.  Bodies of any length are
    exact: the reader's string cap is lifted, and files beyond NATIVE_BYTES are
    read by `largefiles`, which has no cap.

    Each parse runs once, in its own projection; the member array is then
    assembled from the parsed columns.  Consumers reach members through
    `explode` (unreadable files have none) rather than filtering on these
    columns: Spark copies a projected expression into every filter pushed
    through it, which would repeat the JSON parse.
    """
    large = F.col("length") > NATIVE_BYTES
    return _parse_natively(files.filter(~large)).unionByName(largefiles.whole_members(files.filter(large), PARSED_TYPE))


def _parse_natively(files: DataFrame) -> DataFrame:
    J.accept_repeated_names(files)
    text = F.col("content").cast("string")
    parsed = files.select(
        "path", "modification_time", "length", text.alias("_text"),
    ).select(
        "path", "modification_time", "length", "_text",
        F.from_json(F.col("_text"), "map<string,string>", J.STRICT).alias("_strings"),
        F.from_json(F.col("_text"), "map<string,variant>", J.STRICT).alias("_variants"),
        J.is_alone_object(F.col("_text")).alias("_alone"),
        F.is_valid_utf8(F.col("_text")).alias("_utf8"),
    )
    kinds = F.transform(F.map_values("_variants"), J.json_type)
    readable = F.coalesce((F.col("length") > 0) & F.col("_utf8") & F.col("_strings").isNotNull() & F.col("_alone"),
                          F.lit(False))
    cols = parsed.select(
        "path", "modification_time", "length", readable.alias("readable"),
        F.map_keys("_strings").alias("_keys"), F.map_values("_strings").alias("_bodies"), kinds.alias("_kinds"))

    def member(k: Column, i: Column) -> Column:
        body = F.get(F.col("_bodies"), i)
        kind = F.coalesce(F.get(F.col("_kinds"), i), F.when(body.isNull(), F.lit("null")), F.lit("string"))
        return F.struct(k.alias("member"), kind.alias("kind"), F.when(kind == "string", body).alias("body"))

    last = F.filter(F.sequence(F.lit(0), F.size("_keys") - 1),
                    lambda i: ~F.array_contains(F.slice(F.col("_keys"), i + 2, F.size("_keys")),
                                                F.get(F.col("_keys"), i)))
    members = F.transform(last, lambda i: member(F.get(F.col("_keys"), i), i))
    return cols.select(
        "path", "modification_time", "length", "readable",
        F.when(F.col("readable") & (F.size("_keys") > 0), members).otherwise(F.array().cast(MEMBER_TYPE))
        .alias("members"),
    )


def envelope_scan(parsed: DataFrame) -> DataFrame:
    """One row per member of a readable file, and one 'unreadable' row per other file."""
    unreadable = F.array(F.struct(
        F.lit(None).cast("string").alias("member"), F.lit("unreadable").alias("kind"),
        F.lit(None).cast("string").alias("body")))
    return (parsed
            .select("path", F.explode_outer(F.when(F.col("readable"), F.col("members")).otherwise(unreadable)).alias("m"))
            .filter(F.col("m").isNotNull())
            .select("path", "m.member", "m.kind", "m.body"))


def _known_routes() -> Column:
    """Array of (member, table_name, topic, status) for the four known names of a file row."""
    kinds = F.map_from_arrays(F.transform(F.col("members"), lambda m: m["member"]),
                              F.transform(F.col("members"), lambda m: m["kind"]))
    known = []
    for t in specs.TABLES:
        k = kinds[t.member]
        status = F.when(k.isNull(), F.lit("skipped")).when(k == "string", F.lit("routed")).otherwise(F.lit("failed"))
        known.append(F.struct(F.lit(t.member).alias("member"), F.lit(t.name).alias("table_name"),
                              F.lit(t.topic).alias("topic"), status.alias("status")))
    return F.array(*known)


def member_route(parsed: DataFrame) -> DataFrame:
    """Status of each known member of each readable file, plus the ignored extra members.

    'routed' for a string member (empty included), 'skipped' if absent,
    'failed' for any other JSON kind; other names are 'ignored'.
    """
    ignored = F.transform(
        F.filter(F.col("members"), lambda m: ~F.array_contains(_known_names(), m["member"])),
        lambda m: F.struct(m["member"].alias("member"), F.lit(None).cast("string").alias("table_name"),
                           F.lit(None).cast("string").alias("topic"), F.lit("ignored").alias("status")))
    routes = F.when(F.col("readable"), F.concat(_known_routes(), ignored))
    return (parsed.select("path", F.explode_outer(routes).alias("r"))
            .filter(F.col("r").isNotNull())
            .select("path", "r.member", "r.table_name", "r.topic", "r.status"))


def member_stats(parsed: DataFrame) -> DataFrame:
    """Characters and lines of every string member, unknown members included."""
    return (envelope_scan(parsed).filter(F.col("kind") == "string")
            .select("path", "member", F.length("body").cast("bigint").alias("chars"),
                    line_count(F.col("body")).alias("lines")))


def routed_members(parsed: DataFrame) -> DataFrame:
    """String members of the four known names: path, modification_time, member, table_name, body."""
    table_of = F.create_map(*[x for t in specs.TABLES for x in (F.lit(t.member), F.lit(t.name))])
    return (parsed.select("path", "modification_time", F.explode_outer("members").alias("m"))
            .filter(F.col("m").isNotNull() & (F.col("m.kind") == "string")
                    & F.col("m.member").isin(*[t.member for t in specs.TABLES]))
            .select("path", "modification_time", F.col("m.member").alias("member"),
                    table_of[F.col("m.member")].alias("table_name"), F.col("m.body").alias("body")))


def run_summary(parsed: DataFrame) -> DataFrame:
    """Per file: tables processed, failed and skipped, and whether the run succeeded.

    Computed on each file's own row, so it needs no shuffle.
    """
    routes = _known_routes()

    def count(status: str) -> Column:
        n = F.size(F.filter(routes, lambda r: r["status"] == status))
        return F.when(F.col("readable"), n).otherwise(F.lit(0)).cast("int").alias(status)

    return (parsed.select("path", count("routed").alias("processed"), count("failed"), count("skipped"))
            .withColumn("ok", F.col("processed") > 0))
