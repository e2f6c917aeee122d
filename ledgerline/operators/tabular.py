"""TSV members to typed tables: lines, header binding, repair, typing and quarantine.

Each routed member becomes one row per data line, carrying its header, so
binding needs no join.  Fields bind to the declared columns by position: a
narrow header keeps only its first columns, a wide one adds string columns
named by its tail.  Short lines are padded with NULL and long ones cut.  A
line whose integer column holds an infinite or out-of-range number is set
aside with its reason instead of failing the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.functions.text import blank_to_null, flag, int_from_number, int_rejection, parse_number, strip

SURPLUS_TYPE = "array<struct<name:string,value:string>>"


def _declared() -> Column:
    """Declared column names of the row's table."""
    return F.create_map(*[x for t in specs.TABLES for x in (F.lit(t.name), F.array(*map(F.lit, t.names)))])[
        F.col("table_name")]


def _with_surplus(declared: Column, surplus: Column) -> Column:
    """Declared and surplus names; a surplus name already given gets the first free suffix of _2, _3 ..."""
    def add(given: Column, name: Column) -> Column:
        suffixed = F.transform(F.sequence(F.lit(2), F.size(given) + 2),
                               lambda k: F.concat(name, F.lit("_"), k.cast("string")))
        free = F.filter(F.concat(F.array(name), suffixed), lambda n: ~F.array_contains(given, n))
        return F.concat(given, F.array(F.get(free, 0)))

    return F.aggregate(surplus, declared, add)


def member_headers(members: DataFrame) -> DataFrame:
    """Routed members with their non-blank lines split out, header fields and bound column names.

    Columns: path, modification_time, member, table_name, lines, header, width, bound, renamed.
    Members without any non-blank line have a NULL header.
    """
    lines = F.filter(F.split(strip(F.col("body")), "\n", -1), lambda x: strip(x) != "")
    df = members.select("path", "modification_time", "member", "table_name", lines.alias("lines"))
    header = F.transform(F.split(F.get(F.col("lines"), 0), "\t", -1), strip)
    df = df.withColumn("header", F.when(F.size("lines") > 0, header)).withColumn("width", F.size("header"))
    d = F.size(_declared())
    n = F.col("width")
    surplus = F.slice(F.col("header"), d + 1, F.greatest(n - d, F.lit(0)))
    bound = (F.when(n <= d, F.slice(_declared(), 1, n))
             .otherwise(_with_surplus(_declared(), surplus)))
    renamed = F.filter(F.sequence(F.lit(1), F.least(n, d)),
                       lambda i: F.element_at(F.col("header"), i) != F.element_at(_declared(), i))
    return (df.withColumn("bound", F.when(F.col("header").isNotNull(), bound))
            .withColumn("renamed", F.when(F.col("header").isNotNull(), renamed))
            .withColumn("width", F.when(F.col("header").isNotNull(), n)))


def schema_reconcile(headers: DataFrame) -> DataFrame:
    """Per routed member with a header: its width, bound column list and renamed positions."""
    row = F.struct(F.col("width").cast("int").alias("width"), F.col("bound").alias("bound"),
                   F.col("renamed").alias("renamed"))
    return (headers.select("path", "member",
                           F.explode_outer(F.when(F.col("header").isNotNull(), F.array(row))).alias("r"))
            .filter(F.col("r").isNotNull())
            .select("path", "member", "r.width", "r.bound", "r.renamed"))


def data_lines(headers: DataFrame) -> DataFrame:
    """One row per data line: path, modification_time, member, table_name, width, bound, line_no, line, fields.

    Line numbers count non-blank lines only, the header being line 1.
    """
    rest = F.when(F.col("header").isNotNull(), F.slice(F.col("lines"), 2, F.greatest(F.size("lines") - 1, F.lit(0))))
    return (headers
            .select("path", "modification_time", "member", "table_name", "width", "bound",
                    F.posexplode_outer(rest).alias("pos", "line"))
            .filter(F.col("pos").isNotNull())
            .select("path", "modification_time", "member", "table_name", "width", "bound",
                    (F.col("pos") + 2).cast("int").alias("line_no"), "line",
                    F.split(F.col("line"), "\t", -1).alias("fields")))


def ragged_rows(lines: DataFrame) -> DataFrame:
    """Data lines whose field count differs from the header width, and how they were repaired."""
    f = F.size("fields")
    return (lines.filter(f != F.col("width"))
            .select("path", "member", "line_no", f.cast("int").alias("fields"),
                    F.col("width").cast("int").alias("width"),
                    F.when(f < F.col("width"), F.lit("padded")).otherwise(F.lit("cut")).alias("repair")))


def _field(i: int) -> Column:
    """Stripped field i (0-based) of the line, NULL when blank, missing or beyond the header."""
    return F.when(F.lit(i) < F.col("width"), blank_to_null(F.get(F.col("fields"), i)))


def classify(lines: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """Type the data lines of one table.

    Adds the declared columns (prefixed with ``c_`` so they never collide
    with working columns), `surplus` (extra header columns as name/value
    text) and `reason` ('infinite', 'out_of_range' or NULL).
    """
    rows = lines.filter(F.col("table_name") == spec.name)
    typed = []
    reasons = []
    for i, (name, kind) in enumerate(spec.columns):
        raw = _field(i)
        if kind == "int":
            value = int_from_number(raw)
            reasons.append(int_rejection(raw))
        elif kind == "double":
            value = parse_number(raw)
        elif kind == "boolean":
            value = flag(raw)
        else:
            value = raw
        typed.append(value.alias("c_" + name))
    d = len(spec.columns)
    surplus_names = F.slice(F.col("bound"), d + 1, F.greatest(F.col("width") - d, F.lit(0)))
    surplus = F.transform(surplus_names, lambda nm, j: F.struct(
        nm.alias("name"), blank_to_null(F.get(F.col("fields"), j + d)).alias("value")))
    reason = F.coalesce(*reasons) if reasons else F.lit(None).cast("string")
    return rows.select("path", "modification_time", "member", "table_name", "width", "bound", "line_no", "line",
                       *typed, surplus.alias("surplus"), reason.alias("reason"))


def typed_table(classified: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """The typed table: path, line_no and the declared columns, quarantined lines excluded."""
    return classified.filter(F.col("reason").isNull()).select(
        "path", "line_no", *[F.col("c_" + n).alias(n) for n in spec.names])


def row_quarantine(classified: DataFrame) -> DataFrame:
    """Lines set aside because an integer column holds an infinite or out-of-range number."""
    return classified.filter(F.col("reason").isNotNull()).select("path", "member", "line_no", "line", "reason")
