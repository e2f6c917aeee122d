"""Cross-table checks on the typed filing tables of all landed files.

adsh values compare exactly as typed.  Aggregations run before joins so that
a filing with a huge share of the rows is collapsed map-side instead of
landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import specs


def largest_filings(num: DataFrame, k: int = 10) -> DataFrame:
    """The k filings with the most reported numbers; ties by adsh ascending."""
    counts = (num.filter(F.col("adsh").isNotNull()).groupBy("adsh")
              .agg(F.count(F.lit(1)).alias("num_rows"), F.countDistinct("path").alias("files")))
    top = counts.orderBy(F.col("num_rows").desc(), F.col("adsh").asc()).limit(k)
    w = Window.orderBy(F.col("num_rows").desc(), F.col("adsh").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "adsh",
                      F.col("num_rows").cast("bigint").alias("num_rows"), F.col("files").cast("bigint").alias("files"))


def orphan_numbers(num: DataFrame, sub: DataFrame, stored: DataFrame) -> DataFrame:
    """Filings with numbers but no submission record, landed or stored."""
    counts = (num.filter(F.col("adsh").isNotNull()).groupBy("adsh")
              .agg(F.count(F.lit(1)).cast("bigint").alias("num_rows"),
                   F.countDistinct("path").cast("bigint").alias("files")))
    known = sub.select("adsh").unionByName(stored.select("adsh")).filter(F.col("adsh").isNotNull())
    return counts.join(known, "adsh", "left_anti")


def undefined_tags(num: DataFrame, pre: DataFrame, tag: DataFrame) -> DataFrame:
    """(tag, version) pairs used by numbers or presentation lines that the same file does not define."""
    keys = ["path", "tag", "version"]

    def uses(df: DataFrame, name: str) -> DataFrame:
        return (df.filter(F.col("tag").isNotNull() & F.col("version").isNotNull())
                .groupBy(*keys).agg(F.count(F.lit(1)).alias(name)))

    used = uses(num, "num_uses").join(uses(pre, "pre_uses"), keys, "full")
    defined = tag.select(*keys).filter(F.col("tag").isNotNull() & F.col("version").isNotNull())
    return (used.join(defined, keys, "left_anti")
            .select(*keys, F.coalesce("num_uses", F.lit(0)).cast("bigint").alias("num_uses"),
                    F.coalesce("pre_uses", F.lit(0)).cast("bigint").alias("pre_uses")))


def filing_completeness(sub: DataFrame, num: DataFrame, pre: DataFrame) -> DataFrame:
    """For each landed submission: its sub, num and pre rows and the files holding any of them."""
    def per(df: DataFrame, name: str) -> DataFrame:
        return df.filter(F.col("adsh").isNotNull()).groupBy("adsh").agg(F.count(F.lit(1)).alias(name))

    subs = per(sub, "sub_rows")
    paths = (sub.select("adsh", "path").unionByName(num.select("adsh", "path")).unionByName(pre.select("adsh", "path"))
             .filter(F.col("adsh").isNotNull()).distinct()
             .join(subs.select("adsh"), "adsh", "left_semi")
             .groupBy("adsh").agg(F.count(F.lit(1)).alias("files")))
    return (subs.join(per(num, "num_rows"), "adsh", "left").join(per(pre, "pre_rows"), "adsh", "left")
            .join(paths, "adsh", "left")
            .select("adsh", F.col("sub_rows").cast("bigint").alias("sub_rows"),
                    F.coalesce("num_rows", F.lit(0)).cast("bigint").alias("num_rows"),
                    F.coalesce("pre_rows", F.lit(0)).cast("bigint").alias("pre_rows"),
                    F.col("files").cast("bigint").alias("files")))


def conflicting_submissions(sub_rows: DataFrame) -> DataFrame:
    """Submissions landing more than once: which copy arrived first and whether later ones differ.

    `sub_rows` is the typed sub table with modification_time.  The first copy
    per adsh is found with a grouped min over (modification_time, path,
    line_no), so a hot adsh is reduced map-side; copies then join back to it.
    """
    cols = specs.SUB.names
    order = F.struct("modification_time", "path", "line_no")
    keyed = sub_rows.filter(F.col("adsh").isNotNull())
    firsts = (keyed.groupBy("adsh")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.min(F.struct(order.alias("o"), F.struct(*cols).alias("row"))).alias("f"))
              .filter(F.col("copies") > 1)
              .select("adsh", F.col("f.o").alias("first_order"), F.col("f.row").alias("first_row")))
    same: Column = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col("first_row." + c))
    return (keyed.join(firsts, "adsh")
            .select("adsh", "path", "line_no", (order == F.col("first_order")).alias("first"),
                    same.alias("same_as_first")))
