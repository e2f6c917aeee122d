"""Profiles and reports over the typed tables.

Every profile is one aggregation per table with all columns in the same pass,
then an unpivot; grouping keys are file paths, so partial aggregation keeps
the shuffle to one row per file and column whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.functions.text import preview


def _bound_positions(spec: specs.TableSpec) -> list[tuple[int, str]]:
    return list(enumerate(spec.names))


def null_profile_of(classified: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """NULL count and share of every bound column of one table, per file."""
    typed = classified.filter(F.col("reason").isNull())
    declared = (typed.groupBy("path", "width")
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     *[F.count_if(F.col("c_" + n).isNull()).alias(n) for n in spec.names]))
    cells = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(n).alias("column_name"), F.col(n).alias("null_count"))
                      for i, n in _bound_positions(spec)])
    declared = (declared.select("path", "width", "n_rows", F.explode(cells).alias("c"))
                .filter(F.col("c.pos") < F.col("width"))
                .select("path", "n_rows", F.col("c.pos").alias("pos"), F.col("c.column_name").alias("column_name"),
                        F.col("c.null_count").alias("null_count")))
    surplus = (typed.select("path", F.posexplode("surplus").alias("j", "s"))
               .groupBy("path", "j", F.col("s.name").alias("column_name"))
               .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("s.value").isNull()).alias("null_count"))
               .select("path", "n_rows", (F.col("j") + len(spec.names)).alias("pos"), "column_name", "null_count"))
    both = declared.unionByName(surplus)
    return both.select(
        "path", F.lit(spec.name).alias("table_name"), "column_name",
        F.col("n_rows").cast("bigint").alias("n_rows"), F.col("null_count").cast("bigint").alias("null_count"),
        (F.col("null_count") * 100.0 / F.col("n_rows")).alias("null_pct"),
        (F.col("null_count") * 100 > F.col("n_rows") * 80).alias("is_sparse"),
    )


def null_alert(profile: DataFrame, threshold: float = 80.0) -> DataFrame:
    """Columns whose NULL share is strictly above `threshold` percent; a warning, never a block."""
    return (profile.filter(F.col("null_count") * 100 > F.col("n_rows") * F.lit(threshold))
            .select("path", "table_name", "column_name", "null_pct"))


def numeric_summary_of(classified: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """Count, mean, sample deviation, min and max of each bound numeric column, per file."""
    numeric = [(i, n) for i, (n, t) in enumerate(spec.columns) if t in ("int", "double")]
    if not numeric:
        return None
    typed = classified.filter(F.col("reason").isNull())
    aggs = []
    for _, n in numeric:
        x = F.col("c_" + n).cast("double")
        aggs.append(F.struct(F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("stddev"),
                             F.min(x).alias("min"), F.max(x).alias("max")).alias(n))
    per_file = typed.groupBy("path", "width").agg(*aggs)
    cells = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(n).alias("column_name"), F.col(n).alias("s"))
                      for i, n in numeric])
    return (per_file.select("path", "width", F.explode(cells).alias("c"))
            .filter(F.col("c.pos") < F.col("width"))
            .select("path", F.lit(spec.name).alias("table_name"), F.col("c.column_name").alias("column_name"),
                    F.col("c.s.n").cast("bigint").alias("n"), F.col("c.s.mean").alias("mean"),
                    F.col("c.s.stddev").alias("stddev"), F.col("c.s.min").alias("min"), F.col("c.s.max").alias("max")))


def first_rows(df: DataFrame, group: list[str], order: list[Column], n: int) -> DataFrame:
    """Rows among the n first of their group.  Planned as a window group limit, so each
    task keeps only its own first n per group before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def error_samples(quarantine: DataFrame, n: int = 3, width: int = 100) -> DataFrame:
    """The first n quarantined lines of each member with a preview of `width` characters."""
    return (first_rows(quarantine, ["path", "member"], [F.col("line_no")], n)
            .select("path", "member", "line_no", "reason", preview(F.col("line"), width).alias("preview")))


def parse_summary(headers: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Total, typed and quarantined data lines of every routed member."""
    total = F.when(F.col("header").isNotNull(), F.size("lines") - 1).otherwise(F.lit(0)).cast("bigint")
    members = headers.select("path", "member", total.alias("total"))
    failed = quarantine.groupBy("path", "member").agg(F.count(F.lit(1)).alias("failed"))
    return (members.join(failed, ["path", "member"], "left")
            .select("path", "member", "total",
                    (F.col("total") - F.coalesce("failed", F.lit(0))).cast("bigint").alias("parsed"),
                    F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed")))


def _sketch_input(c: str, kind: str) -> Column:
    """A column in a type the HLL sketch accepts, with equal typed values mapping to equal inputs."""
    x = F.col(c)
    if kind == "double":
        return F.when(x == 0.0, F.lit(0.0)).otherwise(x).cast("string")
    if kind == "boolean":
        return x.cast("string")
    return x


def column_cardinality(typed: DataFrame, spec: specs.TableSpec, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-NULL values of every declared column.

    Uses DataSketches HLL sketches (2^lg_k buckets, about 0.8% standard error at
    lg_k = 14); sketches merge map-side, so each task ships one small sketch
    per column.
    """
    agg = typed.agg(F.count(F.lit(1)).alias("n_rows"),
                    *[F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(n, k), lg_k)).alias(n)
                      for n, k in spec.columns])
    cells = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).cast("double").alias("d"))
                      for n in spec.names])
    return agg.select(F.lit(spec.name).alias("table_name"), F.col("n_rows").cast("bigint").alias("n_rows"),
                      F.explode(cells).alias("c")).select(
        "table_name", F.col("c.column_name").alias("column_name"), "n_rows",
        F.col("c.d").alias("distinct_estimate"))


def value_quantiles(typed: DataFrame, spec: specs.TableSpec, probabilities=(0.25, 0.5, 0.75),
                    accuracy: int = 10000) -> DataFrame | None:
    """Approximate quantiles of each numeric declared column; NULL and NaN ignored."""
    numeric = [n for n, t in spec.columns if t in ("int", "double")]
    if not numeric:
        return None
    aggs = []
    for n in numeric:
        x = F.col(n).cast("double")
        kept = F.when(~F.isnan(x), x)
        aggs.append(F.struct(F.count(kept).alias("n"),
                             F.percentile_approx(kept, list(probabilities), accuracy).alias("q")).alias(n))
    cells = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).alias("s")) for n in numeric])
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    return (typed.agg(*aggs).select(F.explode(cells).alias("c"))
            .filter(F.col("c.s.n") > 0)
            .select(F.col("c.column_name").alias("column_name"), F.col("c.s.n").alias("n"),
                    F.explode(F.transform(ps, lambda p, i: F.struct(p.alias("p"), F.get(F.col("c.s.q"), i).alias("q"))))
                    .alias("pq"))
            .select(F.lit(spec.name).alias("table_name"), "column_name", F.col("pq.p").alias("p"),
                    F.col("n").cast("bigint").alias("n"), F.col("pq.q").alias("q")))
