"""Lookups on stored collections by any of their indexed columns.

A collection is clustered on its first indexed column.  Beside the collections lies
an index that tells for each value of each indexed column which files hold it.  A
lookup reads its values' part of the index and then those files only; it writes
nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.sources import sinks

INDEXED = {t.collection: t.lookup for t in specs.TABLES}
IDENTIFYING = ("adsh", "tag", "version")


def store(collections: dict[str, DataFrame], path: str) -> None:
    """Write each collection under `path` and, from its files, its part of the index."""
    for name, records in collections.items():
        target = f"{path}/{name}"
        sinks.write_collection(records, target, INDEXED[name])
        values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                           for c in INDEXED[name]])
        held = (records.sparkSession.read.parquet(target)
                .select(F.col("_metadata.file_path").alias("file"), F.explode(values).alias("v"))
                .select("v.*", "file").filter("value is not null").distinct())
        (held.repartitionByRange("column_name", "value").sortWithinPartitions("column_name", "value")
         .write.mode("overwrite").parquet(f"{path}/index/collection={name}"))


def smallest_values(spark: SparkSession, path: str) -> list[tuple[str, str, str]]:
    """One lookup for each indexed column: its smallest value, text in code-point order."""
    number = F.when(F.col("column_name") == "cik", F.col("value").cast("long"))
    found = spark.read.parquet(f"{path}/index").groupBy("collection", "column_name").agg(
        F.min_by("value", F.struct(number, F.col("value"))).alias("value"))
    return [tuple(r) for r in found.collect()]  # as many rows as indexed columns


def look_up(spark: SparkSession, path: str, lookups: list[tuple[str, str, str]]) -> DataFrame:
    """Rows whose column equals the value exactly, for each different (collection, column, value).

    Values are given as text, dates as YYYY-MM-DD.  Unknown values and NULL have no rows.
    """
    index = spark.read.parquet(f"{path}/index")
    wanted: dict[tuple[str, str], set[str]] = {}
    for collection, column, value in lookups:
        if column not in INDEXED[collection]:
            raise ValueError(f"{collection} has no index on {column}")
        if value is not None:
            wanted.setdefault((collection, column), set()).add(value)
    parts = []
    for (collection, column), values in wanted.items():
        own = (F.col("collection") == collection) & (F.col("column_name") == column) & F.col("value").isin(*values)
        files = [r.file for r in index.filter(own).select("file").distinct().collect()]  # names of a collection's files
        if not files:
            continue
        rows = spark.read.parquet(*files)
        kind = rows.schema[column].dataType
        parts.append(rows.filter(F.col(column).isin(*[F.lit(v).cast(kind) for v in values])).select(
            F.lit(collection).alias("collection"), F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("value"),
            *[(F.col(c) if c in rows.columns else F.lit(None)).cast("string").alias(c) for c in IDENTIFYING],
            F.col("kafka_metadata").cast(specs.KAFKA_METADATA).alias("kafka_metadata")))
    if not parts:
        return spark.createDataFrame([], "collection string, column_name string, value string, adsh string, tag string, "
                                         f"version string, kafka_metadata {specs.KAFKA_METADATA}")
    return reduce(DataFrame.unionByName, parts)
