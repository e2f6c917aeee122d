"""Stored collections that grow load by load, each load as a whole or not at all.

Whatever a load writes lies in folders named for it.  Its last step puts one small
file into `commits`, with the positions up to which it has read.  Spark moves a
finished file into place by renaming it, so rows and positions count from the same
moment on.  Readers take the rows of committed loads only: what a stopped load
left behind is never seen, and the next load reads its messages again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "load string, number int, group_id string, topic string, partition int, committed_offset long, committed_at timestamp"


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at `path`, or one without rows if nothing was ever written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class Journal:
    """The loads that were committed under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def commits(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/commits", COMMITS)

    def positions(self) -> DataFrame:
        """Committed positions in the shape of a consumer group's commit log."""
        return self.commits().filter("topic is not null").select(
            "group_id", "topic", "partition", "committed_offset", "committed_at")

    def loads(self) -> dict[str, int]:
        """Name and number of each committed load."""
        return {r.load: r.number for r in self.commits().select("load", "number").distinct().collect()}

    def rows(self, table: str, schema: str) -> DataFrame:
        """Rows of `table` from committed loads, with the load's name."""
        return (read_or_empty(self.spark, f"{self.root}/{table}", f"{schema}, load string")
                .filter(F.col("load").isin(*self.loads())))

    def commit(self, load: str, group: str, positions: DataFrame, as_of: dt.datetime) -> None:
        """Make a load count, with the group's new (topic, partition, committed_offset) positions.

        A load without new positions leaves a row with its name alone.
        """
        number = max(self.loads().values(), default=0) + 1
        alone = self.spark.createDataFrame([(None, None, None)], "topic string, partition int, committed_offset long")
        (alone.unionByName(positions).coalesce(1)
         .select(F.lit(load).alias("load"), F.lit(number).alias("number"), F.lit(group).alias("group_id"), "topic",
                 "partition", "committed_offset", F.lit(as_of).cast("timestamp").alias("committed_at"))
         .write.mode("append").parquet(f"{self.root}/commits"))
