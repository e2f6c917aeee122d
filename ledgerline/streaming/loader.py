"""Continuous load of landed messages with Structured Streaming.

Each micro-batch runs the batch load plan on the messages it brings, minus
those already loaded by earlier batches (replayed copies), against the
submission collection as it stands: the earlier content plus everything
inserted by earlier batches.  First-wins state therefore lives in the target
tables themselves and survives restarts.  If a later batch brings an earlier
arrival, it is inserted too, and takes the place of the one before: `loaded` and
`loaded_submissions` give the result, which is the same for all groupings.

Every output of batch N goes to a ``batch_id=N`` folder written in overwrite
mode, and reads of earlier state skip that folder, so a batch that Spark
re-runs after a failure replaces its own output instead of rejecting it.
The checkpoint records which input has been committed; a restart resumes
after it.  This assumes one writer per output folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.operators import messages as M
from ledgerline.plans.loading import LoadRun
from ledgerline.sources import sinks

SUB_STATE = ["adsh", "kafka_metadata.partition", "kafka_metadata.offset"]


def _located(spark: SparkSession, path: str):
    """A path and its file system, whichever store it is in."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _located(spark, path)
    return fs.exists(p)


def _earlier(spark: SparkSession, path: str, batch_id: int, columns: list[str]) -> DataFrame | None:
    """Rows written by batches other than `batch_id`, or None if there are none yet."""
    if not _exists(spark, path):
        return None
    return spark.read.parquet(path).filter(F.col("batch_id") != batch_id).select(*columns)


def submissions_before(spark: SparkSession, out_dir: str, batch_id: int, stored: DataFrame) -> DataFrame:
    """The adsh and place of arrival of all submissions but those of `batch_id`; stored ones came before any."""
    state = stored.select("adsh", F.lit(-1).alias("partition"), F.lit(-1).cast("long").alias("offset"))
    inserted = _earlier(spark, f"{out_dir}/collections/{specs.SUB.collection}", batch_id, SUB_STATE)
    return state if inserted is None else state.unionByName(inserted)


def load_batch(batch: DataFrame, batch_id: int, out_dir: str, stored: DataFrame, as_of: dt.datetime,
               collections=None, write_collection=sinks.write_collection) -> None:
    """Load one micro-batch idempotently under `out_dir`.

    If a collection write fails outright, every message of that collection in
    this batch is dead-lettered once (error 'collection_write_failed'), its
    outcome becomes dead_letter and nothing counts as inserted for it.  A
    failure to write dead letters fails the batch.
    """
    spark = batch.sparkSession
    fresh = batch
    seen = _earlier(spark, f"{out_dir}/outcomes", batch_id, M.MESSAGE_ID)
    if seen is not None:
        ends = batch.agg(F.min("offset").alias("low"), F.max("offset").alias("high")).first()
        fresh = fresh.join(seen.filter(F.col("offset").between(ends.low, ends.high)), M.MESSAGE_ID, "left_anti")
    run = LoadRun(fresh, submissions_before(spark, out_dir, batch_id, stored), as_of).cache()
    part = f"batch_id={batch_id}"
    lookup = {t.collection: t.lookup for t in specs.TABLES}
    failed = []
    for name in collections or list(specs.COLLECTION_OF_TOPIC.values()):
        records = run.collection(name)
        target = f"{out_dir}/collections/{name}/{part}"
        try:
            write_collection(records, target, lookup.get(name, ()))
        except Exception:
            failed.append(name)
            records.limit(0).write.mode("overwrite").parquet(target)
    outcomes, dead = run.outcomes, run.dead_letters
    if failed:
        topics = [t for t, c in specs.COLLECTION_OF_TOPIC.items() if c in failed]
        lost = run.decoded.filter(F.col("topic").isin(*topics) & (F.col("status") == "ok"))
        dead = dead.unionByName(M.write_failures(lost, as_of))
        outcomes = outcomes.withColumn("_lost", F.col("topic").isin(*topics) & (F.col("outcome") != "dead_letter"))
        outcomes = outcomes.select(
            *M.MESSAGE_ID,
            F.when(F.col("_lost"), F.lit("dead_letter")).otherwise(F.col("outcome")).alias("outcome"),
            F.when(F.col("_lost"), F.lit(None).cast("string")).otherwise(F.col("collection")).alias("collection"))
    sinks.write_dead_letters(dead, f"{out_dir}/dead_letters/{part}")
    outcomes.write.mode("overwrite").parquet(f"{out_dir}/outcomes/{part}")
    written = spark.read.parquet(f"{out_dir}/outcomes/{part}")
    M.load_summary(written).withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(
        f"{out_dir}/metrics/{part}")
    run.release()


def start_load(stream: DataFrame, out_dir: str, checkpoint: str, stored: DataFrame, as_of: dt.datetime,
               available_now: bool = True, processing_time: str | None = None, collections=None,
               write_collection=sinks.write_collection):
    """Start the streaming load; returns the StreamingQuery."""
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: load_batch(df, bid, out_dir, stored, as_of, collections,
                                                        write_collection))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 second")
    return writer.start()


def message_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed message files (Parquet, broker layout) as a stream, in arrival order."""
    from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField, StructType,
                                   TimestampType)

    schema = StructType([
        StructField("key", BinaryType()), StructField("value", BinaryType()), StructField("topic", StringType()),
        StructField("partition", IntegerType()), StructField("offset", LongType()),
        StructField("timestamp", TimestampType()), StructField("timestampType", IntegerType()),
    ])
    return file_stream(spark, source, schema, max_files_per_trigger)


def file_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files of a folder, or one such file, as a stream in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path, fs = _located(spark, source)
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        reader = reader.option("pathGlobFilter", path.getName())
        source = path.getParent().toString()
    return reader.parquet(source)


def kafka_stream(spark: SparkSession, servers: str, topics, starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Topics from Kafka, for a cluster with the connector (untested here)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics)).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def loaded_submissions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The inserted submissions, without those whose place an earlier arrival has taken since."""
    rows = spark.read.parquet(f"{out_dir}/collections/{specs.SUB.collection}").drop("batch_id")
    return rows.join(_replaced(rows), F.col("kafka_metadata") == F.col("_replaced"), "left_anti")


def _replaced(submissions: DataFrame) -> DataFrame:
    """Source messages of all but the first arrival of each adsh."""
    place = F.struct("kafka_metadata.partition", "kafka_metadata.offset")
    keyed = submissions.select(*M.adsh_key(F.col("adsh")), "kafka_metadata", place.alias("_place"))
    firsts = keyed.groupBy("_k_null", "_k_text").agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    return (keyed.join(firsts.filter("_n > 1"), ["_k_null", "_k_text"]).filter("_place <> _first")
            .select(F.col("kafka_metadata").alias("_replaced")))


def loaded(spark: SparkSession, out_dir: str) -> DataFrame:
    """The outcome of every message so far; a submission that an earlier arrival has replaced is a duplicate."""
    outcomes = spark.read.parquet(f"{out_dir}/outcomes").drop("batch_id")
    if _exists(spark, f"{out_dir}/redriven"):
        again = spark.read.parquet(f"{out_dir}/redriven").filter("outcome <> 'dead_letter'").select(*outcomes.columns)
        outcomes = outcomes.join(again, M.MESSAGE_ID, "left_anti").unionByName(again)
    submissions = spark.read.parquet(f"{out_dir}/collections/{specs.SUB.collection}")
    replaced = _replaced(submissions).select("_replaced.topic", "_replaced.partition", "_replaced.offset",
                                             F.lit(True).alias("_late"))
    return (outcomes.join(replaced, M.MESSAGE_ID, "left")
            .withColumn("outcome", F.when(F.col("_late"), F.lit("duplicate")).otherwise(F.col("outcome"))).drop("_late"))
