"""Writers: topic folders, dead-letter topics and collections laid out for lookups.

Parquet folders are the default transport.  Each writer also accepts Spark's
Kafka sink options (``format="kafka"``) for a cluster that has the connector;
that path is not exercised by the tests here.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Producer settings for the Kafka sink: wait for all replicas, retry three times, 10 MiB requests.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.max.request.size": str(10 * 1024 * 1024),
}


def write_topics(messages: DataFrame, path: str, mode: str = "overwrite", kafka: dict | None = None) -> None:
    """Write (topic, key, value, ...) messages, one folder per topic, or to Kafka."""
    if kafka:
        (messages.select("topic", "key", "value").write.format("kafka")
         .options(**KAFKA_PRODUCER_OPTIONS).options(**kafka).save())
        return
    messages.write.mode(mode).partitionBy("topic").parquet(path)


def dead_letter_messages(dead: DataFrame) -> DataFrame:
    """Dead letters as unkeyed JSON messages addressed to their dead-letter topic."""
    value = F.to_json(F.struct("original_topic", "message_payload",
                               F.col("error_kind").alias("error_details"), "failed_at"))
    return dead.select(F.col("dlq_topic").alias("topic"), F.lit(None).cast("string").alias("key"),
                       value.alias("value"), "original_topic", "partition", "offset")


def write_dead_letters(dead: DataFrame, path: str, mode: str = "overwrite", kafka: dict | None = None) -> None:
    """Write dead letters to `<topic>_dlq`; an error here fails the caller's batch."""
    write_topics(dead_letter_messages(dead), path, mode, kafka)


def write_collection(records: DataFrame, path: str, lookup: tuple = (), mode: str = "overwrite") -> None:
    """Write a collection clustered on its lookup columns.

    Range partitioning on the lookup columns and sorting within files on them
    gives Parquet min/max statistics that skip row groups for point and range
    lookups on those columns.  The range bounds also take the source message's
    (partition, offset) when the records carry it, so one lookup key holding a
    large share of the rows is cut across many files instead of one task.

    Spark goes over the records twice, first to find the bounds, so they are kept meanwhile.
    """
    if not lookup:
        records.write.mode(mode).parquet(path)
        return
    order = [F.col(c) for c in lookup]
    if "kafka_metadata" in records.columns:
        order += [F.col("kafka_metadata.partition"), F.col("kafka_metadata.offset")]
    kept = records.select("*").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept.repartitionByRange(*order).sortWithinPartitions(*order).write.mode(mode).parquet(path)
    finally:
        kept.unpersist()
