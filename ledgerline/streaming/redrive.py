"""Loading dead letters again once their cause is mended.

The letters of a streaming load lie in its dead-letter topics.  A redrive reads
those not loaded since and loads them like new messages, into the collections of
that same load; what still fails stays where it is.  Redrives count down from
``batch_id=-1``, so they never meet a batch of the stream.  Their outcomes are
written last: a redrive that stops before that is done again by the next one,
which replaces what it left.  As for the stream, one writer works on a folder at
a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.operators import messages as M
from ledgerline.plans.loading import LoadRun
from ledgerline.sources import sinks
from ledgerline.sources.journal import read_or_empty
from ledgerline.streaming.loader import submissions_before

LETTERS = "value string, original_topic string, partition int, offset long, topic string, batch_id int"
OUTCOMES = "topic string, partition int, offset long, outcome string, collection string, batch_id int"


def waiting_letters(spark: SparkSession, out_dir: str, redriven: DataFrame) -> DataFrame:
    """The dead letters that no redrive has loaded, as the messages they were made from.

    Their time is that of the failure.  Bytes that were not valid text come as
    Base64, which is no JSON object either, so they fail again.
    """
    letter = F.from_json("value", "message_payload string, failed_at string")
    done = redriven.filter("outcome <> 'dead_letter'").select(*M.MESSAGE_ID)
    return (read_or_empty(spark, f"{out_dir}/dead_letters", LETTERS)
            .select(F.col("original_topic").alias("topic"), "partition", "offset", letter.alias("letter"))
            .select(*M.MESSAGE_ID, F.col("letter.message_payload").cast("binary").alias("value"),
                    F.to_timestamp(F.concat("letter.failed_at", F.lit("Z"))).alias("timestamp"))
            .join(done, M.MESSAGE_ID, "left_anti"))


def redrive(spark: SparkSession, out_dir: str, stored: DataFrame, as_of: dt.datetime,
            remap: dict[str, str] | None = None) -> DataFrame:
    """Load the waiting dead letters of the streaming load under `out_dir`; returns the outcome of each.

    `remap` gives, for topics that had no collection, the topic like which they
    are loaded now.  If a collection still cannot be written, the error is raised
    and all letters keep waiting.
    """
    redriven = read_or_empty(spark, f"{out_dir}/redriven", OUTCOMES)
    number = (redriven.agg(F.min("batch_id")).first()[0] or 0) - 1
    part = f"batch_id={number}"
    run = LoadRun(waiting_letters(spark, out_dir, redriven), submissions_before(spark, out_dir, number, stored), as_of,
                  remap).cache()
    lookup = {t.collection: t.lookup for t in specs.TABLES}
    try:
        for name in specs.COLLECTION_OF_TOPIC.values():
            sinks.write_collection(run.collection(name), f"{out_dir}/collections/{name}/{part}", lookup.get(name, ()))
        run.outcomes.write.mode("overwrite").parquet(f"{out_dir}/redriven/{part}")
    finally:
        run.release()
    return spark.read.parquet(f"{out_dir}/redriven/{part}")
