"""Client sessions kept as a table while the access log still arrives, late requests included.

There is no watermark: however late a request comes, the sessions around it are
worked out again.  A batch reads only the stored requests of the sessions that
its own may touch.  It writes the sessions as they now are, and marks those gone
that no longer start where they did; for each client and start the latest batch
counts.  Batch N writes to ``batch_id=N`` folders in overwrite mode, so a batch
that runs again after a stop replaces its own output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.sessions import DEFAULT_GAP, client_sessions, requests
from ledgerline.sources.journal import read_or_empty

REQUESTS = "ip string, at timestamp, request string, url string, error boolean, batch_id long"
SESSIONS = ("ip string, started_at timestamp, ended_at timestamp, requests long, errors long, urls long, gone boolean, "
            "batch_id long")


def _latest(rows: DataFrame) -> DataFrame:
    state = F.struct("ended_at", "requests", "errors", "urls", "gone")
    return (rows.groupBy("ip", "started_at").agg(F.max_by(state, "batch_id").alias("s"))
            .select("ip", "started_at", "s.*").filter("not gone").drop("gone"))


def stored_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """All sessions as of the last batch."""
    return _latest(read_or_empty(spark, f"{out_dir}/sessions", SESSIONS))


def load_batch(batch: DataFrame, batch_id: int, out_dir: str, gap: dt.timedelta = DEFAULT_GAP) -> None:
    """Add one micro-batch of log documents to the requests and sessions under `out_dir`."""
    spark = batch.sparkSession
    part = f"batch_id={batch_id}"
    requests(batch).write.mode("overwrite").parquet(f"{out_dir}/requests/{part}")
    earlier = F.col("batch_id") < batch_id
    stored = read_or_empty(spark, f"{out_dir}/requests", REQUESTS)
    new = stored.filter(F.col("batch_id") == batch_id)
    reach = new.groupBy("ip").agg((F.min("at") - F.lit(gap)).alias("_low"), (F.max("at") + F.lit(gap)).alias("_high"))
    touched = (_latest(read_or_empty(spark, f"{out_dir}/sessions", SESSIONS).filter(earlier)).join(reach, "ip")
               .filter("ended_at >= _low and started_at <= _high").select("ip", "started_at", "ended_at").persist())
    try:
        bounds = touched.agg(F.min("started_at").alias("low"), F.max("ended_at").alias("high")).first()
        spans = touched.groupBy("ip").agg(F.min("started_at").alias("_low"), F.max("ended_at").alias("_high"))
        # The outer bounds reach the scan, which then skips files and row groups.
        old = (stored.filter(earlier & F.col("at").between(F.lit(bounds.low), F.lit(bounds.high))).join(spans, "ip")
               .filter("at between _low and _high").select(*new.columns))
        both = new.unionByName(old).drop("batch_id").dropDuplicates(["ip", "at", "request"])
        now = client_sessions(both, gap).withColumn("gone", F.lit(False))
        # A session that starts where an old one did takes its place, so a mark is needed only for the others.
        marks = touched.select("ip", "started_at", F.lit(True).alias("gone"))
        rows = now.unionByName(marks, allowMissingColumns=True)
        state = F.struct("ended_at", "requests", "errors", "urls", "gone")
        (rows.groupBy("ip", "started_at").agg(F.min_by(state, "gone").alias("s")).select("ip", "started_at", "s.*")
         .write.mode("overwrite").parquet(f"{out_dir}/sessions/{part}"))
    finally:
        touched.unpersist()


def start_sessions(stream: DataFrame, out_dir: str, checkpoint: str, gap: dt.timedelta = DEFAULT_GAP):
    """Start the stream over what has arrived; returns the StreamingQuery."""
    return (stream.writeStream.foreachBatch(lambda df, batch_id: load_batch(df, batch_id, out_dir, gap))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
