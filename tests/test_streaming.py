import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.plans.loading import LoadRun
from ledgerline.sources import catalog, sinks
from ledgerline.streaming import loader

AS_OF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def land_chunks(df, folder, name, bounds, order):
    """Write `df` as one Parquet file per [lo, hi) range of the `order` column, in the order given."""
    os.makedirs(folder, exist_ok=True)
    for i, (lo, hi) in enumerate(bounds):
        staging = f"{folder}-staging-{name}-{i}"
        df.filter((order >= lo) & (order < hi)).coalesce(1).write.mode("overwrite").parquet(staging)
        [part] = [f for f in os.listdir(staging) if f.endswith(".parquet")]
        os.replace(f"{staging}/{part}", f"{folder}/{name}-{i:03d}.parquet")


def outcome_rows(df):
    return sorted(tuple(r) for r in df.select("topic", "partition", "offset", "outcome", "collection").collect())


def test_stream_load_equals_batch_and_survives_restart(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.01"
    msgs = catalog.filing_messages(spark, base)
    landing = f"{scratch}/landing"
    order = F.col("partition")
    # Partitions 0 and 1 land first; after a restart 2 and 3 land, and partition 0 is landed again.
    land_chunks(msgs, landing, "a", [(0, 1), (1, 2)], order)
    stored = catalog.stored_submissions(spark, base)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    loader.start_load(loader.message_stream(spark, landing, 1), out, ckpt, stored, AS_OF).awaitTermination()
    first = loader.loaded(spark, out).count()
    land_chunks(msgs, landing, "b", [(2, 3), (3, 4), (0, 1)], order)
    loader.start_load(loader.message_stream(spark, landing, 1), out, ckpt, stored, AS_OF).awaitTermination()
    streamed = loader.loaded(spark, out)
    run = LoadRun(catalog.filing_messages(spark, base), stored, AS_OF)
    assert 0 < first < streamed.count()
    assert outcome_rows(streamed) == outcome_rows(run.outcomes)
    metrics = spark.read.parquet(f"{out}/metrics").groupBy("topic").agg(F.sum("inserted").alias("i"))
    assert {r["topic"]: r["i"] for r in metrics.collect()} == {r["topic"]: r["inserted"] for r in run.summary.collect()}


def test_failed_collection_write_dead_letters_once(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.01"

    def failing(records, path, lookup=(), mode="overwrite"):
        if f"/{specs.TAG.collection}/" in path:
            raise OSError("collection store unavailable")
        sinks.write_collection(records, path, lookup, mode)

    stream = loader.message_stream(spark, f"{base}/filing_messages.parquet")
    out = f"{scratch}/out"
    loader.start_load(stream, out, f"{scratch}/ckpt", catalog.stored_submissions(spark, base), AS_OF,
                      write_collection=failing).awaitTermination()
    outcomes = loader.loaded(spark, out)
    tags = outcomes.filter(F.col("topic") == specs.TAG.topic)
    assert tags.filter(F.col("outcome") != "dead_letter").count() == 0
    dead = spark.read.parquet(f"{out}/dead_letters").filter(F.col("original_topic") == specs.TAG.topic)
    assert dead.count() == tags.count() == dead.select("partition", "offset").distinct().count()
    assert spark.read.parquet(f"{out}/collections/{specs.TAG.collection}").count() == 0
    assert spark.read.parquet(f"{out}/collections/{specs.NUM.collection}").count() > 0
