"""Physical-plan checks: no Python in the hot path, pushed filters, bounded windows."""

import datetime as dt
import os

from ledgerline.plans import queries as Q
from ledgerline.plans.envelopes import EnvelopeRun
from ledgerline.plans.jobs import lookup_numbers_by_adsh
from ledgerline.plans.loading import LoadRun
from ledgerline.sources import catalog


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    run = EnvelopeRun(catalog.envelope_files(spark, base))
    load = LoadRun(catalog.filing_messages(spark, base), catalog.stored_submissions(spark, base),
                   dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc))
    frames = [run.messages, run.null_profile, run.quarantine, load.outcomes, load.dead_letters,
              Q.record_contract(spark, base), Q.late_messages(spark, base), Q.busiest_keys(spark, base)]
    for df in frames:
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_envelope_scan_reads_each_file_once_per_table(spark, data_dir):
    text = plan(Q.typed_num(spark, f"{data_dir}/sf0.001"))
    # One scan for files that Spark's own reader takes and one for larger ones; no file is in both.
    assert text.count("FileScan parquet") == 2
    assert text.count("LessThanOrEqual(length,16000000)") == text.count("GreaterThan(length,16000000)") == 1


def test_lookup_filter_reaches_the_scan(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    load = LoadRun(catalog.filing_messages(spark, base), catalog.stored_submissions(spark, base),
                   dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc))
    df = lookup_numbers_by_adsh(spark, load, scratch, "0000000000-00-000000")
    text = plan(df)
    assert "PushedFilters: [IsNotNull(adsh), EqualTo(adsh,0000000000-00-000000)]" in text


def test_top_k_per_group_is_limited_before_the_shuffle(spark, data_dir):
    text = plan(Q.busiest_keys(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in text


def test_fresh_dir_makes_local_folders_from_file_uris(monkeypatch, scratch):
    from ledgerline import session as sess
    monkeypatch.setattr(sess, "work_root", lambda spark: f"file:{scratch}")
    path = sess.fresh_dir(None, "run")
    assert path.startswith(f"file:{scratch}/run-")
    assert os.path.isdir(path[len("file:"):])


def test_hot_lookup_key_is_spread_over_many_files(spark, scratch):
    from pyspark.sql import functions as F

    from ledgerline.sources import sinks

    # One filing holds most rows; the writer must still cut it into several sorted files.
    rows = (spark.range(0, 4000)
            .select(F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.concat(F.lit("a"), (F.col("id") % 7)
                                                                                 .cast("string"))).alias("adsh"),
                    F.lit("Assets").alias("tag"), F.lit(None).cast("date").alias("ddate"),
                    F.struct(F.lit("fin").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
                             F.lit(0).cast("bigint").alias("timestamp")).alias("kafka_metadata")))
    path = f"{scratch}/num_data"
    # Small input: keep AQE from merging the range partitions back into one.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        sinks.write_collection(rows, path, ("adsh", "tag", "ddate"))
    finally:
        spark.conf.set(key, before)
    back = spark.read.parquet(path)
    assert back.count() == 4000
    per_file = back.filter(F.col("adsh") == "hot").groupBy(F.input_file_name()).count().collect()
    assert len(per_file) > 1
    assert max(r["count"] for r in per_file) < 3200
