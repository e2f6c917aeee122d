"""Whole jobs: publish, resume, replay, selective load, lookups and the daily run.

Only verdicts and single lookup keys reach the driver; rows stay on the
executors from scan to sink.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.operators import logs
from ledgerline.operators import messages as M
from ledgerline.plans.envelopes import EnvelopeRun, union_all
from ledgerline.plans.loading import LoadRun
from ledgerline.sources import sinks
from ledgerline.sources.journal import Journal, read_or_empty


def publish_files(spark: SparkSession, files: DataFrame, out_dir: str, kafka: dict | None = None) -> DataFrame:
    """Parse, profile and publish envelope files; returns the run summary per file.

    A file whose four members all failed or are absent is reported with
    ok = false; the other files still publish.
    """
    run = EnvelopeRun(files)
    run.parsed.persist(StorageLevel.MEMORY_AND_DISK)
    for df in run.classified.values():
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sinks.write_topics(run.messages, f"{out_dir}/topics", kafka=kafka)
        reports = {
            "unreadable": run.scan.filter(F.col("kind") == "unreadable").select("path"),
            "row_quarantine": run.quarantine,
            "null_profile": run.null_profile,
            "numeric_summary": run.numeric_summary,
            "run_summary": run.run_summary,
        }
        for name, df in reports.items():
            df.write.mode("overwrite").parquet(f"{out_dir}/reports/{name}")
    finally:
        for df in run.classified.values():
            df.unpersist()
        run.parsed.unpersist()
    return spark.read.parquet(f"{out_dir}/reports/run_summary")


def known_submissions(spark: SparkSession, stored: DataFrame, collection: str) -> DataFrame:
    """The adsh of every stored submission, those that earlier loads added to `collection` included."""
    return stored.select("adsh").unionByName(read_or_empty(spark, collection, "adsh string"))


def load_next(spark: SparkSession, messages: DataFrame, stored: DataFrame, out_dir: str, group: str, as_of: dt.datetime,
              earlier: DataFrame | None = None, until: DataFrame | None = None) -> DataFrame:
    """Load what `group` has not read yet and commit its new positions; returns the outcomes of the messages read.

    Positions come from the loads committed in `out_dir`, and from `earlier`, a
    commit log, if given.  With `until`, also a commit log, only messages before
    its positions are read.  Rows and positions are committed together, so a
    load that stops at any point neither loses messages nor loads them twice.
    """
    journal = Journal(spark, out_dir)
    known = journal.positions() if earlier is None else journal.positions().unionByName(earlier.select(*POSITION_LOG))
    selected = M.resume_selection(messages, known, group)
    if until is not None:
        ends = M.committed_positions(until.filter(F.col("group_id") == group)).drop("group_id")
        selected = (selected.join(F.broadcast(ends), ["topic", "partition"])  # one row for each partition
                    .filter(F.col("offset") < F.col("committed_offset")).drop("committed_offset"))
    held = journal.rows(f"collections/{specs.SUB.collection}", "adsh string").select("adsh")
    load = uuid.uuid4().hex
    read = LoadRun(selected, stored.select("adsh").unionByName(held), as_of).write(out_dir, mode="overwrite", load=load)
    journal.commit(load, group, read.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset")),
                   as_of)
    return read


POSITION_LOG = ("group_id", "topic", "partition", "committed_offset", "committed_at")


def resume_group(spark: SparkSession, messages: DataFrame, offsets: DataFrame, stored: DataFrame, out_dir: str,
                 group: str, as_of: dt.datetime) -> DataFrame:
    """Load what a consumer group has not committed yet; returns the messages it read."""
    return load_next(spark, messages, stored, f"{out_dir}/load", group, as_of, earlier=offsets).select(*M.MESSAGE_ID)


def load_report(spark: SparkSession, stored: DataFrame, out_dir: str) -> DataFrame:
    """For every committed load and collection: messages by outcome, and the rows held before and after it."""
    journal = Journal(spark, out_dir)
    loads = spark.createDataFrame([(n, load, t, c) for load, n in journal.loads().items()
                                   for t, c in specs.COLLECTION_OF_TOPIC.items()],
                                  "run int, load string, topic string, collection string")
    outcomes = journal.rows("outcomes", "topic string, partition int, offset long, outcome string")
    counts = outcomes.groupBy("load", "topic").agg(
        F.count("*").alias("messages"), F.count_if(F.col("outcome") == "duplicate").alias("duplicates"),
        F.count_if(F.col("outcome") == "dead_letter").alias("dead_letters"))
    rows = [journal.rows(f"collections/{c}", "created_at timestamp").groupBy("load").agg(F.count("*").alias("inserted"))
            .withColumn("collection", F.lit(c)) for c in specs.COLLECTION_OF_TOPIC.values()]
    first = F.when(F.col("collection") == specs.SUB.collection, F.lit(stored.count())).otherwise(0)
    after = first + F.sum("inserted").over(Window.partitionBy("collection").orderBy("run"))
    return (loads.join(counts, ["load", "topic"], "left").join(union_all(rows), ["load", "collection"], "left")
            .na.fill(0, ["messages", "duplicates", "dead_letters", "inserted"]).withColumn("after", after)
            .select("run", "collection", "messages", (F.col("after") - F.col("inserted")).alias("before"), "inserted",
                    "duplicates", "dead_letters", "after"))


def replay(spark: SparkSession, messages: DataFrame, topics: list[str], from_ts: dt.datetime, out_dir: str,
           as_of: dt.datetime) -> DataFrame:
    """Reprocess chosen topics from a time into a fresh load kept apart from the regular one."""
    wanted = [t for t in dict.fromkeys(topics) if t in specs.MAPPED_TOPICS]
    selected = M.replay_selection(M.distinct_messages(messages), wanted, from_ts)
    empty = spark.createDataFrame([], "adsh string")
    return LoadRun(selected, empty, as_of).write(f"{out_dir}/replay", mode="overwrite")


def load_topics(spark: SparkSession, messages: DataFrame, stored: DataFrame, topics: list[str], out_dir: str,
                as_of: dt.datetime) -> DataFrame:
    """Load only the requested mapped topics, adding to their collections; unknown names are dropped."""
    wanted = [t for t in dict.fromkeys(topics) if t in specs.MAPPED_TOPICS]
    selected = messages.filter(F.col("topic").isin(*wanted)) if wanted else messages.limit(0)
    run = LoadRun(selected, known_submissions(spark, stored, f"{out_dir}/collections/{specs.SUB.collection}"), as_of)
    if not wanted:
        return run.outcomes
    return run.write(out_dir, collections=[specs.COLLECTION_OF_TOPIC[t] for t in wanted])


def _write_num_collection(spark: SparkSession, run: LoadRun, out_dir: str) -> DataFrame:
    path = f"{out_dir}/{specs.NUM.collection}"
    sinks.write_collection(run.collection(specs.NUM.collection), path, specs.NUM.lookup)
    return spark.read.parquet(path)


def lookup_numbers_by_adsh(spark: SparkSession, run: LoadRun, out_dir: str, adsh: str | None) -> DataFrame:
    """All loaded numbers of one filing.  Without an adsh, the filing with the most numbers."""
    num = _write_num_collection(spark, run, out_dir)
    if adsh is None:
        top = (num.filter(F.col("adsh").isNotNull()).groupBy("adsh").count()
               .orderBy(F.col("count").desc(), F.col("adsh")).limit(1).collect())
        adsh = top[0]["adsh"] if top else ""
    return num.filter(F.col("adsh") == F.lit(adsh)).select(
        "kafka_metadata", "tag", "version", "ddate", "qtrs", "uom", "value")


def lookup_numbers_by_date(spark: SparkSession, run: LoadRun, out_dir: str, from_date: dt.date,
                           to_date: dt.date) -> DataFrame:
    """Loaded numbers whose data date lies in [from_date, to_date]."""
    num = _write_num_collection(spark, run, out_dir)
    return num.filter(F.col("ddate").between(F.lit(from_date), F.lit(to_date))).select(
        "kafka_metadata", "adsh", "tag", "version", "ddate", "value")


def lookup_submissions_by_cik(collection: DataFrame, cik: int | None) -> DataFrame:
    """One filer's submissions.  Without a cik, the filer with the most submissions."""
    if cik is None:
        top = (collection.filter(F.col("cik").isNotNull()).groupBy("cik").count()
               .orderBy(F.col("count").desc(), F.col("cik")).limit(1).collect())
        cik = top[0]["cik"] if top else -1
    return collection.filter(F.col("cik") == F.lit(cik)).select("adsh", "name", "form", "period", "filed", "source")


def daily_run(spark: SparkSession, expected: DataFrame, files: DataFrame, log_records: DataFrame,
              run_date: dt.date | None, as_of: dt.datetime, lookback: dt.timedelta, out_dir: str) -> DataFrame:
    """Input check, publish, freshness and validation; the first failed stage stops the rest.

    Without a run_date, the latest date in the expected-files list is run.
    """
    if run_date is None:
        run_date = expected.agg(F.max("run_date")).first()[0]
    wanted = expected.filter(F.col("run_date") == F.lit(run_date)).select("path").distinct()

    def input_ok() -> bool:
        if wanted.limit(1).count() == 0:
            return False
        arrived = files.filter(F.col("length") > 0).select("path")
        return wanted.join(arrived, "path", "left_anti").limit(1).count() == 0

    def publish_ok() -> bool:
        summary = publish_files(spark, files.join(wanted, "path", "left_semi"), f"{out_dir}/publish")
        return summary.filter("ok").limit(1).count() > 0

    def fresh_ok() -> bool:
        return bool(logs.freshness_check(log_records, as_of, lookback).first()["fresh"])

    def valid_ok() -> bool:
        return bool(logs.validation_gate(log_records).first()["passed"])

    stages = [("input", input_ok), ("publish", publish_ok), ("fresh", fresh_ok), ("valid", valid_ok)]
    rows, failed = [], False
    for i, (name, check) in enumerate(stages, start=1):
        verdict = None if failed else check()
        failed = failed or verdict is False
        rows.append((name, i, verdict))
    return spark.createDataFrame(rows, "stage string, ordinal int, passed boolean")


class RunFailed(RuntimeError):
    """A stage of the daily run did not pass."""


def require_passed(verdicts: DataFrame) -> None:
    """Fail the caller if any stage of a daily run failed, naming it."""
    failed = verdicts.filter("passed = false").select("stage").first()
    if failed:
        raise RunFailed(f"the daily run failed at its stage '{failed.stage}'")
