"""Loads that add to stored collections: atomic, in any grouping, and never twice."""

import collections
import datetime as dt
import itertools
import json

import pytest
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.plans import jobs
from ledgerline.plans import queries as Q
from ledgerline.sources.journal import Journal
from ledgerline.streaming import loader
from tests.conftest import UTC, messages

AS_OF = dt.datetime(2024, 4, 1, tzinfo=UTC)
SUB = f"collections/{specs.SUB.collection}"


def submission(adsh, partition, offset):
    return specs.SUB.topic, partition, offset, adsh, json.dumps({"adsh": adsh}), offset


@pytest.mark.parametrize("base", ["sf0.001", "odd"])
def test_two_runs_hold_every_message_once(spark, data_dir, scratch, base):
    base = f"{data_dir}/{base}"
    got = {(r["run"], r["collection"]): r.asDict() for r in Q.successive_loads(spark, base, out_dir=scratch).collect()}
    position = {}
    for r in sorted(spark.read.parquet(f"{base}/consumer_offsets.parquet").collect(), key=lambda r: (r.committed_at, r.committed_offset)):
        if r.group_id == "filing-loader":
            position[r.topic, r.partition] = r.committed_offset
    decoded = {(r.topic, r.partition, r.offset): r.status for r in Q.decode_messages(spark, base).collect()}
    adsh = {(r.kafka_metadata.partition, r.kafka_metadata.offset): r.adsh for r in Q.normalize_sub(spark, base).collect()}
    held = {r.adsh for r in spark.read.parquet(f"{base}/stored_submissions.parquet").select("adsh").collect()}
    rows = collections.Counter({specs.SUB.collection: spark.read.parquet(f"{base}/stored_submissions.parquet").count()})
    expected = {}
    for run in (1, 2):
        for topic, name in specs.COLLECTION_OF_TOPIC.items():
            own = sorted(k for k in decoded if k[0] == topic and (k[2] < position.get(k[:2], 0)) == (run == 1))
            dead = sum(decoded[k] != "ok" for k in own)
            repeated = 0
            for k in own if topic == specs.SUB.topic else ():
                if decoded[k] == "ok":
                    repeated += adsh[k[1:]] in held
                    held.add(adsh[k[1:]])
            new = len(own) - dead - repeated
            expected[run, name] = {"run": run, "collection": name, "messages": len(own), "before": rows[name], "inserted": new,
                                   "duplicates": repeated, "dead_letters": dead, "after": rows[name] + new}
            rows[name] += new
    assert got == expected
    third = jobs.load_next(spark, spark.read.parquet(f"{base}/filing_messages.parquet"),
                           spark.read.parquet(f"{base}/stored_submissions.parquet"), scratch, "filing-loader", AS_OF)
    assert third.count() == 0


def test_a_load_that_stops_before_its_commit_leaves_nothing(spark, scratch, monkeypatch):
    stored = spark.createDataFrame([("old",)], "adsh string")
    first = messages(spark, [submission("a", 0, 0), submission("old", 1, 0), submission(None, 1, 1)])
    with monkeypatch.context() as patch:
        patch.setattr(Journal, "commit", lambda *args: (_ for _ in ()).throw(OSError("stopped for the test")))
        with pytest.raises(OSError):
            jobs.load_next(spark, first, stored, scratch, "g", AS_OF)
    assert jobs.load_next(spark, first, stored, scratch, "g", AS_OF).count() == 3
    later = first.union(messages(spark, [submission("a", 0, 1), submission("b", 0, 2), submission(None, 0, 3)]))
    outcomes = jobs.load_next(spark, later, stored, scratch, "g", AS_OF)
    assert {r.offset: r.outcome for r in outcomes.collect()} == {1: "duplicate", 2: "inserted", 3: "duplicate"}
    held = Journal(spark, scratch).rows(SUB, "adsh string")
    assert sorted(str(r.adsh) for r in held.collect()) == ["None", "a", "b"]


def test_a_repeated_load_of_topics_inserts_no_submission_twice(spark, scratch):
    stored = spark.createDataFrame([], "adsh string")
    for offset in (0, 5):
        jobs.load_topics(spark, messages(spark, [submission("a", 0, offset)]), stored, [specs.SUB.topic], scratch, AS_OF)
    assert spark.read.parquet(f"{scratch}/{SUB}").count() == 1


def test_outcomes_do_not_depend_on_batches(spark, tmp_path):
    rows = [submission("a", 1, 0), submission("a", 0, 7), submission("a", 0, 9), submission(None, 1, 1), submission(None, 0, 8),
            submission("old", 0, 1)]
    stored = spark.createDataFrame([("old",)], "adsh string")
    found = []
    for n, groups in enumerate([[rows], [[r] for r in rows], [[r] for r in reversed(rows)], [rows[3:], rows[:3], rows[:1]]]):
        out = f"{tmp_path}/{n}"
        for batch_id, group in enumerate(groups):
            loader.load_batch(messages(spark, group), batch_id, out, stored, AS_OF)
        outcomes = sorted((r.partition, r.offset, r.outcome) for r in loader.loaded(spark, out).collect())
        kept = sorted((str(r.adsh), r.partition, r.offset) for r in loader.loaded_submissions(spark, out).select(
            "adsh", F.col("kafka_metadata.partition"), F.col("kafka_metadata.offset")).collect())
        found.append((outcomes, kept))
    assert found[0][1] == [("None", 0, 8), ("a", 0, 7)]
    assert all(a == b for a, b in itertools.pairwise(found))
