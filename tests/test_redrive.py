"""Dead letters loaded again: a load with an outage and its redrive end like a load without one."""

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.plans.loading import LoadRun
from ledgerline.sources import catalog, sinks
from ledgerline.streaming import loader
from ledgerline.streaming.redrive import redrive
from tests.conftest import UTC, messages

AS_OF = dt.datetime(2024, 4, 1, tzinfo=UTC)
OUTAGE = (specs.NUM.collection, specs.SUB.collection)


def failing_writer(records, path, lookup=(), mode="overwrite"):
    if any(f"/{name}/" in path for name in OUTAGE):
        raise OSError("outage made up for the test")
    sinks.write_collection(records, path, lookup, mode)


def records(df):
    """All records with their source message, load and message times aside."""
    source = F.concat_ws("/", *[f"kafka_metadata.{c}" for c in M_ID]).alias("source")
    rows = df.select(source, *[c for c in df.columns if c not in ("kafka_metadata", "created_at", "batch_id")])
    return collections.Counter(r[0] for r in rows.select(F.to_json(F.struct("*"))).collect())


M_ID = ("topic", "partition", "offset")


def check(spark, batches, stored, out, remap):
    for number, batch in enumerate(batches):
        loader.load_batch(batch, number, out, stored, AS_OF, write_collection=failing_writer)
    letters = {tuple(r) for r in loader.loaded(spark, out).filter("outcome = 'dead_letter'").select(*M_ID).collect()}
    found = redrive(spark, out, stored, AS_OF, remap).collect()
    everything = batches[0]
    for batch in batches[1:]:
        everything = everything.union(batch)
    whole = LoadRun(everything, stored, AS_OF, remap)
    expected = {tuple(r[c] for c in M_ID): (r.outcome, r.collection) for r in whole.outcomes.collect()}
    assert len(found) == len(letters)
    assert {tuple(r[c] for c in M_ID): (r.outcome, r.collection) for r in found} == {k: expected[k] for k in letters}
    assert {tuple(r[c] for c in M_ID): (r.outcome, r.collection) for r in loader.loaded(spark, out).collect()} == expected
    for name in specs.COLLECTION_OF_TOPIC.values():
        assert records(spark.read.parquet(f"{out}/collections/{name}")) == records(whole.collection(name)), name
    third = redrive(spark, out, stored, AS_OF, remap)
    assert {r.outcome for r in third.collect()} <= {"dead_letter"}
    return found


def test_odd_rows_end_as_without_an_outage(spark, data_dir, scratch):
    base = f"{data_dir}/odd"
    found = check(spark, [catalog.filing_messages(spark, base)], catalog.stored_submissions(spark, base), scratch,
                  {"financial_numbers_v2": specs.NUM.topic})
    assert {"inserted", "dead_letter"} <= {r.outcome for r in found}


def test_first_arrival_wins_over_batches_and_topics(spark, scratch):
    sub = specs.SUB.topic
    first = messages(spark, [(sub, 1, 0, "a", '{"adsh": "a"}', 0), ("subs_v2", 0, 5, "a", '{"adsh": "a"}', 0),
                             (sub, 0, 5, "b", '{"adsh": "b"}', 0), ("subs_v2", 0, 6, "s", '{"adsh": "old"}', 0)])
    second = messages(spark, [(sub, 0, 1, "b", '{"adsh": "b", "name": "\\u00e9\\n\\"x\\""}', 0), (sub, 0, 2, None, None, 0),
                              (sub, 0, 3, None, b"\xff", 0), ("unknown", 0, 0, None, "{}", 0)])
    stored = spark.createDataFrame([("old",)], "adsh string")
    found = {(r.topic, r.partition, r.offset): r.outcome for r in check(spark, [first, second], stored, scratch, {"subs_v2": sub})}
    assert found == {(sub, 1, 0): "duplicate", ("subs_v2", 0, 5): "inserted", (sub, 0, 5): "duplicate",
                     ("subs_v2", 0, 6): "duplicate", (sub, 0, 1): "inserted", (sub, 0, 2): "dead_letter",
                     (sub, 0, 3): "dead_letter", ("unknown", 0, 0): "dead_letter"}


def test_a_stopped_redrive_is_done_again(spark, scratch, monkeypatch):
    stored = spark.createDataFrame([], "adsh string")
    batch = messages(spark, [(specs.SUB.topic, 0, 0, "a", '{"adsh": "a"}', 0)])
    loader.load_batch(batch, 0, scratch, stored, AS_OF, write_collection=failing_writer)
    write = sinks.write_collection

    def stops_after_submissions(found, path, lookup=(), mode="overwrite"):
        if f"/{specs.TAG.collection}/" in path:
            raise OSError("stopped for the test")
        write(found, path, lookup, mode)

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "write_collection", stops_after_submissions)
        with pytest.raises(OSError):
            redrive(spark, scratch, stored, AS_OF)
    assert [r.outcome for r in redrive(spark, scratch, stored, AS_OF).collect()] == ["inserted"]
    assert spark.read.parquet(f"{scratch}/collections/{specs.SUB.collection}").count() == 1
