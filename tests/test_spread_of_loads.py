"""Loads of partitions and messages that are much larger than others."""

import datetime as dt
import json
import time

import pytest
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.functions import jsonvalue as J
from ledgerline.operators import messages as M
from ledgerline.sources import sinks
from tests.conftest import UTC, messages


@pytest.fixture
def one_large_partition(spark):
    """Messages of a single partition, which come in four parts; joins don't get small tables for free."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(setting, "-1")
    yield spark.range(0, 400, 1, 4).select(
        F.lit("financial_numbers").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.timestamp_seconds(F.col("id") + 1_700_000_000).alias("timestamp"))
    spark.conf.unset(setting)


def parts(df):
    return df.groupBy(F.spark_partition_id()).count().count()


def test_replay_keeps_a_partition_spread(one_large_partition):
    start = dt.datetime.fromtimestamp(1_700_000_010, UTC)
    chosen = M.replay_selection(one_large_partition, ["financial_numbers"], start)
    assert (chosen.count(), parts(chosen)) == (390, 4)


def test_resume_keeps_a_partition_spread(spark, one_large_partition):
    commits = spark.createDataFrame([("g", "financial_numbers", 0, 10, dt.datetime(2024, 1, 1))],
                                    "group_id string, topic string, partition int, committed_offset long, committed_at timestamp")
    chosen = M.resume_selection(one_large_partition, commits, "g")
    assert (chosen.count(), parts(chosen)) == (390, 4)


def test_a_message_of_many_fields_is_read_once(spark):
    fields = {f"f{i}": i for i in range(20_000)}
    began = time.monotonic()
    record = M.normalize_num(M.decode(messages(spark, [("financial_numbers", 0, 0, "k", json.dumps(fields), 0)])),
                             dt.datetime(2024, 4, 1, tzinfo=UTC)).first()
    assert record.extras == {name: str(value) for name, value in fields.items()}
    assert time.monotonic() - began < 60  # reading the text again for each field takes minutes


def test_only_messages_with_other_fields_than_text_are_read_again(spark):
    values = [{"adsh": "a", "tag": None, "value": 1.50}, {"adsh": "a", "tag": 1}, {"adsh": "a", "more": [1e3]}]
    read = M._written(M.decode(messages(spark, [("financial_numbers", 0, i, "k", json.dumps(v), 0)
                                                for i, v in enumerate(values)])), "financial_numbers", ["value"])
    assert [r.written for r in read.orderBy("offset").collect()] == [
        None, {"adsh": "a", "tag": "1"}, {"adsh": "a", "more": "[1000.0]"}]


def test_the_type_of_a_field_is_worked_out_once(spark):
    decoded = M.decode(messages(spark, [("financial_numbers", 0, 0, "k", '{"adsh":"a","qtrs":4}', 0)])).localCheckpoint()
    plan = M.normalize_num(decoded, dt.datetime(2024, 4, 1, tzinfo=UTC)).drop("extras")
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("schemaOfVariant(") <= len(specs.NUM.names) + 1  # one more for all fields together


@pytest.mark.parametrize("text, status", [
    ('{"a":1}', "ok"), (' {"a":1}\n', "ok"), ('{"a":1},{"b":2}', "not_json"), ('{"a":1}]', "not_json"),
    ('{"a":1} x', "not_json"), ('{"a":1', "not_json"), ("[1]", "not_object"), ("5", "not_object"), ("", "not_json"),
    ('{"a":{"b":[1,{"c":null}]},"a":2}', "ok"), ("{}", "ok")])
def test_one_reading_tells_whole_objects(spark, text, status):
    row = J.decode_frame(spark.createDataFrame([(bytearray(text.encode()),)], "value binary")).first()
    assert (row.status, row.fields is not None) == (status, status == "ok")
    read = spark.createDataFrame([(text,)], "t string").select(J.lone_object(F.col("t")).isNotNull()).first()[0]
    assert read == (status == "ok")


def test_records_are_made_once_for_a_sorted_collection(spark, scratch):
    made = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def key(i):
        made.add(1)
        return str(i % 7)

    sinks.write_collection(spark.range(100).select("id", key("id").alias("adsh")), f"{scratch}/c", ("adsh",))
    assert (made.value, spark.read.parquet(f"{scratch}/c").count()) == (100, 100)
