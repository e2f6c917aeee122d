import datetime as dt

import pytest
from ledgerline.operators import logs
from ledgerline.plans import jobs

UTC = dt.timezone.utc

# Access-log documents below are made up for the tests.
GOOD = ('{"ip":"10.0.0.1","timestamp":"t","method":"GET","url":"/","protocol":"HTTP/1.1","status":200,'
        '"bytes":5,"current_time":"%s"}')


def frame(spark, docs):
    return spark.createDataFrame([("%024x" % i, d) for i, d in enumerate(docs)], "_id string, doc string")


def test_record_contract(spark):
    docs = [GOOD % "2024-01-01 00:00:00",
            GOOD.replace('"status":200', '"status":"200"') % "x",
            GOOD.replace('"status":200', '"status":"ok"') % "x",
            GOOD.replace('"url":"/",', "") % "x",
            GOOD.replace('"ip":"10.0.0.1"', '"ip":5') % "x",
            GOOD.replace('"bytes":5', '"bytes":5.0') % "x",
            GOOD.replace('"bytes":5', '"bytes":5.5') % "x",
            GOOD.replace('"bytes":5', '"bytes":null') % "x",
            "[1]", "{bad", GOOD.replace("}", ',"extra":1}') % "x"]
    got = [r["errors"] for r in logs.record_contract(frame(spark, docs)).orderBy("_id").collect()]
    assert got == [[], [], ["status"], ["url"], ["ip"], [], ["bytes"], ["bytes"], ["doc"], ["doc"], []]


def test_recent_filter_compares_text(spark):
    as_of = dt.datetime(2024, 3, 1, 12, 10, 0, 500000, tzinfo=UTC)
    docs = [GOOD % "2024-03-01 12:00:00", GOOD % "2024-03-01 11:59:59", GOOD % "2024-03-02 00:00:00",
            GOOD % "2024-03-01T11:00:00Z", '{"current_time": 5}', '{"ip":"x"}']
    got = sorted(r["_id"][-1] for r in logs.recent_filter(frame(spark, docs), as_of).collect())
    assert got == ["0", "2", "3"]
    fresh = logs.freshness_check(frame(spark, docs), as_of).first()
    assert (fresh["recent"], fresh["fresh"]) == (3, True)


def test_validation_gate(spark):
    empty = logs.validation_gate(frame(spark, [])).first()
    assert (empty["checked"], empty["passed"]) == (0, True)
    sixth_bad = ["{bad"] + [GOOD % "x"] * 5
    assert logs.validation_gate(frame(spark, sixth_bad)).first()["passed"] is True
    newest_bad = [GOOD % "x"] * 5 + ["{bad"]
    r = logs.validation_gate(frame(spark, newest_bad)).first()
    assert (r["checked"], r["valid"], r["invalid"], r["passed"]) == (5, 4, 1, False)
    latest = [row["rank"] for row in logs.latest_records(frame(spark, newest_bad)).collect()]
    assert sorted(latest) == [1, 2, 3, 4, 5]


def test_daily_log_check_combines_both_checks(spark):
    as_of = dt.datetime(2024, 3, 1, 12, 10, tzinfo=UTC)
    docs = [GOOD % "2024-03-01 12:05:00"] * 2 + [GOOD % "2024-02-01 00:00:00"] * 4
    r = logs.daily_log_check(frame(spark, docs), as_of).collect()
    assert len(r) == 1
    assert r[0].asDict() == {"recent": 2, "fresh": True, "checked": 5, "valid": 5, "invalid": 0, "passed": True}
    stale = logs.daily_log_check(frame(spark, [GOOD % "2024-02-01 00:00:00", "{bad"]), as_of).first().asDict()
    assert stale == {"recent": 0, "fresh": False, "checked": 2, "valid": 1, "invalid": 1, "passed": False}


def test_documents_are_parsed_in_one_place(spark):
    docs = frame(spark, [GOOD % "2024-01-01 00:00:00"])
    as_of = dt.datetime(2024, 1, 1, 0, 5, tzinfo=UTC)
    for result in (logs.record_contract(docs), logs.recent_filter(docs, as_of)):
        plan = result._jdf.queryExecution().optimizedPlan().toString().splitlines()
        parsing = [line for line in plan if "from_json" in line]
        assert len(parsing) == 1 and "Generate explode" in parsing[0] and parsing[0].count("from_json") <= 6
        assert len(result.collect()) == 1


def test_a_failed_stage_fails_the_run(spark):
    verdicts = spark.createDataFrame([("input", 1, True), ("publish", 2, False), ("fresh", 3, None)],
                                     "stage string, ordinal int, passed boolean")
    with pytest.raises(jobs.RunFailed, match="publish"):
        jobs.require_passed(verdicts)
    jobs.require_passed(verdicts.filter("ordinal = 1"))
