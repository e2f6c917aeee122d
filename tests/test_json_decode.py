import datetime as dt
import math

import pytest

from pyspark.sql import functions as F

from ledgerline.operators import messages as M
from tests.conftest import messages

AS_OF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def test_decode_status(spark):
    rows = [
        ("t", 0, 0, None, '{"b":1,"a":2}', 0),
        ("t", 0, 1, None, '{"a":1} x', 0),
        ("t", 0, 2, None, "{'a':1}", 0),
        ("t", 0, 3, None, "[]", 0),
        ("t", 0, 4, None, "3", 0),
        ("t", 0, 5, None, "null", 0),
        ("t", 0, 6, None, "", 0),
        ("t", 0, 7, None, "{bad", 0),
        ("t", 0, 8, None, bytearray(b"\xff\x41"), 0),
        ("t", 0, 9, None, None, 0),
        ("t", 0, 10, None, '{"a":NaN,"a":Infinity}', 0),
        ("t", 0, 11, None, ' {"x":"y"}\n', 0),
        ("t", 0, 12, None, '{"a":1}{"b":2}', 0),
        ("t", 0, 13, None, "{}", 0),
    ]
    got = {r["offset"]: (r["status"], r["field_names"]) for r in M.decode_messages(messages(spark, rows)).collect()}
    assert got[0] == ("ok", ["a", "b"])
    assert [got[i][0] for i in range(1, 10)] == ["not_json", "not_json", "not_object", "not_object", "not_object",
                                                  "not_json", "not_json", "not_utf8", "null_value"]
    assert got[10] == ("ok", ["a"]) and got[11] == ("ok", ["x"]) and got[12][0] == "not_json"
    assert got[13] == ("ok", [])


def test_copies_are_one_message(spark):
    rows = [("t", 1, 5, "k", '{"a":1}', 0)] * 3
    assert M.decode_messages(messages(spark, rows)).count() == 1


def _num(spark, body):
    rows = [("financial_numbers", 0, i, "A", b, 0) for i, b in enumerate(body)]
    return M.normalize_num(M.decode(messages(spark, rows)), AS_OF).orderBy("kafka_metadata.offset").collect()


def test_normalize_num_rules(spark):
    got = _num(spark, [
        '{"adsh":"A","qtrs":"4","value":"1e3","ddate":"20161231"}',
        '{"qtrs":"x","value":"n/a","ddate":"20160230"}',
        '{"qtrs":"3.9","value":NaN}',
        '{"qtrs":3.9,"value":true}',
        '{"value":"","ddate":20161231}',
        '{"qtrs":"", "extra":5, "note":"n", "created_at":"x"}',
        '{"qtrs":true,"value":false}',
        '{"qtrs":3000000000,"coreg":7}',
    ])
    assert [r["qtrs"] for r in got] == [4, 0, 0, 3, None, None, 1, 0]
    v = [r["value"] for r in got]
    assert v[0] == 1000.0 and v[1] is None and v[2] != v[2] and v[3] == 1.0 and v[4] is None and v[6] is None
    assert [r["ddate"] for r in got][:2] == [dt.date(2016, 12, 31), None] and got[4]["ddate"] is None
    assert got[5]["extras"] == {"extra": "5", "note": "n"}
    assert got[7]["coreg"] == "7"
    assert got[0]["created_at"].replace(tzinfo=None) == AS_OF.replace(tzinfo=None)
    assert got[0]["kafka_metadata"]["topic"] == "financial_numbers"


def test_normalize_pre_and_flags(spark):
    body = ['{"report":"x","line":"2.0","inpth":"1"}', '{"report":2.0,"line":true,"inpth":"0"}',
            '{"report":" 7 ","inpth":true}', '{"inpth":1}', '{"inpth":""}', '{"inpth":"true"}']
    rows = [("presentation_links", 0, i, "A", b, 0) for i, b in enumerate(body)]
    got = M.normalize_pre(M.decode(messages(spark, rows)), AS_OF).orderBy("kafka_metadata.offset").collect()
    assert [r["report"] for r in got] == [None, 2, 7, None, None, None]
    assert [r["line"] for r in got] == [None, 1, None, None, None, None]
    assert [r["inpth"] for r in got] == [True, False, True, False, None, False]


def test_normalize_sub_rules(spark):
    body = ['{"adsh":"A","cik":42,"sic":"42","fy":"2023","accepted":"20160201160500","wksi":"1","prevrpt":true,'
            '"period":"20231231"}',
            '{"adsh":"B","cik":4.0,"accepted":"2016-02-01 16:05:00.0","prevrpt":"1","detail":1}',
            '{"adsh":"C","cik":3000000000,"accepted":"2016"}']
    rows = [("submission_info", 0, i, "A", b, 0) for i, b in enumerate(body)]
    got = M.normalize_sub(M.decode(messages(spark, rows)), AS_OF).orderBy("offset").collect()
    assert [r["cik"] for r in got] == [42, None, None]
    assert got[0]["sic"] is None and got[0]["fy"] == 2023 and got[0]["wksi"] is True
    assert [r["accepted"] for r in got] == [dt.date(2016, 2, 1), dt.date(2016, 2, 1), None]
    assert [r["prevrpt"] for r in got] == [True, None, None]
    assert got[1]["detail"] is False and got[0]["period"] == dt.date(2023, 12, 31)


def test_readme_passthrough_drops_lineage_names(spark):
    import json

    rows = [("readme_info", 0, 0, None, '{"doc":"x","created_at":1,"n":[1,2]}', 0)]
    got = M.readme_passthrough(M.decode(messages(spark, rows)), AS_OF).collect()
    assert json.loads(got[0]["payload"]) == {"doc": "x", "n": [1, 2]}


def test_dead_letters(spark):
    rows = [("financial_numbers", 0, 0, "A", "{bad", 0), ("other", 1, 0, None, '{"a":1}', 0),
            ("tag_info", 0, 1, None, bytearray(b"\xff\x41"), 0), ("tag_info", 0, 2, None, None, 0),
            ("tag_info", 0, 3, None, '{"tag":"x"}', 0)]
    got = {(r["original_topic"], r["offset"]): r for r in M.dead_letters(M.decode(messages(spark, rows)), AS_OF)
           .collect()}
    assert set(got) == {("financial_numbers", 0), ("other", 0), ("tag_info", 1), ("tag_info", 2)}
    assert got[("other", 0)]["error_kind"] == "unknown_topic" and got[("other", 0)]["dlq_topic"] == "other_dlq"
    assert got[("tag_info", 1)]["message_payload"] == "/0E="
    assert got[("tag_info", 2)]["message_payload"] is None
    assert got[("financial_numbers", 0)]["failed_at"] == "2024-04-01T00:00:00.000000"


def _python_status(value):
    """Decode status by Python's json module: NaN/Infinity accepted, last repeated name wins,
    text after the value rejected."""
    import json

    if value is None:
        return "null_value", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    return "ok", sorted(obj)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_python_json(spark, data_dir, folder):
    from ledgerline.sources import catalog

    msgs = catalog.filing_messages(spark, f"{data_dir}/{folder}")
    want = {}
    for r in msgs.select("topic", "partition", "offset", "value").toLocalIterator():
        want[(r["topic"], r["partition"], r["offset"])] = _python_status(r["value"])
    got = {(r["topic"], r["partition"], r["offset"]): (r["status"], r["field_names"])
           for r in M.decode_messages(msgs).collect()}
    assert got == want


def _qtrs(v, present):
    if not present or v is None or v == "":
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and (math.isnan(v) or math.isinf(v)):
            return 0
        t = math.trunc(v)
        return t if -2**31 <= t < 2**31 else 0
    if isinstance(v, str):
        s = v.strip()
        if s and (s.isascii() and (s.lstrip("+-").isdigit() and len(s) - len(s.lstrip("+-")) <= 1)):
            t = int(s)
            return t if -2**31 <= t < 2**31 else 0
    return 0


def _value(v, present):
    from tests.brute import NUMBER

    if not present or v is None or v == "":
        return None
    if isinstance(v, bool):
        return 1.0 if v else None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUMBER.match(v.strip()):
        return float(v.strip())
    return None


def _ddate(v):
    import re

    if isinstance(v, str) and re.fullmatch(r"[0-9]{8}", v) and v[:4] != "0000":
        try:
            return dt.date(int(v[:4]), int(v[4:6]), int(v[6:]))
        except ValueError:
            return None
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_normalize_num_matches_brute_force(spark, data_dir, folder):
    import json

    from ledgerline.sources import catalog

    msgs = catalog.filing_messages(spark, f"{data_dir}/{folder}").filter("topic = 'financial_numbers'")
    want = {}
    for r in msgs.toLocalIterator():
        status, _ = _python_status(r["value"])
        if status != "ok":
            continue
        obj = json.loads(bytes(r["value"]).decode("utf-8"))
        want[(r["partition"], r["offset"])] = (_qtrs(obj.get("qtrs"), "qtrs" in obj),
                                               _value(obj.get("value"), "value" in obj), _ddate(obj.get("ddate")),
                                               obj.get("adsh") if isinstance(obj.get("adsh"), str) else None)
    got = {}
    for r in M.normalize_num(M.decode(msgs), AS_OF).collect():
        a = r["adsh"] if r["adsh"] is None or not r["adsh"].startswith(("{", "[")) else None
        got[(r["kafka_metadata"]["partition"], r["kafka_metadata"]["offset"])] = (r["qtrs"], r["value"], r["ddate"], a)
    assert set(got) == set(want)
    for k, (q, v, d, a) in want.items():
        gq, gv, gd, ga = got[k]
        assert gq == q and gd == d, (k, got[k], want[k])
        assert (gv is None and v is None) or (gv != gv and v != v) or gv == v, (k, got[k], want[k])
        if a is not None:
            assert ga == a


@pytest.mark.parametrize("written", ["2.0", "1e3", "-0", "1E-2", "12345678901234567890.10", '{"a":1.0,"b":["x 1.0\\"2",2.50]}', "true"])
def test_other_values_in_text_columns_stay_as_written(spark, written):
    value = f'{{"adsh": {written}, "tag": "3.0", "more": {written}, "none": null, "footnote": null}}'
    decoded = M.decode(messages(spark, [("financial_numbers", 0, 0, "k", value, 0)]))
    row = M.normalize_num(decoded, dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)).first()
    assert (row.adsh, row.tag, row.footnote, row.extras) == (written, "3.0", None, {"more": written, "none": "null"})
