import json
import math

import pytest
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.operators import envelope as E
from ledgerline.operators import tabular as T
from ledgerline.plans.envelopes import EnvelopeRun
from ledgerline.sources import catalog
from tests import brute
from tests.conftest import envelopes

NUM_HEADER = "adsh\ttag\tversion\tcoreg\tddate\tqtrs\tuom\tvalue\tfootnote"

# All filing rows below are made up for the tests.
DIRTY_NUM = "\r\n".join([
    NUM_HEADER,
    "A-1\tAssets\tv1\t\t20161231\t0\tUSD\t1250.50\t",
    "",
    "\t\t",
    "A-1\tShort\tv1\t\t20161231",
    "A-1\tLong\tv1\t\t20161231\t3.9\tUSD\t1e309\tnote\textra1\textra2\textra3",
    "A-1\tInf\tv1\t\t20161231\tinf\tUSD\t1\t",
    "A-1\tHuge\tv1\t\t20161231\t3000000000\tUSD\t1\t",
    '  "quoted\tC:\\new\tv1\t \t20160230\tnan\tUSD\tn/a\t ',
]) + "\r\n"


@pytest.fixture(scope="module")
def run(spark):
    files = envelopes(spark, [
        ("/l/a.json", {"num.txt": DIRTY_NUM, "pre.txt": "adsh\treport\tline\tstmt\tinpth\trfile\ttag\tversion\t"
                       "plabel\tx\tx\nA-1\t7.0\tx\tBS\tmaybe\tH\tAssets\tv1\tTotal\ts1\n",
                       "notes.txt": "a\nb\n", "readme.htm": ""}),
        ("/l/b.json", json.dumps({"num.txt": "adsh\ttag\tversion\tcoreg\tddate\tqtrs\tuom\nB-2\tT\tv\t\t1\t2\tUSD\t9\n",
                                  "tag.txt": 5, "pre.txt": None, "sub.txt": "first", "sub.txt ": "",
                                  "sub.txt": "adsh\tcik\tname\nB-2\t42\tCo\n"}, indent=2)
         .replace('"sub.txt": "adsh', '"sub.txt": "first", "sub.txt": "adsh', 1)),
        ("/l/empty.json", b""),
        ("/l/trunc.json", '{"num.txt": "adsh'),
        ("/l/list.json", "[1, 2]"),
        ("/l/trailing.json", '{"num.txt": "x"} junk'),
        ("/l/hdr.json", {"num.txt": NUM_HEADER + "\n", "pre.txt": "", "tag.txt": "\n\t\n"}),
        ("/l/none.json", {"other.txt": "x"}),
    ])
    return EnvelopeRun(files)


def rows(df, *key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_scan_reports_unreadable_and_kinds(run):
    scan = rows(run.scan, "path", "member")
    for p in ("/l/empty.json", "/l/trunc.json", "/l/list.json", "/l/trailing.json"):
        assert scan[(p, None)]["kind"] == "unreadable"
    assert scan[("/l/b.json", "tag.txt")]["kind"] == "number"
    assert scan[("/l/b.json", "pre.txt")]["kind"] == "null"
    assert scan[("/l/b.json", "sub.txt")]["body"].startswith("adsh\tcik")
    assert "\r\n" in scan[("/l/a.json", "num.txt")]["body"]


def test_route_and_run_summary(run):
    route = rows(run.route, "path", "member")
    assert route[("/l/b.json", "tag.txt")]["status"] == "failed"
    assert route[("/l/b.json", "pre.txt")]["status"] == "failed"
    assert route[("/l/a.json", "sub.txt")]["status"] == "skipped"
    assert route[("/l/a.json", "notes.txt")]["status"] == "ignored"
    assert route[("/l/hdr.json", "pre.txt")]["status"] == "routed"
    summary = rows(run.run_summary, "path")
    assert (summary[("/l/b.json",)]["processed"], summary[("/l/b.json",)]["failed"]) == (2, 2)
    assert summary[("/l/none.json",)]["ok"] is False and summary[("/l/none.json",)]["skipped"] == 4
    assert summary[("/l/empty.json",)] == {"path": "/l/empty.json", "processed": 0, "failed": 0, "skipped": 0,
                                           "ok": False}


def test_member_stats(run):
    stats = rows(E.member_stats(run.parsed), "path", "member")
    assert (stats[("/l/a.json", "notes.txt")]["chars"], stats[("/l/a.json", "notes.txt")]["lines"]) == (4, 3)
    assert stats[("/l/a.json", "readme.htm")]["lines"] == 0


def test_reconcile_binds_by_position(run):
    rec = rows(T.schema_reconcile(run.headers), "path", "member")
    assert rec[("/l/b.json", "num.txt")]["bound"] == specs.NUM.names[:7]
    assert rec[("/l/a.json", "pre.txt")]["bound"] == specs.PRE.names + ["x", "x_2"]
    assert rec[("/l/a.json", "num.txt")]["renamed"] == []
    assert ("/l/hdr.json", "tag.txt") not in rec


def test_ragged_quarantine_and_typed(run):
    ragged = rows(run.ragged, "path", "member", "line_no")
    assert ragged[("/l/a.json", "num.txt", 3)]["repair"] == "padded"
    assert ragged[("/l/a.json", "num.txt", 4)]["repair"] == "cut"
    quarantine = rows(run.quarantine, "path", "member", "line_no")
    assert quarantine[("/l/a.json", "num.txt", 5)]["reason"] == "infinite"
    assert quarantine[("/l/a.json", "num.txt", 6)]["reason"] == "out_of_range"
    assert quarantine[("/l/a.json", "num.txt", 5)]["line"].endswith("\r")
    num = rows(run.typed("num"), "path", "line_no")
    assert num[("/l/a.json", 2)]["value"] == 1250.5 and num[("/l/a.json", 2)]["coreg"] is None
    assert num[("/l/a.json", 4)]["qtrs"] == 3 and math.isinf(num[("/l/a.json", 4)]["value"])
    odd = num[("/l/a.json", 7)]
    assert odd["adsh"] == '"quoted' and odd["tag"] == "C:\\new" and odd["qtrs"] is None and odd["value"] is None
    assert odd["ddate"] == "20160230"
    assert num[("/l/b.json", 2)]["value"] is None and num[("/l/b.json", 2)]["qtrs"] == 2
    pre = rows(run.typed("pre"), "path", "line_no")
    assert pre[("/l/a.json", 2)]["report"] == 7 and pre[("/l/a.json", 2)]["line"] is None
    assert pre[("/l/a.json", 2)]["inpth"] is False


def test_parse_summary_law(run):
    for r in run.parse_summary.collect():
        assert r["total"] == r["parsed"] + r["failed"]
    summary = rows(run.parse_summary, "path", "member")
    assert summary[("/l/a.json", "num.txt")] == {"path": "/l/a.json", "member": "num.txt", "total": 6, "parsed": 4,
                                                 "failed": 2}
    assert summary[("/l/hdr.json", "tag.txt")]["total"] == 0


def test_published_value_round_trips(run):
    msgs = rows(run.messages, "path", "topic", "line_no")
    v = json.loads(msgs[("/l/a.json", "presentation_links", 2)]["value"])
    assert v == {"adsh": "A-1", "report": 7, "stmt": "BS", "inpth": False, "rfile": "H", "tag": "Assets",
                 "version": "v1", "plabel": "Total", "x": "s1"}
    long_line = json.loads(msgs[("/l/a.json", "financial_numbers", 4)]["value"])
    assert "value" not in long_line and long_line["qtrs"] == 3
    assert msgs[("/l/a.json", "financial_numbers", 2)]["key"] == "A-1"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_typed_tables_match_brute_force(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    run = EnvelopeRun(catalog.envelope_files(spark, base))
    for member, table in (("num.txt", "num"), ("pre.txt", "pre"), ("tag.txt", "tag")):
        expected, rejected = {}, set()
        for r in catalog.envelope_files(spark, base).select("path", "content").toLocalIterator():
            m = brute.members(bytes(r["content"]))
            if m is None or not isinstance(m.get(member), str):
                continue
            typed, bad = brute.typed_rows(r["path"], member, m[member])
            expected.update({(r["path"], k): v for k, v in typed.items()})
            rejected.update((r["path"], k) for k in bad)
        got = {(r["path"], r["line_no"]): {k: v for k, v in r.asDict().items() if k not in ("path", "line_no")}
               for r in run.typed(table).collect()}
        assert set(got) == set(expected)
        for key, row in expected.items():
            for col, want in row.items():
                have = got[key][col]
                if isinstance(want, float) and math.isnan(want):
                    assert have != have, (key, col)
                else:
                    assert have == want, (key, col, have, want)
        q = {(r["path"], r["line_no"]) for r in run.quarantine.filter(F.col("member") == member).collect()}
        assert q == rejected


def test_member_above_json_string_cap(spark):
    body = "adsh\ttag\n" + "\n".join(f"A-{i}\tT" for i in range(2_200_000))
    assert len(body) > 20_000_000
    run = EnvelopeRun(envelopes(spark, [("/l/big.json", {"num.txt": body})]))
    scan = run.scan.select("kind", F.length("body").alias("n")).collect()
    assert [(r["kind"], r["n"]) for r in scan] == [("string", len(body))]
    assert run.typed("num").count() == 2_200_000


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_message_parses_back_to_its_row(spark, data_dir, folder):
    from ledgerline.plans import queries as Q

    for r in Q.json_roundtrip(spark, f"{data_dir}/{folder}").collect():
        assert r["round_trips"] == r["messages"], r
    gate = Q.row_count_gate(spark, f"{data_dir}/{folder}").collect()
    assert all(r["typed_rows"] == r["published"] for r in gate)
