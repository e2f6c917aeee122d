"""Facts, statements, traces and layouts against plain-Python readings of their rules over the landed tables."""

import collections
import datetime as dt
import json
import math
import re

import pytest

from ledgerline.operators import facts
from ledgerline.plans import queries as Q


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def typed(spark, base):
    run = Q._run(spark, base, staged=True)
    return {name: [r.asDict() for r in run.typed_with_time(name).collect()] for name in ("num", "sub", "pre")}


def rows(df):
    return [r.asDict() for r in df.collect()]


def arrival(r):
    return r["modification_time"], r["path"], r["line_no"]


def same(value):
    return "nan" if isinstance(value, float) and math.isnan(value) else value


@pytest.fixture(scope="module")
def firsts(typed):
    found = {}
    for r in sorted(typed["sub"], key=arrival):
        if r["adsh"] is not None:
            found.setdefault(r["adsh"], r)
    return found


@pytest.fixture(scope="module")
def reported(typed, firsts):
    found = collections.defaultdict(list)
    for r in sorted(typed["num"], key=arrival):
        cik = firsts.get(r["adsh"], {}).get("cik")
        if cik is not None and r["value"] is not None:
            found[tuple((r | {"cik": cik})[c] for c in facts.FACT)].append(r)
    return found


def test_restated_facts(spark, base, reported):
    expected = {}
    for key, own in reported.items():
        values = {same(r["value"]) for r in own}
        if len(values) > 1:
            expected[key] = (len(values), len({r["adsh"] for r in own}), same(own[0]["value"]), same(own[-1]["value"]))
    got = rows(Q.restated_facts(spark, base))
    assert len(got) == len(expected)
    assert {tuple(r[c] for c in facts.FACT): (r["distinct_values"], r["filings"], same(r["first_value"]), same(r["last_value"]))
            for r in got} == expected


def valid_day(text):
    try:
        return dt.datetime.strptime(text or "", "%Y%m%d").date() if len(text or "") == 8 else None
    except ValueError:
        return None


@pytest.fixture(scope="module")
def latest(reported):
    found = {}
    for key, own in reported.items():
        r = dict(zip(facts.FACT, key))
        day = valid_day(r["ddate"])
        if day and math.isfinite(own[-1]["value"]):
            found[tuple(r[c] for c in facts.SERIES), day] = own[-1]["value"]
    return found


def test_yearly_changes(spark, base, latest):
    expected = {}
    for (series, day), value in latest.items():
        if (day.month, day.day) != (2, 29) and (before := latest.get((series, day.replace(year=day.year - 1)))) is not None:
            expected[series, day] = (value, before, value - before, 100 * (value - before) / abs(before) if before else None)
    got = rows(Q.yearly_changes(spark, base))
    assert len(got) == len(expected)
    assert {(tuple(r[c] for c in facts.SERIES), r["ddate"]): (r["value"], r["previous"], r["change"], r["change_pct"])
            for r in got} == expected


def single_quarters(periods):
    """(series, day) -> (value, quarters) from {(series, qtrs, day): value}; a series ends with its unit."""
    found = {}
    for series, n, day in sorted(periods, key=lambda k: k[1] or 0):
        if n == 1:
            found[series, day] = periods[series, n, day], 1
        elif n in (2, 3, 4) and (series, day) not in found and re.fullmatch("[A-Z]{3}", series[-1] or ""):
            if (day + dt.timedelta(1)).day == 1:
                months = day.year * 12 + day.month - 3
                before = dt.date(months // 12, months % 12 + 1, 1) - dt.timedelta(1)
                if (series, n - 1, before) in periods:
                    found[series, day] = periods[series, n, day] - periods[series, n - 1, before], n
    return found


def test_standalone_quarters(spark, base, latest):
    expected = single_quarters({(s[:4] + s[5:], s[4], day): v for (s, day), v in latest.items()})
    got = rows(Q.standalone_quarters(spark, base))
    assert len(got) == len(expected) > 0
    assert {(tuple(r[c] for c in facts.QUARTERLY), r["quarter_end"]): (r["value"], r["from_qtrs"]) for r in got} == expected


def test_quarters_worked_out_from_longer_periods(spark):
    at = dt.datetime(2024, 1, 1)
    sub = spark.createDataFrame([(at, "f", 1, "a", 7, "n", "10-K")],
                                "modification_time timestamp, path string, line_no int, adsh string, cik int, name string, form string")

    def quarters(*reported):
        num = spark.createDataFrame([(at, "f", i, "a", "t", "v", None, day, n, uom, float(value))
                                     for i, (day, n, uom, value) in enumerate(reported)],
                                    "modification_time timestamp, path string, line_no int, adsh string, tag string, "
                                    "version string, coreg string, ddate string, qtrs int, uom string, value double")
        return {(str(r["quarter_end"]), r["uom"]): (r["value"], r["from_qtrs"]) for r in rows(facts.standalone_quarters(num, sub))}

    year = [("20230331", 1, 10), ("20230630", 2, 30), ("20230930", 3, 60), ("20231231", 4, 100)]
    assert quarters(*[(d, n, "USD", v) for d, n, v in year]) == {
        ("2023-03-31", "USD"): (10, 1), ("2023-06-30", "USD"): (20, 2), ("2023-09-30", "USD"): (30, 3), ("2023-12-31", "USD"): (40, 4)}
    assert quarters(*[(d, n, "shares", v) for d, n, v in year]) == {("2023-03-31", "shares"): (10, 1)}
    # The end of February stands three months after the end of November; the 28th does not in a leap year.
    assert quarters(("20231130", 1, "USD", 1), ("20240229", 2, "USD", 5), ("20240228", 2, "USD", 9)) == {
        ("2023-11-30", "USD"): (1, 1), ("2024-02-29", "USD"): (4, 2)}
    # A reported quarter counts before any difference, and the shortest period before longer ones.
    assert quarters(("20230331", 1, "USD", 1), ("20230331", 2, "USD", 2), ("20230630", 2, "USD", 5), ("20230630", 3, "USD", 9),
                    ("20230630", 1, "EUR", 3), ("20230331", 1, "EUR", 1), ("20230630", 2, "EUR", 9)) == {
        ("2023-03-31", "USD"): (1, 1), ("2023-06-30", "USD"): (4, 2), ("2023-03-31", "EUR"): (1, 1), ("2023-06-30", "EUR"): (3, 1)}


def test_financial_statements(spark, base, typed, firsts):
    found = collections.defaultdict(set)
    for r in typed["num"]:
        if None not in (r["adsh"], r["tag"], r["version"]):
            found[r["adsh"], r["tag"], r["version"]].add(tuple(same(r[c]) for c in facts.REPORTED))
    expected = collections.Counter()
    for r in typed["pre"]:
        sub = firsts.get(r["adsh"], {})
        for f in found.get((r["adsh"], r["tag"], r["version"]), [(None,) * 5]):
            expected[(r["path"], r["line_no"], r["adsh"], sub.get("name"), sub.get("form"), r["plabel"], r["inpth"], *f)] += 1
    got = collections.Counter((r["path"], r["line_no"], r["adsh"], r["name"], r["form"], r["plabel"], r["inpth"],
                               *[same(r[c]) for c in facts.REPORTED]) for r in rows(Q.financial_statements(spark, base)))
    assert got == expected


def test_filing_trace(spark, base, typed):
    sub, num = rows(Q.normalize_sub(spark, base)), rows(Q.normalize_num(spark, base))
    stored = {r["adsh"] for r in rows(spark.read.parquet(f"{base}/stored_submissions.parquet").select("adsh"))}
    position = {}
    for r in sorted(rows(spark.read.parquet(f"{base}/consumer_offsets.parquet")), key=lambda r: (r["committed_at"], r["committed_offset"])):
        if r["group_id"] == "filing-loader":
            position[r["topic"], r["partition"]] = r["committed_offset"]
    landed, published = {r["adsh"] for r in typed["sub"]}, {r["adsh"] for r in sub}
    consumed = {r["adsh"] for r in sub if r["kafka_metadata"]["offset"]
                < position.get(("submission_info", r["kafka_metadata"]["partition"]), -1)}
    in_files = collections.Counter(r["adsh"] for r in typed["num"])
    in_topic = collections.Counter(r["adsh"] for r in num)
    expected = {a: (a in landed, a in published, a in consumed, a in stored,
                    "stored" if a in stored else "lost" if a in consumed else "waiting" if a in published else "unpublished",
                    in_files[a], in_topic[a]) for a in (landed | published | stored) - {None}}
    got = rows(Q.filing_trace(spark, base))
    assert len(got) == len(expected)
    assert {r["adsh"]: tuple(r.values())[1:] for r in got} == expected


def test_schema_drift(spark, base):
    names = {bool: "boolean", str: "string", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}
    messages = {(r["topic"], r["partition"], r["offset"]): r for r in rows(spark.read.parquet(f"{base}/filing_messages.parquet"))}
    total, found = collections.Counter(), collections.defaultdict(list)
    for r in messages.values():
        try:
            value = json.loads(bytes(r["value"]).decode())
        except (TypeError, ValueError):
            continue
        if isinstance(value, dict):
            total[r["topic"]] += 1
            for field, v in value.items():
                found[r["topic"], field, names[type(v)]].append(r["timestamp"])
    got = rows(Q.schema_drift(spark, base))
    assert {(r["topic"], r["field"], r["type"]): (r["messages"], r["first_seen"], r["last_seen"]) for r in got} == {
        k: (len(v), min(v), max(v)) for k, v in found.items()}
    assert all(r["share"] == pytest.approx(r["messages"] / total[r["topic"]]) for r in got)
    declared = {(r["topic"], r["field"]) for r in got if r["declared"]}
    assert ("financial_numbers", "adsh") in declared and not any(t == "readme_info" for t, _ in declared)
