"""The history of filers' master data against a plain reading of its rules, for any order of loads."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.operators.runs import number_runs
from ledgerline.plans import queries as Q
from ledgerline.plans.filers import MASTER, FilerHistory
from tests.conftest import envelopes


def expected_versions(typed):
    rows = []
    for r in typed:
        try:
            filed = dt.datetime.strptime(r["filed"] or "", "%Y%m%d").date() if len(r["filed"] or "") == 8 else None
        except ValueError:
            filed = None
        if filed and r["cik"] is not None:
            rows.append((r["cik"], filed, r["modification_time"], r["path"], r["line_no"], r))
    out = []
    for cik, own in itertools.groupby(sorted(rows, key=lambda x: x[:5]), key=lambda x: x[0]):
        versions = [(values, list(same)) for values, same in itertools.groupby(own, key=lambda x: tuple(x[5][c] for c in MASTER))]
        starts = [same[0][1] for _, same in versions] + [None]
        out += [(cik, i + 1, *values, starts[i], starts[i + 1], len({x[5]["adsh"] for x in same} - {None}))
                for i, (values, same) in enumerate(versions)]
    return sorted(out, key=lambda v: v[:2])


def got(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda v: v[:2])


@pytest.mark.parametrize("base", ["sf0.001", "odd"])
def test_history_of_all_files(spark, data_dir, scratch, base):
    base = f"{data_dir}/{base}"
    typed = [r.asDict() for r in Q._run(spark, base).typed_with_time("sub").collect()]
    assert got(Q.filer_history(spark, base, scratch)) == expected_versions(typed) != []


def sub_file(*submissions):
    lines = ["\t".join(specs.SUB.names)]
    for values in submissions:
        lines.append("\t".join(str(values.get(c, "")) for c in specs.SUB.names))
    return {"sub.txt": "\n".join(lines)}


def test_files_taken_in_any_order(spark, scratch):
    a = {"cik": 1, "name": "A", "sic": 10}
    files = envelopes(spark, [
        ("1.json", sub_file(a | {"adsh": "x", "filed": "20230105"}, a | {"adsh": "x", "filed": "20230105"},
                            {"cik": 2, "name": "Other", "adsh": "o", "filed": "20230101"}, a | {"adsh": "bad", "filed": "20230230"})),
        ("2.json", sub_file(a | {"adsh": "y", "filed": "20230301"}, {"name": "no filer", "adsh": "z", "filed": "20230301"})),
        ("3.json", sub_file(a | {"adsh": "v", "name": "B", "filed": "20230201"}, a | {"adsh": "w", "filed": "20230201"})),
        ("4.json", "{broken")]).cache()
    day = dt.date
    expected = [
        (1, 1, "A", 10, None, None, None, None, None, day(2023, 1, 5), day(2023, 2, 1), 1),
        (1, 2, "B", 10, None, None, None, None, None, day(2023, 2, 1), day(2023, 2, 1), 1),
        (1, 3, "A", 10, None, None, None, None, None, day(2023, 2, 1), None, 2),
        (2, 1, "Other", None, None, None, None, None, None, day(2023, 1, 1), None, 1)]
    for i, loads in enumerate([["1234"], ["2", "34", "1"], ["3", "123"]]):
        history = FilerHistory(spark, f"{scratch}/{i}")
        for names in loads:
            history.take_in(files.filter(F.col("path").isin([f"{n}.json" for n in names])))
        assert got(history.versions()) == expected
    before = history.journal.rows("submissions", "cik int").count()
    history.take_in(files)
    assert history.journal.rows("submissions", "cik int").count() == before
    assert got(history.versions()) == expected


def test_a_load_that_stops_before_its_commit_changes_nothing(spark, scratch, monkeypatch):
    history = FilerHistory(spark, scratch)
    first, second = (envelopes(spark, [(f"{n}.json", sub_file({"cik": 1, "name": n, "adsh": n, "filed": "20230105"}))]) for n in "ab")
    history.take_in(first)
    with monkeypatch.context() as patch:
        patch.setattr(history.journal, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            history.take_in(second)
    assert [r.name for r in history.versions().collect()] == ["a"]
    history.take_in(second)
    assert sorted(r.name for r in history.versions().collect()) == ["a", "b"]


@pytest.mark.parametrize("width", [1, 3, 100])
def test_runs_do_not_depend_on_the_blocks(spark, width):
    values = [5, 5, None, None, 5, 6, 6, 6, 5, 5, 5, None]
    rows = spark.createDataFrame([("k", i // width, i, v) for i, v in enumerate(values)] + [("l", 0, 0, 5)],
                                 "key string, block int, place int, value int")
    runs = number_runs(rows, ["key"], ["block"], ["place"], ["value"], lambda before, row: ~before.eqNullSafe(row))
    assert [r.run for r in runs.filter("key = 'k'").orderBy("place").collect()] == [1, 1, 2, 2, 3, 4, 4, 4, 5, 5, 5, 6]
    assert [r.run for r in runs.filter("key = 'l'").collect()] == [1]
