"""Matches of custom tags against a comparison of all pairs."""

import datetime as dt
import random

import pytest
import regex

from ledgerline.operators import tags
from ledgerline.operators.tags import custom_tag_matches
from ledgerline.plans import queries as Q

TYPE = ("modification_time timestamp, path string, line_no int, tag string, version string, custom boolean, "
        "tlabel string, doc string")


def expected_matches(rows, k):
    firsts = {}
    for r in sorted(rows, key=lambda r: r[:3]):
        if None not in r[3:5]:
            firsts.setdefault(r[3:5], r)
    words = {key: {w.lower() for text in r[6:] if text for w in regex.findall(r"[\p{L}\p{Nd}]+", text)} for key, r in firsts.items()}
    out = {}
    for key, r in firsts.items():
        if r[5]:
            best = sorted((-len(words[key] & words[s]) / len(words[key] | words[s]), *s) for s, t in firsts.items()
                          if t[5] is False and words[key] & words[s])
            out |= {(*key, i + 1): (*match[1:], -match[0]) for i, match in enumerate(best[:k])}
    return out


def got(df):
    found = df.collect()
    matches = {tuple(r)[:3]: tuple(r)[3:] for r in found}
    assert len(matches) == len(found)
    return matches


@pytest.mark.parametrize("base", ["sf0.001", "odd"])
def test_matches_over_the_landed_files(spark, data_dir, base):
    base = f"{data_dir}/{base}"
    columns = [c.split()[0] for c in TYPE.split(", ")]
    rows = [tuple(r) for r in Q._run(spark, base).typed_with_time("tag").select(*columns).collect()]
    assert got(Q.custom_tag_matches(spark, base)) == expected_matches(rows, 3) != {}


@pytest.mark.parametrize("k", [1, 4])
def test_matches_of_common_and_rare_words(spark, k):
    rng = random.Random(k)
    common, rare = ["the", "of", "other", "Assets"], [f"w{i}" for i in range(40)]

    def text():
        return rng.choice([" ", ", ", "-"]).join(rng.sample(common, rng.randrange(4)) + rng.choices(rare, k=rng.randrange(5)))

    at = dt.datetime(2024, 1, 1)
    rows = [(at, "f", i, f"t{rng.randrange(200)}", rng.choice("uv"), rng.choice([True, False, False, None]), text(), rng.choice([None, text()]))
            for i in range(300)]
    rows += [(at, "g", 0, "Übrige", "x", True, "ÜBRIGE_Erträge 2024", None), (at, "g", 1, "Same", "x", False, "erträge", "Übrige; 2024"),
             (at, "g", 2, "Alone", "x", True, "nothing-shared", ""), (at, "g", 3, None, "x", False, "the", "of"),
             (at, "g", 4, "Silent", "x", True, "--", None)]
    assert got(custom_tag_matches(spark.createDataFrame(rows, TYPE), k)) == expected_matches(rows, k)


def test_every_block_of_standard_tags_counts(spark, monkeypatch):
    monkeypatch.setattr(tags, "CUSTOM_BLOCK", 20)
    monkeypatch.setattr(tags, "STANDARD_BLOCK", 15)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(12)]  # so few that nearly all tags share some
    rows = [(dt.datetime(2024, 1, 1), "f", i, f"t{i}", "v", i % 2 == 0, " ".join(rng.sample(words, rng.randrange(1, 9))), None)
            for i in range(160)]
    assert got(custom_tag_matches(spark.createDataFrame(rows, TYPE))) == expected_matches(rows, 3)
