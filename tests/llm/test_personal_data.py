"""Personal data: the patterns against plain regular expressions, and what the model adds.

All addresses and numbers here are made up for the tests.
"""

import hashlib
import random
import re
import time

import pytest

from ledgerline.llm import personal

PLAIN = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def plain(text):
    out = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 16 <= len(digits) <= 19 and personal.passes_luhn(digits)
                    or kind == 3 and 8 <= len(digits) <= 15):
                out.append((kind, *m.span()))
    return sorted(out)


def card(rng):
    body = "4" + "".join(rng.choice("0123456789") for _ in range(14))
    return next(body + d for d in "0123456789" if personal.passes_luhn(body + d))


@pytest.mark.parametrize("seed", range(4))
def test_patterns_equal_plain_expressions(seed):
    rng = random.Random(seed)
    for _ in range(1500):
        text = "".join(rng.choice(["@", ".", "a", "é", " ", "-", "+", "(", ")", "1", "25", "256", "007", "x.y", "\n", card(rng)])
                       for _ in range(rng.randrange(40)))
        assert personal.patterns(text)[0] == plain(text), text


@pytest.mark.parametrize("text", ["a" * 500_000, "1" * 500_000, "1." * 250_000, "a@" * 250_000, "+1 " * 150_000, "@" * 500_000])
def test_long_words_take_time_in_proportion(text):
    start = time.monotonic()
    personal.patterns(text)
    personal.tokens(text)
    assert time.monotonic() - start < 10


@pytest.fixture(scope="module")
def found(spark):
    rng = random.Random(7)
    words = "the of and light house river in 1999 took 12 boxes or 3.5 tons on page 44".split()

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    def phone():
        return f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"

    texts = [prose(30) for _ in range(80)]
    texts += [f"{prose(9)} {x} {prose(9)}, {x} {prose(3)}" for _ in range(40) for x in (
        phone(), card(rng), f"ann.{rng.randrange(99)}@mail{rng.randrange(9)}.example.com",
        ".".join(str(rng.randrange(256)) for _ in range(4)))]
    odd = [f"call +1 (269) 555-3296 {card(rng)} now", None, "", " \n", "x", "1", "@", prose(50_000),
           "no digits at all", f"call {'+1 (312) 555-7788'} or, {prose(30)}, again (312) 555-7788.", texts[81], texts[81]]
    rows = [(i, t, "own", "own") for i, t in enumerate(texts + odd)] + [(0, texts[0], "own", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, base string, id string").repartition(3)
    result = personal.find_personal_data(docs).collect()
    return rows, result, len(texts)


def test_every_row_keeps_its_patterns(found):
    rows, result, _ = found
    expected = sorted((i, [(personal.KINDS[k], a, b) for k, a, b in plain(t or "")]) for i, t, *_ in rows)
    assert sorted((r.id, [(personal.KINDS[s.kind], s.start, s.end) for s in r.base]) for r in result) == expected


def test_model_adds_what_patterns_miss_and_nothing_else(found):
    rows, result, n = found
    texts = {i: t for i, t, *_ in rows[:-1]}
    added = {r.id: sorted((s.start, personal.KINDS[s.kind], texts[r.id][s.start:s.end]) for s in r.added)
             for r in result if r.added}
    # A card or phone number beside another number, such as a year, is none to the patterns.
    form = {"card": r"4[0-9]{15}", "phone": r"\+1 \([0-9]{3}\) 555-[0-9]{4}"}
    assert all(re.match(form[kind], number) for i in added if i < n for _, kind, number in added[i]), added
    assert [x[1:] for x in added[n]] == [("phone", "+1 (269) 555-3296"), ("card", texts[n].split()[-2])]
    assert [x[1:] for x in added[n + 9]] == [("phone", "(312) 555-7788")]
    assert set(added) <= {*range(n), n, n + 9, n + 10, n + 11}
    assert added.get(n + 10) == added.get(n + 11) == added.get(81)  # repeated texts


def test_no_rows_and_no_examples(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert personal.find_personal_data(empty).collect() == []
    without = personal.find_personal_data(spark.createDataFrame([(1, "page 12 of 40")], "doc_id long, text string"))
    assert [(r.base, r.added) for r in without.collect()] == [([], [])]


def test_digest_and_counts(spark, tmp_path):
    text = "ä ann@example.com 10.0.0.1 and 10.0.0.2"
    spark.createDataFrame([(5, text)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    row = personal.document_personal_data(spark, str(tmp_path)).first()
    spans = "email:2:17,ip:18:26,ip:31:39"
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 2, 0, 0)
    assert row.base_sha256 == hashlib.sha256(spans.encode()).hexdigest() and row.spans == spans
