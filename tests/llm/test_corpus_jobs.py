"""Each corpus job against a plain reading of its rules, over small tables with odd rows."""

import collections
import os
import random
import re
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerline.llm import (bpe, components, decontaminate, htmltext, langid, lattice, sharding, simhash, topk,
                            )

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string"
WORDS = "the of and light house river stone green walk under over night paper glass train water".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [sentence(rng, rng.randrange(5, 60)) for _ in range(30)]
    texts += [texts[0], texts[0], texts[1] + " end", None, "", " \n", "one", sentence(rng, 20_000), "日本 é x", "<|endoftext|> a"]
    return [(i, t, None if i % 7 == 0 else "en", None, None, "own column") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicates_equal_all_pairs(docs, rows):
    def mark(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        grams = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = {r[0]: mark(r[1]) for r in rows}
    root = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.id: (r.fingerprint % 2 ** 64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (marks[i], root[i]) for i in marks}


def test_cells_link_every_near_pair():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2 ** 63, 60, dtype=np.uint64)
    near = np.unique(np.concatenate([base, base ^ np.uint64(0b1011), base[:1] ^ (np.uint64(1) << np.arange(64, dtype=np.uint64))]))
    for small in (2, 64, 1000):
        simhash.SMALL_CELL, before = small, simhash.SMALL_CELL
        a, b = simhash.cell_links(np.zeros((len(near), 2), np.int64), near, 4)
        simhash.SMALL_CELL = before
        root = {int(x): int(x) for x in near}
        for _ in range(8):
            for x, y in zip(a.tolist(), b.tolist()):
                root[x] = root[y] = min(root[x], root[y])
        assert all(root[int(x)] == root[int(y)] for x in near for y in near[np.bitwise_count(near ^ x) <= 4])


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 110)] + [(5, 5)]
    found = {r.node: r.root for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 21)} | {k: 100 for k in range(101, 110)}


def test_contamination_equals_all_windows(spark, docs, rows):
    passage = " ".join(rows[2][1].split()[:5] + rows[3][1].split()[:5]) + " " + rows[4][1]
    bench = [(1, passage.upper()), (2, "one"), (3, None), (4, "--"), (None, "river"), (5, rows[37][1][5000:5300]), (6, passage)]
    windows = collections.defaultdict(set)
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for item, text in bench:
        words = split.findall(lower(text))
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if words else 0):
            windows[tuple(words[i:i + n])].add(item)
    expected = {}
    for i, text, *_ in rows:
        words, hit, items = split.findall(lower(text)), set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(words) - n + 1):
                if found := windows.get(tuple(words[at:at + n])):
                    hit.update(range(at, at + n))
                    items |= found
        expected[i] = len(words), len(hit), sorted(str(x) for x in items if x is not None)
    result = decontaminate.contamination(docs, spark.createDataFrame(bench, "item_id long, text string"))
    got = {r.id: (r.n_words, len({w for s in r.spans for w in range(s.start, s.end)}), r["items"]) for r in result.collect()}
    assert got == expected


def test_encoding_equals_the_tokenizers_library(docs, rows, monkeypatch):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    expected = {r[0]: whole.encode(r[1] or "", add_special_tokens=False).ids for r in rows}
    got = {r.id: (r.ids, r.decoded) for r in bpe.encode_documents(docs, bpe.read_vocabulary()).collect()}
    assert got == {i: (ids, whole.decode(ids, skip_special_tokens=False)) for i, ids in expected.items()}
    monkeypatch.setattr(bpe, "CHUNK_BITS", 3)
    codec, rng = bpe.Codec(bpe.read_vocabulary()), random.Random(5)
    for _ in range(500):
        text = "".join(rng.choice(["a", "bc", " ", "  ", "\n", "'s", "é", "1", "!", " ", "<|endoftext|>", "日"]) for _ in range(80))
        assert codec.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_shards_have_exact_sizes_and_gapless_slots(docs):
    again = docs.union(docs).withColumn("shard", F.lit("replaced"))
    result = sharding.shuffle_into_shards(again, 7, ["doc_id"]).toPandas()
    assert len(result) == again.count() and result.groupby("doc_id").size().eq(2).all()
    for _, slots in result.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots))) and len(slots) in (len(result) // 7, len(result) // 7 + 1)
    assert sharding.shuffle_into_shards(docs.limit(0), 7, ["doc_id"]).count() == 0


def test_drawn_counts_follow_the_hypergeometric_law():
    matrix = sharding.communication_matrix([5, 0, 7], [4, 4, 4], 1)
    assert [sum(r) for r in matrix] == [5, 0, 7] and [sum(c) for c in zip(*matrix)] == [4, 4, 4]
    rng = random.Random(2)
    drawn = collections.Counter(sharding.hypergeometric(rng, 3, 5, 4) for _ in range(20_000))
    for n, share in {0: 5 / 70, 1: 30 / 70, 2: 30 / 70, 3: 5 / 70}.items():
        assert abs(drawn[n] / 20_000 - share) < 0.015


def test_top_k_equals_sorting_all_scores(spark):
    rng = random.Random(4)
    vectors = [[rng.choice([-0.5, 0.0, 0.25, 1.0]) for _ in range(6)] for _ in range(60)] + [[1.0] * 6] * 9
    vectors += [None, [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [0.5, 0.5]]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").repartition(4)
    expected = []
    for q in range(0, 69, 3):
        scores = sorted((-sum(int(256 * a) * int(256 * b) for a, b in zip(vectors[q], vectors[i])), i)
                        for i in range(69) if i != q)[:5]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, topk.top_k(df, F.col("vec_id") % 3 == 0).collect())) == expected


def test_word_probabilities_sum_over_all_spellings(docs, rows):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], lattice.VOCABULARY), "rb") as f:
        model = f.read()
    spell = lattice.Lattice(model)

    def spellings(text):
        if not text:
            return 1.0
        total = sum(np.exp(spell.pieces[text[:k]]) * spellings(text[k:]) for k in range(1, len(text) + 1) if text[:k] in spell.ids)
        return total + (0 if text[0] in spell.ids else np.exp(spell._spelled(text[0])) * spellings(text[1:]))

    for word in ("stone", "é日x", "the"):
        assert abs(np.exp(spell.word(word)) / spellings(lattice.WORD_START + word) - 1) < 1e-9
    result = {r.doc_id: r for r in lattice.score_texts(docs.withColumn("train", F.col("doc_id") % 3 > 0), model).collect()}
    counts = collections.Counter()
    tokens = {r[0]: [*lower(r[1]).encode().split(), None] for r in rows}
    for i, words in tokens.items():
        counts.update(words if i % 3 else [])
    total, kinds = sum(counts.values()), len(counts)
    for i, words in tokens.items():
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words)
        r = result[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert abs(r.base_score - base) < 1e-6 * max(1, -base) and r.score < 0


def test_text_probability_takes_known_sentences_whole(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], lattice.VOCABULARY), "rb") as f:
        model = f.read()
    train = ["The cat sat. A dog ran!", "the cat  sat. Night fell.", "A dog ran! It rained. the cat sat.", "Rain.\nMore rain"]
    others = ["A dog ran! the cat sat.", "ran dog A! sat cat the.", "", None, "x " * 100]
    result = {r.doc_id: r.score for r in lattice.score_texts(spark.createDataFrame(
        [*enumerate(train), *enumerate(others, 10)], "doc_id long, text string").withColumn("train", F.col("doc_id") < 10),
        model).collect()}
    words = collections.Counter(w for t in train for w in t.lower().split())
    pieces = collections.Counter(" ".join(s.split()) for t in train for s in re.split(r"(?<=[.!?])\s+", t.lower()))
    total = sum(words.values()) + len(train)

    def discount(counts):
        n = collections.Counter(counts.values())
        return n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5

    d, e = discount(words), discount(pieces)
    spell = lattice.Lattice(model, lattice.piece_weights(sorted(words), model))
    by_words = e * len(pieces) / sum(pieces.values())

    def word(w):
        return max(words[w] - d, 0) / total + d * len(words) / total * np.exp(spell.word(w))

    for i, text in enumerate(others, 10):
        text = (text or "").lower()
        sentences = [" ".join(text.split()[k:k + 32]) for k in range(0, 100, 32)] if i == 14 else re.split(r"(?<=[.!?])\s+", text)
        score = np.log10(by_words * (len(train) + 0.5) / (total + 1))
        for s in filter(None, sentences):
            score += np.log10(max(pieces[s] - e, 0) / sum(pieces.values()) + by_words * np.prod([word(w) for w in s.split()]))
        assert abs(result[i] - score) < 1e-3 * -score, text
    assert result[10] > result[11] + 5


def test_piece_weights_follow_from_every_training_word(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], lattice.VOCABULARY), "rb") as f:
        model = f.read()
    rng = random.Random(4)
    words = sorted({"".join(rng.choices("abcdeghilmnorstu", k=rng.randrange(4, 9))) for _ in range(20_000)} | {"日本x" * 40})
    df = spark.createDataFrame([(0, " ".join(words), True), (1, "unseen", False)], "doc_id long, text string, train boolean")
    score = next(r.score for r in lattice.score_texts(df, model).collect() if r.doc_id == 1)
    total = len(words) + 1
    # Each word and each sentence stands once, so half of their weight goes to unseen ones.
    spelled = lattice.Lattice(model, lattice.piece_weights(words, model)).word("unseen") / np.log(10)
    assert abs(score - np.log10(0.5 * 1.5 / (total + 1)) - np.log10(0.5 * 0.5 * len(words) / total) - spelled) < 1e-6


def test_main_text_leaves_out_boilerplate():
    page = """<html><head><title>t</title><script>if (a < b) "</p>"</script></head><body><header>Site</header>
    <nav><a href=x>Home</a></nav><div class="cookie-notice">We use cookies.</div><article><h1>A &amp; B</h1><p>First <b>bold</b>
    text<br>here.<p>Second one.</p></article><aside>More</aside><div id=comments><p>Nice article, thanks.</p></div>
    <form><label>Mail</label></form><footer>&copy; us</footer></body></html>"""
    assert htmltext.main_text(page) == "A & B\n\nFirst bold text here.\n\nSecond one."
    assert htmltext.main_text("") == htmltext.main_text("<nav>x</nav>") == ""


def test_names_of_wrappers_do_not_decide_for_the_whole_page():
    text = "The river rose by two metres in the night, and the lower town was under water by the morning."
    article = f"<article><p>{text}</p><p>{text}</p></article>"
    for name in ("layout has-sidebar", "no-sidebar", "comments-open", "search-results", "ad-free", "widget"):
        assert htmltext.main_text(f'<div class="{name}">{article}</div><footer>us</footer>') == f"{text}\n\n{text}", name
        page = f'<nav>Home</nav><div class="{name}"><p>{text}</p><p>{text}</p></div>'
        assert htmltext.main_text(page) == f"{text}\n\n{text}", name
    for page in (article, f"<div><p>{text}</p><p>{text}</p></div>"):
        assert htmltext.main_text(f"<body><form><nav>Home</nav>{page}<footer>us</footer></form>") == f"{text}\n\n{text}"
    comments = f'<div id="comments"><article class="comment"><p>{text}</p></article></div><div class="ad">Buy now.</div>'
    assert htmltext.main_text(article + comments) == f"{text}\n\n{text}"


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(0)
    for _ in range(200):
        n = rng.randrange(1, 7)
        ends = [(rng.randrange(9), rng.randrange(9)) for _ in range(n)]
        edges = [(a, b, rng.randrange(5)) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def cost(labels):
            return (sum(e[1] if x else e[0] for e, x in zip(ends, labels))
                    + sum(c for a, b, c in edges if labels[a] != labels[b]))

        assert cost(htmltext.minimum_cut(ends, edges)) == min(cost([m >> i & 1 for i in range(n)]) for m in range(1 << n))


def test_centroids_follow_from_all_texts_of_a_language(spark):
    df = spark.range(6000).selectExpr("id as doc_id", "concat('text ', conv(id, 10, 36)) as text", "'en' as lang")
    idf, names, centres, _ = langid.fit(df)
    held_out = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(langid.HELD_OUT)) == 0
    vectors = np.array([langid.vector(langid.gram_counts(langid.letters_of(r.text)), idf)
                        for r in df.filter(~held_out).collect()])
    # Every text has its place in one of the centroids, so that those of another round lie close to the means of all.
    nearest = (vectors @ centres.T).argmax(axis=1)
    means = np.array([vectors[nearest == k].sum(axis=0) for k in range(len(names))])
    means /= np.sqrt((means ** 2).sum(axis=1, keepdims=True))
    assert len(vectors) > 4000 and ((means * centres).sum(axis=1) > 0.999).all()


def test_a_language_never_learned_is_rejected(spark):
    rng = random.Random(8)
    # Made-up languages: each has its own syllables of the same letters.  Nothing is learned from the last one.
    syllables = {lang: ["".join(map(rng.choice, ("bdfgklmnprstvz", "aeiou", "lnrst"))) for _ in range(25)] for lang in "abcde"}
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=rng.randrange(1, 4)))
                         for _ in range(rng.choice((8, 30, 200)))), lang) for i, lang in enumerate("abcde" * 120)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = langid.identify_languages(df, df.filter("lang <> 'e' and doc_id < 400")).filter("doc_id >= 400").collect()
    rejected = collections.Counter(rows[r.doc_id][2] for r in found if r.rejected)
    assert rejected["e"] >= 38 and sum(rejected.values()) - rejected["e"] <= 3  # of 40 and 160


def test_held_out_texts_change_no_score_of_another_text(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], lattice.VOCABULARY), "rb") as f:
        model = f.read()
    rng = random.Random(11)
    train = [(i, sentence(rng, 12) + ".", True) for i in range(12)]
    held_out = [(100, train[1][1], False), (101, sentence(rng, 12), False), (102, train[1][1], False)]

    def scores(rows):
        found = lattice.score_texts(spark.createDataFrame(rows, "doc_id long, text string, train boolean"), model)
        return {r.doc_id: round(r.score, 9) for r in found.collect()}

    alone, both = scores(train), scores(train + held_out)
    assert alone == {i: both[i] for i in alone}
    assert both[100] == both[102] > both[1]  # a held-out copy is recognised
    assert both[101] == scores(train + held_out[1:2])[101]


LONG = "The council met on Monday to discuss the new bridge, and agreed on a plan for all. " * 5


@pytest.mark.parametrize("extra", [
    '<div class="ad">%s</div>', '<div class="comments"><p>%s</p></div>', "<form><p>%s</p></form>",
    '<section id="related-posts"><article>%s</article></section>', '<div class="newsletter-signup">%s</div>'])
def test_what_is_no_part_of_an_article_goes_however_long(extra):
    own = f"<p>{LONG}</p>"
    page = f'<article><div class="post-header"><h1>A title</h1></div>{own}{extra % LONG.replace("council", "sponsor")}{own}</article>'
    assert htmltext.main_text(page) == "\n\n".join(["A title", LONG.strip(), LONG.strip()])


@pytest.mark.parametrize("wrapper", ['<main><form>%s</form></main>', '<main><div class="sidebar"><article>%s</article></div></main>'])
def test_an_article_in_an_odd_wrapper_stays(wrapper):
    assert htmltext.main_text(wrapper % f"<p>{LONG}</p>") == LONG.strip()


@pytest.mark.parametrize("page", [
    "<a " * 330_000, "<a '\">" * 200_000, "<div>" * 100_000 + "</x>" * 100_000, "<b>" * 150_000 + "</b>" * 150_000,
    "".join(f"<p>{'word ' * (i * 7 % 29)}</p><div><a href=x>{'link ' * (i % 9)}</a></div>" for i in range(4_000))],
    ids=["unclosed", "quotes", "deep", "inline", "blocks"])
def test_long_pages_take_time_in_proportion(page):
    start = time.monotonic()
    htmltext.main_text(page)
    assert time.monotonic() - start < 5


def test_extraction_of_null_empty_and_repeated_pages(spark):
    page = f"<article><p>{LONG}</p></article>"
    rows = [(1, page), (2, None), (3, ""), (1, page), (4, "<nav>a</nav>")]
    found = htmltext.extract_text(spark.createDataFrame(rows, "page_id long, html string").withColumn("text", F.lit("own")))
    assert sorted(map(tuple, found.collect())) == [(1, LONG.strip()), (1, LONG.strip()), (2, ""), (3, ""), (4, "")]
