"""Language identification by nearest centroids.

A text becomes a normalised TF-IDF vector of its letter n-grams, hashed into a
fixed number of dimensions.  Each language has several centroids, found by
clustering its labelled texts.  The language of the centroid
with the largest cosine is predicted, and a text far from every centroid is
marked as rejected.  How far that is depends on the text's length: labelled texts
that the centroids have not seen show how near known languages come, and, with
their own language left out, how near a language comes that was never learned.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import common
from ledgerline.llm.common import pieces

DIMENSIONS = 4096
CENTROIDS = 4
# How often all texts go to their nearest centroid, which then moves to their middle.
ROUNDS = 5
# One in so many texts of a language is kept from the clustering to set the limits, if the language has at least LEAST_TEXTS.
HELD_OUT = 4
LEAST_TEXTS = 20
# Languages that can be learned, the most frequent ones first.
LANGUAGES = 1000
# Limits are set for texts of so many letters; held-out texts are cut to each of these lengths.
LENGTHS = 2 ** np.arange(1, 13)
# Share of the texts on either side that may lie beyond what counts as usual.
UNUSUAL = 0.01
MARGIN = 0.25
UNDETERMINED = "und"


def letters_of(text: str) -> np.ndarray:
    """Code points of the lower-cased text; each run of other characters than letters becomes one blank."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    other = ~_letters()[np.minimum(codes, 0x2FFFF)]
    codes = np.where(other, np.uint32(32), codes)
    return codes[~(other & np.concatenate([[False], other[:-1]]))]


_LETTERS: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """Which code points are letters, built once in a process."""
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(c).isalpha() for c in range(0x30000)), bool, 0x30000))
    return _LETTERS[0]


def gram_counts(codes: np.ndarray) -> np.ndarray | None:
    """Hashed counts of letters, letter pairs and triples in what letters_of() gives; None without letters."""
    if len(codes) < 2:
        return None
    one = codes.astype(np.uint32) * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ codes[1:]) * np.uint32(0x85EBCA77)
    three = (two[:-1] ^ codes[2:]) * np.uint32(0xC2B2AE3D)
    shift = np.uint32(32 - (DIMENSIONS - 1).bit_length())
    return np.bincount(np.concatenate([one >> shift, two >> shift, three >> shift]), minlength=DIMENSIONS)


def vector(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    out = np.sqrt(counts) * idf
    return out / max(float(np.sqrt(out @ out)), 1e-12)


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """IDF of each dimension over all of the texts."""

    def run(batches):
        seen, n = np.zeros(DIMENSIONS + 1, np.int64), 0
        for batch in pieces(batches):
            for text in batch.column(0).to_pylist():
                if (counts := gram_counts(letters_of(text))) is not None:
                    seen[:-1] += counts > 0
                    seen[-1] += 1
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"dimension": pa.array(at.astype(np.int32)), "n": pa.array(seen[at])})

    rows = (texts.mapInArrow(run, "dimension int, n long").groupBy("dimension").agg(F.sum("n").alias("n"))
            .toArrow())  # DIMENSIONS + 1 rows at most
    seen = np.zeros(DIMENSIONS + 1)
    seen[rows["dimension"].to_numpy()] = rows["n"].to_numpy()
    return np.log((1 + seen[-1]) / (1 + seen[:-1])) + 0.1


def first_centroids(texts: DataFrame, idf: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Language and vector of up to CENTROIDS different texts of each language, from which clustering starts."""
    order = F.xxhash64("doc_id", "text")
    ordered = texts.filter(F.col("text").rlike(r"\p{L}")).select(
        "lang", "text", F.pmod(order, F.lit(CENTROIDS)).alias("part"), order.alias("order"))
    least = ordered.groupBy("lang", "part").agg(F.min("order").alias("order"))
    rows = (ordered.join(F.broadcast(least), ["lang", "part", "order"]).dropDuplicates(["lang", "part"])
            .orderBy("lang", "part").select("lang", "text").collect())  # CENTROIDS texts for each language
    found = [(r.lang, vector(counts, idf)) for r in rows if (counts := gram_counts(letters_of(r.text))) is not None]
    return [lang for lang, _ in found], np.array([v for _, v in found], np.float32).reshape(-1, DIMENSIONS)


def moved_centroids(texts: DataFrame, idf: np.ndarray, names: list[str], centres: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Each centroid moved to the middle of the texts of its language that are nearest to it."""
    shared = texts.sparkSession.sparkContext.broadcast((idf, np.array(names), centres))

    def run(batches):
        idf, names, centres = shared.value
        own = {name: np.flatnonzero(names == name) for name in set(names.tolist())}
        totals: dict[int, np.ndarray] = {}
        for batch in pieces(batches):
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if lang in own and (counts := gram_counts(letters_of(text))) is not None:
                    v = vector(counts, idf)
                    nearest = int(own[lang][(centres[own[lang]] @ v.astype(np.float32)).argmax()])
                    totals[nearest] = totals.get(nearest, 0) + v
        yield pa.RecordBatch.from_pydict({"centroid": pa.array(list(totals), pa.int32()),
                                          "total": pa.array(list(totals.values()), pa.list_(pa.float64()))})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"centroid": parts.centroid.iloc[:1], "total": [np.sum(parts.total.to_list(), axis=0)]})

    kind = "centroid int, total array<double>"
    rows = (texts.select("text", "lang").mapInArrow(run, kind).groupBy("centroid").applyInPandas(add, kind)  # one part a task
            .orderBy("centroid").collect())  # CENTROIDS rows for each language
    sums = np.array([r.total for r in rows]).reshape(-1, DIMENSIONS)
    return [names[r.centroid] for r in rows], (sums / np.sqrt((sums ** 2).sum(axis=1, keepdims=True))).astype(np.float32)


def rejection_limits(held_out: DataFrame, idf: np.ndarray, names: list[str], centres: np.ndarray) -> dict[str, np.ndarray]:
    """For each language, the cosine at each of LENGTHS below which a text is rejected.

    The limit lies above the usual cosines of languages left out, by MARGIN of
    the way to those of the known language.  Where the two overlap, it is the
    least usual one of the known language.  A language with few held-out texts of a length takes
    the limit of all languages.
    """
    shared = held_out.sparkSession.sparkContext.broadcast((idf, np.array(names), centres))

    def run(batch: pa.RecordBatch) -> dict:
        idf, names, centres = shared.value
        rows = []
        for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            codes, others = letters_of(text), names != lang
            for k, length in enumerate(LENGTHS.tolist()):
                if length > len(codes) or (counts := gram_counts(codes[:length])) is None:
                    break
                cosines = centres @ vector(counts, idf).astype(np.float32)
                rows.append((lang, k, float(cosines.max()), float(cosines[others].max()) if others.any() else None))
        lang, k, known, unlearned = zip(*rows) if rows else ((),) * 4
        return {"lang": pa.array(lang, pa.string()), "k": pa.array(k, pa.int32()),
                "known": pa.array(known, pa.float64()), "unlearned": pa.array(unlearned, pa.float64())}

    nearness = common.map_batches(held_out.select("text", "lang"), run, "lang string, k int, known double, unlearned double")
    # Rounded cosines have few different values, which is what an exact percentile holds in memory.
    usual = {(r.lang, r.k): r for r in nearness.rollup("k", "lang").agg(
        F.count("*").alias("n"), F.percentile(F.round("known", 5), F.lit(UNUSUAL)).alias("known"),
        F.percentile(F.round("unlearned", 5), F.lit(1 - UNUSUAL)).alias("unlearned")).collect()}  # LENGTHS rows for each language
    limits = {}
    for name in set(names):
        found = []
        for k in range(len(LENGTHS)):
            everywhere, own = usual.get((None, k)), usual.get((name, k))
            if everywhere is None:  # no text is as long
                found.append(found[-1] if found else 0.0)
                continue
            known = own.known if own and own.n >= LEAST_TEXTS else everywhere.known
            unlearned = everywhere.unlearned or 0.0  # null if there is one language only
            found.append(min(known, unlearned + MARGIN * (known - unlearned)))
        limits[name] = np.array(found)
    return limits


def fit(labelled: DataFrame) -> tuple[np.ndarray, list[str], np.ndarray, dict[str, np.ndarray]]:
    """IDF, each centroid's language and vector, and each language's limits, from (doc_id, text, lang) rows."""
    idf = inverse_frequencies(labelled.select("text"))
    sizes = (labelled.groupBy("lang").agg(F.count("*").alias("size"))
             .orderBy(F.desc("size"), "lang").limit(LANGUAGES))
    held_out = (F.col("size") >= LEAST_TEXTS) & (F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(HELD_OUT)) == 0)
    texts = (labelled.join(F.broadcast(sizes), "lang")
             .select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out")))
    clustered = texts.filter("not held_out")
    names, centres = first_centroids(clustered, idf)
    for _ in range(ROUNDS if names else 0):
        names, centres = moved_centroids(clustered, idf, names, centres)
    return idf, names, centres, rejection_limits(texts.filter("held_out"), idf, names, centres) if names else {}


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) for every row of `docs`.

    `labelled` has doc_id, text and lang; rows with a null text or language
    teach nothing.  lang_pred is the language of the nearest centroid, also for
    a rejected text, and `und` with score 0 for a text that is null or has no
    letter, or when nothing was learned.  Ties go to the first language by name.
    """
    model = fit(labelled.select("doc_id", "text", "lang").filter("text is not null and lang is not null"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few vectors of fixed length for each language

    def predict(text: str | None) -> tuple[str, float, bool]:
        idf, names, centres, limits = shared.value
        codes = letters_of(text or "")
        counts = gram_counts(codes) if names else None
        if counts is None:
            return UNDETERMINED, 0.0, True
        cosines = centres @ vector(counts, idf).astype(np.float32)
        best = int(cosines.argmax())
        score = min(max(float(cosines[best]), 0.0), 1.0)
        return names[best], score, bool(score < np.interp(np.log2(len(codes)), np.log2(LENGTHS), limits[names[best]]))

    def run(batch: pa.RecordBatch) -> dict:
        names, scores, rejected = zip(*map(predict, batch.column(1).to_pylist()))
        return {"doc_id": batch.column(0), "lang_pred": pa.array(names, pa.string()),
                "score": pa.array(scores, pa.float64()), "rejected": pa.array(rejected, pa.bool_())}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return common.map_batches(docs.select("doc_id", "text"), run,
                              f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document; a third of them is held out from learning."""
    docs = common.documents(spark, base_dir)
    held_out = common.fold("doc_id", 3) == 1
    found = identify_languages(docs, docs.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
