"""Benchmark passages in documents, found by winnowing.

Of the hashes of every k words in a row, the smallest of each window of w
neighbours is kept as a fingerprint.  Any w + k - 1 shared words hold a
fingerprint that both texts keep, so no shared passage of that length is
missed.  Fingerprints of documents and benchmark items are joined on their
words, and a hit is extended to both sides as far as the words agree.

Documents first test their fingerprints against a bitmap of the benchmark's,
whose size is fixed.  It only spares the join those that cannot match; a
larger benchmark fills it and makes it spare less, with equal results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import common
from ledgerline.llm.common import BITMAP_BITS
from ledgerline.sources.catalog import table

GRAM_WORDS = 6
# Odd, so that it has an inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
# Bytes of words: 0-9, a-z and all of a multi-byte character; A-Z become lower case, the rest blanks.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))

CANDIDATE = "struct<key: string, at: int, before: array<string>, after: array<string>>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class GramHashes:
    """Hashes of runs of words of one text, from one pass over its bytes."""

    def __init__(self, words: list[bytes], powers: tuple[np.ndarray, np.ndarray]):
        joined = np.frombuffer(b" ".join(words) + b" ", np.uint8)
        self.ends = np.flatnonzero(joined == 32) + 1
        self.starts = np.concatenate([[0], self.ends[:-1]])
        self.sums = np.concatenate([np.zeros(1, np.uint64),
                                    np.cumsum(joined.astype(np.uint64) * powers[0][:len(joined)], dtype=np.uint64)])
        self.inverse = powers[1]

    def of(self, n_words: int) -> np.ndarray:
        """The hash of every `n_words` words in a row, by position; equal words have equal hashes anywhere."""
        starts, ends = self.starts[:len(self.starts) - n_words + 1], self.ends[n_words - 1:]
        h = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        h = (h ^ h >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
        return h ^ h >> np.uint64(29)


class Powers:
    """Powers of the hash base, grown to the longest text of a task."""

    def __init__(self) -> None:
        self.held = _powers(BASE, 1 << 16), _powers(INVERSE, 1 << 16)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.held[0]):
            self.held = _powers(BASE, 2 * n), _powers(INVERSE, 2 * n)
        return self.held


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash of each window, the last one where several are equal."""
    if not len(hashes):
        return np.empty(0, np.int64)
    window = min(window, len(hashes))
    at = np.arange(window - 1, len(hashes))
    for back in range(1, window):
        other = np.arange(window - 1 - back, len(hashes) - back)
        at = np.where(hashes[other] < hashes[at], other, at)
    return np.unique(at)


def _candidate(words: list[bytes], at: int, n: int, margin: int) -> dict:
    text = [w.decode() for w in words[max(0, at - margin):at + n + margin]]
    left = min(at, margin)
    return {"key": " ".join(text[left:left + n]), "at": at, "before": text[:left][::-1], "after": text[left + n:]}


def benchmark_grams(benchmark: DataFrame, window_words: int, item_id: str, text: str) -> DataFrame:
    """Fingerprints of each item with the words around them, and how many agreeing words make a hit."""
    margin = window_words - GRAM_WORDS

    def run(batch: pa.RecordBatch) -> dict:
        items, grams, needs, keys = [], [], [], []
        powers = Powers()
        for item, data in zip(batch.column(0), batch.column(1).to_pylist()):
            words = words_of(data)
            if not words:
                continue
            hashes = GramHashes(words, powers.upto(len(data) + 1))
            if len(words) < window_words:
                found, n, around = [0], len(words), 0
            else:
                found, n, around = winnow(hashes.of(GRAM_WORDS), margin + 1).tolist(), GRAM_WORDS, margin
            slots = hashes.of(n)
            for at in found:
                items.append(item)
                grams.append(_candidate(words, at, n, around))
                needs.append(min(len(words), window_words))
                keys.append(int(slots[at] % np.uint64(BITMAP_BITS)))
        return {"item": pa.array([x.as_py() for x in items], batch.schema.field(0).type),
                "need": pa.array(needs, pa.int32()), "slot": pa.array(keys, pa.int64()),
                "gram": pa.array(grams, pa.struct([("key", pa.string()), ("at", pa.int32()),
                                                   ("before", pa.list_(pa.string())),
                                                   ("after", pa.list_(pa.string()))]))}

    kind = benchmark.schema[item_id].dataType.simpleString()
    return common.map_batches(benchmark.select(F.col(item_id).alias("item"), common.utf8(text)), run,
                              f"item {kind}, need int, slot long, gram {CANDIDATE}")


def _listed(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes % np.uint64(BITMAP_BITS)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def document_grams(docs: DataFrame, bits: np.ndarray, window_words: int, short: list[int], id_column: str,
                   text: str) -> DataFrame:
    """(id, n_words, grams) for every document: the fingerprints that the benchmark may have."""
    margin = window_words - GRAM_WORDS
    shared = docs.sparkSession.sparkContext.broadcast(bits)  # of a fixed size

    def run(batch: pa.RecordBatch) -> dict:
        powers, counts, grams = Powers(), [], []
        for data in batch.column(1).to_pylist():
            words = words_of(data)
            counts.append(len(words))
            grams.append([])
            if not words:
                continue
            hashes = GramHashes(words, powers.upto(len(data) + 1))
            if len(words) >= window_words:
                all_grams = hashes.of(GRAM_WORDS)
                kept = winnow(all_grams, margin + 1)
                for at in kept[_listed(shared.value, all_grams[kept])].tolist():
                    grams[-1].append(_candidate(words, at, GRAM_WORDS, margin))
            for n in short:
                if n <= len(words):
                    for at in np.flatnonzero(_listed(shared.value, hashes.of(n))).tolist():
                        grams[-1].append(_candidate(words, at, n, 0))
        return {"id": batch.column(0), "n_words": pa.array(counts, pa.int64()),
                "grams": pa.array(grams, pa.list_(pa.struct([("key", pa.string()), ("at", pa.int32()),
                                                             ("before", pa.list_(pa.string())),
                                                             ("after", pa.list_(pa.string()))])))}

    kind = docs.schema[id_column].dataType.simpleString()
    return common.map_batches(docs.select(F.col(id_column).alias("id"), common.utf8(text)), run,
                              f"id {kind}, n_words long, grams array<{CANDIDATE}>")


def _agreeing(a: Column, b: Column) -> Column:
    """How many first elements of two arrays are equal."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, F.size(same)).cast("int")


def _covered(spans: Column) -> Column:
    """Words covered by any of the sorted (start, end) spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(spans, start, lambda acc, s: F.struct(
        F.greatest(acc["end"], s["end"]).alias("end"),
        (acc["n"] + F.greatest(s["end"] - F.greatest(acc["end"], s["start"]), F.lit(0))).alias("n")),
        lambda acc: acc["n"])


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = 10, id_column: str = "doc_id",
                  text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(id, n_words, spans, items) for every document row.

    spans are the (start, end) word positions that repeat `window_words` or
    more words of a benchmark item, or the whole of a shorter item, and items
    are the identifiers of those items, sorted as strings.  Both are empty for
    a clean document.  Null and empty texts have no words; an item without
    words matches nothing; a null item id counts as no item.  Repeated rows
    each get their own result.
    """
    grams = common.materialise(benchmark_grams(benchmark, window_words, item_id, item_text), "benchmark-grams")
    short = [r.need for r in grams.filter(F.col("need") < window_words).select("need").distinct().collect()]
    found = common.materialise(
        document_grams(docs, common.bitmap(grams), window_words, short, id_column, text)
        .withColumn("row", F.monotonically_increasing_id()), "document-grams")
    ours = (found.filter(F.size("grams") > 0).select("row", F.explode("grams").alias("d"))
            .select("row", "d", F.col("d.key").alias("key")))
    theirs = grams.select("item", "need", F.col("gram").alias("b"), F.col("gram.key").alias("key"))
    n = F.size(F.split("key", " "))
    left, right = _agreeing(F.col("d.before"), F.col("b.before")), _agreeing(F.col("d.after"), F.col("b.after"))
    hits = (ours.join(theirs, "key")
            .select("row", "item", "need", (F.col("d.at") - left).alias("start"),
                    (F.col("d.at") + n + right).alias("end"))
            .filter(F.col("end") - F.col("start") >= F.col("need")))
    by_row = hits.groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items"))
    return (found.select("row", "id", "n_words").join(by_row, "row", "left")
            .select("id", "n_words", F.coalesce("spans", F.array().cast("array<struct<start: int, end: int>>"))
                    .alias("spans"), F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document repeat benchmark passages, and a digest of the items they come from."""
    found = contamination(common.documents(spark, base_dir), table(spark, base_dir, "benchmark"))
    n_hit = _covered(F.col("spans"))
    return found.select(F.col("id").alias("doc_id"), "n_words", n_hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))
