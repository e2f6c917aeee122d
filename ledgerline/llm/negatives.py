"""Hard negatives: for an anchor and each of its best matches, near rows of another label.

Every vector is rotated once and stored as one bit per dimension, with its
length and its alignment, the cosine between the rotated vector and its code.
The product of a query with a code is a sum of bit counts over the query's bit
planes.  What lies outside the code is bounded by the Cauchy-Schwarz inequality,
so each inner product is known to lie in an interval.  Only vectors whose
interval can still matter are scored, with whole numbers; the result is exact.

Rows are compared in blocks, and each block reports its best rows only.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm import common

BLOCK_ROWS = 4096
ANCHOR_ROWS = 512
# Bits of a query component; more give narrower intervals and more counting.
PLANES = 4
LARGEST = np.iinfo(np.int64).max


def rotation(width: int) -> np.ndarray:
    """One fixed random rotation for each width."""
    return np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    data = np.packbits(bits, axis=-1)
    return np.pad(data, [(0, 0)] * (data.ndim - 1) + [(0, -data.shape[-1] % 8)]).view(np.uint64)


class Codes:
    """One-bit codes of integer vectors, with what bounds their inner products."""

    def __init__(self, vectors: np.ndarray):
        turned = vectors.astype(float) @ rotation(vectors.shape[1])
        self.width = vectors.shape[1]
        self.bits = _packed(turned > 0)
        self.ones = np.bitwise_count(self.bits).sum(axis=1).astype(float)
        self.length = np.linalg.norm(turned, axis=1)
        # Length along the code, and what is left across it.
        self.along = np.abs(turned).sum(axis=1) / np.sqrt(self.width)
        self.across = np.sqrt(np.maximum(self.length ** 2 - self.along ** 2, 0))

    def bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest possible inner product of the integer vector `query` with each coded one."""
        turned = query.astype(float) @ rotation(self.width)
        low = turned.min()
        step = (turned.max() - low) / (2 ** PLANES - 1) or 1.0
        levels = np.rint((turned - low) / step).astype(np.int64)
        planes = _packed((levels >> np.arange(PLANES)[:, None] & 1).astype(bool))
        counted = sum(np.bitwise_count(self.bits & plane).sum(axis=1).astype(float) * (1 << b)
                      for b, plane in enumerate(planes))
        rounded = low + step * levels
        root = np.sqrt(self.width)
        on_code = (2 * (low * self.ones + step * counted) - rounded.sum()) / root
        error = np.abs(turned - rounded).sum() / root
        length = np.linalg.norm(turned)
        nearest = np.maximum(np.abs(on_code) - error, 0)
        rest = np.sqrt(np.maximum(length ** 2 - nearest ** 2, 0)) * self.across
        slack = 1e-9 * (1 + length * self.length)  # rounding of all the steps above
        return (self.along * (on_code - error) - rest - slack), (self.along * (on_code + error) + rest + slack)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def _kth(lower: np.ndarray, k: int) -> float:
    """A bound that k of the values reach; none if there are fewer."""
    return np.partition(lower, -k)[-k] if len(lower) >= k else -np.inf


def blocks(rows: DataFrame, size: int, extra: tuple[str, ...] = ()) -> DataFrame:
    """(width, vectors, id, label, extra...) blocks of up to `size` rows of equally long vectors, packed as bytes."""
    names = ["id", "label", *extra]

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                values = part.column("values")
                lengths = np.diff(values.offsets.to_numpy())
                for width in np.unique(lengths).tolist():
                    own = part.take(pa.array(np.flatnonzero(lengths == width)))
                    columns = {"vectors": own.column("values")} | {n: own.column(n) for n in names}
                    packed = {n: (c.flatten() if pa.types.is_list(c.type) else c).to_numpy().tobytes()
                              for n, c in columns.items()}
                    yield pa.RecordBatch.from_pydict({"width": pa.array([width], pa.int32())}
                                                     | {n: pa.array([v], pa.binary()) for n, v in packed.items()})

    return rows.select(*names, "values").mapInArrow(
        run, "width int, " + ", ".join(f"{n} binary" for n in ["vectors", *names]))


def _search(anchors: DataFrame, corpus: DataFrame, pick: Callable, schema: str) -> DataFrame:
    """`pick` rows from every pair of a block of anchors and a block of the corpus.

    Blocks are a few thousand times fewer than rows on each side.
    """
    asked = anchors.select(*[F.col(c).alias(f"anchor_{c}") for c in anchors.columns])

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {k: v[0] for k, v in batch.slice(i, 1).to_pydict().items()}
                width = row["width"]
                if width != row["anchor_width"] or not width:
                    continue
                read = {k: np.frombuffer(v, np.int64) for k, v in row.items() if isinstance(v, bytes)}
                read["vectors"] = read["vectors"].reshape(-1, width)
                read["anchor_vectors"] = read["anchor_vectors"].reshape(-1, width)
                found = [x for x in pick(read, Codes(read["vectors"])) if len(x[0])]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                     [f.split()[0] for f in schema.split(", ")])

    return corpus.crossJoin(asked).mapInArrow(run, schema)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   share: tuple[int, int] = (4, 5)) -> DataFrame:
    """(anchor_id, positive_place, positive_id, positive_score, rank, negative_id, negative_score).

    `rows` has id, label and values (integer vectors); `anchors` one column id.
    An anchor's positives are its best other rows of the same label by inner
    product.  A negative has another label and scores at most as high as the
    positive, but at least the given share of it.  Ties go to the smaller id,
    and an anchor with fewer rows of a kind gets all of them.  Rows with a null
    id, label, vector or component take no part; vectors of different lengths
    are not compared.  Rows that repeat an anchor's id are the anchor's own and
    all others count as they are, repeats included.
    """
    whole = F.forall("values", lambda v: v.isNotNull())
    rows = common.materialise(
        rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(whole, F.lit(False)))
        .select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("values").cast("array<long>")), "labelled")
    corpus = common.materialise(blocks(rows, BLOCK_ROWS), "coded-blocks")
    asked = (rows.join(anchors.select("id").distinct(), "id", "left_semi").groupBy("id")
             .agg(F.min(F.struct("label", "values")).alias("row")).select("id", "row.*"))
    asked = common.materialise(asked, "anchors")

    def same_label(read, codes):
        for i, anchor in enumerate(read["anchor_vectors"]):
            near = np.flatnonzero((read["label"] == read["anchor_label"][i]) & (read["id"] != read["anchor_id"][i]))
            if not len(near):
                continue
            lower, upper = codes.bounds(anchor)
            near = near[upper[near] >= _kth(lower[near], positives)]
            scores = read["vectors"][near] @ anchor
            best = _best(scores, read["id"][near], positives)
            yield np.full(len(best), read["anchor_id"][i]), read["id"][near[best]], scores[best]

    def ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    best = common.materialise(
        ranked(_search(blocks(asked, ANCHOR_ROWS), corpus, same_label, "anchor_id long, id long, score long"),
               ["anchor_id"], positives), "positives")
    # The positives' scores in order of rank, filled up with a score that no negative can match.
    scores = F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"])
    filled = F.slice(F.concat(scores, F.array_repeat(F.lit(-1).cast("long"), positives)), 1, positives)
    limits = best.groupBy(F.col("anchor_id").alias("id")).agg(filled.alias("limits"))  # `positives` rows an anchor

    def in_range(read, codes):
        limits = read["anchor_limits"].reshape(-1, positives)
        for i, anchor in enumerate(read["anchor_vectors"]):
            tops = limits[i]
            least = -(-tops * share[0] // share[1])
            if tops.max() < 0:
                continue
            lower, upper = codes.bounds(anchor)
            other = read["label"] != read["anchor_label"][i]
            wanted = np.zeros(len(other), bool)
            for top, low in zip(tops, least):
                if top >= 0:
                    near = other & (upper >= low) & (lower <= top)
                    sure = lower[near & (lower >= low) & (upper <= top)]
                    wanted |= near & (upper >= _kth(sure, negatives))
            near = np.flatnonzero(wanted)
            scores = read["vectors"][near] @ anchor
            for place, (top, low) in enumerate(zip(tops, least), 1):
                fits = near[(scores >= low) & (scores <= top)]
                own = scores[(scores >= low) & (scores <= top)]
                best = _best(own, read["id"][fits], negatives)
                yield (np.full(len(best), read["anchor_id"][i]), np.full(len(best), place), read["id"][fits[best]],
                       own[best])

    found = ranked(_search(blocks(asked.join(limits, "id"), ANCHOR_ROWS, ("limits",)), corpus, in_range,
                           "anchor_id long, place long, id long, score long"), ["anchor_id", "place"], negatives)
    of = best.select("anchor_id", F.col("rank").cast("long").alias("place"), F.col("id").alias("positive_id"),
                     F.col("score").alias("positive_score"))
    return (found.join(of, ["anchor_id", "place"])
            .select("anchor_id", F.col("place").cast("int").alias("positive_place"), "positive_id", "positive_score",
                    "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")))
