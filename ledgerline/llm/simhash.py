"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit for each bit position that is set in over half of the
XXH64 hashes of the text's word shingles.  Fingerprints that differ in few
bits are linked, and links join documents into components.

Candidate pairs come from a segment-popcount embedding.  The 64 bits form 32
segments of two bits, and a fingerprint becomes the vector of its segments' bit
counts.  The Manhattan distance of two such vectors never exceeds the number of
differing bits.  With the segments dealt over d + s groups, two vectors within
distance d agree wholly in s groups, so they share a grid cell of some s
groups.  Members of a cell are compared by Manhattan distance first and by
differing bits after that.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import common
from ledgerline.llm.components import components

SEED = 42
SEGMENTS = 32
LOW_BITS = 0x5555555555555555
# Bits of a byte, least significant first.
BYTE_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
# Cells of up to this many fingerprints are compared pair by pair, larger ones by search from member to member.
SMALL_CELL = 64
# Chance that two random segments have equal bit counts, as a power of two.
SEGMENT_BITS = 1.415
ROWS_PER_CELL = 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a UTF-8 text, A-Z lower-cased; zero for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist()[shingle_words - 1:], len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], SEED) for i, j in zip(starts, ends)), np.uint64, len(ends))
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(octets[:, k], minlength=256) @ BYTE_BITS for k in range(8)])
    return int(np.packbits(counts * 2 > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, fingerprint long) for every row; a null text counts as one without words."""

    def run(batch: pa.RecordBatch) -> dict:
        values = [fingerprint(x, shingle_words) for x in batch.column(1).to_pylist()]
        return {"id": batch.column(0), "fingerprint": pa.array(np.array(values, np.uint64).view(np.int64))}

    kind = docs.schema[id_column].dataType.simpleString()
    return common.map_batches(docs.select(F.col(id_column).alias("id"), common.utf8(text)), run,
                              f"id {kind}, fingerprint long")


def embedding(value: Column) -> Column:
    """Bit counts of the two-bit segments in unary form: 00, 01 or 11.

    The number of differing bits of two such words is the Manhattan distance
    of the vectors of bit counts.
    """
    high = F.shiftrightunsigned(value, 1)
    some = (value.bitwiseOR(high)).bitwiseAND(F.lit(LOW_BITS))
    both = (value.bitwiseAND(high)).bitwiseAND(F.lit(LOW_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def cell_masks(groups: int, equal: int) -> list[int]:
    """For each choice of `equal` of the groups, the embedding bits of their segments, as a signed long."""
    of_group = [sum(3 << 2 * s for s in range(SEGMENTS) if s % groups == g) for g in range(groups)]
    masks = [sum(of_group[g] for g in chosen) for chosen in combinations(range(groups), equal)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def equal_groups(rows: int, max_bits: int) -> int:
    """How many groups must agree so that a cell of unrelated fingerprints stays small."""
    equal = 1
    while rows * 2.0 ** (-SEGMENT_BITS * SEGMENTS * equal / (max_bits + equal)) > ROWS_PER_CELL and equal < 12:
        equal += 1
    return equal


def _embed(values: np.ndarray) -> np.ndarray:
    low, high = np.uint64(LOW_BITS), values >> np.uint64(1)
    return (values | high) & low | ((values & high) & low) << np.uint64(1)


def _near(value: np.ndarray, point: np.ndarray, others: np.ndarray, points: np.ndarray, max_bits: int) -> np.ndarray:
    """Which fingerprints lie within `max_bits`: the Manhattan bound first, then the differing bits."""
    near = np.bitwise_count(point ^ points) <= max_bits
    near[near] = np.bitwise_count((value ^ others)[near]) <= max_bits
    return near


def _search(values: np.ndarray, max_bits: int) -> tuple[list, list]:
    """Spanning links of one large cell: each member reached from a root is taken out and searched from once."""
    nodes, roots, points = [], [], _embed(values)
    while len(values) > 1:
        root, queue = values[0], [(values[0], points[0])]
        values, points = values[1:], points[1:]
        while queue and len(values):
            near = _near(*queue.pop(), values, points, max_bits)
            if near.any():
                nodes.append(values[near])
                roots.append(np.full(len(nodes[-1]), root))
                queue.extend(zip(values[near], points[near]))
                values, points = values[~near], points[~near]
    return nodes, roots


def cell_links(keys: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join every two near members of each cell; rows of a cell are neighbours."""
    first = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
    sizes = np.diff(np.append(first, len(keys)))
    left, right = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    for start, size in zip(first[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL]):
        nodes, roots = _search(values[start:start + size], max_bits)
        left += nodes
        right += roots
    after = np.repeat(sizes, sizes) - (np.arange(len(keys)) - np.repeat(first, sizes)) - 1
    rows = np.flatnonzero((after > 0) & (np.repeat(sizes, sizes) <= SMALL_CELL))
    points, step = _embed(values), 1
    while len(rows):
        near = _near(values[rows], points[rows], values[rows + step], points[rows + step], max_bits)
        left.append(values[rows[near]])
        right.append(values[rows[near] + step])
        step += 1
        rows = rows[after[rows] >= step]
    return np.concatenate(left), np.concatenate(right)


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) whose components are those of all pairs of `distinct` fingerprints within `max_bits`."""
    equal = equal_groups(distinct.count(), max_bits)
    masks = cell_masks(max_bits + equal, equal)
    point = embedding(F.col("fingerprint"))
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("choice"), point.bitwiseAND(F.lit(m)).alias("cell"))
                                for i, m in enumerate(masks)]))
    dealt = (distinct.select(cells.alias("at"), "fingerprint").select("at.choice", "at.cell", "fingerprint")
             .repartition("choice", "cell").sortWithinPartitions("choice", "cell"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty((0, 2), np.int64), np.empty(0, np.uint64)
        held = [(keys, values)]
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(0).to_numpy().astype(np.int64), batch.column(1).to_numpy()], axis=1)
            values = batch.column(2).to_numpy().view(np.uint64)
            last = np.flatnonzero((keys != keys[-1]).any(axis=1))
            cut = last[-1] + 1 if len(last) else 0
            if not cut and (not len(held[-1][0]) or (held[-1][0][-1] == keys[-1]).all()):
                held.append((keys, values))
                continue
            held.append((keys[:cut], values[:cut]))
            yield links(held)
            held = [(keys[cut:], values[cut:])]
        yield links(held)

    def links(parts: list) -> pa.RecordBatch:
        keys, values = (np.concatenate(x) for x in zip(*parts))
        a, b = cell_links(keys, values, max_bits) if len(keys) else (values, values)
        return pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

    return dealt.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_column: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(id, fingerprint long, component_id) for every row of `docs`.

    component_id is the smallest id that can be reached over links between
    fingerprints that differ in at most `max_bits` bits; a row without near
    copies is its own component.  Equal fingerprints are compared once, however
    many rows share them.  Null and empty texts have the fingerprint zero and
    are linked like any other; a null id never names a component that has
    another id.  Repeated rows stay.
    """
    marked = common.materialise(fingerprints(docs, shingle_words, id_column, text), "fingerprints")
    distinct = common.materialise(marked.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct")
    roots = components(near_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    placed = common.materialise(distinct.join(roots, "fingerprint", "left")
                                .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")),
                                "placed")
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = placed.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("id", "fingerprint", "component_id")


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint (16 hexadecimal digits) and near-duplicate component."""
    return (near_duplicates(common.documents(spark, base_dir))
            .select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))
