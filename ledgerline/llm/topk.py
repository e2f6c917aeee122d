"""Exact top-k search by distributed selection on score histograms.

Every query is scored against every vector, block by block, in a few rounds.
Each round refines a histogram of the scores: the range that holds a query's kth
best score is cut into equal bins, and the bin with the kth score is the next
range.  When a range is one integer wide, the kth score is known; a last round
keeps the vectors that reach it and orders equal scores by identifier.  A block
reports its k best only, since no other of its scores can be among the k best.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm import common
from ledgerline.sources.catalog import table

BINS = 1024
BLOCK_ROWS = 4096
QUERY_ROWS = 1024
BELOW_ALL = np.iinfo(np.int64).min


def whole_vectors(vectors: DataFrame, id_column: str, vector: str, scale: int) -> DataFrame:
    """(id, values array<long>): floor(scale * x) of each component of the vectors that are whole and finite."""
    x = F.col(vector)
    usable = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return (vectors.filter(F.coalesce(usable, F.lit(False)) & F.col(id_column).isNotNull())
            .select(F.col(id_column).cast("long").alias("id"),
                    F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("values")))


def packed(rows: DataFrame, block_rows: int, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows of (id, values, extra longs...) as blocks of equally long vectors, each column as bytes."""
    names = ["id", *extra]

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                part = batch.slice(start, block_rows)
                vectors = part.column("values")
                lengths = np.diff(vectors.offsets.to_numpy())
                flat = vectors.flatten().to_numpy()
                begins = np.concatenate([[0], np.cumsum(lengths)[:-1]])
                for width in np.unique(lengths).tolist():
                    at = np.flatnonzero(lengths == width)
                    block = flat[begins[at][:, None] + np.arange(width)]
                    yield pa.RecordBatch.from_pydict(
                        {"width": pa.array([width], pa.int32()), "vectors": pa.array([block.tobytes()], pa.binary())}
                        | {n: pa.array([part.column(n).to_numpy()[at].tobytes()], pa.binary()) for n in names})

    return rows.select(*names, "values").mapInArrow(
        run, ", ".join(["width int, vectors binary", *(f"{n} binary" for n in names)]))


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors; they must fit into a long."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if largest < 2 ** 53:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    return queries @ vectors.T


def compare(queries: DataFrame, blocks: DataFrame, pick: Callable, schema: str) -> DataFrame:
    """Score each block of queries against each block of vectors; `pick` makes rows of the scores.

    The product is of blocks, a few thousand times fewer than rows on each side.
    """
    own = [c for c in queries.columns if c not in ("width", "vectors", "id")]
    pairs = blocks.crossJoin(queries.select(F.col("width").alias("query_width"), F.col("vectors").alias("query_vectors"),
                                            F.col("id").alias("query_id"), *own))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                if row["width"] != row["query_width"]:
                    continue
                read = {k: np.frombuffer(v, np.int64) for k, v in row.items() if isinstance(v, bytes)}
                scores = products(read["query_vectors"].reshape(-1, row["width"]),
                                  read["vectors"].reshape(-1, row["width"]))
                usable = read["query_id"][:, None] != read["id"][None, :]
                yield from pick(read, scores, usable)

    return pairs.mapInArrow(run, schema)


def _best(scores: np.ndarray, usable: np.ndarray, k: int) -> np.ndarray:
    """Of each row, the usable scores that reach the row's kth best usable one."""
    if scores.shape[1] <= k:
        return usable
    masked = np.where(usable, scores, BELOW_ALL)
    return usable & (masked >= np.partition(masked, -k, axis=1)[:, -k, None])


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_column: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the k best other vectors of each query by integer inner product.

    Ties go to the smaller id; a query with fewer than k others gets all of
    them.  Vectors that are null, or hold a null or non-finite component, take
    no part, nor do rows without an id; vectors are compared with those of the
    same length.  Rows that repeat a query's id are the query's own.
    """
    whole = common.materialise(whole_vectors(vectors, id_column, vector, scale), "vectors")
    blocks = common.materialise(packed(whole, BLOCK_ROWS), "vector-blocks")
    asked = whole.join(vectors.filter(is_query).select(F.col(id_column).cast("long").alias("id")).distinct(), "id",
                       "left_semi").dropDuplicates(["id"])
    square = F.aggregate("values", F.lit(0.0), lambda s, v: s + v.cast("double") * v)
    bound = int(whole.agg(F.max(square)).first()[0] or 0) + 1  # no inner product is larger than the largest square
    width = 2 * bound + 1
    ranges = asked.select("id", F.lit(-bound).cast("long").alias("low"), F.lit(0).cast("long").alias("above"))
    while width > 1:
        step = -(-width // BINS)
        queries = common.materialise(packed(asked.join(ranges, "id"), QUERY_ROWS, ("low", "above")), "query-blocks")

        def histogram(read, scores, usable, width=width, step=step):
            low = read["low"][:, None]
            inside = usable & (scores >= low) & (scores - low < width)
            rows, columns = np.nonzero(_best(scores, inside, k))
            bins = (scores[rows, columns] - read["low"][rows]) // step
            found, n = np.unique(rows * BINS + bins, return_counts=True)
            yield pa.RecordBatch.from_pydict({"id": pa.array(read["query_id"][found // BINS]),
                                              "bin": pa.array(found % BINS), "n": pa.array(n)})

        down = Window.partitionBy("id").orderBy(F.desc("bin"))
        counts = compare(queries, blocks, histogram, "id long, bin long, n long").groupBy("id", "bin").agg(
            F.sum("n").alias("n"))
        kth = (counts.join(ranges, "id").withColumn("reached", F.col("above") + F.sum("n").over(down))
               .withColumn("last", F.row_number().over(Window.partitionBy("id").orderBy("bin")) == 1)
               .filter(((F.col("reached") >= k) & (F.col("reached") - F.col("n") < k))
                       | (F.col("last") & (F.col("reached") < k)))
               .select("id", (F.col("low") + F.col("bin") * step).alias("low"),
                       (F.col("reached") - F.col("n")).alias("above")))
        ranges, width = common.materialise(kth, "ranges"), step
    queries = common.materialise(packed(asked.join(ranges, "id"), QUERY_ROWS, ("low",)), "query-blocks")

    def reach(read, scores, usable):
        kept = _best(scores, usable & (scores >= read["low"][:, None]), k)
        rows, columns = np.nonzero(kept)
        found = scores[rows, columns]
        order = np.lexsort((read["id"][columns], -found, rows))
        rows, columns, found = rows[order], columns[order], found[order]
        first = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]])) if len(rows) else np.empty(0, np.int64)
        place = np.arange(len(rows)) - np.repeat(first, np.diff(np.append(first, len(rows))))
        rows, columns, found = (x[place < k] for x in (rows, columns, found))  # of equal scores, the smallest ids
        yield pa.RecordBatch.from_pydict({"query_id": pa.array(read["query_id"][rows]),
                                          "id": pa.array(read["id"][columns]), "score": pa.array(found)})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (compare(queries, blocks, reach, "query_id long, id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = table(spark, base_dir, "embeddings")
    return (top_k(vectors, F.col("vec_id") % 50 == 0)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))
