"""Uniform shuffle of rows into shards of exact sizes.

The rows lie in blocks, given by a hash of their key.  How many rows each block
sends to each shard is drawn from the distribution that a uniform shuffle has, a
multivariate hypergeometric one whose column sums are the shard sizes.  A block
then orders its rows at random and deals them out by these counts.  In its shard
every row knows its place among the incoming rows, and a random permutation of
the places gives its slot, so no shard has to be sorted in one task.
"""

from __future__ import annotations

import math
import random
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm import common

# The driver's table of counts has at most so many rows, one for each block.
MOST_BLOCKS = 4096
BLOCK_ROWS = 4000
# Rows of one shard that one task of the exchange receives.
SLICE_ROWS = 2000
# Rounds of the permutation of places.
ROUNDS = 40


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of `draws` rows taken from good + bad rows without return are good."""
    low, high = max(0, draws - bad), min(good, draws)
    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))
    if low == high:
        return low
    log_choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    chance = math.exp(log_choose(good, mode) + log_choose(bad, draws - mode) - log_choose(good + bad, draws))
    left = rng.random() - chance
    up, down, above, below = mode, mode, chance, chance
    while left >= 0 and (up < high or down > low):  # outwards from the most likely count
        if up < high:
            above *= (good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1))
            up += 1
            left -= above
            if left < 0:
                return up
        if down > low:
            below *= down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1))
            down -= 1
            left -= below
            if left < 0:
                return down
    return mode


def communication_matrix(blocks: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard; row sums are the blocks' sizes, column sums the shards'."""
    rng, free, matrix = random.Random(seed), list(shards), []
    for size in blocks:
        row, places = [], sum(free)
        for room in free:
            n = hypergeometric(rng, room, places - room, size - sum(row))
            places -= room
            row.append(n)
        free = [room - n for room, n in zip(free, row)]
        matrix.append(row)
    return matrix


def shard_sizes(rows: int, shards: int) -> list[int]:
    return [rows // shards + (i < rows % shards) for i in range(shards)]


def permuted(place: Column, size: Column, key: Column, seed: int) -> Column:
    """A keyed random permutation of 0 .. size - 1.

    In each round every place has a partner, and a hash of the pair decides
    whether the two change places.
    """
    def swap(at: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(F.lit(seed), key, step), size) - at, size)
        change = F.xxhash64(F.lit(seed + 1), key, step, F.greatest(at, partner)).bitwiseAND(F.lit(1)) == 1
        return F.when(change, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), place, swap)


def shuffle_into_shards(rows: DataFrame, shards: int, keys: list[str], seed: int = 1) -> DataFrame:
    """`rows` with `shard` and `slot`, dealt over tasks by shard and slot and in that order.

    Shard sizes differ by one row at most; slots of a shard run from 0 without
    gaps.  `keys` should tell rows apart: rows that are equal in all keys (nulls
    too) may change places with each other, with no effect on the sizes.  An
    empty table stays empty.  Columns called shard or slot are replaced.
    """
    rows = rows.drop("shard", "slot")
    fine = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(MOST_BLOCKS))
    sizes = {r.fine: r.n for r in rows.groupBy(fine.alias("fine")).agg(F.count("*").alias("n")).collect()}
    total = sum(sizes.values())
    blocks = min(MOST_BLOCKS, max(1, total // BLOCK_ROWS))
    own = reduce(lambda out, f: out | {f * blocks // MOST_BLOCKS: out.get(f * blocks // MOST_BLOCKS, 0) + sizes[f]},
                 sizes, {})
    places = shard_sizes(total, shards)
    matrix = communication_matrix([own.get(b, 0) for b in range(blocks)], places, seed)
    plan, before = [], [0] * shards
    for block, counts in enumerate(matrix):
        ends = [sum(counts[:i + 1]) for i in range(shards)]
        plan.append((block, ends, [b - (e - n) for b, e, n in zip(before, ends, counts)]))
        before = [b + n for b, n in zip(before, counts)]
    spark = rows.sparkSession
    dealt = spark.createDataFrame(plan, "__block int, __ends array<long>, __shift array<long>")
    order = Window.partitionBy("__block").orderBy(F.xxhash64(F.lit(seed + 2), *keys), *keys)
    rank = F.col("__rank")
    shard = F.size(F.filter("__ends", lambda end: end <= rank))
    size = F.element_at(F.lit(places), F.col("shard") + 1).cast("long")
    columns = [F.col(f"`{c}`") for c in rows.columns]
    return (rows.withColumn("__block", F.floor(fine * blocks / MOST_BLOCKS).cast("int"))
            .withColumn("__rank", F.row_number().over(order).cast("long") - 1)
            .join(F.broadcast(dealt), "__block")  # MOST_BLOCKS rows at most
            .withColumn("shard", shard)
            .withColumn("__place", rank + F.element_at("__shift", F.col("shard") + 1))
            .withColumn("slot", permuted(F.col("__place"), size, F.col("shard"), seed + 3))
            .select(*columns, "shard", "slot")
            .repartition(F.col("shard"), F.floor(F.col("slot") / SLICE_ROWS))
            .sortWithinPartitions("shard", "slot"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in forty shards whose row counts differ by one at most."""
    docs = common.documents(spark, base_dir).select("doc_id", "text")
    text = F.col("text").cast("binary")
    return shuffle_into_shards(docs, 40, ["doc_id"]).select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
