"""Standard tags closest in wording to the tags that filers define themselves."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

import ledgerline
from ledgerline.session import fresh_dir

# Executors need not have the package installed.
cloudpickle.register_pickle_by_value(ledgerline)

WORD = r"[\p{L}\p{Nd}]+"
# About how many custom wordings meet how many standard tags in one task at a time.
CUSTOM_BLOCK = 4_000
STANDARD_BLOCK = 8_000


def tag_wordings(tag: DataFrame) -> DataFrame:
    """(tag, version, custom, words) by the first arrival of each tag; `words` is sorted, each word once."""
    firsts = (tag.filter("tag is not null and version is not null").groupBy("tag", "version")
              .agg(F.min_by(F.struct("custom", "tlabel", "doc"), F.struct("modification_time", "path", "line_no")).alias("t")))
    found = F.regexp_extract_all(F.concat_ws(" ", "t.tlabel", "t.doc"), F.lit(WORD), F.lit(0))
    return (firsts.select("tag", "version", F.col("t.custom").alias("custom"),
                          F.array_sort(F.array_distinct(F.transform(found, F.lower))).alias("words"))
            .filter("custom is not null and size(words) > 0"))


def closest_in_block(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For tables (words) and (words, tag, version): the k best tags for each wording, of those that share a word.

    An index from words to tags counts the shared words of one wording with all tags at once.
    """

    def run(custom: pa.Table, standard: pa.Table) -> pa.Table:
        standard = standard.sort_by([("tag", "ascending"), ("version", "ascending")])
        wordings, others = (t["words"].combine_chunks() for t in (custom, standard))
        codes = pa.concat_arrays([wordings.flatten(), others.flatten()]).dictionary_encode()
        each = codes.indices.to_numpy()
        sizes, other_sizes = (np.asarray(a.value_lengths(), np.int64) for a in (wordings, others))
        own, other = each[:sizes.sum()], each[sizes.sum():]
        holders = np.repeat(np.arange(len(others)), other_sizes)[np.argsort(other, kind="stable")]
        holders = np.split(holders, np.cumsum(np.bincount(other, minlength=len(codes.dictionary)))[:-1])
        rows, found, similarities = [], [], []
        for i, words in enumerate(np.split(own, np.cumsum(sizes)[:-1])):
            shared = np.bincount(np.concatenate([holders[w] for w in words]), minlength=len(others))
            similarity = shared / (len(words) + other_sizes - shared)
            least = np.partition(similarity, -k)[-k] if k < len(others) else 0.0
            near = np.flatnonzero((similarity >= least) & (shared > 0))  # in the order of their names
            near = near[np.argsort(-similarity[near], kind="stable")][:k]
            rows.append(np.full(len(near), i))
            found.append(near)
            similarities.append(similarity[near])
        at = pa.array(np.concatenate(found))
        return pa.table({"words": custom["words"].take(pa.array(np.concatenate(rows))), "standard_tag": standard["tag"].take(at),
                         "standard_version": standard["version"].take(at), "similarity": np.concatenate(similarities)})

    def either(custom: pa.Table, standard: pa.Table) -> pa.Table:
        return run(custom, standard) if len(custom) and len(standard) else FOUND.empty_table()

    return either


FOUND = pa.schema([("words", pa.list_(pa.string())), ("standard_tag", pa.string()), ("standard_version", pa.string()),
                   ("similarity", pa.float64())])


def custom_tag_matches(tag: DataFrame, k: int = 3) -> DataFrame:
    """The k standard tags most similar to each custom tag, by shared words over all words of both.

    Every custom wording is compared with every standard tag, since words that
    most tags use can decide.  Equal wordings are compared once.  Both sides are
    cut into blocks; each pair of blocks meets in one task and leaves its k best.
    """
    path = f"{fresh_dir(tag.sparkSession, 'tag-wordings')}/table"
    tag_wordings(tag).write.parquet(path)
    wordings = tag.sparkSession.read.parquet(path)
    # Of standard tags with equal words, only the first k by name can be among the best.
    named = Window.partitionBy("words").orderBy("tag", "version")
    standard = (wordings.filter("not custom").withColumn("_n", F.row_number().over(named)).filter(F.col("_n") <= k)
                .select("words", "tag", "version"))
    custom = wordings.filter("custom").select("words").distinct()
    sizes = wordings.agg(F.count_if("custom"), F.count_if(~F.col("custom"))).first()
    rows, columns = (-(-n // block) or 1 for n, block in zip(sizes, (CUSTOM_BLOCK, STANDARD_BLOCK)))

    def blocks(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = custom.select("words", F.pmod(F.xxhash64("words"), F.lit(rows)).cast("int").alias("row"), blocks(columns).alias("column"))
    right = standard.select("words", "tag", "version", blocks(rows).alias("row"),
                            F.pmod(F.xxhash64("tag", "version"), F.lit(columns)).cast("int").alias("column"))
    near = left.groupBy("row", "column").cogroup(right.groupBy("row", "column")).applyInArrow(
        closest_in_block(k), "words array<string>, standard_tag string, standard_version string, similarity double")

    best = Window.partitionBy("words").orderBy(F.desc("similarity"), "standard_tag", "standard_version")
    matches = near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return (wordings.filter("custom").join(matches, "words")
            .select("tag", "version", "rank", "standard_tag", "standard_version", "similarity"))
