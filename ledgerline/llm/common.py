"""Helpers that the text and vector jobs share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import ledgerline
from ledgerline.session import fresh_dir
from ledgerline.sources.catalog import table

# Tasks get the library's functions themselves, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(ledgerline)

BITMAP_BITS = 1 << 24
# Tasks turn about so many bytes of a batch into Python objects at once.
PIECE_BYTES = 4_000_000


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "documents")


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet into the shared work folder and read it back.

    Cuts the lineage between stages: a lost executor costs the tasks of one
    stage, and a table that is read twice is computed once.
    """
    path = fresh_dir(df.sparkSession, label) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, without copying them."""
    for batch in batches:
        rows = max(1, batch.num_rows * PIECE_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_batches(df: DataFrame, columns: Callable[[pa.RecordBatch], dict | None], schema: str) -> DataFrame:
    """Apply `columns` (a record batch to the values of each output column) to every batch of `df`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            if (out := columns(batch)) is not None:
                yield pa.RecordBatch.from_pydict(out)

    return df.mapInArrow(run, schema)


def utf8(column: str | Column) -> Column:
    """A text column as its UTF-8 bytes; null counts as the empty text."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(text, F.lit("")).cast("binary")


def is_whole(vector: str) -> Column:
    """True for a vector that is there and holds finite numbers only."""
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return F.coalesce(x.isNotNull() & finite, F.lit(False))


def fold(id_column: str | Column, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its identifier as text, modulo `folds`."""
    key = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.coalesce(F.crc32(key.cast("string").cast("binary")), F.lit(0)) % folds


def bitmap(keys: DataFrame) -> np.ndarray:
    """The column `slot` (0 to BITMAP_BITS - 1) of `keys` as a bitmap of fixed size."""
    place = F.col("slot") + 1  # Spark's first whole bucket of 4,096 bytes holds the values from 1 on
    rows = (keys.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    bits = np.zeros(BITMAP_BITS // 8, np.uint8)
    for r in rows:
        bits[(r.bucket - 1) * 4096:r.bucket * 4096] = np.frombuffer(r.bits, np.uint8)
    return bits
