"""Runs of neighbouring rows, numbered without bringing a whole group into one task.

A window over a group sorts all of its rows in one task, which a very large group
doesn't allow.  So the rows are numbered within blocks first; a small table with
the first and last row of each block then tells which number each block starts at.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_runs(rows: DataFrame, key: list[str], block: list[str], order: list[str], watched: list[str],
                starts: Callable[[Column, Column], Column]) -> DataFrame:
    """`rows` with `run`, the number of the run that each belongs to, from 1 within its key.

    Rows are taken by `block`, then by `order`, which together must leave no ties
    between rows that differ in `watched`.  `starts` gets the `watched` columns of a row and of the
    one before it, as structs, and tells whether the row starts a new run.  Key
    columns must not be NULL.
    """
    state, place = F.struct(*watched), F.struct(*order)
    within = Window.partitionBy(*key, *block).orderBy(*order)
    before = F.lag(state).over(within)
    marked = rows.withColumn("_starts", F.when(before.isNotNull() & starts(before, state), 1).otherwise(0))
    counted = marked.withColumn("_step", F.sum("_starts").over(within))
    across = Window.partitionBy(*key).orderBy(*block)
    blocks = (counted.groupBy(*key, *block)
              .agg(F.min_by(state, place).alias("_first"), F.max_by(state, place).alias("_last"), F.max("_step").alias("_steps"))
              .withColumn("_before", F.lag("_last").over(across)))
    opens = F.when(F.col("_before").isNull() | starts(F.col("_before"), F.col("_first")), 1).otherwise(0)
    numbered = (blocks.withColumn("_opens", opens)
                .select(*key, *block, (F.sum(F.col("_opens") + F.col("_steps")).over(across) - F.col("_steps")).alias("_base")))
    return (counted.join(numbered, [*key, *block]).withColumn("run", (F.col("_base") + F.col("_step")).cast("int"))
            .drop("_starts", "_step", "_base"))
