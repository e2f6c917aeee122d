"""Input manifest: the files a run expects against the files that landed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def input_manifest(expected: DataFrame, landed: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """Expected (path, run_date) rows with their landed size, plus landed files nobody expects.

    A zero-byte file has landed but not arrived.
    """
    wanted = expected.select("path", "run_date").distinct()
    if run_date is not None:
        wanted = wanted.filter(F.col("run_date") == F.lit(run_date))
    sizes = landed.select("path", "length")
    rows = (wanted.join(sizes, "path", "left")
            .select("path", "run_date", F.lit(True).alias("expected"),
                    F.coalesce(F.col("length") > 0, F.lit(False)).alias("arrived"), "length"))
    unexpected = (sizes.join(expected.select("path"), "path", "left_anti")
                  .select("path", F.lit(None).cast("date").alias("run_date"), F.lit(False).alias("expected"),
                          (F.col("length") > 0).alias("arrived"), "length"))
    return rows.unionByName(unexpected)


# DuckDB statement of the manifest over all run dates, for tests.
INPUT_MANIFEST_SQL = """
WITH w AS (SELECT DISTINCT path, run_date FROM expected_files)
SELECT w.path, w.run_date, true AS expected, coalesce(f.length > 0, false) AS arrived, f.length
FROM w LEFT JOIN envelope_files f USING (path)
UNION ALL
SELECT f.path, NULL::DATE AS run_date, false AS expected, f.length > 0 AS arrived, f.length
FROM envelope_files f
WHERE f.path NOT IN (SELECT path FROM expected_files)
"""
