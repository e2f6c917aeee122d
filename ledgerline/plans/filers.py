"""The history of every filer's master data, kept as a table that grows file by file.

Taking files in reads those files only.  Their submissions are stored, and the
histories of the filers they name are written anew beside the older ones; readers
take each filer's newest.  A load counts as a whole or not at all (see `journal`).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerline.functions.text import compact_date
from ledgerline.operators.runs import number_runs
from ledgerline.plans.envelopes import EnvelopeRun
from ledgerline.sources.journal import Journal

MASTER = ["name", "sic", "countryba", "stprba", "cityba", "ein", "afs"]
MASTER_TYPES = "name string, sic int, countryba string, stprba string, cityba string, ein string, afs string"
FILES = "path string"
SUBMISSIONS = f"cik int, filed date, modification_time timestamp, path string, line_no int, adsh string, {MASTER_TYPES}"
VERSIONS = f"cik int, version int, {MASTER_TYPES}, valid_from date, valid_to date, filings long"


def master_versions(submissions: DataFrame) -> DataFrame:
    """One row for each stretch of a filer's submissions that agree in all MASTER columns.

    Submissions count by the day they were filed, then by arrival.  Two NULLs are
    equal; values that come back start a new version.  A version holds until the
    filer's next one starts, which may be on the same day.
    """
    numbered = number_runs(submissions, ["cik"], ["filed", "modification_time"], ["path", "line_no"], MASTER,
                           lambda before, row: ~before.eqNullSafe(row))
    versions = (numbered.groupBy("cik", F.col("run").alias("version"), *MASTER)
                .agg(F.min("filed").alias("valid_from"), F.countDistinct("adsh").alias("filings")))
    following = F.lead("valid_from").over(Window.partitionBy("cik").orderBy("version"))
    return versions.select("cik", "version", *MASTER, "valid_from", following.alias("valid_to"), "filings")


class FilerHistory:
    """The stored history under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.journal = Journal(spark, root)

    def take_in(self, files: DataFrame) -> None:
        """Add the submissions of those `files` that no earlier load has taken."""
        load = uuid.uuid4().hex
        new = files.join(self.journal.rows("files", FILES).select("path"), "path", "left_anti")
        self._write(new.select("path"), "files", load)
        rows = (EnvelopeRun(new).typed_with_time("sub").withColumn("filed", compact_date(F.col("filed")))
                .filter("cik is not null and filed is not null")
                .select("cik", "filed", "modification_time", "path", "line_no", "adsh", *MASTER))
        self._write(rows, "submissions", load)
        added = self.spark.read.schema(SUBMISSIONS).parquet(f"{self.root}/submissions/load={load}")
        earlier = self.journal.rows("submissions", SUBMISSIONS).drop("load")
        touched = earlier.join(added.select("cik").distinct(), "cik", "left_semi")
        self._write(master_versions(touched.unionByName(added)), "versions", load)
        nothing = self.spark.createDataFrame([], "topic string, partition int, committed_offset long")
        self.journal.commit(load, "filer-history", nothing, dt.datetime.now(dt.timezone.utc))

    def versions(self) -> DataFrame:
        """Every filer's versions as of the last load that brought it a submission."""
        loads = self.journal.loads()
        number = F.element_at(F.create_map(*[F.lit(x) for pair in loads.items() for x in pair]), F.col("load"))
        rows = self.journal.rows("versions", VERSIONS).withColumn("_number", number)
        newest = rows.groupBy("cik").agg(F.max("_number").alias("_number"))
        return rows.join(newest, ["cik", "_number"], "left_semi").drop("load", "_number")

    def _write(self, rows: DataFrame, table: str, load: str) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{table}/load={load}")
