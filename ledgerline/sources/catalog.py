"""Reading the landed tables.

A base folder holds one Parquet table per name (``<base>/<name>.parquet``).
Columns are selected explicitly so that scans read only what a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import specs


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table `name` under `base_dir`."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def envelope_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed envelope files: path, modification_time, length, content."""
    return table(spark, base_dir, "envelope_files").select(*specs.ENVELOPE_COLUMNS)


def large_envelope_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed files too big for a reader of whole files, in the same shape as `envelope_files`."""
    return table(spark, base_dir, "large_envelope_files").select(*specs.ENVELOPE_COLUMNS)


def envelope_listing(spark: SparkSession, landing_dir: str, glob: str = "*.json") -> DataFrame:
    """Envelope files straight from a landing folder, in the same shape as `envelope_files`."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
            .load(landing_dir)
            .withColumnRenamed("modificationTime", "modification_time")
            .select(*specs.ENVELOPE_COLUMNS))


def filing_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed topic messages in the message-broker source layout."""
    return table(spark, base_dir, "filing_messages").select(*specs.MESSAGE_COLUMNS)


def log_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "log_records").select("_id", "doc")


def stored_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "stored_submissions")


def expected_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "expected_files").select("path", "run_date")


def consumer_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "consumer_offsets").select(
        "group_id", "topic", "partition", "committed_offset", "committed_at")
