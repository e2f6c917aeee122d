"""The producer side as one plan: envelope files to typed tables, reports and messages.

`EnvelopeRun` builds every intermediate DataFrame once from a file listing, so
a job that needs several reports reads and parses each file once.  Lines are
redistributed by (path, line_no) after the split, so one very large file is
typed by many tasks rather than one.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.operators import envelope, profile, publish, tabular


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


class EnvelopeRun:
    """All derived frames of one set of envelope files."""

    def __init__(self, files: DataFrame, rebalance: bool = True, stage_dir: str | None = None):
        """`stage_dir`, when given, is a fresh folder in shared storage where the data lines
        are written once, partitioned by table, for jobs that read several tables: each
        table then scans only its own partition instead of parsing the envelopes again."""
        self.files = files
        self.rebalance = rebalance
        self.stage_dir = stage_dir

    @cached_property
    def parsed(self) -> DataFrame:
        return envelope.parse_envelopes(self.files)

    @cached_property
    def scan(self) -> DataFrame:
        return envelope.envelope_scan(self.parsed)

    @cached_property
    def route(self) -> DataFrame:
        return envelope.member_route(self.parsed)

    @cached_property
    def headers(self) -> DataFrame:
        return tabular.member_headers(envelope.routed_members(self.parsed))

    @cached_property
    def lines(self) -> DataFrame:
        lines = tabular.data_lines(self.headers)
        if self.rebalance:
            lines = lines.repartition("path", "line_no")
        if self.stage_dir:
            target = f"{self.stage_dir}/lines"
            lines.write.mode("overwrite").partitionBy("table_name").parquet(target)
            lines = self.files.sparkSession.read.schema(lines.schema).parquet(target)
        return lines

    @cached_property
    def classified(self) -> dict[str, DataFrame]:
        return {t.name: tabular.classify(self.lines, t) for t in specs.TABLES}

    def typed(self, name: str) -> DataFrame:
        return tabular.typed_table(self.classified[name], specs.BY_NAME[name])

    def typed_with_time(self, name: str) -> DataFrame:
        spec = specs.BY_NAME[name]
        return self.classified[name].filter(F.col("reason").isNull()).select(
            "path", "modification_time", "line_no", *[F.col("c_" + n).alias(n) for n in spec.names])

    @cached_property
    def quarantine(self) -> DataFrame:
        return union_all([tabular.row_quarantine(self.classified[t.name]) for t in specs.TABLES])

    @cached_property
    def ragged(self) -> DataFrame:
        return tabular.ragged_rows(self.lines)

    @cached_property
    def null_profile(self) -> DataFrame:
        return union_all([profile.null_profile_of(self.classified[t.name], t) for t in specs.TABLES])

    @cached_property
    def numeric_summary(self) -> DataFrame:
        frames = [profile.numeric_summary_of(self.classified[t.name], t) for t in specs.TABLES]
        return union_all([f for f in frames if f is not None])

    @cached_property
    def parse_summary(self) -> DataFrame:
        return profile.parse_summary(self.headers, self.quarantine)

    @cached_property
    def run_summary(self) -> DataFrame:
        return envelope.run_summary(self.parsed)

    @cached_property
    def messages(self) -> DataFrame:
        return union_all([publish.outgoing_messages(self.classified[t.name], t) for t in specs.TABLES])

    def sample_rows(self, n: int = 3) -> DataFrame:
        return union_all([publish.sample_rows(self.classified[t.name], t, n) for t in specs.TABLES])

    def quality_report(self, threshold: float = 80.0) -> DataFrame:
        """One quality line per file."""
        per_file = self.parsed.select("path", "readable", F.size("members").cast("int").alias("members"))
        routed = (self.route.filter(F.col("status") == "routed").groupBy("path")
                  .agg(F.count(F.lit(1)).cast("int").alias("routed")))
        lines = (self.parse_summary.groupBy("path")
                 .agg(F.sum("total").alias("data_lines"), F.sum("parsed").alias("typed"),
                      F.sum("failed").alias("quarantined")))
        ragged = self.ragged.groupBy("path").agg(F.count(F.lit(1)).alias("ragged"))
        sparse = (profile.null_alert(self.null_profile, threshold).groupBy("path")
                  .agg(F.count(F.lit(1)).cast("int").alias("sparse_columns")))
        out = per_file
        for df in (routed, lines, ragged, sparse):
            out = out.join(df, "path", "left")
        zero = {"routed": "int", "data_lines": "bigint", "typed": "bigint", "quarantined": "bigint",
                "ragged": "bigint", "sparse_columns": "int"}
        return out.select("path", "readable", "members",
                          *[F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c) for c, t in zero.items()])
