"""The consumer side as one plan: messages to collections, dead letters and load metrics."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.operators import messages as M
from ledgerline.sources import sinks


class LoadRun:
    """One load of a set of messages against the stored submission collection.

    `remap` names further topics, each with the topic like which it is loaded.
    """

    def __init__(self, messages: DataFrame, stored: DataFrame, as_of: dt.datetime, remap: dict[str, str] | None = None):
        self.messages = messages
        self.stored = stored
        self.as_of = as_of
        self.remap = remap

    @cached_property
    def decoded(self) -> DataFrame:
        return M.decode(self.messages, self.remap)

    @cached_property
    def sub_outcomes(self) -> DataFrame:
        return M.unique_insert(M.normalize_sub(self.decoded, self.as_of), self.stored)

    @cached_property
    def outcomes(self) -> DataFrame:
        return M.load_outcomes(self.decoded, self.sub_outcomes)

    @cached_property
    def dead_letters(self) -> DataFrame:
        return M.dead_letters(self.decoded, self.as_of)

    @cached_property
    def summary(self) -> DataFrame:
        return M.load_summary(self.outcomes)

    def collection(self, name: str) -> DataFrame:
        if name == specs.NUM.collection:
            return M.normalize_num(self.decoded, self.as_of)
        if name == specs.PRE.collection:
            return M.normalize_pre(self.decoded, self.as_of)
        if name == specs.TAG.collection:
            return M.normalize_tag(self.decoded, self.as_of)
        if name == specs.README_COLLECTION:
            return M.readme_passthrough(self.decoded, self.as_of)
        if name == specs.SUB.collection:
            return self.sub_outcomes.filter(F.col("outcome") == "inserted").drop("outcome", "partition", "offset")
        raise KeyError(name)

    def cache(self) -> "LoadRun":
        """Keep the decoded messages and submission outcomes for the several writes of one load."""
        self.decoded.persist(StorageLevel.MEMORY_AND_DISK)
        self.sub_outcomes.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def release(self) -> None:
        self.sub_outcomes.unpersist()
        self.decoded.unpersist()

    def write(self, out_dir: str, collections: list[str] | None = None, mode: str = "append",
              load: str | None = None) -> DataFrame:
        """Write collections, dead letters, outcomes and metrics under `out_dir`; returns this load's outcomes.

        Loads add to what is there.  Without `collections` all five are written.
        A load with a name writes into folders of that name, see `Journal`.
        """
        outcomes = f"{out_dir}/outcomes/load={load or uuid.uuid4().hex}"
        own = f"/load={load}" if load else ""
        names = list(specs.COLLECTION_OF_TOPIC.values()) if collections is None else collections
        lookup = {t.collection: t.lookup for t in specs.TABLES}
        self.cache()
        try:
            for name in names:
                sinks.write_collection(self.collection(name), f"{out_dir}/collections/{name}{own}",
                                       lookup.get(name, ()), mode)
            sinks.write_dead_letters(self.dead_letters, f"{out_dir}/dead_letters{own}", mode)
            self.outcomes.write.mode(mode).parquet(outcomes)
            written = self.messages.sparkSession.read.parquet(outcomes)
            M.load_summary(written).write.mode(mode).parquet(f"{out_dir}/metrics{own}")
        finally:
            self.release()
        return written


def submission_collection(stored: DataFrame, sub_outcomes: DataFrame) -> DataFrame:
    """The submission collection after a load: stored rows unchanged plus the inserted ones."""
    cols = ["adsh", "cik", "name", "form", "period", "fy", "fp", "filed", "accepted", "wksi", "detail", "prevrpt",
            "created_at", "kafka_metadata"]
    old = stored.select(*[F.col(c) for c in cols], F.lit("stored").alias("source"))
    new = (sub_outcomes.filter(F.col("outcome") == "inserted")
           .select(*[F.col(c) for c in cols], F.lit("loaded").alias("source")))
    return old.unionByName(new)
