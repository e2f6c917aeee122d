"""Reports over landed files, topics and collections together: lost filings and changing record layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.functions import jsonvalue as J
from ledgerline.operators.messages import committed_positions


def filing_trace(landed_sub: DataFrame, landed_num: DataFrame, published_sub: DataFrame, published_num: DataFrame,
                 stored: DataFrame, offsets: DataFrame, group: str) -> DataFrame:
    """How far each filing came: landed, published, consumed by `group`, stored.

    `published_sub` and `published_num` are normalised records with their
    kafka_metadata.  All sources are counted in one grouping by filing, which
    adds up the many rows of a large filing before they are shuffled.  Filings
    that only numbers name are left out.
    """
    flags = ("landed", "published", "consumed", "stored")
    counts = ("landed_numbers", "published_numbers")

    def rows(df: DataFrame, **found) -> DataFrame:
        return df.filter("adsh is not null").select("adsh", *[F.lit(found.get(f, False)).alias(f) for f in flags],
                                                    *[F.lit(found.get(c, 0)).cast("long").alias(c) for c in counts])

    read = (committed_positions(offsets.filter(F.col("group_id") == group)).filter(F.col("topic") == specs.SUB.topic)
            .select("partition", "committed_offset"))  # one row for each partition of a topic
    messages = (published_sub.select("adsh", F.col("kafka_metadata.partition").alias("partition"),
                                     F.col("kafka_metadata.offset").alias("offset"))
                .join(F.broadcast(read), "partition", "left"))
    consumed = F.coalesce(F.col("offset") < F.col("committed_offset"), F.lit(False))
    found = (rows(landed_sub, landed=True).unionByName(rows(messages, published=True, consumed=consumed))
             .unionByName(rows(stored, stored=True)).unionByName(rows(landed_num, landed_numbers=1))
             .unionByName(rows(published_num, published_numbers=1)))
    status = (F.when(F.col("stored"), "stored").when(F.col("consumed"), "lost").when(F.col("published"), "waiting")
              .otherwise("unpublished"))
    return (found.groupBy("adsh").agg(*[F.max(f).alias(f) for f in flags], *[F.sum(c).alias(c) for c in counts])
            .filter("landed or published or stored").select("adsh", *flags, status.alias("status"), *counts))


def schema_drift(decoded: DataFrame) -> DataFrame:
    """The top-level fields of each topic's messages by JSON type, with their share and first and last time.

    Each message also gives a row without a field, which counts the topic's messages in the same pass.
    """
    declared = F.create_map(*[x for t in specs.TABLES for x in (F.lit(t.topic), F.lit(t.names))])
    fields = F.transform(F.map_entries("fields"), lambda e: F.struct(
        e["key"].alias("field"), J.json_type(e["value"]).alias("type")))
    none = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("type")))
    counts = (decoded.filter("status = 'ok'").select("topic", "timestamp", F.explode(F.concat(none, fields)).alias("f"))
              .groupBy("topic", "f.field", "f.type")
              .agg(F.count("*").alias("messages"), F.min("timestamp").alias("first_seen"),
                   F.max("timestamp").alias("last_seen")))
    total = F.max(F.when(F.col("field").isNull(), F.col("messages"))).over(Window.partitionBy("topic"))
    known = F.coalesce(F.array_contains(F.try_element_at(declared, F.col("topic")), F.col("field")), F.lit(False))
    return (counts.withColumn("total", total).filter("field is not null")
            .select("topic", "field", "type", "messages", (F.col("messages") / F.col("total")).alias("share"), "first_seen",
                    "last_seen", known.alias("declared")))
