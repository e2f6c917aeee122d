"""Landed topic messages: decode, normalise, first-wins insert, dead letters and outcomes.

Messages use the broker source layout (key, value, topic, partition, offset,
timestamp, timestampType), so the same code serves a Kafka stream, a Parquet
landing table or a micro-batch.  Rows with equal (topic, partition, offset)
are copies of one message; they collapse before any per-message work.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.functions import jsonvalue as J

MESSAGE_ID = ["topic", "partition", "offset"]
LINEAGE_FIELDS = ("created_at", "kafka_metadata")


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).  Copies are identical, so any one is kept;
    the aggregate behind dropDuplicates runs map-side first, so repeated copies never
    pile up in one task."""
    return messages.dropDuplicates(MESSAGE_ID)


def decode(messages: DataFrame, remap: dict[str, str] | None = None) -> DataFrame:
    """Distinct messages with `text`, `status` and `fields` (map<string,variant> for 'ok').

    `rules` is the topic by whose rules a message is loaded: its own, or the one that `remap` gives for it.
    """
    rules = F.col("topic")
    for topic, like in (remap or {}).items():
        rules = F.when(F.col("topic") == topic, F.lit(like)).otherwise(rules)
    return J.decode_frame(distinct_messages(messages)).withColumn("rules", rules)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode status and sorted top-level field names of every message."""
    return decode(messages).select(
        *MESSAGE_ID, "status",
        F.when(F.col("status") == "ok", F.array_sort(F.map_keys("fields"))).alias("field_names"))


def lineage(as_of: dt.datetime) -> list[Column]:
    """created_at (the load time) and kafka_metadata (source message, timestamp in epoch ms)."""
    return [
        F.lit(as_of).cast("timestamp").alias("created_at"),
        F.struct(F.col("topic"), F.col("partition"), F.col("offset"),
                 F.unix_millis(F.col("timestamp")).alias("timestamp")).alias("kafka_metadata"),
    ]


def _extras(declared: list[str]) -> Column:
    undeclared = F.map_filter(F.col("fields"), lambda k, v: ~k.isin(*declared, *LINEAGE_FIELDS))
    return F.transform_values(undeclared, lambda k, v: F.coalesce(
        J.as_text(v, J.json_type(v), F.col("written")[k]), F.lit("null"))).alias("extras")


def _f(name: str) -> tuple[Column, Column]:
    """A declared field's value and its JSON type."""
    return F.col(f"_v_{name}"), F.col(f"_t_{name}")


def _text(name: str) -> Column:
    return J.as_text(*_f(name), F.col("written")[name])


def _ok(decoded: DataFrame, topic: str) -> DataFrame:
    return decoded.filter((F.col("rules") == topic) & (F.col("status") == "ok"))


def _written(decoded: DataFrame, topic: str, converted: list[str]) -> DataFrame:
    """A topic's objects with their fields as written, if any but the `converted` ones has to be taken from there.

    Strings are whole in `fields` already, so most messages need no second reading.
    """
    return J.with_object_texts(_ok(decoded, topic), "text", "written", J.has_other_than_text(F.col("fields"), converted))


def _declared(decoded: DataFrame, spec: specs.TableSpec, converted: list[str]) -> DataFrame:
    """A table's objects as `_written` gives them, with the value and JSON type of each declared field as columns."""
    values = _written(decoded, spec.topic, converted).select(
        "*", *[F.col("fields")[n].alias(f"_v_{n}") for n in spec.names])
    return values.select("*", *[J.json_type(F.col(f"_v_{n}")).alias(f"_t_{n}") for n in spec.names])


def normalize_num(decoded: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Reported-numbers records: qtrs, value and ddate retyped, lineage added."""
    s = specs.NUM
    conv = {"qtrs": J.lenient_int(*_f("qtrs"), F.lit(0)), "value": J.lenient_double(*_f("value")),
            "ddate": J.date_text(*_f("ddate"))}
    cols = [conv.get(n, _text(n)).alias(n) for n in s.names]
    return _declared(decoded, s, list(conv)).select(*cols, _extras(s.names), *lineage(as_of))


def normalize_pre(decoded: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Statement-presentation records: report, line and inpth retyped, lineage added."""
    s = specs.PRE
    null_int = F.lit(None).cast("int")
    conv = {"report": J.lenient_int(*_f("report"), null_int), "line": J.lenient_int(*_f("line"), null_int),
            "inpth": J.one_flag(*_f("inpth"))}
    cols = [conv.get(n, _text(n)).alias(n) for n in s.names]
    return _declared(decoded, s, list(conv)).select(*cols, _extras(s.names), *lineage(as_of))


def normalize_sub(decoded: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Submission records with dates, fiscal year and flags, before the first-wins insert.

    Keeps partition and offset, which decide arrival order.
    """
    s = specs.SUB
    null_int = F.lit(None).cast("int")
    as_written = ("cik", "sic", "nciks")
    accepted, accepted_type = _f("accepted")
    conv = {
        **{n: J.strict_int(*_f(n), F.col("written")[n]) for n in as_written},
        "fy": J.lenient_int(*_f("fy"), null_int),
        "period": J.date_text(*_f("period")), "filed": J.date_text(*_f("filed")),
        "accepted": F.when(accepted_type == "string", J.prefix_date_text(F.variant_get(accepted, "$", "string"))),
        "wksi": J.one_flag(*_f("wksi")), "detail": J.one_flag(*_f("detail")), "prevrpt": J.bool_only(*_f("prevrpt")),
    }
    cols = [conv.get(n, _text(n)).alias(n) for n in s.names]
    return _declared(decoded, s, [n for n in conv if n not in as_written]).select(
        *cols, _extras(s.names), *lineage(as_of), "partition", "offset")


def normalize_tag(decoded: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Taxonomy-tag records: custom and abstract retyped, lineage added."""
    s = specs.TAG
    conv = {"custom": J.one_flag(*_f("custom")), "abstract": J.one_flag(*_f("abstract"))}
    cols = [conv.get(n, _text(n)).alias(n) for n in s.names]
    return _declared(decoded, s, list(conv)).select(*cols, _extras(s.names), *lineage(as_of))


def readme_passthrough(decoded: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Free-form objects stored unchanged, minus fields named like the lineage columns."""
    skip = F.array(*[F.lit(n) for n in LINEAGE_FIELDS])
    payload = F.to_json(F.map_filter(F.col("fields"), lambda k, v: ~F.array_contains(skip, k)))
    return _ok(decoded, specs.README_TOPIC).select(payload.alias("payload"), *lineage(as_of))


def adsh_key(c: Column) -> list[Column]:
    """Join key on adsh that treats NULL as one ordinary value."""
    return [c.isNull().alias("_k_null"), F.coalesce(c, F.lit("")).alias("_k_text")]


def unique_insert(sub: DataFrame, stored: DataFrame) -> DataFrame:
    """'inserted' for the first arrival of an adsh that is not stored yet, else 'duplicate'.

    Arrival order is (partition, offset).  The first arrival per adsh comes from
    a grouped min, which is combined map-side, so one very common adsh costs
    one row in the shuffle; the rows then join back to it.

    `stored` can have columns partition and offset, of submissions that other
    batches of the same load inserted.  An earlier arrival still wins over these,
    so that the result does not depend on how messages fall into batches.
    """
    keyed = sub.select("*", *adsh_key(F.col("adsh")))
    arrival = F.struct("partition", "offset", "kafka_metadata.topic")  # several topics can hold submissions
    firsts = keyed.groupBy("_k_null", "_k_text").agg(F.min(arrival).alias("_first"))
    never = F.lit(-1)  # before any arrival
    place = ([F.coalesce(F.col(c), never).alias(c) for c in ("partition", "offset")] if "offset" in stored.columns
             else [never.alias("partition"), never.cast("long").alias("offset")])
    stored_keys = (stored.select(*adsh_key(F.col("adsh")), F.struct(*place).alias("_place"))
                   .groupBy("_k_null", "_k_text").agg(F.min("_place").alias("_stored")))
    joined = (keyed.join(firsts, ["_k_null", "_k_text"])
              .join(stored_keys, ["_k_null", "_k_text"], "left"))
    inserted = (arrival == F.col("_first")) & (
        F.col("_stored").isNull() | (F.struct("partition", "offset") < F.col("_stored")))
    return joined.withColumn("outcome", F.when(inserted, F.lit("inserted")).otherwise(F.lit("duplicate"))).drop(
        "_k_null", "_k_text", "_first", "_stored")


def dead_letters(decoded: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every message that cannot be loaded, wrapped for its topic's dead-letter queue."""
    mapped = F.col("rules").isin(*specs.MAPPED_TOPICS)
    kind = F.when(~mapped, F.lit("unknown_topic")).otherwise(F.col("status"))
    payload = F.when(F.col("value").isNull(), F.lit(None).cast("string")).when(
        F.is_valid_utf8(F.col("text")), F.col("text")).otherwise(F.base64("value"))
    failed_at = as_of.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")
    return (decoded.filter(~mapped | (F.col("status") != "ok"))
            .select(F.col("topic").alias("original_topic"),
                    F.concat(F.col("topic"), F.lit(specs.DLQ_SUFFIX)).alias("dlq_topic"),
                    "partition", "offset", payload.alias("message_payload"), kind.alias("error_kind"),
                    F.lit(failed_at).alias("failed_at")))


def write_failures(decoded: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Dead letters for messages whose collection write failed."""
    failed_at = as_of.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")
    return decoded.select(F.col("topic").alias("original_topic"),
                          F.concat(F.col("topic"), F.lit(specs.DLQ_SUFFIX)).alias("dlq_topic"),
                          "partition", "offset", F.col("text").alias("message_payload"),
                          F.lit("collection_write_failed").alias("error_kind"), F.lit(failed_at).alias("failed_at"))


def load_outcomes(decoded: DataFrame, sub_outcomes: DataFrame) -> DataFrame:
    """Outcome and collection of every message: inserted, duplicate or dead_letter."""
    collection = F.create_map(*[x for t, c in specs.COLLECTION_OF_TOPIC.items() for x in (F.lit(t), F.lit(c))])
    mapped = F.col("rules").isin(*specs.MAPPED_TOPICS)
    others = (decoded.filter(~((F.col("rules") == specs.SUB.topic) & (F.col("status") == "ok")))
              .select(*MESSAGE_ID,
                      F.when(mapped & (F.col("status") == "ok"), F.lit("inserted")).otherwise(
                          F.lit("dead_letter")).alias("outcome"),
                      F.when(mapped & (F.col("status") == "ok"), collection[F.col("rules")]).alias("collection")))
    subs = sub_outcomes.select("kafka_metadata.topic", "partition", "offset", "outcome",
                               F.lit(specs.SUB.collection).alias("collection"))
    return others.unionByName(subs)


def load_summary(outcomes: DataFrame) -> DataFrame:
    """Per topic: messages read, inserted, rejected as duplicates and dead-lettered."""
    return outcomes.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("outcome") == "inserted").alias("inserted"),
        F.count_if(F.col("outcome") == "duplicate").alias("duplicates"),
        F.count_if(F.col("outcome") == "dead_letter").alias("dead_letters"),
    )


def replayed_messages(messages: DataFrame) -> DataFrame:
    """Messages held by more than one row."""
    return (messages.groupBy(*MESSAGE_ID).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def repeated_payloads(messages: DataFrame) -> DataFrame:
    """Producer retries: distinct messages of a topic with equal key and value bytes."""
    d = distinct_messages(messages).filter(F.col("value").isNotNull())
    return (d.groupBy("topic", "key", "value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("partition", "offset")).alias("first"))
            .filter(F.col("copies") >= 2)
            .select("topic", F.col("first.partition").alias("first_partition"),
                    F.col("first.offset").alias("first_offset"),
                    F.col("key").cast("string").alias("key_text"), "copies"))


def late_messages(messages: DataFrame, threshold_seconds: float = 0.0, block: int = 1 << 20) -> DataFrame:
    """Messages stamped earlier than some smaller offset of the same partition.

    The running maximum of timestamps is computed per block of `block` offsets
    and carried between blocks through a small per-block table, so no window
    ever holds more than one block of a partition.
    """
    d = distinct_messages(messages).select(*MESSAGE_ID, "timestamp").withColumn(
        "_block", F.floor(F.col("offset") / F.lit(block)))
    part = ["topic", "partition"]
    blocks = d.groupBy(*part, "_block").agg(F.max("timestamp").alias("_bmax"))
    before = Window.partitionBy(*part).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select(*part, "_block", F.max("_bmax").over(before).alias("_prev"))
    within = Window.partitionBy(*part, "_block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.greatest(F.col("_prev"), F.max("timestamp").over(within))
    behind_us = F.unix_micros(F.col("_ahead")) - F.unix_micros(F.col("timestamp"))
    return (d.join(prefix, [*part, "_block"])
            .withColumn("_ahead", ahead)
            .filter(behind_us > F.lit(int(threshold_seconds * 1_000_000)))
            .select(*MESSAGE_ID, "timestamp", (behind_us / 1000).cast("bigint").alias("behind_ms")))


def busiest_keys(messages: DataFrame, k: int = 10) -> DataFrame:
    """Per topic, the k keys carrying the most messages and their share of the topic."""
    from ledgerline.operators.profile import first_rows

    d = distinct_messages(messages)
    counts = d.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("messages"))
    totals = counts.groupBy("topic").agg(F.sum("messages").alias("_total"))
    order = [F.col("messages").desc(), F.col("key").asc_nulls_last()]
    top = first_rows(counts, ["topic"], order, k)
    w = Window.partitionBy("topic").orderBy(*order)
    return (top.join(totals, "topic")
            .select("topic", F.row_number().over(w).cast("int").alias("rank"),
                    F.col("key").cast("string").alias("key_text"), F.col("messages").cast("bigint").alias("messages"),
                    (F.col("messages") / F.col("_total")).alias("share")))


def committed_positions(offsets: DataFrame) -> DataFrame:
    """Latest commit of each (group, topic, partition); the greatest offset among equal times."""
    return (offsets.groupBy("group_id", "topic", "partition")
            .agg(F.max(F.struct("committed_at", "committed_offset")).alias("_c"))
            .select("group_id", "topic", "partition", F.col("_c.committed_offset").alias("committed_offset")))


def consumer_lag(offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """How far each group's committed position trails the newest landed message."""
    ends = messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    return (committed_positions(offsets).join(ends, ["topic", "partition"], "left")
            .select("group_id", "topic", "partition", "committed_offset",
                    F.coalesce("end_offset", F.lit(0)).cast("bigint").alias("end_offset"))
            .withColumn("lag", F.greatest(F.col("end_offset") - F.col("committed_offset"), F.lit(0)).cast("bigint")))


def resume_selection(messages: DataFrame, offsets: DataFrame, group: str = "filing-loader") -> DataFrame:
    """Messages a resumed group reads: mapped topics, at or after the committed position.

    The positions go to the messages: a join by partition would put each partition into one task.
    """
    pos = committed_positions(offsets.filter(F.col("group_id") == group)).drop("group_id")
    d = messages.filter(F.col("topic").isin(*specs.MAPPED_TOPICS))
    return (d.join(F.broadcast(pos), ["topic", "partition"], "left")  # one row for each partition
            .filter(F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset")))
            .drop("committed_offset"))


def replay_selection(messages: DataFrame, topics: list[str], from_ts: dt.datetime) -> DataFrame:
    """Messages of the chosen topics from each partition's first offset stamped at or after `from_ts`."""
    d = messages.filter(F.col("topic").isin(*topics))
    starts = (d.filter(F.col("timestamp") >= F.lit(from_ts).cast("timestamp"))
              .groupBy("topic", "partition").agg(F.min("offset").alias("_start")))
    return (d.join(F.broadcast(starts), ["topic", "partition"])  # one row for each partition
            .filter(F.col("offset") >= F.col("_start")).drop("_start"))


# DuckDB statements of the same results, over tables registered under their own names.
# Tests compare the DataFrame operators above with them.

REPLAYED_MESSAGES_SQL = """
SELECT topic, "partition", "offset", count(*)::BIGINT AS copies
FROM filing_messages
GROUP BY topic, "partition", "offset"
HAVING count(*) > 1
"""

REPEATED_PAYLOADS_SQL = """
WITH d AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value
  FROM filing_messages)
SELECT topic, m[1]::INT AS first_partition, m[2]::BIGINT AS first_offset, key_text, copies
FROM (
  SELECT topic, min(["partition"::BIGINT, "offset"]) AS m, decode(key) AS key_text, count(*)::BIGINT AS copies
  FROM d WHERE value IS NOT NULL
  GROUP BY topic, key, value
  HAVING count(*) >= 2)
"""

LATE_MESSAGES_SQL = """
WITH d AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp"
  FROM filing_messages),
w AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
  FROM d)
SELECT topic, "partition", "offset", "timestamp",
       ((epoch_us(ahead) - epoch_us("timestamp")) // 1000)::BIGINT AS behind_ms
FROM w
WHERE ahead > "timestamp"
"""

BUSIEST_KEYS_SQL = """
WITH d AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, key FROM filing_messages),
c AS (SELECT topic, key, count(*) AS messages FROM d GROUP BY topic, key),
t AS (SELECT topic, count(*) AS total FROM d GROUP BY topic)
SELECT topic, rank::INT AS rank, key_text, messages, share
FROM (
  SELECT c.topic,
         row_number() OVER (PARTITION BY c.topic ORDER BY messages DESC, key ASC NULLS LAST) AS rank,
         decode(key) AS key_text, messages::BIGINT AS messages, messages / total AS share
  FROM c JOIN t USING (topic))
WHERE rank <= 10
"""

CONSUMER_LAG_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                 ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM consumer_offsets)
  WHERE rn = 1),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM filing_messages GROUP BY ALL)
SELECT l.group_id, l.topic, l."partition", l.committed_offset,
       coalesce(e.end_offset, 0)::BIGINT AS end_offset,
       greatest(coalesce(e.end_offset, 0) - l.committed_offset, 0)::BIGINT AS lag
FROM latest l LEFT JOIN ends e ON l.topic = e.topic AND l."partition" = e."partition"
"""

RESUMED_MESSAGES_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                 ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM consumer_offsets WHERE group_id = 'filing-loader')
  WHERE rn = 1),
d AS (
  SELECT DISTINCT topic, "partition", "offset" FROM filing_messages
  WHERE topic IN ('financial_numbers', 'presentation_links', 'submission_info', 'tag_info', 'readme_info'))
SELECT d.topic, d."partition", d."offset"
FROM d LEFT JOIN latest l ON d.topic = l.topic AND d."partition" = l."partition"
WHERE l.committed_offset IS NULL OR d."offset" >= l.committed_offset
"""
