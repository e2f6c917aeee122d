"""Ready-to-run jobs over a folder of landed tables.

Each function takes a session and the folder holding the landed tables
(``envelope_files``, ``filing_messages``, ``log_records``,
``stored_submissions``, ``expected_files``, ``consumer_offsets``) and returns
the job's result as a DataFrame.  Parameters that the daily run would pass
(load time, lookback, topics, lookup keys) have documented defaults.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.operators import facts, filings, largefiles, logs, manifest
from ledgerline.operators import messages as M
from ledgerline.operators import profile, publish, sessions, tags, tracing
from ledgerline.plans.envelopes import EnvelopeRun, union_all
from ledgerline.plans.filers import FilerHistory
from ledgerline.plans.loading import LoadRun, submission_collection
from ledgerline.session import fresh_dir
from ledgerline.sources import catalog, lookups, sinks

# Load time stamped on records and dead letters, and check time of the daily log checks.
DEFAULT_AS_OF = dt.datetime(2024, 4, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_GROUP = "filing-loader"
# Replay defaults: the two keyed filing topics, from the first of March.
DEFAULT_REPLAY_TOPICS = (specs.NUM.topic, specs.SUB.topic)
DEFAULT_REPLAY_FROM = dt.datetime(2024, 3, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
# Topic selection default; the last name is not a mapped topic and is dropped.
DEFAULT_SELECTED_TOPICS = (specs.SUB.topic, specs.NUM.topic, "filing_audit")
DEFAULT_DATE_RANGE = (dt.date(2023, 1, 1), dt.date(2023, 6, 30))


def _run(spark: SparkSession, base: str, staged: bool = False) -> EnvelopeRun:
    """The envelope plan over the landed files; `staged` writes the data lines once for jobs
    that read several tables."""
    stage = fresh_dir(spark, "lines") if staged else None
    return EnvelopeRun(catalog.envelope_files(spark, base), stage_dir=stage)


def _load(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> LoadRun:
    return LoadRun(catalog.filing_messages(spark, base), catalog.stored_submissions(spark, base), as_of)


# ---- envelope files -------------------------------------------------------------------------

def envelope_scan(spark, base):
    return _run(spark, base).scan


def large_envelope_lines(spark, base, out_dir: str | None = None):
    """Every line of every string member of the large files; files that cannot be read are listed beside them."""
    out = out_dir or fresh_dir(spark, "large-files")
    with largefiles.one_file_at_a_time(spark):
        largefiles.member_slices(catalog.large_envelope_files(spark, base)).write.mode("overwrite").parquet(f"{out}/slices")
    sliced = spark.read.parquet(f"{out}/slices")
    sliced.filter("kind = 'unreadable'").select("path").write.mode("overwrite").parquet(f"{out}/unreadable")
    return largefiles.slice_lines(sliced)


def member_route(spark, base):
    return _run(spark, base).route


def member_stats(spark, base):
    from ledgerline.operators import envelope

    return envelope.member_stats(_run(spark, base).parsed)


def schema_reconcile(spark, base):
    from ledgerline.operators import tabular

    return tabular.schema_reconcile(_run(spark, base).headers)


def ragged_rows(spark, base):
    return _run(spark, base).ragged


def row_quarantine(spark, base):
    return _run(spark, base, staged=True).quarantine


def parse_summary(spark, base):
    return _run(spark, base, staged=True).parse_summary


def run_summary(spark, base):
    return _run(spark, base).run_summary


def sample_rows(spark, base, n: int = 3):
    return _run(spark, base, staged=True).sample_rows(n)


def error_samples(spark, base, n: int = 3, width: int = 100):
    return profile.error_samples(_run(spark, base, staged=True).quarantine, n, width)


def typed_num(spark, base):
    return _run(spark, base).typed("num")


def typed_pre(spark, base):
    return _run(spark, base).typed("pre")


def typed_sub(spark, base):
    return _run(spark, base).typed("sub")


def typed_tag(spark, base):
    return _run(spark, base).typed("tag")


def null_profile(spark, base):
    return _run(spark, base, staged=True).null_profile


def null_alert(spark, base, threshold: float = 80.0):
    return profile.null_alert(_run(spark, base, staged=True).null_profile, threshold)


def numeric_summary(spark, base):
    return _run(spark, base, staged=True).numeric_summary


def largest_filings(spark, base, k: int = 10):
    return filings.largest_filings(_run(spark, base).typed("num"), k)


def approx_column_cardinality(spark, base):
    run = _run(spark, base, staged=True)
    return union_all([profile.column_cardinality(run.typed(t.name), t) for t in specs.TABLES])


def approx_value_quantiles(spark, base):
    run = _run(spark, base, staged=True)
    frames = [profile.value_quantiles(run.typed(t.name), t) for t in specs.TABLES]
    return union_all([f for f in frames if f is not None])


def envelope_quality_report(spark, base):
    return _run(spark, base, staged=True).quality_report()


def orphan_numbers(spark, base):
    run = _run(spark, base, staged=True)
    return filings.orphan_numbers(run.typed("num"), run.typed("sub"), catalog.stored_submissions(spark, base))


def undefined_tags(spark, base):
    run = _run(spark, base, staged=True)
    return filings.undefined_tags(run.typed("num"), run.typed("pre"), run.typed("tag"))


def filing_completeness(spark, base):
    run = _run(spark, base, staged=True)
    return filings.filing_completeness(run.typed("sub"), run.typed("num"), run.typed("pre"))


def conflicting_submissions(spark, base):
    return filings.conflicting_submissions(_run(spark, base).typed_with_time("sub"))


def restated_facts(spark, base):
    run = _run(spark, base, staged=True)
    return facts.restated_facts(run.typed_with_time("num"), run.typed_with_time("sub"))


def yearly_changes(spark, base):
    run = _run(spark, base, staged=True)
    return facts.yearly_changes(run.typed_with_time("num"), run.typed_with_time("sub"))


def standalone_quarters(spark, base):
    run = _run(spark, base, staged=True)
    return facts.standalone_quarters(run.typed_with_time("num"), run.typed_with_time("sub"))


def custom_tag_matches(spark, base, k: int = 3):
    return tags.custom_tag_matches(_run(spark, base).typed_with_time("tag"), k)


def filer_history(spark, base, out_dir: str | None = None):
    """Each filer's master data over time, after taking the landed files into the history under `out_dir`."""
    history = FilerHistory(spark, out_dir or fresh_dir(spark, "filers"))
    history.take_in(catalog.envelope_files(spark, base))
    return history.versions()


def financial_statements(spark, base):
    run = _run(spark, base, staged=True)
    return facts.financial_statements(run.typed("pre"), run.typed("num"), run.typed_with_time("sub"))


def filing_trace(spark, base, group: str = DEFAULT_GROUP, as_of=DEFAULT_AS_OF):
    """How far each filing came on its way from a landed file to the stored collection."""
    run, load = _run(spark, base, staged=True), _load(spark, base, as_of)
    return tracing.filing_trace(run.typed("sub"), run.typed("num"), M.normalize_sub(load.decoded, as_of),
                                M.normalize_num(load.decoded, as_of), catalog.stored_submissions(spark, base),
                                catalog.consumer_offsets(spark, base), group)


def schema_drift(spark, base):
    return tracing.schema_drift(M.decode(catalog.filing_messages(spark, base)))


def publish_envelopes(spark, base, out_dir: str | None = None, kafka: dict | None = None):
    """Parse, profile and publish every landed file; returns the published messages.

    Writes the messages to one folder per topic (or to Kafka) and the reports
    (unreadable files, quarantined lines, profiles, run summary) beside them.
    """
    from ledgerline.plans.jobs import publish_files

    out = out_dir or fresh_dir(spark, "publish")
    publish_files(spark, catalog.envelope_files(spark, base), out, kafka)
    return published_messages(spark, out)


def published_messages(spark, out_dir: str):
    """Everything published under `out_dir`, which may be nothing."""
    return spark.read.schema(publish.MESSAGE_SCHEMA).parquet(f"{out_dir}/topics")


# ---- messages -----------------------------------------------------------------------------------

def decode_messages(spark, base):
    return M.decode_messages(catalog.filing_messages(spark, base))


def normalize_num(spark, base, as_of=DEFAULT_AS_OF):
    return M.normalize_num(_load(spark, base, as_of).decoded, as_of)


def normalize_pre(spark, base, as_of=DEFAULT_AS_OF):
    return M.normalize_pre(_load(spark, base, as_of).decoded, as_of)


def normalize_sub(spark, base, as_of=DEFAULT_AS_OF):
    return M.normalize_sub(_load(spark, base, as_of).decoded, as_of).drop("partition", "offset")


def normalize_tag(spark, base, as_of=DEFAULT_AS_OF):
    return M.normalize_tag(_load(spark, base, as_of).decoded, as_of)


def readme_passthrough(spark, base, as_of=DEFAULT_AS_OF):
    return M.readme_passthrough(_load(spark, base, as_of).decoded, as_of)


def unique_insert(spark, base, as_of=DEFAULT_AS_OF, out_dir: str | None = None):
    """Add the submissions that are new to the submission collection; returns every submission's outcome."""
    from ledgerline.plans.jobs import known_submissions

    out = out_dir or fresh_dir(spark, "new-submissions")
    collection = f"{out}/collections/{specs.SUB.collection}"
    stored = known_submissions(spark, catalog.stored_submissions(spark, base), collection)
    run = LoadRun(catalog.filing_messages(spark, base), stored, as_of)
    outcomes = f"{out}/outcomes/load={uuid.uuid4().hex}"
    run.sub_outcomes.persist()
    try:
        run.sub_outcomes.select("partition", "offset", "adsh", "outcome").write.parquet(outcomes)
        sinks.write_collection(run.collection(specs.SUB.collection), collection, specs.SUB.lookup, "append")
    finally:
        run.sub_outcomes.unpersist()
    return spark.read.parquet(outcomes)


def dead_letters(spark, base, as_of=DEFAULT_AS_OF, out_dir: str | None = None):
    """Send every message that cannot be loaded to its dead-letter topic; returns those messages."""
    dead = _load(spark, base, as_of).dead_letters
    sinks.write_dead_letters(dead, f"{out_dir or fresh_dir(spark, 'dead-letters')}/dead_letters", "append")
    return dead


def load_summary(spark, base, as_of=DEFAULT_AS_OF, out_dir: str | None = None):
    """Count a load's outcomes per topic and add them to the metrics table; returns this load's counts."""
    metrics = f"{out_dir or fresh_dir(spark, 'metrics')}/metrics/load={uuid.uuid4().hex}"
    _load(spark, base, as_of).summary.write.parquet(metrics)
    return spark.read.parquet(metrics)


def submission_collection_query(spark, base, as_of=DEFAULT_AS_OF, out_dir: str | None = None):
    """The merged submission collection, written as a table and read back."""
    run = _load(spark, base, as_of)
    merged = submission_collection(catalog.stored_submissions(spark, base), run.sub_outcomes)
    out = out_dir or fresh_dir(spark, "submissions")
    sinks.write_collection(merged, f"{out}/sub_data", specs.SUB.lookup)
    return spark.read.parquet(f"{out}/sub_data")


def stream_load(spark, base, as_of=DEFAULT_AS_OF, out_dir: str | None = None,
                max_files_per_trigger: int | None = None):
    """Load the landed message table as a stream; returns every message's outcome."""
    from ledgerline.streaming import loader

    out = out_dir or fresh_dir(spark, "stream-load")
    stream = loader.message_stream(spark, f"{base.rstrip('/')}/filing_messages.parquet", max_files_per_trigger)
    loader.start_load(stream, f"{out}/out", f"{out}/checkpoint", catalog.stored_submissions(spark, base),
                      as_of).awaitTermination()
    return loader.loaded(spark, f"{out}/out").select("topic", "partition", "offset", "outcome", "collection")


def stream_resume(spark, base, group: str = DEFAULT_GROUP, as_of=DEFAULT_AS_OF, out_dir: str | None = None):
    """Resume a consumer group's load; returns the messages it read."""
    from ledgerline.plans.jobs import resume_group

    out = out_dir or fresh_dir(spark, "resume")
    return resume_group(spark, catalog.filing_messages(spark, base), catalog.consumer_offsets(spark, base),
                        catalog.stored_submissions(spark, base), out, group, as_of)


def successive_loads(spark, base, group: str = DEFAULT_GROUP, as_of=DEFAULT_AS_OF, out_dir: str | None = None):
    """Two loads into the same collections: what the group had read before it stopped, then all the rest.

    Returns what each load did to each collection.
    """
    from ledgerline.plans.jobs import load_next, load_report

    out = out_dir or fresh_dir(spark, "successive")
    messages, stored = catalog.filing_messages(spark, base), catalog.stored_submissions(spark, base)
    load_next(spark, messages, stored, out, group, as_of, until=catalog.consumer_offsets(spark, base))
    load_next(spark, messages, stored, out, group, as_of)
    return load_report(spark, stored, out)


def replay_from_timestamp(spark, base, topics=DEFAULT_REPLAY_TOPICS, from_ts=DEFAULT_REPLAY_FROM,
                          as_of=DEFAULT_AS_OF, out_dir: str | None = None):
    """Replay chosen topics from a time into a fresh, separate load; returns its outcomes."""
    from ledgerline.plans.jobs import replay

    out = out_dir or fresh_dir(spark, "replay")
    return replay(spark, catalog.filing_messages(spark, base), list(topics), from_ts, out, as_of)


def load_selected_topics(spark, base, topics=DEFAULT_SELECTED_TOPICS, as_of=DEFAULT_AS_OF,
                         out_dir: str | None = None):
    """Load only the requested mapped topics; returns their outcomes."""
    from ledgerline.plans.jobs import load_topics

    out = out_dir or fresh_dir(spark, "selected")
    return load_topics(spark, catalog.filing_messages(spark, base), catalog.stored_submissions(spark, base),
                       list(topics), out, as_of)


def numbers_by_adsh(spark, base, adsh: str | None = None, as_of=DEFAULT_AS_OF, out_dir: str | None = None):
    """Point lookup of one filing's numbers in the num collection laid out by filing."""
    from ledgerline.plans.jobs import lookup_numbers_by_adsh

    out = out_dir or fresh_dir(spark, "num-lookup")
    return lookup_numbers_by_adsh(spark, _load(spark, base, as_of), out, adsh)


def store_collections(spark, base, out_dir: str, as_of=DEFAULT_AS_OF) -> None:
    """Load all messages and store the four filing collections with an index on each lookup column."""
    run = _load(spark, base, as_of).cache()
    try:
        found = {t.collection: run.collection(t.collection) for t in specs.TABLES if t is not specs.SUB}
        found[specs.SUB.collection] = submission_collection(catalog.stored_submissions(spark, base), run.sub_outcomes)
        lookups.store(found, out_dir)
    finally:
        run.release()


def indexed_lookups(spark, base, wanted: list[tuple[str, str, str]] | None = None, as_of=DEFAULT_AS_OF,
                    out_dir: str | None = None):
    """Lookups by (collection, column, value) in the stored collections; by default one for each indexed column."""
    out = out_dir or fresh_dir(spark, "indexed")
    store_collections(spark, base, out, as_of)
    return lookups.look_up(spark, out, lookups.smallest_values(spark, out) if wanted is None else wanted)


def numbers_by_date_range(spark, base, from_date=DEFAULT_DATE_RANGE[0], to_date=DEFAULT_DATE_RANGE[1],
                          as_of=DEFAULT_AS_OF, out_dir: str | None = None):
    """Range lookup of numbers by data date in the num collection."""
    from ledgerline.plans.jobs import lookup_numbers_by_date

    out = out_dir or fresh_dir(spark, "num-range")
    return lookup_numbers_by_date(spark, _load(spark, base, as_of), out, from_date, to_date)


def submissions_by_cik(spark, base, cik: int | None = None, as_of=DEFAULT_AS_OF, out_dir: str | None = None):
    """One filer's submissions in the collection after the load."""
    from ledgerline.plans.jobs import lookup_submissions_by_cik

    merged = submission_collection_query(spark, base, as_of, out_dir)
    return lookup_submissions_by_cik(merged, cik)


def consumer_lag(spark, base):
    return M.consumer_lag(catalog.consumer_offsets(spark, base), catalog.filing_messages(spark, base))


def replayed_messages(spark, base):
    return M.replayed_messages(catalog.filing_messages(spark, base))


def repeated_payloads(spark, base):
    return M.repeated_payloads(catalog.filing_messages(spark, base))


def late_messages(spark, base, threshold_seconds: float = 0.0):
    return M.late_messages(catalog.filing_messages(spark, base), threshold_seconds)


def busiest_keys(spark, base, k: int = 10):
    return M.busiest_keys(catalog.filing_messages(spark, base), k)


# ---- access logs and daily checks ------------------------------------------------------------------

def record_contract(spark, base):
    return logs.record_contract(catalog.log_records(spark, base))


def recent_filter(spark, base, as_of=DEFAULT_AS_OF, lookback=logs.DEFAULT_LOOKBACK):
    return logs.recent_filter(catalog.log_records(spark, base), as_of, lookback)


def freshness_check(spark, base, as_of=DEFAULT_AS_OF, lookback=logs.DEFAULT_LOOKBACK):
    return logs.freshness_check(catalog.log_records(spark, base), as_of, lookback)


def latest_records(spark, base, n: int = 5):
    return logs.latest_records(catalog.log_records(spark, base), n)


def client_sessions(spark, base, gap: dt.timedelta = sessions.DEFAULT_GAP, out_dir: str | None = None,
                    max_files_per_trigger: int | None = None):
    """Visits of each client, from the access log read as a stream."""
    from ledgerline.streaming import loader
    from ledgerline.streaming.sessions import start_sessions, stored_sessions

    out = out_dir or fresh_dir(spark, "sessions")
    stream = loader.file_stream(spark, f"{base.rstrip('/')}/log_records.parquet", "_id string, doc string", max_files_per_trigger)
    start_sessions(stream, f"{out}/out", f"{out}/checkpoint", gap).awaitTermination()
    return stored_sessions(spark, f"{out}/out")


def validation_gate(spark, base):
    return logs.validation_gate(catalog.log_records(spark, base))


def daily_log_check(spark, base, as_of=DEFAULT_AS_OF, lookback=logs.DEFAULT_LOOKBACK):
    return logs.daily_log_check(catalog.log_records(spark, base), as_of, lookback)


def input_manifest(spark, base, run_date: dt.date | None = None):
    return manifest.input_manifest(catalog.expected_files(spark, base), catalog.envelope_files(spark, base)
                                   .select("path", "length"), run_date)


def ingest_and_verify(spark, base, run_date: dt.date | None = None, as_of=DEFAULT_AS_OF,
                      lookback=logs.DEFAULT_LOOKBACK, out_dir: str | None = None):
    """The daily run's four stages and their verdicts."""
    from ledgerline.plans.jobs import daily_run

    out = out_dir or fresh_dir(spark, "daily")
    return daily_run(spark, catalog.expected_files(spark, base), catalog.envelope_files(spark, base),
                     catalog.log_records(spark, base), run_date, as_of, lookback, out)


def row_count_gate(spark, base):
    """Typed rows and published messages per file and table; tables without rows publish nothing."""
    from ledgerline.operators import publish

    run = _run(spark, base, staged=True)
    msgs = run.messages
    return union_all([publish.row_count_gate(run.classified[t.name], t, msgs) for t in specs.TABLES])


def json_roundtrip(spark, base):
    """Every outgoing message parsed back and compared with its typed row, per file and topic."""
    from ledgerline.operators import publish

    run = _run(spark, base, staged=True)
    return union_all([publish.json_roundtrip(run.classified[t.name], t) for t in specs.TABLES])
