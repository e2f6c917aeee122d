"""Reported figures as facts of a filer: restatements, yearly changes and whole statements.

Rows equal in filer, tag, version, co-registrant, date, duration and unit report
one fact.  Text compares exactly and two NULLs are equal.  Filings can hold a
large share of all rows, so every join on the filing number alone is salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import compact_date

SERIES = ("cik", "tag", "version", "coreg", "qtrs", "uom")
FACT = ("cik", "tag", "version", "coreg", "ddate", "qtrs", "uom")
QUARTERLY = ("cik", "tag", "version", "coreg", "uom")
REPORTED = ("coreg", "ddate", "qtrs", "uom", "value")
ARRIVAL = ("modification_time", "path", "line_no")
# Currency codes, and the longest period in quarters that a single quarter is worked out from.
MONEY = r"^[A-Z]{3}\z"
LONGEST_PERIOD = 4
# Tasks that the rows of one filing are dealt to where they meet its submission.
SALTS = 32


def first_submissions(sub: DataFrame) -> DataFrame:
    """(adsh, cik, name, form) of the submission row that arrived first for each filing."""
    return (sub.filter(F.col("adsh").isNotNull()).groupBy("adsh")
            .agg(F.min_by(F.struct("cik", "name", "form"), F.struct(*ARRIVAL)).alias("first"))
            .select("adsh", "first.*"))


def with_submission(rows: DataFrame, sub: DataFrame, columns: tuple[str, ...], how: str) -> DataFrame:
    """`rows` (with path, line_no and adsh) joined to columns of their filing's first submission."""
    firsts = (first_submissions(sub).select("adsh", *columns)
              .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    salt = F.pmod(F.xxhash64("path", "line_no"), F.lit(SALTS)).cast("int")
    return rows.withColumn("_salt", salt).join(firsts, ["adsh", "_salt"], how).drop("_salt")


def filer_facts(num: DataFrame, sub: DataFrame) -> DataFrame:
    """One row for each fact: FACT, distinct_values, filings, first_value and last_value in arrival order.

    Both tables need their files' modification_time.  Rows without a filer or a
    value are left out.  NaN is one value.  Equal reports are put together
    first, so a fact repeated very often costs little.
    """
    order = F.struct(*ARRIVAL)
    known = with_submission(num.filter("value is not null"), sub.select(*ARRIVAL, "adsh", "cik", "name", "form"), ("cik",),
                            "inner").filter("cik is not null")
    reports = known.groupBy(*FACT, "adsh", "value").agg(F.min(order).alias("first"), F.max(order).alias("last"))
    values = reports.groupBy(*FACT, "value").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                                 F.collect_set("adsh").alias("filings"))
    return values.groupBy(*FACT).agg(
        F.count("*").alias("distinct_values"),
        F.size(F.array_distinct(F.flatten(F.collect_list("filings")))).cast("long").alias("filings"),
        F.min_by("value", "first").alias("first_value"), F.max_by("value", "last").alias("last_value"))


def restated_facts(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Facts reported with at least two different values."""
    return filer_facts(num, sub).filter("distinct_values > 1")


def dated_facts(num: DataFrame, sub: DataFrame) -> DataFrame:
    """SERIES, day and latest value of each fact; only finite values on valid days count."""
    finite = ~F.isnan("last_value") & (F.abs("last_value") < float("inf"))
    return (filer_facts(num, sub).filter(finite)
            .select(*SERIES, compact_date(F.col("ddate")).alias("day"), F.col("last_value").alias("value"))
            .filter("day is not null"))


def yearly_changes(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Every fact beside the same one a year earlier, by its latest value.

    29 February has no day a year earlier or later.  Each fact stands for itself
    and for its successor's predecessor, so both meet in one grouping instead of
    a join.
    """
    facts = dated_facts(num, sub)
    leap = F.date_format("day", "MMdd") == "0229"
    own = F.struct(F.col("day").alias("ddate"), F.col("value"), F.lit(None).cast("double").alias("previous"))
    later = F.struct(F.add_months("day", 12).alias("ddate"), F.lit(None).cast("double").alias("value"),
                     F.col("value").alias("previous"))
    both = facts.select(*SERIES, F.explode(F.when(leap, F.array(own)).otherwise(F.array(own, later))).alias("f"))
    change = F.col("value") - F.col("previous")
    return (both.select(*SERIES, "f.*").groupBy(*SERIES, "ddate")
            .agg(F.max("value").alias("value"), F.max("previous").alias("previous"))
            .filter("value is not null and previous is not null")
            .select("cik", "tag", "version", "coreg", "ddate", "qtrs", "uom", "value", "previous", change.alias("change"),
                    F.when(F.col("previous") != 0, 100 * change / F.abs("previous")).alias("change_pct")))


def standalone_quarters(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Every figure by single quarters, as reported or worked out from longer periods.

    A quarter that was not reported alone is a period of n quarters minus the one
    of n - 1 quarters that ends a quarter earlier, by the smallest n from 2 to 4
    that has both.  Only money is subtracted, and only between ends of months.
    Each period stands for its own end and, if a longer one may need it, for the
    end a quarter later, so all meet in one grouping instead of joins.
    """
    facts = dated_facts(num, sub).filter(F.col("qtrs").between(1, LONGEST_PERIOD))
    own = F.struct(F.col("day").alias("quarter_end"), F.col("qtrs").alias("full"), F.lit(None).cast("int").alias("part"))
    later = F.struct(F.last_day(F.add_months("day", 3)).alias("quarter_end"), F.lit(None).cast("int").alias("full"),
                     (F.col("qtrs") + 1).alias("part"))
    needed = (F.col("qtrs") < LONGEST_PERIOD) & F.col("uom").rlike(MONEY) & (F.col("day") == F.last_day("day"))
    ends = facts.select(*QUARTERLY, "value", F.explode(F.when(needed, F.array(own, later)).otherwise(F.array(own))).alias("e"))
    periods = range(1, LONGEST_PERIOD + 1)
    met = ends.select(*QUARTERLY, "value", "e.*").groupBy(*QUARTERLY, "quarter_end").agg(
        *[F.max(F.when(F.col("full") == n, F.col("value"))).alias(f"full{n}") for n in periods],
        *[F.max(F.when(F.col("part") == n, F.col("value"))).alias(f"part{n}") for n in periods[1:]])
    found = F.coalesce(*[F.when(value.isNotNull(), F.struct(value.alias("value"), F.lit(n).alias("from_qtrs")))
                         for n in periods for value in [F.col("full1") if n == 1 else F.col(f"full{n}") - F.col(f"part{n}")]])
    return (met.select(*QUARTERLY, "quarter_end", found.alias("found")).filter("found is not null")
            .select(*QUARTERLY, "quarter_end", "found.*"))


def financial_statements(pre: DataFrame, num: DataFrame, sub: DataFrame) -> DataFrame:
    """Every presentation line with its filer and each different fact of its filing, tag and version.

    A line without facts stays, with NULL in their place.  Facts equal in all
    columns are one.  The join is on filing, tag and version together, which
    spreads a large filing; adaptive execution splits what is still too large.
    """
    key = ["adsh", "tag", "version"]
    facts = num.select(*key, *REPORTED).filter("adsh is not null and tag is not null and version is not null").distinct()
    lines = pre.select("path", "line_no", *key, "stmt", "report", "line", "plabel", "inpth")
    named = with_submission(lines, sub, ("name", "form"), "left")
    return named.join(facts, key, "left").select(
        "path", "line_no", "adsh", "name", "form", "stmt", "report", "line", "tag", "version", "plabel", "inpth", *REPORTED)
