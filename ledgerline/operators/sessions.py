"""Visits of web clients, from the access log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import jsonvalue as J
from ledgerline.operators.logs import document_fields
from ledgerline.operators.runs import number_runs

# A request's time, such as 03/Feb/2024:16:05:09 +0000.
TIME_PATTERN = r"^[0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}(:[0-9]{2}){3} [+-][0-9]{4}\z"
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
DEFAULT_GAP = dt.timedelta(minutes=30)
FIRST_ERROR = 400


def requests(logs: DataFrame) -> DataFrame:
    """(ip, at, request, url, error) of every document that names a client and a valid time.

    `request` is a digest of the document's text: equal texts are one request.
    """
    rows = document_fields(logs.select(F.sha2("doc", 256).alias("_id"), "doc"))

    def text(name: str):
        v = F.col("fields")[name]
        return F.when(J.json_type(v) == "string", F.variant_get(v, "$", "string"))

    status = F.col("fields")["status"]
    code = F.when(J.json_type(status) == "number", F.try_variant_get(status, "$", "double")).when(
        text("status").rlike(r"^[0-9]+\z"), text("status").try_cast("double"))
    time = text("timestamp")
    return (rows.select(text("ip").alias("ip"), F.when(time.rlike(TIME_PATTERN), F.try_to_timestamp(time, F.lit(TIME_FORMAT))).alias("at"),
                        F.col("_id").alias("request"), text("url").alias("url"),
                        F.coalesce((code >= FIRST_ERROR) & ~F.isnan(code), F.lit(False)).alias("error"))
            .filter("ip is not null and at is not null").dropDuplicates(["ip", "at", "request"]))


def client_sessions(distinct_requests: DataFrame, gap: dt.timedelta = DEFAULT_GAP) -> DataFrame:
    """Requests of one client, each at most `gap` after the one before, as one session.

    Only the seconds at which a client was active are put in order, in blocks of
    a day, so a client with very many requests is spread over many tasks.
    """
    active = distinct_requests.select("ip", "at").distinct().withColumn("_day", F.to_date("at"))
    numbered = number_runs(active, ["ip"], ["_day"], ["at"], ["at"], lambda before, row: row["at"] > before["at"] + F.lit(gap))
    return (distinct_requests.join(numbered.select("ip", "at", "run"), ["ip", "at"]).groupBy("ip", "run")
            .agg(F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.count("*").alias("requests"),
                 F.count_if("error").alias("errors"), F.countDistinct("url").alias("urls"))
            .drop("run"))
