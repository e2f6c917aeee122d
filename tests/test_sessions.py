"""Client sessions against a plain reading of their rules, for any order and grouping of arrivals."""

import datetime as dt
import itertools
import json
import random

import pytest

from ledgerline.plans import queries as Q
from ledgerline.streaming.sessions import load_batch, stored_sessions

GAP = dt.timedelta(minutes=30)


def expected_sessions(docs):
    found = []
    for doc in {d for d in docs if d is not None}:
        try:
            r = json.loads(doc)
            at = dt.datetime.strptime(r["timestamp"], "%d/%b/%Y:%H:%M:%S %z")
        except (ValueError, TypeError, KeyError):
            continue
        if isinstance(r.get("ip"), str):
            status = r.get("status")
            if isinstance(status, str):
                status = int(status) if status.isascii() and status.isdigit() else 0
            bad = isinstance(status, (int, float)) and not isinstance(status, bool) and status >= 400
            found.append((r["ip"], at, bad, r.get("url")))
    out = []
    for ip, own in itertools.groupby(sorted(found, key=lambda r: r[:2]), key=lambda r: r[0]):
        visits = []
        for r in own:
            if not visits or r[1] - visits[-1][-1][1] > GAP:
                visits.append([])
            visits[-1].append(r)
        out += [(ip, v[0][1].timestamp(), v[-1][1].timestamp(), len(v), sum(r[2] for r in v),
                 len({r[3] for r in v if isinstance(r[3], str)})) for v in visits]
    return sorted(out)


def got(df):
    return sorted((r.ip, r.started_at.timestamp(), r.ended_at.timestamp(), r.requests, r.errors, r.urls) for r in df.collect())


@pytest.mark.parametrize("base", ["sf0.001", "odd"])
def test_sessions_of_the_log(spark, data_dir, scratch, base):
    base = f"{data_dir}/{base}"
    docs = [r.doc for r in spark.read.parquet(f"{base}/log_records.parquet").select("doc").collect()]
    assert got(Q.client_sessions(spark, base, out_dir=scratch)) == expected_sessions(docs) != []
    # A second run finds nothing new, and the table stays as it is.
    assert got(Q.client_sessions(spark, base, out_dir=scratch)) == expected_sessions(docs)


def request(minute, ip="a", zone="+0000", **more):
    at = dt.datetime(2024, 2, 3, 23, 0) + dt.timedelta(minutes=minute)
    return json.dumps({"ip": ip, "timestamp": at.strftime("%d/%b/%Y:%H:%M:%S ") + zone, "url": "/", "status": 200} | more)


def test_late_requests_join_and_move_sessions(spark, scratch):
    batches = [
        [request(0), request(60), request(61, status="404"), request(60, ip="b")],
        [request(30), request(30)],                                  # joins the two sessions of a
        [request(-20, url="/first"), request(400, ip="b"), None],    # moves the start of a's session
        [request(60), "[]", "{bad", request(5, timestamp="30/Feb/2024:10:00:00 +0000"), request(5, ip=7)],
        [request(120 + 61, zone="+0200", status=500, url=None)],     # the time of minute 61, written in another zone
        [],
    ]
    seen = []
    for i, docs in enumerate(batches):
        for _ in range(1 + i % 2):                                   # a batch may run again after a stop
            load_batch(spark.createDataFrame([(str(n), d) for n, d in enumerate(docs)], "_id string, doc string"), i, scratch)
        seen += docs
        assert got(stored_sessions(spark, scratch)) == expected_sessions(seen)
    assert [r[3:] for r in got(stored_sessions(spark, scratch)) if r[0] == "a"] == [(6, 2, 2)]


def test_order_and_grouping_do_not_matter(spark, scratch):
    rng = random.Random(5)
    docs = [request(rng.randrange(3000), ip=rng.choice("aaab"), url=rng.choice("xyz"), status=rng.choice([200, 500])) for _ in range(150)]
    for i, size in enumerate([150, 40]):
        rng.shuffle(docs)
        for n in range(0, len(docs), size):
            load_batch(spark.createDataFrame([("", d) for d in docs[n:n + size]], "_id string, doc string"), n // size, f"{scratch}/{i}")
        assert got(stored_sessions(spark, f"{scratch}/{i}")) == expected_sessions(docs)
