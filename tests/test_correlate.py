"""Cross-source jobs against their SQL restatements."""

from __future__ import annotations

import os

import pytest

from sqlcheck import assert_same, duck
from ledgerlens.plans import correlate as c

CASES = [
    (c.reconcile_audit_logs_job, c.RECONCILE_AUDIT_LOGS_SQL),
    (c.correlate_sources_job, c.CORRELATE_SOURCES_SQL),
    (c.trace_transactions_job, c.TRACE_TRANSACTIONS_SQL),
    (c.screen_watchlist_job, c.SCREEN_WATCHLIST_SQL),
    (c.service_dependencies_job, c.SERVICE_DEPENDENCIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_correlate_against_sql(spark, job, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, root), duck(root), sql)


def _plan(df) -> str:
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_broadcast_only_when_small(spark):
    from ledgerlens.operators.joins import broadcast_if_small
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = spark.range(1000).withColumnRenamed("id", "k")
        small = broadcast_if_small(spark.range(10).withColumnRenamed("id", "k"), 50)
        big = broadcast_if_small(spark.range(100).withColumnRenamed("id", "k"), 50)
        assert "BroadcastHashJoin" in _plan(left.join(small, "k"))
        assert "BroadcastHashJoin" not in _plan(left.join(big, "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_name_screening_brute_force(spark, scale):
    import pyarrow.parquet as pq
    from ledgerlens.functions.names import name_key_py
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    ev = pq.read_table(os.path.join(root, "payment_events.parquet")).to_pylist()
    latest = {}
    for r in ev:
        k = (r["ts"], r["event_id"])
        if r["tx_id"] not in latest or k > (latest[r["tx_id"]]["ts"], latest[r["tx_id"]]["event_id"]):
            latest[r["tx_id"]] = r
    names = {a["account_id"]: a["customer_name"] for a in
             pq.read_table(os.path.join(root, "accounts.parquet")).to_pylist()}
    wl = pq.read_table(os.path.join(root, "watchlist.parquet")).to_pylist()
    want = set()
    for p in latest.values():
        for side, acct in (("sender", p["sender_id"]), ("receiver", p["receiver_id"])):
            if acct is None or acct not in names:
                continue
            key = name_key_py(names[acct])
            for w in wl:
                wk = name_key_py(w["name"])
                if wk and wk == key and w["listed_at"] <= p["ts"] and (
                        w["delisted_at"] is None or p["ts"] < w["delisted_at"]):
                    want.add((p["tx_id"], side, acct, w["entry_id"]))
    got = {(r["tx_id"], r["side"], r["account_id"], r["entry_id"])
           for r in c.watchlist_name_screening_job(spark, root).collect()}
    assert got == want


def test_name_key_forms(spark):
    from pyspark.sql import functions as F
    from ledgerlens.functions.names import name_key
    # Made-up names in both written forms, with accents and padding.
    df = spark.createDataFrame([("Jörg Åström",), ("ÅSTRÖM, Jörg",), ("  Łukasz  Weiß ",), ("WEISS, Łukasz",),
                                (None,)], "n string")
    got = [r[0] for r in df.select(name_key(F.col("n"))).collect()]
    assert got == ["jorg astrom", "jorg astrom", "lukasz weiss", "lukasz weiss", None]
