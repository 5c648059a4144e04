"""Catalog, multi-table scans, date-partitioned layouts and ingest."""

from __future__ import annotations

import contextlib
import io
import json
import os
import re
import tempfile

import pyarrow.parquet as pq
import pytest

from sqlcheck import assert_same, duck
from ledgerlens.sources import catalog, ingest, layout


def _table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def _flatten(props, prefix, out):
    for name, m in props.items():
        path = f"{prefix}.{name}" if prefix else name
        if not isinstance(m, dict):
            continue
        if m.get("type"):
            out.append((path, m["type"]))
        if isinstance(m.get("properties"), dict):
            _flatten(m["properties"], path, out)
        if isinstance(m.get("fields"), dict):
            _flatten(m["fields"], path, out)


def _parse_int(text):
    m = re.match(r"\s*([+-]?[0-9]+)", text or "")
    return int(m.group(1)) if m else 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_discover_brute_force(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = [r for r in _table(root, "index_catalog") if not r["index"].startswith(".")]
    rows.sort(key=lambda r: (-_parse_int(r["doc_count"]), r["index"]))
    kept = rows[:50]
    got = {r["index"]: r for r in catalog.discover_catalog_job(spark, root).collect()}
    assert set(got) == {r["index"] for r in kept}
    for rank, r in enumerate(kept, start=1):
        g = got[r["index"]]
        assert g["rank"] == rank and g["total_indices"] == len(rows) and g["discovered"] == len(kept)
        assert g["doc_count"] == _parse_int(r["doc_count"])
        fields = []
        try:
            m = json.loads(r["mapping"]) if r["mapping"] else {}
            if isinstance(m, dict) and isinstance(m.get("properties"), dict):
                _flatten(m["properties"], "", fields)
        except ValueError:
            fields = []
        seen, want = set(), []
        for f, t in fields:
            if f not in seen:
                seen.add(f)
                want.append((f, t))
        assert [(x["field"], x["type"]) for x in g["fields"]] == want


def test_flatten_mapping_cases(spark):
    cases = [
        ("typeless", '{"properties":{"order":{"properties":{"text":{"type":"text"},"lines":{"type":"integer"}}}}}',
         [("order.text", "text"), ("order.lines", "integer")]),
        ("multi", '{"properties":{"payee":{"type":"text","fields":{"keyword":{"type":"keyword"},'
                  '"sorted":{"type":"keyword"}}}}}',
         [("payee", "text"), ("payee.keyword", "keyword"), ("payee.sorted", "keyword")]),
        ("deep", '{"properties":{"branch":{"properties":{"desk":{"properties":{"code":{"type":"keyword"}}}}}}}',
         [("branch.desk.code", "keyword")]),
        ("empty", "{}", []),
        ("bad", '{"properties":{"x":', []),
        ("none", None, []),
    ]
    df = spark.createDataFrame([(n, m) for n, m, _ in cases], "index string, mapping string")
    got = {r["index"]: [(f["field"], f["type"]) for f in r["fields"]]
           for r in catalog.flatten_mappings(spark, df).collect()}
    assert got == {n: want for n, _, want in cases}


def test_discover_hidden_and_cap(spark):
    df = spark.createDataFrame([(f"idx{i}", "green", "open", str(i * 10), "1kb", None) for i in range(10)]
                               + [(".dashboards", "green", "open", "99999", "1kb", None)],
                               "index string, health string, status string, doc_count string, "
                               "store_size string, mapping string")
    rows = catalog.discover(spark, df, max_indices=3).collect()
    assert sorted(r["index"] for r in rows) == ["idx7", "idx8", "idx9"]
    assert {(r["total_indices"], r["discovered"]) for r in rows} == {(10, 3)}
    rows = catalog.discover(spark, df, include_hidden=True, max_indices=1).collect()
    assert [r["index"] for r in rows] == [".dashboards"]


def test_table_stats_counts_rows(spark, sf001):
    got = {r["table_name"]: r for r in catalog.catalog_table_stats_job(spark, sf001).collect()}
    for name, r in got.items():
        assert r["doc_count"] == pq.ParquetFile(os.path.join(sf001, f"{name}.parquet")).metadata.num_rows
        assert r["store_size_bytes"] > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scan_index_pattern_against_sql(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(layout.scan_index_pattern_job(spark, root), duck(root), layout.SCAN_INDEX_PATTERN_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scan_date_partitions_against_sql(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(layout.scan_date_partitions_job(spark, root), duck(root), layout.SCAN_DATE_PARTITIONS_SQL)


def test_date_range_is_a_partition_filter(spark, sf0001):
    import datetime as dt
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "events")
    layout.write_date_partitioned(spark.read.parquet(os.path.join(sf0001, "payment_events.parquet")), path)
    df = layout.read_date_range(spark, path, dt.date(2026, 11, 24), dt.date(2026, 11, 30))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(event_date" in buf.getvalue()
    assert df.select("event_date").distinct().count() == 7


def test_ingest_quarantines_and_is_idempotent(spark, sf0001):
    import datetime as dt
    from ledgerlens.sources.tables import PAYMENT_EVENTS_SCHEMA
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(work, "raw")
    base = spark.read.parquet(os.path.join(sf0001, "payment_events.parquet"))
    # Made-up bad rows: unknown status, unknown rail, negative amount, no id.
    t = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
    row = {f.name: None for f in PAYMENT_EVENTS_SCHEMA.fields}
    bad = [dict(row, event_id=-1, tx_id=1, ts=t, ingested_at=t, status="lost", payment_type="SEPA"),
           dict(row, event_id=-2, tx_id=1, ts=t, ingested_at=t, status="failed", payment_type="WIRE"),
           dict(row, event_id=-3, tx_id=1, ts=t, ingested_at=t, status="failed", payment_type="CARD",
                amount=__import__("decimal").Decimal("-5.00")),
           dict(row, event_id=None, tx_id=1, ts=t, ingested_at=t, status="failed", payment_type="CARD")]
    base.unionByName(spark.createDataFrame(bad, PAYMENT_EVENTS_SCHEMA)).write.parquet(src)
    table, quarantine = os.path.join(work, "table"), os.path.join(work, "quarantine")
    first = sorted(tuple(r) for r in ingest.ingest_payment_events(spark, src, table, quarantine).collect())
    second = sorted(tuple(r) for r in ingest.ingest_payment_events(spark, src, table, quarantine).collect())
    assert first == second
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids)) == base.select("event_id").distinct().count()
    q = spark.read.parquet(quarantine)
    assert sorted(r["reason"] for r in q.collect()) == sorted(
        ["invalid_status", "invalid_payment_type", "negative_amount", "missing_event_id"])


def test_merge_index_fields_first_type_wins(spark):
    rows = [("logs-*", "logs-b", [("message", "keyword"), ("host", "keyword")]),
            ("logs-*", "logs-a", [("message", "text"), ("level", "keyword")]),
            ("audit-*", "audit-x", [])]
    df = spark.createDataFrame(rows, "pattern string, index string, fields array<struct<field:string,type:string>>")
    got = {r["pattern"]: [(f["field"], f["type"]) for f in r["fields"]]
           for r in catalog.merge_index_fields(df, "pattern").collect()}
    assert got == {"logs-*": [("message", "text"), ("level", "keyword"), ("host", "keyword")], "audit-*": []}
