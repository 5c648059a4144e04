"""Selected fields of stored hits, and field lists of index patterns."""

from __future__ import annotations

import json

from ledgerlens.plans.search_jobs import hit_fields
from ledgerlens.sources.catalog import merge_pattern_fields


def test_hit_fields(spark):
    # Responses made up for this test.
    hits = [{"status": "ok", "extra": {"a": [1]}, "customer": {"tags": ["x", "x"], "Email": "no"}}, {"Status": "ok"},
            {"customer": None, "status": " b "}]
    rows = [(1, "search_records", json.dumps({"n": 1, "data": hits})), (2, "search_records", json.dumps({"data": hits})[:-9]),
            (3, "search_records", None), (4, "other", json.dumps({"data": hits})), (5, "search_records", '{"data": []}'),
            (6, "search_records", '{"data": {"status": "x"}}')]
    got = hit_fields(spark.createDataFrame(rows, "call_id long, tool string, response string")).collect()
    assert [(r["call_id"], r["position"], r["source"].asDict(True)) for r in got] == [
        (1, 1, {"status": "ok", "customer": {"email": None, "tags": ["x", "x"]}}),
        (1, 2, {"status": None, "customer": None}), (1, 3, {"status": " b ", "customer": None})]


def test_fields_of_patterns(spark):
    def mapping(**types):
        return json.dumps({"properties": {k: {"type": v} for k, v in types.items()}})

    rows = [("logs-b", mapping(x="long", y="date")), ("logs-a", mapping(x="keyword")), ("logs-c", None), ("logs-d", "{"),
            ("Logs-a", mapping(z="long")), ("my-logs-a", mapping(z="long"))]
    got = merge_pattern_fields(spark, spark.createDataFrame(rows, "index string, mapping string"), ["logs-*", "*-a"]).collect()
    assert {tuple(r) for r in got} == {
        ("logs-*", "x", "keyword", "logs-a", 2, True), ("logs-*", "y", "date", "logs-b", 1, False),
        ("*-a", "x", "keyword", "logs-a", 1, False), ("*-a", "z", "long", "Logs-a", 2, False)}
