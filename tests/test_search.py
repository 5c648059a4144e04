"""Search jobs against their SQL restatements, and the approximate
aggregations against exact answers."""

from __future__ import annotations

import os

import pytest

from sqlcheck import assert_same, duck
from ledgerlens.plans import search_jobs as s

CASES = [
    (s.filter_term_job, s.FILTER_TERM_SQL),
    (s.filter_terms_job, s.FILTER_TERMS_SQL),
    (s.filter_range_job, s.FILTER_RANGE_SQL),
    (s.filter_exists_job, s.FILTER_EXISTS_SQL),
    (s.filter_bool_job, s.FILTER_BOOL_SQL),
    (s.filter_match_job, s.FILTER_MATCH_SQL),
    (s.filter_match_phrase_job, s.FILTER_MATCH_PHRASE_SQL),
    (s.filter_wildcard_job, s.FILTER_WILDCARD_SQL),
    (s.filter_regexp_job, s.FILTER_REGEXP_SQL),
    (s.filter_relative_window_job, s.FILTER_RELATIVE_WINDOW_SQL),
    (s.sort_hits_job, s.SORT_HITS_SQL),
    (s.limit_hits_job, s.LIMIT_HITS_SQL),
    (s.total_hits_job, s.TOTAL_HITS_SQL),
    (s.agg_terms_job, s.AGG_TERMS_SQL),
    (s.agg_metrics_job, s.AGG_METRICS_SQL),
    (s.agg_filter_job, s.AGG_FILTER_SQL),
    (s.agg_date_histogram_job, s.AGG_DATE_HISTOGRAM_SQL),
    (s.agg_date_histogram_filled_job, s.AGG_DATE_HISTOGRAM_FILLED_SQL),
    (s.agg_top_hits_job, s.AGG_TOP_HITS_SQL),
    (s.agg_composite_job, s.AGG_COMPOSITE_SQL),
    (s.agg_nested_job, s.AGG_NESTED_SQL),
    (s.rank_relevance_job, s.RANK_RELEVANCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_search_against_sql(spark, job, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, root), duck(root), sql)


def test_cardinality_within_bound(spark, sf001):
    got = {r[0]: r[1] for r in s.agg_cardinality_approx_job(spark, sf001).collect()}
    con = duck(sf001)
    want = dict(con.execute("SELECT payment_type, count(DISTINCT sender_id) FROM payment_events "
                            "GROUP BY 1").fetchall())
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 0.1 * v


def test_percentiles_within_bound(spark, sf001):
    got = {r[0]: r for r in s.agg_percentiles_approx_job(spark, sf001).collect()}
    con = duck(sf001)
    want = con.execute("SELECT service, count(*), quantile_cont(duration_ms, 0.5), "
                       "quantile_cont(duration_ms, 0.95), quantile_cont(duration_ms, 0.99) "
                       "FROM spans GROUP BY 1").fetchall()
    assert len(got) == len(want)
    for service, n, p50, p95, p99 in want:
        g = got[service]
        assert g["spans"] == n
        for a, b in ((g["p50_ms"], p50), (g["p95_ms"], p95), (g["p99_ms"], p99)):
            assert abs(a - b) <= 0.05 * abs(b)


def test_position_is_dense_and_ordered(spark):
    from pyspark.sql import functions as F
    from ledgerlens.operators.search import with_position
    df = spark.range(0, 1000, numPartitions=7).select(
        (F.col("id") % 13).alias("k"), F.col("id"))
    rows = with_position(df, [F.col("k").asc(), F.col("id").desc()]).collect()
    got = sorted((r["position"], r["k"], r["id"]) for r in rows)
    want = sorted(((k, -i) for k, i in ((r["k"], r["id"]) for r in rows)))
    assert [p for p, _, _ in got] == list(range(1, 1001))
    assert [(k, -i) for _, k, i in got] == want


def test_terms_on_array_field(spark):
    from ledgerlens.operators.aggs import agg_terms
    df = spark.createDataFrame([(["a", "b", "a"],), (["b"],), (None,), ([None, "c"],)], "tags array<string>")
    got = [(r["key"], r["doc_count"], r["rank"]) for r in agg_terms(df, "tags", 2, is_array=True).collect()]
    assert sorted(got, key=lambda x: x[2]) == [("b", 2, 1), ("a", 1, 2)]


def test_ordered_steps_match_window(spark):
    from pyspark.sql import Window, functions as F
    from ledgerlens.operators.search import ordered_steps
    # Made-up records: one dominant key and many small ones.
    df = spark.range(0, 3000, numPartitions=6).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 97).alias("k"),
        (F.col("id") * 7919 % 1000).alias("t"), F.col("id"))
    got = ordered_steps(df, "k", [F.col("t").asc(), F.col("id").asc()], "step", ["t"])
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select("k", "t", "id", F.row_number().over(w).alias("step"), F.lag("t").over(w).alias("prev_t"))
    assert sorted(map(tuple, got.select("k", "t", "id", "step", "prev_t").collect())) == \
        sorted(map(tuple, want.collect()))
