"""Search jobs: filters, sorting, paging, totals and bucket aggregations over
payment events, audit events, log lines, spans and alert rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import predicates as P
from ledgerlens.functions.time import MICROS, relative_instant, shift, ts_lit
from ledgerlens.operators import aggs
from ledgerlens.operators.dedup import distinct_events
from ledgerlens.operators.search import limit_hits, total_hits, with_position
from ledgerlens.plans.common import ERROR_STATUSES, FAILURE_STATUSES, NOW, SUCCESS_STATUSES
from ledgerlens.sources.tables import read_table


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payment_events")


# --- filters ------------------------------------------------------------------------

def filter_term_job(spark: SparkSession, root: str) -> DataFrame:
    """Payment events in euros, every matching row."""
    return _events(spark, root).filter(P.term("currency", "EUR")).select("event_id", "tx_id", "currency")


FILTER_TERM_SQL = "SELECT event_id, tx_id, currency FROM payment_events WHERE currency = 'EUR'"


def filter_terms_job(spark: SparkSession, root: str) -> DataFrame:
    """Payment events whose status is a failure status."""
    return (_events(spark, root).filter(P.terms("status", FAILURE_STATUSES))
            .select("event_id", "tx_id", "status"))


FILTER_TERMS_SQL = ("SELECT event_id, tx_id, status FROM payment_events "
                    "WHERE status IN ('failed', 'rejected')")


def filter_range_job(spark: SparkSession, root: str) -> DataFrame:
    """Payment events with 100,000 <= amount < 1,000,000."""
    return (_events(spark, root)
            .filter(P.range_("amount", gte=F.lit("100000.00").cast("decimal(18,2)"),
                             lt=F.lit("1000000.00").cast("decimal(18,2)")))
            .select("event_id", "currency", "amount"))


FILTER_RANGE_SQL = ("SELECT event_id, currency, amount FROM payment_events "
                    "WHERE amount >= 100000.00 AND amount < 1000000.00")


def filter_exists_job(spark: SparkSession, root: str) -> DataFrame:
    """Alerting rules carrying at least one tag."""
    return (read_table(spark, root, "alert_rules").filter(P.exists("tags", is_array=True))
            .select("id", "name"))


FILTER_EXISTS_SQL = ("SELECT id, name FROM alert_rules "
                     "WHERE len(list_filter(tags, lambda x: x IS NOT NULL)) > 0")


def filter_bool_job(spark: SparkSession, root: str) -> DataFrame:
    """Compound filter: large amounts of the last week that failed, were
    rejected or timed out, excluding direct debits."""
    pred = P.bool_query(
        must=[F.col("amount") >= F.lit("5000.00").cast("decimal(18,2)")],
        filter=[P.time_range("ts", shift(NOW, -7, "d"), NOW)],
        should=[P.term("status", "failed"), P.term("status", "rejected"),
                P.term("error_code", "E-TMO-001")],
        must_not=[P.term("sepa_type", "SDD")],
        minimum_should_match=1)
    return _events(spark, root).filter(pred).select("event_id", "payment_type", "status")


FILTER_BOOL_SQL = """
SELECT event_id, payment_type, status FROM payment_events
WHERE amount >= 5000.00
  AND ts BETWEEN TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 7 DAY AND TIMESTAMPTZ '2026-12-01 00:00:00+00'
  AND (coalesce(status = 'failed', false) OR coalesce(status = 'rejected', false)
       OR coalesce(error_code = 'E-TMO-001', false))
  AND NOT coalesce(sepa_type = 'SDD', false)
"""


def filter_match_job(spark: SparkSession, root: str) -> DataFrame:
    """Payment events whose memo has any of the words 'Miete invoice'."""
    return _events(spark, root).filter(P.match("memo", "Miete invoice")).select("event_id", "tx_id")


FILTER_MATCH_SQL = r"""
SELECT event_id, tx_id FROM payment_events
WHERE len(list_intersect(list_transform(regexp_extract_all(memo, '[\p{L}\p{Nd}]+'), lambda t: lower(t)),
                         ['miete', 'invoice'])) > 0
"""


def filter_match_phrase_job(spark: SparkSession, root: str) -> DataFrame:
    """Payment events whose memo has the phrase 'between own accounts'."""
    return (_events(spark, root).filter(P.match_phrase("memo", "between own accounts"))
            .select("event_id"))


FILTER_MATCH_PHRASE_SQL = r"""
SELECT event_id FROM payment_events
WHERE contains(' ' || array_to_string(list_transform(regexp_extract_all(memo, '[\p{L}\p{Nd}]+'),
                                                     lambda t: lower(t)), ' ') || ' ',
               ' between own accounts ')
"""


def filter_wildcard_job(spark: SparkSession, root: str) -> DataFrame:
    """Audit events on resources matching 'transactions-2026.11.?5'."""
    return (read_table(spark, root, "audit_log")
            .filter(P.wildcard("resource", "transactions-2026.11.?5"))
            .select("audit_id", "resource"))


FILTER_WILDCARD_SQL = ("SELECT audit_id, resource FROM audit_log "
                       "WHERE regexp_full_match(resource, 'transactions-2026\\.11\\..5')")


def filter_regexp_job(spark: SparkSession, root: str) -> DataFrame:
    """Payment events whose error code is wholly E-SW-nnn or E-SP-nnn."""
    return (_events(spark, root).filter(P.regexp("error_code", r"E-(SW|SP)-[0-9]{3}"))
            .select("event_id", "error_code"))


FILTER_REGEXP_SQL = ("SELECT event_id, error_code FROM payment_events "
                     "WHERE regexp_full_match(error_code, 'E-(SW|SP)-[0-9]{3}')")


def filter_relative_window_job(spark: SparkSession, root: str) -> DataFrame:
    """Audit events from the start of last month (now-1M/M) up to the start
    of this month (now/M)."""
    lo = relative_instant(NOW, -1, "M", round_to="M")
    hi = relative_instant(NOW, 0, "M", round_to="M")
    return (read_table(spark, root, "audit_log")
            .filter(P.range_("ts", gte=lo, lt=hi)).select("audit_id", "ts"))


FILTER_RELATIVE_WINDOW_SQL = """
SELECT audit_id, ts FROM audit_log
WHERE ts >= TIMESTAMPTZ '2026-11-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-12-01 00:00:00+00'
"""


# --- sorting, paging, totals ---------------------------------------------------------

def sort_hits_job(spark: SparkSession, root: str) -> DataFrame:
    """Every audit event's position by session (nulls last), newest first,
    then audit id."""
    audit = read_table(spark, root, "audit_log").select("audit_id", "session_id", "ts")
    order = [F.col("session_id").asc_nulls_last(), F.col("ts").desc_nulls_last(),
             F.col("audit_id").asc()]
    return with_position(audit, order, "position")


SORT_HITS_SQL = """
SELECT audit_id, session_id, ts,
       row_number() OVER (ORDER BY session_id ASC NULLS LAST, ts DESC NULLS LAST, audit_id) AS position
FROM audit_log
"""


def limit_hits_job(spark: SparkSession, root: str) -> DataFrame:
    """Largest amounts first, the requested 150 hits clamped to 100."""
    events = distinct_events(_events(spark, root), ["amount", "currency"])
    order = [F.col("amount").desc_nulls_last(), F.col("event_id").asc()]
    page = limit_hits(events, order, size=150, max_size=100)
    return page.select(F.col("rank").cast("int"), "event_id", "amount", "currency")


LIMIT_HITS_SQL = """
WITH e AS (SELECT DISTINCT event_id, amount, currency FROM payment_events)
SELECT CAST(row_number() OVER (ORDER BY amount DESC NULLS LAST, event_id) AS INTEGER) AS rank,
       event_id, amount, currency
FROM e ORDER BY amount DESC NULLS LAST, event_id LIMIT 100
"""


def total_hits_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of failed events in the last 30 days."""
    rows = _events(spark, root).filter((F.col("status") == "failed")
                                       & (F.col("ts") >= ts_lit(shift(NOW, -30, "d"))))
    return total_hits(rows, "event_id")


TOTAL_HITS_SQL = """
SELECT count(DISTINCT event_id) AS total FROM payment_events
WHERE status = 'failed' AND ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 30 DAY
"""


# --- aggregations --------------------------------------------------------------------

def agg_terms_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten commonest error codes among payment events."""
    events = distinct_events(_events(spark, root).filter(F.col("error_code").isNotNull()),
                             ["error_code"])
    return aggs.agg_terms(events, "error_code", 10).select("key", "doc_count",
                                                           F.col("rank").cast("int"))


AGG_TERMS_SQL = """
WITH e AS (SELECT DISTINCT event_id, error_code FROM payment_events WHERE error_code IS NOT NULL)
SELECT error_code AS key, count(*) AS doc_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, error_code) AS INTEGER) AS rank
FROM e GROUP BY error_code ORDER BY doc_count DESC, key LIMIT 10
"""


def agg_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Processing-time metrics per payment rail, missing values skipped."""
    events = distinct_events(_events(spark, root), ["payment_type", "processing_time_ms"])
    m = aggs.agg_metrics(events, ["payment_type"], "processing_time_ms", prefix="m_")
    return m.select("payment_type", "doc_count", F.col("m_value_count").alias("value_count"),
                    F.col("m_sum").cast("bigint").alias("sum_ms"),
                    F.col("m_avg").cast("double").alias("avg_ms"),
                    F.col("m_min").alias("min_ms"), F.col("m_max").alias("max_ms"))


AGG_METRICS_SQL = """
WITH e AS (SELECT DISTINCT event_id, payment_type, processing_time_ms FROM payment_events)
SELECT payment_type, count(*) AS doc_count, count(processing_time_ms) AS value_count,
       CAST(coalesce(sum(processing_time_ms), 0) AS BIGINT) AS sum_ms,
       avg(processing_time_ms) AS avg_ms, min(processing_time_ms) AS min_ms,
       max(processing_time_ms) AS max_ms
FROM e GROUP BY payment_type
"""


def agg_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """Per sender country, in one pass: events, failures and the amount of
    completed events."""
    events = distinct_events(_events(spark, root), ["sender_country", "status", "amount"])
    done = F.col("status").isin(*SUCCESS_STATUSES)
    return aggs.agg_filter(events, ["sender_country"], {
        "events": F.count(F.lit(1)),
        "failures": F.count_if(F.col("status").isin(*ERROR_STATUSES)),
        "completed_amount": F.coalesce(F.sum(F.when(done, F.col("amount"))), F.lit(0))
                             .cast("decimal(28,2)"),
    })


AGG_FILTER_SQL = """
WITH e AS (SELECT DISTINCT event_id, sender_country, status, amount FROM payment_events)
SELECT sender_country, count(*) AS events,
       count(*) FILTER (WHERE status IN ('failed', 'rejected', 'error')) AS failures,
       CAST(coalesce(sum(amount) FILTER (WHERE status IN ('completed', 'settled')), 0) AS DECIMAL(28,2))
         AS completed_amount
FROM e GROUP BY sender_country
"""


def agg_date_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    """Error log lines per one-hour bucket, non-empty buckets only."""
    logs = read_table(spark, root, "app_logs").filter(F.col("level") == "ERROR")
    return aggs.agg_date_histogram(logs, "ts", MICROS["h"], bucket_name="hour_start")


AGG_DATE_HISTOGRAM_SQL = """
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, count(*) AS doc_count
FROM app_logs WHERE level = 'ERROR' GROUP BY 1
"""


def agg_date_histogram_filled_job(spark: SparkSession, root: str) -> DataFrame:
    """Audit exports per hour, zero-filled between the first and last."""
    exports = read_table(spark, root, "audit_log").filter(F.col("action") == "export")
    return aggs.agg_date_histogram_filled(exports, "ts", MICROS["h"], bucket_name="hour_start")


AGG_DATE_HISTOGRAM_FILLED_SQL = """
WITH e AS (SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start FROM audit_log
           WHERE action = 'export'),
h AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM e),
c AS (SELECT hour_start, count(*) AS n FROM e GROUP BY 1)
SELECT h.hour_start, coalesce(n, 0) AS doc_count FROM h LEFT JOIN c USING (hour_start)
"""


def agg_top_hits_job(spark: SparkSession, root: str) -> DataFrame:
    """The three most recent events of each error code."""
    events = distinct_events(_events(spark, root).filter(F.col("error_code").isNotNull()),
                             ["error_code", "ts", "error_message"])
    top = aggs.agg_top_hits(events, ["error_code"], [F.col("ts").desc(), F.col("event_id").asc()], 3)
    return top.select("error_code", F.col("rank").cast("int"), "event_id", "ts", "error_message")


AGG_TOP_HITS_SQL = """
WITH e AS (SELECT DISTINCT event_id, error_code, ts, error_message FROM payment_events
           WHERE error_code IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY error_code ORDER BY ts DESC, event_id) AS INTEGER) AS rank FROM e)
SELECT error_code, rank, event_id, ts, error_message FROM r WHERE rank <= 3
"""


def agg_cardinality_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sending accounts per rail by a HyperLogLog sketch."""
    events = _events(spark, root).select("payment_type", "sender_id")
    return aggs.agg_cardinality(events, ["payment_type"], "sender_id", name="senders") \
        .select("payment_type", F.col("senders").cast("bigint"))


def agg_percentiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Median, p95 and p99 of span durations per service."""
    return aggs.agg_percentiles(read_table(spark, root, "spans"), ["service"], "duration_ms",
                                {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}, {"spans": F.count(F.lit(1))})


AGG_PERCENTILES_SQL = """
SELECT service, count(*) AS spans, quantile_cont(duration_ms, 0.5) AS p50_ms,
       quantile_cont(duration_ms, 0.95) AS p95_ms, quantile_cont(duration_ms, 0.99) AS p99_ms
FROM spans GROUP BY service
"""


def agg_composite_job(spark: SparkSession, root: str) -> DataFrame:
    """One page of 100 (rail, currency, status) buckets after
    ('CARD', 'EUR', 'completed')."""
    events = distinct_events(_events(spark, root), ["payment_type", "currency", "status"])
    return aggs.agg_composite(events, ["payment_type", "currency", "status"], 100,
                              after=("CARD", "EUR", "completed"))


AGG_COMPOSITE_SQL = """
WITH e AS (SELECT DISTINCT event_id, payment_type, currency, status FROM payment_events
           WHERE payment_type IS NOT NULL AND currency IS NOT NULL AND status IS NOT NULL)
SELECT payment_type, currency, status, count(*) AS doc_count FROM e
WHERE (payment_type, currency, status) > ('CARD', 'EUR', 'completed')
GROUP BY ALL ORDER BY payment_type COLLATE "C", currency COLLATE "C", status COLLATE "C" LIMIT 100
"""


def agg_nested_job(spark: SparkSession, root: str) -> DataFrame:
    """Per rail, the top three currencies and within each the top two statuses."""
    events = distinct_events(_events(spark, root), ["payment_type", "currency", "status"])
    return aggs.agg_nested(events, [("payment_type", 10), ("currency", 3), ("status", 2)],
                           ["type_count", "currency_count", "status_count"]) \
        .select("payment_type", "currency", "status", "type_count", "currency_count", "status_count")


AGG_NESTED_SQL = """
WITH e AS (SELECT DISTINCT event_id, payment_type, currency, status FROM payment_events),
l1 AS (SELECT payment_type, count(*) AS type_count FROM e WHERE payment_type IS NOT NULL GROUP BY 1
       ORDER BY type_count DESC, payment_type LIMIT 10),
l2 AS (SELECT * FROM (SELECT payment_type, currency, count(*) AS currency_count,
         row_number() OVER (PARTITION BY payment_type ORDER BY count(*) DESC, currency) AS r
       FROM e WHERE currency IS NOT NULL GROUP BY 1, 2) WHERE r <= 3),
l3 AS (SELECT * FROM (SELECT payment_type, currency, status, count(*) AS status_count,
         row_number() OVER (PARTITION BY payment_type, currency ORDER BY count(*) DESC, status) AS r
       FROM e WHERE status IS NOT NULL GROUP BY 1, 2, 3) WHERE r <= 2)
SELECT l3.payment_type, l3.currency, l3.status, type_count, currency_count, status_count
FROM l1 JOIN l2 USING (payment_type) JOIN l3 USING (payment_type, currency)
"""


# --- relevance ----------------------------------------------------------------------------

def rank_relevance_job(spark: SparkSession, root: str) -> DataFrame:
    """Log messages best matching 'connection pool exhausted' by BM25."""
    from ledgerlens.operators.relevance import bm25_search
    return bm25_search(read_table(spark, root, "app_logs"), "log_id", "message",
                       "connection pool exhausted", 10)


RANK_RELEVANCE_SQL = r"""
WITH d AS (SELECT log_id, list_transform(regexp_extract_all(message, '[\p{L}\p{Nd}]+'), lambda t: lower(t)) AS toks
           FROM app_logs WHERE message IS NOT NULL),
s AS (SELECT count(*) AS n, avg(len(toks)) AS avgdl FROM d),
q AS (SELECT unnest(['connection', 'pool', 'exhausted']) AS t),
f AS (SELECT q.t, count(d.log_id) AS df FROM q LEFT JOIN d ON list_contains(d.toks, q.t) GROUP BY q.t),
tf AS (SELECT d.log_id, q.t, len(list_filter(d.toks, lambda x: x = q.t)) AS tf, len(d.toks) AS dl FROM d, q),
sc AS (SELECT log_id, sum(ln(1 + (s.n - f.df + 0.5) / (f.df + 0.5)) * tf * 2.2
                          / (tf + 1.2 * (0.25 + 0.75 * dl / s.avgdl))) AS score
       FROM tf JOIN f USING (t), s WHERE tf > 0 GROUP BY log_id)
SELECT CAST(row_number() OVER (ORDER BY score DESC, log_id) AS INTEGER) AS rank, log_id, score
FROM sc WHERE score > 0 ORDER BY score DESC, log_id LIMIT 10
"""


# --- selected fields of stored search hits ----------------------------------------------

HIT_FIELDS = "status string, customer struct<email: string, tags: array<string>>"


def hit_fields(calls: DataFrame, fields: str = HIT_FIELDS) -> DataFrame:
    """One row per hit in the ``data`` list of each search response: its place
    from 1 and the fields named by ``fields``, nested as in the hit.

    Missing fields are null; unreadable responses give no row."""
    data = F.get_json_object("response", "$.data")
    hits = calls.filter("tool = 'search_records'").select("call_id", F.when(data.startswith("["), data).alias("data"))
    return (hits.select("call_id", F.posexplode(F.from_json("data", f"array<struct<{fields}>>")).alias("place", "source"))
                .filter("source IS NOT NULL").select("call_id", (F.col("place") + 1).alias("position"), "source"))


def project_source_job(spark: SparkSession, root: str) -> DataFrame:
    return hit_fields(read_table(spark, root, "tool_calls"))
