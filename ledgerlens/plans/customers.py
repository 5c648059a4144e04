"""Customer reports: cohort retention and intraday liquidity per account."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.time import MICROS, ts_lit
from ledgerlens.operators.dedup import latest_payments
from ledgerlens.sources.tables import read_table

WEEK = 7 * MICROS["d"]
MONEY = "decimal(28,2)"
FIRST_COHORT = dt.datetime(2026, 9, 7, tzinfo=dt.timezone.utc)


def cohort_retention(accounts: DataFrame, events: DataFrame, start: dt.datetime = FIRST_COHORT, weeks: int = 12) -> DataFrame:
    """Of the accounts opened in each of ``weeks`` weeks from ``start``, how many
    send a payment event in that week and in each later one.

    Events shrink to one row per account and week before they meet the accounts,
    so a busy sender weighs no more than any other."""
    def week(column: str):
        return F.floor((F.unix_micros(column) - F.unix_micros(ts_lit(start))) / F.lit(WEEK)).cast("int")

    def within(df: DataFrame, column: str) -> DataFrame:
        return df.filter((F.col(column) >= ts_lit(start)) & (F.col(column) < ts_lit(start + dt.timedelta(weeks=weeks))))

    opened = within(accounts, "opened_at").select("account_id", "opened_at", week("opened_at").alias("cohort")).distinct()
    sent = (within(events, "ts").filter("sender_id IS NOT NULL")
            .groupBy(F.col("sender_id").alias("account_id"), week("ts").alias("week")).agg(F.max("ts").alias("last")))
    active = (opened.join(sent, "account_id").filter(F.col("last") >= F.col("opened_at"))
                    .groupBy("cohort", (F.col("week") - F.col("cohort")).alias("week_no")).agg(F.count_distinct("account_id").alias("active")))
    sizes = (opened.groupBy("cohort").agg(F.count_distinct("account_id").alias("accounts"))
                   .withColumn("week_no", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1) - F.col("cohort")))))
    active_or_none = F.coalesce("active", F.lit(0))
    return sizes.join(active, ["cohort", "week_no"], "left").select(
        F.date_add(F.lit(start.date()), F.col("cohort") * 7).alias("cohort_week"), "week_no", "accounts",
        active_or_none.alias("active"), (F.lit(100.0) * active_or_none / F.col("accounts")).alias("retention_pct"))


def cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_retention(read_table(spark, root, "accounts"), read_table(spark, root, "payment_events"))


COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT account_id, opened_at, CAST(floor((epoch(opened_at) - 1788739200) / 604800) AS INTEGER) AS c
           FROM accounts WHERE opened_at >= TIMESTAMPTZ '2026-09-07 00:00:00+00' AND opened_at < TIMESTAMPTZ '2026-11-30 00:00:00+00'),
s AS (SELECT c, count(DISTINCT account_id) AS accounts FROM a GROUP BY c),
w AS (SELECT c, accounts, unnest(range(0, 12 - c)) AS n FROM s),
e AS (SELECT a.c, CAST(floor((epoch(p.ts) - 1788739200) / 604800) AS INTEGER) - a.c AS n, count(DISTINCT account_id) AS active
      FROM a JOIN payment_events p ON p.sender_id = a.account_id AND p.ts >= a.opened_at
      WHERE p.ts < TIMESTAMPTZ '2026-11-30 00:00:00+00' GROUP BY 1, 2)
SELECT CAST(DATE '2026-09-07' + 7 * w.c AS DATE) AS cohort_week, CAST(w.n AS INTEGER) AS week_no, accounts,
       coalesce(active, 0) AS active, 100.0::DOUBLE * coalesce(active, 0) / accounts AS retention_pct
FROM w LEFT JOIN e USING (c, n)
"""


def liquidity_usage(events: DataFrame) -> DataFrame:
    """Inflow, outflow and deepest net outflow per account, currency and UTC day.

    Running totals are taken within each minute and then over the minutes of the
    day, so the payments of a busy account are spread over many tasks."""
    paid = latest_payments(events, columns=["status", "amount", "currency", "completed_at", "sender_id", "receiver_id"]).filter(
        "status IN ('completed', 'settled') AND amount IS NOT NULL AND currency IS NOT NULL AND completed_at IS NOT NULL")
    amount, none = F.col("amount").cast(MONEY), F.lit(0).cast(MONEY)
    flows = paid.select("currency", F.col("completed_at").alias("at"), F.inline(F.array(
        F.struct(F.col("sender_id").alias("account_id"), none.alias("inflow"), amount.alias("outflow")),
        F.struct(F.col("receiver_id").alias("account_id"), amount.alias("inflow"), none.alias("outflow"))))).filter("account_id IS NOT NULL")
    sums = [F.sum(c).cast(MONEY).alias(c) for c in ("inflow", "outflow")]
    used = F.col("outflow") - F.col("inflow")
    minute = F.floor(F.unix_micros("at") / F.lit(MICROS["m"]))
    instants = flows.groupBy("account_id", "currency", "at").agg(*sums).withColumn("minute", minute)
    so_far = F.sum(used).over(Window.partitionBy("account_id", "currency", "minute").orderBy("at"))
    minutes = (instants.withColumn("so_far", so_far).groupBy("account_id", "currency", "minute")
                       .agg(*sums, F.max("so_far").alias("peak"))
                       .withColumn("day", F.date_from_unix_date(F.floor(F.col("minute") / 1440).cast("int"))))
    earlier = F.sum(used).over(Window.partitionBy("account_id", "currency", "day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1))
    return (minutes.withColumn("peak", F.coalesce(earlier, F.lit(0)) + F.col("peak"))
                   .groupBy("account_id", "currency", "day").agg(*sums, F.greatest(F.max("peak"), F.lit(0)).cast(MONEY).alias("peak_usage"))
                   .select("account_id", "currency", "day", "inflow", "outflow",
                           (F.col("inflow") - F.col("outflow")).cast(MONEY).alias("net"), "peak_usage"))


def liquidity_usage_job(spark: SparkSession, root: str) -> DataFrame:
    return liquidity_usage(read_table(spark, root, "payment_events"))


LIQUIDITY_USAGE_SQL = """
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY ts DESC, event_id DESC) AS r FROM payment_events)
           WHERE r = 1 AND status IN ('completed', 'settled') AND amount IS NOT NULL AND currency IS NOT NULL AND completed_at IS NOT NULL),
f AS (SELECT sender_id AS account_id, currency, completed_at, 0 AS i, amount AS o FROM p
      UNION ALL SELECT receiver_id, currency, completed_at, amount, 0 FROM p),
t AS (SELECT account_id, currency, CAST(completed_at AT TIME ZONE 'UTC' AS DATE) AS day, completed_at, sum(i) AS i, sum(o) AS o
      FROM f WHERE account_id IS NOT NULL GROUP BY ALL),
u AS (SELECT *, sum(o - i) OVER (PARTITION BY account_id, currency, day ORDER BY completed_at) AS used FROM t)
SELECT account_id, currency, day, CAST(sum(i) AS DECIMAL(28,2)) AS inflow, CAST(sum(o) AS DECIMAL(28,2)) AS outflow,
       CAST(sum(i) - sum(o) AS DECIMAL(28,2)) AS net, CAST(greatest(max(used), 0) AS DECIMAL(28,2)) AS peak_usage
FROM u GROUP BY ALL
"""
