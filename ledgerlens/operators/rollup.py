"""Keep an hourly summary of payments current as events arrive.

The summary is a table with one folder per hour.  A batch rewrites only the hours
that its events fall in, late ones included, from what each arrival day added to
those hours; all other folders stay as they are.  An hour is always written whole, so a batch that
is run again, or taken up after a stop, leaves the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

COLUMNS = ("hour_start", "payment_type", "currency", "events", "payments", "failed", "completed_amount", "last_arrival")
GROUP = ("hour", "payment_type", "currency")
HOUR = "yyyyMMddHH"
# Tasks that the hours of a summary are dealt to.  Its rows are few, but each hour is a
# file, and files take most of a batch's time.
WRITERS = 24
_SCHEMA = ("payment_type string, currency string, events bigint, payments bigint, failed bigint, "
           "completed_amount decimal(28,2), last_arrival timestamp, hour string")


def landed(events: DataFrame) -> DataFrame:
    """What the summary needs of ``events``, each event once, with the date of
    its arrival and the hour (``yyyyMMddHH``) it belongs to."""
    # The events of a payment stay together from here on, so they move only once.
    return events.select("event_id", "tx_id", F.date_format("ts", HOUR).alias("hour"), "payment_type", "currency", "status", "amount",
                         "ingested_at", F.to_date("ingested_at").alias("arrived")).repartition("tx_id").distinct()


def daily_parts(events: DataFrame) -> DataFrame:
    """What each arrival day adds to the summary of ``events`` (from :func:`landed`):
    one row per day, hour, payment type and currency, however many events there are.

    A payment counts on the first day that brought an event of it, so the parts up
    to a day add up to the summary of what had arrived by then."""
    done, failed = F.col("status").isin("completed", "settled"), F.col("status").isin("failed", "rejected")
    new = F.row_number().over(Window.partitionBy(*GROUP, "tx_id").orderBy("arrived")) == 1
    return events.withColumn("new", new).groupBy("arrived", *GROUP).agg(
        F.count(F.lit(1)).alias("events"), F.count_if("new").alias("payments"), F.count_if(failed).alias("failed"),
        F.sum(F.when(done, F.col("amount"))).alias("completed_amount"), F.max("ingested_at").alias("last_arrival"))


def added_up(parts: DataFrame) -> DataFrame:
    """The summary that ``parts`` (from :func:`daily_parts`) make, one row per hour,
    payment type and currency; the rows of an hour are in one partition."""
    return parts.repartition(WRITERS, "hour").groupBy(*GROUP).agg(
        F.sum("events").alias("events"), F.sum("payments").alias("payments"), F.sum("failed").alias("failed"),
        F.coalesce(F.sum("completed_amount"), F.lit(0)).cast("decimal(28,2)").alias("completed_amount"),
        F.max("last_arrival").alias("last_arrival"))


def summarise(events: DataFrame) -> DataFrame:
    """The summary of ``events`` (from :func:`landed`)."""
    return added_up(daily_parts(events))


def apply_batch(arrived: DataFrame, hours: list[str], table: str, summary: Callable[[DataFrame], DataFrame] = summarise) -> None:
    """Bring ``table`` up to date with a batch whose events fall in ``hours``.
    ``arrived`` holds all events so far, the batch included: as from :func:`landed`
    or, with :func:`added_up` as ``summary``, from :func:`daily_parts`."""
    # One file per hour: the summary of an hour is small however busy it was.
    (summary(arrived.filter(F.col("hour").isin(hours)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour").parquet(table))


def read_rollup(spark: SparkSession, table: str) -> DataFrame:
    """The summary in ``table``."""
    return with_times(spark.read.schema(_SCHEMA).parquet(table))


def with_times(summary: DataFrame) -> DataFrame:
    return summary.withColumn("hour_start", F.to_timestamp("hour", HOUR)).select(*COLUMNS)
