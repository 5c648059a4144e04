"""Structured Streaming jobs over arriving payment events.

* :func:`redact_stream` masks personal data at ingest (stateless, every row
  kept, late ones included).
* :func:`error_rate_monitor` counts the error share per rail in event-time
  windows and emits each window once, when it is final.
* :func:`run_payment_state` keeps a current-state table with one row per
  payment, merged batch by batch.

Sources are folders that files arrive in, read in arrival (file) order.
Every job has a checkpoint folder; a stopped job restarts from it without
loss or duplicates.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.redaction import redact_columns
from ledgerlens.plans.common import ERROR_STATUSES
from ledgerlens.session import read_existing, shared_path, source_tag
from ledgerlens.sources.tables import PAYMENT_EVENTS_SCHEMA, payment_events


def read_stream(spark: SparkSession, source: str, schema: T.StructType = PAYMENT_EVENTS_SCHEMA,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``source`` as a stream; ``source``
    may be a glob over folders and files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _run(query_builder, trigger_once: bool):
    q = (query_builder.trigger(availableNow=True) if trigger_once
         else query_builder.trigger(processingTime="10 seconds")).start()
    if trigger_once:
        q.awaitTermination()
    return q


# --- masking at ingest ----------------------------------------------------------------------

def redact_stream(events: DataFrame) -> DataFrame:
    """Every event with memo and error text masked; stateless."""
    masked = redact_columns(events.select("event_id", "ingested_at", "memo", "error_message"),
                            ["memo", "error_message"])
    return masked.select("event_id", "ingested_at", "memo", "error_message", "redaction_count",
                         "redacted_types")


def run_redact_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      once: bool = True):
    """Append masked copies of arriving events to the Parquet folder ``sink``."""
    out = redact_stream(read_stream(spark, source))
    builder = (out.writeStream.format("parquet").option("path", sink)
               .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(builder, once)


# --- error-rate monitor -----------------------------------------------------------------------

# How long after its event time an event may arrive to count.
LATENESS = dt.timedelta(days=4)


# An alert needs a larger share of errors than this, in percent, among so many events.
ALERT_PCT, ALERT_EVENTS = 20.0, 20
WINDOW = dt.timedelta(minutes=5)


def error_windows(unique: DataFrame, lateness: dt.timedelta = LATENESS) -> DataFrame:
    """Events, errors, error share and alert flag per window and rail, counting
    the events that arrived at most ``lateness`` after their event time.  The
    same for a table and a stream; ``unique`` has no repeated events."""
    counted = unique.filter(F.col("ingested_at") <= F.col("ts") + F.lit(lateness))
    agg = counted.groupBy(F.window("ts", f"{WINDOW.seconds} seconds"), "payment_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("status").isin(*ERROR_STATUSES)).alias("errors"))
    pct = F.lit(100.0) * F.col("errors") / F.col("events")
    return agg.select(F.col("window.start").alias("window_start"), "payment_type", "events", "errors",
                      pct.alias("error_rate_pct"), ((pct > ALERT_PCT) & (F.col("events") >= ALERT_EVENTS)).alias("alert"))


def error_rate_monitor(events: DataFrame, lateness: dt.timedelta = LATENESS) -> DataFrame:
    """The windows of a stream of events, each emitted once, when it is final.

    The watermark trails the newest event time by ``lateness``, so a window is
    closed when no event that could still count for it can arrive."""
    rows = events.select("event_id", "ts", "ingested_at", "payment_type", "status")
    watermarked = rows.withWatermark("ts", f"{int(lateness.total_seconds())} seconds")
    return error_windows(watermarked.dropDuplicatesWithinWatermark(["event_id"]), lateness)


def open_windows(events: DataFrame, emitted: DataFrame, lateness: dt.timedelta = LATENESS) -> DataFrame:
    """What the windows that the monitor hasn't ``emitted`` yet hold so far.
    They are among the latest: only ``lateness`` and a window of events are read."""
    newest = events.select(F.max("ts")).scalar()
    recent = events.select("event_id", "ts", "ingested_at", "payment_type", "status").filter(
        F.col("ts") >= newest - F.lit(lateness + 2 * WINDOW)).distinct()
    whole = F.col("window_start") >= newest - F.lit(lateness + WINDOW)
    return error_windows(recent, lateness).filter(whole).join(emitted, ["window_start", "payment_type"], "left_anti")


def run_error_rate_monitor(spark: SparkSession, source: str, sink: str, checkpoint: str, once: bool = True):
    """Run the monitor from ``source`` into the Parquet folder ``sink``."""
    builder = (error_rate_monitor(read_stream(spark, source)).writeStream.format("parquet").option("path", sink)
               .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(builder, once)


# --- current payment state ---------------------------------------------------------------------

STATE_COLUMNS = ("event_id", "ts", "status", "payment_type", "amount", "currency", "sender_id",
                 "receiver_id", "error_code", "completed_at", "processing_time_ms")


def payment_state_delta(batch: DataFrame) -> DataFrame:
    """Per payment in a batch: its latest event (greatest ``ts``, then
    ``event_id``), its earliest ``ts`` and the set of its event ids."""
    latest = F.max_by(F.struct(*[F.col(c) for c in STATE_COLUMNS]), F.struct("ts", "event_id"))
    return batch.groupBy("tx_id").agg(latest.alias("latest"), F.min("ts").alias("first_seen"),
                                      F.collect_set("event_id").alias("event_ids"))


def _order_key(event):
    return F.struct(event["ts"], event["event_id"])


def merge_payment_state(state: DataFrame, delta: DataFrame) -> DataFrame:
    """Known payments updated, new ones inserted.  The merge is idempotent
    (latest-of, minimum and set union), so re-applying a batch after a
    failure changes nothing; per payment the id set is bounded by its few
    status events."""
    s, d = state.alias("s"), delta.alias("d")
    j = s.join(d, F.col("s.tx_id") == F.col("d.tx_id"), "full_outer")
    old, new = F.col("s.latest"), F.col("d.latest")
    latest = (F.when(old.isNull(), new).when(new.isNull(), old)
               .when(_order_key(new) > _order_key(old), new).otherwise(old))
    return j.select(F.coalesce("s.tx_id", "d.tx_id").alias("tx_id"), latest.alias("latest"),
                    F.least("s.first_seen", "d.first_seen").alias("first_seen"),
                    F.array_union(F.coalesce("s.event_ids", F.array().cast("array<bigint>")),
                                  F.coalesce("d.event_ids", F.array().cast("array<bigint>"))).alias("event_ids"))


def state_view(state: DataFrame) -> DataFrame:
    """The current-state table's columns: one row per payment."""
    return state.select("tx_id", *[F.col("latest")[c].alias(c) for c in STATE_COLUMNS],
                        "first_seen", F.size("event_ids").cast("bigint").alias("n_events"))


MANIFEST_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()),
                                T.StructField("path", T.StringType())])
STATE_SCHEMA = T.StructType([
    T.StructField("tx_id", T.LongType()),
    T.StructField("latest", T.StructType([PAYMENT_EVENTS_SCHEMA[c] for c in STATE_COLUMNS])),
    T.StructField("first_seen", T.TimestampType()),
    T.StructField("event_ids", T.ArrayType(T.LongType())),
])


def current_state_path(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest committed state version, from the table's
    manifest (a few rows: one per merged batch)."""
    manifest = read_existing(spark, posixpath.join(table, "_manifest"), MANIFEST_SCHEMA)
    return None if manifest is None else manifest.agg(F.max_by("path", "batch_id")).first()[0]


def read_payment_state(spark: SparkSession, table: str) -> DataFrame:
    """The current-state table."""
    path = current_state_path(spark, table)
    state = (spark.read.schema(STATE_SCHEMA).parquet(path) if path
             else spark.createDataFrame([], STATE_SCHEMA))
    return state_view(state)


def run_payment_state(spark: SparkSession, source: str, table: str, checkpoint: str,
                      max_files_per_trigger: int | None = None,
                      once: bool = True):
    """Merge arriving events into the current-state table ``table``.

    Each micro-batch is reduced to one row per payment, merged with the
    newest state version into a new version folder, and the version is
    recorded in the table's manifest.  Progress is kept in ``checkpoint``.
    Old versions are left in place for readers still using them."""
    events = read_stream(spark, source, max_files_per_trigger=max_files_per_trigger)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        current = current_state_path(spark, table)
        state = (spark.read.schema(STATE_SCHEMA).parquet(current) if current
                 else spark.createDataFrame([], STATE_SCHEMA))
        merged = merge_payment_state(state, payment_state_delta(batch))
        target = posixpath.join(table, f"v{batch_id:012d}-{uuid.uuid4().hex[:8]}")
        merged.write.parquet(target)
        spark.createDataFrame([(batch_id, target)], MANIFEST_SCHEMA).write.mode("append").parquet(
            posixpath.join(table, "_manifest"))

    builder = events.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    return _run(builder, once)


# --- jobs over a table folder ---------------------------------------------------------------------

INPUT_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("size", T.LongType()),
                             T.StructField("modified", T.TimestampType()), T.StructField("attempt", T.IntegerType())])


def _work(spark: SparkSession, root: str, name: str) -> str:
    """The folder of a stream over ``root``: the same in every run, so that a
    stopped job goes on from its checkpoint.

    A stream reads a file once.  If one that it knows has been rewritten since, its
    results are out of date, and the job starts afresh in another folder."""
    folder = shared_path(spark, "streams", source_tag(root), name)
    files = payment_events(spark, root).select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"),
                                               F.col("_metadata.file_modification_time").alias("modified")).distinct()
    known = read_existing(spark, posixpath.join(folder, "inputs"), INPUT_SCHEMA)
    attempt = (known.agg(F.max("attempt")).first()[0] if known is not None else None) or 0
    if known is not None:
        known = known.filter(F.col("attempt") == attempt)
        rewritten = files.join(known.select("path", F.struct("size", "modified").alias("before")), "path")
        if rewritten.filter(F.struct("size", "modified") != F.col("before")).isEmpty():
            files = files.join(known, "path", "left_anti")
        else:
            attempt += 1
    files.withColumn("attempt", F.lit(attempt)).coalesce(1).write.mode("append").parquet(posixpath.join(folder, "inputs"))
    return posixpath.join(folder, f"attempt-{attempt}")


def _arriving(root: str) -> str:
    """The payment events of ``root``, be they one file or a folder of part
    files: a stream takes a single file only as the match of a glob."""
    return posixpath.join(root, "payment_events.parque[t]")


def stream_redact_payments_job(spark: SparkSession, root: str) -> DataFrame:
    """Payment events of ``root`` streamed through the masks into their sink;
    returns the sink's contents."""
    work = _work(spark, root, "redacted_payments")
    sink = posixpath.join(work, "sink")
    run_redact_stream(spark, _arriving(root), sink, posixpath.join(work, "checkpoint"))
    return spark.read.parquet(sink)


def stream_error_rate_monitor_job(spark: SparkSession, root: str) -> DataFrame:
    """The monitor over all payment events of ``root``: every window that it has
    emitted, and those still open as they stand.  Events that arrive later
    still count for the open ones."""
    work = _work(spark, root, "error_rate_monitor")
    sink = posixpath.join(work, "sink")
    run_error_rate_monitor(spark, _arriving(root), sink, posixpath.join(work, "checkpoint"))
    emitted = spark.read.parquet(sink)
    return emitted.unionByName(open_windows(payment_events(spark, root), emitted))


def upsert_payment_state_job(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every payment of ``root``, kept by merging arriving
    events; returns the state table."""
    work = _work(spark, root, "payment_state")
    table = posixpath.join(work, "table")
    run_payment_state(spark, _arriving(root), table, posixpath.join(work, "checkpoint"))
    return read_payment_state(spark, table)
