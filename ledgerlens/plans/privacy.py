"""Masking jobs: personal data in payment text, customer records, gateway
responses, and entity spans in free text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.dedup import distinct_events
from ledgerlens.functions.masks import EMAIL_RE, IBAN_RE
from ledgerlens.operators.redaction import (NAME_GATE, Detector, chunk_text, combine_detectors, pattern_spans, redact_spans,
                                            default_detector, dictionary_detector, redact_columns,
                                            redact_entities, redact_json, redact_two_stage)
from ledgerlens.sources.tables import read_table


def _single_mask(df: DataFrame, key: str, column: str, kind: str, keep_nulls: bool) -> DataFrame:
    rows = df.select(key, column)
    if not keep_nulls:
        rows = rows.filter(F.col(column).isNotNull())
    return redact_columns(rows, [column], kinds=(kind,)).drop("redacted_types")


def redact_credit_card_job(spark: SparkSession, root: str) -> DataFrame:
    """Card numbers passing Luhn masked in payment memos, per distinct event."""
    events = distinct_events(read_table(spark, root, "payment_events").filter(
        F.col("memo").isNotNull()), ["memo"])
    return _single_mask(events, "event_id", "memo", "credit_card", False)


def redact_iban_job(spark: SparkSession, root: str) -> DataFrame:
    """IBAN-shaped values masked in the payment IBAN field, per distinct event."""
    events = distinct_events(read_table(spark, root, "payment_events").filter(
        F.col("iban").isNotNull()), ["iban"])
    return _single_mask(events, "event_id", "iban", "iban", False)


def redact_ssn_job(spark: SparkSession, root: str) -> DataFrame:
    """Dashed social security numbers masked in customer records."""
    return _single_mask(read_table(spark, root, "accounts"), "account_id", "ssn", "ssn", False)


def redact_email_job(spark: SparkSession, root: str) -> DataFrame:
    """E-mail addresses masked in customer records; every account kept."""
    return _single_mask(read_table(spark, root, "accounts"), "account_id", "email", "email", True)


def redact_phone_job(spark: SparkSession, root: str) -> DataFrame:
    """International phone numbers masked in customer records; every account kept."""
    return _single_mask(read_table(spark, root, "accounts"), "account_id", "phone", "phone", True)


def redact_text_job(spark: SparkSession, root: str) -> DataFrame:
    """All five masks on payment memo and error text, per distinct event."""
    events = distinct_events(read_table(spark, root, "payment_events"), ["memo", "error_message"])
    return redact_columns(events, ["memo", "error_message"])


def redact_nested_job(spark: SparkSession, root: str) -> DataFrame:
    """Every string value of the JSON responses of gateway calls masked."""
    calls = read_table(spark, root, "tool_calls").select("call_id", "response")
    return redact_json(calls, "response")


def chunk_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Payment memos cut into chunks of at most 4,500 UTF-8 bytes."""
    events = distinct_events(read_table(spark, root, "payment_events").filter(
        F.col("memo").isNotNull() & (F.length("memo") > 0)), ["memo"])
    return chunk_text(events, "event_id", "memo")


def entity_detector(spark: SparkSession, root: str) -> Detector:
    """The rule-based detector plus a NAME dictionary of the account
    holders' names."""
    names = read_table(spark, root, "accounts").select(F.col("customer_name").alias("phrase"))
    return combine_detectors(default_detector, dictionary_detector(names))


def redact_entities_job(spark: SparkSession, root: str) -> DataFrame:
    """Entity masking of free text: payment memos and application log
    messages, each with its source, id, masked text and the entities
    replaced."""
    detector = entity_detector(spark, root)
    events = distinct_events(read_table(spark, root, "payment_events"), ["memo"])
    memos = redact_entities(events.withColumnRenamed("memo", "text"), "event_id", "text", detector,
                            gate=NAME_GATE)
    logs = read_table(spark, root, "app_logs").select("log_id", F.col("message").alias("text"))
    messages = redact_entities(logs, "log_id", "text", detector, gate=NAME_GATE)
    return (memos.select(F.lit("payment_events").alias("source"), F.col("event_id").alias("record_id"),
                         "text", "entity_count", "entity_types")
            .unionByName(messages.select(F.lit("app_logs").alias("source"),
                                         F.col("log_id").alias("record_id"),
                                         "text", "entity_count", "entity_types")))


def redact_two_stage_job(spark: SparkSession, root: str) -> DataFrame:
    """Pattern masks, then the entity stage, over payment text and gateway
    responses; counts added, types united."""
    detector = entity_detector(spark, root)
    events = distinct_events(read_table(spark, root, "payment_events"), ["memo", "error_message"])
    pay = redact_two_stage(events, "event_id", ["memo", "error_message"], detector, gate=NAME_GATE)
    calls = read_table(spark, root, "tool_calls").select("call_id", "response")
    resp = redact_entities(redact_json(calls, "response"), "call_id", "response", detector, gate=NAME_GATE)
    resp = resp.select(F.lit("tool_calls").alias("source"), F.col("call_id").alias("record_id"),
                       F.to_json(F.struct("response")).alias("masked"),
                       (F.col("redaction_count") + F.col("entity_count")).cast("int").alias("redaction_count"),
                       F.array_sort(F.array_union("redacted_types", "entity_types")).alias("redacted_types"))
    return (pay.select(F.lit("payment_events").alias("source"), F.col("event_id").alias("record_id"),
                       F.to_json(F.struct("memo", "error_message")).alias("masked"),
                       "redaction_count", "redacted_types")
            .unionByName(resp))


# Detectors of the span replacement job: bank accounts are of an allowed type, so
# they are replaced; e-mail addresses are not and stay.
SPAN_RULES = {"BANK_ACCOUNT_NUMBER": IBAN_RE, "EMAIL": EMAIL_RE}


def redact_spans_job(spark: SparkSession, root: str) -> DataFrame:
    """Log messages with the entity spans of allowed types replaced by typed
    placeholders; only messages with a span."""
    logs = read_table(spark, root, "app_logs").select("log_id", "message")
    return redact_spans(logs, pattern_spans(logs, "log_id", "message", SPAN_RULES), "log_id", "message")
