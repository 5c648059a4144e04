"""Personal data in free text: customer names to be masked, and what is left of
customers who asked for erasure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.phrases import find_phrases, merge_spans
from ledgerlens.sources.tables import read_table

# Where people write freely: table, its id and its text columns.
NOTES = (("payment_events", "event_id", ("memo",)), ("payment_messages", "message_id", ("note",)),
         ("app_logs", "log_id", ("message",)))
ALL_TEXTS = (("payment_events", "event_id", ("memo", "error_message")),
             ("payment_messages", "message_id", ("note", "beneficiary_name")), ("app_logs", "log_id", ("message",)),
             ("tool_calls", "call_id", ("params", "response", "error_message")))

# What identifies a customer, and the column of the accounts that holds it.
IDENTIFIERS = {"name": "customer_name", "email": "email", "phone": "phone", "iban": "iban", "ssn": "ssn"}


def free_texts(spark: SparkSession, root: str, columns: tuple[tuple[str, str, tuple[str, ...]], ...]) -> DataFrame:
    """Every text of ``columns`` as ``place`` (table, column, record_id) and ``text``."""
    out = None
    for table, key, names in columns:
        texts = F.array(*[F.struct(F.struct(F.lit(table).alias("table"), F.lit(name).alias("column"),
                                            F.col(key).cast("long").alias("record_id")).alias("place"),
                                   F.col(name).alias("text")) for name in names])
        rows = read_table(spark, root, table).select(F.inline(texts)).filter(F.col("text").isNotNull())
        out = rows if out is None else out.unionByName(rows)
    return out


def name_spans(texts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Spans of customer names in ``texts`` (place, text), overlapping ones
    merged.  A redelivered record counts once."""
    names = accounts.select(F.col("customer_name").alias("name")).filter(F.col("name").rlike(r"\p{L}")).distinct()
    spans = merge_spans(find_phrases(texts, "place", "text", names, "name"), ["place"])
    return spans.select(F.col("place.table").alias("source"), "place.record_id", F.lit("NAME").alias("type"), "begin", "end")


def name_entity_detector_job(spark: SparkSession, root: str) -> DataFrame:
    """Customer names in payment memos, payment notes and log messages, as
    NAME spans ready for masking."""
    return name_spans(free_texts(spark, root, NOTES), read_table(spark, root, "accounts"))


def erasure_traces(texts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Where ``texts`` (place, text) still hold the name, e-mail address, phone
    number, IBAN or SSN of a closed account, one row per record and kind."""
    identifiers = accounts.filter(F.col("closed_at").isNotNull()).select("account_id", F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(column).alias("identifier")) for kind, column in IDENTIFIERS.items()])))
    return (find_phrases(texts, "place", "text", identifiers, "identifier")
            .select("account_id", "kind", F.concat_ws(".", "place.table", "place.column").alias("source"), "place.record_id").distinct())


def gdpr_text_traces_job(spark: SparkSession, root: str) -> DataFrame:
    """Proof of erasure in free text: records that still name or identify a
    customer whose account is closed."""
    return erasure_traces(free_texts(spark, root, ALL_TEXTS), read_table(spark, root, "accounts"))
