"""Sanctions screening of the names that payers type."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.names import fold_name
from ledgerlens.operators.similar_strings import similar_strings
from ledgerlens.sources.tables import read_table

# Typing errors that a name may have and still be recognised.
EDITS = 2


def _folded(names: pd.Series) -> pd.Series:
    return names.map(fold_name)


def folded_names(rows: DataFrame, column: str, out: str) -> DataFrame:
    """Each distinct value of ``column`` with its folded form; names that fold
    to nothing are left out."""
    fold = F.pandas_udf(_folded, T.StringType())
    return rows.select(column).filter(F.col(column).isNotNull()).distinct().withColumn(out, fold(column)).filter(F.col(out).isNotNull())


def screen_beneficiaries(messages: DataFrame, watchlist: DataFrame, edits: int = EDITS) -> DataFrame:
    """Messages whose beneficiary is at most ``edits`` typing errors away from a
    name that is listed when they are sent, one row per message and entry.

    Each distinct name is folded and compared once, however many payments go
    to it; messages meet only the entries that their name was found similar to."""
    typed, listed = folded_names(messages, "beneficiary_name", "typed"), folded_names(watchlist, "name", "listed")
    hits = (similar_strings(typed, "typed", listed, "listed", edits).join(typed, "typed").join(listed, "listed")
            .select("beneficiary_name", "name", "edits"))
    entries = hits.join(watchlist.select("entry_id", "name", "list_name", "listed_at", "delisted_at"), "name").drop("name")
    active = (F.col("listed_at") <= F.col("sent_at")) & (F.col("delisted_at").isNull() | (F.col("sent_at") < F.col("delisted_at")))
    return (messages.select("message_id", "tx_id", "sent_at", "beneficiary_name").join(entries, "beneficiary_name")
                    .filter(active).select("message_id", "entry_id", "tx_id", "list_name", "edits"))


def screen_beneficiary_names_job(spark: SparkSession, root: str) -> DataFrame:
    """Payments to a listed name, misspellings, missing accents and either name
    order allowed."""
    return screen_beneficiaries(read_table(spark, root, "payment_messages"), read_table(spark, root, "watchlist"))
