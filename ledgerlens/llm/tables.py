"""Table helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import fresh_path
from ledgerlens.sources.tables import read_table

# Size of a key filter in bits.  It never grows: 8 MB whatever the number of
# keys, so it can always be broadcast.
FILTER_BITS = 1 << 26


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: what is costly
    to compute is computed once, and a lost executor repeats only reads."""
    path = fresh_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Plans made in this block send so many rows to Python at once: fewer
    where a row is large, so that a task's memory stays small."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def few_at_once(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in smaller ones: what a task makes of their
    texts stays small, however many rows Spark sends at once."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def mark_possible(df: DataFrame, keys: DataFrame, on: list[str], mark: str) -> DataFrame:
    """``df`` with a boolean column ``mark``: false where the row's key is
    certainly not in ``keys``, true where it may be.

    The keys are folded into a bitmap of ``FILTER_BITS`` bits, which is
    broadcast.  No row of ``df`` moves.  The more keys there are the more
    rows are marked without need, so an exact join must follow."""
    slot = F.pmod(F.xxhash64(*on), F.lit(FILTER_BITS)) + 1
    bitmap = (keys.select(slot.alias("_slot"))
                  .groupBy(F.bitmap_bucket_number("_slot").alias("_part"))
                  .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_slot")).alias("_bits")))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10)
    found = F.getbit(byte.cast("int"), F.pmod(place, F.lit(8)).cast("int")) == 1
    return (df.join(F.broadcast(bitmap), F.bitmap_bucket_number(slot) == F.col("_part"), "left")
              .withColumn(mark, F.coalesce(found, F.lit(False)))
              .drop("_part", "_bits"))


def without_ids(df: DataFrame, dropped: DataFrame, *key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in ``dropped``.  Only rows that the
    key filter marks take part in the join, so the bulk of the texts is
    never shuffled.  Rows without a key stay."""
    marked = mark_possible(df, dropped, [*key], "_maybe")
    clear = marked.filter(~F.col("_maybe")).drop("_maybe")
    rest = marked.filter("_maybe").drop("_maybe").join(dropped.select(*key), [*key], "left_anti")
    return clear.unionByName(rest)


def has_own_keys(df: DataFrame, key: str) -> bool:
    """Whether every row has a key and shares it with no other."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col(key).isNull() | (F.col("n") > 1)).isEmpty()


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with a column ``_row`` that tells apart even equal rows.  It is
    stored, so a row has the same number whenever it is read."""
    return stored(df.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def in_sample(key: str, modulus: int) -> Column:
    """``crc32`` of the key as text, modulo ``modulus``: a split of rows that
    never changes.  Rows without a key get 0."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string")), F.lit(modulus)), F.lit(0))
