"""Exact duplicates by progressive refinement.

Texts are equal when they agree in everything but white space.  A first scan
keeps only each text's length and a hash of its beginning.  Texts alone in
their group of both cannot have a copy; the second scan hashes the whole
content of the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import documents, has_own_keys, mark_possible, numbered, stored, without_ids

# Characters of the normalised text in the prefix hash.
PREFIX_CHARS = 64


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 digest_all: bool = False) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (the row that stays of
    its group), ``group_size``, ``kept`` and ``text_sha256``.

    The row with most characters stays, then the one with the smallest id.
    Null counts as empty, so null and blank texts form one group.  Rows that
    repeat an id are counted each and share its verdict; a null id never
    stays if another row of its group has one.  ``text_sha256`` is null for
    texts that cannot have a copy unless ``digest_all`` asks for every one."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    plain = docs.select(
        F.col(id_col).alias("id"), F.length(text).alias("n_chars"),
        F.regexp_replace(text, r"[\x20\x09-\x0D]+", "").alias("body"))
    refined = ["length", "prefix"]
    keyed = (plain.withColumn("length", F.length("body"))
                  .withColumn("prefix", F.xxhash64(F.substring("body", 1, PREFIX_CHARS))))
    shared = keyed.groupBy(*refined).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    marked = mark_possible(keyed, shared, refined, "suspect")
    digest = F.sha2("body", 256)
    hashed = stored(marked.select(
        "id", "n_chars", "suspect", (digest if digest_all else F.when(F.col("suspect"), digest)).alias("text_sha256")), "digests")
    best = F.min(F.struct(-F.col("n_chars"), F.col("id").isNull(), F.col("id"))).getField("id")
    groups = stored(hashed.filter("suspect").groupBy("text_sha256")
                          .agg(best.alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
                          .filter("group_size > 1"), "copies")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return (hashed.join(groups, "text_sha256", "left")
                  .select(F.col("id").alias(id_col), keep.alias("keep_id"),
                          F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                          F.col("id").eqNullSafe(keep).alias("kept"), "text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every group of equal texts, also where rows
    share an id or have none."""
    if has_own_keys(docs, "doc_id"):
        return without_ids(docs, exact_copies(docs).filter("NOT kept").select("doc_id"), "doc_id")
    rows = numbered(docs)
    keyed = rows.withColumn("_key", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))
    return without_ids(rows, exact_copies(keyed, "_key").filter("NOT kept").select("_key._row"), "_row").drop("_row")


def exact_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """The group, the document that stays and the digest of every document."""
    return exact_copies(documents(spark, root), digest_all=True)
