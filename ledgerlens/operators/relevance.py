"""Relevance-ranked full-text search (BM25 with global corpus statistics)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import query_tokens, tokens
from ledgerlens.operators.search import top_k

# BM25 term-frequency saturation and length normalisation.
K1 = 1.2
B = 0.75


def _equals(term: str):
    return lambda x: x == F.lit(term)


def bm25_search(df: DataFrame, id_col: str, text_col: str, query: str, size: int = 10,
                k1: float = K1, b: float = B) -> DataFrame:
    """The ``size`` best matches of ``query`` by BM25, ties by id ascending,
    with ``rank`` and ``score``.

    Corpus statistics (document count, mean length and the document
    frequency of each query term) are global, from one aggregation over the
    whole corpus; they reach the per-row scoring as scalar subqueries, which
    Spark merges into that one aggregation.  Only rows with a
    positive score are ranked, and the top-k never sorts the whole table."""
    q = query_tokens(query)
    corpus = df.filter(F.col(text_col).isNotNull()).select(id_col, tokens(F.col(text_col)).alias("_toks"))
    stats = corpus.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("_toks")).alias("avgdl"),
                       *[F.count_if(F.array_contains("_toks", t)).alias(f"df{i}") for i, t in enumerate(q)])
    n = stats.select("n").scalar()
    avgdl = stats.select("avgdl").scalar()
    dl = F.size("_toks")
    score: Column = F.lit(0.0)
    for i, t in enumerate(q):
        df_t = stats.select(f"df{i}").scalar()
        idf = F.log(F.lit(1.0) + (n - df_t + F.lit(0.5)) / (df_t + F.lit(0.5)))
        tf = F.size(F.filter("_toks", _equals(t)))
        term = idf * tf * F.lit(k1 + 1) / (tf + F.lit(k1) * (F.lit(1 - b) + F.lit(b) * dl / avgdl))
        score = score + F.when(tf > 0, term).otherwise(F.lit(0.0))
    scored = corpus.select(id_col, score.alias("score")).filter(F.col("score") > 0)
    ranked = top_k(scored, [F.col("score").desc(), F.col(id_col).asc()], size, "rank")
    return ranked.select(F.col("rank").cast("int"), id_col, "score")
