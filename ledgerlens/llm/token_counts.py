"""Token counts without token ids.

Byte pairs are merged on a linked list of symbols with a heap of candidate
pairs: the pair of lowest rank is popped and merged until none is left.  The
count is the number of bytes less the number of merges.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.tables import documents
from ledgerlens.llm.vocabulary import END_OF_TEXT, PartCache, load_ranks, rank_file, split_pieces

LIMIT = 512


def count_piece(piece: bytes, ranks: dict[bytes, int]) -> int:
    """Tokens of one piece."""
    n = len(piece)
    end = list(range(1, n + 1))      # where the symbol that begins here ends
    before = list(range(-1, n - 1))  # where the symbol to the left begins
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
    heapify(heap)
    merges = 0
    while heap:
        _, i, stop = heappop(heap)
        middle = end[i]
        if not middle or middle >= n or end[middle] != stop:
            continue  # one of the two symbols has been merged since
        end[i], end[middle] = stop, 0
        merges += 1
        if stop < n:
            before[stop] = i
            if (rank := ranks.get(piece[i:end[stop]])) is not None:
                heappush(heap, (rank, i, end[stop]))
        if i and (rank := ranks.get(piece[before[i]:stop])) is not None:
            heappush(heap, (rank, before[i], stop))
    return n - merges


def count_tokens(docs: DataFrame, ranks: str, limit: int = LIMIT, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it has over ``limit``.

    A null text is empty and has none.  The end-of-text string counts as the
    one token that the tokenizer makes of it.  Repeated rows are counted
    each; other columns are ignored."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, pieces = load_ranks(ranks), split_pieces()
        of_piece = PartCache(lambda piece: count_piece(piece.encode(), table))
        parts = PartCache(lambda part: sum(map(of_piece.__getitem__, pieces(part))))
        for batch in batches:
            counts = [sum(sum(parts.of(part)) + 1 for part in text.split(END_OF_TEXT)) - 1
                      for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    schema = T.StructType([*rows.schema.fields[:2], T.StructField("n_tokens", T.LongType())])
    return rows.mapInArrow(counted, schema).withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(documents(spark, root), rank_file())
