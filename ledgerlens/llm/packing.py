"""Packing of tokenised documents into sequences of a fixed length.

Minimum bin slack: each sequence takes the longest piece left and then the
combination of the other lengths that fills it best, found by a subset-sum over
a bitset.  Only lengths matter for that, so the plan is made from the number of
pieces per length, at most ``capacity`` numbers whatever the corpus; a
combination is taken as often as its lengths last.  The pieces then find their
places in parallel, by their number among the pieces of their length.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.tables import documents, stored
from ledgerlens.llm.vocabulary import END_OF_TEXT, encoder, rank_file

CAPACITY = 2048
# Parts in which the pieces of one length are numbered.
NUMBERING_PARTS = 512


def fullest(room: int, lengths: list[int], counts: np.ndarray) -> list[int]:
    """Lengths, longest first, whose sum is the largest up to ``room``; no
    length is taken more often than its count."""
    sums, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in lengths:
        for _ in range(min(int(counts[length]), room // length)):
            more = sums | (sums << length & mask)
            if more == sums:
                break
            steps.append((length, sums))
            sums = more
        if sums >> room & 1:
            break
    rest, chosen = sums.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> rest & 1:
            chosen.append(length)
            rest -= length
    return sorted(chosen, reverse=True)


def packing_plan(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Places for ``counts[n]`` pieces of each length n.

    Each row holds, for pieces of ``length`` from number ``first`` on, the
    first sequence, the pieces of that length in one sequence and the offset
    of the first of them."""
    left, used = counts.astype(np.int64).copy(), np.zeros(len(counts), np.int64)
    rows, sequence, capacity = [], 0, len(counts) - 1
    lengths = [int(n) for n in np.flatnonzero(left)[::-1]]
    while lengths:
        longest = lengths[0]
        left[longest] -= 1
        chosen = [longest, *fullest(capacity - longest, lengths, left)]
        left[longest] += 1
        kinds, each = np.unique(chosen, return_counts=True)
        times = int((left[kinds] // each).min())
        offset = 0
        for length, n in zip(kinds.tolist(), each.tolist(), strict=True):
            rows.append((length, used[length], sequence, n, offset))
            used[length] += n * times
            left[length] -= n * times
            offset += n * length
        sequence += times
        lengths = [n for n in lengths if left[n]]
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "first", "sequence", "each", "offset"), table.T, strict=True))


def token_pieces(docs: DataFrame, ranks: str, capacity: int = CAPACITY, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Every text's ids, closed by id 0, cut into pieces of ``capacity`` where
    they are longer; only the first piece of a text may then be shorter.
    A null text is empty: one piece that holds the closing id."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, special = encoder(ranks), [50256]
        for batch in batches:
            row, piece, start, length, check = [], [], [], [], []
            for k, text in enumerate(batch.column(1)):
                ids: list[int] = []
                for part in (text.as_py() or "").split(END_OF_TEXT):
                    ids += encode(part) + special
                ids[-1] = 0
                data = memoryview(array("I", ids)).cast("B")
                end, n = len(ids) % capacity or min(capacity, len(ids)), 0
                begin = 0
                while begin < len(ids):
                    row.append(k)
                    piece.append(n)
                    start.append(begin)
                    length.append(end - begin)
                    check.append(zlib.crc32(data[4 * begin:4 * end]))
                    begin, end, n = end, end + capacity, n + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (start, length, check))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return rows.mapInArrow(cut, T.StructType([
        rows.schema[0], T.StructField("piece", T.IntegerType()),
        *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32"))]))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (doc_id, piece, length and more) with ``sequence_id`` and
    ``offset``: each sequence holds at most ``capacity`` tokens, without gaps.

    Repeated rows are packed each.  An empty table stays empty."""
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(NUMBERING_PARTS)).cast("int")
    pieces = pieces.withColumn("_part", part)
    found = pieces.groupBy("length", "_part").count().toPandas()
    counts = np.zeros((capacity + 1, NUMBERING_PARTS), np.int64)
    counts[found["length"].to_numpy(int), found["_part"].to_numpy(int)] = found["count"].to_numpy(int)
    before = np.cumsum(counts, axis=1) - counts
    plan = packing_plan(counts.sum(axis=1))
    keys = plan["length"] << 48 | plan["first"]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, part: pd.Series, number: pd.Series) -> pd.DataFrame:
        length = length.to_numpy(np.int64)
        number = before[length, part.to_numpy(np.int64)] + number.to_numpy(np.int64) - 1
        at = np.searchsorted(keys, length << 48 | number, "right") - 1
        turn, slot = np.divmod(number - plan["first"][at], plan["each"][at])
        return pd.DataFrame({"sequence_id": plan["sequence"][at] + turn, "offset": plan["offset"][at] + slot * length})

    number = F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece"))
    return (pieces.withColumn("_number", number)
                  .withColumn("_place", place("length", "_part", "_number"))
                  .select("*", "_place.*").drop("_part", "_number", "_place"))


def pack_documents(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """The pieces of every document and their places."""
    return pack(stored(token_pieces(docs, ranks or rank_file()), "pieces"))


def packing_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into sequences of at most 2,048 tokens."""
    return pack_documents(documents(spark, root))
