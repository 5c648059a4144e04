"""Packing of tokenised documents into fixed-length sequences without padding.

Shortest pack first: how many sequences the corpus fills is known from its
tokens, so they are all open from the start, and the lengths are placed longest
first, each into the sequences filled least so far.  Sequences with the same
contents are one pattern with a count, so the plan is made from the number of
documents per length, at most ``capacity`` numbers whatever the corpus.  A document
that not even the emptiest sequence can hold is cut: the rest of it is placed
when its length comes up.  The tokens that don't fill a whole sequence go into
short ones whose lengths are powers of two.

Documents find their places by their rank among those of their length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import documents, stored
from ledgerlens.llm.word_ids import word_encoder

CAPACITY = 4096
END = 2
# Parts in which the documents of one length are numbered.
NUMBERING_PARTS = 512
# Rows that are cut into pieces at once.
ROWS = 256


def tokenised(docs: DataFrame, path: str, end: int = END, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's ids, closed by ``end``, as unsigned 32-bit numbers in
    ``ids``.  A null text is empty and has the closing id alone."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, closing = word_encoder(path), np.uint32(end).tobytes()
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                some = batch.slice(at, ROWS)
                ids = [encode(text or "").tobytes() + closing for text in some.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return rows.mapInArrow(encoded, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def packing_plan(counts: np.ndarray) -> list[np.ndarray]:
    """Places for ``counts[n]`` documents of each length n below the capacity.

    One table per number of cuts before a piece.  A row holds, for documents of
    ``length`` from rank ``first`` on, ``n`` of them, where the piece starts in
    the document, its size, the first sequence and the offset there."""
    capacity = len(counts) - 1
    packs, rest = divmod(int(counts @ np.arange(len(counts))), capacity)
    # Filled up to where, first sequence, number of sequences, filled before the start.
    open_packs = [(0, 0, packs, 0)] if packs else []
    for bit in range(rest.bit_length()):
        if rest >> bit & 1:
            open_packs.append((capacity - (1 << bit), packs + bit, 1, capacity - (1 << bit)))
    heapify(open_packs)
    todo: defaultdict[int, list[tuple[int, int, int, int, int]]] = defaultdict(list)
    for length in np.flatnonzero(counts).tolist():
        if length:
            todo[length].append((length, 0, int(counts[length]), 0, 0))
    plan: defaultdict[int, list[tuple[int, ...]]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        for whole, first, left, start, cuts in todo.pop(length, []):
            while left:
                filled, sequence, size, before = heappop(open_packs)
                n, taken = min(left, size), min(length, capacity - filled)
                plan[cuts].append((whole, first, n, start, taken, sequence, filled - before))
                if size > n:
                    heappush(open_packs, (filled, sequence + n, size - n, before))
                if filled + taken < capacity:
                    heappush(open_packs, (filled + taken, sequence, n, before))
                if taken < length:
                    todo[length - taken].append((whole, first, n, start + taken, cuts + 1))
                first, left = first + n, left - n
    return [np.array(sorted(plan[k]), np.int64).T for k in sorted(plan)]


def look_up(plan: list[np.ndarray], length: np.ndarray, rank: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Pieces of documents given by length and rank: for each number of cuts
    the documents concerned, start, size, sequence and offset."""
    for whole, first, n, start, taken, sequence, offset in plan:
        at = np.searchsorted(whole << 44 | first, length << 44 | rank, "right") - 1
        turn = rank - first[at]
        found = np.flatnonzero((at >= 0) & (whole[at] == length) & (turn < n[at]))
        at = at[found]
        yield found, start[at], taken[at], sequence[at] + turn[found], offset[at]


def pack(tokens: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``tokens`` (doc_id, ids) cut into pieces, each with its place.

    Whole sequences are taken from the start of long documents; only what is
    left of a document is packed with others.  Repeated rows are packed each.
    An empty table stays empty."""
    size = F.octet_length("ids") / 4
    rows = tokens.withColumn("_length", (size % capacity).cast("int")).withColumn(
        "_part", F.pmod(F.xxhash64("doc_id", F.octet_length("ids"), F.crc32("ids")), F.lit(NUMBERING_PARTS)).cast("int"))
    found = rows.groupBy("_length", "_part").count().toPandas()
    counts = np.zeros((capacity + 1, NUMBERING_PARTS), np.int64)
    counts[found["_length"].to_numpy(int), found["_part"].to_numpy(int)] = found["count"].to_numpy(int)
    shared = tokens.sparkSession.sparkContext.broadcast((np.cumsum(counts, axis=1) - counts, packing_plan(counts.sum(axis=1))))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, plan = shared.value
        # Sequences that one document fills are numbered downwards, apart in every task.
        own = -1 - (TaskContext.get().partitionId() << 40)
        for batch in batches:
            ids = [memoryview(x.as_buffer()) for x in batch.column(1)]
            length, part, number = (batch.column(k).to_numpy().astype(np.int64) for k in (2, 3, 4))
            doc, start, taken, sequence, offset = [], [], [], [], []
            total = np.array([len(x) // 4 for x in ids], np.int64)
            full = total // capacity
            for k in np.flatnonzero(full):
                n = int(full[k])
                doc.append(np.full(n, k))
                start.append(np.arange(n) * capacity)
                taken.append(np.full(n, capacity))
                sequence.append(own - np.arange(n))
                offset.append(np.zeros(n, np.int64))
                own -= n
            for k, begin, some, where, at in look_up(plan, length, before[length, part] + number - 1):
                doc.append(k)
                start.append(begin + full[k] * capacity)
                taken.append(some)
                sequence.append(where)
                offset.append(at)
            doc, start, taken, sequence, offset = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (doc, start, taken, sequence, offset))
            checks = [zlib.crc32(ids[k][4 * a:4 * (a + n)]) for k, a, n in zip(doc.tolist(), start.tolist(), taken.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), pa.array(start), pa.array(taken), pa.array(checks, pa.int64()),
                 pa.array(total[doc]), pa.array(sequence), pa.array(offset)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    number = F.row_number().over(Window.partitionBy("_length", "_part").orderBy("doc_id"))
    kind = tokens.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "ids", "_length", "_part", number.alias("_number")).mapInArrow(
        placed, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def shortest_packs_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into sequences of 4,096 tokens."""
    return pack(stored(tokenised(documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), "tokens"))
