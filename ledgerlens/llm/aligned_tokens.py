"""How the tokens of two tokenizers lie over each other.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte
there is a cut; the tokens between two cuts form a group, and tokens that share
a byte are linked.  All documents of a batch are walked at once: a state vector
holds, per lane, the current token on both sides, and each step emits one link of
every lane and moves the side whose token ends first.  Lanes that have reached
their end leave the vector.

Over the whole corpus a pair of ids counts once for every document that links it.
The commonest pairs, a table of fixed size, are looked up where the links are;
only the rare rest is joined.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import documents, stored
from ledgerlens.llm.vocabulary import encoder, load_ranks, rank_file

# Tokens after which a long document goes on in another lane, and how many
# further ones are tried for a place where both sides end.
LANE, TRIED = 256, 16
# Text bytes that are walked together.
BATCH_BYTES = 1 << 20
# Pairs of ids in the table that every worker holds.
COMMON_PAIRS = 1 << 20
# Ids of both tokenizers lie below this number.
IDS = 1 << 20


@dataclass(frozen=True)
class Vocabularies:
    """The two tokenizers and the length in bytes of each of their tokens."""
    first: Callable[[str], list[int]]
    second: Callable[[list[str]], list[list[int]]]
    second_bytes: list[bytes]
    first_lengths: np.ndarray
    second_lengths: np.ndarray

    def encode(self, texts: list[str | None]) -> list[tuple[array, array] | None]:
        """Ids of both for each text behind a space; None where there is no
        text or the tokens don't give it back."""
        out = []
        for text, second in zip(texts, self.second([text or "" for text in texts]), strict=True):
            whole = " " + (text or "")
            same = text and b"".join([self.second_bytes[k] for k in second]) == whole.encode()
            out.append((array("i", self.first(whole)), array("i", second)) if same else None)
        return out


@functools.cache
def vocabularies(ranks: str, pieces: str) -> Vocabularies:
    model = sentencepiece.SentencePieceProcessor(model_file=pieces)
    table = [bytes([int(piece[3:5], 16)]) if model.is_byte(k) else piece.replace("▁", " ").encode()
             for k, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
    lengths = np.zeros(max(load_ranks(ranks).values()) + 1, np.int64)
    for token, rank in load_ranks(ranks).items():
        lengths[rank] = len(token)
    return Vocabularies(encoder(ranks), lambda texts: model.encode(texts, num_threads=1), table,
                        lengths, np.array([len(token) for token in table]))


def lanes(first_end: np.ndarray, second_end: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First tokens of every lane on both sides.  ``begin`` are those of the
    documents on the first side."""
    sizes = np.diff(np.append(begin, len(first_end)))
    more = np.maximum(sizes - 1, 0) // LANE
    inside = np.repeat(begin, more) + LANE * (np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1)
    tried = np.minimum(inside[:, None] + np.arange(TRIED), len(first_end) - 1)
    meets = second_end[np.searchsorted(second_end, first_end[tried])] == first_end[tried]
    found = tried[np.arange(len(tried)), meets.argmax(axis=1)][meets.any(axis=1)] + 1
    start = np.union1d(begin, found[found < len(first_end)])
    return start, np.searchsorted(second_end, np.where(start > 0, first_end[start - 1], 0), "right")


def walk(first_end: np.ndarray, second_end: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links (token of the first side, token of the second) and, for each,
    whether it closes a group.

    The ends are byte offsets that grow over all documents of the batch, so
    each document begins and ends where both sides end."""
    i, j = lanes(first_end, second_end, begin)
    stop = np.append(i[1:], len(first_end))
    links = []
    while len(i):
        a, b = first_end[i], second_end[j]
        links.append((i, j, a == b))
        i, j = i + (a <= b), j + (b <= a)
        going = i < stop
        if not going.all():
            i, j, stop = i[going], j[going], stop[going]
    return tuple(np.concatenate(x) for x in zip(*links, strict=True)) if links else (np.zeros(0, int), np.zeros(0, int), np.zeros(0, bool))


@functools.cache
def decimals() -> tuple[np.ndarray, np.ndarray]:
    """The digits of every id as up to seven bytes, the first one lowest, and their number."""
    ids = np.arange(IDS, dtype=np.uint64)
    texts, lengths = np.zeros(len(ids), np.uint64), np.zeros(len(ids), np.uint64)
    while (left := (ids > 0) | (lengths == 0)).any():
        texts[left] = texts[left] << np.uint64(8) | ids[left] % np.uint64(10) + np.uint64(ord("0"))
        lengths[left] += np.uint64(1)
        ids //= np.uint64(10)
    return texts, lengths


def written_groups(first: np.ndarray, second: np.ndarray, first_cut: np.ndarray, second_cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All groups as ``a1,a2|b1;a3|b2;`` in bytes, and where the text of each
    token of the first side begins."""
    groups_before = np.cumsum(first_cut) - first_cut
    closes_first, closes_second = np.flatnonzero(first_cut) + 1, np.flatnonzero(second_cut) + 1
    # A token stands behind all tokens of earlier groups, the second side behind the first.
    at_first = np.arange(len(first)) + np.append(0, closes_second)[groups_before]
    at_second = np.arange(len(second)) + closes_first[np.cumsum(second_cut) - second_cut]
    ids, marks = np.empty(len(first) + len(second), np.int64), np.empty(len(first) + len(second), np.uint64)
    ids[at_first], ids[at_second] = first, second
    marks[at_first], marks[at_second] = np.where(first_cut, ord("|"), ord(",")), np.where(second_cut, ord(";"), ord(","))
    texts, lengths = decimals()
    letters = (texts[ids] | marks << lengths[ids] * np.uint64(8)).view(np.uint8)
    used = np.cumsum(lengths[ids].astype(np.int64) + 1)
    return letters[letters != 0], (used - lengths[ids].astype(np.int64) - 1)[at_first]


def align_batch(known: Vocabularies, texts: list[str | None]) -> pa.RecordBatch:
    encoded = known.encode(texts)
    full = [pair for pair in encoded if pair is not None]
    has = np.array([pair is not None for pair in encoded])
    sizes = np.zeros((len(texts), 2), np.int64)
    sizes[has] = np.array([[len(a), len(b)] for a, b in full]).reshape(-1, 2)
    first, second = (np.frombuffer(b"".join([pair[side] for pair in full]), np.int32) for side in (0, 1))
    first_end, second_end = np.cumsum(known.first_lengths[first]), np.cumsum(known.second_lengths[second])
    begin = (np.cumsum(sizes[:, 0]) - sizes[:, 0])[has]
    i, j, cut = walk(first_end, second_end, begin)
    first_cut, second_cut = np.zeros(len(first), bool), np.zeros(len(second), bool)
    first_cut[i[cut]], second_cut[j[cut]] = True, True
    groups = [""] * len(texts)
    if len(first):
        letters, text_at = written_groups(first, second, first_cut, second_cut)
        bounds = np.append(text_at[begin], len(letters))
        for k, low, high in zip(np.flatnonzero(has), bounds[:-1], bounds[1:], strict=True):
            groups[k] = letters[low:high - 1].tobytes().decode()
    of = np.repeat(np.arange(len(texts)), sizes[:, 0])
    # Links of a document that share both ids become one pair with its number.
    keys = np.sort(of[i] << 40 | first[i].astype(np.int64) * IDS + second[j])
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    bounds = pa.array(np.searchsorted(keys[at], np.arange(len(texts) + 1) << 40), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(sizes[:, 0]), pa.array(sizes[:, 1]), pa.array(np.bincount(of[first_cut], minlength=len(texts))),
         pa.array(np.bincount(of[i], minlength=len(texts))), pa.array(groups, pa.string()),
         pa.ListArray.from_arrays(bounds, pa.array(keys[at] & (1 << 40) - 1)),
         pa.ListArray.from_arrays(bounds, pa.array(np.diff(np.append(at, len(keys))), pa.int32()))],
        ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])


def align(docs: DataFrame, ranks: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the numbers of tokens, groups and links, ``groups`` with the ids
    of both sides (``a1,a2|b1;a3|b2``), and the distinct linked ``pairs`` of ids
    (first id * ``IDS`` + second id) with the ``times`` each occurs.

    The first tokenizer reads the text behind a space, as the second one does
    by itself.  Null and empty texts have no tokens, nor have texts that either
    tokenizer can't give back.  Repeated rows are aligned each."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabularies(ranks, pieces)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            block = np.cumsum(sizes, dtype=np.int64) // BATCH_BYTES
            starts = np.flatnonzero(np.append(True, block[1:] != block[:-1])) if len(block) else []
            for low, high in zip(starts, [*starts[1:], len(block)], strict=True):
                some = batch.slice(low, high - low)
                found = align_batch(known, some.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([some.column(0), *found.columns], ["doc_id", *found.schema.names])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(aligned, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, "
                                    "pairs array<long>, times array<int>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many rows each pair of ids is linked, and whether none of its
    first id's other pairs is in more."""
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")), "pairs")
    first = F.floor(F.col("pair") / IDS).alias("first")
    # One row per id of the vocabulary.
    best = counts.groupBy(first).agg(F.max("n").alias("most"))
    return counts.withColumn("first", first).join(F.broadcast(best), "first").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def common_pairs(counts: DataFrame) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """The level of count from which on pairs fit the table of common ones,
    and these pairs in order with their counts."""
    level = F.floor(F.log2("n") * 8).cast("int").alias("level")
    levels = sorted(counts.groupBy(level).count().collect(), reverse=True)
    total, least = 0, (levels[0]["level"] + 1 if levels else 0)
    for row in levels:
        total += row["count"]
        if total > COMMON_PAIRS:
            break
        least = row["level"]
    found = counts.filter(level >= least).toPandas().sort_values("pair")
    return least, found["pair"].to_numpy(np.int64), found["n"].to_numpy(np.int64), found["best"].to_numpy(bool)


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` (from :func:`align`, with a column ``_row`` that tells rows
    apart) with ``count_sum``, the counts of all its links added up, and
    ``n_best``, its links whose count is the highest of their first id."""
    counts = stored(pair_counts(aligned), "counts")
    least, *table = common_pairs(counts)
    shared = aligned.sparkSession.sparkContext.broadcast(table)
    kept = [f.name for f in aligned.schema if f.name not in ("pairs", "times")]

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = shared.value
        for batch in batches:
            pairs, times = batch.column(1), batch.column(2)
            row = pc.list_parent_indices(pairs).to_numpy()
            keys, often = pairs.flatten().to_numpy(), times.flatten().to_numpy()
            at = np.minimum(np.searchsorted(pair, keys), max(len(pair) - 1, 0))
            known = pair[at] == keys if len(pair) else np.zeros(len(keys), bool)
            weight = np.where(known, often, 0)
            sums, bests = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            if len(pair):
                np.add.at(sums, row, weight * n[at])
                np.add.at(bests, row, weight * best[at])
            bounds = pa.array(np.searchsorted(row[~known], np.arange(len(batch) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sums), pa.array(bests), pa.ListArray.from_arrays(bounds, pa.array(keys[~known])),
                 pa.ListArray.from_arrays(bounds, pa.array(often[~known].astype(np.int32)))],
                ["_kept", "count_sum", "n_best", "pairs", "times"])

    kind = aligned.select(F.struct(*kept).alias("_kept")).schema["_kept"].dataType.simpleString()
    rated = stored(aligned.select(F.struct(*kept).alias("_kept"), "pairs", "times")
                          .mapInArrow(looked_up, f"_kept {kind}, count_sum long, n_best long, pairs array<long>, times array<int>")
                          .select("_kept.*", "count_sum", "n_best", "pairs", "times"), "rated")
    level = F.floor(F.log2("n") * 8)
    rare = (rated.select("_row", F.inline(F.arrays_zip("pairs", "times")))
                 .join(counts.filter(level < least), F.col("pairs") == F.col("pair"))
                 .groupBy("_row").agg(F.sum(F.col("n") * F.col("times")).alias("_sum"),
                                      F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best")))
    return (rated.drop("pairs", "times").join(rare, "_row", "left")
                 .withColumn("count_sum", F.col("count_sum") + F.coalesce("_sum", F.lit(0)))
                 .withColumn("n_best", F.col("n_best") + F.coalesce("_best", F.lit(0))).drop("_sum", "_best"))


def aligned_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    """How two tokenizers' tokens of every document lie over each other."""
    folder = os.environ["TOKENIZER_DIR"]
    found = align(documents(spark, root), rank_file(folder), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    rows = stored(found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times",
                               F.monotonically_increasing_id().alias("_row")), "aligned")
    return rate_links(rows).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
