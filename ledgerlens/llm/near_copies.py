"""Near duplicates by a join in the metric space of Jaccard distances.

Two documents link when their sets of five-word shingles are at most
``1 - similarity`` apart.  Nearly all documents are at distance 1 from one
another, where pivots tell nothing, so documents first meet in cells: each goes
to the cells of its rarest shingles, as many as two sets that link cannot both
miss.  Two sets that link first meet at a shingle that few of their others
precede, so a cell only compares documents for which that holds.  Within the
cells the search is one of pivots and regions:

* the document of a cell with the fewest shingles of its own is the pivot, as it
  is the closest to most others, and their distances to it are computed;
* documents within the radius link to the pivot and, through it, to each other;
* by the triangle inequality only those near the border of the pivot's region can
  also link to a document of another group: they go on with those to the next
  round, all others are done.  Later rounds take several pivots at once, from
  different groups of documents that are connected so far.

The rounds end when no cell holds documents of two groups.  No pair of documents that
could link is skipped, and no group is ever compared pair by pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.tables import (
    arrow_batches, documents, few_at_once, has_own_keys, mark_possible, numbered, stored, without_ids)
from ledgerlens.llm.textarrays import FOLDED, hash_spans, join_hashes, text_blocks, word_spans

WORDS = 5
SIMILARITY = 80  # percent
# Slots of the table that tells common shingles from rare ones.
COMMON_SLOTS = 1 << 20
# A shingle is common from so many texts on.
COMMON_FROM = 8
# Shingles gathered by a task before it counts them.
GATHERED = 1_000_000
# Pivots per cell in the first rounds and in all later ones.
PIVOTS = (2, 64, 4096)
# Cells of a document that are looked through for an earlier one of a pair.
EARLIER = 8
# Bytes of a shingle's hash that are kept for comparing two documents.
HASH_BYTES = 6
# Bits of a shingle's hash by which those of several documents are looked for first.
KEY_BITS = 40
# Classes of shingles in the profile that bounds distances from below.
CLASSES = 256
# Rows sent to Python at once: texts, and the sets of two documents.
TEXTS_PER_BATCH, PAIRS_PER_BATCH = 1000, 500


def shingle_sets(column: pa.Array, common: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """The sorted set of 64-bit shingle hashes of every text of a column.

    Letters A-Z are lower-cased.  A text of fewer words has one shingle, all
    of it; a text without words has none.  With ``common`` the shingles are
    numbered so that rarer ones come first."""
    for first, last, data, offsets in text_blocks(column):
        starts, ends, text = word_spans(data, offsets)
        words = hash_spans(data, starts, ends, FOLDED)
        full = words
        for k in range(1, WORDS):
            full = join_hashes(full[:-1], words[k:]) if len(full) > 1 else full[:0]
        full = full[text[:len(full)] == text[WORDS - 1:]] if len(full) else full
        sizes = np.bincount(text, minlength=last - first)
        bounds = np.concatenate(([0], np.cumsum(np.maximum(sizes - WORDS + 1, 0))))
        begin = np.concatenate(([0], np.cumsum(sizes)))
        for k, size in enumerate(sizes):
            if size >= WORDS:
                found = full[bounds[k]:bounds[k + 1]]
            else:
                found = words[begin[k]:begin[k] + min(size, 1)]
                for word in words[begin[k] + 1:begin[k + 1]]:
                    found = join_hashes(found, word)
            if common is not None:
                found = common[found & np.uint64(COMMON_SLOTS - 1)] << np.uint64(56) | found >> np.uint64(8)
            found = np.sort(found)
            yield found[np.concatenate(([True], found[1:] != found[:-1]))] if size else found


def common_shingles(docs: DataFrame) -> np.ndarray:
    """Per slot the binary logarithm of how many texts hold the commonest
    shingle there, 0 for rare ones.  Tasks pass on what occurs in several of
    their texts; the table has the same size for any corpus.  It only sets
    the order of shingles: any order gives the same links."""
    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            values, n = sorted_counts(np.concatenate(gathered or [np.zeros(0, np.uint64)]))
            gathered.clear()
            return pa.RecordBatch.from_arrays([pa.array(values[n > 1].view(np.int64)), pa.array(n[n > 1])], ["shingle", "n"])

        for batch in batches:
            gathered.extend(shingle_sets(batch.column(0)))
            if sum(map(len, gathered)) > GATHERED:
                yield counted()
        yield counted()

    slot = F.col("shingle").bitwiseAND(F.lit(COMMON_SLOTS - 1)).alias("slot")
    found = (docs.select("text").mapInArrow(repeated, "shingle long, n long")
                 .groupBy("shingle").agg(F.sum("n").alias("n")).filter(F.col("n") >= COMMON_FROM)
                 .groupBy(slot).agg(F.floor(F.log2(F.max("n"))).cast("int").alias("level")).toPandas())
    table = np.zeros(COMMON_SLOTS, np.uint64)
    table[found["slot"].to_numpy(int)] = found["level"].to_numpy(int)
    return table


def sorted_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = np.sort(values)
    at = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, int)
    return values[at], np.diff(np.append(at, len(values)))


def signatures(docs: DataFrame, common: np.ndarray, similarity: int) -> DataFrame:
    """Per row: number of shingles, ``copy_of``, a document of the same task
    with the same set, and the rarest shingles.  Of equal sets in a task only
    the first has these and a ``digest`` of the set, so copies do not crowd the
    cells.  ``own`` counts the shingles that are not common."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: dict[bytes, int] = {}
        for batch in batches:
            sizes, copies, own, rarest, digests = [], [], [], [], []
            for doc, found in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), shared.value), strict=True):
                n = len(found)
                digest = blake2b(found.tobytes(), digest_size=16).digest()
                new = n > 0 and doc is not None and digest not in first
                known = first.setdefault(digest, doc) if n and doc is not None else None
                sizes.append(n)
                copies.append(known if known != doc else None)
                own.append(int(np.searchsorted(found, np.uint64(1 << 56))))
                rarest.append(found[:n - -(-similarity * n // 100) + 1].view(np.int64) if new else [])
                digests.append(digest if new else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(copies, pa.int64()), pa.array(own, pa.int32()),
                 pa.array(rarest, pa.list_(pa.int64())), pa.array(digests, pa.binary())], ["doc", "n", "copy_of", "own", "cells", "digest"])

    return docs.mapInArrow(signed, "doc long, n long, copy_of long, own int, cells array<long>, digest binary")


def equal_sets(signed: DataFrame) -> DataFrame:
    """Rows of ``signed`` with the same set as a smaller id of another task:
    doc, digest and ``first``, the smallest id with that set."""
    sets = signed.filter("digest IS NOT NULL").select("doc", "digest")
    first = sets.groupBy("digest").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    return sets.join(first, "digest").filter("doc != first")


def packed(found: np.ndarray) -> bytes:
    return np.ascontiguousarray(found.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]).tobytes()


def unpacked(data: pa.Scalar) -> np.ndarray:
    kept = np.frombuffer(data.as_buffer(), np.uint8).reshape(-1, HASH_BYTES)
    out = np.zeros((len(kept), 8), np.uint8)
    out[:, :HASH_BYTES] = kept
    return out.view(np.uint64).ravel()


def shingle_table(docs: DataFrame, wanted: DataFrame, own_keys: bool) -> DataFrame:
    """The shingle sets of the documents in ``wanted`` (doc) and few others, each with its
    profile: how many shingles fall in each of ``CLASSES`` classes.  ``own_keys`` tells
    that no two rows of ``docs`` share an id."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_at_once(batches):
            found = list(shingle_sets(batch.column(1)))
            counts = [np.minimum(np.bincount(s & np.uint64(CLASSES - 1), minlength=CLASSES), 255).astype(np.uint8) for s in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in found], pa.int64()), pa.array([c.tobytes() for c in counts], pa.binary()),
                 pa.array(list(map(packed, found)), pa.binary())], ["doc", "size", "profile", "shingles"])

    found = mark_possible(docs, wanted, ["doc"], "_maybe").filter("_maybe AND doc IS NOT NULL").select("doc", "text")
    sets = found.mapInArrow(listed, "doc long, size long, profile binary, shingles binary")
    return sets if own_keys else sets.dropDuplicates(["doc"])


def only_in(sets: DataFrame, pairs: DataFrame, key: str) -> DataFrame:
    """``sets`` without most rows that ``pairs`` has no use for."""
    return mark_possible(sets, pairs.withColumnRenamed(key, "doc"), ["doc"], "_maybe").filter("_maybe").drop("_maybe")


def side_by_side(pairs: DataFrame, docs: DataFrame, pivots: DataFrame, column: str) -> DataFrame:
    """``pairs`` (doc, pivot) with the size and ``column`` of both documents."""
    docs = docs.select("doc", "size", column)
    pivots = pivots.select(F.col("doc").alias("pivot"), F.col("size").alias("pivot_size"), F.col(column).alias("pivot_" + column))
    return (pairs.select("doc", "pivot").join(docs, "doc").join(pivots, "pivot")
                 .select("doc", "pivot", "size", "pivot_size", column, "pivot_" + column))


def distances(pairs: DataFrame, profiles: DataFrame, docs: DataFrame, own_keys: bool, similarity: int) -> DataFrame:
    """``pairs`` (doc, pivot) with ``linked`` and ``distance``.

    The profiles of two sets differ by no more than the sets do.  Pairs that
    they show to be too far apart keep that lower bound as their distance;
    only for the others are the sets themselves made from the texts and
    compared."""
    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, CLASSES).astype(np.int16) for k in (4, 5))
            apart = np.abs(a - b).sum(axis=1, dtype=np.int64)
            sizes = batch.column(2).to_numpy() + batch.column(3).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(100 * (sizes - apart) >= similarity * (sizes + apart)),
                 pa.array(2 * apart / (sizes + apart))], ["doc", "pivot", "linked", "distance"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = np.zeros(len(batch), np.int64)
            for k, (a, b) in enumerate(zip(batch.column(4), batch.column(5), strict=True)):
                both = np.sort(np.concatenate((unpacked(a), unpacked(b))))
                shared[k] = np.count_nonzero(both[1:] == both[:-1])
            total = batch.column(2).to_numpy() + batch.column(3).to_numpy() - shared
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(100 * shared >= similarity * total), pa.array(1 - shared / total)],
                ["doc", "pivot", "linked", "distance"])

    schema = "doc long, pivot long, linked boolean, distance double"
    possible = stored(side_by_side(pairs, profiles, profiles, "profile").mapInArrow(bounded, schema), "bounds")
    near = possible.filter("linked").select("doc", "pivot")
    if near.isEmpty():
        return possible
    both = near.select("doc").unionByName(near.select(F.col("pivot").alias("doc")))
    sets = stored(shingle_table(docs, both, own_keys).select("doc", "size", "shingles"), "shingles")
    with arrow_batches(docs.sparkSession, PAIRS_PER_BATCH):
        exact = stored(side_by_side(near, only_in(sets, near.select("doc"), "doc"), only_in(sets, near.select("pivot"), "pivot"), "shingles")
                       .mapInArrow(compared, schema), "distances")
    return possible.filter("NOT linked").unionByName(exact)


def can_link(n: str, place: str, other: str, similarity: int) -> Column:
    """Whether a set of ``n`` shingles may link to one of ``other`` if the first
    that they share is number ``place`` of its own, counted from 0."""
    return (100 + similarity) * (F.col(n) - F.col(place)) >= similarity * (F.col(n) + F.col(other))


def by_size(members: DataFrame, similarity: int) -> DataFrame:
    """``members`` (cell, doc, n, own, place) with each cell split by the size of its sets.

    Sizes of linked sets differ by no more than one class; as each document
    goes to its own class and the next, the two still meet."""
    size = F.floor(F.log("n") / (math.log(100 / similarity) * (1 + 1e-9) or math.inf))
    return (members.withColumn("size", F.explode(F.array(size, size + 1)))
                   .select(F.xxhash64("cell", "size").alias("cell"), "doc", "n", "own", "place"))


def shared_cells(rows: DataFrame) -> DataFrame:
    """``rows`` (cell, doc, ...) without most of those whose cell has no other row.

    Nearly all shingles occur once, so only a part of their hash is counted
    and nothing else of them is moved."""
    key = F.col("cell").bitwiseAND(F.lit((1 << KEY_BITS) - 1))
    several = rows.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key")
    return mark_possible(rows.withColumn("key", key), stored(several, "keys"), ["key"], "_maybe").filter("_maybe").drop("_maybe", "key")


def distinct_cells(rows: DataFrame) -> DataFrame:
    """The cells of ``rows`` (cell, doc, place) with several documents.

    Of cells with the same documents the one of the rarest shingle stays: there
    the places are lowest, so it rules out the fewest pairs.  Most shingles of
    a group of copies go here, before any document is sent to a cell."""
    return (rows.groupBy("cell")
                .agg(F.count(F.lit(1)).alias("members"), F.sum(F.hash("doc")).alias("x"), F.sum(F.hash("doc", F.lit(1))).alias("y"),
                     F.sum("place").alias("places"))
                .filter("members > 1").groupBy("members", "x", "y").agg(F.min(F.struct("places", "cell")).alias("c")).select("c.cell"))


def open_cells(members: DataFrame, similarity: int) -> DataFrame:
    """``members`` (cell, doc, n, own, place, known) of the cells that may still
    hold a link between two groups.

    Documents whose place rules out even the smallest set of the cell leave it;
    of cells that then hold the same documents one stays.  ``earlier`` lists the
    cells of the document that come right before this one."""
    least = members.groupBy("cell").agg(F.min("n").alias("least"))
    members = members.join(least, "cell").filter(can_link("n", "place", "least", similarity)).drop("least")
    cells = (members.groupBy("cell")
                    .agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("doc")).alias("x"), F.bit_xor(F.xxhash64("doc", F.lit(1))).alias("y"),
                         F.min("known").alias("first"), F.max("known").alias("last"), F.sum("place").alias("places"))
                    .filter("first != last").groupBy("size", "x", "y").agg(F.min(F.struct("places", "cell")).alias("c")).select("c.cell"))
    before = Window.partitionBy("doc", "n", "own").orderBy("place", "cell").rowsBetween(-EARLIER, -1)
    return stored(members.join(cells, "cell", "left_semi").select(
        "cell", "doc", "n", "own", "place", "known", F.collect_list("cell").over(before).alias("earlier")), "members")


def meetings(members: DataFrame, pivots: DataFrame, similarity: int) -> DataFrame:
    """Pairs (doc, pivot) of different groups that may link, by the cells they share.

    Similar documents share many cells.  They meet in the first, and in another
    only if they share none of the cells that come right before it."""
    first = (members.cell == pivots.cell) & (F.col("known") != F.col("pivot_known")) & ~F.arrays_overlap("earlier", "pivot_earlier")
    possible = can_link("n", "place", "pivot_n", similarity) & can_link("pivot_n", "pivot_place", "n", similarity)
    return members.join(pivots, first & possible).select("doc", "pivot")


def similar_links(docs: DataFrame, signed: DataFrame, similarity: int) -> DataFrame:
    """Links (a, b) that connect whatever documents of different sets link."""
    rows = signed.select("doc", "n", "own", F.posexplode("cells").alias("place", "cell"))
    rows = stored(shared_cells(rows), "shared")
    crowded = stored(distinct_cells(rows), "cells")
    members = mark_possible(rows, crowded, ["cell"], "_maybe").filter("_maybe").drop("_maybe").join(crowded, "cell", "left_semi")
    members = open_cells(stored(by_size(members, similarity).distinct().withColumn("known", F.col("doc")), "members"), similarity)
    own_keys = has_own_keys(docs, "doc")
    profiles = stored(shingle_table(docs, members.select("doc"), own_keys).select("doc", "size", "profile"), "profiles")
    radius, turn, measured = 1 - similarity / 100, 0, None
    links = docs.sparkSession.createDataFrame([], "a long, b long")
    while not members.isEmpty():
        slot = F.pmod(F.xxhash64("known", F.lit(turn)), F.lit(PIVOTS[min(turn, len(PIVOTS) - 1)])).alias("slot")
        pivots = stored(members.groupBy("cell", slot).agg(F.min(F.struct("own", "doc", "n", "place", "known", "earlier")).alias("p")).select(
            "cell", F.col("p.doc").alias("pivot"), F.col("p.n").alias("pivot_n"), F.col("p.place").alias("pivot_place"),
            F.col("p.known").alias("pivot_known"), F.col("p.earlier").alias("pivot_earlier")), "pivots")
        # Two pivots of a cell meet from both sides; they are compared once.
        low, high = F.least("doc", "pivot"), F.greatest("doc", "pivot")
        pairs = meetings(members, pivots, similarity).select(low.alias("doc"), high.alias("pivot")).distinct()
        if measured is not None:
            pairs = pairs.join(measured, ["doc", "pivot"], "left_anti")
        found = distances(stored(pairs, "pairs"), profiles, docs, own_keys, similarity)
        measured = found if measured is None else measured.unionByName(found)
        near = found.filter("linked").select(F.col("doc").alias("a"), F.col("pivot").alias("b"), "distance")
        groups = connected_components(links.unionByName(near.select("a", "b")))
        links = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        rest = stored(members.join(pivots.select("cell", F.col("pivot").alias("doc")), ["cell", "doc"], "left_anti")
                             .join(groups, F.col("doc") == F.col("node"), "left")
                             .select("cell", "doc", "n", "own", "place", F.coalesce("component", "doc").alias("known")), "rest")
        # Only pivots that something links to have a region.  It ends at the nearest document of
        # another group; those without a computed distance may be as near as their sizes allow.
        near = near.unionByName(near.select(F.col("b").alias("a"), F.col("a").alias("b"), "distance"))
        centres = pivots.select("cell", "pivot", "pivot_n").join(near.select(F.col("b").alias("pivot")).distinct(), "pivot").join(
            groups.select(F.col("node").alias("pivot"), F.col("component").alias("pivot_known")), "pivot")
        compared = measured.select(F.col("doc").alias("low"), F.col("pivot").alias("high"), "distance")
        outside = (rest.join(centres, (rest.cell == centres.cell) & (F.col("known") != F.col("pivot_known"))).drop(centres.cell)
                       .join(compared, (low == F.col("low")) & (high == F.col("high")), "left")
                       .groupBy("cell", "pivot")
                       .agg(F.min(F.coalesce("distance", 1 - F.least("n", "pivot_n") / F.greatest("n", "pivot_n"))).alias("nearest")))
        inner = (rest.select("cell", F.col("doc").alias("a")).join(near, "a").join(outside.withColumnRenamed("pivot", "b"), ["cell", "b"])
                     .filter(F.col("distance") < F.col("nearest") - radius - 1e-9).select("cell", F.col("a").alias("doc")))
        members = open_cells(rest.join(inner, ["cell", "doc"], "left_anti"), similarity)
        turn += 1
    return links


def near_copies(docs: DataFrame, similarity: int = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and
    ``component_id``, the smallest id that links lead to, its own included.

    Ids are whole numbers.  Null and empty texts have no shingles and link
    with nothing, nor do rows with a null id, whose component is null.  Rows
    that repeat an id share its component; other columns are ignored."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    with arrow_batches(docs.sparkSession, TEXTS_PER_BATCH):
        signed = stored(signatures(rows, common_shingles(rows), similarity), "signatures")
        copies = signed.filter("copy_of IS NOT NULL").select(F.col("doc").alias("a"), F.col("copy_of").alias("b"))
        equal = stored(equal_sets(signed), "equal")
        copies = copies.unionByName(equal.select(F.col("doc").alias("a"), F.col("first").alias("b")))
        different = without_ids(signed.filter("digest IS NOT NULL"), equal, "doc", "digest")
        components = connected_components(similar_links(rows, different, similarity).unionByName(copies))
    return (signed.select("doc", "n").join(components, F.col("doc") == F.col("node"), "left")
                  .select(F.col("doc").alias(id_col), F.col("n").alias("n_shingles"),
                          F.coalesce("component", "doc").alias("component_id")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with the first row of every group of near copies, also where
    rows share an id or have none."""
    if has_own_keys(docs, "doc_id"):
        return without_ids(docs, near_copies(docs).filter("component_id != doc_id").select("doc_id"), "doc_id")
    rows = numbered(docs)
    groups = stored(near_copies(rows, id_col="_row").join(rows.select("_row", "doc_id"), "_row"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")).alias("first")
    kept = groups.groupBy("component_id").agg(first).select("first._row")
    return without_ids(rows, groups.join(kept, "_row", "left_anti").select("_row"), "_row").drop("_row")


def near_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies(documents(spark, root))
