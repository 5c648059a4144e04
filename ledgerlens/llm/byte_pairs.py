"""Byte-level BPE encoding and decoding as a tree reduction.

A piece of text is halved until a half is itself a token.  Neighbours are then
joined: the tokens around the seam are encoded anew, in a window that grows
until the tokens outside cannot change.  They cannot once every pair of
neighbouring tokens encodes to itself, since a sequence with that property is
the encoding of its text.  Joining is associative, so long pieces need no
left-to-right pass.  Decoding concatenates up the same tree.
"""

from __future__ import annotations

import functools
import heapq
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.tables import documents
from ledgerlens.llm.vocabulary import CACHE_SIZE, PartCache, load_ranks, rank_file, split_pieces


# Bytes from which a window is merged with a heap.
LONG_WINDOW = 64
# Bytes up to which the encoding of a half is remembered.
SHORT_HALF = 6


class TreeCodec:
    """Encodes and decodes by a table of token ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._pairs: dict[tuple[bytes, bytes], list[bytes]] = {}
        self._halves: dict[bytes, list[bytes]] = {}
        self._pieces = PartCache(lambda piece: [ranks[token] for token in self.encode_piece(piece.encode())])

    def _merge(self, window: bytes) -> list[bytes]:
        """A window encoded by merging its lowest-ranked pair in turn."""
        if len(window) > LONG_WINDOW:
            return self._merge_long(window)
        rank, last = self.ranks.get, len(self.ranks) * 2
        parts = [window[i:i + 1] for i in range(len(window))]
        ranks = [rank(window[i:i + 2], last) for i in range(len(window) - 1)]
        while ranks and (lowest := min(ranks)) != last:
            i = ranks.index(lowest)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank(parts[i] + parts[i + 1], last)
            if i:
                ranks[i - 1] = rank(parts[i - 1] + parts[i], last)
        return parts

    def _merge_long(self, window: bytes) -> list[bytes]:
        """The same with a heap of pairs, for windows in which a search of all
        pairs before each merge would take too long."""
        size, rank = len(window), self.ranks.get
        end, before = list(range(1, size + 1)), list(range(-1, size - 1))  # of the part that starts here; 0: merged away
        heap = [(r, i, i + 2) for i in range(size - 1) if (r := rank(window[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= size or end[middle] != stop:
                continue
            end[i], end[middle] = stop, 0
            if stop < size:
                before[stop] = i
                if (r := rank(window[i:end[stop]])) is not None:
                    heapq.heappush(heap, (r, i, end[stop]))
            if i and (r := rank(window[before[i]:stop])) is not None:
                heapq.heappush(heap, (r, before[i], stop))
        return [window[i:stop] for i, stop in enumerate(end) if stop]

    def _pair(self, left: bytes, right: bytes) -> list[bytes]:
        """The encoding of two neighbouring tokens together."""
        found = self._pairs.get((left, right))
        if found is None:
            if len(self._pairs) >= CACHE_SIZE:
                self._pairs.clear()
            found = self._pairs[left, right] = self._merge(left + right)
        return found

    def _stable(self, left: bytes, right: bytes) -> bool:
        """Whether two neighbouring tokens encode to themselves."""
        return self._pair(left, right) == [left, right]

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The encoding of two texts together, from the encodings of each."""
        if not left or not right:
            return left + right
        window = self._pair(left[-1], right[0])
        if window == [left[-1], right[0]]:
            return left + right
        i, j, step = len(left) - 1, 1, 1
        while True:
            left_open = i > 0 and not self._stable(left[i - 1], window[0])
            right_open = j < len(right) and not self._stable(window[-1], right[j])
            if not left_open and not right_open:
                return left[:i] + window + right[j:]
            i, j = max(0, i - step * left_open), j + step * right_open
            if len(window) > LONG_WINDOW // 4:  # tokens; short windows stay as small as they can
                step *= 2
            window = self._merge(b"".join(left[i:] + right[:j]))

    def encode_piece(self, piece: bytes, known: dict[bytes, list[bytes]] | None = None) -> list[bytes]:
        """The tokens of a piece.  Short halves, which many words share, are
        remembered, and so are long ones that repeat within a piece, as in a
        line of dashes."""
        if piece in self.ranks or len(piece) < 2:
            return [piece] if piece else []
        half = len(piece) // 2
        if SHORT_HALF < len(piece) <= LONG_WINDOW:
            return self.join(self.encode_piece(piece[:half]), self.encode_piece(piece[half:]))
        if len(piece) <= SHORT_HALF:
            known = self._halves
            if len(known) >= CACHE_SIZE:
                known.clear()
        elif known is None:
            known = {}
        if piece not in known:
            known[piece] = self.join(self.encode_piece(piece[:half], known), self.encode_piece(piece[half:], known))
        return known[piece]

    def encode(self, text: str) -> list[int]:
        """Ids of a text: its pieces are encoded apart."""
        return [i for piece in split_pieces()(text) for i in self._pieces[piece]]

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= 8:
            return b"".join(map(self.tokens.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@functools.cache
def coded_parts(path: str) -> PartCache:
    """Ids and decoded bytes of parts of texts; a worker keeps them from one
    task to the next."""
    codec = TreeCodec(load_ranks(path))

    def both_ways(part: str) -> tuple[bytes, bytes]:
        ids = codec.encode(part)
        return array("I", ids).tobytes(), codec.decode(ids)

    return PartCache(both_ways)


def encode_texts(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``ids`` of every text, little-endian 32-bit, and ``decoded``, the bytes
    that they stand for.

    A null text is empty and has no ids.  Strings of special tokens are
    ordinary text.  Repeated rows are encoded each; other columns are
    ignored."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = coded_parts(ranks)
        for batch in batches:
            for first in range(0, len(batch), 256):
                some = batch.slice(first, 256)
                found = [parts.of(text or "") for text in some.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), *(pa.array([b"".join([p[k] for p in x]) for x in found], pa.binary()) for k in (0, 1))],
                    ["doc_id", "ids", "decoded"])

    return rows.mapInArrow(encoded, T.StructType([
        rows.schema[0], T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.BinaryType())]))


def byte_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and the decoded bytes of every
    document."""
    return encode_texts(documents(spark, root), rank_file()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
