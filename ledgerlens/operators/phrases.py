"""Find the phrases of a table (names, addresses, account numbers) in free text.

A phrase is found as whole words, whatever the case and the white space of the
text.  Texts are read once, where they lie.  What leads them to a phrase is a
trie of all phrases, word by word, of which only hashes are kept: a bitmap of
fixed size that says whether some phrase may go on with the next word, and
whether one may end there.  It can be sent to every task however many phrases
there are.  Only the few places that it lets through are joined to the phrases,
which settles what is really there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Size of the bitmap: 8 MB.  Above some ten million phrases it fills up and lets
# more places through to the join.
BITS = 1 << 26
# Tells the end of a phrase from a place where it goes on.
ENDS = 0x5BD1E995

_WORD = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")
_WORD_CHAR = r"[\p{L}\p{M}\p{Nd}]"
_LONG_SPACE = re.compile(r"\s\s")
_SPACE = re.compile(r"\s")
_STRETCH = re.compile(r"\s+|\S+")


def folded(text: str) -> tuple[str, list[int] | None]:
    """``text`` in lower case with single blanks, and where each of its
    characters stands in ``text`` (None: at the same place)."""
    # These two are the only letters whose lower case depends on more than themselves.
    low = text.replace("İ", "i").replace("Σ", "σ").lower()
    if not _LONG_SPACE.search(low):
        return _SPACE.sub(" ", low), None
    out, at = [], []
    for part in _STRETCH.finditer(low):
        blank = part[0].isspace()
        out.append(" " if blank else part[0])
        at.extend([part.start()] if blank else range(*part.span()))
    return "".join(out), at


PARTS = T.StructType([T.StructField(name, T.StringType()) for name in ("lead", "core", "trail")]
                     + [T.StructField("slots", T.ArrayType(T.LongType()))])


def phrase_parts(phrases: pd.Series) -> pd.DataFrame:
    """A phrase's words with what stands between them, what stands before and
    behind, and the hashes of its beginnings; nulls if it has no word."""
    rows = []
    for phrase in phrases:
        text = folded(phrase)[0].strip() if phrase else ""
        words = [m.span() for m in _WORD.finditer(text)]
        if not words:
            rows.append((None, None, None, None))
            continue
        slots, value = [], 0
        for start, end in words:
            value = crc32(text[start:end].encode(), value)
            slots.append(value)
        slots.append(value ^ ENDS)
        first, last = words[0][0], words[-1][1]
        rows.append((text[:first], text[first:last], text[last:], slots))
    return pd.DataFrame(rows, columns=["lead", "core", "trail", "slots"])


def phrase_bitmap(parts: DataFrame) -> bytes:
    """The ``slots`` of all phrases in one bitmap."""
    blocks = (parts.select(F.explode("slots").alias("slot")).withColumn("slot", F.col("slot") % BITS + 1)
                   .groupBy(F.bitmap_bucket_number("slot").alias("block"))
                   .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    bitmap = bytearray(BITS // 8)
    for row in blocks:  # a block covers 4,096 bytes
        start = (row["block"] - 1) * 4096
        bitmap[start:start + len(row["bits"])] = row["bits"]
    return bytes(bitmap)


def possible_places(text: str, bitmap: bytes) -> Iterator[tuple[int, int]]:
    """Start and end of every run of words of a folded text that may be a phrase."""
    words, bits = [m.span() for m in _WORD.finditer(text)], 8 * len(bitmap)
    for k, (start, _) in enumerate(words):
        value = 0
        for at in range(k, len(words)):
            first, end = words[at]
            value = crc32(text[first:end].encode(), value)
            slot = value % bits
            if not bitmap[slot >> 3] >> (slot & 7) & 1:
                break
            slot = (value ^ ENDS) % bits
            if bitmap[slot >> 3] >> (slot & 7) & 1:
                yield start, end


def find_phrases(texts: DataFrame, id_col: str, text_col: str, phrases: DataFrame, phrase_col: str) -> DataFrame:
    """Every place where a text holds a phrase: ``id_col``, the columns of
    ``phrases``, ``begin`` and ``end`` (code points of the stored text, end
    exclusive).

    No letter, combining mark or digit stands directly before or behind such a
    place.  Phrases without a letter or digit and null texts are never found.
    Rows that share a phrase each get their places."""
    parts = phrases.withColumn("_p", F.pandas_udf(phrase_parts, PARTS)(F.col(phrase_col).cast("string"))).select(
        *phrases.columns, "_p.*").filter("core IS NOT NULL")
    distinct = parts.select("lead", "core", "trail", "slots").distinct()
    beside = distinct.agg(F.max(F.length("lead")), F.max(F.length("trail"))).first()
    before, behind = (1 + (n or 0) for n in beside)
    shared = texts.sparkSession.sparkContext.broadcast(phrase_bitmap(distinct))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared.value
        for batch in batches:
            row, cores, left, right, begin, end, left_at, right_at = ([] for _ in range(8))
            for k, text in enumerate(batch.column(1).to_pylist()):
                low, at = folded(text)
                for start, stop in possible_places(low, bitmap):
                    first, last = max(0, start - before), min(len(low), stop + behind)
                    row.append(k)
                    cores.append(low[start:stop])
                    left.append(low[first:start])
                    right.append(low[stop:last])
                    begin.append(at[start] if at else start)
                    end.append((at[stop - 1] if at else stop - 1) + 1)
                    left_at.append(at[first:start] if at else list(range(first, start)))
                    right_at.append(at[stop:last] if at else list(range(stop, last)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), *(pa.array(x, pa.string()) for x in (cores, left, right)),
                 *(pa.array(x, pa.int32()) for x in (begin, end)), *(pa.array(x, pa.list_(pa.int32())) for x in (left_at, right_at))],
                ["_id", "_core", "_left", "_right", "_begin", "_end", "_left_at", "_right_at"])

    rows = texts.filter(F.col(text_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
    kind = rows.schema["_id"].dataType.simpleString()
    found = rows.mapInArrow(places, f"_id {kind}, _core string, _left string, _right string, _begin int, _end int, "
                                    "_left_at array<int>, _right_at array<int>")
    n_lead, n_trail = F.length("lead"), F.length("trail")
    # The character next to the phrase; words are found whole, so it matters only beside signs.
    outer_left = F.expr("right(left(_left, length(_left) - length(lead)), 1)")
    outer_right = F.substring(F.col("_right"), n_trail + 1, F.lit(1))
    whole = (F.col("_left").endswith(F.col("lead")) & F.col("_right").startswith(F.col("trail"))
             & ((n_lead == 0) | ~outer_left.rlike(_WORD_CHAR)) & ((n_trail == 0) | ~outer_right.rlike(_WORD_CHAR)))
    return (found.join(parts.drop("slots"), F.col("_core") == F.col("core")).filter(whole)
                 .select(F.col("_id").alias(id_col), *phrases.columns,
                         F.when(n_lead == 0, F.col("_begin")).otherwise(F.get("_left_at", F.size("_left_at") - n_lead)).alias("begin"),
                         F.when(n_trail == 0, F.col("_end")).otherwise(F.get("_right_at", n_trail - 1) + 1).alias("end")))


def merge_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``begin`` and ``end`` with overlapping spans of the same keys
    made one."""
    order = Window.partitionBy(*keys).orderBy("begin", F.desc("end"))
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("begin") < reached, 0).otherwise(1)
    groups = (spans.select(*keys, "begin", "end").distinct().withColumn("_opens", opens)
                   .withColumn("_group", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    return groups.groupBy(*keys, "_group").agg(F.min("begin").alias("begin"), F.max("end").alias("end")).drop("_group")
