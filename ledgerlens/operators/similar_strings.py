"""Join strings that differ by a few edits, without comparing all pairs.

A string cut into one part more than there are edits keeps at least one part
whole, and that part can't have moved far.  So each string on the right is filed
under its parts, each on the left looks up what it holds near their places, and
only strings that share a part are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key(length: Column, part: Column, text: Column, moved: Column, edits: int) -> Column:
    """What ``text`` holds where strings of ``length`` have this part, shifted by
    ``moved``; null beyond its ends."""
    start, end = (F.floor(length * i / (edits + 1)).cast("int") for i in (part, part + 1))
    at = start + moved
    fits = (length >= 0) & (at >= 0) & (end + moved <= F.length(text))
    return F.when(fits, F.struct(length.alias("length"), part.alias("part"), F.substring(text, at + 1, end - start).alias("text")))


def similar_strings(left: DataFrame, left_col: str, right: DataFrame, right_col: str, edits: int) -> DataFrame:
    """Distinct pairs (``left_col``, ``right_col``, ``edits``) of strings at
    most ``edits`` insertions, deletions and replacements of a character apart,
    with the least number of them.  Nulls match nothing."""
    rows = right.select(right_col).filter(F.col(right_col).isNotNull()).distinct()
    parts = F.sequence(F.lit(0), F.lit(edits))
    filed = rows.select(right_col, F.explode(F.transform(
        parts, lambda part: _key(F.length(right_col), part, F.col(right_col), F.lit(0), edits))).alias("_key"))

    # How much longer a string may be than one it resembles, the part, and how far that has moved:
    # edits before the part move it, those behind make up the rest of the difference.
    places = F.array(*[F.struct(F.lit(longer).alias("longer"), F.lit(part).alias("part"), F.lit(moved).alias("moved"))
                       for longer in range(-edits, edits + 1) for part in range(edits + 1)
                       for moved in range(-((edits - longer) // 2), (edits + longer) // 2 + 1)])
    sought = left.select(left_col).filter(F.col(left_col).isNotNull()).distinct().select(left_col, F.explode(F.array_distinct(F.transform(
        places, lambda p: _key(F.length(left_col) - p["longer"], p["part"], F.col(left_col), p["moved"], edits)))).alias("_key"))

    apart = F.levenshtein(F.col(left_col), F.col(right_col), edits)
    return (sought.join(filed, "_key").select(left_col, right_col).distinct()
                  .withColumn("edits", apart).filter("edits >= 0"))
