"""Stretches of a text that repeat the same words over and over.

A run of period q has at least four periods, so each of its words occurs at
least four times within it.  Words that are rarer than that in their segment
of the text therefore split it, which makes other words rare: the splitting goes
on until nothing changes.  Hardly anything of an ordinary text survives.  What does is
scanned at every lag for words that equal the word so far before them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.textarrays import hash_spans, join_hashes, text_blocks, word_spans

# A run has so many words and so many periods at least.
LEAST_WORDS, LEAST_PERIODS = 6, 4
# From this lag on windows of so many words are compared, one per lag.
WINDOW = 8
# Splitting only saves work, so it may end early: on texts made to lose one
# word at a time it would take long.
ROUNDS = 60


def segments(words: np.ndarray, text: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of the parts of the texts that may hold runs.  ``text``
    has the number of the text that each word belongs to."""
    at, part = np.arange(len(words)), text
    words = np.unique(words, return_inverse=True)[1]
    for _ in range(ROUNDS):
        _, which, n = np.unique(part * (len(text) + 1) + words[at], return_inverse=True, return_counts=True)
        often = n[which] >= LEAST_PERIODS
        left, part = at[often], part[often]
        opens = np.append(True, (left[1:] != left[:-1] + 1) | (part[1:] != part[:-1]))[:len(left)]
        part = np.cumsum(opens)
        long = np.bincount(part, minlength=1)[part] >= LEAST_WORDS
        left, part = left[long], part[long]
        if len(left) == len(at):
            break
        at = left
    opens = np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(at)])
    return list(zip(at[opens].tolist(), (at[np.append(opens[1:], len(at)) - 1] + 1).tolist(), strict=True)) if len(at) else []


def same_until(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values of two arrays agree."""
    at, step, n = 0, 64, min(len(a), len(b))
    while at < n:
        differ = np.flatnonzero(a[at:min(n, at + step)] != b[at:min(n, at + step)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 2 * step
    return n


def runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in one segment, by start and period.

    A run of a lag that is a multiple of another run's period within that run
    isn't one of its own: shorter lags come first and mark what they cover."""
    n, found = len(words), []
    reach = np.zeros(n + 1, np.int64)  # how far a run found so far goes on from here

    def add(start: int, end: int, lag: int) -> None:
        if end - start >= max(LEAST_WORDS, LEAST_PERIODS * lag) and reach[start] < end:
            found.append((start, end - start, lag))
            np.maximum(reach[start:end], end, out=reach[start:end])

    for lag in range(1, min(WINDOW, n // LEAST_PERIODS + 1)):
        same = np.concatenate(([False], words[lag:] == words[:-lag], [False]))
        edges = np.flatnonzero(same[1:] != same[:-1])
        for start, end in edges.reshape(-1, 2)[np.diff(edges.reshape(-1, 2)).ravel() >= (LEAST_PERIODS - 1) * lag].tolist():
            add(start, end + lag, lag)
    if n < LEAST_PERIODS * WINDOW:
        return sorted(found)
    windows, span = words, 1
    while span < WINDOW:
        windows, span = join_hashes(windows[:-span], windows[span:]), 2 * span
    for lag in range(WINDOW, n // LEAST_PERIODS + 1):
        # A run holds three such windows in a row, wherever it starts.
        some = windows[::lag]
        same = some[1:] == some[:-1]
        hits = np.flatnonzero(same[1:] & same[:-1]) * lag
        for at in hits[reach[hits] < hits + 2 * lag].tolist():
            if reach[at] >= at + 2 * lag:
                continue
            start = at - same_until(words[:at][::-1], words[lag:at + lag][::-1])
            add(start, at + same_until(words[at:], words[at + lag:]) + lag, lag)
    return sorted(found)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its ``runs`` (start, length and period in words) and
    ``collapsed``, the text with only the first period of each run left and
    one space between words.

    Null, empty and blank texts have no runs and an empty ``collapsed``.
    Repeated rows are searched each; other columns are ignored."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    found = "runs array<struct<start:long,length:long,period:long>>"

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(1)):
                starts, ends, text = word_spans(data, offsets)
                words = hash_spans(data, starts, ends)
                begin = np.searchsorted(text, np.arange(last - first + 1))
                per_text: list[list[dict[str, int]]] = [[] for _ in range(last - first)]
                dropped = np.zeros(len(words) + 1, np.int64)
                for low, high in segments(words, text) if len(words) else []:
                    k = int(text[low])
                    for start, length, period in runs(words[low:high]):
                        per_text[k].append({"start": low + start - int(begin[k]), "length": length, "period": period})
                        dropped[low + start + period] += 1
                        dropped[low + start + length] -= 1
                gone = np.cumsum(dropped) > 0
                collapsed = []
                for k, (low, high) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                    kept = data[low:high].tobytes().split()
                    if per_text[k]:
                        kept = [word for word, out in zip(kept, gone[begin[k]:begin[k + 1]].tolist(), strict=True) if not out]
                    collapsed.append(b" ".join(kept))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(per_text, kind),
                     pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return rows.mapInArrow(searched, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {found}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest one and checksums of all
    runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *(r[name].cast("string") for name in ("start", "length", "period"))))
    return (periodic_runs(docs).withColumn("_longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("_longest.start").alias("start"),
                    (-F.col("_longest.shorter")).alias("length"), F.col("_longest.period").alias("period"),
                    F.floor(-1000 * F.col("_longest.shorter") / F.col("_longest.period")).cast("long").alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
