"""Document quality as a ledger of rule failures.

Every rule is evaluated once per document and leaves one bit, beside the
measurements behind it.  Policies are sets of rules with a version: applying
one, changing one or asking what a single rule costs reads only the ledger,
never the texts again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.tables import documents, few_at_once
from ledgerlens.llm.textarrays import hash_spans, join_hashes, per_text, text_blocks, word_spans

# Failure conditions over the struct of measurements; a rule's place is its bit.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 20,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "many_symbols": lambda m: 4 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "odd_word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"]),
    "shouting": lambda m: 2 * m["n_capitals"] > m["word_chars"],
    "stuttering": lambda m: 5 * m["n_stutters"] > m["n_words"],
}


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document passes if it fails none."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_windows"))
PROSE = Policy("prose", 2, ("few_words", "repeated_windows", "many_symbols", "stuttering"))
STRICT = Policy("strict", 2, tuple(RULES))

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_stutters")


def _repeated_words(hashes: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Words per text that lie in an 8-word window found twice or more."""
    counts = np.zeros(n_texts, np.int64)
    if len(hashes) < 9:
        return counts
    two = join_hashes(hashes[:-1], hashes[1:])
    four = join_hashes(two[:-2], two[2:])
    eight = join_hashes(join_hashes(four[:-4], four[4:]), text[:-7].astype(np.uint64))
    inside = text[:-7] == text[7:]
    ordered = np.sort(eight[inside])
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(twice):
        found = np.flatnonzero(inside & np.isin(eight, twice))
        edges = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(edges, found, 1)
        np.add.at(edges, found + 8, -1)
        counts += np.bincount(text[np.cumsum(edges[:-1]) > 0], minlength=n_texts)
    return counts


def _lines(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word per text, and those equal to an earlier one."""
    breaks = np.flatnonzero(data == 10)
    begin = np.sort(np.concatenate((offsets[:-1], breaks + 1)))
    end = np.sort(np.concatenate((offsets[1:], breaks)))
    full = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
    begin, end = begin[full], end[full]
    text = np.searchsorted(offsets, begin, "right") - 1
    hashes = hash_spans(data, begin, end)
    order = np.lexsort((hashes, text))
    h, t = hashes[order], text[order]
    again = (h[1:] == h[:-1]) & (t[1:] == t[:-1])
    return np.bincount(text, minlength=n_texts), np.bincount(t[1:][again], minlength=n_texts)


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The measurements of every text of a column; a null is empty."""
    parts: list[tuple[np.ndarray, ...]] = []
    for first, last, data, offsets in text_blocks(column):
        n = last - first
        starts, ends, text = word_spans(data, offsets)
        space = (data == 32) | ((data >= 9) & (data <= 13))
        lines, repeated = _lines(data, offsets, starts, n)
        hashes = hash_spans(data, starts, ends)
        stutters = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])  # words equal to the one before
        parts.append((
            np.bincount(text, minlength=n),
            per_text(~space & ((data & 0xC0) != 0x80), offsets),
            per_text(_IS_SYMBOL[data], offsets),
            lines, repeated,
            _repeated_words(hashes, text, n),
            per_text((data >= 65) & (data <= 90), offsets),
            np.bincount(text[1:][stutters], minlength=n)))
    columns = zip(*parts, strict=True) if parts else ([np.zeros(0, np.int64)] for _ in _MEASURES)
    return dict(zip(_MEASURES, map(np.concatenate, columns), strict=True))


def with_measures(docs: DataFrame, text_col: str = "text", name: str = "_measures") -> DataFrame:
    """``docs`` with a struct column of its texts' measurements."""
    where = docs.columns.index(text_col)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_at_once(batches):
            found = measure(batch.column(where))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.StructArray.from_arrays([pa.array(found[m].astype(np.int64)) for m in _MEASURES], list(_MEASURES))],
                [*batch.schema.names, name])

    struct = T.StructType([T.StructField(m, T.LongType()) for m in _MEASURES])
    return docs.mapInArrow(measured, T.StructType([*docs.schema.fields, T.StructField(name, struct)]))


def failure_bits(measures: Column, rules: Iterable[str] = tuple(RULES)) -> Column:
    """One bit for each of ``rules`` that the measurements fail."""
    bits = F.lit(0).cast("long")
    for k, (rule, fails) in enumerate(RULES.items()):
        if rule in rules:
            bits = bits + F.when(fails(measures), F.lit(1 << k)).otherwise(0)
    return bits


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, the measurements and
    ``failures``, a bit per rule of ``RULES``.

    A null or empty text has no words and fails ``few_words``.  Repeated rows
    are measured each; other columns are ignored."""
    rows = with_measures(docs.select(id_col, F.col(text_col).cast("string").alias("text")))
    return rows.select(id_col, "_measures.*", failure_bits(F.col("_measures")).alias("failures"))


def apply_policy(ledger: DataFrame, policy: Policy, verdict: str = "kept") -> DataFrame:
    """The ledger with a boolean column: whether the document passes."""
    return ledger.withColumn(verdict, F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0)


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of the policy: documents that fail it, and documents that
    would pass without it.  Documents are first counted per bit pattern, so
    the rest works on at most 2**rules rows."""
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("bits")).count()
    rules = F.explode(F.array(*(
        F.struct(F.lit(r).alias("rule"), F.lit(Policy("", 0, (r,)).mask).alias("bit")) for r in policy.rules)))
    return (patterns.select("bits", "count", rules.alias("r"))
                    .groupBy("r.rule")
                    .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
                         F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("failed_alone")))


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Measurements and verdict of every document: whether it fails the base
    rules, and whether it passes the policy for prose."""
    ledger = apply_policy(apply_policy(quality_ledger(documents(spark, root)), BASE, "base_passed"), PROSE)
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~F.col("base_passed")).alias("base_failed"), "kept", "failures")


def keep_good(docs: DataFrame, policy: Policy = PROSE) -> DataFrame:
    """The rows of ``docs`` that pass the policy, columns unchanged.  The
    verdict is taken where the text is read, so no text is moved."""
    passed = failure_bits(F.col("_measures"), policy.rules) == 0
    return with_measures(docs).filter(passed).drop("_measures")
