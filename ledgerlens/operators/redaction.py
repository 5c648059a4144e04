"""Redaction jobs over whole tables.

* :func:`redact_columns` applies the pattern masks to string columns and
  adds ``redaction_count`` and ``redacted_types``.
* :func:`redact_nested` masks every string leaf of struct, array and map
  columns; :func:`redact_json` does the same for JSON held as text.
* :func:`chunk_text` cuts long texts into byte-bounded chunks, losslessly.
* :func:`pattern_spans` is a rule-based entity detector; :func:`redact_spans`
  replaces detected spans by typed placeholders; :func:`redact_entities`
  chains a cheap gate, chunking, detection and replacement;
  :func:`redact_two_stage` runs the pattern masks, then the entity stage.

Masks run as JVM expressions.  Only chunking of texts longer than the chunk
limit calls Python, through an Arrow-batched pandas UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.masks import (MASK_NAMES_SORTED, MASK_ORDER, let, mask_step,
                                        mask_text, types_from_counts, unsealed)
from ledgerlens.operators.phrases import find_phrases

# Entity types that the span replacement masks; spans of other types stay text.
ALLOWED_ENTITY_TYPES = (
    "NAME", "ADDRESS", "DATE_TIME", "AGE", "USERNAME", "PASSWORD", "IP_ADDRESS",
    "BANK_ACCOUNT_NUMBER", "PASSPORT_NUMBER", "DRIVER_ID", "AWS_ACCESS_KEY", "MAC_ADDRESS",
)

# Largest chunk handed to an entity detector, in UTF-8 bytes.
CHUNK_MAX_BYTES = 4500


# --- pattern masks on flat columns ---------------------------------------------------

def redact_columns(df: DataFrame, columns: Sequence[str], count_col: str = "redaction_count",
                   types_col: str = "redacted_types", kinds=MASK_ORDER) -> DataFrame:
    """Mask ``columns`` in place and add the total number of masked matches
    and the sorted distinct mask names.

    Each mask stage is one projection over all the columns, so every stage
    reads the previous stage's output as a plain column, the plan stays
    small (one projection per mask) and the chain compiles into one
    code-generated stage."""
    columns = list(columns)
    current = {c: c for c in columns}
    totals: dict[str, Column] = {k: F.lit(0) for k in kinds}
    temp: list[str] = []
    for ki, kind in enumerate(kinds):
        stage: dict[str, Column] = {}
        for ci, c in enumerate(columns):
            masked, n = mask_step(kind, F.col(current[c]))
            nxt, cnt = f"_rx_{ci}_{ki}", f"_rn_{ci}_{ki}"
            stage[nxt] = masked
            stage[cnt] = F.coalesce(n, F.lit(0))
            totals[kind] = totals[kind] + F.col(cnt)
            current[c] = nxt
            temp += [nxt, cnt]
        df = df.withColumns(stage)
    df = df.withColumns({c: unsealed(F.col(current[c])) for c in columns})
    df = df.withColumns({count_col: sum(totals.values(), F.lit(0)).cast("int"),
                         types_col: types_from_counts(totals)})
    return df.drop(*temp)


# --- nested values ------------------------------------------------------------------

def _redact_value(c: Column, dtype: T.DataType) -> tuple[Column, Column] | None:
    """(masked value, ARRAY<INT> of per-mask counts) for any type, or None
    when the type holds no strings."""
    zeros = F.array(*[F.lit(0) for _ in MASK_ORDER])
    if isinstance(dtype, T.StringType):
        r = mask_text(c)
        return r["text"], r["counts"]
    if isinstance(dtype, T.StructType):
        parts = []
        count_parts = []
        changed = False
        for f in dtype.fields:
            sub = _redact_value(c[f.name], f.dataType)
            if sub is None:
                parts.append(c[f.name].alias(f.name))
            else:
                changed = True
                parts.append(sub[0].alias(f.name))
                count_parts.append(sub[1])
        if not changed:
            return None
        value = F.when(c.isNull(), F.lit(None)).otherwise(F.struct(*parts))
        return value, _sum_counts(count_parts)
    if isinstance(dtype, T.ArrayType):
        if _redact_value(F.lit(None).cast(dtype.elementType), dtype.elementType) is None:
            return None
        pairs = F.transform(c, lambda x: _pair(x, dtype.elementType))
        value = F.transform(pairs, lambda p: p["v"])
        counts = F.aggregate(pairs, zeros, lambda acc, p: F.zip_with(acc, p["n"], lambda a, b: a + b))
        return value, F.coalesce(counts, zeros)
    if isinstance(dtype, T.MapType):
        if _redact_value(F.lit(None).cast(dtype.valueType), dtype.valueType) is None:
            return None
        pairs = F.transform_values(c, lambda _k, v: _pair(v, dtype.valueType))
        value = F.transform_values(pairs, lambda _k, p: p["v"])
        counts = F.aggregate(F.map_values(pairs), zeros,
                             lambda acc, p: F.zip_with(acc, p["n"], lambda a, b: a + b))
        return value, F.coalesce(counts, zeros)
    return None


def _pair(x: Column, dtype: T.DataType) -> Column:
    sub = _redact_value(x, dtype)
    return F.struct(sub[0].alias("v"), sub[1].alias("n"))


def _sum_counts(parts: list[Column]) -> Column:
    zeros = F.array(*[F.lit(0) for _ in MASK_ORDER])
    out = zeros
    for p in parts:
        out = F.zip_with(out, F.coalesce(p, zeros), lambda a, b: a + b)
    return out


def _counts_to_outputs(counts: Column) -> tuple[Column, Column]:
    by_kind = {k: counts[i] for i, k in enumerate(MASK_ORDER)}
    total = F.aggregate(counts, F.lit(0), lambda a, b: a + b).cast("int")
    return total, types_from_counts(by_kind)


def redact_nested(df: DataFrame, columns: Sequence[str] | None = None,
                  count_col: str = "redaction_count", types_col: str = "redacted_types"
                  ) -> DataFrame:
    """Mask every string leaf of the given (default: all) columns, at any
    depth of structs, arrays and maps.  Keys, numbers, booleans and NULLs are
    unchanged; the schema is unchanged."""
    cols = list(columns) if columns is not None else df.columns
    count_parts = []
    out = df
    for name in cols:
        sub = _redact_value(F.col(name), df.schema[name].dataType)
        if sub is None:
            continue
        tmp = f"_rv_{len(count_parts)}"
        out = out.withColumn(tmp, F.struct(sub[0].alias("v"), sub[1].alias("n")))
        out = out.withColumn(name, F.col(tmp)["v"])
        count_parts.append(F.col(tmp)["n"])
    counts_col = "_rcounts"
    out = out.withColumn(counts_col, _sum_counts(count_parts))
    total, types = _counts_to_outputs(F.col(counts_col))
    out = out.withColumn(count_col, total).withColumn(types_col, types)
    return out.drop(counts_col, *[f"_rv_{i}" for i in range(len(count_parts))])


# A JSON string literal, escape-aware, and an optional following colon that
# marks it as an object key.
_JSON_STRING = r'("(?:[^"\\]++|\\.)*+")(\s*:)?'


def _decode_json_string(tok: Column) -> Column:
    return F.from_json(F.concat(F.lit("["), tok, F.lit("]")), "array<string>")[0]


def _encode_json_string(s: Column) -> Column:
    enc = F.to_json(F.array(s))
    return enc.substr(F.lit(2), F.length(enc) - 2)


def redact_json(df: DataFrame, column: str, count_col: str = "redaction_count",
                types_col: str = "redacted_types", size_col: str | None = None) -> DataFrame:
    """Mask every string value of JSON held as text, at any depth; object
    keys, numbers, booleans, NULLs, structure and formatting outside the
    masked strings are untouched.  Works without a schema: the text is
    scanned for string literals, each value literal is decoded and masked,
    and those with a match are re-encoded in place.

    ``size_col`` adds the UTF-8 bytes of the text with nothing but the matches
    replaced, escapes beside them included; NULL where the text is."""
    text = F.col(column)
    zeros = F.array(*[F.lit(0) for _ in MASK_ORDER])
    gaps = F.split(text, _JSON_STRING, -1)
    toks = F.regexp_extract_all(text, F.lit(_JSON_STRING), 1)
    colons = F.regexp_extract_all(text, F.lit(_JSON_STRING), 2)

    def one(tok: Column, colon: Column) -> Column:
        masked = let(_decode_json_string(tok), lambda plain: let(mask_text(plain), lambda r: F.struct(
            F.when(F.exists(r["counts"], lambda n: n > 0), _encode_json_string(r["text"])).otherwise(tok).alias("t"),
            r["counts"].alias("n"),
            F.coalesce(F.octet_length(r["text"]) - F.octet_length(plain), F.lit(0)).alias("grown"))))
        return F.when(colon == "", masked).otherwise(F.struct(tok.alias("t"), zeros.alias("n"), F.lit(0).alias("grown")))

    pairs = F.zip_with(toks, colons, one)
    rebuilt = F.array_join(F.zip_with(
        gaps, F.concat(F.zip_with(pairs, colons, lambda p, c: F.concat(p["t"], c)), F.array(F.lit(""))),
        lambda g, t: F.concat(g, t)), "")
    counts = F.aggregate(pairs, zeros, lambda acc, p: F.zip_with(acc, p["n"], lambda a, b: a + b))
    tmp = "_rjson"
    gate = text.rlike(r'"')
    grown = F.aggregate(pairs, F.lit(0), lambda acc, p: acc + p["grown"])
    out = df.withColumn(tmp, F.when(gate, F.struct(rebuilt.alias("v"), counts.alias("n"), grown.alias("grown")))
                        .otherwise(F.struct(text.alias("v"), zeros.alias("n"), F.lit(0).alias("grown"))))
    if size_col:
        out = out.withColumn(size_col, F.octet_length(text) + F.col(tmp)["grown"])
    total, types = _counts_to_outputs(F.coalesce(F.col(tmp)["n"], zeros))
    return (out.withColumn(column, F.col(tmp)["v"]).withColumn(count_col, total)
               .withColumn(types_col, types).drop(tmp))


# --- chunking -----------------------------------------------------------------------

CHUNK_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("chunk_no", T.IntegerType()),
    T.StructField("start", T.IntegerType()),
    T.StructField("text", T.StringType()),
]))


def split_chunks(text: str, max_bytes: int = CHUNK_MAX_BYTES) -> list[tuple[int, int, str]]:
    """Cut ``text`` into consecutive chunks of at most ``max_bytes`` UTF-8
    bytes.  Each chunk is the longest prefix of the rest that ends right
    after a newline or at the end; when none fits, the longest prefix that
    fits, cut on a character boundary.  Returns (chunk_no, start, text) with
    ``start`` in code points; the chunks concatenate to ``text``."""
    out: list[tuple[int, int, str]] = []
    pos = 0
    n = len(text)
    while pos < n:
        budget = max_bytes
        end = pos
        best = -1
        # Walk whole lines while they fit.
        while end < n:
            nl = text.find("\n", end)
            stop = n if nl < 0 else nl + 1
            size = len(text[end:stop].encode("utf-8"))
            if size > budget:
                break
            budget -= size
            end = stop
            best = end
        if best < 0:
            # No line boundary fits: longest prefix within the byte budget.
            budget = max_bytes
            end = pos
            while end < n:
                size = len(text[end].encode("utf-8"))
                if size > budget:
                    break
                budget -= size
                end += 1
            best = max(end, pos + 1)
        out.append((len(out), pos, text[pos:best]))
        pos = best
    return out


def _chunk_udf(max_bytes: int):
    @F.pandas_udf(CHUNK_SCHEMA)
    def chunk(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else
                         [{"chunk_no": c, "start": s, "text": x} for c, s, x in split_chunks(t, max_bytes)])
    return chunk


def chunk_text(df: DataFrame, id_col: str, text_col: str, max_bytes: int = CHUNK_MAX_BYTES,
               out_text: str = "text", overlap: int = 0) -> DataFrame:
    """One row per chunk: ``id_col``, ``chunk_no`` (from 0), ``start`` (code
    point offset) and the chunk text.  NULL and empty texts give no rows.
    With ``overlap`` each chunk is followed by so many characters of the next
    one, and ``own`` is its length without them.

    One pass over the input: texts within the limit are a single chunk built
    in the JVM; only longer ones are handed (as the only non-NULL values) to
    the Arrow-batched chunker."""
    text = F.col(text_col)
    chunker = _chunk_udf(max_bytes)
    long_chunks = chunker(F.when(F.octet_length(text) > max_bytes, text))
    single = F.array(F.struct(F.lit(0).alias("chunk_no"), F.lit(0).alias("start"), text.alias("text")))
    rows = df.filter(text.isNotNull() & (F.length(text) > 0))
    chunks = rows.select(id_col, text.alias("_whole"), F.inline(F.coalesce(long_chunks, single)))
    if overlap:
        chunks = chunks.withColumn("own", F.length("text")).withColumn(
            "text", F.substring(F.col("_whole"), F.col("start") + 1, F.col("own") + overlap))
    chunks = chunks.drop("_whole")
    return chunks.withColumnRenamed("text", out_text) if out_text != "text" else chunks


# --- spans --------------------------------------------------------------------------

# Passes of the prefix-sum scan: enough for 2**16 matches in one text.
_SCAN_PASSES = 16
# Up to this many matches a plain fold is cheaper than the scan.
_FOLD_MAX = 64


def _scan_pass(d: int):
    """One pass of an inclusive prefix sum: each item adds the item ``d``
    places before it."""
    def run(a: Column) -> Column:
        return F.when(F.size(a) > d, F.transform(
            a, lambda x, i: x + F.when(i >= F.lit(d), F.element_at(a, i - F.lit(d - 1))).otherwise(F.lit(0))
        )).otherwise(a)
    return run


def prefix_sums(values: Column) -> Column:
    """Inclusive running sums of an integer array, by log-step passes
    (linear work per pass), valid for up to 2**16 items."""
    out = values
    for p in range(_SCAN_PASSES):
        out = let(out, _scan_pass(1 << p))
    return out


def _rule_spans(text: Column, etype: str, pattern: str) -> Column:
    """ARRAY<STRUCT<type, begin, end>> of the matches of one rule.

    A match ends where the running sum of (gap before it + match) lengths
    ends.  A few matches are placed by a plain fold; many matches by a
    log-step scan, so long texts cost O(k log k) rather than O(k^2).
    Beyond the scan's reach the fold (exact, quadratic) takes over."""
    gaps = F.split(text, pattern, -1)
    hits = F.regexp_extract_all(text, F.lit(pattern), 0)

    def spans_of(h: Column) -> Column:
        lengths = F.zip_with(F.slice(gaps, 1, F.size(h)), h, lambda g, m: F.length(g) + F.length(m))
        ends = prefix_sums(lengths)
        scanned = F.zip_with(ends, h, lambda e, m: F.struct(
            F.lit(etype).alias("type"), (e - F.length(m)).cast("int").alias("begin"),
            e.cast("int").alias("end")))
        init = F.struct(F.lit(0).alias("pos"),
                        F.array().cast("array<struct<type:string,begin:int,end:int>>").alias("spans"))
        folded = F.aggregate(
            F.arrays_zip(F.slice(gaps, 1, F.size(h)).alias("g"), h.alias("m")), init,
            lambda a, x: let(a["pos"] + F.length(x["g"]), lambda b: F.struct(
                (b + F.length(x["m"])).alias("pos"),
                F.array_append(a["spans"], F.struct(F.lit(etype).alias("type"), b.cast("int").alias("begin"),
                                                    (b + F.length(x["m"])).cast("int").alias("end"))
                               ).alias("spans"))))["spans"]
        few = F.size(h) <= _FOLD_MAX
        return F.when(few | (F.size(h) > (1 << _SCAN_PASSES)), folded).otherwise(scanned)

    return F.when(text.rlike(pattern), let(hits, spans_of))


def pattern_spans(df: DataFrame, id_col: str, text_col: str, rules: dict[str, str]) -> DataFrame:
    """Rule-based entity detector: every match of each rule's Java regex is a
    span ``(id, type, begin, end)`` with zero-based, end-exclusive code
    point offsets.  All rules run in one projection over one scan."""
    text = F.col(text_col)
    per_rule = [F.coalesce(_rule_spans(text, t, p),
                           F.array().cast("array<struct<type:string,begin:int,end:int>>"))
                for t, p in rules.items()]
    return (df.select(id_col, F.explode(F.flatten(F.array(*per_rule))).alias("s"))
              .select(id_col, "s.type", "s.begin", "s.end"))


def merge_and_replace(text: Column, spans: Column) -> Column:
    """STRUCT<text, replaced>: ``spans`` (ARRAY<STRUCT<begin, end, type>>)
    replaced by ``[REDACTED:TYPE]``.  Overlapping spans merge into one, typed
    by the earliest, then longest; replacement is by offsets, so it never
    re-reads text a placeholder produced."""
    ordered = F.transform(
        F.sort_array(F.transform(spans, lambda s: F.struct(
            s["begin"].alias("b"), (-s["end"]).alias("ne"), s["end"].alias("e"), s["type"].alias("t")))),
        lambda s: F.struct(s["b"].alias("begin"), s["e"].alias("end"), s["t"].alias("type")))
    empty = F.array().cast("array<struct<begin:int,end:int,type:string>>")

    def fold(acc, s):
        last = F.element_at(acc, -1)
        overlaps = (F.size(acc) > 0) & (s["begin"] < last["end"])
        widened = F.struct(last["begin"].alias("begin"),
                           F.greatest(last["end"], s["end"]).alias("end"),
                           last["type"].alias("type"))
        return F.when(overlaps, F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(widened))) \
                .otherwise(F.array_append(acc, s))

    merged = F.aggregate(ordered, empty, fold)
    init = F.struct(F.lit(0).alias("pos"), F.lit("").alias("out"))
    woven = F.aggregate(merged, init, lambda a, s: F.struct(
        s["end"].alias("pos"),
        F.concat(a["out"], text.substr(a["pos"] + 1, s["begin"] - a["pos"]),
                 F.lit("[REDACTED:"), s["type"], F.lit("]")).alias("out")))
    final = F.concat(woven["out"], text.substr(woven["pos"] + 1, F.length(text) + 1))
    return F.struct(final.alias("text"), F.size(merged).alias("replaced"))


def redact_spans(texts: DataFrame, spans: DataFrame, id_col: str, text_col: str,
                 allowed: Sequence[str] = ALLOWED_ENTITY_TYPES) -> DataFrame:
    """Replace spans of allowed types by ``[REDACTED:TYPE]``.  Returns one
    row per text with at least one span (of any type): id, the new text and
    ``replaced``, the number of placeholders.

    Spans are grouped per text (a text's spans are bounded by its length)
    and joined to the texts on the id, one shuffle per side."""
    allowed_arr = F.array(*[F.lit(t) for t in allowed])
    per_text = spans.groupBy(id_col).agg(
        F.collect_list(F.when(F.array_contains(allowed_arr, F.col("type")),
                              F.struct(F.col("begin").cast("int").alias("begin"),
                                       F.col("end").cast("int").alias("end"),
                                       F.col("type").alias("type")))).alias("_spans"))
    joined = texts.select(id_col, text_col).join(per_text, id_col)
    r = merge_and_replace(F.col(text_col), F.col("_spans"))
    return joined.select(id_col, r["text"].alias(text_col), r["replaced"].cast("int").alias("replaced"))


# --- entity stage ---------------------------------------------------------------------

# Rules of the built-in entity detector: each a Java regex and the entity
# type it finds.  They catch machine-shaped identifiers; names and
# addresses need a dictionary or a trained model passed as ``detector``.
# No rule matches quotes or backslashes, so spans inside JSON text never
# break its string literals.
DEFAULT_ENTITY_RULES = {
    "IP_ADDRESS": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}"
                  r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?![0-9.])",
    "MAC_ADDRESS": r"(?<![0-9A-Fa-f:-])(?:[0-9A-Fa-f]{2}[:-]){5}[0-9A-Fa-f]{2}(?![0-9A-Fa-f:-])",
    "AWS_ACCESS_KEY": r"(?<![A-Z0-9])(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Z0-9])",
    "BANK_ACCOUNT_NUMBER": r"(?<![A-Za-z0-9_])[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}(?![A-Za-z0-9_])",
    "DATE_TIME": r"(?<![0-9])[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2})?)?(?![0-9])",
    "PASSWORD": r"(?i)(?<![A-Za-z0-9_])(?:password|passwd|pwd)\s*[=:]\s*[^\s\"',;\\]+",
    "USERNAME": r"(?i)(?<![A-Za-z0-9_])(?:user(?:name)?|login)\s*[=:]\s*[A-Za-z0-9._@-]+",
}

# Cheap test run before any chunking or detection: texts without a digit,
# an '=' or ':' sign or a run of capitals hold nothing the rules can find.
DEFAULT_GATE = r"[0-9]|[=:]|[A-Z]{2}"
# The same, widened for a name dictionary, which ignores case: any letter.
NAME_GATE = DEFAULT_GATE + r"|\p{L}"

# Characters that a chunk shares with the next one for detectors that can't
# read whole texts.  An entity belongs to the chunk that it begins in.
ENTITY_OVERLAP = 200

Detector = Callable[[DataFrame, str, str], DataFrame]


def default_detector(chunks: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return pattern_spans(chunks, id_col, text_col, DEFAULT_ENTITY_RULES)


_SPAN_ARRAY = "array<struct<begin:int,end:int,type:string>>"


def entity_spans(df: DataFrame, id_col: str, columns: Sequence[str], detector: Detector | None = None,
                 gate: str | None = DEFAULT_GATE, max_bytes: int | None = None,
                 allowed: Sequence[str] = ALLOWED_ENTITY_TYPES) -> DataFrame:
    """Allowed entity spans per ``(id, column)`` as ``_spans``, with offsets
    into the whole text.  One scan: the columns are exploded into
    ``(id, column, text)`` rows, gated and handed to the detector.

    The detector reads whole texts, so an entity may be of any length.  For
    one with a size limit, ``max_bytes`` cuts them into chunks; each chunk's
    key carries its start offset, so spans are placed back without another
    join, but an entity is seen only up to ``ENTITY_OVERLAP`` characters
    behind the chunk that it begins in."""
    detector = detector or default_detector
    texts = df.select(id_col, F.inline(F.array(*[
        F.struct(F.lit(c).alias("_column"), F.col(c).cast("string").alias("_text")) for c in columns])))
    if gate:
        texts = texts.filter(F.col("_text").rlike(gate))
    texts = texts.withColumn("_key", F.struct(F.col(id_col).alias("id"), F.col("_column").alias("column")))
    if max_bytes is None:
        chunks = texts.withColumn("start", F.lit(0)).withColumn("own", F.length("_text")).withColumnRenamed("_text", "text")
    else:
        chunks = chunk_text(texts, "_key", "_text", max_bytes - 4 * ENTITY_OVERLAP, overlap=ENTITY_OVERLAP)
    chunks = chunks.select(F.struct("_key", "start", "own").alias("_cid"), "text")
    found = detector(chunks, "_cid", "text").filter(F.col("begin") < F.col("_cid.own"))
    allowed_arr = F.array(*[F.lit(t) for t in allowed])
    return (found.filter(F.array_contains(allowed_arr, F.col("type")))
                 .groupBy(F.col("_cid._key.id").alias(id_col), F.col("_cid._key.column").alias("_column"))
                 .agg(F.collect_list(F.struct(
                     (F.col("begin") + F.col("_cid.start")).cast("int").alias("begin"),
                     (F.col("end") + F.col("_cid.start")).cast("int").alias("end"),
                     F.col("type").alias("type"))).alias("_spans")))


def apply_entity_spans(df: DataFrame, spans: DataFrame, id_col: str, columns: Sequence[str],
                       count_col: str = "entity_count", types_col: str = "entity_types") -> DataFrame:
    """Replace the spans found by :func:`entity_spans` in every column; adds
    the number of placeholders and the sorted entity types replaced.  The
    spans, grouped per id (bounded by the row's text), meet the rows in one
    join."""
    per_id = spans.groupBy(id_col).agg(F.map_from_entries(F.collect_list(
        F.struct("_column", "_spans"))).alias("_by_col"))
    out = df.join(per_id, id_col, "left")
    empty = F.array().cast(_SPAN_ARRAY)
    counts, types = [], []
    for i, c in enumerate(columns):
        sp = F.coalesce(F.col("_by_col")[c], empty)
        tmp = f"_er{i}"
        out = out.withColumn(tmp, merge_and_replace(F.col(c), sp))
        out = out.withColumn(c, F.when(F.col(c).isNull(), F.col(c)).otherwise(F.col(tmp)["text"]))
        counts.append(F.coalesce(F.col(tmp)["replaced"], F.lit(0)))
        types.append(F.transform(sp, lambda s: s["type"]))
    out = out.withColumn(count_col, sum(counts, F.lit(0)).cast("int"))
    out = out.withColumn(types_col, F.array_sort(F.array_distinct(F.flatten(F.array(*types)))))
    return out.drop("_by_col", *[f"_er{i}" for i in range(len(columns))])


def dictionary_detector(phrases: DataFrame, phrase_col: str = "phrase", etype: str = "NAME") -> Detector:
    """A detector that finds the phrases of a dictionary table (for example
    customer names) of any length as whole words, in any case."""
    names = phrases.select(F.col(phrase_col).alias("_phrase")).filter(F.col("_phrase").rlike(r"\p{L}")).distinct()

    def detect(chunks: DataFrame, id_col: str, text_col: str) -> DataFrame:
        return find_phrases(chunks, id_col, text_col, names, "_phrase").select(id_col, F.lit(etype).alias("type"), "begin", "end")

    return detect


def combine_detectors(*detectors: Detector) -> Detector:
    """One detector reporting the spans of all of ``detectors``."""
    def detect(chunks: DataFrame, id_col: str, text_col: str) -> DataFrame:
        out = None
        for d in detectors:
            spans = d(chunks, id_col, text_col).select(id_col, "type", "begin", "end")
            out = spans if out is None else out.unionByName(spans)
        return out
    return detect


def redact_entities(df: DataFrame, id_col: str, text_col: str | Sequence[str], detector: Detector | None = None,
                    gate: str | None = DEFAULT_GATE, max_bytes: int | None = None,
                    allowed: Sequence[str] = ALLOWED_ENTITY_TYPES) -> DataFrame:
    """Entity masking: gate, chunk where the detector needs it, detect,
    replace, reassemble.

    Returns every input row with the text column(s) masked, plus
    ``entity_count`` (placeholders) and ``entity_types`` (sorted distinct
    types replaced).  Rows failing the cheap ``gate`` regex skip detection.
    With ``max_bytes`` the detector sees chunks of at most so many bytes and
    reports spans relative to its chunk; they are shifted by the chunk's
    start, so reassembly is exact and lossless."""
    columns = [text_col] if isinstance(text_col, str) else list(text_col)
    spans = entity_spans(df, id_col, columns, detector, gate, max_bytes, allowed)
    return apply_entity_spans(df, spans, id_col, columns)


def redact_two_stage(df: DataFrame, id_col: str, columns: Sequence[str],
                     detector: Detector | None = None, entity_stage: bool = True,
                     gate: str | None = DEFAULT_GATE) -> DataFrame:
    """Pattern masks on ``columns``, then (optionally) the entity stage on
    the masked text.  ``redaction_count`` adds both stages' counts and
    ``redacted_types`` unites their type names, sorted."""
    out = redact_columns(df, columns)
    if not entity_stage:
        return out
    staged = redact_entities(out, id_col, columns, detector, gate=gate)
    return (staged.withColumn("redaction_count", (F.col("redaction_count") + F.col("entity_count")).cast("int"))
                  .withColumn("redacted_types", F.array_sort(F.array_union("redacted_types", "entity_types")))
                  .drop("entity_count", "entity_types"))


__all__ = [
    "ALLOWED_ENTITY_TYPES", "CHUNK_MAX_BYTES", "DEFAULT_ENTITY_RULES", "DEFAULT_GATE", "MASK_NAMES_SORTED",
    "NAME_GATE",
    "apply_entity_spans", "chunk_text", "combine_detectors", "default_detector", "dictionary_detector",
    "entity_spans", "merge_and_replace",
    "pattern_spans", "redact_columns",
    "redact_entities", "redact_json", "redact_nested", "redact_spans", "redact_two_stage",
    "split_chunks",
]
