"""Token alignment, packing without padding and periodic runs against brute force."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import aligned_tokens, languages, periodic_runs, shortest_packs
from ledgerlens.llm.vocabulary import encoder, rank_file
from ledgerlens.llm.word_ids import word_encoder

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES, WORDS = os.path.join(FOLDER, "piece_bpe_32k.model"), os.path.join(FOLDER, "word_bpe_49k.json")
# Made-up texts: blank, without spaces, with the tokenizers' own marks, long ones.
TEXTS = [None, "", " ", "\n", "a", "a  b", "x ", " x", "▁ab", "日本語テキスト " * 50, "a b", "<|endoftext|> </s> <s>", "é́ x",
         "-" * 3000, "=-" * 2000, "word\n\n  indented\n", "don't stop's 'tis", "ΣΑΣ Σ", "İstanbul x² ½ª _a_", "a b c d " * 900,
         "The cat sat. " * 40, "The cat sat. " * 40]


def brute_alignment(text: str | None) -> tuple[int, int, list[str], Counter]:
    encode, model = encoder(rank_file()), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    nothing = 0, 0, [], Counter()
    if not text:
        return nothing
    first, second = encode(" " + text), model.encode(text)
    lengths = {rank: len(token) for token, rank in aligned_tokens.load_ranks(rank_file()).items()}
    pieces = [bytes([int(p[3:5], 16)]) if model.is_byte(k) else p.replace("▁", " ").encode() for k in second for p in [model.id_to_piece(k)]]
    if b"".join(pieces) != (" " + text).encode():
        return nothing
    ends = [np.cumsum([lengths[k] for k in first]).tolist(), np.cumsum([len(p) for p in pieces]).tolist()]
    groups, links, at = [], Counter(), [0, 0]
    for cut in sorted(set(ends[0]) & set(ends[1])):
        a, b = ([k for k in range(at[s], len(ends[s])) if ends[s][k] <= cut] for s in (0, 1))
        at = [at[0] + len(a), at[1] + len(b)]
        groups.append(",".join(str(first[k]) for k in a) + "|" + ",".join(str(second[k]) for k in b))
        for i in a:
            for j in b:
                if max(ends[0][i] - lengths[first[i]], ends[1][j] - len(pieces[j])) < min(ends[0][i], ends[1][j]):
                    links[first[i], second[j]] += 1
    return len(first), len(second), groups, links


@pytest.mark.parametrize("common", [1 << 20, 40, 0])
def test_alignment_equals_brute_force_however_many_pairs_are_common(spark, monkeypatch, common):
    monkeypatch.setattr(aligned_tokens, "COMMON_PAIRS", common)
    texts = [t for t in TEXTS if len(t or "") < 1500]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, pairs string")
    found = aligned_tokens.align(docs, rank_file(), PIECES).withColumn("_row", F.monotonically_increasing_id())
    got = {r["doc_id"]: r for r in aligned_tokens.rate_links(aligned_tokens.stored(found, "test")).collect()}
    want = [brute_alignment(t) for t in texts]
    counts = Counter(pair for *_, links in want for pair in links)
    most: dict[int, int] = {}
    for (a, _), n in counts.items():
        most[a] = max(n, most.get(a, 0))
    for k, (n_a, n_b, groups, links) in enumerate(want):
        row = got[k]
        assert (row["n_a"], row["n_b"], row["n_groups"], row["groups"]) == (n_a, n_b, len(groups), ";".join(groups))
        assert row["n_links"] == sum(links.values())
        assert row["count_sum"] == sum(counts[p] * n for p, n in links.items())
        assert row["n_best"] == sum(n for p, n in links.items() if counts[p] == most[p[0]])


def test_long_texts_travel_in_several_lanes():
    known = aligned_tokens.vocabularies(rank_file(), PIECES)
    text = "It was said that unbelievable things happen. " * 300
    first, second = (np.frombuffer(x, np.int32) for x in known.encode([text])[0])
    ends = np.cumsum(known.first_lengths[first]), np.cumsum(known.second_lengths[second])
    begins, _ = aligned_tokens.lanes(*ends, np.array([0]))
    assert len(begins) > 5
    assert aligned_tokens.align_batch(known, [text]).column(2)[0].as_py() == len(brute_alignment(text)[2])


def test_word_ids_equal_the_library():
    library, encode = Tokenizer.from_file(WORDS), word_encoder(WORDS)
    texts = [t or "" for t in TEXTS] + [token.removesuffix("</w>") for token in list(library.get_vocab())[::50]]
    for text, want in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert encode(text).tolist() == want.ids, text[:50]


@pytest.mark.parametrize("capacity", [16, 4096])
def test_packs_hold_every_token_once_without_padding(spark, capacity):
    texts = TEXTS + ["one two three " * k for k in range(1, 60)] + ["five words of this text"] * 200
    docs = spark.createDataFrame([(None if k == 3 else k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    got = shortest_packs.pack(shortest_packs.stored(shortest_packs.tokenised(docs, WORDS), "test"), capacity).collect()
    encode, pieces, packs = word_encoder(WORDS), {}, {}
    for row in got:
        pieces.setdefault(row["doc_id"], []).append(row)
        packs.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for k, text in enumerate(texts):
        ids = np.append(encode(text or ""), 2).astype("<u4")
        rows = sorted(pieces[None if k == 3 else k], key=lambda r: r["start"])
        assert [r["start"] for r in rows] == np.cumsum([0, *(r["length"] for r in rows)]).tolist()[:-1]
        assert {r["doc_tokens"] for r in rows} == {len(ids)} == {sum(r["length"] for r in rows)}
        assert all(r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes()) for r in rows)
    for places in packs.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end == capacity or (end < capacity and end & (end - 1) == 0)


def test_an_empty_table_gives_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert shortest_packs.pack(shortest_packs.tokenised(docs, WORDS)).count() == 0
    assert periodic_runs.run_report(docs).count() == 0
    found = aligned_tokens.align(docs, rank_file(), PIECES).withColumn("_row", F.monotonically_increasing_id())
    assert aligned_tokens.rate_links(found).count() == 0


def brute_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for lag in range(1, len(words) // 4 + 1):
        at = 0
        while at + lag < len(words):
            start = at
            while at + lag < len(words) and words[at] == words[at + lag]:
                at += 1
            if at + lag - start >= max(6, 4 * lag) and at > start:
                found.setdefault((start, at + lag - start), lag)
            at += 1
    return sorted((start, length, lag) for (start, length), lag in found.items())


def test_periodic_runs_equal_brute_force(spark):
    rng, texts = random.Random(4), [None, "", " \t", "a", "a a a a a", "a a a a a a", "x\x1cy " * 9, "é é " * 8 + "é", "A a " * 4]
    for _ in range(150):
        words: list[str] = []
        while len(words) < rng.choice([10, 60, 300]):
            period = [rng.choice("abcdefgh"[:rng.choice([1, 2, 8])]) + str(rng.randrange(rng.choice([1, 40]))) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 13, 40]))]
            words += (period * rng.randint(1, 7))[:rng.randint(1, 300)]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in periodic_runs.periodic_runs(docs).collect()}
    report = {r["doc_id"]: r for r in periodic_runs.run_report(docs).collect()}
    for k, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        want = brute_runs(words)
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert [tuple(r) for r in got[k]["runs"]] == want
        assert got[k]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
        best = min(want, key=lambda r: (-r[1], r[0], r[2]), default=None)
        row = report[k]
        assert (row["start"], row["length"], row["period"]) == (best or (None,) * 3) and row["n_runs"] == len(want)
        assert row["exponent_milli"] == (best and 1000 * best[1] // best[2])


def test_languages_without_arrow_conversion_and_in_long_texts(spark):
    # Made-up languages.
    rng, parts = random.Random(2), {"xa": ["thi", "wer", "ing", "oth"], "xb": ["cão", "que", "ñar", "ido"]}
    rows = [(i, " ".join(rng.choice(parts[lang]) + rng.choice(parts[lang]) for _ in range(12)), lang)
            for i in range(120) for lang in [rng.choice(["xa", "xb"])]]
    rows.append((1000, " ".join(["queido ñarque"] * 60_000), None))
    setting = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        got = languages.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") % 3 != 1).collect()
    finally:
        spark.conf.set(setting, before)
    found = {r["doc_id"]: r["lang_pred"] for r in got}
    assert found[1000] == "xb" and np.mean([found[i] == lang for i, _, lang in rows[:-1]]) > 0.95
