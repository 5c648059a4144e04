"""The text operators against brute force and round trips, on small rows that
include odd ones.  Names, numbers and secrets in the texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import (byte_pairs, exact_copies, languages, lattice, main_text, near_copies, packing, quality, surrogates,
                            token_counts)
from ledgerlens.llm.vocabulary import load_ranks, rank_file

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, length string"


def sentence(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice(["ba", "né", "ko", "TU", "ri", "s,", "l.", "7"]) for _ in range(rng.randint(1, 3))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(3)
    out: list[str | None] = [None, "", " \t\n", "one", "a  b   c \n\n d", "<|endoftext|>x<|endoftext|>", "a" * 3000, "it's 12,5 ≠ 🙂🙂",
                             " ".join(sentence(rng, 4000)), "x y  z\x1c", "\n".join(["same line here"] * 9 + ["|"])]
    for n in (3, 5, 40, 60, 200):
        words = sentence(rng, n)
        for _ in range(4):
            copy = list(words)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(n)] = "changed"
            out += [" ".join(copy), "  ".join(copy)]
    return dict(enumerate(out, 10))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if t is None else "de" if "né" in t else "en", None, None, "x", "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(rank_file().replace(".tiktoken", ".json"))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def test_every_token_is_packed_once_without_gaps(docs, ids):
    rows, pieces, sequences = packing.pack_documents(docs).collect(), defaultdict(list), defaultdict(list)
    for r in rows:
        part = (ids[r["doc_id"]] + [0])[r["start"]:r["start"] + r["length"]]
        assert zlib.crc32(struct.pack(f"<{len(part)}I", *part)) == r["ids_crc32"]
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, own in ids.items():
        assert sum(length for _, _, length in pieces[i]) == len(own) + 1
        assert all(length == 2048 for piece, _, length in pieces[i] if piece)
    for placed in sequences.values():
        ends = [0, *(o + n for o, n in sorted(placed))]
        assert [o for o, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 2048
    assert len(sequences) <= -(-sum(len(x) + 1 for x in ids.values()) // 2048) + 1


def test_fullest_combination_equals_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        counts = np.zeros(31, np.int64)
        for _ in range(rng.randint(0, 7)):
            counts[rng.randint(1, 30)] += 1
        lengths = [int(n) for n in np.flatnonzero(counts)[::-1]]
        sums = {0}
        for n in np.repeat(lengths, counts[lengths]) if lengths else []:
            sums |= {s + int(n) for s in sums}
        room = rng.randint(0, 30)
        chosen = packing.fullest(room, lengths, counts)
        assert sum(chosen) == max(s for s in sums if s <= room)
        assert all(n <= counts[k] for k, n in Counter(chosen).items())


def test_counts_equal_the_tokenizer(docs, texts, ids):
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(docs, rank_file()).collect()}
    assert got == {i: (len((t or "").encode()), len(ids[i])) for i, t in texts.items()}


def test_tree_encoding_equals_the_tokenizer_and_decodes(docs, texts, ids):
    for r in byte_pairs.encode_texts(docs, rank_file()).collect():
        if "<|endoftext|>" not in (texts[r["doc_id"]] or ""):
            assert list(struct.unpack(f"<{len(r['ids']) // 4}I", r["ids"])) == ids[r["doc_id"]]
        assert bytes(r["decoded"]) == (texts[r["doc_id"]] or "").encode()


def test_quality_measures_equal_plain_counts(docs, texts):
    for r in quality.quality_ledger(docs).collect():
        text = texts[r["doc_id"]] or ""
        words, covered, lines = WORD.findall(text), set(), [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        for i in range(len(words) - 7):
            if windows[tuple(words[i:i + 8])] > 1:
                covered.update(range(i, i + 8))
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert r["n_stutters"] == sum(a == b for a, b in zip(words, words[1:], strict=False))
        assert bool(r["failures"] & quality.BASE.mask) == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_words_repeated_in_a_row_fail_the_policy_for_prose(spark):
    stutter = " ".join(f"word{k}" for k in range(8) for _ in range(5))
    plain = " ".join(f"word{k}" for k in range(40))
    rows = spark.createDataFrame([(1, stutter), (2, plain)], "doc_id long, text string")
    assert [r["doc_id"] for r in quality.keep_good(rows).collect()] == [2]


def test_ablation_counts_what_one_rule_costs(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (32,)], "failures long")
    got = {r["rule"]: (r["failed"], r["failed_alone"]) for r in quality.ablation(ledger, quality.BASE).collect()}
    assert got == {"few_words": (3, 2), "repeated_windows": (1, 0)}


def test_exact_copies_equal_plain_grouping(docs, texts):
    body = {i: re.sub("[\x20\x09-\x0d]", "", t or "") for i, t in texts.items()}
    for r in exact_copies.exact_copies(docs, digest_all=True).collect():
        group = [i for i in texts if body[i] == body[r["doc_id"]]]
        keep = min(group, key=lambda i: (-len(texts[i] or ""), i))
        assert (r["keep_id"], r["group_size"], r["kept"]) == (keep, len(group), r["doc_id"] == keep)
        assert r["text_sha256"] == hashlib.sha256(body[r["doc_id"]].encode()).hexdigest()


def linked_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Number of shingles and group of every text, from all pairs."""
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    component = {i: i for i in sets}
    for _ in sets:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    return {i: (len(sets[i]), component[i]) for i in sets}


def test_near_copies_equal_all_pairs(docs, texts):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies.near_copies(docs).collect()}
    assert got == linked_groups(texts)


def test_copies_around_the_threshold_equal_all_pairs(spark):
    """Many versions of few texts, each changed, cut or extended so far that
    some pairs link, some only through others and some not at all."""
    rng, texts = random.Random(11), {}
    for size in (60, 90, 300):
        words = sentence(rng, size)
        for _ in range(50):
            copy = list(words)
            for _ in range(rng.randint(0, size // 40)):
                copy[rng.randrange(size)] = f"new{rng.random()}"
            extra = rng.randint(-size // 8, size // 8)
            copy = copy[:extra] if extra < 0 else copy + sentence(rng, extra)
            texts[len(texts)] = " ".join(copy)
    want = linked_groups(texts)
    assert 3 < len({group for _, group in want.values()}) < 100
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies.near_copies(rows).collect()} == want


def test_equal_sets_and_both_ways_of_a_pair_are_compared_once(spark, monkeypatch):
    rng = random.Random(5)
    words = sentence(rng, 200)
    versions = [" ".join([*words[:k], f"new{k}", *words[k + 1:]]) for k in (20, 90, 160)]
    rows = spark.createDataFrame(list(enumerate(versions * 4)), "doc_id long, text string").repartitionByRange(4, "doc_id")
    searched, pairs = [], []
    links, distances = near_copies.similar_links, near_copies.distances

    def similar_links(docs, signed, *rest):
        searched.extend(r["doc"] for r in signed.filter("size(cells) > 0").collect())
        return links(docs, signed, *rest)

    def compared(some, *rest):
        pairs.extend(tuple(r) for r in some.collect())
        return distances(some, *rest)

    monkeypatch.setattr(near_copies, "similar_links", similar_links)
    monkeypatch.setattr(near_copies, "distances", compared)
    assert {r["component_id"] for r in near_copies.near_copies(rows).collect()} == {0}
    assert sorted(searched) == [0, 1, 2]
    assert pairs and len({frozenset(p) for p in pairs}) == len(pairs)


def test_documents_that_share_many_cells_meet_once(spark):
    """Twenty documents share forty cells; pairs of them are listed once, not once per cell."""
    rows = [(cell, doc, 300, 300, cell, doc) for cell in range(40) for doc in range(20) if (cell + doc) % 5]
    members = near_copies.open_cells(spark.createDataFrame(rows, "cell long, doc long, n long, own int, place int, known long"), 80)
    pivots = members.select("cell", *(F.col(c).alias(p) for c, p in (
        ("doc", "pivot"), ("n", "pivot_n"), ("place", "pivot_place"), ("known", "pivot_known"), ("earlier", "pivot_earlier"))))
    met = [tuple(r) for r in near_copies.meetings(members, pivots, 80).collect()]
    assert set(met) == {(a, b) for a in range(20) for b in range(20) if a != b}
    assert len(met) == len(set(met))


def test_texts_are_handled_few_at_once(docs, monkeypatch):
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, function, schema: function)
    # An address made up for this test.
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(3000)), "text": ["Write to someone@mail.example today"] * 3000})
    for function in map(lambda job: job(docs.select("doc_id", "text")), (surrogates.mentions, quality.with_measures)):
        sizes = [len(b) for b in function(iter([batch]))]
        assert sum(sizes) == 3000 and max(sizes) <= 500


def test_lattice_sums_over_all_segmentations():
    scores = {b" ": -1.0, b"a": -2.0, b"b": -1.5, b" a": -2.2, b"ab": -2.9, b" ab": -4.0}

    def ways(text: bytes) -> float:
        return 1.0 if not text else sum(np.exp(s) * ways(text[len(p):]) for p, s in scores.items() if text.startswith(p))

    assert np.isclose(np.exp(lattice.forward(b" abba", scores, 3)[0][-1]), ways(b" abba"))
    assert np.isclose(sum(n * len(p) for p, n in lattice.expected_pieces(b" abba", scores, 3)), 5)


def test_words_scored_together_equal_words_scored_alone():
    rng = random.Random(5)
    scores = {bytes([b]): -3.0 - b / 10 for b in b" abc\xc3\xa9"}
    scores |= {"".join(rng.choices(" abcé", k=rng.randint(2, 6))).encode(): -rng.uniform(2, 9) for _ in range(60)}
    words = ["".join(rng.choices("abcé", k=rng.randint(1, 12))).encode() for _ in range(300)] + [lattice.END, b"a" * 40]
    tree, seen, counts = lattice.PieceTree(scores), set(), Counter()
    for at, text in lattice.by_length(words):
        seen.update(at.tolist())
        assert np.allclose(np.log(tree.forward(text)[0][-1]), [lattice.forward(b" " + words[k], scores, 9)[0][-1] for k in at])
        counts.update({tree.nodes[k]: n for k, n in enumerate(tree.expected_pieces(text)) if n})
    want = Counter()
    for k in seen:
        for piece, share in lattice.expected_pieces(b" " + words[k], scores, 9):
            want[piece] += share
    assert seen == {k for k, w in enumerate(words) if 0 < len(w) <= lattice.SHORT}
    assert counts.keys() == want.keys() and all(np.isclose(counts[p], want[p]) for p in want)


def test_lattice_base_score_and_counts(docs, texts):
    tokens = {i: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), ""] for i, t in texts.items()}
    seen = Counter(w for i, own in tokens.items() if i % 2 for w in own)
    n = sum(seen.values())
    words = docs.sparkSession.createDataFrame([(w.encode(), k) for w, k in seen.items()], "word binary, n_train long")
    pieces = lattice.piece_scores(words, rank_file())
    longest = max(map(len, pieces))
    for r in lattice.lattice_scores(docs, F.col("doc_id") % 2 != 0, rank_file()).collect():
        own = tokens[r["doc_id"]]
        assert np.isclose(r["base_score"], sum(np.log10((seen[w] + 0.1) / (n + 0.1 * (len(seen) + 1))) for w in own))
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(seen[w] > 0 for w in own), n)
        assert r["score"] < 0
        assert np.isclose(r["lattice_score"], sum(lattice.forward(b" " + w.encode(), pieces, longest)[0][-1] for w in own if w) / np.log(10))


def test_language_of_held_out_texts(spark):
    rng, rows = random.Random(2), []
    for i in range(240):
        lang, parts = rng.choice([("xa", ["thi", "wer", "ing", "oth"]), ("xb", ["cão", "que", "ñar", "ido"])])
        rows.append((i, " ".join(rng.choice(parts) + rng.choice(parts) for _ in range(12)), lang))
    rows += [(900, None, "xa"), (901, "12 ! 7", "xb"), (902, "", None)]
    got = languages.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") % 3 != 1).collect()
    truth = {i: lang for i, _, lang in rows}
    held = [r for r in got if r["held_out"] and r["doc_id"] < 900]
    assert np.mean([r["lang_pred"] == truth[r["doc_id"]] for r in held]) > 0.95
    assert {r["lang_pred"] for r in got if r["doc_id"] >= 900} == {"und"} and all(0 <= r["score"] <= 1 for r in got)


def test_surrogates_are_consistent_and_distinct(spark):
    rows = [(1, "Mail kai.roe@post.example or +44 20 7946 0991, card 4111 1111 1111 1111."),
            (2, "kai.roe@post.example again, card 4111-1111-1111-1111; ip 10.1.2.3"),
            (3, "Frau Lotte Winter schrieb. Winter kam."), (4, "Nothing private in 2024, version 2.0."), (5, None), (6, "")]
    got = {r["doc_id"]: r["text"] for r in surrogates.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), b"k").collect()}
    assert [got[i] for i in (4, 5, 6)] == [rows[3][1], None, ""]
    mail = re.search(r"\S+@\S+", got[1])[0]
    card = re.search(r"card ([\d ]+)", got[1])[1].strip()
    assert mail in got[2] and card.replace(" ", "-") in got[2] and surrogates._luhn(card.replace(" ", "")) == 0
    for private in ("kai.roe", "7946", "4111", "10.1.2.3", "Lotte", "Winter"):
        assert not any(private in (t or "") for t in got.values())
    family = re.match(r"Frau \w+a (\w+a) schrieb\. (\w+) kam\.", got[3])
    assert family and family[1] == family[2]


def test_surrogates_that_meet_are_drawn_again(spark, monkeypatch):
    entities = spark.createDataFrame([("ssn", f"{n:09d}") for n in range(50)], "kind string, entity string")
    original = surrogates.surrogate
    monkeypatch.setattr(surrogates, "surrogate", lambda kind, entity, key, attempt=0: original(kind, entity, key, attempt)[:2])
    redrawn = {r["entity"]: r["attempt"] for r in surrogates.settle(entities, b"k").collect()}
    made = [original("ssn", f"{n:09d}", b"k", redrawn.get(f"{n:09d}", 0))[:2] for n in range(50)]
    assert redrawn and len(set(made)) == 50


@pytest.mark.parametrize(("text", "private"), [  # all made up for the test
    ("key " + "AB12CD34" * 4 + " and " + "ab12cd34" * 4, ["AB12", "ab12"]),
    ("Dr Anna Schmidt called. Schmidt's car is here.", ["Anna", "Schmidt"]),
    ("Contact Anna Schmidt today.", ["Anna", "Schmidt"]), ("We met Prof. J. Oduya there.", ["Oduya"]),
    ("Frau Ursula von der Tannau kam.", ["Ursula", "Tannau"]),
    ("Dear Yoko,\nsee you soon.\nKind regards,\nTemba Oduya", ["Yoko", "Temba", "Oduya"])])
def test_secrets_and_names_are_found(text, private):
    made, _ = surrogates.replace_entities(text, b"k", {})
    assert made != text and not any(p in made for p in private)


def test_what_only_looks_like_a_name_stays():
    for text in ("Dear Customer,\nall is well.\nKind regards,\nThe Support Team", "Hello World!", "Maria said so.", "Drei Tage, Mrd. Euro"):
        assert surrogates.replace_entities(text, b"k", {}) == (text, [])


def test_names_outnumber_the_shortest_stand_ins(spark):
    kind, names = "name f greek", [f"name{n}" for n in range(12_000)]  # 9**3 * 4**2 = 11,664 forms of three syllables
    entities = spark.createDataFrame([(kind, n) for n in names], "kind string, entity string")
    redrawn = {r["entity"]: r["attempt"] for r in surrogates.settle(entities, b"k").collect()}
    assert len({surrogates.surrogate(kind, n, b"k", redrawn.get(n, 0)) for n in names}) == len(names)


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Site</a></header>
<nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>A&amp;B   rise</h1><p>First <b>bold<br>words.</b><script>var t="</p>";</script><p>Of.</p><aside>Related: more</aside>
<form><input><button>Send</button></form></article><section id="comments"><article><p>Great article, thanks a lot for it.</p></article></section>
<div class="sidebar"><p>Popular stories of this week are here.</p></div><footer>&copy; 2024</footer></body></html>"""


def test_main_text_of_pages(spark):
    rows = [(1, PAGE), (2, None), (3, ""), (4, "<p>unclosed <a href='x"), (5, "<div>" * 3000 + "deep text, long enough to be read.")]
    got = {r["page_id"]: r["text"] for r in main_text.extract_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert got[1] == "A&B rise\nFirst bold words.\nOf."
    assert got[2] == got[3] == "" and got[4] is not None and got[5].startswith("deep")


@pytest.mark.parametrize("page", [
    "<body><form id=f>{nav}<div><h1>A headline of six plain words.</h1>{body}</div></form></body>",
    "<body><form id=f>{nav}<article><h1>A headline of six plain words.</h1>{body}</article></form></body>",
    "<body><div class='site has-sidebar'>{nav}<main><h1>A headline of six plain words.</h1>{body}</main></div></body>",
    "<body><div class=no-sidebar>{nav}<div><h1>A headline of six plain words.</h1>{body}</div></div></body>",
    "<body><div class=right-sidebar>{nav}<article><h1>A headline of six plain words.</h1>{body}</article></div></body>",
    "<body>{nav}<article><header class='entry-header'><h1>A headline of six plain words.</h1></header>{body}</article></body>"])
def test_main_text_within_wrappers(page):
    paragraphs = [f"Paragraph {k} tells at some length what happened in the town on that day, and who was there to see it." for k in range(3)]
    nav = "<nav><a href=/>Home</a></nav><div class='cookie-notice'><p>This site uses cookies, read more about them in the notes on privacy.</p></div>"
    after = ("<form><p>Leave your address and we will send you the best stories of each week.</p></form>" if "<form" not in page else "") + (
        "<div class=comments><article><p>What a great text, thank you so much for writing all of it down.</p></article></div>"
        "<div class=sidebar><article><p>Another story that many people have read in the course of this week.</p></article></div>")
    source = page.format(nav=nav, body="".join(f"<p>{p}</p>" for p in paragraphs) + after)
    assert main_text.main_text(source).split("\n") == ["A headline of six plain words.", *paragraphs]


def test_cut_equals_best_labelling():
    rng = random.Random(4)
    for _ in range(60):
        n = rng.randint(1, 7)
        scores = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(i, j, rng.uniform(0, 2)) for i in range(n) for j in range(i) if rng.random() < 0.5]

        def cost(kept, scores=scores, edges=edges):
            return sum(max(s, 0) if not k else max(-s, 0) for s, k in zip(scores, kept, strict=True)) + sum(
                w for a, b, w in edges if kept[a] != kept[b])

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(2 ** n))
        assert np.isclose(cost(main_text.minimum_cut(scores, edges)), best)


@pytest.mark.parametrize("run", [
    packing.pack_documents, near_copies.near_copies, exact_copies.exact_copies, quality.quality_ledger, surrogates.mask_documents,
    lambda d: token_counts.count_tokens(d, rank_file()), lambda d: byte_pairs.encode_texts(d, rank_file()),
    lambda d: languages.identify(d, F.lit(True)), lambda d: lattice.lattice_scores(d, F.lit(True), rank_file())])
def test_empty_tables_and_null_ids(spark, docs, run):
    assert run(docs.limit(0)).count() == 0
    odd = spark.createDataFrame([(None, "some text", None, None, None, "", ""), (7, "some text", "en", None, 1, "", ""),
                                 (7, "some text", "en", None, 1, "", "")], SCHEMA)
    assert run(odd).count() == 3


@pytest.mark.parametrize("piece", ["-" * 1_000_000, "=-" * 500_000, "." * 99_991, "=" * 777 + "-" * 3001 + "=*" * 500, "数据处理与分析" * 9000])
def test_long_pieces_equal_the_library(piece):
    codec = byte_pairs.TreeCodec(load_ranks(rank_file()))
    ids = codec.encode(piece)
    assert ids == Tokenizer.from_file(rank_file().replace(".tiktoken", ".json")).encode(piece, add_special_tokens=False).ids
    assert codec.decode(ids) == piece.encode()


def test_ranks_cover_all_bytes():
    assert all(bytes([b]) in load_ranks(rank_file()) for b in range(256))
