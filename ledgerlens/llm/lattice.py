"""Subword lattice likelihood of texts.

The pieces of an existing vocabulary get unigram scores from the training part
of the corpus.  A text's probability is the sum over all ways to cut it into
pieces, by forward recursion in log space, not that of one segmentation.  A word
of the training part is a piece of its own besides: it spans the lattice in one
step.  Pieces do not reach over white space, so the sum factorises into words:
each distinct word is scored once and texts add up the scores of their words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import documents, in_sample, stored
from ledgerlens.llm.vocabulary import encoder, load_ranks, rank_file

# Commonest words whose scores every task holds; all others are joined.
COMMON_WORDS = 200_000
# Distinct words counted by a task before it passes its counts on.
COUNTED_WORDS = 400_000
# Added to every count of the plain unigram score and of the piece scores.
SMOOTHING = 0.1
# Times that the piece scores are fitted anew to all segmentations.
ROUNDS = 1
# Stands for the end of a text among the words, none of which is empty.
END = b""
# Words of up to so many bytes are scored together, longer ones one by one.  Their
# probabilities are products of no more factors, which a float can hold.
SHORT = 24


def count_words(docs: DataFrame) -> DataFrame:
    """``n_train`` and ``n_all`` of every distinct word of ``docs`` (train,
    text), the ends of texts included."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())

        def rows() -> pa.RecordBatch:
            words = list(counts[0].keys() | counts[1].keys())
            train, other = ([c[w] for w in words] for c in (counts[1], counts[0]))
            batch = pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), pa.array(train, pa.int64()),
                 pa.array(np.add(train, other).astype(np.int64))], ["word", "n_train", "n_all"])
            for c in counts:
                c.clear()
            return batch

        for batch in batches:
            for train, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                counts[train].update(text.lower().split())
                counts[train][END] += 1
                if len(counts[0]) + len(counts[1]) > COUNTED_WORDS:
                    yield rows()
        yield rows()

    return (docs.mapInArrow(counted, "word binary, n_train long, n_all long")
                .groupBy("word").agg(F.sum("n_train").alias("n_train"), F.sum("n_all").alias("n_all")))


def forward(text: bytes, scores: dict[bytes, float], longest: int) -> tuple[list[float], list[list[tuple[int, float]]]]:
    """For each end in ``text`` the log probability of what comes before it
    over all segmentations, and the steps that lead there."""
    total, steps = [0.0], [[]]
    for end in range(1, len(text) + 1):
        ways = [(begin, total[begin] + score) for begin in range(max(0, end - longest), end)
                if (score := scores.get(text[begin:end])) is not None]
        best = max(way for _, way in ways)
        total.append(best + math.log(sum(math.exp(way - best) for _, way in ways)))
        steps.append(ways)
    return total, steps


def expected_pieces(text: bytes, scores: dict[bytes, float], longest: int) -> Iterator[tuple[bytes, float]]:
    """How often each piece occurs in ``text``, averaged over its
    segmentations by their probability."""
    total, steps = forward(text, scores, longest)
    reached = [0.0] * len(text) + [1.0]
    for end in range(len(text), 0, -1):
        for begin, way in steps[end]:
            share = reached[end] * math.exp(way - total[end])
            reached[begin] += share
            yield text[begin:end], share


class PieceTree:
    """The pieces as a tree of bytes that many words descend at once.

    Nodes are the beginnings of pieces, shorter ones first, so that ``edges``, the
    parent's number and the byte that follows, are in order."""

    def __init__(self, scores: dict[bytes, float]) -> None:
        nodes = sorted({piece[:n] for piece in scores for n in range(1, len(piece) + 1)}, key=lambda node: (len(node), node))
        number = {node: k for k, node in enumerate(nodes, 1)}
        self.edges = np.array([number.get(node[:-1], 0) << 8 | node[-1] for node in nodes], np.int64)
        self.chance = np.exp([scores.get(node, -np.inf) for node in nodes])
        self.nodes = nodes

    def forward(self, text: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, np.ndarray, np.ndarray]]]:
        """As :func:`forward` for texts of one length, a row of bytes each: the
        probabilities by end and text, and the steps (begin, end, texts, nodes)."""
        size, length = text.shape
        total, steps = np.zeros((length + 1, size)), []
        total[0] = 1
        for begin in range(length):
            rows, node = np.arange(size), np.full(size, -1)
            for end in range(begin + 1, length + 1):
                edge = (node + 1) << 8 | text[rows, end - 1]
                node = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
                found = self.edges[node] == edge
                rows, node = rows[found], node[found]
                if not len(rows):
                    break
                total[end, rows] += total[begin, rows] * self.chance[node]
                steps.append((begin, end, rows, node))
        return total, steps

    def expected_pieces(self, text: np.ndarray) -> np.ndarray:
        """As :func:`expected_pieces`, summed over the texts, by node."""
        total, steps = self.forward(text)
        rest, shares = np.zeros_like(total), []
        rest[-1] = 1 / total[-1]
        for begin, end, rows, node in reversed(steps):
            onward = self.chance[node] * rest[end, rows]
            rest[begin, rows] += onward
            shares.append(total[begin, rows] * onward)
        return np.bincount(np.concatenate([node for *_, node in reversed(steps)]), np.concatenate(shares), len(self.nodes))


def by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words of up to ``SHORT`` bytes, those of each length together: their
    places in ``words`` and a row of bytes for each, a space before the word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths[(lengths > 0) & (lengths <= SHORT)]):
        at = np.flatnonzero(lengths == length)
        yield at, np.frombuffer(b"".join(b" " + words[k] for k in at), np.uint8).reshape(len(at), length + 1)


def piece_scores(words: DataFrame, ranks: str) -> dict[bytes, float]:
    """Natural log probability of every piece of the vocabulary.

    The distinct training words are cut by the vocabulary's own rule, then
    ``ROUNDS`` times more by the scores so far, over all segmentations.  Each word
    counts once: the pieces are there for words that are rare or new."""
    table, context = load_ranks(ranks), words.sparkSession.sparkContext
    train, longest = words.filter((F.col("n_train") > 0) & (F.octet_length("word") > 0)).select("word"), max(map(len, table))

    def scores_from(counter: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> dict[bytes, float]:
        found = train.mapInArrow(counter, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        counts = np.full(len(table), SMOOTHING)
        counts[found["piece"].to_numpy(int)] += found["n"].to_numpy(float)
        logs = np.log(counts / counts.sum())
        return {piece: float(logs[rank]) for piece, rank in table.items()}

    def counted(counts: np.ndarray) -> pa.RecordBatch:
        seen = np.flatnonzero(counts)
        return pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["piece", "n"])

    def by_rule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, counts = encoder(ranks), np.zeros(len(load_ranks(ranks)))
        for batch in batches:
            ids = [i for word in batch.column(0).to_pylist() for i in encode(" " + word.decode())]
            counts += np.bincount(ids, minlength=len(counts))
        yield counted(counts)

    scores = scores_from(by_rule)
    for _ in range(ROUNDS):
        shared = context.broadcast((scores, PieceTree(scores)))

        def by_score(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            (known, tree), number = shared.value, load_ranks(ranks)
            counts, by_node = np.zeros(len(number)), np.zeros(len(tree.nodes))
            for batch in batches:
                names = batch.column(0).to_pylist()
                for _, text in by_length(names):
                    by_node += tree.expected_pieces(text)
                for word in names:
                    if len(word) > SHORT:
                        for piece, share in expected_pieces(b" " + word, known, longest):
                            counts[number[piece]] += share
            for k in np.flatnonzero(by_node):
                counts[number[tree.nodes[k]]] += by_node[k]
            yield counted(counts)

        scores = scores_from(by_score)
    return scores


def score_words(words: DataFrame, ranks: str, n_tokens: int, n_single: int) -> DataFrame:
    """``words`` with ``lattice``, the log10 probability of each as a sum over
    all ways to cut it into pieces, and ``score``, that of the mix.

    The share of training tokens that occur once is the chance that the next
    word is new; so much weight goes to the lattice of pieces, the rest to
    the words as a whole.  A text's end has no pieces and adds nothing to
    ``lattice``."""
    pieces = piece_scores(words, ranks)
    shared = words.sparkSession.sparkContext.broadcast((pieces, PieceTree(pieces)))
    longest = max(map(len, pieces))
    new = (n_single + 0.5) / (n_tokens + 1)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, tree = shared.value
        for batch in batches:
            names = batch.column(0).to_pylist()
            whole = batch.column(1).to_numpy() + np.array([SMOOTHING * (w == END) for w in names])
            cut = np.array([forward(b" " + w, scores, longest)[0][-1] if len(w) > SHORT else -np.inf for w in names])
            for at, text in by_length(names):
                cut[at] = np.log(tree.forward(text)[0][-1])
            with np.errstate(divide="ignore"):
                both = np.logaddexp(np.log((1 - new) * whole / (n_tokens + SMOOTHING)), math.log(new) + cut)
            alone = np.array([0.0 if w == END else c for w, c in zip(names, cut, strict=True)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(alone / math.log(10)), pa.array(both / math.log(10))],
                                             [*batch.schema.names, "lattice", "score"])

    return words.mapInArrow(scored, "word binary, n_train long, n_all long, lattice double, score double")


def lattice_scores(docs: DataFrame, train: Column, ranks: str, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Log10 probability of every text: ``lattice_score`` by the lattice of
    pieces alone, ``base_score`` by smoothed word frequencies and ``score`` by a
    mix of the lattice and plain word frequencies, all learnt from the rows where
    ``train`` holds, with the numbers of tokens and of known tokens.

    Letters A-Z are lower-cased.  A null or empty text is its end alone.
    Repeated rows count and are scored each; other columns are ignored."""
    rows = docs.select(F.col(id_col).alias("doc_id"), train.alias("train"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    counted = stored(count_words(rows.select("train", "text")), "word-counts")
    n, v, single = counted.agg(F.coalesce(F.sum("n_train"), F.lit(0)), F.count_if(F.col("n_train") > 0),
                               F.count_if(F.col("n_train") == 1)).first()
    base = F.log10((F.col("n_train") + SMOOTHING) / F.lit(n + SMOOTHING * (v + 1)))
    words = stored(score_words(counted, ranks, n, single).withColumn("base", base), "word-scores")
    common = words.orderBy(F.desc("n_all"), "word").limit(COMMON_WORDS).toPandas()
    table = docs.sparkSession.sparkContext.broadcast((
        [bytes(w) for w in common["word"]], np.column_stack(((common["n_train"] > 0).to_numpy(float), common["base"], common["lattice"], common["score"]))))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, values = table.value
        index = dict(zip(names, range(len(names)), strict=True)).get
        values = np.vstack((values, np.zeros(4)))
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            sums, lengths, rare = np.zeros((len(batch), 4)), [], []
            for k, text in enumerate(batch.column(2).to_pylist()):
                tokens = text.lower().split()
                tokens.append(END)
                at = np.fromiter(map(index, tokens, repeat(-1)), np.int64, len(tokens))
                sums[k] = values[at].sum(axis=0)
                lengths.append(len(tokens))
                rare.append([tokens[i] for i in np.flatnonzero(at < 0)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(batch))), batch.column(0), batch.column(1), pa.array(lengths, pa.int64()),
                 *(pa.array(sums[:, k]) for k in range(4)), pa.array(rare, pa.list_(pa.binary()))],
                ["row", "doc_id", "train", "n_tokens", "known", "base", "lattice", "score", "rare"])
            row += len(batch)

    kind = rows.schema["doc_id"].dataType.simpleString()
    texts = stored(rows.mapInArrow(summed, f"row long, doc_id {kind}, train boolean, n_tokens long, known double, "
                                           "base double, lattice double, score double, rare array<binary>"), "text-scores")
    rest = (texts.select("row", F.explode("rare").alias("word")).join(words, "word")
                 .groupBy("row").agg(F.count_if(F.col("n_train") > 0).alias("known_2"), F.sum("base").alias("base_2"), F.sum("lattice").alias("lattice_2"),
                                     F.sum("score").alias("score_2")))
    both = {c: F.col(c) + F.coalesce(F.col(f"{c}_2"), F.lit(0)) for c in ("known", "base", "lattice", "score")}
    return texts.join(rest, "row", "left").select(
        F.col("doc_id").alias(id_col), (~F.col("train")).alias("held_out"), "n_tokens", both["known"].cast("long").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"), both["base"].alias("base_score"), both["lattice"].alias("lattice_score"),
        both["score"].alias("score"))


def lattice_job(spark: SparkSession, root: str) -> DataFrame:
    """Probability of every document; a tenth of them is held out."""
    return lattice_scores(documents(spark, root), in_sample("doc_id", 10) != 0, rank_file())
