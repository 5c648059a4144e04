"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its hashed byte n-grams; a linear
softmax on top gives the language.  Both are trained by stochastic gradient
descent on a bounded sample of labelled texts.  For prediction the two are
multiplied out, so a text costs one table lookup per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import documents, in_sample
from ledgerlens.llm.textarrays import text_blocks

# Labelled texts per language that the model is fitted on.
TEXTS_PER_LANGUAGE = 400
BUCKETS = 1 << 16
GRAMS = (2, 3, 4)
DIMENSIONS = 16
UNKNOWN = "und"

# Digits and ASCII punctuation say little about a language: they count as spaces.
_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


def _buckets(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each n-gram length the bucket of the n-gram at each byte."""
    values = _LETTERS[data]
    for n in GRAMS:
        grams = values[:max(0, len(values) - n + 1)].copy()
        for k in range(1, n):
            grams |= values[k:len(grams) + k] << np.uint32(8 * k)
        yield n, (grams * np.uint32(2654435761) + np.uint32(n * 40503)) * np.uint32(2246822519) >> np.uint32(16)


@dataclass
class Model:
    languages: list[str]
    table: np.ndarray       # per bucket, what it adds to each language's logit
    bias: np.ndarray
    temperature: float      # fitted on texts that the weights have not seen
    threshold: float        # scores below are not to be trusted

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language number and calibrated probability of every text."""
        best, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
        # The rows of the table that a block looks up take about 4 MB.
        block = max(256, (1 << 19) // len(self.languages))
        for _, _, data, offsets in text_blocks(column, block):
            if len(offsets) == 2:
                total, count = self._long_text(data, block)
            else:
                total, count = np.zeros((len(offsets) - 1, len(self.languages))), np.zeros((len(offsets) - 1, 1))
                for n, buckets in _buckets(data):
                    sums = np.zeros((len(buckets) + 1, len(self.languages)))
                    np.cumsum(self.table[buckets], axis=0, out=sums[1:])
                    begin = np.minimum(offsets[:-1], len(buckets))
                    end = np.maximum(begin, np.minimum(offsets[1:] - n + 1, len(buckets)))
                    total += sums[end] - sums[begin]
                    count += (end - begin)[:, None]
            p = softmax((total / np.maximum(count, 1) + self.bias) / self.temperature)
            best.append(p.argmax(axis=1))
            scores.append(p.max(axis=1))
        return np.concatenate(best), np.concatenate(scores)

    def _long_text(self, data: np.ndarray, block: int) -> tuple[np.ndarray, int]:
        """Logits summed over the n-grams of one text, and their number."""
        total, count = np.zeros((1, len(self.languages))), 0
        for at in range(0, len(data), block):
            for _, buckets in _buckets(data[at:at + block + max(GRAMS) - 1]):
                found = self.table[buckets[:block]]
                total += found.sum(axis=0, dtype=float)
                count += len(found)
        return total, max(count, 1)


def softmax(logits: np.ndarray) -> np.ndarray:
    p = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return p / p.sum(axis=-1, keepdims=True)


def fit(bags: list[tuple[np.ndarray, np.ndarray]], labels: list[str], epochs: int = 12, rate: float = 0.5) -> Model:
    """Train on texts given as n-gram buckets and their shares.  Every fifth
    text is left out of the descent and calibrates the probabilities."""
    languages = sorted(set(labels))
    truth = np.array([languages.index(x) for x in labels])
    random = np.random.default_rng(5)
    vectors = random.normal(0, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    weights, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    order = random.permutation(len(bags))
    held, seen = order[::5], np.delete(order, np.s_[::5])
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(seen):
            buckets, shares = bags[i]
            mean = shares @ vectors[buckets]
            error = softmax(mean @ weights + bias)
            error[truth[i]] -= 1
            back = weights @ error
            weights -= step * np.outer(mean, error)
            bias -= step * 0.1 * error
            # Shares are tiny; scaling by the largest keeps common n-grams moving.
            vectors[buckets] -= step * np.outer(shares / shares.max(), back)
    table = vectors @ weights
    logits = np.array([shares @ table[buckets] for buckets, shares in (bags[i] for i in held)]) + bias
    right = np.arange(len(held)), truth[held]
    temperatures = np.geomspace(0.05, 20, 60)
    losses = [-np.log(softmax(logits / t)[right] + 1e-12).mean() for t in temperatures]
    temperature = float(temperatures[int(np.argmin(losses))])
    p = softmax(logits / temperature)
    wrong = p.max(axis=1)[p.argmax(axis=1) != truth[held]]
    return Model(languages, table.astype(np.float32), bias, temperature, float(np.quantile(wrong, 0.9)) if len(wrong) else 0.5)


def labelled_sample(rows: DataFrame) -> DataFrame:
    """Up to ``TEXTS_PER_LANGUAGE`` rows (doc_id, text, lang) per language, by
    hash of the id.  Texts are fetched only once the rows are chosen."""
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (rows.select("doc_id", "lang").withColumn("_n", F.row_number().over(first))
                  .filter(F.col("_n") <= TEXTS_PER_LANGUAGE).select("doc_id").distinct())
    return rows.join(F.broadcast(chosen), "doc_id", "left_semi")


def train_model(rows: DataFrame) -> Model | None:
    """A model of the labelled rows; none if there is no text to learn from."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, _, data, _ in text_blocks(batch.column(1), 1):
                found.append(np.bincount(np.concatenate([b for _, b in _buckets(data)]), minlength=BUCKETS))
            full = [np.flatnonzero(x) for x in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(full, pa.list_(pa.int64())),
                 pa.array([x[k] for x, k in zip(found, full, strict=True)], pa.list_(pa.int64()))], ["lang", "buckets", "n"])

    sample = labelled_sample(rows).select("lang", "text").mapInArrow(counted, "lang string, buckets array<long>, n array<long>").toPandas()
    sample = sample[sample["n"].map(len) > 0]
    if sample.empty:
        return None
    # Without Arrow conversion the session hands over lists.
    bags = [(np.asarray(b, np.int64), np.asarray(n, float)) for b, n in zip(sample["buckets"], sample["n"], strict=True)]
    return fit([(b, n / n.sum()) for b, n in bags], list(sample["lang"]))


def identify(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text",
             lang_col: str = "lang") -> DataFrame:
    """``lang_pred``, its ``score`` (0 to 1) and ``accepted``, whether the
    score is high enough to rely on, of every text.

    The model learns from the rows where ``train`` holds and the language is
    known.  Null texts and texts without a letter are ``und`` with score 0,
    as is every text if there was nothing to learn from.  Repeated rows are
    judged each; other columns are ignored."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.lower(F.col(text_col).cast("string")).alias("text"),
                       F.col(lang_col).cast("string").alias("lang"), train.alias("train"),
                       F.coalesce(F.col(text_col).cast("string").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    model = train_model(rows.filter("train AND lang IS NOT NULL AND letters").select("doc_id", "text", "lang"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            letters = batch.column(3).to_numpy(zero_copy_only=False).astype(bool) & (known is not None)
            best, score = known.predict(batch.column(1)) if known else (np.zeros(len(batch), int), np.zeros(len(batch)))
            names = [known.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters, strict=True)]
            accepted = letters & (score >= (known.threshold if known else 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(names, pa.string()), pa.array(np.where(letters, score, 0.0)),
                 pa.array(accepted)], ["doc_id", "train", "lang_pred", "score", "accepted"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return (rows.select("doc_id", "text", "train", "letters")
                .mapInArrow(predicted, f"doc_id {kind}, train boolean, lang_pred string, score double, accepted boolean")
                .select(F.col("doc_id").alias(id_col), (~F.col("train")).alias("held_out"), "lang_pred", "score", "accepted"))


def languages_job(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a third of them is held out."""
    return identify(documents(spark, root), in_sample("doc_id", 3) != 1)
