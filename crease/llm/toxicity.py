"""Toxicity scores from character n-grams, so that misspelt and unseen words count too.

Every n-gram of a word, its ends marked, has a vector.  A text is the average of the
vectors of all telling n-grams of its distinct words, and a linear softmax turns that into
the probability of the toxic class.  An n-gram is telling if it occurs more often in one
class of the training documents than chance explains; leaving out the others keeps a few
insults in a long text from being averaged away.  Vectors and softmax are trained together
by stochastic gradient descent in numpy on a bounded sample of labelled documents.

The softmax of an average is linear before its last step.  For scoring, each vector is
therefore projected on the softmax weights once, and a text adds up single numbers: the
whole text counts, however long, and the model that goes to the executors is a table of
fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.words import ALPHANUMERIC, find_words, mix, numbered

BUCKETS = 1 << 21  # n-grams with the same hash share a vector
DIMENSIONS = 8
LENGTHS = (3, 4, 5)
SAMPLE_ROWS = 4_000  # labelled documents of each class that training uses at most
SAMPLE_CHARACTERS = 20_000  # longer documents are left out of training, never of scoring
TELLING = 4.0  # standard deviations between an n-gram's toxic share and everyone's
TIMES = 5.0  # how much more often it must stand in toxic documents
NEUTRAL = 3  # zero vectors in every average, so that one n-gram alone weighs less
EPOCHS = 10
_RATE = 0.2


@dataclass(frozen=True)
class Bags:
    """n-gram buckets of distinct words, and how often each text holds each word."""

    buckets: np.ndarray  # of all distinct words, one after the other
    begin: np.ndarray  # where each distinct word's buckets begin
    word: np.ndarray  # the distinct words of each text, text after text
    first: np.ndarray  # where each text's words begin


def bags(texts: pa.Array) -> Bags:
    """Cuts all words of ``texts`` into n-grams, each distinct word once."""
    words = find_words(texts, ALPHANUMERIC)
    _, at, word = np.unique(words.hashes(), return_index=True, return_inverse=True)
    starts, sizes = words.starts[at], (words.ends - words.starts)[at]
    # Each word's bytes between two marks, in one row of bytes.
    begin = np.concatenate([[0], np.cumsum(sizes + 2)]).astype(np.int64)
    row = np.zeros(begin[-1] + max(LENGTHS), dtype=np.uint64)
    inside = np.arange(begin[-1]) - np.repeat(begin[:-1], sizes + 2)
    letters = (inside > 0) & (inside <= np.repeat(sizes, sizes + 2))
    source = np.repeat(starts, sizes + 2) + inside - 1
    row[:begin[-1]][letters] = words.data[source[letters]].astype(np.uint64) + np.uint64(1)
    left = np.repeat(sizes + 2, sizes + 2) - inside  # bytes to the word's end
    owner, grams = np.repeat(np.arange(len(at)), sizes + 2), []
    total = np.zeros(begin[-1], dtype=np.uint64)
    for n in range(1, max(LENGTHS) + 1):
        total = total * np.uint64(263) + row[n - 1:n - 1 + len(total)]
        if n in LENGTHS:
            fits = left >= n
            grams.append((owner[fits], mix(total[fits] + np.uint64(n << 60)) % np.uint64(BUCKETS)))
    owner, buckets = (np.concatenate(x) for x in zip(*grams))
    order = np.argsort(owner, kind="stable")
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    pairs = np.unique(text * (len(at) + 1) + word)  # a word counts once in a text
    return Bags(buckets[order].astype(np.int64),
                np.searchsorted(owner[order], np.arange(len(at) + 1)), pairs % (len(at) + 1),
                np.searchsorted(pairs, np.arange(len(texts) + 1) * (len(at) + 1)))


@dataclass(frozen=True)
class Model:
    """The projected vectors, and the softmax's bias towards the toxic class."""

    weights: np.ndarray
    telling: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; a text without telling n-grams has the bias only."""
        b = bags(texts)
        total, count = (_sums(_sums(x[b.buckets], b.begin)[b.word], b.first)
                        for x in (self.weights, self.telling.astype(np.float64)))
        return 1 / (1 + np.exp(-np.clip(total / (count + NEUTRAL) + self.bias, -50, 50)))


def _sums(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[begin])


def train(texts: list[str], toxic: np.ndarray, seed: int = 1) -> Model:
    """Trains vectors and softmax jointly; both classes weigh the same.

    Without documents of both classes nothing is known to be toxic and all scores are next to 0.
    """
    if len(set(toxic.tolist())) < 2:
        return Model(np.zeros(BUCKETS), np.zeros(BUCKETS, dtype=bool), -np.inf)
    rng, telling = np.random.default_rng(seed), _telling(_ngrams(texts), toxic)
    row, docs = (np.cumsum(telling) - 1).astype(np.int32), []
    for ids, times in _ngrams(texts):
        docs.append((row[ids[telling[ids]]], times[telling[ids]]))
    vectors = rng.uniform(-1, 1, (row[-1] + 1, DIMENSIONS)) / DIMENSIONS
    softmax, bias, moved = np.zeros((DIMENSIONS, 2)), np.zeros(2), np.full(len(vectors), 1e-4)
    weight = len(toxic) / (2 * np.bincount(toxic, minlength=2))
    for epoch in range(EPOCHS):
        rate = _RATE * (1 - epoch / EPOCHS)
        for n in rng.permutation(len(docs)):
            ids, times = docs[n]
            share = times / (times.sum() + NEUTRAL)
            average = share @ vectors[ids]
            odds = np.exp((z := average @ softmax + bias) - z.max())
            error = odds / odds.sum()
            error[toxic[n]] -= 1
            error *= weight[toxic[n]]
            back = softmax @ error
            moved[ids] += share ** 2 * (back @ back)
            vectors[ids] -= np.outer(rate * share / np.sqrt(moved[ids]), back)
            softmax -= rate * np.outer(average, error)
            bias -= rate * error
    towards = softmax[:, 1] - softmax[:, 0]
    weights = np.zeros(BUCKETS, dtype=np.float32)
    weights[telling] = vectors @ towards
    return Model(weights, telling, float(bias[1] - bias[0]))


def _ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct n-grams, and in how many places of its distinct words they are."""
    for start in range(0, len(texts), 100):
        b = bags(pa.array(texts[start:start + 100], pa.string()))
        for first, last in zip(b.first, b.first[1:]):
            words = b.word[first:last]
            sizes = np.diff(b.begin)[words]
            at = np.repeat(b.begin[words] - np.cumsum(sizes) + sizes, sizes)
            yield np.unique(b.buckets[at + np.arange(len(at))], return_counts=True)


def _telling(docs: Iterator[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray) -> np.ndarray:
    """Which n-grams stand in toxic documents more often than chance explains."""
    every, in_toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for (ids, _), label in zip(docs, toxic):
        every[ids] += 1
        in_toxic[ids] += label
    share = toxic.mean()
    above = (in_toxic - every * share) / np.sqrt(np.maximum(every, 1) * share * (1 - share))
    times = (in_toxic + 1) / (every - in_toxic + 1) * (1 - share) / share
    return (above >= TELLING) & (times >= TIMES)


def train_on(docs: DataFrame, labels: DataFrame) -> Model:
    """Trains on documents that ``labels`` (doc_id, toxic 0 or 1) marks.

    Each class gives at most SAMPLE_ROWS documents, those with the least hashed ids, so
    that the driver holds a bounded sample.  Repeated texts count once.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col("toxic").cast("int").alias("toxic"))
    rank = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(rank, "doc_id").limit(SAMPLE_ROWS).union(
        known.where("toxic = 0").orderBy(rank, "doc_id").limit(SAMPLE_ROWS))
    rows = docs.where(F.length("text") <= SAMPLE_CHARACTERS).select("doc_id", "text").join(
        F.broadcast(chosen), "doc_id").select("text", "toxic").collect()
    sample = sorted({r["text"]: r["toxic"] for r in sorted(rows)}.items())
    return train([t for t, _ in sample], np.array([y for _, y in sample], dtype=np.int64))


def score(docs: DataFrame, model: Model, column: str = "toxicity") -> DataFrame:
    """Adds ``column``, the probability that the text is toxic; null texts count as empty.

    A column of that name is replaced.
    """
    source = docs.drop(column)
    names, shared = source.columns, _shared(docs, model)
    at = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(shared.value.score(part.column(at)))],
                names=[*names, column])

    return numbered(source).mapInArrow(run, source.withColumn(column, F.lit(0.0)).schema)


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The documents that score less than ``threshold``, with all their columns."""
    names, shared = docs.columns, _shared(docs, model)
    at = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            kept = part.filter(pa.array(shared.value.score(part.column(at)) < threshold))
            yield pa.RecordBatch.from_arrays(kept.columns, names=names)

    return numbered(docs).mapInArrow(run, docs.schema)


def _shared(docs: DataFrame, model: Model):
    return docs.sparkSession.sparkContext.broadcast(model)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of few enough texts for the n-gram tables to stay small."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            yield batch.slice(at, 500)
