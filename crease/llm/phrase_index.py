"""Positional inverted index over a corpus, and exact phrase and proximity search in it.

The index is split by documents: one row holds the postings of a block of
documents, every word's positions in ascending order.  A search sends the phrases
to every block and needs no shuffle; blocks are bounded, so a word that a third of
all documents use makes postings longer but no task larger than the rest.

Within a block each phrase starts from the postings of its rarest word.  Moved back
by the word's place in the phrase they are the candidate starts, which are then
intersected with the other words' postings, moved alike, rarest first.

Words are runs of letters and digits, A-Z taken as a-z, and stand in the index as
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.llm.words import ALPHANUMERIC, find_words
from crease.sources.workspace import run_folder

WINDOW = 10  # words of a phrase that count as a copied passage
_BLOCK_BYTES = 8 << 20  # text in one row of the index, unless one text is longer
_PHRASE_BYTES = 4 << 20  # phrase text sent to the blocks at once
_CANDIDATES = 1 << 21  # starts examined at once

_SPANS = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()),
                                   T.StructField("first", T.IntegerType()),
                                   T.StructField("last", T.IntegerType())]))


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per block of documents: its documents, words and postings.

    Write the result and search the stored copy.  Null and empty texts are indexed
    as documents without words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts, at = batch.column(0), batch.column(1), 0
            sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(
                zero_copy_only=False).astype(np.int64))
            while at < len(ids):
                done = sizes[at - 1] if at else 0
                to = max(at + 1, int(np.searchsorted(sizes, done + _BLOCK_BYTES, "right")))
                words = find_words(texts.slice(at, to - at), ALPHANUMERIC)
                terms, ends, positions = _postings(words.hashes())
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([block], pa.int64()),
                    "doc_ids": pa.array([ids.slice(at, to - at).to_pylist()], pa.list_(pa.int64())),
                    "first": pa.array([words.first.astype("<i4").tobytes()]),
                    "terms": pa.array([terms.tobytes()]), "ends": pa.array([ends.tobytes()]),
                    "positions": pa.array([positions.tobytes()])})
                at, block = to, block + 1

    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(
        run, "block long, doc_ids array<long>, first binary, terms binary, ends binary, "
             "positions binary")


def _postings(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words in ascending order, where each one's postings end, all postings."""
    terms, rank = np.unique(hashes, return_inverse=True)
    keys = np.sort((rank.astype(np.int64) << 32) | np.arange(len(hashes)))
    return (terms.astype("<u8"), np.cumsum(np.bincount(rank, minlength=len(terms))).astype("<i4"),
            (keys & 0xFFFFFFFF).astype("<i4"))


@dataclass(frozen=True)
class Phrases:
    """Phrases of one length: a row of word hashes each, and the item each is from."""

    words: np.ndarray
    items: np.ndarray


def phrases_of(texts: list[str | None], items: list[int], window: int) -> list[Phrases]:
    """Every ``window`` consecutive words of each text; a shorter text is one phrase."""
    found = find_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    hashes, by_length = found.hashes(), {}
    for n, item in enumerate(items):
        own = hashes[found.first[n]:found.first[n + 1]]
        if len(own) and item is not None:
            rows = np.lib.stride_tricks.sliding_window_view(own, min(window, len(own)))
            by_length.setdefault(rows.shape[1], []).append((rows, np.full(len(rows), item)))
    return [Phrases(np.concatenate([r for r, _ in x]), np.concatenate([i for _, i in x]))
            for x in by_length.values()]


class Block:
    """The postings of one row of the index."""

    def __init__(self, first: bytes, terms: bytes, ends: bytes, positions: bytes):
        self.first = np.frombuffer(first, "<i4").astype(np.int64)
        self.terms, ends = np.frombuffer(terms, "<u8"), np.frombuffer(ends, "<i4")
        self.positions = np.frombuffer(positions, "<i4").astype(np.int64)
        self.begin = np.concatenate([[0], ends]).astype(np.int64)
        self.count = np.diff(self.begin)
        self.keys = (np.repeat(np.arange(len(self.terms)), self.count) << 32) | self.positions

    def search(self, phrases: Phrases, reach: int | None = None
               ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(row of ``phrases``, word position) of each match.

        Without ``reach`` the words must stand consecutively, and the position is the
        first one's.  With it, each word must occur in the same document at most
        ``reach`` words from an occurrence of the rarest, whose position is given.
        """
        if not len(self.terms):
            return
        rank = np.minimum(np.searchsorted(self.terms, phrases.words), len(self.terms) - 1)
        rows = np.flatnonzero((self.terms[rank] == phrases.words).all(axis=1))
        rank, counts = rank[rows], self.count[rank[rows]]
        order = np.argsort(counts, axis=1, kind="stable")
        least = counts[np.arange(len(rows)), order[:, 0]] if len(rows) else np.zeros(0, np.int64)
        total, at = np.cumsum(least), 0
        while at < len(rows):
            done = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, done + _CANDIDATES, "right")))
            own = np.repeat(np.arange(at, to), least[at:to])
            rare = rank[own, order[own, 0]]
            nth = np.arange(len(own)) - (total[own] - least[own] - done)
            where = self.positions[self.begin[rare] + nth]
            if reach is None:
                where = where - order[own, 0]
            for k in range(1, order.shape[1]):
                place = order[own, k]
                found = self._meets(rank[own, place], where, place, reach)
                own, where = own[found], where[found]
            if reach is None:
                doc = np.searchsorted(self.first, where, "right") - 1
                inside = (where >= 0) & (where + order.shape[1] <= self.first[doc + 1])
                own, where = own[inside], where[inside]
            yield rows[own], where
            at = to

    def _meets(self, terms: np.ndarray, where: np.ndarray, place: np.ndarray, reach: int | None
               ) -> np.ndarray:
        base = terms.astype(np.int64) << 32
        if reach is None:
            low = high = np.maximum(where + place, 0)
        else:
            doc = np.searchsorted(self.first, where, "right") - 1
            low = np.maximum(where - reach, self.first[doc])
            high = np.minimum(where + reach, self.first[doc + 1] - 1)
        at = np.searchsorted(self.keys, base + low)
        return (at < len(self.keys)) & (
            self.keys[np.minimum(at, len(self.keys) - 1)] <= base + high)


def search(index: DataFrame, items: DataFrame, item_id: str = "item_id", text: str = "text",
           window: int = WINDOW, reach: int | None = None) -> DataFrame:
    """Finds the passages of ``items`` in every document of a stored index.

    Returns one row per document: doc_id, n_words and ``spans``, an array of
    (item_id, first, last): the word ranges that phrases of the item cover, overlapping
    ones joined.  A phrase is ``window`` consecutive words of an item; an item with
    fewer, but not none, is one phrase.  With ``reach`` a phrase's words may stand in
    any order near its rarest one (see :meth:`Block.search`), whose places are given.

    Items pass through the driver in blocks of a few MB, one search job part for each,
    so any number of items works.  Items without an id or words are never found.
    """
    size = items.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    blocks = 1 + size // _PHRASE_BYTES
    key = F.pmod(F.xxhash64(item_id, text), F.lit(blocks))
    parts = []
    for n in range(blocks):
        rows = items.where(key == n).select(F.col(item_id).cast("long"), text).collect()
        phrases = phrases_of([r[1] for r in rows], [r[0] for r in rows], window)
        parts.append(_search_part(index, phrases, reach))
    if len(parts) == 1:
        return parts[0].drop("row")
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.flatten(F.collect_list("spans")).alias("spans")).drop("row")


def _search_part(index: DataFrame, phrases: list[Phrases], reach: int | None) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast(phrases)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row["first"], row["terms"], row["ends"], row["positions"])
                docs = row["doc_ids"]
                spans = [[] for _ in docs]
                for item, first, last in _spans(block, shared.value, reach):
                    doc = int(np.searchsorted(block.first, first, "right")) - 1
                    start = int(block.first[doc])
                    spans[doc].append({"item_id": item, "first": first - start,
                                       "last": last - start})
                yield pa.RecordBatch.from_pydict({
                    "row": pa.array([f"{row['block']}:{k}" for k in range(len(docs))]),
                    "doc_id": pa.array(docs, pa.int64()),
                    "n_words": pa.array(np.diff(block.first), pa.int64()),
                    "spans": pa.array(spans, pa.list_(pa.struct([
                        ("item_id", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])))})

    schema = T.StructType([T.StructField("row", T.StringType()),
                           T.StructField("doc_id", T.LongType()),
                           T.StructField("n_words", T.LongType()), T.StructField("spans", _SPANS)])
    return index.mapInArrow(run, schema)


def _spans(block: Block, phrases: list[Phrases], reach: int | None
           ) -> Iterator[tuple[int, int, int]]:
    """(item, first, last) word ranges in block positions, an item's overlapping ones joined."""
    found = [(p.items[rows], where, np.full(len(rows), p.words.shape[1] if reach is None else 1))
             for p in phrases for rows, where in block.search(p, reach)]
    if not found:
        return
    item, first, size = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((first, item))
    item, first, last = item[order], first[order], (first + size - 1)[order]
    if not len(item):
        return
    doc = np.searchsorted(block.first, first, "right")
    new = np.ones(len(item), dtype=bool)
    new[1:] = (item[1:] != item[:-1]) | (doc[1:] != doc[:-1])
    # An item in several rows has phrases of several lengths: a later one may end earlier.
    base = np.cumsum(new) * (int(last.max()) + 1)
    last = np.maximum.accumulate(last + base) - base
    new[1:] |= first[1:] > last[:-1]
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(item)) - 1
    yield from zip(item[starts].tolist(), first[starts].tolist(), last[ends].tolist())


def benchmark_overlap(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id",
                      window: int = WINDOW) -> DataFrame:
    """How much of each document stands in benchmark items.

    Returns one row per document: doc_id, n_words, n_hit (words inside a found phrase),
    items (ascending ids of the items found).  The index is stored below the shared
    checkpoint folder first.
    """
    spark, path = docs.sparkSession, run_folder(docs.sparkSession, "phrase-index")
    build_index(docs, doc_id).write.parquet(path)
    found = search(spark.read.parquet(path), items, window=window)
    order = F.array_sort(F.transform("spans", lambda s: F.struct(s["first"], s["last"])))
    covered = F.aggregate(
        order, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("to")),
        lambda done, s: F.struct(
            (done["n"] + F.greatest(F.lit(0), s["last"] - F.greatest(
                done["to"], s["first"] - 1))).alias("n"),
            F.greatest(done["to"], s["last"]).alias("to")))
    return found.select(
        F.col("doc_id").alias(doc_id), "n_words", covered["n"].alias("n_hit"),
        F.array_sort(F.array_distinct(F.transform("spans", lambda s: s["item_id"]))).alias("items"))
