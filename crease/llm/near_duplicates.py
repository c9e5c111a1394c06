"""Near-duplicate texts: groups of documents that share most of their word sequences.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75; a group is everything that links reach.

1. One pass over the texts gives each document its set size, a digest of the whole
   set, and a signature by one-permutation hashing: the hash range is cut into bins
   and each bin keeps its least hash.  An empty bin borrows from bins that a fixed
   random sequence names until one is filled, so short texts compare without bias.
2. Documents with equal sets are one text from here on, however many copies exist.
3. Signatures are cut into bands.  Texts that agree in a band share a bucket, and each
   bucket ties its members to one centre: a star, so candidate pairs grow with the
   members and not with their square.
4. Each pair is confirmed on both full sets.
5. A text may be linked with others of its bucket but not with the centre.  Texts whose
   buckets still hold several groups are therefore dealt again, into the smaller buckets
   of texts that agree in two bands.  Linked texts agree in about ten bands and so meet in
   dozens of these.  The centre is now the text that was most like its partners so far: of
   many edited copies, the one nearest to what they were made from.
6. Buckets that still hold several groups are finished by comparing all their texts across
   groups.  Small buckets list their pairs.  Large ones, as texts on one template make them,
   first lose the texts that can't be linked with another group, because too few of their
   shingles occur in any.  What is left is joined where buckets share texts, and is compared
   in blocks: a task holds some hundred texts and counts what each other text has in common
   with all of them at once.  The largest group of such a bucket is never compared with itself.

Sets are compared as sets of 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.words import SPACED, find_words, mix, runs
from crease.operators.components import connected_components
from crease.sources.workspace import Workspace

SHINGLE = 5
SIMILARITY = (3, 4)  # shared shingles to all shingles, as a fraction
BANDS, ROWS = 24, 3  # a pair at the threshold shares no band once in 500,000 times
PASSES = 2
_BINS = BANDS * ROWS
_PER_TASK_GROUP = 500  # candidates that are compared with one copy of their centre
_FEW = 32  # texts of a bucket whose pairs are listed


def _shingles(texts: pa.Array) -> list[np.ndarray]:
    """The ascending distinct shingle hashes of each text."""
    words = find_words(texts, SPACED)
    hashes, first = words.hashes(), words.first.tolist()
    every, out = runs(hashes, SHINGLE), []
    for a, b in zip(first, first[1:]):
        if b - a >= SHINGLE:
            own = np.sort(every[a:b - SHINGLE + 1])
            keep = np.ones(len(own), dtype=bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            out.append(own[keep])
        else:
            out.append(runs(hashes[a:b], b - a) if b > a else every[:0])
    return out


def _detours() -> np.ndarray:
    """For each bin, the random order in which it asks others when it is empty."""
    rng = np.random.Generator(np.random.PCG64(7))
    return np.stack([rng.permutation(_BINS) for _ in range(_BINS)])


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One-permutation signatures with every empty bin filled."""
    edges = (np.arange(_BINS, dtype=object) * (1 << 64) // _BINS).astype(np.uint64)
    ends = np.append(edges[1:] - np.uint64(1), np.uint64((1 << 64) - 1))
    out = np.zeros((len(sets), _BINS), dtype=np.uint64)
    filled = np.zeros((len(sets), _BINS), dtype=bool)
    for n, own in enumerate(sets):
        if len(own):
            at = np.searchsorted(own, edges)
            least = own[np.minimum(at, len(own) - 1)]
            filled[n] = (at < len(own)) & (least <= ends)
            out[n] = least
    detours, (rows, bins) = _detours(), np.nonzero(~filled & filled.any(axis=1)[:, None])
    for attempt in range(_BINS):
        source = detours[bins, attempt]
        found = filled[rows, source]
        out[rows[found], bins[found]] = out[rows[found], source[found]]
        rows, bins = rows[~found], bins[~found]
    return out


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    """One key for each band of each signature; bands never share a key."""
    bins = signatures.reshape(len(signatures), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bins.shape[:2])
    for k in range(ROWS):
        keys = mix(keys + bins[:, :, k])
    return keys


def sketch(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, digest, bands) of each document; texts without words have no bands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = _shingles(part.column(1))
                bands = _band_keys(_signatures(sets)).view(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column(0), "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "digest": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest()
                                        for s in sets], pa.binary()),
                    "bands": pa.array([b if len(s) else None for b, s in zip(bands, sets)],
                                      pa.list_(pa.int64()))})

    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, bands array<long>")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
                          ) -> DataFrame:
    """Returns (doc_id, n_shingles, component_id, kept), one row per document.

    ``component_id`` is the least doc_id of the document's group, and that document is
    the one with ``kept``.  A text with fewer than five words is one shingle of them all;
    a null text or one without words has none and is linked with nothing.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    sketches = work.write("sketches", sketch(docs, doc_id, text))
    texts = sketches.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands"),
        F.first("n_shingles").alias("n"))
    groups = _link(docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")),
                   texts.select("id", "n", "bands"), work)
    known = texts.select("digest", "id").join(groups, "id", "left").select(
        "digest", F.coalesce("component", "id").alias("least"))
    component = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id"))
    return sketches.join(known, "digest", "left").select(
        F.col("doc_id").alias(doc_id), "n_shingles", component.alias("component_id"),
        (F.col("doc_id") == component).alias("kept"))


def _link(texts: DataFrame, bands: DataFrame, work: Workspace) -> DataFrame:
    """(id, component) of every text that is linked with another."""
    members = bands.select("id", "n", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = work.write("buckets", members.join(shared.select("bucket"), "bucket"))
    texts = work.write("texts", texts.join(members.select("id").distinct(), "id"))
    nothing = work.spark.createDataFrame([], "a long, b long, similarity double")
    groups, links = nothing.select(F.col("a").alias("id"), F.col("b").alias("component")), nothing
    for turn in range(PASSES):
        candidates = work.write(f"pairs-{turn}", _star_pairs(members, groups, links, turn))
        links = work.write(f"links-{turn}", _confirmed(candidates, texts))
        work.remove(f"pairs-{turn}")
        if turn:
            work.remove(f"links-{turn - 1}")
        if not links.isEmpty():
            groups = _joined(groups, links)
    mixed = work.write("mixed", _mixed(members, groups))
    work.remove("buckets", f"links-{PASSES - 1}")
    candidates = work.write("pairs", _all_pairs(mixed.where(F.col("size") <= _FEW)))
    links = work.write("few", _confirmed(candidates, texts)).select("a", "b")
    many = work.write("many", _may_link(mixed.where(F.col("size") > _FEW), texts))
    if not many.isEmpty():
        links = links.union(work.write("across", _across_groups(many, texts)))
        work.remove("many")
    if not links.isEmpty():
        groups = _joined(groups, links)
    work.remove("texts", "mixed", "pairs")
    return groups


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    return connected_components(links.select("a", "b").union(groups.select("id", "component")))


def _mixed(members: DataFrame, groups: DataFrame) -> DataFrame:
    """(bucket, id, n, component, size) of the buckets that hold several groups."""
    members = members.join(groups, "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    mixed = members.groupBy("bucket").agg(
        F.min("component").alias("least"), F.max("component").alias("most"),
        F.count(F.lit(1)).alias("size")).where("least < most").select("bucket", "size")
    return members.join(mixed, "bucket").select("bucket", "id", "n", "component", "size")


def _similar_sizes(a: str, b: str) -> Column:
    """Whether sets of these sizes can be similar enough at all."""
    shared, of_all = SIMILARITY
    return of_all * F.least(a, b) >= shared * F.greatest(a, b)


def _all_pairs(members: DataFrame) -> DataFrame:
    """(centre, id) of all texts that share a bucket but not a group."""
    others = members.select("bucket", F.col("id").alias("centre"), F.col("n").alias("centre_n"),
                            F.col("component").alias("centre_component"))
    return members.join(others, "bucket").where(
        (F.col("centre") < F.col("id")) & (F.col("centre_component") != F.col("component"))
        & _similar_sizes("n", "centre_n")).select("centre", "id").distinct()


def _may_link(members: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``members`` whose text may be linked with one of another group.

    Two linked texts share at least three quarters of the shingles of either, so at least
    that part of a text's shingles must occur in other groups.
    """
    held = members.select("id", "n", "component").distinct().join(texts, "id").select(
        "id", "n", "component", "text").mapInArrow(
        _list_shingles, "id long, n long, component long, shingle long")
    holders, (shared, of_all) = Window.partitionBy("shingle"), SIMILARITY
    common = held.select("id", "n", F.min("component").over(holders).alias("least"),
                         F.max("component").over(holders).alias("most")).where("least < most")
    able = common.groupBy("id", "n").agg(F.count(F.lit(1)).alias("common")).where(
        of_all * F.col("common") >= shared * F.col("n"))
    return members.join(able.select("id"), "id")


def _list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each shingle of each text, with the columns before the text."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            sets = _shingles(part.column(3))
            rows = pa.array(np.repeat(np.arange(len(sets)), [len(s) for s in sets]))
            yield pa.RecordBatch.from_arrays(
                [part.column(k).take(rows) for k in range(3)]
                + [pa.array(np.concatenate(sets).view(np.int64))],
                names=["id", "n", "component", "shingle"])


def _across_groups(members: DataFrame, texts: DataFrame) -> DataFrame:
    """(a, b) links between the groups of each bucket, enough of them to join what is linked.

    Buckets that share texts are one cluster.  One end of each link lies outside the
    cluster's largest group, so those texts are dealt into blocks that all others meet.
    """
    hubs = members.groupBy("bucket").agg(F.min("id").alias("a"))
    clusters = connected_components(members.join(hubs, "bucket").select("a", F.col("id").alias("b")))
    own = members.select("id", "component").distinct().join(
        clusters.select("id", F.col("component").alias("cluster")), "id")
    sizes = own.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("n")).groupBy(
        "cluster").agg(F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("n"))
    own = own.join(sizes.select(
        "cluster", F.col("largest.component").alias("largest"),
        F.ceil((F.col("n") - F.col("largest.n")) / _PER_TASK_GROUP).cast("int").alias("blocks"),
        F.ceil(F.col("n") / _PER_TASK_GROUP).cast("int").alias("slices")), "cluster")

    def dealt(parts: str) -> Column:
        return F.pmod(F.xxhash64("id"), parts).cast("int")

    def each(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))

    held = own.where(F.col("component") != F.col("largest")).select(
        "cluster", dealt("blocks").alias("block"), each("slices").alias("slice"),
        F.lit(False).alias("asks"), "id", "component")
    asking = own.select("cluster", each("blocks").alias("block"), dealt("slices").alias("slice"),
                        F.lit(True).alias("asks"), "id", "component")
    return held.union(asking).join(texts, "id").select(
        "cluster", "block", "slice", "asks", "id", "component", "text").repartition(
        "cluster", "block", "slice").sortWithinPartitions(
        "cluster", "block", "slice", "asks").mapInArrow(_compare_blocks, "a long, b long")


def _star_pairs(members: DataFrame, groups: DataFrame, links: DataFrame, turn: int
                ) -> DataFrame:
    """(centre, id) candidates: each bucket's members with its centre of this turn.

    Pairs that links join already, or whose set sizes alone rule a link out, are left out.
    In the first turn all buckets prefer centres in the same random order, so that a group
    of copies gathers around few of them.
    """
    order = F.xxhash64("id", F.lit(turn))
    if turn:
        members = members.join(groups, "id", "left").withColumn(
            "component", F.coalesce("component", "id"))
        mixed = members.groupBy("bucket").agg(
            F.min("component").alias("least"), F.max("component").alias("most")
        ).where("least < most").select("bucket")
        own = members.join(mixed, "bucket").groupBy("id", "n", "component").agg(
            F.array_sort(F.collect_list("bucket")).alias("own"))
        pairs = F.flatten(F.transform("own", lambda x: F.transform(
            F.filter("own", lambda y: y >= x), lambda y: F.xxhash64(x, y))))
        members = own.select("id", "n", "component", F.explode(pairs).alias("bucket"))
        order = F.xxhash64("id", "bucket", F.lit(turn))
        if turn == 1:
            ends = links.select(F.explode(F.array("a", "b")).alias("id"), "similarity")
            members = members.join(ends.groupBy("id").agg(
                F.avg("similarity").alias("likeness")), "id", "left")
            order = F.struct(-F.coalesce("likeness", F.lit(0.0)), order)
    else:
        members = members.withColumn("component", F.col("id"))
    centres = members.groupBy("bucket").agg(
        F.min(F.struct(order, "id", "n", "component")).alias("c"))
    return members.join(centres, "bucket").where(
        (F.col("component") != F.col("c.component")) & _similar_sizes("n", "c.n")
    ).select(F.col("c.id").alias("centre"), "id").distinct()


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """(a, b, similarity) of the ``pairs`` whose full shingle sets are similar enough.

    A centre's candidates are dealt to as many groups as they need, each with its own
    copy of the centre's text, which comes first in the group's order.
    """
    sizes = pairs.groupBy("centre").agg(F.count(F.lit(1)).alias("n")).select(
        "centre", F.ceil(F.col("n") / _PER_TASK_GROUP).cast("int").alias("parts"))
    dealt = pairs.join(sizes, "centre").select(
        "centre", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), "id")
    centres = sizes.select("centre", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
                           .alias("part"), F.col("centre").alias("id"))
    rows = dealt.union(centres).join(texts, "id").select(
        "centre", "part", (F.col("id") != F.col("centre")).alias("member"), "id", "text")
    return rows.repartition("centre", "part").sortWithinPartitions(
        "centre", "part", "member").mapInArrow(_compare, "a long, b long, similarity double")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    centre, own = None, None
    shared, of_all = SIMILARITY
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part, found = batch.slice(at, 500), []
            centres, ids = part.column(0).to_pylist(), part.column(3).to_pylist()
            for c, i, other in zip(centres, ids, _shingles(part.column(4))):
                if c == i:
                    centre, own = c, other
                elif c == centre:
                    at_most = np.minimum(np.searchsorted(own, other), len(own) - 1)
                    both = int((own[at_most] == other).sum())
                    if of_all * both >= shared * (len(own) + len(other) - both):
                        found.append((c, i, both / (len(own) + len(other) - both)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[k] for f in found], kind)
                 for k, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                names=["a", "b", "similarity"])


class _Block:
    """Texts that others are compared with, by an index of their shingles."""

    def __init__(self, ids: list[int], components: list[int], sets: list[np.ndarray]):
        self.ids, self.components = ids, np.array(components)
        self.sizes = np.array([len(s) for s in sets])
        hashes = np.concatenate(sets)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.owners = np.repeat(np.arange(len(sets), dtype=np.int32), self.sizes)[order]

    def links(self, component: int, own: np.ndarray) -> list[int]:
        """One similar text of each other group that has any; those groups are one from then on."""
        first = np.searchsorted(self.hashes, own)
        counts = np.searchsorted(self.hashes, own, "right") - first
        places = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        both = np.bincount(self.owners[places], minlength=len(self.ids))
        shared, of_all = SIMILARITY
        near = np.flatnonzero((of_all * both >= shared * (self.sizes + len(own) - both))
                              & (self.components != component))
        groups, at = np.unique(self.components[near], return_index=True)
        self.components[np.isin(self.components, groups)] = component
        return [self.ids[n] for n in near[at]]


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    group, held, block = None, [], None
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part, found = batch.slice(at, 500), []
            *keys, asks, ids, components = (c.to_pylist() for c in part.columns[:6])
            for key, asking, i, component, own in zip(
                    zip(*keys), asks, ids, components, _shingles(part.column(6))):
                if key != group:
                    group, held, block = key, [], None
                if not asking:
                    held.append((i, component, own))
                elif held:
                    block = block or _Block(*map(list, zip(*held)))
                    found += [(i, other) for other in block.links(component, own)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["a", "b"])
