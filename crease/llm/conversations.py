"""Repairs the structure of chat conversations with the cheapest edits.

A sound conversation is empty, or an optional system message followed by pairs of a user's
message and an assistant's answer.  Messages are kept, given another role or deleted, and
empty messages are inserted; blank and repeated messages have to go.  Costs:

=========================================  ====
keep a message                             0
give it the role of user or assistant      2
insert an empty message                    2
delete a message                           3
a message that stays without an ending     1 more
=========================================  ====

The audit spells the edits in order: K, R, I or D.  Among equally cheap repairs the one with
the alphabetically least audit is taken.

Every place between two messages, together with what the conversation may go on with there,
is a point of a lattice that edits lead through.  The cheapest way is searched from both ends
at once.  Long conversations are cut into blocks of at most :data:`BLOCK` messages that are
searched on their own, once for each way to enter and to leave them; then the conversation
only chooses among its blocks' ways.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.sources.workspace import run_folder

BLOCK = 512

#: What a conversation has reached: nothing, a system message, a user's or an assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
END = 4  # a block's exit after the last message
_NEXT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER,
         (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_WANTED = {state: role for (state, role) in _NEXT if role != "s"}
_SPACE = r"\x20\x09-\x0D"

Way = tuple[int, str]  # cost and audit


def _edits(role: str, fault: str, state: int) -> Iterator[tuple[int, int, str]]:
    """(next state, cost, edit) of everything that can be done with one message."""
    yield state, 3, "D"
    if fault not in "bd":
        stays = int(fault == "t")
        if (state, role) in _NEXT:
            yield _NEXT[state, role], stays, "K"
        if role != _WANTED[state]:
            yield _NEXT[state, _WANTED[state]], 2 + stays, "R"


def cheapest_way(roles: str, faults: str, entry: int, leave: int) -> Way | None:
    """The cheapest repair of a block that takes it from one state to another.

    ``roles`` and ``faults`` hold a letter per message: s, u, a or another role; b for blank,
    d for repeated, t for without an ending.  Empty messages are inserted before others, and
    behind the last one only where the conversation ends (``leave`` is :data:`END`).
    """
    size = len(roles)
    onward: dict[tuple, list] = {}
    back: dict[tuple, list] = {}
    for at in range(size + 1):
        for state in range(4):
            steps = [((at + 1, s), c, e) for s, c, e in _edits(roles[at], faults[at], state)
                     ] if at < size else []
            if at < size or leave == END:
                steps.append(((at, _NEXT[state, _WANTED[state]]), 2, "I"))
            onward[at, state] = steps
            for node, cost, edit in steps:
                back.setdefault(node, []).append(((at, state), cost, edit))
    goals = [NOTHING, ASSISTANT] if leave == END else [leave]

    # Entries are (cost, messages passed, node, audit): what leads to a node is done before it,
    # and of equally cheap ways the least audit comes first.
    ahead, behind = [(0, 0, (0, entry), "")], [(0, 0, (size, g), "") for g in goals]
    begun: dict[tuple, Way] = {}
    ended: dict[tuple, Way] = {}
    best = float("inf")
    while ahead and behind and ahead[0][0] + behind[0][0] <= best:
        forward = ahead[0][0] < behind[0][0]
        heap, done, other = (ahead, begun, ended) if forward else (behind, ended, begun)
        cost, _, node, audit = heapq.heappop(heap)
        if node in done:
            continue
        done[node] = cost, audit
        for near, more, edit in (onward if forward else back).get(node, []):
            if near in other:
                best = min(best, cost + more + other[near][0])
            if near not in done:
                passed = near[0] if forward else size - near[0]
                heapq.heappush(heap, (cost + more, passed, near,
                                      audit + edit if forward else edit + audit))
    crossings = (
        (cost + more + ended[near][0], audit + edit + ended[near][1])
        for node, (cost, audit) in begun.items() for near, more, edit in onward[node] if near in ended)
    return min(crossings, default=None)


def _choose(blocks: list[dict[tuple[int, int], Way]]) -> list[tuple[int, int, str]]:
    """(entry, cost, audit) of each block of a conversation on its cheapest way."""
    rests = [{END: 0}]
    for ways in reversed(blocks):
        rest: dict[int, int] = {}
        for (entry, leave), (cost, _) in ways.items():
            if leave in rests[-1]:
                rest[entry] = min(rest.get(entry, cost + rests[-1][leave]), cost + rests[-1][leave])
        rests.append(rest)
    state, out = NOTHING, []
    for ways, rest in zip(blocks, reversed(rests[:-1])):
        _, audit, leave = min((cost + rest[leave], audit, leave) for (entry, leave), (cost, audit)
                              in ways.items() if entry == state and leave in rest)
        out.append((state, ways[state, leave][0], audit))
        state = leave
    return out


def _replay(roles: str, state: int, audit: str) -> list[tuple[str, str]]:
    """For each message of a block its edits, with those of messages inserted around it, and
    the roles that result ("-" for deleted ones)."""
    pieces, out = re.findall("I*[KRD]", audit), []
    pieces[-1] += "I" * (len(audit) - sum(map(len, pieces)))
    for role, piece in zip(roles, pieces):
        new = ""
        for edit in piece:
            new += "-" if edit == "D" else role if edit == "K" else _WANTED[state]
            state = state if edit == "D" else _NEXT[state, new[-1]]
        out.append((piece, new))
    return out


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each block its ways, as lists of entries, exits, costs and audits."""
    for batch in batches:
        found = []
        for first, last, roles, faults in zip(*(batch.column(k).to_pylist() for k in (2, 3, 5, 6))):
            ways = [(a, b, *way) for a in ([NOTHING] if first else range(4))
                    for b in ([END] if last else range(4))
                    if (way := cheapest_way(roles, faults, a, b))]
            found.append([list(x) for x in zip(*ways)])
        columns = [pa.array(c, pa.list_(kind)) for c, kind in zip(
            zip(*found), (pa.int32(), pa.int32(), pa.int32(), pa.string()))]
        if found:
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in (0, 1, 4, 5)), *columns],
                names=["conv_id", "block", "start", "roles", "entry", "leave", "cost", "audit"])


def _decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes the blocks of one conversation after the other and decides each one's way."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def decided() -> Iterator[tuple]:
        for _, group in groupby(rows(), key=lambda r: r[0]):
            blocks, before = list(group), ""
            ways = [{(a, b): (c, x) for a, b, c, x in zip(*r[4:])} for r in blocks]
            for (conv, block, start, roles, *_), (state, cost, audit) in zip(blocks, _choose(ways)):
                beside = before + roles
                illegal = sum(beside[k:k + 2] not in ("su", "ua", "au") for k in range(len(beside) - 1))
                before = roles[-1]
                edits, new = zip(*_replay(roles, state, audit))
                yield conv, block, start, cost, audit, illegal, edits, new

    kinds = [None, pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(),
             pa.list_(pa.string()), pa.list_(pa.string())]
    names = ["conv_id", "block", "start", "cost", "audit", "illegal", "edits", "roles"]
    part, held = [], 0
    for row in decided():
        part.append(row)
        held += len(row[4])
        if held > 50_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*part), kinds)], names)
            part, held = [], 0
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*part), kinds)], names)


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repairs every conversation of a table (conv_id, turn, role, text).

    Messages stand in the order of their turns, those without one first; at equal turns by role
    and text.  Null roles and texts are empty ones.  A null conv_id is a conversation too.

    Returns two tables:

    * one row per conversation: (conv_id, gaps, blank, duplicate, truncated, illegal, cost,
      audit).  ``gaps`` counts the turns missing between the first and the last; the next three
      count messages by their first fault; ``illegal`` counts neighbours whose roles cannot
      follow each other;
    * the repaired messages: (conv_id, place, part, role, text), ordered by place and part.
    """
    spark, root = conversations.sparkSession, run_folder(conversations.sparkSession, "conversations")
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    begin = F.substring("text", 1, 50)  # long texts are no sample keys
    conversations.select("conv_id", F.col("turn").cast("long"), role, text).repartitionByRange(
        "conv_id", "turn", "role", begin).sortWithinPartitions("conv_id", "turn", "role", "text").withColumn(
        "place", F.monotonically_increasing_id()).write.parquet(f"{root}/messages")
    messages = spark.read.parquet(f"{root}/messages")

    blank = ~F.regexp_like("text", F.lit(f"[^{_SPACE}]"))
    ends = F.regexp_like("text", F.lit(rf"[.!?][{_SPACE}]*\z"))
    marks = messages.select(
        "conv_id", "turn", "place", F.shiftright("place", BLOCK.bit_length() - 1).alias("block"),
        F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise(
            "-").alias("role"), blank.alias("blank"), (~ends).alias("open"),
        F.md5(F.concat("role", F.lit("\0"), "text")).alias("content"))
    first = marks.groupBy("conv_id", "content").agg(F.min("place").alias("place")).select(
        "place", F.lit(True).alias("new"))
    fault = F.when(F.col("blank"), "b").when(F.col("new").isNull(), "d").when(
        F.col("open"), "t").otherwise("-")
    letters = F.array_sort(F.collect_list(F.struct("place", "role", fault.alias("fault"))))
    blocks = marks.join(first, "place", "left").groupBy("conv_id", "block").agg(
        letters.alias("m")).select(
        "conv_id", "block", F.element_at("m", 1)["place"].alias("start"),
        F.array_join("m.role", "").alias("roles"), F.array_join("m.fault", "").alias("faults"))
    turns = marks.groupBy("conv_id", "turn").agg(
        F.min("block").alias("first"), F.max("block").alias("last")).groupBy("conv_id").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        (F.max("turn").cast("decimal(20,0)") - F.min("turn") + 1 - F.count("turn")).alias("gaps"))
    turns = turns.select(F.col("conv_id").alias("conv"), "first", "last",
                         F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"))
    spanned = blocks.join(turns, _same(F.col("conv_id"), F.col("conv"))).select(
        "conv_id", "block", (F.col("block") == F.col("first")).alias("first"),
        (F.col("block") == F.col("last")).alias("last"), "start", "roles", "faults", "gaps")
    spanned.write.parquet(f"{root}/blocks")
    spanned = spark.read.parquet(f"{root}/blocks")

    kind = dict(messages.dtypes)["conv_id"]
    ways = spanned.drop("gaps").repartition("conv_id", "block").mapInArrow(
        _search, f"conv_id {kind}, block long, start long, roles string, entry array<int>, "
        "leave array<int>, cost array<int>, audit array<string>")
    ways.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(
        _decide, f"conv_id {kind}, block long, start long, cost long, audit string, illegal long, "
        "edits array<string>, roles array<string>").write.parquet(f"{root}/decided")
    decided = spark.read.parquet(f"{root}/decided")

    def faulty(letter: str) -> Column:
        return F.sum(F.length(F.regexp_replace("faults", f"[^{letter}]", ""))).cast("long")

    counts = spanned.groupBy("conv_id").agg(
        F.first("gaps").alias("gaps"), faulty("b").alias("blank"), faulty("d").alias("duplicate"),
        faulty("t").alias("truncated"))
    audits = decided.groupBy(F.col("conv_id").alias("conv")).agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_sort(F.collect_list(F.struct("block", "audit"))).alias("audits"))
    report = counts.join(audits, _same(F.col("conv_id"), F.col("conv"))).select(
        *counts.columns, "illegal", "cost", F.array_join("audits.audit", "").alias("audit"))
    return report, _repaired(messages, decided)


def _repaired(messages: DataFrame, decided: DataFrame) -> DataFrame:
    edits = decided.select("start", F.posexplode(F.arrays_zip("edits", "roles"))).select(
        (F.col("start") + F.col("pos")).alias("place"), "col.edits", F.col("col.roles").alias("roles"))
    each = F.transform(F.sequence(F.lit(1), F.length("edits")), lambda k: F.struct(
        k.alias("part"), F.substring("edits", k, F.lit(1)).alias("edit"),
        F.substring("roles", k, F.lit(1)).alias("role")))
    named = F.when(F.col("e.edit") == "K", F.col("role")).when(
        F.col("e.role") == "u", "user").otherwise("assistant")
    return messages.join(edits, "place").withColumn(
        "e", F.explode(F.filter(each, lambda e: e["edit"] != "D"))).select(
        "conv_id", "place", "e.part", named.alias("role"),
        F.when(F.col("e.edit") == "I", "").otherwise(F.col("text")).alias("text"))


def transcript_digests(messages: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines, joined by newlines.

    A digest takes its text in order, so one task reads a whole conversation, but holds only
    a batch of it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest, started = None, None, False
        for batch in batches:
            done = []
            for own, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if started and own == conv:
                    digest.update(b"\n" + line.encode())
                else:
                    if started:
                        done.append((conv, digest.hexdigest()))
                    conv, digest, started = own, hashlib.sha256(line.encode()), True
            if done:
                yield _rows(done, batch.schema.types[0])
        if started:
            yield _rows([(conv, digest.hexdigest())], None)

    def _rows(done: list[tuple], kind: pa.DataType | None) -> pa.RecordBatch:
        ids, digests = zip(*done)
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(digests)], ["conv_id", "sha256"])

    return messages.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part").select(
        "conv_id", F.concat("role", F.lit(":"), "text")).mapInArrow(
        run, f"conv_id {dict(messages.dtypes)['conv_id']}, sha256 string")
