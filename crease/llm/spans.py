"""Where a pattern matches in a text, with built-in expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,value:string>"
NONE = f"array<{SPAN}>"

_BLOCK = 256  # items folded before their results are put away


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def blocks(items: Column) -> Column:
    """The array in consecutive parts of a few hundred items."""
    return bind(items, lambda a: F.transform(
        F.when(F.size(a) > 0, F.sequence(F.lit(0), F.floor((F.size(a) - 1) / _BLOCK).cast("int")))
        .otherwise(F.array().cast("array<int>")),
        lambda k: F.slice(a, k * _BLOCK + 1, F.lit(_BLOCK))))


def scan(items: Column, state: Column, kind: str,
         step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """One result of type ``kind`` for each item, in order.

    ``step(state, item)`` gives the next state and the item's result.  Appending copies an
    array, so results are appended within blocks: long arrays take little more than linear
    time.
    """
    def add(done: Column, item: Column) -> Column:
        after, out = step(done["state"], item)
        return F.struct(after.alias("state"), F.concat(done["out"], F.array(out)).alias("out"))

    def add_block(done: Column, block: Column) -> Column:
        start = F.struct(done["state"].alias("state"), F.array().cast(f"array<{kind}>").alias("out"))
        return bind(F.aggregate(block, start, add), lambda b: F.struct(
            b["state"].alias("state"), F.concat(done["out"], F.array(b["out"])).alias("out")))

    start = F.struct(state.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("out"))
    return F.flatten(F.aggregate(blocks(items), start, add_block, lambda done: done["out"]))


def find_all(text: Column, pattern: Column | str) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end, value).

    Offsets count characters from 0, ``end`` exclusive.  The pieces between matches and
    the matches themselves are as long together as the text, so their lengths add up to
    the offsets.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    pieces = F.filter(F.arrays_zip(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"),
        F.transform(F.split(text, pattern, -1), F.length).alias("gap")),
        lambda p: p["value"].isNotNull())

    def place(at: Column, piece: Column) -> tuple[Column, Column]:
        begin = at + piece["gap"]
        end = begin + F.length(piece["value"])
        return end, F.struct(begin.alias("start"), end.alias("end"), piece["value"].alias("value"))

    return scan(pieces, F.lit(0), SPAN, place)


def find_where(present: Column, text: Column, pattern: str) -> Column:
    """As :func:`find_all`, for texts where a cheap test says that a match is possible."""
    return F.when(present, find_all(text, pattern)).otherwise(F.array().cast(NONE))


def replace_spans(text: Column, spans: Column) -> Column:
    """The text with each (start, end, kind) replaced by its kind in brackets.

    Of overlapping spans, the later one covers only what the earlier one left.
    """
    order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def cut(at: Column, span: Column) -> tuple[Column, Column]:
        return F.greatest(at, span["end"]), F.struct(
            at.alias("from"), span["start"].alias("to"), span["kind"].alias("kind"))

    cuts = F.filter(scan(order, F.lit(0), "struct<from:int,to:int,kind:string>", cut),
                    lambda c: c["from"] <= c["to"])

    def rewrite(block: Column) -> Column:
        first = block[0]["from"]
        part = F.substr(text, first + 1, F.element_at(block, -1)["to"] - first)
        return bind(part, lambda p: F.array_join(F.transform(block, lambda c: F.concat(
            F.substr(p, c["from"] - first + 1, c["to"] - c["from"]),
            F.lit("["), c["kind"], F.lit("]"))), ""))

    rest = F.substr(text, F.coalesce(F.array_max(F.transform(spans, lambda s: s["end"])), F.lit(0)) + 1)
    return F.concat(F.array_join(F.transform(blocks(cuts), rewrite), ""), rest)
