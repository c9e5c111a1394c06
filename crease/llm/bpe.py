"""Byte-pair encoding of whole texts, and decoding, equal to the tokenizers library's.

The vocabulary is the library's JSON file of a word-level BPE: text is composed
(NFC), lower-cased, cut into letter runs, single digits and symbol runs, and each
of these words is encoded on its own with its last character marked as a word end.

**How words are encoded.**  For every prefix of a word the encoding's last token
is fixed, whatever follows.  So the distinct words of a batch go into a trie, and
a depth-first walk carries one state per node: the last token of the prefix that
the node spells.  A node's token is the one that ends there and may stand beside
the last token of the prefix before it.  Words with a common beginning share its
nodes and so its work, and a word costs time in proportion to its length.  Whether
two tokens may stand side by side follows from the merge list and is remembered.

Each task works on its own documents and keeps the encodings of frequent words in
a table of bounded size; nothing is shuffled or sent to the driver.
"""

from __future__ import annotations

import json
import math
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.words import numbered

_WORD_END = "</w>"
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{L}\p{N}]+")
_SPACES = "\t\n\v\f\r\x85\xa0                　"
_REMEMBERED = 250_000  # chunks of text whose encoding a worker keeps
_NEIGHBOURS = 500_000  # pairs of tokens of which it knows whether they may be neighbours
_SLICE = 1 << 20  # characters or tokens handled at a time


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    names = {b: chr(b) for b in shown} | {b: chr(256 + n) for n, b in enumerate(hidden)}
    return [names[b] for b in range(256)]


class Vocabulary:
    """Tokens, merges and special tokens of one tokenizer file."""

    def __init__(self, definition: dict):
        model = definition["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.tokens = [None] * (1 + max([*self.ids.values(), *self.special.values()]))
        for token, i in [*self.ids.items(), *self.special.items()]:
            self.tokens[i] = token
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.rank = {(self.ids[a], self.ids[b]): r for r, (a, b) in enumerate(merges)}
        self.parts = {self.ids[a + b]: (self.ids[a], self.ids[b]) for a, b in merges}
        self._beside: dict[tuple[int | None, int], bool] = {}
        self._right, self._left = {}, {}
        # A token is usable if its own merges build it before others tear its parts apart.
        usable = {t for t in self.ids.values()
                  if t not in self.parts or self._meeting(*self.parts[t]) == self.parts[t]}
        self.inner = {s: i for s, i in self.ids.items() if i in usable and not s.endswith(_WORD_END)}
        self.final = {s.removesuffix(_WORD_END): i for s, i in self.ids.items()
                      if i in usable and s.endswith(_WORD_END)}
        self.longest = max(map(len, [*self.inner, *self.final]))
        self.characters = _byte_characters()
        self._split = regex.compile("|".join(
            regex.escape(s) for s in sorted(self.special, key=len, reverse=True)) or r"(?!)")
        self.packed = [i.to_bytes(4, "little") for i in range(len(self.tokens))]
        self._known: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that stand at one edge of ``token`` while it is built, each with the
        rank of the merge that takes it up (infinity for the token itself)."""
        table = (self._left, self._right)[side]
        if token not in table:
            parts = self.parts.get(token)
            below = self._edge(parts[side], side) if parts else []
            table[token] = [*below[:-1], *([(parts[side], self.rank[parts])] if parts else []),
                            (token, math.inf)]
        return table[token]

    def _meeting(self, a: int, b: int) -> tuple[int, int] | None:
        """The merge that first joins the end of ``a`` with the start of ``b``, if any."""
        left, right, i, j = self._edge(a, 1), self._edge(b, 0), 0, 0
        while True:
            (x, x_goes), (y, y_goes) = left[i], right[j]
            r = self.rank.get((x, y))
            if r is not None and r < x_goes and r <= y_goes:
                return x, y
            if x_goes == y_goes == math.inf:
                return None
            if x_goes <= y_goes:  # of equal merges the leftmost comes first
                i += 1
            else:
                j += 1

    def _fits(self, before: int | None, token: int) -> bool:
        key = (before, token)
        if (known := self._beside.get(key)) is None:
            if len(self._beside) >= _NEIGHBOURS:
                self._beside.clear()
            known = self._beside[key] = before is None or self._meeting(before, token) is None
        return known

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Encodes distinct words by one depth-first walk over their trie.

        Sorted, the words are the trie's leaves in depth-first order; ``path``
        holds the last tokens along the branch down to the current node, and a
        step to the next word goes back to where the two part.
        """
        out, names, packed, last = {}, self.characters, self.packed, self._last
        spelled = sorted([(w if w.isascii() and w.isprintable() else "".join(
            [names[b] for b in w.encode("utf-8", "replace")]), w) for w in words])
        path: list[int | None] = [None]
        sizes, previous = [0], ""
        for text, word in spelled:
            shared, limit = 0, min(len(path), len(text)) - 1
            while shared < limit and text[shared] == previous[shared]:
                shared += 1
            del path[shared + 1:], sizes[shared + 1:]
            for end in range(shared + 1, len(text)):
                token, size = last(text, end, path, sizes[-1] + 1, self.inner)
                path.append(token)
                sizes.append(size)
            token, size = last(text, len(text), path, sizes[-1] + 1, self.final)
            ids, at = [packed[token]], len(text) - size
            while at:
                ids.append(packed[path[at]])
                at -= sizes[at]
            out[word] = b"".join(ids[::-1])
            previous = text
        return out

    def _last(self, text: str, end: int, path: list, likely: int, tokens: dict[str, int]
              ) -> tuple[int, int]:
        """The last token of ``text[:end]`` and its length.

        Exactly one token ending there fits what stands before it, so the search
        may start with the likeliest: the token one character earlier, extended.
        """
        beside = self._beside
        for size in (likely, *range(1, min(end, self.longest) + 1)):
            token = tokens.get(text[end - size:end])
            if token is not None:
                before = path[end - size]
                fits = beside.get((before, token))
                if fits or fits is None and self._fits(before, token):
                    return token, size
        raise ValueError(f"the vocabulary has no token for {text[end - 1]!r}")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        cut, known = [self._chunks(t) for t in texts], self._known
        fresh = set().union(*cut).difference(known)
        if len(known) + len(fresh) > _REMEMBERED:
            known.clear()
            fresh = set().union(*cut)
        known |= {_alone(s): self.packed[i] for s, i in self.special.items()}
        words = {c: _words(c) for c in fresh.difference(known)}
        known |= self.encode_words({w for ws in words.values() for w in ws}.difference(known))
        known |= {c: b"".join([known[w] for w in ws]) for c, ws in words.items() if ws != [c]}
        return [b"".join([known[c] for c in chunks]) for chunks in cut]

    def _chunks(self, text: str) -> list[str]:
        """The text between white space, normalised; special tokens stand alone."""
        if "<|" not in text or not self._split.search(text):
            return _normal(text).split(" ")
        out, at = [], 0
        for m in self._split.finditer(text):
            out += [*_normal(text[at:m.start()]).split(" "), _alone(m[0])]
            at = m.end()
        return out + _normal(text[at:]).split(" ")


def _alone(special: str) -> str:
    """A key for a special token; other chunks hold no space."""
    return f" {special}"


def _words(chunk: str) -> list[str]:
    if chunk.isalpha():
        return [chunk]
    if chunk[-1:] in (".", ",") and chunk[:-1].isalpha():
        return [chunk[:-1], chunk[-1]]
    return _WORDS.findall(chunk)


def _normal(text: str) -> str:
    text = unicodedata.normalize("NFC", text)
    for space in _SPACES:
        if space in text:
            text = text.replace(space, " ")
    # str.lower() turns a capital sigma at a word's end into another letter.
    return text.replace("Σ", "σ").lower() if "Σ" in text else text.lower()


@cache
def _vocabulary(file_name: str) -> Vocabulary:
    with open(SparkFiles.get(file_name), encoding="utf-8") as f:
        return Vocabulary(json.load(f))


def _share(df: DataFrame, tokenizer_file: str) -> str:
    """Hands the tokenizer file (a few MB) to every executor; returns its name there."""
    df.sparkSession.sparkContext.addFile(tokenizer_file)
    return tokenizer_file.rstrip("/").rsplit("/", 1)[-1]


def encode(df: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids"
           ) -> DataFrame:
    """Replaces column ``text`` by ``ids``: the token ids, packed as little-endian
    unsigned 32-bit integers (binary), the form in which training shards store them.

    Null and empty texts give no ids.  Texts of any length are encoded whole; other
    columns pass through, and one that is called ``ids`` already is replaced.
    """
    name = _share(df, tokenizer_file)
    keep = [c for c in df.columns if c not in (text, ids)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(name)
        for batch in batches:
            column, at = pc.fill_null(batch.column(len(keep)), ""), 0
            sizes = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
            while at < len(column):  # a few hundred texts, or one long one
                done = sizes[at - 1] if at else 0
                to = max(at + 1, int(np.searchsorted(sizes, done + _SLICE, "right")))
                out = vocabulary.encode(column.slice(at, to - at).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*[c.slice(at, to - at) for c in batch.columns[:-1]],
                     pa.array(out, pa.binary())], names=[*keep, ids])
                at = to

    source = df.select(*[F.col(f"`{c}`") for c in keep], F.col(text).cast("string"))
    schema = source.drop(text).withColumn(ids, F.lit(b"")).schema
    return numbered(source).mapInArrow(run, schema)


def decode(df: DataFrame, tokenizer_file: str, ids: str = "token_ids", text: str = "decoded"
           ) -> DataFrame:
    """Replaces column ``ids`` (packed as by :func:`encode`) by the decoded ``text``.

    The vocabulary file names no decoder, so tokens are joined by single spaces as
    they stand in it, word-end marks included.  Null gives an empty text, and ids
    outside the vocabulary are left out.
    """
    name = _share(df, tokenizer_file)
    keep = [c for c in df.columns if c not in (text, ids)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(_vocabulary(name).tokens, pa.string())
        for batch in batches:
            column = pc.fill_null(batch.column(len(keep)), b"")
            ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False)) // 4
            at = 0
            while at < len(column):
                done = int(ends[at - 1]) if at else 0
                to = max(at + 1, int(np.searchsorted(ends, done + _SLICE, "right")))
                joined = _join(column.slice(at, to - at), ends[at:to] - done, tokens)
                yield pa.RecordBatch.from_arrays(
                    [*[c.slice(at, to - at) for c in batch.columns[:-1]], joined],
                    names=[*keep, text])
                at = to

    source = df.select(*[F.col(f"`{c}`") for c in keep], F.col(ids))
    schema = source.drop(ids).withColumn(text, F.lit("")).schema
    return numbered(source).mapInArrow(run, schema)


def _join(packed: pa.Array, ends: np.ndarray, tokens: pa.Array) -> pa.Array:
    ids = np.frombuffer(b"".join(packed.to_pylist()), dtype="<u4")
    known = ids < len(tokens)
    if not known.all():
        ends = np.concatenate([[0], np.cumsum(known)])[ends]
        ids = ids[known]
    lists = pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], ends]), pa.int32()), tokens.take(pa.array(ids)))
    return pc.binary_join(lists, " ")
