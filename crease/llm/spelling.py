"""Spelling variants: words that differ by one letter, found with an index of variable grams.

1. Grams of two letters and more are counted over all words.  A longer gram enters the
   dictionary where its beginning is too common to tell words apart, unless it is rare itself.
2. Each word is taken apart into the longest grams of the dictionary, without those that lie
   inside others.
3. For every place where a word may be edited, the dictionary tells which of its grams could
   be lost by it.  What is left at the worst place is what the word has in common with any
   near word.  Its rarest grams, as many as can be lost and one more, thus contain a common one.
4. Words that share such a gram at a fitting place are candidates.  Lists of common grams are
   divided: the letters around the gram hold the edit, so either the first or the second half
   of them is the same as well.
5. Candidates are compared letter by letter.

Words are compared with others as long or one letter longer, with grams of at most half their
length, so that no edit can affect all grams of a word.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.sources.workspace import run_folder

SHORTEST = 7  # letters of a word
TWICE = 2  # occurrences of a word
USUAL = 10  # a form occurs so many times as often as its variant
GRAMS = range(2, 9)
COMMON = 300  # places of a gram, above which longer ones are used and lists divided
RARE = 20_000  # a gram of the dictionary stands once in so many words, at least


def word_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, word) of every run of at least seven Latin letters in every text, with A-Z in
    lower case."""
    find = re.compile(f"[A-Za-zÀ-ÿ]{{{SHORTEST},}}").findall
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                found = [find(text or "") for text in part.column(1).to_pylist()]
                rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows)), pa.array(
                    [w if w.islower() else w.translate(lower) for f in found for w in f],
                    pa.string())], ["doc_id", "word"])

    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {dict(documents.dtypes)['doc_id']}, word string")


class GramDictionary:
    """Grams with the number of places in words where they stand."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        # The length of the shortest gram that goes on after a string, or holds it further on.
        self.begun: dict[str, int] = {}
        self.inside: dict[str, int] = {}
        for gram in sorted(counts, key=len):
            for end in range(2, len(gram)):
                self.begun.setdefault(gram[:end], len(gram))
            for start in range(1, len(gram) - 1):
                for end in range(start + 2, len(gram) + 1):
                    self.inside.setdefault(gram[start:end], len(gram))

    def grams(self, word: str, longest: int) -> list[tuple[int, int]]:
        """(start, end) of the word's grams of at most ``longest`` letters."""
        out, reached = [], 0
        for start in range(len(word) - 1):
            end = min(start + longest, len(word))
            while end > start + 2 and word[start:end] not in self.counts:
                end -= 1
            if end > reached:
                out.append((start, end))
                reached = end
        return out

    def lost(self, word: str, grams: list[tuple[int, int]], longest: int) -> int:
        """How many of the grams one edit can cost at most.

        Grams before the edit stay unless one that starts no later could now go on past them;
        grams after it stay unless a new one could reach over them.
        """
        before, after, size = [], [], len(word)
        starts, ends = zip(*grams)  # both ascend, and so do the limits
        first = last = 0
        for at in range(size + 1):
            while first < at - 1 and self.begun.get(word[first:at], size) > longest:
                first += 1
            before.append(min(bisect_right(ends, at), bisect_left(starts, first)))
            last = max(last, at + 1)
            while last < size and self.inside.get(word[at:last + 1], size) <= longest:
                last += 1
            after.append(len(grams) - max(bisect_left(starts, at), bisect_right(ends, last)))
        return len(grams) - min(min(map(int.__add__, before, after)),
                                min(map(int.__add__, before, after[1:])))

    def signature(self, word: str, longest: int) -> list[tuple[int, int, bool]]:
        """(start, end, common) of the rarest grams, of which a near word has at least one."""
        grams = self.grams(word, longest)
        ranked = sorted((self.counts.get(word[a:b], 0), word[a:b], a, b) for a, b in grams)
        return [(a, b, n > COMMON) for n, _, a, b in ranked[:self.lost(word, grams, longest) + 1]]


def gram_dictionary(words: DataFrame) -> GramDictionary:
    """The dictionary for a table of different words.  Its size doesn't grow with the table:
    a text of n letters has n grams of each length, and each must be in a share of all words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for word in batch.column(0).to_pylist():
                found.update([word[a:a + n] for n in GRAMS for a in range(len(word) - n + 1)])
            if len(found) > 500_000:
                yield pa.RecordBatch.from_pydict({"gram": list(found), "n": list(found.values())})
                found.clear()
        if found:
            yield pa.RecordBatch.from_pydict({"gram": list(found), "n": list(found.values())})

    counts = words.select("word").mapInArrow(count, "gram string, n long").groupBy("gram").agg(
        F.sum("n").alias("n")).where(F.col("n") >= max(2, words.count() // RARE))
    known = dict(map(tuple, counts.collect()))
    return GramDictionary({g: n for g, n in known.items()
                           if len(g) == GRAMS[0] or known[g[:-1]] > COMMON})


def _signatures(words: DataFrame, dictionary: GramDictionary) -> DataFrame:
    """(word, n, size, start, end, common): each word's grams for comparisons with words as long
    or longer (``size`` is its length) and with shorter ones (one less)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 5_000):
                part = batch.slice(at, 5_000)
                found = []
                for k, word in enumerate(part.column(0).to_pylist()):
                    known, size = 0, len(word)
                    for size in range(size, max(size - 2, SHORTEST - 1), -1):
                        if known != (longest := min(size // 2, GRAMS[-1])):
                            known, grams = longest, dictionary.signature(word, longest)
                        found += [(k, size, *gram) for gram in grams]
                if found:
                    rows, *columns = np.array(found, dtype=np.int32).T
                    yield pa.RecordBatch.from_arrays(
                        [*part.take(pa.array(rows)).columns, *map(pa.array, columns[:3]),
                         pa.array(columns[3] > 0)], ["word", "n", "size", "start", "end", "common"])

    return words.select("word", "n").mapInArrow(
        run, "word string, n long, size int, start int, end int, common boolean")


def near_words(words: DataFrame) -> DataFrame:
    """(a, a_n, b, b_n): all pairs of different words (word, n) one edit apart, each once."""
    spark, root = words.sparkSession, run_folder(words.sparkSession, "grams")
    _signatures(words, gram_dictionary(words)).write.parquet(root)
    grams = spark.read.parquet(root)
    length = F.col("end") - F.col("start")
    gram, around = F.substring("word", F.col("start") + 1, length), F.concat(
        F.substring("word", F.lit(1), F.col("start")), F.substring("word", F.col("end") + 1, F.length("word")))
    half = F.floor((F.col("size") - length) / 2).cast("int")
    longer = F.length("word") > F.col("size")
    # In the longer word of a pair, what follows the edit stands one place further on.
    place = F.explode(F.when(longer, F.array(F.col("start"), F.col("start") - 1)).otherwise(
        F.array("start")))
    parts = F.when(F.col("common"), F.array(
        F.concat(F.lit("<"), F.substring("around", F.lit(1), F.col("half"))),
        F.concat(F.lit(">"), F.expr("right(around, size - length - half)")))).otherwise(
        F.array(F.lit("")))
    lists = grams.select("word", "n", "size", "common", longer.alias("longer"), gram.alias("gram"),
                         around.alias("around"), half.alias("half"), length.alias("length"),
                         place.alias("place")).select(
        "word", "n", "longer", "size", "gram", "place", F.explode(parts).alias("part")).select(
        "word", "n", "longer", F.xxhash64("size", "gram", "place", "part").alias("list"))
    others = lists.select("list", F.col("word").alias("b"), F.col("n").alias("b_n"), "longer")
    return lists.where("not longer").select("list", F.col("word").alias("a"), F.col("n").alias("a_n")).join(
        others, "list").where((F.col("longer") | (F.col("a") < F.col("b"))) & (
            F.levenshtein("a", "b", 1) == 1)).select("a", "a_n", "b", "b_n").distinct()


def spelling_variants(occurrences: DataFrame) -> DataFrame:
    """Groups the different words of a table with a row per occurrence (word).

    Returns (word, form, root, n, n_near, form_n) for each word of at least seven letters that
    occurs twice: how often it occurs, how many others are one edit away, and its ``form``: the
    most frequent of these (at equal counts the first in code-point order) if it is ten times as
    frequent.  ``root`` is where forms of forms end, or the word itself.  Null words don't count.
    """
    spark, root = occurrences.sparkSession, run_folder(occurrences.sparkSession, "spelling")
    occurrences.where(F.length("word") >= SHORTEST).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= TWICE).write.parquet(f"{root}/words")
    words = spark.read.parquet(f"{root}/words")
    near_words(words).write.parquet(f"{root}/near")
    pairs = spark.read.parquet(f"{root}/near")
    each = pairs.union(pairs.select("b", "b_n", "a", "a_n"))
    first = F.min(F.struct((-F.col("b_n")).alias("less"), F.col("b").alias("form")))
    best = each.groupBy(F.col("a").alias("word")).agg(F.count(F.lit(1)).alias("n_near"),
                                                      first.alias("f"))
    known = words.join(best, "word", "left")
    usual = -F.col("f.less") >= USUAL * F.col("n")
    known.select("word", F.when(usual, F.col("f.form")).alias("form"), "n",
                 F.coalesce("n_near", F.lit(0)).alias("n_near"),
                 F.when(usual, -F.col("f.less")).alias("form_n")).write.parquet(f"{root}/forms")
    forms = spark.read.parquet(f"{root}/forms")
    # Each round doubles the links that a root is away.  Each form is ten times as frequent as
    # the one before it, so five rounds are enough for any chain.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for turn in range(5):
        roots.write.parquet(f"{root}/roots/{turn}")
        roots = spark.read.parquet(f"{root}/roots/{turn}")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
