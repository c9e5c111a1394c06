"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from crease.llm import spelling
from crease.llm.spelling import GramDictionary, spelling_variants, word_runs


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and (a[k:] == b[k + 1:] or a[k + 1:] == b[k + 1:] and len(a) == len(b))


def expected(occurrences: list) -> set[tuple]:
    counts = {w: n for w, n in Counter(occurrences).items() if w and len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 10 * counts[word]:
            form[word] = best
    out = set()
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        out.add((word, form.get(word), root, counts[word], len(near[word]), counts.get(form.get(word))))
    return out


def made_up_words(rng: random.Random, count: int) -> list:
    syllables = ["tion", "an", "ble", "é", "ent", "ou", "a", "aa", "th", "er", "ÿ", "in", "ing"]
    stems = ["".join(rng.choices(syllables, k=rng.randrange(2, 7))) for _ in range(count)]
    out = []
    for stem in stems:
        out += [stem] * rng.choice([1, 2, 3, 25, 300])
        for _ in range(3):
            at = rng.randrange(len(stem) + 1)
            out += [stem[:at] + rng.choice(["", "e", "x"]) + stem[at + rng.randrange(2):]] * rng.randrange(1, 25)
    return out


@pytest.mark.parametrize("common, rare", [(1_000, 20_000), (20, 20_000), (3, 200), (0, 50)])
def test_all_near_words_are_found(spark, monkeypatch, common, rare):
    monkeypatch.setattr(spelling, "COMMON", common)
    monkeypatch.setattr(spelling, "RARE", rare)
    words = [*made_up_words(random.Random(common), 250), None, None, "", "a" * 3_000, "a" * 3_000, "a" * 3_001]
    found = spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int"))
    assert set(map(tuple, found.collect())) == expected(words)


def test_an_edit_costs_no_more_grams_than_expected():
    rng = random.Random(2)
    words = sorted({w for w in made_up_words(rng, 300) if len(w) >= 7})
    grams = Counter(w[a:a + n] for w in words for n in range(2, 7) for a in range(len(w) - n + 1))
    dictionary = GramDictionary({g: n for g, n in grams.items() if len(g) == 2 or n > rng.randrange(60)})
    for word in rng.sample(words, 200):
        longest = len(word) // 2
        own = dictionary.grams(word, longest)
        kept = len(own) - dictionary.lost(word, own, longest)
        assert kept >= 1
        for at in range(len(word) + 1):
            for new in (word[:at] + "e" + word[at:], word[:at] + word[at + 1:], word[:at] + "a" + word[at + 1:]):
                other = Counter(new[a:b] for a, b in dictionary.grams(new, longest))
                assert (Counter(word[a:b] for a, b in own) & other).total() >= kept


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Don't ÉCOLIERS-x2ysilvers ordered"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in word_runs(docs).collect()] == [
        (1, "Écoliers"), (1, "ysilvers"), (1, "ordered")]


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []
