"""Character models of URLs, against counts in plain Python.  All URLs are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from crease.llm import url_filter

RULES = [("allow", "good.com", "/"), ("block", "bad.net", "/")]


def plain_scores(urls):
    """Scores of distinct (url, verdict) pairs; a decided URL is left out of its own model once."""
    def grams(url):
        text = "\t" * 5 + re.sub("[0-9]", "0", url) + "\n"
        return [(text[end - n:end], text[end]) for end in range(5, len(text)) for n in range(6)]

    counts = {kind: Counter(g for url, verdict in urls if verdict == kind for g in grams(url))
              for kind in ("allow", "block")}
    contexts = {kind: Counter() for kind in counts}
    for kind, seen in counts.items():
        for (context, _), n in seen.items():
            contexts[kind][context] += n

    def likelihood(url, kind, own):
        total, chance = 0.0, 0.0
        for context, char in grams(url):
            before = 1 / 100 if context == "" else chance
            chance = (max(counts[kind][context, char] - own, 0) + 4 * before) / (
                max(contexts[kind][context] - own, 0) + 4)
            if len(context) == 5:
                total += math.log(chance)
        return total

    return {(url, verdict): (likelihood(url, "allow", verdict == "allow")
                             - likelihood(url, "block", verdict == "block")) / (len(url) + 1)
            for url, verdict in urls}


def test_scores_equal_plain_counts(spark):
    draw = random.Random(3)
    words = ["news", "win", "cash", "café", "a", "2024", "?id=7", "日本", "/"]
    urls = [("".join(draw.choices(words, k=draw.randint(0, 6))), draw.choice(["allow", "block", None]))
            for _ in range(200)]
    urls += [("x" * 30_000, None), ("news/1", "allow"), ("news/2", "allow"), ("", None)] + urls[:50]
    found = url_filter.score(spark.createDataFrame(urls, "url string, verdict string")).collect()
    expected = plain_scores(set(urls))
    assert len(found) == len(expected)
    for row in found:
        assert row["score"] == pytest.approx(expected[row["url"], row["verdict"]], abs=1e-9)


@pytest.mark.parametrize("decided, verdict", [
    (["http://good.com/a"], "allow"), (["http://bad.net/a"], "block"), ([], "allow")])
def test_one_kind_of_decided_urls_gives_its_verdict(spark, decided, verdict):
    urls = [(u,) for u in [*decided, "http://else.org/b", None]]
    found = url_filter.judge(spark.createDataFrame(urls, "url string"), RULES).collect()
    assert [r["verdict"] for r in found] == [verdict] * len(urls)


def test_repeated_rows_and_clashing_columns_stay(spark):
    urls = [("http://good.com/a", 1, "x"), ("http://bad.net/b", 2, "y")] + [("http://c.org/a", 3, "z")] * 40
    found = url_filter.judge(spark.createDataFrame(
        urls, "url string, score int, `found.rule` string").selectExpr(
        "*", "score AS id", "'old' AS host", "'old' AS verdict", "url AS page"), RULES)
    assert found.columns == ["url", "score", "found.rule", "id", "page", "host", "path", "rule", "verdict"]
    rows = found.collect()
    assert len(rows) == 42 and {r["host"] for r in rows} == {"good.com", "bad.net", "c.org"}
    assert len({r["verdict"] for r in rows if r["score"] == 3}) == 1
