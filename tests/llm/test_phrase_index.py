"""Benchmark items that stand in several rows, with texts of different length."""

from __future__ import annotations

import plain

from crease.llm.phrase_index import benchmark_overlap


def test_a_short_phrase_inside_a_long_one_hides_nothing(spark):
    words = [f"w{k}" for k in range(14)]
    items = [(5, " ".join(words[:10])), (5, "w2 w3 w4"), (6, "w12"), (5, "w9 w10")]
    docs = [(1, " ".join(words)), (2, "w3 " + " ".join(words[:11])), (3, "w2 w3")]
    found = benchmark_overlap(spark.createDataFrame(docs, "doc_id long, text string"),
                              spark.createDataFrame(items, "item_id long, text string"))
    expected = {row[0]: row[1:3] for row in plain.contamination(docs, items)}
    assert {r["doc_id"]: (r["n_words"], r["n_hit"]) for r in found.collect()} == expected
    assert expected[1] == (14, 12)
