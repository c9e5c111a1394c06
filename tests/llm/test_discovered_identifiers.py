"""Identifiers that only their labels give away.  All of them are made up for the test."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from crease.llm import personal_data


def spans_and_masked(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [tuple(s) for s in r["personal_data"]] for r in personal_data.find(docs).collect()}
    return found, {r["doc_id"]: r["text"] for r in personal_data.mask(docs).collect()}


def test_a_learnt_label_finds_a_long_identifier_to_its_end(spark):
    key = "k7" * 100
    texts = [f"Contact: name{k}@example.com today" for k in range(6)] + [f"Contact: {key} today", "Other: abc123x"]
    found, masked = spans_and_masked(spark, texts)
    assert found[6] == [(personal_data.DISCOVERED, 9, 209)] and found[7] == []
    assert "k7" not in masked[6] and masked[6].endswith(" today") and masked[7] == texts[7]


def test_labels_after_a_value_and_labels_learnt_from_learnt_values(spark):
    texts = [f"call +1 555 000 10{k}0 (reachable) or write" for k in range(10, 14)]
    texts += [f"see user-{k}x (reachable) here" for k in range(3)]
    texts += [f"Handle: user-{k}x" for k in range(3)] + ["Handle: other-9z", "version 12345 (beta) is out"]
    found, masked = spans_and_masked(spark, texts)
    assert found[4] == [(personal_data.DISCOVERED, 4, 11)]
    assert masked[10] == "Handle: [identifier]"  # trusted for what brackets vouch for
    assert found[11] == []


def test_keys_and_secrets(spark):
    texts = ["use AKIA" + "Q7" * 8 + " for it", 'password = "hunter22x", then', "the word AKIA alone; token: none"]
    found, masked = spans_and_masked(spark, texts)
    assert masked == {0: "use [key] for it", 1: 'password = "[identifier]", then', 2: texts[2]}


def test_many_identifiers_in_one_text(spark):
    text = " ".join(f"a{k}@example.org" for k in range(40_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    started = time.monotonic()
    row = personal_data.mask(docs).select(F.sha2("text", 256).alias("hash"), F.length("text").alias("n")).first()
    assert row["n"] == 40_000 * 8 - 1
    assert time.monotonic() - started < 60
