"""Corpus jobs on empty tables, on tables with extra columns, and the whole pipeline."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
import numpy as np
import plain
import pytest
from pyspark.sql import functions as F

from crease.llm import (
    bpe, near_duplicates, personal_data, phrase_index, queries, sharding, toxicity, url_filter, warc)

JOBS = [queries.archived_pages, queries.near_duplicate_embeddings, queries.near_duplicate_documents,
        queries.personal_data_spans, queries.license_notices, queries.url_verdicts,
        queries.benchmark_contamination, queries.shuffled_shards, queries.token_digests,
        queries.toxicity_scores, corpus_pipeline.run]


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("empty"))
    for table in ("documents", "embeddings", "pages", "benchmark", "labels"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").limit(0).write.parquet(
            f"{root}/{table}.parquet")
    return root


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_empty_tables_give_empty_results(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


@pytest.fixture
def docs(spark):
    """Made-up documents, with columns that are named like the operators' own."""
    text = "write to ann@example.org about the mit license " + "and so on " * 3000
    return spark.createDataFrame(
        [(1, text, 7, "x", "y"), (1, text, 7, "x", "y"), (2, None, None, None, None),
         (None, "", 0, "", ""), (3, "İ ß 😀 ann@example.org", 1, "a", "b")],
        "doc_id long, text string, shard int, key string, `a.b` string")


def test_extra_columns_and_repeated_rows_stay(docs):
    masked = personal_data.mask(docs)
    assert masked.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in masked.collect()}[3] == "İ ß 😀 [email]"
    assert masked.groupBy("doc_id").count().where("doc_id = 1").first()["count"] == 2
    dealt = sharding.shuffle_into_shards(docs, 2)
    assert dealt.columns == ["doc_id", "text", "key", "a.b", "shard", "slot"]
    assert dealt.count() == 5
    encoded = bpe.encode(docs, queries.word_tokenizer())
    assert encoded.count() == 5 and {"shard", "key", "a.b"} <= set(encoded.columns)
    scored = toxicity.score(docs, toxicity.train(["good day"], np.array([0])))
    assert [round(r["toxicity"], 9) for r in scored.collect()] == [0.0] * 5


def test_phrases_of_short_and_repeated_items(spark):
    docs = [(1, "one two three"), (2, "One, TWO - three four"), (3, None), (4, "two one three")]
    items = [(5, "one two three"), (6, "one two three"), (7, ""), (None, "four")]
    found = phrase_index.benchmark_overlap(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_hit"], r["items"]) for r in found} == {
        1: (3, [5, 6]), 2: (3, [5, 6]), 3: (0, []), 4: (0, [])}


def test_archives_keep_whole_payloads(spark, tmp_path):
    """Line ends and record marks inside a page do not end its record."""
    pages = [(1, "http://a/ b", "\r\n\r\nWARC/1.1\r\n" * 50), (2, None, None), (3, "", "é" * 200_000)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"),
                        str(tmp_path / "archives"))
    found = warc.read_archives(spark, str(tmp_path / "archives")).collect()
    assert {r["page_id"]: r["payload"].decode() for r in found} == {
        page: html or "" for page, _, html in pages}


def test_url_models_tell_unknown_hosts_apart(spark):
    urls = [(f"http://good{n}.com/news/article-{n}",) for n in range(300)]
    urls += [(f"http://casino{n}.net/es/win-cash-{n}",) for n in range(300)]
    urls += [("http://good.org/news/article-7",), ("http://casino.org/es/win-cash-7",), (None,)]
    found = {r["url"]: r["verdict"] for r in url_filter.judge(
        spark.createDataFrame(urls, "url string"), queries.URL_RULES).collect()}
    assert found["http://good.org/news/article-7"] == "allow"
    assert found["http://casino.org/es/win-cash-7"] == "block"


def test_pipeline_keeps_one_clean_document_of_each_group(spark, small_dir):
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, small_dir).collect()}
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").where(
        F.col("doc_id").isNotNull()).collect()}
    assert kept and kept < set(texts)
    groups = plain.near_duplicates([(i, texts[i]) for i in sorted(kept)])
    assert all(row[3] for row in groups)
    items = [tuple(r) for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").select(
        "item_id", "text").collect()]
    assert not any(row[-1] for row in plain.contamination([(i, texts[i]) for i in kept], items))


def test_pipeline_decides_row_by_row(spark, small_dir, tmp_path):
    """Rows without an id, repeated rows and rows that share an id, all made up for the test."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    passage = items.where("size(split(text, ' ')) >= 12").first()["text"]
    a, b, c = (" ".join(f"the {kind} house by the river has {n} windows" for n in range(40))
               for kind in ("old", "green", "quiet"))
    rows = [(None, a, "no id"), (None, a + " today", "no id"), (-5, b, "repeated"), (-5, b, "repeated"),
            (-6, c, "clean"), (-6, passage, "passage"), (None, passage + " indeed", "passage")]
    more = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.unionByName(more, allowMissingColumns=True).write.parquet(f"{tmp_path}/documents.parquet")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.read.parquet(f"{small_dir}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.run(spark, str(tmp_path))
    assert set(kept.columns) == {*docs.columns, "token_ids", "n_tokens"} - {"text"}
    marks = {source for _, _, source in rows}
    assert Counter(r["source"] for r in kept.collect() if r["source"] in marks) == {
        "no id": 1, "repeated": 1, "clean": 1}


def test_near_duplicates_among_many_texts_on_one_template(spark):
    """Each text is linked with one other (0.752) and just not with the rest (0.714)."""
    template, rows = " ".join(f"t{n}" for n in range(104)), []
    for pair in range(300):
        both = " ".join(f"p{pair}w{n}" for n in range(3))
        for end in "ab":
            own = " ".join(f"p{pair}{end}{n}" for n in range(17))
            rows.append((len(rows), f"{template} {both} {own}"))
    found = near_duplicates.near_duplicate_groups(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - i % 2 for i, _ in rows}


def test_texts_with_few_common_shingles_are_not_compared_with_each_other(spark, monkeypatch):
    """All share 70 of their 100 shingles, so none can be linked with another."""
    def compare(members, texts):
        raise AssertionError("texts are compared")

    monkeypatch.setattr(near_duplicates, "_across_groups", compare)
    template = " ".join(f"t{n}" for n in range(74))
    rows = [(i, f"{template} " + " ".join(f"own{i}w{n}" for n in range(30))) for i in range(300)]
    found = near_duplicates.near_duplicate_groups(
        spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("kept").count() == 300


def test_equal_rows_are_scattered(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_BYTES", 2_000)
    rows = [(None, None)] * 300 + [(1, "same text")] * 300 + [(n, f"text {n}") for n in range(2, 302)]
    dealt = sharding.shuffle_into_shards(
        spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    places = {(r["doc_id"], r["slot"] * 4 + r["shard"]) for r in dealt}
    assert {place for _, place in places} == set(range(900))
    for doc in (None, 1):
        own = [place for i, place in places if i == doc]
        assert len(own) == 300 and min(own) < 100 and max(own) >= 800


def test_url_models_read_query_strings(spark):
    urls = [(f"http://site{n}.com/view?story=news-{n}",) for n in range(300)]
    urls += [(f"http://site{n}.net/es/?offer=casino-{n}",) for n in range(300)]
    alike = ["http://page.org/view?story=news-7", "http://page.org/view?offer=casino-7"]
    found = {r["url"]: r["verdict"] for r in url_filter.judge(
        spark.createDataFrame(urls + [(u,) for u in alike], "url string"), queries.URL_RULES).collect()}
    assert [found[u] for u in alike] == ["allow", "block"]
