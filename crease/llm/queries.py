"""Corpus jobs over stored tables: each reads ``<data_dir>/<table>.parquet`` whole."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import (
    bpe, licenses, near_duplicates, personal_data, phrase_index, sharding, toxicity, url_filter,
    vector_graphs, vector_search, warc)
from crease.sources.tables import read_table
from crease.sources.workspace import run_folder

#: Verdict, host and path prefix of the rules that decide URLs.
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"),
             ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"),
             ("block", "net", "/fr/")]


def word_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stand in passages of benchmark items, and which items."""
    found = phrase_index.benchmark_overlap(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the text that
    they decode to, so that two tokenizer set-ups can be compared without their output."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(documents, word_tokenizer()).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), "token_ids")
    return bpe.decode(encoded, word_tokenizer()).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and which one stays."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document by a model that never saw the held-out fifth's labels."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.train_on(documents, read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, and every span."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find(documents).select("doc_id", "personal_data")
    base = F.filter("personal_data", lambda s: s["kind"].isin(*personal_data.KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    counts = [F.size(personal_data.of_kind(F.col("personal_data"), k)).cast("long").alias(f"n_{k}")
              for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("personal_data")).alias("spans"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases in each document, where they stand, and all licences it names."""
    text = F.coalesce("text", F.lit(""))
    found = read_table(spark, data_dir, "documents").select(
        "doc_id", text.alias("text"), licenses.count_words(text).alias("n_words"),
        licenses.phrase_places(text).alias("places"),
        licenses.detections(text).alias("notices"))
    starts = F.transform("places", lambda p: p["start"])
    base = F.transform("places", lambda p: p["label"])
    more = F.transform("notices", lambda n: n["label"])
    score = F.array_max(F.transform("notices", lambda n: n["score"]))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        licenses.words_before(F.col("text"), F.array_min(starts)).alias("first_word"),
        licenses.words_before(F.col("text"), F.array_max(starts)).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, more)), ",").alias("labels"),
        F.coalesce(score, F.when(F.size("places") > 0, 0.8), F.lit(0.0)).alias("score"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents, shuffled, into 24 shards and lists what each shard holds."""
    path = sharding.write_shards(read_table(spark, data_dir, "documents"), shards=24)
    text = F.coalesce("text", F.lit(""))
    # Without documents there is no file to take the schema from.
    stored = spark.read.schema("doc_id long, text string, slot long, shard int").parquet(path)
    return stored.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"), "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is accepted, by which rule or else by the URL models."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge(pages, URL_RULES).drop("url")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages and reads the archives back: what each page's record holds."""
    path = run_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each embedding belongs to, and which one stays."""
    return vector_graphs.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    return vector_search.nearest_neighbours(
        read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
