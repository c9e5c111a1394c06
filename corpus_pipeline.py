"""Cleans a document corpus for language-model training and encodes it.

    python corpus_pipeline.py DATA_DIR

reads ``documents`` (with ``labels`` and ``benchmark``) below DATA_DIR.  Each stage gets
the documents that the stage before it kept, from the Parquet files that it wrote.

Every row is a document of its own, whether or not it has a doc_id or shares it with others:
the first stage numbers the rows, and the next two decide by that number.  Of repeated rows
one stays.  Rows without a text are never duplicates and pass through every stage.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import bpe, near_duplicates, personal_data, phrase_index, toxicity
from crease.llm.queries import word_tokenizer
from crease.sources.tables import read_table
from crease.sources.workspace import run_folder


ROW = "row_id"  # the number of a row, from the first stage until the last that drops rows


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, does not reject,
    with a number for each row."""
    model = toxicity.train_on(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model).withColumn(ROW, F.monotonically_increasing_id())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the least id."""
    groups = near_duplicates.near_duplicate_groups(docs, ROW).join(docs.select(ROW, "doc_id"), ROW)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    first = groups.groupBy("component_id").agg(F.min(order).alias("first"))
    copies = groups.join(first, "component_id").where(F.col(ROW) != F.col(f"first.{ROW}"))
    return _without(docs, copies.select(ROW))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark item."""
    found = phrase_index.benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark"), ROW)
    return _without(docs, found.where("n_hit > 0").select(ROW)).drop(ROW)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Few rows are dropped, so that side of the join is the small one."""
    return docs.join(dropped, ROW, "left_anti").select([F.col(f"`{c}`") for c in docs.columns])


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return personal_data.mask(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with packed token ids (see crease.llm.bpe) in place of their texts."""
    return bpe.encode(docs, word_tokenizer()).withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents below ``sf_dir``; returns the encoded corpus."""
    root, docs = run_folder(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).groupBy("lang").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("n_tokens").alias("tokens")).show()
