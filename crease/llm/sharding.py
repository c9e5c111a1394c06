"""Shuffles a corpus into training shards of equal row counts.

Two passes, as when a corpus does not fit into memory.  The first scatters the records at
random, equal ones too, into buckets small enough for one task, and writes them below the
shared checkpoint folder.  The second shuffles each bucket in
memory (Fisher-Yates, by the built-in array shuffle) and deals its records out to the
shards, going on where the bucket before it stopped, so shard sizes differ by one at most.

Everything is built-in DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.sources.workspace import run_folder

BUCKET_BYTES = 16 << 20  # of one bucket
_ROW_BYTES = 64  # what a record takes besides its text


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0, key: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot``, the place in the shard from 0.

    Columns of these names are replaced.  Equal rows are kept, and a null text or key is
    scattered like any other.  The order depends on ``seed`` and on how ``docs`` is split
    into partitions.
    """
    docs, spark = docs.drop("shard", "slot"), docs.sparkSession
    size = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + _ROW_BYTES)).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    # The salt parts rows that are equal in all else.
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.rand(seed)), F.lit(buckets))
    record = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    path = run_folder(spark, "scattered")
    docs.select(bucket.alias("bucket"), record.alias("record")).write.parquet(
        path, compression="zstd")
    scattered = spark.read.parquet(path)
    # One row for each bucket, so few enough for one task to number.
    sizes = scattered.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    first = sizes.select("bucket", (F.sum("size").over(Window.orderBy("bucket")) - F.col("size"))
                         .alias("first"))
    order = F.shuffle(F.array_sort(F.collect_list("record")), seed)
    dealt = scattered.groupBy("bucket").agg(order.alias("records")).join(first, "bucket").select(
        "first", F.posexplode("records").alias("n", "record"))
    place = F.col("first") + F.col("n")
    return dealt.select("record.*", (place % shards).cast("int").alias("shard"),
                        F.floor(place / shards).cast("long").alias("slot"))


def write_shards(docs: DataFrame, shards: int, seed: int = 0, path: str | None = None) -> str:
    """Writes the shuffled records, one folder for each shard; returns their root folder.

    Rows of a shard stand in the order of ``slot`` within each file.  Without ``path`` the
    shards go below the shared checkpoint folder.
    """
    path = path or run_folder(docs.sparkSession, "shards")
    shuffle_into_shards(docs, shards, seed).write.partitionBy("shard").parquet(path)
    return path
