"""Stream sources and serving tables shared by the streaming jobs.

A serving table is a folder of versions, ``<root>/batch_id=<n>``, one per
micro-batch that changed it.  A micro-batch writes its version with overwrite,
so a micro-batch replayed after a failure rewrites the same version and nothing
is counted twice; readers take the highest version.  Versions are only ever
added, never edited in place.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION = re.compile(r"batch_id=(\d+)")
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, folder: str, file_glob: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files matching ``file_glob`` in ``folder`` as a stream, oldest file first.

    What matches may also be a folder, whose files are then streamed.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Braces make a pattern of any name; Spark takes a path that isn't one to be a folder.
    return reader.parquet(f"{folder.rstrip('/')}/{{{file_glob}}}")


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    """Writes ``df`` as version ``batch_id`` of the serving table at ``root``."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """Highest version under ``root`` (below ``before`` if given), or None."""
    try:
        files = spark.read.parquet(root).inputFiles()
    except Exception:
        return None
    versions = [int(m.group(1)) for f in files if (m := _VERSION.search(f))]
    if before is not None:
        versions = [v for v in versions if v < before]
    return max(versions) if versions else None


def read_latest(spark: SparkSession, root: str, schema: StructType | str,
                before: int | None = None) -> DataFrame:
    """The newest version of the serving table (empty before the first version)."""
    v = latest_version(spark, root, before)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/batch_id={v}")


def upsert(spark: SparkSession, changed: DataFrame, root: str, keys: list[str],
           batch_id: int) -> None:
    """New version = previous version without the changed keys, plus the changed rows.

    The previous version is the newest one below ``batch_id``, so a replayed
    micro-batch produces the same version again.
    """
    previous = read_latest(spark, root, changed.schema, before=batch_id)
    cond: Column | None = None
    for k in keys:
        c = previous[k].eqNullSafe(changed[k])
        cond = c if cond is None else cond & c
    kept = previous.join(changed, cond, "left_anti")
    write_version(kept.unionByName(changed), root, batch_id)


def drive(query_writer, checkpoint: str) -> None:
    """Runs a stream over everything available now, then stops (a catch-up run).

    State is kept in RocksDB, so that it may outgrow the executors' memory.
    """
    spark = SparkSession.active()
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(_STATE_STORE, before)
    q.awaitTermination()


def long_cols(*names: str) -> list[Column]:
    return [F.col(n).cast("long").alias(n) for n in names]
