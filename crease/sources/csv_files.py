"""Converting headed CSV files of the base tables to Parquet.

``read_csv_table`` binds columns by position under the table's declared schema
and, by default, fails the whole read on a malformed row (Spark's FAILFAST
mode), so a bad file is never half converted.  ``convert_table`` writes the
table as Parquet, replacing earlier output, and counts the rows as they are
written with an observed metric instead of a second pass over the data.
``convert_manifest`` converts every table named in a list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crease.sources.schemas import REQUIRED, struct_type


def read_csv_table(spark: SparkSession, path: str, table: str | StructType,
                   mode: str = "FAILFAST", **options: str) -> DataFrame:
    """A headed CSV file or folder under the declared schema of ``table``, or under ``table``
    itself if it is a schema."""
    schema = table if isinstance(table, StructType) else struct_type(table)
    reader = spark.read.schema(schema).option("header", "true").option("mode", mode)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def missing_required(df: DataFrame, table: str) -> DataFrame:
    """Rows of ``df`` whose required columns hold a null."""
    cond = None
    for c in REQUIRED[table]:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return df.where(cond) if cond is not None else df.limit(0)


def convert_table(spark: SparkSession, source: str, table: str, target: str,
                  check_required: bool = True) -> DataFrame:
    """Writes one CSV table as Parquet at ``target``; returns its one-row audit.

    Audit columns: file_name, source, target, record_count.  With
    ``check_required`` a row missing a required column fails the conversion
    before anything is written.
    """
    rows = read_csv_table(spark, source, table)
    if check_required and missing_required(rows, table).limit(1).count() > 0:
        raise ValueError(f"{table}: a row lacks a required column ({REQUIRED[table]})")
    seen = Observation(f"rows_{table}")
    rows.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(target)
    count = seen.get["n"]
    return spark.createDataFrame(
        [(table, source, target, int(count))],
        "file_name string, source string, target string, record_count long")


def convert_manifest(spark: SparkSession, names: list[str], source_root: str,
                     target_root: str) -> DataFrame:
    """Converts ``<source_root>/<name>.csv`` for every listed table; blank names are skipped."""
    audits = [convert_table(spark, f"{source_root}/{n.strip()}.csv", n.strip(),
                            f"{target_root}/{n.strip()}") for n in names if n.strip()]
    return reduce(DataFrame.unionByName, audits)
