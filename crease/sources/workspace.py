"""Where jobs write: the cluster's shared checkpoint folder.

Jobs that publish tables, stage intermediates or keep streaming checkpoints
write below the folder named by ``spark.checkpoint.dir``, which on a cluster is
shared storage every executor can reach.  Only a local session (tests,
laptops) with no such setting gets a fresh temporary folder, which is then also
registered as the session's checkpoint directory.

Jobs of many steps keep their intermediate tables in a :class:`Workspace`, which removes
what later steps have replaced, so that disk use doesn't grow with the number of steps.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs; see the module docstring."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage")
    local = tempfile.mkdtemp(prefix="crease-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run of a job, below :func:`shared_root`."""
    return f"{shared_root(spark)}/crease-runs/{label}-{uuid.uuid4().hex[:12]}"


class Workspace:
    """Intermediate tables of one run, each written once and read back."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self._root, self._tables = spark, run_folder(spark, label), {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Writes ``df`` as a new table and returns a read of it.

        Shuffle files go as soon as the table stands: nothing reads them any more, but Spark
        would keep them until the driver next collects garbage.
        """
        if name in self._tables:
            raise ValueError(f"table {name} was written before")
        path, before = f"{self._root}/{name}", self.spark.conf.get(_REMOVE_SHUFFLES, "false")
        self._tables[name] = path
        self.spark.conf.set(_REMOVE_SHUFFLES, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(_REMOVE_SHUFFLES, before)
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, *names: str) -> DataFrame:
        """The rows of several tables with the same columns."""
        return self.spark.read.parquet(*(self._tables[name] for name in names))

    def remove(self, *names: str) -> None:
        """Removes tables that this workspace wrote; frames that read them are void."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._tables.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def unique_name(label: str) -> str:
    """A catalog-safe unique name, for namespaces of one run."""
    return f"{label}_{uuid.uuid4().hex[:10]}"
