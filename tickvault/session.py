"""Where jobs keep their tables, stages and stream checkpoints.

Everything a job writes lives under the shared folder that the cluster names
in ``spark.checkpoint.dir``; the library never picks a machine-local folder
itself.  Each run gets its own workspace with its own catalog database.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


@dataclass(frozen=True)
class Workspace:
    """A folder and a catalog database that belong to one run of a job."""

    path: str
    database: str

    def sub(self, name: str) -> str:
        return f"{self.path}/{name}"

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"


def new_workspace(spark: SparkSession, job: str) -> Workspace:
    """Create a fresh workspace for one run of ``job`` under the shared root."""
    token = uuid.uuid4().hex[:12]
    path = f"{shared_root(spark)}/tickvault/{job}-{token}"
    database = f"tv_{token}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{path}/warehouse'")
    return Workspace(path, database)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Sub-folder names of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder."""
    return df.checkpoint(eager=True)
