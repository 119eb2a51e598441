"""Where the library keeps its tables, and small file-system helpers.

Tables live under a root folder. Jobs that are not given one use a fresh folder inside
the session's checkpoint directory (`spark.checkpoint.dir`), which a cluster points at
shared storage; only when the session has none does the library create a local one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a new local folder only when it is unset and all runs on one machine."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = configured or tempfile.mkdtemp(prefix="marketlens-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_root(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run's tables inside the checkpoint directory."""
    return f"{checkpoint_dir(spark).rstrip('/')}/marketlens/{label}-{uuid.uuid4().hex[:12]}"


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet at `path` with `schema`, or an empty DataFrame when nothing was written there."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolves the path now
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under `path`; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def mark(spark: SparkSession, path: str) -> None:
    """Creates an empty file, whose name says it all. Readers of tables skip names that start with an underscore."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def marks(spark: SparkSession, folder: str, prefix: str) -> dict[str, str]:
    """Names of the files that start with `prefix`, by the name of the folder under `folder` that holds them."""
    fs, p = _fs(spark, f"{folder}/*/{prefix}*")
    found = [status.getPath() for status in fs.globStatus(p) or []]
    return {path.getParent().getName(): path.getName() for path in found}


def remove(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller has written itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
