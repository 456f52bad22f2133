"""Session-level helpers shared by jobs: scratch folders, stored tables and code sent to tasks."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint directory.

    On a cluster this is ``spark.checkpoint.dir`` (set by whoever runs the
    cluster). Only in local mode it may be unset, as in tests: then a fresh
    folder under the system temporary directory is created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        conf_dir = spark.conf.get("spark.checkpoint.dir", None)
        if conf_dir:
            sc.setCheckpointDir(conf_dir)
        elif not sc.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        else:
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="vitalake-ckpt-"))
        current = sc.getCheckpointDir()
    return current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder path of the shared folder for one run's output."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def _entries(spark: SparkSession, path: str) -> list[str]:
    """Names in the folder ``path``; none if it does not exist."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []


def path_has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds data; what a stopped first write leaves (``_temporary``) is none."""
    return any(name == "_SUCCESS" or name[0] not in "_." for name in _entries(spark, path))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when the last write of the table at ``path`` ended well."""
    return "_SUCCESS" in _entries(spark, path)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` in place of what is there and return what is stored."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_module(module) -> None:
    """Send an executor-side helper module with each task instead of importing it there.

    Executors then need no copy of this package on their Python path.
    """
    from pyspark import cloudpickle

    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
