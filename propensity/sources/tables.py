"""Where jobs keep their tables, and how they replace them safely.

* ``shared_root`` is the cluster's shared folder, taken from the session's
  checkpoint directory (``spark.checkpoint.dir``).  Only a local session with
  no such setting gets a private folder of its own.
* ``materialize`` writes a DataFrame as Parquet under that folder and reads it
  back: it cuts lineage, survives lost executors and lets later scans read
  only the columns they need.  ``release`` deletes one such table early.
* ``commit_version`` / ``read_current`` store a table as numbered versions.
  A version counts only once Spark's job commit has written its ``_SUCCESS``
  marker, so a reader never sees a half-written table, and a rerun after a
  stop simply writes the next version.  Each writer's folder has a name of its
  own, so two writers at once leave two whole versions.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid
import weakref

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

_VERSION_PREFIX = "version="
# Folders that ``materialize`` made in this process, and the DataFrames it returned for them.
_scratch: list[str] = []
_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="propensity-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def lasting_root(spark: SparkSession) -> str:
    """The shared folder as configured, the same in every session; ``shared_root`` is new each time."""
    return (spark.conf.get("spark.checkpoint.dir", None) or shared_root(spark)).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared root, unique to this call."""
    return f"{shared_root(spark)}/propensity/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return it read back."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    if not _scratch:
        atexit.register(release_scratch, spark)
    _scratch.append(path)
    df.write.mode("errorifexists").parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    _folders[stored] = path
    return stored


def release(stored: DataFrame) -> None:
    """Delete what ``materialize`` wrote for this DataFrame, once nothing reads it any more."""
    path = _folders.pop(stored, None)
    if path in _scratch:
        _scratch.remove(path)
        fs, p = _fs(stored.sparkSession, path)
        fs.delete(p, True)


def release_scratch(spark: SparkSession) -> None:
    """Delete what ``materialize`` has written in this process; runs by itself when the process ends.

    DataFrames built on it cannot be read afterwards.
    """
    while _scratch:
        path = _scratch.pop()
        try:
            fs, p = _fs(spark, path)
            fs.delete(p, True)
        except (Py4JError, OSError):  # the session's JVM has ended before the process
            return


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, table_path: str) -> list[tuple[int, int, str]]:
    """``(number, time of commit, path)`` of every version, oldest first; the time is -1 if it is not committed."""
    fs, p = _fs(spark, table_path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        number = name.removeprefix(_VERSION_PREFIX).partition("-")[0]
        if status.isDirectory() and name.startswith(_VERSION_PREFIX) and number.isdigit():
            marker = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            committed = fs.getFileStatus(marker).getModificationTime() if fs.exists(marker) else -1
            out.append((int(number), committed, f"{table_path.rstrip('/')}/{name}"))
    return sorted(out)


def committed_versions(spark: SparkSession, table_path: str) -> list[str]:
    """Folders of the table's whole versions, the current one last.

    Old versions stay until whoever owns the table deletes them, since another session may still read one.
    """
    return [path for _, committed, path in _versions(spark, table_path) if committed >= 0]


def current_version_path(spark: SparkSession, table_path: str) -> str | None:
    return next(reversed(committed_versions(spark, table_path)), None)


def commit_version(df: DataFrame, table_path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                   **options) -> str:
    """Write ``df`` as the next version of the table; return the version's path.

    Writers that start from the same version get the same number, and the last of them to finish is current.
    """
    versions = _versions(df.sparkSession, table_path)
    number = versions[-1][0] + 1 if versions else 1
    path = f"{table_path.rstrip('/')}/{_VERSION_PREFIX}{number:08d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists").options(**options).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_current(spark: SparkSession, table_path: str, schema=None, fmt: str = "parquet", **options) -> DataFrame:
    path = current_version_path(spark, table_path)
    if path is None:
        raise FileNotFoundError(f"no committed version of {table_path}")
    reader = spark.read.options(**options).format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def has_current(spark: SparkSession, table_path: str) -> bool:
    return current_version_path(spark, table_path) is not None


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: folders as they are; a single file as a
    glob that matches exactly that file in its folder."""
    if is_directory(spark, path):
        return path
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/[{name[0]}]{name[1:]}"
