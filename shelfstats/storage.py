"""Where jobs write, and how they replace tables without deleting anything.

Jobs that land tables, keep streaming state or write reports write under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), never under a
machine-local temporary folder.  A local session that names no such folder
gets a fresh one; a session on a cluster has to name one.

Nothing the library did not create in the same run is ever removed:

* writers overwrite only folders handed out by ``job_dir`` in this process
  and refuse to write over any other existing path;
* a table that a rerun must *replace* is written as a new version folder
  ``v=<time>-<id>``; readers take the newest version Spark has committed
  (its ``_SUCCESS`` marker exists), so a half-written version is never read
  and older versions stay until an operator's retention removes them.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"
_OWNED: set[str] = set()


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session without one gets a new folder."""
    path = spark.conf.get(_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if master.startswith("local-cluster") or not master.startswith("local"):
            raise ValueError(f"Set {_CONF} to a folder that all machines share: executors cannot read each other's local files.")
        path = tempfile.mkdtemp(prefix="shelfstats-")
        try:
            spark.conf.set(_CONF, path)
        except Exception:
            pass  # a session that rejects core settings at runtime still gets the folder below
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one job under the shared folder.

    Without ``run_id`` every call gets a new folder, which this process owns
    and may overwrite.  A fixed ``run_id`` gives a stable folder, which
    streaming jobs use to resume from their checkpoint.
    """
    path = f"{shared_dir(spark)}/{job}/{run_id or uuid.uuid4().hex}"
    if run_id is None:
        _OWNED.add(path)
    return path


def source_run(base_dir: str) -> str:
    """A run name for jobs over the tables of ``base_dir``: the same folder gives the same name."""
    return hashlib.md5(base_dir.rstrip("/").encode(), usedforsecurity=False).hexdigest()


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once and read back, so every use sees the same rows in the same partitions."""
    path = job_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def owns(path: str) -> bool:
    p = path.rstrip("/")
    return any(p == d or p.startswith(d + "/") for d in _OWNED)


def write_mode(path: str) -> str:
    """``overwrite`` inside folders this run created, otherwise ``errorifexists``."""
    return "overwrite" if owns(path) else "errorifexists"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as Spark's file sources spell it."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def committed_children(spark: SparkSession, root: str, prefix: str, marker: str = "_SUCCESS") -> list[str]:
    """Names of sub-folders of ``root`` starting with ``prefix`` that hold ``marker``, by default Spark's own on commit."""
    fs, base = _fs(spark, root)
    if not fs.exists(base):
        return []
    names = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(status.getPath().suffix(f"/{marker}")):
            names.append(name)
    return sorted(names)


def batch_folders(spark: SparkSession, root: str) -> list[str]:
    """One committed folder per micro-batch below ``root``, oldest batch first."""
    first: dict[str, str] = {}
    for name in committed_children(spark, root, "b="):
        first.setdefault(name.split("-", 1)[0], f"{root}/{name}")
    return list(first.values())


def new_batch(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """Folder for a new attempt at a micro-batch, or None when one is committed; looks at no other batch."""
    fs, attempts = _fs(spark, f"{root}/b={batch_id:012d}-*/_SUCCESS")
    if fs.globStatus(attempts):
        return None
    return f"{root}/b={batch_id:012d}-{uuid.uuid4().hex[:12]}"


def new_version(root: str) -> str:
    """Path of a fresh version folder under ``root``; later versions sort later."""
    return f"{root.rstrip('/')}/v={time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def latest_version(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> str | None:
    names = committed_children(spark, root, "v=", marker)
    return f"{root.rstrip('/')}/{names[-1]}" if names else None
