"""Session-level helpers: reading the landed tables and finding shared storage."""

from __future__ import annotations

import hashlib
import os
import shutil
import tempfile
import threading
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from annalist.schemas import SOURCE_SCHEMAS


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed table ``{source_dir}/{name}.parquet`` with its explicit schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs write their intermediate and warehouse tables below it, so that lineage
    is cut on storage every executor can reach.  The setting comes from the
    session; a missing setting is an error, never a silent local fallback.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return folder.rstrip("/")


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared checkpoint folder, private to this application."""
    app = spark.sparkContext.applicationId
    return "/".join([shared_dir(spark), "annalist", app, *parts])


def source_key(source_dir: str) -> str:
    """A short stable name for a source folder, used to separate warehouses."""
    return hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]


def source_state(spark: SparkSession, source_dir: str, names: tuple[str, ...]) -> tuple:
    """Size, number of files and time of change of each source table, from the store's own totals."""
    state = []
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{source_dir.rstrip('/')}/{name}.parquet")
        store = path.getFileSystem(spark._jsc.hadoopConfiguration())
        total = store.getContentSummary(path)
        state.append((total.getLength(), total.getFileCount(), store.getFileStatus(path).getModificationTime()))
    return tuple(state)


def run_time() -> datetime:
    """The run time stamped on staged and rebuilt rows, in UTC to the microsecond."""
    return datetime.now(timezone.utc)


def run_id() -> str:
    """A unique name for one run; later runs sort after earlier ones."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_folder(base: str) -> str:
    """A new folder below ``base`` for one run's output.

    Jobs never replace data they did not write in the same run: each run lands
    in its own folder.
    """
    return f"{base.rstrip('/')}/run={run_id()}"


_PREPARED: set[str] = set()
_PREPARE_LOCK = threading.Lock()


def prepare_local(spark: SparkSession) -> None:
    """Make a local-mode session ready for the jobs; on a cluster, change nothing.

    A local session runs every task on this machine, so a local checkpoint
    folder is shared storage for it: one is set only when the session names
    none.  The package is shipped to the Python workers, which do not see the
    caller's import path.  On a cluster the session must name a shared
    checkpoint folder and the package is shipped with ``--py-files``.
    """
    if not spark.sparkContext.master.startswith("local"):
        return
    app = spark.sparkContext.applicationId
    with _PREPARE_LOCK:
        if app in _PREPARED:
            return
        if not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="annalist-checkpoints-"))
        package = os.path.dirname(os.path.abspath(__file__))
        archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="annalist-package-"), "annalist"),
                                      "zip", os.path.dirname(package), os.path.basename(package))
        spark.sparkContext.addPyFile(archive)
        _PREPARED.add(app)
