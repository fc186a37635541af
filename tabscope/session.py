"""Session helpers: a sensible SparkSession, the output workspace and checkpoints.

Jobs write their side outputs (stored profiles, models, cleaned tables) below
one workspace root.  The root is the session setting ``tabscope.output.dir``
when present, else a folder below ``spark.checkpoint.dir``, which all executors
share; only a local master may fall back to ``spark.sql.warehouse.dir``.  Lineage is cut with reliable checkpoints in the folder named by
``spark.checkpoint.dir``; only when the session has none is one chosen below
the workspace.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "tabscope.output.dir"


def build_session(app_name: str = "tabscope", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured for profiling workloads (AQE on, UTC, Arrow)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        shared = spark.conf.get("spark.checkpoint.dir", None)
        if not shared and not spark.sparkContext.master.startswith("local["):
            raise ValueError(f"on a cluster, set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder")
        root = (shared or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/") + "/tabscope"
    return root.rstrip("/")


def workspace(spark: SparkSession, *parts: str) -> str:
    """Path below this application's own folder of the workspace.

    Each Spark application writes below ``runs/<application id>``, so a job
    only ever replaces outputs written earlier by the same application."""
    return "/".join([_root(spark), "runs", spark.sparkContext.applicationId, *parts])


def stream_workspace(spark: SparkSession, *parts: str) -> str:
    """Stable path for streaming queries: their checkpoints and sinks must be
    found again after a restart, by a new application."""
    return "/".join([_root(spark), "streams", *parts])


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new shared folder for tables that are needed only within the ``with`` block; it goes at the end."""
    folder = workspace(spark, name, uuid.uuid4().hex)
    yield folder
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever file system the path names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = workspace(spark, "_checkpoints")
    sc.setCheckpointDir(path)
    return path


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (survives executor loss) and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def dataset_key(path: str) -> str:
    """Short stable name for an input location, used to keep outputs apart."""
    norm = os.path.normpath(path.replace("file:", ""))
    return os.path.basename(norm) + "-" + hashlib.sha1(norm.encode()).hexdigest()[:10]


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for Python-side file access."""
    return path[5:] if path.startswith("file:") else path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for pandas UDFs).

    The package folder is zipped once per application and added with
    ``addPyFile``, which distributes it through Spark to every executor.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import tempfile
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="tabscope-pkg-")
    archive = os.path.join(out_dir, "tabscope.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
