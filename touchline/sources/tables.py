"""Access to the stored tables of a data directory, and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.constants import BROADCAST_MAX_ROWS

TABLE_NAMES = (
    "readings",
    "feed_messages",
    "sensors",
    "players",
    "periods",
    "goals",
    "annotation_lines",
    "aliases",
    "detector_logs",
    "shot_messages",
    "shot_annotation_lines",
)


class Tables:
    """Lazily opened Parquet tables ``<data_dir>/<name>.parquet``.

    Dimension tables (rosters, periods, goals, aliases) may hold copies of a row; they
    are deduplicated on read so that joins stay many-to-one.
    """

    _DEDUPED = ("sensors", "players", "periods", "goals", "aliases")

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.data_dir, f"{name}.parquet")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._cache:
            df = self.spark.read.parquet(self.path(name))
            if name in self._DEDUPED:
                df = df.dropDuplicates()
            self._cache[name] = df
        return self._cache[name]


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably holds at most ``max_rows`` rows.

    Larger inputs are returned unchanged, so the planner falls back to a shuffle join
    (split by adaptive execution when a key is skewed).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate tables, stream checkpoints and sink output.

    It lies under the session's ``spark.checkpoint.dir``, which on a cluster must name a
    shared file system.  Only a local session without that setting gets a folder under the
    machine's temporary directory.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        base = jdir.get() if jdir.isDefined() else None
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        base = tempfile.mkdtemp(prefix="touchline-")
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Store ``df`` as a Parquet table in the session's work folder and continue from it.

    Later stages read the stored rows instead of re-running the whole upstream plan, the
    upstream runs exactly once (a reliable RDD checkpoint would compute it twice), and a
    lost executor costs only the tasks after the cut.  The stored table also gives the
    planner real sizes for its join choices.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty if it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


_SHIPPED_CONF = "spark.touchline.pyfiles.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers that run pandas functions.

    On a cluster the package is shipped at submission (``spark-submit --py-files``).  A
    local session gets it zipped once and added with ``addPyFile``.
    """
    if spark.conf.get(_SHIPPED_CONF, "false") == "true":
        return
    if not spark.sparkContext.master.startswith("local"):
        return
    import zipfile

    import touchline

    pkg_dir = os.path.dirname(os.path.abspath(touchline.__file__))
    out_dir = tempfile.mkdtemp(prefix="touchline-pyfiles-")
    archive = os.path.join(out_dir, "touchline.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, "true")
