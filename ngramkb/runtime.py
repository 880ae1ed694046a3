"""Session-level helpers: where jobs write, how small tables are broadcast, and
how intermediates are kept without passing them through the driver.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Classes, offsets and other bounded side tables are broadcast only up to this
# many rows; beyond it the join falls back to a salted shuffle join.
BROADCAST_ROW_LIMIT = 2_000_000

# Round-robin slices per core when a small scan is spread out.
SPREAD_SLICES_PER_CORE = 2

# Spark then removes a query's shuffle files when the query ends, not when its driver next collects garbage.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediates and job outputs.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh temporary folder of its own, which is
    then also made its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="ngramkb-")
        sc.setCheckpointDir(_LOCAL_ROOTS[app])
    return _LOCAL_ROOTS[app]


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder name under the work root that no earlier run has used."""
    return f"{work_root(spark)}/ngramkb-runs/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{work_root(spark)}/checkpoints")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` once into the shared checkpoint folder and cut its lineage.

    The rows are persisted while they are written, so the plan runs once even
    though the checkpoint is written by a separate pass.
    """
    ensure_checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out


def bounded_broadcast(small: DataFrame, rows: int | None = None,
                      limit: int | None = None) -> DataFrame | None:
    """``F.broadcast(small)`` when it has at most ``limit`` rows, else ``None``.

    ``small`` should already be materialized (for example by
    :func:`reliable_checkpoint`), so counting it is cheap. The limit defaults
    to :data:`BROADCAST_ROW_LIMIT`.
    """
    n = small.count() if rows is None else rows
    return F.broadcast(small) if n <= (BROADCAST_ROW_LIMIT if limit is None else limit) else None


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan has too few tasks.

    A table stored as one large row group is read by a single task; text-heavy
    steps after it (tokenizing, exploding) would then run on one core. Scans
    that already have enough tasks are returned unchanged, so large inputs pay
    no extra shuffle.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= (min_partitions or cores):
        return df
    # Several slices per core, so a few very long texts do not hold up one task.
    return df.repartition(max(min_partitions or 0, SPREAD_SLICES_PER_CORE * cores))


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` (which must not exist) and read it back.

    Used to cut lineage: later steps read the committed table from shared
    storage, so losing an executor never replays the steps before it. What was
    shuffled for the table is removed once it is written, so a job of many
    steps takes the disk space of one step and of its tables.
    """
    conf = df.sparkSession.conf
    before = conf.get(_SHUFFLE_CLEANUP, "false")
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        conf.set(_SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.parquet(path)
