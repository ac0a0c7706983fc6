"""Session helpers: a tuned local/cluster session and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for these workloads; anything the caller already set wins.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Start wide and let adaptive execution merge small partitions: a shuffle
    # can only be coalesced after the fact, not split (skew joins aside).
    "spark.sql.shuffle.partitions": "4096",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "fuelgrid",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the UI off.

    Scan splits and post-shuffle partitions target 256 MB, so a large input
    gives fewer, fuller tasks; shuffles start at 4096 partitions (about 1 TB
    of shuffle data at the target size, more is set through ``conf``) and
    adaptive execution merges small ones and splits skewed joins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _context(spark: SparkSession):
    """The session's SparkContext, or None for a Spark Connect session, which has none."""
    try:
        return spark.sparkContext
    except Exception:  # Spark Connect raises instead of returning a context
        return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and scratch output.

    ``spark.checkpoint.dir`` when the session names one (or a checkpoint
    folder was set on the context); otherwise a folder below the session's
    warehouse directory, which a cluster keeps on shared storage.  Files
    written here survive the loss of any executor.
    """
    context = _context(spark)
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base and context is not None:
        base = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base:
        base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_fuelgrid_work"
    return base.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path below the shared folder for one job's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared folder and read it back, so that later steps never recompute it."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder on any file system; only for folders that the caller made itself in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the shared folder.

    A Spark Connect server keeps its own checkpoint folder, so there is
    nothing to set there.
    """
    context = _context(spark)
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(spark))


def numbered_folders(spark: SparkSession, path: str) -> tuple[list[str], str]:
    """(completely written folders, the next free one) among ``path/run=<number>``, in order of their numbers.

    A write marks its folder as complete at its very end, so readers see all of it or nothing.
    """
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    names = sorted(s.getPath().getName() for s in files.listStatus(root)) if files.exists(root) else []
    names = [n for n in names if n.startswith("run=")]
    done = [f"{path}/{n}" for n in names if files.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{n}/_SUCCESS"))]
    return done, f"{path}/run={int(names[-1][4:]) + 1 if names else 0:09d}"
