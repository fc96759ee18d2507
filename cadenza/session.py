"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

# Settings the jobs are tuned for; they are applied by :func:`build_session`
# and can be given to any existing session with ``spark.conf.set``.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app_name: str = "cadenza", **conf: str) -> SparkSession:
    """A session with the recommended settings (used by scripts and tests)."""
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false")
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    In local mode, where the setting may be missing, a fresh folder is made
    and registered as the checkpoint folder; on a cluster the setting is
    required, because task-local folders do not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return str(root).rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="cadenza-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/cadenza/{name}-{uuid.uuid4().hex[:12]}"


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table under ``path``, or None if nothing was written there yet.

    Any other failure to read is raised: a table that cannot be read must not
    pass for an empty one, or the next write would replace it.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stored(spark: SparkSession, df, name: str):
    """Write ``df`` once under a fresh shared work folder and read it back.

    Used where one intermediate feeds several branches of a plan (for example
    the current ratings feeding both sides of a balanced self-join and its
    hot-key counts): the rows are computed and shuffled once, and the lineage
    is cut, so a lost executor recomputes from the stored table.
    """
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
