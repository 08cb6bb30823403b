"""Session settings the pipeline relies on, and the shared storage location."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Documents may repeat a member name; the last occurrence must win instead of
# the parse failing.
_REQUIRED = {"spark.sql.variant.allowDuplicateKeys": "true"}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings that document parsing depends on."""
    for key, value in _REQUIRED.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their tables and stream checkpoints below it, so every executor
    sees the same files. Raises when the session names none.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    sc = getattr(spark, "sparkContext", None)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/benchlake/{name}-{uuid.uuid4().hex[:12]}"


def build(app: str = "benchlake", master: str | None = None, **conf: str) -> SparkSession:
    """Create a session with the pipeline's settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        **_REQUIRED,
        **conf,
    }
    for key, value in settings.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def materialize(df, name: str = "stage"):
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    This cuts the lineage like a checkpoint, but the plan runs a single time and
    later readers get column pruning and filter pushdown on the stored table.
    """
    spark = df.sparkSession
    path = new_workspace(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
