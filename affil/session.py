"""Session settings the jobs rely on, and where jobs keep intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job needs for correct results or sane plans.  They are SQL
# settings, so they can be applied to a session someone else created.
REQUIRED_CONF = {
    # JSON objects with a repeated key keep the last value instead of failing
    # the whole record.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Defaults of sessions this library creates.  Days are computed from UTC
# instants, so no result depends on the session time zone.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
}

# Settings for throughput at scale: adaptive re-planning, skew splitting for
# hot affiliation strings, Arrow for the Python fingerprint function.
TUNING_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in {**TUNING_CONF, **REQUIRED_CONF}.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "affil",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**SESSION_DEFAULTS, **TUNING_CONF, **REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Jobs never fall back to a machine-local folder: on a cluster that would
    lose data when an executor goes away.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared folder to name; its own
        # scratch folder is as durable as the session itself.
        import tempfile
        root = tempfile.mkdtemp(prefix="affil-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir() or root
    raise RuntimeError(
        "no shared checkpoint folder: set spark.checkpoint.dir on the session")


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None if nothing has been written there yet.

    Any other failure is raised: taking it for an empty table would repeat
    requests or rows that were written before.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table that a job writes to, read by ``schema``; without rows if nothing has been written."""
    if read_if_present(spark, path) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists and holds any file; only its listing is read."""
    try:
        return not (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
                    .select("path").isEmpty())
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one job's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/affil-{name}-{uuid.uuid4().hex[:12]}"


# Largest table, in bytes bounded from a known row count and row width, that
# a job broadcasts to every executor instead of shuffling the other side.
BROADCAST_LIMIT_BYTES = 256 << 20


def broadcast_within_limit(df: DataFrame, size_bytes: int) -> DataFrame:
    """``df`` marked for broadcast when its proven size bound ``size_bytes``
    fits the limit, else unchanged (the join then shuffles both sides)."""
    return F.broadcast(df) if size_bytes <= BROADCAST_LIMIT_BYTES else df
