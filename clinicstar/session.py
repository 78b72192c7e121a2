"""Session settings and the shared work folder.

Jobs that write (table refreshes, snapshots, CSV exports, streams) put their
output under the folder the cluster names in ``spark.checkpoint.dir``, which
every executor can reach.  Only when a session names no such folder, as in a
local test session, is a fresh one made.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

from . import DEFAULT_AS_OF

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Session settings of the jobs: the day that reports look back from, and what the names of lasting databases start with.
REPORTING_DATE_CONF = "clinicstar.reporting.date"
DATABASES_CONF = "clinicstar.databases.prefix"


def build_session(master: str = "local[*]", app_name: str = "clinicstar",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and partition counts from runtime sizes
    and splits skewed join partitions; the Spark UI stays off."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def default_reporting_date() -> str:
    """The reporting date set in the active session, as ``yyyy-mm-dd``."""
    spark = SparkSession.getActiveSession()
    return (spark and spark.conf.get(REPORTING_DATE_CONF, None)) or DEFAULT_AS_OF


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local session without one gets a fresh local folder; a cluster session
    must name a folder every executor can reach, so there it is an error."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="clinicstar-"))
    return sc.getCheckpointDir().rstrip("/")


def run_id() -> str:
    """A sortable identifier for one run of a job."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/clinicstar/{job}/{run_id()}"


def materialize(df, name: str):
    """Write ``df`` as Parquet into a new folder under the shared checkpoint
    folder and return it read back: a cut in the lineage that survives the
    loss of executors, computed once (an RDD checkpoint computes twice unless
    cached) and stored in columnar form, packed tightly to spare the shared disk."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/clinicstar/materialized/{run_id()}-{name}"
    # What was shuffled for the stored rows is not read again, so its files go at once and not at some later collection.
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
    return spark.read.schema(df.schema).parquet(path)
