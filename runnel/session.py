"""Session settings and the shared work folder jobs write their outputs under."""

from __future__ import annotations

import uuid

from pyspark import SparkConf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC wall clock, adaptive execution (coalesces small
# shuffle partitions and splits skewed join partitions at run time), Arrow for the few
# pandas-backed steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # a JSON object may repeat a name; its last value counts
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Arrow batches handed to Python stay below 64 MiB even when rows hold whole files
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    # checkpoint files of iterative jobs are removed once nothing refers to them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "runnel", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the recommended settings, for tests and single-machine runs.

    ``checkpoint_dir`` is the folder for checkpoints and work tables, unless one is configured.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    if checkpoint_dir and not SparkConf().get("spark.checkpoint.dir"):
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Every job that writes intermediate or final tables puts them below this folder, so
    that they survive the loss of an executor and are visible from every node.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext's checkpoint folder at ``spark.checkpoint.dir`` when unset."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))


def new_work_path(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/runnel/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet to a new work folder and read back.

    Cuts the lineage like a checkpoint, survives lost executors, and keeps column pruning
    and size statistics for whatever reads it next.
    """
    spark = df.sparkSession
    path = new_work_path(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_apart(df: DataFrame, accepted: Column, job: str) -> tuple[DataFrame, DataFrame]:
    """(rows where ``accepted`` is true, all other rows) of ``df``, computed in one pass.

    The two kinds are saved in folders of their own, so reading one leaves out the other.
    """
    marked = df.withColumn("_accepted", F.coalesce(accepted, F.lit(False)))
    path = new_work_path(df.sparkSession, job)
    marked.write.partitionBy("_accepted").parquet(path)
    back = df.sparkSession.read.schema(marked.schema).parquet(path)
    return back.where("_accepted").drop("_accepted"), back.where("NOT _accepted").drop("_accepted")
