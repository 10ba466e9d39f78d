"""Spark session and shared-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "cargobloom", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the reports assume: UTC, AQE on, no web UI.

    Shuffle sizing for large inputs: leave `spark.sql.shuffle.partitions` high
    enough for the largest shuffle (about its size / 128 MB; the cluster's
    setting, or pass it here) and let AQE coalesce small partitions to the
    advisory size and split skewed ones (a customer or file holding a large
    share of the lines) in sort-merge joins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (spark.checkpoint.dir).

    Materialized tables, written reports and extracts go below it. Only a
    local-mode session without the setting gets a fresh scratch folder; on a
    cluster the setting is required, since a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    # The configured folder is shared by all applications; the context's own
    # checkpoint directory is a per-application subfolder of it.
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cargobloom-ck-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once as Parquet below the shared checkpoint folder and read it back.

    Used where one intermediate result feeds several outputs, or must not be
    recomputed (a sampled bucket assignment). Unlike an RDD checkpoint it runs
    the plan once, and later reads prune columns and filters. The folder is new
    for every call and belongs to this application.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/cargobloom/work/{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
