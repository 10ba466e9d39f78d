"""Report outputs written as Parquet tables, replaced per scope without deleting files.

Each run writes every output into a new folder `<root>/<output>/scope=<key>/run=<id>`
and then appends one row per output to the run log `<root>/_runs` in a single
write. Readers take, per output and scope, the run committed last, so a
rerun replaces earlier outputs of the same scope, other scopes stay as they
are, and a run that fails before its log write leaves the previous outputs
current. `committed_runs` lists the runs of several such folders in one order.
"""

from __future__ import annotations

import re
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Outputs written at a time. Most are small, so one alone leaves the cluster idle.
PARALLEL_WRITES = 6

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("output", T.StringType()),
    T.StructField("scope", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("committed_at", T.LongType()),
])


def _options(fmt: str) -> dict:
    return {"header": "true"} if fmt == "csv" else {"compression": "zstd"} if fmt == "parquet" else {}


def new_run_id() -> str:
    """A sortable, unique run id."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _folder_name(name: str) -> str:
    """A folder-safe form of an output or scope name: '+' becomes 'p', other unsafe characters '_'."""
    return re.sub(r"[^A-Za-z0-9_.=-]", "_", name.replace("+", "p"))


def output_path(root: str, output: str, scope: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{_folder_name(output)}/scope={_folder_name(scope)}/run={run_id}"


def write_outputs(
    spark: SparkSession, outputs: dict[str, DataFrame], root: str, scope: str, fmt: str = "parquet",
    partition_by: dict[str, list[str]] | None = None, count_rows: bool = True,
) -> DataFrame:
    """Write every output of one run and commit them; returns (output, rows) per output.

    `partition_by` names partition columns per output; each task then writes
    one file per partition value it holds, with no extra shuffle. Row counts
    are read back from the written files.
    """
    run_id = new_run_id()
    partition_by = partition_by or {}

    def write(name: str) -> tuple[str, str, str, int]:
        df, path, parts = outputs[name], output_path(root, name, scope, run_id), partition_by.get(name, [])
        writer = (df.sortWithinPartitions(*parts) if parts else df).write.format(fmt).options(**_options(fmt))
        if parts:
            writer = writer.partitionBy(*parts)
        writer.save(path)
        if not count_rows:
            return name, scope, run_id, -1
        reader = spark.read.format(fmt).options(**_options(fmt))
        return name, scope, run_id, (reader if fmt == "parquet" else reader.schema(df.schema)).load(path).count()

    with ThreadPoolExecutor(PARALLEL_WRITES) as pool:
        log = list(pool.map(write, outputs))
    committed_at = time.time_ns()
    spark.createDataFrame([(*row, committed_at) for row in log], RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{root.rstrip('/')}/_runs"
    )
    return spark.createDataFrame([(n, r) for n, _, _, r in log], "output string, rows bigint")


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _read_log(spark: SparkSession, log: str) -> DataFrame:
    """The rows of a run log. Runs logged without a commit time count from their start, which the run id holds."""
    started = F.substring("run_id", 1, 20).cast("bigint")
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(log).withColumn("committed_at", F.coalesce("committed_at", started))


def committed_runs(spark: SparkSession, roots: dict[str, str]) -> DataFrame:
    """Every committed run below the root of each report set, replaced ones included, in the order of their commits.

    `roots` maps a report set's name to the folder it writes to. A run is current until a later one of the same set and scope is committed.
    There is one row per run; its number counts the runs committed up to it.
    """
    found = spark.createDataFrame([], "report string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RUN_LOG_SCHEMA))
    for report, root in roots.items():
        log = f"{root.rstrip('/')}/_runs"
        if exists(spark, log):
            found = found.unionByName(_read_log(spark, log).withColumn("report", F.lit(report)))
    runs = found.groupBy("report", "scope", "run_id", "committed_at").agg(F.sort_array(F.collect_list(F.struct("output", "rows"))).alias("outputs"))
    commit = F.struct("committed_at", "run_id")
    numbers = runs.select(commit.alias("commit")).join(runs.select(commit.alias("until")), F.col("commit") <= F.col("until"))
    numbers = numbers.groupBy("until").agg(F.count("commit").cast("int").alias("run_no"))
    later = F.lead("run_id").over(Window.partitionBy("report", "scope").orderBy("committed_at", "run_id"))
    return runs.withColumns({"until": commit, "current": later.isNull()}).join(numbers, "until").select(
        "run_no", "report", F.concat_ws(" ", "report", "scope").alias("scope"), "run_id", "outputs", "current"
    )


def current_run(spark: SparkSession, root: str, output: str, scope: str) -> str | None:
    """Run id of the current output of a scope, or None if it was never written."""
    log = f"{root.rstrip('/')}/_runs"
    if not exists(spark, log):
        return None
    runs = _read_log(spark, log).where((F.col("output") == output) & (F.col("scope") == scope))
    return runs.agg(F.max(F.struct("committed_at", "run_id"))["run_id"]).first()[0]


def read_output(spark: SparkSession, root: str, output: str, scope: str, fmt: str = "parquet") -> DataFrame:
    """The current table of an output for a scope."""
    run_id = current_run(spark, root, output, scope)
    if run_id is None:
        raise FileNotFoundError(f"no committed run of {output} for scope {scope}")
    return spark.read.format(fmt).options(**_options(fmt)).load(output_path(root, output, scope, run_id))
