"""The data files behind stored tables, to tell whether and how a table has changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargobloom.session import materialize
from cargobloom.sources.outputs import exists


def table_files(spark: SparkSession, *tables: str) -> DataFrame:
    """path, length and modified of every data file of the tables (files or folders). The files are listed, not read."""
    files = spark.read.format("binaryFile").load(list(tables))
    return files.select("path", "length", F.col("modificationTime").alias("modified"))


def fingerprint(files: DataFrame) -> str:
    """A value that changes whenever a file comes, goes or is written again."""
    count, mixed = files.agg(F.count("path"), F.bit_xor(F.xxhash64("path", "length", "modified"))).first()
    return f"{count}:{mixed}"


def missing_files(before: DataFrame, now: DataFrame) -> DataFrame:
    """Files of `before` that `now` lacks, or holds in another version."""
    return before.join(now, ["path", "length", "modified"], "left_anti")


def source_version(spark: SparkSession, record: str, files: DataFrame) -> int:
    """Number of the version of a growing table, from 1.

    It stays while files are only added, and rises once a file that was seen under the present number has been rewritten
    or removed. What was seen is kept in the folder `record`, to which each call adds the files that are new.
    """
    if not exists(spark, record):
        files.withColumn("version", F.lit(1)).write.parquet(record)
        return 1
    seen = spark.read.parquet(record)
    version = seen.agg(F.max("version")).first()[0] or 1
    seen = seen.where(F.col("version") == version)
    if not missing_files(seen, files).isEmpty():
        version, seen = version + 1, seen.limit(0)
    new = materialize(missing_files(files, seen), "new-files")
    new.withColumn("version", F.lit(version)).write.mode("append").parquet(record)
    return version
