"""The normalized order-line table of a data folder, extended as uploads arrive.

Reports filter on coerced years and weeks. Against the raw text, every such
filter would repeat the coercion; against the stored table, partition pruning
on delivery_year and pushed filters do that work.

Lines are stored per load, for every valid upload, replaced ones included. Their shipment id, the widest column, follows
from others and is added when reading.
Which uploads count is decided when reading, so a re-upload retracts the
earlier copy without rewriting a file, and the table can be read as it stood at
an earlier time. Lines of uploads without a required column go to a quarantine
table instead, as typed.

A load normalizes only what is new:

* if files were only added to the raw table, the lines of those files;
* if files were rewritten or removed, or an upload's header changed, the lines of the uploads
  whose content differs from what is stored, found by a digest of their raw lines.

Below the shared folder a store has `lines` and `quarantine` (a folder for each load), `files` (the raw files that
a load had seen) and `log` (the uploads of each load). The log entry is written last and makes a load count, so one that fails leaves the
table as it was. Loads are numbered, and a second session that writes the same number fails instead of storing
lines twice. Nothing is deleted.
"""

from __future__ import annotations

import hashlib
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cargobloom.session import checkpoint_root, materialize
from cargobloom.sources import order_lines as ol
from cargobloom.sources.files import fingerprint, missing_files, table_files
from cargobloom.sources.outputs import exists, new_run_id
from cargobloom.sources.tables import Tables
from cargobloom.sources.uploads import current_files, upload_periods, validate_upload_headers

INPUT_TABLES = ("order_lines", "upload_files", "airports")
#: Raise this when a rule of the normalization changes what is stored; each store belongs to one version.
RULES_VERSION = 2

#: Years that one task writes at a time; lines of further years are sorted first.
OPEN_YEARS = 8

LOG_SCHEMA = "file_id long, valid boolean, lines long, digest decimal(38,0), replaces boolean, run string, load int"


@dataclass(frozen=True)
class LineStore:
    """The stored lines of one data folder."""

    spark: SparkSession
    root: str
    schema: StructType

    def log(self) -> DataFrame:
        """One row for each upload of each load."""
        return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/log")

    def live(self) -> DataFrame:
        """The log rows that still hold: an upload's last full load and what was added to it since."""
        log = self.log()
        since = log.groupBy("file_id").agg(F.max(F.when(F.col("replaces"), F.col("load"))).alias("since"))
        return log.join(since, "file_id").where("lines > 0 and load >= coalesce(since, 0)").drop("since")

    def lines(self, uploads: DataFrame) -> DataFrame:
        """The stored lines of `uploads` (run, file_id and possibly further columns, which each line then has too)."""
        held = [f for f in self.schema if f.name != "shipment_id"]
        stored = self.spark.read.schema(StructType([*held, StructField("run", StringType())])).parquet(f"{self.root}/lines")
        extra = [c for c in uploads.columns if c not in ("run", "file_id")]
        joined = stored.join(uploads, ["run", "file_id"], "inner" if extra else "left_semi")
        return ol.with_shipment_id(joined).select(*self.schema.fieldNames(), *extra)

    def quarantine(self) -> DataFrame:
        """Raw lines of the uploads without a required column, with the names of the missing columns."""
        held = self.live().where("not valid").select("run", "file_id")
        stored = self.spark.read.parquet(f"{self.root}/quarantine")
        return stored.join(held, ["run", "file_id"], "left_semi").drop("run")


def _digests(raw: DataFrame) -> DataFrame:
    """Number and digest of each upload's raw lines; both add up over parts of an upload."""
    cells = F.xxhash64(*sorted(c for c in raw.columns if c != "file_id")).cast("decimal(20,0)")
    return raw.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"), F.sum(cells).cast("decimal(38,0)").alias("digest"))


def _store(spark: SparkSession, folder: str) -> LineStore:
    """The store of a folder. Lines hold their country, so another airport table means another store."""
    t = Tables(spark, folder)
    codes = t.airports.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("iata_code", "country"))).first()
    columns = t.order_lines.columns
    key = hashlib.sha1(repr((folder.rstrip("/"), RULES_VERSION, tuple(codes), columns)).encode()).hexdigest()
    return LineStore(spark, f"{checkpoint_root(spark)}/cargobloom/lines/{key}", ol.normalized_schema(t.order_lines.schema))


def _write_by_year(lines: DataFrame, path: str) -> None:
    """Write lines by delivery_year, each task its own.

    A task keeps a file open for each year, up to OPEN_YEARS, so lines are neither shuffled nor sorted, which would
    move several times the size of the raw table.
    """
    conf, name = lines.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, OPEN_YEARS)
    try:
        lines.write.option("compression", "zstd").partitionBy("delivery_year").parquet(path)
    finally:
        conf.set(name, before)


def load_new_lines(spark: SparkSession, folder: str) -> LineStore:
    """Bring the store of a folder up to date and return it."""
    t, store = Tables(spark, folder), _store(spark, folder)
    raw, run = t.order_lines, new_run_id()
    files = table_files(spark, f"{folder.rstrip('/')}/order_lines.parquet")
    # Lines may come before the row of their upload; until then the upload counts as valid, and stays out of every result.
    checked = validate_upload_headers(t.upload_files).select("file_id", "valid")
    number, arrived, replaces = 1, raw, False
    if exists(spark, f"{store.root}/log"):
        last = store.log().agg(F.max(F.struct("load", "run")).alias("last")).first().last
        seen = spark.read.parquet(f"{store.root}/files/run={last.run}")
        live, number = store.live(), last.load + 1
        turned = live.join(checked.withColumnRenamed("valid", "now_valid"), "file_id").where("valid != now_valid")
        if missing_files(seen, files).isEmpty() and turned.isEmpty():
            added = [r.path for r in missing_files(files, seen).select("path").collect()]
            if not added:
                return store
            arrived = spark.read.schema(raw.schema).parquet(*added)
        else:
            replaces = True
            before = live.groupBy("file_id").agg(*[F.first(F.col("valid")).alias("was_valid"), F.sum("lines").alias("had"), F.sum("digest").alias("old")])
            now = _digests(raw).join(checked, "file_id", "left").withColumn("valid", F.coalesce("valid", F.lit(True)))
            same = "lines <=> had and digest <=> old and valid <=> was_valid"
            changed = materialize(now.join(before, "file_id", "full").where(f"not ({same})").select(*now.columns), "changed-uploads")
            arrived = raw.join(changed.select("file_id"), "file_id", "left_semi")
    if not replaces:
        changed = _digests(arrived).join(checked, "file_id", "left")
    valid = arrived.join(checked.where("not valid"), "file_id", "left_anti")
    normal = ol.normalize_lines(valid, t.airports).drop("shipment_id")
    invalid = ol.quarantined_lines(arrived, t.upload_files)
    entries = changed.select(
        "file_id", F.coalesce("valid", F.lit(True)).alias("valid"), F.coalesce("lines", F.lit(0)).alias("lines"), "digest",
        F.lit(replaces).alias("replaces"), F.lit(run).alias("run"),
    )
    mark = spark.createDataFrame([(None, None, 0, None, False, run)], LOG_SCHEMA.rsplit(",", 1)[0])  # a load may hold no lines at all
    with ThreadPoolExecutor() as jobs:  # none of these depends on another
        writes = [
            jobs.submit(_write_by_year, normal, f"{store.root}/lines/run={run}"),
            jobs.submit(invalid.write.parquet, f"{store.root}/quarantine/run={run}"),
            jobs.submit(files.write.parquet, f"{store.root}/files/run={run}"),
        ]
        entries = materialize(entries.unionByName(mark), "load-entries")
    for write in writes:
        write.result()
    entries.coalesce(1).write.mode("errorifexists").parquet(f"{store.root}/log/load={number}")
    return store


# (application id, folder) -> fingerprint of the inputs, store, and the uploads that count.
_CURRENT: dict[tuple[str, str], tuple[str, LineStore, DataFrame]] = {}
_LOCK = threading.Lock()


def _current(spark: SparkSession, folder: str) -> tuple[str, LineStore, DataFrame]:
    key = (spark.sparkContext.applicationId, folder.rstrip("/"))
    inputs = fingerprint(table_files(spark, *(f"{key[1]}/{name}.parquet" for name in INPUT_TABLES)))
    with _LOCK:
        if key not in _CURRENT or _CURRENT[key][0] != inputs:
            store = load_new_lines(spark, folder)
            uploads = current_files(Tables(spark, folder).upload_files).select("file_id")
            counting = store.live().where("valid").join(uploads, "file_id", "left_semi").select("run", "file_id").distinct()
            _CURRENT[key] = (inputs, store, materialize(counting, "current-uploads"))
        return _CURRENT[key]


def normalized_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized lines of the current uploads of a folder.

    The inputs are checked on every call, so new uploads show in the same session.
    """
    _, store, uploads = _current(spark, folder)
    return store.lines(uploads)


def lines_with_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized lines of all valid uploads, with the time from which each counted and that of its replacement."""
    _, store, _ = _current(spark, folder)
    periods = upload_periods(Tables(spark, folder).upload_files)
    return store.lines(store.live().where("valid").select("run", "file_id").distinct().join(periods, "file_id"))
