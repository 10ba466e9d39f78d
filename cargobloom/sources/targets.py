"""Growth targets: the stored table built from the log of saved documents, and saving a year.

Each save holds one year's whole set as a JSON object from country to percent.
The latest usable save of a year replaces all earlier saves of that year.
"""

from __future__ import annotations

import json
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargobloom.functions.text import numeric_text
from cargobloom.sources.outputs import exists

# The range the target form accepts, in percent.
TARGET_MIN_PCT, TARGET_MAX_PCT = -100.0, 500.0

TARGET_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("target_pct", T.DoubleType()),
])


def load_targets(target_saves: DataFrame) -> DataFrame:
    """Current stored targets: (year, country, target_pct, save_id).

    A save is usable when its body parses as a JSON object. Per year the
    latest usable save wins (ties: larger save_id). Values that are numbers,
    or text reading as a number, become doubles; anything else is 0. When a
    key repeats inside one body, the last occurrence wins.
    """
    # from_json stops after the first value; a list around the body shows whether it is just one, in standard JSON.
    whole = F.from_json(F.concat(F.lit("["), "targets", F.lit(',"end"]')), "array<string>", {"allowSingleQuotes": "false"})
    parsed = target_saves.where((F.size(whole) == 2) & (F.get(whole, F.lit(1)) == "end")).select(
        "save_id", "saved_at", "year", F.from_json("targets", "map<string,string>").alias("doc")
    ).where(F.col("doc").isNotNull())
    latest = parsed.groupBy("year").agg(
        F.max_by(F.struct("save_id", "doc"), F.struct("saved_at", "save_id")).alias("save")
    )
    entries = latest.select(
        "year", F.col("save.save_id").alias("save_id"), F.posexplode("save.doc").alias("pos", "country", "value")
    )
    last = entries.groupBy("year", "country").agg(
        F.max_by("value", "pos").alias("value"), F.first("save_id").alias("save_id")
    )
    return last.select(
        F.col("year").cast("int"),
        "country",
        F.coalesce(numeric_text(F.col("value")).try_cast("double"), F.lit(0.0)).alias("target_pct"),
        "save_id",
    )


def invalid_targets(pairs: Iterable[tuple[str, float]]) -> list[str]:
    """Countries that make a target set invalid: out of range, null or repeated."""
    seen, bad = set(), []
    for country, pct in pairs:
        if country is None:
            bad.append("<null>")
            continue
        if pct is None or not (TARGET_MIN_PCT <= float(pct) <= TARGET_MAX_PCT) or country in seen:
            bad.append(country)
        seen.add(country)
    return bad


def with_own_saves(log: DataFrame, path: str) -> DataFrame:
    """A log of saves together with those kept at `path`, if any were made."""
    spark = log.sparkSession
    return log.unionByName(spark.read.schema(log.schema).parquet(path)) if exists(spark, path) else log


def save_targets(
    spark: SparkSession, path: str, year: int, pairs: list[tuple[str, float]], saved_by: str = "cargobloom",
    log: DataFrame | None = None,
) -> None:
    """Store one year's complete set of targets by appending a save to those at `path`.

    The set is validated first (every value within -100..500, countries present
    and distinct); an invalid set raises ValueError naming the offending
    countries and nothing is written. Zeros are stored like any other value.
    `log` holds saves made elsewhere that the new one has to follow. It gets the next save_id and a saved_at after every
    earlier save, so load_targets over all of them makes it replace that year and leaves the other years as
    they were. No earlier save is rewritten.
    """
    bad = invalid_targets(pairs)
    if bad:
        raise ValueError(f"invalid targets for {year}: {', '.join(bad)}")
    body = json.dumps({c: float(p) for c, p in pairs}, ensure_ascii=False)
    log = spark.read.parquet(path) if log is None else with_own_saves(log, path)
    time = log.schema["saved_at"].dataType
    new = log.agg(
        (F.coalesce(F.max("save_id"), F.lit(0)) + 1).cast("bigint").alias("save_id"),
        F.greatest(F.current_timestamp().cast(time), F.max("saved_at") + F.expr("INTERVAL 1 MICROSECOND")).alias("saved_at"),
        F.lit(saved_by).alias("saved_by"),
        F.lit(int(year)).cast("int").alias("year"),
        F.lit(body).alias("targets"),
    ).select(*log.columns)
    rows = new.collect()
    spark.createDataFrame(rows, log.schema).write.mode("append").parquet(path)
