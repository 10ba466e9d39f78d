"""What was known of a delivery week at another time: late and replaced uploads, and orders booked ahead.

Both reports take the normalized lines of all valid uploads with `uploaded_at`, when a line began to count, and
`replaced_at`, when a new upload of the same workbook took its place (null while it counts). So a table as it stood at
any time is a filter, and each report scans the lines once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargobloom.functions.isoweek import iso_week_of, iso_week_start, iso_year_of
from cargobloom.schema import SUM_AMOUNT

YEAR_BACK = 364  # whole weeks, so that a Monday stays one


def _total(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("total_price"))), F.lit(0)).cast(SUM_AMOUNT)


def week_restatement(lines: DataFrame, latest: dt.datetime) -> DataFrame:
    """FOB and lines per delivery week and market, as known when the week ended and as known now.

    `latest` is the time up to which uploads are known; weeks that end later are left out. A week ends on the Monday after
    it, at midnight; an upload of that very instant came too late for it. `unseen` marks markets that
    seemed to have no line that week.
    """
    monday = iso_week_start(F.col("delivery_year"), F.col("delivery_week"))
    end = F.date_add(monday, 7).cast(lines.schema["uploaded_at"].dataType)
    known = F.expr("uploaded_at < week_end and (replaced_at is null or replaced_at >= week_end)")
    marked = lines.withColumn("week_end", end).where(F.col("week_end") <= F.lit(latest)).select(
        "delivery_year", "delivery_week", "country", "total_price", known.alias("then"), F.col("replaced_at").isNull().alias("now")
    )
    return (
        marked.where("then or now").groupBy("delivery_year", "delivery_week", "country")
        .agg(
            F.count_if("then").alias("lines_then"), F.count_if("now").alias("lines_now"),
            _total(F.col("then")).alias("fob_then"), _total(F.col("now")).alias("fob_now"),
        )
        .select("*", (F.col("fob_now") - F.col("fob_then")).cast(SUM_AMOUNT).alias("fob_change"), (F.col("lines_then") == 0).alias("unseen"))
    )


def booking_pace(lines: DataFrame, now: dt.datetime) -> DataFrame:
    """Orders for the weeks after `now` per market, beside what was booked for the same weeks a year (52 weeks) earlier.

    `now` is the time of the last upload. fob_final_year_ago is what the year-ago week came to in the end; pct_change is null without earlier
    bookings. A line can count twice: for its own week, and as last year's figure of the week 52 weeks later.
    """
    then = now - dt.timedelta(days=YEAR_BACK)
    monday = iso_week_start(F.col("delivery_year"), F.col("delivery_week"))
    booked_then = (F.col("uploaded_at") <= F.lit(then)) & (F.col("replaced_at").isNull() | (F.col("replaced_at") > F.lit(then)))
    weeks = F.array(F.struct(monday.alias("monday"), F.lit(False).alias("past")), F.struct(F.date_add(monday, YEAR_BACK).alias("monday"), F.lit(True).alias("past")))
    roles = (
        lines.where(F.col("delivery_year").between(then.year, 9999))  # earlier years can't reach the weeks ahead
        .select("country", "total_price", F.col("replaced_at").isNull().alias("current"), booked_then.alias("booked_then"), F.inline(weeks))
        .where((F.col("monday").cast(lines.schema["uploaded_at"].dataType) > F.lit(now)) & (iso_year_of(F.col("monday")) <= 9999))
    )
    ahead, past = F.expr("not past and current"), F.expr("past and booked_then")
    return (
        roles.groupBy("monday", "country")
        .agg(
            F.max(ahead | past).alias("listed"), _total(ahead).alias("fob_booked"), _total(past).alias("fob_booked_year_ago"),
            _total(F.expr("past and current")).alias("fob_final_year_ago"),
        )
        .where("listed")
        .select(
            iso_year_of(F.col("monday")).cast("int").alias("delivery_year"), iso_week_of(F.col("monday")).cast("int").alias("delivery_week"),
            "country", "fob_booked", "fob_booked_year_ago", "fob_final_year_ago",
            F.expr("double(fob_booked - fob_booked_year_ago) / nullif(double(fob_booked_year_ago), 0) * 100").alias("pct_change"),
        )
    )
