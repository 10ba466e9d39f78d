"""One customer behind several spellings: a directory of names, customers who stayed away, and retention by cohort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargobloom.functions.isoweek import iso_week_start, iso_year_of, monday_of
from cargobloom.functions.text import WHITESPACE_CLASS, strip_ws

#: Weeks of a retention period.
PERIOD_WEEKS = 13


def clean_name(name: Column) -> Column:
    """The name without surrounding white space, each inner run of it made one space."""
    return F.regexp_replace(strip_ws(name), f"{WHITESPACE_CLASS}+", " ")


def customer_directory(lines: DataFrame) -> DataFrame:
    """Every spelling of a customer name with the customer it stands for, its lines and FOB.

    Names that differ only in letter case and white space are one customer, called by the clean form with the most lines
    (of several such forms, the first by code point). Blank names aren't listed. Lines are summed per name before names are
    compared, so the windows hold one row per spelling.
    """
    names = (
        lines.groupBy("customer_name").agg(F.count(F.lit(1)).alias("lines"), F.sum("total_price").alias("fob"))
        .withColumn("_form", clean_name(F.col("customer_name"))).where("_form <> ''")
        .withColumn("_key", F.lower("_form"))
    )
    same = Window.partitionBy("_key")
    main_first = same.orderBy(F.desc("_form_lines"), "_form").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return names.withColumn("_form_lines", F.sum("lines").over(Window.partitionBy("_key", "_form"))).select(
        "customer_name", F.first("_form").over(main_first).alias("customer"),
        F.count(F.lit(1)).over(same).alias("spellings"), "lines", "fob",
    )


def customer_weeks(lines: DataFrame) -> DataFrame:
    """FOB per customer of the directory and delivery week (`monday`), for weeks that exist."""
    weekly = (
        lines.withColumn("monday", iso_week_start(F.col("delivery_year"), F.col("delivery_week"))).where("monday is not null")
        .groupBy("customer_name", "monday").agg(F.sum("total_price").alias("fob"))
    )
    customers = customer_directory(lines).select("customer_name", "customer")
    return weekly.join(customers, "customer_name").groupBy("customer", "monday").agg(F.sum("fob").cast("decimal(28,4)").alias("fob"))


def _weeks_between(later: Column, earlier: Column) -> Column:
    return (F.datediff(later, earlier) / 7).cast("int")


def lapsed_customers(lines: DataFrame, year: int, week: int) -> DataFrame:
    """Customers who by the as-of week have stayed away longer than between any two of their order weeks.

    Only customers with at least two order weeks, and with no order after the as-of week, can lapse.
    """
    of_customer = Window.partitionBy("customer")
    stamped = customer_weeks(lines).select(
        "customer", "monday", "fob", F.max("monday").over(of_customer).alias("last"),
        _weeks_between(F.col("monday"), F.lag("monday").over(of_customer.orderBy("monday"))).alias("gap"),
    )
    found = stamped.groupBy("customer", "last").agg(
        F.count(F.lit(1)).alias("order_weeks"), F.max("gap").alias("longest_gap"),
        F.sum(F.when(_weeks_between(F.col("last"), F.col("monday")) < 52, F.col("fob"))).cast("decimal(28,4)").alias("fob_last_52"),
    ).withColumn("weeks_since_last", _weeks_between(F.lit(monday_of(year, week)), F.col("last")))
    return found.where("order_weeks > 1 and weeks_since_last > longest_gap").select(
        "customer", "order_weeks", iso_year_of(F.col("last")).cast("int").alias("last_year"), F.weekofyear("last").alias("last_week"),
        "weeks_since_last", "longest_gap", "fob_last_52",
    )


def customer_retention(lines: DataFrame, year: int, week: int) -> DataFrame:
    """How many of the customers won in a year still order, per 13 weeks counted from each one's first order week.

    A period counts once it is over for a customer; `customers` are those for whom it is. Customers are summed per
    first week and period, so what is expanded to periods without orders grows with the calendar only.
    """
    until = F.lit(monday_of(year, week))
    first = F.min("monday").over(Window.partitionBy("customer"))
    weeks = customer_weeks(lines).where(F.col("monday") <= until).withColumn("first", first)
    active = (
        weeks.withColumn("period", F.floor(_weeks_between(F.col("monday"), F.col("first")) / PERIOD_WEEKS).cast("int"))
        .groupBy("customer", "first", "period").agg(F.sum("fob").alias("fob"))
        .groupBy("first", "period").agg(F.count(F.lit(1)).alias("active"), F.sum("fob").alias("fob"))
    )
    over = F.floor((_weeks_between(until, F.col("first")) + 1) / PERIOD_WEEKS).cast("int")
    won = active.where("period = 0").select("first", F.col("active").alias("customers"), over.alias("over")).where("over > 0")
    periods = won.select("first", "customers", F.explode(F.sequence(F.lit(0), F.col("over") - 1)).alias("period"))
    return (
        periods.join(active, ["first", "period"], "left")
        .groupBy(iso_year_of(F.col("first")).cast("int").alias("cohort"), "period")
        .agg(F.sum("customers").alias("customers"), F.coalesce(F.sum("active"), F.lit(0)).alias("active"),
             F.coalesce(F.sum("fob"), F.lit(0)).cast("decimal(28,4)").alias("fob"))
        .select("cohort", "period", "customers", "active", (F.col("active") / F.col("customers") * 100).alias("retention_pct"), "fob")
    )
