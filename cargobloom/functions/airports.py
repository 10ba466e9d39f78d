"""Airport code extraction from free-text destinations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargobloom.functions.text import strip_ws

# First stand-alone run of three ASCII capitals: bounded on each side by the
# text's end or by a character that is not a Unicode letter, digit or underscore.
AIRPORT_CODE_PATTERN = r"(^|[^\p{L}\p{N}_])([A-Z]{3})($|[^\p{L}\p{N}_])"


def normalized_destination(destination: Column) -> Column:
    """Destination with null read as "nan", upper-cased, surrounding white space removed."""
    return strip_ws(F.upper(F.coalesce(destination, F.lit("nan"))))


def airport_code(destination: Column) -> Column:
    """The airport code of a destination; the first three characters when none stands alone.

    "New York JFK" -> NEW, "City (ABC)" -> ABC, "KMIA" -> KMI, null -> NAN.
    """
    s = normalized_destination(destination)
    found = F.regexp_extract(s, AIRPORT_CODE_PATTERN, 2)
    return F.when(found != "", found).otherwise(F.substring(s, 1, 3))


def with_airport_code(df: DataFrame, destination: str = "destination") -> DataFrame:
    """Adds `iata_code` derived from the destination text."""
    return df.withColumn("iata_code", airport_code(F.col(destination)))
