"""cargobloom: shipment and sales analytics for air-freight order lines on Apache Spark.

Raw workbook lines are validated, coerced and enriched into one normalized
order-line table; every report is a function from DataFrames to a DataFrame,
so Catalyst plans the whole chain from the Parquet scan to the result.
"""

__version__ = "0.1.0"
