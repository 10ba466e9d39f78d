"""Column names and types of the order-line data model."""

from pyspark.sql import types as T

# Columns a workbook header must carry, in the order they are reported when missing.
REQUIRED_COLUMNS = (
    "delivery_year",
    "delivery_week",
    "customer_name",
    "supply_source_name",
    "destination",
    "total_quantity",
    "total_price",
)

# Columns a workbook may carry; when absent or blank they read as the empty string.
OPTIONAL_COLUMNS = (
    "secondary_customer_name",
    "crop_name",
    "variety_name",
    "order_type",
    "product",
)

# Columns added by normalization.
DERIVED_COLUMNS = ("iata_code", "country", "shipment_id")

# The five parts that identify a shipment.
SHIPMENT_KEYS = (
    "customer_name",
    "delivery_year",
    "delivery_week",
    "supply_source_name",
    "iata_code",
)

# Markets left out of commercial reports and alerts unless the caller says otherwise.
DEFAULT_EXCLUDED_MARKETS = ("Netherlands", "Kenya", "Canada")

# Country used for airport codes missing from the airport table, and the fallback flag.
UNKNOWN_COUNTRY = "Unknown"
DEFAULT_FLAG = "\U0001F30D"

LINE_AMOUNT = T.DecimalType(18, 4)
SUM_AMOUNT = T.DecimalType(28, 4)
