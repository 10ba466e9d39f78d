"""Report operators: functions from order-line DataFrames to report DataFrames."""
