"""Runnable jobs: each reads a data folder, applies the standard report settings and
returns (or writes) report DataFrames."""
