"""Incremental ingestion of uploaded workbook lines with Structured Streaming."""
