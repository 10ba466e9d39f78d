"""Readers and writers: uploaded workbook lines, target documents and table extracts."""
