"""Readers for landed JSON, CSV and XLSX files and for Parquet extracts of the source systems."""
