"""Warehouse table definitions and storage layer."""
