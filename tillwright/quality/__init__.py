"""Data quality rules that gate each table, and audits that explain rule failures and quarantined rows."""
