"""Data mining: market basket analysis, duplicate account detection and profit anomaly detection."""
