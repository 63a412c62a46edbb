"""Models trained on warehouse data: risk scoring, classification, clustering, recommendations, forecasting, record linkage."""
