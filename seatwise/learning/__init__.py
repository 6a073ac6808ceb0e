"""Models trained on warehouse data: propensity, segmentation, lifetime value, forecasting and anomaly detection."""
