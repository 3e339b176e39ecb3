"""Statistical models of calls: prediction, adjusted rates, forecasting and anomaly detection."""
