"""Models built on the birth register: imputation, risk scoring, forecasting, anomaly detection and record linkage."""
