"""Models trained on warehouse data to impute missing values and detect anomalies that rule-based checks miss."""
