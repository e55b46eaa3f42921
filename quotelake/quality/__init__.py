"""Data quality checks and audits for the models, their source payloads and the vendor feed."""
