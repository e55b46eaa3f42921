"""The four warehouse models: staged profiles, staged prices, the company dimension and the daily fact table."""
