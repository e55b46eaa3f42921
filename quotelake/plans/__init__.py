"""Jobs that write the models and keep them up to date: full builds, incremental refreshes and backfills."""
