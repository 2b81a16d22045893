"""DataFrame -> DataFrame operators of the end-of-day pipeline."""
