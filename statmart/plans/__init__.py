"""Multi-step jobs: the daily full refresh and its incremental variants."""
