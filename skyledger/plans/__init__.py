"""Batch jobs that read, transform and write data, from the extract to the daily refresh."""
