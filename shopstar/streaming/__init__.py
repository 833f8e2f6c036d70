"""Structured Streaming jobs: continuous staging, daily KPIs, a watermarked
daily order count and CSV file ingestion.  Each keeps its state in Parquet
beside a Spark checkpoint so that a stopped query resumes without loss or
duplicates."""
