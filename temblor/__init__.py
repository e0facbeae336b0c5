"""temblor: earthquake-feed ETL and analytics as Spark jobs.

Feed snapshots are archived and flattened into messages, messages are
validated into a Parquet lake, the lake is deduplicated into a serving
table with one row per event, and queries answer the latest, recent and
strongest events, summary statistics, audits and seismology analytics.
"""

__version__ = "0.1.0"
