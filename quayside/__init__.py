"""quayside: file intake, data-quality and curation jobs on Apache Spark.

The library checks delivered files against per-vendor rules, flags or
annotates rows with missing values, disallowed characters, bad dates and
duplicates, and turns valid employee rows into typed, date-partitioned
Parquet. Every job is a composition of DataFrame operations; file I/O sits
at the edges (``quayside.sources`` and ``quayside.sinks``).
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
