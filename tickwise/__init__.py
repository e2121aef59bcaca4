"""tickwise: risk and return analytics for asset price series on Apache Spark.

The package turns landed provider responses and an append-only history log
into a de-duplicated current history, per-series metrics (returns, rolling
volatility, moving averages, wealth and drawdown), snapshots, dashboard
datasets and risk reports. Every operator is a DataFrame-to-DataFrame
function built from Spark SQL expressions, so Catalyst plans the whole job.

Sub-packages:
    sources    readers for the landing tables and provider payloads, and sinks
    functions  column expressions (time, cleaning, rounding, statistics)
    operators  the DataFrame operators
    plans      jobs that read the tables and compose operators into queries
    streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
