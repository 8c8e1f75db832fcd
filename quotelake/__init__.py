"""quotelake: minute price bars of trading pairs on Spark.

Ingest logged quote-service answers into a Parquet lake partitioned by date
and hour, keep one version per bar, load a date-partitioned minute table,
roll bars up into hourly means and answer the dashboard's reporting queries -
as DataFrame, Spark SQL and Structured Streaming jobs.
"""

__version__ = "0.1.0"
