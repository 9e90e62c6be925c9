"""kpiloom: business-metrics jobs on Spark.

Given fact tables with a date column and a catalog of metric definitions (SQL
aggregate strings), kpiloom validates the definitions, evaluates every metric per
period and dimension in one grouped scan, compares periods, analyses trends and
seasonality, merges results across sources, forecasts each series and turns the
results into chart specifications and narrative feed tables.

Every operator is a plain ``DataFrame -> DataFrame`` function; the jobs in
``kpiloom.plans`` bind them to a folder of Parquet tables.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "tables"]
