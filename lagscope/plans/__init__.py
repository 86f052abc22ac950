"""Named jobs: each reads the raw tables from a data folder and returns a DataFrame.

Every job takes (spark, data_dir) first; data_dir holds binance_ticks.parquet,
kucoin_ticks.parquet and cadence_limits.parquet.  Jobs that produce one of
the analysis tables store it partitioned by event hour under the session's
checkpoint folder (or a TableStore passed in) and return it as read back.
"""
