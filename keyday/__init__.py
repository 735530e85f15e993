"""keyday: daily keyword analytics for short social posts, on Spark.

Collect a keyword-day's posts from an archive, land them in a JSON lake, stage
and load them insert-only into a Parquet star schema with a keyword-day index,
check each load, and report volumes, top posts, countries, sentiment and
histograms, in batch or as a stream.
"""
