"""boxflow: container-movement analytics on Apache Spark.

Monthly status-log exports of a port operator are turned into a month-partitioned
event fact (one row per container event, classified and weighted in TEU), and the
dashboard and report metrics are answered as DataFrames over that fact.

Sub-packages:
    functions  -- column expressions (cleaning, date parsing, sizes, labels, ids)
    sources    -- readers for export rows and stored event datasets
    operators  -- DataFrame -> DataFrame transformations (identity, facts, metrics)
    plans      -- jobs that write: dataset builds, month imports, publish, reports
    streaming  -- Structured Streaming ingestion of arriving export files
    jobs       -- ready-to-run entry points over a folder of the standard tables
"""

__version__ = "0.1.0"
