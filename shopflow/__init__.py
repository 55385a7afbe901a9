"""shopflow: clickstream and ad-click analytics on Spark DataFrames and Structured Streaming.

Batch jobs rank product categories and their busiest sessions, measure page-to-page
conversion and summarise shop visitors and active users. Stream jobs screen abusive
clickers, keep running ad-click totals, rank top ads per area and track click trends.

Layout:
    schemas     declared input and output schemas
    session     session construction and the shared working folder
    sources     readers and writers (Parquet tables, delimited text, catalog, JDBC)
    functions   column expressions (strict time parsing, id lists, click lines, JSON)
    operators   reusable DataFrame operators (top-n per group, session transitions, ...)
    plans       end-to-end batch analyses
    streaming   Structured Streaming jobs and their idempotent stores

Run any job from the command line with ``python -m shopflow JOB DATA_ROOT``.
"""

__version__ = "0.1.0"
