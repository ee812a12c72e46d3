"""tillflow: incremental retail analytics on Spark.

Raw sale, expense, staff-change and region messages from a broker are landed as
raw tables, parsed, deduplicated and validated into clean and quarantined fact
tables, turned into a type-2 employee dimension, and rolled up into hourly,
daily and weekly revenue, expense and profit tables.  Every step is a function
from DataFrames to DataFrames, so the same code runs in batch backfills and in
Structured Streaming jobs.
"""

__version__ = "0.1.0"
