"""starmart: star-schema warehouse building blocks on Spark DataFrames.

The library turns operational airline tables into calendar and entity
dimensions with stable surrogate keys, resolves facts against them while
reporting rejected rows, applies insert-missing, replace and upsert loads,
checks keys and value limits, and computes summary metrics.  Every operator
is a function from DataFrames to DataFrames so Catalyst can plan it; only
the jobs in ``starmart.plans`` and ``starmart.streaming`` write tables.
"""

__version__ = "0.1.0"
