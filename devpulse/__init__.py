"""devpulse: a PySpark warehouse and analytics library for code-review activity.

Raw pull-request and issue exports (nested records, JSON Lines or JSON array
files) become typed, de-duplicated fact and dimension tables; on top of them
sit the development-activity metrics, data-quality checks, incremental
refreshes and streaming upserts.  Every transformation is a function from
DataFrames to DataFrames built from Spark's own expressions, so Catalyst plans
and distributes the work.
"""

__version__ = "0.1.0"
