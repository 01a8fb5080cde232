"""wardscope: cohort analytics over hospital and intensive-care records, on Spark.

Every analysis is a function from DataFrames to a DataFrame built from Spark's
built-in operators, so Catalyst prunes columns, pushes filters into the Parquet
scans and plans the shuffles.  The layers are:

* ``wardscope.sources``   declared table schemas, table loading, CSV extracts
* ``wardscope.functions`` column expressions: durations, ages, intervals, text lists
* ``wardscope.operators`` reusable DataFrame operators: latest-per-key, skew-safe
  joins, exact and approximate five-number summaries, means with a total row
* ``wardscope.plans``     the analyses: admission profiles, vital signs, ICU cohort
  outcomes, care-unit comparisons, audits and report extracts
* ``wardscope.streaming`` incremental loading and streaming versions of the
  vital-sign and unit-time analyses
"""

from wardscope.sources.tables import ClinicalTables

__all__ = ["ClinicalTables"]
