"""triptych: batch and streaming analytics on Spark for three workloads.

* term ranking and inverted indexes over an encyclopedia dump (``operators.terms``),
* question/answer threads and k-means clustering by tag and best answer score
  (``operators.threads``, ``operators.clustering``),
* an activity-time survey rolled up into daily hours per demographic group
  (``operators.survey``).

Every operator is a function from DataFrames to DataFrames built from Spark's own
expressions, so Catalyst plans it and it runs the same on one machine or a cluster.
``plans`` holds the table-level jobs, ``sources`` the parsers and table writers and
``streaming`` the incremental versions.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
