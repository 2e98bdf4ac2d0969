"""lexicount: term-frequency analysis of large text collections on Spark.

Every operator is a lazy DataFrame-to-DataFrame function built from Spark's
own operators (regexp_replace, split, explode, joins, grouping, windows), so
Catalyst prunes columns, pushes filters into the scan and runs partial
aggregation before each shuffle.
"""

__version__ = "0.1.0"
