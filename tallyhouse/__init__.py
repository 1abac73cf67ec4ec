"""Product, retail and experiment analytics on Apache Spark.

Each package depends only on those listed before it: ``functions`` (Column expressions), ``runtime`` (the session
and intermediate results), ``operators`` (table-agnostic transformations), ``sources`` (readers and writers),
``plans`` (reports and jobs for each domain) and ``streaming`` (incrementally updated metrics).
"""

__version__ = "0.1.0"
