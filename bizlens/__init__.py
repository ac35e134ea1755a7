"""bizlens: commerce and customer analytics as Spark DataFrame jobs.

Layers:

* ``sources``   - declared schemas, table readers and table writers.
* ``functions`` - column expressions (exact ratios, text cleaning, dates).
* ``operators`` - domain-agnostic DataFrame -> DataFrame building blocks.
* ``plans``     - business queries per domain, each a function of the raw
  tables (and a ``(spark, base_dir)`` convenience wrapper).
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
