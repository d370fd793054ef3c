"""eventfeed: time-windowed event export and incremental ingest on Spark.

The package turns an event archive, or a remote export service, into Spark
DataFrames: it decodes JSON and XML export responses, filters, projects, orders
and counts events, writes replay-safe Parquet batches and keeps per-feed
progress and lag reports.

Layout:

- ``functions``: column expressions (time text, strict number parsing,
  field access on dynamic events).
- ``operators``: DataFrame-to-DataFrame building blocks (search, field
  commands, ordering, windows, decoding, progress, listings).
- ``sources``: answers to query windows, and sinks.
- ``streaming``: micro-batch ingest with exactly-once output and progress.
- ``plans``: named jobs over the archive tables, each taking
  ``(spark, base_dir)`` and returning a DataFrame.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Executors may not have this package on their path (for example when the
# session is created by another program).  Pickling its functions and
# classes by value ships the code inside each task instead.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
