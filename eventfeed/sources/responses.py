"""A data source for the responses that a service gave, read by time.

``spark.read.format("service_responses").option("path", ...)`` has one row per response.
Filters on ``window_start`` and ``window_end`` are taken over by the source: the time they leave is
cut into slices of equal width, one task each, and a task reads only the responses whose window
begins in its slice.  Without a filter the slices span all responses.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

FORMAT = "service_responses"
START, END = "window_start", "window_end"
_TIME = pa.timestamp("us", "UTC")
SCHEMA = pa.schema([("response_id", pa.int64()), ("feed", pa.string()), (START, _TIME), (END, _TIME), ("received_at", _TIME),
                    ("read_ms", pa.int64()), ("body", pa.string())])
SPARK_SCHEMA = ("response_id BIGINT, feed STRING, window_start TIMESTAMP, window_end TIMESTAMP, received_at TIMESTAMP, "
                "read_ms BIGINT, body STRING")
_COMPARED = {GreaterThan: ds.Expression.__gt__, GreaterThanOrEqual: ds.Expression.__ge__,
             LessThan: ds.Expression.__lt__, LessThanOrEqual: ds.Expression.__le__}


class Slice(InputPartition):
    """The responses whose window begins from ``low`` to before ``high``; None is no bound."""

    def __init__(self, low: dt.datetime | None, high: dt.datetime | None):
        self.low, self.high = low, high


class ResponseReader(DataSourceReader):
    """Reads the responses at ``path`` slice by slice."""

    def __init__(self, path: str, slice_seconds: int, most_slices: int):
        self.path, self.slice_seconds, self.most_slices = path, slice_seconds, most_slices
        self.pushed: list[tuple[type, str, dt.datetime]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if type(f) in _COMPARED and f.attribute in ((START,), (END,)):
                value = f.value if f.value.tzinfo else f.value.astimezone()
                self.pushed.append((type(f), f.attribute[0], value.astimezone(dt.timezone.utc)))
            else:
                yield f

    def _extent(self) -> tuple[dt.datetime, dt.datetime] | None:
        """Where windows begin and end, from the files' statistics."""
        found = [s for part in ds.dataset(self.path, format="parquet").get_fragments() for group in part.row_groups
                 if (s := group.statistics) and START in s and END in s]
        if not found:
            return None
        return min(s[START]["min"] for s in found), max(s[END]["max"] for s in found)

    def partitions(self) -> list[Slice]:
        extent = self._extent()
        if extent is None:
            return [Slice(None, None)]
        low = max([extent[0], *(v for kind, name, v in self.pushed if name == END and kind in (GreaterThan, GreaterThanOrEqual))])
        high = min([extent[1], *(v for kind, name, v in self.pushed if name == START and kind in (LessThan, LessThanOrEqual))])
        number = max(1, min(self.most_slices, math.ceil((high - low).total_seconds() / self.slice_seconds)))
        cuts = [low + (high - low) * i / number for i in range(1, number)]
        # A window that begins before the stretch and reaches into it belongs to the first slice.
        return [Slice(a, b) for a, b in zip([None, *cuts], [*cuts, None])]

    def read(self, partition: Slice) -> Iterator[pa.RecordBatch]:
        wanted = ds.scalar(True)
        limits = [(GreaterThanOrEqual, START, partition.low), (LessThan, START, partition.high)]
        for kind, name, value in self.pushed + [limit for limit in limits if limit[2] is not None]:
            wanted = wanted & _COMPARED[kind](ds.field(name), pa.scalar(value, _TIME))
        for batch in ds.dataset(self.path, format="parquet").to_batches(columns=SCHEMA.names, filter=wanted, batch_size=1024):
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(batch.columns, SCHEMA)], schema=SCHEMA)


class ServiceResponses(DataSource):
    """Options: ``path``, a file or folder that every executor can open; ``slice_seconds``
    (3600); ``most_slices`` (10000), beyond which slices get wider."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SPARK_SCHEMA

    def reader(self, schema: object) -> ResponseReader:
        return ResponseReader(self.options["path"], int(self.options.get("slice_seconds", 3600)),
                              int(self.options.get("most_slices", 10_000)))


def read_responses(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """The responses at ``path`` as a table; filters on the window's bounds decide what is read.

    Call this anew for each query: Spark keeps a loaded Python source's slices, so a query without
    filters would otherwise get those of a filtered one before it.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ServiceResponses)
    return spark.read.format(FORMAT).options(path=path, **options).load()
