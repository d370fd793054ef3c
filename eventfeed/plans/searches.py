"""Exports that need no code: every feed's own search text run over the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventfeed import tables
from eventfeed.operators.searchtext import compiled, run_searches
from eventfeed.session import new_run_dir, use_utc
from eventfeed.sources.sinks import stored


def configured_search_export(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The events that each configured search finds, numbered in archive order, with the
    fields it leaves.  Searches that cannot run give no events; the ``refused`` folder
    lists them with the command at fault."""
    use_utc(spark)
    root, events = out_dir or new_run_dir(spark, "configured_search_export"), tables.indexed_events(spark, base)
    searches = stored(compiled(tables.feeds(spark, base), events.columns), f"{root}/searches")
    searches.where("refused is not null").select("feed", "refused").write.parquet(f"{root}/refused")
    return run_searches(events, searches)
