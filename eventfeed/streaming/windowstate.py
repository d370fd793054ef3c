"""How far each feed has got, carried from one micro-batch to the next.

A feed's state is two times and its open windows:

- ``reached``: every window up to here has a usable response; progress may be saved up to it;
- ``asked``: the start of the window that the feed polls next, as each request begins
  where the answer before it ended;
- windows beyond these, kept until the times pass them.

The state is a small table.  A batch reads the one before it and writes its own under its batch
id, so a replayed batch starts from the same state and comes to the same result.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AT, OPEN, ANSWER = "at", "open", "answer"
#: In a row of role ``at``, ``start`` is ``reached``, ``end`` is ``asked`` and ``done`` tells whether ``reached`` moved.
#: Times are microseconds since 1970.
STATE_SCHEMA = ("feed STRING, role STRING, start BIGINT, end BIGINT, done BOOLEAN, received BIGINT, response_id BIGINT, "
                "landed BIGINT")
_COLUMNS = [part.split()[0] for part in STATE_SCHEMA.split(", ")]


def first_state(feeds: DataFrame) -> DataFrame:
    """The state of ``feeds`` (feed, start_time) before any response."""
    start, none = F.unix_micros("start_time"), F.lit(None).cast("bigint")
    return feeds.select("feed", F.lit(AT).alias("role"), start.alias("start"), start.alias("end"), F.lit(False).alias("done"),
                        none.alias("received"), none.alias("response_id"), none.alias("landed"))


def response_windows(decoded: DataFrame, batch_id: int) -> DataFrame:
    """The windows of a batch's responses (``events`` is null where one is not usable), as state rows."""
    return decoded.where("window_end > window_start").select(
        "feed", F.lit(OPEN).alias("role"), F.unix_micros("window_start").alias("start"), F.unix_micros("window_end").alias("end"),
        F.col("events").isNotNull().alias("done"), F.unix_micros("received_at").alias("received"), "response_id",
        F.lit(batch_id).cast("bigint").alias("landed"))


def _advance(rows: pd.DataFrame) -> pd.DataFrame:
    """One feed's next state, and the responses that answer its requests."""
    known = list(rows.itertuples(index=False))
    at = next((r for r in known if r.role == AT), None)
    if at is None:  # no configured feed
        return rows.iloc[:0]
    windows = sorted((r for r in known if r.role == OPEN), key=lambda r: (r.start, r.end))
    done: dict[tuple[int, int], bool] = {}
    answers: dict[int, list] = {}
    for r in windows:
        done[r.start, r.end] = done.get((r.start, r.end), False) or r.done
        if r.done:
            answers.setdefault(r.start, []).append(r)
    reached, asked, out = at.start, at.end, []
    for (start, end), usable in done.items():
        if end > reached:
            if not usable or start > reached:
                break
            reached = end
    while asked in answers:
        answer = min(answers[asked], key=lambda r: (r.received, r.response_id))
        out.append(answer._replace(role=ANSWER))
        asked = answer.end
    kept = [r for r in windows if r.end > reached or (r.done and r.start >= asked)]
    return pd.DataFrame([at._replace(start=reached, end=asked, done=reached > at.start), *kept, *out], columns=_COLUMNS)


def advanced(state: DataFrame, windows: DataFrame) -> DataFrame:
    """The state after ``windows``, with the responses that answer requests as rows of role ``answer``."""
    carried = state.select(_COLUMNS).where(F.col("role") != ANSWER).unionByName(windows)
    return carried.groupBy("feed").applyInPandas(_advance, STATE_SCHEMA)
