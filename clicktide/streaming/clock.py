"""Event-time and watermark handling for streams.

Event times can be any 64-bit millisecond value, but Spark's watermark is a timestamp ranging from 1970 to about
290,000 years later. Results are therefore computed on the integers, and timestamps only control when Spark emits them.
Out-of-range times are clamped to the nearest bound, so their results are still complete and never emitted early.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_TIME = "event_time"
DUE_TIME = "_due"

# Spark does not signal end of input to a query, so the last windows would stay open. A bounded
# stream therefore has this boolean column and ends with a marker row that sets it to true.
END_OF_INPUT = "end_of_input"

# The range of event times the watermark can distinguish, and the end marker's timestamp, far beyond that range.
MIN_TIMESTAMP_MS = 1
MAX_TIMESTAMP_MS = 90 * 10**14
END_OF_TIME_MS = 92 * 10**14


def format_duration(duration_ms: int) -> str:
    return f"{duration_ms} milliseconds"


def is_end_marker(stream: DataFrame) -> Column:
    return F.col(END_OF_INPUT) if END_OF_INPUT in stream.columns else F.lit(False)


def without_end_marker(stream: DataFrame) -> DataFrame:
    return stream.filter(~is_end_marker(stream)).drop(END_OF_INPUT)


def _clamp_time(time_ms: Column) -> Column:
    return F.greatest(
        F.least(time_ms, F.lit(MAX_TIMESTAMP_MS)), F.lit(MIN_TIMESTAMP_MS)
    )


def with_due_time(watermarked_df: DataFrame, time_ms: Column) -> DataFrame:
    """Replace ``EVENT_TIME`` with ``DUE_TIME``. State keyed on it is retained until the watermark reaches ``time_ms``.

    A null ``time_ms`` represents a time that overflows 64 bits.
    """
    due = F.timestamp_millis(_clamp_time(time_ms)).alias(
        DUE_TIME, metadata=watermarked_df.schema[EVENT_TIME].metadata
    )
    return watermarked_df.select("*", due).drop(EVENT_TIME)


@dataclass(frozen=True)
class EventClock:
    """A stream's event-time column and maximum out-of-orderness.

    If ``arrival`` names a sequence column, each row is compared with all preceding rows, so lateness does not depend
    on micro-batch boundaries. A far-future timestamp closes every earlier window, so a live job should filter out
    implausible timestamps first.
    """

    disorder_ms: int = 0
    time: str = "ts_ms"
    arrival: str | None = None

    def watermark(
        self,
        stream: DataFrame,
        predicate: Column | None = None,
        name: str = EVENT_TIME,
        *,
        keep_marker: bool = False,
    ) -> DataFrame:
        """Add the timestamp column ``name`` and define a watermark on it.

        Rows with a null event time are dropped. Rows that fail ``predicate`` advance the watermark before being dropped.
        """
        is_end = is_end_marker(stream)
        event_time_ms = F.when(is_end, END_OF_TIME_MS).otherwise(
            _clamp_time(F.col(self.time))
        )
        # Spark drops rows exactly at the watermark; the extra millisecond keeps them.
        df = (
            stream.withColumn(self.time, F.when(is_end, 0).otherwise(F.col(self.time)))
            .filter(F.col(self.time).isNotNull())
            .withColumn(name, F.timestamp_millis(event_time_ms))
            .withWatermark(name, format_duration(self.disorder_ms + 1))
        )
        # Always false, but referencing the timestamp prevents predicate pushdown past the watermark.
        barrier = F.col(name) > F.timestamp_millis(F.lit(END_OF_TIME_MS))
        result_df = df.filter(
            F.when(is_end, keep_marker).otherwise(
                True if predicate is None else predicate
            )
            | barrier
        )
        return (
            result_df.withColumn(END_OF_INPUT, is_end)
            if keep_marker
            else result_df.drop(END_OF_INPUT)
        )
