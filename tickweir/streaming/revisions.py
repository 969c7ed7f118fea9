"""Time ranges affected by a micro-batch, used to limit incremental updates to the rows that can change."""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweir.functions.instants import micros, period_index, add_duration


class AffectedRanges(NamedTuple):
    """The affected time range for each period index, as inclusive bounds in epoch microseconds."""

    spans: dict[int, tuple[int, int]]

    @property
    def periods(self) -> set[int]:
        """The indices of the affected periods."""
        return set(self.spans)

    def covers(
        self,
        time_col: str,
        back: timedelta = timedelta(),
        ahead: timedelta = timedelta(),
    ) -> Column:
        """Return a predicate for ``time_col`` being in an affected range, or at most ``back`` before or ``ahead`` after one."""
        predicates = (
            f"{time_col} >= timestamp_micros({start_us - micros(back)}) AND {time_col} <= timestamp_micros({end_us + micros(ahead)})"
            for start_us, end_us in self.spans.values()
        )
        return F.expr(" OR ".join(predicates))


def get_affected_ranges(
    df: DataFrame,
    time_col: str,
    period: timedelta,
    back: timedelta = timedelta(),
    ahead: timedelta = timedelta(),
) -> AffectedRanges | None:
    """Return the time ranges affected by ``df``, or None if it is empty.

    Each row affects the interval from ``back`` before its timestamp to ``ahead`` after it.
    """
    start = add_duration(time_col, -back)
    end = add_duration(time_col, ahead)
    exploded_df = df.withColumn(
        "period",
        F.explode(F.sequence(period_index(start, period), period_index(end, period))),
    )
    bounds = (
        exploded_df.groupBy("period")
        .agg(F.min(F.unix_micros(start)), F.max(F.unix_micros(end)))
        .collect()
    )
    period_us = micros(period)
    clamped_ranges = {
        n: (max(start_us, n * period_us), min(end_us, (n + 1) * period_us - 1))
        for n, start_us, end_us in bounds
    }
    return AffectedRanges(clamped_ranges) if clamped_ranges else None
