"""Incremental per-feed sessionization of frames that may arrive out of order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tickweir.defaults import DAY, STALL_THRESHOLD
from tickweir.operators.frames import mark_heartbeats
from tickweir.operators.liveness import heartbeat_spans, merge_sessions
from tickweir.session import cached
from tickweir.sources.table import Batch, TimePartitionedTable
from tickweir.streaming.revisions import get_affected_ranges
from tickweir.streaming.service import Service, foreach_batch

_SESSIONS_SCHEMA = "feed_id BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP, beats BIGINT, elements BIGINT"


class FeedSessionizer:
    """Groups each feed's heartbeats into sessions, separated by inactivity longer than ``gap``.

    A late heartbeat can extend or merge sessions long after they appear closed, so no watermark is used.
    Both open and closed sessions are stored in the table.
    """

    def __init__(
        self, spark: SparkSession, home: str, gap: timedelta = STALL_THRESHOLD
    ):
        self.home = home
        self.gap = gap
        self.sessions = TimePartitionedTable(
            spark, f"{home}/sessions", _SESSIONS_SCHEMA, "ended_at", DAY
        )

    def start(self, frames: DataFrame) -> Service:
        """Merge each batch's heartbeats into the stored sessions that end late enough to be affected."""
        return foreach_batch(
            mark_heartbeats(frames), self._merge, f"{self.home}/checkpoints/sessions"
        )

    def _merge(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(heartbeat_spans(batch_df, self.gap)) as spans:
            if ranges := get_affected_ranges(
                spans, "started_at", self.sessions.width, back=self.gap
            ):
                periods = [
                    period
                    for period in self.sessions.periods()
                    if period >= min(ranges.periods)
                ]
                merged_df = merge_sessions(
                    self.sessions.read(periods).unionByName(spans), self.gap
                )
                self.sessions.replace(merged_df, periods, batch)
