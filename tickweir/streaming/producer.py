"""Producer that parses frames, publishes tick records and quarantines rejected data."""

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickweir.defaults import HOUR, TICK_TOPIC
from tickweir.operators.frames import (
    DELIVERY_COUNT_COLUMNS,
    delivery_counts,
    filter_subscribed,
    parse_frames,
    project_ticks,
    split_rejects,
    fill_arrival_time,
    sum_delivery_counts,
)
from tickweir.operators.wire import encode_ticks
from tickweir.session import cached, meanwhile
from tickweir.sources.files import Folder
from tickweir.sources.stores import frame_quarantine
from tickweir.sources.table import Batch, TimePartitionedTable
from tickweir.sources.topic import get_broker_options, read_topic, write_topic_once
from tickweir.streaming.service import Service, foreach_batch

_REPORT_SCHEMA = "batch_no BIGINT, finished_at TIMESTAMP, records BIGINT, value_bytes BIGINT, rejects BIGINT"
_COUNTS_SCHEMA = "feed_id BIGINT, minute_start TIMESTAMP, " + ", ".join(
    f"{name} BIGINT" for name in DELIVERY_COUNT_COLUMNS
)
_BATCH_METRICS_SCHEMA = f"{_COUNTS_SCHEMA}, report STRUCT<{_REPORT_SCHEMA}>"


class Producer:
    """Publishes ticks to ``target``, a broker or a directory (by default, a directory under ``home``).

    If ``symbols`` is given, only those symbols are published. ``now`` is the fallback for missing arrival times.
    """

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        target: str | None = None,
        topic: str = TICK_TOPIC,
        symbols: DataFrame | Sequence[str] | None = None,
        now: datetime | None = None,
    ):
        self.spark = spark
        self.home = home
        self.topic = topic
        self.symbols = symbols
        self.now = now
        self.target = target or f"{home}/topic"
        self.lost_frames = frame_quarantine(spark, home)
        self.counts = TimePartitionedTable(
            spark,
            f"{home}/producer_counts",
            _BATCH_METRICS_SCHEMA,
            "minute_start",
            HOUR,
        )

    def publish(self, frames: DataFrame, batch: Batch | None = None) -> dict[str, int]:
        """Publish frames, parsing each once. Return the ``records``, ``value_bytes`` and ``rejects`` totals."""
        batch = batch or Batch(uuid.uuid4().hex, 0)
        with cached(
            _parse_and_prune_frames(fill_arrival_time(frames, self.now))
        ) as parsed_df:
            valid_df, rejects = split_rejects(parsed_df, "received_at")
            return {
                **self._send(valid_df, batch),
                "rejects": self.lost_frames.append(rejects, batch),
            }

    def start(self, frames: DataFrame) -> Service:
        """Publish frames as they arrive, and record each batch's sent and rejected totals in ``counts``."""
        if not get_broker_options(self.target):
            Folder(self.spark, self.target).create()
        # Fill arrival times on the stream, so a batch retried after a crash keeps the timestamp of its first attempt.
        timestamped_df = fill_arrival_time(frames, self.now)
        return foreach_batch(
            timestamped_df,
            self._publish_and_report,
            f"{self.home}/checkpoints/producer",
        )

    def health(self) -> DataFrame:
        """Return the streaming producer's received, sent and rejected counts per feed and arrival minute."""
        return sum_delivery_counts(self.counts.read().filter("report IS NULL"))

    def batches(self) -> DataFrame:
        """Return the streaming producer's per-batch metrics: finish time, records, bytes and rejects."""
        return self.counts.read().filter("report IS NOT NULL").select("report.*")

    def published(self, streaming: bool = False) -> DataFrame:
        """Read the topic's records as a consumer would."""
        return read_topic(self.spark, self.target, self.topic, streaming)

    def _publish_and_report(self, frames: DataFrame, batch: Batch) -> None:
        """Publish ticks first and commit metrics last, so metrics exist only for fully written batches."""
        if self.counts.has_applied(batch):
            return
        # Cache the counts: they are both stored and summed for the report, and Spark would compute them twice.
        with cached(_parse_and_prune_frames(frames)) as parsed_df, cached(
            delivery_counts(parsed_df, self.symbols)
        ) as minute_counts:
            valid_df, rejects = split_rejects(parsed_df, "received_at")
            send_metrics = self._send(valid_df, batch)
            with meanwhile(
                frames.sparkSession, lambda: self.lost_frames.append(rejects, batch)
            ):
                staged_metrics = self.counts.prepare(
                    _with_batch_report(minute_counts, batch, send_metrics)
                )
        self.counts.commit(staged_metrics, batch=batch)
        self.counts.fold(
            self.counts.periods()[-2:],
            lambda counts: sum_delivery_counts(counts, "report"),
        )

    def _send(self, valid_df: DataFrame, batch: Batch) -> dict[str, int]:
        observation = Observation()
        totals = F.expr("count(*) AS records"), F.expr(
            "coalesce(sum(octet_length(record_value)), 0) AS value_bytes"
        )
        write_topic_once(
            self._records(valid_df).observe(observation, *totals),
            self.target,
            batch.name,
        )
        return observation.get

    def _records(self, valid_df: DataFrame) -> DataFrame:
        ticks = project_ticks(valid_df)
        return encode_ticks(
            ticks if self.symbols is None else filter_subscribed(ticks, self.symbols),
            self.topic,
        )


def _with_batch_report(
    counts: DataFrame, batch: Batch, send_metrics: dict[str, int]
) -> DataFrame:
    """Add a summary row to a batch's counts, with the batch-level ``report`` and the batch's last ``minute_start``."""
    report = F.struct(
        F.lit(batch.number).alias("batch_no"),
        F.current_timestamp().alias("finished_at"),
        *(F.lit(value).alias(name) for name, value in send_metrics.items()),
        F.expr("coalesce(sum(lost_elements + lost_frames), 0) AS rejects"),
    )
    last_minute = F.expr(
        "coalesce(max(minute_start), current_timestamp()) AS minute_start"
    )
    return counts.unionByName(
        counts.agg(last_minute, report.alias("report")), allowMissingColumns=True
    )


def _parse_and_prune_frames(frames: DataFrame) -> DataFrame:
    """Parse frames, keeping ``raw`` only where ``data`` is null, since only those frames are quarantined whole."""
    return parse_frames(frames).withColumn("raw", F.expr("if(data IS NULL, raw, NULL)"))
