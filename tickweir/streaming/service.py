"""Lifecycle management (start, drain, stop) for the streaming queries that make up a service."""

import time
import uuid
from collections.abc import Callable, Collection
from contextlib import ExitStack
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickweir.functions.instants import to_interval_string
from tickweir.session import configured, get_shuffle_partitions
from tickweir.sources.files import Folder
from tickweir.sources.table import Batch, Table

# Session config key for the default trigger interval, such as "10 seconds", of services that do not set their own.
TRIGGER_SETTING = "spark.tickweir.trigger"
# Session config key for the number of state store partitions. An existing checkpoint keeps its original count.
STATE_PARTITIONS_SETTING = "spark.tickweir.statePartitions"

_POLL_SECONDS = 0.05
_DEFAULT_STATE_PARTITIONS = 16

# Status message prefixes of a query that is only polling for input.
_IDLE_STATUS_PREFIXES = ("Getting offsets", "Waiting for")


class Service:
    """A group of streaming queries that run and stop together, ordered from upstream to downstream.

    Queries also listed in ``timers`` are driven by wall-clock time, so they can never be fully drained.
    """

    def __init__(
        self, *queries: StreamingQuery, timers: Collection[StreamingQuery] = ()
    ):
        self.queries = queries
        self.timers = timers

    @staticmethod
    def of(*factories: Callable[[], "Service"]) -> "Service":
        """Start several services as one. If any fails to start, stop those already started."""
        with ExitStack() as stack:
            services = [stack.enter_context(factory()) for factory in factories]
            stack.pop_all()
        timers = [timer for service in services for timer in service.timers]
        return Service(
            *(query for service in services for query in service.queries), timers=timers
        )

    def as_timers(self) -> "Service":
        """Return a service with the same queries, all marked as timers."""
        return Service(*self.queries, timers=self.queries)

    def __enter__(self) -> "Service":
        return self

    def __exit__(self, *_) -> None:
        self.stop()

    def drain(self) -> None:
        """Block until every query has processed all available input and each timer has run at least once."""
        for query in self.queries:
            if query not in self.timers:
                # A poll for input that began before this call can end the first wait early.
                trigger_was_active = query.status[
                    "isTriggerActive"
                ] and _get_last_batch_start(query)
                for _ in range(2 if trigger_was_active else 1):
                    query.processAllAvailable()
        self.run_until(lambda: all(map(_get_last_batch_start, self.timers)))

    def run_until(self, condition: Callable[[], bool]) -> None:
        """Block until ``condition()`` is true. Return early if a query is stopped, and raise if one fails."""
        while not condition() and all(query.isActive for query in self.queries):
            time.sleep(_POLL_SECONDS)
        for query in self.queries:
            if error := query.exception():
                raise error

    def run_for(self, duration: timedelta) -> None:
        """Block until the last query has completed batches that started more than ``duration`` apart."""
        query = self.queries[-1]
        self.run_until(lambda: _get_last_batch_start(query) is not None)
        first_batch_start = _get_last_batch_start(query)
        self.run_until(
            lambda: not first_batch_start
            or _get_last_batch_start(query) - first_batch_start > duration
        )

    def stop(self, grace_period: timedelta = timedelta(seconds=30)) -> None:
        """Stop each query after its in-flight batch. A batch that outlasts ``grace_period`` is retried on restart."""
        for query in self.queries:
            deadline = time.monotonic() + grace_period.total_seconds()
            last_batch_start = _get_last_batch_start(query)
            while (
                _is_writing(query)
                and _get_last_batch_start(query) == last_batch_start
                and time.monotonic() < deadline
            ):
                time.sleep(_POLL_SECONDS)
            query.stop()


class WatermarkClock:
    """A source of explicit watermarks, each signaling that no more input from before its timestamp will arrive.

    Spark's watermark advances only with data, so the end of a capture or an idle feed would hold back results
    indefinitely. Services that finalize results by event time read these watermarks alongside their input.
    """

    END = datetime.max.replace(tzinfo=timezone.utc)

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def advance(self, watermark: datetime) -> None:
        """Signal that all input up to ``watermark`` has arrived."""
        self._folder.publish_text(
            f"instants/{uuid.uuid4().hex}.txt", watermark.isoformat()
        )

    def finish(self) -> None:
        """Signal the end of the input."""
        self.advance(self.END)

    def stream(self) -> DataFrame:
        """Return the published watermarks as a stream with a ``received_at`` column."""
        lines = self._spark.readStream.text(self._folder.create("instants"))
        return lines.selectExpr("timestamp(value) AS received_at")


def foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, Batch], None],
    checkpoint: str,
    trigger_interval: timedelta | None = None,
    mode: str = "append",
) -> Service:
    """Call ``handler(batch_df, batch)`` for each micro-batch in output ``mode``, at most once per ``trigger_interval``.

    After a failure, the last batch is retried with the same ``Batch``, which tables use to make writes idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, Batch(query_id or str(checkpoint), batch_id))

    processing_time = (
        to_interval_string(trigger_interval)
        if trigger_interval
        else stream.sparkSession.conf.get(TRIGGER_SETTING, "0 seconds")
    )
    writer = stream.writeStream.foreachBatch(process_batch).trigger(
        processingTime=processing_time
    )
    return Service(writer.start(outputMode=mode, checkpointLocation=str(checkpoint)))


def run_on_schedule(
    spark: SparkSession, task: Callable[[], None], checkpoint: str, interval: timedelta
) -> Service:
    """Call ``task`` every ``interval``, whether or not any input arrives."""
    return foreach_batch(
        spark.readStream.format("rate").load(), lambda *_: task(), checkpoint, interval
    ).as_timers()


def append_results(
    stream: DataFrame,
    table: Table,
    checkpoint: str,
    trigger_interval: timedelta | None = None,
    mode: str = "append",
) -> Service:
    """Append a stateful query's output to a table exactly once.

    Every batch commits every state store partition, and the state here is small and already aggregated. The
    query therefore uses few partitions, unless overridden by ``STATE_PARTITIONS_SETTING``.
    """

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        if table.has_applied(batch):
            # The rows are already stored, but Spark commits the batch's state only when they are computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(batch_df, batch)

    spark = stream.sparkSession
    default_partitions = min(get_shuffle_partitions(spark), _DEFAULT_STATE_PARTITIONS)
    with configured(
        spark,
        "spark.sql.shuffle.partitions",
        spark.conf.get(STATE_PARTITIONS_SETTING, str(default_partitions)),
    ):
        return foreach_batch(stream, append_batch, checkpoint, trigger_interval, mode)


def _is_writing(query: StreamingQuery) -> bool:
    return (
        query.isActive
        and query.status["isTriggerActive"]
        and not query.status["message"].startswith(_IDLE_STATUS_PREFIXES)
    )


def _get_last_batch_start(query: StreamingQuery) -> datetime | None:
    progress = query.lastProgress
    return datetime.fromisoformat(progress["timestamp"]) if progress else None
