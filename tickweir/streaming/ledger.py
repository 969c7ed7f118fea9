"""Offset-based deduplication of log records, regardless of how late they are redelivered.

``dropDuplicates`` would need either a state entry for every record ever seen or a watermark that
drops late ones. The ledger stores one bit per offset in a table instead. Duplicates share the same
send time, so a batch reads only the ledger partitions that cover its records' send times.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweir.defaults import HOUR
from tickweir.functions.instants import period_index
from tickweir.operators.offsets import offset_bitmask, offset_word_index
from tickweir.operators.wire import decode_capture, decode_records_compact
from tickweir.session import cached
from tickweir.sources.table import Batch, TimePartitionedTable
from tickweir.streaming.revisions import AffectedRanges, get_affected_ranges
from tickweir.streaming.service import Service, foreach_batch

_LEDGER_SCHEMA = "partition_id BIGINT, word BIGINT, seen BIGINT, last_sent_at TIMESTAMP"


def foreach_batch_deduplicated(
    records: DataFrame,
    handler: Callable[[DataFrame, Batch], None],
    checkpoint: str,
    period: timedelta = HOUR,
) -> Service:
    """Call ``handler`` with each micro-batch's decoded records, excluding those seen in earlier batches.

    The ledger is written last, so a batch that fails before then is retried with the same records.
    """
    ledger = TimePartitionedTable(
        records.sparkSession,
        f"{checkpoint}/ledger",
        _LEDGER_SCHEMA,
        "last_sent_at",
        period,
    )

    def filter_unseen(decoded_df: DataFrame, ranges: AffectedRanges) -> DataFrame:
        entries = ledger.read(ranges.periods).filter(
            ranges.covers("last_sent_at", ahead=period)
        )
        bitmaps = entries.groupBy("partition_id", "word").agg(
            F.bit_or("seen").alias("seen")
        )
        joined_df = decoded_df.withColumn("word", offset_word_index()).join(
            bitmaps, ["partition_id", "word"], "left"
        )
        return joined_df.filter(
            F.expr("coalesce(seen, 0)").bitwiseAND(offset_bitmask()) == 0
        ).select(*decoded_df.columns)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if ledger.has_applied(batch):
            return
        with cached(decode_records_compact(batch_df)) as decoded_df:
            ranges = get_affected_ranges(
                decoded_df.filter("record_offset IS NOT NULL"), "sent_at", period
            )
            if not ranges:
                return handler(decoded_df, batch)
            # ``decode_capture`` builds on the cached plan, so Spark does not read or decode the batch again.
            with cached(filter_unseen(decode_capture(batch_df), ranges)) as new_records:
                handler(new_records, batch)
                ledger.append(_build_ledger_entries(new_records, period), batch)
        ledger.fold(ranges.periods)

    return foreach_batch(records, process_batch, f"{checkpoint}/progress")


def _build_ledger_entries(records: DataFrame, period: timedelta) -> DataFrame:
    return (
        records.filter("record_offset IS NOT NULL")
        .groupBy(
            "partition_id",
            offset_word_index().alias("word"),
            period_index("sent_at", period),
        )
        .agg(
            F.bit_or(offset_bitmask()).alias("seen"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )
