"""Price-move alerts for live consumers."""

from pyspark.sql import DataFrame, SparkSession

from tickweir.operators.alerts import (
    MOVE_THRESHOLD,
    MOVES_SCHEMA,
    get_latest_moves,
    detect_price_moves,
)
from tickweir.session import cached
from tickweir.sources.stores import BatchStateStore
from tickweir.sources.table import Batch, LowVolumeTable
from tickweir.streaming.service import Service, foreach_batch


class PriceMoveAlerter:
    """Appends an alert whenever a symbol's price has moved by ``threshold`` since its last alert.

    Anchor (reference) prices are stored in a table rather than in keyed state, which would route all
    ticks for a hot symbol through a single task.
    """

    def __init__(
        self, spark: SparkSession, home: str, threshold: float = MOVE_THRESHOLD
    ):
        self.home = home
        self.threshold = threshold
        self.alerts = LowVolumeTable(spark, f"{home}/move_alerts", MOVES_SCHEMA)
        self.anchors = BatchStateStore(spark, f"{home}/move_anchors", MOVES_SCHEMA)

    def start(self, ticks: DataFrame) -> Service:
        """Start consuming ticks. Micro-batches must arrive in ``received_at`` order."""
        return foreach_batch(
            ticks, self._advance, f"{self.home}/checkpoints/move_alerts"
        )

    def _advance(self, ticks: DataFrame, batch: Batch) -> None:
        # Commit the anchors last, so that a partially failed batch is retried from the same state.
        if not self.anchors.has_applied(batch):
            anchors = self.anchors.before(batch)
            with cached(detect_price_moves(ticks, anchors, self.threshold)) as moves:
                self.alerts.append(moves.filter("alert_no > 0"), batch)
                self.anchors.hand_on(
                    get_latest_moves(moves.unionByName(anchors)), batch
                )
