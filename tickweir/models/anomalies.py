"""Per-minute anomaly detection against each instance's own baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweir.defaults import CURRENT_RANGE, MINUTE
from tickweir.functions.instants import floor_to
from tickweir.operators.hosts import cpu_usage, memory_readings
from tickweir.operators.series import instant_rate, sum_by, to_series
from tickweir.operators.throughput import select_offsets
from tickweir.session import materialize

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Lower bound on a signal's spread, so that a flat signal is not flagged for a negligible change:
# 0.1 messages per second for throughput, and 0.5 percentage points for CPU and memory.
_MIN_SPREAD_SQL = "if(signal = 'throughput', 0.1D, 0.005D)"


def health_signals(samples: DataFrame) -> DataFrame:
    """Return per-minute ``(instance, signal, ts, value)`` rows for messages per second, CPU and memory utilization."""
    # Use the instant rate: the dashboard's rate would ramp at both ends of a series and smear a spike over ten minutes.
    rates = instant_rate(to_series(select_offsets(samples), "instance"), CURRENT_RANGE)
    throughput = sum_by(rates, "instance").filter("instance IS NOT NULL")
    memory = memory_readings(samples).groupBy(
        "instance", floor_to("ts", MINUTE).alias("ts")
    )
    return (
        throughput.selectExpr(
            "instance", "'throughput' AS signal", "ts", "sample_value AS value"
        )
        .union(
            cpu_usage(samples, MINUTE).selectExpr(
                "instance", "'cpu'", "period_start", "busy_share"
            )
        )
        .union(
            memory.agg(F.avg("used_share").alias("value")).selectExpr(
                "instance", "'memory'", "ts", "value"
            )
        )
    )


def fit_baselines(signals: DataFrame, min_minutes: int = 30) -> DataFrame:
    """Estimate each signal's median (``normal``) and ``spread`` from quartiles, which are robust to outliers."""
    return (
        signals.groupBy("instance", "signal")
        .agg(
            F.percentile_approx("value", [0.25, 0.5, 0.75]).alias("quartiles"),
            F.count("*").alias("minutes"),
        )
        .filter(F.col("minutes") >= min_minutes)
        .selectExpr(
            "instance",
            "signal",
            "quartiles[1] AS normal",
            f"greatest((quartiles[2] - quartiles[0]) / {_NORMAL_IQR}, {_MIN_SPREAD_SQL}) AS spread",
        )
    )


def score_signals(
    signals: DataFrame, baselines: DataFrame, threshold: float = 4
) -> DataFrame:
    """Add ``score``, a robust z-score, and ``is_anomaly``, whether its absolute value exceeds ``threshold``.

    Both are null for a signal without a baseline.
    """
    return (
        signals.join(baselines, ["instance", "signal"], "left")
        .withColumn("score", F.expr("(value - normal) / spread"))
        .withColumn("is_anomaly", F.abs("score") > threshold)
    )


def detect_health_anomalies(samples: DataFrame, threshold: float = 4) -> DataFrame:
    """Fit baselines on all samples and score every minute against them."""
    signals = materialize(health_signals(samples))
    return score_signals(signals, fit_baselines(signals), threshold)
