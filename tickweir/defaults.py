"""Default service settings. Each can be overridden through an operator parameter."""

from datetime import timedelta

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The tick topic and the broker's per-partition retention limits.
TICK_TOPIC = "price_ticks"
TOPIC_MAX_AGE = timedelta(minutes=15)
TOPIC_MAX_BYTES = 268_435_456

# The topic that holds the same ticks keyed by symbol, and its partition count.
KEYED_TOPIC = "price_ticks_by_symbol"
KEYED_PARTITIONS = 16

# A feed is considered stalled after this long without a completed trade frame.
STALL_THRESHOLD = timedelta(seconds=60)

# Scrape interval, sample retention period and storage block duration.
SAMPLE_STEP = timedelta(seconds=60)
SAMPLE_MAX_AGE = timedelta(hours=12)
SAMPLE_BLOCK = timedelta(hours=2)

# Allowed lateness for streaming range queries, and the sample archive's rollup interval.
SAMPLE_ALLOWED_LATENESS = timedelta(minutes=5)
ARCHIVE_INTERVAL = timedelta(minutes=5)

# Dashboard settings: source counter, query ranges of the two panels, time span, refresh interval and high-rate threshold.
OFFSET_METRIC = "kafka_topic_partition_current_offset"
CURRENT_RANGE = timedelta(minutes=5)
SERIES_RANGE = timedelta(minutes=10)
DASHBOARD_SPAN = timedelta(hours=24)
DASHBOARD_REFRESH_INTERVAL = timedelta(seconds=10)
HIGH_MESSAGES_PER_SECOND = 80
