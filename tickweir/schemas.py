"""Explicit schemas for all of the library's inputs. Schema inference is never used."""

FRAMES = "frame_id BIGINT, feed_id BIGINT, raw STRING, received_at TIMESTAMP"
SUBSCRIPTIONS = "symbol STRING"
INSTRUMENTS = "symbol STRING, venue STRING, base_asset STRING, quote_asset STRING, tick_size DOUBLE"
RECORDS = (
    "topic STRING, partition_id BIGINT, record_offset BIGINT, record_key BINARY, record_value BINARY, "
    "sent_at TIMESTAMP"
)
REPARTITIONED_RECORDS = f"{RECORDS}, source_partition BIGINT, source_offset BIGINT"
COMMITS = "consumer_group STRING, topic STRING, partition_id BIGINT, next_offset BIGINT, committed_at TIMESTAMP"
TICKS = (
    "trade_ts TIMESTAMP, timestamp_ms BIGINT, symbol STRING, price DOUBLE, volume DOUBLE, "
    "received_at TIMESTAMP"
)
LOOKUPS = "lookup_id BIGINT, caller STRING, symbol STRING, asked_at TIMESTAMP"
TARGETS = "target_id BIGINT, job STRING, instance STRING"
SCRAPES = "scrape_id BIGINT, target_id BIGINT, scraped_at TIMESTAMP, body STRING"
SAMPLES = "metric STRING, labels MAP<STRING, STRING>, ts TIMESTAMP, sample_value DOUBLE"
SCRAPED_SAMPLES = f"scrape_id BIGINT, line_no INT, {SAMPLES}"

TICK_COLUMNS = ("trade_ts", "timestamp_ms", "symbol", "price", "volume", "received_at")
LOG_POSITION_COLUMNS = ("partition_id", "record_offset")
