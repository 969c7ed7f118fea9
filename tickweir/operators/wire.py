"""The topic's wire format: one record per tick, with a null key and a six-field UTF-8 JSON object as its value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweir.defaults import TICK_TOPIC
from tickweir.functions import once, expand_struct
from tickweir.functions.amounts import finite_or_null
from tickweir.functions.instants import from_iso, from_millis, to_iso
from tickweir.functions.strict_json import is_valid_document, parse_document, value_kind
from tickweir.operators.ordered import repeat_rows
from tickweir.schemas import LOG_POSITION_COLUMNS, TICK_COLUMNS

# The fields of a published tick, in serialization order.
WIRE_SCHEMA = "timestamp STRING, timestamp_ms BIGINT, symbol STRING, price DOUBLE, volume DOUBLE, received_at STRING"


def with_event_time(
    df: DataFrame, millis_col: str = "timestamp_ms", output_col: str = "trade_ts"
) -> DataFrame:
    """Add a timestamp column derived from epoch milliseconds; it is null outside years 1 to 9999."""
    return df.withColumn(output_col, from_millis(millis_col))


def with_iso_times(df: DataFrame, *columns: str) -> DataFrame:
    """Convert the given timestamp columns to ISO 8601 strings in UTC."""
    return df.withColumns({name: to_iso(name) for name in columns})


def encode_ticks(ticks: DataFrame, topic: str = TICK_TOPIC) -> DataFrame:
    """Serialize each tick to a record whose timestamp is the tick's arrival time.

    Null fields are written explicitly. Non-finite values are written as null because JSON cannot represent them.
    """
    message = F.struct(
        to_iso("trade_ts").alias("timestamp"),
        "timestamp_ms",
        "symbol",
        finite_or_null("price").alias("price"),
        finite_or_null("volume").alias("volume"),
        to_iso("received_at").alias("received_at"),
    )
    return ticks.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("record_key"),
        F.to_json(message, {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("record_value"),
        F.col("received_at").alias("sent_at"),
    )


def parse_wire_fields(records: DataFrame) -> DataFrame:
    """Parse each record into its six wire fields plus the raw ``payload``, leaving ISO timestamps as strings."""
    payload = F.col("record_value").cast("string")
    return records.select(
        expand_struct(F.from_json(payload, WIRE_SCHEMA)), payload.alias("payload")
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Add ``is_tick`` and the tick columns. The tick columns are all null if a record fails schema validation.

    A valid tick has an integer ``timestamp_ms`` and a ``received_at`` with a time zone. ``symbol`` must be a
    string and ``price`` and ``volume`` numeric, but these three may be null or missing. Other fields are ignored.
    """
    payload = F.col("record_value").cast("string")
    message_schema = "timestamp_ms BIGINT, symbol VARIANT, price DOUBLE, volume DOUBLE, received_at STRING"
    message = F.col("message")
    is_valid_message = (
        is_valid_document(message, payload)
        & F.is_valid_utf8(payload)
        & F.coalesce(value_kind("message.symbol"), F.lit("null")).isin("string", "null")
        & from_millis("message.timestamp_ms").isNotNull()
    )
    field_exprs = {
        name: f"message.{name}" for name in ("timestamp_ms", "price", "volume")
    }
    field_exprs["symbol"] = "string(message.symbol)"
    decoded_df = (
        records.withColumn("message", once(parse_document(payload, message_schema)))
        .withColumn(
            "received_at",
            once(F.when(is_valid_message, from_iso("message.received_at"))),
        )
        .withColumn("is_tick", F.isnotnull("received_at"))
        .withColumns(
            {
                name: F.expr(f"if(is_tick, {field_expr}, NULL)")
                for name, field_expr in field_exprs.items()
            }
        )
    )
    return with_event_time(decoded_df).select(
        *records.columns, "is_tick", *TICK_COLUMNS
    )


def split_ticks(decoded_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded records into valid ticks and invalid records, both with their log positions."""
    ticks = decoded_df.filter("is_tick").select(*LOG_POSITION_COLUMNS, *TICK_COLUMNS)
    return ticks, decoded_df.filter("NOT is_tick").select(
        *LOG_POSITION_COLUMNS, "sent_at", "record_value"
    )


def decode_records_compact(records: DataFrame) -> DataFrame:
    """Decode a single topic's records, dropping the topic and key and keeping raw values only for invalid records."""
    decoded_df = decode_records(records.drop("topic", "record_key"))
    return decoded_df.withColumn(
        "record_value", F.when(~F.col("is_tick"), F.col("record_value"))
    )


def decode_capture(records: DataFrame) -> DataFrame:
    """Decode and deduplicate a capture of a single topic.

    Deduplication runs after decoding, so raw values are shuffled only for invalid records.
    """
    return deduplicate_records(decode_records_compact(records))


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop duplicate rows. Records without an offset cannot be identified as duplicates, so all of them are kept."""
    counts_df = records.groupBy(*records.columns).agg(
        F.expr("if(record_offset IS NULL, count(*), 1) AS copies")
    )
    return repeat_rows(counts_df, "copies", share_out=False)
