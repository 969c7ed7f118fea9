"""A topic keyed by symbol, so that each symbol's records are read in order by one of the parallel consumers."""

from pyspark.sql import DataFrame, SparkSession

from tickweir import schemas
from tickweir.defaults import KEYED_PARTITIONS, KEYED_TOPIC
from tickweir.operators.keying import repartition_by_symbol
from tickweir.operators.wire import decode_records, deduplicate_records
from tickweir.session import new_work_dir
from tickweir.sources.captures import read_files
from tickweir.sources.files import Folder
from tickweir.sources.stores import record_quarantine
from tickweir.sources.topic import get_broker_options, write_topic_once


class KeyedTopic:
    """A file-backed keyed topic at ``target``, with a quarantine table under ``home``."""

    def __init__(
        self, spark: SparkSession, target: str, home: str, topic: str = KEYED_TOPIC
    ):
        if get_broker_options(target):
            raise ValueError(
                "A keyed topic must be a folder: tasks that send to a broker side by side keep no order."
            )
        self.spark = spark
        self.target = str(target)
        self.topic = topic
        self.bad_records = record_quarantine(spark, home)

    def fill(self, records: DataFrame, partitions: int = KEYED_PARTITIONS) -> None:
        """Copy one topic's tick records, preserving values and send times, and quarantine all other records.

        The target must be empty. The write is atomic, so an interrupted copy can be retried.
        """
        if partitions < 1:
            raise ValueError("A topic needs at least one partition.")
        if any(
            not name.startswith("_") for name in Folder(self.spark, self.target).names()
        ):
            raise FileExistsError(f"{self.target} already holds records")

        # Materialize as Parquet so that records are decoded once and count-only passes can prune the value column.
        columns = self.bad_records.schema.names
        snapshot_dir = new_work_dir(self.spark, "decoded")
        decode_records(records).select(*columns, "is_tick", "symbol").write.parquet(
            snapshot_dir
        )
        decoded = self.spark.read.parquet(snapshot_dir)
        invalid_records = deduplicate_records(
            decoded.filter("NOT is_tick").select(*columns)
        )
        self.bad_records.append(invalid_records.exceptAll(self.bad_records.read()))
        keyed_records = repartition_by_symbol(
            decoded.filter("is_tick").drop("is_tick"), partitions, self.topic
        )
        write_topic_once(keyed_records, self.target, "copied")

    def read(self) -> DataFrame:
        """Read the keyed records, each with its original position in the source topic."""
        return read_files(self.spark, self.target, schemas.REPARTITIONED_RECORDS)
