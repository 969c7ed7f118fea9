"""Partitioned Parquet tables with two features Spark's writer lacks: idempotent appends and atomic swaps.

A partition consists of parts. A plain append uses Spark's writer, and each file it writes is a part. A streaming batch
is a subdirectory committed by a single rename. So is a swap, which also has a manifest listing the parts it replaces.

Nothing is deleted. Replaced parts move to ``_replaced``, and ``Table.unused`` lists the paths an operator may remove.
"""

import json
import secrets
import uuid
from collections.abc import Callable, Collection, Iterable
from contextlib import nullcontext
from datetime import datetime, timedelta
from itertools import groupby
from posixpath import basename, dirname, join
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickweir.functions.instants import EPOCH, period_index
from tickweir.session import cached, configured
from tickweir.sources.files import Folder, new_staging_name

APPENDS_BEFORE_FOLDING = 32
# Number of previous partition versions to retain for queries that started before a swap.
RETAINED_VERSIONS = 4

_NOTE, _SWAP = "_swap.json", "swap-"
_MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


class Batch(NamedTuple):
    """Identifies a batch from a writer with increasing batch numbers, such as a streaming query."""

    writer: str
    number: int

    @property
    def name(self) -> str:
        """The name used for the batch's directories."""
        return f"{uuid.uuid5(uuid.NAMESPACE_URL, self.writer).hex}-{self.number:012d}"

    @property
    def receipt(self) -> str:
        """The commit marker directory that records the batch as applied to a table."""
        return f"_applied/{self.name.replace('-', '/')}"


class Table:
    """A table at ``path``, optionally partitioned by one column."""

    write_options: dict[str, str] = {}
    # Maximum concurrent partition writers per task. With 0, a task buffers all its rows and sorts them by partition.
    open_files = 32

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self._layout = [partition_by] if partition_by else []
        self._root = Folder(spark, path)

    @staticmethod
    def open(spark: SparkSession, path: str) -> "Table":
        """Open an existing table, inferring its schema and partitioning from its files."""
        partition_cols = {
            name.partition("=")[0]
            for name in Folder(spark, path).names()
            if "=" in name
        }
        if not (parts := Table(spark, path, StructType(), *partition_cols).parts()):
            raise FileNotFoundError(f"There are no rows at {path}")
        return Table(
            spark,
            path,
            spark.read.option("basePath", path).parquet(f"{path}/{parts[-1]}").schema,
            *partition_cols,
        )

    def partitions(self) -> list[str]:
        """List the existing partition values as strings."""
        return [name.partition("=")[2] for name in self._root.names() if "=" in name]

    def parts(self, partitions: Iterable | None = None) -> list[str]:
        """List the active files and directories of the table or the given partitions."""
        return [
            join(partition_dir, name)
            for partition_dir in self._places(partitions)
            for name in self._live(partition_dir)[0]
        ]

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes do not affect the result."""
        return self.read_parts(self.parts(partitions))

    def read_parts(self, parts: Collection[str]) -> DataFrame:
        """Read the given parts."""
        reader = self.spark.read.schema(self.schema)
        if parts:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*(self._root / part for part in parts)).select(
            *self.schema.names
        )

    def read_staged(self, staging_dir: str) -> DataFrame:
        """Read the rows written by ``stage``."""
        return self.spark.read.schema(self.schema).parquet(
            self._root / f"{staging_dir}/data"
        )

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows with Spark's partitioned writer, or idempotently if ``batch`` is given."""
        if batch:
            return self.swap((), df, batch)
        # By default, concurrent appends to a path share a temporary directory, which the first to finish would delete.
        isolation_options = {
            "mapreduce.job.application.attempt.id": secrets.randbits(31),
            "mapreduce.fileoutputcommitter.cleanup.skipped": True,
        }
        self._write(self._arranged(df), self.path, "append", **isolation_options)

    def swap(
        self, parts: Collection[str], df: DataFrame, batch: Batch | None = None
    ) -> None:
        """Replace the given parts with ``df``, which may be derived from this table."""
        if not self.has_applied(batch):
            self.commit(self.prepare(df), parts, batch)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Overwrite the table or the given partitions with ``df``."""
        self.swap(self.parts(partitions), df, batch)

    def rewrite(
        self, partitions: Iterable | None = None, merge: Callable = lambda df: df
    ) -> None:
        """Compact small files, applying ``merge`` to their rows. Concurrent appends are preserved."""
        parts = self.parts(partitions)
        self.swap(parts, merge(self.read_parts(parts)).hint("rebalance"))

    def has_applied(self, batch: Batch | None) -> bool:
        """Return whether the batch is committed, publishing any of its directories that a failure left unpublished."""
        if batch is None or basename(batch.receipt) > max(
            self._root.names(dirname(batch.receipt)), default=""
        ):
            return False
        self._move_in(batch.receipt, batch.name)
        return True

    def stage(self, df: DataFrame) -> str:
        """Write rows to a hidden staging directory without repartitioning, and return its relative path."""
        staging_dir = new_staging_name()
        self._write(df, self._root / f"{staging_dir}/data")
        return staging_dir

    def prepare(self, df: DataFrame) -> str:
        """Repartition rows into the table's file layout, then ``stage`` them."""
        return self.stage(self._arranged(df))

    def commit(
        self,
        staging_dir: str | None = None,
        removed: Collection[str] = (),
        batch: Batch | None = None,
    ) -> None:
        """Publish staged data, replacing the ``removed`` parts. The commit is atomic per partition."""
        staging_dir = staging_dir or new_staging_name()
        removed_by_dir = {
            partition_dir: set(map(basename, parts))
            for partition_dir, parts in groupby(sorted(removed), dirname)
        }
        for partition_dir, names in removed_by_dir.items():
            self._note_swap(staging_dir, partition_dir, names)
        if batch:
            self._root.publish(staging_dir, staging_dir := batch.receipt)
            self._retire(
                dirname(staging_dir), self._root.names(dirname(staging_dir))[:-1]
            )
        self._move_in(staging_dir, batch.name if batch else basename(staging_dir))
        for partition_dir in removed_by_dir:
            self._retire_versions(partition_dir, RETAINED_VERSIONS)

    def set_aside(self, partitions: Iterable | None = None) -> None:
        """Archive all replaced parts so any Parquet reader sees only current data. Queries still reading them fail."""
        for partition_dir in self._places(partitions):
            self._retire_versions(partition_dir, 0)

    def unused(self) -> list[str]:
        """List the paths of replaced or uncommitted data. A running job may still be using them."""
        unused = [
            name
            for name in self._root.names()
            if name in ("_drafts", "_replaced", "_temporary")
        ]
        for partition_dir in self._places():
            active, swaps, appends = self._live(partition_dir)
            unused += [
                join(partition_dir, name)
                for name in sorted({*swaps[:-1], *appends} - set(active))
            ]
        return [self._root / name for name in unused]

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column so that the file count depends on data size rather than task count."""
        return df.hint("rebalance", *self._layout) if self._layout else df

    def _write(
        self, df: DataFrame, path: str, mode: str = "error", **options: int | bool
    ) -> None:
        typed_df = df.select(*self.schema.names).to(self.schema)
        with (
            configured(df.sparkSession, _MAX_FILE_WRITERS_SETTING, self.open_files)
            if self._layout
            else nullcontext()
        ):
            typed_df.write.partitionBy(*self._layout).options(
                **self.write_options, **options
            ).mode(mode).parquet(path)

    def _places(self, partitions: Iterable | None = None) -> list[str]:
        if not self._layout:
            return [""]
        values = (
            self.partitions()
            if partitions is None
            else sorted(set(map(str, partitions)))
        )
        return [f"{self._layout[0]}={value}" for value in values]

    def _live(self, partition_dir: str) -> tuple[list[str], list[str], set[str]]:
        """Return the names of a partition's active parts, all its swaps in order, and all its appended parts."""
        names = [
            name
            for name in self._root.names(partition_dir)
            if not name.startswith(("_", "."))
        ]
        swaps = [name for name in names if name.startswith(_SWAP)]
        active = appends = set(names) - set(swaps)
        if swaps:
            manifest = self._note(partition_dir, swaps[-1])
            active = appends - set(manifest["absorbed"]) | set(
                swaps[-1:] if manifest["has_rows"] else ()
            )
        return sorted(active), swaps, appends

    def _note(self, *path_segments: str) -> dict:
        return json.loads(self._root.read_text(join(*path_segments, _NOTE)))

    def _note_swap(
        self, staging_dir: str, partition_dir: str, removed: set[str]
    ) -> None:
        """Write the swap manifest. Two writers that pass the conflict check pick the same name, so only one commits."""
        active, swaps, appends = self._live(partition_dir)
        if not removed <= set(active):
            raise RuntimeError(
                f"Another writer has replaced the same rows of {self.path}"
            )
        manifest = {
            "name": f"{_SWAP}{int(swaps[-1].removeprefix(_SWAP)) + 1 if swaps else 1:012d}",
            "absorbed": sorted(appends - (set(active) - removed)),
            "has_rows": self._root.exists(join(staging_dir, "data", partition_dir)),
        }
        self._root.publish_text(
            join(staging_dir, "data", partition_dir, _NOTE), json.dumps(manifest)
        )

    def _move_in(self, staging_dir: str, part_name: str) -> None:
        entries = self._root.names(f"{staging_dir}/data")
        for partition_dir in (
            [entry for entry in entries if "=" in entry]
            if self._layout
            else [""] * bool(entries)
        ):
            source = join(staging_dir, "data", partition_dir)
            is_swap = self._root.exists(join(source, _NOTE))
            self._root.publish(
                source,
                join(
                    partition_dir, self._note(source)["name"] if is_swap else part_name
                ),
            )

    def _retire_versions(self, partition_dir: str, num_retained: int) -> None:
        _, swaps, appends = self._live(partition_dir)
        if len(swaps) > num_retained:
            superseded = self._note(partition_dir, swaps[-num_retained - 1])["absorbed"]
            self._retire(
                partition_dir,
                [*swaps[: -num_retained - 1], *appends.intersection(superseded)],
            )

    def _retire(self, parent_dir: str, names: Iterable[str]) -> None:
        for name in names:
            self._root.publish(
                join(parent_dir, name), join("_replaced", parent_dir, name)
            )


class LowVolumeTable(Table):
    """A table for low-volume data such as rejects or alerts. It writes few files and skips empty appends."""

    def append(self, df: DataFrame, batch: Batch | None = None) -> int:
        """Append rows unless the batch has already been applied, and return the input row count."""
        with cached(df):
            if count := df.count():
                super().append(df, batch)
        return count

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance")


class TimePartitionedTable(Table):
    """A table partitioned into numbered periods of length ``width``, based on the timestamp column ``at``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, at: str, width: timedelta
    ):
        super().__init__(spark, path, f"{schema}, period_no BIGINT", "period_no")
        self.at = at
        self.width = width

    def read_parts(self, parts: Collection[str]) -> DataFrame:
        return super().read_parts(parts).drop("period_no")

    def periods(self) -> list[int]:
        """List the existing period numbers in ascending order."""
        return sorted(map(int, self.partitions()))

    def period_of(self, timestamp: datetime) -> int:
        """Return the number of the period that contains a timestamp."""
        return (timestamp - EPOCH) // self.width

    def during(self, start: datetime, end: datetime) -> DataFrame:
        """Read rows from ``start`` to ``end``, inclusive. Partitions outside the range are pruned."""
        period_range = range(self.period_of(start), self.period_of(end) + 1)
        return self.read(filter(period_range.__contains__, self.periods())).filter(
            F.col(self.at).between(start, end)
        )

    def fold(self, periods: Iterable[int], merge: Callable = lambda df: df) -> None:
        """Compact any of the given periods that have more than ``APPENDS_BEFORE_FOLDING`` parts."""
        if fragmented := [
            period
            for period in periods
            if len(self.parts([period])) > APPENDS_BEFORE_FOLDING
        ]:
            self.rewrite(fragmented, merge)

    def expire(self, now: datetime, max_age: timedelta) -> None:
        """Expire the periods that are entirely older than ``max_age``, without scanning their data."""
        if expired := self.parts(
            period
            for period in self.periods()
            if period < self.period_of(now - max_age)
        ):
            self.commit(removed=expired)

    def _arranged(self, df: DataFrame) -> DataFrame:
        return super()._arranged(self._numbered(df))

    def _numbered(self, df: DataFrame) -> DataFrame:
        return df.withColumn("period_no", period_index(self.at, self.width))
