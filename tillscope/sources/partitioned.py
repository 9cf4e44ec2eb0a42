"""Partitioned Parquet tables whose updates read and rewrite only the affected partitions.

Orders are range-partitioned by order number and times by day, so recent data is colocated. Each write is an ordinary
`partitionBy` into a new version directory, and is committed once Spark writes its success marker. An interrupted write
therefore leaves the table unchanged. A table has a fixed schema and supports one writer at a time.
"""

import uuid
from collections.abc import Collection, Container, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    floor,
    lit,
    pmod,
    raise_error,
    regexp_extract,
    to_date,
    unix_date,
    when,
    xxhash64,
)

from tillscope.scaling.joins import (
    BROADCAST_LIMIT_BYTES,
    lookup_table_with_metrics,
    split_by_bloom_filter,
    skew_join,
)
from tillscope.scaling.scratch import materialize
from tillscope.settings import DEFAULTS, Settings
from tillscope.sources import files
from tillscope.sources.tables import MissingTableError

ORDER_NUMBER_PATTERN = r"\A[^0-9]*([0-9]{1,18})\z"
# Order ranges are assigned round-robin to this many partitions, which bounds the directory count for any order numbers.
ORDER_PARTITIONS = 4096
# A table's first write also stores a zero-row file here, so that even an empty table has a schema.
COLUMNS = "columns"
# A merge adds files to its partitions. Once they average more than this, they are compacted with a shuffle.
FILES_PER_PARTITION = 16
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
SMALL_SPLIT = "16m"


@contextmanager
def _use_small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily shrink input splits so that each task's sort before a partitioned write fits in memory."""
    previous_split_size = spark.conf.get(SPLIT_SETTING)
    spark.conf.set(SPLIT_SETTING, SMALL_SPLIT)
    try:
        yield
    finally:
        if previous_split_size != SMALL_SPLIT:
            spark.conf.set(SPLIT_SETTING, previous_split_size)


class PartitionSpec(NamedTuple):
    """A table's `keys`, the `name` of its partition column, and the `partition` expression derived from the keys."""

    keys: Sequence[str]
    name: str
    partition: Column


def partition_by_order(settings: Settings = DEFAULTS) -> PartitionSpec:
    """Key by `transaction_id` and range-partition by its order number. IDs without a parsable number are hashed."""
    range_size = settings.orders_per_partition
    buckets = settings.key_buckets
    order_number = regexp_extract("transaction_id", ORDER_NUMBER_PATTERN, 1).try_cast(
        "long"
    )
    hash_partition = -1 - pmod(xxhash64("transaction_id"), buckets)
    partition = coalesce(
        floor(order_number / range_size) % ORDER_PARTITIONS, hash_partition
    )
    return PartitionSpec(
        ["transaction_id"], f"orders_{range_size}_or_hash_{buckets}", partition
    )


def partition_by_time(
    time_col: str, *other_keys: str, settings: Settings = DEFAULTS
) -> PartitionSpec:
    """Key by `time_col` and `other_keys`, and partition by date range. Later ranges have higher partition IDs."""
    days = settings.days_per_partition
    return PartitionSpec(
        [*other_keys, time_col],
        f"days_{days}",
        floor(unix_date(to_date(time_col)) / days),
    )


def partition_by_hash(*keys: str, buckets: int = 1) -> PartitionSpec:
    """Hash-partition by keys that have no useful ordering."""
    return PartitionSpec(
        list(keys),
        f"hash_{buckets}",
        pmod(xxhash64(*keys), buckets) if buckets > 1 else lit(0),
    )


class AffectedKeys(NamedTuple):
    """Distinct `keys` materialized for joins, the `partitions` they map to, and whether the keys are broadcast."""

    keys: DataFrame
    partitions: frozenset[int]
    are_broadcast: bool


class PartitionedTable:
    """A partitioned table stored as version directories under `path`."""

    def __init__(
        self, spark: SparkSession, path: str, layout: PartitionSpec | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout or partition_by_hash()
        self.keys = list(self.layout.keys)
        self._schema = None
        self._list()

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there is none."""
        return max(self._writes, default=-1)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._writes)

    def read(self) -> DataFrame:
        """Return a snapshot of the whole table, including other writers' commits. Later writes are not visible."""
        self._list()
        return self.in_partitions(self._folders)

    def in_partitions(self, partitions: Container[int]) -> DataFrame:
        """Read the given partitions without opening files in any others."""
        return self._scan(
            [
                path
                for part, paths in self._folders.items()
                if part in partitions
                for path in paths
            ]
        )

    def locate(self, lookup_keys: DataFrame | AffectedKeys) -> AffectedKeys:
        """Find the partitions of `lookup_keys`. The result can be reused for any table with the same layout."""
        if isinstance(lookup_keys, AffectedKeys):
            return lookup_keys
        keys = lookup_keys.select(*self.keys).distinct()
        partitions = collect_set(self.layout.partition)
        keys, metrics = lookup_table_with_metrics(
            keys, BROADCAST_LIMIT_BYTES, partitions=partitions
        )
        return AffectedKeys(
            keys,
            frozenset(metrics["partitions"]),
            (metrics["bytes"] or 0) <= BROADCAST_LIMIT_BYTES,
        )

    def rows_for(self, lookup_keys: DataFrame | AffectedKeys) -> DataFrame:
        """Return the current rows matching `lookup_keys`."""
        affected = self.locate(lookup_keys)
        return self._matching(
            self.in_partitions(affected.partitions), affected, "left_semi"
        )

    def _matching(self, df: DataFrame, affected: AffectedKeys, how: str) -> DataFrame:
        return skew_join(df, affected.keys, self.keys, how).select(*df.columns)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not self.exists():
            raise MissingTableError(f"No complete table at {self.path}: build it first")
        schema_path = f"{self._writes[min(self._writes)]}/{COLUMNS}"
        self._schema = self._schema or self.spark.read.parquet(schema_path).schema
        return self.spark.read.load(
            paths or schema_path, format="parquet", schema=self._schema
        )

    def _list(self) -> None:
        self._writes: dict[int, str] = {}
        self._folders: dict[int, list[str]] = {}
        for name in files.children(self.spark, self.path):
            if name[0].isdigit() and files.is_complete(
                self.spark, f"{self.path}/{name}"
            ):
                self._take_in(int(name.partition("-")[0]), f"{self.path}/{name}")

    def _partitions_in(self, version_dir: str) -> dict[int, str]:
        names = [
            name for name in files.children(self.spark, version_dir) if "=" in name
        ]
        if unexpected := [
            name for name in names if not name.startswith(f"{self.layout.name}=")
        ]:
            raise ValueError(
                f"{self.path} has {unexpected[0]} instead of {self.layout.name}: check the settings"
            )
        return {int(name.partition("=")[2]): f"{version_dir}/{name}" for name in names}

    def _take_in(self, version: int, version_dir: str) -> None:
        self._writes[version] = version_dir
        for partition, path in self._partitions_in(version_dir).items():
            self._folders[partition] = [*self._outlasting(partition), path]

    def _outlasting(self, partition: int) -> list[str]:
        """Return the directories of a partition that remain active after another write to it."""
        return self._folders.get(partition, [])

    def _checked_partition(self, replaced: Collection[int]) -> Column:
        """Return a partition expression that raises if a row would overwrite a partition not listed in `replaced`."""
        if protected := [
            partition
            for partition in self._folders.keys() - replaced
            if not self._outlasting(partition)
        ]:
            error = raise_error(
                f"A row for {self.path} has a key that is not among the touched ones"
            )
            return when(self.layout.partition.isin(protected), error).otherwise(
                self.layout.partition
            )
        return self.layout.partition

    def _write(
        self,
        df: DataFrame,
        version: int,
        replaced: Collection[int] = (),
        prepartitioned: Sequence[DataFrame] = (),
    ) -> None:
        """Write a version, shuffling `df` by partition. The `prepartitioned` DataFrames skip the shuffle."""
        version_dir = f"{self.path}/{version:010d}-{uuid.uuid4().hex}"
        column = self.layout.name
        # A partition that becomes empty must still supersede its earlier files.
        for partition in self._folders.keys() & replaced:
            files.touch(self.spark, f"{version_dir}/{column}={partition}/_replaces")
        if not self.exists():
            df.limit(0).write.parquet(f"{version_dir}/{COLUMNS}")
        output = df.withColumn(column, self._checked_partition(replaced)).hint(
            "rebalance", column
        )
        for extra_df in prepartitioned:
            output = extra_df.withColumn(
                column, self._checked_partition(replaced)
            ).unionByName(output)
        output.write.options(**files.SUCCESS_MARKER_OPTIONS).parquet(
            version_dir, mode="append", partitionBy=column
        )
        self._schema = output.drop(column).schema
        self._take_in(version, version_dir)


class AppendTable(PartitionedTable):
    """An append-only table."""

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append rows. Passing `version` makes the call idempotent: it is a no-op if the table has reached it."""
        version = self.version + 1 if version is None else version
        if version > self.version:
            self._write(df, version)

    def added_by(self, version: int) -> DataFrame:
        """Return the rows appended in `version`."""
        return self._scan(list(self._partitions_in(self._writes[version]).values()))


class MergeTable(PartitionedTable):
    """A table that supports upserts by key. A key may have many rows; rows with a null key are never replaced."""

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`."""
        self._write(df, self.version + 1, replaced=list(self._folders))

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[int],
        version: int,
        prepartitioned: Sequence[DataFrame] = (),
    ) -> None:
        """Overwrite the given partitions. `version` and `prepartitioned` work as in `merge`."""
        if version > self.version:
            self._write(df, version, partitions, prepartitioned)

    def merge(
        self,
        df: DataFrame,
        affected: DataFrame | AffectedKeys | None = None,
        version: int | None = None,
        prepartitioned: Sequence[DataFrame] = (),
    ) -> None:
        """Replace all rows of the `affected` keys with `df`. `affected` must cover, and defaults to, the keys of `df`.

        Passing `version` makes the call idempotent: it is a no-op if the table has reached it. `prepartitioned` holds
        more rows of the affected keys that are already clustered by partition and are written without a shuffle.
        """
        version = self.version + 1 if version is None else version
        if not self.exists():
            self._write(df, version, (), prepartitioned)
        elif version > self.version:
            if affected is None:
                df = affected = materialize(df)
            affected = self.locate(affected)
            to_shuffle, clustered = self._untouched(affected)
            with _use_small_splits(self.spark):
                self._write(
                    to_shuffle.unionByName(df),
                    version,
                    affected.partitions,
                    [clustered, *prepartitioned],
                )

    def _untouched(self, affected: AffectedKeys) -> tuple[DataFrame, DataFrame]:
        """Split the unchanged rows of the affected partitions into those that need a shuffle and those that do not."""
        df = self.in_partitions(affected.partitions)
        if len(df.inputFiles()) > FILES_PER_PARTITION * len(affected.partitions):
            return self._matching(df, affected, "left_anti"), df.limit(0)
        if affected.are_broadcast:
            return df.limit(0), self._matching(df, affected, "left_anti")
        candidates, unmatched = split_by_bloom_filter(
            df, affected.keys, self.keys, BROADCAST_LIMIT_BYTES
        )
        return self._matching(candidates, affected, "left_anti"), unmatched

    def _outlasting(self, partition: int) -> list[str]:
        return []
