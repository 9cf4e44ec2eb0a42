"""Storage for master tables, which lets reports run without the raw exports.

A store has one current transaction master. Each derived master is stamped with the versions of its upstream tables
and is rejected as stale once they change, so two reports from the same store are always based on the same orders.
"""

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64
from pyspark.sql.types import StructType

from tillscope.settings import DEFAULTS, Settings
from tillscope.sources import files
from tillscope.sources.csv_files import read_text_csv, read_typed_csv
from tillscope.sources.partitioned import MergeTable, partition_by_order
from tillscope.sources.schemas import MASTER_SCHEMAS, require_columns
from tillscope.sources.tables import (
    MissingTableError,
    read_master_table,
    require_replaceable,
    write_table,
)

LINES = "transaction_master"
CALENDAR = "event_master_concise"
# Maps each order-dependent master to its upstream masters.
MASTER_DEPENDENCIES = {
    "product_master": (LINES,),
    "customer_master": (LINES,),
    "sales_and_events": (LINES, CALENDAR),
    "event_conversions": (LINES, CALENDAR),
}


class StaleMasterError(RuntimeError):
    """Raised when a stored master is out of sync with its sources."""


def _hash_versions(versions: object) -> str:
    return hashlib.sha256(repr(versions).encode()).hexdigest()


@dataclass(frozen=True)
class MasterFolder:
    """Master tables at `<path>/<name>` (job output), falling back to `<path>/<name>.csv` in the configured encoding."""

    spark: SparkSession
    path: str
    settings: Settings = DEFAULTS
    _csv_digests: dict[str, tuple] = field(
        default_factory=dict, repr=False, compare=False
    )

    def has(self, name: str) -> bool:
        """Return whether the master exists and is fully written, even if it is stale."""
        return self._find(name) is not None

    def is_current(self, name: str) -> bool:
        """Return whether the master exists and neither it nor its sources have changed since it was written.

        An externally supplied master is assumed to be current as long as no follow-up export has been merged.
        """
        if not self.has(name) or name not in (LINES, *MASTER_DEPENDENCIES):
            return self.has(name)
        was_stamped = name != LINES and files.exists(
            self.spark, f"{self.path}/_stamps/{name}"
        )
        return not (was_stamped or self.amendments().exists()) or files.exists(
            self.spark, self._stamp(name)
        )

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a current master, by default with the columns that the analyses need. A missing column is an error."""
        return self._read(
            self._locate_current(name), name, schema or MASTER_SCHEMAS[name]
        )

    def read_whole(self, name: str) -> DataFrame:
        """Read all columns of a current master. CSV columns are read as strings."""
        location = self._locate_current(name)
        if location.endswith(".csv"):
            return read_text_csv(self.spark, location, self.settings)
        return self.spark.read.parquet(location)

    def store(self, name: str, table: DataFrame) -> DataFrame:
        """Overwrite a master with `table`, built from the current masters. Writing `LINES` resets the amendments."""
        stored_df = write_table(table, f"{self.path}/{name}")
        if name in MASTER_DEPENDENCIES:
            files.touch(self.spark, self._stamp(name))
        elif name == LINES and self.amendments().exists():
            files.touch(self.spark, f"{self._amended(ahead=1)}/_started")
        return stored_df

    def amendments(self) -> MergeTable:
        """Return the latest version of each order changed by follow-up exports since the lines were built."""
        return MergeTable(
            self.spark, f"{self._amended()}/orders", partition_by_order(self.settings)
        )

    def lines_to_amend(self) -> DataFrame:
        """Read the base lines to apply amendments to, from a path that `store_amended_lines` does not overwrite.

        A CSV master remains the source. Any other master is snapshotted once and retained, so that this and later
        refreshes write the lines only once, and an interrupted run loses no data.
        """
        csv_marker = f"{self._amended()}/_from_csv"
        snapshot_path = self._kept_lines()
        if snapshot_path and not self.has(LINES):
            return self._read(snapshot_path, LINES, MASTER_SCHEMAS[LINES])
        location = self._locate(LINES)
        csv_path = f"{self.path}/{LINES}.csv"
        if location == csv_path or (
            files.exists(self.spark, csv_marker) and files.exists(self.spark, csv_path)
        ):
            if snapshot_path:
                files.touch(self.spark, f"{self._place_aside(ahead=1)}/_from_csv")
            files.touch(self.spark, csv_marker)
            location = csv_path
        elif snapshot_path and files.exists(self.spark, self._descent(snapshot_path)):
            location = snapshot_path
        else:
            location = self._set_lines_aside()
        return self._read(location, LINES, MASTER_SCHEMAS[LINES])

    def store_amended_lines(self, lines: DataFrame) -> None:
        """Overwrite the transaction master with the result of applying the amendments to `lines_to_amend`."""
        write_table(lines, f"{self.path}/{LINES}")
        if snapshot_path := self._kept_lines():
            files.touch(self.spark, self._descent(snapshot_path))
        files.touch(self.spark, self._stamp(LINES))

    def _place_aside(self, ahead: int = 0) -> str:
        folder = self._amended()
        snapshot_ids = [
            name.partition("-")[2]
            for name in files.children(self.spark, folder)
            if name.startswith("lines-")
        ]
        snapshot_id = max(map(int, snapshot_ids), default=0) + ahead
        return f"{folder}/lines-{snapshot_id}" if snapshot_id else f"{folder}/lines"

    def _kept_lines(self) -> str | None:
        """Return the path of the latest transaction master snapshot, if any, unless a CSV master has superseded it."""
        snapshot_path = self._place_aside()
        return snapshot_path if files.is_complete(self.spark, snapshot_path) else None

    def _set_lines_aside(self) -> str:
        master_path = f"{self.path}/{LINES}"
        snapshot_path = self._place_aside(ahead=1)
        require_replaceable(self.spark, master_path)
        lines = self._read(master_path, LINES, MASTER_SCHEMAS[LINES])
        if not files.try_atomic_rename(self.spark, master_path, snapshot_path):
            write_table(lines, snapshot_path)
        return snapshot_path

    def _descent(self, snapshot_path: str) -> str:
        """Return the path of the lineage marker that links the amended transaction master to its base snapshot."""
        return f"{self._amended()}/_descent/{_hash_versions([self._version(snapshot_path), self._version(f'{self.path}/{LINES}')])}"

    def _amended(self, ahead: int = 0) -> str:
        latest_generation = max(
            map(int, files.children(self.spark, f"{self.path}/amendments")), default=0
        )
        return f"{self.path}/amendments/{latest_generation + ahead}"

    def _stamp(self, name: str) -> str:
        """Return the path of the marker that links the master's current version to those of its sources."""
        if name == LINES:
            source_versions = [
                self.amendments().version,
                self._version(f"{self.path}/{LINES}.csv"),
            ]
        else:
            source_versions = [
                self._version(self._find(source))
                for source in MASTER_DEPENDENCIES[name]
            ]
        return f"{self.path}/_stamps/{name}/{_hash_versions([self._version(self._find(name)), *source_versions])}"

    def _version(self, location: str | None) -> object:
        """Fingerprint Spark output by its file listing (unique per write) and CSV by content (editable in place)."""
        if location is None or not files.exists(self.spark, location):
            return None
        if not location.endswith(".csv"):
            return files.list_file_metadata(self.spark, location)
        if location not in self._csv_digests:
            digest = count("*"), F.sum(xxhash64("value").cast("decimal(38,0)"))
            self._csv_digests[location] = tuple(
                self.spark.read.text(location).agg(*digest).first()
            )
        return self._csv_digests[location]

    def _read(self, location: str, name: str, schema: StructType) -> DataFrame:
        if location.endswith(".csv"):
            return read_typed_csv(self.spark, location, schema, self.settings)
        # With an explicit schema, a column missing from the files would silently be read as null.
        require_columns(self.spark.read.parquet(location), schema.names, name)
        return read_master_table(self.spark, location, schema)

    def _find(self, name: str) -> str | None:
        if files.is_complete(self.spark, f"{self.path}/{name}"):
            return f"{self.path}/{name}"
        return (
            f"{self.path}/{name}.csv"
            if files.exists(self.spark, f"{self.path}/{name}.csv")
            else None
        )

    def _locate(self, name: str) -> str:
        if location := self._find(name):
            return location
        raise MissingTableError(
            f"No complete table at {self.path}/{name}: build it first"
        )

    def _locate_current(self, name: str) -> str:
        location = self._locate(name)
        if not self.is_current(name):
            raise StaleMasterError(
                f"{location} is stale, as it or its sources have changed: run refresh_master_tables"
            )
        return location
