"""Exactly-once ingestion of delivered order exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, map_filter, when

from tillscope.scaling.joins import lookup_table
from tillscope.sources.deliveries import (
    RECORD_ORDER,
    read_export_records,
    get_file_statuses,
    parse_export_values,
)
from tillscope.sources.partitioned import AppendTable
from tillscope.sources.schemas import EXPORT_COLUMNS

LEDGER_COLUMNS = (
    "file_id",
    "file_name",
    "status",
    "duplicate_of",
    "missing_headers",
    "digest",
)


class OrderIngest:
    """Ingests exports under `output_dir` into a typed order table, a quarantine for rejected data and a file ledger.

    Each load stores all three in one atomic write, distinguished by a `part` column, so each file is parsed once and
    an interrupted load commits nothing. Fields outside the schema go into a map column, which keeps the schema stable
    when later files add headers.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._loads = AppendTable(spark, f"{output_dir}/ingested")

    def load(self, deliveries: DataFrame) -> None:
        """Ingest the files that are not yet recorded in the ledger."""
        known_files = self.ledger() if self._loads.exists() else None
        if known_files is not None:
            new_ids = deliveries.select("file_id").join(
                known_files, "file_id", "left_anti"
            )
            deliveries = deliveries.join(lookup_table(new_ids), "file_id", "left_semi")
        statuses = get_file_statuses(deliveries, known_files)
        routing_columns = {
            "part": when(col("fits"), "orders").otherwise("rejected"),
            "record": when(~col("fits"), col("record")),
        }
        records = (
            read_export_records(deliveries, statuses)
            .withColumns(parse_export_values() | routing_columns)
            .drop("fits")
        )
        self._loads.append(
            records.unionByName(
                statuses.withColumn("part", lit("ledger")), allowMissingColumns=True
            )
        )

    def orders(self, *extra_headers: str) -> DataFrame:
        """Return one typed row per accepted record, with a string column for each of `extra_headers`.

        An extra column is null where the field is empty or the source file lacks that header.
        """
        extra_columns = (
            col("extra_fields")[header].alias(header) for header in extra_headers
        )
        return self._part("orders").select(
            *RECORD_ORDER, *EXPORT_COLUMNS, *extra_columns
        )

    def extra_fields(self) -> DataFrame:
        """Return each accepted record's order ID and a header-to-value map of its fields outside the schema."""
        return self._part("orders").select(
            *RECORD_ORDER, "transaction_id", "extra_fields"
        )

    def extra_cells(self, field_name: str | None = None) -> DataFrame:
        """Explode `extra_fields` into (`field_name`, `field_value`) rows, optionally filtered to one header."""
        fields = col("extra_fields")
        selected_fields = (
            fields
            if field_name is None
            else map_filter(fields, lambda header, _: header == field_name)
        )
        exploded_fields = explode(selected_fields).alias("field_name", "field_value")
        return self.extra_fields().select(
            *RECORD_ORDER, "transaction_id", exploded_fields
        )

    def ledger(self) -> DataFrame:
        """Return the stored `get_file_statuses` result for every file processed so far."""
        return self._part("ledger").select(*LEDGER_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return rejected records (with raw text) and rejected files (with null `record_no`), each with a `reason`."""
        rejected_records = self._part("rejected").select(
            *RECORD_ORDER, lit("wrong_field_count").alias("reason"), "record"
        )
        rejected_files = (
            self.ledger()
            .filter(col("status") != "loaded")
            .select("file_id", col("status").alias("reason"))
        )
        return rejected_records.unionByName(rejected_files, allowMissingColumns=True)

    def _part(self, name: str) -> DataFrame:
        return self._loads.read().filter(col("part") == name)
