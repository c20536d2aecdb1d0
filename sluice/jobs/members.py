"""Medallion pipeline (bronze, silver, gold) for loyalty member CSV uploads with schema drift."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.times import now, utc_date
from sluice.sources.datasets import LINE_END, MEMBER_SCHEMA
from sluice.sources.landing import ARRIVAL_COLUMN, ARRIVAL_TYPE, Landing
from sluice.sources.records import CORRUPT, RESCUED_COLUMN
from sluice.streaming.drift import NewColumns, SchemaRules
from sluice.streaming.files import stream_table_appends
from sluice.streaming.ingest import Ingest
from sluice.streaming.run import Batch, StreamSettings, stream_status
from sluice.tables.compaction import AutoCompaction
from sluice.tables.file_totals import aggregate_by_file
from sluice.tables.merge import is_large, merge
from sluice.tables.table import Table, TableProperties

FILES_PER_BATCH = 100


class MemberMedallion:
    """Medallion tables for members under ``base_dir``, each refreshed from the upstream layer.

    Attributes:
        bronze: All well-formed records, typed, with schema mismatches in ``_rescued_data``.
        rejects: Malformed records, with their raw text and source file.
        silver: The latest record for each member.
        gold: Member count, average age and total balance by signup month.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, clock: datetime | None = None
    ):
        self._spark = spark
        self._folder = base_dir
        self._clock = clock
        # Each write targets a single ingestion date partition.
        ingest_properties = TableProperties(sized_writes=False)
        self.bronze = Table(
            spark,
            f"{base_dir}/bronze",
            ["ingestion_date"],
            properties=ingest_properties,
        )
        self.rejects = Table(
            spark,
            f"{base_dir}/rejects",
            ["ingestion_date"],
            properties=ingest_properties,
        )
        self.silver = Table(spark, f"{base_dir}/silver")
        self.gold = Table(spark, f"{base_dir}/gold")

    def refresh(self, landing_folder: str) -> None:
        """Refresh all layers. Nothing is written if there are no new files."""
        # Disable compaction: silver streams from bronze's files, so they must not be rewritten.
        self.refresh_bronze(landing_folder, compaction=None)
        self.refresh_silver()
        self.refresh_gold()

    def refresh_bronze(
        self,
        landing_folder: str,
        max_files: int = FILES_PER_BATCH,
        compaction: AutoCompaction | None = AutoCompaction(),
    ) -> DataFrame:
        """Ingest newly completed uploads, then stop the stream and return its status."""
        ingest = Ingest(
            Landing(
                landing_folder, pattern="*.csv", max_files=max_files, line_end=LINE_END
            ),
            SchemaRules(f"{self._folder}/schemas", MEMBER_SCHEMA, NewColumns.RESCUE),
            self.bronze,
            self.rejects,
            finish=self._with_audit_columns,
            compaction=compaction,
        )
        run = ingest.start_csv(self._settings("bronze")).finish()
        return stream_status(self._spark, [run.query])

    def refresh_silver(self) -> None:
        """Upsert new bronze records into silver. An older record never overwrites a newer one."""
        columns = self.silver.create(
            f"{MEMBER_SCHEMA}, {ARRIVAL_COLUMN} {ARRIVAL_TYPE}"
        ).schema.names

        def upsert_batch(batch: Batch) -> None:
            updates = batch.rows.filter(F.isnotnull("id")).select(*columns)
            merge(self.silver, updates, ["id"], ARRIVAL_COLUMN, batch.write_id)

        stream_table_appends(
            self.bronze, upsert_batch, self._settings("silver")
        ).finish()

    def refresh_gold(self) -> None:
        """Aggregate silver by month, unless gold is already up to date.

        If silver is large, only the files written since the last refresh are read.
        """
        write_id = f"silver.{self.silver.write_count()}"
        if self.gold.written(write_id) is not None:
            return
        month = F.date_format("created_date", "yyyy-MM").alias("created_month")
        partial_aggs = [
            F.count("*").alias("n_members"),
            F.count("age").alias("n_ages"),
            F.sum("age").alias("total_age"),
            F.sum("balance").alias("total_balance"),
        ]
        if is_large(members := self.silver.read()):
            partial_totals = aggregate_by_file(
                self.silver, "monthly_totals", partial_aggs, [month]
            )
        else:
            partial_totals = members.groupBy(month).agg(*partial_aggs)
        totals = partial_totals.groupBy("created_month").agg(
            F.sum("n_members").alias("n_members"),
            F.try_divide(F.sum("total_age"), F.sum("n_ages")).alias("avg_age"),
            F.sum("total_balance").alias("total_balance"),
        )
        self.gold.overwrite(totals, write_id)

    def _with_audit_columns(self, df: DataFrame) -> DataFrame:
        ingestion_time = now(self._clock)
        audit_columns = {
            "ingestion_time": ingestion_time,
            "ingestion_date": utc_date(ingestion_time),
        }
        return df.withColumns({**audit_columns, "is_corrupt": F.isnotnull(CORRUPT)})

    def _settings(self, layer: str) -> StreamSettings:
        return StreamSettings(
            f"{self._folder}/checkpoints/{layer}", name=f"{layer} of {self._folder}"
        )


def summarize_rescued_data(df: DataFrame, declared_columns: Sequence[str]) -> DataFrame:
    """Summarize rescued data by column and reason, to identify the schema or producer to fix.

    The reason is ``bad_value`` for columns in ``declared_columns`` and ``unknown_column`` otherwise.
    """
    entries = F.explode(F.from_json(RESCUED_COLUMN, "map<string,string>")).alias(
        "column_name", "value"
    )
    rescued_values = df.select(f"{ARRIVAL_COLUMN}.landed_at", "file_name", entries)
    by_value = ["column_name", "value"]
    by_file = ["column_name", "landed_at", "file_name"]
    counts = rescued_values.groupingSets([by_value, by_file], *by_file, "value").count()
    reason = F.when(
        F.col("column_name").isin(*declared_columns), "bad_value"
    ).otherwise("unknown_column")
    file_sort_key = F.when(F.isnotnull("file_name"), F.struct("landed_at", "file_name"))
    return counts.groupBy("column_name", reason.alias("reason")).agg(
        F.sum(F.when(F.isnotnull("value"), F.col("count"))).alias("n_values"),
        F.count("value").alias("n_distinct"),
        F.count("file_name").alias("n_files"),
        F.min(file_sort_key)["file_name"].alias("first_file"),
        F.min("value").alias("least_value"),
        F.max("value").alias("greatest_value"),
    )
