"""Ingestion of member uploads under each schema drift and bad record policy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from sluice.functions.names import named
from sluice.jobs.members import MemberMedallion, summarize_rescued_data
from sluice.plans.feed_sql import strict_cast_sql, build_member_upload_ctes
from sluice.plans.workspace import (
    REFERENCE_TIME,
    RESTART_DATE,
    Workspace,
    get_backfill_source,
)
from sluice.sources.datasets import MEMBER_SCHEMA
from sluice.sources.inference import pin_csv_schema, text_schema
from sluice.sources.landing import Landing
from sluice.sources.records import CORRUPT, RESCUED_COLUMN, TypeMismatchPolicy
from sluice.sources.rows import from_rows
from sluice.streaming.drift import BadRecords, NewColumns, SchemaRules, await_rejection
from sluice.streaming.ingest import Ingest
from sluice.streaming.promotion import promote_rescued

_UPLOADS_TABLE = "member_csv_lines"
_COLUMNS = ["id", "name", "age", "created_date", "balance"]
_DRIFT_COLUMNS = ["email", "phone", "region", "opted_in", "renewal_date"]
_SCHEMA_HINTS = "id bigint, created_date date"
_PROMOTED_SCHEMA = "email string, opted_in boolean, renewal_date date, age double"
_CSV_CTES = build_member_upload_ctes()


def _land_completed_uploads(work: Workspace) -> Landing:
    return get_backfill_source(work.replay_files(_UPLOADS_TABLE), "*.csv")


def csv_rescue_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploads with a schema of three string columns, keeping all other columns as rescued data."""
    work = Workspace(spark, data_dir)
    columns = ["id", "name", "age"]
    rules = SchemaRules(work.path("schemas"), text_schema(columns), NewColumns.RESCUE)
    ingest = Ingest(
        _land_completed_uploads(work),
        rules,
        work.table("members"),
        work.table("rejects"),
    )
    ingest.start_csv(work.settings()).finish()
    return ingest.table.read().select(*columns, RESCUED_COLUMN)


CSV_RESCUE_INGEST_SQL = f"""
WITH {_CSV_CTES}
SELECT cell['id'] AS id, name, cell['age'] AS age,
    nullif(to_json(map_from_entries(
        [entry FOR entry IN map_entries(cell) IF entry.key NOT IN ('id', 'name', 'age')]
    ))::VARCHAR, '{{}}') AS _rescued_data
FROM members WHERE NOT is_malformed
"""


def _load_bronze_records(spark: SparkSession, data_dir: str) -> DataFrame:
    work = Workspace(spark, data_dir)
    medallion = MemberMedallion(spark, work.path("members"), REFERENCE_TIME)
    medallion.refresh_bronze(work.replay_files(_UPLOADS_TABLE).folder)
    return medallion.bronze.read()


def bronze_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploads into the typed bronze table, with audit columns and rescued data."""
    return _load_bronze_records(spark, data_dir).select(
        *_COLUMNS,
        RESCUED_COLUMN,
        "ingestion_time",
        "ingestion_date",
        "file_name",
        "is_corrupt",
    )


BRONZE_CSV_INGEST_SQL = f"""
WITH {_CSV_CTES}
SELECT id, name, age, created_date, balance, rescued AS _rescued_data,
    TIMESTAMPTZ '{REFERENCE_TIME}' AS ingestion_time, DATE '{REFERENCE_TIME.date()}' AS ingestion_date,
    file_name, false AS is_corrupt
FROM members WHERE NOT is_malformed
"""


def rescued_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the bronze table's rescued data by column and reason."""
    return summarize_rescued_data(_load_bronze_records(spark, data_dir), _COLUMNS)


RESCUED_DATA_REPORT_SQL = f"""
WITH {_CSV_CTES}
SELECT name AS column_name, if(is_unknown, 'unknown_column', 'bad_value') AS reason,
    count(*) AS n_values, count(DISTINCT text) AS n_distinct, count(DISTINCT file_name) AS n_files,
    arg_min(file_name, file_no) AS first_file, min(text) AS least_value, max(text) AS greatest_value
FROM cells WHERE is_unknown OR is_misfit GROUP BY 1, 2
"""


def medallion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the bronze, silver and gold layers twice as uploads arrive, and return the gold table."""
    work = Workspace(spark, data_dir)
    feed = work.replay_files(_UPLOADS_TABLE, before=RESTART_DATE)
    medallion = MemberMedallion(spark, work.path("members"), REFERENCE_TIME)
    medallion.refresh(feed.folder)
    feed.land()
    medallion.refresh(feed.folder)
    return medallion.gold.read()


MEDALLION_REFRESH_SQL = f"""
WITH {_CSV_CTES},
silver AS (
    FROM members WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_no DESC, line_no DESC) = 1
)
SELECT strftime(created_date, '%Y-%m') AS created_month, count(*) AS n_members,
    avg(age) AS avg_age, sum(balance) AS total_balance
FROM silver GROUP BY 1
"""


def ingest_tab_separated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load TSV uploads into typed columns, replacing values of the wrong type with null."""
    work = Workspace(spark, data_dir)
    landing = get_backfill_source(work.replay_files(_UPLOADS_TABLE), "*.tsv")
    table = work.table("members")
    rules = SchemaRules(
        work.path("schemas"),
        MEMBER_SCHEMA,
        bad_records=BadRecords.DROP,
        misfits=TypeMismatchPolicy.NULL,
    )
    Ingest(landing, rules, table).start_csv(work.settings(), separator="\t").finish()
    return table.read().select(*_COLUMNS, "file_name")


_TSV_CTES = build_member_upload_ctes("tsv", "\t")
INGEST_TAB_SEPARATED_SQL = f"""
WITH {_TSV_CTES}
SELECT id, name, age, created_date, balance, file_name FROM members WHERE NOT is_malformed
"""


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and save one schema for all uploads, with schema hints for ``id`` and ``created_date``."""
    work = Workspace(spark, data_dir)
    schema_version = pin_csv_schema(
        spark, _land_completed_uploads(work), work.path("schemas"), hints=_SCHEMA_HINTS
    )
    saved_types = (field.dataType.simpleString() for field in schema_version.schema)
    return from_rows(
        spark,
        (
            (*profile, saved_type)
            for profile, saved_type in zip(schema_version.notes["profile"], saved_types)
        ),
        "column_name string, n_files bigint, n_values bigint, inferred_type string, saved_type string",
    )


_NARROWEST_TYPE = " ".join(
    f"WHEN bool_and({strict_cast_sql('text', type_name.upper())} IS NOT NULL) THEN '{type_name}'"
    for type_name in ("int", "bigint", "double", "date", "boolean")
)
CSV_SCHEMA_INFERENCE_SQL = f"""
WITH {_CSV_CTES},
named AS (
    SELECT name, count(*) AS n_files FROM (SELECT unnest(list_distinct(names)) AS name FROM headers)
    GROUP BY name
),
valued AS (SELECT name, count(*) AS n, CASE {_NARROWEST_TYPE} END AS found FROM cells GROUP BY name)
SELECT name AS column_name, n_files, coalesce(n, 0) AS n_values,
    coalesce(found, 'string') AS inferred_type,
    CASE name WHEN 'id' THEN 'bigint' WHEN 'created_date' THEN 'date' ELSE inferred_type END
        AS saved_type
FROM named LEFT JOIN valued USING (name)
"""


def csv_inferred_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploads in two runs with the schema inferred in the first run, flagging corrupt records."""
    work = Workspace(spark, data_dir)
    feed = work.replay_files(_UPLOADS_TABLE, before=RESTART_DATE)
    rules = SchemaRules(
        work.path("schemas"),
        None,
        NewColumns.RESCUE,
        BadRecords.FLAG,
        True,
        _SCHEMA_HINTS,
    )
    ingest = Ingest(get_backfill_source(feed, "*.csv"), rules, work.table("members"))
    saved_types = {field.name: field.dataType for field in ingest.pin_csv_schema()}
    ingest.start_csv(work.settings()).finish()
    feed.land()
    ingest.start_csv(work.settings()).finish()

    def cast_if_type_matches(
        name: str, expected_type: type[DataType], target_type: str
    ) -> Column:
        return (
            F.col(name)
            if isinstance(saved_types.get(name), expected_type)
            else F.lit(None)
        ).cast(target_type)

    saved_schema = F.lit(
        ",".join(
            f"{name}:{saved_types[name].simpleString()}" for name in sorted(saved_types)
        )
    )
    extra_columns = saved_schema.alias("saved_schema"), *map(
        F.col, (RESCUED_COLUMN, "is_corrupt", CORRUPT)
    )
    return ingest.read_columns(
        ["id", "created_date", "name", "balance"], *extra_columns
    ).withColumns(
        {
            "name": cast_if_type_matches("name", StringType, "string"),
            "balance": cast_if_type_matches("balance", NumericType, "double"),
        }
    )


def _still_rescued_sql(schema_table: str) -> str:
    """Build the ``still_rescued`` CTE: cells that match no ``name`` and ``type`` in ``schema_table``."""
    type_checks = " ".join(
        f"WHEN '{type_name}' THEN {strict_cast_sql('text', type_name.upper())} IS NOT NULL"
        for type_name in ("int", "bigint", "double", "date", "boolean")
    )
    return f"""still_rescued AS (
    SELECT file_name, line_no,
        to_json(map_from_entries(list((name, text) ORDER BY name)))::VARCHAR AS _rescued_data
    FROM cells LEFT JOIN {schema_table} USING (name)
    WHERE NOT CASE type {type_checks} WHEN 'string' THEN true ELSE false END GROUP BY file_name, line_no
)"""


CSV_INFERRED_INGEST_SQL = f"""
WITH {_CSV_CTES},
early AS (
    SELECT file_path AS file_name FROM member_csv_lines GROUP BY 1
    HAVING max(landed_at)::DATE < DATE '{RESTART_DATE}'
),
valued AS (
    SELECT name, CASE {_NARROWEST_TYPE} END AS found
    FROM cells SEMI JOIN early USING (file_name) GROUP BY name
),
saved AS (
    SELECT name, CASE name WHEN 'id' THEN 'bigint' WHEN 'created_date' THEN 'date'
        ELSE coalesce(found, 'string') END AS type
    FROM (
        SELECT unnest(names) AS name FROM headers SEMI JOIN early USING (file_name)
        UNION SELECT unnest(['id', 'created_date'])
    ) LEFT JOIN valued USING (name)
),
{_still_rescued_sql("saved")}
SELECT id, created_date,
    CASE WHEN 'name' IN (SELECT name FROM saved WHERE type = 'string') THEN name END AS name,
    CASE (SELECT type FROM saved WHERE saved.name = 'balance')
        WHEN 'int' THEN {strict_cast_sql("cell['balance']", "INT")}::DOUBLE
        WHEN 'bigint' THEN {strict_cast_sql("cell['balance']", "BIGINT")}::DOUBLE
        WHEN 'double' THEN balance END AS balance,
    file_name, (SELECT string_agg(name || ':' || type, ',' ORDER BY name) FROM saved) AS saved_schema,
    _rescued_data, is_malformed AS is_corrupt, CASE WHEN is_malformed THEN line END AS _corrupt_record
FROM members LEFT JOIN still_rescued USING (file_name, line_no)
"""


def promote_rescued_columns(
    spark: SparkSession, data_dir: str, columns: str = _PROMOTED_SCHEMA
) -> DataFrame:
    """Load uploads with a rescued data column, then widen the schema and backfill from the rescued data."""
    work = Workspace(spark, data_dir)
    rules = SchemaRules(
        work.path("schemas"), MEMBER_SCHEMA, NewColumns.RESCUE, BadRecords.DROP
    )
    ingest = Ingest(_land_completed_uploads(work), rules, work.table("members"))
    ingest.start_csv(work.settings()).finish()
    promote_rescued(ingest.table, rules, columns)
    names = rules.open(spark).schema().names
    return ingest.read_columns(names, F.col(RESCUED_COLUMN)).select(
        *map(named, names), RESCUED_COLUMN, "file_name"
    )


PROMOTE_RESCUED_COLUMNS_SQL = f"""
WITH {_CSV_CTES},
promoted AS (
    SELECT split_part(declared, ' ', 1) AS name, split_part(declared, ' ', 2) AS type
    FROM (SELECT unnest(split('{MEMBER_SCHEMA}, {_PROMOTED_SCHEMA}', ', ')) AS declared) WHERE declared <> 'age int'
),
{_still_rescued_sql("promoted")}
SELECT id, name, {strict_cast_sql("cell['age']", "DOUBLE")} AS age, created_date, balance, cell['email'] AS email,
    {strict_cast_sql("cell['opted_in']", "BOOLEAN")} AS opted_in,
    {strict_cast_sql("cell['renewal_date']", "DATE")} AS renewal_date, _rescued_data, file_name
FROM members LEFT JOIN still_rescued USING (file_name, line_no) WHERE NOT is_malformed
"""


def _build_evolving_ingest(work: Workspace, landing: Landing) -> Ingest:
    rules = SchemaRules(work.path("schemas"), None, NewColumns.ADD, BadRecords.DROP)
    return Ingest(landing, rules, work.table("members"))


def csv_schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the schema versions saved during ingestion as uploads introduced new columns."""
    work = Workspace(spark, data_dir)
    ingest = _build_evolving_ingest(work, _land_completed_uploads(work))
    ingest.start_csv(work.settings()).finish()
    return ingest.rules.open(spark).history().drop("data_type")


CSV_SCHEMA_HISTORY_SQL = f"""
WITH {_CSV_CTES},
debuts AS (
    FROM (SELECT *, unnest(names) AS name, generate_subscripts(names, 1) AS place FROM headers)
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY file_no, place) = 1
),
added AS (
    SELECT name, file_name, dense_rank() OVER (ORDER BY file_no) - 1 AS version,
        row_number() OVER (ORDER BY file_no, place) AS position
    FROM debuts
)
SELECT saved.version::INT AS version, name AS column_name, position::INT AS position,
    added.version = saved.version AS is_new, saved.file_name
FROM (SELECT DISTINCT version, file_name FROM added) saved
JOIN added ON added.version <= saved.version
"""


def csv_drift_add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploads as strings in two runs, evolving the table schema as new columns appear."""
    work = Workspace(spark, data_dir)
    feed = work.replay_files(_UPLOADS_TABLE, before=date(2025, 3, 12))
    ingest = _build_evolving_ingest(work, get_backfill_source(feed, "*.csv"))
    ingest.start_csv(work.settings()).finish()
    feed.land()
    ingest.start_csv(work.settings()).finish()
    return ingest.read_columns([*_COLUMNS, *_DRIFT_COLUMNS])


CSV_DRIFT_ADD_COLUMNS_SQL = f"""
WITH {_CSV_CTES}
SELECT {", ".join(f"cell['{name}'] AS {name}" for name in _COLUMNS + _DRIFT_COLUMNS)}, file_name
FROM members WHERE NOT is_malformed
"""


def csv_drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploads with a fixed schema, ignoring new columns and dropping bad records."""
    work = Workspace(spark, data_dir)
    rules = SchemaRules(
        work.path("schemas"), MEMBER_SCHEMA, bad_records=BadRecords.DROP
    )
    ingest = Ingest(_land_completed_uploads(work), rules, work.table("members"))
    ingest.start_csv(work.settings()).finish()
    return ingest.table.read().select(*_COLUMNS, "file_name")


CSV_DROP_MALFORMED_SQL = f"""
WITH {_CSV_CTES}
SELECT id, name, age, created_date, balance, file_name FROM members WHERE NOT is_corrupt
"""


def csv_corrupt_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and corrupt records to separate tables and return their union with an ``is_corrupt`` flag."""
    work = Workspace(spark, data_dir)
    clean_table = work.table("clean")
    corrupt_table = work.table("corrupt")
    rules = SchemaRules(work.path("schemas"), MEMBER_SCHEMA)
    Ingest(_land_completed_uploads(work), rules, clean_table, corrupt_table).start_csv(
        work.settings()
    ).finish()
    combined_df = clean_table.read().unionByName(
        corrupt_table.read(), allowMissingColumns=True
    )
    return combined_df.select(
        *_COLUMNS, "file_name", F.isnotnull(CORRUPT).alias("is_corrupt"), CORRUPT
    )


CSV_CORRUPT_SPLIT_SQL = f"""
WITH {_CSV_CTES}
SELECT id, name, age, created_date, balance, file_name, is_corrupt,
    CASE WHEN is_corrupt THEN line END AS _corrupt_record
FROM members
"""


def csv_drift_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop ingestion at the first upload with a new column and report each upload's status."""
    work = Workspace(spark, data_dir)
    rules = SchemaRules(
        work.path("schemas"), text_schema(_COLUMNS), NewColumns.FAIL, BadRecords.DROP
    )
    ingest = Ingest(_land_completed_uploads(work), rules, work.table("members"))
    rejection = await_rejection(ingest.start_csv(work.settings()))
    new_columns = F.when(
        F.col("status") == "refused", ",".join(rejection.columns if rejection else [])
    )
    return ingest.file_report(rejection).withColumn("new_columns", new_columns)


CSV_DRIFT_STOP_SQL = f"""
WITH {_CSV_CTES},
judged AS (
    SELECT uploads.*, list_sort([n FOR n IN list_distinct(names) IF n NOT IN {_COLUMNS}]) AS unknown,
        min(file_no) FILTER (len(unknown) > 0) OVER () AS stop
    FROM uploads LEFT JOIN headers USING (file_name, file_no)
)
SELECT file_name,
    CASE WHEN file_no = stop THEN 'refused' WHEN file_no > stop THEN 'waiting' ELSE 'loaded' END
        AS status,
    if(status = 'loaded', coalesce(n, 0), 0) AS rows_stored,
    CASE WHEN file_no = stop THEN array_to_string(unknown, ',') END AS new_columns
FROM judged LEFT JOIN (
    SELECT file_name, count(*) AS n FROM records WHERE NOT is_malformed GROUP BY file_name
) USING (file_name)
"""


def csv_fail_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop ingestion at the first upload with a bad record and report each upload's status."""
    work = Workspace(spark, data_dir)
    rules = SchemaRules(
        work.path("schemas"), MEMBER_SCHEMA, bad_records=BadRecords.FAIL
    )
    ingest = Ingest(_land_completed_uploads(work), rules, work.table("members"))
    return ingest.file_report(await_rejection(ingest.start_csv(work.settings())))


CSV_FAIL_FAST_SQL = f"""
WITH {_CSV_CTES},
judged AS (SELECT *, (SELECT min(file_no) FROM members WHERE is_corrupt) AS stop FROM uploads)
SELECT file_name,
    CASE WHEN file_no = stop THEN 'failed' WHEN file_no > stop THEN 'waiting' ELSE 'loaded' END
        AS status,
    if(status = 'loaded', coalesce(n, 0), 0) AS rows_stored
FROM judged
LEFT JOIN (SELECT file_name, count(*) AS n FROM records GROUP BY file_name) USING (file_name)
"""
