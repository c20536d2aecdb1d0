from dataclasses import replace

import pytest

from sluice.sources.landing import ARRIVAL_COLUMN, Landing
from sluice.sources.records import TypeMismatchPolicy
from sluice.streaming.drift import (
    BadRecordError,
    BadRecords,
    NewColumns,
    SchemaRules,
    UnknownColumnsError,
)
from sluice.streaming.ingest import Ingest
from sluice.tables.table import Table
from tests.faults import crash_after_renames
from tests.support import assert_same_rows, land

# Synthetic test data: the same schema drift and bad records in both formats, in arrival order.
FILES = {
    "csv": {
        "z": ["id,name", "1,Ann"],
        "y": ["name,tier,id", "Bo,3,2"],
        "x": ["id,name", "many,Cy", "4", "5,"],
    },
    "json": {
        "z": ['{"id": 1, "name": "Ann"}'],
        "y": ['{"name": "Bo", "tier": 3, "id": 2}'],
        "x": ['{"id": "many", "name": "Cy"}', '{"id": 4', '{"id": 5}'],
    },
}
VALID_ROWS = [(1, "Ann", "z"), (2, "Bo", "y"), (5, None, "x")]


class IngestHarness:
    """Write the test files for one format and run ingests over them with a shared checkpoint."""

    def __init__(self, spark, base_dir, inbox, settings, file_format):
        self.lines = FILES[file_format]
        self.inbox = inbox
        self.is_csv = file_format == "csv"
        self.table, self.rejects = (
            Table(spark, str(base_dir / name)) for name in ("good", "bad")
        )
        self.rules = SchemaRules(str(base_dir / "schemas"), "id bigint, name string")
        self._settings = settings
        for second, (name, lines) in enumerate(self.lines.items()):
            land(inbox, name, lines, second)

    def run(self, max_files=None, **rule_overrides):
        landing = Landing(str(self.inbox), max_files=max_files)
        ingest = Ingest(
            landing, replace(self.rules, **rule_overrides), self.table, self.rejects
        )
        (ingest.start_csv if self.is_csv else ingest.start_json)(
            self._settings
        ).finish()
        return ingest

    def stored(self):
        return self.table.read().drop(ARRIVAL_COLUMN)


@pytest.fixture(params=FILES)
def feed(spark, tmp_path, inbox, stream_settings, request):
    return IngestHarness(spark, tmp_path, inbox, stream_settings, request.param)


def test_ignores_new_columns_and_quarantines_bad_records_by_default(spark, feed):
    feed.run()
    type_mismatch_line, malformed_line, _ = feed.lines["x"][-3:]
    assert_same_rows(feed.stored(), VALID_ROWS)
    rejects_df = feed.rejects.read().drop(ARRIVAL_COLUMN)
    assert_same_rows(
        rejects_df,
        [(None, "Cy", "x", type_mismatch_line), (None, None, "x", malformed_line)],
    )
    assert feed.rules.open(spark).latest().version == 0


def test_drop_policy_discards_bad_records(feed):
    feed.run(bad_records=BadRecords.DROP)
    assert_same_rows(feed.stored(), VALID_ROWS)
    assert feed.rejects.read().count() == 0


def test_flag_policy_keeps_bad_records_and_marks_them_corrupt(feed):
    feed.run(bad_records=BadRecords.FLAG, misfits=TypeMismatchPolicy.NULL)
    actual_df = (
        feed.stored()
        .filter("file_name = 'x'")
        .select("id", "name", "is_corrupt", "_corrupt_record")
    )
    malformed_line = feed.lines["x"][-2]
    assert_same_rows(
        actual_df,
        [
            (None, "Cy", False, None),
            (None, None, True, malformed_line),
            (5, None, False, None),
        ],
    )


def test_infers_schema_from_all_pending_files_when_none_is_declared(feed):
    feed.run(max_files=1, declared=None, infer_types=True, hints="id int")
    assert_same_rows(feed.stored().select("id", "tier"), [(1, None), (2, 3), (5, None)])


def test_rescue_policy_preserves_new_columns_and_type_mismatches(feed):
    feed.run(new_columns=NewColumns.RESCUE)
    rescued_tier = '{"tier":"3"}' if feed.is_csv else '{"tier":3}'
    expected = [(1, None), (2, rescued_tier), (None, '{"id":"many"}'), (5, None)]
    assert_same_rows(feed.stored().select("id", "_rescued_data"), expected)
    assert feed.rejects.read().count() == 1


@pytest.mark.parametrize("max_files", [1, None])
def test_adds_new_columns_with_inferred_types(spark, feed, max_files):
    rule_overrides = {"declared": None, "infer_types": True, "hints": "id int"}
    feed.run(max_files, new_columns=NewColumns.ADD, **rule_overrides)
    assert_same_rows(feed.stored().select("id", "tier"), [(1, None), (2, 3), (5, None)])
    assert dict(feed.stored().dtypes)["id"] == "int"
    if feed.is_csv:
        added_columns_df = (
            feed.rules.open(spark)
            .history()
            .filter("is_new")
            .drop("data_type", "is_new")
        )
        assert_same_rows(
            added_columns_df,
            [(0, "id", 1, "z"), (0, "name", 2, "z"), (1, "tier", 3, "y")],
        )


@pytest.mark.parametrize("max_files", [1, None])
def test_new_column_fails_stream_until_policy_is_relaxed(feed, max_files):
    for _ in ("first run", "restart"):
        with pytest.raises(
            UnknownColumnsError, match="y has columns outside the schema: tier"
        ):
            feed.run(max_files, new_columns=NewColumns.FAIL)
        assert_same_rows(feed.stored(), VALID_ROWS[:1])
    feed.run(max_files)
    assert_same_rows(feed.stored(), VALID_ROWS)
    assert feed.rejects.read().count() == 2


def test_resumes_after_schema_evolution_without_reprocessing_files(spark, feed):
    with pytest.raises(UnknownColumnsError):
        feed.run(new_columns=NewColumns.FAIL)
    land(feed.inbox, "z", ["unread", "1"] if feed.is_csv else ['{"unread": 1}'])
    feed.rules.allow(spark, "tier string")
    feed.run(new_columns=NewColumns.FAIL)
    assert_same_rows(
        feed.stored().select("id", "tier"), [(1, None), (2, "3"), (5, None)]
    )


def test_bad_record_fails_stream_until_file_is_fixed(feed):
    for _ in ("first run", "restart"):
        with pytest.raises(BadRecordError) as exc_info:
            feed.run(bad_records=BadRecords.FAIL)
        assert (exc_info.value.file_name, exc_info.value.record) == (
            "x",
            feed.lines["x"][-3],
        )
        assert_same_rows(feed.stored(), VALID_ROWS[:2])
    land(feed.inbox, "x", feed.lines["x"][:-3] + feed.lines["x"][-1:], second=60)
    feed.run(bad_records=BadRecords.FAIL)
    assert_same_rows(feed.stored(), VALID_ROWS)


@pytest.mark.parametrize("renames", [4, 7])
def test_crash_between_table_writes_causes_no_data_loss_or_duplicates(feed, renames):
    assert crash_after_renames(renames, feed.run)
    feed.run()
    assert_same_rows(feed.stored(), VALID_ROWS)
    assert feed.rejects.read().count() == 2


def test_disambiguates_case_colliding_and_reserved_column_names(feed):
    csv_lines = ["NAME,name,file_name,a.b", "A,b,c,d"]
    json_lines = ['{"NAME":"A","name":"b","file_name":"c","a.b":"d"}']
    land(feed.inbox, "w", csv_lines if feed.is_csv else json_lines, second=9)
    ingest = feed.run(new_columns=NewColumns.ADD)
    actual_df = ingest.read_columns(["NAME", "a.b", "unseen"]).filter("file_name = 'w'")
    assert_same_rows(actual_df, [("A", "d", None, "w")])
    assert_same_rows(
        feed.stored().filter("name = 'b'").select("NAME_2", "file_name_2"), [("A", "c")]
    )


@pytest.mark.parametrize("new_columns", [NewColumns.ADD, NewColumns.RESCUE])
def test_json_ingest_handles_first_file_with_no_inferable_fields(
    spark, tmp_path, inbox, stream_settings, new_columns
):
    land(inbox, "1", ["not JSON", "{}"])
    land(inbox, "2", ['{"n": 1, "hollow": {}}'], second=1)
    table, rejects = (Table(spark, str(tmp_path / name)) for name in ("good", "bad"))
    rules = SchemaRules(str(tmp_path / "schemas"), new_columns=new_columns)
    Ingest(Landing(str(inbox), max_files=1), rules, table, rejects).start_json(
        stream_settings
    ).finish()
    assert_same_rows(table.read().select("n", "hollow"), [(None, None), ("1", "{}")])
    assert rejects.read().count() == 1


@pytest.mark.parametrize("infer_types", [False, True])
def test_added_json_fields_are_independent_of_batch_limit(
    spark, tmp_path, inbox, stream_settings, infer_types
):
    gifts = ['{"wrap":true}', '"yes"', '{"wrap":false,"note":"hi"}']
    for index, gift in enumerate(gifts):
        land(inbox, str(index), [f'{{"id": {index}, "gift": {gift}}}'], index)
    rules = SchemaRules(
        str(tmp_path / "schemas"),
        "id bigint",
        NewColumns.ADD,
        BadRecords.FAIL,
        infer_types,
    )
    table = Table(spark, str(tmp_path / "t"))
    Ingest(Landing(str(inbox), max_files=1), rules, table).start_json(
        stream_settings
    ).finish()
    assert_same_rows(
        table.read().select("id", "gift"), enumerate(gift.strip('"') for gift in gifts)
    )


def test_inferred_struct_evolves_with_new_fields_across_runs(
    spark, tmp_path, inbox, stream_settings, table_name
):
    rules = SchemaRules(
        str(tmp_path / "schemas"),
        None,
        NewColumns.ADD,
        BadRecords.FAIL,
        True,
        None,
        TypeMismatchPolicy.RESCUE,
    )
    ingest = Ingest(
        Landing(str(inbox)), rules, Table(spark, str(tmp_path / "t"), name=table_name)
    )
    for index, gifts in enumerate([['{"wrap":true}'], ['{"note":"hi"}', '"yes"']]):
        land(inbox, str(index), [f'{{"gift": {gift}}}' for gift in gifts], index)
        ingest.start_json(stream_settings).finish()
    expected = [(True, None, None), (None, "hi", None), (None, None, '{"gift":"yes"}')]
    assert_same_rows(
        spark.table(table_name).select("gift.*", "_rescued_data"), expected
    )


def test_quarantine_requires_rejects_table(spark, tmp_path):
    with pytest.raises(ValueError, match="rejects table"):
        Ingest(Landing("in"), SchemaRules("schemas"), Table(spark, str(tmp_path)))
