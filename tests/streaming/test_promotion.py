from functools import partial
from itertools import count

import pytest

from sluice.sources.landing import Landing
from sluice.streaming.drift import BadRecords, NewColumns, SchemaRules
from sluice.streaming.ingest import Ingest
from sluice.streaming.promotion import promote_rescued
from sluice.tables.conform import SchemaMismatch
from sluice.tables.table import Table
from tests.faults import crash_after_renames
from tests.support import assert_same_rows, land


@pytest.fixture
def ingest(spark, tmp_path, inbox, stream_settings):
    # Synthetic test data, including deliberate type mismatches.
    land(inbox, "a", ["id,age", "1,30"])
    land(
        inbox,
        "b",
        ["id,age,member,zone", "2,30.5,true,", "3,old,maybe,north"],
        second=1,
    )
    rules = SchemaRules(
        str(tmp_path / "schemas"),
        "id bigint, age bigint",
        NewColumns.RESCUE,
        BadRecords.DROP,
    )
    ingest = Ingest(
        Landing(str(inbox), max_files=1), rules, Table(spark, str(tmp_path / "t"))
    )
    ingest.start_csv(stream_settings).finish()
    return ingest


def test_promotion_recovers_from_crashes_and_applies_to_later_loads(
    ingest, inbox, stream_settings
):
    promote = partial(
        promote_rescued, ingest.table, ingest.rules, "member boolean, age double"
    )
    crash_count = next(
        renames for renames in count() if not crash_after_renames(renames, promote)
    )
    write_count = ingest.table.write_count()
    promote()
    assert crash_count >= 3 and ingest.table.write_count() == write_count

    land(inbox, "c", ["id,age,member", "4,0.5,false"], second=2)
    ingest.start_csv(stream_settings).finish()
    rescued_json = '{"age":"old","member":"maybe","zone":"north"}'
    expected = [
        (1, 30.0, None, None),
        (2, 30.5, True, None),
        (3, None, None, rescued_json),
        (4, 0.5, False, None),
    ]
    assert_same_rows(
        ingest.table.read().select("id", "age", "member", "_rescued_data"), expected
    )


def test_promotion_rewrites_only_affected_files_and_rejects_type_narrowing(ingest):
    files_before = set(ingest.table.file_names())
    promote_rescued(ingest.table, ingest.rules, "zone string")
    assert len(files_before & set(ingest.table.file_names())) == 1
    assert_same_rows(
        ingest.table.read().select("id", "zone"), [(1, None), (2, None), (3, "north")]
    )
    with pytest.raises(SchemaMismatch, match="does not widen"):
        promote_rescued(ingest.table, ingest.rules, "age int")
