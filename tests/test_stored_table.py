from dataclasses import replace
from datetime import date
from itertools import count
from pathlib import Path

import pytest

from demandcast.sources import stored_table
from demandcast.sources.readers import read_table
from demandcast.sources.stored_table import StoredTable, sum_aggregates
from tests.files import data_files, count_rows

SCHEMA = "day date, store_id string, qty double"
MAY, JUNE, JULY = (date(2022, month, 15) for month in (5, 6, 7))
LOADS = {
    "first": [(MAY, "a", 1.0), (JUNE, "a", 2.0), (JUNE, None, 3.0)],
    "second": [(JUNE, None, 10.0), (JULY, "b", 20.0)],
}
EXPECTED_TOTALS = {(MAY, "a", 1), (JUNE, "a", 2), (JUNE, None, 13), (JULY, "b", 20)}


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "table.parquet")
    return StoredTable(spark, path, SCHEMA, ["day", "store_id"], sum_aggregates("qty"))


@pytest.fixture
def add(table, frame):
    def merge_loads(*load_ids):
        for load_id in load_ids:
            table.merge(frame(LOADS[load_id], SCHEMA), load_id)

    return merge_loads


def crash_before_marker(monkeypatch, marker_number):
    """Patch `write_text` to raise `SimulatedCrash` before the given progress marker (1-based)."""
    call_counter = count(1)
    original_write_text = stored_table.write_text

    def write_or_crash(*args, **kwargs):
        if next(call_counter) == marker_number:
            raise SimulatedCrash
        original_write_text(*args, **kwargs)

    monkeypatch.setattr(stored_table, "write_text", write_or_crash)


def assert_table_rows(table, expected):
    rows = table.read().collect()
    assert set(rows) == expected and len(rows) == len(expected)


def test_merge_writes_only_incoming_rows(table, add):
    add("first")
    files_before = data_files(table.path)
    add("second")
    assert_table_rows(table, EXPECTED_TOTALS)
    assert files_before < data_files(table.path)
    assert count_rows(data_files(table.path) - files_before) == len(LOADS["second"])


def test_merge_is_idempotent_per_load_id(table, add):
    add("first", "second")
    files_before = data_files(table.path)
    add("second", "first")
    assert data_files(table.path) == files_before


def test_merge_without_aggregates_upserts_including_null_keys(table, frame):
    table = replace(table, totals=None)
    for rows in LOADS.values():
        table.merge(frame(rows, SCHEMA))
    assert_table_rows(table, {(MAY, "a", 1), (JUNE, "a", 2), *LOADS["second"]})


@pytest.mark.parametrize("max_layers", [1, 2, 12])
def test_revise_inserts_updates_and_deletes_rows(table, frame, monkeypatch, max_layers):
    monkeypatch.setattr(stored_table, "MAX_LAYERS", max_layers)
    table = replace(table, totals=None)
    base_rows = [(MAY, str(n), n / 7) for n in range(3000)]
    for rows in (LOADS["first"], LOADS["second"], [(JUNE, None, None)]):
        table.revise(frame(base_rows + rows, SCHEMA))
        assert_table_rows(table, {*base_rows, *rows})


def test_compaction_merges_small_layers_without_rewriting_base_layer(
    table, frame, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_LAYERS", 3)
    base_rows = [(MAY, str(n), n / 7) for n in range(3000)]
    table.merge(frame(base_rows, SCHEMA))
    files_before = data_files(table.path)
    for _ in range(8):
        table.merge(frame([(JUNE, "a", 1.0)], SCHEMA))
    assert_table_rows(table, {*base_rows, (JUNE, "a", 8)})
    assert table.version() == 9
    assert (
        files_before < data_files(table.path)
        and len(list(Path(table.path).glob("layer-*"))) <= 5
    )


@pytest.mark.parametrize("max_layers", [1, 12])
@pytest.mark.parametrize("marker", [1, 2, 3, 4, 5])
def test_loads_apply_exactly_once_after_crash_at_any_step(
    table, add, monkeypatch, marker, max_layers
):
    monkeypatch.setattr(stored_table, "MAX_LAYERS", max_layers)
    crash_before_marker(monkeypatch, marker)
    with pytest.raises(SimulatedCrash):
        add("first", "second")
    assert_table_rows(table, set(LOADS["first"]) if marker > 3 else set())
    add("first", "second")
    assert_table_rows(table, EXPECTED_TOTALS)


def test_uncommitted_load_can_be_retried_after_another_load_commits(
    table, add, monkeypatch
):
    crash_before_marker(monkeypatch, 3)
    with pytest.raises(SimulatedCrash):
        add("first")
    add("second", "first")
    assert_table_rows(table, EXPECTED_TOTALS)


def test_empty_initial_load_does_not_affect_later_merges(table, add, frame):
    assert_table_rows(table, set())
    table.merge(frame([], SCHEMA))
    add("first", "second")
    assert_table_rows(table, EXPECTED_TOTALS)


def test_read_table_supports_stored_tables(spark, add, tmp_path):
    add("first", "second")
    assert set(read_table(spark, str(tmp_path), "table").collect()) == EXPECTED_TOTALS


def test_merge_rejects_changed_table_definition(table, add, frame):
    add("first")
    with pytest.raises(ValueError, match="was made as"):
        replace(table, totals=None).merge(frame(LOADS["second"], SCHEMA))


def test_merge_does_not_overwrite_plain_parquet_table(table, add, frame):
    frame(LOADS["first"], SCHEMA).write.parquet(table.path)
    with pytest.raises(FileExistsError):
        add("first")
