from collections import defaultdict
from datetime import date

import pytest
from demandcast.plans import exports
from demandcast.weeks import forecast_window
from tests.files import list_part_files, read_csv, read_json

_, HORIZON = forecast_window(2022)
DATED_SCHEMA = "Semana date, PDV string, Produto string, Quantidade bigint"
INDEXED_SCHEMA = "semana int, pdv string, produto string, quantidade bigint"
HEADER = ["semana", "pdv", "produto", "quantidade"]
VALID_ROWS = [(week, "1", "A", 3) for week in HORIZON]


def as_text(rows):
    return sorted(
        ["" if value is None else str(value) for value in row] for row in rows
    )


def test_dated_export_writes_standard_csv_and_reports_failed_checks(
    spark, odd_dir, tmp_path
):
    rows = exports.export_dated_submission(spark, odd_dir, tmp_path).collect()
    header, csv_rows = read_csv(tmp_path / "dated_submission.csv", ";")
    assert header == ["Semana", "PDV", "Produto", "Quantidade"] and sorted(
        csv_rows
    ) == as_text(rows)
    checks = read_json(tmp_path / "dated_submission_checks.json")
    assert checks.pop("n_rows") == len(rows) and checks.pop("schema_ok")
    assert checks.pop("n_empty_ids") == sum("" in row[1:3] for row in csv_rows)
    assert not any(checks.values())


def assert_sorted_exports(base_path, subdir, expected_rows):
    for suffix in (".csv", ".csv.gz"):
        header, csv_rows = read_csv(base_path.with_suffix(suffix) / subdir, ";")
        assert header == HEADER and sorted(csv_rows) == as_text(expected_rows)
        assert csv_rows == sorted(csv_rows, key=lambda row: row[:3])


def test_indexed_export_writes_sorted_partition_per_model(
    spark, odd_dir, tmp_path, as_on_a_cluster
):
    rows_by_model = defaultdict(list)
    for model, *values in exports.export_indexed_submission(
        spark, odd_dir, tmp_path
    ).collect():
        rows_by_model[model].append(values)
    report = read_json(tmp_path / "submissions_report.json")
    assert len({entry["folder"].lower() for entry in report}) == len(rows_by_model) == 6
    for entry in report:
        rows = rows_by_model[entry["model"]]
        assert (entry["n_rows"], entry["first_week"], entry["last_week"]) == (
            len(rows),
            1,
            4,
        )
        assert_sorted_exports(
            tmp_path / "submissions", f"folder={entry['folder']}", rows
        )


def test_smoothed_export_is_sorted_across_part_files(
    spark, odd_dir, tmp_path, as_on_a_cluster
):
    rows = (
        exports.export_smoothed_submission(spark, odd_dir, tmp_path)
        .drop("entry_id")
        .collect()
    )
    assert_sorted_exports(tmp_path / "smoothed_submission", "", rows)


def test_export_distributes_duplicate_rows_across_tasks(
    frame, tmp_path, as_on_a_cluster
):
    exports.write_submission(
        frame([(1, "1", "A", 2)] * 2000, INDEXED_SCHEMA), str(tmp_path / "repeats")
    )
    row_counts = [
        len(part.read_text().splitlines()) - 1
        for part in list_part_files(tmp_path / "repeats.csv")
    ]
    assert sum(row_counts) == 2000 and max(row_counts) < 500
