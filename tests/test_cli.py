from datetime import date

import pytest

from demandcast import cli
from demandcast.jobs import JOBS
from tests.files import read_parquet


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch, caplog):
    monkeypatch.setattr(cli, "create_session", lambda name: spark)
    caplog.set_level("INFO", "demandcast")


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ("tune_trend_grid a b --top-ns 5 10", {"top_ns": [5, 10]}),
        ("tune_trend_grid a b --prior-scales", {"prior_scales": []}),
        ("raw_to_submission a b --trend linear", {"trend": "linear", "top_n": 200}),
        (
            "ensemble_forecast a b --prior-scale 0.8",
            {"prior_scale": 0.8, "tuned": None},
        ),
        ("evaluate_fixed_origin a b --details", {"details": True}),
        ("stream_weekly_panel a b --poll-seconds 60", {"poll_seconds": 60}),
        (
            "incremental_daily_merge a b --monthly-from 2022-06-01",
            {"monthly_from": date(2022, 6, 1)},
        ),
    ],
)
def test_keyword_arguments_become_typed_options(arguments, expected):
    options = vars(cli.build_parser().parse_args(arguments.split()))
    assert {name: options[name] for name in expected} == expected


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_job_writes_to_output_dir(small_dir, tmp_path):
    assert cli.main(["ingest_stores", small_dir, str(tmp_path)]) == 0
    assert len(read_parquet(tmp_path / "stores.parquet"))


def test_saves_result_when_job_writes_no_outputs(small_dir, tmp_path):
    assert cli.main(["top_series", small_dir, str(tmp_path), "--top-n", "3"]) == 0
    assert read_parquet(tmp_path / "top_series.parquet")["rank"].to_pylist() == [
        1,
        2,
        3,
    ]


def test_failure_is_logged_and_returns_exit_code_1(tmp_path, caplog):
    assert cli.main(["ingest_transactions", str(tmp_path), str(tmp_path / "out")]) == 1
    assert "No Parquet data set" in caplog.text
