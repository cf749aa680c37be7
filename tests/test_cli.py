"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from clickloom.cli import EXIT_BAD_INPUT, EXIT_FAILED, main
from clickloom.incremental.customers import CUSTOMER_FEATURES
from clickloom.incremental.store import Store
from clickloom.jobs import JOBS
from clickloom.sources.inputs import ALL_TABLES, EVENT_SCHEMA
from clickloom.sources.literals import create_small_df
from clickloom.streaming.live_features import OFFER_TOTALS
from tests.tables import write_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_run_fails_on_missing_inputs_before_writing_output(tmp_path, caplog):
    output_dir = tmp_path / "out"
    assert (
        main(["run", str(tmp_path), str(output_dir), "--as-of", "2024-02-01"])
        == EXIT_BAD_INPUT
    )
    assert all(f"table {name} is absent" in caplog.text for name in ALL_TABLES)
    assert not output_dir.exists()


def test_run_logs_failed_stage_name(awkward_dir, tmp_path, caplog):
    exit_code = main(
        ["run", awkward_dir, str(tmp_path), "--as-of", "2024-02-01", "--strict"]
    )
    assert exit_code == EXIT_FAILED
    assert "stage 'build_features' failed" in caplog.text


def test_job_accepts_only_supported_options(tmp_path):
    data_dir = write_tables(
        tmp_path / "data", add_trans=[{"id2": 1, "f370": "2024-01-01"}]
    )
    output_dir = str(tmp_path / "saved")
    assert (
        main(
            [
                "job",
                "customer_rfm",
                data_dir,
                "--as-of",
                "2024-01-11",
                "--save",
                output_dir,
            ]
        )
        == 0
    )
    assert pq.read_table(output_dir)["days_since_last_trans"].to_pylist() == [10]
    assert (
        main(["job", "customer_rfm", data_dir, "--score-column", "f2"])
        == EXIT_BAD_INPUT
    )


def test_merge_is_idempotent(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", add_trans=[{"id2": 1, "f367": 2.5}])
    command = [
        "merge",
        "transactions",
        f"{data_dir}/add_trans.parquet",
        str(tmp_path / "store"),
    ]
    assert [main(command), main(command)] == [0, 0]
    assert (
        Store(spark, command[-1]).read(CUSTOMER_FEATURES).first().trans_amount_sum
        == 2.5
    )


def test_follow_processes_available_data_and_exits(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    store_dir = str(tmp_path / "store")
    create_small_df(
        spark, [(1, "7", "2024-01-01", None, "", 0)], EVENT_SCHEMA
    ).write.parquet(landing_dir)
    assert main(["follow", "offer-totals", store_dir]) == EXIT_BAD_INPUT
    assert main(["follow", "offer-totals", store_dir, "--events-dir", landing_dir]) == 0
    assert Store(spark, store_dir).read(OFFER_TOTALS).first().offer_ctr == 1
