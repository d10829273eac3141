import pytest

from stagewright import cli
from stagewright.jobs import JOBS
from tests.support import assert_rows, records


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)


def test_lists_all_jobs_with_descriptions(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(": ")[0] for line in lines] == sorted(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_init_run_and_maintenance_commands_end_to_end(
    spark, warehouse, output_dir, tmp_path, capsys
):
    account = ("M", "Open", False, "2024-03-01")
    data_dir = warehouse(
        raw_accounts=records(
            "merchant_mid open_closed test_account rate_change_ts", account
        ),
        stage_merchant_status=records("merchant_mid", ("M",)),
    )
    path_args = ["--input", data_dir, "--output", output_dir]
    cli.main(["init", *path_args])
    cli.main(
        [
            "run",
            "merchant_rate_change",
            *path_args,
            "--run-date",
            "2024-03-02T06:00+01:00",
        ]
    )
    assert "2024-03-02 05:00:00" in capsys.readouterr().out

    result_path = str(tmp_path / "result")
    cli.main(
        [
            "run",
            "merchant_rate_change",
            *path_args,
            "--run-date",
            "2024-03-03",
            "--result",
            result_path,
        ]
    )
    assert_rows(
        spark.read.parquet(result_path), ("M", "2024-03-01", "2024-03-02 05:00:00")
    )
    cli.main(["compact", f"{output_dir}/stage_merchant_status"])
    cli.main(["superseded", f"{output_dir}/stage_merchant_status"])
    assert len(capsys.readouterr().out.splitlines()) == 2


def test_job_parameters_are_parsed_as_declared_types(warehouse, capsys):
    fee_row = ("early", "2023-12", 8, "2024-01-02")
    data_dir = warehouse(
        raw_fees=records("internal_mid period fee_id load_ts", fee_row)
    )
    command = [
        "run",
        "fee_change_export",
        "--input",
        data_dir,
        "--run-date",
        "2024-02-01",
    ]
    cli.main([*command, "--set", "merged_through=2024-01-01", "--set", "batch_size=1"])
    assert "early" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="the job has: merged_through, batch_size"):
        cli.main([*command, "--set", "size=1"])
    with pytest.raises(SystemExit, match="not a valid value"):
        cli.main([*command, "--set", "batch_size=many"])
