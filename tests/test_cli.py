from pathlib import Path

import pytest

from ordermart import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_passes_options_to_job_and_writes_output(spark, source, tmp_path):
    source.add(customer_orders=[{"order_id": 1, "date_order_placed": "2016-05-01"}])
    output_path = str(tmp_path / "result")
    date_range_args = ["--days", "2016-01-01", "2016-04-30"]
    cli.main(
        ["check_foreign_keys", source.path, *date_range_args, "--output", output_path]
    )
    assert spark.read.parquet(output_path).first().missing_value == 20160501


def test_target_and_salt_are_required(capsys):
    with pytest.raises(SystemExit):
        cli.main(["mask_customer_secrets", "somewhere"])
    assert "required: --target, --salt" in capsys.readouterr().err


def test_every_job_is_documented_in_help_and_readme(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        job for job in cli.jobs() if job not in help_text or f"`{job}`" not in readme
    ] == []
