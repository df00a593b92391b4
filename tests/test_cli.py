"""The command-line runner lists jobs and writes a job's result."""

import pyarrow.parquet as pq
import pytest

from tidepool import cli


def test_list_names_every_job(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "fraud_alerts" in names and "stream_card_fraud_monitor" in names


def test_runs_a_job_and_writes_its_result(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    assert cli.main(["velocity_alerts", sf001, out]) == 0
    expected = cli.JOBS["velocity_alerts"](spark, sf001).count()
    assert pq.read_table(out).num_rows == expected


def test_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", "a", "b"])
