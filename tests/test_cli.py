"""The command-line entry."""

import os

from tests.conftest import tables_root
from tillwave.__main__ import JOBS, REPORTS, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    assert capsys.readouterr().out.split() == sorted([*JOBS, *REPORTS])


def test_runs_a_job_into_an_output_folder(spark, tmp_path, capsys):
    folder = os.path.join(tables_root(), "sf0.001")
    assert main(["inventory_net", folder, "--out", str(tmp_path / "net")]) == 0
    assert "inventory_net:" in capsys.readouterr().out
    assert sorted(os.listdir(tmp_path / "net")) == ["quarantine", "totals", "totals_updates"]
