"""The command line lists the jobs and runs one over an export folder."""

from presswork.__main__ import _jobs, main


def test_cli_lists_jobs(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "top_author_per_desk" in out and "load_monthly_batch" in out
    assert "warehouse " not in out.split()


def test_cli_runs_a_job(spark, sf0001, capsys):
    assert "articles_by_type" in _jobs()
    assert main(["articles_by_type", "--data", sf0001]) == 0
    assert int(capsys.readouterr().out.strip().splitlines()[-1]) > 0
