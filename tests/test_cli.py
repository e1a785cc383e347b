import json

import pytest

from corvid import cli
from corvid.plans import  text

FOLDER_JOBS = sorted(set(cli.folder_jobs()) - set(cli.SPECIAL_JOBS))


@pytest.mark.parametrize("job", FOLDER_JOBS)
def test_folder_jobs_write_what_the_job_returns(spark, odd, workdir, job):
    out = f"{workdir}/{job}"
    assert cli.main([job, "--input", odd, "--output", out]) == 0
    assert spark.read.parquet(out).count() == cli.folder_jobs()[job](spark, odd).count()


def _printed(capsys, *argv):
    capsys.readouterr()
    assert cli.main(list(argv)) == 0
    return [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")]


@pytest.mark.parametrize("job,option,value,holds", [
    ("snapshot-country-sorted", "--country", "Ostmark", lambda rows: all(r["country"] == "Ostmark" for r in rows)),
    ("snapshot-top-confirmed", "--threshold", "50000", lambda rows: all(r["confirmed"] > 50000 for r in rows)),
    ("profiles-over-age", "--min-age", "1000000", lambda rows: not rows),
    ("lines-containing-word", "--word", "the", lambda rows: rows and all("the" in r["line"] for r in rows)),
    ("contact-string-profile", "--prefix", "Hi ", lambda rows: all((r["profile"] or "Hi ").startswith("Hi ") for r in rows)),
    ("keyword-ranking", "--k", "3", lambda rows: len(rows) == 3),
    ("snapshot-confirmed-quantiles", "--relative-error", "0.01", lambda rows: len(rows) == 5),
])
def test_options_reach_the_job(spark, odd, capsys, job, option, value, holds):
    assert holds(_printed(capsys, job, "--input", odd, option, value))


def test_options_a_job_does_not_take_are_refused(spark, odd):
    with pytest.raises(SystemExit):
        cli.main(["snapshot-max-date", "--input", odd, "--country", "X"])


def test_every_job_is_listed():
    assert len(FOLDER_JOBS) > 50
    assert set(cli.SPECIAL_JOBS) <= set(cli.JOBS)
    with pytest.raises(SystemExit):
        cli.parse_args(["no-such-job", "--input", "x"])
