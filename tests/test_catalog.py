"""The job catalog and the command line that lists it."""

from __future__ import annotations

from ridecast.__main__ import main
from ridecast.catalog import JOBS


def test_every_job_says_what_it_does():
    missing = [name for name, fn in JOBS.items() if not (fn.__doc__ or "").strip()]
    assert not missing, missing


def test_list_prints_every_job(capsys):
    assert main(["--list"]) == 0
    printed = {line.split(":", 1)[0] for line in capsys.readouterr().out.splitlines()}
    assert printed == set(JOBS)
