"""The command line lists every job and validates its arguments."""

from __future__ import annotations

import pytest

from mobiscope.__main__ import main
from mobiscope.catalog import JOBS


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(JOBS)


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--tables", "/nowhere", "--out", "/nowhere"])
