import pandas as pd
import pytest

from payweir import cli
from payweir.plans import sql
from payweir.plans.catalog import discover_jobs


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)
