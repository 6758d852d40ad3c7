"""Check that the README lists every job and that its example runs."""

import re
from pathlib import Path

from tractwise import cli

README = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")


def test_every_job_is_listed():
    documented_jobs = re.findall(r"^\| `([a-z-]+)` \|", README, re.MULTILINE)
    assert set(documented_jobs) >= {*cli.JOBS, *cli.STREAMING_JOBS}


def test_example_runs(spark, small_dir, capsys):
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    exec(example.replace("/data/study", small_dir), {})
    assert capsys.readouterr().out.count("accuracy") == 3
