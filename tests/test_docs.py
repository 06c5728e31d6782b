"""Check that the documented job list stays in sync with the code."""

import re
from pathlib import Path

from tellerlake.cli import all_jobs


def test_every_job_is_documented():
    text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")

    assert sorted(re.findall(r"^\| `(\w+)` \|", text, re.MULTILINE)) == sorted(
        all_jobs()
    )
