"""Check that the documentation stays in sync with the code."""

import re
from pathlib import Path

import pytest

from chatledger import catalog

ROOT = Path(__file__).parents[1]


def test_every_job_is_listed_with_its_summary():
    documented_jobs = re.findall(
        r"\| \[`(\w+)`\]\S+ \| (.*) \|", (ROOT / "docs/jobs.md").read_text()
    )
    assert dict(documented_jobs) == {
        name: catalog.get_job_summary(job) for name, job in catalog.jobs().items()
    }


@pytest.mark.parametrize("page", [ROOT / "README.md", *ROOT.glob("docs/*.md")], ids=str)
def test_link_targets_exist(page):
    for target in re.findall(r"\]\(([^)#]+)\)", page.read_text()):
        assert (page.parent / target).exists(), target
