"""Check that the docs list every command and query, and that the quickstart example works."""

from pathlib import Path

from examples.quickstart import build_sample_store
from featureloom.commands import COMMANDS
from featureloom.queries.catalog import all_queries
from tests.support import collect_tuples

REPO_ROOT = Path(__file__).resolve().parents[1]


def find_undocumented(names, doc_path):
    text = (REPO_ROOT / doc_path).read_text(encoding="utf-8")
    return [name for name in names if f"`{name}`" not in text]


def test_readme_lists_every_command():
    assert find_undocumented(COMMANDS, "README.md") == []


def test_docs_list_every_query():
    assert find_undocumented(all_queries(), "docs/queries.md") == []


def test_quickstart_serves_expected_ctr(spark, tmp_path):
    ctr_by_listing = dict(
        collect_tuples(build_sample_store(spark, str(tmp_path)), "property_id", "ctr")
    )
    assert ctr_by_listing == {"studio": 0.15, "family": 0.2, "just-listed": None}
