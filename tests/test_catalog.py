"""Test the catalog of named queries."""

import re
from importlib import import_module
from pathlib import Path

from hailgrid.queries.catalog import TOPICS, all_queries


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert re.findall(r"^\| `(\w+)`", docs_text, re.MULTILINE) == list(all_queries())


def test_sql_statement_names_match_catalog_queries():
    modules = (import_module(f"hailgrid.queries.{topic}_sql") for topic in TOPICS)
    sql_names = {
        name.lower() for module in modules for name in vars(module) if name[0].isupper()
    }
    assert sql_names == {name for name, query in all_queries().items() if query.sql}
