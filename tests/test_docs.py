import re
from pathlib import Path

from navforge.queries import get_query_catalog


def test_documented_queries_match_catalog():
    text = (Path(__file__).parents[1] / "docs/queries.md").read_text(encoding="utf-8")
    assert set(re.findall(r"^\| `(\w+)` \|", text, re.MULTILINE)) == set(
        get_query_catalog()
    )
