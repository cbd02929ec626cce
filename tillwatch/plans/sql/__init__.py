"""What the jobs return, stated a second time as plain DuckDB SQL over the raw tables. The tests compare the two.

Each ``<name>.sql`` beside this file defines one table and may select from the others by name. ``strip(column)`` stands
for removing Unicode white space at both ends.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"


@cache
def definitions() -> dict[str, str]:
    """The text of each SQL file, by the name of the table that it defines."""
    paths = (
        path for path in files(__package__).iterdir() if path.name.endswith(".sql")
    )
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in paths
    }


def _find_dependencies(query: str) -> list[str]:
    return sorted(
        set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query)) & set(definitions())
    )


def build_standalone_query(query: str, **replacements: str) -> str:
    """A query preceded by all the definitions that it needs, or by the given replacements for them."""
    texts = definitions() | replacements
    needs = {}
    pending = _find_dependencies(query)
    while pending:
        if (name := pending.pop()) not in needs:
            needs[name] = _find_dependencies(texts[name])
            pending += needs[name]
    tables = [
        f"{name} AS MATERIALIZED (\n{texts[name]})"
        for name in TopologicalSorter(needs).static_order()
    ]
    text = (
        "WITH "
        + ",\n".join([*tables, f"result AS (\n{query}\n)"])
        + "\nSELECT * FROM result"
    )
    stripped = f"'^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g'"
    return re.sub(
        r"\bstrip\(([\w.]+)\)",
        lambda call: f"regexp_replace({call[1]}, {stripped})",
        text,
    )


def build_table_query(name: str) -> str:
    """The complete SQL for one defined table."""
    return build_standalone_query(definitions()[name])
