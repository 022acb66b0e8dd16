"""Plain, unoptimised DuckDB SQL that states what the queries return. The tests compare the two.

``NAME.sql`` states the query ``NAME`` or a step that several share. A file reads the input tables under their
own names, and the files listed in its ``-- uses:`` line as if they were tables. There, ``NAME_after_edits`` is
what ``NAME`` gives once the feed of page edits has been applied to the pages.
"""

import re
from importlib.resources import files


def list_statement_names() -> set[str]:
    """The names of all SQL files."""
    return {
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }


def _resolve_steps(name: str) -> dict[str, str]:
    if (plain := name.removesuffix("_after_edits")) != name:
        return _resolve_steps("edited_pages") | {
            name: f"WITH wiki_pages AS (FROM edited_pages) FROM ({build_statement(plain)})"
        }
    text = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    steps = {}
    for used in " ".join(re.findall(r"^-- uses: (.*)$", text, re.MULTILINE)).split():
        steps |= _resolve_steps(used)
    return steps | {name: text}


def build_statement(name: str) -> str:
    """One self-contained statement for a file and all that it uses."""
    steps = ",\n".join(
        f"{step} AS MATERIALIZED (\n{text})"
        for step, text in _resolve_steps(name).items()
    )
    return f"WITH {steps}\nSELECT * FROM {name}"
