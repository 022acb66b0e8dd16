"""Plain, unoptimised DuckDB SQL for the corpus queries whose whole result SQL can state. The tests compare the two."""

from importlib.resources import files


def get_query_sql(name: str) -> str:
    """The SQL that states the query ``name``. It reads the input tables under their own names."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
