"""DuckDB reference SQL for the parts of the corpus queries that SQL can express."""

from importlib.resources import files


def load_sql(name: str) -> str:
    """Load the statement in `sql/NAME.sql`, which assumes its input tables have unique ids."""
    return (files("payledger.llm") / "sql" / f"{name}.sql").read_text()
