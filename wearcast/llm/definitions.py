"""Single-node DuckDB reference queries, used as a baseline for jobs expressible in plain SQL."""

from importlib.resources import files


def definition(name: str) -> str:
    """Load a job's reference SQL. It expects views named after the input tables, with unique ids."""
    return (files("wearcast.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
