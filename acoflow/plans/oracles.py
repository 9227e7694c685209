"""Independent SQL statements of what some jobs return, for testing them.

Each statement is a `.sql` file beside the operator module that computes the
job, named after the job. The SQL is written for DuckDB over the raw input
tables registered as views under their own names; tests run it and compare
the rows with the Spark job's rows. The second line of a file may say

- `-- follows: <name>`: it continues the subqueries in `shared_sql/<name>.sql`;
- `-- reads: <name>, ...`: it selects from the results of other statements.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The complete SQL text of one statement."""
    folder = resources.files("acoflow.operators")
    title, second, *rest = (folder / f"{name}.sql").read_text().splitlines()
    if second.startswith("-- follows: "):
        second = (folder / "shared_sql" / f"{second.removeprefix('-- follows: ')}.sql").read_text()
    elif second.startswith("-- reads: "):
        others = second.removeprefix("-- reads: ").split(", ")
        second = "with " + ",\n".join(f"{other} as (\n{statement(other)}\n)" for other in others)
    return "\n".join([title, second, *rest])


def oracle_statements() -> dict[str, str]:
    """Job name -> SQL text, for every statement shipped with the operators."""
    files = resources.files("acoflow.operators").iterdir()
    return {name: statement(name) for name in sorted(f.name[:-4] for f in files if f.name.endswith(".sql"))}
