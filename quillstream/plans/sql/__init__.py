"""Reference SQL (DuckDB dialect) stating what some batch jobs return.

Each file is named for the job whose result it states and runs over views that carry
the job tables' names. The test suite compares each job with its statement.
"""

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}
