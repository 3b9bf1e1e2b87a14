"""Reference SQL kept beside the plans.

Some jobs carry a plain-SQL statement of what they compute, written for DuckDB
over the same tables registered as views under their names. The test suite runs
both and compares; the statements also document the semantics in a second form.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ["wayfarer.plans", "wayfarer.operators", "wayfarer.sources"]


def statement(name: str) -> str:
    """The SQL text of ``<name>.sql`` from the plan or operator package."""
    for package in _PACKAGES:
        res = resources.files(package) / f"{name}.sql"
        if res.is_file():
            return res.read_text(encoding="utf-8")
    raise KeyError(name)


def available() -> dict[str, str]:
    out = {}
    for package in _PACKAGES:
        for res in resources.files(package).iterdir():
            if res.name.endswith(".sql"):
                out[res.name[:-4]] = res.read_text(encoding="utf-8")
    return out
