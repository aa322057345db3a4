"""DuckDB statements that state what each job returns, used as tests of the jobs.

Each statement runs over the panel tables registered as views under their
table names. They restate the rules independently of the Spark code: exact
half-up rounding of decimal quotients is done on scaled integers, since DuckDB
divides decimals in binary floating point.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    """Text of ``<name>.sql`` with its shared fragments filled in."""
    return expand((_HERE / f"{name}.sql").read_text(), name)


def expand(text: str, name: str = "statement") -> str:
    """Fill the ``{{fragment}}`` placeholders of a statement."""
    parts = {"{{" + p.stem[1:] + "}}": p.read_text().strip() for p in _HERE.glob("_*.sqlpart")}
    while "{{" in text:
        before = text
        for key, part in parts.items():
            text = text.replace(key, part)
        if text == before:
            raise KeyError(f"unknown fragment in {name}.sql")
    return text


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
