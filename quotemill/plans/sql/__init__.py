"""DuckDB SQL stating what some queries return, used to test them."""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def load(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()
