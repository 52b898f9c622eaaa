"""Collects the DuckDB reference SQL kept beside each workload's code."""

from __future__ import annotations

import importlib
import pkgutil
from pathlib import Path


def sql_files() -> dict[str, Path]:
    """Every ``<query>.sql`` file under ``quarry/plans``, keyed by query name."""
    root = Path(__file__).parent / "plans"
    return {p.stem: p for p in sorted(root.rglob("*.sql")) if not p.stem.startswith("_")}


def all_reference_sql() -> dict[str, str]:
    out = {name: path.read_text() for name, path in sql_files().items()}
    for mod in pkgutil.walk_packages([str(Path(__file__).parent / "plans")], prefix="quarry.plans."):
        module = importlib.import_module(mod.name)
        out.update(getattr(module, "REFERENCE_SQL", {}))
    return out
