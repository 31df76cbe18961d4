"""DuckDB SQL statements that state what a job returns, used to cross-check
the Spark jobs.  Each statement reads the input tables registered as views
under their own names (``ontime_lines``, ``coupon_lines``, ``lookups``,
``itinerary_store``) and lives in a ``.sql`` file named after the job."""

from __future__ import annotations

from importlib import resources


def oracle_statements() -> dict[str, str]:
    out = {}
    for item in resources.files(__name__).iterdir():
        name = item.name
        if name.endswith(".sql") and not name.startswith("_"):
            out[name[: -len(".sql")]] = item.read_text()
    return out
