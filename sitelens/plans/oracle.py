"""Reference SQL for checking jobs against an independent engine.

Each ``sql/<job>.sql`` file states in plain SQL what a job returns for the
default parameters (country ``id``, the six sample technologies), over views
named after the source tables.  ``{cohort}`` expands to the shared definition
of the base cohort and ``{local_months}`` to local origins per country
and month.  Approximate jobs share the SQL of their exact form.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

# Approximate jobs checked against the exact statement of the same result.
_SAME_AS = {
    "lighthouse_monthly": "lighthouse_monthly_exact",
    "page_weight_monthly": "page_weight_monthly_exact",
}


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    names = [p.stem for p in _SQL_DIR.glob("*.sql") if not p.stem.startswith("_")]
    return sorted(names + list(_SAME_AS))


def reference_sql(name: str) -> str:
    """The reference SQL of a job, with shared parts expanded."""
    stem = _SAME_AS.get(name, name)
    text = (_SQL_DIR / f"{stem}.sql").read_text()
    for part in ("cohort", "local_months"):
        shared = (_SQL_DIR / f"_{part}.sql").read_text()
        shared = "\n".join(line for line in shared.splitlines() if not line.startswith("--"))
        text = text.replace("{" + part + "}", shared.strip())
    return text
