"""Cohort names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitelens.functions.catalog import BASE_COHORT


class CohortNameError(ValueError):
    """Two cohorts would be stored under the same name."""


def cohort_name(technology: str) -> str:
    """A technology's cohort name: lower case, ``.`` and space turned into ``_``."""
    return technology.lower().replace(".", "_").replace(" ", "_")


def cohort_name_col(app: Column | str) -> Column:
    """Column form of :func:`cohort_name`."""
    col = F.col(app) if isinstance(app, str) else app
    return F.translate(F.lower(col), ". ", "__")


def checked_cohort_names(technologies: list[str]) -> dict[str, str]:
    """Map each technology to its cohort name, refusing collisions.

    A name that equals the base cohort's or another technology's would make
    one cohort overwrite another, so it raises :class:`CohortNameError`.
    """
    names: dict[str, str] = {}
    seen = {BASE_COHORT: "the base cohort"}
    for tech in technologies:
        name = cohort_name(tech)
        if name in seen:
            raise CohortNameError(
                f"technology {tech!r} gets cohort name {name!r}, already used by {seen[name]}")
        seen[name] = repr(tech)
        names[tech] = name
    return names
