"""The analyses: each is a function of a :class:`~wardscope.ClinicalTables` bundle.

* :mod:`wardscope.plans.profiles`  anchor admissions and their profiles
* :mod:`wardscope.plans.vitals`    vital-sign series, counts and timelines
* :mod:`wardscope.plans.cohorts`   the age and device ICU cohort and its outcomes
* :mod:`wardscope.plans.units`     time per care unit and group comparisons
* :mod:`wardscope.plans.episodes`  ages, durations and per-admission lists for everyone
* :mod:`wardscope.plans.quality`   consistency checks of the clinical tables

Reference SQL for DuckDB, one file per analysis (``sql/<name>.sql``), states
what each analysis returns independently of the Spark code; the tests compare
the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement of analysis ``name`` over tables registered by name."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
