"""End-to-end jobs, one per query, each a function of ``(spark, data_dir)``.

Each job reads the landed tables in ``data_dir`` and returns a DataFrame.
Jobs whose result can be stated in SQL ship that SQL beside them as a
``.sql`` file of the same name, used by the tests as an independent check.
Those files read the relations defined once in ``relations.sql``;
``reference_sql`` puts both together.
"""

from __future__ import annotations

from importlib import resources

RELATIONS = "relations"
#: Landed columns of jobs that read more than most and less than all, as a pattern.
RECORDS = {
}


def _sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    files = (p.name for p in resources.files(__package__).iterdir())
    return sorted(f[:-4] for f in files if f.endswith(".sql") and f != f"{RELATIONS}.sql")
