"""DuckDB reference SQL for the jobs, one file per job, named after it.

The files read the input tables as views named ``ratings``, ``movies``,
``rating_lines`` and ``movie_lines``.  Tests run each file and the Spark job on
the same tables and compare the results.  A line ``-- include: NAME`` is
replaced by the common table expressions of ``NAME.sql``.
"""

from __future__ import annotations

from importlib import resources

_INCLUDE = "-- include: "


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load(name: str) -> str:
    """The reference SQL of job ``name`` with its includes expanded."""
    lines = []
    for line in _text(name).splitlines():
        if line.startswith(_INCLUDE):
            lines.append(load(line[len(_INCLUDE):].strip()).rstrip().rstrip(";"))
        else:
            lines.append(line)
    return "\n".join(lines)


def reference_sql() -> dict[str, str]:
    """Every job that has reference SQL, by job name (include-only parts left out)."""
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            name = entry.name[: -len(".sql")]
            out[name] = load(name)
    return out
