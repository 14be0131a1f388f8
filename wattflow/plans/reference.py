"""Reference SQL for the jobs of `jobs.py`, written for DuckDB over the feed tables as views.

Each `<job>.sql` file states what the job of that name returns with the
same default parameters, independently of the Spark code; the tests compare
the two.  Shared building blocks live in `_<name>.sql` files and are
prepended as common table expressions.
"""

from __future__ import annotations

from importlib import resources

_FRAGMENT = "-- uses: "


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def _expand(text: str) -> str:
    """Prepend the CTE fragments named on '-- uses:' lines."""
    uses = []
    for line in text.splitlines():
        if line.startswith(_FRAGMENT):
            uses += [u.strip() for u in line[len(_FRAGMENT):].split(",") if u.strip()]
    if not uses:
        return text
    ctes = ",\n".join(_read(f"_{u}.sql").strip() for u in uses)
    body = "\n".join(line for line in text.splitlines() if not line.startswith(_FRAGMENT)).strip()
    if body.lower().startswith("with "):
        return "WITH " + ctes + ",\n" + body[5:]
    return "WITH " + ctes + "\n" + body


def reference_sql() -> dict[str, str]:
    """Reference SQL per job name."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        name = entry.name
        if name.endswith(".sql") and not name.startswith("_"):
            out[name[:-4]] = _expand(entry.read_text(encoding="utf-8"))
    return out
