"""Load and render the DuckDB reference queries stored as ``.sql`` files alongside the jobs.

The queries use brute-force comparisons and share no logic with the Spark code, so they serve as a
readable specification of each job and an independent check on small datasets. A query may select
from the input tables and, by name, from any other file listed in its ``-- uses:`` directive.
"""

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)

# METRES(a, b) expands to the haversine distance between two rows or structs with lat and lon fields.
_METRES_MACRO_PATTERN = re.compile(r"\bMETRES\(([\w.]+), ([\w.]+)\)")
_HAVERSINE_TEMPLATE = (
    r"(2 * 6371000 * asin(sqrt(pow(sin(radians(\2.lat - \1.lat) / 2), 2)"
    r" + cos(radians(\1.lat)) * cos(radians(\2.lat)) * pow(sin(radians(\2.lon - \1.lon) / 2), 2))))"
)


@cache
def sql_files() -> dict[str, Path]:
    """Return the path of every ``.sql`` file in the package, keyed by file stem."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def render_sql(name: str) -> str:
    """Render the named query as one statement over the input tables, inlining its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files()[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(
            r"\w+", " ".join(_USES_DIRECTIVE_PATTERN.findall(sql))
        ):
            add_cte(dependency)
        ctes.setdefault(cte_name, _METRES_MACRO_PATTERN.sub(_HAVERSINE_TEMPLATE, sql))

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
