"""SQL definitions of the named queries.

Each ``.sql`` file contains one SELECT over the input tables. It can also read the results of other files by
declaring them as dependencies with ``-- uses: a, b``. An ``-- include: c`` directive is replaced with the text of
that file, which lets several statements apply the same logic to different inputs.
"""

import re
from functools import cache
from importlib.resources import files


def build_statement(name: str) -> str:
    """Build a self-contained statement from the named SQL file, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    ctes = re.sub(r"-- include: (\w+)", lambda match: _load_sql_files()[match[1]], ctes)
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_statement(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _load_sql_files()


def _resolve_dependencies(name: str) -> list[str]:
    """Return the file's transitive dependencies in dependency order, followed by the file itself."""
    directives = re.findall(r"^-- uses: (.+)$", _load_sql_files()[name], re.MULTILINE)
    return [
        cte_name
        for directive in directives
        for dependency in directive.split(", ")
        for cte_name in _resolve_dependencies(dependency)
    ] + [name]


@cache
def _load_sql_files() -> dict[str, str]:
    subdirs = (entry for entry in files(__package__).iterdir() if entry.is_dir())
    sql_files = (
        file
        for subdir in subdirs
        for file in subdir.iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }
