"""Reference implementations of the queries, in plain DuckDB SQL over the input tables.

The statements favour clarity over scalability: they follow the definitions literally, with
all-pairs joins and full sorts. This makes them an independent check on the Spark jobs.

A file declares its dependencies in a line such as `-- uses: run_months, silver_attributes`.
"""

import re
from importlib import resources

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statements() -> dict[str, str]:
    """Return self-contained SQL statements by name, with dependencies inlined as CTEs."""
    files = (
        file
        for file in resources.files(__package__).iterdir()
        if file.name.endswith(".sql")
    )
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        return [
            *(dep for direct in direct_deps for dep in resolve_dependencies(direct)),
            name,
        ]

    def build_statement(name: str) -> str:
        ctes = (
            f"{dep} AS (\n{sql_by_name[dep]})"
            for dep in dict.fromkeys(resolve_dependencies(name))
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sorted(sql_by_name)}
