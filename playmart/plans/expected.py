"""DuckDB queries for the plans' expected results. Each extract must be registered as a view of the same name."""

from importlib.resources import files


def load_expected_sql(name: str) -> str:
    """Load ``sql/<name>.sql`` and its dependencies as one self-contained query.

    A directive such as ``-- uses: plays, song_records = stage_songs`` prepends other files as common table
    expressions (CTEs), named after the file or the alias before the equals sign. Files listed in
    ``-- apart:`` are resolved in their own scope, so each can define the same CTE name differently.
    """
    ctes: dict[str, str] = {}
    body = _resolve_dependencies(name, ctes)
    if not ctes:
        return body
    definitions = ",\n".join(f"{alias} AS (\n{query})" for alias, query in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{body})"


def _resolve_dependencies(name: str, ctes: dict[str, str]) -> str:
    body = files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    for alias in _parse_directive(body, "-- apart:"):
        ctes[alias] = load_expected_sql(alias)
    for dependency in _parse_directive(body, "-- uses:"):
        alias, _, source = (part.strip() for part in dependency.partition("="))
        if alias not in ctes:
            query = _resolve_dependencies(source or alias, ctes)
            ctes[alias] = query
    return body


def _parse_directive(body: str, prefix: str) -> list[str]:
    lines = [
        line.removeprefix(prefix)
        for line in body.splitlines()
        if line.startswith(prefix)
    ]
    return [name.strip() for line in lines for name in line.split(",")]
