"""Reference implementations of the jobs in plain DuckDB SQL, for documentation and testing.

Each statement is a file in the ``sql`` folder next to the job's code. It is written for clarity, not for
scale. Three placeholders keep the files short:

- ``${name}`` includes the result of another statement;
- ``${name part=other}`` includes that result with its dependency ``part`` overridden by statement ``other``;
- ``{{name a; b}}`` expands the macro in file ``name``, substituting ``a`` and ``b`` for ``$1`` and ``$2``.
"""

import re
from pathlib import Path

_INCLUDE = re.compile(r"\$\{(\w+)\}")
_VARIANT = re.compile(r"\$\{(\w+) (\w+)=(\w+)\}")
_INNERMOST_CALL = re.compile(r"\{\{(\w+) ((?:(?!\{\{).)*?)\}\}", re.DOTALL)


def _file(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")


def _expand_macro(call: re.Match) -> str:
    arguments = call[2].split("; ")
    return re.sub(
        r"\$(\d)",
        lambda match: f"({arguments[int(match[1]) - 1]})",
        f"(\n{_file(call[1])})",
    )


def expand_sql(statement: str, **overrides: str) -> str:
    """Expand all placeholders into a self-contained statement. ``overrides`` replace included statements by name."""
    ctes: dict[str, str] = {}

    def expand_variant(match: re.Match) -> str:
        return f"({load_plain_sql(match[1], **{match[2]: load_plain_sql(match[3], **overrides)})})"

    def resolve(sql: str) -> str:
        while _INNERMOST_CALL.search(sql):
            sql = _INNERMOST_CALL.sub(_expand_macro, sql)
        for name in _INCLUDE.findall(sql):
            if name not in ctes:
                ctes[name] = resolve(overrides.get(name) or _file(name))
        return _VARIANT.sub(expand_variant, _INCLUDE.sub(r"\1", sql))

    body = resolve(statement)
    if not ctes:
        return body
    cte_definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{body})"


def load_plain_sql(name: str, **overrides: str) -> str:
    """Load and expand the named statement, which queries views named after the tables."""
    return expand_sql(_file(name), **overrides)
