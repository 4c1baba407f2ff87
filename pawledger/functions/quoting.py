"""Helpers for quoting and escaping Python values in Spark SQL."""

from collections.abc import Iterable


def literal(value: str) -> str:
    """Build a SQL string literal, escaping quotes and preventing ``${variable}`` substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
    return f"'{escaped}'"


def identifier(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_in(expr: str, values: Iterable[str]) -> str:
    """Build an ``IN`` predicate that checks whether ``expr`` equals one of ``values``."""
    return f"{expr} IN ({', '.join(map(literal, values))})"


def string_array(values: Iterable[str]) -> str:
    """Build a SQL array of string literals."""
    return f"array({', '.join(map(literal, values))})"
