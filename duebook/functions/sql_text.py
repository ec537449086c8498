"""Quoting and escaping of identifiers and literals taken from the data, to prevent SQL injection."""

from __future__ import annotations

import re
from collections.abc import Sequence


def sql_name(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """Build a SQL string literal. Unsafe values are hex-encoded so escapes and placeholders cannot alter them."""
    is_safe = re.fullmatch(r"[\w ./-]*", value, re.ASCII) and "__THIS__" not in value
    return f"'{value}'" if is_safe else f"string(X'{value.encode().hex()}')"


def sql_in(expression: str, values: Sequence[str]) -> str:
    """Build an ``IN`` predicate for ``expression``, or ``false`` if ``values`` is empty."""
    return (
        f"{expression} IN ({', '.join(map(sql_text, values))})" if values else "false"
    )
