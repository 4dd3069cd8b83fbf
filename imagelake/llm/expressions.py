"""Small builders for SQL expressions over arrays."""

from __future__ import annotations

#: Words of a text: runs without spaces and the control characters 9 to 13.
WORD = r"[^\\x20\\x09-\\x0D]+"


def let(name: str, value: str, body: str) -> str:
    """``body`` with ``name`` standing for ``value``, which is computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"
