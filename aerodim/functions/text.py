"""Scalar text derivations, all built from JVM-side Spark functions.

Each function maps a Column to a Column and stays inside whole-stage code
generation (regular expressions instead of higher-order array lambdas).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def initials(name: Column) -> Column:
    """First character of every piece of ``name`` split at single spaces.

    Empty pieces (from leading, trailing or repeated spaces) add nothing; case
    and punctuation are kept; a NULL name gives NULL.  Only the plain space
    separates pieces: tabs and no-break spaces are part of a piece.
    """
    first_chars = F.regexp_replace(name, r"([^ ])[^ ]*", "$1")
    return F.regexp_replace(first_chars, " ", "")


def decode(code: Column, mapping: Mapping[str, str], default: str) -> Column:
    """Exact, case-sensitive lookup of ``code`` in ``mapping``; else ``default``.

    NULL and unknown codes both give ``default``.
    """
    expr = None
    for key, value in mapping.items():
        expr = (F.when(code == key, value) if expr is None
                else expr.when(code == key, value))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def fill_missing(value: Column, tokens: Iterable[str | None], default: str) -> Column:
    """Replace NULL (when ``None`` is among ``tokens``) or any token by ``default``."""
    tokens = list(tokens)
    texts = [t for t in tokens if t is not None]
    missing = F.lit(False)
    if None in tokens:
        missing = value.isNull()
    if texts:
        missing = missing | F.coalesce(value.isin(texts), F.lit(False))
    return F.when(missing, F.lit(default)).otherwise(value)


def fold_name(name: Column) -> Column:
    """Trim, collapse runs of spaces, tabs and no-break spaces to one space, lower-case."""
    blank = "[ \t\u00a0]"
    collapsed = F.regexp_replace(name, f"{blank}+", " ")
    trimmed = F.regexp_replace(collapsed, f"^{blank}+|{blank}+$", "")
    return F.lower(trimmed)
