"""Row orderings and null-safe comparisons shared by ranking and merging."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def payload_order(columns: Sequence[str], prefix: str | None = None) -> list[Column]:
    """Ascending, NULLs-last sort keys over ``columns`` in order.

    Strings compare by UTF-8 bytes, which is Unicode code point order.
    """
    def ref(name: str) -> Column:
        return F.col(f"{prefix}.{name}" if prefix else name)

    return [ref(c).asc_nulls_last() for c in columns]


def null_safe_equal(columns: Sequence[str], left: str, right: str) -> Column:
    """True when every column is equal between two aliases, NULL equal to NULL."""
    checks = [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns]
    return reduce(lambda a, b: a & b, checks, F.lit(True))
