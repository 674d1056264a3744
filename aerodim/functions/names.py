"""Names for helper columns."""

from collections.abc import Iterable


def free_name(base: str, taken: Iterable[str]) -> str:
    """``base``, lengthened until no column of ``taken`` has it (in any case)."""
    used = {c.lower() for c in taken}
    while base.lower() in used:
        base += "_"
    return base
