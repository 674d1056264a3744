"""Column expressions: text derivations and row orderings."""

from aerodim.functions.text import decode, fill_missing, fold_name, initials
from aerodim.functions.ordering import payload_order, null_safe_equal

__all__ = [
    "decode",
    "fill_missing",
    "fold_name",
    "initials",
    "payload_order",
    "null_safe_equal",
]
