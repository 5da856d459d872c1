"""Column expressions shared by the operators (all JVM-side built-ins)."""

from commonground.functions.columns import (
    day_of,
    keyed_sample_hash,
    keyed_sample_keep,
    month_index_of,
    month_label,
    month_of,
    pair_struct,
)

__all__ = [
    "day_of",
    "keyed_sample_hash",
    "keyed_sample_keep",
    "month_index_of",
    "month_label",
    "month_of",
    "pair_struct",
]
