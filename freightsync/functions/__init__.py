"""Scalar column functions: the cleaning rules of the replica."""

from freightsync.functions.clean import (
    MEASURE_TYPE,
    ZERO_DATE,
    apply_rule,
    blank_to_null,
    null_to_blank,
    null_to_zero_date,
    to_measure,
    trimmed_key,
    zero_date,
    zero_date_to_null,
)

__all__ = [
    "MEASURE_TYPE",
    "ZERO_DATE",
    "apply_rule",
    "blank_to_null",
    "null_to_blank",
    "null_to_zero_date",
    "to_measure",
    "trimmed_key",
    "zero_date",
    "zero_date_to_null",
]
