"""Reusable column expressions: value rules, 32-bit range, request dedupe."""

from diskledger.functions.rules import (
    RULES_BY_COLUMN,
    VALUE_RULES,
    all_of,
    any_of,
    fits_int32,
    one_row_per_seq,
    rule_holds,
)

__all__ = [
    "RULES_BY_COLUMN",
    "VALUE_RULES",
    "all_of",
    "any_of",
    "fits_int32",
    "one_row_per_seq",
    "rule_holds",
]
