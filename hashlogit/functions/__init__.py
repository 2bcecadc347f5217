"""Column expressions shared by the operators: byte hashing, log parsing and the
numerically stable logistic terms."""

from hashlogit.functions.hashing import poly_hash, poly_hashes
from hashlogit.functions.lines import line_entries, packed_line_entries
from hashlogit.functions.logistic import (
    hessian_weight,
    logistic_loss_term,
    negative_residual,
)
from hashlogit.functions.parsing import (
    count_fields,
    decimal_value,
    is_digits,
    is_finite,
    parse_decimal,
    split_literal,
    strip_line_ending,
)

__all__ = [
    "poly_hash",
    "poly_hashes",
    "line_entries",
    "packed_line_entries",
    "hessian_weight",
    "logistic_loss_term",
    "negative_residual",
    "count_fields",
    "decimal_value",
    "is_digits",
    "is_finite",
    "parse_decimal",
    "split_literal",
    "strip_line_ending",
]
