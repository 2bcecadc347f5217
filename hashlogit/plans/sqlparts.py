"""Shared fragments of the reference SQL (DuckDB dialect) that states what the
jobs compute, for checking them against an independent engine.

The fragments rebuild the same definitions as the Spark code: literal split
on ``,``, one trailing CR removed, 61 fields with an all-digit head, the byte
hash ``poly``, finite decimals only.
"""

from __future__ import annotations

# Finite decimal accepted in numeric cells (after trimming spaces).
DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def poly_sql(expr: str, modulus: int) -> str:
    """Byte hash ``acc = (179 * acc + b) mod M`` over the UTF-8 bytes of ``expr``."""
    return (
        f"list_reduce(list_transform(range(octet_length(encode({expr}))), "
        f"lambda i: ('0x' || substr(hex(encode({expr})), 2*i+1, 2))::BIGINT), "
        f"lambda acc, b: (acc*179 + b) % {modulus}, 0::BIGINT)"
    )


def decimal_sql(expr: str) -> str:
    """The parsed value of a numeric cell, or NULL."""
    t = f"trim({expr})"
    return (
        f"CASE WHEN regexp_full_match({t}, '{DECIMAL_RE}') "
        f"AND NOT isinf(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END"
    )


def lines_cte(table: str, name: str) -> str:
    """``name``: every line with ``clean`` text, ``fields`` and validity."""
    return (
        f"{name} AS (SELECT line_id, file, line, clean, fields, "
        f"len(fields) = 61 AND regexp_full_match(fields[1], '[0-9]+') AS ok "
        f"FROM (SELECT *, string_split(clean, ',') AS fields FROM "
        f"(SELECT *, regexp_replace(line, '\\r\\z', '') AS clean FROM {table})))"
    )


def entries_cte(valid: str, name: str, id_col: str = "line_id") -> str:
    """``name``: ``rid, feature_id, value`` entries of valid lines in ``valid``."""
    cat = poly_sql("v.fields[1 + c.i]", 100)
    num = decimal_sql("v.fields[38 + n.j]")
    return (
        f"{name} AS ("
        f"SELECT {id_col} AS rid, 0::BIGINT AS feature_id, 1.0::DOUBLE AS value FROM {valid} "
        f"UNION ALL SELECT v.{id_col}, n.j::BIGINT, {num} FROM {valid} v CROSS JOIN range(1, 24) n(j) "
        f"WHERE {num} IS NOT NULL "
        f"UNION ALL SELECT v.{id_col}, (24 + 100 * (c.i - 1) + {cat})::BIGINT, 1.0::DOUBLE "
        f"FROM {valid} v CROSS JOIN range(1, 38) c(i) WHERE v.fields[1 + c.i] <> '')"
    )


def loss_term_sql(t: str) -> str:
    """Stable ``ln(1 + e^-t)``."""
    return f"(greatest(-({t}), 0) + ln(1 + exp(-abs({t}))))"
