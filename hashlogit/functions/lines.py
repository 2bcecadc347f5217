"""Feature entries of whole log lines.

A batch of lines is split, its numbers read and its texts hashed column by column with Arrow
and NumPy, which costs a fraction of building arrays of fields and entries line by line.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column
from pyspark.sql import functions as F

from hashlogit.functions.hashing import fold_bytes
from hashlogit.functions.parsing import DECIMAL_PATTERN
from hashlogit.spec import HASH_BASE, LogSpec


def read_decimals(cells: pa.Array) -> np.ndarray:
    """The finite decimal in each cell, spaces around it aside; NaN or infinite where there is none."""
    trimmed = pa.compute.ascii_trim(cells, " ")
    found = pa.compute.match_substring_regex(trimmed, DECIMAL_PATTERN)
    texts = pa.compute.ascii_ltrim(trimmed.filter(found), "+")
    try:
        numbers = texts.cast(pa.float64()).to_numpy(zero_copy_only=False)
    except pa.ArrowInvalid:  # a number beyond the range of a double
        numbers = np.array([float(text) for text in texts.to_pylist()])
    out = np.full(len(cells), np.nan)
    out[found.to_numpy(zero_copy_only=False)] = numbers
    return out


def _entries(lines: pa.Array, spec: LogSpec) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Where each line's entries begin, their feature ids and their values."""
    n, first_cat = len(lines), 1 + spec.num_cols
    fields = pa.compute.split_pattern(lines, spec.delimiter).flatten()
    place = np.arange(n * spec.n_fields).reshape(n, spec.n_fields)
    cats = fields.take(pa.array(place[:, 1:1 + spec.cat_cols].ravel()))
    nums = fields.take(pa.array(place[:, 1 + spec.cat_cols:].ravel()))
    # side by side for each line: bias, numerics, categoricals
    ids = np.tile(np.arange(spec.n_fields), (n, 1))
    values = np.ones(ids.shape)
    used = np.ones(ids.shape, bool)
    values[:, 1:first_cat] = read_decimals(nums).reshape(n, spec.num_cols)
    used[:, 1:first_cat] = np.isfinite(values[:, 1:first_cat])
    hashes = fold_bytes(cats, spec.buckets, HASH_BASE).to_numpy().reshape(n, spec.cat_cols)
    ids[:, first_cat:] = first_cat + spec.buckets * np.arange(spec.cat_cols) + hashes
    used[:, first_cat:] = pa.compute.binary_length(cats).to_numpy().reshape(n, spec.cat_cols) > 0
    ends = np.concatenate([[0], np.cumsum(used.sum(1))]).astype(np.int32)
    return pa.array(ends), pa.array(ids[used]), pa.array(values[used])


def line_entries(line: Column, spec: LogSpec) -> Column:
    """All entries of a valid line without its line ending, in ascending id order: bias, numerics, categoricals."""

    def entries(lines: pa.Array) -> pa.Array:
        ends, ids, values = _entries(lines, spec)
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([ids, values], ["feature_id", "value"]))

    return F.arrow_udf(entries, "array<struct<feature_id:bigint,value:double>>")(line)


def packed_line_entries(line: Column, spec: LogSpec) -> Column:
    """The entries of :func:`line_entries` as one array of ids, ``feature_id``, and one of values, ``value``."""

    def entries(lines: pa.Array) -> pa.Array:
        ends, ids, values = _entries(lines, spec)
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, part) for part in (ids, values)], ["feature_id", "value"])

    return F.arrow_udf(entries, "struct<feature_id:array<bigint>,value:array<double>>")(line)
