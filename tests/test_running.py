"""Running totals against a plain loop, with one group that holds most rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from hashlogit.operators.running import running_totals


@pytest.fixture(autouse=True)
def several_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_running_totals_of_groups_larger_than_a_range(spark):
    pick = random.Random(5)
    rows = [(pick.choice(["hot"] * 7 + ["a", "b", None]), pick.choice([None, *range(40)]), i, pick.randrange(-5, 9)) for i in range(900)]
    table = spark.createDataFrame(rows, "name string, at long, id long, n long")
    found = running_totals(table, ["name"], ["at", "id"], {"total": (F.sum, F.col("n")), "mixed": (F.bit_xor, F.col("id"))})

    expected, sums = set(), {}
    for name, at, i, n in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        total, mixed = sums.get(name, (0, 0))
        sums[name] = total + n, mixed ^ i
        expected.add((name, at, i, n, *sums[name]))
    assert found.columns == ["name", "at", "id", "n", "total", "mixed"]
    assert {tuple(r) for r in found.collect()} == expected


def test_running_totals_of_an_empty_table(spark):
    table = spark.createDataFrame([], "name string, at long")
    assert running_totals(table, ["name"], ["at"], {"total": (F.sum, F.lit(1))}).count() == 0
