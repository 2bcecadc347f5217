"""Known history and column drift against plain loops on small made-up logs."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from hashlogit.plans.drift import column_drift
from hashlogit.plans.history import known_history
from hashlogit.spec import LogSpec


@pytest.fixture(autouse=True)
def several_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_history_knows_only_what_had_arrived(spark):
    pick = random.Random(1)
    moment = lambda n: dt.datetime(2026, 6, 1, tzinfo=dt.UTC) + dt.timedelta(minutes=n)
    rows = []
    for i in range(400):  # few minutes, so that many times are equal; some events arrive late
        at = pick.randrange(60)
        rows.append((i, moment(at), moment(at + pick.choice([0, 0, 1, 30])), pick.choice([7] * 5 + [8, 9]), pick.choice(["a", "A", " a"]), pick.randrange(3), pick.choice([0, 1, None])))
    table = spark.createDataFrame(rows, "imp_id long, ts timestamp, arrival_ts timestamp, user_id long, site string, ad_id long, label int")
    found = {r.imp_id: tuple(r)[1:] for r in known_history(table).collect()}
    expected = {}
    for row in rows:
        counts = []
        for at in (3, 4, 5):
            known = [k for k in rows if k[at] == row[at] and k[2] < row[1]]
            counts += [len(known), sum(k[6] == 1 for k in known)]
        expected[row[0]] = tuple(counts)
    assert found == expected


def test_drift_of_small_logs(spark):
    spec = LogSpec(cat_cols=2, num_cols=3)
    log = lambda lines: spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, line string")
    train = log(["1,a,,1,5,", "0,a,,2,5,", "1,b,,2,x,", "0,,,3,,", "head,a,b,1,2,3"])
    test = log(["10,a,,2,5,1", "11,c,,9,,2", "12,c,z,9,7,3\r"])
    found = {r.column: tuple(r)[1:] for r in column_drift(train, test, spec).collect()}
    assert found == {
        1: (pytest.approx(1 / 4), 0, pytest.approx(2 / 3), pytest.approx(2 / 3)),
        2: (1, pytest.approx(2 / 3), None, None),
        3: (0, 0, pytest.approx(2 / 3), None),
        4: (pytest.approx(1 / 2), pytest.approx(1 / 3), pytest.approx(1 / 2), None),
        5: (1, 0, None, None),
    }
    none = {tuple(r)[1:] for r in column_drift(train.limit(0), test.limit(0), spec).collect()}
    assert none == {(None, None, None, None)}
