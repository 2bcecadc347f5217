"""Labels other than 0 and 1, huge labels and text logs of several files. All lines are made up."""

from __future__ import annotations

import os

from hashlogit.operators import encoding as E
from hashlogit.sources.logs import parse_label_pairs, read_text_log
from hashlogit.spec import LogSpec

SPEC = LogSpec(cat_cols=1, num_cols=1, buckets=10)


def test_every_valid_line_is_encoded_and_only_clicks_are_trained_on(spark):
    lines = spark.createDataFrame(
        [(1, "0,a,1"), (2, "1,a,2"), (3, "2,a,3"), (4, "x,a,4"), (5, "5000000000000000000,b,5")], "line_id long, line string"
    )
    features, labels = E.encode_training_log(lines, SPEC)
    assert {r.row_id for r in features.collect()} == {1, 2, 3, 5}
    assert {r.row_id: r.y for r in labels.collect()} == {1: -1, 2: 1, 3: 3, 5: None}
    assert {r.line_id for r in E.training_records(lines, SPEC).collect()} == {1, 2}


def test_huge_outcome_does_not_end_the_job(spark):
    lines = spark.createDataFrame([(1, "7,1"), (2, "8,5000000000000000000")], "line_id long, line string")
    assert {r.id: r.y for r in parse_label_pairs(lines).collect()} == {"7": 1, "8": None}


def test_text_lines_are_numbered_by_file_and_position(spark, scratch):
    sizes = {"a": 3, "b": 400, "c": 50}
    for name, n in sizes.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as file:
            file.writelines(f"{name}{i}\n" for i in range(n))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500b")
    try:
        rows = read_text_log(spark, scratch).orderBy("line_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.line for r in rows] == [f"{name}{i}" for name, n in sizes.items() for i in range(n)]
    assert [r.line_id for r in rows] == list(range(453))


def test_reasons_are_found_without_a_split(spark, capsys):
    texts = ["", "\r", "1,a", "x,a,b,1,2", "1,a,b,1,2", "2,a,b,1,2", "1,a,b,1,2\r", None]
    lines = spark.createDataFrame([(i, "f", t) for i, t in enumerate(texts)], "line_id long, file string, line string")
    found = E.quarantine(lines, LogSpec(cat_cols=2, num_cols=2))
    assert {r.line_id: r.reason for r in found.collect()} == {
        0: "blank", 1: "blank", 2: "field_count", 3: "bad_head", 5: "bad_label", 7: "bad_head"
    }
    E.quarantine(lines.repartition(2), LogSpec(cat_cols=2, num_cols=2)).groupBy("reason").count().explain()
    assert "split(" not in capsys.readouterr().out
