from pyspark.sql import functions as F

from hashlogit.operators import encoding as E
from hashlogit.spec import LogSpec

SPEC = LogSpec(cat_cols=2, num_cols=2, buckets=100)

# A four-row training log (made up for the test): label, c1, c2, n1, n2.
LOG = ["1,a,x,0.5,2", "0,b,x,1.5,", "1,a,,-1,1", "0,b,y,oops,0"]
EXPECTED = {
    0: {0: 1.0, 1: 0.5, 2: 2.0, 100: 1.0, 123: 1.0},
    1: {0: 1.0, 1: 1.5, 101: 1.0, 123: 1.0},
    2: {0: 1.0, 1: -1.0, 2: 1.0, 100: 1.0},
    3: {0: 1.0, 2: 0.0, 101: 1.0, 124: 1.0},
}


def lines(spark, texts):
    return spark.createDataFrame([(i, "f", t) for i, t in enumerate(texts)], "line_id long, file string, line string")


def test_features_of_the_four_row_log(spark):
    feats, labels = E.encode_training_log(lines(spark, LOG), SPEC)
    got = {}
    for r in feats.collect():
        got.setdefault(r["row_id"], {})[r["feature_id"]] = r["value"]
    assert got == EXPECTED
    assert {r["row_id"]: r["y"] for r in labels.collect()} == {0: 1, 1: -1, 2: 1, 3: -1}


def test_examples_are_sorted_and_match_long_form(spark):
    ex = E.build_examples(E.training_records(lines(spark, LOG), SPEC), SPEC).collect()
    for r in ex:
        assert r["indices"] == sorted(r["indices"])
        assert dict(zip(r["indices"], r["values"])) == EXPECTED[r["row_id"]]


def test_invalid_lines_are_dropped(spark):
    texts = [
        "label,c1,c2,n1,n2",  # header
        "",  # blank
        "1,a,x,1",  # four fields
        "1,a,x,1,2,3",  # six fields
        "-1,a,x,1,2", "1.0,a,x,1,2", ",a,x,1,2", " 1,a,x,1,2",
        '1,"a,b",x,1,2',  # quotes mean nothing: six fields
        "1,a,x,1,2",  # the only valid line
    ]
    valid = E.filter_valid_rows(lines(spark, texts), SPEC).collect()
    assert [r["line_id"] for r in valid] == [len(texts) - 1]


def test_crlf_and_lf_give_equal_features(spark):
    lf = E.encode_training_log(lines(spark, LOG), SPEC)[0]
    crlf = E.encode_training_log(lines(spark, [t + "\r" for t in LOG]), SPEC)[0]
    assert sorted(map(tuple, lf.collect())) == sorted(map(tuple, crlf.collect()))


def test_other_delimiters_split_literally(spark):
    for delim in ["|", "\t", "::"]:
        spec = LogSpec(cat_cols=2, num_cols=2, buckets=100, delimiter=delim)
        texts = [t.replace(",", delim) for t in LOG]
        feats, _ = E.encode_training_log(lines(spark, texts), spec)
        got = {}
        for r in feats.collect():
            got.setdefault(r["row_id"], {})[r["feature_id"]] = r["value"]
        assert got == EXPECTED, delim


def test_non_finite_cells_are_skipped_and_rows_kept(spark):
    texts = ["1,a,x,nan,inf", "1,a,x,1.5d,Infinity"]
    feats, labels = E.encode_training_log(lines(spark, texts), SPEC)
    assert labels.count() == 2
    assert sorted(r["feature_id"] for r in feats.where(F.col("feature_id").isin(1, 2)).collect()) == []


def test_label_two_is_kept_in_labels_but_not_trainable(spark):
    df = lines(spark, ["2,a,x,1,2", "00,a,x,1,2", "01,a,x,1,2"])
    ys = {r["line_id"]: r["y"] for r in E.extract_labels(E.filter_valid_rows(df, SPEC)).collect()}
    assert ys == {0: 3, 1: -1, 2: 1}
    assert sorted(r["line_id"] for r in E.training_records(df, SPEC).collect()) == [1, 2]
    reasons = {r["line_id"]: r["reason"] for r in E.quarantine(df, SPEC).collect()}
    assert reasons == {0: "bad_label"}


def test_test_ids_stay_strings(spark):
    df = lines(spark, ["7,a,x,1,2", "10,a,x,1,2", "007,a,x,1,2", "id,a,x,1,2", "x12,a,x,1,2"])
    ids = sorted({r["ID"] for r in E.encode_test_log(df, SPEC).collect()})
    assert ids == ["007", "10", "7"]


def test_typed_table_entries(spark):
    from hashlogit.spec import TableSpec

    spec = TableSpec(id_col="id", numeric=("n",), categorical=("c", "d"), buckets=100)
    df = spark.createDataFrame([(1, 2.5, "a", None), (2, None, "", "ab")], "id long, n double, c string, d string")
    got = sorted(map(tuple, E.encode_table(df, spec).collect()))
    assert got == [(1, 0, 1.0), (1, 1, 2.5), (1, 2 + 97, 1.0), (2, 0, 1.0), (2, 102 + 61, 1.0)]


def test_checking_a_line_splits_it_once(spark, capsys):
    records = E.training_records(lines(spark, LOG).union(lines(spark, ["1,a,x,1e999,2\r", "1\r"])), SPEC)
    assert [r.nums for r in records.where("line_id = 0").orderBy("nums").collect()] == [["0.5", "2"], ["1e999", "2"]]
    records = E.training_records(spark.range(3).selectExpr("id as line_id", "cast(id as string) as line"), SPEC)
    records.explain()
    checks = [row for row in capsys.readouterr().out.splitlines() if "Filter" in row]
    assert checks and all(row.count("split(") <= 1 for row in checks)


def test_entries_come_from_whole_lines(spark, capsys):
    cells = [" +5. ", "1e999", "-.5e1", "1e-999", "+-1", "0x1", "", " "]
    df = lines(spark, [f"1,{text},é ü{text * 40},{cell},7" for text in ("", "ab") for cell in cells])
    records = E.training_records(df, SPEC)
    got = sorted(map(tuple, E.encode_features(records, SPEC).where("feature_id > 0").collect()))
    cats = E.hash_categoricals(records, SPEC).selectExpr("line_id", "feature_id", "1D")
    assert got == sorted(map(tuple, cats.union(E.parse_numerics(records)).collect()))
    E.build_examples(E.training_records(df.repartition(2), SPEC), SPEC).explain()
    assert "split(" not in capsys.readouterr().out
