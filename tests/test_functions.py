from pyspark.sql import functions as F

from hashlogit.functions import count_fields, is_digits, parse_decimal, poly_hash, poly_hashes, split_literal, strip_line_ending


def test_poly_hash_matches_known_values(spark):
    df = spark.createDataFrame([("a",), ("ab",), ("é",), ("click",), ("1,a,x,0.5,2",), ("",), (None,)], "s string")
    rows = df.select(
        "s",
        poly_hash(F.col("s"), 100).alias("a"),
        poly_hash(F.col("s"), 2**17).alias("b"),
        poly_hash(F.col("s"), 10**15 + 7).alias("c"),
    ).collect()
    got = {r["s"]: (r["a"], r["b"], r["c"]) for r in rows}
    assert got["a"] == (97, 97, 97)
    assert got["ab"] == (61, 17461, 17461)
    assert got["é"] == (74, 35074, 35074)
    assert got["click"] == (64, 36780, 102258741164)
    assert got["1,a,x,0.5,2"] == (55, 19835, 610645029112166)
    assert got[""] == (0, 0, 0)
    assert got[None] == (None, None, None)


def test_poly_hash_collides_within_bucket_count(spark):
    row = spark.createDataFrame([("a", "da")], "x string, y string").select(
        poly_hash(F.col("x"), 100).alias("x"), poly_hash(F.col("y"), 100).alias("y")
    ).first()
    assert row["x"] == row["y"]


def test_parse_decimal_accepts_only_finite_decimals(spark):
    cells = ["1", "-1", "+2", ".5", "7.", "1e3", " 3", "0", "1.5E-2",
             "", "oops", "nan", "inf", "Infinity", "1.5d", "0x1A", "1_000", "1e999", "-", "."]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = {r["c"]: r["v"] for r in df.select("c", parse_decimal(F.col("c")).alias("v")).collect()}
    assert got["1"] == 1.0 and got["-1"] == -1.0 and got["+2"] == 2.0
    assert got[".5"] == 0.5 and got["7."] == 7.0 and got["1e3"] == 1000.0
    assert got[" 3"] == 3.0 and got["0"] == 0.0 and got["1.5E-2"] == 0.015
    for bad in ["", "oops", "nan", "inf", "Infinity", "1.5d", "0x1A", "1_000", "1e999", "-", "."]:
        assert got[bad] is None, bad


def test_split_keeps_empty_fields_and_is_literal(spark):
    df = spark.createDataFrame([(",a,,",), ("",), ("a|b",), ("x::y::",)], "s string")
    rows = df.select(
        split_literal(F.col("s"), ",").alias("comma"),
        split_literal(F.col("s"), "|").alias("pipe"),
        split_literal(F.col("s"), "::").alias("dcolon"),
    ).collect()
    assert rows[0]["comma"] == ["", "a", "", ""]
    assert rows[1]["comma"] == [""]
    assert rows[2]["pipe"] == ["a", "b"]
    assert rows[3]["dcolon"] == ["x", "y", ""]


def test_strip_line_ending_and_digits(spark):
    df = spark.createDataFrame([("1,a\r",), ("1,a",), ("a\r\r",), ("007",), (" 1",), ("1.0",), ("-1",), ("",)],
                               "s string")
    rows = df.select(strip_line_ending(F.col("s")).alias("t"), is_digits(F.col("s")).alias("d")).collect()
    assert [r["t"] for r in rows[:3]] == ["1,a", "1,a", "a\r"]
    assert [r["d"] for r in rows[3:]] == [True, False, False, False, False]


def test_poly_hashes_of_lists_match_the_fold(spark):
    lists = [["a", "", None, "çà", "b" * 300], [], None, ["ab"]]

    def fold(text):
        acc = 0
        for byte in text.encode():
            acc = (acc * 179 + byte) % (10**15 + 7)
        return acc

    df = spark.createDataFrame([(i, v) for i, v in enumerate(lists)], "i int, v array<string>").coalesce(1)
    got = [r.h for r in df.select("i", poly_hashes("v", 10**15 + 7).alias("h")).orderBy("i").collect()]
    assert got == [None if v is None else [None if t is None else fold(t) for t in v] for v in lists]


def test_fields_are_counted_as_they_are_split(spark):
    texts = ["", "a", "a,b", ",,", "é,ü,", "a||b|||c", "||", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for delimiter in (",", "||", "ü"):
        row = df.select(count_fields(F.col("s"), delimiter).alias("n"), F.size(split_literal(F.col("s"), delimiter)).alias("size"), "s")
        assert all(r.n == (None if r.s is None else r["size"]) for r in row.collect())
