import os

from pyspark.sql import functions as F

from hashlogit.session import read_log
from hashlogit.sources.logs import parse_label_pairs, read_text_log, write_predictions


def test_text_log_round_trip(spark, scratch):
    texts = ["1,a,x,0.5,2", "", "0,b,x,1.5,", "1,é,,-1,1"]
    path = os.path.join(scratch, "log.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(texts) + "\n")
    rows = read_text_log(spark, path).orderBy("line_id").collect()
    assert [r["line"] for r in rows] == texts
    assert all(r["file"].endswith("log.csv") for r in rows)


def test_predictions_round_trip(spark, scratch):
    df = spark.createDataFrame([("007", 1), ("10", 0), ("7", 1)], "ID string, CLICK int")
    out = os.path.join(scratch, "pred")
    write_predictions(df, out, delimiter=";")
    write_predictions(df, out, delimiter=";")
    back = spark.read.option("header", True).option("sep", ";").csv(out)
    assert back.columns == ["ID", "CLICK"]
    assert sorted((r["ID"], int(r["CLICK"])) for r in back.collect()) == [("007", 1), ("10", 0), ("7", 1)]


def test_label_pairs(spark):
    lines = ["id,label", "322,1", "285,0\r", "12,1,extra", "bad", "5,x"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "line_id long, line string")
    got = [(r["line_id"], r["id"], r["y"]) for r in parse_label_pairs(df).orderBy("line_id").collect()]
    assert got == [(1, "322", 1), (2, "285", -1), (3, "12", 1)]


def test_a_log_in_one_row_group_is_dealt_over_all_cores(spark, scratch):
    lines = spark.range(2000).select(F.col("id").alias("line_id"), F.lit("1,a").alias("line"))
    lines.coalesce(1).write.parquet(os.path.join(scratch, "train_lines.parquet"))
    sizes = read_log(spark, scratch, "train_lines").groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) >= spark.sparkContext.defaultParallelism
    assert sum(r["count"] for r in sizes) == 2000 and max(r["count"] for r in sizes) < 500
