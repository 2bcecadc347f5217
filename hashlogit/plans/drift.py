"""Compare the columns of two logs before one is scored with a model of the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashlogit.functions import parse_decimal
from hashlogit.operators import encoding as E
from hashlogit.operators.running import running_totals
from hashlogit.plans.sqlparts import decimal_sql, lines_cte
from hashlogit.session import output_dir, read_log
from hashlogit.sources.logs import write_table
from hashlogit.spec import LogSpec


def value_counts(logs: dict[str, DataFrame], spec: LogSpec) -> DataFrame:
    """``column, text, number`` and how many valid lines of each log have that cell.

    Categorical cells are texts, numeric ones numbers; a cell that gives no feature has
    neither. Counting is a partial aggregate, so a frequent value costs a row per task.
    """
    parts = []
    for name, lines in logs.items():
        text = F.transform("cats", lambda cell, i: F.struct((i + 1).alias("column"), F.nullif(cell, F.lit("")).alias("text"), F.lit(None).cast("double").alias("number")))
        number = F.transform("nums", lambda cell, i: F.struct((i + 1 + spec.cat_cols).alias("column"), F.lit(None).cast("string").alias("text"), parse_decimal(cell).alias("number")))
        cells = E.filter_valid_rows(lines, spec).select(F.inline(F.concat(text, number)))
        parts.append(cells.select("*", *((F.lit(int(name == log))).alias(log) for log in logs)))
    both = parts[0]
    for part in parts[1:]:
        both = both.unionByName(part)
    return both.groupBy("column", "text", "number").agg(*(F.sum(log).alias(log) for log in logs))


def column_drift(train: DataFrame, test: DataFrame, spec: LogSpec = LogSpec()) -> DataFrame:
    """``column, train_missing, test_missing, shift, unseen`` for every column after the first field.

    ``train_missing`` and ``test_missing`` are the shares of valid lines without a usable cell. ``shift`` lies
    between 0 (same distribution) and 1 (nothing in common): half the summed differences of the values' shares
    for a categorical column, the largest distance of the two cumulative distributions for a numeric
    one. ``unseen`` is the share of the test log's categorical cells whose value training never had. Where a
    log has no valid line or no usable cell, the figures that need one are null.

    Numeric columns are compared by running totals over ranges of distinct values, so no column is sorted in one task.
    """
    counts_path = output_dir(train.sparkSession, "value_counts")
    write_table(value_counts({"train": train, "test": test}, spec), counts_path)
    counts = train.sparkSession.read.parquet(counts_path)
    filled = F.col("text").isNotNull() | F.col("number").isNotNull()
    sizes = counts.groupBy("column").agg(
        *(F.sum(log).alias(f"{log}_lines") for log in ("train", "test")),
        *(F.coalesce(F.sum(F.when(filled, F.col(log))), F.lit(0)).alias(f"{log}_cells") for log in ("train", "test")),
    )
    share = {log: F.try_divide(log, f"{log}_cells") for log in ("train", "test")}
    texts = counts.where("text is not null").join(F.broadcast(sizes), "column").groupBy("column").agg(
        (F.sum(F.abs(share["train"] - share["test"])) / 2).alias("shift"), F.sum(F.when(F.col("train") == 0, share["test"]).otherwise(0.0)).alias("unseen")
    )
    texts = texts.withColumn("unseen", F.when(F.col("shift").isNotNull(), F.col("unseen")))
    numbers = counts.where("number is not null").select("column", "number", F.col("train").alias("n_train"), F.col("test").alias("n_test"))
    numbers = running_totals(numbers, ["column"], ["number"], {log: (F.sum, F.col(f"n_{log}")) for log in ("train", "test")})
    numbers = numbers.join(F.broadcast(sizes), "column").groupBy("column").agg(
        F.max(F.abs(share["train"] - share["test"])).alias("shift"), F.lit(None).cast("double").alias("unseen")
    )
    missing = [(1 - F.try_divide(f"{log}_cells", f"{log}_lines")).alias(f"{log}_missing") for log in ("train", "test")]
    columns = train.sparkSession.range(1, spec.n_fields).select(F.col("id").cast("int").alias("column"))
    return columns.join(sizes, "column", "left").join(texts.union(numbers), "column", "left").select("column", *missing, "shift", "unseen")


def train_test_drift(spark: SparkSession, root: str) -> DataFrame:
    """Drift of every column between the training and the test log."""
    return column_drift(read_log(spark, root, "train_lines"), read_log(spark, root, "test_lines"))


TRAIN_TEST_DRIFT_SQL = f"""
WITH {lines_cte('train_lines', 'a')}, {lines_cte('test_lines', 'b')},
v AS (SELECT fields, 1 AS train, 0 AS test FROM a WHERE ok UNION ALL SELECT fields, 0, 1 FROM b WHERE ok),
c AS (SELECT i AS col, train, test, CASE WHEN i <= 37 THEN nullif(fields[1 + i], '') END AS txt,
             CASE WHEN i > 37 THEN {decimal_sql('fields[1 + i]')} END AS num FROM v CROSS JOIN range(1, 61) r(i)),
n AS (SELECT col, sum(train) AS train_lines, sum(test) AS test_lines,
             sum(train) FILTER (WHERE txt IS NOT NULL OR num IS NOT NULL) AS train_cells,
             sum(test) FILTER (WHERE txt IS NOT NULL OR num IS NOT NULL) AS test_cells FROM c GROUP BY col),
g AS (SELECT col, txt, num, sum(train) AS train, sum(test) AS test FROM c WHERE txt IS NOT NULL OR num IS NOT NULL GROUP BY ALL),
t AS (SELECT col, sum(abs(train / train_cells - test / test_cells)) / 2 AS shift,
             CASE WHEN min(train_cells) > 0 AND min(test_cells) > 0
                  THEN coalesce(sum(test / test_cells) FILTER (WHERE train = 0), 0) END AS unseen FROM g JOIN n USING (col) WHERE col <= 37 GROUP BY col),
r AS (SELECT col, sum(train) OVER w AS train, sum(test) OVER w AS test FROM g WHERE col > 37 WINDOW w AS (PARTITION BY col ORDER BY num)),
k AS (SELECT col, max(abs(train / train_cells - test / test_cells)) AS shift, NULL::DOUBLE AS unseen FROM r JOIN n USING (col) GROUP BY col)
SELECT n.col::INTEGER AS "column", 1 - coalesce(train_cells, 0) / train_lines AS train_missing,
       1 - coalesce(test_cells, 0) / test_lines AS test_missing, shift, unseen
FROM n LEFT JOIN (SELECT * FROM t UNION ALL SELECT * FROM k) s USING (col)
"""
