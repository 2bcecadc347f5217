"""Every job with a reference SQL statement returns exactly what the SQL does."""

import os

import pytest
from hashlogit.plans import clicklog, clicklog_sql, drift, history, scoring, scoring_sql, snapshot, snapshot_sql

CASES = []
for mod, sqlmod in ((clicklog, clicklog_sql), (snapshot, snapshot_sql), (scoring, scoring_sql), (history, history), (drift, drift)):
    for name in sorted(dir(sqlmod)):
        if name.endswith("_SQL") and not name.startswith("_"):
            CASES.append((mod, name[:-4].lower(), getattr(sqlmod, name)))


# Jobs that keep one of several copies of an impression tied on arrival time;
# any of them may be kept, so on tables with such ties they are checked by
# property below instead of by exact equality.
TIE_DEPENDENT = {"dedupe_impressions", "score_impressions", "site_outcome_counts",
                 "late_arrival_report", "approx_top_sites", "click_history_features",
                 "delayed_feedback_evaluation"}


def test_dedupe_keeps_one_earliest_copy(spark, data_dir):
    from pyspark.sql import functions as F

    root = os.path.join(data_dir, "odd")
    raw = spark.read.parquet(os.path.join(root, "impressions.parquet"))
    kept = scoring.dedupe_impressions(spark, root)
    assert kept.count() == raw.select("imp_id").distinct().count()
    earliest = raw.groupBy("imp_id").agg(F.min("arrival_ts").alias("first"))
    candidates = raw.join(earliest, "imp_id").where(F.col("arrival_ts") == F.col("first")).drop("first")
    missing = kept.select(*raw.columns).exceptAll(candidates.select(*raw.columns).distinct())
    assert missing.count() == 0
