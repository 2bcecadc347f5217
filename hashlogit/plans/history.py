"""Earlier views and clicks as features that know no more than the log did at the time.

An event belongs to the past of an impression only if it had reached the log before the
impression happened. So two orders of time meet: arrivals count, event times ask.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashlogit.operators.running import running_totals
from hashlogit.plans.scoring import dedupe
from hashlogit.session import read_table

#: Whose history is counted: the prefix of the new columns and the column of the impressions.
SUBJECTS = {"user": "user_id", "site": "site", "ad": "ad_id"}


def known_history(impressions: DataFrame, subjects: dict[str, str] = SUBJECTS) -> DataFrame:
    """``imp_id`` and, for each subject, the views and clicks known when the impression happened.

    ``impressions`` has one row per ``imp_id``. Of the rows with the same user, site or ad, those count
    whose ``arrival_ts`` lies before this row's ``ts``; equal times don't. A null label is a view without a
    click. Nulls in a subject's column share one history.

    Each row enters one sequence per subject twice, as a question at its event time and as a fact at its
    arrival, and running totals answer all questions in one go. They split the busiest users and
    sites by time, so no pairs of rows are formed and no history has to fit into a task.
    """
    sides = F.explode(F.array(*(
        F.struct(F.lit(name).alias("subject"), F.col(column).cast("string").alias("key"), time.alias("at"), F.lit(fact).alias("fact"))
        for name, column in subjects.items() for fact, time in ((0, F.unix_micros("ts")), (1, F.unix_micros("arrival_ts")))
    )))
    events = impressions.select("imp_id", "label", sides.alias("e")).select("imp_id", "e.*", (F.coalesce("label", F.lit(0)) == 1).cast("int").alias("click"))
    totals = {"views": (F.sum, F.col("fact")), "clicks": (F.sum, F.col("fact") * F.col("click"))}
    # questions come before facts of the same moment
    answered = running_totals(events, ["subject", "key"], ["at", "fact", "imp_id"], totals).where("fact = 0")
    return answered.groupBy("imp_id").agg(*(
        F.max(F.when(F.col("subject") == name, F.col(count))).alias(f"{name}_{count}") for name in subjects for count in ("views", "clicks")
    ))


def click_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Known views and clicks of the user, site and ad of every distinct impression."""
    return known_history(dedupe(read_table(spark, root, "impressions")))


CLICK_HISTORY_FEATURES_SQL = """
WITH d AS (SELECT imp_id, arg_min(ts, arrival_ts) AS ts, min(arrival_ts) AS arrival_ts, arg_min(user_id, arrival_ts) AS user_id,
                  arg_min(site, arrival_ts) AS site, arg_min(ad_id, arrival_ts) AS ad_id,
                  arg_min(coalesce(label, 0), arrival_ts) AS label FROM impressions GROUP BY imp_id),
u AS (SELECT r.imp_id, count(*) AS v, sum(k.label) AS c FROM d r JOIN d k ON k.user_id = r.user_id AND k.arrival_ts < r.ts GROUP BY 1),
s AS (SELECT r.imp_id, count(*) AS v, sum(k.label) AS c FROM d r JOIN d k ON k.site = r.site AND k.arrival_ts < r.ts GROUP BY 1),
a AS (SELECT r.imp_id, count(*) AS v, sum(k.label) AS c FROM d r JOIN d k ON k.ad_id = r.ad_id AND k.arrival_ts < r.ts GROUP BY 1)
SELECT d.imp_id, coalesce(u.v, 0) AS user_views, coalesce(u.c, 0)::BIGINT AS user_clicks, coalesce(s.v, 0) AS site_views,
       coalesce(s.c, 0)::BIGINT AS site_clicks, coalesce(a.v, 0) AS ad_views, coalesce(a.c, 0)::BIGINT AS ad_clicks
FROM d LEFT JOIN u USING (imp_id) LEFT JOIN s USING (imp_id) LEFT JOIN a USING (imp_id)
"""
