"""Reference SQL (DuckDB) for the scoring jobs of :mod:`hashlogit.plans.scoring`."""

from __future__ import annotations

from hashlogit.plans.sqlparts import entries_cte, lines_cte, loss_term_sql, poly_sql

_TEST_MARGINS = (
    f"{lines_cte('test_lines', 'tl')}, tv AS (SELECT * FROM tl WHERE ok), {entries_cte('tv', 'e')}, "
    "w AS (SELECT feature_id, coalesce(weight, 0.0) AS w FROM model_weights "
    "WHERE model = 'clicklog_v100' AND feature_id >= 0 AND feature_id < 3724), "
    "m AS (SELECT tv.fields[1] AS ID, sum(e.value * coalesce(w.w, 0.0)) AS margin "
    "FROM e JOIN tv ON e.rid = tv.line_id LEFT JOIN w ON e.feature_id = w.feature_id GROUP BY tv.fields[1])"
)
_OUTCOMES = (
    "p AS (SELECT line_id, string_split(regexp_replace(line, '\\r\\z', ''), ',') AS f FROM label_lines), "
    "o AS (SELECT f[1] AS id, arg_min(TRY_CAST(f[2] AS BIGINT), line_id)::INTEGER AS label FROM p "
    "WHERE len(f) >= 2 AND regexp_full_match(f[2], '[0-9]+') GROUP BY f[1]), "
    "mo AS (SELECT m.ID, m.margin, CASE WHEN m.margin > 0 THEN 1 ELSE 0 END AS CLICK, o.label "
    "FROM m JOIN o ON m.ID = o.id)"
)

SCORE_TEST_LOG_SQL = f"""
WITH {_TEST_MARGINS}
SELECT ID, margin, CASE WHEN margin > 0 THEN 1 ELSE 0 END AS CLICK FROM m
"""

EVALUATE_MODEL_ON_TEST_SQL = f"""
WITH {_TEST_MARGINS}, {_OUTCOMES}
SELECT CLICK, label, count(*) AS n FROM mo GROUP BY CLICK, label
"""

TEST_LOSS_AND_AUC_SQL = f"""
WITH {_TEST_MARGINS}, {_OUTCOMES},
r AS (SELECT label, rank() OVER (ORDER BY margin) + (count(*) OVER (PARTITION BY margin) - 1) / 2.0 AS rk FROM mo),
a AS (SELECT count(*) FILTER (WHERE label = 1) AS np, count(*) FILTER (WHERE label = 0) AS nn,
             sum(rk) FILTER (WHERE label = 1) AS sr FROM r)
SELECT (SELECT count(*) FROM mo) AS n,
       (SELECT avg({loss_term_sql('(2 * label - 1) * margin')}) FROM mo) AS log_loss,
       (SELECT avg(CASE WHEN (margin > 0) = (label = 1) THEN 1.0 ELSE 0.0 END) FROM mo) AS accuracy,
       CASE WHEN np > 0 AND nn > 0 THEN (sr - np * (np + 1) / 2.0) / (np * nn) END AS auc
FROM a
"""

CALIBRATION_BY_PROBABILITY_BIN_SQL = f"""
WITH {_TEST_MARGINS}, {_OUTCOMES},
pr AS (SELECT label, exp(-abs(margin)) AS a, margin FROM mo),
pp AS (SELECT label, CASE WHEN margin >= 0 THEN 1.0 / (1.0 + a) ELSE a / (1.0 + a) END AS p FROM pr),
b AS (SELECT least(floor(p * 10)::INTEGER, 9) AS bin, p, label FROM pp)
SELECT bin, bin / 10.0 AS p_low, (bin + 1) / 10.0 AS p_high, count(*) AS n,
       count(*) FILTER (WHERE label = 1) AS clicks, avg(p) AS mean_predicted,
       avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS observed_rate
FROM b GROUP BY bin
"""

EXPLAIN_PREDICTIONS_SQL = f"""
WITH {_TEST_MARGINS},
c AS (SELECT tv.fields[1] AS ID, CASE WHEN e.feature_id = 0 THEN 0 WHEN e.feature_id <= 23 THEN e.feature_id + 37
             ELSE (e.feature_id - 24) // 100 + 1 END AS col, sum(e.value * coalesce(w.w, 0.0)) AS contribution
      FROM e JOIN tv ON e.rid = tv.line_id LEFT JOIN w ON e.feature_id = w.feature_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY ID ORDER BY abs(contribution) DESC, col) AS rank FROM c),
f AS (SELECT fields[1] AS ID, arg_min(fields, line_id) AS fields FROM tv GROUP BY 1)
SELECT r.ID, rank::INTEGER AS rank, col::INTEGER AS "column", CASE WHEN col > 0 THEN f.fields[col + 1] END AS text, contribution, margin
FROM r JOIN f ON r.ID = f.ID JOIN m ON r.ID = m.ID WHERE rank <= 5 AND contribution <> 0
"""

_DEDUPED = (
    "d AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
    "(PARTITION BY imp_id ORDER BY arrival_ts) AS rn FROM impressions) WHERE rn = 1)"
)

DEDUPE_IMPRESSIONS_SQL = f"""
WITH {_DEDUPED}
SELECT imp_id, ts, arrival_ts, user_id, site, app, device_type, os, country, ad_id, campaign, slot,
       position, bid, floor_price, dwell_ms, label FROM d
"""


def _imp_entries(src: str) -> str:
    nums = " UNION ALL ".join(
        f"SELECT imp_id, {j}::BIGINT AS feature_id, {c}::DOUBLE AS value FROM {src} WHERE {c} IS NOT NULL"
        for j, c in enumerate(("position", "bid", "floor_price", "dwell_ms"), start=1)
    )
    cats = " UNION ALL ".join(
        f"SELECT imp_id, ({5 + 100 * i} + {poly_sql(c, 100)})::BIGINT, 1.0::DOUBLE FROM {src} "
        f"WHERE {c} IS NOT NULL AND {c} <> ''"
        for i, c in enumerate(("site", "app", "device_type", "os", "country", "campaign", "slot"))
    )
    return f"SELECT imp_id, 0::BIGINT AS feature_id, 1.0::DOUBLE AS value FROM {src} UNION ALL {nums} UNION ALL {cats}"


ENCODE_IMPRESSIONS_SQL = f"""
{_imp_entries('impressions')}
"""

_IMP_SCORED = (
    f"{_DEDUPED}, e AS ({_imp_entries('d')}), "
    "w AS (SELECT feature_id, coalesce(weight, 0.0) AS w FROM model_weights "
    "WHERE model = 'impressions_v100' AND feature_id >= 0 AND feature_id < 705), "
    "m AS (SELECT e.imp_id, sum(e.value * coalesce(w.w, 0.0)) AS margin FROM e "
    "LEFT JOIN w ON e.feature_id = w.feature_id GROUP BY e.imp_id), "
    "sc AS (SELECT m.imp_id, m.margin, CASE WHEN m.margin > 0 THEN 1 ELSE 0 END AS CLICK, d.label, d.site "
    "FROM m JOIN d ON m.imp_id = d.imp_id)"
)

SCORE_IMPRESSIONS_SQL = f"""
WITH {_IMP_SCORED}
SELECT imp_id, margin, CLICK, label FROM sc
"""

SITE_OUTCOME_COUNTS_SQL = f"""
WITH {_IMP_SCORED}
SELECT site, count(*) AS impressions, count(*) FILTER (WHERE label = 1) AS clicks,
       count(*) FILTER (WHERE CLICK = 1) AS predicted,
       count(*) FILTER (WHERE (2 * label - 1) * margin < 0) AS wrong,
       count(*) FILTER (WHERE margin = 0) AS undecided,
       count(*) FILTER (WHERE (2 * label - 1) * margin > 0) AS correct
FROM sc WHERE label IS NOT NULL GROUP BY site
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH {_DEDUPED}, x AS (SELECT ts, epoch_us(arrival_ts) - epoch_us(ts) AS delay FROM d)
SELECT (DATE '1970-01-01' + (floor(epoch_us(ts) / 86400000000.0))::INTEGER) AS day, count(*) AS events,
       count(*) FILTER (WHERE delay > 3600000000) AS late_1h,
       count(*) FILTER (WHERE delay > 86400000000) AS late_24h,
       floor(max(delay) / 1000000.0)::BIGINT AS max_delay_s
FROM x GROUP BY 1
"""

DELAYED_FEEDBACK_EVALUATION_SQL = f"""
WITH {_IMP_SCORED}, h AS (SELECT unnest([1, 6, 24, 72, 168]) AS wait_hours),
j AS (SELECT d.ts, m.margin, h.wait_hours, EXISTS (SELECT 1 FROM click_events c WHERE c.imp_id = d.imp_id
             AND epoch_us(c.arrival_ts) <= epoch_us(d.ts) + h.wait_hours * 3600000000) AS clicked
      FROM d JOIN m ON d.imp_id = m.imp_id CROSS JOIN h)
SELECT (DATE '1970-01-01' + (floor(epoch_us(ts) / 86400000000.0))::INTEGER) AS day, wait_hours::INTEGER AS wait_hours,
       count(*) AS impressions, count(*) FILTER (WHERE clicked) AS clicks,
       avg({loss_term_sql('CASE WHEN clicked THEN margin ELSE -margin END')}) AS log_loss
FROM j GROUP BY 1, 2
"""

APPROX_TOP_SITES_SQL = f"""
WITH {_DEDUPED}, c AS (SELECT site, count(*) AS n FROM d GROUP BY site), t AS (SELECT sum(n) AS total FROM c)
SELECT site, n::DOUBLE AS est_count FROM c, t WHERE n >= 0.01 * total
"""

MERGE_WEIGHTS_INTO_SNAPSHOT_SQL = """
SELECT model, feature_id, weight FROM model_weights m
WHERE NOT (model = 'clicklog_v100' AND feature_id IN (SELECT feature_id FROM solver_checkpoint))
UNION ALL
SELECT 'clicklog_v100' AS model, feature_id, weight FROM solver_checkpoint
"""
