"""Reference SQL (DuckDB) for the snapshot jobs of :mod:`hashlogit.plans.snapshot`."""

from __future__ import annotations

from hashlogit.plans.sqlparts import entries_cte, lines_cte, loss_term_sql

_W = (
    "w AS (SELECT feature_id, coalesce(weight, 0.0) AS w FROM model_weights "
    "WHERE model = 'clicklog_v100' AND feature_id >= 0 AND feature_id < 3724)"
)
_TRAIN = (
    f"{lines_cte('train_lines', 'l')}, "
    "tr AS (SELECT * FROM l WHERE ok AND TRY_CAST(fields[1] AS BIGINT) IN (0, 1)), "
    f"{entries_cte('tr', 'e')}"
)
_SCORED = (
    f"{_TRAIN}, {_W}, "
    "m AS (SELECT e.rid AS row_id, sum(e.value * coalesce(w.w, 0.0)) AS margin "
    "FROM e LEFT JOIN w ON e.feature_id = w.feature_id GROUP BY e.rid), "
    "s AS (SELECT m.row_id, (2 * TRY_CAST(tr.fields[1] AS BIGINT) - 1)::INTEGER AS y, m.margin "
    "FROM m JOIN tr ON m.row_id = tr.line_id)"
)

_KIND = """
CASE WHEN feature_id = 0 THEN 'bias' WHEN feature_id BETWEEN 1 AND 23 THEN 'numeric'
     WHEN feature_id BETWEEN 24 AND 3723 THEN 'categorical' ELSE 'outside' END AS kind,
CASE WHEN feature_id BETWEEN 1 AND 23 THEN feature_id::INTEGER
     WHEN feature_id BETWEEN 24 AND 3723 THEN (1 + (feature_id - 24) // 100)::INTEGER END AS "column",
CASE WHEN feature_id BETWEEN 24 AND 3723 THEN ((feature_id - 24) % 100)::INTEGER END AS bucket
"""

DECODE_FEATURE_IDS_SQL = f"""
SELECT feature_id, {_KIND} FROM model_weights WHERE model = 'clicklog_v100'
"""

WEIGHT_IMPORTANCE_TOP_SQL = f"""
WITH r AS (SELECT feature_id, weight, row_number() OVER (ORDER BY abs(weight) DESC, feature_id ASC) AS rk
           FROM model_weights WHERE model = 'clicklog_v100' AND weight IS NOT NULL
           AND feature_id >= 0 AND feature_id < 3724)
SELECT rk::INTEGER AS rank, feature_id, weight, {_KIND} FROM r WHERE rk <= 20
"""

MODEL_SIZE_REPORT_SQL = """
WITH d AS (SELECT * FROM (VALUES ('clicklog_v100', 3724), ('impressions_v100', 705)) x(model, dimension))
SELECT m.model, any_value(d.dimension)::BIGINT AS dimension, count(*) AS stored,
       count(*) FILTER (WHERE m.feature_id >= 0 AND m.feature_id < d.dimension) AS in_space,
       count(*) FILTER (WHERE m.weight IS NULL) AS nulls
FROM model_weights m LEFT JOIN d ON m.model = d.model GROUP BY m.model
"""

L2_PENALTY_SQL = """
SELECT model, 0.5 * coalesce(sum(coalesce(weight, 0.0) * coalesce(weight, 0.0)), 0.0) AS penalty
FROM model_weights GROUP BY model
"""

UNIT_NORMALIZE_SQL = """
WITH v AS (SELECT feature_id, weight FROM model_weights WHERE model = 'clicklog_v100' AND weight IS NOT NULL),
n AS (SELECT sqrt(sum(weight * weight)) AS norm FROM v)
SELECT feature_id, CASE WHEN n.norm > 0 THEN weight / n.norm ELSE weight END AS value FROM v, n
"""

VECTOR_DOT_SQL = """
SELECT coalesce(sum(coalesce(m.weight, 0.0) * c.grad), 0.0) AS dot, count(*) AS shared
FROM model_weights m JOIN solver_checkpoint c ON m.feature_id = c.feature_id
WHERE m.model = 'clicklog_v100'
"""

VECTOR_COMBINE_SQL = """
SELECT m.feature_id, coalesce(m.weight, 0.0) - c.weight AS value
FROM model_weights m JOIN solver_checkpoint c ON m.feature_id = c.feature_id
WHERE m.model = 'clicklog_v100'
"""

RANK_ONE_APPLY_SQL = """
WITH p AS (SELECT feature_id, s[len(s)] AS s, u[len(u)] AS u, grad FROM solver_checkpoint),
k AS (SELECT 1.0 / sum(s * u) AS rho, sum(u * grad) AS ug FROM p)
SELECT feature_id, grad - k.rho * k.ug * s AS value FROM p, k
"""

DIAGONAL_PRECONDITION_SQL = """
SELECT feature_id, h_inv * grad AS value FROM solver_checkpoint
"""

SCORE_TRAINING_MARGINS_SQL = f"""
WITH {_SCORED}
SELECT row_id, y, margin FROM s
"""

LOGISTIC_LOSS_AT_WEIGHTS_SQL = f"""
WITH {_SCORED},
d AS (SELECT coalesce(sum({loss_term_sql('y * margin')}), 0.0) AS data_loss FROM s),
p AS (SELECT 0.5 * coalesce(sum(w * w), 0.0) AS penalty FROM w)
SELECT data_loss, penalty, data_loss + penalty AS loss FROM d, p
"""

OUTCOME_COUNTS_AT_WEIGHTS_SQL = f"""
WITH {_SCORED}
SELECT count(*) FILTER (WHERE y * margin < 0) AS wrong, count(*) FILTER (WHERE margin = 0) AS undecided,
       count(*) FILTER (WHERE y * margin > 0) AS correct FROM s
"""

_ENTRY_T = (
    f"{_SCORED}, et AS (SELECT e.feature_id, e.value, s.y, s.y * s.margin AS t "
    "FROM e JOIN s ON e.rid = s.row_id)"
)

LOSS_GRADIENT_AT_WEIGHTS_SQL = f"""
WITH {_ENTRY_T},
g AS (SELECT feature_id,
             sum(-value * y * CASE WHEN t >= 0 THEN exp(-t) / (1 + exp(-t)) ELSE 1 / (1 + exp(t)) END) AS dg
      FROM et GROUP BY feature_id)
SELECT g.feature_id, g.dg + coalesce(w.w, 0.0) AS grad FROM g LEFT JOIN w ON g.feature_id = w.feature_id
"""

HESSIAN_DIAGONAL_AT_WEIGHTS_SQL = f"""
WITH {_ENTRY_T},
h AS (SELECT feature_id,
             sum(value * value * y * y * exp(-abs(t)) / ((1 + exp(-abs(t))) * (1 + exp(-abs(t))))) + 1.0 AS hess
      FROM et GROUP BY feature_id)
SELECT feature_id, hess, CASE WHEN hess = 0 THEN 1.0 ELSE 1.0 / hess END AS inv_hess FROM h
"""

UPDATE_SOLVER_HISTORY_SQL = f"""
WITH {_ENTRY_T},
g AS (SELECT feature_id,
             sum(-value * y * CASE WHEN t >= 0 THEN exp(-t) / (1 + exp(-t)) ELSE 1 / (1 + exp(t)) END) AS dg
      FROM et GROUP BY feature_id),
g1 AS (SELECT g.feature_id, g.dg + coalesce(w.w, 0.0) AS g1 FROM g LEFT JOIN w ON g.feature_id = w.feature_id),
n AS (SELECT c.feature_id, c.s, c.u, coalesce(w.w, 0.0) - c.weight AS s_new, coalesce(g1.g1, 0.0) - c.grad AS u_new
      FROM solver_checkpoint c LEFT JOIN w ON c.feature_id = w.feature_id
      LEFT JOIN g1 ON c.feature_id = g1.feature_id),
k AS (SELECT sum(s_new * u_new) AS su FROM n)
SELECT feature_id,
       CASE WHEN k.su > 0 THEN list_append(s, s_new)[greatest(len(s) + 1 - 5, 1):] ELSE s END AS s,
       CASE WHEN k.su > 0 THEN list_append(u, u_new)[greatest(len(u) + 1 - 5, 1):] ELSE u END AS u
FROM n, k
"""
