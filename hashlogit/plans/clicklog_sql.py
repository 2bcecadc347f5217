"""Reference SQL (DuckDB) for the click-log jobs of :mod:`hashlogit.plans.clicklog`.

Each constant states, over views named after the tables, what the job of the
same name returns.
"""

from __future__ import annotations

from hashlogit.plans.sqlparts import decimal_sql, entries_cte, lines_cte, poly_sql

_TRAIN = lines_cte("train_lines", "l")
_VALID = f"{_TRAIN}, v AS (SELECT * FROM l WHERE ok)"
_TRAINABLE = f"{_VALID}, tr AS (SELECT * FROM v WHERE TRY_CAST(fields[1] AS BIGINT) IN (0, 1))"

SPLIT_LOG_LINES_SQL = f"""
WITH {_TRAIN}
SELECT line_id, len(fields)::INTEGER AS n_fields, fields FROM l
"""

FILTER_VALID_ROWS_SQL = f"""
WITH {_VALID}
SELECT line_id, fields[1] AS head, fields[2:38] AS cats, fields[39:61] AS nums FROM v
"""

ASSIGN_CONTENT_HASH_IDS_SQL = f"""
WITH {_VALID}
SELECT line_id, {poly_sql('clean', 10**15 + 7)} AS row_hash FROM v
"""

EXTRACT_CLICK_LABELS_SQL = f"""
WITH {_VALID}
SELECT line_id, (2 * TRY_CAST(fields[1] AS BIGINT) - 1)::INTEGER AS y FROM v
"""

HASH_CATEGORICAL_FEATURES_SQL = f"""
WITH {_VALID}
SELECT v.line_id, c.i::INTEGER AS "column", v.fields[1 + c.i] AS value,
       (24 + 100 * (c.i - 1) + {poly_sql('v.fields[1 + c.i]', 100)})::BIGINT AS feature_id
FROM v CROSS JOIN range(1, 38) c(i) WHERE v.fields[1 + c.i] <> ''
"""

PARSE_NUMERIC_FEATURES_SQL = f"""
WITH {_VALID}
SELECT v.line_id, n.j::BIGINT AS feature_id, {decimal_sql('v.fields[38 + n.j]')} AS value
FROM v CROSS JOIN range(1, 24) n(j) WHERE {decimal_sql('v.fields[38 + n.j]')} IS NOT NULL
"""

PARSE_LABEL_PAIRS_SQL = r"""
WITH p AS (SELECT line_id, string_split(regexp_replace(line, '\r\z', ''), ',') AS f FROM label_lines)
SELECT line_id, f[1] AS id, (2 * TRY_CAST(f[2] AS BIGINT) - 1)::INTEGER AS y
FROM p WHERE len(f) >= 2 AND regexp_full_match(f[2], '[0-9]+')
"""

ENCODE_TRAINING_LOG_SQL = f"""
WITH {_VALID}, {entries_cte('v', 'e')}
SELECT rid AS row_id, feature_id, value FROM e
"""

_TEST = lines_cte("test_lines", "tl")

ENCODE_TEST_LOG_SQL = f"""
WITH {_TEST}, tv AS (SELECT * FROM tl WHERE ok), {entries_cte('tv', 'e')}
SELECT e.rid AS line_id, tv.fields[1] AS ID, e.feature_id, e.value FROM e JOIN tv ON e.rid = tv.line_id
"""

BUILD_EXAMPLES_SQL = f"""
WITH {_TRAINABLE}, {entries_cte('tr', 'e')}
SELECT e.rid AS row_id, (2 * TRY_CAST(any_value(tr.fields[1]) AS BIGINT) - 1)::INTEGER AS y,
       list(e.feature_id ORDER BY e.feature_id) AS indices, list(e.value ORDER BY e.feature_id) AS values
FROM e JOIN tr ON e.rid = tr.line_id GROUP BY e.rid
"""

ZERO_WEIGHT_INIT_SQL = f"""
WITH {_TRAINABLE}, {entries_cte('tr', 'e')}
SELECT DISTINCT feature_id, 0.0::DOUBLE AS value FROM e
"""


def _reason(prefix: str) -> str:
    return (
        f"CASE WHEN {prefix}clean = '' THEN 'blank' WHEN len({prefix}fields) <> 61 THEN 'field_count' "
        f"WHEN NOT regexp_full_match({prefix}fields[1], '[0-9]+') THEN 'bad_head' ELSE 'valid' END"
    )


LOG_VALIDATION_REPORT_SQL = f"""
WITH {_TRAIN}, {_TEST}
SELECT 'train' AS log, file, {_reason('')} AS reason, count(*) AS lines FROM l GROUP BY ALL
UNION ALL
SELECT 'test' AS log, file, {_reason('')} AS reason, count(*) AS lines FROM tl GROUP BY ALL
"""

QUARANTINE_INVALID_LINES_SQL = f"""
WITH {_TRAIN}, r AS (
  SELECT line_id, file, clean,
         CASE WHEN {_reason('')} = 'valid' AND coalesce(TRY_CAST(fields[1] AS BIGINT) NOT IN (0, 1), true)
              THEN 'bad_label' ELSE {_reason('')} END AS reason
  FROM l)
SELECT line_id, file, reason, clean AS line FROM r WHERE reason <> 'valid'
"""

LABEL_BALANCE_SQL = f"""
WITH {_VALID}
SELECT fields[1] AS head, count(*) AS lines, (2 * TRY_CAST(fields[1] AS BIGINT) - 1)::INTEGER AS y,
       coalesce(TRY_CAST(fields[1] AS BIGINT) IN (0, 1), false) AS trainable
FROM v GROUP BY fields[1]
"""

DUPLICATE_TRAINING_LINES_SQL = f"""
WITH {_VALID}
SELECT min(line_id) AS first_line_id, count(*) AS copies, {poly_sql('clean', 10**15 + 7)} AS row_hash
FROM v GROUP BY clean HAVING count(*) >= 2
"""

TEST_ID_COLLISIONS_SQL = f"""
WITH {_TEST}
SELECT fields[1] AS ID, count(*) AS lines, min(line_id) AS first_line_id
FROM tl WHERE ok GROUP BY fields[1] HAVING count(*) >= 2
"""

TRUTH_COVERAGE_REPORT_SQL = f"""
WITH {_TEST},
t AS (SELECT DISTINCT fields[1] AS id FROM tl WHERE ok),
p AS (SELECT string_split(regexp_replace(line, '\\r\\z', ''), ',') AS f FROM label_lines),
o AS (SELECT DISTINCT f[1] AS id FROM p WHERE len(f) >= 2 AND regexp_full_match(f[2], '[0-9]+')),
s AS (SELECT CASE WHEN t.id IS NOT NULL AND o.id IS NOT NULL THEN 'matched'
                  WHEN t.id IS NOT NULL THEN 'no_outcome' ELSE 'no_test' END AS status
      FROM t FULL OUTER JOIN o ON t.id = o.id),
k AS (SELECT * FROM (VALUES ('matched'), ('no_outcome'), ('no_test')) x(status))
SELECT k.status, (SELECT count(*) FROM s WHERE s.status = k.status) AS ids FROM k
"""

FEATURE_FREQUENCY_SQL = f"""
WITH {_TRAINABLE}, {entries_cte('tr', 'e')}
SELECT e.feature_id, count(*) AS rows,
       count(*) FILTER (WHERE TRY_CAST(tr.fields[1] AS BIGINT) = 1) AS clicks,
       count(*) FILTER (WHERE e.value <> 0) AS nonzero
FROM e JOIN tr ON e.rid = tr.line_id GROUP BY e.feature_id
"""

CATEGORICAL_VALUE_STATS_SQL = f"""
WITH {_TRAINABLE},
c AS (SELECT tr.line_id, TRY_CAST(tr.fields[1] AS BIGINT) AS lab, c.i AS col, tr.fields[1 + c.i] AS value
      FROM tr CROSS JOIN range(1, 38) c(i) WHERE tr.fields[1 + c.i] <> '')
SELECT col::INTEGER AS "column", value, count(*) AS rows, count(*) FILTER (WHERE lab = 1) AS clicks,
       (count(*) FILTER (WHERE lab = 1))::DOUBLE / count(*) AS ctr
FROM c GROUP BY col, value
"""

_CELLS = (
    "c AS (SELECT v.line_id, c.i AS col, v.fields[1 + c.i] AS value "
    "FROM v CROSS JOIN range(1, 38) c(i) WHERE v.fields[1 + c.i] <> '')"
)

TOP_VALUES_PER_COLUMN_SQL = f"""
WITH {_VALID}, {_CELLS},
n AS (SELECT col, value, count(*) AS lines FROM c GROUP BY col, value),
r AS (SELECT *, row_number() OVER (PARTITION BY col ORDER BY lines DESC, value ASC) AS rk FROM n)
SELECT col::INTEGER AS "column", rk::INTEGER AS rank, value, lines FROM r WHERE rk <= 10
"""

HASH_COLLISION_REPORT_SQL = f"""
WITH {_VALID}, {_CELLS},
n AS (SELECT col, value, count(*) AS lines, {poly_sql('value', 100)} AS bucket FROM c GROUP BY col, value)
SELECT col::INTEGER AS "column", bucket::INTEGER AS bucket,
       (24 + 100 * (col - 1) + bucket)::BIGINT AS feature_id,
       count(*) AS distinct_values, sum(lines)::BIGINT AS lines
FROM n GROUP BY col, bucket HAVING count(*) >= 2
"""

NUMERIC_COLUMN_PROFILE_SQL = f"""
WITH {_VALID},
c AS (SELECT n.j AS col, v.fields[38 + n.j] AS cell, {decimal_sql('v.fields[38 + n.j]')} AS value
      FROM v CROSS JOIN range(1, 24) n(j))
SELECT col::INTEGER AS "column",
       count(*) FILTER (WHERE cell = '') AS empty,
       count(*) FILTER (WHERE cell <> '' AND value IS NULL) AS bad,
       count(value) AS parsed,
       count(*) FILTER (WHERE value = 0) AS zeros,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM c GROUP BY col
"""

MAX_ABS_VALUE_PER_FEATURE_SQL = f"""
WITH {_VALID}, {entries_cte('v', 'e')},
r AS (SELECT *, row_number() OVER (PARTITION BY feature_id ORDER BY abs(value) DESC, rid DESC) AS k FROM e)
SELECT feature_id, rid AS row_id, value FROM r WHERE k = 1
"""
