"""Reference SQL for the reports whose result plain SQL can state.

Each constant is DuckDB SQL over the ledger tables registered as views under their table names; the
tests run it and compare the report with it. Shared pieces (validity of a publication, the version
history, the merged request log) are written once and composed.
"""

from __future__ import annotations


def _strict_json(x: str) -> str:
    """One JSON object or array with white space around it; scalars, NaN, trailing commas and trailing
    text fail."""
    return (
        f"({x} IS NULL OR (coalesce(json_valid({x}), false)"
        rf" AND regexp_matches({x}, '^[ \t\n\r]*[{{\[]')"
        rf" AND NOT regexp_matches({x}, ',[ \t\n\r]*[}}\]]')"
        rf" AND NOT regexp_matches({x}, '(^|[\[,:])[ \t\n\r]*-?(NaN|Infinity)')))"
    )


VALID_PUBLICATION = (
    "name IS NOT NULL AND length(rtrim(name)) <= 50 AND model IS NOT NULL "
    "AND (key_metric IS NULL OR length(key_metric) <= 50) "
    f"AND {_strict_json('metrics')} AND {_strict_json('info')}"
)

HISTORY_CTES = f"""
valid_pubs AS (
  SELECT *, lower(rtrim(name)) AS name_key FROM model_publications WHERE {VALID_PUBLICATION}
),
ranked_pubs AS (
  SELECT *,
    row_number() OVER (PARTITION BY name_key ORDER BY published_at, pub_id) AS version,
    lead(published_at) OVER (PARTITION BY name_key ORDER BY published_at, pub_id) AS sys_end
  FROM valid_pubs
),
model_ids AS (
  SELECT name_key, row_number() OVER (ORDER BY published_at, pub_id) AS id FROM ranked_pubs WHERE version = 1
),
history AS (
  SELECT CAST(i.id AS BIGINT) AS id, CAST(v.version AS BIGINT) AS version, v.pub_id, v.name, v.model,
    v.training_observations, v.test_observations, v.key_metric, v.key_metric_value, v.metrics, v.info,
    v.published_at AS sys_start, v.sys_end, v.name_key
  FROM ranked_pubs v JOIN model_ids i USING (name_key)
),
first_names AS (SELECT id, name AS first_name, name_key FROM history WHERE version = 1)"""

LOG_CTES = """
ranked_ends AS (
  SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY ended_at DESC, call_id DESC) AS rn FROM request_ends
),
won AS (SELECT * FROM ranked_ends WHERE rn = 1),
log AS (
  SELECT b.log_id, b.model_id, coalesce(b.destination_table, 'ledger.predictions') AS destination_table,
    w.earliest_destination_id, w.latest_destination_id, b.started_at, w.ended_at, w.errors,
    CASE WHEN w.call_id IS NULL THEN 'open' WHEN w.errors IS NOT NULL THEN 'error' ELSE 'ok' END AS status,
    CAST(CASE WHEN w.earliest_destination_id IS NOT NULL AND w.latest_destination_id IS NOT NULL
         THEN w.latest_destination_id - w.earliest_destination_id + 1 ELSE 0 END AS BIGINT) AS n_rows,
    CAST(trunc((epoch_us(w.ended_at) - epoch_us(b.started_at)) / 1000.0) AS BIGINT) AS duration_ms
  FROM request_begins b LEFT JOIN won w USING (log_id)
)"""

PAIRS_CTE = """
pairs AS (
  SELECT l.log_id, l.model_id, l.status, l.started_at, p.*
  FROM log l JOIN predictions p
    ON l.destination_table = 'ledger.predictions'
   AND l.earliest_destination_id IS NOT NULL AND l.latest_destination_id IS NOT NULL
   AND p.id BETWEEN l.earliest_destination_id AND l.latest_destination_id
)"""

REQ_VERSION_CTE = """
req_versions AS (
  SELECT l.log_id, h.version, h.pub_id, h.key_metric, h.key_metric_value
  FROM log l LEFT JOIN history h
    ON h.id = l.model_id AND h.sys_start <= l.started_at AND (h.sys_end IS NULL OR h.sys_end > l.started_at)
)"""

REGISTRY_CTE = """
registry AS (
  SELECT h.id, f.first_name AS name, h.model, h.training_observations, h.test_observations, h.key_metric,
    h.key_metric_value, h.metrics, h.info, h.version, h.sys_start, h.name_key
  FROM history h JOIN first_names f USING (id)
  WHERE h.version = (SELECT max(version) FROM history h2 WHERE h2.id = h.id)
)"""

DISTINCT_OBS_CTE = """
obs AS (SELECT DISTINCT * FROM observations)"""

SPLIT_CTES = """
split_keys AS (SELECT DISTINCT obs_id FROM observations WHERE obs_id IS NOT NULL),
split_ranked AS (
  SELECT obs_id, row_number() OVER (ORDER BY md5('42:' || CAST(obs_id AS VARCHAR)), obs_id) AS pos,
    count(*) OVER () AS n
  FROM split_keys
),
split AS (SELECT obs_id, CASE WHEN pos <= floor(0.75 * n) THEN 'train' ELSE 'test' END AS part FROM split_ranked)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


def _artifact_json(name: str) -> str:
    """Text of the current artifact of one model."""
    return (
        f"(SELECT decode(model) FROM registry WHERE name_key = lower(rtrim('{name}')))"
    )


def _scaled(col: str) -> str:
    sd = f"TRY_CAST(json_extract(({_artifact_json('acct_scaling')}), '$.scale.{col}') AS DOUBLE)"
    return f"CASE WHEN {sd} IS NULL OR {sd} = 0 THEN {col} ELSE {col} / {sd} END"


FEATURES = ["tenure_months", "spend_monthly", "visits_weekly", "tickets_open"]


def _finite(col: str) -> str:
    return f"({col} IS NOT NULL AND NOT isnan({col}) AND NOT isinf({col}))"


def _centre(i: int, j: int) -> str:
    return f"CAST(json_extract(({_artifact_json('acct_segments')}), '$.centers[{i}][{j}]') AS DOUBLE)"


def _dist(i: int) -> str:
    return " + ".join(f"({c} - {_centre(i, j)}) * ({c} - {_centre(i, j)})" for j, c in enumerate(FEATURES))


def _nearest_sql(k: int = 3) -> str:
    """Nearest of k stored centres (1-based, ties to the lower number) over scaled rows ``s``."""
    dists = ", ".join(f"({_dist(i)})" for i in range(k))
    return f"list_position([{dists}], list_min([{dists}]))"


SCALED_CTE = f"""
scaled AS (
  SELECT obs_id, {', '.join(f'{_scaled(c)} AS {c}' for c in FEATURES)}
  FROM (SELECT DISTINCT * FROM observations)
)"""


def _linear_pred(name: str, col: str = "spend_monthly") -> str:
    a = f"CAST(json_extract(({_artifact_json(name)}), '$.intercept') AS DOUBLE)"
    b = f"CAST(json_extract(({_artifact_json(name)}), '$.coefficients.{col}') AS DOUBLE)"
    return f"CASE WHEN {_finite(col)} THEN {a} + {b} * {col} END"


MODEL_HISTORY = _with(HISTORY_CTES) + """
SELECT id, version, pub_id, name, model, training_observations, test_observations, key_metric,
  key_metric_value, metrics, info, sys_start, sys_end
FROM history"""

PUBLISH_MODELS = _with(HISTORY_CTES, REGISTRY_CTE) + """
SELECT id, name, model, training_observations, test_observations, key_metric, key_metric_value, metrics, info,
  version, sys_start
FROM registry"""

MODEL_AS_OF = _with(HISTORY_CTES) + """
SELECT h.id, f.first_name AS name, h.version, h.pub_id, h.key_metric, h.key_metric_value, h.model, h.sys_start,
  h.sys_end
FROM history h JOIN first_names f USING (id)
WHERE h.sys_start <= TIMESTAMP '2026-03-01 00:00:00'
  AND (h.sys_end IS NULL OR h.sys_end > TIMESTAMP '2026-03-01 00:00:00')"""


def _period(cond: str) -> str:
    return _with(HISTORY_CTES) + f"""
SELECT id, version, pub_id, sys_start, sys_end FROM history
WHERE (sys_end IS NULL OR sys_end <> sys_start) AND {cond}"""


A, B = "TIMESTAMP '2026-02-01 00:00:00'", "TIMESTAMP '2026-03-01 00:00:00'"
MODEL_VERSIONS_FROM_TO = _period(f"sys_start < {B} AND (sys_end IS NULL OR sys_end > {A})")
MODEL_VERSIONS_BETWEEN = _period(f"sys_start <= {B} AND (sys_end IS NULL OR sys_end > {A})")
MODEL_VERSIONS_CONTAINED = _period(f"sys_start >= {A} AND sys_end IS NOT NULL AND sys_end <= {B}")

MODEL_LOOKUP = _with(HISTORY_CTES, REGISTRY_CTE) + """
SELECT r.requested, g.id, g.name, g.version, g.model
FROM (VALUES ('acct_segments'), ('Spend_Forecast  '), ('acct_scaling'), ('no_such_model')) r(requested)
LEFT JOIN registry g ON g.name_key = lower(rtrim(r.requested))"""

METRIC_DRIFT = _with(HISTORY_CTES) + """
SELECT id, version, key_metric, key_metric_value,
  key_metric_value - lag(key_metric_value) OVER w AS delta_prev,
  key_metric_value - first_value(key_metric_value) OVER w AS delta_first
FROM history WHERE key_metric IS NOT NULL
WINDOW w AS (PARTITION BY id, key_metric ORDER BY version ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

MODEL_SUMMARY = _with(HISTORY_CTES) + f""",
refused AS (
  SELECT lower(rtrim(name)) AS name_key, count(*) AS n FROM model_publications
  WHERE name IS NOT NULL AND NOT ({VALID_PUBLICATION}) GROUP BY 1
)
SELECT h.id, max(f.first_name) AS name, count(*) AS versions, count(DISTINCT h.name) AS spellings,
  min(h.sys_start) AS first_published, max(h.sys_start) AS last_published,
  max(l.key_metric) AS key_metric, max(l.key_metric_value) AS key_metric_value,
  CAST(coalesce(max(r.n), 0) AS BIGINT) AS n_invalid
FROM history h
JOIN first_names f USING (id)
JOIN (SELECT id, key_metric, key_metric_value FROM history h2
      WHERE version = (SELECT max(version) FROM history h3 WHERE h3.id = h2.id)) l USING (id)
LEFT JOIN refused r ON r.name_key = h.name_key
GROUP BY h.id"""

NAME_VARIANTS = _with(HISTORY_CTES) + """,
per AS (SELECT id, name AS spelling, count(*) AS n_publications, min(sys_start) AS first_published
        FROM history GROUP BY id, name)
SELECT * FROM per WHERE id IN (SELECT id FROM per GROUP BY id HAVING count(*) > 1)"""

CHECK_HISTORY = _with(HISTORY_CTES) + """,
runs AS (
  SELECT id, pub_id, sys_start AS published_at,
    max(sys_start) OVER (PARTITION BY id ORDER BY pub_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      AS latest_before
  FROM history
)
SELECT * FROM runs WHERE published_at < latest_before"""

TABLE_DIFF = _with(HISTORY_CTES) + """,
e AS (SELECT id, version, key_metric FROM history
      WHERE sys_start <= TIMESTAMP '2026-03-01' AND (sys_end IS NULL OR sys_end > TIMESTAMP '2026-03-01')),
a AS (SELECT id, version, key_metric FROM history
      WHERE sys_start <= TIMESTAMP '2026-06-01' AND (sys_end IS NULL OR sys_end > TIMESTAMP '2026-06-01')),
c AS (
  SELECT id, version, key_metric, sum(l) AS l, sum(r) AS r FROM (
    SELECT *, 1 AS l, 0 AS r FROM e UNION ALL SELECT *, 0 AS l, 1 AS r FROM a
  ) GROUP BY ALL
)
SELECT s.status, c.id, c.version, c.key_metric FROM c,
  LATERAL (SELECT '=' AS status, least(l, r) AS k UNION ALL SELECT '<', greatest(l - r, 0)
           UNION ALL SELECT '>', greatest(r - l, 0)) s,
  LATERAL range(CAST(s.k AS BIGINT)) t"""

UNREADABLE_ARTIFACTS = _with(HISTORY_CTES) + f""",
a AS (
  SELECT id, version, pub_id, octet_length(model) AS n_bytes,
    try(decode(model)) AS txt
  FROM history
),
r AS (
  SELECT id, version, pub_id, n_bytes,
    CASE WHEN txt IS NULL OR NOT ({_strict_json('txt')}) OR NOT regexp_matches(txt, '^[ \\t\\n\\r]*[{{]') THEN 'not_json'
         WHEN coalesce(json_extract_string(txt, '$.kind') IN ('recipe', 'kmeans', 'linear'), false) = false
           THEN 'unknown_kind' END AS reason
  FROM a
)
SELECT id, version, pub_id, CAST(n_bytes AS BIGINT) AS n_bytes, reason FROM r WHERE reason IS NOT NULL"""

REQUEST_LOG = _with(LOG_CTES) + "\nSELECT * FROM log"

REQUEST_PREDICTIONS = _with(LOG_CTES, PAIRS_CTE) + """
SELECT log_id, model_id, status, started_at, id, numeric_prediction, string_prediction, row_key FROM pairs"""

REQUEST_MODEL_VERSION = _with(HISTORY_CTES, LOG_CTES, REQ_VERSION_CTE) + """
SELECT l.log_id, l.model_id, l.started_at, v.version, v.pub_id, v.key_metric_value
FROM log l JOIN req_versions v USING (log_id)"""

REQUEST_ROW_COUNTS = _with(LOG_CTES, PAIRS_CTE) + """,
s AS (SELECT log_id, count(*) AS n_stored, min(id) AS min_id, max(id) AS max_id FROM pairs GROUP BY log_id)
SELECT l.log_id, l.status, l.n_rows, coalesce(s.n_stored, 0) AS n_stored, s.min_id, s.max_id,
  l.n_rows - coalesce(s.n_stored, 0) AS missing
FROM log l LEFT JOIN s USING (log_id) WHERE l.destination_table = 'ledger.predictions'"""

REQUEST_WORKLOAD = _with(LOG_CTES) + """
SELECT model_id, CAST(started_at AS DATE) AS day, count(*) AS n_requests,
  count(*) FILTER (WHERE status = 'open') AS n_open, count(*) FILTER (WHERE status = 'ok') AS n_ok,
  count(*) FILTER (WHERE status = 'error') AS n_error,
  CAST(coalesce(sum(n_rows) FILTER (WHERE status = 'ok'), 0) AS BIGINT) AS rows_scored,
  avg(duration_ms) FILTER (WHERE status <> 'open') AS avg_duration_ms,
  max(duration_ms) FILTER (WHERE status <> 'open') AS max_duration_ms
FROM log GROUP BY ALL"""

REQUEST_ERROR_SUMMARY = _with(LOG_CTES) + """
SELECT model_id,
  trim(CASE WHEN strpos(errors, '-|-') > 0 THEN substr(errors, 1, strpos(errors, '-|-') - 1) ELSE errors END,
       ' ' || chr(9) || chr(10) || chr(13)) AS error_code,
  count(*) AS n_requests, min(started_at) AS first_at, max(started_at) AS last_at
FROM log WHERE status = 'error' GROUP BY ALL"""

REQUEST_REPORT = _with(LOG_CTES) + """
SELECT * FROM (
  SELECT model_id, status,
    CAST(row_number() OVER (PARTITION BY model_id, status ORDER BY duration_ms DESC, log_id) AS INTEGER) AS rank,
    log_id, duration_ms
  FROM log WHERE status <> 'open'
) WHERE rank <= 5"""

STALE_OPEN_REQUESTS = _with(LOG_CTES) + """,
now AS (SELECT greatest((SELECT max(started_at) FROM request_begins), (SELECT max(ended_at) FROM request_ends)) AS t)
SELECT log_id, model_id, started_at,
  CAST(trunc((epoch_us((SELECT t FROM now)) - epoch_us(started_at)) / 60000000.0) AS BIGINT) AS age_minutes
FROM log WHERE status = 'open' AND started_at < (SELECT t FROM now) - INTERVAL 1 HOUR"""

OVERLAPPING_RANGES = _with(LOG_CTES) + """,
r AS (SELECT * FROM log WHERE earliest_destination_id IS NOT NULL AND latest_destination_id IS NOT NULL
      AND earliest_destination_id <= latest_destination_id)
SELECT a.log_id AS log_id_a, b.log_id AS log_id_b, a.destination_table,
  greatest(a.earliest_destination_id, b.earliest_destination_id) AS overlap_lo,
  least(a.latest_destination_id, b.latest_destination_id) AS overlap_hi
FROM r a JOIN r b ON a.destination_table = b.destination_table AND a.log_id < b.log_id
  AND a.earliest_destination_id <= b.latest_destination_id AND b.earliest_destination_id <= a.latest_destination_id"""

ORPHAN_PREDICTIONS = _with(LOG_CTES, PAIRS_CTE) + """,
c AS (SELECT id, bool_or(status = 'ok') AS ok, bool_or(status <> 'ok') AS other FROM pairs GROUP BY id)
SELECT p.id, p.row_key, coalesce(c.other, false) AS covered_by_other
FROM predictions p LEFT JOIN c USING (id) WHERE NOT coalesce(c.ok, false)"""

ID_GAPS = """
WITH ids AS (SELECT DISTINCT id FROM predictions WHERE id IS NOT NULL),
n AS (SELECT id, lead(id) OVER (ORDER BY id) AS q FROM ids)
SELECT id + 1 AS gap_start, q - 1 AS gap_end, q - id - 1 AS n_missing FROM n WHERE q > id + 1"""

VERSION_USAGE = _with(HISTORY_CTES, LOG_CTES, REQ_VERSION_CTE) + """
SELECT l.model_id, v.version, count(*) AS n_requests, count(*) FILTER (WHERE status = 'ok') AS n_ok,
  count(*) FILTER (WHERE status = 'error') AS n_error, count(*) FILTER (WHERE status = 'open') AS n_open,
  CAST(coalesce(sum(n_rows) FILTER (WHERE status = 'ok'), 0) AS BIGINT) AS rows_scored,
  CASE WHEN count(*) FILTER (WHERE status IN ('ok', 'error')) = 0 THEN NULL
       ELSE (count(*) FILTER (WHERE status = 'error'))::DOUBLE / count(*) FILTER (WHERE status IN ('ok', 'error'))
  END AS error_rate
FROM log l JOIN req_versions v USING (log_id) WHERE v.version IS NOT NULL GROUP BY ALL"""

PREDICTIONS_BY_IDS = _with(LOG_CTES) + """
SELECT * FROM predictions WHERE id IN (
  SELECT unnest([earliest_destination_id, latest_destination_id]) FROM log
  WHERE status = 'ok' AND destination_table = 'ledger.predictions')"""

SPLIT_LEAKAGE = _with(HISTORY_CTES) + """
SELECT id, version, pub_id, n_train, n_test, n_both, n_both / nullif(n_test, 0)::DOUBLE AS leaked_share
FROM history JOIN (
  SELECT pub_id, count(DISTINCT obs_id) FILTER (WHERE part = 'train') AS n_train,
    count(DISTINCT obs_id) FILTER (WHERE part = 'test') AS n_test,
    count(DISTINCT obs_id) FILTER (WHERE part = 'test' AND (pub_id, obs_id) IN (
      SELECT (pub_id, obs_id) FROM training_rows WHERE part = 'train')) AS n_both
  FROM training_rows GROUP BY pub_id) USING (pub_id)"""

MODEL_INPUT_RANGES = _with(HISTORY_CTES) + """,
seen AS (
  SELECT DISTINCT t.pub_id, t.obs_id, o.tenure_months, o.spend_monthly, o.visits_weekly, o.tickets_open
  FROM training_rows t JOIN observations o USING (obs_id) WHERE t.part = 'train'
),
long AS (
  SELECT pub_id, unnest(['tenure_months', 'spend_monthly', 'visits_weekly', 'tickets_open']) AS feature,
    unnest([tenure_months, spend_monthly, visits_weekly, tickets_open]) AS v
  FROM seen
),
names AS (SELECT unnest(['tenure_months', 'spend_monthly', 'visits_weekly', 'tickets_open']) AS feature)
SELECT h.id, h.version, n.feature, count(v) AS n, min(v) AS min_value, max(v) AS max_value
FROM history h CROSS JOIN names n
LEFT JOIN (SELECT * FROM long WHERE NOT isnan(v)) l ON l.pub_id = h.pub_id AND l.feature = n.feature
GROUP BY h.id, h.version, n.feature"""

MULTI_END_REQUESTS = """
WITH calls AS (SELECT DISTINCT * FROM request_ends WHERE log_id IN (SELECT log_id FROM request_begins)),
o AS (
  SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY ended_at, call_id) AS first_rank,
    row_number() OVER (PARTITION BY log_id ORDER BY ended_at DESC, call_id DESC) AS last_rank,
    count(*) OVER (PARTITION BY log_id) AS n_calls
  FROM calls
),
f AS (SELECT * FROM o WHERE first_rank = 1),
w AS (SELECT * FROM o WHERE last_rank = 1)
SELECT f.log_id, f.n_calls, f.errors AS first_errors, f.latest_destination_id AS first_latest_id,
  w.errors AS final_errors, w.latest_destination_id AS final_latest_id,
  f.latest_destination_id IS NOT NULL AND w.latest_destination_id IS NULL AS range_cleared
FROM f JOIN w USING (log_id) WHERE f.n_calls >= 2"""

DECISION_AUDIT = _with(HISTORY_CTES, LOG_CTES, PAIRS_CTE, REQ_VERSION_CTE) + """
SELECT p.id, p.row_key, p.numeric_prediction, p.string_prediction, p.features, p.log_id, p.status,
  p.started_at, p.model_id, f.first_name AS name, v.version, v.key_metric, v.key_metric_value
FROM pairs p JOIN req_versions v USING (log_id) LEFT JOIN first_names f ON f.id = p.model_id"""

SUBJECT_PREDICTIONS = _with(HISTORY_CTES, LOG_CTES, PAIRS_CTE, REQ_VERSION_CTE) + """,
mine AS (SELECT * FROM predictions WHERE upper(trim(row_key)) = 'AC-000000001')
SELECT m.id, m.row_key, m.numeric_prediction, m.string_prediction, m.features, p.log_id, p.model_id,
  v.version, p.started_at
FROM mine m LEFT JOIN pairs p ON p.id = m.id LEFT JOIN req_versions v ON v.log_id = p.log_id"""

PREDICTION_DRIFT = _with(HISTORY_CTES, LOG_CTES, PAIRS_CTE, REQ_VERSION_CTE) + """,
d AS (
  SELECT p.model_id, v.version, CAST(p.started_at AS DATE) AS day, count(*) AS n, avg(numeric_prediction) AS mean,
    stddev_samp(numeric_prediction) AS sd
  FROM pairs p JOIN req_versions v USING (log_id) WHERE numeric_prediction IS NOT NULL GROUP BY ALL
)
SELECT *, mean - lag(mean) OVER (PARTITION BY model_id, version ORDER BY day) AS shift FROM d"""

FEATURE_DRIFT = _with(LOG_CTES, PAIRS_CTE) + f""",
e AS (
  SELECT p.model_id, CAST(p.started_at AS DATE) AS day, k.key AS feature,
    json_extract(p.features, '$."' || k.key || '"') AS v
  FROM pairs p, LATERAL unnest(json_keys(p.features)) k(key)
  WHERE p.features IS NOT NULL AND {_strict_json('p.features')} AND json_type(p.features) = 'OBJECT'
),
x AS (SELECT model_id, day, feature, CAST(v AS DOUBLE) AS x FROM e
      WHERE json_type(v) IN ('UBIGINT', 'BIGINT', 'DOUBLE')),
d AS (SELECT model_id, feature, day, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS sd FROM x GROUP BY ALL)
SELECT *, mean - lag(mean) OVER (PARTITION BY model_id, feature ORDER BY day) AS shift FROM d"""

PREDICTION_MIX = _with(HISTORY_CTES, LOG_CTES, PAIRS_CTE) + """,
c AS (
  SELECT CAST(started_at AS DATE) AS day, numeric_prediction AS cluster, count(*) AS n FROM pairs
  WHERE status = 'ok' AND model_id = (SELECT id FROM history WHERE name_key = 'acct_segments' AND version = 1)
  GROUP BY ALL
)
SELECT day, cluster, n, n / sum(n) OVER (PARTITION BY day) AS share FROM c"""

PREDICTION_LATENCY = _with(LOG_CTES, PAIRS_CTE) + f""",
x AS (
  SELECT model_id, CAST(started_at AS DATE) AS day, CAST(json_extract(extra, '$.latency_ms') AS DOUBLE) AS ms
  FROM pairs
  WHERE extra IS NOT NULL AND {_strict_json('extra')} AND json_type(extra) = 'OBJECT'
    AND json_type(json_extract(extra, '$.latency_ms')) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
)
SELECT model_id, day, count(*) AS n, avg(ms) AS avg_latency_ms, max(ms) AS max_latency_ms FROM x GROUP BY ALL"""

HOT_ACCOUNTS = """
WITH k AS (SELECT upper(trim(row_key)) AS account FROM predictions WHERE row_key IS NOT NULL),
c AS (SELECT account, count(*) AS n FROM k GROUP BY account)
SELECT CAST(row_number() OVER (ORDER BY n DESC, account) AS INTEGER) AS rank, account, n,
  n / (SELECT count(*) FROM k) AS share
FROM c ORDER BY n DESC, account LIMIT 10"""

REQUEST_DURATION_PERCENTILES = _with(LOG_CTES) + """,
d AS (SELECT model_id, duration_ms FROM log WHERE status <> 'open' AND duration_ms >= 0),
c AS (SELECT model_id, duration_ms, count(*) AS c FROM d GROUP BY ALL),
cum AS (SELECT model_id, duration_ms,
          sum(c) OVER (PARTITION BY model_id ORDER BY duration_ms) AS cum,
          sum(c) OVER (PARTITION BY model_id) AS n FROM c)
SELECT model_id, CAST(max(n) AS BIGINT) AS n,
  min(duration_ms) FILTER (WHERE cum >= 0.5 * n) AS p50,
  min(duration_ms) FILTER (WHERE cum >= 0.95 * n) AS p95,
  min(duration_ms) FILTER (WHERE cum >= 0.99 * n) AS p99
FROM cum GROUP BY model_id"""

LATE_OBSERVATIONS = _with(DISTINCT_OBS_CTE) + """
SELECT CAST(observed_at AS DATE) AS day, count(*) AS n,
  count(*) FILTER (WHERE loaded_at > observed_at + INTERVAL 24 HOUR) AS n_late,
  max((epoch_us(loaded_at) - epoch_us(observed_at)) / 3.6e9) AS max_delay_hours
FROM obs GROUP BY ALL"""

CHECK_JSON = f"""
SELECT 'model_publications' AS table_name, 'metrics' AS column_name, pub_id AS row_id, metrics AS value
FROM model_publications WHERE NOT {_strict_json('metrics')}
UNION ALL
SELECT 'model_publications', 'info', pub_id, info FROM model_publications WHERE NOT {_strict_json('info')}
UNION ALL
SELECT 'predictions', 'features', id, features FROM predictions WHERE NOT {_strict_json('features')}
UNION ALL
SELECT 'predictions', 'extra', id, extra FROM predictions WHERE NOT {_strict_json('extra')}"""

CHECK_UNIQUE = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, count(*) AS copies FROM {t} "
    f"GROUP BY {k} HAVING count(*) > 1"
    for t, k in [("model_publications", "pub_id"), ("request_begins", "log_id"), ("request_ends", "call_id"),
                 ("predictions", "id"), ("observations", "obs_id"), ("column_rules", "rule_id")]
)

CHECK_FOREIGN_KEY = _with(HISTORY_CTES) + """
SELECT 'request_begins.model_id' AS child, log_id AS row_id, model_id AS missing_value FROM request_begins
WHERE model_id IS NOT NULL AND model_id NOT IN (SELECT id FROM history)
UNION ALL
SELECT DISTINCT 'request_ends.log_id', call_id, log_id FROM request_ends
WHERE log_id IS NOT NULL AND log_id NOT IN (SELECT log_id FROM request_begins WHERE log_id IS NOT NULL)"""

CHECK_COLUMNS = """
SELECT 'model_publications' AS table_name, 'name' AS column_name, pub_id AS row_id,
  CASE WHEN name IS NULL THEN 'null' ELSE 'too_long' END AS problem,
  CAST(length(rtrim(name)) AS INTEGER) AS length
FROM model_publications WHERE name IS NULL OR length(rtrim(name)) > 50
UNION ALL SELECT 'model_publications', 'model', pub_id, 'null', NULL FROM model_publications WHERE model IS NULL
UNION ALL SELECT 'model_publications', 'key_metric', pub_id, 'too_long', CAST(length(key_metric) AS INTEGER)
  FROM model_publications WHERE length(key_metric) > 50
UNION ALL SELECT 'request_begins', 'destination_table', log_id, 'too_long', CAST(length(destination_table) AS INTEGER)
  FROM request_begins WHERE length(destination_table) > 126
UNION ALL SELECT 'request_begins', 'started_at', log_id, 'null', NULL FROM request_begins WHERE started_at IS NULL
UNION ALL SELECT 'predictions', 'string_prediction', id, 'too_long', CAST(length(string_prediction) AS INTEGER)
  FROM predictions WHERE length(string_prediction) > 50"""

OBSERVATION_DUPLICATES = """
WITH v AS (SELECT *, count(*) AS c FROM observations GROUP BY ALL)
SELECT obs_id, CAST(sum(c) AS BIGINT) AS copies, count(*) = 1 AS identical FROM v
GROUP BY obs_id HAVING sum(c) > 1"""

TRAIN_TEST_SPLIT = _with(SPLIT_CTES) + "\nSELECT obs_id, part FROM split"

SPLIT_COUNTS = _with(SPLIT_CTES) + """
SELECT count(*) FILTER (WHERE part = 'train') AS n_train, count(*) FILTER (WHERE part = 'test') AS n_test
FROM split"""

SELECT_FEATURES = "SELECT tenure_months, spend_monthly, visits_weekly, tickets_open FROM observations"

SCALE_FIT = _with(SPLIT_CTES, DISTINCT_OBS_CTE) + """,
t AS (SELECT o.* FROM obs o JOIN split s USING (obs_id) WHERE s.part = 'train'),
u AS (UNPIVOT t ON tenure_months, spend_monthly, visits_weekly, tickets_open INTO NAME feature VALUE x)
SELECT feature, count(*) AS n, CASE WHEN count(*) >= 2 THEN stddev_samp(x) END AS sd
FROM (SELECT feature, x FROM u WHERE NOT isnan(x)) GROUP BY feature"""

RECIPE_APPLY = _with(HISTORY_CTES, REGISTRY_CTE) + f"""
SELECT obs_id, {', '.join(f'{_scaled(c)} AS {c}' for c in FEATURES)} FROM observations"""

FEATURES_TO_JSON = "SELECT obs_id, json_object(" + ", ".join(
    f"'{c}', CASE WHEN {_finite(c)} THEN {c} END" for c in FEATURES
) + ") AS features FROM observations"

KMEANS_ASSIGN = _with(HISTORY_CTES, REGISTRY_CTE, SCALED_CTE) + f"""
SELECT obs_id,
  CASE WHEN {' AND '.join(_finite(c) for c in FEATURES)} THEN CAST({_nearest_sql()} AS INTEGER) END AS cluster,
  CASE WHEN {' AND '.join(_finite(c) for c in FEATURES)} THEN list_min([{', '.join(f'({_dist(i)})' for i in range(3))}]) END
    AS distance
FROM scaled"""

KMEANS_METRICS = _with(HISTORY_CTES, REGISTRY_CTE, SCALED_CTE) + f""",
f AS (SELECT * FROM scaled WHERE {' AND '.join(_finite(c) for c in FEATURES)}),
a AS (SELECT *, CAST({_nearest_sql()} AS INTEGER) AS cluster,
        list_min([{', '.join(f'({_dist(i)})' for i in range(3))}]) AS d FROM f),
per AS (SELECT cluster, count(*) AS size, sum(d) AS withinss FROM a GROUP BY cluster),
tot AS (SELECT sum(d) AS tw FROM a),
tss AS (SELECT {' + '.join(f'coalesce(var_pop({c}) * count({c}), 0)' for c in FEATURES)} AS ts FROM f)
SELECT k.cluster, CAST(coalesce(per.size, 0) AS BIGINT) AS size, coalesce(per.withinss, 0.0) AS withinss,
  (SELECT tw FROM tot) AS tot_withinss, (SELECT ts FROM tss) AS totss, (SELECT ts - tw FROM tss, tot) AS betweenss
FROM (VALUES (1), (2), (3)) k(cluster) LEFT JOIN per USING (cluster)"""

LINEAR_FIT = _with(DISTINCT_OBS_CTE) + f""",
f AS (SELECT * FROM obs WHERE {_finite('spend_monthly')} AND {_finite('spend_next')})
SELECT count(*) AS n,
  CASE WHEN min(spend_monthly) < max(spend_monthly) THEN regr_intercept(spend_next, spend_monthly) END AS intercept,
  CASE WHEN min(spend_monthly) < max(spend_monthly) THEN regr_slope(spend_next, spend_monthly) END AS slope,
  CASE WHEN min(spend_monthly) < max(spend_monthly) THEN regr_r2(spend_next, spend_monthly) END AS r_squared
FROM f"""

LINEAR_PREDICT = _with(HISTORY_CTES, REGISTRY_CTE, DISTINCT_OBS_CTE) + f"""
SELECT obs_id, spend_monthly, {_linear_pred('spend_forecast')} AS spend_next_pred FROM obs"""

LINEAR_METRICS = _with(HISTORY_CTES, REGISTRY_CTE, SPLIT_CTES, DISTINCT_OBS_CTE) + f""",
p AS (SELECT s.part, o.spend_next AS y, {_linear_pred('spend_forecast')} AS yhat FROM obs o JOIN split s USING (obs_id)),
f AS (SELECT * FROM p WHERE yhat IS NOT NULL AND {_finite('y')})
SELECT part, count(*) AS n,
  1 - sum((y - yhat) * (y - yhat)) / nullif(var_pop(y) * count(*), 0) AS r_squared,
  sqrt(sum((y - yhat) * (y - yhat)) / count(*)) AS rmse, avg(abs(y - yhat)) AS mae
FROM f GROUP BY part"""

CLASSIFICATION_METRICS = _with(DISTINCT_OBS_CTE) + """,
r AS (SELECT lower(trim(segment)) AS segment, risk_score AS s, churned AS y FROM obs
      WHERE risk_score IS NOT NULL AND churned IS NOT NULL),
a AS (SELECT * FROM r UNION ALL SELECT 'all', s, y FROM r),
g AS (
  SELECT segment, count(*) AS n,
    count(*) FILTER (WHERE (s >= 0.5) = (y = 1)) AS hit,
    count(*) FILTER (WHERE y = 1 AND s < 0.5) AS fn, count(*) FILTER (WHERE y = 1 AND s >= 0.5) AS tp
  FROM a GROUP BY segment
),
auc AS (
  SELECT p.segment,
    sum(CASE WHEN p.s > q.s THEN 1.0 WHEN p.s = q.s THEN 0.5 ELSE 0.0 END) / (count(*)) AS auc
  FROM (SELECT * FROM a WHERE y = 1) p JOIN (SELECT * FROM a WHERE y <> 1) q
    ON p.segment IS NOT DISTINCT FROM q.segment
  GROUP BY p.segment
)
SELECT g.segment, g.n, g.hit / g.n AS accuracy, CASE WHEN tp + fn = 0 THEN NULL ELSE fn / (tp + fn) END AS fnr,
  auc.auc
FROM g LEFT JOIN auc ON g.segment IS NOT DISTINCT FROM auc.segment"""

QUERY_SOURCE = """
SELECT * FROM observations
WHERE account_key = 'AC-000000001' AND observed_at >= TIMESTAMP '2026-06-01 00:00:00'"""

FALLBACK_SOURCE = """
WITH q AS (SELECT * FROM observations WHERE account_key = 'AC-999999999')
SELECT *, 'query' AS source FROM q
UNION ALL
SELECT *, 'default' AS source FROM observations
WHERE CAST(observed_at AS DATE) = DATE '2026-06-30' AND NOT EXISTS (SELECT 1 FROM q)"""

ASSIGN_IDS = """
WITH o AS (SELECT DISTINCT obs_id, observed_at FROM observations)
SELECT obs_id, (SELECT coalesce(max(id), 0) FROM predictions) + row_number() OVER (ORDER BY observed_at, obs_id)
  AS new_id
FROM o"""

WHAT_IF = _with(HISTORY_CTES, DISTINCT_OBS_CTE) + f""",
v AS (
  SELECT t.k, h.version, CAST(json_extract(decode(h.model), '$.intercept') AS DOUBLE) AS a,
    CAST(json_extract(decode(h.model), '$.coefficients.spend_monthly') AS DOUBLE) AS b
  FROM (VALUES (1, TIMESTAMP '2026-02-01'), (2, TIMESTAMP '2026-06-01')) t(k, ts)
  JOIN history h ON h.name_key = 'spend_forecast' AND h.sys_start <= t.ts AND (h.sys_end IS NULL OR h.sys_end > t.ts)
)
SELECT *, pred_t2 - pred_t1 AS diff FROM (
  SELECT obs_id, (SELECT version FROM v WHERE k = 1) AS version_t1, (SELECT version FROM v WHERE k = 2) AS version_t2,
    CASE WHEN {_finite('spend_monthly')} THEN (SELECT a FROM v WHERE k = 1) + (SELECT b FROM v WHERE k = 1) * spend_monthly END AS pred_t1,
    CASE WHEN {_finite('spend_monthly')} THEN (SELECT a FROM v WHERE k = 2) + (SELECT b FROM v WHERE k = 2) * spend_monthly END AS pred_t2
  FROM obs
)"""

TRAIN_LINEAR = _with(SPLIT_CTES, DISTINCT_OBS_CTE) + f""",
r AS (SELECT o.*, s.part FROM obs o JOIN split s USING (obs_id)
      WHERE {_finite('spend_monthly')} AND {_finite('spend_next')}),
fit AS (SELECT regr_intercept(spend_next, spend_monthly) AS a, regr_slope(spend_next, spend_monthly) AS b
        FROM r WHERE part = 'train')
SELECT obs_id, spend_monthly, spend_next, (SELECT a FROM fit) + (SELECT b FROM fit) * spend_monthly AS spend_next_pred
FROM r WHERE part = 'test'"""

RETRAIN_BY_PERIOD = _with(DISTINCT_OBS_CTE) + f""",
r AS (SELECT lower(trim(segment)) AS segment, observed_at, spend_monthly AS x, spend_next AS y FROM obs
      WHERE segment IS NOT NULL AND {_finite('spend_monthly')} AND {_finite('spend_next')}),
grid AS (SELECT s.segment, CAST(m.month AS DATE) AS month FROM (SELECT DISTINCT segment FROM r) s,
         (SELECT unnest(generate_series(DATE '2026-01-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS month) m)
SELECT g.segment, g.month, count(r.x) AS n_rows,
  CASE WHEN min(r.x) < max(r.x) THEN regr_intercept(r.y, r.x) END AS intercept,
  CASE WHEN min(r.x) < max(r.x) THEN regr_slope(r.y, r.x) END AS slope,
  CASE WHEN min(r.x) < max(r.x) THEN regr_r2(r.y, r.x) END AS r_squared
FROM grid g LEFT JOIN r ON r.segment = g.segment AND r.observed_at < g.month + INTERVAL 1 MONTH
GROUP BY g.segment, g.month"""

SCORE_IN_BATCHES = _with(HISTORY_CTES, REGISTRY_CTE, DISTINCT_OBS_CTE) + """,
o AS (SELECT obs_id, row_number() OVER (ORDER BY obs_id) AS pos FROM obs),
m AS (SELECT coalesce(max(id), 0) AS m FROM predictions),
b AS (SELECT obs_id, (SELECT m FROM m) + pos AS id, (pos - 1) // 1000 + 1 AS batch FROM o)
SELECT CAST(batch AS BIGINT) AS batch, min(id) AS earliest_destination_id, max(id) AS latest_destination_id,
  count(*) AS n_rows, min(obs_id) AS first_obs_id, max(obs_id) AS last_obs_id
FROM b GROUP BY batch"""

LOAD_OBSERVATIONS = """
WITH n AS (
  SELECT DISTINCT obs_id, upper(trim(account_key)) AS account_key, observed_at, loaded_at,
    lower(trim(segment)) AS segment, tenure_months, spend_monthly, visits_weekly, tickets_open, spend_next,
    churned, risk_score
  FROM observations
)
SELECT * FROM n
WHERE coalesce(segment IN ('retail', 'smb', 'enterprise'), false)
  AND NOT coalesce(churned < 0 OR churned > 1, false)
  AND NOT coalesce(isnan(risk_score) OR risk_score < 0 OR risk_score > 1, false)
  AND NOT coalesce(isnan(spend_monthly) OR spend_monthly < 0 OR spend_monthly > 50000, false)
  AND account_key IS DISTINCT FROM ''
  AND loaded_at IS NOT NULL"""


REQUEST_WORKLOAD_HOURLY = """
SELECT model_id, date_trunc('hour', started_at) AS window_start,
  date_trunc('hour', started_at) + INTERVAL 1 HOUR AS window_end, count(*) AS n_requests
FROM request_begins WHERE started_at IS NOT NULL GROUP BY ALL"""


REFUSED_PUBLICATIONS = f"""
SELECT pub_id, name, published_at,
  CASE WHEN name IS NULL THEN 'name_required'
       WHEN length(rtrim(name)) > 50 THEN 'name_too_long'
       WHEN model IS NULL THEN 'model_required'
       WHEN length(key_metric) > 50 THEN 'key_metric_too_long'
       WHEN NOT {_strict_json('metrics')} THEN 'metrics_not_json'
       WHEN NOT {_strict_json('info')} THEN 'info_not_json' END AS refusal
FROM model_publications WHERE NOT coalesce({VALID_PUBLICATION}, false)"""

UNMATCHED_END_CALLS = """
SELECT DISTINCT call_id, log_id, ended_at, errors FROM request_ends
WHERE log_id IS NOT NULL AND log_id NOT IN (SELECT log_id FROM request_begins WHERE log_id IS NOT NULL)"""


def _lloyd_sql(rounds: int = 10, k: int = 3) -> str:
    """Lloyd's rounds from the stored centres, unrolled: a converged assignment repeats itself, so the
    tenth assignment is the answer whether or not the rounds stopped earlier."""
    finite = " AND ".join(_finite(c) for c in FEATURES)
    ctes = [f"f AS (SELECT * FROM scaled WHERE {finite})"]
    start = " UNION ALL ".join(
        f"SELECT {i + 1} AS k, " + ", ".join(f"{_centre(i, j)} AS x{j}" for j in range(len(FEATURES)))
        for i in range(k)
    )
    ctes.append(f"c0 AS ({start})")
    dist = " + ".join(f"(f.{c} - c.x{j}) * (f.{c} - c.x{j})" for j, c in enumerate(FEATURES))
    for r in range(1, rounds + 1):
        ctes.append(
            f"a{r} AS (SELECT obs_id, k FROM (SELECT f.obs_id, c.k, row_number() OVER "
            f"(PARTITION BY f.obs_id ORDER BY {dist}, c.k) AS rn FROM f, c{r - 1} c) WHERE rn = 1)"
        )
        means = ", ".join(f"avg(f.{c}) AS x{j}" for j, c in enumerate(FEATURES))
        moved = ", ".join(f"coalesce(m.x{j}, p.x{j}) AS x{j}" for j in range(len(FEATURES)))
        ctes.append(
            f"c{r} AS (SELECT p.k, {moved} FROM c{r - 1} p LEFT JOIN "
            f"(SELECT a.k, {means} FROM a{r} a JOIN f USING (obs_id) GROUP BY a.k) m USING (k))"
        )
    return ",\n".join(ctes) + f"\nSELECT obs_id, CAST(k AS INTEGER) AS cluster FROM a{rounds}"


KMEANS_REFIT = _with(HISTORY_CTES, REGISTRY_CTE, SCALED_CTE) + "," + _lloyd_sql()


MODEL_PARAMETERS = _with(HISTORY_CTES) + f""",
a AS (SELECT id, version, try(decode(model)) AS txt FROM history),
h AS (
  SELECT id, version, txt, json_extract_string(txt, '$.kind') AS kind FROM a
  WHERE txt IS NOT NULL AND {_strict_json('txt')} AND regexp_matches(txt, '^[ \t\n\r]*[{{]')
    AND json_extract_string(txt, '$.kind') IN ('recipe', 'kmeans', 'linear')
),
recipe AS (
  SELECT id, version, kind, 'scale' AS component, k.key AS term,
    CAST(json_extract(txt, '$.scale."' || k.key || '"') AS DOUBLE) AS value
  FROM h, unnest(json_keys(json_extract(txt, '$.scale'))) k(key) WHERE kind = 'recipe'
),
centres AS (
  SELECT id, version, kind, txt, c.ci FROM h, range(1, CAST(coalesce(json_array_length(txt, '$.centers'), 0) + 1 AS BIGINT)) c(ci)
  WHERE kind = 'kmeans'
),
kmeans AS (
  SELECT id, version, kind, 'centre_' || CAST(ci AS VARCHAR) AS component,
    json_extract_string(txt, '$.features[' || CAST(pos - 1 AS VARCHAR) || ']') AS term,
    CAST(json_extract(txt, '$.centers[' || CAST(ci - 1 AS VARCHAR) || '][' || CAST(pos - 1 AS VARCHAR) || ']') AS DOUBLE) AS value
  FROM centres, range(1, CAST(json_array_length(txt, '$.centers[' || CAST(ci - 1 AS VARCHAR) || ']') + 1 AS BIGINT)) p(pos)
),
intercepts AS (
  SELECT id, version, kind, 'intercept' AS component, NULL AS term, CAST(json_extract(txt, '$.intercept') AS DOUBLE) AS value
  FROM h WHERE kind = 'linear'
),
coefficients AS (
  SELECT id, version, kind, 'coefficient' AS component, k.key AS term,
    CAST(json_extract(txt, '$.coefficients."' || k.key || '"') AS DOUBLE) AS value
  FROM h, unnest(json_keys(json_extract(txt, '$.coefficients'))) k(key) WHERE kind = 'linear'
)
SELECT * FROM recipe UNION ALL SELECT * FROM kmeans UNION ALL SELECT * FROM intercepts
UNION ALL SELECT * FROM coefficients"""


MISSING_ROWS_BY_MODEL = _with(LOG_CTES, PAIRS_CTE) + """,
s AS (SELECT log_id, count(*) AS n_stored FROM pairs GROUP BY log_id),
c AS (
  SELECT l.log_id, l.model_id, l.started_at, l.n_rows, coalesce(s.n_stored, 0) AS n_stored,
    l.n_rows - coalesce(s.n_stored, 0) AS missing
  FROM log l LEFT JOIN s USING (log_id) WHERE l.destination_table = 'ledger.predictions'
)
SELECT model_id, CAST(started_at AS DATE) AS day, count(*) AS n_requests, CAST(sum(n_rows) AS BIGINT) AS promised,
  CAST(sum(n_stored) AS BIGINT) AS stored, CAST(sum(missing) AS BIGINT) AS missing,
  count(*) FILTER (WHERE missing <> 0) AS short_requests
FROM c GROUP BY ALL"""


_QUERIES = {
    "model_history": MODEL_HISTORY,
    "publish_models": PUBLISH_MODELS,
    "model_as_of": MODEL_AS_OF,
    "model_versions_from_to": MODEL_VERSIONS_FROM_TO,
    "model_versions_between": MODEL_VERSIONS_BETWEEN,
    "model_versions_contained": MODEL_VERSIONS_CONTAINED,
    "model_lookup": MODEL_LOOKUP,
    "metric_drift": METRIC_DRIFT,
    "model_summary": MODEL_SUMMARY,
    "name_variants": NAME_VARIANTS,
    "check_history": CHECK_HISTORY,
    "table_diff": TABLE_DIFF,
    "unreadable_artifacts": UNREADABLE_ARTIFACTS,
    "request_log": REQUEST_LOG,
    "request_predictions": REQUEST_PREDICTIONS,
    "request_model_version": REQUEST_MODEL_VERSION,
    "request_row_counts": REQUEST_ROW_COUNTS,
    "request_workload": REQUEST_WORKLOAD,
    "request_error_summary": REQUEST_ERROR_SUMMARY,
    "request_report": REQUEST_REPORT,
    "stale_open_requests": STALE_OPEN_REQUESTS,
    "overlapping_ranges": OVERLAPPING_RANGES,
    "orphan_predictions": ORPHAN_PREDICTIONS,
    "id_gaps": ID_GAPS,
    "version_usage": VERSION_USAGE,
    "multi_end_requests": MULTI_END_REQUESTS,
    "decision_audit": DECISION_AUDIT,
    "subject_predictions": SUBJECT_PREDICTIONS,
    "prediction_drift": PREDICTION_DRIFT,
    "feature_drift": FEATURE_DRIFT,
    "prediction_mix": PREDICTION_MIX,
    "prediction_latency": PREDICTION_LATENCY,
    "hot_accounts": HOT_ACCOUNTS,
    "request_duration_percentiles": REQUEST_DURATION_PERCENTILES,
    "late_observations": LATE_OBSERVATIONS,
    "check_json": CHECK_JSON,
    "check_unique": CHECK_UNIQUE,
    "check_foreign_key": CHECK_FOREIGN_KEY,
    "check_columns": CHECK_COLUMNS,
    "observation_duplicates": OBSERVATION_DUPLICATES,
    "train_test_split": TRAIN_TEST_SPLIT,
    "split_counts": SPLIT_COUNTS,
    "select_features": SELECT_FEATURES,
    "scale_fit": SCALE_FIT,
    "recipe_apply": RECIPE_APPLY,
    "features_to_json": FEATURES_TO_JSON,
    "kmeans_assign": KMEANS_ASSIGN,
    "kmeans_metrics": KMEANS_METRICS,
    "kmeans_refit": KMEANS_REFIT,
    "model_parameters": MODEL_PARAMETERS,
    "missing_rows_by_model": MISSING_ROWS_BY_MODEL,
    "linear_fit": LINEAR_FIT,
    "linear_predict": LINEAR_PREDICT,
    "linear_metrics": LINEAR_METRICS,
    "classification_metrics": CLASSIFICATION_METRICS,
    "query_source": QUERY_SOURCE,
    "fallback_source": FALLBACK_SOURCE,
    "assign_ids": ASSIGN_IDS,
    "what_if": WHAT_IF,
    "train_linear": TRAIN_LINEAR,
    "retrain_by_period": RETRAIN_BY_PERIOD,
    "score_in_batches": SCORE_IN_BATCHES,
    "load_observations": LOAD_OBSERVATIONS,
    "request_log_stream": REQUEST_LOG,
    "publication_stream": PUBLISH_MODELS,
    "request_workload_stream": REQUEST_WORKLOAD_HOURLY,
    "refused_publications": REFUSED_PUBLICATIONS,
    "unmatched_end_calls": UNMATCHED_END_CALLS,
    "predictions_by_ids": PREDICTIONS_BY_IDS,
    "split_leakage": SPLIT_LEAKAGE,
    "model_input_ranges": MODEL_INPUT_RANGES,
}


def reference_sql() -> dict[str, str]:
    """Report name to DuckDB SQL."""
    return dict(_QUERIES)
