"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

The tables are expected as views named ``attack_lines`` and ``rating_files``.
The tests run these statements in DuckDB and compare them with the Spark jobs;
they restate the rules independently of the Spark code (tokenising, unquoting,
validation, windows, anchors, decay, ranking and hit counting).
"""

# Kept log lines, typed: the cleaning rules written as SQL.
KEPT_ATTACKS_SQL = r"""
toks AS (
  SELECT line_id, log_day, string_split(regexp_replace(value, ',+$', ''), ',') AS t
  FROM attack_lines
),
fields AS (
  SELECT line_id, log_day, t,
         len(t) = 12 AS arity_ok,
         list_bool_or(list_transform(t, lambda x: length(x) < 2)) AS short,
         CASE WHEN len(t) >= 1 AND length(t[1]) >= 2 THEN substring(t[1], 2, length(t[1]) - 2) END AS dtxt,
         CASE WHEN len(t) >= 3 AND length(t[3]) >= 2 THEN substring(t[3], 2, length(t[3]) - 2) END AS vtxt,
         CASE WHEN len(t) >= 5 AND length(t[5]) >= 2 THEN substring(t[5], 2, length(t[5]) - 2) END AS stxt
  FROM toks
),
typed AS (
  SELECT line_id, log_day, arity_ok, short, stxt,
         CASE WHEN regexp_full_match(vtxt, '[0-9]{1,10}') AND TRY_CAST(vtxt AS BIGINT) <= 2147483647
              THEN CAST(vtxt AS INTEGER) END AS victim_id,
         CASE WHEN regexp_full_match(dtxt, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN TRY_CAST(printf('%04d-%02d-%02d',
                     CAST(split_part(dtxt, '-', 1) AS INTEGER),
                     CAST(split_part(dtxt, '-', 2) AS INTEGER),
                     CAST(split_part(dtxt, '-', 3) AS INTEGER)) AS DATE) END AS event_date
  FROM fields
),
attacks AS (
  SELECT line_id, log_day, event_date, victim_id, stxt AS source_ip,
         regexp_extract(stxt, '^(.*)[.]', 1) AS subnet
  FROM typed
  WHERE arity_ok AND NOT short AND victim_id IS NOT NULL AND strpos(stxt, '.') > 0
        AND event_date IS NOT NULL
)
"""

PARSE_ATTACK_LINES_SQL = "WITH " + KEPT_ATTACKS_SQL + "SELECT * FROM attacks"

DAILY_CARDINALITIES_SQL = "WITH " + KEPT_ATTACKS_SQL + """
SELECT log_day, count(DISTINCT source_ip) AS n_ips, count(DISTINCT victim_id) AS n_victims,
       count(DISTINCT subnet) AS n_subnets
FROM attacks GROUP BY log_day"""

LOG_STATISTICS_SQL = "WITH " + KEPT_ATTACKS_SQL + """,
daily AS (
  SELECT log_day, count(DISTINCT source_ip) AS a, count(DISTINCT victim_id) AS b,
         count(DISTINCT subnet) AS c
  FROM attacks GROUP BY log_day
)
SELECT CAST(sum(a) AS BIGINT) AS n_ips, CAST(sum(b) AS BIGINT) AS n_victims,
       CAST(sum(c) AS BIGINT) AS n_subnets FROM daily"""

# Windows t = 6..17 over files t-5..t-1, presence, anchors and ages.
WINDOW_AGES_SQL = KEPT_ATTACKS_SQL + """,
days AS (SELECT CAST(range AS INTEGER) AS target_day FROM range(6, 18)),
presence AS (
  SELECT DISTINCT d.target_day, a.victim_id, a.subnet, a.event_date
  FROM attacks a JOIN days d ON a.log_day BETWEEN d.target_day - 5 AND d.target_day - 1
),
anchors AS (SELECT target_day, max(event_date) AS anchor FROM presence GROUP BY target_day),
aged AS (
  SELECT p.*, n.anchor, CAST(date_diff('day', p.event_date, n.anchor) AS INTEGER) AS age
  FROM presence p JOIN anchors n USING (target_day)
),
truth AS (
  SELECT DISTINCT log_day AS target_day, victim_id, source_ip, event_date, subnet
  FROM attacks WHERE log_day BETWEEN 6 AND 17
)
"""

WINDOW_PRESENCE_SQL = "WITH " + WINDOW_AGES_SQL + "SELECT target_day, victim_id, subnet, event_date FROM presence"

GROUND_TRUTH_SQL = "WITH " + WINDOW_AGES_SQL + "SELECT * FROM truth"

EWMA_SCORES_SQL = "WITH " + WINDOW_AGES_SQL + """
SELECT target_day, victim_id, subnet,
       round(sum(CAST(0.9 AS DOUBLE) * pow(1 - CAST(0.9 AS DOUBLE), age)), 10) AS score
FROM aged GROUP BY target_day, victim_id, subnet"""

LINEAR_SCORES_SQL = "WITH " + WINDOW_AGES_SQL + """
SELECT target_day, victim_id, subnet, CAST(sum(5 - age) AS BIGINT) AS score
FROM aged GROUP BY target_day, victim_id, subnet"""


def _backtest(scores: str, k: int | None) -> str:
    cut = f"WHERE rank <= {k}" if k is not None else ""
    return "WITH " + WINDOW_AGES_SQL + f""",
scores AS ({scores}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY target_day, victim_id ORDER BY score DESC, subnet) AS rank
  FROM scores
),
lists AS (SELECT * FROM ranked {cut}),
hits AS (
  SELECT t.target_day, count(*) AS n FROM truth t
  JOIN lists l ON l.target_day = t.target_day AND l.victim_id = t.victim_id AND l.subnet = t.subnet
  GROUP BY t.target_day
)
SELECT d.target_day, CAST(coalesce(h.n, 0) AS BIGINT) AS hit_count
FROM days d LEFT JOIN hits h USING (target_day)"""


_EWMA = ("SELECT target_day, victim_id, subnet, round(sum(CAST(0.9 AS DOUBLE) * "
         "pow(1 - CAST(0.9 AS DOUBLE), age)), 10) AS score FROM aged GROUP BY ALL")
_LINEAR = "SELECT target_day, victim_id, subnet, sum(5 - age) AS score FROM aged GROUP BY ALL"

EWMA_BACKTEST_SQL = _backtest(_EWMA, 2000)
LINEAR_BACKTEST_SQL = _backtest(_LINEAR, None)
CAPPED_LINEAR_BACKTEST_SQL = _backtest(_LINEAR, 2000)

# Stored rating lines, typed.
RATING_ROWS_SQL = r"""
parts AS (SELECT line_id, run, target_day, string_split(value, ',') AS p FROM rating_files),
rating_rows AS (
  SELECT line_id, run, target_day, CAST(p[1] AS INTEGER) AS victim_id, p[2] AS subnet,
         CAST(p[3] AS DOUBLE) AS score
  FROM parts
  WHERE len(p) = 3 AND regexp_full_match(p[1], '[0-9]{1,10}')
        AND TRY_CAST(p[1] AS BIGINT) <= 2147483647 AND length(p[2]) > 0
        AND regexp_full_match(p[3], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(p[3] AS DOUBLE))
)
"""

PARSE_RATING_FILES_SQL = "WITH " + RATING_ROWS_SQL + "SELECT * FROM rating_rows"

LIST_MATRIX_STATS_SQL = "WITH " + RATING_ROWS_SQL + """,
cells AS (SELECT DISTINCT run, target_day, victim_id, subnet FROM rating_rows),
agg AS (
  SELECT run, target_day, count(DISTINCT subnet) AS n_subnets, count(DISTINCT victim_id) AS n_victims,
         count(*) AS n_ratings
  FROM cells GROUP BY run, target_day
)
SELECT run, target_day, n_subnets, n_victims, n_ratings, n_subnets * n_victims AS matrix_size,
       n_ratings / (n_subnets * n_victims) AS density
FROM agg"""

BLACKLIST_HIT_COUNTS_SQL = "WITH " + WINDOW_AGES_SQL + "," + RATING_ROWS_SQL + """,
listed AS (SELECT DISTINCT run, target_day, victim_id, subnet FROM rating_rows),
runs AS (SELECT DISTINCT run FROM rating_rows),
hits AS (
  SELECT l.run, t.target_day, count(*) AS n FROM truth t
  JOIN listed l ON l.target_day = t.target_day AND l.victim_id = t.victim_id AND l.subnet = t.subnet
  GROUP BY l.run, t.target_day
)
SELECT r.run, d.target_day, CAST(coalesce(h.n, 0) AS BIGINT) AS hit_count
FROM runs r CROSS JOIN days d LEFT JOIN hits h ON h.run = r.run AND h.target_day = d.target_day"""

SUBNET_CODES_SQL = "WITH " + RATING_ROWS_SQL + r""",
subnets AS (SELECT DISTINCT subnet FROM rating_rows WHERE run = 'linear_all')
SELECT subnet,
       CASE WHEN regexp_full_match(subnet, '[0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}')
                 AND CAST(split_part(subnet, '.', 1) AS INTEGER) <= 255
                 AND CAST(split_part(subnet, '.', 2) AS INTEGER) <= 255
                 AND CAST(split_part(subnet, '.', 3) AS INTEGER) <= 255
            THEN CAST(1000000000 + CAST(split_part(subnet, '.', 1) AS INTEGER) * 1000000
                      + CAST(split_part(subnet, '.', 2) AS INTEGER) * 1000
                      + CAST(split_part(subnet, '.', 3) AS INTEGER) AS INTEGER) END AS subnet_id
FROM subnets"""

ORACLE_SQL = {
}


def _ewma_ranked(alpha_values: str, k: int | None) -> str:
    cut = f"WHERE rank <= {k}" if k is not None else ""
    return f"""
alphas AS (SELECT CAST(a AS DOUBLE) AS alpha FROM (VALUES {alpha_values}) v(a)),
ewma AS (
  SELECT alpha, target_day, victim_id, subnet,
         round(sum(alpha * pow(1 - alpha, age)), 10) AS score
  FROM aged CROSS JOIN alphas GROUP BY ALL
),
ewma_ranked AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY alpha, target_day, victim_id
                                      ORDER BY score DESC, subnet) AS INTEGER) AS rank
    FROM ewma) {cut}
)"""


ALPHA_VALUES = "(0.60), (0.65), (0.70), (0.75), (0.80), (0.85), (0.90), (0.95)"

EWMA_BLACKLISTS_SQL = ("WITH " + WINDOW_AGES_SQL + "," + _ewma_ranked(ALPHA_VALUES, 2000)
                       + " SELECT * FROM ewma_ranked")

LINEAR_BLACKLISTS_SQL = "WITH " + WINDOW_AGES_SQL + """,
linear AS (SELECT target_day, victim_id, subnet, CAST(sum(5 - age) AS BIGINT) AS score FROM aged GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY target_day, victim_id ORDER BY score DESC, subnet) AS INTEGER) AS rank
FROM linear"""

EWMA_ALPHA_SWEEP_HITS_SQL = "WITH " + WINDOW_AGES_SQL + "," + _ewma_ranked(ALPHA_VALUES, 2000) + """,
hits AS (
  SELECT l.alpha, t.target_day, count(*) AS n FROM truth t
  JOIN ewma_ranked l ON l.target_day = t.target_day AND l.victim_id = t.victim_id AND l.subnet = t.subnet
  GROUP BY ALL
)
SELECT a.alpha, d.target_day, CAST(coalesce(h.n, 0) AS BIGINT) AS hit_count
FROM alphas a CROSS JOIN days d LEFT JOIN hits h ON h.alpha = a.alpha AND h.target_day = d.target_day"""

_ALPHA_COLUMNS = ",\n".join(
    f"  CAST(coalesce(sum(hit_count) FILTER (WHERE round(alpha * 100) = {a}), 0) AS BIGINT) AS a{a:03d}"
    for a in (60, 65, 70, 75, 80, 85, 90, 95))

ALPHA_SWEEP_TABLE_SQL = ("SELECT target_day,\n" + _ALPHA_COLUMNS + "\nFROM ("
                         + EWMA_ALPHA_SWEEP_HITS_SQL + ") sweep GROUP BY target_day")

BLACKLIST_LENGTH_SWEEP_SQL = "WITH " + WINDOW_AGES_SQL + "," + _ewma_ranked("(0.9)", None) + """,
ks AS (SELECT CAST(k AS INTEGER) AS k FROM (VALUES (10), (100), (500), (2000)) v(k)),
hits AS (
  SELECT ks.k, t.target_day, count(*) AS n FROM truth t
  JOIN ewma_ranked l ON l.target_day = t.target_day AND l.victim_id = t.victim_id AND l.subnet = t.subnet
  JOIN ks ON l.rank <= ks.k
  GROUP BY ALL
)
SELECT ks.k, d.target_day, CAST(coalesce(h.n, 0) AS BIGINT) AS hit_count
FROM ks CROSS JOIN days d LEFT JOIN hits h ON h.k = ks.k AND h.target_day = d.target_day"""

TRAINING_WINDOWS_SQL = "WITH " + WINDOW_AGES_SQL + """
SELECT d.target_day, a.line_id, a.log_day, a.event_date, a.victim_id, a.source_ip, a.subnet
FROM attacks a JOIN days d ON a.log_day BETWEEN d.target_day - 5 AND d.target_day - 1"""

WINDOW_AGES_TABLE_SQL = "WITH " + WINDOW_AGES_SQL + " SELECT * FROM aged"

WINDOW_ANCHORS_SQL = "WITH " + WINDOW_AGES_SQL + """,
lines AS (
  SELECT d.target_day, a.event_date,
         DATE '2025-03-03' + CAST(d.target_day - 2 AS INTEGER) AS last_file
  FROM attacks a JOIN days d ON a.log_day BETWEEN d.target_day - 5 AND d.target_day - 1
)
SELECT target_day, max(event_date) AS anchor,
       CAST(date_diff('day', max(last_file), max(event_date)) AS INTEGER) AS anchor_shift,
       CAST(count(*) FILTER (WHERE event_date > last_file) AS BIGINT) AS n_ahead
FROM lines GROUP BY target_day"""

EVALUATION_COUNTS_SQL = "WITH " + WINDOW_AGES_SQL + "," + _ewma_ranked("(0.9)", 2000) + """,
tstats AS (
  SELECT target_day, count(*) AS n_attacks,
         count(DISTINCT (victim_id, subnet, event_date)) AS n_subnet_attacks
  FROM truth GROUP BY target_day
),
preds AS (SELECT target_day, count(*) AS n FROM ewma_ranked GROUP BY target_day)
SELECT d.target_day, CAST(coalesce(s.n_attacks, 0) AS BIGINT) AS n_attacks,
       CAST(coalesce(s.n_subnet_attacks, 0) AS BIGINT) AS n_subnet_attacks,
       CAST(coalesce(p.n, 0) AS BIGINT) AS n_predictions
FROM days d LEFT JOIN tstats s USING (target_day) LEFT JOIN preds p USING (target_day)"""

VICTIM_HIT_COUNTS_SQL = "WITH " + WINDOW_AGES_SQL + "," + _ewma_ranked("(0.9)", 2000) + """
SELECT t.target_day, t.victim_id, CAST(count(*) AS BIGINT) AS n_attacks,
       CAST(count(l.subnet) AS BIGINT) AS hit_count
FROM truth t LEFT JOIN ewma_ranked l
  ON l.target_day = t.target_day AND l.victim_id = t.victim_id AND l.subnet = t.subnet
GROUP BY t.target_day, t.victim_id"""

UNSEEN_PAIR_ATTACKS_SQL = "WITH " + WINDOW_AGES_SQL + """,
pairs AS (SELECT DISTINCT target_day, victim_id, subnet FROM presence),
known AS (SELECT DISTINCT target_day, subnet FROM presence),
flag AS (
  SELECT t.target_day, p.subnet IS NULL AS unseen, k.subnet IS NOT NULL AS known
  FROM truth t
  LEFT JOIN pairs p ON p.target_day = t.target_day AND p.victim_id = t.victim_id AND p.subnet = t.subnet
  LEFT JOIN known k ON k.target_day = t.target_day AND k.subnet = t.subnet
),
agg AS (
  SELECT target_day, count(*) AS a, count(*) FILTER (WHERE unseen) AS u,
         count(*) FILTER (WHERE unseen AND known) AS uk
  FROM flag GROUP BY target_day
)
SELECT d.target_day, CAST(coalesce(a, 0) AS BIGINT) AS n_attacks, CAST(coalesce(u, 0) AS BIGINT) AS n_unseen,
       CAST(coalesce(uk, 0) AS BIGINT) AS n_unseen_subnet_known
FROM days d LEFT JOIN agg USING (target_day)"""

MISDATED_REPORTS_SQL = "WITH " + KEPT_ATTACKS_SQL + """
SELECT line_id, log_day, event_date, victim_id,
       CAST(date_diff('day', DATE '2025-03-03' + CAST(log_day - 1 AS INTEGER), event_date) AS INTEGER) AS offset_days
FROM attacks WHERE event_date <> DATE '2025-03-03' + CAST(log_day - 1 AS INTEGER)"""

REJECTED_ATTACK_LINES_SQL = "WITH " + KEPT_ATTACKS_SQL + """
SELECT t.line_id, t.log_day,
       CASE WHEN NOT t.arity_ok THEN 'tokens' WHEN t.short THEN 'short_token'
            WHEN t.victim_id IS NULL THEN 'victim' WHEN strpos(t.stxt, '.') = 0 THEN 'source'
            ELSE 'date' END AS reason,
       l.value
FROM typed t JOIN attack_lines l USING (line_id)
WHERE NOT (t.arity_ok AND NOT t.short AND t.victim_id IS NOT NULL AND strpos(t.stxt, '.') > 0
           AND t.event_date IS NOT NULL)"""

DAILY_LINE_QUALITY_SQL = "WITH " + KEPT_ATTACKS_SQL + """,
kept AS (
  SELECT log_day, count(*) AS n_kept, count(DISTINCT (victim_id, source_ip, event_date)) AS n_reports,
         count(*) FILTER (WHERE event_date <> DATE '2025-03-03' + CAST(log_day - 1 AS INTEGER)) AS n_misdated,
         count(*) FILTER (WHERE event_date < DATE '2025-03-03' + CAST(log_day - 1 AS INTEGER)) AS n_late
  FROM attacks GROUP BY log_day
),
alll AS (SELECT log_day, count(*) AS n_lines FROM attack_lines GROUP BY log_day)
SELECT a.log_day, CAST(n_lines AS BIGINT) AS n_lines, CAST(coalesce(n_kept, 0) AS BIGINT) AS n_kept,
       CAST(n_lines - coalesce(n_kept, 0) AS BIGINT) AS n_rejected,
       CAST(coalesce(n_reports, 0) AS BIGINT) AS n_reports,
       CAST(coalesce(n_misdated, 0) AS BIGINT) AS n_misdated, CAST(coalesce(n_late, 0) AS BIGINT) AS n_late
FROM alll a LEFT JOIN kept k USING (log_day)"""

RATING_FILE_EVALUATION_COUNTS_SQL = "WITH " + WINDOW_AGES_SQL + "," + RATING_ROWS_SQL + """,
runs AS (SELECT DISTINCT run FROM rating_files),
tstats AS (
  SELECT target_day, count(*) AS n_attacks,
         count(DISTINCT (victim_id, subnet, event_date)) AS n_subnet_attacks
  FROM truth GROUP BY target_day
),
preds AS (SELECT run, target_day, count(*) AS n FROM rating_rows GROUP BY ALL)
SELECT r.run, d.target_day, CAST(coalesce(s.n_attacks, 0) AS BIGINT) AS n_attacks,
       CAST(coalesce(s.n_subnet_attacks, 0) AS BIGINT) AS n_subnet_attacks,
       CAST(coalesce(p.n, 0) AS BIGINT) AS n_predictions
FROM runs r CROSS JOIN days d LEFT JOIN tstats s ON s.target_day = d.target_day
LEFT JOIN preds p ON p.run = r.run AND p.target_day = d.target_day"""

SUBNET_CODE_COLLISIONS_SQL = "WITH " + KEPT_ATTACKS_SQL + "," + RATING_ROWS_SQL + r""",
texts AS (SELECT subnet FROM attacks UNION SELECT subnet FROM rating_rows),
coded AS (
  SELECT subnet,
         CAST(1000000000 + CAST(split_part(subnet, '.', 1) AS INTEGER) * 1000000
              + CAST(split_part(subnet, '.', 2) AS INTEGER) * 1000
              + CAST(split_part(subnet, '.', 3) AS INTEGER) AS INTEGER) AS subnet_id
  FROM texts
  WHERE regexp_full_match(subnet, '[0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}')
    AND CAST(split_part(subnet, '.', 1) AS INTEGER) <= 255
    AND CAST(split_part(subnet, '.', 2) AS INTEGER) <= 255
    AND CAST(split_part(subnet, '.', 3) AS INTEGER) <= 255
)
SELECT subnet_id, CAST(count(*) AS BIGINT) AS n_spellings, list_sort(list(subnet)) AS spellings
FROM coded GROUP BY subnet_id HAVING count(*) >= 2"""

_FACTORS_SQL = """
vf AS (
  SELECT DISTINCT target_day, victim_id, features FROM victim_factors
  WHERE features IS NOT NULL AND len(features) = 5 AND list_count(features) = 5
),
sf AS (
  SELECT DISTINCT target_day, subnet, features FROM subnet_factors
  WHERE features IS NOT NULL AND len(features) = 5 AND list_count(features) = 5
),
pair_scores AS (
  SELECT v.target_day, v.victim_id, s.subnet,
         (((v.features[1] * s.features[1] + v.features[2] * s.features[2]) + v.features[3] * s.features[3])
          + v.features[4] * s.features[4]) + v.features[5] * s.features[5] AS score
  FROM vf v JOIN sf s ON v.target_day = s.target_day
),
factor_lists AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY target_day, victim_id
                                      ORDER BY round(score, 9) DESC, subnet) AS INTEGER) AS rank
    FROM pair_scores) WHERE rank <= 2500
)
"""

FACTOR_PAIR_SCORES_SQL = "WITH " + _FACTORS_SQL + " SELECT * FROM pair_scores"

FACTOR_TOP_K_BLACKLISTS_SQL = "WITH " + _FACTORS_SQL + " SELECT * FROM factor_lists"

FACTOR_BLACKLIST_BACKTEST_SQL = "WITH " + WINDOW_AGES_SQL + "," + _FACTORS_SQL + """,
hits AS (
  SELECT t.target_day, count(*) AS n FROM truth t
  JOIN factor_lists l ON l.target_day = t.target_day AND l.victim_id = t.victim_id AND l.subnet = t.subnet
  GROUP BY t.target_day
)
SELECT d.target_day, CAST(coalesce(h.n, 0) AS BIGINT) AS hit_count
FROM days d LEFT JOIN hits h USING (target_day)"""

CANDIDATE_PAIRS_SQL = "WITH " + RATING_ROWS_SQL + """,
lin AS (SELECT * FROM rating_rows WHERE run = 'linear_all'),
v AS (SELECT DISTINCT target_day, victim_id FROM lin),
s AS (SELECT DISTINCT target_day, subnet FROM lin),
o AS (SELECT DISTINCT target_day, victim_id, subnet FROM lin)
SELECT v.target_day, v.victim_id, s.subnet, o.subnet IS NOT NULL AS observed
FROM v JOIN s ON v.target_day = s.target_day
LEFT JOIN o ON o.target_day = v.target_day AND o.victim_id = v.victim_id AND o.subnet = s.subnet"""


def _ridge_sql(iterations: int = 10) -> str:
    """The equal-component ridge recursion, unrolled: b from a, then a from b."""
    parts = [RATING_ROWS_SQL + """,
obs AS (SELECT DISTINCT target_day, victim_id, subnet, score AS r FROM rating_rows WHERE run = 'linear_all'),
a0 AS (SELECT DISTINCT target_day, victim_id, CAST(0.1 AS DOUBLE) AS a FROM obs)"""]
    for i in range(1, iterations + 1):
        parts.append(f"""
b{i} AS (
  SELECT o.target_day, o.subnet, sum(o.r * x.a) / (5 * sum(x.a * x.a) + 1) AS b
  FROM obs o JOIN a{i - 1} x ON x.target_day = o.target_day AND x.victim_id = o.victim_id GROUP BY ALL
),
a{i} AS (
  SELECT o.target_day, o.victim_id, sum(o.r * y.b) / (5 * sum(y.b * y.b) + 1) AS a
  FROM obs o JOIN b{i} y ON y.target_day = o.target_day AND y.subnet = o.subnet GROUP BY ALL
)""")
    return ",".join(parts)


RIDGE_FACTORS_SQL = "WITH " + _ridge_sql() + """
SELECT target_day, 'victim' AS side, CAST(victim_id AS VARCHAR) AS entity, [a, a, a, a, a] AS features FROM a10
UNION ALL
SELECT target_day, 'subnet' AS side, subnet AS entity, [b, b, b, b, b] AS features FROM b10"""

RIDGE_SCORES_SQL = "WITH " + _ridge_sql() + """
SELECT x.target_day, x.victim_id, y.subnet, 5 * x.a * y.b AS score
FROM a10 x JOIN b10 y ON x.target_day = y.target_day"""

ORACLE_SQL.update({
})

# Ridge lists: the score is summed component by component, as the dot product.
RIDGE_BLACKLISTS_SQL = "WITH " + _ridge_sql() + """,
ridge_scores AS (
  SELECT x.target_day, x.victim_id, y.subnet,
         (((x.a * y.b + x.a * y.b) + x.a * y.b) + x.a * y.b) + x.a * y.b AS score
  FROM a10 x JOIN b10 y ON x.target_day = y.target_day
),
ridge_lists AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY target_day, victim_id
                                      ORDER BY round(score, 6) DESC, subnet) AS INTEGER) AS rank
    FROM ridge_scores) WHERE rank <= 2500
)
SELECT * FROM ridge_lists"""

RIDGE_BACKTEST_SQL = "WITH " + WINDOW_AGES_SQL + "," + _ridge_sql() + """,
ridge_scores AS (
  SELECT x.target_day, x.victim_id, y.subnet,
         (((x.a * y.b + x.a * y.b) + x.a * y.b) + x.a * y.b) + x.a * y.b AS score
  FROM a10 x JOIN b10 y ON x.target_day = y.target_day
),
ridge_lists AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY target_day, victim_id
                                 ORDER BY round(score, 6) DESC, subnet) AS rank
    FROM ridge_scores) WHERE rank <= 2500
),
hits AS (
  SELECT t.target_day, count(*) AS n FROM truth t
  JOIN ridge_lists l ON l.target_day = t.target_day AND l.victim_id = t.victim_id AND l.subnet = t.subnet
  GROUP BY t.target_day
)
SELECT d.target_day, CAST(coalesce(h.n, 0) AS BIGINT) AS hit_count
FROM days d LEFT JOIN hits h USING (target_day)"""

# The three main models as one list table keyed by model.
_MODEL_LISTS_SQL = _ewma_ranked("(0.9)", 2000) + """,
linear AS (
  SELECT target_day, victim_id, subnet,
         row_number() OVER (PARTITION BY target_day, victim_id ORDER BY sum(5 - age) DESC, subnet) AS rank
  FROM aged GROUP BY target_day, victim_id, subnet
),
model_lists AS (
  SELECT 'ewma' AS model, target_day, victim_id, subnet FROM ewma_ranked
  UNION ALL SELECT 'linear', target_day, victim_id, subnet FROM linear
  UNION ALL SELECT 'linear_capped', target_day, victim_id, subnet FROM linear WHERE rank <= 2000
),
models AS (SELECT * FROM (VALUES ('ewma'), ('linear'), ('linear_capped')) v(model)),
model_hits AS (
  SELECT m.model, d.target_day, CAST(coalesce(h.n, 0) AS BIGINT) AS hit_count
  FROM models m CROSS JOIN days d LEFT JOIN (
    SELECT l.model, t.target_day, count(*) AS n FROM truth t
    JOIN model_lists l ON l.target_day = t.target_day AND l.victim_id = t.victim_id AND l.subnet = t.subnet
    GROUP BY ALL) h ON h.model = m.model AND h.target_day = d.target_day
)"""

MODEL_COMPARISON_SQL = "WITH " + WINDOW_AGES_SQL + "," + _MODEL_LISTS_SQL + """
SELECT target_day,
       CAST(sum(hit_count) FILTER (WHERE model = 'ewma') AS BIGINT) AS ewma_hits,
       CAST(sum(hit_count) FILTER (WHERE model = 'linear') AS BIGINT) AS linear_hits,
       CAST(sum(hit_count) FILTER (WHERE model = 'linear_capped') AS BIGINT) AS capped_linear_hits
FROM model_hits GROUP BY target_day"""

BACKTEST_SUMMARY_SQL = "WITH " + WINDOW_AGES_SQL + "," + _MODEL_LISTS_SQL + """,
attacks_total AS (SELECT count(*) AS n FROM truth),
preds AS (SELECT model, count(*) AS n FROM model_lists GROUP BY model)
SELECT h.model, CAST(sum(h.hit_count) AS BIGINT) AS hits, CAST(max(a.n) AS BIGINT) AS attacks,
       CAST(coalesce(max(p.n), 0) AS BIGINT) AS predictions,
       CASE WHEN max(a.n) = 0 THEN NULL ELSE sum(h.hit_count) / max(a.n) END AS hit_rate
FROM model_hits h CROSS JOIN attacks_total a LEFT JOIN preds p ON p.model = h.model
GROUP BY h.model"""

BACKTEST_RESULTS_STORE_SQL = "WITH " + WINDOW_AGES_SQL + "," + _MODEL_LISTS_SQL + """
SELECT model, CASE WHEN model = 'ewma' THEN CAST(0.9 AS DOUBLE) END AS alpha,
       CASE WHEN model <> 'linear' THEN 2000 END AS k, target_day, hit_count
FROM model_hits"""

WINDOW_LIST_STATS_SQL = "WITH " + WINDOW_AGES_SQL + "," + _MODEL_LISTS_SQL + """,
stats AS (
  SELECT model, target_day, count(DISTINCT subnet) AS n_subnets, count(DISTINCT victim_id) AS n_victims,
         count(*) AS n_ratings
  FROM model_lists WHERE model IN ('ewma', 'linear') GROUP BY ALL
)
SELECT m.model, d.target_day, CAST(coalesce(n_subnets, 0) AS BIGINT) AS n_subnets,
       CAST(coalesce(n_victims, 0) AS BIGINT) AS n_victims, CAST(coalesce(n_ratings, 0) AS BIGINT) AS n_ratings,
       CAST(coalesce(n_subnets * n_victims, 0) AS BIGINT) AS matrix_size,
       CASE WHEN coalesce(n_subnets * n_victims, 0) = 0 THEN NULL ELSE n_ratings / (n_subnets * n_victims) END AS density
FROM (VALUES ('ewma'), ('linear')) m(model) CROSS JOIN days d
LEFT JOIN stats s ON s.model = m.model AND s.target_day = d.target_day"""


def _window_sweep_part(w: int) -> str:
    return f"""
SELECT {w} AS window, d.target_day, CAST(coalesce(h.n, 0) AS BIGINT) AS hit_count
FROM (SELECT CAST(range AS INTEGER) AS target_day FROM range({w + 1}, 18)) d
LEFT JOIN (
  WITH p AS (
    SELECT DISTINCT d.target_day, a.victim_id, a.subnet, a.event_date
    FROM attacks a JOIN (SELECT CAST(range AS INTEGER) AS target_day FROM range({w + 1}, 18)) d
      ON a.log_day BETWEEN d.target_day - {w} AND d.target_day - 1
  ),
  n AS (SELECT target_day, max(event_date) AS anchor FROM p GROUP BY target_day),
  s AS (
    SELECT p.target_day, victim_id, subnet,
           round(sum(CAST(0.9 AS DOUBLE) * pow(1 - CAST(0.9 AS DOUBLE), date_diff('day', event_date, anchor))), 10) AS score
    FROM p JOIN n USING (target_day) GROUP BY ALL
  ),
  l AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY target_day, victim_id
                                                ORDER BY score DESC, subnet) AS rank FROM s)
    WHERE rank <= 2000
  )
  SELECT t.target_day, count(*) AS n FROM truth t
  JOIN l ON l.target_day = t.target_day AND l.victim_id = t.victim_id AND l.subnet = t.subnet
  GROUP BY t.target_day
) h USING (target_day)"""


WINDOW_LENGTH_SWEEP_SQL = ("WITH " + KEPT_ATTACKS_SQL + """,
truth AS (SELECT DISTINCT log_day AS target_day, victim_id, source_ip, event_date, subnet FROM attacks)
""" + "\nUNION ALL\n".join(_window_sweep_part(w) for w in (3, 5, 7)))

LINEAR_LINES_SQL = "WITH " + WINDOW_AGES_SQL + """,
linear AS (SELECT target_day, victim_id, subnet, CAST(sum(5 - age) AS BIGINT) AS score FROM aged GROUP BY ALL)"""

EXPORT_RATING_FILES_SQL = LINEAR_LINES_SQL + """
SELECT target_day, CAST(victim_id AS VARCHAR) || ',' || subnet || ',' || CAST(score AS VARCHAR) AS line
FROM linear"""

REPLACE_RATING_DAYS_SQL = LINEAR_LINES_SQL + "," + RATING_ROWS_SQL + """
SELECT DISTINCT target_day, victim_id, subnet, CAST(score AS BIGINT) AS score
FROM rating_rows WHERE run = 'linear_all' AND target_day NOT IN (16, 17)
UNION
SELECT target_day, victim_id, subnet, score FROM linear WHERE target_day IN (16, 17)"""

ORACLE_SQL.update({
})
