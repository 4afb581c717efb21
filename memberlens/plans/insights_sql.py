"""Reference SQL (DuckDB dialect) for the reports in ``insights``, over the bronze feeds."""

from __future__ import annotations

from memberlens.plans.gold_sql import SILVER
from memberlens.plans.silver_sql import (CALLS_CURRENT, CLAIMS_CURRENT, CLEAN_CALLS_LATEST_SQL, DETECT_REPEAT_CALLS_SQL,
                                         DIGITAL_CURRENT, ENROLLMENT_CURRENT, PHARMACY_CURRENT, SURVEYS_CURRENT, current_cte)

DISENROLLMENT_CURRENT = current_cte("disenrollment_cur", "disenrollment", "disenrollment_id", [
    "member_id", "request_date", "end_date", "reason", "status"])

LEAKAGE_BY_FAILURE_REASON_SQL = "WITH " + SILVER + """,
failed AS (SELECT row_number() OVER () AS attempt, * FROM digital_clean WHERE is_failure),
numbered AS (SELECT row_number() OVER () AS call, * FROM calls_enriched)
SELECT f.failure_reason, count(DISTINCT attempt) AS failed_attempts,
  count(DISTINCT attempt) FILTER (WHERE call IS NOT NULL) AS attempts_before_call,
  100.0 * count(DISTINCT attempt) FILTER (WHERE call IS NOT NULL) / count(DISTINCT attempt) AS call_after_pct,
  count(call) AS leakage_count, count(DISTINCT call) AS leaked_calls,
  coalesce(sum(c.estimated_call_cost), 0) AS total_cost
FROM failed f LEFT JOIN numbered c ON c.member_id = f.member_id AND c.call_timestamp > f.interaction_timestamp
  AND c.call_timestamp <= f.interaction_timestamp + INTERVAL 24 HOUR
GROUP BY f.failure_reason"""

SELF_SERVICE_COST_SQL = "WITH " + SILVER + """,
visits AS (SELECT row_number() OVER () AS visit, d.*, m.tenure_bucket
  FROM digital_clean d LEFT JOIN members_clean m ON d.member_id = m.member_id),
numbered AS (SELECT row_number() OVER () AS call, * FROM calls_enriched),
owned AS (
  SELECT visit, coalesce(estimated_call_cost, 0) AS cost FROM (
    SELECT v.visit, c.estimated_call_cost, row_number() OVER (PARTITION BY c.call
      ORDER BY v.interaction_timestamp DESC, v.interaction_id DESC NULLS LAST) AS rn
    FROM numbered c JOIN visits v ON c.member_id = v.member_id AND v.interaction_timestamp < c.call_timestamp
      AND c.call_timestamp <= v.interaction_timestamp + INTERVAL 24 HOUR) WHERE rn = 1),
per_visit AS (SELECT visit, count(*) AS calls, sum(cost) AS cost FROM owned GROUP BY visit),
sums AS (
  SELECT interaction_type, tenure_bucket, count(*) AS n, count(*) FILTER (WHERE is_failure) AS failures,
    coalesce(sum(calls), 0)::BIGINT AS calls, count(calls) AS with_call, coalesce(sum(cost), 0) AS call_cost
  FROM visits LEFT JOIN per_visit USING (visit) GROUP BY ALL)
SELECT interaction_type, tenure_bucket, n AS interactions, 100.0 * failures / n AS failure_pct, calls,
  100.0 * (n - with_call) / n AS contained_pct, call_cost, 0.25::DOUBLE * n AS digital_cost,
  (0.25 * n + call_cost) / n AS cost_per_interaction
FROM sums"""

KPI_RESTATEMENT_SQL = """WITH days AS (
  SELECT DISTINCT call_date AS day FROM call_center WHERE call_id IS NOT NULL AND call_date IS NOT NULL),
-- Which version of a call was the known one at the end of each load day.
ranked AS (SELECT *, CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS loaded, row_number() OVER (PARTITION BY call_id
    ORDER BY ingestion_timestamp, member_id NULLS FIRST, call_date NULLS FIRST, call_timestamp NULLS FIRST,
      call_topic NULLS FIRST, handle_time_minutes NULLS FIRST, sentiment NULLS FIRST, is_repeat_call NULLS FIRST,
      prior_digital_attempt NULLS FIRST, transferred NULLS FIRST, resolved NULLS FIRST, source_file NULLS FIRST) AS v
  FROM call_center WHERE call_id IS NOT NULL),
known AS (
  SELECT day, age, call_id, max(v) AS v
  FROM days CROSS JOIN (SELECT unnest([1, 7, 30, 100000]) AS age) JOIN ranked r ON loaded <= day + age
    AND call_id IN (SELECT call_id FROM call_center c WHERE c.call_date = day)
  GROUP BY ALL),
figures AS (
  SELECT day, age, count(*) AS calls, count(*) FILTER (WHERE lower(trim(sentiment)) = 'negative') AS negative,
    sum(12.5 + 0.75 * handle_time_minutes) AS cost
  FROM known JOIN ranked USING (call_id, v) WHERE call_date = day GROUP BY ALL)
SELECT d.day AS call_date, a.age, coalesce(f.calls, 0) AS total_calls, coalesce(f.negative, 0) AS negative_calls,
  coalesce(f.cost, 0) AS total_cost, coalesce(z.calls, 0) AS final_calls,
  CASE WHEN f.calls > 0 THEN 100.0 * (coalesce(z.calls, 0) - f.calls) / f.calls END AS restated_pct
FROM days d CROSS JOIN (SELECT unnest([1, 7, 30]) AS age) a
LEFT JOIN figures f ON f.day = d.day AND f.age = a.age LEFT JOIN figures z ON z.day = d.day AND z.age = 100000"""

CHURN_DRIVERS_SQL = "WITH " + SILVER + "," + CLAIMS_CURRENT + "," + PHARMACY_CURRENT + "," + SURVEYS_CURRENT + (
    "," + DISENROLLMENT_CURRENT) + """,
gone AS (SELECT member_id, min(request_date) AS left_on FROM disenrollment_cur WHERE status = 'Effective' GROUP BY 1),
panel AS (
  SELECT m.member_id, d, coalesce(left_on < d + 90, false) AS leaves
  FROM members_clean m LEFT JOIN gone g ON m.member_id = g.member_id
  CROSS JOIN (SELECT CAST(unnest(range(DATE '2023-04-01', DATE '2024-09-02', INTERVAL 1 MONTH)) AS DATE) AS d)
  WHERE m.member_id IS NOT NULL AND join_date < d AND (left_on IS NULL OR left_on >= d)),
happened AS (
  SELECT 'failed_digital' AS driver, member_id, interaction_date AS day FROM digital_clean WHERE is_failure
  UNION ALL SELECT 'negative_calls', member_id, call_date FROM calls_enriched WHERE sentiment_clean = 'negative'
  UNION ALL SELECT 'denied_claims', member_id, claim_date FROM claims_cur WHERE status = 'Denied'
  UNION ALL SELECT 'denied_fills', member_id, fill_date FROM pharmacy_cur WHERE denied_flag
  UNION ALL SELECT 'detractor_surveys', member_id, survey_date FROM surveys_cur WHERE nps_score <= 6),
counted AS (
  SELECT p.member_id, p.d, driver, count(*) AS n FROM panel p JOIN happened h
    ON p.member_id = h.member_id AND h.day >= p.d - 90 AND h.day < p.d GROUP BY ALL),
levels AS (
  SELECT x.driver, CAST(least(coalesce(n, 0), 3) AS INTEGER) AS level, leaves
  FROM panel p CROSS JOIN (SELECT DISTINCT driver FROM happened) x
  LEFT JOIN counted c ON c.member_id = p.member_id AND c.d = p.d AND c.driver = x.driver)
SELECT driver, level, count(*) AS member_months, count(*) FILTER (WHERE leaves) AS leavers,
  100.0 * count(*) FILTER (WHERE leaves) / count(*) AS leave_rate,
  CASE WHEN (SELECT count(*) FROM panel WHERE leaves) > 0 THEN (count(*) FILTER (WHERE leaves) / count(*))
    / (SELECT count(*) FILTER (WHERE leaves) / count(*) FROM panel) END AS lift
FROM levels GROUP BY driver, level"""

PLAN_CHANGE_CONFUSION_SQL = "WITH " + CALLS_CURRENT + "," + ENROLLMENT_CURRENT + """,
events AS (
  SELECT row_number() OVER () AS event, member_id, enrollment_date AS day, lower(trim(change_type)) AS change_type,
    change_reason, premium_amount AS now, lag(premium_amount) OVER (PARTITION BY member_id
      ORDER BY enrollment_date, enrollment_id NULLS FIRST) AS before
  FROM enrollment_cur WHERE member_id IS NOT NULL AND enrollment_date IS NOT NULL),
kinds AS (SELECT *, CASE WHEN now > before THEN 'up' WHEN now < before THEN 'down' WHEN now = before THEN 'same'
    ELSE 'unknown' END AS premium_move FROM events),
pairs AS (
  SELECT change_type, change_reason, premium_move, event, call_topic, call_date < day AS early, call_date IS NOT NULL AS hit
  FROM kinds k LEFT JOIN calls_cur c ON k.member_id = c.member_id AND call_date >= day - 30 AND call_date < day + 30),
topics AS (
  SELECT change_type, change_reason, premium_move, call_topic,
    count(*) FILTER (WHERE hit AND NOT early) - count(*) FILTER (WHERE early) AS rise
  FROM pairs WHERE call_topic IS NOT NULL GROUP BY ALL),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_type, change_reason, premium_move
    ORDER BY rise DESC, call_topic) AS rn FROM topics WHERE rise > 0) WHERE rn = 1),
sums AS (
  SELECT change_type, change_reason, premium_move, count(DISTINCT event) AS events,
    count(*) FILTER (WHERE early) AS calls_before, count(*) FILTER (WHERE hit AND NOT early) AS calls_after
  FROM pairs GROUP BY ALL)
SELECT s.*, (calls_after - calls_before) / events AS extra_calls_per_event, b.call_topic AS top_topic
FROM sums s LEFT JOIN best b ON s.change_type IS NOT DISTINCT FROM b.change_type
  AND s.change_reason IS NOT DISTINCT FROM b.change_reason AND s.premium_move = b.premium_move"""

FEEDBACK_THEMES_SQL = "WITH " + SURVEYS_CURRENT + r""",
texts AS (
  SELECT row_number() OVER () AS survey, nps_score, regexp_extract_all(lower(feedback_text), '[\p{L}\p{M}\p{Nd}]+') AS w
  FROM surveys_cur WHERE feedback_text IS NOT NULL AND nps_score IS NOT NULL),
placed AS (SELECT survey, nps_score, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM texts),
terms AS (
  SELECT survey, nps_score, word AS term, 1 AS words FROM placed
  UNION SELECT a.survey, a.nps_score, a.word || ' ' || b.word, 2
  FROM placed a JOIN placed b ON a.survey = b.survey AND b.i = a.i + 1),
sums AS (SELECT term, words, count(*) AS surveys, count(*) FILTER (WHERE nps_score <= 6) AS detractors,
    count(*) FILTER (WHERE nps_score >= 9) AS promoters FROM terms GROUP BY ALL),
whole AS (SELECT count(*) FILTER (WHERE nps_score <= 6) AS d, count(*) FILTER (WHERE nps_score >= 9) AS p FROM texts)
SELECT s.*, CASE WHEN d > 0 AND promoters > 0 THEN (detractors / d) / (promoters / p) END AS lift FROM sums s, whole"""

INSIGHT_SCOUT_SQL = "WITH " + SILVER + "," + SURVEYS_CURRENT + """,
sources AS (
  SELECT 'calls' AS metric, call_date AS day, call_topic, plan_type, segment, true AS hit FROM calls_enriched
  UNION ALL SELECT 'repeat_calls', call_date, call_topic, plan_type, segment, is_repeat_call FROM calls_enriched
  UNION ALL SELECT 'negative_calls', call_date, call_topic, plan_type, segment, sentiment_clean = 'negative'
  FROM calls_enriched
  UNION ALL SELECT 'high_effort_surveys', survey_date, NULL, m.plan_type, m.segment, effort_score > 4
  FROM surveys_cur s LEFT JOIN members_clean m ON s.member_id = m.member_id),
firsts AS (SELECT metric, min(day) AS first_day FROM sources GROUP BY 1),
levels AS (
  SELECT metric, day, CASE WHEN t THEN call_topic END AS call_topic, CASE WHEN p THEN plan_type END AS plan_type,
    CASE WHEN s THEN segment END AS segment, count(*) AS n
  FROM sources, (SELECT unnest([true, false]) AS t), (SELECT unnest([true, false]) AS p),
    (SELECT unnest([true, false]) AS s)
  WHERE hit AND day IS NOT NULL AND (NOT t OR call_topic IS NOT NULL) AND (NOT p OR plan_type IS NOT NULL)
    AND (NOT s OR segment IS NOT NULL)
  GROUP BY ALL),
judged AS (
  SELECT a.*, coalesce(sum(b.n), 0)::DOUBLE AS s1, coalesce(sum(b.n * b.n), 0)::DOUBLE AS s2
  FROM levels a LEFT JOIN levels b ON a.metric = b.metric AND a.call_topic IS NOT DISTINCT FROM b.call_topic
    AND a.plan_type IS NOT DISTINCT FROM b.plan_type AND a.segment IS NOT DISTINCT FROM b.segment
    AND b.day >= a.day - 28 AND b.day < a.day
  WHERE a.n >= 5 GROUP BY ALL)
SELECT metric, day, call_topic, plan_type, segment, n AS day_count, s1 / 28 AS baseline_mean, n - s1 / 28 AS excess,
  CASE WHEN metric <> 'high_effort_surveys' THEN 12.5 * (n - s1 / 28) END AS excess_cost
FROM judged JOIN firsts USING (metric)
WHERE day >= first_day + 28 AND 28 * n > s1 AND (28 * n - s1) ** 2 > 9 * (28 * s2 - s1 * s1)"""

REPEATED_FAILURES_SQL = "WITH " + DIGITAL_CURRENT + """,
attempts AS (
  SELECT *, coalesce(lower(trim(outcome)) IN ('failure', 'abandoned'), false) AS failed FROM digital_cur
  WHERE interaction_id IS NOT NULL AND member_id IS NOT NULL AND interaction_type IS NOT NULL
    AND interaction_timestamp IS NOT NULL),
looked AS (
  SELECT *, row_number() OVER w AS place, lag(interaction_id) OVER w AS before,
    coalesce(failed AND lag(failed) OVER w
      AND interaction_timestamp <= lag(interaction_timestamp) OVER w + INTERVAL 24 HOUR, false) AS again
  FROM attempts WINDOW w AS (PARTITION BY member_id, interaction_type ORDER BY interaction_timestamp, interaction_id)),
runs AS (SELECT *, max(CASE WHEN NOT again THEN place END) OVER (PARTITION BY member_id, interaction_type
    ORDER BY place) AS start FROM looked)
SELECT interaction_id, member_id, interaction_type, interaction_timestamp, before AS previous_interaction_id,
  CAST(place - start + 1 AS INTEGER) AS failures_in_row
FROM runs WHERE again"""

CALLS_CAUSED_BY_FAILURES_SQL = "WITH " + SILVER + """,
attempts AS (
  SELECT d.member_id, interaction_type, tenure_bucket, is_failure, interaction_timestamp AS t
  FROM digital_clean d JOIN members_clean m ON d.member_id = m.member_id
  WHERE interaction_type IS NOT NULL AND outcome IS NOT NULL AND interaction_timestamp IS NOT NULL),
histories AS (
  SELECT interaction_type, tenure_bucket, is_failure,
    EXISTS (SELECT 1 FROM calls_cur c WHERE c.member_id = a.member_id AND call_timestamp > t AND call_timestamp <= t + INTERVAL 24 HOUR) AS called,
    EXISTS (SELECT 1 FROM attempts b WHERE b.member_id = a.member_id AND b.is_failure AND b.t >= a.t - INTERVAL 24 HOUR AND b.t < a.t) AS failed,
    least(2, (SELECT count(*) FROM calls_cur c WHERE c.member_id = a.member_id AND call_timestamp < t AND call_timestamp >= t - INTERVAL 30 DAY)) AS calls
  FROM attempts a),
blocks AS (
  SELECT interaction_type, count(*) FILTER (WHERE is_failure) AS n1, count(*) FILTER (WHERE NOT is_failure) AS n0,
    avg(CAST(called AS INT)) FILTER (WHERE is_failure) AS p1, avg(CAST(called AS INT)) FILTER (WHERE NOT is_failure) AS p0
  FROM histories GROUP BY interaction_type, tenure_bucket, failed, calls HAVING n1 > 0 AND n0 > 0),
shares AS (
  SELECT interaction_type, sum(n1)::BIGINT AS failures, 100 * sum(n1 * p1) / sum(n1) AS call_pct, 100 * sum(n1 * p0) / sum(n1) AS expected_pct,
    100 * sqrt(sum((n1 * n1) * (p1 * (1 - p1) / n1 + p0 * (1 - p0) / n0))) / sum(n1) AS error
  FROM blocks GROUP BY interaction_type)
SELECT interaction_type, failures, call_pct, expected_pct, call_pct - expected_pct AS excess_pct,
  call_pct - expected_pct - 1.96 * error AS low_pct, call_pct - expected_pct + 1.96 * error AS high_pct,
  failures * (call_pct - expected_pct) / 100 AS caused_calls, 12.5::DOUBLE * failures * (call_pct - expected_pct) / 100 AS caused_cost
FROM shares"""

# Which calls each fix would avoid; the greedy choice among the fixes has no SQL.
AVOIDED_BY_FIX = "WITH " + SILVER + "," + CLAIMS_CURRENT + """,
numbered AS (
  SELECT row_number() OVER () AS call, *,
    lag(call_timestamp) OVER (PARTITION BY member_id, call_topic ORDER BY call_timestamp NULLS FIRST, call_id NULLS FIRST) AS before
  FROM calls_enriched)
SELECT call, coalesce(sentiment_clean = 'negative', false) AS negative, 'Digital' AS lever, interaction_type AS issue,
  coalesce(failure_reason, outcome_clean) AS cause
FROM numbered c JOIN digital_clean d ON c.member_id = d.member_id AND is_failure AND call_timestamp > interaction_timestamp
  AND call_timestamp <= interaction_timestamp + INTERVAL 24 HOUR
UNION SELECT call, coalesce(sentiment_clean = 'negative', false), 'Operations', call_topic, NULL FROM numbered
WHERE member_id IS NOT NULL AND call_topic IS NOT NULL AND call_timestamp <= before + INTERVAL 7 DAY
UNION SELECT call, coalesce(sentiment_clean = 'negative', false), 'Communications', 'Denied claim', denial_reason
FROM numbered c JOIN claims_cur l ON c.member_id = l.member_id AND status = 'Denied' AND call_timestamp > claim_date
  AND call_timestamp <= claim_date + INTERVAL 7 DAY"""

BROKEN_JOURNEYS = "WITH " + DIGITAL_CURRENT + "," + PHARMACY_CURRENT + """,
attempts AS (
  SELECT 'digital' AS channel, interaction_id AS id, member_id, interaction_type AS task, timezone('UTC', interaction_timestamp) AS made,
    coalesce(lower(trim(outcome)) IN ('failure', 'abandoned'), false) AS failed, INTERVAL 24 HOUR AS patience FROM digital_cur
  UNION ALL SELECT 'pharmacy', rx_id, member_id, drug_name, CAST(fill_date AS TIMESTAMP), coalesce(denied_flag, false), INTERVAL 7 DAY FROM pharmacy_cur),
ordered AS (
  SELECT *, made + patience AS deadline, lead(made) OVER (PARTITION BY channel, member_id, task ORDER BY made, id) AS retry,
    max(made) OVER (PARTITION BY channel) AS clock
  FROM attempts WHERE id IS NOT NULL AND member_id IS NOT NULL AND task IS NOT NULL AND made IS NOT NULL)
SELECT channel, id AS attempt_id, member_id, task, made AS failed_at, deadline
FROM ordered WHERE failed AND deadline < clock AND (retry IS NULL OR retry > deadline)"""

TIME_TO_CALL_CURVES_SQL = "WITH " + SILVER + """,
watched AS (
  SELECT interaction_type, is_failure, interaction_timestamp AS t, (SELECT max(call_timestamp) FROM calls_cur) AS ending,
    (SELECT min(call_timestamp) FROM calls_cur c WHERE c.member_id = d.member_id AND call_timestamp > interaction_timestamp) AS call
  FROM digital_clean d WHERE member_id IS NOT NULL AND interaction_type IS NOT NULL AND is_failure IS NOT NULL AND interaction_timestamp IS NOT NULL),
waits AS (
  SELECT interaction_type, is_failure, call IS NOT NULL AS called,
    CAST(ceil(epoch_us(coalesce(call, ending) - t) / 3600000000.0) AS BIGINT) AS hour
  FROM watched WHERE t < ending),
hours AS (SELECT interaction_type, is_failure, hour, count(*) AS called FROM waits WHERE called GROUP BY ALL),
risks AS (
  SELECT *, (SELECT count(*) FROM waits w WHERE w.interaction_type = h.interaction_type AND w.is_failure = h.is_failure AND w.hour >= h.hour) AS at_risk
  FROM hours h)
SELECT interaction_type, is_failure, hour, at_risk, called,
  product(1 - called / at_risk) OVER (PARTITION BY interaction_type, is_failure ORDER BY hour) AS not_called_share
FROM risks"""

SURVEY_TOUCHPOINTS_SQL = "WITH " + SILVER + "," + SURVEYS_CURRENT + """,
contacts AS (
  SELECT 'post_call' AS survey_type, member_id, call_date AS day, call_timestamp AS made, call_id AS id, call_topic AS touchpoint, sentiment_clean AS result FROM calls_enriched
  UNION ALL SELECT 'post_digital', member_id, interaction_date, interaction_timestamp, interaction_id, interaction_type, outcome_clean FROM digital_clean),
asked AS (SELECT row_number() OVER () AS survey, * FROM surveys_cur WHERE survey_type IN ('post_call', 'post_digital')),
met AS (
  SELECT a.*, touchpoint, result, row_number() OVER (PARTITION BY survey ORDER BY made DESC NULLS LAST, id DESC NULLS LAST) AS rn
  FROM asked a LEFT JOIN contacts c ON a.survey_type = c.survey_type AND a.member_id = c.member_id AND c.day <= a.survey_date)
SELECT survey_type, touchpoint, result, count(*) AS surveys,
  100.0::DOUBLE * (count(*) FILTER (WHERE nps_score >= 9) - count(*) FILTER (WHERE nps_score <= 6)) / nullif(count(nps_score), 0) AS nps,
  avg(csat_score) AS avg_csat, avg(effort_score) AS avg_effort
FROM met WHERE rn = 1 GROUP BY survey_type, touchpoint, result"""

FIX_ROLLOUT_IMPACT_SQL = "WITH " + SILVER + """,
attempts AS (
  SELECT interaction_type, plan_type = 'MAPD' AS fixed, interaction_date >= DATE '2024-07-01' AS later, coalesce(is_failure, false) AS failure,
    EXISTS (SELECT 1 FROM calls_cur c WHERE c.member_id = d.member_id AND call_timestamp > interaction_timestamp
      AND call_timestamp <= interaction_timestamp + INTERVAL 24 HOUR) AS call
  FROM digital_clean d JOIN members_clean m ON d.member_id = m.member_id
  WHERE plan_type IS NOT NULL AND interaction_type IS NOT NULL AND interaction_timestamp IS NOT NULL
    AND interaction_date >= DATE '2024-07-01' - 90 AND interaction_date < DATE '2024-07-01' + 90),
shares AS (
  SELECT interaction_type, metric, count(*) FILTER (WHERE fixed AND later) AS attempts,
    avg(CAST(met AS INT)) FILTER (WHERE fixed AND NOT later) AS fb, avg(CAST(met AS INT)) FILTER (WHERE fixed AND later) AS fa,
    avg(CAST(met AS INT)) FILTER (WHERE NOT fixed AND NOT later) AS ob, avg(CAST(met AS INT)) FILTER (WHERE NOT fixed AND later) AS oa,
    fb * (1 - fb) / count(*) FILTER (WHERE fixed AND NOT later) + fa * (1 - fa) / count(*) FILTER (WHERE fixed AND later)
      + ob * (1 - ob) / count(*) FILTER (WHERE NOT fixed AND NOT later) + oa * (1 - oa) / count(*) FILTER (WHERE NOT fixed AND later) AS variance
  FROM (SELECT interaction_type, fixed, later, 'failure' AS metric, failure AS met FROM attempts
    UNION ALL SELECT interaction_type, fixed, later, 'call', call FROM attempts) GROUP BY interaction_type, metric)
SELECT interaction_type, metric, attempts, 100 * fb AS fixed_before_pct, 100 * fa AS fixed_after_pct, 100 * ob AS other_before_pct, 100 * oa AS other_after_pct,
  100 * ((fa - fb) - (oa - ob)) AS effect_pct, effect_pct - 196 * sqrt(variance) AS low_pct, effect_pct + 196 * sqrt(variance) AS high_pct,
  -effect_pct / 100 * attempts AS avoided, CASE WHEN metric = 'call' THEN 12.5::DOUBLE * avoided END AS savings
FROM shares"""

CALL_HANDLING_EFFECTS_SQL = """WITH latest AS (__LATEST__), repeats AS (__REPEATS__),
marked AS (
  SELECT *, call_id IN (SELECT previous_call_id FROM repeats WHERE is_detected_repeat AND previous_call_id IS NOT NULL) AS again FROM latest),
pairs AS (
  SELECT call_topic, plan_type, tenure_bucket, is_digital_leakage, behaviour, outcome, b, o FROM marked,
    LATERAL (VALUES ('transferred', transferred), ('unresolved', NOT resolved), ('long', handle_time_minutes > 20)) AS x(behaviour, b),
    LATERAL (VALUES ('negative', sentiment_clean = 'negative'),
      ('called_again', CASE WHEN call_id IS NOT NULL AND member_id IS NOT NULL AND call_topic IS NOT NULL THEN again END)) AS y(outcome, o)
  WHERE b IS NOT NULL AND o IS NOT NULL),
alike AS (
  SELECT behaviour, outcome, count(*) FILTER (WHERE b) AS n1, count(*) FILTER (WHERE NOT b) AS n0,
    count(*) FILTER (WHERE b AND o) AS a, count(*) FILTER (WHERE NOT b AND o) AS c
  FROM pairs GROUP BY call_topic, plan_type, tenure_bucket, is_digital_leakage, behaviour, outcome)
SELECT behaviour, outcome, sum(n1)::BIGINT AS calls_with, sum(n0)::BIGINT AS calls_without, 100 * sum(a) / nullif(sum(n1), 0) AS pct_with,
  100 * sum(c) / nullif(sum(n0), 0) AS pct_without, sum(a * n0 / (n1 + n0)) / nullif(sum(c * n1 / (n1 + n0)), 0) AS adjusted_ratio
FROM alike GROUP BY behaviour, outcome""".replace("__LATEST__", CLEAN_CALLS_LATEST_SQL).replace("__REPEATS__", DETECT_REPEAT_CALLS_SQL)
