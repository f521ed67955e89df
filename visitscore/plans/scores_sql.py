"""Reference SQL (DuckDB dialect) for the jobs that read stored scores.

Evaluation uses the class-1 scores of 2026-05-03 to 2026-05-16 against
purchases in shards 20260503 to 20260702; serving uses the scores of
2026-06-01. The area under the curve is computed from all positive/negative
pairs, independently of the running-total formulation of the Spark job.
"""

SCORED_CTES = """
WITH probs AS (
    SELECT r.clientId, u.p.prob AS prob
    FROM propensity_results r, UNNEST(r.predicted_has_converted_probs) AS u(p)
    WHERE r.prediction_date BETWEEN DATE '2026-05-03' AND DATE '2026-05-16'
      AND u.p.label = 1 AND u.p.prob IS NOT NULL
),
scores AS (SELECT clientId, max(prob) AS score FROM probs GROUP BY clientId),
buyers AS (
    SELECT DISTINCT s.clientId
    FROM ga_sessions s, UNNEST(s.hits) AS u(h)
    WHERE s.date BETWEEN '20260503' AND '20260702' AND u.h.transaction.transactionId IS NOT NULL
),
e AS (
    SELECT s.clientId, (CASE WHEN b.clientId IS NULL THEN 0 ELSE 1 END)::INTEGER AS label, s.score
    FROM scores s LEFT JOIN buyers b ON s.clientId = b.clientId
),
c AS (
    SELECT count(*)::BIGINT AS n,
           count_if(label = 1 AND score > 0.5)::BIGINT AS tp,
           count_if(label = 0 AND score > 0.5)::BIGINT AS fp,
           count_if(label = 1 AND NOT score > 0.5)::BIGINT AS fn,
           count_if(label = 0 AND NOT score > 0.5)::BIGINT AS tn
    FROM e
)
"""

APPLY_THRESHOLD_SQL = SCORED_CTES + """
SELECT clientId, label, score,
       (CASE WHEN score > 0.3 THEN 1 ELSE 0 END)::INTEGER AS pred_030,
       (CASE WHEN score > 0.58 THEN 1 ELSE 0 END)::INTEGER AS pred_058
FROM e"""

BINARY_METRICS_SQL = SCORED_CTES + """
SELECT n, tp, fp, fn, tn,
       CASE WHEN n = 0 THEN 0 ELSE (tp + tn) / n END AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS tpr,
       CASE WHEN fp + tn = 0 THEN 0 ELSE fp / (fp + tn) END AS fpr
FROM c"""

MCC_SQL = SCORED_CTES + """
SELECT CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) = 0 THEN 0.0
            ELSE (tp::DOUBLE * tn - fp::DOUBLE * fn)
                 / sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)) END AS mcc
FROM c"""

CONFUSION_MATRIX_SQL = SCORED_CTES + """
SELECT 1 AS actual, 1 AS predicted, tp AS count, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS rate FROM c
UNION ALL SELECT 1, 0, fn, CASE WHEN tp + fn > 0 THEN fn / (tp + fn) END FROM c
UNION ALL SELECT 0, 1, fp, CASE WHEN fp + tn > 0 THEN fp / (fp + tn) END FROM c
UNION ALL SELECT 0, 0, tn, CASE WHEN fp + tn > 0 THEN tn / (fp + tn) END FROM c"""

CLASSIFICATION_REPORT_SQL = SCORED_CTES + """,
k AS (
    SELECT n,
           CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
           CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
           CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
           CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
           CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
           CASE WHEN 2 * tn + fp + fn = 0 THEN 0 ELSE 2 * tn / (2 * tn + fp + fn) END AS f0,
           tp + fn AS s1, tn + fp AS s0,
           CASE WHEN n = 0 THEN 0 ELSE (tp + tn) / n END AS acc
    FROM c
)
SELECT '1' AS row_name, p1 AS precision, r1 AS recall, f1, s1 AS support FROM k
UNION ALL SELECT '0', p0, r0, f0, s0 FROM k
UNION ALL SELECT 'accuracy', acc, acc, acc, n FROM k
UNION ALL SELECT 'macro avg', (p1 + p0) / 2, (r1 + r0) / 2, (f1 + f0) / 2, n FROM k
UNION ALL SELECT 'weighted avg',
    CASE WHEN n = 0 THEN 0 ELSE (p1 * s1 + p0 * s0) / n END,
    CASE WHEN n = 0 THEN 0 ELSE (r1 * s1 + r0 * s0) / n END,
    CASE WHEN n = 0 THEN 0 ELSE (f1 * s1 + f0 * s0) / n END, n FROM k"""

ROC_CURVE_SQL = SCORED_CTES + """,
t AS (SELECT count_if(label = 1) AS P, count_if(label = 0) AS N FROM e),
s AS (SELECT DISTINCT score FROM e)
SELECT 'Infinity'::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT s.score,
       CASE WHEN t.N > 0 THEN (SELECT count(*) FROM e WHERE e.label = 0 AND e.score >= s.score) / t.N END,
       CASE WHEN t.P > 0 THEN (SELECT count(*) FROM e WHERE e.label = 1 AND e.score >= s.score) / t.P END
FROM s, t"""

ROC_AUC_SQL = SCORED_CTES + """
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE avg(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0.0 END)
       END AS auc
FROM e p, e q WHERE p.label = 1 AND q.label = 0"""

POSITIVE_PROBABILITY_SQL = """
SELECT r.clientId, r.prediction_date, r.predicted_has_converted, u.p.prob AS prob
FROM propensity_results r, UNNEST(r.predicted_has_converted_probs) AS u(p)
WHERE u.p.label = 1"""

BANDS_CTE = """
WITH day_probs AS (
    SELECT r.clientId, u.p.prob AS prob
    FROM propensity_results r, UNNEST(r.predicted_has_converted_probs) AS u(p)
    WHERE r.prediction_date = DATE '2026-06-01' AND u.p.label = 1
),
rounded AS (
    SELECT clientId, round(CAST(CAST(max(prob) AS VARCHAR) AS DECIMAL(38, 18)), 3) AS p
    FROM day_probs GROUP BY clientId
),
bands AS (
    SELECT clientId,
           CASE WHEN p IS NULL OR p < 0 THEN NULL
                WHEN p < 0.3 THEN 'low' WHEN p < 0.7 THEN 'medium' ELSE 'high' END
               AS predicted_has_converted
    FROM rounded
)
"""

PROPENSITY_BANDS_SQL = BANDS_CTE + "SELECT clientId, predicted_has_converted FROM bands"

EXCLUDE_USERS_SQL = BANDS_CTE + """
SELECT clientId, predicted_has_converted FROM bands
WHERE clientId NOT IN (SELECT trim(clientId) FROM excluded_users WHERE clientId IS NOT NULL)"""

EXPORT_AUDIENCE_SQL = """
SELECT r.clientId, (CASE WHEN max(u.p.prob) > 0.21 THEN 1 ELSE 0 END)::INTEGER AS predicted_has_converted
FROM propensity_results r, UNNEST(r.predicted_has_converted_probs) AS u(p)
WHERE r.prediction_date = DATE '2026-06-01' AND u.p.label = 1 AND u.p.prob IS NOT NULL
GROUP BY r.clientId"""
