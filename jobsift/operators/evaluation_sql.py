"""What the score evaluations return, stated in DuckDB SQL over ``ad_scores`` and ``job_ads`` (for tests)."""

from __future__ import annotations

_LABELLED = """
WITH labels AS (SELECT DISTINCT job_id, fraudulent FROM job_ads),
labelled AS (SELECT s.model, s.job_id, s.probability, l.fraudulent FROM ad_scores s JOIN labels l USING (job_id))
"""


def _metrics(flag: str, extra: str = "") -> str:
    return _LABELLED + f""",
counts AS (
  SELECT model,
         count(*) FILTER (WHERE {flag} AND fraudulent = 1) AS tp,
         count(*) FILTER (WHERE {flag} AND fraudulent <> 1) AS fp,
         count(*) FILTER (WHERE NOT ({flag}) AND fraudulent = 1) AS fn,
         count(*) FILTER (WHERE NOT ({flag}) AND fraudulent <> 1) AS tn
  FROM labelled GROUP BY model
),
m AS (
  SELECT *, CAST(tp + tn AS DOUBLE) / (tp + fp + fn + tn) AS accuracy,
         CASE WHEN tp + fp > 0 THEN CAST(tp AS DOUBLE) / (tp + fp) ELSE 0.0 END AS precision,
         CASE WHEN tp + fn > 0 THEN CAST(tp AS DOUBLE) / (tp + fn) ELSE 0.0 END AS recall
  FROM counts
)
SELECT model, tp, fp, fn, tn, accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1_score{extra}
FROM m
"""


CLASSIFICATION_METRICS_SQL = _metrics("probability > 0.5")
METRICS_AT_THRESHOLD_SQL = _metrics("probability >= 0.35", ", CAST(0.35 AS DOUBLE) AS threshold")

CONFUSION_MATRIX_SQL = _LABELLED + """
SELECT m.model, a.actual, p.predicted,
       count(l.job_id) AS rows
FROM (SELECT DISTINCT model FROM labelled) m
CROSS JOIN (SELECT 0 AS actual UNION ALL SELECT 1) a
CROSS JOIN (SELECT 0 AS predicted UNION ALL SELECT 1) p
LEFT JOIN labelled l ON l.model = m.model AND l.fraudulent = a.actual
                    AND (CASE WHEN l.probability > 0.5 THEN 1 ELSE 0 END) = p.predicted
GROUP BY 1, 2, 3
"""

ROC_AUC_SQL = _LABELLED + """
SELECT model,
       CASE WHEN sum(fraudulent) > 0 AND sum(1 - fraudulent) > 0 THEN
         (sum(CASE WHEN fraudulent = 1 THEN r END) - sum(fraudulent) * (sum(fraudulent) + 1) / 2.0)
         / (sum(fraudulent) * CAST(sum(1 - fraudulent) AS DOUBLE)) END AS auc_roc
FROM (SELECT model, fraudulent, rank() OVER (PARTITION BY model ORDER BY probability)
             + (count(*) OVER (PARTITION BY model, probability) - 1) / 2.0 AS r
      FROM labelled)
GROUP BY model
"""

ROC_CURVE_SQL = _LABELLED + """,
per AS (
  SELECT model, probability, count(*) FILTER (WHERE fraudulent = 1) AS pos, count(*) FILTER (WHERE fraudulent <> 1) AS neg
  FROM labelled GROUP BY 1, 2
),
tot AS (SELECT model, sum(pos) AS p, sum(neg) AS n FROM per GROUP BY 1)
SELECT model, threshold, fpr, tpr FROM (
  SELECT per.model, per.probability AS threshold,
         CASE WHEN tot.n > 0 THEN sum(neg) OVER w / CAST(tot.n AS DOUBLE) END AS fpr,
         CASE WHEN tot.p > 0 THEN sum(pos) OVER w / CAST(tot.p AS DOUBLE) END AS tpr
  FROM per JOIN tot USING (model)
  WINDOW w AS (PARTITION BY per.model ORDER BY per.probability DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  UNION ALL
  SELECT model, CAST('inf' AS DOUBLE), 0.0, 0.0 FROM tot
)
"""
