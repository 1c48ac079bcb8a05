"""Reference SQL of the cleaned exams and of the analyses of disease, for DuckDB over the same tables."""

from __future__ import annotations

from cohortlens.plans.clean_exams import FIELDS, MEASUREMENTS
from cohortlens.plans.oracle_sql import BAND_ORDER, RANK, RULE_PREDICATES, TEXT_CATEGORY, prepared_cte

CLEAN_CTE = f"""{prepared_cte()},
clean AS (SELECT DISTINCT * FROM prepared
          WHERE {" AND ".join(f"coalesce(NOT ({test}), true)" for _, test in RULE_PREDICATES)})"""

CLEAN_EXAMS = f"""WITH {CLEAN_CTE}
SELECT * REPLACE (CAST(exam_ts AS TIMESTAMP) AS exam_ts, CAST(loaded_at AS TIMESTAMP) AS loaded_at) FROM clean"""

BMI = "CASE WHEN height > 0 THEN weight / ((height / 100.0) * (height / 100.0)) END"

EXAM_PROFILE_BY_DISEASE = f"""WITH {CLEAN_CTE},
measured AS (SELECT *, {BMI} AS bmi FROM clean),
long AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS field, trunc(cardio) AS status, CAST({c} AS DOUBLE) AS v FROM measured"
                      for c in MEASUREMENTS)}),
known AS (SELECT * FROM long WHERE NOT isnan(v)),
grid AS (SELECT * FROM (VALUES {", ".join(f"('{c}')" for c in MEASUREMENTS)}) AS f(field),
                       (VALUES (1), (0)) AS s(status))
SELECT g.field, g.status, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM grid g LEFT JOIN known k ON k.field = g.field AND k.status = g.status GROUP BY g.field, g.status"""

EXAM_FIELD_CORRELATIONS = f"""WITH {CLEAN_CTE},
fields AS (SELECT * REPLACE (CASE WHEN gender_label IS NOT NULL THEN gender END AS gender,
                             CASE WHEN chol_label IS NOT NULL THEN cholesterol END AS cholesterol,
                             CASE WHEN gluc_label IS NOT NULL THEN gluc END AS gluc,
                             CASE WHEN NOT isnan(weight) THEN weight END AS weight) FROM clean)
{" UNION ALL ".join(
    f"SELECT '{a}' AS field_a, '{b}' AS field_b, count(*) AS n, "
    f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation "
    f"FROM fields WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
    for i, a in enumerate(FIELDS) for b in FIELDS[i + 1:])}"""

RISK_FACTOR_ODDS_RATIOS = f"""WITH {prepared_cte()},
exams AS (
  SELECT *, {BAND_ORDER} AS band, trunc(cardio) = 1 AS ill,
         CASE WHEN category IS NOT NULL THEN CAST({RANK} AS VARCHAR) END AS bp
  FROM (SELECT *, {TEXT_CATEGORY} AS category FROM prepared)),
factors AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS factor, CAST(CAST(trunc({c}) AS INTEGER) AS VARCHAR) AS v, band, gender_label, ill FROM exams"
                      for c in ("smoke", "alco", "active"))}
  UNION ALL SELECT 'chol', chol_label, band, gender_label, ill FROM exams
  UNION ALL SELECT 'gluc', gluc_label, band, gender_label, ill FROM exams
  UNION ALL SELECT 'bp', bp, band, gender_label, ill FROM exams),
compared AS (SELECT * FROM (VALUES
  ('smoke', '1', '0'), ('alco', '1', '0'), ('active', '1', '0'),
  ('chol', 'Acima do normal', 'Normal'), ('chol', 'Muito acima do normal', 'Normal'),
  ('gluc', 'Acima do normal', 'Normal'), ('gluc', 'Muito acima do normal', 'Normal'),
  ('bp', '1', '0'), ('bp', '2', '0'), ('bp', '3', '0'), ('bp', '4', '0')) AS t(factor, level, reference)),
strata AS (
  SELECT c.factor, c.level, count(*) FILTER (WHERE v = level AND ill) AS a, count(*) FILTER (WHERE v = level AND NOT ill) AS b,
         count(*) FILTER (WHERE v = reference AND ill) AS c, count(*) FILTER (WHERE v = reference AND NOT ill) AS d
  FROM compared c LEFT JOIN factors f ON f.factor = c.factor AND f.v IN (c.level, c.reference)
       AND band IS NOT NULL AND gender_label IS NOT NULL AND ill IS NOT NULL
  GROUP BY c.factor, c.level, band, gender_label)
SELECT factor, level, CAST(sum(a + b) AS BIGINT) AS n_exposed, CAST(sum(c + d) AS BIGINT) AS n_reference,
       sum(a * d / nullif(a + b + c + d, 0)) / nullif(sum(b * c / nullif(a + b + c + d, 0)), 0) AS odds_ratio
FROM strata GROUP BY factor, level"""

DISEASE_RATIO_BY_CLINIC = f"""WITH {prepared_cte()},
exams AS (SELECT clinic_id, age_years, gender_label, cardio FROM prepared UNION ALL
          SELECT clinic_id, age_years, gender_label, cardio FROM ({"WITH " + prepared_cte("coded_exams")} SELECT * FROM prepared)),
counted AS (SELECT clinic_id, {BAND_ORDER} AS band, gender_label, trunc(cardio) = 1 AS ill FROM exams),
known AS (SELECT *, avg(CAST(ill AS INTEGER)) OVER (PARTITION BY band, gender_label) AS rate FROM counted
          WHERE band IS NOT NULL AND gender_label IS NOT NULL AND ill IS NOT NULL),
sums AS (SELECT clinic_id, count(*) AS n_exams, count(*) FILTER (WHERE ill) AS n_positive, sum(rate) AS expected
         FROM known GROUP BY clinic_id)
SELECT clinic_id, coalesce(n_exams, 0) AS n_exams, coalesce(n_positive, 0) AS n_positive,
       coalesce(expected, 0) AS expected, CASE WHEN expected > 0 THEN n_positive / expected END AS ratio
FROM (SELECT DISTINCT clinic_id FROM exams) LEFT JOIN sums USING (clinic_id)"""
