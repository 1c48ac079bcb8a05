"""Reference SQL for the views, runnable on DuckDB over the same Parquet tables.

These texts state what several views return in plain SQL, as an independent check
of the Spark plans. Each is self-contained and reads the base tables by name.
"""

from __future__ import annotations

from cohortlens import presets


def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


WS = _sql_text(presets.WHITESPACE)
DECIMAL = _sql_text(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)")


def _flag(c: str, text: bool) -> str:
    raw = (f"CASE WHEN regexp_full_match(trim({c}, {WS}), {DECIMAL}) "
           f"THEN CAST(trim({c}, {WS}) AS DOUBLE) END") if text else (
        f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END")
    return f"CASE WHEN ({raw}) < 0 THEN 0.0 WHEN ({raw}) > 1 THEN 1.0 ELSE ({raw}) END"


def prepared_cte(table: str = "exam_records", text_flags: tuple[str, ...] = ("smoke",)) -> str:
    """`prepared` as a CTE: flags read as numbers and clipped, age in years, labels."""
    flags = ", ".join(f"{_flag(c, c in text_flags)} AS {c}" for c in presets.FLAG_COLUMNS)
    level = ("CASE {c} WHEN 1 THEN 'Normal' WHEN 2 THEN 'Acima do normal' "
             "WHEN 3 THEN 'Muito acima do normal' END")
    return f"""prepared AS (
  SELECT * REPLACE ({flags}),
         age / 365 AS age_years,
         CASE gender WHEN 1 THEN 'Feminino' WHEN 2 THEN 'Masculino' END AS gender_label,
         {level.format(c='cholesterol')} AS chol_label,
         {level.format(c='gluc')} AS gluc_label
  FROM {table})"""


BAND_ORDER = ("CASE WHEN age_years >= 0 AND age_years < 30 THEN 1 "
              "WHEN age_years >= 30 AND age_years < 40 THEN 2 "
              "WHEN age_years >= 40 AND age_years < 50 THEN 3 "
              "WHEN age_years >= 50 AND age_years < 60 THEN 4 "
              "WHEN age_years >= 60 AND age_years < 70 THEN 5 "
              "WHEN age_years >= 70 AND age_years < 120 THEN 6 END")

BANDS_CTE = ("bands AS (SELECT * FROM (VALUES ('<30', 1), ('30–39', 2), ('40–49', 3), "
             "('50–59', 4), ('60–69', 5), ('70+', 6)) AS t(age_band, age_band_order))")

GENDERS_SEEN_CTE = ("genders AS (SELECT DISTINCT gender_label, "
                    "CASE gender_label WHEN 'Feminino' THEN 1 ELSE 2 END AS gender_order "
                    "FROM prepared WHERE gender_label IS NOT NULL)")


def status_rate_sql(metric: str, status: int) -> str:
    """Rate of a flag status by age band and gender, zero cells included."""
    return f"""WITH {prepared_cte()}, {BANDS_CTE}, {GENDERS_SEEN_CTE},
cells AS (
  SELECT {BAND_ORDER} AS age_band_order, gender_label,
         count(*) FILTER (WHERE {metric} IS NOT NULL) AS n_total,
         count(*) FILTER (WHERE {metric} IS NOT NULL
                          AND CAST(trunc({metric}) AS INTEGER) = {status}) AS n_match
  FROM prepared GROUP BY 1, 2)
SELECT b.age_band, b.age_band_order, g.gender_label, g.gender_order,
       CAST(coalesce(c.n_total, 0) AS BIGINT) AS n_total,
       CAST(coalesce(c.n_match, 0) AS BIGINT) AS n_match,
       CASE WHEN coalesce(c.n_total, 0) = 0 THEN 0.0
            ELSE c.n_match / c.n_total END AS proportion
FROM bands b CROSS JOIN genders g
LEFT JOIN cells c ON c.age_band_order = b.age_band_order AND c.gender_label = g.gender_label"""


STATUS_RATE_BY_AGE = status_rate_sql("cardio", 1)
STATUS_RATE_BY_AGE_NEGATIVE = status_rate_sql("cardio", 0)


def status_breakdown_sql(metric: str) -> str:
    """Positives and negatives of a flag by gender with each gender's share of the status."""
    return f"""WITH {prepared_cte()},
grid AS (SELECT * FROM (VALUES (1, 'Positivo (1)', 1), (0, 'Negativo (0)', 2)) AS s(status, status_label, status_order)
         CROSS JOIN (VALUES ('Feminino', 1), ('Masculino', 2)) AS g(gender_label, gender_order)),
cells AS (
  SELECT CAST(trunc({metric}) AS INTEGER) AS status, gender_label, count(*) AS n
  FROM prepared WHERE {metric} IS NOT NULL AND gender_label IS NOT NULL GROUP BY 1, 2),
filled AS (
  SELECT grid.*, CAST(coalesce(cells.n, 0) AS BIGINT) AS n
  FROM grid LEFT JOIN cells USING (status, gender_label))
SELECT status, status_label, status_order, gender_label, gender_order, n,
       CAST(sum(n) OVER (PARTITION BY status) AS BIGINT) AS total,
       CASE WHEN sum(n) OVER (PARTITION BY status) = 0 THEN 0.0
            ELSE n / sum(n) OVER (PARTITION BY status) END AS share
FROM filled"""


STATUS_BREAKDOWN_SMOKE = status_breakdown_sql("smoke")
STATUS_BREAKDOWN_ALCO = status_breakdown_sql("alco")
STATUS_BREAKDOWN_ACTIVE = status_breakdown_sql("active")
STATUS_BREAKDOWN_CARDIO = status_breakdown_sql("cardio")


def level_distribution_sql(label: str) -> str:
    """Each declared level by gender, with each gender's share of the level."""
    return f"""WITH {prepared_cte()},
grid AS (SELECT * FROM (VALUES ('Normal', 1), ('Acima do normal', 2), ('Muito acima do normal', 3)) AS l(category, category_order)
         CROSS JOIN (VALUES ('Feminino', 1), ('Masculino', 2)) AS g(gender_label, gender_order)),
cells AS (SELECT {label} AS category, gender_label, count(*) AS n FROM prepared
          WHERE {label} IS NOT NULL AND gender_label IS NOT NULL GROUP BY 1, 2),
filled AS (SELECT grid.*, CAST(coalesce(cells.n, 0) AS BIGINT) AS n
           FROM grid LEFT JOIN cells USING (category, gender_label))
SELECT category, category_order, gender_label, gender_order, n,
       CAST(sum(n) OVER (PARTITION BY category) AS BIGINT) AS total,
       CASE WHEN sum(n) OVER (PARTITION BY category) = 0 THEN 0.0
            ELSE n / sum(n) OVER (PARTITION BY category) END AS share
FROM filled"""


CATEGORY_DISTRIBUTION_CHOL = level_distribution_sql("chol_label")
CATEGORY_DISTRIBUTION_GLUC = level_distribution_sql("gluc_label")

STATUS_TOTALS = f"""WITH {prepared_cte()},
long AS (
  SELECT 'smoke' AS metric, smoke AS v, gender_label FROM prepared UNION ALL
  SELECT 'alco', alco, gender_label FROM prepared UNION ALL
  SELECT 'active', active, gender_label FROM prepared UNION ALL
  SELECT 'cardio', cardio, gender_label FROM prepared),
grid AS (SELECT * FROM (VALUES ('smoke'), ('alco'), ('active'), ('cardio')) AS m(metric)
         CROSS JOIN (VALUES (1), (0)) AS s(status)),
cells AS (SELECT metric, CAST(trunc(v) AS INTEGER) AS status, count(*) AS total FROM long
          WHERE v IS NOT NULL AND gender_label IS NOT NULL GROUP BY 1, 2)
SELECT metric, status, CAST(coalesce(total, 0) AS BIGINT) AS total
FROM grid LEFT JOIN cells USING (metric, status)"""

CATEGORY_BY_STATUS_CROSSTAB = f"""WITH {prepared_cte()},
grid AS (SELECT * FROM (VALUES ('Normal', 1), ('Acima do normal', 2), ('Muito acima do normal', 3)) AS l(category, category_order)
         CROSS JOIN (VALUES (1, 1), (0, 2)) AS s(status, status_order)),
cells AS (SELECT chol_label AS category, CAST(trunc(cardio) AS INTEGER) AS status, count(*) AS n
          FROM prepared WHERE chol_label IS NOT NULL AND cardio IS NOT NULL GROUP BY 1, 2),
filled AS (SELECT grid.*, CAST(coalesce(cells.n, 0) AS BIGINT) AS n
           FROM grid LEFT JOIN cells USING (category, status))
SELECT category, category_order, status, status_order, n,
       CAST(sum(n) OVER (PARTITION BY category) AS BIGINT) AS total,
       CASE WHEN sum(n) OVER (PARTITION BY category) = 0 THEN 0.0
            ELSE n / sum(n) OVER (PARTITION BY category) END AS share
FROM filled"""


# ---------------------------------------------------------------------------
# Quality views
# ---------------------------------------------------------------------------

EXAM_COLUMNS = ("id", "age", "gender", "height", "weight", "ap_hi", "ap_lo", "cholesterol",
                "gluc", "smoke", "alco", "active", "cardio", "bp_category_encoded", "clinic_id",
                "exam_ts", "loaded_at", "source_file")
PREPARED_COLUMNS = EXAM_COLUMNS + ("age_years", "gender_label", "chol_label", "gluc_label")
DOUBLE_COLUMNS = ("weight", "smoke", "alco", "active", "cardio", "age_years")


def _missing(c: str, doubles: tuple[str, ...] = DOUBLE_COLUMNS) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in doubles else f"({c} IS NULL)"


TABLE_SHAPE = f"""WITH {prepared_cte()}
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST({len(PREPARED_COLUMNS)} AS INTEGER) AS n_cols
FROM prepared"""

MISSING_COUNTS = f"WITH {prepared_cte()}\n" + "\nUNION ALL\n".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {_missing(c)}) AS BIGINT) AS n_missing FROM prepared"
    for i, c in enumerate(PREPARED_COLUMNS, start=1))

_TYPES = {"id": "bigint", "age": "bigint", "gender": "int", "height": "bigint",
          "weight": "double", "ap_hi": "bigint", "ap_lo": "bigint", "cholesterol": "int",
          "gluc": "int", "smoke": "double", "alco": "double", "active": "double",
          "cardio": "double", "bp_category_encoded": "string", "clinic_id": "bigint",
          "exam_ts": "timestamp", "loaded_at": "timestamp", "source_file": "string",
          "age_years": "double", "gender_label": "string", "chol_label": "string",
          "gluc_label": "string"}

COLUMN_INFO = f"WITH {prepared_cte()}\n" + "\nUNION ALL\n".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{c}' AS column_name, '{_TYPES[c]}' AS data_type, "
    f"CAST(count(*) FILTER (WHERE NOT {_missing(c)}) AS BIGINT) AS n_non_null FROM prepared"
    for i, c in enumerate(PREPARED_COLUMNS, start=1))

MISSING_COUNTS_BY_CLINIC = f"WITH {prepared_cte()}\n" + "\nUNION ALL\n".join(
    f"SELECT clinic_id, CAST({i} AS INTEGER) AS position, '{c}' AS column_name, "
    f"CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count(*) FILTER (WHERE {_missing(c)}) AS BIGINT) AS n_missing "
    f"FROM prepared GROUP BY clinic_id"
    for i, c in enumerate(PREPARED_COLUMNS, start=1))

DUPLICATE_ROWS = f"""WITH {prepared_cte()}
SELECT CAST((SELECT count(*) FROM prepared) - (SELECT count(*) FROM (SELECT DISTINCT * FROM prepared))
            AS BIGINT) AS n_duplicates"""

DUPLICATE_IDS = """SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS n_duplicates
FROM (SELECT id, count(*) AS n FROM exam_records GROUP BY id)"""

DUPLICATE_ID_GROUPS = f"""WITH {prepared_cte()},
versions AS (SELECT *, count(*) AS n FROM prepared GROUP BY ALL)
SELECT id, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions
FROM versions GROUP BY id HAVING sum(n) >= 2"""

LINEITEM_DUPLICATE_KEYS = """SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS n_duplicates
FROM (SELECT l_orderkey, l_linenumber, count(*) AS n FROM lineitem GROUP BY ALL)"""

DOCUMENTS_DUPLICATE_TEXTS = """SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS n_duplicates
FROM (SELECT text, count(*) AS n FROM documents GROUP BY text)"""


def _num(c: str) -> str:
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


RULE_PREDICATES = (
    ("ap_hi < ap_lo", f"{_num('ap_hi')} < {_num('ap_lo')}"),
    ("ap_hi fora [80, 250]", f"({_num('ap_hi')} < 80 OR {_num('ap_hi')} > 250)"),
    ("ap_lo fora [40, 150]", f"({_num('ap_lo')} < 40 OR {_num('ap_lo')} > 150)"),
    ("height fora [120, 220] cm", f"({_num('height')} < 120 OR {_num('height')} > 220)"),
    ("weight fora [30, 200] kg", f"({_num('weight')} < 30 OR {_num('weight')} > 200)"),
)

RULE_VIOLATIONS = "\nUNION ALL\n".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{name}' AS rule, 'ok' AS status, "
    f"CAST(count(*) FILTER (WHERE {pred}) AS BIGINT) AS n_violations FROM exam_records"
    for i, (name, pred) in enumerate(RULE_PREDICATES, start=1))

RULE_VIOLATIONS_WITHOUT_AP_LO = "\nUNION ALL\n".join(
    (f"SELECT CAST({i} AS INTEGER) AS position, '{name}' AS rule, 'missing_column' AS status, "
     f"CAST(NULL AS BIGINT) AS n_violations" if i <= 3 else
     f"SELECT CAST({i} AS INTEGER) AS position, '{name}' AS rule, 'ok' AS status, "
     f"CAST(count(*) FILTER (WHERE {pred}) AS BIGINT) AS n_violations FROM exam_records")
    for i, (name, pred) in enumerate(RULE_PREDICATES, start=1))


def _quality_by(group: str, group_sql: str | None = None) -> str:
    rules = ", ".join(f"CAST(sum(n) FILTER (WHERE {pred}) AS BIGINT) AS r{i}"
                      for i, (_, pred) in enumerate(RULE_PREDICATES))
    names = ("n_hi_below_lo", "n_ap_hi_out", "n_ap_lo_out", "n_height_out", "n_weight_out")
    out = ", ".join(f"CAST(coalesce(r{i}, 0) AS BIGINT) AS {n}" for i, n in enumerate(names))
    rows = "prepared"
    derived = ""
    if group_sql is not None:
        rows = "grouped_rows"
        derived = f"\ngrouped_rows AS (SELECT *, {group_sql} AS {group} FROM prepared),"
    return f"""WITH {prepared_cte()},{derived}
versions AS (SELECT *, count(*) AS n FROM {rows} GROUP BY ALL),
per_group AS (SELECT {group}, sum(n) AS n_rows, count(*) AS n_distinct, {rules}
              FROM versions GROUP BY {group}),
ids AS (SELECT {group}, count(*) AS n_ids FROM (SELECT DISTINCT {group}, id FROM {rows})
        GROUP BY {group})
SELECT {group}, CAST(n_rows AS BIGINT) AS n_rows,
       CAST(n_rows - n_distinct AS BIGINT) AS n_duplicate_rows,
       CAST(n_rows - n_ids AS BIGINT) AS n_duplicate_ids, {out}
FROM per_group JOIN ids USING ({group})"""


QUALITY_BY_CLINIC = _quality_by("clinic_id")
QUALITY_BY_SOURCE_FILE = _quality_by("source_file")
QUALITY_BY_LOAD_DAY = _quality_by(
    "load_day", "DATE '1970-01-01' + CAST(floor(epoch_us(loaded_at) / 86400000000) AS INTEGER)")


def _flag_audit(c: str, text: bool) -> str:
    num = (f"CASE WHEN regexp_full_match(trim({c}, {WS}), {DECIMAL}) "
           f"THEN CAST(trim({c}, {WS}) AS DOUBLE) END") if text else _num(c)
    return f"""SELECT '{c}' AS flag, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null_raw,
  CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND ({num}) IS NULL) AS BIGINT) AS n_not_number,
  CAST(count(*) FILTER (WHERE ({num}) < 0) AS BIGINT) AS n_clipped_low,
  CAST(count(*) FILTER (WHERE ({num}) > 1) AS BIGINT) AS n_clipped_high,
  CAST(count(*) FILTER (WHERE ({num}) > 0 AND ({num}) < 1) AS BIGINT) AS n_fractional,
  CAST(count(*) FILTER (WHERE ({num}) = 0) AS BIGINT) AS n_zero,
  CAST(count(*) FILTER (WHERE ({num}) = 1) AS BIGINT) AS n_one
FROM exam_records"""


FLAG_COERCION_AUDIT = "\nUNION ALL\n".join(_flag_audit(c, c == "smoke")
                                          for c in presets.FLAG_COLUMNS)

BMI_VALUES = """SELECT id, height, weight,
  CASE WHEN height > 0 AND NOT isnan(weight)
       THEN weight / ((CAST(height AS DOUBLE) / 100.0) * (CAST(height AS DOUBLE) / 100.0)) END AS bmi
FROM exam_records"""

AGE_BAND_ASSIGNMENT = f"""SELECT id, age, age_years,
  CASE age_band_order WHEN 1 THEN '<30' WHEN 2 THEN '30–39' WHEN 3 THEN '40–49'
       WHEN 4 THEN '50–59' WHEN 5 THEN '60–69' WHEN 6 THEN '70+' END AS age_band,
  CAST(age_band_order AS INTEGER) AS age_band_order
FROM (SELECT id, age, age_years, {BAND_ORDER} AS age_band_order
      FROM (SELECT id, age, age / 365 AS age_years FROM exam_records))"""


def _quality_report(table: str, text_flags: tuple[str, ...], doubles: tuple[str, ...]) -> str:
    missing = "\nUNION ALL\n".join(
        f"SELECT 'missing', {i}, '{c}', 'ok', count(*) FILTER (WHERE {_missing(c, doubles)}) "
        f"FROM prepared" for i, c in enumerate(PREPARED_COLUMNS, start=1))
    rules = "\nUNION ALL\n".join(
        f"SELECT 'rules', {i}, '{name}', 'ok', count(*) FILTER (WHERE {pred}) FROM prepared"
        for i, (name, pred) in enumerate(RULE_PREDICATES, start=1))
    return f"""WITH {prepared_cte(table, text_flags)},
report(section, position, item, status, value) AS (
SELECT 'shape', 1, 'n_rows', 'ok', count(*) FROM prepared
UNION ALL SELECT 'shape', 2, 'n_cols', 'ok', {len(PREPARED_COLUMNS)}
UNION ALL
{missing}
UNION ALL SELECT 'duplicates', 1, 'rows', 'ok',
  (SELECT count(*) FROM prepared) - (SELECT count(*) FROM (SELECT DISTINCT * FROM prepared))
UNION ALL SELECT 'duplicates', 2, 'id', 'ok',
  (SELECT count(*) FROM prepared) - (SELECT count(*) FROM (SELECT DISTINCT id FROM prepared))
UNION ALL
{rules})
SELECT section, CAST(position AS INTEGER) AS position, item, status,
       CAST(value AS BIGINT) AS value FROM report"""


QUALITY_REPORT = _quality_report("exam_records", ("smoke",), DOUBLE_COLUMNS)
QUALITY_REPORT_CODED_EXAMS = _quality_report("coded_exams", ("smoke",),
                                             DOUBLE_COLUMNS + ("bp_category_encoded",))


# ---------------------------------------------------------------------------
# Category views
# ---------------------------------------------------------------------------

RANK = ("CASE lower(category) WHEN 'normal' THEN 0 WHEN 'elevated' THEN 1 "
        "WHEN 'hypertension stage 1' THEN 2 WHEN 'stage 1' THEN 2 WHEN 'htn stage 1' THEN 2 "
        "WHEN 'hypertension stage 2' THEN 3 WHEN 'stage 2' THEN 3 WHEN 'htn stage 2' THEN 3 "
        "WHEN 'hypertensive crisis' THEN 4 WHEN 'crisis' THEN 4 ELSE 99 END")
TEXT_CATEGORY = f"trim(bp_category_encoded, {WS})"
CODE_CATEGORY = ("CASE WHEN NOT isnan(bp_category_encoded) AND bp_category_encoded % 1 = 0 "
                 "THEN CAST(CAST(bp_category_encoded AS BIGINT) AS VARCHAR) END")

CATEGORY_OPTIONS_BP_TEXT = f"""WITH cats AS (
  SELECT DISTINCT {TEXT_CATEGORY} AS category FROM exam_records
  WHERE bp_category_encoded IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY {RANK}, category) AS INTEGER) AS position,
       category AS value, category AS label,
       row_number() OVER (ORDER BY {RANK}, category) = 1 AS is_default
FROM cats"""

CATEGORY_OPTIONS_BP_CODE = f"""WITH cats AS (
  SELECT DISTINCT {CODE_CATEGORY} AS category FROM coded_exams)
SELECT CAST(row_number() OVER (ORDER BY CAST(category AS BIGINT)) AS INTEGER) AS position,
       category AS value, 'Código ' || category AS label,
       row_number() OVER (ORDER BY CAST(category AS BIGINT)) = 1 AS is_default
FROM cats WHERE category IS NOT NULL"""


def _level_options(label: str) -> str:
    return f"""WITH {prepared_cte()},
levels AS (SELECT * FROM (VALUES ('Normal', 1), ('Acima do normal', 2), ('Muito acima do normal', 3)) AS l(value, k)),
seen AS (SELECT value, k FROM levels WHERE value IN (SELECT {label} FROM prepared))
SELECT CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS position, value, value AS label,
       row_number() OVER (ORDER BY k) = 1 AS is_default
FROM seen"""


CATEGORY_OPTIONS_CHOL = _level_options("chol_label")
CATEGORY_OPTIONS_GLUC = _level_options("gluc_label")


def _observed_distribution(table: str, category: str, order: str) -> str:
    return f"""WITH {prepared_cte(table)},
cats AS (SELECT DISTINCT {category} AS category FROM prepared),
ordered AS (SELECT category, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS category_order
            FROM cats WHERE category IS NOT NULL),
grid AS (SELECT * FROM ordered CROSS JOIN (VALUES ('Feminino', 1), ('Masculino', 2)) AS g(gender_label, gender_order)),
cells AS (SELECT {category} AS category, gender_label, count(*) AS n FROM prepared
          WHERE gender_label IS NOT NULL GROUP BY 1, 2),
filled AS (SELECT grid.*, CAST(coalesce(cells.n, 0) AS BIGINT) AS n
           FROM grid LEFT JOIN cells USING (category, gender_label))
SELECT category, category_order, gender_label, gender_order, n,
       CAST(sum(n) OVER (PARTITION BY category) AS BIGINT) AS total,
       CASE WHEN sum(n) OVER (PARTITION BY category) = 0 THEN 0.0
            ELSE n / sum(n) OVER (PARTITION BY category) END AS share
FROM filled"""


CATEGORY_DISTRIBUTION_BP_TEXT = _observed_distribution("exam_records", TEXT_CATEGORY,
                                                       f"{RANK}, category")
CATEGORY_DISTRIBUTION_BP_CODE = _observed_distribution("coded_exams", CODE_CATEGORY,
                                                       "CAST(category AS BIGINT)")


def _category_rate(table: str, category: str, value_sql: str) -> str:
    return f"""WITH {prepared_cte(table)}, {BANDS_CTE}, {GENDERS_SEEN_CTE},
chosen AS ({value_sql}),
cells AS (
  SELECT {BAND_ORDER} AS age_band_order, gender_label,
         count(*) FILTER (WHERE ({category}) IS NOT NULL) AS n_total,
         count(*) FILTER (WHERE ({category}) = (SELECT value FROM chosen)) AS n_match
  FROM prepared GROUP BY 1, 2)
SELECT b.age_band, b.age_band_order, g.gender_label, g.gender_order,
       CAST(coalesce(c.n_total, 0) AS BIGINT) AS n_total,
       CAST(coalesce(c.n_match, 0) AS BIGINT) AS n_match,
       CASE WHEN coalesce(c.n_total, 0) = 0 THEN 0.0 ELSE c.n_match / c.n_total END AS proportion
FROM bands b CROSS JOIN genders g
LEFT JOIN cells c ON c.age_band_order = b.age_band_order AND c.gender_label = g.gender_label
WHERE EXISTS (SELECT 1 FROM chosen)"""


_LEVEL_DEFAULT = ("SELECT value FROM (VALUES ('Normal', 1), ('Acima do normal', 2), "
                  "('Muito acima do normal', 3)) AS l(value, k) "
                  "WHERE value IN (SELECT {c} FROM prepared) ORDER BY k LIMIT 1")

CATEGORY_RATE_BY_AGE_CHOL = _category_rate(
    "exam_records", "CASE WHEN chol_label IN ('Normal', 'Acima do normal', 'Muito acima do normal') "
    "THEN chol_label END", _LEVEL_DEFAULT.format(c="chol_label"))
CATEGORY_RATE_BY_AGE_GLUC = _category_rate(
    "exam_records", "CASE WHEN gluc_label IN ('Normal', 'Acima do normal', 'Muito acima do normal') "
    "THEN gluc_label END", _LEVEL_DEFAULT.format(c="gluc_label"))
CATEGORY_RATE_BY_AGE_BP_TEXT = _category_rate(
    "exam_records", TEXT_CATEGORY.replace("bp_category_encoded", "prepared.bp_category_encoded"),
    f"SELECT category AS value FROM (SELECT DISTINCT {TEXT_CATEGORY} AS category FROM prepared) "
    f"WHERE category IS NOT NULL ORDER BY {RANK}, category LIMIT 1")
CATEGORY_RATE_BY_AGE_BP_CODE = _category_rate(
    "coded_exams", CODE_CATEGORY,
    f"SELECT category AS value FROM (SELECT DISTINCT {CODE_CATEGORY} AS category FROM prepared) "
    f"WHERE category IS NOT NULL ORDER BY CAST(category AS BIGINT) LIMIT 1")

BP_LABEL_CATALOG = f"""WITH raw AS (
  SELECT bp_category_encoded, {TEXT_CATEGORY} AS category FROM exam_records
  WHERE bp_category_encoded IS NOT NULL),
cats AS (SELECT category, count(*) AS n_rows, count(DISTINCT bp_category_encoded) AS n_raw_forms
         FROM raw GROUP BY category)
SELECT category, CAST({RANK} AS INTEGER) AS rank,
       CAST(row_number() OVER (ORDER BY {RANK}, category) AS INTEGER) AS category_order,
       CAST(n_rows AS BIGINT) AS n_rows, CAST(n_raw_forms AS BIGINT) AS n_raw_forms
FROM cats"""

STATUS_RATE_BY_AGE_PER_CLINIC = f"""WITH {prepared_cte()}, {BANDS_CTE}, {GENDERS_SEEN_CTE},
clinics_seen AS (SELECT DISTINCT clinic_id FROM prepared),
cells AS (
  SELECT clinic_id, {BAND_ORDER} AS age_band_order, gender_label,
         count(*) FILTER (WHERE cardio IS NOT NULL) AS n_total,
         count(*) FILTER (WHERE cardio IS NOT NULL AND CAST(trunc(cardio) AS INTEGER) = 1) AS n_match
  FROM prepared GROUP BY 1, 2, 3)
SELECT k.clinic_id, b.age_band, b.age_band_order, g.gender_label, g.gender_order,
       CAST(coalesce(c.n_total, 0) AS BIGINT) AS n_total,
       CAST(coalesce(c.n_match, 0) AS BIGINT) AS n_match,
       CASE WHEN coalesce(c.n_total, 0) = 0 THEN 0.0 ELSE c.n_match / c.n_total END AS proportion
FROM clinics_seen k CROSS JOIN bands b CROSS JOIN genders g
LEFT JOIN cells c ON c.clinic_id = k.clinic_id AND c.age_band_order = b.age_band_order
                 AND c.gender_label = g.gender_label"""

CATEGORY_RATE_BY_AGE_PER_CLINIC = f"""WITH {prepared_cte()}, {BANDS_CTE}, {GENDERS_SEEN_CTE},
chosen AS ({_LEVEL_DEFAULT.format(c="chol_label")}),
clinics_seen AS (SELECT DISTINCT clinic_id FROM prepared),
cells AS (
  SELECT clinic_id, {BAND_ORDER} AS age_band_order, gender_label,
         count(*) FILTER (WHERE chol_label IN ('Normal', 'Acima do normal', 'Muito acima do normal'))
           AS n_total,
         count(*) FILTER (WHERE chol_label = (SELECT value FROM chosen)) AS n_match
  FROM prepared GROUP BY 1, 2, 3)
SELECT k.clinic_id, 'chol' AS category_var, (SELECT value FROM chosen) AS value,
       b.age_band, b.age_band_order, g.gender_label, g.gender_order,
       CAST(coalesce(c.n_total, 0) AS BIGINT) AS n_total,
       CAST(coalesce(c.n_match, 0) AS BIGINT) AS n_match,
       CASE WHEN coalesce(c.n_total, 0) = 0 THEN 0.0 ELSE c.n_match / c.n_total END AS proportion
FROM clinics_seen k CROSS JOIN bands b CROSS JOIN genders g
LEFT JOIN cells c ON c.clinic_id = k.clinic_id AND c.age_band_order = b.age_band_order
                 AND c.gender_label = g.gender_label
WHERE EXISTS (SELECT 1 FROM chosen)"""

STATUS_BREAKDOWN_BY_REGION = f"""WITH {prepared_cte()},
with_region AS (SELECT p.*, c.region FROM prepared p LEFT JOIN clinics c USING (clinic_id)),
regions AS (SELECT DISTINCT region FROM with_region),
grid AS (SELECT * FROM regions
         CROSS JOIN (VALUES (1, 'Positivo (1)'), (0, 'Negativo (0)')) AS s(status, status_label)
         CROSS JOIN (VALUES ('Feminino'), ('Masculino')) AS g(gender_label)),
cells AS (SELECT region, CAST(trunc(cardio) AS INTEGER) AS status, gender_label, count(*) AS n
          FROM with_region WHERE cardio IS NOT NULL AND gender_label IS NOT NULL GROUP BY 1, 2, 3),
filled AS (SELECT grid.*, CAST(coalesce(cells.n, 0) AS BIGINT) AS n FROM grid
           LEFT JOIN cells ON cells.region IS NOT DISTINCT FROM grid.region
                          AND cells.status = grid.status AND cells.gender_label = grid.gender_label)
SELECT region, status, status_label, gender_label, n,
       CAST(sum(n) OVER (PARTITION BY region, status) AS BIGINT) AS total,
       CASE WHEN sum(n) OVER (PARTITION BY region, status) = 0 THEN 0.0
            ELSE n / sum(n) OVER (PARTITION BY region, status) END AS share
FROM filled"""

EVENTS_PURCHASE_RATE_BY_VALUE_BAND = f"""WITH bands AS (
  SELECT * FROM (VALUES ('<30', 1), ('30–39', 2), ('40–49', 3), ('50–59', 4), ('60–69', 5),
                        ('70+', 6)) AS t(value_band, band_order)),
e AS (SELECT {BAND_ORDER.replace('age_years', 'value')} AS band_order,
             CAST(user_id % 2 AS BIGINT) AS user_parity, event_type FROM events),
parities AS (SELECT DISTINCT user_parity FROM e WHERE user_parity IS NOT NULL),
cells AS (SELECT band_order, user_parity,
                 count(*) FILTER (WHERE event_type IS NOT NULL) AS n_total,
                 count(*) FILTER (WHERE event_type = 'purchase') AS n_match
          FROM e GROUP BY 1, 2)
SELECT b.value_band, CAST(b.band_order AS INTEGER) AS band_order, p.user_parity,
       CAST(coalesce(c.n_total, 0) AS BIGINT) AS n_total,
       CAST(coalesce(c.n_match, 0) AS BIGINT) AS n_match,
       CASE WHEN coalesce(c.n_total, 0) = 0 THEN 0.0 ELSE c.n_match / c.n_total END AS proportion
FROM bands b CROSS JOIN parities p
LEFT JOIN cells c ON c.band_order = b.band_order AND c.user_parity = p.user_parity"""
