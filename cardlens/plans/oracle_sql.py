"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state exactly.

Each constant is a complete query over the tables registered as views under
their own names (``account_lines``, ``account_feed``, ``default_outcomes``,
``code_records``).  They are written independently of the Spark jobs, as plain
set logic, and serve as test oracles: ``tests/`` runs both and compares.
"""

from __future__ import annotations

from cardlens.schema import ACCOUNT_FIELDS, BILL_COLUMNS, FEATURE_COLUMNS, PAID_COLUMNS, PAY_DELAY_COLUMNS

_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_INT_FIELDS = {"education", "marriage", "defaulted"}


def _field_checks() -> str:
    conds = ["len(p) >= 25"]
    for i, name in enumerate(ACCOUNT_FIELDS, start=1):
        fmt = f"regexp_full_match(p[{i}], '{_NUM}')"
        if name == "sex":
            conds.append(f"(p[{i}] IN ('M', 'F') OR {fmt})")
        else:
            conds.append(fmt)
    return " AND ".join(conds)


def _typed_select() -> str:
    cols = []
    for i, name in enumerate(ACCOUNT_FIELDS, start=1):
        if name == "sex":
            cols.append(f"p[{i}] AS sex")
        else:
            cols.append(f"TRY_CAST(p[{i}] AS DOUBLE) AS {name}_d")
    return ", ".join(cols)


def _typed_checks() -> str:
    conds = []
    for name in ACCOUNT_FIELDS:
        if name == "sex":
            conds.append(
                "(sex IN ('M', 'F') OR (isfinite(TRY_CAST(sex AS DOUBLE)) "
                "AND TRY_CAST(sex AS DOUBLE) = floor(TRY_CAST(sex AS DOUBLE)) "
                "AND TRY_CAST(TRY_CAST(sex AS DOUBLE) AS INTEGER) IS NOT NULL))"
            )
            continue
        conds.append(f"{name}_d IS NOT NULL AND isfinite({name}_d)")
        if name == "cust_id":
            conds.append("cust_id_v IS NOT NULL")
        elif name in _INT_FIELDS:
            conds.append(f"{name}_d = floor({name}_d) AND TRY_CAST({name}_d AS INTEGER) IS NOT NULL")
    conds.append("defaulted_d IN (0, 1)")
    return " AND ".join(conds)


def _good_columns() -> str:
    cols = []
    for name in ACCOUNT_FIELDS:
        if name == "cust_id":
            cols.append("cust_id_v AS cust_id")
        elif name == "sex":
            cols.append("sex")
        elif name in _INT_FIELDS:
            cols.append(f"CAST({name}_d AS INTEGER) AS {name}")
        else:
            cols.append(f"{name}_d AS {name}")
    return ", ".join(cols)


def _sum(cols: list[str]) -> str:
    expr = cols[0]
    for c in cols[1:]:
        expr = f"({expr} + {c})"
    return expr


# Shared WITH-clause steps: line kinds, good lines, features, decode tables, enriched rows.
ENRICHED_STEPS = f"""
kinds AS (
  SELECT line_id, file_name, line_no, value,
         CASE WHEN starts_with(value, 'CUSTID') THEN 'header'
              WHEN starts_with(value, 'aaaaa') THEN 'junk' ELSE 'kept' END AS base,
         string_split(value, ',') AS p
  FROM account_lines
),
formatted AS (
  SELECT line_id, file_name, {_typed_select()},
         CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT)
              WHEN isfinite(TRY_CAST(p[1] AS DOUBLE)) AND TRY_CAST(p[1] AS DOUBLE) = floor(TRY_CAST(p[1] AS DOUBLE))
              THEN TRY_CAST(TRY_CAST(p[1] AS DOUBLE) AS BIGINT) END AS cust_id_v
  FROM kinds WHERE base = 'kept' AND {_field_checks()}
),
good AS (
  SELECT line_id, file_name, {_good_columns()} FROM formatted WHERE {_typed_checks()}
),
features AS (
  SELECT line_id, cust_id, limit_bal,
         CASE WHEN sex = 'M' THEN 1 WHEN sex = 'F' THEN 2 ELSE TRY_CAST(TRY_CAST(sex AS DOUBLE) AS INTEGER) END AS sex,
         education, marriage,
         CAST(floor(age / 10e0 + 0.5) * 10 AS DOUBLE) AS age,
         abs({_sum(PAY_DELAY_COLUMNS)} / 6e0) AS avg_pay_dur,
         abs({_sum(BILL_COLUMNS)} / 6e0) AS avg_bill_amt,
         abs({_sum(PAID_COLUMNS)} / 6e0) AS avg_pay_amt,
         defaulted
  FROM good
),
features2 AS (
  SELECT line_id, cust_id, limit_bal, sex, education, marriage, age, avg_pay_dur, avg_bill_amt, avg_pay_amt,
         CASE WHEN floor(((avg_pay_amt / (avg_bill_amt + 1)) * 100) / 25 + 0.5) * 25 > 100 THEN 100e0
              ELSE CAST(floor(((avg_pay_amt / (avg_bill_amt + 1)) * 100) / 25 + 0.5) * 25 AS DOUBLE) END AS per_paid,
         defaulted
  FROM features
),
dims AS (
  SELECT dimension,
         CAST(CAST(json_extract_string(replace(record, '''', '"'),
              CASE dimension WHEN 'sex' THEN '$.sexId' WHEN 'education' THEN '$.eduId' ELSE '$.marriageId' END)
              AS DOUBLE) AS INTEGER) AS code,
         json_extract_string(replace(record, '''', '"'),
              CASE dimension WHEN 'sex' THEN '$.sexName' WHEN 'education' THEN '$.eduName' ELSE '$.marriageName' END)
              AS name
  FROM code_records
),
enriched AS (
  SELECT f.*, s.name AS sex_name, e.name AS edu_name, m.name AS marriage_name
  FROM features2 f
  JOIN dims s ON s.dimension = 'sex' AND s.code = f.sex
  JOIN dims e ON e.dimension = 'education' AND e.code = f.education
  JOIN dims m ON m.dimension = 'marriage' AND m.code = f.marriage
)
"""


def _with(final: str, steps: str = ENRICHED_STEPS) -> str:
    return f"WITH {steps.strip()}\n{final.strip()}\n"


def _rate(group: str, source: str = "enriched") -> str:
    return _with(
        f"""
SELECT {group}, count(*) AS total, CAST(sum(defaulted) AS BIGINT) AS defaults,
       CAST(round(sum(defaulted) * 100e0 / count(*)) AS DOUBLE) AS per_default
FROM {source} GROUP BY {group} ORDER BY {group}
"""
    )


SCAN_LINES = "SELECT line_id, file_name, line_no, value FROM account_lines"

DROP_JUNK_LINES = """
SELECT line_id, value FROM account_lines
WHERE NOT starts_with(value, 'CUSTID') AND NOT starts_with(value, 'aaaaa')
"""

INGEST_ACCOUNT_LINES = _with(f"SELECT line_id, {', '.join(ACCOUNT_FIELDS)} FROM good")

FILE_LOAD_SUMMARY = _with(
    """
SELECT k.file_name, count(*) AS lines,
       count(*) FILTER (WHERE base = 'header') AS header_lines,
       count(*) FILTER (WHERE base = 'junk') AS junk_lines,
       count(g.line_id) AS good_lines,
       count(*) FILTER (WHERE base = 'kept' AND g.line_id IS NULL) AS bad_lines
FROM kinds k LEFT JOIN good g USING (line_id)
GROUP BY k.file_name ORDER BY k.file_name
"""
)

DUPLICATE_CUSTOMER_LINES = _with(
    """
SELECT cust_id, count(*) AS lines, count(DISTINCT file_name) AS files
FROM good GROUP BY cust_id HAVING count(*) > 1
"""
)

JSON_DIMENSIONS = _with("SELECT dimension, code, name FROM dims ORDER BY dimension, code")

ACCOUNT_FEATURES = _with("SELECT * FROM features2")

DECODE_SEX = _with(
    "SELECT f.line_id, f.sex, d.name AS sex_name FROM features2 f JOIN dims d ON d.dimension = 'sex' AND d.code = f.sex"
)
DECODE_EDUCATION = _with(
    "SELECT f.line_id, f.education, d.name AS edu_name FROM features2 f "
    "JOIN dims d ON d.dimension = 'education' AND d.code = f.education"
)
DECODE_MARRIAGE = _with(
    "SELECT f.line_id, f.marriage, d.name AS marriage_name FROM features2 f "
    "JOIN dims d ON d.dimension = 'marriage' AND d.code = f.marriage"
)

PREPARE_ENRICHED_ACCOUNTS = _with("SELECT * FROM enriched")

UNMATCHED_CODES = _with(
    """
SELECT dimension, code, count(*) AS rows FROM (
  SELECT 'sex' AS dimension, sex AS code FROM features2 WHERE sex NOT IN (SELECT code FROM dims WHERE dimension = 'sex' AND code IS NOT NULL)
  UNION ALL
  SELECT 'education', education FROM features2 WHERE education NOT IN (SELECT code FROM dims WHERE dimension = 'education' AND code IS NOT NULL)
  UNION ALL
  SELECT 'marriage', marriage FROM features2 WHERE marriage NOT IN (SELECT code FROM dims WHERE dimension = 'marriage' AND code IS NOT NULL)
) GROUP BY dimension, code ORDER BY dimension, code
"""
)

PROJECT_DEMOGRAPHICS = _with("SELECT line_id, cust_id, sex, education, marriage, age FROM enriched")

DEFAULT_RATE_BY_SEX = _rate("sex_name")
DEFAULT_RATE_BY_MARRIAGE_EDUCATION = _rate("marriage_name, edu_name")
DEFAULT_RATE_BY_PAY_DURATION = _rate("avg_pay_dur")
DEFAULT_RATE_BY_AGE_BUCKET = _rate("age")
DEFAULT_RATE_BY_PERCENT_PAID = _rate("per_paid")
DEFAULT_RATE_BY_LIMIT_BAND = _with(
    """
SELECT CAST(floor(limit_bal / 50000e0) * 50000 AS DOUBLE) AS limit_band, count(*) AS total,
       CAST(sum(defaulted) AS BIGINT) AS defaults,
       CAST(round(sum(defaulted) * 100e0 / count(*)) AS DOUBLE) AS per_default
FROM enriched GROUP BY 1 ORDER BY 1
"""
)

DEFAULT_RATE_BY_DELAY_MONTHS = _with(
    """
SELECT CAST(floor(avg_pay_dur + 0.5) AS DOUBLE) AS delay_months, count(*) AS total,
       CAST(sum(defaulted) AS BIGINT) AS defaults,
       CAST(round(sum(defaulted) * 100e0 / count(*)) AS DOUBLE) AS per_default
FROM enriched GROUP BY 1 ORDER BY 1
"""
)

DEFAULT_RATE_BY_SEX_LEGACY_CODES = _with(
    """
SELECT d.name AS sex_name, count(*) AS total, CAST(sum(f.defaulted) AS BIGINT) AS defaults,
       CAST(round(sum(f.defaulted) * 100e0 / count(*)) AS DOUBLE) AS per_default
FROM (SELECT e.*, CASE WHEN g.sex = 'F' THEN 0 ELSE e.sex END AS legacy_sex
      FROM enriched e JOIN good g USING (line_id)) f
JOIN dims d ON d.dimension = 'sex' AND d.code = f.legacy_sex
GROUP BY d.name ORDER BY d.name
"""
)

_REPORT_BODY = """
SELECT 'sex' AS report, sex_name, NULL::VARCHAR AS marriage_name, NULL::VARCHAR AS edu_name, NULL::DOUBLE AS avg_pay_dur,
       count(*) AS total, CAST(sum(defaulted) AS BIGINT) AS defaults,
       CAST(round(sum(defaulted) * 100e0 / count(*)) AS DOUBLE) AS per_default
FROM {src} GROUP BY sex_name
UNION ALL
SELECT 'marriage_education', NULL, marriage_name, edu_name, NULL, count(*), CAST(sum(defaulted) AS BIGINT),
       CAST(round(sum(defaulted) * 100e0 / count(*)) AS DOUBLE)
FROM {src} GROUP BY marriage_name, edu_name
UNION ALL
SELECT 'pay_duration', NULL, NULL, NULL, avg_pay_dur, count(*), CAST(sum(defaulted) AS BIGINT),
       CAST(round(sum(defaulted) * 100e0 / count(*)) AS DOUBLE)
FROM {src} GROUP BY avg_pay_dur
"""

DEFAULT_RATE_REPORTS = _with(_REPORT_BODY.format(src="enriched"))

COLUMN_MEANS = _with(
    """
SELECT avg(sex) AS mean_sex, avg(education) AS mean_education, avg(marriage) AS mean_marriage, avg(age) AS mean_age
FROM enriched
"""
)

COLUMN_STDDEVS = _with(
    """
SELECT stddev_samp(sex) AS sd_sex, stddev_samp(education) AS sd_education,
       stddev_samp(marriage) AS sd_marriage, stddev_samp(age) AS sd_age
FROM enriched
"""
)

PREVIEW_ROWS = _with(
    """
SELECT CAST(row_number() OVER (ORDER BY cust_id, line_id) AS INTEGER) AS rank, *
FROM enriched ORDER BY cust_id, line_id LIMIT 20
"""
)

_SPLIT = "CASE WHEN CAST('0x' || substr(md5(CAST(cust_id AS VARCHAR) || ':split'), 1, 8) AS BIGINT) % 100 < 70 THEN 'train' ELSE 'test' END"

ROW_COUNTS = _with(
    f"""
SELECT 'lines' AS stage, (SELECT count(*) FROM account_lines) AS n_rows
UNION ALL SELECT 'kept', (SELECT count(*) FROM kinds WHERE base = 'kept')
UNION ALL SELECT 'good', (SELECT count(*) FROM good)
UNION ALL SELECT 'enriched', (SELECT count(*) FROM enriched)
UNION ALL SELECT 'train', (SELECT count(*) FROM enriched WHERE {_SPLIT} = 'train')
UNION ALL SELECT 'test', (SELECT count(*) FROM enriched WHERE {_SPLIT} = 'test')
"""
)

CLASSIFIER_INPUT = _with(
    """
SELECT line_id, cust_id, defaulted AS label,
       CAST(sex AS DOUBLE) AS f_sex, CAST(education AS DOUBLE) AS f_education,
       CAST(marriage AS DOUBLE) AS f_marriage, age AS f_age, avg_pay_dur AS f_avg_pay_dur,
       avg_bill_amt AS f_avg_bill_amt, avg_pay_amt AS f_avg_pay_amt, per_paid AS f_per_paid
FROM enriched
"""
)

TRAIN_TEST_SPLIT = _with(f"SELECT line_id, cust_id, {_SPLIT} AS split FROM enriched")

# Closed-form multinomial naive Bayes with smoothing 1 over the training rows.
_NB_STEPS = ENRICHED_STEPS.rstrip() + f""",
train AS (SELECT * FROM enriched WHERE {_SPLIT} = 'train'),
test AS (SELECT * FROM enriched WHERE {_SPLIT} = 'test'),
class_sums AS (
  SELECT defaulted AS label, count(*) AS n,
         sum(sex) AS s1, sum(education) AS s2, sum(marriage) AS s3, sum(age) AS s4,
         sum(avg_pay_dur) AS s5, sum(avg_bill_amt) AS s6, sum(avg_pay_amt) AS s7, sum(per_paid) AS s8
  FROM train GROUP BY defaulted
),
model AS (
  SELECT label, n,
         ln((n + 1e0) / ((SELECT count(*) FROM train) + 2e0)) AS log_prior,
         ln((s1 + 1) / (s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + 8)) AS t1,
         ln((s2 + 1) / (s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + 8)) AS t2,
         ln((s3 + 1) / (s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + 8)) AS t3,
         ln((s4 + 1) / (s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + 8)) AS t4,
         ln((s5 + 1) / (s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + 8)) AS t5,
         ln((s6 + 1) / (s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + 8)) AS t6,
         ln((s7 + 1) / (s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + 8)) AS t7,
         ln((s8 + 1) / (s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + 8)) AS t8
  FROM class_sums
),
scores AS (
  SELECT t.line_id, t.cust_id, t.defaulted,
         max(CASE WHEN m.label = 0 THEN m.log_prior + t.sex * m.t1 + t.education * m.t2 + t.marriage * m.t3
             + t.age * m.t4 + t.avg_pay_dur * m.t5 + t.avg_bill_amt * m.t6 + t.avg_pay_amt * m.t7
             + t.per_paid * m.t8 END) AS s0,
         max(CASE WHEN m.label = 1 THEN m.log_prior + t.sex * m.t1 + t.education * m.t2 + t.marriage * m.t3
             + t.age * m.t4 + t.avg_pay_dur * m.t5 + t.avg_bill_amt * m.t6 + t.avg_pay_amt * m.t7
             + t.per_paid * m.t8 END) AS s1
  FROM test t, model m GROUP BY t.line_id, t.cust_id, t.defaulted
)
"""

NAIVE_BAYES_MODEL = _with(
    """
SELECT CAST(label AS INTEGER) AS label, n AS n_rows, log_prior,
       t1 AS theta_sex, t2 AS theta_education, t3 AS theta_marriage, t4 AS theta_age,
       t5 AS theta_avg_pay_dur, t6 AS theta_avg_bill_amt, t7 AS theta_avg_pay_amt, t8 AS theta_per_paid
FROM model ORDER BY label
""",
    _NB_STEPS,
)

NAIVE_BAYES_SCORES = _with(
    """
SELECT line_id, cust_id, defaulted, CASE WHEN s1 > s0 THEN 1 ELSE 0 END AS prediction,
       1 / (1 + exp(s0 - s1)) AS p_default
FROM scores
""",
    _NB_STEPS,
)

CLASSIFICATION_ACCURACY = _with(
    """
SELECT count(*) AS test_rows,
       count(*) FILTER (WHERE (CASE WHEN s1 > s0 THEN 1 ELSE 0 END) = defaulted) AS correct,
       CASE WHEN count(*) > 0 THEN
         count(*) FILTER (WHERE (CASE WHEN s1 > s0 THEN 1 ELSE 0 END) = defaulted) / count(*) END AS accuracy
FROM scores
""",
    _NB_STEPS,
)

STANDARDIZE = _with(
    """
SELECT line_id, cust_id,
       CASE WHEN coalesce(sd_sex, 0) = 0 THEN 0e0 ELSE (sex - m_sex) / sd_sex END AS z_sex,
       CASE WHEN coalesce(sd_edu, 0) = 0 THEN 0e0 ELSE (education - m_edu) / sd_edu END AS z_education,
       CASE WHEN coalesce(sd_mar, 0) = 0 THEN 0e0 ELSE (marriage - m_mar) / sd_mar END AS z_marriage,
       CASE WHEN coalesce(sd_age, 0) = 0 THEN 0e0 ELSE (age - m_age) / sd_age END AS z_age
FROM enriched, (
  SELECT avg(sex) AS m_sex, stddev_samp(sex) AS sd_sex, avg(education) AS m_edu, stddev_samp(education) AS sd_edu,
         avg(marriage) AS m_mar, stddev_samp(marriage) AS sd_mar, avg(age) AS m_age, stddev_samp(age) AS sd_age
  FROM enriched)
"""
)

# ---- account feed ----------------------------------------------------------

_VALID = " AND ".join(
    [f"{c} IS NOT NULL" for c in ACCOUNT_FIELDS]
    + [
        "defaulted IN (0, 1)",
        f"(sex IN ('M', 'F') OR (regexp_full_match(sex, '{_NUM}') AND TRY_CAST(sex AS DOUBLE) = floor(TRY_CAST(sex AS DOUBLE)) "
        "AND TRY_CAST(TRY_CAST(sex AS DOUBLE) AS INTEGER) IS NOT NULL))",
    ]
)

_CURRENT_COLUMNS = ["cust_id", "record_id", "extracted_at", "loaded_at"] + [c for c in ACCOUNT_FIELDS if c != "cust_id"]

FEED_STEPS = f"""
valid AS (SELECT DISTINCT * FROM account_feed WHERE {_VALID}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY extracted_at DESC, loaded_at DESC, record_id DESC) AS rn
  FROM valid
),
current_accounts AS (SELECT {', '.join(_CURRENT_COLUMNS)} FROM ranked WHERE rn = 1),
cur_features AS (
  SELECT cust_id, limit_bal,
         CASE WHEN sex = 'M' THEN 1 WHEN sex = 'F' THEN 2 ELSE TRY_CAST(TRY_CAST(sex AS DOUBLE) AS INTEGER) END AS sex,
         education, marriage, CAST(floor(age / 10e0 + 0.5) * 10 AS DOUBLE) AS age,
         abs({_sum(PAY_DELAY_COLUMNS)} / 6e0) AS avg_pay_dur,
         abs({_sum(BILL_COLUMNS)} / 6e0) AS avg_bill_amt,
         abs({_sum(PAID_COLUMNS)} / 6e0) AS avg_pay_amt,
         defaulted
  FROM current_accounts
),
cur_features2 AS (
  SELECT cust_id, limit_bal, sex, education, marriage, age, avg_pay_dur, avg_bill_amt, avg_pay_amt,
         CASE WHEN floor(((avg_pay_amt / (avg_bill_amt + 1)) * 100) / 25 + 0.5) * 25 > 100 THEN 100e0
              ELSE CAST(floor(((avg_pay_amt / (avg_bill_amt + 1)) * 100) / 25 + 0.5) * 25 AS DOUBLE) END AS per_paid,
         defaulted
  FROM cur_features
),
cdims AS (
  SELECT dimension,
         CAST(CAST(json_extract_string(replace(record, '''', '"'),
              CASE dimension WHEN 'sex' THEN '$.sexId' WHEN 'education' THEN '$.eduId' ELSE '$.marriageId' END)
              AS DOUBLE) AS INTEGER) AS code,
         json_extract_string(replace(record, '''', '"'),
              CASE dimension WHEN 'sex' THEN '$.sexName' WHEN 'education' THEN '$.eduName' ELSE '$.marriageName' END)
              AS name
  FROM code_records
),
cur_enriched AS (
  SELECT f.*, s.name AS sex_name, e.name AS edu_name, m.name AS marriage_name
  FROM cur_features2 f
  JOIN cdims s ON s.dimension = 'sex' AND s.code = f.sex
  JOIN cdims e ON e.dimension = 'education' AND e.code = f.education
  JOIN cdims m ON m.dimension = 'marriage' AND m.code = f.marriage
)
"""

CURRENT_ACCOUNTS = _with("SELECT * FROM current_accounts", FEED_STEPS)
ENRICH_CURRENT_ACCOUNTS = _with("SELECT * FROM cur_enriched", FEED_STEPS)
CURRENT_DEFAULT_RATES = _with(_REPORT_BODY.format(src="cur_enriched"), FEED_STEPS)

PAYMENT_DELAY_TRANSITIONS = _with(
    f"""
, steps AS ({' UNION ALL '.join(f'SELECT pay_{i} AS from_delay, pay_{i + 1} AS to_delay FROM current_accounts' for i in range(1, 6))})
SELECT from_delay, to_delay, count(*) AS steps,
       count(*) / (SELECT count(*) FROM steps a WHERE a.from_delay = s.from_delay) AS share
FROM steps s GROUP BY from_delay, to_delay
""",
    FEED_STEPS,
)

FEATURE_SUMMARY = _with(
    " UNION ALL ".join(
        f"SELECT '{c}' AS feature, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
        f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM cur_enriched"
        for c in ["limit_bal", "age", "avg_pay_dur", "avg_bill_amt", "avg_pay_amt", "per_paid"]
    ),
    FEED_STEPS,
)

SEX_TOKEN_AUDIT = f"""
SELECT sex, count(*) AS rows,
       CASE WHEN sex = 'M' THEN 1 WHEN sex = 'F' THEN 2
            WHEN regexp_full_match(sex, '{_NUM}') AND TRY_CAST(sex AS DOUBLE) = floor(TRY_CAST(sex AS DOUBLE))
            THEN TRY_CAST(TRY_CAST(sex AS DOUBLE) AS INTEGER) END AS code
FROM account_feed GROUP BY sex ORDER BY sex
"""

_LATE = "(epoch_us(loaded_at) - epoch_us(extracted_at)) > 86400000000"

FEED_BATCH_SUMMARY = f"""
SELECT batch_id, count(*) AS rows, count(DISTINCT record_id) AS records,
       count(*) - count(DISTINCT record_id) AS resent_rows,
       count(DISTINCT record_id) FILTER (WHERE NOT ({_VALID})) AS invalid_records,
       count(DISTINCT record_id) FILTER (WHERE {_LATE}) AS late_records,
       count(DISTINCT cust_id) AS customers
FROM account_feed GROUP BY batch_id ORDER BY batch_id
"""

FEED_QUARANTINE_IDS = f"SELECT DISTINCT record_id FROM account_feed WHERE NOT ({_VALID})"

LATE_ARRIVALS = f"""
WITH recs AS (SELECT DISTINCT record_id, cust_id, batch_id, extracted_at, loaded_at FROM account_feed)
SELECT r.record_id, r.cust_id, r.batch_id, r.extracted_at, r.loaded_at,
       (epoch_us(r.loaded_at) - epoch_us(r.extracted_at)) / 3600000000e0 AS delay_hours,
       coalesce(r.cust_id IS NOT NULL AND EXISTS (
         SELECT 1 FROM recs o WHERE o.cust_id = r.cust_id AND o.extracted_at > r.extracted_at
           AND o.loaded_at < r.loaded_at), false) AS arrived_after_newer
FROM recs r WHERE {_LATE.replace('loaded_at', 'r.loaded_at').replace('extracted_at', 'r.extracted_at')}
"""

RESENT_RECORDS = """
SELECT record_id, copies, variants = 1 AS identical FROM (
  SELECT record_id, sum(n) AS copies, count(*) AS variants
  FROM (SELECT *, count(*) AS n FROM account_feed GROUP BY ALL) GROUP BY record_id
) WHERE copies > 1
"""

MOST_FREQUENT_CUSTOMERS = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, cust_id) AS INTEGER) AS rank, cust_id, rows
FROM (SELECT cust_id, count(*) AS rows FROM account_feed WHERE cust_id IS NOT NULL GROUP BY cust_id)
ORDER BY rows DESC, cust_id LIMIT 10
"""

SNAPSHOT_HISTORY = _with(
    """
SELECT record_id, cust_id, extracted_at AS valid_from,
       lead(extracted_at) OVER w AS valid_to,
       lead(extracted_at) OVER w IS NULL AS is_current
FROM valid WINDOW w AS (PARTITION BY cust_id ORDER BY extracted_at, loaded_at, record_id)
""",
    FEED_STEPS,
)

# ---- default outcomes ------------------------------------------------------

LATEST_OUTCOMES = """
WITH known AS (SELECT * FROM default_outcomes WHERE defaulted IS NOT NULL),
latest AS (SELECT cust_id, max(recorded_at) AS recorded_at, count(*) AS records FROM known GROUP BY cust_id)
SELECT l.cust_id, CAST(max(k.defaulted) AS INTEGER) AS defaulted, l.recorded_at, l.records
FROM latest l JOIN known k ON k.cust_id = l.cust_id AND k.recorded_at = l.recorded_at
GROUP BY l.cust_id, l.recorded_at, l.records
"""

OUTCOME_CORRECTIONS = """
SELECT cust_id, count(*) AS records, count(*) FILTER (WHERE defaulted = 0) AS zeros,
       count(*) FILTER (WHERE defaulted = 1) AS ones,
       min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at
FROM default_outcomes WHERE defaulted IS NOT NULL GROUP BY cust_id
HAVING count(*) FILTER (WHERE defaulted = 0) > 0 AND count(*) FILTER (WHERE defaulted = 1) > 0
"""

ATTACH_LABELS = _with(
    """
SELECT o.outcome_id, o.cust_id, o.recorded_at, o.defaulted, a.sex, a.education, a.marriage, a.age,
       a.avg_pay_dur, a.avg_bill_amt, a.avg_pay_amt, a.per_paid
FROM default_outcomes o JOIN cur_enriched a ON a.cust_id = o.cust_id WHERE o.defaulted IS NOT NULL
""",
    FEED_STEPS,
)

LABEL_COVERAGE = _with(
    """
SELECT (SELECT count(*) FROM current_accounts) AS accounts,
       (SELECT count(*) FROM current_accounts a WHERE EXISTS
          (SELECT 1 FROM default_outcomes o WHERE o.cust_id = a.cust_id AND o.defaulted IS NOT NULL)) AS with_outcome,
       (SELECT count(*) FROM current_accounts a WHERE EXISTS (SELECT 1 FROM default_outcomes o WHERE o.cust_id = a.cust_id)
          AND NOT EXISTS (SELECT 1 FROM default_outcomes o WHERE o.cust_id = a.cust_id AND o.defaulted IS NOT NULL))
          AS pending_only,
       (SELECT count(*) FROM current_accounts a WHERE NOT EXISTS
          (SELECT 1 FROM default_outcomes o WHERE o.cust_id = a.cust_id)) AS without_record,
       (SELECT count(DISTINCT cust_id) FROM default_outcomes o WHERE NOT EXISTS
          (SELECT 1 FROM current_accounts a WHERE a.cust_id = o.cust_id)) AS orphan_customers
""",
    FEED_STEPS,
)

OUTCOME_SNAPSHOTS = f"""
WITH pairs AS (
  SELECT o.outcome_id, o.cust_id, o.recorded_at, o.defaulted, f.record_id, f.extracted_at,
         row_number() OVER (PARTITION BY o.outcome_id ORDER BY f.extracted_at DESC NULLS LAST, f.loaded_at DESC, f.record_id DESC) AS rn
  FROM default_outcomes o
  LEFT JOIN (SELECT * FROM account_feed WHERE {_VALID}) f ON f.cust_id = o.cust_id AND f.loaded_at <= o.recorded_at
  WHERE o.defaulted IS NOT NULL
)
SELECT outcome_id, cust_id, recorded_at, defaulted, record_id, extracted_at FROM pairs WHERE rn = 1
"""

# ---- monitoring ------------------------------------------------------------

# Every valid feed record once, with features and names, like the current accounts above.
_SNAPSHOT_STEPS = (
    FEED_STEPS.replace("FROM current_accounts\n", "FROM valid\n")
    .replace("SELECT cust_id, limit_bal", "SELECT record_id, extracted_at, cust_id, limit_bal")
    .replace("cur_", "snap_")
    .replace("cdims", "sdims")
    .split("snap_features AS")[1]
)

MONITOR_FEATURE_DRIFT = _with(
    """
SELECT month, feature, CAST(max(n) AS BIGINT) AS n_rows, max(abs(month_share - base_share)) AS drift
FROM (
  SELECT c.month, x.feature, c.n,
         (SELECT count(*) FROM months m WHERE m.month = c.month AND m.feature = x.feature AND m.value <= x.value) / c.n AS month_share,
         (SELECT count(*) FROM base b WHERE b.feature = x.feature AND b.value <= x.value) / (SELECT count(*) FROM train) AS base_share
  FROM (SELECT month, count(*) / 8 AS n FROM months GROUP BY month) c,
       (SELECT DISTINCT feature, value FROM base UNION SELECT DISTINCT feature, value FROM months) x
)
GROUP BY month, feature
""",
    f"""{_NB_STEPS.rstrip()},
valid AS (SELECT DISTINCT * FROM account_feed WHERE {_VALID}),
snap_features AS{_SNAPSHOT_STEPS.rstrip()},
base AS (
  UNPIVOT (SELECT CAST(sex AS DOUBLE) AS sex, CAST(education AS DOUBLE) AS education, CAST(marriage AS DOUBLE) AS marriage,
                  age, avg_pay_dur, avg_bill_amt, avg_pay_amt, per_paid FROM train)
  ON sex, education, marriage, age, avg_pay_dur, avg_bill_amt, avg_pay_amt, per_paid INTO NAME feature VALUE value
),
months AS (
  UNPIVOT (SELECT CAST(date_trunc('month', extracted_at) AS DATE) AS month, CAST(sex AS DOUBLE) AS sex,
                  CAST(education AS DOUBLE) AS education, CAST(marriage AS DOUBLE) AS marriage,
                  age, avg_pay_dur, avg_bill_amt, avg_pay_amt, per_paid FROM snap_enriched)
  ON sex, education, marriage, age, avg_pay_dur, avg_bill_amt, avg_pay_amt, per_paid INTO NAME feature VALUE value
)
""",
)

_SEX_CODE = "CASE WHEN {0} = 'M' THEN 1 WHEN {0} = 'F' THEN 2 ELSE TRY_CAST(TRY_CAST({0} AS DOUBLE) AS INTEGER) END"

RECONCILE_EXPORTS_WITH_FEED = _with(
    f"""
SELECT g.line_id, coalesce(g.cust_id, c.cust_id) AS cust_id, c.record_id,
       CASE WHEN c.record_id IS NULL THEN 'no_account' WHEN g.line_id IS NULL THEN 'no_line'
            WHEN g.limit_bal = c.limit_bal AND {_SEX_CODE.format('g.sex')} = {_SEX_CODE.format('c.sex')}
             AND g.education = c.education AND g.marriage = c.marriage AND g.age = c.age THEN 'equal'
            ELSE 'different' END AS status,
       CASE WHEN c.record_id IS NOT NULL AND g.line_id IS NOT NULL THEN list_filter([
         CASE WHEN g.limit_bal <> c.limit_bal THEN 'limit_bal' END,
         CASE WHEN {_SEX_CODE.format('g.sex')} <> {_SEX_CODE.format('c.sex')} THEN 'sex' END,
         CASE WHEN g.education <> c.education THEN 'education' END,
         CASE WHEN g.marriage <> c.marriage THEN 'marriage' END,
         CASE WHEN g.age <> c.age THEN 'age' END], lambda x: x IS NOT NULL) END AS differing_fields
FROM good g FULL OUTER JOIN current_accounts c ON c.cust_id = g.cust_id
""",
    ENRICHED_STEPS.rstrip() + "," + FEED_STEPS,
)

# Good lines among the bad ones, once white space and quotes around their fields are gone.
REPAIR_BAD_LINES = (
    "WITH "
    + ENRICHED_STEPS.split("features AS")[0].strip().rstrip(",").replace("kinds AS", "first_kinds AS", 1).replace("FROM kinds", "FROM first_kinds")
    .replace("formatted", "first_formatted").replace("good AS", "first_good AS")
    + """,
repaired AS (
  SELECT line_id, file_name, line_no, array_to_string(list_transform(p[1:25],
           lambda x: regexp_replace(regexp_replace(x, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g'), '^"((?s:.*))"$', '\\1')), ',') AS value
  FROM first_kinds WHERE base = 'kept' AND line_id NOT IN (SELECT line_id FROM first_good)
),
"""
    + ENRICHED_STEPS.split("features AS")[0].strip().rstrip(",").replace("FROM account_lines", "FROM repaired")
    + f"\nSELECT line_id, {', '.join(ACCOUNT_FIELDS)} FROM good"
)

BACKTEST_DEFAULT_MODEL = _with(
    f"""
SELECT month, split, count(*) AS outcomes, CAST(sum(defaulted) AS BIGINT) AS defaults,
       count(*) FILTER (WHERE s1 > s0) AS predicted_defaults,
       count(*) FILTER (WHERE (s1 > s0) = (defaulted = 1)) AS correct,
       count(*) FILTER (WHERE (s1 > s0) = (defaulted = 1)) / count(*) AS accuracy,
       round(avg(1 / (1 + exp(s0 - s1))), 6) AS mean_p_default
FROM (
  SELECT CAST(date_trunc('month', o.recorded_at) AS DATE) AS month, {_SPLIT.replace('cust_id', 'o.cust_id')} AS split, o.defaulted,
         {', '.join(f"(SELECT log_prior + e.sex * t1 + e.education * t2 + e.marriage * t3 + e.age * t4 + e.avg_pay_dur * t5 + e.avg_bill_amt * t6 + e.avg_pay_amt * t7 + e.per_paid * t8 FROM model WHERE label = {c}) AS s{c}" for c in (0, 1))}
  FROM outcomes_then o JOIN snap_enriched e ON e.record_id = o.record_id
)
GROUP BY month, split
""",
    f"""{_NB_STEPS.rstrip()},
valid AS (SELECT DISTINCT * FROM account_feed WHERE {_VALID}),
snap_features AS{_SNAPSHOT_STEPS.rstrip()},
outcomes_then AS ({OUTCOME_SNAPSHOTS})
""",
)

RETRAIN_DEFAULT_MODEL = _with(
    f"""
SELECT month, any_value(n0 + n1) AS train_rows, count(*) AS outcomes, CAST(sum(defaulted) AS BIGINT) AS defaults,
       CASE WHEN any_value(n0 + n1) > 0 THEN count(*) FILTER (WHERE s1 > s0) END AS predicted_defaults,
       CASE WHEN any_value(n0 + n1) > 0 THEN count(*) FILTER (WHERE (s1 > s0) = (defaulted = 1)) END AS correct,
       CASE WHEN any_value(n0 + n1) > 0 THEN count(*) FILTER (WHERE (s1 > s0) = (defaulted = 1)) / count(*) END AS accuracy
FROM (
  SELECT r.month, r.defaulted, m.n0, m.n1,
         {", ".join(f"ln((m.n{c} + 1) / (m.n0 + m.n1 + 2)) + " + " + ".join(f"r.{f} * ln((m.{f}{c} + 1) / ({' + '.join(f'm.{g}{c}' for g in FEATURE_COLUMNS)} + 8))" for f in FEATURE_COLUMNS) + f" AS s{c}" for c in (0, 1))}
  FROM labelled r JOIN known m ON m.month = r.month
)
GROUP BY month
""",
    f"""{FEED_STEPS.rstrip()},
snap_features AS{_SNAPSHOT_STEPS.rstrip()},
outcomes_then AS ({OUTCOME_SNAPSHOTS}),
labelled AS (
  SELECT CAST(date_trunc('month', o.recorded_at) AS DATE) AS month, o.defaulted, {", ".join(f"e.{f}" for f in FEATURE_COLUMNS)}
  FROM outcomes_then o JOIN snap_enriched e ON e.record_id = o.record_id
),
known AS (
  SELECT m.month,
         {", ".join(f"count(*) FILTER (WHERE l.defaulted = {c}) AS n{c}, " + ", ".join(f"coalesce(sum(l.{f}) FILTER (WHERE l.defaulted = {c}), 0) AS {f}{c}" for f in FEATURE_COLUMNS) for c in (0, 1))}
  FROM (SELECT DISTINCT month FROM labelled) m LEFT JOIN labelled l ON l.month < m.month GROUP BY m.month
)
""",
)

_SEX_IS_VALID = _VALID.split(" AND defaulted IN (0, 1) AND ")[1]
_FILLED_FIELDS = ["sex", "education", "marriage", "age"]
_KNOWN = {f: f"CASE WHEN {_SEX_IS_VALID} THEN sex END" if f == "sex" else f for f in _FILLED_FIELDS}


def _nearest(field: str) -> str:
    order = "PARTITION BY cust_id ORDER BY extracted_at, loaded_at, record_id ROWS BETWEEN"
    return (
        f"coalesce(known_{field}, last_value(known_{field} IGNORE NULLS) OVER ({order} UNBOUNDED PRECEDING AND 1 PRECEDING), "
        f"first_value(known_{field} IGNORE NULLS) OVER ({order} 1 FOLLOWING AND UNBOUNDED FOLLOWING))"
    )


RECOVER_FEED_RECORDS = f"""
WITH records AS (SELECT *, {", ".join(f"{known} AS known_{f}" for f, known in _KNOWN.items())} FROM (SELECT DISTINCT * FROM account_feed)),
completed AS (
  SELECT * REPLACE ({", ".join(f"{_nearest(f)} AS {f}" for f in _FILLED_FIELDS)}),
         list_filter([{", ".join(f"CASE WHEN known_{f} IS NULL THEN '{f}' END" for f in _FILLED_FIELDS)}], lambda x: x IS NOT NULL) AS filled
  FROM records WHERE cust_id IS NOT NULL
)
SELECT record_id, cust_id, extracted_at, loaded_at, {", ".join(c for c in ACCOUNT_FIELDS if c != "cust_id")}, filled
FROM completed WHERE len(filled) > 0 AND {_VALID}
"""

# Query name -> reference SQL, for every job whose output SQL can state exactly.
ORACLES = {
    "scan_lines": SCAN_LINES,
    "drop_junk_lines": DROP_JUNK_LINES,
    "ingest_account_lines": INGEST_ACCOUNT_LINES,
    "file_load_summary": FILE_LOAD_SUMMARY,
    "duplicate_customer_lines": DUPLICATE_CUSTOMER_LINES,
    "json_dimensions": JSON_DIMENSIONS,
    "account_features": ACCOUNT_FEATURES,
    "decode_sex": DECODE_SEX,
    "decode_education": DECODE_EDUCATION,
    "decode_marriage": DECODE_MARRIAGE,
    "prepare_enriched_accounts": PREPARE_ENRICHED_ACCOUNTS,
    "unmatched_codes": UNMATCHED_CODES,
    "project_demographics": PROJECT_DEMOGRAPHICS,
    "default_rate_by_sex": DEFAULT_RATE_BY_SEX,
    "default_rate_by_marriage_education": DEFAULT_RATE_BY_MARRIAGE_EDUCATION,
    "default_rate_by_pay_duration": DEFAULT_RATE_BY_PAY_DURATION,
    "default_rate_by_delay_months": DEFAULT_RATE_BY_DELAY_MONTHS,
    "default_rate_by_age_bucket": DEFAULT_RATE_BY_AGE_BUCKET,
    "default_rate_by_percent_paid": DEFAULT_RATE_BY_PERCENT_PAID,
    "default_rate_reports": DEFAULT_RATE_REPORTS,
    "default_rate_by_sex_legacy_codes": DEFAULT_RATE_BY_SEX_LEGACY_CODES,
    "default_rate_by_limit_band": DEFAULT_RATE_BY_LIMIT_BAND,
    "row_counts": ROW_COUNTS,
    "column_means": COLUMN_MEANS,
    "column_stddevs": COLUMN_STDDEVS,
    "preview_rows": PREVIEW_ROWS,
    "classifier_input": CLASSIFIER_INPUT,
    "train_test_split": TRAIN_TEST_SPLIT,
    "naive_bayes_model": NAIVE_BAYES_MODEL,
    "naive_bayes_scores": NAIVE_BAYES_SCORES,
    "classification_accuracy": CLASSIFICATION_ACCURACY,
    "standardize": STANDARDIZE,
    "current_accounts": CURRENT_ACCOUNTS,
    "enrich_current_accounts": ENRICH_CURRENT_ACCOUNTS,
    "current_default_rates": CURRENT_DEFAULT_RATES,
    "payment_delay_transitions": PAYMENT_DELAY_TRANSITIONS,
    "feature_summary": FEATURE_SUMMARY,
    "sex_token_audit": SEX_TOKEN_AUDIT,
    "feed_batch_summary": FEED_BATCH_SUMMARY,
    "late_arrivals": LATE_ARRIVALS,
    "resent_records": RESENT_RECORDS,
    "most_frequent_customers": MOST_FREQUENT_CUSTOMERS,
    "snapshot_history": SNAPSHOT_HISTORY,
    "latest_outcomes": LATEST_OUTCOMES,
    "outcome_corrections": OUTCOME_CORRECTIONS,
    "attach_labels": ATTACH_LABELS,
    "label_coverage": LABEL_COVERAGE,
    "outcome_snapshots": OUTCOME_SNAPSHOTS,
    "monitor_feature_drift": MONITOR_FEATURE_DRIFT,
    "reconcile_exports_with_feed": RECONCILE_EXPORTS_WITH_FEED,
    "repair_bad_lines": REPAIR_BAD_LINES,
    "backtest_default_model": BACKTEST_DEFAULT_MODEL,
    "retrain_default_model": RETRAIN_DEFAULT_MODEL,
    "recover_feed_records": RECOVER_FEED_RECORDS,
}
