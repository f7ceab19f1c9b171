"""The corpus jobs that SQL can state exactly, written as DuckDB SQL.

Each statement reads the raw ``mail_corpus`` table and restates the cleaning
rules with window functions: Python-whitespace strip, placeholder and
null-label filters, and the preferred copy per stripped (text, subject,
sender). Tests run them in DuckDB and compare with the Spark jobs. Jobs that
need the standard address parser (anything with sender_email) have no
statement here.
"""

from __future__ import annotations

# Python's 29 whitespace characters as an RE2 class.
_WS = r"[\t-\r\x1c-\x20\x{85}\p{Z}]"
_NONWS = r"[^\t-\r\x1c-\x20\x{85}\p{Z}]"


def _strip(col: str) -> str:
    return f"regexp_replace(CAST({col} AS VARCHAR), '^{_WS}+|{_WS}+$', '', 'g')"


_STRIPPED = f"""
stripped AS (
  SELECT row_id, {_strip('text')} AS text, {_strip('subject')} AS subject, label,
         {_strip('sender')} AS sender, {_strip('receiver')} AS receiver, date, urls,
         {_strip('dataset_name')} AS dataset_name, split
  FROM mail_corpus
),
flagged AS (
  SELECT *,
         lower(coalesce(text, '')) IN ('', 'null', 'empty', 'nan', 'none') AS placeholder,
         (label IS NULL OR isnan(CAST(label AS DOUBLE))) AS null_label
  FROM stripped
),
usable AS (
  SELECT * FROM flagged WHERE NOT placeholder AND NOT null_label
),
ranked AS (
  SELECT *,
         row_number() OVER (
           PARTITION BY text, subject, sender
           ORDER BY CASE split WHEN 'train' THEN 0 WHEN 'test' THEN 1 ELSE 2 END, row_id
         ) AS copy_rank
  FROM usable
)
"""

COUNT_BY_SOURCE_SQL = f"""
WITH {_STRIPPED}
SELECT dataset_name, count(*) AS n
FROM ranked
WHERE copy_rank = 1 AND dataset_name IS NOT NULL
GROUP BY dataset_name
ORDER BY n DESC, dataset_name
"""

CLEANING_AUDIT_SQL = f"""
WITH {_STRIPPED},
per_split AS (
  SELECT split, count(*) AS rows_in,
         count(*) FILTER (WHERE placeholder) AS dropped_placeholder,
         count(*) FILTER (WHERE NOT placeholder AND null_label) AS dropped_null_label
  FROM flagged GROUP BY split
),
kept AS (
  SELECT split, count(*) AS rows_kept FROM ranked WHERE copy_rank = 1 GROUP BY split
)
SELECT p.split, p.rows_in, p.dropped_placeholder, p.dropped_null_label,
       p.rows_in - p.dropped_placeholder - p.dropped_null_label - coalesce(k.rows_kept, 0) AS dropped_duplicate,
       coalesce(k.rows_kept, 0) AS rows_kept
FROM per_split p LEFT JOIN kept k ON p.split = k.split
"""

DUPLICATE_GROUPS_SQL = f"""
WITH {_STRIPPED}
SELECT max(CASE WHEN copy_rank = 1 THEN row_id END) AS kept_row_id,
       count(*) AS copies,
       count(DISTINCT label) AS n_labels,
       count(DISTINCT split) AS n_splits,
       min(row_id) AS min_row_id,
       max(row_id) AS max_row_id
FROM ranked
GROUP BY text, subject, sender
HAVING count(*) > 1
"""

CROSS_SPLIT_CONFLICTS_SQL = f"""
WITH {_STRIPPED}
SELECT max(CASE WHEN copy_rank = 1 THEN row_id END) AS kept_row_id,
       count(*) FILTER (WHERE split = 'train') AS train_rows,
       count(*) FILTER (WHERE split = 'test') AS test_rows,
       count(*) FILTER (WHERE split = 'train' AND label = 1) AS train_label_1,
       count(*) FILTER (WHERE split = 'test' AND label = 1) AS test_label_1,
       bool_or(label = 0) AND bool_or(label = 1) AS conflicting
FROM ranked
GROUP BY text, subject, sender
HAVING count(*) FILTER (WHERE split = 'train') > 0 AND count(*) FILTER (WHERE split = 'test') > 0
"""

URL_AUDIT_SQL = f"""
WITH {_STRIPPED}
SELECT row_id,
       CAST(urls AS DOUBLE) AS upstream_urls,
       CAST(len(regexp_extract_all(text, '(?i)https?://{_NONWS}+|www\\.{_NONWS}+')) AS BIGINT) AS body_urls,
       CASE WHEN urls IS NULL THEN NULL
            ELSE CAST(urls AS DOUBLE) = len(regexp_extract_all(text, '(?i)https?://{_NONWS}+|www\\.{_NONWS}+')) END AS agrees
FROM ranked
WHERE copy_rank = 1
"""

CORPUS_SQL = {
    "count_by_source": COUNT_BY_SOURCE_SQL,
    "corpus_cleaning_audit": CLEANING_AUDIT_SQL,
    "duplicate_message_groups": DUPLICATE_GROUPS_SQL,
    "cross_split_label_conflicts": CROSS_SPLIT_CONFLICTS_SQL,
    "url_count_audit": URL_AUDIT_SQL,
}

FOLD_AVERAGE_WEIGHTS_SQL = """
WITH w AS (
  SELECT model, fold, feature, any_value(weight) AS weight
  FROM model_weights GROUP BY model, fold, feature
),
k AS (
  SELECT model, count(DISTINCT fold) AS k FROM model_folds GROUP BY model
)
SELECT w.model, w.feature, sum(w.weight) / k.k AS avg_weight, count(DISTINCT w.fold) AS n_folds
FROM w JOIN k ON w.model = k.model
GROUP BY w.model, w.feature, k.k
"""

CLASS_BALANCE_WEIGHTS_SQL = f"""
WITH {_STRIPPED},
train AS (SELECT CAST(label AS INTEGER) AS label FROM ranked WHERE copy_rank = 1 AND split = 'train')
SELECT label, count(*) AS n_label, (SELECT count(*) FROM train) / (2.0 * count(*)) AS weight
FROM train GROUP BY label
"""

CALIBRATION_FOLDS_SQL = f"""
WITH {_STRIPPED},
train AS (SELECT row_id, CAST(label AS INTEGER) AS label FROM ranked WHERE copy_rank = 1 AND split = 'train'),
positioned AS (
  SELECT row_id, label,
         row_number() OVER (ORDER BY label, row_id) - 1 AS pos,
         row_number() OVER (PARTITION BY label ORDER BY row_id) - 1 AS within
  FROM train
),
sizes AS (
  SELECT label,
         count(*) FILTER (WHERE pos % 3 = 0) AS s0,
         count(*) FILTER (WHERE pos % 3 = 1) AS s1
  FROM positioned GROUP BY label
)
SELECT p.row_id, p.label,
       CASE WHEN p.within < s.s0 THEN 0 WHEN p.within < s.s0 + s.s1 THEN 1 ELSE 2 END AS fold
FROM positioned p JOIN sizes s ON p.label = s.label
"""

MODEL_SQL = {
    "fold_average_weights": FOLD_AVERAGE_WEIGHTS_SQL,
    "class_balance_weights": CLASS_BALANCE_WEIGHTS_SQL,
    "assign_calibration_folds": CALIBRATION_FOLDS_SQL,
}
