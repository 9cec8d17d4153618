"""Reference SQL (DuckDB dialect) stating what the review reports return.

Each ``*_SQL`` constant computes one report from the input tables registered
as views under their own names (``ledger_rows``, ``ledger_files``,
``rule_catalogue``, ``review_decisions``, ...). They are an independent
statement of the same rules, used by the tests to check the Spark plans on
small tables; they are not used by the library itself.
"""

from __future__ import annotations

from ledgerlens.schema import (
    CANONICAL_COLUMNS,
    HEADING_ALIASES,
    MISSING_TOKENS,
    OPTIONAL_COLUMNS,
    REQUIRED_COLUMNS,
)

# White space as Python's str.strip() removes it, in RE2 syntax.
_WS = r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _trim(e: str) -> str:
    return f"regexp_replace({e}, '^{_WS}+|{_WS}+$', '', 'g')"


def _missing(e: str) -> str:
    tokens = ", ".join(_q(t) for t in MISSING_TOKENS)
    return f"({e} IS NULL OR regexp_matches({e}, '^{_WS}*$') OR {e} IN ({tokens}))"


def _numeric(e: str) -> str:
    return f"(NOT {_missing(e)} AND regexp_matches({_trim(e)}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$'))"


_DATE_SHAPES = [
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "%d/%m/%Y"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "%d-%m-%Y"),
    (r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$", "%d.%m.%Y"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$", "%d/%m/%y"),
    (r"^[0-9]{1,2} [A-Za-z]{3} [0-9]{4}$", "%d %b %Y"),
    (r"^[0-9]{1,2} [A-Za-z]{3,9} [0-9]{4}$", "%d %B %Y"),
    (r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}$", "%d-%b-%y"),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "%Y/%m/%d"),
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "%Y-%m-%d"),
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}$", "%Y-%m-%d %H:%M"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "%Y-%m-%d %H:%M:%S"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$", "%Y-%m-%dT%H:%M:%S"),
    (r"^[A-Za-z]{3} [0-9]{4}$", "%b %Y"),
    (r"^[0-9]{2}-[0-9]{4}$", "%m-%Y"),
]


def _date(e: str) -> str:
    t = _trim(e)
    alts = ", ".join(
        f"CASE WHEN regexp_matches({t}, {_q(rx)}) THEN try_strptime({t}, {_q(fmt)}) END" for rx, fmt in _DATE_SHAPES
    )
    return (
        f"CASE WHEN {_missing(e)} THEN NULL WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
        f"THEN try_strptime({t}, '%Y-%m-%d') ELSE coalesce({alts}) END::DATE"
    )


_CAND_VALUES = ", ".join(
    f"({_q(f)}, {r}, {_q(c)})"
    for f in CANONICAL_COLUMNS
    for r, c in enumerate([f] + HEADING_ALIASES[f])
)
_REQ = ", ".join(_q(c) for c in REQUIRED_COLUMNS)

_placed = ",\n    ".join(
    f"CASE WHEN list_contains(coalesce(m.fields, []), {_q(c)}) THEN r.{c} ELSE '' END AS {c}" for c in CANONICAL_COLUMNS
)
_flags = ",\n    ".join(
    [f"{_missing(c)} AS m_{c}" for c in CANONICAL_COLUMNS]
    + [
        f"{_numeric('net_amount')} AS net_ok",
        f"{_numeric('vat_amount')} AS vat_ok",
        f"{_numeric('gross_amount')} AS gross_ok",
        f"CASE WHEN {_numeric('net_amount')} THEN try_cast({_trim('net_amount')} AS DECIMAL(38,12)) END AS net_dec",
        f"CASE WHEN {_numeric('vat_amount')} THEN try_cast({_trim('vat_amount')} AS DECIMAL(38,12)) END AS vat_dec",
        f"CASE WHEN {_numeric('gross_amount')} THEN try_cast({_trim('gross_amount')} AS DECIMAL(38,12)) END AS gross_dec",
        f"CASE WHEN {_numeric('net_amount')} THEN try_cast({_trim('net_amount')} AS DOUBLE) END AS net_value",
        f"{_date('date')} AS date_value",
        f"nullif(upper({_trim('vat_code')}), '') AS code",
    ]
)
_has = ",\n    ".join(
    f"coalesce(bool_or(NOT m_{c}), false) AND list_contains(any_value(fields), {_q(c)}) AS en_{c}" for c in OPTIONAL_COLUMNS
)

# Mapping, distinct canonical lines, parsed lines and optional-column profile.
REVIEW_BASE_CTE = f"""
cand(canonical_field, rank, candidate) AS (VALUES {_CAND_VALUES}),
heads AS (
  SELECT dataset_name, pos, heading, replace(lower({_trim('heading')}), ' ', '_') AS norm
  FROM (SELECT dataset_name, generate_subscripts(headings, 1) AS pos, unnest(headings) AS heading FROM ledger_files)
),
best AS (
  SELECT h.dataset_name, c.canonical_field, arg_min(h.heading, c.rank * 100000 + h.pos) AS source_heading,
         min(c.rank) AS rank
  FROM heads h JOIN cand c ON h.norm = c.candidate
  GROUP BY 1, 2
),
fmap AS (
  SELECT dataset_name, list(canonical_field) AS fields, count(*) FILTER (WHERE rank = 0) AS n_exact
  FROM best GROUP BY 1
),
fprof AS (
  SELECT f.dataset_name, f.source_kind, f.period_start, f.period_end, coalesce(m.fields, []) AS fields,
         list_filter([{_REQ}], lambda x: NOT list_contains(coalesce(m.fields, []), x)) AS missing_required,
         CASE WHEN len(list_filter([{_REQ}], lambda x: NOT list_contains(coalesce(m.fields, []), x))) > 0 THEN 'unsupported'
              WHEN coalesce(m.n_exact, 0) = 10 THEN 'canonical' ELSE 'mapped' END AS file_status
  FROM ledger_files f LEFT JOIN fmap m USING (dataset_name)
),
dl AS (SELECT * FROM ledger_rows QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY row_index) = 1),
canon AS (
  SELECT r.line_id, r.dataset_name, r.row_index,
    {_placed},
    r.received_at, coalesce(m.file_status <> 'unsupported', false) AS supported
  FROM dl r LEFT JOIN fprof m USING (dataset_name)
),
p AS (
  SELECT *,
    {_flags}
  FROM canon WHERE supported
),
prof AS (
  SELECT p.dataset_name,
    {_has}
  FROM p JOIN fprof USING (dataset_name) GROUP BY 1
)
"""


def _with(body: str) -> str:
    return "WITH " + REVIEW_BASE_CTE.strip() + ",\n" + body.strip()


def _id(rule: str, fields: list[str]) -> str:
    suffix = "".join("-" + f.upper() for f in fields)
    return f"'ISSUE-{rule}-ROW-' || row_index::VARCHAR || '{suffix}'"


# Findings of each rule, one CTE each, in the shared long layout.
_PRESENCE = [
    ("VR001", "missing_transaction_date", "date", 0, None),
    ("VR004", "missing_net_amount", "net_amount", 3, None),
    ("VR006", "missing_vat_amount", "vat_amount", 4, None),
    ("VR013", "blank_description", "description", 2, None),
    ("VR017", "missing_required_review_field", "invoice_reference", 1, "invoice_reference"),
    ("VR017", "missing_required_review_field", "gross_amount", 6, "gross_amount"),
    ("VR017", "missing_required_review_field", "vat_code", 5, "vat_code"),
    ("VR012", "missing_counterparty_reference", "counterparty_ref", 7, "counterparty_ref"),
    ("VR014", "missing_evidence_reference", "document_reference", 8, "document_reference"),
    ("VR019", "missing_transaction_category_support_field", "category", 9, "category"),
]


def _presence(rules: set[str]) -> str:
    parts = []
    for rule, itype, col, sub, gate in _PRESENCE:
        if rule not in rules:
            continue
        src = "p" if gate is None else f"p JOIN prof USING (dataset_name)"
        cond = f"m_{col}" + ("" if gate is None else f" AND en_{gate}")
        parts.append(
            f"SELECT dataset_name, row_index, '{rule}' AS rule_id, '{itype}' AS issue_type, '{col}' AS field_name, "
            f"{_id(rule, [col])} AS issue_id, 1 AS stage, {sub} AS sub FROM {src} WHERE {cond}"
        )
    return "\nUNION ALL\n".join(parts)


_VAT_RATE = """
vr AS (
  SELECT dataset_name, row_index, abs(net_dec) AS n, abs(vat_dec) AS v, code FROM p
  WHERE net_ok AND vat_ok AND net_dec IS NOT NULL AND vat_dec IS NOT NULL AND abs(net_dec) >= 1
),
vb AS (
  SELECT *, abs(v - 0.20 * n) <= 0.01 * n AS b20, abs(v - 0.05 * n) <= 0.01 * n AS b5, v <= 0.01 * n AS b0 FROM vr
),
vat AS (
  SELECT dataset_name, row_index, 'VR021' AS rule_id,
    CASE WHEN b5 OR b0 THEN 'vat_rate_review_prompt' ELSE 'math_inconsistent' END AS issue_type,
    v::DOUBLE / n::DOUBLE AS observed_rate,
    CASE WHEN b5 THEN '5%' WHEN b0 THEN '0%' END AS matched_rate,
    CASE WHEN b5 OR b0 THEN 'Review required' ELSE 'Non-compliant' END AS status,
    CASE WHEN b5 OR b0 THEN 'Medium' ELSE 'High' END AS risk_level,
    'ISSUE-VR021-ROW-' || row_index::VARCHAR || '-NET_AMOUNT-VAT_AMOUNT' AS issue_id
  FROM vb
  WHERE NOT (b20 OR (coalesce(code IN ('ZR','ZERO','ZERO_RATE','ZERO_RATED','EXEMPT'), false) AND b0)
             OR (coalesce(code IN ('RR','REDUCED','REDUCED_RATE','REDUCED_RATED'), false) AND b5))
)
"""

MISSING_REQUIRED_VALUES_SQL = _with(
    f"f AS ({_presence({'VR001', 'VR004', 'VR006', 'VR013'})})\n"
    "SELECT dataset_name, row_index, rule_id, issue_type, field_name, issue_id FROM f"
)

OPTIONAL_FIELD_PROFILE_SQL = _with(
    "x AS (SELECT dataset_name, fields, "
    + ", ".join(f"coalesce(bool_or(NOT m_{c}), false) AS h_{c}" for c in OPTIONAL_COLUMNS)
    + " FROM fprof LEFT JOIN p USING (dataset_name) WHERE fprof.file_status <> 'unsupported' GROUP BY dataset_name, fields)\n"
    + "\nUNION ALL\n".join(
        f"SELECT dataset_name, '{c}' AS column_name, list_contains(fields, '{c}') AS mapped, "
        f"h_{c} AND list_contains(fields, '{c}') AS has_value, h_{c} AND list_contains(fields, '{c}') AS enabled FROM x"
        for c in OPTIONAL_COLUMNS
    )
)

OPTIONAL_FIELD_MISSING_SQL = _with(
    f"f AS ({_presence({'VR017', 'VR012', 'VR014', 'VR019'})})\n"
    "SELECT dataset_name, row_index, rule_id, issue_type, field_name, issue_id FROM f"
)

INVALID_DATES_SQL = _with(
    "f AS (SELECT dataset_name, row_index, 'VR002' AS rule_id, 'invalid_date_format' AS issue_type, date AS date_text, "
    f"{_id('VR002', ['date'])} AS issue_id FROM p WHERE NOT m_date AND date_value IS NULL)\nSELECT * FROM f"
)

NON_NUMERIC_AMOUNTS_SQL = _with(
    "f AS (SELECT dataset_name, row_index, 'VR005' AS rule_id, 'non_numeric_net_amount' AS issue_type, "
    f"'net_amount' AS field_name, net_amount AS value, {_id('VR005', ['net_amount'])} AS issue_id "
    "FROM p WHERE NOT m_net_amount AND NOT net_ok UNION ALL "
    "SELECT dataset_name, row_index, 'VR007', 'non_numeric_vat_amount', 'vat_amount', vat_amount, "
    f"{_id('VR007', ['vat_amount'])} FROM p WHERE NOT m_vat_amount AND NOT vat_ok)\nSELECT * FROM f"
)

VAT_RATE_CHECK_SQL = _with(_VAT_RATE.strip() + "\nSELECT * FROM vat")

NEGATIVE_NET_SQL = _with(
    "f AS (SELECT dataset_name, row_index, 'VR016' AS rule_id, 'negative_or_unusually_low_net_amount' AS issue_type, "
    f"net_value, {_id('VR016', ['net_amount'])} AS issue_id FROM p WHERE net_ok AND net_dec < 0)\nSELECT * FROM f"
)

ZERO_AMOUNTS_SQL = _with(
    "f AS (SELECT dataset_name, row_index, 'VR018' AS rule_id, 'suspicious_zero_value_amount_combination' AS issue_type, "
    f"{_id('VR018', ['net_amount'])} AS issue_id FROM p WHERE net_ok AND vat_ok AND net_dec = 0 AND vat_dec = 0)\n"
    "SELECT * FROM f"
)

_norm_cells = ", ".join(
    f"CASE WHEN {c} IN ({', '.join(_q(t) for t in ['', *MISSING_TOKENS])}) THEN NULL ELSE {c} END AS k_{c}"
    for c in CANONICAL_COLUMNS
)
_kcols = ", ".join(f"k_{c}" for c in CANONICAL_COLUMNS)

EXACT_DUPLICATES_SQL = _with(
    f"k AS (SELECT dataset_name, row_index, {_norm_cells} FROM p),\n"
    f"g AS (SELECT dataset_name, row_index, count(*) OVER (PARTITION BY dataset_name, {_kcols}) AS group_size FROM k)\n"
    "SELECT dataset_name, row_index, 'VR008' AS rule_id, 'exact_duplicate_row' AS issue_type, group_size, "
    "'ISSUE-VR008-ROW-' || row_index::VARCHAR AS issue_id FROM g WHERE group_size > 1"
)

DUPLICATE_REFERENCES_SQL = _with(
    f"r AS (SELECT dataset_name, row_index, {_trim('invoice_reference')} AS reference FROM p JOIN prof USING (dataset_name) "
    "WHERE en_invoice_reference),\n"
    "c AS (SELECT *, count(*) OVER (PARTITION BY dataset_name, reference) AS occurrences FROM r "
    "WHERE reference IS NOT NULL AND reference <> '')\n"
    "SELECT dataset_name, row_index, 'VR009' AS rule_id, 'duplicate_invoice_reference' AS issue_type, reference, occurrences, "
    f"{_id('VR009', ['invoice_reference'])} AS issue_id FROM c WHERE occurrences >= 2"
)

INCONSISTENT_TOTALS_SQL = _with(
    "f AS (SELECT dataset_name, row_index, 'VR011' AS rule_id, 'inconsistent_totals' AS issue_type, "
    "(gross_dec - (net_dec + vat_dec))::DOUBLE AS difference, "
    f"{_id('VR011', ['gross_amount'])} AS issue_id FROM p JOIN prof USING (dataset_name) "
    "WHERE en_gross_amount AND net_ok AND vat_ok AND gross_ok AND abs(net_dec + vat_dec - gross_dec) > 0.01)\nSELECT * FROM f"
)

SIGN_CONFLICTS_SQL = _with(
    "f AS (SELECT dataset_name, row_index, 'VR020' AS rule_id, 'conflicting_amount_sign_pattern' AS issue_type, "
    f"{_id('VR020', ['gross_amount'])} AS issue_id FROM p JOIN prof USING (dataset_name) "
    "WHERE en_gross_amount AND net_ok AND vat_ok AND gross_ok AND ("
    "(net_dec > 0 AND (vat_dec < 0 OR gross_dec < 0)) OR (net_dec < 0 AND (vat_dec > 0 OR gross_dec > 0)) "
    "OR (vat_dec > 0 AND gross_dec < 0) OR (vat_dec < 0 AND gross_dec > 0)))\nSELECT * FROM f"
)

_FENCES = f"""
nets AS (
  SELECT dataset_name, row_index, net_value, nullif({_trim('counterparty_ref')}, '') AS cp FROM p
  WHERE net_ok AND net_value IS NOT NULL
),
gq AS (
  SELECT dataset_name, count(*) AS valid_count, quantile_cont(net_value, 0.25) AS q1, quantile_cont(net_value, 0.75) AS q3,
         avg(net_value) AS mean, stddev_pop(net_value) AS std_pop
  FROM nets GROUP BY 1
),
gf AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound FROM gq),
cq AS (
  SELECT dataset_name, cp, count(*) AS n, quantile_cont(net_value, 0.25) AS q1, quantile_cont(net_value, 0.75) AS q3
  FROM nets WHERE cp IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 4
),
cf AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM cq),
judged AS (
  SELECT n.dataset_name, n.row_index, n.net_value,
    CASE WHEN c.cp IS NOT NULL THEN c.lo ELSE g.lower_bound END AS lower_bound,
    CASE WHEN c.cp IS NOT NULL THEN c.hi ELSE g.upper_bound END AS upper_bound,
    CASE WHEN c.cp IS NOT NULL THEN 'contextual' ELSE 'global' END AS detection_scope,
    CASE WHEN c.cp IS NOT NULL THEN 'counterparty_ref=' || c.cp END AS context_label
  FROM nets n JOIN gf g USING (dataset_name) LEFT JOIN cf c ON n.dataset_name = c.dataset_name AND n.cp = c.cp
),
scored AS (
  SELECT *, CASE WHEN net_value < lower_bound THEN lower_bound - net_value
                 WHEN net_value > upper_bound THEN net_value - upper_bound ELSE 0 END AS anomaly_score
  FROM judged
),
cands AS (SELECT * FROM scored WHERE anomaly_score > 0),
capped AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.dataset_name ORDER BY anomaly_score DESC, row_index) AS rk,
         least(50, greatest(10, floor(0.02 * g.valid_count)::BIGINT)) AS cap
  FROM cands c JOIN gf g USING (dataset_name)
),
kept AS (SELECT * EXCLUDE (rk, cap) FROM capped WHERE rk <= cap)
"""

IQR_GLOBAL_SQL = _with(
    _FENCES.strip() + "\nSELECT dataset_name, valid_count, q1, q3, lower_bound, upper_bound, mean, std_pop FROM gf"
)

IQR_CONTEXTUAL_SQL = _with(
    _FENCES.strip()
    + "\nSELECT dataset_name, row_index, net_value, lower_bound, upper_bound, anomaly_score, detection_scope, context_label FROM cands"
)

ANOMALY_CAP_SQL = _with(
    _FENCES.strip()
    + "\nSELECT dataset_name, row_index, 'VR015' AS rule_id, 'unusual_net_amount' AS issue_type, "
    "'ISSUE-VR015-ROW-' || row_index::VARCHAR || '-NET_AMOUNT' AS issue_id, net_value, lower_bound, upper_bound, "
    "anomaly_score, detection_scope, CASE WHEN net_value > upper_bound THEN 'High Value' ELSE 'Low Value' END AS value_flag "
    "FROM kept"
)

ZSCORE_OUTLIERS_SQL = _with(
    _FENCES.strip()
    + """,
z AS (
  SELECT n.dataset_name, n.row_index, n.net_value, abs(n.net_value - g.mean) / g.std_pop AS z_score,
         g.mean - 2 * g.std_pop AS lower_bound, g.mean + 2 * g.std_pop AS upper_bound, g.valid_count
  FROM nets n JOIN gf g USING (dataset_name) WHERE g.std_pop > 0
),
zr AS (
  SELECT *, row_number() OVER (PARTITION BY dataset_name ORDER BY z_score DESC, row_index) AS rk,
         least(50, greatest(10, floor(0.02 * valid_count)::BIGINT)) AS cap
  FROM z WHERE z_score > 2.0
)
SELECT dataset_name, row_index, net_value, z_score, lower_bound, upper_bound FROM zr WHERE rk <= cap
"""
)

# Every finding of the review run, in one long table.
_ALL_FINDINGS = (
    _FENCES.strip()
    + ",\n"
    + _VAT_RATE.strip()
    + f""",
pres AS ({_presence({r[0] for r in _PRESENCE})}),
dupk AS (SELECT dataset_name, row_index, {_norm_cells} FROM p),
dup AS (SELECT dataset_name, row_index, count(*) OVER (PARTITION BY dataset_name, {_kcols}) AS g FROM dupk),
refs AS (
  SELECT dataset_name, row_index, {_trim('invoice_reference')} AS reference FROM p JOIN prof USING (dataset_name)
  WHERE en_invoice_reference
),
refc AS (
  SELECT *, count(*) OVER (PARTITION BY dataset_name, reference) AS occ FROM refs WHERE reference IS NOT NULL AND reference <> ''
),
allf AS (
  SELECT dataset_name, issue_id, rule_id, issue_type, row_index, stage, sub, field_name, NULL::VARCHAR AS status,
         NULL::VARCHAR AS risk_level FROM pres
  UNION ALL SELECT dataset_name, 'ISSUE-VR008-ROW-' || row_index::VARCHAR, 'VR008', 'exact_duplicate_row', row_index, 2, 0, NULL, NULL, NULL
    FROM dup WHERE g > 1
  UNION ALL SELECT dataset_name, {_id('VR002', ['date'])}, 'VR002', 'invalid_date_format', row_index, 3, 0, 'date', NULL, NULL
    FROM p WHERE NOT m_date AND date_value IS NULL
  UNION ALL SELECT dataset_name, {_id('VR005', ['net_amount'])}, 'VR005', 'non_numeric_net_amount', row_index, 4, 0, 'net_amount', NULL, NULL
    FROM p WHERE NOT m_net_amount AND NOT net_ok
  UNION ALL SELECT dataset_name, {_id('VR007', ['vat_amount'])}, 'VR007', 'non_numeric_vat_amount', row_index, 5, 0, 'vat_amount', NULL, NULL
    FROM p WHERE NOT m_vat_amount AND NOT vat_ok
  UNION ALL SELECT dataset_name, issue_id, 'VR021', issue_type, row_index, 6, 0, 'net_amount', status, risk_level FROM vat
  UNION ALL SELECT dataset_name, {_id('VR016', ['net_amount'])}, 'VR016', 'negative_or_unusually_low_net_amount', row_index, 7, 0, 'net_amount', NULL, NULL
    FROM p WHERE net_ok AND net_dec < 0
  UNION ALL SELECT dataset_name, {_id('VR018', ['net_amount'])}, 'VR018', 'suspicious_zero_value_amount_combination', row_index, 8, 0, 'net_amount', NULL, NULL
    FROM p WHERE net_ok AND vat_ok AND net_dec = 0 AND vat_dec = 0
  UNION ALL SELECT dataset_name, {_id('VR009', ['invoice_reference'])}, 'VR009', 'duplicate_invoice_reference', row_index, 9, 0, 'invoice_reference', NULL, NULL
    FROM refc WHERE occ >= 2
  UNION ALL SELECT dataset_name, {_id('VR011', ['gross_amount'])}, 'VR011', 'inconsistent_totals', row_index, 10, 0, 'gross_amount', NULL, NULL
    FROM p JOIN prof USING (dataset_name)
    WHERE en_gross_amount AND net_ok AND vat_ok AND gross_ok AND abs(net_dec + vat_dec - gross_dec) > 0.01
  UNION ALL SELECT dataset_name, {_id('VR020', ['gross_amount'])}, 'VR020', 'conflicting_amount_sign_pattern', row_index, 11, 0, 'gross_amount', NULL, NULL
    FROM p JOIN prof USING (dataset_name)
    WHERE en_gross_amount AND net_ok AND vat_ok AND gross_ok AND (
      (net_dec > 0 AND (vat_dec < 0 OR gross_dec < 0)) OR (net_dec < 0 AND (vat_dec > 0 OR gross_dec > 0))
      OR (vat_dec > 0 AND gross_dec < 0) OR (vat_dec < 0 AND gross_dec > 0))
  UNION ALL SELECT dataset_name, 'ISSUE-VR015-ROW-' || row_index::VARCHAR || '-NET_AMOUNT', 'VR015', 'unusual_net_amount', row_index, 12, 0, 'net_amount', NULL, NULL
    FROM kept
),
findings AS (
  SELECT a.dataset_name, a.issue_id, a.rule_id, a.issue_type,
         CASE WHEN a.row_index >= 0 THEN 'ROW-' || a.row_index::VARCHAR ELSE 'DATASET' END AS record_id,
         a.row_index, coalesce(a.status, c.status) AS status, coalesce(a.risk_level, c.risk_level) AS risk_level,
         a.stage, a.sub, a.field_name
  FROM allf a LEFT JOIN rule_catalogue c USING (rule_id)
)"""
)

REVIEW_RUN_FINDINGS_SQL = _with(
    _ALL_FINDINGS + "\nSELECT dataset_name, issue_id, rule_id, issue_type, record_id, row_index, status, risk_level FROM findings"
)

ISSUES_BY_RULE_SQL = _with(
    _ALL_FINDINGS
    + "\nSELECT dataset_name, rule_id, issue_type, count(*) AS finding_count, "
    "count(*) FILTER (WHERE risk_level = 'High') AS high_risk_count FROM findings GROUP BY 1, 2, 3"
)

RUN_STATUS_SQL = _with(
    _ALL_FINDINGS
    + """,
lc AS (SELECT dataset_name, count(*) AS line_count FROM canon GROUP BY 1),
fc AS (SELECT dataset_name, count(*) AS finding_count FROM findings GROUP BY 1)
SELECT f.dataset_name, coalesce(lc.line_count, 0) AS line_count, coalesce(fc.finding_count, 0) AS finding_count,
  CASE WHEN f.file_status = 'unsupported' THEN 'unsupported_input'
       WHEN coalesce(fc.finding_count, 0) > 0 THEN 'stopped_after_reporting' ELSE 'completed' END AS status,
  CASE WHEN f.file_status = 'unsupported' THEN 'unsupported_input'
       WHEN coalesce(fc.finding_count, 0) > 0 THEN 'review_required' END AS stop_reason
FROM fprof f LEFT JOIN lc USING (dataset_name) LEFT JOIN fc USING (dataset_name)
"""
)

INPUT_DIAGNOSTICS_SQL = _with(
    """grid AS (SELECT dataset_name, canonical_field FROM ledger_files, (SELECT DISTINCT canonical_field FROM cand))
SELECT g.dataset_name, g.canonical_field, b.source_heading,
  CASE WHEN b.rank IS NULL THEN 'missing' WHEN b.rank = 0 THEN 'exact' ELSE 'alias' END AS mapping_type,
  g.canonical_field IN (""" + _REQ + """) AS required, f.file_status
FROM grid g LEFT JOIN best b USING (dataset_name, canonical_field) JOIN fprof f USING (dataset_name)"""
)

UNSUPPORTED_INPUT_GATE_SQL = _with(
    "x AS (SELECT * FROM fprof WHERE file_status = 'unsupported')\n"
    "SELECT dataset_name, missing_required, 'unsupported_input' AS run_status, 'unsupported_input' AS stop_reason FROM x"
)

LEDGER_INGEST_SQL = _with(
    "x AS (SELECT * FROM canon)\nSELECT line_id, dataset_name, row_index, "
    + ", ".join(CANONICAL_COLUMNS)
    + ", received_at FROM x"
)


# -- reviewer workflow and summaries ---------------------------------------------------------

_KNOWN_DECISIONS = "'pending','confirmed_issue','corrected','accepted_with_note','false_positive','excluded_from_review_set','escalated'"

_DECISIONS_CTE = f"""
dk AS (
  SELECT decision_seq, dataset_name, coalesce(issue_id, finding_id) AS issue_id,
    CASE WHEN lower({_trim('decision')}) IN ({_KNOWN_DECISIONS}) THEN lower({_trim('decision')}) ELSE 'pending' END AS decision,
    coalesce({_trim('note')}, '') AS note, coalesce({_trim('evidence_checked')}, '') AS evidence_checked, saved_at
  FROM review_decisions
),
latest AS (
  SELECT * FROM dk WHERE issue_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY dataset_name, issue_id ORDER BY decision_seq DESC) = 1
),
queue AS (
  SELECT f.*, coalesce(l.decision, 'pending') AS decision, coalesce(l.note, '') AS note,
         coalesce(l.evidence_checked, '') AS evidence_checked
  FROM findings f LEFT JOIN latest l USING (dataset_name, issue_id)
),
qs AS (
  SELECT *,
    CASE decision WHEN 'pending' THEN 'open' WHEN 'confirmed_issue' THEN 'in_review' WHEN 'corrected' THEN 'corrected'
      WHEN 'accepted_with_note' THEN 'accepted_with_note' WHEN 'false_positive' THEN 'false_positive'
      WHEN 'excluded_from_review_set' THEN 'excluded' WHEN 'escalated' THEN 'escalated' END AS review_state,
    CASE decision WHEN 'pending' THEN 'open' WHEN 'confirmed_issue' THEN 'reviewed' WHEN 'corrected' THEN 'corrected'
      WHEN 'accepted_with_note' THEN 'accepted' WHEN 'false_positive' THEN 'accepted'
      WHEN 'excluded_from_review_set' THEN 'excluded' WHEN 'escalated' THEN 'escalated' END AS final_record_status
  FROM queue
),
hist AS (
  SELECT d.*, lag(struct_pack(d.decision, d.note, d.evidence_checked))
    OVER (PARTITION BY d.dataset_name, d.issue_id ORDER BY d.decision_seq) AS prev
  FROM dk d JOIN (SELECT DISTINCT dataset_name, issue_id FROM findings) k USING (dataset_name, issue_id)
),
history AS (
  SELECT * FROM hist
  WHERE struct_pack(decision, note, evidence_checked) IS DISTINCT FROM
        coalesce(prev, struct_pack(decision := 'pending', note := '', evidence_checked := ''))
),
supported AS (SELECT dataset_name FROM fprof WHERE file_status <> 'unsupported'),
recs AS (SELECT dataset_name, count(*) AS total_records FROM canon GROUP BY 1)
"""


def _wf(body: str) -> str:
    return _with(_ALL_FINDINGS + ",\n" + _DECISIONS_CTE.strip() + "\n" + body.strip())


REVIEW_QUEUE_SQL = _wf(
    """SELECT dataset_name, issue_id, rule_id, risk_level, row_index, decision, note, evidence_checked, review_state,
       final_record_status, decision = 'escalated' AS needs_escalation, decision = 'corrected' AS correction_made FROM qs"""
)

DECISION_LOG_PERSIST_SQL = _wf(
    """SELECT dataset_name, issue_id, decision_seq, decision, note, evidence_checked,
  CASE decision WHEN 'pending' THEN 'open' WHEN 'confirmed_issue' THEN 'reviewed' WHEN 'corrected' THEN 'corrected'
    WHEN 'accepted_with_note' THEN 'accepted' WHEN 'false_positive' THEN 'accepted'
    WHEN 'excluded_from_review_set' THEN 'excluded' WHEN 'escalated' THEN 'escalated' END AS final_record_status,
  decision = 'escalated' AS needs_escalation, decision = 'corrected' AS correction_made, saved_at
FROM history"""
)

DECISION_SAVE_GATE_SQL = _wf(
    f""", g AS (
  SELECT r.decision_seq, r.dataset_name, coalesce(r.issue_id, r.finding_id) AS issue_id,
    CASE WHEN coalesce(r.decision, '') = '' THEN 'pending' ELSE lower({_trim('r.decision')}) END AS decision, r.note, r.evidence_checked,
    k.issue_id IS NOT NULL AS known
  FROM review_decisions r LEFT JOIN (SELECT DISTINCT dataset_name, issue_id FROM findings) k
    ON r.dataset_name = k.dataset_name AND coalesce(r.issue_id, r.finding_id) = k.issue_id
),
gr AS (
  SELECT *, CASE WHEN NOT known THEN 'unknown_issue'
    WHEN decision <> 'pending' AND (evidence_checked IS NULL OR {_trim('evidence_checked')} = '') THEN 'missing_evidence'
    WHEN decision <> 'pending' AND (note IS NULL OR {_trim('note')} = '') THEN 'missing_note' END AS reject_reason
  FROM g
)
SELECT decision_seq, dataset_name, issue_id, decision, reject_reason IS NULL AS accepted, reject_reason FROM gr"""
)

REVIEW_SUMMARY_SQL = _wf(
    """, q AS (
  SELECT dataset_name, count(*) AS total_issues, count(DISTINCT record_id) AS with_issues,
    count(*) FILTER (WHERE review_state IN ('open','in_review','escalated')) AS unresolved,
    count(*) FILTER (WHERE review_state IN ('open','in_review','escalated') AND risk_level = 'High') AS high_open,
    count(*) FILTER (WHERE review_state = 'escalated') AS escalated
  FROM qs GROUP BY 1
),
d AS (
  SELECT dataset_name, count(*) FILTER (WHERE decision = 'corrected') AS corrected,
    count(*) FILTER (WHERE decision = 'false_positive') AS false_positive,
    count(*) FILTER (WHERE decision = 'accepted_with_note') AS accepted_with_note,
    count(*) FILTER (WHERE decision = 'excluded_from_review_set') AS excluded
  FROM dk GROUP BY 1
)
SELECT s.dataset_name, coalesce(r.total_records, 0) AS total_records, coalesce(q.total_issues, 0) AS total_issues,
  coalesce(q.with_issues, 0) AS records_with_issues,
  greatest(coalesce(r.total_records, 0) - coalesce(q.with_issues, 0), 0) AS records_without_issues,
  coalesce(q.unresolved, 0) AS unresolved_issues, coalesce(q.high_open, 0) AS high_risk_open,
  coalesce(q.escalated, 0) AS escalated_issues, coalesce(d.corrected, 0) AS corrected,
  coalesce(d.false_positive, 0) AS false_positive, coalesce(d.accepted_with_note, 0) AS accepted_with_note,
  coalesce(d.excluded, 0) AS excluded,
  CASE WHEN coalesce(q.total_issues, 0) = 0 THEN 0.0
       ELSE round_even((q.total_issues - q.unresolved) * 100.0 / q.total_issues, 1) END AS completion_rate,
  coalesce(q.unresolved, 0) = 0 AND coalesce(q.high_open, 0) = 0 AS is_review_complete
FROM supported s LEFT JOIN recs r USING (dataset_name) LEFT JOIN q USING (dataset_name) LEFT JOIN d USING (dataset_name)"""
)

TOP_ISSUE_TYPES_SQL = _wf(
    """, t AS (
  SELECT dataset_name, issue_type, count(*) AS finding_count, min((stage, row_index, sub)) AS first_seen
  FROM findings GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset_name ORDER BY finding_count DESC, first_seen) AS rank FROM t)
SELECT dataset_name, rank::INTEGER AS rank, 'finding_type_' || rank AS metric, issue_type, finding_count FROM r WHERE rank <= 5"""
)

TOP_FIELDS_SQL = _wf(
    """, fl AS (
  SELECT dataset_name, field_name, (stage, row_index, sub, 0) AS seen FROM findings WHERE field_name IS NOT NULL
  UNION ALL SELECT dataset_name, 'vat_amount', (stage, row_index, sub, 1) FROM findings WHERE rule_id = 'VR021'
),
t AS (SELECT dataset_name, field_name, count(*) AS finding_count, min(seen) AS first_seen FROM fl GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset_name ORDER BY finding_count DESC, first_seen) AS rank FROM t)
SELECT dataset_name, rank::INTEGER AS rank, 'field_to_check_' || rank AS metric, field_name, finding_count FROM r WHERE rank <= 3"""
)

PRIORITY_ITEMS_SQL = _wf(
    """, r AS (
  SELECT *, row_number() OVER (PARTITION BY dataset_name ORDER BY
    CASE risk_level WHEN 'High' THEN 0 WHEN 'Medium' THEN 1 WHEN 'Low' THEN 2 ELSE 3 END, row_index, stage, row_index, sub) AS rank
  FROM qs WHERE decision = 'pending'
)
SELECT dataset_name, rank::INTEGER AS rank, 'priority_item_' || rank AS metric, issue_id, risk_level, row_index FROM r WHERE rank <= 3"""
)

_QUEUE_ORDER = """, qo AS (
  SELECT *, row_number() OVER (PARTITION BY dataset_name ORDER BY
    CASE decision WHEN 'pending' THEN 0 WHEN 'escalated' THEN 1 WHEN 'confirmed_issue' THEN 2 WHEN 'corrected' THEN 3
      WHEN 'accepted_with_note' THEN 4 WHEN 'false_positive' THEN 5 WHEN 'excluded_from_review_set' THEN 6 ELSE 99 END,
    CASE risk_level WHEN 'High' THEN 0 WHEN 'Medium' THEN 1 WHEN 'Low' THEN 2 ELSE 3 END,
    CASE status WHEN 'Non-compliant' THEN 0 WHEN 'Potentially non-compliant' THEN 1 WHEN 'Review required' THEN 2 ELSE 99 END,
    CASE WHEN issue_type IN ('non_numeric_net_amount','non_numeric_vat_amount') THEN 0
      WHEN issue_type = 'invalid_date_format' THEN 1
      WHEN issue_type IN ('missing_transaction_date','missing_net_amount','missing_vat_amount') THEN 2
      WHEN issue_type IN ('inconsistent_totals','conflicting_amount_sign_pattern') THEN 3
      WHEN issue_type IN ('exact_duplicate_row','duplicate_invoice_reference') THEN 4
      WHEN issue_type IN ('missing_required_review_field','missing_column') THEN 5
      WHEN issue_type IN ('missing_counterparty_reference','missing_evidence_reference','missing_transaction_category_support_field') THEN 6
      WHEN issue_type = 'blank_description' THEN 7
      WHEN issue_type IN ('unusual_net_amount','negative_or_unusually_low_net_amount','suspicious_zero_value_amount_combination') THEN 8
      ELSE 99 END,
    row_index, issue_id) AS queue_position
  FROM qs
)"""

QUEUE_ORDER_SQL = _wf(
    _QUEUE_ORDER + "\nSELECT dataset_name, queue_position, issue_id, decision, risk_level, status, issue_type, row_index FROM qo"
)

DASHBOARD_KPIS_SQL = _wf(
    """, k AS (
  SELECT dataset_name, count(*) AS findings, count(*) FILTER (WHERE decision = 'pending') AS pending,
    count(*) FILTER (WHERE decision <> 'pending') AS reviewed,
    count(*) FILTER (WHERE issue_type = 'exact_duplicate_row') AS duplicate_rows,
    count(*) FILTER (WHERE issue_type IN ('unusual_net_amount','negative_or_unusually_low_net_amount',
      'suspicious_zero_value_amount_combination')) AS review_signals
  FROM qs GROUP BY 1
)
SELECT s.dataset_name, coalesce(r.total_records, 0) AS rows_loaded, coalesce(k.findings, 0) AS findings,
  coalesce(k.pending, 0) AS pending, coalesce(k.reviewed, 0) AS reviewed, coalesce(k.duplicate_rows, 0) AS duplicate_rows,
  coalesce(k.review_signals, 0) AS review_signals
FROM supported s LEFT JOIN recs r USING (dataset_name) LEFT JOIN k USING (dataset_name)"""
)

QUEUE_KPIS_SQL = _wf(
    """, k AS (
  SELECT dataset_name, count(*) AS issues, count(*) FILTER (WHERE decision = 'pending') AS pending,
    count(*) FILTER (WHERE decision = 'corrected') AS corrected,
    count(*) FILTER (WHERE decision = 'accepted_with_note') AS accepted,
    count(*) FILTER (WHERE decision = 'escalated') AS escalated,
    count(*) FILTER (WHERE risk_level = 'High' AND decision = 'pending') AS open_high_risk
  FROM qs GROUP BY 1
),
ls AS (SELECT dataset_name, arg_max(saved_at, decision_seq) AS last_saved_at FROM history GROUP BY 1)
SELECT s.dataset_name, coalesce(k.issues, 0) AS issues, coalesce(k.pending, 0) AS pending,
  coalesce(k.corrected, 0) AS corrected, coalesce(k.accepted, 0) AS accepted, coalesce(k.escalated, 0) AS escalated,
  coalesce(k.open_high_risk, 0) AS open_high_risk, ls.last_saved_at
FROM supported s LEFT JOIN k USING (dataset_name) LEFT JOIN ls USING (dataset_name)"""
)

REVIEW_STATUS_BUCKETS_SQL = _wf(
    """, b(bucket, bucket_order, decision) AS (VALUES ('Pending', 1, 'pending'), ('Confirmed issue', 2, 'confirmed_issue'),
  ('Corrected', 3, 'corrected'), ('Accepted with note', 4, 'accepted_with_note'), ('False positive', 5, 'false_positive'),
  ('Escalated', 6, 'escalated')),
c AS (SELECT dataset_name, decision, count(*) AS n FROM qs GROUP BY 1, 2)
SELECT s.dataset_name, b.bucket, b.bucket_order, coalesce(c.n, 0) AS item_count
FROM supported s CROSS JOIN b LEFT JOIN c ON c.dataset_name = s.dataset_name AND c.decision = b.decision"""
)

DECISION_COUNTS_SQL = _wf(
    """SELECT dataset_name, decision,
  CASE decision WHEN 'pending' THEN 'Pending' WHEN 'confirmed_issue' THEN 'Confirmed issue' WHEN 'corrected' THEN 'Corrected'
    WHEN 'accepted_with_note' THEN 'Accepted with note' WHEN 'false_positive' THEN 'False positive'
    WHEN 'excluded_from_review_set' THEN 'Excluded from review set' WHEN 'escalated' THEN 'Escalated' END AS label,
  count(*) AS decision_count
FROM dk GROUP BY 1, 2"""
)

_PIVOT_TYPES = [
    "missing_transaction_date", "invalid_date_format", "missing_net_amount", "non_numeric_net_amount",
    "missing_vat_amount", "non_numeric_vat_amount", "exact_duplicate_row", "duplicate_invoice_reference",
    "inconsistent_totals", "missing_counterparty_reference", "blank_description", "missing_evidence_reference",
    "unusual_net_amount", "negative_or_unusually_low_net_amount", "missing_required_review_field",
    "suspicious_zero_value_amount_combination", "missing_transaction_category_support_field",
    "conflicting_amount_sign_pattern", "missing_column",
]

DATASET_ISSUE_PIVOT_SQL = _wf(
    ", c AS (SELECT dataset_name, count(*) AS total_issues, "
    + ", ".join(f"count(*) FILTER (WHERE issue_type = '{t}') AS {t}" for t in _PIVOT_TYPES)
    + " FROM findings GROUP BY 1)\nSELECT s.dataset_name, coalesce(r.total_records, 0) AS rows, coalesce(c.total_issues, 0) AS total_issues, "
    + ", ".join(f"coalesce(c.{t}, 0) AS {t}" for t in _PIVOT_TYPES)
    + " FROM supported s LEFT JOIN recs r USING (dataset_name) LEFT JOIN c USING (dataset_name)"
)

MONTHLY_RULE_TREND_SQL = _wf(
    """, m AS (
  SELECT f.dataset_name, f.rule_id, coalesce(strftime(p.date_value, '%Y-%m'), 'unknown') AS month
  FROM findings f JOIN p ON f.dataset_name = p.dataset_name AND f.row_index = p.row_index WHERE f.row_index >= 0
)
SELECT month, rule_id, count(*) AS finding_count, count(DISTINCT dataset_name) AS dataset_count FROM m GROUP BY 1, 2"""
)

SOURCE_KIND_QUALITY_SQL = _wf(
    """, l AS (SELECT dataset_name, count(*) AS lines FROM canon WHERE supported GROUP BY 1),
fc AS (SELECT dataset_name, count(*) AS findings FROM findings WHERE rule_id <> 'VR901' GROUP BY 1),
k AS (
  SELECT f.source_kind, count(*) AS files, count(*) FILTER (WHERE f.file_status = 'unsupported') AS unsupported_files,
    coalesce(sum(l.lines), 0) AS lines, coalesce(sum(fc.findings), 0) AS findings
  FROM fprof f LEFT JOIN l USING (dataset_name) LEFT JOIN fc USING (dataset_name) GROUP BY 1
)
SELECT source_kind, files, unsupported_files, lines::BIGINT AS lines, findings::BIGINT AS findings,
  CASE WHEN lines > 0 THEN findings * 1000.0 / lines END AS findings_per_1000 FROM k"""
)

LATE_LINE_REPORT_SQL = _with(
    """m AS (
  SELECT dataset_name, received_at AS med FROM (
    SELECT dataset_name, received_at, row_number() OVER (PARTITION BY dataset_name ORDER BY received_at) - 1 AS pos,
           count(*) OVER (PARTITION BY dataset_name) AS n FROM canon)
  WHERE pos = (n - 1) // 2
)
SELECT c.line_id, c.dataset_name, c.row_index, c.received_at,
  (epoch_us(c.received_at) - epoch_us(m.med)) / 3600000000.0 AS delay_hours
FROM canon c JOIN m USING (dataset_name)
WHERE (epoch_us(c.received_at) - epoch_us(m.med)) / 3600000000.0 > 24"""
)

COUNTERPARTY_RISK_ROLLUP_SQL = _wf(
    f""", fl AS (
  SELECT dataset_name, row_index, count(*) AS n, count(*) FILTER (WHERE risk_level = 'High') AS hi
  FROM findings WHERE row_index >= 0 GROUP BY 1, 2
),
cl AS (
  SELECT c.dataset_name, c.row_index, {_trim('c.counterparty_ref')} AS cp, fl.n, fl.hi
  FROM canon c LEFT JOIN fl USING (dataset_name, row_index)
  WHERE c.supported AND NOT {_missing('c.counterparty_ref')}
),
agg AS (
  SELECT cp AS counterparty_ref, count(*) AS line_count, count(DISTINCT dataset_name) AS dataset_count,
    coalesce(sum(n), 0)::BIGINT AS finding_count, coalesce(sum(hi), 0)::BIGINT AS high_risk_findings,
    count(n) AS flagged_lines
  FROM cl GROUP BY 1
)
SELECT counterparty_ref, line_count, dataset_count, finding_count, high_risk_findings, flagged_lines,
  flagged_lines / line_count AS flag_rate FROM agg WHERE finding_count > 0"""
)

DATE_OUTSIDE_PERIOD_SQL = _with(
    """d AS (
  SELECT p.dataset_name, p.row_index, p.date_value AS transaction_date,
    CASE WHEN p.date_value < f.period_start THEN date_diff('day', p.date_value, f.period_start)
         WHEN p.date_value > f.period_end THEN date_diff('day', f.period_end, p.date_value) END AS days_outside
  FROM p JOIN fprof f USING (dataset_name)
  WHERE f.period_start IS NOT NULL AND f.period_end IS NOT NULL AND p.date_value IS NOT NULL
)
SELECT dataset_name, row_index, 'VR003' AS rule_id, 'date_outside_period' AS issue_type, transaction_date,
  days_outside::INTEGER AS days_outside, 'ISSUE-VR003-ROW-' || row_index::VARCHAR || '-DATE' AS issue_id
FROM d WHERE days_outside IS NOT NULL"""
)

NEAR_DUPLICATES_SQL = _with(
    f"""k AS (
  SELECT dataset_name, row_index, {_trim('date')} AS d, {_trim('counterparty_ref')} AS cp, {_trim('description')} AS ds, net_dec AS v
  FROM p WHERE NOT m_date AND NOT m_counterparty_ref AND net_ok AND net_dec IS NOT NULL
)
SELECT a.dataset_name, a.row_index AS row_index_a, b.row_index AS row_index_b, 'VR010' AS rule_id,
  abs(a.v - b.v)::DOUBLE AS net_difference
FROM k a JOIN k b ON a.dataset_name = b.dataset_name AND a.d = b.d AND a.cp = b.cp AND a.ds = b.ds
  AND a.row_index < b.row_index
WHERE abs(a.v - b.v) > 0 AND abs(a.v - b.v) <= 0.01"""
)

# -- scoring ---------------------------------------------------------------------------------

_TESTBED = """, tb AS (SELECT dataset_name FROM fprof WHERE source_kind = 'testbed'),
inj AS (SELECT DISTINCT dataset_name, row_index FROM fault_log WHERE dataset_name IN (SELECT dataset_name FROM tb)),
flg AS (SELECT DISTINCT dataset_name, row_index FROM findings WHERE dataset_name IN (SELECT dataset_name FROM tb))"""

DETECTION_QUALITY_SQL = _with(
    _ALL_FINDINGS
    + _TESTBED
    + """,
per AS (
  SELECT t.dataset_name,
    (SELECT count(*) FROM inj i JOIN flg f USING (dataset_name, row_index) WHERE i.dataset_name = t.dataset_name) AS tp,
    (SELECT count(*) FROM flg f WHERE f.dataset_name = t.dataset_name
       AND NOT EXISTS (SELECT 1 FROM inj i WHERE i.dataset_name = f.dataset_name AND i.row_index = f.row_index)) AS fp,
    (SELECT count(*) FROM inj i WHERE i.dataset_name = t.dataset_name
       AND NOT EXISTS (SELECT 1 FROM flg f WHERE i.dataset_name = f.dataset_name AND i.row_index = f.row_index)) AS fn
  FROM tb t
),
allr AS (SELECT * FROM per UNION ALL SELECT 'ALL', sum(tp)::BIGINT, sum(fp)::BIGINT, sum(fn)::BIGINT FROM per)
SELECT dataset_name, tp, fp, fn,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall
FROM allr"""
)

RECALL_BY_FAULT_TYPE_SQL = _with(
    _ALL_FINDINGS
    + _TESTBED
    + f""",
typed AS (
  SELECT DISTINCT dataset_name, row_index,
    CASE WHEN poison_type IS NULL OR {_trim('poison_type')} = '' THEN 'UNKNOWN' ELSE {_trim('poison_type')} END AS poison_type
  FROM fault_log WHERE dataset_name IN (SELECT dataset_name FROM tb)
),
agg AS (
  SELECT t.poison_type, count(*) AS injected_rows, count(f.row_index) AS detected_rows
  FROM typed t LEFT JOIN flg f USING (dataset_name, row_index) GROUP BY 1
),
r AS (SELECT *, injected_rows - detected_rows AS missed_rows,
  CASE WHEN injected_rows > 0 THEN detected_rows / injected_rows ELSE 0.0 END AS recall FROM agg)
SELECT poison_type, injected_rows, detected_rows, missed_rows, recall,
  row_number() OVER (ORDER BY recall, missed_rows DESC, poison_type)::INTEGER AS sort_order FROM r"""
)

FAULT_COUNTS_BY_TYPE_SQL = f"""
SELECT CASE WHEN poison_type IS NULL OR {_trim('poison_type')} = '' THEN 'UNKNOWN' ELSE {_trim('poison_type')} END AS poison_type,
  source_type, count(*) AS fault_count, count(DISTINCT (dataset_name, row_index)) AS distinct_rows
FROM fault_log GROUP BY 1, 2
"""

ASSERTION_EVAL_SQL = _with(
    _ALL_FINDINGS
    + """, cs AS (SELECT dataset_name FROM fprof WHERE source_kind = 'case'),
act AS (
  SELECT dataset_name, row_index, rule_id, count(*) AS n, min(issue_id) AS first_id, any_value(issue_type) AS t,
    any_value(status) AS s, any_value(risk_level) AS r
  FROM findings WHERE dataset_name IN (SELECT dataset_name FROM cs) GROUP BY 1, 2, 3
),
ex AS (SELECT * FROM expected_findings WHERE dataset_name IN (SELECT dataset_name FROM cs)),
er AS (
  SELECT e.dataset_name, e.assertion_id, e.row_index, e.rule_id,
    CASE WHEN a.n IS NULL THEN 'missing_expected_issue' WHEN a.n > 1 THEN 'duplicate_actual_issue'
         WHEN a.t = e.issue_type AND a.s = e.expected_status AND a.r = e.expected_risk THEN 'pass'
         ELSE 'field_mismatch' END AS result_kind,
    a.first_id AS actual_issue_id
  FROM ex e LEFT JOIN act a USING (dataset_name, row_index, rule_id)
),
ur AS (
  SELECT a.dataset_name, NULL::BIGINT AS assertion_id, a.row_index, a.rule_id, 'unexpected_actual_issue' AS result_kind,
    a.first_id AS actual_issue_id
  FROM act a
  WHERE NOT (a.n = 1 AND EXISTS (SELECT 1 FROM ex e WHERE e.dataset_name = a.dataset_name AND e.row_index = a.row_index
                                  AND e.rule_id = a.rule_id))
)
SELECT dataset_name, assertion_id, row_index, rule_id, result_kind, actual_issue_id, result_kind = 'pass' AS passed
FROM (SELECT * FROM er UNION ALL SELECT * FROM ur)"""
)

# -- realistic ledger and published spend ---------------------------------------------------------

_RETAIL = f"""
c AS (
  SELECT *, lower({_trim('country')}) AS cc, lower(coalesce({_trim('description')}, '')) AS dd FROM retail_lines
),
cls AS (
  SELECT *,
    CASE WHEN cc IN ('france','germany','spain','belgium','netherlands','portugal') THEN 'zero_rated_export'
      WHEN dd LIKE '%postage%' THEN 'exempt_proxy'
      WHEN dd LIKE '%book%' OR dd LIKE '%books%' OR dd LIKE '%cake cases%' OR dd LIKE '%food%' THEN 'zero_rated_goods'
      WHEN dd LIKE '%energy%' OR dd LIKE '%warmer%' OR dd LIKE '%heating%' THEN 'reduced_rate_goods'
      ELSE 'standard_rate_goods' END AS vat_treatment
  FROM c
),
cls2 AS (
  SELECT *,
    CASE vat_treatment WHEN 'reduced_rate_goods' THEN 0.05 WHEN 'standard_rate_goods' THEN 0.20 ELSE 0.00 END::DECIMAL(4,2) AS rate,
    CASE vat_treatment WHEN 'zero_rated_export' THEN 'exports_zero' WHEN 'exempt_proxy' THEN 'goods_zero'
      WHEN 'zero_rated_goods' THEN 'goods_zero' ELSE 'goods_standard' END AS calibration_group,
    CASE WHEN dd LIKE '%postage%' THEN 'Logistics'
      WHEN dd LIKE '%cake%' OR dd LIKE '%teacup%' OR dd LIKE '%snack%' THEN 'Hospitality supplies'
      WHEN dd LIKE '%warmer%' OR dd LIKE '%light%' OR dd LIKE '%lantern%' THEN 'Home goods'
      WHEN dd LIKE '%jumbo bag%' OR dd LIKE '%holder%' THEN 'Retail goods'
      WHEN vat_treatment = 'zero_rated_export' THEN 'Export sale' ELSE 'General merchandise' END AS category
  FROM cls
)
"""

VAT_TREATMENT_CLASSIFY_SQL = (
    "WITH "
    + _RETAIL.strip()
    + "\nSELECT retail_line_id, vat_treatment, rate::DOUBLE AS vat_rate, calibration_group, category FROM cls2"
)

_REALISM = (
    _RETAIL.strip()
    + f""",
kept AS (
  SELECT *, try_strptime(invoice_date, '%Y-%m-%d %H:%M') AS ts FROM cls2
  WHERE try_strptime(invoice_date, '%Y-%m-%d %H:%M') IS NOT NULL AND description IS NOT NULL AND invoice_no IS NOT NULL
    AND unit_price > 0
),
cal AS (SELECT DISTINCT ON (month_key, calibration_group) * FROM month_calibration),
b AS (
  SELECT k.*, strftime(ts, '%Y-%m') AS month_key,
    round(abs(quantity)::DECIMAL(12,0) * unit_price::DECIMAL(20,6), 2)::DECIMAL(20,2) *
      CASE WHEN upper(invoice_no) LIKE 'C%' OR quantity < 0 THEN -1 ELSE 1 END AS base
  FROM kept k
),
m AS (
  SELECT b.*, coalesce(cal.multiplier, 1.0) AS mult, cal.multiplier IS NOT NULL AS matched, cal.direction_label
  FROM b LEFT JOIN cal ON cal.month_key = b.month_key AND cal.calibration_group = b.calibration_group
),
n AS (SELECT *, round(base * mult::DECIMAL(20,6), 2)::DECIMAL(20,2) AS net FROM m),
v AS (SELECT *, round(net * rate, 2)::DECIMAL(20,2) AS vat FROM n),
g AS (SELECT *, round(net + vat, 2)::DECIMAL(20,2) AS gross FROM v)"""
)

REALISM_VAT_LINES_SQL = (
    "WITH "
    + _REALISM
    + f"""
SELECT retail_line_id, strftime(ts, '%d/%m/%Y') AS date, invoice_no AS invoice_reference, {_trim('description')} AS description,
  net::DOUBLE AS net_amount, vat::DOUBLE AS vat_amount, gross::DOUBLE AS gross_amount, rate::DOUBLE AS vat_rate, vat_treatment,
  country AS counterparty_ref,
  'DOC-' || CASE WHEN stock_code IS NULL OR {_trim('stock_code')} = '' THEN 'GEN' ELSE {_trim('stock_code')} END || '-' ||
    upper(substr(sha1({_trim('description')}), 1, 8)) AS document_reference,
  category, month_key, mult AS direction_multiplier
FROM g"""
)

REALISM_SUMMARY_SQL = (
    "WITH "
    + _REALISM
    + """
SELECT (SELECT count(*) FROM retail_lines) AS input_row_count, count(*) AS output_row_count,
  count(*) FILTER (WHERE upper(invoice_no) LIKE 'C%') AS cancelled_row_count,
  count(*) FILTER (WHERE vat_treatment = 'zero_rated_export') AS export_zero_rated_count,
  count(*) FILTER (WHERE rate = 0.20) AS standard_rated_count, count(*) FILTER (WHERE rate = 0.05) AS reduced_rated_count,
  count(*) FILTER (WHERE rate = 0 AND vat_treatment <> 'exempt_proxy') AS zero_rated_count,
  count(*) FILTER (WHERE vat_treatment = 'exempt_proxy') AS exempt_count,
  coalesce(round(sum(net), 2), 0)::DOUBLE AS total_net_amount, coalesce(round(sum(vat), 2), 0)::DOUBLE AS total_vat_amount,
  coalesce(round(sum(gross), 2), 0)::DOUBLE AS total_gross_amount, min(month_key) || ' to ' || max(month_key) AS month_range
FROM g"""
)

PUBLIC_SPEND_ADAPT_SQL = f"""
WITH a AS (
  SELECT *, CASE WHEN feed = 'B' THEN regexp_replace({_trim('amount_text')}, '[£,]', '', 'g') ELSE {_trim('amount_text')} END AS amt
  FROM public_spend WHERE feed <> 'C' OR coalesce(contains(date_text, '/'), false)
)
SELECT spend_id, feed, date_text AS date, description_text AS description,
  CASE WHEN amt IN ('', 'nan', 'None') THEN NULL
       WHEN regexp_matches(amt, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(amt AS DOUBLE) END AS net_amount,
  0.0::DOUBLE AS vat_amount,
  coalesce(CASE WHEN feed = 'C' THEN merchant_category ELSE expense_type END, '') AS category
FROM a
"""

VAT_CODE_RATE_MATRIX_SQL = _with(
    """b AS (
  SELECT dataset_name, coalesce(code, '(none)') AS vat_code, abs(net_dec) AS n, abs(vat_dec) AS v FROM p
  WHERE net_ok AND vat_ok AND net_dec IS NOT NULL AND vat_dec IS NOT NULL AND abs(net_dec) >= 1
)
SELECT dataset_name, vat_code,
  CASE WHEN abs(v - 0.20 * n) <= 0.01 * n THEN '20%' WHEN abs(v - 0.05 * n) <= 0.01 * n THEN '5%'
       WHEN v <= 0.01 * n THEN '0%' ELSE 'other' END AS observed_band,
  count(*) AS line_count
FROM b GROUP BY 1, 2, 3"""
)


# -- report rows built on the findings -------------------------------------------------------

_CELL = "CASE f.field_name " + " ".join(f"WHEN '{c}' THEN c.{c}" for c in CANONICAL_COLUMNS) + " END"


def _fill(col: str) -> str:
    return f"CASE WHEN f.field_name IS NULL THEN k.{col} ELSE replace(k.{col}, '{{column_name}}', f.field_name) END"


_REPORT = f""",
report AS (
  SELECT f.dataset_name, f.issue_id, f.rule_id, f.issue_type, f.row_index, f.field_name AS column_name,
    CASE WHEN f.field_name IS NULL THEN NULL
         WHEN ({_CELL}) IS NULL OR regexp_matches({_CELL}, '^{_WS}*$') THEN 'blank' ELSE {_CELL} END AS value,
    f.status, f.risk_level, {_fill('detection_summary')} AS detection_summary, {_fill('why_it_matters')} AS why_it_matters,
    {_fill('recommended_manual_check')} AS recommended_manual_check, 'open' AS review_state,
    CASE WHEN f.rule_id = 'VR015' THEN o.net_value END AS observed_value,
    CASE WHEN f.rule_id = 'VR015' THEN o.lower_bound END AS lower_bound,
    CASE WHEN f.rule_id = 'VR015' THEN o.upper_bound END AS upper_bound,
    f.stage, f.sub
  FROM findings f JOIN canon c ON c.dataset_name = f.dataset_name AND c.row_index = f.row_index
  LEFT JOIN rule_catalogue k ON k.rule_id = f.rule_id
  LEFT JOIN kept o ON f.rule_id = 'VR015' AND o.dataset_name = f.dataset_name AND o.row_index = f.row_index
)"""

ISSUE_REPORT_SQL = _with(
    _ALL_FINDINGS
    + _REPORT
    + """
SELECT dataset_name, issue_id, rule_id, issue_type, row_index, column_name, value, status, risk_level, detection_summary,
  why_it_matters, recommended_manual_check, review_state, observed_value, lower_bound, upper_bound FROM report"""
)

FIELD_FOCUS_COUNTS_SQL = _with(
    _ALL_FINDINGS
    + _REPORT
    + """,
m AS (
  SELECT dataset_name, column_name AS field_name FROM report WHERE column_name IS NOT NULL
  UNION ALL SELECT dataset_name, 'net_amount' FROM report WHERE rule_id = 'VR015'
),
c AS (SELECT dataset_name, field_name, count(*) AS mention_count FROM m GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset_name ORDER BY mention_count DESC, field_name) AS rank FROM c)
SELECT dataset_name, rank::INTEGER AS rank, field_name, mention_count FROM r WHERE rank <= 8"""
)

TOP_UNUSUAL_AMOUNTS_SQL = _with(
    _ALL_FINDINGS
    + """,
s AS (
  SELECT f.dataset_name, f.issue_id, f.issue_type, p.net_value FROM findings f
  JOIN p ON p.dataset_name = f.dataset_name AND p.row_index = f.row_index
  WHERE f.issue_type IN ('unusual_net_amount','negative_or_unusually_low_net_amount','suspicious_zero_value_amount_combination')
    AND p.net_ok AND p.net_value IS NOT NULL
),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset_name ORDER BY net_value DESC, issue_id) AS rank FROM s)
SELECT dataset_name, rank::INTEGER AS rank, issue_id, issue_type, net_value FROM r WHERE rank <= 6"""
)

NEIGHBOUR_ROWS_SQL = _with(
    _ALL_FINDINGS
    + """,
o AS (SELECT f.dataset_name, f.issue_id, d.off AS "offset", f.row_index + d.off AS row_index
      FROM findings f, (VALUES (-1), (0), (1)) d(off) WHERE f.row_index >= 0)
SELECT o.dataset_name, o.issue_id, o."offset"::INTEGER AS "offset", o.row_index, """
    + ", ".join(f"c.{c}" for c in CANONICAL_COLUMNS)
    + """
FROM o JOIN canon c ON c.dataset_name = o.dataset_name AND c.row_index = o.row_index"""
)

MISSED_CASES_SQL = _with(
    _ALL_FINDINGS
    + _TESTBED
    + f"""
SELECT l.fault_id, l.dataset_name, l.row_index,
  CASE WHEN l.poison_type IS NULL OR {_trim('l.poison_type')} = '' THEN 'UNKNOWN' ELSE {_trim('l.poison_type')} END AS poison_type,
  concat_ws(' | ', coalesce(l.record_id, ''),
    CASE WHEN l.poison_type IS NULL OR {_trim('l.poison_type')} = '' THEN 'UNKNOWN' ELSE {_trim('l.poison_type')} END,
    coalesce(l.field_changed, ''), coalesce(l.original_value, ''), coalesce(l.new_value, '')) AS line
FROM fault_log l
WHERE l.dataset_name IN (SELECT dataset_name FROM tb)
  AND NOT EXISTS (SELECT 1 FROM flg f WHERE f.dataset_name = l.dataset_name AND f.row_index = l.row_index)"""
)

_CASES = """,
cs AS (SELECT dataset_name FROM fprof WHERE source_kind = 'case'),
side AS (
  SELECT r.dataset_name, r.issue_id, 'row ' || r.row_index AS baseline_row_label, r.issue_type AS baseline_error,
    r.column_name AS baseline_field, r.detection_summary, r.why_it_matters, r.recommended_manual_check, r.risk_level,
    r.row_index, r.rule_id
  FROM report r WHERE r.dataset_name IN (SELECT dataset_name FROM cs)
),
useful AS (
  SELECT *,
    (CASE WHEN baseline_row_label IS NULL OR trim(baseline_row_label) = '' THEN 0 ELSE 1 END
     + CASE WHEN baseline_error IS NULL OR trim(baseline_error) = '' THEN 0 ELSE 1 END
     + CASE WHEN baseline_field IS NULL OR trim(baseline_field) = '' THEN 0 ELSE 1 END) AS b,
    (CASE WHEN detection_summary IS NULL OR trim(detection_summary) = '' THEN 0 ELSE 1 END
     + CASE WHEN why_it_matters IS NULL OR trim(why_it_matters) = '' THEN 0 ELSE 1 END
     + CASE WHEN recommended_manual_check IS NULL OR trim(recommended_manual_check) = '' THEN 0 ELSE 1 END
     + CASE WHEN risk_level IS NULL OR trim(risk_level) = '' THEN 0 ELSE 1 END
     + CASE WHEN issue_id IS NULL OR trim(issue_id) = '' THEN 0 ELSE 1 END) AS e
  FROM side
)"""

USEFULNESS_SIDE_BY_SIDE_SQL = _with(
    _ALL_FINDINGS
    + _REPORT
    + _CASES
    + """
SELECT dataset_name, issue_id, baseline_row_label, baseline_error, baseline_field, detection_summary, why_it_matters,
  recommended_manual_check, risk_level, b::INTEGER AS baseline_features, (b + e)::INTEGER AS enhanced_features,
  e::INTEGER AS feature_gap FROM useful"""
)

USEFULNESS_SUMMARY_SQL = _with(
    _ALL_FINDINGS
    + _REPORT
    + _CASES
    + """
SELECT dataset_name, count(*) AS items, count(*) FILTER (WHERE e > 0) AS enhanced_better, avg(e) AS mean_gap,
  count(*) FILTER (WHERE e > 0) / count(*) AS enhanced_rate,
  CASE WHEN count(*) FILTER (WHERE e > 0) = count(*) THEN 'enhanced' ELSE 'mixed' END AS verdict
FROM useful GROUP BY 1"""
)

USEFULNESS_TASK_PACK_SQL = _with(
    _ALL_FINDINGS
    + _REPORT
    + _CASES
    + """,
n AS (SELECT *, row_number() OVER (PARTITION BY dataset_name ORDER BY row_index, rule_id, issue_id) AS k FROM side)
SELECT dataset_name, upper(dataset_name) || '-' || lpad(k::VARCHAR, greatest(2, length(k::VARCHAR))::INTEGER, '0') AS task_id, issue_id,
  'row ' || row_index || ' | ' || issue_type_text || ' | ' || coalesce(baseline_field, 'full row') AS short_error
FROM (SELECT *, baseline_error AS issue_type_text FROM n)"""
)

ASSERTION_SUMMARY_SQL = (
    ASSERTION_EVAL_SQL.rsplit("SELECT dataset_name, assertion_id", 1)[0].rstrip()
    + """,
ev AS (SELECT * FROM er UNION ALL SELECT * FROM ur),
lc AS (SELECT dataset_name, count(*) AS line_count FROM canon GROUP BY 1),
fc AS (SELECT dataset_name, count(*) AS finding_count FROM findings GROUP BY 1),
st AS (
  SELECT f.dataset_name, CASE WHEN f.file_status = 'unsupported' THEN 'unsupported_input'
    WHEN coalesce(fc.finding_count, 0) > 0 THEN 'stopped_after_reporting' ELSE 'completed' END AS run_status
  FROM fprof f LEFT JOIN fc USING (dataset_name)
),
agg AS (
  SELECT dataset_name, count(assertion_id) AS total_assertions, count(*) FILTER (WHERE result_kind = 'pass') AS passed,
    count(*) FILTER (WHERE result_kind = 'missing_expected_issue') AS missing_expected,
    count(*) FILTER (WHERE result_kind = 'duplicate_actual_issue') AS duplicate_actual,
    count(*) FILTER (WHERE result_kind = 'field_mismatch') AS field_mismatch,
    count(*) FILTER (WHERE result_kind = 'unexpected_actual_issue') AS unexpected_actual
  FROM ev GROUP BY 1
)
SELECT c.dataset_name, coalesce(a.total_assertions, 0) AS total_assertions, coalesce(a.passed, 0) AS passed,
  coalesce(a.total_assertions, 0) - coalesce(a.passed, 0) AS failed, coalesce(a.missing_expected, 0) AS missing_expected,
  coalesce(a.duplicate_actual, 0) AS duplicate_actual, coalesce(a.field_mismatch, 0) AS field_mismatch,
  coalesce(a.unexpected_actual, 0) AS unexpected_actual,
  CASE WHEN coalesce(a.total_assertions, 0) > 0 THEN a.passed / a.total_assertions ELSE 0.0 END AS exact_match_rate,
  st.run_status
FROM cs c LEFT JOIN agg a USING (dataset_name) LEFT JOIN st USING (dataset_name)"""
)

CALIBRATION_COVERAGE_SQL = (
    "WITH "
    + _REALISM
    + """
SELECT month_key, calibration_group, count(*) AS line_count, any_value(mult) AS multiplier, any_value(matched) AS matched,
  any_value(direction_label) AS direction_label
FROM g GROUP BY 1, 2"""
)

_TYPE_RANK = """,
tt AS (SELECT dataset_name, issue_type, count(*) AS n, min((stage, row_index, sub)) AS first_seen FROM findings GROUP BY 1, 2),
tr AS (SELECT *, row_number() OVER (PARTITION BY dataset_name ORDER BY n DESC, first_seen) AS type_rank FROM tt)"""

REPRESENTATIVE_FINDINGS_SQL = _with(
    _ALL_FINDINGS
    + _REPORT
    + _TYPE_RANK
    + """,
fr AS (SELECT r.*, row_number() OVER (PARTITION BY r.dataset_name, r.issue_type ORDER BY r.stage, r.row_index, r.sub) AS rn FROM report r),
pk AS (
  SELECT fr.*, t.type_rank, row_number() OVER (PARTITION BY fr.dataset_name ORDER BY t.type_rank, fr.rn) AS pick_order
  FROM fr JOIN tr t USING (dataset_name, issue_type) WHERE fr.rn <= 2
)
SELECT dataset_name, pick_order::INTEGER AS pick_order, issue_id, issue_type, row_index, column_name,
  coalesce(value, observed_value::VARCHAR) AS value FROM pk WHERE pick_order <= 5"""
)


# -- overview, highlights and look-ups (default parameters) ---------------------------------

OVERVIEW_FACTS_SQL = _wf(
    _TYPE_RANK
    + """,
q AS (
  SELECT dataset_name, count(*) AS total_issues,
    count(*) FILTER (WHERE review_state IN ('open','in_review','escalated')) AS unresolved_issues FROM qs GROUP BY 1
),
firsts AS (SELECT dataset_name, issue_type, arg_min(issue_id, (stage, row_index, sub)) AS first_issue_id,
  arg_min(row_index, (stage, row_index, sub)) AS first_row_index FROM findings GROUP BY 1, 2)
SELECT t.dataset_name, coalesce(r.total_records, 0) AS total_records, q.total_issues, q.unresolved_issues,
  t.issue_type AS top_issue_type, t.n AS top_issue_count, f.first_issue_id, f.first_row_index
FROM tr t JOIN firsts f USING (dataset_name, issue_type) JOIN q USING (dataset_name) LEFT JOIN recs r USING (dataset_name)
WHERE t.type_rank = 1"""
)

HIGHLIGHTS_SQL = _with(
    _ALL_FINDINGS
    + _REPORT.rstrip()
    + ",\n"
    + _DECISIONS_CTE.strip()
    + _TYPE_RANK
    + """,
m AS (
  SELECT dataset_name, column_name AS field_name FROM report WHERE column_name IS NOT NULL
  UNION ALL SELECT dataset_name, 'net_amount' FROM report WHERE rule_id = 'VR015'
),
mc AS (SELECT dataset_name, field_name, count(*) AS c FROM m GROUP BY 1, 2),
mf AS (SELECT dataset_name, arg_min(field_name, (-c, field_name)) AS most_affected_field FROM mc GROUP BY 1),
pend AS (SELECT dataset_name, count(*) FILTER (WHERE decision = 'pending') AS pending FROM qs GROUP BY 1),
ls AS (SELECT dataset_name, arg_max(saved_at, decision_seq) AS last_saved_at FROM history GROUP BY 1)
SELECT t.dataset_name, t.issue_type AS largest_driver, t.n AS driver_count, mf.most_affected_field,
  coalesce(pend.pending, 0) AS pending, ls.last_saved_at
FROM tr t LEFT JOIN mf USING (dataset_name) LEFT JOIN pend USING (dataset_name) LEFT JOIN ls USING (dataset_name)
WHERE t.type_rank = 1"""
)

EVALUATION_OVERVIEW_SQL = (
    "WITH a AS ("
    + ASSERTION_SUMMARY_SQL.strip()
    + "), u AS ("
    + USEFULNESS_SUMMARY_SQL.strip()
    + """)
SELECT 'assertions' AS track, dataset_name, total_assertions, passed, exact_match_rate,
  NULL::BIGINT AS items, NULL::BIGINT AS enhanced_better, NULL::DOUBLE AS mean_gap FROM a
UNION ALL
SELECT 'usefulness', dataset_name, NULL, NULL, NULL, items, enhanced_better, mean_gap FROM u"""
)

QUEUE_TYPE_FILTER_SQL = _with(
    _ALL_FINDINGS
    + _REPORT.rstrip()
    + ",\n"
    + _DECISIONS_CTE.strip()
    + _QUEUE_ORDER
    + """
SELECT q.dataset_name, q.queue_position, q.issue_id, q.decision, q.issue_type
FROM qo q JOIN report r USING (dataset_name, issue_id)
WHERE q.decision = 'pending'
  AND q.issue_type IN ('missing_transaction_date','missing_net_amount','missing_vat_amount','missing_required_review_field')
  AND regexp_matches(lower(concat_ws(' ', q.issue_id, r.detection_summary, q.row_index::VARCHAR, q.issue_type)), 'date')"""
)

FINDING_LOOKUP_SQL = _wf(
    """, first AS (SELECT min(dataset_name) AS dataset_name FROM qs),
pick AS (SELECT q.dataset_name, min(q.issue_id) AS issue_id FROM qs q JOIN first USING (dataset_name) GROUP BY 1)
SELECT q.dataset_name, q.issue_id, q.decision, q.review_state, q.risk_level, q.row_index, true AS found
FROM qs q JOIN pick USING (dataset_name, issue_id)"""
)

DUPLICATE_GROUP_LOOKUP_SQL = _wf(
    """, d AS (SELECT dataset_name, min(row_index) AS row_index FROM findings WHERE rule_id = 'VR008' GROUP BY 1),
chosen AS (SELECT * FROM d ORDER BY dataset_name LIMIT 1),
t AS (SELECT c.* FROM canon c JOIN chosen USING (dataset_name, row_index))
SELECT c.dataset_name, c.row_index, c.line_id FROM canon c JOIN t ON c.dataset_name = t.dataset_name AND """
    + " AND ".join(f"c.{col} = t.{col}" for col in CANONICAL_COLUMNS)
)


# -- final results of the streaming jobs (the same answer as a batch run) -------------------

STREAM_DEDUP_LINES_SQL = """
SELECT DISTINCT ON (line_id) line_id, dataset_name, row_index, date, net_amount, vat_amount, received_at
FROM ledger_rows ORDER BY line_id
"""

STREAM_ROW_FINDINGS_SQL = _with(
    _ALL_FINDINGS
    + """
SELECT dataset_name, issue_id, rule_id, issue_type, row_index FROM findings
WHERE rule_id IN ('VR001','VR004','VR006','VR013','VR002','VR005','VR007','VR021','VR016','VR018')"""
)

STREAM_DATASET_FINDING_COUNTS_SQL = _with(
    _ALL_FINDINGS
    + """,
seen AS (SELECT dataset_name, count(*) AS lines_seen FROM canon WHERE supported GROUP BY 1)
SELECT f.dataset_name, f.rule_id, count(*) AS finding_count, any_value(s.lines_seen) AS lines_seen
FROM findings f JOIN seen s USING (dataset_name)
WHERE f.rule_id IN ('VR001','VR004','VR006','VR013','VR002','VR005','VR007','VR021','VR016','VR018')
GROUP BY 1, 2"""
)

STREAM_LATEST_DECISIONS_SQL = (
    "WITH "
    + _DECISIONS_CTE.strip().split("queue AS (")[0].rstrip().rstrip(",")
    + """
SELECT dataset_name, issue_id, decision_seq, decision, note, evidence_checked, saved_at FROM latest"""
)


# -- published spend reviewed as ledgers ------------------------------------------------------

_PUBLIC_CANON = f"""
adapted AS (
  SELECT *, CASE WHEN feed = 'B' THEN regexp_replace({_trim('amount_text')}, '[£,]', '', 'g') ELSE {_trim('amount_text')} END AS amt
  FROM public_spend WHERE feed <> 'C' OR coalesce(contains(date_text, '/'), false)
),
adapted2 AS (
  SELECT *, CASE WHEN amt IN ('', 'nan', 'None') THEN NULL
    WHEN regexp_matches(amt, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(amt AS DOUBLE) END AS net
  FROM adapted
),
canon AS (
  SELECT spend_id AS line_id, file_name AS dataset_name,
    (row_number() OVER (PARTITION BY file_name ORDER BY spend_id) - 1) AS row_index,
    date_text AS date, '' AS invoice_reference, description_text AS description,
    net::DECIMAL(20,2)::VARCHAR AS net_amount, '0.00' AS vat_amount, '' AS vat_code, '' AS gross_amount,
    '' AS counterparty_ref, '' AS document_reference,
    CASE WHEN feed = 'C' THEN merchant_category ELSE expense_type END AS category, NULL::TIMESTAMP AS received_at, true AS supported
  FROM adapted2
),"""


def _public_base() -> str:
    base = REVIEW_BASE_CTE
    start = base.index("\ndl AS (") + 1
    end = base.index("\np AS (") + 1
    only_category = base[end:].replace("JOIN fprof USING (dataset_name) GROUP", "CROSS JOIN (SELECT ['category'] AS fields) GROUP")
    return base[:start] + _PUBLIC_CANON.strip() + "\n" + only_category


PUBLIC_SPEND_REVIEW_SQL = (
    "WITH "
    + _public_base().strip()
    + ",\n"
    + _ALL_FINDINGS.strip()
    + """,
sizes AS (SELECT dataset_name, count(*) AS rows FROM canon GROUP BY 1)
SELECT f.dataset_name AS file_name, f.rule_id, count(*) AS finding_count, any_value(s.rows) AS rows
FROM findings f JOIN sizes s USING (dataset_name) GROUP BY 1, 2"""
)

PERIOD_COVERAGE_SQL = _with(
    """x AS (
  SELECT p.dataset_name, f.period_start, f.period_end, p.date_value FROM p JOIN fprof f USING (dataset_name)
  WHERE f.period_start IS NOT NULL AND f.period_end IS NOT NULL
)
SELECT dataset_name, period_start, period_end, count(*) AS lines, count(date_value) AS dated_lines,
  count(*) FILTER (WHERE date_value BETWEEN period_start AND period_end) AS inside_period,
  CASE WHEN count(date_value) > 0
       THEN count(*) FILTER (WHERE date_value BETWEEN period_start AND period_end) / count(date_value) END AS inside_share,
  min(date_value) AS earliest_date, max(date_value) AS latest_date
FROM x GROUP BY 1, 2, 3"""
)
