"""Fixed vocabulary of the ledger review: canonical columns, heading aliases,
reader tokens, rule metadata and display labels.

Every value here is part of the review's observable behaviour (ids, texts,
orderings), so they are kept together as plain literals.
"""

from __future__ import annotations

# The ten canonical ledger columns, in canonical order.
CANONICAL_COLUMNS = [
    "date",
    "invoice_reference",
    "description",
    "net_amount",
    "vat_amount",
    "vat_code",
    "gross_amount",
    "counterparty_ref",
    "document_reference",
    "category",
]

# Columns without which a ledger cannot be reviewed at all.
REQUIRED_COLUMNS = ["date", "description", "net_amount", "vat_amount"]

# Optional columns whose use is profiled per data set (they gate rules).
OPTIONAL_COLUMNS = [
    "invoice_reference",
    "vat_code",
    "gross_amount",
    "counterparty_ref",
    "document_reference",
    "category",
]

# Accepted alternative headings per canonical column, in priority order.
HEADING_ALIASES = {
    "date": ["transaction_date", "invoice_date"],
    "invoice_reference": ["invoice_no", "invoice_number", "invoice_id"],
    "description": ["details", "narrative"],
    "net_amount": ["net", "amount_ex_vat", "amount"],
    "vat_amount": ["vat", "tax_amount"],
    "vat_code": ["tax_code", "vat_treatment", "tax_treatment"],
    "gross_amount": ["gross", "total_amount", "amount_inc_vat"],
    "counterparty_ref": [
        "supplier_ref",
        "customer_ref",
        "counterparty",
        "supplier",
        "customer",
        "client_ref",
    ],
    "document_reference": [
        "document_id",
        "doc_ref",
        "evidence_reference",
        "receipt_reference",
    ],
    "category": ["type"],
}

# Cell texts a spreadsheet reader turns into "no value" (besides blanks).
MISSING_TOKENS = [
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# A plain number after trimming: sign, digits with optional point, optional exponent.
NUMERIC_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# VAT code spellings that declare each rate band below the standard rate.
ZERO_CODES = ["ZR", "ZERO", "ZERO_RATE", "ZERO_RATED", "EXEMPT"]
REDUCED_CODES = ["RR", "REDUCED", "REDUCED_RATE", "REDUCED_RATED"]

# Status and risk of the VAT-rate rule, which the rule catalogue does not hold.
VAT_RATE_RULE = "VR021"
VAT_PROMPT_STATUS = ("Review required", "Medium")
VAT_MISMATCH_STATUS = ("Non-compliant", "High")

# Emission stage of each rule: the order in which a review run raises findings.
RULE_STAGE = {
    "VR901": 0,
    "VR001": 1,
    "VR004": 1,
    "VR006": 1,
    "VR013": 1,
    "VR017": 1,
    "VR012": 1,
    "VR014": 1,
    "VR019": 1,
    "VR008": 2,
    "VR002": 3,
    "VR005": 4,
    "VR007": 5,
    "VR021": 6,
    "VR016": 7,
    "VR018": 8,
    "VR009": 9,
    "VR011": 10,
    "VR020": 11,
    "VR015": 12,
}

# Order of the per-line presence rules inside stage 1.
STAGE1_ORDER = ["VR001", "VR004", "VR006", "VR013", "VR017", "VR012", "VR014", "VR019"]

# Issue types in the fixed order of the per-data-set comparison table.
PIVOT_ISSUE_TYPES = [
    "missing_transaction_date",
    "invalid_date_format",
    "missing_net_amount",
    "non_numeric_net_amount",
    "missing_vat_amount",
    "non_numeric_vat_amount",
    "exact_duplicate_row",
    "duplicate_invoice_reference",
    "inconsistent_totals",
    "missing_counterparty_reference",
    "blank_description",
    "missing_evidence_reference",
    "unusual_net_amount",
    "negative_or_unusually_low_net_amount",
    "missing_required_review_field",
    "suspicious_zero_value_amount_combination",
    "missing_transaction_category_support_field",
    "conflicting_amount_sign_pattern",
    "missing_column",
]

# Issue types shown as review signals (unusual amounts) on the dashboard.
REVIEW_SIGNAL_TYPES = [
    "unusual_net_amount",
    "negative_or_unusually_low_net_amount",
    "suspicious_zero_value_amount_combination",
]

# Reviewer decisions, and what each implies: (review_state, final_record_status, label).
DECISIONS = {
    "pending": ("open", "open", "Pending"),
    "confirmed_issue": ("in_review", "reviewed", "Confirmed issue"),
    "corrected": ("corrected", "corrected", "Corrected"),
    "accepted_with_note": ("accepted_with_note", "accepted", "Accepted with note"),
    "false_positive": ("false_positive", "accepted", "False positive"),
    "excluded_from_review_set": ("excluded", "excluded", "Excluded from review set"),
    "escalated": ("escalated", "escalated", "Escalated"),
}

# Review states still needing work.
UNRESOLVED_STATES = ["open", "in_review", "escalated"]

# Queue sort ranks.
DECISION_RANK = {
    "pending": 0,
    "escalated": 1,
    "confirmed_issue": 2,
    "corrected": 3,
    "accepted_with_note": 4,
    "false_positive": 5,
    "excluded_from_review_set": 6,
}
RISK_RANK = {"High": 0, "Medium": 1, "Low": 2}
STATUS_RANK = {"Non-compliant": 0, "Potentially non-compliant": 1, "Review required": 2}
ISSUE_TYPE_RANK = {
    "non_numeric_net_amount": 0,
    "non_numeric_vat_amount": 0,
    "invalid_date_format": 1,
    "missing_transaction_date": 2,
    "missing_net_amount": 2,
    "missing_vat_amount": 2,
    "inconsistent_totals": 3,
    "conflicting_amount_sign_pattern": 3,
    "exact_duplicate_row": 4,
    "duplicate_invoice_reference": 4,
    "missing_required_review_field": 5,
    "missing_column": 5,
    "missing_counterparty_reference": 6,
    "missing_evidence_reference": 6,
    "missing_transaction_category_support_field": 6,
    "blank_description": 7,
    "unusual_net_amount": 8,
    "negative_or_unusually_low_net_amount": 8,
    "suspicious_zero_value_amount_combination": 8,
}

# Finding-type groups offered by the queue filter.
FINDING_TYPE_GROUPS = {
    "Missing values": [
        "missing_transaction_date",
        "missing_net_amount",
        "missing_vat_amount",
        "missing_required_review_field",
    ],
    "Duplicate rows": ["exact_duplicate_row"],
    "Invalid dates": ["invalid_date_format"],
    "Invalid numeric values": ["non_numeric_net_amount", "non_numeric_vat_amount"],
    "Traceability gaps": [
        "missing_counterparty_reference",
        "missing_evidence_reference",
        "missing_transaction_category_support_field",
        "blank_description",
    ],
    "Amount consistency": ["inconsistent_totals", "conflicting_amount_sign_pattern"],
    "Missing columns": ["missing_column"],
    "Anomalies": REVIEW_SIGNAL_TYPES,
}
ALL_FINDING_TYPES = "All finding types"

# Buckets of the review-status chart, in display order.
STATUS_BUCKETS = [
    ("Pending", "pending"),
    ("Confirmed issue", "confirmed_issue"),
    ("Corrected", "corrected"),
    ("Accepted with note", "accepted_with_note"),
    ("False positive", "false_positive"),
    ("Escalated", "escalated"),
]

# Outlier screening parameters.
IQR_FENCE = 1.5
ZSCORE_LIMIT = 2.0
CONTEXT_MIN_ROWS = 4
CAP_MIN, CAP_MAX, CAP_SHARE = 10, 50, 0.02
