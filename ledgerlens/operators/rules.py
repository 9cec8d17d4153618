"""Line-level review rules, evaluated in one pass over the canonical lines.

Each line gets typed shadow columns (missing flags, numeric flags, exact
decimals, the parsed date), then a number with one bit per rule that fires on
it; each bit that is set becomes a finding. All rules share a single scan,
with no shuffle, so they cost one narrow stage.

Rules that look at optional columns only run where the data set actually
uses that column: the column maps to a heading of the file *and* at least
one line holds a value (``optional_profile``).
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.cells import (
    MONEY,
    date_of_text,
    is_missing,
    strip_ws,
)
from ledgerlens.operators.joins import join_small
from ledgerlens.schema import (
    CANONICAL_COLUMNS,
    NUMERIC_PATTERN,
    OPTIONAL_COLUMNS,
    REDUCED_CODES,
    RULE_STAGE,
    VAT_MISMATCH_STATUS,
    VAT_PROMPT_STATUS,
    ZERO_CODES,
)

# Columns of every finding row, whichever rule raised it.
FINDING_SCHEMA = (
    "dataset_name string, row_index bigint, rule_id string, issue_type string, "
    "fields array<string>, cell string, stage int, sub int, status string, risk_level string, "
    "text_value string, amount double, rate double, band string, group_size bigint, "
    "lower_bound double, upper_bound double, anomaly_score double, "
    "detection_scope string, context_label string"
)
FINDING_COLUMNS = [f.split()[0] for f in FINDING_SCHEMA.split(", ")]

# Presence rules of stage 1: (rule, issue type, column, order inside the stage, optional?).
PRESENCE_RULES = [
    ("VR001", "missing_transaction_date", "date", 0, False),
    ("VR004", "missing_net_amount", "net_amount", 3, False),
    ("VR006", "missing_vat_amount", "vat_amount", 4, False),
    ("VR013", "blank_description", "description", 2, False),
    ("VR017", "missing_required_review_field", "invoice_reference", 1, True),
    ("VR017", "missing_required_review_field", "gross_amount", 6, True),
    ("VR017", "missing_required_review_field", "vat_code", 5, True),
    ("VR012", "missing_counterparty_reference", "counterparty_ref", 7, True),
    ("VR014", "missing_evidence_reference", "document_reference", 8, True),
    ("VR019", "missing_transaction_category_support_field", "category", 9, True),
]
#: Columns that tell whether a line's VAT is at a known rate.
VAT_BANDS = {"at_20": "0.20", "at_5": "0.05", "at_0": "0"}
AMOUNT_COLUMNS = {"net": "net_amount", "vat": "vat_amount", "gross": "gross_amount"}
OPTIONAL_PRESENCE = {"VR017", "VR012", "VR014", "VR019"}
LINE_RULES = ["VR001", "VR004", "VR006", "VR013", "VR017", "VR012", "VR014", "VR019",
              "VR002", "VR005", "VR007", "VR021", "VR016", "VR018", "VR011", "VR020"]
# Rules needing no per-data-set state: they can run on single lines as they arrive.
LOCAL_RULES = ["VR001", "VR004", "VR006", "VR013", "VR002", "VR005", "VR007", "VR021", "VR016", "VR018"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add typed shadow columns to canonical lines.

    Each step builds on columns of the one before, so a cell is trimmed and
    tested once, not anew for every column that depends on it.
    """
    parsed = ["date", "vat_code", *AMOUNT_COLUMNS.values()]
    trimmed = lines.select("*", *[strip_ws(c).alias(f"t_{c}") for c in parsed])
    tested = trimmed.select("*", *[is_missing(c, F.col(f"t_{c}") if c in parsed else None).alias(f"m_{c}") for c in CANONICAL_COLUMNS])
    # Spark compiles what comes before and after this function over an array apart; the JVM interprets code that is too long.
    amounts = F.transform(F.array(*[F.col(f"t_{c}") for c in AMOUNT_COLUMNS.values()]), lambda text: text.rlike(NUMERIC_PATTERN))
    matched = tested.select("*", amounts.alias("numeric"))
    numeric = matched.select("*", *[F.coalesce(~F.col(f"m_{c}") & F.get("numeric", i), F.lit(False)).alias(f"{a}_ok") for i, (a, c) in enumerate(AMOUNT_COLUMNS.items())])
    typed = numeric.select(
        *lines.columns,
        *[f"m_{c}" for c in CANONICAL_COLUMNS],
        *[f"{a}_ok" for a in AMOUNT_COLUMNS],
        *[F.when(F.col(f"{a}_ok"), F.col(f"t_{c}").try_cast(MONEY)).alias(f"{a}_dec") for a, c in AMOUNT_COLUMNS.items()],
        F.when(F.col("net_ok"), F.col("t_net_amount").try_cast("double")).alias("net_value"),
        F.when(~F.col("m_date"), date_of_text(F.col("t_date"))).alias("date_value"),
        F.nullif(F.upper("t_vat_code"), F.lit("")).alias("code"),
    )
    return typed.select("*", *[F.when(F.col(f"{a}_ok"), _sign(a)).alias(f"{a}_sign") for a in AMOUNT_COLUMNS])


def optional_profile(parsed: DataFrame, profile: DataFrame) -> DataFrame:
    """Per supported data set: which optional columns are mapped, hold values, are enabled.

    Wide form: ``mapped_<c>``, ``has_<c>``, ``enabled_<c>`` for each optional column.
    One partial aggregate over the lines, merged per data set.
    """
    has = parsed.groupBy("dataset_name").agg(
        *[F.bool_or(~F.col(f"m_{c}")).alias(f"has_{c}") for c in OPTIONAL_COLUMNS]
    )
    prof = profile.filter("supported").select(
        "dataset_name", *[F.col(f"is_mapped_{c}").alias(f"mapped_{c}") for c in OPTIONAL_COLUMNS]
    )
    out = prof.join(has, "dataset_name", "left")
    cols = ["dataset_name"]
    for c in OPTIONAL_COLUMNS:
        has_c = F.coalesce(F.col(f"has_{c}"), F.lit(False)) & F.col(f"mapped_{c}")
        cols += [F.col(f"mapped_{c}"), has_c.alias(f"has_{c}"), (F.col(f"mapped_{c}") & has_c).alias(f"enabled_{c}")]
    return out.select(*cols)


def optional_profile_long(wide: DataFrame) -> DataFrame:
    """Long form of the optional-column profile: one row per data set and column."""
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"mapped_{c}").alias("mapped"),
                F.col(f"has_{c}").alias("has_value"),
                F.col(f"enabled_{c}").alias("enabled"),
            )
            for c in OPTIONAL_COLUMNS
        ]
    )
    return wide.select("dataset_name", F.inline(entries))


class LineRule(NamedTuple):
    """When a rule on single lines fires, and what its finding says.

    ``values`` holds what depends on the line, by column of ``FINDING_SCHEMA``; the rest is the same for every finding.
    """

    fires: Column
    rule_id: str
    issue_type: str
    fields: list[str]
    sub: int = 0
    values: dict[str, Column] = {}


def _sign(amount: str) -> Column:
    """-1, 0 or 1 for a numeric amount (net, vat or gross).

    Amounts that the decimal type cannot hold, or rounds to zero, are judged by their digits.
    """
    value, text = F.col(f"{amount}_dec"), F.col(f"{amount}_amount")
    by_digits = F.when(~text.rlike("^[^eE]*[1-9]"), 0).when(text.rlike(r"(?U)^\s*-"), -1).otherwise(1)
    return F.when(value > 0, 1).when(value < 0, -1).otherwise(by_digits)


def _value(amount: str) -> Column:
    """The floating value of a numeric amount (vat or gross)."""
    return F.when(F.col(f"{amount}_ok"), strip_ws(F.col(f"{amount}_amount")).try_cast("double"))


def _band(v: Column, n: Column, rate: Column, b: str) -> Column:
    """abs(v/n - b) <= 0.01 for n > 0: by ``rate`` where that is clear or v or n is too large for decimals, else in exact decimals without division."""
    tolerance = F.lit("0.01").cast("decimal(4,2)")
    exact = F.abs(v - F.lit(b).cast("decimal(4,2)") * n) <= tolerance * n
    gap = F.abs(rate - float(b))
    return F.when(F.abs(gap - 0.01) > 1e-9, gap < 0.01).otherwise(F.coalesce(exact, gap <= 0.01))


def with_vat_rate(parsed: DataFrame) -> DataFrame:
    """Parsed lines with VAT as a share of net and whether that is one of the known rates; all null where a line can't be judged."""
    n = F.abs(F.col("net_dec"))
    v = F.abs(F.col("vat_dec"))
    # A numeric net without a decimal value is larger than any decimal.
    gate = F.col("net_ok") & F.col("vat_ok") & F.coalesce(n >= F.lit(1).cast(MONEY), F.lit(True))
    rate = F.coalesce(
        F.try_divide(v.cast("double"), n.cast("double")),
        F.try_divide(F.abs(_value("vat")), F.abs(F.col("net_value"))),
    )
    rated = parsed.select("*", gate.alias("has_rate"), F.when(gate, rate).alias("vat_rate"))
    return rated.select("*", *[F.when(F.col("has_rate"), _band(v, n, F.col("vat_rate"), b)).alias(name) for name, b in VAT_BANDS.items()])


def _vat_rate_rule() -> LineRule:
    at20, at5, at0 = map(F.col, VAT_BANDS)
    code = F.col("code")

    def declared(codes: list[str]) -> Column:
        return F.coalesce(code.isin(codes), F.lit(False))

    silent = at20 | (declared(ZERO_CODES) & at0) | (declared(REDUCED_CODES) & at5)  # the standard rate needs no code
    prompt = at5 | at0
    values = {
        "issue_type": F.when(prompt, "vat_rate_review_prompt").otherwise("math_inconsistent"),
        "status": F.when(prompt, VAT_PROMPT_STATUS[0]).otherwise(VAT_MISMATCH_STATUS[0]),
        "risk_level": F.when(prompt, VAT_PROMPT_STATUS[1]).otherwise(VAT_MISMATCH_STATUS[1]),
        "rate": F.col("vat_rate"),
        "band": F.when(at5, "5%").when(at0, "0%"),
    }
    return LineRule(F.col("has_rate") & ~silent, "VR021", "math_inconsistent", ["net_amount", "vat_amount"], values=values)


def _sign_conflict() -> Column:
    """One amount above zero and another below."""
    signs = [F.col(f"{amount}_sign") for amount in AMOUNT_COLUMNS]
    return (F.greatest(*signs) > 0) & (F.least(*signs) < 0)


def _total_gap() -> tuple[Column, Column]:
    """Gross less net and VAT, and whether that is more than a penny.

    Amounts too large for exact decimals are compared to twelve digits.
    """
    exact = F.col("gross_dec") - (F.col("net_dec") + F.col("vat_dec"))
    gross = _value("gross")
    rough = gross - (F.col("net_value") + _value("vat"))
    wrong = F.coalesce(F.abs(exact) > F.lit("0.01").cast(MONEY), F.abs(rough) > F.abs(gross) * 1e-12 + 0.01)
    return F.coalesce(exact.cast("double"), rough), wrong


def line_rules(rules: Iterable[str] = LINE_RULES) -> list[LineRule]:
    """The chosen rules on single lines.

    They expect parsed lines joined with the wide optional profile (``enabled_<c>``)
    whenever an optional-column rule is chosen, and ``with_vat_rate`` for VR021.
    """
    amounts = F.col("net_ok") & F.col("vat_ok")
    totals = F.col("enabled_gross_amount") & amounts & F.col("gross_ok")
    gap, wrong = _total_gap()
    every = [
        *[
            LineRule(F.col(f"m_{c}") & F.col(f"enabled_{c}") if optional else F.col(f"m_{c}"), rule, issue_type, [c], sub)
            for rule, issue_type, c, sub, optional in PRESENCE_RULES
        ],
        LineRule(~F.col("m_date") & F.col("date_value").isNull(), "VR002", "invalid_date_format", ["date"], values={"text_value": F.col("date")}),
        LineRule(
            ~F.col("m_net_amount") & ~F.col("net_ok"), "VR005", "non_numeric_net_amount", ["net_amount"], values={"text_value": F.col("net_amount")}
        ),
        LineRule(
            ~F.col("m_vat_amount") & ~F.col("vat_ok"), "VR007", "non_numeric_vat_amount", ["vat_amount"], values={"text_value": F.col("vat_amount")}
        ),
        _vat_rate_rule(),
        LineRule(
            F.col("net_ok") & (F.col("net_sign") < 0), "VR016", "negative_or_unusually_low_net_amount", ["net_amount"], values={"amount": F.col("net_value")}
        ),
        LineRule(amounts & (F.col("net_sign") == 0) & (F.col("vat_sign") == 0), "VR018", "suspicious_zero_value_amount_combination", ["net_amount"]),
        LineRule(totals & wrong, "VR011", "inconsistent_totals", ["gross_amount"], values={"amount": gap}),
        LineRule(totals & _sign_conflict(), "VR020", "conflicting_amount_sign_pattern", ["gross_amount"]),
    ]
    chosen = set(rules)
    return [rule for rule in every if rule.rule_id in chosen]


def _raised(rules: list[LineRule]) -> list[Column]:
    """The columns of ``FINDING_SCHEMA`` besides the line's own, for the rule that ``_rule`` describes."""
    place, first = F.col("_rule.place"), dict.fromkeys(r.fields[0] for r in rules)
    known = {name: F.col(f"_rule.{name}") for name in ("rule_id", "issue_type", "fields", "stage", "sub")}
    known["cell"] = F.coalesce(*[F.when(place.isin([i for i, r in enumerate(rules) if r.fields[0] == c]), F.col(c)) for c in first])
    columns = []
    for name, kind in (f.split() for f in FINDING_SCHEMA.split(", ")[2:]):
        own = [F.when(place == i, r.values[name]) for i, r in enumerate(rules) if name in r.values]
        columns.append(F.coalesce(*own, known.get(name, F.lit(None).cast(kind))).alias(name))
    return columns


def needs_profile(rules: Iterable[str]) -> bool:
    return bool(set(rules) & (OPTIONAL_PRESENCE | {"VR011", "VR020"}))


def line_findings(parsed: DataFrame, wide_profile: DataFrame | None, rules: Iterable[str] = LINE_RULES) -> DataFrame:
    """Findings of the chosen line rules over parsed lines of supported data sets."""
    rules = list(rules)
    src = parsed
    if needs_profile(rules):
        if wide_profile is None:
            raise ValueError("optional-column rules need the data set profile")
        enabled = wide_profile.select("dataset_name", *[f"enabled_{c}" for c in OPTIONAL_COLUMNS if f"enabled_{c}" in wide_profile.columns])
        src = join_small(parsed, enabled, "dataset_name", "inner")
    if "VR021" in rules:
        src = with_vat_rate(src)
    chosen = line_rules(rules)
    # One bit for each rule: most rules are silent on most lines, so findings are only put together for those that fire.
    fired = reduce(Column.bitwiseOR, [F.when(rule.fires, F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(chosen)])
    described = [
        F.struct(
            F.lit(i).alias("place"), F.lit(r.rule_id).alias("rule_id"), F.lit(r.issue_type).alias("issue_type"),
            F.array(*map(F.lit, r.fields)).alias("fields"), F.lit(RULE_STAGE[r.rule_id]).alias("stage"), F.lit(r.sub).alias("sub"),
        )
        for i, r in enumerate(chosen)
    ]
    each = src.select("*", fired.alias("_fired")).select("*", F.explode(F.array(*described)).alias("_rule"))
    hits = each.where(F.getbit("_fired", "_rule.place") == 1)
    return hits.select("dataset_name", "row_index", *_raised(chosen))
