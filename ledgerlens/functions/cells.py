"""Column expressions for raw spreadsheet cells.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen on the executors. Cells arrive as raw text: untrimmed, mixed case,
possibly Unicode white space, spreadsheet error tokens or junk.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.schema import MISSING_TOKENS, NUMERIC_PATTERN

# Every character with the Unicode property White_Space.
WHITE_SPACE = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# Exact decimal type used for money arithmetic.
MONEY = DecimalType(38, 12)

# Date shapes accepted besides the ISO day. Each pattern is gated by a regular
# expression so that the parser's leniency cannot widen what is accepted.
DATE_FORMATS = [
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy"),
    (r"^\d{1,2}-\d{1,2}-\d{4}$", "d-M-yyyy"),
    (r"^\d{1,2}\.\d{1,2}\.\d{4}$", "d.M.yyyy"),
    (r"^\d{1,2}/\d{1,2}/\d{2}$", "d/M/yy"),
    (r"^\d{1,2} [A-Za-z]{3} \d{4}$", "d MMM yyyy"),
    (r"^\d{1,2} [A-Za-z]{3,9} \d{4}$", "d MMMM yyyy"),
    (r"^\d{1,2}-[A-Za-z]{3}-\d{2}$", "d-MMM-yy"),
    (r"^\d{4}/\d{1,2}/\d{1,2}$", "yyyy/M/d"),
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    (r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}$", "yyyy-M-d H:mm"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$", "yyyy-MM-dd'T'HH:mm:ss"),
    (r"^[A-Za-z]{3} \d{4}$", "MMM yyyy"),
    (r"^\d{2}-\d{4}$", "MM-yyyy"),
]
_ISO_DAY = r"^\d{4}-\d{2}-\d{2}$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing (Unicode) white space.

    Most cells begin and end with a visible ASCII character. A cell given by name is
    tested for that first, which takes a third of the time that trimming does.
    """
    trimmed = F.btrim(col_of(c), F.lit(WHITE_SPACE))
    if not isinstance(c, str):
        return trimmed
    first, last = F.col(c), F.substring(c, -1, 1)
    return F.when((first >= "!") & (first < "\x7f") & (last >= "!") & (last < "\x7f"), first).otherwise(trimmed)


def is_blank(c: str | Column) -> Column:
    """Null, empty or white space only."""
    return col_of(c).isNull() | (strip_ws(c) == "")


def is_missing(c: str | Column, trimmed: Column | None = None) -> Column:
    """A cell with no value: null, blank, or a reader's missing token. ``trimmed`` is the cell without white space, if at hand."""
    c = col_of(c)
    blank = F.when((c >= "!") & (c < "\x7f"), False).otherwise((strip_ws(c) if trimmed is None else trimmed) == "")  # most cells begin with a visible character
    return c.isNull() | blank | c.isin(MISSING_TOKENS)


def missing_as_null(c: str | Column) -> Column:
    """The cell text, with empty cells as null.

    Used to compare whole lines: null, the empty text and the reader's missing
    tokens all stand for an empty cell; other text, white space included, compares exactly.
    """
    c = col_of(c)
    return F.when(c.isin("", *MISSING_TOKENS), F.lit(None)).otherwise(c)


def is_numeric(c: str | Column) -> Column:
    """A present cell that reads as a plain number after trimming."""
    c = col_of(c)
    return F.coalesce(~is_missing(c) & strip_ws(c).rlike(NUMERIC_PATTERN), F.lit(False))


def to_decimal(c: str | Column) -> Column:
    """Exact decimal value of a numeric cell, else null."""
    c = col_of(c)
    return F.when(is_numeric(c), strip_ws(c).try_cast(MONEY))


def to_double(c: str | Column) -> Column:
    """Floating value of a numeric cell, else null."""
    c = col_of(c)
    return F.when(is_numeric(c), strip_ws(c).try_cast("double"))


def parse_date(c: str | Column) -> Column:
    """Calendar date of a transaction-date cell, null when it is not a real date.

    An ISO-shaped day must be a real yyyy-MM-dd date; other texts may take any of
    the accepted shapes, day before month, English month names in any case.
    """
    return F.when(~is_missing(c), date_of_text(strip_ws(c)))


def date_of_text(t: Column) -> Column:
    """``parse_date`` of a trimmed text that is not missing."""
    # One parser for all other shapes: with one for each, the code that Spark makes is too long to be compiled.
    shape = F.coalesce(*[F.when(t.rlike(rx), F.lit(fmt)) for rx, fmt in DATE_FORMATS])
    return F.when(t.rlike(_ISO_DAY), F.call_function("try_to_date", t, F.lit("yyyy-MM-dd"))).otherwise(F.call_function("try_to_date", t, shape))
