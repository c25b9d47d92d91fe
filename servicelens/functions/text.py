"""Column expressions for cleaning raw text cells.

Everything here returns a ``Column`` built from built-in Spark functions, so the
cleaning runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values a spreadsheet/CSV reader treats as missing (case-sensitive,
# compared untrimmed). Any raw export cell equal to one of these is null.
READER_NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Values that mean "no value" for labels and free text once trimmed
# (case-sensitive).
CLEAN_TEXT_NULLS = ["", "nan", "None", "null"]

# Values that mean "no value" for pilot labels, compared lower-cased.
FEEDBACK_TEXT_NULLS = ["", "nan", "none", "null", "na", "n/a"]

# Unicode whitespace as Python's str.isspace() defines it, written as a Java
# regex character class body.
WHITESPACE_CLASS = (
    "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000"
)
WS = f"[{WHITESPACE_CLASS}]"
# The same characters as a plain string, for character-set trimming.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# A word character: Unicode letter, Unicode number or underscore.
WORD = "[\\p{L}\\p{N}_]"
NON_WORD = "[^\\p{L}\\p{N}_]"


def null_tokens(c: Column) -> Column:
    """Null out reader null tokens; every other value is kept untouched."""
    return F.when(~c.isin(READER_NULL_TOKENS), c)


def trim_ws(c: Column) -> Column:
    """Strip leading and trailing Unicode whitespace (tabs and newlines too)."""
    return F.trim(c, F.lit(WHITESPACE_CHARS))


def clean_text(c: Column) -> Column:
    """Trim, then turn '', 'nan', 'None' and 'null' into null (case-sensitive)."""
    t = trim_ws(c)
    return F.when(~t.isin(CLEAN_TEXT_NULLS), t)


def clean_feedback_text(c: Column) -> Column:
    """Trim pilot labels; missing-value spellings in any case become null."""
    t = trim_ws(c)
    return F.when(~F.lower(t).isin(FEEDBACK_TEXT_NULLS), t)


def collapse_ws(c: Column) -> Column:
    """Replace each run of Unicode whitespace with one space and trim."""
    return trim_ws(F.regexp_replace(c, f"{WS}+", " "))


def safe_cell(c: Column) -> Column:
    """Make a text cell safe for spreadsheet tools.

    Null becomes ''. A value starting with '=', '+', '-' or '@' gets a leading
    single quote so it is never evaluated as a formula.
    """
    return (
        F.when(c.isNull(), F.lit(""))
        .when(c.rlike("^[=+\\-@]"), F.concat(F.lit("'"), c))
        .otherwise(c)
    )


def safe_list(c: Column) -> Column:
    """Join a list cell with ', ' and then apply ``safe_cell``."""
    return safe_cell(F.array_join(c, ", "))
