"""Scalar text functions used by the loaders and the text jobs.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.sources.documents import WS_CLASS

# The spreadsheet error text some feed measures carry instead of a number.
SHEET_ERROR = "#VALUE!"
UNKNOWN_TEXT = "n.a."


def normalize_text(col: Column, case: str | None = None) -> Column:
    """Trim spaces, then optionally upper-, lower- or title-case."""
    out = F.trim(col)
    if case == "upper":
        out = F.upper(out)
    elif case == "lower":
        out = F.lower(out)
    elif case == "title":
        out = F.initcap(out)
    return out


def null_if(col: Column, *tokens: str) -> Column:
    """Null when the value equals one of ``tokens``."""
    out = col
    for token in tokens:
        out = F.nullif(out, F.lit(token))
    return out


def blank_to_null(col: Column) -> Column:
    """Null when the trimmed value is empty."""
    return F.when(F.trim(col) != "", col)


def amount_text(col: Column) -> Column:
    """Amount text with thousands commas removed; empty and ``#VALUE!`` become null."""
    cleaned = F.replace(F.trim(col), F.lit(","), F.lit(""))
    return F.when((cleaned != "") & (cleaned != SHEET_ERROR), cleaned)


def parse_amount(col: Column, precision: int, scale: int, default: float | None = 0) -> Column:
    """Text amount as ``decimal(precision, scale)``.

    Thousands commas are dropped; null, empty and ``#VALUE!`` give
    ``default``. Any other non-number fails the job (ANSI cast).
    """
    value = amount_text(col).cast(f"decimal({precision},{scale})")
    if default is None:
        return value
    return F.coalesce(value, F.lit(default).cast(f"decimal({precision},{scale})"))


def try_amount(col: Column, precision: int = 38, scale: int = 6) -> Column:
    """Like :func:`parse_amount` but any non-number gives null instead of failing."""
    return F.regexp_replace(col, ",", "").try_cast(f"decimal({precision},{scale})")


def strict_int(col: Column) -> Column:
    """Text as an integer; a non-integer fails the job (ANSI cast)."""
    return F.trim(col).cast("int")


def street_name(address: Column) -> Column:
    """Street part of an address: leading ASCII digits and the spaces after
    them removed, then trimmed; an empty result is ``n.a.``.

    ``100 1ST AVE`` gives ``1ST AVE``; ``1ST AVE`` gives ``ST AVE``; a
    leading space keeps the number.
    """
    street = F.trim(F.regexp_replace(address, r"^[0-9]+ *", ""))
    return F.when(street == "", F.lit(UNKNOWN_TEXT)).otherwise(street)


def house_number(address: Column) -> Column:
    """All digits of the first space-separated token as an integer, else -1.

    ``12-14 OAK RD`` gives 1214; ``HWY 30`` and `` 7 ELM ST`` give -1.
    """
    first = F.split_part(address, F.lit(" "), F.lit(1))
    digits = F.regexp_replace(first, r"[^0-9]", "")
    return F.when(digits != "", digits.cast("int")).otherwise(F.lit(-1))


def whitespace_tokens(text: Column) -> Column:
    """Words split at runs of white space (including no-break spaces); case
    and punctuation are kept and empty tokens dropped."""
    return F.filter(F.split(text, f"{WS_CLASS}+"), lambda t: t != "")


def alpha_tokens(text: Column) -> Column:
    """Lower-cased white-space tokens made only of the letters a to z."""
    return F.filter(whitespace_tokens(F.lower(text)), lambda t: t.rlike("^[a-z]+$"))


def find_text(text: Column, needle: str) -> Column:
    """Zero-based position of ``needle`` in ``text``; -1 if absent, 0 if empty."""
    if needle == "":
        return F.when(text.isNotNull(), F.lit(0))
    return (F.instr(text, needle) - 1).cast("int")


def common_prefix(a: Column, b: Column) -> Column:
    """Longest common prefix of two strings ('' when they share none)."""
    n = F.least(F.length(a), F.length(b))
    mismatches = F.filter(F.sequence(F.lit(1), n),
                          lambda i: F.substring(a, i, F.lit(1)) != F.substring(b, i, F.lit(1)))
    stop = F.coalesce(F.try_element_at(mismatches, F.lit(1)) - 1, n)
    return F.when(n > 0, F.substring(a, F.lit(1), stop)).otherwise(F.lit(""))
