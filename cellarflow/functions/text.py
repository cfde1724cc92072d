"""Text rules shared by the cleaning and modelling steps."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value texts that spreadsheet-style readers treat as missing.
NULL_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "-NaN", "nan", "-nan", "<NA>",
    "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

UNKNOWN = "UNKNOWN"

# White space as Python's str.split() and str.strip() see it: ASCII tab to carriage
# return, the four information separators, space, NEL, no-break space and the Unicode
# space separators, line and paragraph separators.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def nullify_tokens(c: Column) -> Column:
    """Null when the whole value is a null token; the text is not trimmed or case-folded."""
    return F.when(c.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip_whitespace(c: Column) -> Column:
    """Remove white space (tabs and Unicode spaces included) from both ends."""
    ws = WHITESPACE_CLASS
    return F.regexp_replace(c, f"^{ws}+|{ws}+$", "")


def collapse_whitespace(c: Column) -> Column:
    """Trim, then turn every inner run of white space into one space."""
    return F.regexp_replace(strip_whitespace(c), f"{WHITESPACE_CLASS}+", " ")


def brand_and_flavor(name: Column) -> tuple[Column, Column]:
    """Split a raw brand name into (brand, flavor).

    Null counts as empty. After stripping white space, an empty text or exactly 'nan'
    gives UNKNOWN for both. Otherwise the first white-space token is the brand and the
    remaining tokens, joined by single spaces, the flavor ('REGULAR' if there are none).
    Case and accents are kept.
    """
    stripped = strip_whitespace(F.coalesce(name, F.lit("")))
    tokens = F.split(stripped, f"{WHITESPACE_CLASS}+")
    missing = (stripped == "") | (stripped == "nan")
    rest = F.array_join(F.slice(tokens, 2, 1 << 30), " ")
    brand = F.when(missing, F.lit(UNKNOWN)).otherwise(F.get(tokens, 0))
    flavor = F.when(missing, F.lit(UNKNOWN)).when(rest == "", F.lit("REGULAR")).otherwise(rest)
    return brand, flavor


def region_code(name: Column) -> Column:
    """'UNK' for a null or empty region name, else its first 3 characters upper-cased."""
    return F.when(name.isNull() | (name == ""), F.lit("UNK")).otherwise(F.substring(F.upper(name), 1, 3))


def normalized_brand_name(name: Column) -> Column:
    """Trim, collapse white-space runs, upper-case."""
    return F.upper(collapse_whitespace(name))


_NON_WORD = re.compile(r"[^A-Za-z0-9_]")
_RUNS = re.compile(r"_+")


def normalize_header(name: str) -> str:
    """Header rule: non-word characters to '_', runs collapsed, ends stripped,
    'col_' before a leading digit, upper case."""
    out = _RUNS.sub("_", _NON_WORD.sub("_", name)).strip("_")
    if out[:1].isdigit():
        out = "col_" + out
    return out.upper()


def strip_accents(c: Column) -> Column:
    """Decompose (NFD) and drop combining marks. Spark SQL has no Unicode normalization,
    so this is an Arrow-batched pandas UDF; apply it to distinct values, not raw lines.
    The batch function is self-contained so it ships to Python workers by value."""
    from pyspark.sql.functions import pandas_udf

    def batch(values):
        import unicodedata

        import pandas as pd

        def one(v):
            if v is None:
                return None
            return "".join(ch for ch in unicodedata.normalize("NFD", v) if not unicodedata.combining(ch))

        return pd.Series([one(v) for v in values], dtype=object)

    return pandas_udf(batch, "string")(c)


class HeaderError(ValueError):
    """Normalized headers are empty or collide."""


def normalized_names(columns: list[str]) -> list[str]:
    """Headers after the header rule; raises HeaderError on an empty or repeated name."""
    names = [normalize_header(c) for c in columns]
    empty = [c for c, n in zip(columns, names) if n == ""]
    if empty:
        raise HeaderError(f"headers {empty!r} normalize to an empty name")
    seen: dict[str, str] = {}
    for c, n in zip(columns, names):
        if n in seen:
            raise HeaderError(f"headers {seen[n]!r} and {c!r} both normalize to {n!r}")
        seen[n] = c
    return names
