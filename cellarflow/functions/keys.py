"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_LENGTH = 12


def surrogate_key(value: Column, length: int = KEY_LENGTH, null_text: str | None = None) -> Column:
    """First `length` lower-case hex digits of the MD5 of the value's UTF-8 text.

    With `null_text`, a null value is hashed as that text instead of giving a null key.
    """
    text = value.cast("string")
    if null_text is not None:
        text = F.coalesce(text, F.lit(null_text))
    return F.substring(F.md5(text), 1, length)
