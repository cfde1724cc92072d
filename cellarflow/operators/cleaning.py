"""Bronze cleaning of sales exports and the channel lookup.

Every step is a narrow, per-row transformation except the lookup's de-duplication, so
cleaning the sales export never shuffles: it streams from the scan to the writer.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cellarflow.functions import parse, text
from cellarflow.functions.text import HeaderError, normalized_names

INPUT_FILE = "INPUT_FILE"
SALES_KEY_COLUMNS = ["DATE", "CE_BRAND_FLVR", "BTLR_ORG_LVL_C_DESC", "TRADE_CHNL_DESC"]
LOOKUP_COLUMNS = ["TRADE_CHNL_DESC", "TRADE_GROUP_DESC", "TRADE_TYPE_DESC"]
REGION_CANDIDATES = ["REGION", "REGIAO", "BTLR_ORG_LVL_A_DESC", "BTLR_ORG_LVL_B_DESC"]


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column by the header rule."""
    return df.toDF(*normalized_names(df.columns))


def nullify_tokens(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Whole-value null tokens become null in the given (default: all text) columns."""
    targets = columns if columns is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: text.nullify_tokens(F.col(c)) for c in targets})


def drop_empty_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows whose given columns are all null."""
    return df.dropna(how="all", subset=columns)


def fill_unknown(df: DataFrame, columns: list[str]) -> DataFrame:
    """Null -> 'UNKNOWN' in those of the given columns that exist."""
    present = [c for c in columns if c in df.columns]
    return df.fillna(text.UNKNOWN, subset=present) if present else df


def first_column_containing(columns: list[str], fragment: str) -> str | None:
    for c in columns:
        if fragment in c:
            return c
    return None


def region_column(columns: list[str]) -> str | None:
    """The first present of REGION, REGIAO, BTLR_ORG_LVL_A_DESC, BTLR_ORG_LVL_B_DESC."""
    for c in REGION_CANDIDATES:
        if c in columns:
            return c
    return None


def date_column(columns: list[str]) -> str:
    """`date`, else `DATE`, else the first name containing 'date' or 'data' (any case)."""
    for c in ("date", "DATE"):
        if c in columns:
            return c
    for c in columns:
        if "date" in c.lower() or "data" in c.lower():
            return c
    raise ValueError("the sales table has no date column")


def export_columns(df: DataFrame, file_col: str = INPUT_FILE) -> list[str]:
    return [c for c in df.columns if c != file_col]


def clean_sales(raw: DataFrame, run_ts: datetime, file_col: str = "input_file",
                date_formats: list[str] = parse.SALES_DATE_FORMATS,
                source_label: str = "sales_raw", with_flags: bool = False,
                amount_col: str | None = None) -> DataFrame:
    """Bronze sales: normalized headers, null tokens, empty lines dropped, keys filled
    with UNKNOWN, USD_VOLUME parsed from the first *VOLUME* column (or `amount_col`, which
    is then left out), DATE parsed (default 2000-01-01), and lineage stamps LOADED_AT and
    SOURCE_FILE. Repeated lines are kept.

    With `with_flags`, two audit columns are added: DATE_DEFAULTED (the date was null or
    matched no format) and AMOUNT_INVALID (a non-null amount text did not parse)."""
    df = normalize_columns(raw)
    file_name = text.normalize_header(file_col)
    exports = [c for c in df.columns if c != file_name]
    df = nullify_tokens(df, [c for c in exports if isinstance(df.schema[c].dataType, StringType)])
    df = drop_empty_rows(df, exports)
    df = fill_unknown(df, SALES_KEY_COLUMNS)
    volume = amount_col or first_column_containing(exports, "VOLUME")
    new_cols = {}
    if "DATE" in df.columns:
        new_cols["DATE"] = parse.sale_date(F.col("DATE"), date_formats)
    if volume is not None:
        new_cols["USD_VOLUME"] = parse.usd_amount(F.col(volume))
    new_cols["LOADED_AT"] = F.lit(run_ts).cast("timestamp")
    new_cols["SOURCE_FILE"] = F.lit(source_label)
    if with_flags:
        new_cols["DATE_DEFAULTED"] = (parse.date_value(F.col("DATE"), date_formats).isNull()
                                      if "DATE" in df.columns else F.lit(True))
        new_cols["AMOUNT_INVALID"] = (parse.amount_is_bad(F.col(volume))
                                      if volume is not None else F.lit(False))
    return df.withColumns(new_cols).drop(*filter(None, [amount_col]))


def clean_channel(lookup_lines: DataFrame, run_ts: datetime, file_col: str = "input_file",
                  source_label: str = "channel_raw") -> DataFrame:
    """Bronze lookup: normalized headers, null tokens, exact repeats removed (nulls
    equal), then every null filled with UNKNOWN, plus lineage stamps."""
    df = normalize_columns(lookup_lines.drop(file_col))
    df = nullify_tokens(df).distinct()
    df = df.fillna(text.UNKNOWN, subset=[f.name for f in df.schema.fields
                                         if isinstance(f.dataType, StringType)])
    return df.withColumns({"LOADED_AT": F.lit(run_ts).cast("timestamp"),
                           "SOURCE_FILE": F.lit(source_label)})


# Legacy export headers and their current-layout names.
LEGACY_HEADER_MAP = {"DATA": "DATE", "VOLUME_USD": "VOLUME", "REGIAO": "REGION"}
HARMONIZED_COLUMNS = ["DATE", "CE_BRAND_FLVR", "BRAND_NM", "BTLR_ORG_LVL_C_DESC", "TRADE_CHNL_DESC",
                      "VOLUME", "REGION", "INPUT_FILE", "USD_VOLUME"]


def clean_legacy_sales(raw: DataFrame, file_col: str = "input_file") -> DataFrame:
    """Legacy-layout lines in the current bronze shape: headers mapped by name, null
    tokens, blank lines dropped, keys filled, day-first dates and decimal-comma amounts."""
    df = normalize_columns(raw)
    df = df.toDF(*[LEGACY_HEADER_MAP.get(c, c) for c in df.columns])
    file_name = text.normalize_header(file_col)
    exports = [c for c in df.columns if c != file_name]
    df = nullify_tokens(df, exports)
    df = drop_empty_rows(df, exports)
    df = fill_unknown(df, SALES_KEY_COLUMNS)
    return df.withColumns({
        "DATE": parse.sale_date(F.col("DATE"), parse.LEGACY_DATE_FORMATS),
        "USD_VOLUME": F.coalesce(parse.legacy_money_value(F.col("VOLUME")), F.lit(0).cast(parse.MONEY_TYPE)),
    })


def clean_legacy_as_named(raw: DataFrame, file_col: str = "input_file") -> DataFrame:
    """Legacy-layout lines under their own headers: null tokens, blank lines dropped, keys filled, and the first date and amount columns read by the legacy rules."""
    exports = [c for c in raw.columns if c != file_col]
    df = fill_unknown(drop_empty_rows(nullify_tokens(raw, exports), exports), SALES_KEY_COLUMNS)
    date, amount = date_column(exports), first_column_containing(exports, "VOLUME")
    new = {date: parse.sale_date(F.col(date), parse.LEGACY_DATE_FORMATS)}
    if amount:
        new[amount] = F.coalesce(parse.legacy_money_value(F.col(amount)), F.lit(0).cast(parse.MONEY_TYPE))
    return df.withColumns(new)


def harmonize_layouts(current_bronze: DataFrame, legacy_bronze: DataFrame) -> DataFrame:
    """Union of current and legacy bronze lines in one shape, with their layout."""
    def shaped(df: DataFrame, layout: str) -> DataFrame:
        cols = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in HARMONIZED_COLUMNS]
        return df.select(*cols, F.lit(layout).alias("layout"))
    return shaped(current_bronze, "current").unionByName(shaped(legacy_bronze, "legacy"))
