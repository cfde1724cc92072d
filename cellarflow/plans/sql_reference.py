"""Reference SQL (DuckDB dialect) for the bronze, silver and gold tables.

Each constant states, over views named like the raw tables (`sales_raw`, `channel_raw`,
`landing_objects`, `legacy_sales_raw`), what the job of the same name returns; the test
suite runs both and compares. The shared bronze and star-schema steps are written once
as CTE bodies and composed. Columns holding the run time are left out, since they
differ between runs by design.
"""

from __future__ import annotations

from cellarflow.functions import text

SALES_COLUMNS = ["DATE", "INVOICE_NO", "CE_BRAND_FLVR", "BRAND_NM", "BTLR_ORG_LVL_C_DESC", "OUTLET_CD",
                 "TRADE_CHNL_DESC", "PKG_CAT_DESC", "UNITS", "VOLUME", "REGION"]
LOOKUP_COLUMNS = ["TRADE_CHNL_DESC", "TRADE_GROUP_DESC", "TRADE_TYPE_DESC"]

NULL_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in text.NULL_TOKENS)
WS = (r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
      r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


def _tok(c: str) -> str:
    return f'CASE WHEN "{c}" IN ({NULL_TOKENS_SQL}) THEN NULL ELSE "{c}" END AS "{c}"'


def money_sql(v: str) -> str:
    return f"TRY_CAST(replace(replace({v}, '$', ''), ',', '') AS DECIMAL(18,4))"


# (guard regex, strptime format) per accepted date pattern, in order.
DATE_PATTERNS = [
    (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y", "M/d/yyyy"),
    (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}", "%m/%d/%Y %H:%M", "M/d/yyyy H:mm"),
    (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y", "d/M/yyyy"),
    (r"[0-9]{8}", "%Y%m%d", "yyyyMMdd"),
    (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d", "yyyy-MM-dd"),
]


def _parsed(d: str, guard: str, fmt: str) -> str:
    return f"CASE WHEN regexp_full_match({d}, '{guard}') THEN try_strptime({d}, '{fmt}') END"


def date_value_sql(d: str) -> str:
    return "COALESCE(" + ", ".join(_parsed(d, g, f) for g, f, _ in DATE_PATTERNS) + ")"


def date_format_sql(d: str) -> str:
    whens = " ".join(f"WHEN {_parsed(d, g, f)} IS NOT NULL THEN '{name}'" for g, f, name in DATE_PATTERNS)
    return f"CASE {whens} END"


def sale_date_sql(d: str) -> str:
    return f"COALESCE({date_value_sql(d)}, TIMESTAMP '2000-01-01 00:00:00')"


def stripped_sql(c: str) -> str:
    return f"regexp_replace(COALESCE({c}, ''), '^{WS}+|{WS}+$', '', 'g')"


def brand_sql(c: str) -> str:
    s = stripped_sql(c)
    return (f"CASE WHEN {s} IN ('', 'nan') THEN 'UNKNOWN' "
            f"ELSE regexp_split_to_array({s}, '{WS}+')[1] END")


def flavor_sql(c: str) -> str:
    s = stripped_sql(c)
    rest = f"array_to_string(regexp_split_to_array({s}, '{WS}+')[2:], ' ')"
    return (f"CASE WHEN {s} IN ('', 'nan') THEN 'UNKNOWN' WHEN {rest} = '' THEN 'REGULAR' "
            f"ELSE {rest} END")


def key_sql(c: str) -> str:
    return f"substr(md5({c}), 1, 12)"


ROUTED_SALES_SQL = ("SELECT * FROM sales_raw WHERE suffix(input_file, '.csv') "
                    "AND contains(lower(input_file), 'sales')")

# Routed sales lines after null tokens, empty lines removed (raw text values).
SALES_TOKENS_SQL = (
    "SELECT " + ", ".join(_tok(c) for c in SALES_COLUMNS) + ", input_file AS INPUT_FILE "
    f"FROM ({ROUTED_SALES_SQL}) r"
)
SALES_KEPT_SQL = (f"SELECT * FROM ({SALES_TOKENS_SQL}) t WHERE NOT ("
                  + " AND ".join(f'"{c}" IS NULL' for c in SALES_COLUMNS) + ")")

_FILLED = {"DATE", "CE_BRAND_FLVR", "BTLR_ORG_LVL_C_DESC", "TRADE_CHNL_DESC"}


def _bronze_col(c: str) -> str:
    if c == "DATE":
        return sale_date_sql("COALESCE(\"DATE\", 'UNKNOWN')") + ' AS "DATE"'
    if c in _FILLED:
        return f"COALESCE(\"{c}\", 'UNKNOWN') AS \"{c}\""
    return f'"{c}"'


# The bronze sales table without its load time.
SALES_BRONZE_SQL = (
    "SELECT " + ", ".join(_bronze_col(c) for c in SALES_COLUMNS) + ", INPUT_FILE, "
    f"COALESCE({money_sql('VOLUME')}, 0::DECIMAL(18,4)) AS USD_VOLUME, 'sales_raw' AS SOURCE_FILE "
    f"FROM ({SALES_KEPT_SQL}) k"
)

LATEST_LOOKUP_SQL = (
    "SELECT * FROM channel_raw WHERE input_file = (SELECT max(input_file) FROM channel_raw "
    "WHERE suffix(input_file, '.csv') AND contains(lower(input_file), 'channel') "
    "AND NOT contains(lower(input_file), 'sales'))"
)

# The bronze lookup without its load time.
CHANNEL_BRONZE_SQL = (
    "SELECT " + ", ".join(f"COALESCE(\"{c}\", 'UNKNOWN') AS \"{c}\"" for c in LOOKUP_COLUMNS)
    + ", 'channel_raw' AS SOURCE_FILE FROM (SELECT DISTINCT "
    + ", ".join(_tok(c) for c in LOOKUP_COLUMNS) + f" FROM ({LATEST_LOOKUP_SQL}) l) d"
)

WITH_BRONZE = f"WITH sales_bronze AS ({SALES_BRONZE_SQL}), channel_bronze AS ({CHANNEL_BRONZE_SQL})"

DIM_BRAND_BODY = (
    f"SELECT {key_sql('CE_BRAND_FLVR')} AS brand_id, CE_BRAND_FLVR, {brand_sql('BRAND_NM')} AS brand, "
    f"{flavor_sql('BRAND_NM')} AS flavor FROM (SELECT DISTINCT CE_BRAND_FLVR, BRAND_NM FROM sales_bronze) p"
)
DIM_DISTRIBUTOR_BODY = (
    f"SELECT {key_sql('BTLR_ORG_LVL_C_DESC')} AS distributor_id, BTLR_ORG_LVL_C_DESC "
    "FROM (SELECT DISTINCT BTLR_ORG_LVL_C_DESC FROM sales_bronze) d"
)
DIM_REGION_BODY = (
    f"SELECT {key_sql("COALESCE(region_name, 'None')")} AS region_id, region_name, "
    "CASE WHEN region_name IS NULL OR region_name = '' THEN 'UNK' ELSE substr(upper(region_name), 1, 3) END "
    "AS region_code FROM (SELECT DISTINCT REGION AS region_name FROM sales_bronze) r"
)
DIM_CHANNEL_BODY = (
    f"SELECT {key_sql('TRADE_CHNL_DESC')} AS channel_id, TRADE_CHNL_DESC, k.g AS TRADE_GROUP_DESC, "
    "k.t AS TRADE_TYPE_DESC FROM (SELECT TRADE_CHNL_DESC, min({'g': TRADE_GROUP_DESC, 't': TRADE_TYPE_DESC}) AS k "
    "FROM channel_bronze GROUP BY TRADE_CHNL_DESC) c"
)
DIM_DATE_BODY = (
    "SELECT \"date\", year(\"date\")::BIGINT AS year, month(\"date\")::BIGINT AS month, "
    "strftime(\"date\", '%B') AS month_name, week(\"date\")::BIGINT AS week, "
    "strftime(\"date\", '%A') AS weekday FROM (SELECT DISTINCT \"DATE\" AS \"date\" FROM sales_bronze) d"
)
DIM_DATE_DAILY_BODY = (
    "SELECT (year(\"date\") * 10000 + month(\"date\") * 100 + day(\"date\"))::BIGINT AS date_id, \"date\", "
    "year(\"date\")::BIGINT AS year, month(\"date\")::BIGINT AS month, day(\"date\")::BIGINT AS day, "
    "strftime(\"date\", '%B') AS month_name, week(\"date\")::BIGINT AS week, strftime(\"date\", '%A') AS weekday "
    "FROM (SELECT DISTINCT CAST(\"DATE\" AS DATE) AS \"date\" FROM sales_bronze) d"
)
FACT_SALES_BODY = (
    "SELECT s.\"DATE\" AS \"date\", b.brand_id, "
    f"{key_sql('s.BTLR_ORG_LVL_C_DESC')} AS distributor_id, c.channel_id, "
    f"{key_sql("COALESCE(s.REGION, 'None')")} AS region_id, s.USD_VOLUME "
    "FROM sales_bronze s LEFT JOIN dim_brand b ON s.CE_BRAND_FLVR = b.CE_BRAND_FLVR "
    "LEFT JOIN dim_channel c ON s.TRADE_CHNL_DESC = c.TRADE_CHNL_DESC"
)
FACT_UNIQUE_BODY = (
    f"SELECT s.\"DATE\" AS \"date\", {key_sql('s.CE_BRAND_FLVR')} AS brand_id, "
    f"{key_sql('s.BTLR_ORG_LVL_C_DESC')} AS distributor_id, c.channel_id, "
    f"{key_sql("COALESCE(s.REGION, 'None')")} AS region_id, s.USD_VOLUME "
    "FROM sales_bronze s LEFT JOIN dim_channel c ON s.TRADE_CHNL_DESC = c.TRADE_CHNL_DESC"
)

WITH_STAR = (f"{WITH_BRONZE}, dim_brand AS ({DIM_BRAND_BODY}), dim_distributor AS ({DIM_DISTRIBUTOR_BODY}), "
             f"dim_region AS ({DIM_REGION_BODY}), dim_channel AS ({DIM_CHANNEL_BODY}), "
             f"fact_sales AS ({FACT_SALES_BODY}), fact_unique AS ({FACT_UNIQUE_BODY})")

DIM_BRAND_SQL = f"{WITH_STAR} {DIM_BRAND_BODY}"
DIM_DISTRIBUTOR_SQL = f"{WITH_STAR} {DIM_DISTRIBUTOR_BODY}"
DIM_REGION_SQL = f"{WITH_STAR} {DIM_REGION_BODY}"
DIM_CHANNEL_SQL = f"{WITH_STAR} {DIM_CHANNEL_BODY}"
DIM_DATE_SQL = f"{WITH_STAR} {DIM_DATE_BODY}"
DIM_DATE_DAILY_SQL = f"{WITH_STAR} {DIM_DATE_DAILY_BODY}"
# The two facts without created_at.
FACT_SALES_SQL = f"{WITH_STAR} SELECT * FROM fact_sales"
FACT_SALES_UNIQUE_KEYS_SQL = f"{WITH_STAR} SELECT * FROM fact_unique"

ROUTE_RAW_FILES_SQL = """
WITH k AS (
  SELECT path, CASE
    WHEN suffix(path, '.csv') AND contains(lower(path), 'sales') THEN 'sales'
    WHEN suffix(path, '.csv') AND contains(lower(path), 'channel') THEN 'channel'
    ELSE 'ignored' END AS kind
  FROM landing_objects)
SELECT path, kind, kind <> 'ignored' AND path = max(path) OVER (PARTITION BY kind) AS is_latest FROM k
"""

SALES_TOP3_TRADEGROUPS_BY_REGION_SQL = f"""{WITH_STAR}
SELECT region, trade_group, total_sales_usd FROM (
  SELECT region, trade_group, t::DOUBLE AS total_sales_usd,
         row_number() OVER (PARTITION BY region ORDER BY t DESC, trade_group) AS rn
  FROM (SELECT d.BTLR_ORG_LVL_C_DESC AS region, c.TRADE_CHNL_DESC AS trade_group, sum(f.USD_VOLUME) AS t
        FROM fact_sales f JOIN dim_distributor d ON f.distributor_id = d.distributor_id
        JOIN dim_channel c ON f.channel_id = c.channel_id GROUP BY 1, 2) a) r
WHERE rn <= 3
"""

BRAND_MONTH_TOTALS_BODY = (
    "SELECT b.brand AS brand_name, year(f.\"date\")::BIGINT AS year, month(f.\"date\")::BIGINT AS month, "
    "sum(f.USD_VOLUME) AS t FROM fact_sales f JOIN dim_brand b ON f.brand_id = b.brand_id GROUP BY 1, 2, 3"
)
SALES_BY_BRAND_MONTH_SQL = (f"{WITH_STAR} SELECT brand_name, year, month, round(t, 2)::DOUBLE AS total_sales_usd "
                            f"FROM ({BRAND_MONTH_TOTALS_BODY}) a")

DISTRIBUTOR_BRAND_TOTALS_BODY = (
    "SELECT d.BTLR_ORG_LVL_C_DESC AS region, b.brand AS brand_name, sum(f.USD_VOLUME) AS t "
    "FROM fact_sales f JOIN dim_brand b ON f.brand_id = b.brand_id "
    "JOIN dim_distributor d ON f.distributor_id = d.distributor_id GROUP BY 1, 2"
)
LOWEST_BRAND_BY_REGION_SQL = f"""{WITH_STAR}
SELECT region, brand_name, t::DOUBLE AS total_sales_usd FROM (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY t, brand_name) AS rn
  FROM ({DISTRIBUTOR_BRAND_TOTALS_BODY}) a) r WHERE rn = 1
"""
SALES_MARKET_SHARE_BY_REGION_SQL = f"""{WITH_STAR}
SELECT region, brand_name, t::DOUBLE AS total_sales_usd,
       CASE WHEN sum(t) OVER (PARTITION BY region) <> 0
            THEN t::DOUBLE / (sum(t) OVER (PARTITION BY region))::DOUBLE END AS share
FROM ({DISTRIBUTOR_BRAND_TOTALS_BODY}) a
"""
SALES_GROWTH_MONTHLY_BY_BRAND_SQL = f"""{WITH_STAR}, m AS (
  SELECT brand_name, year, month, round(t, 2)::DOUBLE AS total_sales_usd FROM ({BRAND_MONTH_TOTALS_BODY}) a)
SELECT m.*, p.total_sales_usd AS prev_sales_usd,
       CASE WHEN p.total_sales_usd <> 0 THEN (m.total_sales_usd - p.total_sales_usd) / p.total_sales_usd END AS growth
FROM m LEFT JOIN m p ON p.brand_name = m.brand_name AND p.year * 12 + p.month = m.year * 12 + m.month - 1
"""
SALES_CHANNEL_MIX_OVER_TIME_SQL = f"""{WITH_STAR}, a AS (
  SELECT year(f."date")::BIGINT AS year, month(f."date")::BIGINT AS month, c.TRADE_CHNL_DESC AS channel,
         sum(f.USD_VOLUME) AS t
  FROM fact_sales f JOIN dim_channel c ON f.channel_id = c.channel_id GROUP BY 1, 2, 3)
SELECT year, month, channel, t::DOUBLE AS total_sales_usd,
       CASE WHEN sum(t) OVER (PARTITION BY year, month) <> 0
            THEN t::DOUBLE / (sum(t) OVER (PARTITION BY year, month))::DOUBLE END AS share
FROM a
"""
DISTRIBUTOR_PORTFOLIO_DIVERSITY_SQL = f"""{WITH_STAR}, p AS (SELECT DISTINCT BTLR_ORG_LVL_C_DESC AS distributor, CE_BRAND_FLVR FROM sales_bronze)
SELECT d.BTLR_ORG_LVL_C_DESC AS distributor,
  (SELECT count(DISTINCT b.brand) FROM p JOIN dim_brand b ON p.CE_BRAND_FLVR = b.CE_BRAND_FLVR
   WHERE p.distributor = d.BTLR_ORG_LVL_C_DESC)::BIGINT AS n_brands,
  (SELECT count(*) FROM p WHERE p.distributor = d.BTLR_ORG_LVL_C_DESC)::BIGINT AS n_products
FROM dim_distributor d
"""
FACT_SALE_IDS_COUNTS_SQL = f"{WITH_STAR} SELECT count(*) AS n FROM fact_unique"

# Bronze sales with the two audit flags, for the reports that need them.
SALES_FLAGGED_SQL = (
    "SELECT " + ", ".join(_bronze_col(c) for c in SALES_COLUMNS) + ", INPUT_FILE, "
    f"COALESCE({money_sql('VOLUME')}, 0::DECIMAL(18,4)) AS USD_VOLUME, "
    f"{date_value_sql('\"DATE\"')} IS NULL AS DATE_DEFAULTED, "
    f"(VOLUME IS NOT NULL AND {money_sql('VOLUME')} IS NULL) AS AMOUNT_INVALID "
    f"FROM ({SALES_KEPT_SQL}) k"
)
WITH_FLAGGED = f"{WITH_STAR}, sales_flagged AS ({SALES_FLAGGED_SQL})"

SALES_BY_DISTRIBUTOR_MONTH_SQL = f"""{WITH_STAR}
SELECT BTLR_ORG_LVL_C_DESC AS distributor, year("DATE")::BIGINT AS year, month("DATE")::BIGINT AS month,
       sum(USD_VOLUME)::DOUBLE AS total_sales_usd, count(*)::BIGINT AS n_lines
FROM sales_bronze GROUP BY 1, 2, 3
"""
SALES_BY_REGION_MONTH_SQL = f"""{WITH_STAR}
SELECT REGION AS region_name,
       CASE WHEN REGION IS NULL OR REGION = '' THEN 'UNK' ELSE substr(upper(REGION), 1, 3) END AS region_code,
       year("DATE")::BIGINT AS year, month("DATE")::BIGINT AS month, sum(USD_VOLUME)::DOUBLE AS total_sales_usd
FROM sales_bronze GROUP BY REGION, 3, 4
"""
LINE_BRAND_MONTH_BODY = (
    f"SELECT {brand_sql('BRAND_NM')} AS brand, year(\"DATE\")::BIGINT AS year, month(\"DATE\")::BIGINT AS month, "
    "sum(USD_VOLUME) AS month_total FROM sales_bronze GROUP BY 1, 2, 3"
)
RUNNING_TOTAL_BY_BRAND_SQL = f"""{WITH_STAR}, m AS ({LINE_BRAND_MONTH_BODY})
SELECT brand, year, month, month_total::DOUBLE AS month_total,
       (sum(month_total) OVER (PARTITION BY brand ORDER BY year, month ROWS UNBOUNDED PRECEDING))::DOUBLE AS running_total
FROM m
"""
MOVING_AVERAGE_3M_BY_BRAND_SQL = f"""{WITH_STAR}, m AS ({LINE_BRAND_MONTH_BODY})
SELECT a.brand, a.year, a.month, a.month_total::DOUBLE AS month_total,
       (SELECT sum(b.month_total) FROM m b WHERE b.brand = a.brand
          AND b.year * 12 + b.month BETWEEN a.year * 12 + a.month - 2 AND a.year * 12 + a.month)::DOUBLE / 3 AS avg_3m
FROM m a
"""
YOY_GROWTH_BY_BRAND_SQL = f"""{WITH_STAR}, m AS ({LINE_BRAND_MONTH_BODY})
SELECT a.brand, a.year, a.month, a.month_total::DOUBLE AS month_total, p.month_total::DOUBLE AS prev_year_total,
       CASE WHEN p.month_total <> 0 THEN (a.month_total::DOUBLE - p.month_total::DOUBLE) / p.month_total::DOUBLE END AS yoy
FROM m a LEFT JOIN m p ON p.brand = a.brand AND p.year = a.year - 1 AND p.month = a.month
"""
PARETO_BRANDS_BY_DISTRIBUTOR_SQL = f"""{WITH_STAR}, t AS (
  SELECT BTLR_ORG_LVL_C_DESC AS distributor, {brand_sql('BRAND_NM')} AS brand, sum(USD_VOLUME) AS t
  FROM sales_bronze GROUP BY 1, 2 HAVING sum(USD_VOLUME) > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY distributor ORDER BY t DESC, brand) AS position,
             sum(t) OVER (PARTITION BY distributor ORDER BY t DESC, brand ROWS UNBOUNDED PRECEDING) AS upto,
             sum(t) OVER (PARTITION BY distributor) AS base FROM t)
SELECT distributor, position::BIGINT AS position, brand, t::DOUBLE AS total_sales_usd,
       upto::DOUBLE / base::DOUBLE AS cum_share
FROM r WHERE upto - t < base * 0.8
"""
DAILY_SALES_GAP_FILLED_SQL = f"""{WITH_FLAGGED}, d AS (
  SELECT BTLR_ORG_LVL_C_DESC AS distributor, CAST("DATE" AS DATE) AS day, sum(USD_VOLUME) AS t, count(*) AS n
  FROM sales_flagged WHERE NOT DATE_DEFAULTED GROUP BY 1, 2),
s AS (SELECT distributor, min(day) AS f, max(day) AS l FROM d GROUP BY 1),
g AS (SELECT distributor, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT g.distributor, g.day, COALESCE(d.t::DOUBLE, 0.0) AS total_sales_usd, COALESCE(d.n, 0)::BIGINT AS n_lines
FROM g LEFT JOIN d ON g.distributor = d.distributor AND g.day = d.day
"""
DISTRIBUTOR_CHANNEL_PIVOT_SQL = f"""{WITH_STAR}, l AS (
  SELECT s.BTLR_ORG_LVL_C_DESC AS distributor, s.USD_VOLUME AS v, c.TRADE_GROUP_DESC AS g
  FROM sales_bronze s LEFT JOIN dim_channel c ON s.TRADE_CHNL_DESC = c.TRADE_CHNL_DESC)
SELECT distributor,
  COALESCE(sum(v) FILTER (WHERE g = 'GROCERY'), 0)::DOUBLE AS grocery,
  COALESCE(sum(v) FILTER (WHERE g = 'CONVENIENCE'), 0)::DOUBLE AS convenience,
  COALESCE(sum(v) FILTER (WHERE g = 'ON PREMISE'), 0)::DOUBLE AS on_premise,
  COALESCE(sum(v) FILTER (WHERE g = 'LEISURE'), 0)::DOUBLE AS leisure,
  COALESCE(sum(v) FILTER (WHERE g = 'TRAVEL'), 0)::DOUBLE AS travel,
  COALESCE(sum(v) FILTER (WHERE g = 'INSTITUTIONAL'), 0)::DOUBLE AS institutional,
  COALESCE(sum(v) FILTER (WHERE g = 'OTHER'), 0)::DOUBLE AS other,
  COALESCE(sum(v) FILTER (WHERE g IS NOT NULL AND g NOT IN ('GROCERY', 'CONVENIENCE', 'ON PREMISE', 'LEISURE',
    'TRAVEL', 'INSTITUTIONAL', 'OTHER')), 0)::DOUBLE AS other_groups,
  COALESCE(sum(v) FILTER (WHERE g IS NULL), 0)::DOUBLE AS unmatched,
  sum(v)::DOUBLE AS total
FROM l GROUP BY 1
"""
WEEKLY_SALES_ISO_SQL = f"""{WITH_STAR}
SELECT isoyear("DATE")::BIGINT AS iso_year, week("DATE")::BIGINT AS iso_week,
       sum(USD_VOLUME)::DOUBLE AS total_sales_usd, count(*)::BIGINT AS n_lines
FROM sales_bronze GROUP BY 1, 2
"""
TOP_BRANDS_OVERALL_SQL = f"""{WITH_STAR}, t AS (
  SELECT {brand_sql('BRAND_NM')} AS brand, sum(USD_VOLUME) AS t FROM sales_bronze GROUP BY 1)
SELECT rank, brand, total_sales_usd FROM (
  SELECT row_number() OVER (ORDER BY t DESC, brand)::BIGINT AS rank, brand, t::DOUBLE AS total_sales_usd FROM t)
WHERE rank <= 10
"""
BRAND_RANK_PER_DISTRIBUTOR_SQL = f"""{WITH_STAR}, t AS (
  SELECT BTLR_ORG_LVL_C_DESC AS distributor, {brand_sql('BRAND_NM')} AS brand, sum(USD_VOLUME) AS t
  FROM sales_bronze GROUP BY 1, 2)
SELECT distributor, brand, t::DOUBLE AS total_sales_usd,
       dense_rank() OVER (PARTITION BY distributor ORDER BY t DESC)::BIGINT AS rank FROM t
"""
SALES_BY_CHANNEL_GROUP_ROLLUP_SQL = f"""{WITH_STAR}, l AS (
  SELECT c.TRADE_GROUP_DESC AS trade_group, c.TRADE_TYPE_DESC AS trade_type, s.USD_VOLUME AS v
  FROM sales_bronze s JOIN dim_channel c ON s.TRADE_CHNL_DESC = c.TRADE_CHNL_DESC)
SELECT 'type' AS level, trade_group, trade_type, sum(v)::DOUBLE AS total_sales_usd, count(*)::BIGINT AS n_lines
FROM l GROUP BY 2, 3
UNION ALL
SELECT 'group', trade_group, NULL, sum(v)::DOUBLE, count(*)::BIGINT FROM l GROUP BY 2
UNION ALL
SELECT 'all', NULL, NULL, sum(v)::DOUBLE, count(*)::BIGINT FROM l
"""

# Routed lines after null tokens, with an empty-line flag; nothing dropped or filled.
SALES_LINES_SQL = (f"SELECT *, (" + " AND ".join(f'"{c}" IS NULL' for c in SALES_COLUMNS)
                   + f") AS EMPTY_LINE FROM ({SALES_TOKENS_SQL}) t")
WITH_LINES = f"{WITH_FLAGGED}, lines AS ({SALES_LINES_SQL})"

PARSE_MONEY_VALUES_SQL = f"""{WITH_LINES}
SELECT VOLUME AS volume_text, COALESCE({money_sql('VOLUME')}, 0::DECIMAL(18,4)) AS usd_volume,
       {money_sql('VOLUME')} IS NOT NULL AS valid, count(*)::BIGINT AS n_lines
FROM lines WHERE NOT EMPTY_LINE AND VOLUME IS NOT NULL GROUP BY VOLUME
"""
PARSE_DATE_VALUES_SQL = f"""{WITH_LINES}
SELECT "DATE" AS date_text, {date_format_sql('"DATE"')} AS matched_format, {sale_date_sql('"DATE"')} AS parsed,
       count(*)::BIGINT AS n_lines
FROM lines WHERE NOT EMPTY_LINE AND "DATE" IS NOT NULL GROUP BY "DATE"
"""
BRAND_NAME_SPLIT_SQL = f"""{WITH_STAR}
SELECT BRAND_NM AS brand_nm, {brand_sql('BRAND_NM')} AS brand, {flavor_sql('BRAND_NM')} AS flavor,
       count(*)::BIGINT AS n_lines FROM sales_bronze GROUP BY BRAND_NM
"""
BRAND_NAME_VARIANTS_SQL = f"""{WITH_STAR}, n AS (
  SELECT BRAND_NM, count(*) AS c,
         upper(strip_accents(regexp_replace({stripped_sql('BRAND_NM')}, '{WS}+', ' ', 'g'))) AS normalized_name
  FROM sales_bronze WHERE BRAND_NM IS NOT NULL GROUP BY BRAND_NM)
SELECT normalized_name, count(*)::BIGINT AS n_variants, list_sort(list(BRAND_NM)) AS variants,
       sum(c)::BIGINT AS n_lines
FROM n GROUP BY normalized_name HAVING count(*) >= 2
"""
BRAND_PREVIEW_SQL = f"""{WITH_STAR}, p AS (SELECT DISTINCT CE_BRAND_FLVR, BRAND_NM FROM sales_bronze)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY CE_BRAND_FLVR NULLS FIRST, BRAND_NM NULLS FIRST)::BIGINT AS rank,
         CE_BRAND_FLVR, BRAND_NM, {brand_sql('BRAND_NM')} AS brand, {flavor_sql('BRAND_NM')} AS flavor FROM p)
WHERE rank <= 5
"""
BRAND_CODE_FANOUT_REPORT_SQL = f"""{WITH_STAR}, c AS (
  SELECT CE_BRAND_FLVR, count(DISTINCT COALESCE(BRAND_NM, chr(0) || 'null')) AS n_names, count(*) AS n_lines,
         sum(USD_VOLUME) AS t FROM sales_bronze GROUP BY 1)
SELECT CE_BRAND_FLVR, n_names::BIGINT AS n_names, n_lines::BIGINT AS n_lines,
       (n_lines * (n_names - 1))::BIGINT AS extra_fact_rows, (t * (n_names - 1))::DOUBLE AS extra_usd
FROM c WHERE n_names > 1
"""
UNMATCHED_CHANNEL_REPORT_SQL = f"""{WITH_STAR}
SELECT s.TRADE_CHNL_DESC AS channel, count(*)::BIGINT AS n_lines, sum(USD_VOLUME)::DOUBLE AS total_sales_usd,
       upper({stripped_sql('s.TRADE_CHNL_DESC')}) IN (SELECT upper({stripped_sql('TRADE_CHNL_DESC')}) FROM dim_channel)
         AS near_match
FROM sales_bronze s WHERE s.TRADE_CHNL_DESC NOT IN (SELECT TRADE_CHNL_DESC FROM dim_channel)
GROUP BY s.TRADE_CHNL_DESC
"""
CHANNEL_LOOKUP_CONFLICTS_SQL = f"""{WITH_STAR}, p AS (SELECT DISTINCT TRADE_CHNL_DESC, TRADE_GROUP_DESC, TRADE_TYPE_DESC FROM channel_bronze)
SELECT TRADE_CHNL_DESC AS channel, count(*)::BIGINT AS n_variants,
       list_sort(list_distinct(list(TRADE_GROUP_DESC))) AS groups, list_sort(list_distinct(list(TRADE_TYPE_DESC))) AS types,
       min({{'g': TRADE_GROUP_DESC, 't': TRADE_TYPE_DESC}}).g AS kept_group,
       min({{'g': TRADE_GROUP_DESC, 't': TRADE_TYPE_DESC}}).t AS kept_type
FROM p GROUP BY 1 HAVING count(*) > 1
"""
_LOOKUP_TOKENS = "SELECT " + ", ".join(_tok(c) for c in LOOKUP_COLUMNS) + f" FROM ({LATEST_LOOKUP_SQL}) l"
CLEANING_AUDIT_CHANNEL_SQL = f"""WITH t AS ({_LOOKUP_TOKENS}), d AS (SELECT DISTINCT * FROM t)
SELECT (SELECT count(*) FROM t)::BIGINT AS rows_in,
       ((SELECT count(*) FROM t) - (SELECT count(*) FROM d))::BIGINT AS duplicates_removed,
       (SELECT count(*) FROM d)::BIGINT AS rows_out,
       CASE WHEN (SELECT count(*) FROM t) > 0 THEN (SELECT count(*) FROM d) * 100.0 / (SELECT count(*) FROM t) END::DOUBLE AS pct_kept,
       (SELECT count(*) FROM d WHERE TRADE_CHNL_DESC IS NULL)::BIGINT AS filled_channel,
       (SELECT count(*) FROM d WHERE TRADE_GROUP_DESC IS NULL)::BIGINT AS filled_group,
       (SELECT count(*) FROM d WHERE TRADE_TYPE_DESC IS NULL)::BIGINT AS filled_type
"""
CLEANING_AUDIT_SALES_SQL = f"""{WITH_LINES}, c AS (
  SELECT count(*) AS rows_in, count(*) FILTER (WHERE EMPTY_LINE) AS empty_rows,
    count(*) FILTER (WHERE NOT EMPTY_LINE AND "DATE" IS NULL) AS filled_date,
    count(*) FILTER (WHERE NOT EMPTY_LINE AND CE_BRAND_FLVR IS NULL) AS filled_code,
    count(*) FILTER (WHERE NOT EMPTY_LINE AND BTLR_ORG_LVL_C_DESC IS NULL) AS filled_distributor,
    count(*) FILTER (WHERE NOT EMPTY_LINE AND TRADE_CHNL_DESC IS NULL) AS filled_channel,
    count(*) FILTER (WHERE NOT EMPTY_LINE AND VOLUME IS NOT NULL AND {money_sql('VOLUME')} IS NULL) AS bad_amounts,
    count(*) FILTER (WHERE NOT EMPTY_LINE AND {date_value_sql('"DATE"')} IS NULL) AS bad_dates
  FROM lines),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM sales_bronze))
SELECT rows_in::BIGINT AS rows_in, empty_rows::BIGINT AS empty_rows, (rows_in - empty_rows)::BIGINT AS rows_out,
  CASE WHEN rows_in > 0 THEN (rows_in - empty_rows) * 100.0 / rows_in END::DOUBLE AS pct_kept,
  filled_date::BIGINT AS filled_date, filled_code::BIGINT AS filled_code,
  filled_distributor::BIGINT AS filled_distributor, filled_channel::BIGINT AS filled_channel,
  bad_amounts::BIGINT AS bad_amounts, bad_dates::BIGINT AS bad_dates,
  (rows_in - empty_rows - d.n)::BIGINT AS repeated_rows
FROM c, d
"""
_RAW_PROFILE = " UNION ALL ".join(
    f"SELECT 'raw' AS stage, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS n, count(*) AS rows, "
    f"{len(SALES_COLUMNS)} AS columns FROM raw" for c in SALES_COLUMNS)
_BRONZE_PROFILE_COLS = SALES_COLUMNS + ["INPUT_FILE", "USD_VOLUME", "LOADED_AT", "SOURCE_FILE"]
_BRONZE_PROFILE = " UNION ALL ".join(
    f"SELECT 'bronze', '{c}', count(*) FILTER (WHERE \"{c}\" IS NULL), count(*), {len(_BRONZE_PROFILE_COLS)} "
    "FROM (SELECT *, now() AS LOADED_AT FROM sales_bronze)" for c in _BRONZE_PROFILE_COLS)
NULL_PROFILE_SALES_SQL = f"""{WITH_LINES}, raw AS (SELECT * EXCLUDE (INPUT_FILE, EMPTY_LINE) FROM lines)
SELECT stage, column_name, n::BIGINT AS null_count, n * 100.0 / rows AS null_pct, rows::BIGINT AS rows,
       columns::BIGINT AS columns
FROM ({_RAW_PROFILE} UNION ALL {_BRONZE_PROFILE}) p WHERE n > 0
"""
MEASURE_STATS_SQL = f"""{WITH_STAR}
SELECT 'sales_bronze' AS table_name, min(USD_VOLUME)::DOUBLE AS min_usd, max(USD_VOLUME)::DOUBLE AS max_usd,
       avg(USD_VOLUME)::DOUBLE AS mean_usd FROM sales_bronze
UNION ALL
SELECT 'fact_sales', min(USD_VOLUME)::DOUBLE, max(USD_VOLUME)::DOUBLE, avg(USD_VOLUME)::DOUBLE FROM fact_sales
"""
COUNT_DISTINCT_REGION_KEYS_SQL = f"{WITH_STAR} SELECT count(DISTINCT region_id)::BIGINT AS n_region_keys FROM fact_sales"
FACT_DIMENSION_INTEGRITY_SQL = f"{WITH_STAR} " + " UNION ALL ".join(
    f"SELECT '{k}' AS key_column, count(*)::BIGINT AS fact_rows, count(*) FILTER (WHERE f.{k} IS NULL)::BIGINT AS null_keys, "
    f"count(*) FILTER (WHERE f.{k} IS NOT NULL AND f.{k} NOT IN (SELECT {k} FROM {d}))::BIGINT AS orphan_keys "
    "FROM fact_sales f"
    for k, d in [("brand_id", "dim_brand"), ("distributor_id", "dim_distributor"),
                 ("channel_id", "dim_channel"), ("region_id", "dim_region")])
RECONCILE_BRONZE_FACT_SQL = f"""{WITH_STAR}, b AS (SELECT count(*) AS r, COALESCE(sum(USD_VOLUME), 0) AS u FROM sales_bronze),
f AS (SELECT count(*) AS r, COALESCE(sum(USD_VOLUME), 0) AS u FROM fact_sales)
SELECT b.r::BIGINT AS bronze_rows, b.u::DECIMAL(38,4) AS bronze_usd, f.r::BIGINT AS fact_rows,
       f.u::DECIMAL(38,4) AS fact_usd, (f.r - b.r)::BIGINT AS fanout_rows, (f.u - b.u)::DECIMAL(38,4) AS fanout_usd
FROM b, f
"""
QUARANTINE_INVALID_SALES_SQL = f"""{WITH_LINES}, r AS (
  SELECT l.INPUT_FILE, l."DATE", l.CE_BRAND_FLVR, l.BTLR_ORG_LVL_C_DESC, l.TRADE_CHNL_DESC, l.VOLUME,
    list_filter([
      CASE WHEN l.VOLUME IS NOT NULL AND {money_sql('l.VOLUME')} IS NULL THEN 'bad_amount' END,
      CASE WHEN l."DATE" IS NOT NULL AND {date_value_sql('l."DATE"')} IS NULL THEN 'bad_date' END,
      CASE WHEN l.VOLUME IS NULL THEN 'missing_amount' END,
      CASE WHEN l.CE_BRAND_FLVR IS NULL THEN 'missing_code' END,
      CASE WHEN l."DATE" IS NULL THEN 'missing_date' END,
      CASE WHEN l.BTLR_ORG_LVL_C_DESC IS NULL THEN 'missing_distributor' END,
      CASE WHEN c.TRADE_CHNL_DESC IS NULL THEN 'unknown_channel' END], lambda x: x IS NOT NULL) AS reasons
  FROM lines l LEFT JOIN dim_channel c ON l.TRADE_CHNL_DESC = c.TRADE_CHNL_DESC WHERE NOT l.EMPTY_LINE)
SELECT * FROM r WHERE len(reasons) > 0
"""
FILE_INGEST_SUMMARY_SQL = f"""{WITH_LINES}, p AS (
  SELECT INPUT_FILE AS path, count(*) AS n_lines, count(*) FILTER (WHERE EMPTY_LINE) AS n_empty FROM lines GROUP BY 1),
b AS (SELECT INPUT_FILE AS path, sum(USD_VOLUME) AS usd_total,
        min("DATE") FILTER (WHERE NOT DATE_DEFAULTED) AS min_date, max("DATE") FILTER (WHERE NOT DATE_DEFAULTED) AS max_date,
        count(*) FILTER (WHERE DATE_DEFAULTED) AS n_default_dates FROM sales_flagged GROUP BY 1)
SELECT p.path, p.n_lines::BIGINT AS n_lines, p.n_empty::BIGINT AS n_empty,
       COALESCE(b.usd_total, 0)::DECIMAL(38,4) AS usd_total, b.min_date, b.max_date,
       COALESCE(b.n_default_dates, 0)::BIGINT AS n_default_dates, o.landed_at, o.content_md5
FROM p LEFT JOIN b ON p.path = b.path LEFT JOIN landing_objects o ON o.path = p.path
"""
RESENT_FILE_DETECTION_SQL = """
WITH f AS (SELECT path, landed_at, content_md5,
                  row_number() OVER (PARTITION BY content_md5 ORDER BY landed_at, path) AS rn
           FROM landing_objects WHERE suffix(path, '.csv') AND contains(lower(path), 'sales'))
SELECT c.content_md5, o.path AS original_path, c.path AS copy_path, c.landed_at AS copy_landed_at,
       (SELECT count(*) FROM sales_raw s WHERE s.input_file = c.path)::BIGINT AS copy_lines
FROM f c JOIN f o ON c.content_md5 = o.content_md5 AND o.rn = 1 WHERE c.rn > 1
"""
LATE_ARRIVALS_REPORT_SQL = f"""{WITH_LINES}, files AS (SELECT DISTINCT INPUT_FILE AS path FROM lines),
d AS (SELECT s.INPUT_FILE AS path, date_diff('day', CAST(s."DATE" AS DATE), CAST(timezone('UTC', o.landed_at) AS DATE)) AS lag
      FROM sales_flagged s JOIN landing_objects o ON o.path = s.INPUT_FILE WHERE NOT s.DATE_DEFAULTED)
SELECT f.path, o.landed_at, count(d.lag)::BIGINT AS n_dated, count(*) FILTER (WHERE d.lag > 30)::BIGINT AS n_late,
       max(d.lag)::BIGINT AS max_lag_days
FROM files f JOIN landing_objects o ON o.path = f.path LEFT JOIN d ON d.path = f.path
GROUP BY f.path, o.landed_at
"""
_RAW_CONTENT = ", ".join(f'"{c}"' for c in SALES_COLUMNS)
DUPLICATE_LINE_REPORT_SQL = f"""WITH r AS ({ROUTED_SALES_SQL}),
pc AS (SELECT input_file AS path, {_RAW_CONTENT}, count(*) AS n FROM r GROUP BY ALL),
sp AS (SELECT {_RAW_CONTENT}, count(*) AS nf FROM pc GROUP BY ALL),
j AS (SELECT pc.path, pc.n, sp.nf FROM pc JOIN sp ON """ + " AND ".join(
    f'pc."{c}" IS NOT DISTINCT FROM sp."{c}"' for c in SALES_COLUMNS) + """)
SELECT path, sum(n)::BIGINT AS n_lines, (sum(n) - count(*))::BIGINT AS repeats_within,
       COALESCE(sum(n) FILTER (WHERE nf > 1), 0)::BIGINT AS shared_lines
FROM j GROUP BY path
"""
HOT_KEY_SKEW_REPORT_SQL = f"""{WITH_STAR}, c AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n FROM sales_bronze GROUP BY 2"
    for c in ["CE_BRAND_FLVR", "BTLR_ORG_LVL_C_DESC", "OUTLET_CD", "TRADE_CHNL_DESC"]) + """),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value NULLS FIRST) AS rank FROM c)
SELECT column_name, rank::BIGINT AS rank, value, n::BIGINT AS n_lines,
       n / (SELECT count(*) FROM sales_bronze) AS share FROM r WHERE rank <= 3
"""
_VERSIONS = f"""v AS (SELECT input_file AS version, {', '.join(_tok(c) for c in LOOKUP_COLUMNS)}
  FROM channel_raw WHERE suffix(input_file, '.csv') AND contains(lower(input_file), 'channel')
    AND NOT contains(lower(input_file), 'sales')),
vd AS (SELECT DISTINCT version, """ + ", ".join(f"COALESCE(\"{c}\", 'UNKNOWN') AS \"{c}\"" for c in LOOKUP_COLUMNS) + """ FROM v),
red AS (SELECT version, TRADE_CHNL_DESC AS channel,
          min({'g': TRADE_GROUP_DESC, 't': TRADE_TYPE_DESC}) AS k FROM vd GROUP BY 1, 2)"""
LOOKUP_VERSION_DIFF_SQL = f"""WITH {_VERSIONS},
vs AS (SELECT version, row_number() OVER (ORDER BY version DESC) AS pos FROM (SELECT DISTINCT version FROM red)),
n AS (SELECT r.channel, r.k FROM red r JOIN vs ON r.version = vs.version AND vs.pos = 1),
o AS (SELECT r.channel, r.k FROM red r JOIN vs ON r.version = vs.version AND vs.pos = 2),
j AS (SELECT COALESCE(o.channel, n.channel) AS channel, o.k.g AS old_group, o.k.t AS old_type,
             n.k.g AS new_group, n.k.t AS new_type
      FROM o FULL JOIN n ON o.channel = n.channel WHERE (SELECT count(*) FROM vs) >= 2)
SELECT channel, CASE WHEN old_group IS NULL THEN 'added' WHEN new_group IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old_group, old_type, new_group, new_type
FROM j WHERE old_group IS NULL OR new_group IS NULL OR old_group <> new_group OR old_type <> new_type
"""

LEGACY_COLUMNS = ["DATA", "CE_BRAND_FLVR", "BRAND_NM", "BTLR_ORG_LVL_C_DESC", "TRADE_CHNL_DESC", "VOLUME_USD", "REGIAO"]
_LEGACY_KEPT = ("SELECT * FROM (SELECT " + ", ".join(_tok(c) for c in LEGACY_COLUMNS)
                + ", input_file FROM legacy_sales_raw) t WHERE NOT ("
                + " AND ".join(f'"{c}" IS NULL' for c in LEGACY_COLUMNS) + ")")
HARMONIZE_LEGACY_EXPORTS_SQL = f"""{WITH_STAR}
SELECT "DATE", CE_BRAND_FLVR, BRAND_NM, BTLR_ORG_LVL_C_DESC, TRADE_CHNL_DESC, VOLUME, REGION, INPUT_FILE, USD_VOLUME,
       'current' AS layout FROM sales_bronze
UNION ALL
SELECT COALESCE(CASE WHEN regexp_full_match(COALESCE(DATA, 'UNKNOWN'), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                     THEN try_strptime(COALESCE(DATA, 'UNKNOWN'), '%d/%m/%Y') END, TIMESTAMP '2000-01-01 00:00:00'),
       COALESCE(CE_BRAND_FLVR, 'UNKNOWN'), BRAND_NM, COALESCE(BTLR_ORG_LVL_C_DESC, 'UNKNOWN'),
       COALESCE(TRADE_CHNL_DESC, 'UNKNOWN'), VOLUME_USD, REGIAO, input_file,
       COALESCE(CASE WHEN regexp_full_match(VOLUME_USD, '-?[0-9]+(,[0-9]+)?')
                     THEN TRY_CAST(replace(VOLUME_USD, ',', '.') AS DECIMAL(18,4)) END, 0::DECIMAL(18,4)),
       'legacy'
FROM ({_LEGACY_KEPT}) l
"""

FACT_MONTHLY_SUMMARY_SQL = f"""{WITH_STAR}
SELECT date_trunc('month', "date")::TIMESTAMP AS "date", brand_id, distributor_id, channel_id, region_id,
       sum(USD_VOLUME) AS USD_VOLUME, count(*)::BIGINT AS n_rows
FROM fact_sales GROUP BY ALL
"""

QUARANTINE_REASON_COUNTS_SQL = (f"SELECT reason, count(*)::BIGINT AS n_lines FROM "
                                f"(SELECT unnest(reasons) AS reason FROM ({QUARANTINE_INVALID_SALES_SQL})) GROUP BY reason")
