"""DuckDB SQL for the input views shared by multiple jobs. Each view is a parenthesised subquery."""

INSTRUMENT = "source, asset_class, ticker"
SERIES = f"{INSTRUMENT}, timeframe"
BAR = "t, o, h, l, c, v, vw, n"
VALID_TIMEFRAME = "regexp_full_match(timeframe, '[1-9][0-9]{0,3}(min|h|d|wk|mo)')"
MULTIPLIER = "try_cast(regexp_extract(timeframe, '^[0-9]+') AS BIGINT)"
UNITS_PER_DAY = "CASE WHEN timeframe LIKE '%min' THEN 1440 WHEN timeframe LIKE '%h' THEN 24 ELSE 1 END"
BAR_DAY = "epoch_ms(t)::DATE"
TRADE_DAY = "make_timestamp(epoch_us(ts))::DATE"


def is_positive_finite(*columns: str) -> str:
    """Return a SQL predicate that checks all given columns are positive and finite."""
    return (
        "("
        + " AND ".join(f"{column} > 0 AND isfinite({column})" for column in columns)
        + ")"
    )


def trim_whitespace(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from `expr`."""
    whitespace_pattern = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


def date_or_null(expr: str) -> str:
    """Return SQL that parses `expr` as a strict YYYY-MM-DD date, yielding null if invalid."""
    return f"CASE WHEN try_cast({expr} AS DATE)::VARCHAR = {expr} AND length({expr}) = 10 THEN {expr}::DATE END"


def json_or_null(expr: str) -> str:
    """Return SQL that parses `expr` as JSON, yielding null if invalid."""
    return f"CASE WHEN json_valid({expr}) THEN {expr}::JSON END"


def has_json_type(json_expr: str, path: str, *types: str) -> str:
    """Return a SQL predicate that checks the JSON value at `path` is missing, null or of one of `types`."""
    return f"coalesce(json_type({json_expr}, '{path}'), 'NULL') IN {('NULL', *types)}"


VALID_BAR = f"t > 0 AND v >= 0 AND {is_positive_finite('o', 'h', 'l', 'c')}"
NEWEST_FIRST = "ORDER BY run_id DESC, row_no DESC"

TRADES = (
    f"(SELECT DISTINCT * FROM ticks WHERE {is_positive_finite('price')} AND size >= 0)"
)
CURRENT_BARS = f"(FROM stored_bars QUALIFY row_number() OVER (PARTITION BY {SERIES}, t {NEWEST_FIRST}) = 1)"
RESULTS = "(SELECT DISTINCT * FROM job_results)"

CLOSES = f"""(
    FROM (SELECT *, {BAR_DAY} AS day FROM stored_bars WHERE timeframe = '1d'
          QUALIFY row_number() OVER (PARTITION BY {INSTRUMENT}, {BAR_DAY} {NEWEST_FIRST}) = 1)
    WHERE t > 0 AND {is_positive_finite("c")})"""

RETURNS = f"""(
    SELECT *, ln(growth) AS r
    FROM (SELECT {INSTRUMENT}, day, c / lag(c) OVER (PARTITION BY {INSTRUMENT} ORDER BY day) AS growth
          FROM {CLOSES})
    WHERE abs(ln(growth)) <= 0.2)"""

EFFECTIVE_SPLITS = f"""(
    SELECT {INSTRUMENT}, ex_day, arg_max(ratio, split_id) AS ratio
    FROM splits WHERE {is_positive_finite("ratio")} AND ex_day <= DATE '2025-11-06' GROUP BY ALL)"""

TRACKED_SERIES = (
    f"(SELECT DISTINCT {SERIES} FROM tracked_series WHERE {VALID_TIMEFRAME})"
)

STORED_WATERMARKS = f"""(
    FROM (SELECT progress_key, timeframe, {date_or_null("last_day")} AS last_day FROM progress_entries)
    WHERE last_day IS NOT NULL)"""
