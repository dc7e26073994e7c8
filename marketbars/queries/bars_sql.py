"""DuckDB reference queries for `marketbars.queries.bars`."""

from marketbars.queries.inputs_sql import (
    BAR_DAY,
    CLOSES,
    CURRENT_BARS,
    EFFECTIVE_SPLITS,
    INSTRUMENT,
    MULTIPLIER,
    NEWEST_FIRST,
    SERIES,
    TRADES,
    UNITS_PER_DAY,
    VALID_BAR,
    VALID_TIMEFRAME,
    is_positive_finite,
)

_INTERVALS = {
    "5min": "5 MINUTE",
    "15min": "15 MINUTE",
    "1h": "1 HOUR",
    "1wk": "7 DAY",
    "2wk": "14 DAY",
    "1mo": "1 MONTH",
    "3mo": "3 MONTH",
}

_ROLLUP_AGGREGATES = f"""
    arg_min(b.o, b.t) AS o, max(b.h) AS h, min(b.l) AS l, arg_max(b.c, b.t) AS c, sum(b.v)::BIGINT AS v,
    sum(b.vw * b.v) FILTER {is_positive_finite("b.vw")} / nullif(sum(b.v) FILTER {is_positive_finite("b.vw")}, 0) AS vw,
    nullif(sum(b.n), 0)::BIGINT AS n"""


def _bucket(timeframe: str, timestamp_expr: str) -> str:
    origin = "1970-01-05" if timeframe.endswith("wk") else "1970-01-01"
    return f"epoch_ms(time_bucket(INTERVAL {_INTERVALS[timeframe]}, {timestamp_expr}, TIMESTAMP '{origin}'))"


def trade_bars_sql(trades_sql: str, timeframe: str) -> str:
    """Return SQL that aggregates trades into bars of the given timeframe."""
    return f"""
    SELECT {INSTRUMENT}, '{timeframe}' AS timeframe, {_bucket(timeframe, "make_timestamp(epoch_us(ts))")} AS t,
           first(price ORDER BY ts, seq) AS o, max(price) AS h, min(price) AS l, last(price ORDER BY ts, seq) AS c,
           sum(size)::BIGINT AS v, sum(price * size) / nullif(sum(size), 0) AS vw, count(*) AS n
    FROM {trades_sql} GROUP BY ALL"""


def rollup_sql(source_tf: str, target_tf: str) -> str:
    """Return SQL that resamples stored bars to a coarser timeframe."""
    return f"""
    SELECT {INSTRUMENT}, '{target_tf}' AS timeframe, {_bucket(target_tf, "epoch_ms(b.t)")} AS t, {_ROLLUP_AGGREGATES}
    FROM (FROM {CURRENT_BARS} WHERE timeframe = '{source_tf}' AND {VALID_BAR}) b GROUP BY 1, 2, 3, 4, 5"""


FIVE_MINUTE_BARS = trade_bars_sql(TRADES, "5min")

CALENDAR_BARS = " UNION ALL ".join(
    trade_bars_sql(TRADES, timeframe) for timeframe in ("1wk", "2wk", "1mo", "3mo")
)

ROLLED_UP_BARS = " UNION ALL ".join(
    rollup_sql(*step)
    for step in (("5min", "15min"), ("5min", "1h"), ("1d", "1wk"), ("1d", "1mo"))
)

SESSION_BARS = f"""
SELECT {INSTRUMENT}, clock::DATE AS day, {_ROLLUP_AGGREGATES}, count(*) AS bars
FROM (SELECT *, timezone('America/New_York', timezone('UTC', epoch_ms(t))) AS clock
      FROM {CURRENT_BARS} WHERE timeframe = '5min' AND asset_class = 'stocks' AND {VALID_BAR}) b
WHERE isodow(clock) <= 5 AND clock::TIME >= TIME '09:30:00' AND clock::TIME < TIME '16:00:00' GROUP BY ALL"""

ADJUSTED_BARS = f"""
SELECT {SERIES}, t, o / factor AS o, h / factor AS h, l / factor AS l, c / factor AS c, v * factor AS v,
       vw / factor AS vw, n, factor
FROM (SELECT *, (SELECT coalesce(product(ratio), 1) FROM {EFFECTIVE_SPLITS} s
                 WHERE s.source = b.source AND s.asset_class = b.asset_class AND s.ticker = b.ticker
                   AND ex_day > {BAR_DAY}) AS factor
      FROM {CURRENT_BARS} b)"""

FILLED_BARS = f"""
WITH kept AS (FROM {CURRENT_BARS} WHERE timeframe = '5min' AND t > 0 AND t % 300000 = 0 AND {is_positive_finite("c")}),
grid AS (SELECT {INSTRUMENT}, unnest(generate_series(min(t), max(t), 300000)) AS t
         FROM kept GROUP BY {INSTRUMENT}, kept.t // 86400000)
SELECT {INSTRUMENT}, grid.t, if(grid.t > k.t, k.c, k.o) AS o, if(grid.t > k.t, k.c, k.h) AS h,
       if(grid.t > k.t, k.c, k.l) AS l, k.c, if(grid.t > k.t, 0, k.v) AS v, grid.t > k.t AS filled
FROM grid ASOF JOIN kept k USING ({INSTRUMENT}, t)"""

_HAS_VALID_PRICES = is_positive_finite("o", "h", "l", "c")

BAR_FAULTS = f"""
SELECT DISTINCT {SERIES}, run_id, row_no, t, concat_ws(',',
    if(t <= 0, 'time', NULL),
    if({VALID_TIMEFRAME} AND regexp_matches(timeframe, '(min|h|d)$')
       AND t % nullif({MULTIPLIER} * (86400000 // {UNITS_PER_DAY}), 0) <> 0, 'grid', NULL),
    if(NOT {_HAS_VALID_PRICES}, 'price', NULL),
    if({_HAS_VALID_PRICES} AND NOT (o BETWEEN l AND h AND c BETWEEN l AND h), 'range', NULL),
    if({_HAS_VALID_PRICES} AND vw <> 0 AND vw NOT BETWEEN l AND h, 'vwap', NULL),
    if(v < 0 OR n < 0, 'volume', NULL)) AS faults
FROM stored_bars WHERE faults <> ''"""

RECONCILED_DAYS = f"""
SELECT {INSTRUMENT}, day, bars, intraday_v, v AS daily_v,
       CASE WHEN v IS NULL THEN 'no_daily' WHEN abs(intraday_v::HUGEINT - v) * 100 > abs(v) THEN 'volume'
            WHEN c <> last_c THEN 'close' ELSE 'ok' END AS status
FROM (SELECT {INSTRUMENT}, {BAR_DAY} AS day, count(*) AS bars, sum(v)::BIGINT AS intraday_v, arg_max(c, t) AS last_c
      FROM {CURRENT_BARS} WHERE timeframe = '5min' AND t > 0 GROUP BY ALL)
LEFT JOIN (SELECT *, {BAR_DAY} AS day FROM {CURRENT_BARS} WHERE timeframe = '1d' AND t > 0
           QUALIFY row_number() OVER (PARTITION BY {INSTRUMENT}, {BAR_DAY} {NEWEST_FIRST}) = 1)
     USING ({INSTRUMENT}, day)"""

SOURCE_AGREEMENT = f"""
WITH kept AS (FROM {CURRENT_BARS} WHERE t > 0 AND {is_positive_finite("c")}),
sizes AS (SELECT {SERIES}, count(*) AS bars FROM kept GROUP BY ALL),
pairs AS (
    SELECT asset_class, ticker, timeframe, a.source AS source_a, b.source AS source_b, a.bars AS a, b.bars AS b
    FROM sizes a JOIN sizes b USING (asset_class, ticker, timeframe) WHERE a.source < b.source),
ratios AS (
    SELECT asset_class, ticker, timeframe, a.source AS source_a, b.source AS source_b,
           greatest(a.c, b.c) / least(a.c, b.c) AS ratio
    FROM kept a JOIN kept b USING (asset_class, ticker, timeframe, t))
SELECT asset_class, ticker, timeframe, source_a, source_b, count(ratio) AS shared,
       max(a) - count(ratio) AS only_a, max(b) - count(ratio) AS only_b,
       count(*) FILTER (ln(ratio) > 0.01) AS disputed, max(ratio) AS worst_ratio
FROM pairs NATURAL LEFT JOIN ratios GROUP BY ALL"""

PRICE_SPIKES = f"""
SELECT seq, {INSTRUMENT}, price, median(price) OVER around AS median_price
FROM {TRADES}
WINDOW around AS (PARTITION BY {INSTRUMENT} ORDER BY ts, seq
                  ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY count(price) OVER around >= 10 AND (price > 4 * median_price OR price < median_price / 4)"""

TRADES_WITH_LAST_BAR = f"""
SELECT seq, {INSTRUMENT}, price, t AS bar_t, c AS bar_c, price / c AS price_ratio
FROM (SELECT *, epoch_us(ts) AS moment FROM {TRADES})
ASOF LEFT JOIN (SELECT *, (t + 300000) * 1000 AS moment FROM {CURRENT_BARS}
                WHERE timeframe = '5min' AND t > 0 AND {is_positive_finite("c")}) USING ({INSTRUMENT}, moment)"""

MARKET_CALENDARS = f"""
WITH seen AS (
    SELECT DISTINCT {INSTRUMENT}, {BAR_DAY} AS day, true AS has_bars FROM stored_bars
    WHERE t > 0 AND (timeframe = '1d' OR timeframe LIKE '%min' OR timeframe LIKE '%h')),
listed_days AS (
    SELECT {INSTRUMENT}, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM seen GROUP BY {INSTRUMENT})
SELECT *, max(if(is_open, day, NULL)) OVER (PARTITION BY source, asset_class ORDER BY day
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_open_day
FROM (SELECT source, asset_class, day, count(*) AS listed, count(has_bars) AS present, 2 * present >= listed AS is_open
      FROM listed_days LEFT JOIN seen USING ({INSTRUMENT}, day) GROUP BY source, asset_class, day)"""


DAILY_PANEL = f"""
WITH good AS (
    FROM (SELECT *, {BAR_DAY} AS day FROM stored_bars WHERE timeframe = '1d'
          QUALIFY row_number() OVER (PARTITION BY {INSTRUMENT}, {BAR_DAY} {NEWEST_FIRST}) = 1)
    ANTI JOIN ({BAR_FAULTS}) USING ({SERIES}, run_id, row_no)),
winners AS MATERIALIZED (
    FROM (SELECT {INSTRUMENT}, day, o, h, l, c, v, coalesce(product(ratio) FILTER (ex_day > day), 1) AS factor
          FROM good LEFT JOIN {EFFECTIVE_SPLITS} USING ({INSTRUMENT}) GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY asset_class, ticker, day ORDER BY source <> 'massive', source) = 1),
days AS (
    SELECT asset_class, ticker, day FROM winners
    UNION
    SELECT asset_class, ticker, day
    FROM (SELECT asset_class, ticker, min(day) AS first, max(day) AS last FROM winners GROUP BY ALL)
    JOIN ({MARKET_CALENDARS}) USING (asset_class) WHERE is_open AND day BETWEEN first AND last)
SELECT asset_class, ticker, days.day, source, w.day AS bar_day,
       {", ".join(f"if(days.day > w.day, w.c, w.{column}) / factor AS {column}" for column in "ohlc")},
       if(days.day > w.day, 0, w.v * factor) AS v, days.day > w.day AS filled
FROM days ASOF JOIN winners w USING (asset_class, ticker, day)"""

SPLIT_FINDINGS = f"""
WITH steps AS (
    SELECT {INSTRUMENT}, day, previous_day, product(ratio) FILTER (ex_day > previous_day AND ex_day <= day) AS ratio,
           c / previous_c AS raw_growth,
           (c / coalesce(product(s.ratio) FILTER (ex_day > day), 1))
               / (previous_c / coalesce(product(s.ratio) FILTER (ex_day > previous_day), 1)) AS growth
    FROM (SELECT {INSTRUMENT}, day, c, lag(day) OVER w AS previous_day, lag(c) OVER w AS previous_c FROM {CLOSES}
          WINDOW w AS (PARTITION BY {INSTRUMENT} ORDER BY day) QUALIFY previous_day IS NOT NULL)
    LEFT JOIN {EFFECTIVE_SPLITS} s USING ({INSTRUMENT}) GROUP BY {INSTRUMENT}, day, previous_day, c, previous_c)
SELECT *, CASE WHEN ratio IS NOT NULL THEN
                   CASE WHEN abs(ln(growth)) <= 0.2 THEN 'confirmed'
                        WHEN abs(ln(raw_growth)) <= 0.2 THEN 'not_in_prices' ELSE 'mismatch' END
               WHEN abs(ln(lag(growth) OVER w)) > 0.2 AND abs(ln(growth * lag(growth) OVER w)) <= 0.2
                 OR abs(ln(lead(growth) OVER w)) > 0.2 AND abs(ln(growth * lead(growth) OVER w)) <= 0.2 THEN 'spike'
               ELSE 'unexplained' END AS status
FROM steps WINDOW w AS (PARTITION BY {INSTRUMENT} ORDER BY day) QUALIFY ratio IS NOT NULL OR abs(ln(growth)) > 0.2"""
