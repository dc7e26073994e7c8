"""DuckDB SQL for the results of `marketbars.queries.analytics`."""

from marketbars.queries.bars_sql import BAR_FAULTS
from marketbars.queries.inputs_sql import (
    BAR_DAY,
    CLOSES,
    CURRENT_BARS,
    EFFECTIVE_SPLITS,
    INSTRUMENT,
    RETURNS,
    SERIES,
    TRADE_DAY,
    TRADES,
    VALID_BAR,
    VALID_TIMEFRAME,
    is_positive_finite,
)
from marketbars.queries.universe_sql import GROUP_MEMBERS

_DAILY_WINDOW = f"PARTITION BY {INSTRUMENT} ORDER BY day"

ADJUSTED_RETURNS = f"""
SELECT *, lag(day) OVER ({_DAILY_WINDOW}) AS previous_day,
       adjusted_close / lag(adjusted_close) OVER ({_DAILY_WINDOW}) AS growth
FROM (SELECT {INSTRUMENT}, day, max(c) / coalesce(product(ratio) FILTER (ex_day > day), 1) AS adjusted_close
      FROM {CLOSES} LEFT JOIN {EFFECTIVE_SPLITS} USING ({INSTRUMENT}) GROUP BY {INSTRUMENT}, day)"""

DRAWDOWNS = f"""
SELECT {INSTRUMENT}, count(*) AS days, arg_max(adjusted_close, day) / arg_min(adjusted_close, day) AS total_growth,
       min(ratio) AS worst_ratio, arg_max(ratio, day) AS last_ratio
FROM (SELECT *, adjusted_close / max(adjusted_close) OVER ({_DAILY_WINDOW}) AS ratio FROM ({ADJUSTED_RETURNS}))
GROUP BY ALL"""

TOP_MOVERS = " UNION ALL ".join(
    f"""
    SELECT source, asset_class, day, '{side}' AS side,
           row_number() OVER (PARTITION BY source, asset_class, day ORDER BY c / o {order}, ticker)::INT AS rank,
           ticker, c / o AS growth
    FROM {CLOSES} WHERE {is_positive_finite("o")} AND c / nullif(o, 0) {comparison} 1 QUALIFY rank <= 10"""
    for side, comparison, order in (("up", ">", "DESC"), ("down", "<", "ASC"))
)

UNUSUAL_VOLUME = f"""
SELECT {INSTRUMENT}, day, v, median(v) OVER past AS usual_v, v / usual_v AS relative_volume
FROM {CLOSES} WHERE v > 0
WINDOW past AS ({_DAILY_WINDOW} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER past = 20 AND v >= 3 * usual_v"""

MARKET_BETAS = f"""
SELECT {INSTRUMENT}, count(*) AS days, stddev_samp(r) AS volatility,
       CASE WHEN max(market) > min(market) THEN covar_samp(r, market) / var_samp(market) END AS beta
FROM (SELECT *, avg(r) OVER (PARTITION BY source, asset_class, day) AS market FROM {RETURNS})
GROUP BY ALL HAVING count(*) >= 30"""

INDEX_LEVELS = f"""
SELECT config_id, group_name, day, count(*) AS members, count(*) FILTER (r > 0) AS advancers,
       count(*) FILTER (r < 0) AS decliners,
       100 * product(avg(growth)) OVER (PARTITION BY config_id, group_name ORDER BY day) AS level
FROM ({GROUP_MEMBERS}) JOIN {RETURNS} USING (ticker)
WHERE source = 'massive' AND asset_class = 'stocks' GROUP BY config_id, group_name, day"""

DOLLAR_RATES = f"""
WITH RECURSIVE links AS (
    SELECT source, day, ticker, c, unnest([ticker[3:5], ticker[6:8]]) AS near, unnest([ticker[6:8], ticker[3:5]]) AS far
    FROM {CLOSES} WHERE asset_class = 'forex' AND regexp_full_match(ticker, 'C:[A-Z]{{6}}')),
rates(source, day, currency, hops, via_ticker, usd_rate) USING KEY (source, day, currency) AS (
    SELECT DISTINCT source, day, 'USD', 0, '', 1::DOUBLE FROM links
    UNION ALL
    SELECT l.source, l.day, far, min(hops) + 1, min(ticker),
           arg_min(if(far = ticker[3:5], usd_rate * c, usd_rate / c), ticker)
    FROM rates r JOIN links l ON l.source = r.source AND l.day = r.day AND near = r.currency
    ANTI JOIN recurring.rates known ON known.source = l.source AND known.day = l.day AND known.currency = far
    GROUP BY l.source, l.day, far)
FROM rates WHERE hops > 0"""

ROLLING_STATISTICS = f"""
SELECT {SERIES}, t, avg(c) OVER recent AS mean_c, mean_c + 2 * stddev_pop(c) OVER recent AS upper_band,
       mean_c - 2 * stddev_pop(c) OVER recent AS lower_band, max(h) OVER recent AS highest_h,
       min(l) OVER recent AS lowest_l, avg(v) OVER recent AS mean_v
FROM {CURRENT_BARS} WHERE {VALID_BAR}
WINDOW recent AS (PARTITION BY {SERIES} ORDER BY t ROWS 19 PRECEDING)
QUALIFY count(*) OVER recent = 20"""

EXPONENTIAL_AVERAGES = f"""
WITH RECURSIVE kept AS MATERIALIZED (
    SELECT {SERIES}, t, c, row_number() OVER bars AS place,
           greatest(abs(h - l), abs(h - lag(c) OVER bars), abs(l - lag(c) OVER bars)) AS true_range
    FROM {CURRENT_BARS} WHERE {VALID_BAR} WINDOW bars AS (PARTITION BY {SERIES} ORDER BY t)),
averages AS (
    SELECT {SERIES}, t, 2::BIGINT AS place, c AS ema_12, c AS ema_26, true_range AS atr_14 FROM kept WHERE place = 1
    UNION ALL
    SELECT {SERIES}, kept.t, place + 1, ema_12 + 2 / 13 * (c - ema_12), ema_26 + 2 / 27 * (c - ema_26),
           (13 * atr_14 + true_range) / 14
    FROM averages JOIN kept USING ({SERIES}, place))
SELECT * EXCLUDE (place) FROM averages"""

RUNNING_VWAP = f"""
SELECT {INSTRUMENT}, t, (sum(v) OVER today)::BIGINT AS day_volume,
       sum(if({is_positive_finite("vw")}, vw, c) * v) OVER today / nullif(day_volume, 0) AS day_vwap
FROM {CURRENT_BARS} WHERE timeframe = '5min' AND t > 0 AND v >= 0 AND {is_positive_finite("c")}
WINDOW today AS (PARTITION BY {INSTRUMENT}, {BAR_DAY} ORDER BY t)"""

_RETURNS_WITH_NORM = f"""(
    SELECT *, sqrt(sum(r * r) OVER (PARTITION BY {INSTRUMENT})) AS norm FROM {RETURNS}
    QUALIFY count(*) OVER (PARTITION BY {INSTRUMENT}) >= 30)"""

_SIMILARITIES = f"""(
    SELECT source, asset_class, a.ticker AS ticker_a, b.ticker AS ticker_b,
           sum(a.r * b.r) / nullif(max(a.norm * b.norm), 0) AS similarity, count(*) AS shared_days
    FROM {_RETURNS_WITH_NORM} a JOIN {_RETURNS_WITH_NORM} b USING (source, asset_class, day)
    WHERE a.ticker <> b.ticker GROUP BY ALL)"""

CORRELATED_PAIRS = (
    f"FROM {_SIMILARITIES} WHERE ticker_a < ticker_b AND similarity >= 0.9"
)

CORRELATION_CLUSTERS = f"""
WITH RECURSIVE links AS MATERIALIZED (FROM {_SIMILARITIES} WHERE similarity >= 0.9),
reach AS (
    SELECT DISTINCT {INSTRUMENT}, ticker AS ticker_a FROM {_RETURNS_WITH_NORM}
    UNION
    SELECT {INSTRUMENT}, ticker_b FROM reach JOIN links USING (source, asset_class, ticker_a))
SELECT {INSTRUMENT}, min(ticker_a) AS cluster_ticker, count(*) AS cluster_size FROM reach GROUP BY ALL"""

# The exact answer, which the search gives for markets that are small enough to be searched in full.
NEAREST_INSTRUMENTS = f"""
SELECT source, asset_class, ticker_a AS ticker, ticker_b AS neighbour,
       row_number() OVER (PARTITION BY {INSTRUMENT} ORDER BY similarity DESC, neighbour)::INT AS rank, similarity
FROM {_SIMILARITIES} WHERE similarity > 0 QUALIFY rank <= 5"""

BUSIEST_INSTRUMENTS = f"""
SELECT {TRADE_DAY} AS day, {INSTRUMENT}, count(*) AS trades,
       (sum(count(*)) OVER (PARTITION BY day))::BIGINT AS day_trades
FROM {TRADES} GROUP BY day, {INSTRUMENT} QUALIFY trades * 100 >= day_trades"""

# The exact counts, which the sketches estimate.
ACTIVE_INSTRUMENTS = f"""
SELECT DISTINCT asset_class, day, count(*) OVER (PARTITION BY asset_class, day) AS active_day,
       count(DISTINCT (source, ticker))
           OVER (PARTITION BY asset_class ORDER BY day RANGE INTERVAL 29 DAY PRECEDING) AS active_30d
FROM (SELECT DISTINCT {INSTRUMENT}, {BAR_DAY} AS day FROM stored_bars WHERE t > 0)"""


def _trend_backtest(fast: int, slow: int) -> str:
    return f"""(
    SELECT {INSTRUMENT}, {fast} AS fast, {slow} AS slow, count(*) FILTER (held <> was_held) AS trades,
           count(*) FILTER (was_held) AS days_held, arg_max(worth, day) AS wealth, min(worth / peak) AS worst_ratio
    FROM (SELECT *, greatest(max(worth) OVER ({_DAILY_WINDOW}), 1) AS peak
    FROM (SELECT *, product(if(was_held, growth, 1) * if(held = was_held, 1, 0.999)) OVER ({_DAILY_WINDOW}) AS worth
    FROM (SELECT *, lag(held, 1, false) OVER ({_DAILY_WINDOW}) AS was_held
    FROM (SELECT *, row_number() OVER ({_DAILY_WINDOW}) >= {slow}
                    AND avg(adjusted_close) OVER ({_DAILY_WINDOW} ROWS {fast - 1} PRECEDING)
                        / avg(adjusted_close) OVER ({_DAILY_WINDOW} ROWS {slow - 1} PRECEDING) > 1 + 1e-9 AS held
          FROM ({ADJUSTED_RETURNS})))))
    GROUP BY {INSTRUMENT} HAVING count(*) >= {slow})"""


TREND_BACKTESTS = " UNION ALL ".join(
    _trend_backtest(*rule) for rule in ((5, 20), (10, 50), (50, 200))
)


MOMENTUM_PORTFOLIOS = f"""
WITH weekly AS MATERIALIZED (
    SELECT {INSTRUMENT}, date_trunc('week', day)::DATE AS week, arg_max(adjusted_close, day) AS close
    FROM ({ADJUSTED_RETURNS}) GROUP BY ALL),
held AS MATERIALIZED (
    SELECT {INSTRUMENT}, week, coalesce(close / recent, 1) AS growth,
           (1 + 5 * (row_number() OVER (field ORDER BY round(recent / early, 9) DESC, ticker) - 1)
                // count(*) OVER field)::INT AS quintile
    FROM (SELECT {INSTRUMENT}, week + 7 AS week, close AS recent FROM weekly)
    JOIN (SELECT {INSTRUMENT}, week + 35 AS week, close AS early FROM weekly) USING ({INSTRUMENT}, week)
    JOIN (SELECT DISTINCT source, asset_class, week FROM weekly) USING (source, asset_class, week)
    LEFT JOIN weekly USING ({INSTRUMENT}, week)
    WINDOW field AS (PARTITION BY source, asset_class, week))
SELECT *, product(growth) OVER (PARTITION BY source, asset_class, quintile ORDER BY week) AS wealth
FROM (SELECT source, asset_class, week, quintile, count(*) AS members, count(*) - count(stayed) AS entered,
             avg(growth) AS growth
      FROM held LEFT JOIN (SELECT {INSTRUMENT}, week + 7 AS week, quintile, true AS stayed FROM held)
           USING ({INSTRUMENT}, week, quintile) GROUP BY ALL)"""

REALIZED_MEASURES = f"""
WITH returns AS (
    SELECT *, ln(c / lag(c) OVER (PARTITION BY {SERIES}, day ORDER BY t)) AS r
    FROM (SELECT *, {BAR_DAY} AS day FROM {CURRENT_BARS} ANTI JOIN ({BAR_FAULTS}) USING ({SERIES}, run_id, row_no)
          WHERE {VALID_TIMEFRAME} AND timeframe LIKE '%min'))
SELECT {SERIES}, day, count(r) AS returns, sum(r * r) AS realized_variance,
       coalesce(sum(r * r) FILTER (r < 0), 0) AS downside_variance, pi() / 2 * sum(pair) AS bipower_variation,
       sum(c * v) AS traded_value, avg(abs(r) / (c * v)) FILTER (v > 0) AS illiquidity
FROM (SELECT *, abs(r) * abs(lag(r) OVER (PARTITION BY {SERIES}, day ORDER BY t)) AS pair FROM returns)
GROUP BY ALL HAVING count(r) >= 2"""
