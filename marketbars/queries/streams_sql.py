"""DuckDB SQL for the final results of `marketbars.queries.streams`."""

from marketbars.queries.bars_sql import trade_bars_sql, rollup_sql
from marketbars.queries.inputs_sql import INSTRUMENT, RESULTS, SERIES, TRADE_DAY, TRADES
from marketbars.queries.replies_sql import JOB_OUTCOMES, LANDED_BARS

INGESTED_PER_SERIES = f"""
SELECT {SERIES}, count(*) FILTER (ok) AS successes, count(*) FILTER (NOT ok) AS failures,
       sum(bars)::BIGINT AS bars, coalesce(max(total_v), 0)::BIGINT AS volume, max(settled_day) AS last_day
FROM ({JOB_OUTCOMES})
LEFT JOIN (SELECT {SERIES}, sum(v) AS total_v FROM {LANDED_BARS} GROUP BY ALL) USING ({SERIES})
GROUP BY ALL"""

LATEST_COMPLETED_DAYS = f"""
SELECT {SERIES}, max(coalesce(settled_day, to_day)) AS last_day FROM job_results WHERE ok GROUP BY ALL"""

RUN_PROGRESS = f"""
SELECT DISTINCT run_id, window_end_ms, count(*) OVER so_far AS done, count(*) FILTER (ok) OVER so_far AS succeeded,
       count(*) FILTER (NOT ok) OVER so_far AS failed, (sum(if(ok, bars, 0)) OVER so_far)::BIGINT AS bars
FROM (SELECT *, (epoch_us(finished_at) // 900000000 + 1) * 900000 AS window_end_ms FROM {RESULTS})
WINDOW so_far AS (PARTITION BY run_id ORDER BY window_end_ms)"""

SETTLED_BARS = f"""
WITH timely AS (FROM {TRADES} WHERE epoch_us(reported_at) - epoch_us(ts) <= 600000000)
FROM ({trade_bars_sql("timely", "5min")})
WHERE (t + 900000) * 1000 <= (SELECT max(epoch_us(least(ts, reported_at))) FROM timely)"""

HOURLY_BARS = rollup_sql("5min", "1h")

PRICE_BOARD = f"""
SELECT {INSTRUMENT}, seq, price AS last_price, day, max(price) OVER that_day AS day_high,
       min(price) OVER that_day AS day_low, (sum(size) OVER that_day)::BIGINT AS day_volume
FROM (SELECT *, {TRADE_DAY} AS day FROM {TRADES})
WINDOW that_day AS (PARTITION BY {INSTRUMENT}, day)
QUALIFY row_number() OVER (PARTITION BY {INSTRUMENT} ORDER BY ts DESC, seq DESC) = 1"""

TRADING_SESSIONS = f"""
SELECT {INSTRUMENT}, min(epoch_us(ts)) // 1000 AS first_ms, max(epoch_us(ts)) // 1000 AS last_ms,
       count(*) AS trades, sum(size)::BIGINT AS volume
FROM (SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY {INSTRUMENT} ORDER BY ts, seq) AS spell
      FROM (SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY {INSTRUMENT} ORDER BY ts, seq) AS pause
            FROM {TRADES}))
GROUP BY {INSTRUMENT}, spell"""

LANE_ERRORS = """
SELECT lane, window_start_ms, count(*) AS calls, count(*) FILTER (http_status = 429) AS rate_limited,
       count(*) FILTER (http_status IS NULL) AS transport_errors,
       count(*) FILTER (http_status NOT IN (200, 429)) AS other_errors
FROM (SELECT DISTINCT response_id, lane, http_status,
             (epoch_us(received_at) // 300000000 - unnest([0, 1, 2])) * 300000 AS window_start_ms
      FROM bar_responses)
GROUP BY ALL"""
