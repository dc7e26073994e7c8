"""DuckDB reference queries for `marketbars.queries.cycles`."""

from marketbars.queries.inputs_sql import (
    BAR,
    CURRENT_BARS,
    INSTRUMENT,
    STORED_WATERMARKS,
    SERIES,
)
from marketbars.queries.progress_sql import (
    REFETCH_CHUNKS,
    SERIES_WATERMARKS,
    chunk_ranges_sql,
    pending_ranges_sql,
    series_watermarks_sql,
)
from marketbars.queries.replies_sql import (
    LABELLED_RESPONSES,
    LANDED_BARS,
    explode_bars_sql,
)
from marketbars.queries.universe_sql import TARGETS


def _cycle_ctes(watermarks_sql: str, day: int) -> str:
    """Return the CTEs for a cycle on `day` of November 2025 (`answers`, `jobs`, `after`, etc.), suffixed with `day`."""
    run_day = f"2025-11-{day:02d}"
    return f"""
    before{day} AS MATERIALIZED (SELECT {SERIES}, last_day FROM ({watermarks_sql})),
    pending{day} AS ({pending_ranges_sql(f"FROM before{day}", run_day)}),
    answers{day} AS (
        FROM (SELECT {SERIES}, from_day, to_day FROM ({chunk_ranges_sql(f"FROM pending{day}")}))
        LEFT JOIN (FROM labelled WHERE run_day = DATE '{run_day}'
                   QUALIFY response_id = max(response_id) OVER (PARTITION BY {SERIES}, from_day, to_day, page_no))
             USING ({SERIES}, from_day, to_day)),
    jobs{day} AS MATERIALIZED (
        SELECT {SERIES}, from_day, to_day, whole AND accepted > 0 AS ok, if(ok, accepted, 0)::BIGINT AS bars,
               if(ok, coalesce(delayed - 1, to_day), from_day - 1) AS last_day
        FROM pending{day}
        JOIN (SELECT {SERIES}, bool_and(coalesce(route, 'error') <> 'error') AS whole,
                     sum(if(route = 'accepted', len(elements), 0)) AS accepted,
                     min(from_day) FILTER (route = 'skipped') AS delayed
              FROM answers{day} GROUP BY ALL) USING ({SERIES})),
    after{day} AS (
        SELECT {SERIES}, coalesce(j.last_day, b.last_day) AS last_day
        FROM before{day} b LEFT JOIN jobs{day} j USING ({SERIES}))"""


def _first_cycle_ctes(watermarks_sql: str) -> str:
    return f"WITH labelled AS MATERIALIZED {LABELLED_RESPONSES}, {_cycle_ctes(watermarks_sql, 7)}"


_ACCEPTED_BARS = explode_bars_sql(
    f"(FROM answers7 SEMI JOIN (FROM jobs7 WHERE ok) USING ({SERIES}) WHERE route = 'accepted')"
)
_TARGET_SERIES = f"(SELECT DISTINCT {INSTRUMENT}, '5min' AS timeframe FROM ({TARGETS}))"

CYCLE_OUTCOMES = f"{_first_cycle_ctes(SERIES_WATERMARKS)} FROM jobs7"

JOBS_BY_WAVE = f"""
{_first_cycle_ctes(SERIES_WATERMARKS)},
chunks AS (
    SELECT {SERIES}, row_number() OVER (PARTITION BY {SERIES} ORDER BY from_day) AS place,
           bool_or(coalesce(route, 'error') = 'error') AS bad
    FROM answers7 GROUP BY {SERIES}, from_day),
asked AS (SELECT {SERIES}, coalesce(min(place) FILTER (bad), max(place))::INT AS chunks_asked FROM chunks GROUP BY ALL),
waved AS (SELECT *, (4 * (row_number() OVER (ORDER BY {SERIES}) - 1) // count(*) OVER ())::INT AS wave FROM jobs7)
SELECT {SERIES}, wave, chunks_asked, ok, bars, last_day, count(*) OVER so_far AS done,
       count(*) FILTER (ok) OVER so_far AS succeeded, done - succeeded AS failed,
       (sum(bars) OVER so_far)::BIGINT AS total_bars
FROM waved JOIN asked USING ({SERIES}) WINDOW so_far AS (ORDER BY wave)"""

TARGET_STATUS = f"""
{_first_cycle_ctes(series_watermarks_sql(_TARGET_SERIES))}
SELECT {SERIES}, CASE ok WHEN true THEN 'ok' WHEN false THEN 'failed' ELSE 'current' END AS status,
       coalesce(bars, 0) AS bars,
       if(ok, concat(asset_class, '/', ticker, '/', ticker, '_5min_', from_day, '_to_', to_day, '.parquet'), NULL)
           AS packet
FROM before7 LEFT JOIN jobs7 USING ({SERIES})"""

BACKFILLED_BARS = f"""
{_first_cycle_ctes(f"FROM ({SERIES_WATERMARKS}) WHERE last_day IS NULL")}
SELECT {SERIES}, {BAR} FROM {_ACCEPTED_BARS}"""

FIVE_DAY_TOTALS = f"""
{_first_cycle_ctes(SERIES_WATERMARKS)}, {", ".join(_cycle_ctes(f"FROM after{day - 1}", day) for day in range(8, 12))}
SELECT {SERIES}, count(ok) AS jobs, count(*) FILTER (ok) AS successes, coalesce(sum(bars), 0)::BIGINT AS bars,
       after11.last_day
FROM after11 LEFT JOIN ({" UNION ALL ".join(f"FROM jobs{day}" for day in range(7, 12))}) USING ({SERIES})
GROUP BY ALL"""

STORED_PER_SERIES = f"""
{_first_cycle_ctes(SERIES_WATERMARKS)}
SELECT {SERIES}, count(*) AS bars, sum(v)::BIGINT AS volume, min(t) AS first_t, max(t) AS last_t, last_day
FROM {_ACCEPTED_BARS} JOIN after7 USING ({SERIES}) GROUP BY ALL"""

INGESTED_BARS = f"SELECT run_id, {SERIES}, {BAR} FROM {LANDED_BARS}"

PROGRESS_AND_DIGEST = f"""
{_first_cycle_ctes(SERIES_WATERMARKS)},
moved AS (
    SELECT concat_ws(':', {INSTRUMENT}) AS progress_key, timeframe, j.last_day
    FROM jobs7 j JOIN before7 b USING ({SERIES}) WHERE ok OR b.last_day IS NULL),
failures AS (
    SELECT {SERIES}, coalesce(first(reason ORDER BY from_day, page_no) FILTER (route = 'error'),
                              if(bool_or(route IS NULL), 'incomplete', 'no data')) AS why
    FROM answers7 SEMI JOIN (FROM jobs7 WHERE NOT ok) USING ({SERIES}) GROUP BY {SERIES})
SELECT 'progress' AS output, timeframe, progress_key AS name, last_day::VARCHAR AS value
FROM (FROM moved UNION ALL FROM {STORED_WATERMARKS} ANTI JOIN moved USING (progress_key, timeframe))
UNION ALL
SELECT 'digest', 'all', '2025-11-07',
       if(len(entries) <= 6, array_to_string(entries, '; '),
          concat(array_to_string(entries[:5], '; '), ' (+', len(entries) - 5, ' more)'))
FROM (SELECT list(concat(ticker, ': ', why) ORDER BY {SERIES}) AS entries FROM failures) WHERE len(entries) > 0"""

BARS_AFTER_REFETCH = f"""
WITH answers AS MATERIALIZED (
    FROM (SELECT {SERIES}, chunk_no, from_day, to_day FROM ({REFETCH_CHUNKS}))
    LEFT JOIN (FROM {LABELLED_RESPONSES.replace("bar_responses", "refetch_responses")}
               QUALIFY response_id = max(response_id) OVER (PARTITION BY {SERIES}, from_day, to_day, page_no))
         USING ({SERIES}, from_day, to_day)
    QUALIFY bool_and(coalesce(route, 'error') <> 'error') OVER (PARTITION BY {SERIES})),
fetched AS (
    SELECT {SERIES}, {BAR} FROM {explode_bars_sql("(FROM answers WHERE route = 'accepted')")}
    QUALIFY row_number() OVER (PARTITION BY {SERIES}, t ORDER BY chunk_no DESC, page_no DESC, position DESC) = 1)
SELECT *, true AS refetched FROM fetched
UNION ALL
SELECT {SERIES}, {BAR}, false FROM {CURRENT_BARS} ANTI JOIN fetched USING ({SERIES}, t)"""
