"""DuckDB SQL for the results of `marketbars.queries.progress`."""

from marketbars.queries.inputs_sql import (
    BAR_DAY,
    EFFECTIVE_SPLITS,
    INSTRUMENT,
    MULTIPLIER,
    STORED_WATERMARKS,
    SERIES,
    TRACKED_SERIES,
    UNITS_PER_DAY,
    VALID_TIMEFRAME,
    json_or_null,
    date_or_null,
)


def series_watermarks_sql(series: str) -> str:
    """Build SQL that adds the stored watermark's `origin` and `last_day` to each series."""
    return f"""
    SELECT s.*,
           CASE WHEN f.last_day IS NOT NULL THEN 'full' WHEN l.last_day IS NOT NULL THEN 'legacy'
                ELSE 'none' END AS origin,
           coalesce(f.last_day, l.last_day) AS last_day
    FROM {series} s
    LEFT JOIN {STORED_WATERMARKS} f ON f.timeframe = s.timeframe AND f.progress_key = concat_ws(':', {INSTRUMENT})
    LEFT JOIN {STORED_WATERMARKS} l ON l.timeframe = s.timeframe AND l.progress_key = ticker"""


def pending_ranges_sql(watermarks: str, today: str) -> str:
    """Build SQL that derives each series' pending date range from its `last_day`, as of `today`."""
    return f"""
    SELECT * EXCLUDE (last_day), coalesce(last_day + 1, (DATE '{today}' - INTERVAL 2 YEAR)::DATE) AS from_day,
           DATE '{today}' - 1 AS to_day
    FROM ({watermarks}) WHERE from_day <= to_day"""


def chunk_ranges_sql(ranges: str) -> str:
    """Build SQL that splits date ranges into chunks."""
    return f"""
    SELECT {SERIES}, chunk_no, r.from_day + chunk_no * size AS from_day,
           least(r.to_day, r.from_day + (chunk_no + 1) * size - 1) AS to_day
    FROM (SELECT *, unnest(generate_series(0, (to_day - from_day) // size))::INT AS chunk_no
          FROM (SELECT *, least(730, 50000 * {MULTIPLIER} // {UNITS_PER_DAY})::INT AS size FROM ({ranges}))) r"""


IMPORTED_WATERMARKS = f"""
WITH entries AS (
    SELECT file_id, unnest(json_keys(doc)) AS progress_key, unnest(json_extract_string(doc, '$.*')) AS text,
           unnest(json_type(doc, '$.*')) AS kind, generate_subscripts(json_keys(doc), 1) AS place
    FROM (SELECT file_id, {json_or_null("content")} AS doc FROM setup_files WHERE kind = 'progress')
    WHERE json_type(doc) = 'OBJECT'),
last_entries AS (FROM entries QUALIFY place = max(place) OVER (PARTITION BY file_id, progress_key))
SELECT file_id, progress_key,
       CASE WHEN progress_key LIKE '%:%:%' THEN split_part(progress_key, ':', 1) END AS source,
       CASE WHEN progress_key LIKE '%:%:%' THEN split_part(progress_key, ':', 2) END AS asset_class,
       regexp_replace(progress_key, '^[^:]*:[^:]*:', '') AS ticker,
       '5min' AS timeframe, {date_or_null("text")} AS last_day
FROM last_entries QUALIFY bool_and(kind IN ('VARCHAR', 'NULL')) OVER (PARTITION BY file_id)"""

READABLE_WATERMARKS = f"FROM {STORED_WATERMARKS}"

SERIES_WATERMARKS = series_watermarks_sql(TRACKED_SERIES)

SEEDED_WATERMARKS = f"""
SELECT *, false AS seeded FROM {STORED_WATERMARKS}
UNION
SELECT concat_ws(':', {INSTRUMENT}), timeframe, DATE '2023-11-05', true
FROM ({SERIES_WATERMARKS}) WHERE origin = 'none'"""

PENDING_RANGES = pending_ranges_sql(SERIES_WATERMARKS, "2025-11-06")

CHUNKS = f"""
SELECT *, epoch_ms(from_day) AS from_ms, epoch_ms(to_day + 1) - 1 AS to_ms FROM ({chunk_ranges_sql(PENDING_RANGES)})"""

# Omits `lane` because lane assignment is implementation-defined.
REQUEST_URLS = f"""
SELECT {SERIES}, chunk_no,
       concat_ws('/', '/v2/aggs/ticker', ticker, 'range', {MULTIPLIER},
                 CASE ltrim(timeframe, '0123456789') WHEN 'min' THEN 'minute' WHEN 'h' THEN 'hour'
                      WHEN 'd' THEN 'day' WHEN 'wk' THEN 'week' ELSE 'month' END,
                 from_ms, to_ms) || '?adjusted=true&limit=50000&sort=asc' AS request
FROM ({CHUNKS})"""

SETTLED_CHUNKS = f"""
SELECT DISTINCT {SERIES}, from_day, to_day, least(to_day, DATE '2025-11-09') AS settled_to,
       epoch_ms(settled_to + 1) - 1 AS to_ms, settled_to <> to_day AS clamped
FROM bar_responses WHERE from_day <= settled_to"""

ADVANCED_WATERMARKS = f"""
SELECT progress_key, timeframe, greatest(w.last_day, offer) AS last_day, w.last_day AS previous_day
FROM {STORED_WATERMARKS} w
FULL JOIN (SELECT concat_ws(':', {INSTRUMENT}) AS progress_key, timeframe,
                  max(coalesce(settled_day, to_day)) AS offer
           FROM job_results WHERE ok GROUP BY ALL) USING (progress_key, timeframe)"""

WATERMARK_AUDIT = f"""
SELECT {SERIES}, last_day, last_bar_day,
       CASE WHEN last_day < last_bar_day THEN 'behind' WHEN last_day > last_bar_day THEN 'ahead'
            WHEN last_day = last_bar_day THEN 'level' WHEN last_day IS NOT NULL THEN 'no_bars'
            WHEN last_bar_day IS NOT NULL THEN 'no_watermark' ELSE 'new' END AS status
FROM ({SERIES_WATERMARKS})
LEFT JOIN (SELECT {SERIES}, max({BAR_DAY}) AS last_bar_day FROM stored_bars WHERE t > 0 GROUP BY ALL)
     USING ({SERIES})"""

MISSING_RANGES = f"""
WITH days AS (
    SELECT DISTINCT {SERIES}, {BAR_DAY} AS day FROM stored_bars
    WHERE t > 0 AND (timeframe = '1d' OR timeframe LIKE '%min' OR timeframe LIKE '%h')),
absent AS (
    SELECT *, day + unnest(range(1, next_day - day))::INT AS missing
    FROM (SELECT *, lead(day) OVER (PARTITION BY {SERIES} ORDER BY day) AS next_day FROM days))
SELECT {SERIES}, min(missing) AS from_day, max(missing) AS to_day, count(*) AS missing_days
FROM absent WHERE asset_class = 'crypto' OR isodow(missing) <= 5 GROUP BY {SERIES}, day"""

STALE_RANGES = f"""
SELECT {SERIES}, min({BAR_DAY}) AS from_day, max({BAR_DAY}) AS to_day,
       count(DISTINCT t) AS stale_bars, count(DISTINCT ex_day) AS split_count
FROM stored_bars JOIN {EFFECTIVE_SPLITS} USING ({INSTRUMENT}) WHERE t > 0 AND ex_day > {BAR_DAY} GROUP BY ALL"""

_REFETCH_RANGES = f"""
SELECT {SERIES}, min(day) AS from_day, max(day) AS to_day
FROM (SELECT *, day - row_number() OVER (PARTITION BY {SERIES} ORDER BY day)::INT AS stretch
      FROM (SELECT DISTINCT {SERIES}, from_day + unnest(generate_series(0, to_day - from_day))::INT AS day
            FROM (FROM ({MISSING_RANGES}) UNION ALL BY NAME FROM ({STALE_RANGES})) WHERE {VALID_TIMEFRAME}))
GROUP BY {SERIES}, stretch"""

REFETCH_CHUNKS = f"""
SELECT {SERIES}, row_number() OVER (PARTITION BY {SERIES} ORDER BY from_day)::INT - 1 AS chunk_no,
       count(*) OVER (PARTITION BY {SERIES})::INT AS chunk_count, from_day, to_day,
       epoch_ms(from_day) AS from_ms, epoch_ms(to_day + 1) - 1 AS to_ms
FROM ({chunk_ranges_sql(_REFETCH_RANGES)})"""
