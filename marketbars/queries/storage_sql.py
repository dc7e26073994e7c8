"""DuckDB SQL for the results of `marketbars.queries.storage`."""

from marketbars.queries.inputs_sql import (
    BAR,
    BAR_DAY,
    CURRENT_BARS,
    SERIES,
    json_or_null,
)
from marketbars.queries.replies_sql import JOB_OUTCOMES, LANDED_BARS

_OPTIONAL_NULLS = "t, o, h, l, c, v, nullif(vw, 0) AS vw, nullif(n, 0) AS n"
_PACKET_PATH_PREFIX = "asset_class, '/', ticker, '/', ticker, '_', timeframe, '_'"
_PACKET_AGGREGATES = "count(*) AS bars, min(t) AS first_t, max(t) AS last_t"

MERGED_BARS = f"""
SELECT {SERIES}, {BAR}, run_id, versions
FROM {CURRENT_BARS}
NATURAL JOIN (SELECT {SERIES}, t, count(DISTINCT run_id) AS versions FROM stored_bars GROUP BY ALL)"""

_CHANGES = ", ".join(
    f"if(coalesce({name}, 0) <> coalesce(lag({name}) OVER runs, 0), '{name}', NULL)"
    for name in BAR.split(", ")[1:]
)

RESTATEMENTS = f"""
SELECT {SERIES}, t, run_id, lag(run_id) OVER runs AS previous_run_id, concat_ws(',', {_CHANGES}) AS changed,
       lag(c) OVER runs AS old_c, c AS new_c, lag(v) OVER runs AS old_v, v AS new_v
FROM (FROM stored_bars QUALIFY row_number() OVER (PARTITION BY {SERIES}, t, run_id ORDER BY row_no DESC) = 1)
WINDOW runs AS (PARTITION BY {SERIES}, t ORDER BY run_id)
QUALIFY previous_run_id IS NOT NULL AND changed <> ''"""

BARS_IN_FAILED_RANGES = f"""
SELECT DISTINCT {SERIES}, {BAR} FROM {CURRENT_BARS} JOIN job_results USING ({SERIES})
WHERE NOT ok AND {BAR_DAY} BETWEEN from_day AND to_day"""

EARLIEST_BARS = f"""
SELECT {SERIES}, {BAR}, row_number() OVER (PARTITION BY {SERIES} ORDER BY t)::INT AS position,
       count(*) OVER (PARTITION BY {SERIES}) > 200 AS truncated
FROM {CURRENT_BARS} QUALIFY position <= 200"""

COMPACTED_PARTITIONS = f"""
FROM (SELECT asset_class, timeframe, strftime({BAR_DAY}, '%Y-%m') AS month, count(*) AS rows_before
      FROM stored_bars GROUP BY ALL)
NATURAL JOIN (
    SELECT asset_class, timeframe, strftime({BAR_DAY}, '%Y-%m') AS month, count(*) AS bars,
           count(DISTINCT (source, ticker)) AS instruments, count(*) FILTER (coalesce(vw, 0) = 0) AS null_vw,
           count(*) FILTER (coalesce(n, 0) = 0) AS null_n, sum(v)::BIGINT AS volume,
           min(t) AS first_t, max(t) AS last_t
    FROM {CURRENT_BARS} GROUP BY ALL)"""

UPSERTED_BARS = f"""
SELECT {SERIES}, {BAR}, run_id
FROM (SELECT *, false AS incoming FROM {CURRENT_BARS} UNION ALL BY NAME SELECT *, true AS incoming FROM {LANDED_BARS})
QUALIFY row_number() OVER (PARTITION BY {SERIES}, t
                           ORDER BY run_id DESC, incoming DESC, chunk_no DESC, page_no DESC, position DESC) = 1"""

_VALUE_COLUMNS = BAR.split(", ")[1:]
_DIFFERENCES = ", ".join(
    f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)" for name in _VALUE_COLUMNS
)

UPSERT_CHANGES = f"""
SELECT {SERIES}, t, if(b.run_id IS NULL, 'added', 'restated') AS change,
       if(b.run_id IS NULL, NULL, concat_ws(',', {_DIFFERENCES})) AS changed,
       {", ".join(f"a.{name}" for name in _VALUE_COLUMNS)}, a.run_id,
       {", ".join(f"b.{name} AS old_{name}" for name in _VALUE_COLUMNS)}, b.run_id AS old_run_id
FROM ({UPSERTED_BARS}) a LEFT JOIN {CURRENT_BARS} b USING ({SERIES}, t) WHERE changed IS DISTINCT FROM ''"""

REFRESHED_PACKETS = f"""
SELECT {SERIES}, {BAR_DAY} AS day, concat({_PACKET_PATH_PREFIX}, day, '.parquet') AS packet, {_PACKET_AGGREGATES},
       count(change) > 0 AS refreshed
FROM ({UPSERTED_BARS}) LEFT JOIN ({UPSERT_CHANGES}) USING ({SERIES}, t)
WHERE timeframe LIKE '%min' OR timeframe LIKE '%h' GROUP BY ALL"""

PARQUET_BARS = f"SELECT {SERIES}, {_OPTIONAL_NULLS} FROM {CURRENT_BARS}"

JSON_OBJECTS = f"""
SELECT {SERIES}, {BAR_DAY} AS day, row_number() OVER (PARTITION BY {SERIES}, day ORDER BY t)::INT - 1 AS position,
       {_OPTIONAL_NULLS}, 6 + (coalesce(b.vw, 0) <> 0)::INT + (coalesce(b.n, 0) <> 0)::INT AS members
FROM {CURRENT_BARS} b
WHERE isfinite(o) AND isfinite(h) AND isfinite(l) AND isfinite(c) AND isfinite(coalesce(b.vw, 0))"""

DAILY_PACKETS = f"""
SELECT {SERIES}, {BAR_DAY} AS day, concat({_PACKET_PATH_PREFIX}, day, '.parquet') AS packet, {_PACKET_AGGREGATES}
FROM {CURRENT_BARS} WHERE timeframe LIKE '%min' OR timeframe LIKE '%h' GROUP BY ALL"""

RANGE_PACKETS = f"""
SELECT {SERIES}, concat({_PACKET_PATH_PREFIX}, replace(date_range, '..', '_to_'), '.parquet') AS packet, run_id,
       {_PACKET_AGGREGATES}
FROM (SELECT {SERIES}, date_range, max(run_id) AS run_id FROM ({JOB_OUTCOMES}) WHERE ok GROUP BY ALL)
JOIN {LANDED_BARS} USING (run_id, {SERIES}) GROUP BY ALL"""

_WHOLE = "-?[0-9]+"
_REAL = "-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?"
_DAY_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_FILENAME_SUFFIX_PATTERN = f"^_(?:([1-9][0-9]{{0,3}}(?:min|h|d|wk|mo))_)?{_DAY_PATTERN}(?:_to_{_DAY_PATTERN})?[.](?:csv|json)$"
_FIELD_TYPE_CHECKS = " AND ".join(
    f"list_has_all({['NULL', 'BIGINT', 'UBIGINT'] + ['DOUBLE'] * (name not in 'tvn')}, json_type(doc, '$[*].{name}'))"
    for name in BAR.split(", ")
)

ARCHIVED_BARS = f"""
WITH named AS (
    SELECT *, string_split(path, '/') AS parts, parts[-1][length(parts[-2]) + 1:] AS ending,
           list_filter(regexp_split_to_array(content, '\\r?\\n'), lambda line: line <> '') AS lines,
           {json_or_null("content")} AS doc
    FROM packet_files
    WHERE len(parts) > 3 AND starts_with(parts[-1], parts[-2]) AND regexp_matches(ending, '{_FILENAME_SUFFIX_PATTERN}')),
parsed AS (
    SELECT *, list_transform(lines[2:], lambda line: string_split(line, ',')) AS bars FROM named
    WHERE path LIKE '%.csv' AND lines[1] = 't,o,h,l,c,v,vw,n' AND len(list_filter(lines[2:], lambda line:
          NOT regexp_full_match(line, '{_WHOLE}(,{_REAL}){{4}},{_WHOLE},{_REAL},{_WHOLE}'))) = 0
    UNION ALL
    SELECT *, list_transform(json_extract(doc, '$[*]'), lambda bar: json_extract_string(bar, {BAR.split(", ")}))
    FROM named
    WHERE path LIKE '%.json' AND json_type(doc) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(doc, '$[*]'))
      AND {_FIELD_TYPE_CHECKS})
SELECT 'massive' AS source, parts[-3] AS asset_class, parts[-2] AS ticker,
       coalesce(nullif(regexp_extract(ending, '{_FILENAME_SUFFIX_PATTERN}', 1), ''), '1min') AS timeframe,
       coalesce(bar[1]::BIGINT, 0) AS t, coalesce(bar[2]::DOUBLE, 0) AS o, coalesce(bar[3]::DOUBLE, 0) AS h,
       coalesce(bar[4]::DOUBLE, 0) AS l, coalesce(bar[5]::DOUBLE, 0) AS c, coalesce(bar[6]::BIGINT, 0) AS v,
       nullif(bar[7]::DOUBLE, 0) AS vw, nullif(bar[8]::BIGINT, 0) AS n, file_id
FROM (SELECT file_id, modified_at, parts, ending, unnest(bars) AS bar, generate_subscripts(bars, 1) AS place
      FROM parsed)
QUALIFY row_number() OVER (PARTITION BY asset_class, ticker, timeframe, t
                           ORDER BY modified_at DESC, file_id DESC, place DESC) = 1"""
