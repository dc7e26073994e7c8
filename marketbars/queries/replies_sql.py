"""DuckDB SQL for the results of `marketbars.queries.replies`."""

from marketbars.queries.inputs_sql import (
    BAR,
    BAR_DAY,
    SERIES,
    has_json_type,
    json_or_null,
)

_INTEGER_TYPES = ("BIGINT", "UBIGINT")
_VALID_BAR = " AND ".join(
    [
        "json_type(bar) = 'OBJECT'",
        has_json_type("bar", "$.t", *_INTEGER_TYPES),
        *(
            has_json_type("bar", f"$.{name}", "DOUBLE", *_INTEGER_TYPES)
            for name in ("o", "h", "l", "c", "vw")
        ),
        *(
            f"""coalesce(regexp_full_match(bar ->> '{name}', '-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][-+]?[0-9]+)?')
                         AND abs(try_cast(bar ->> '{name}' AS DOUBLE)) < 2 ** 63, true)"""
            for name in ("v", "n")
        ),
    ]
)

LABELLED_RESPONSES = f"""(
    SELECT *, CASE WHEN well_formed THEN json_extract(doc, '$.results[*]') ELSE [] END AS elements,
           CASE WHEN well_formed AND status = 'OK' THEN 'accepted'
                WHEN well_formed AND status = 'DELAYED' THEN 'skipped' ELSE 'error' END AS route,
           CASE WHEN http_status IS NULL THEN 'API call failed'
                WHEN http_status = 429 THEN 'API rate limit (429)'
                WHEN http_status <> 200 THEN 'API status ' || http_status
                WHEN NOT well_formed THEN 'parse JSON'
                WHEN route = 'error' THEN concat('API status not OK: ', status) END AS reason
    FROM (SELECT *, doc ->> 'status' AS status, coalesce(
                 http_status = 200 AND json_type(doc) = 'OBJECT'
                 AND {" AND ".join(has_json_type("doc", f"$.{name}", "VARCHAR") for name in ("status", "ticker", "next_url"))}
                 AND {has_json_type("doc", "$.resultsCount", *_INTEGER_TYPES)} AND {has_json_type("doc", "$.results", "ARRAY")}
                 AND len(list_filter(json_extract(doc, '$.results[*]'), lambda bar: NOT ({_VALID_BAR}))) = 0,
                 false) AS well_formed
          FROM (SELECT DISTINCT * EXCLUDE (body), {json_or_null("body")} AS doc FROM bar_responses)))"""

LATEST_RESPONSES = f"""(
    FROM {LABELLED_RESPONSES}
    QUALIFY response_id = max(response_id) OVER (PARTITION BY run_id, {SERIES}, chunk_no, page_no))"""


def explode_bars_sql(responses: str) -> str:
    """Build SQL that explodes labelled responses into one typed row per bar."""
    price_columns = ", ".join(
        f"coalesce((bar ->> '{name}')::DOUBLE, 0) AS {name}" for name in "ohlc"
    )
    return f"""(
    SELECT * EXCLUDE (bar), coalesce((bar ->> 't')::BIGINT, 0) AS t, {price_columns},
           coalesce(trunc((bar ->> 'v')::DOUBLE)::BIGINT, 0) AS v, nullif((bar ->> 'vw')::DOUBLE, 0) AS vw,
           nullif(trunc((bar ->> 'n')::DOUBLE)::BIGINT, 0) AS n
    FROM (SELECT * EXCLUDE (doc, elements), unnest(elements) AS bar,
                 generate_subscripts(elements, 1)::INT - 1 AS position
          FROM {responses}))"""


ROUTES = f"SELECT response_id, route, reason FROM {LABELLED_RESPONSES}"

CONFORMED_BARS = (
    f"SELECT response_id, position, {BAR} FROM {explode_bars_sql(LABELLED_RESPONSES)}"
)

JOB_OUTCOMES = f"""
SELECT run_id, {SERIES}, date_range, reason IS NULL AS ok, reason, if(ok, accepted, 0)::BIGINT AS bars,
       if(ok, settled, NULL) AS settled_day
FROM (SELECT run_id, {SERIES}, concat(min(from_day), '..', max(to_day)) AS date_range,
             sum(if(route = 'accepted', len(elements), 0)) AS accepted,
             coalesce(min(from_day - 1) FILTER (route = 'skipped'), max(to_day)) AS settled,
             coalesce(first(r.reason ORDER BY chunk_no, page_no) FILTER (route = 'error'),
                      CASE WHEN count(DISTINCT chunk_no) < max(chunk_count) THEN 'incomplete'
                           WHEN accepted = 0 THEN 'no data' END) AS reason
      FROM {LATEST_RESPONSES} r GROUP BY run_id, {SERIES})"""

LANDED_BARS = explode_bars_sql(f"""(
    FROM {LATEST_RESPONSES} SEMI JOIN (FROM ({JOB_OUTCOMES}) WHERE ok) USING (run_id, {SERIES})
    WHERE route = 'accepted')""")

RESPONSE_INCONSISTENCIES = f"""
SELECT response_id, coalesce((doc ->> 'resultsCount')::BIGINT <> len(elements), false) AS miscounted,
       coalesce((doc ->> 'ticker') <> ticker, false) AS wrong_ticker,
       coalesce(outside, 0) AS outside_range, coalesce(unordered, 0) AS out_of_order
FROM {LABELLED_RESPONSES}
LEFT JOIN (SELECT response_id, count(*) FILTER ({BAR_DAY} NOT BETWEEN from_day AND to_day) AS outside,
                  count(*) FILTER (t <= previous_t) AS unordered
           FROM (SELECT *, lag(t) OVER (PARTITION BY response_id ORDER BY position) AS previous_t
                 FROM {explode_bars_sql(LABELLED_RESPONSES)})
           GROUP BY ALL) USING (response_id)
WHERE route = 'accepted' AND (miscounted OR wrong_ticker OR outside_range > 0 OR out_of_order > 0)"""

PAGE_FETCHES = f"""
WITH RECURSIVE attempts AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, {SERIES}, chunk_no, page_no ORDER BY response_id) AS attempt,
           http_status IS NULL OR http_status = 429 OR (http_status = 200 AND NOT well_formed) AS retry
    FROM {LABELLED_RESPONSES}),
endings AS (
    SELECT run_id, {SERIES}, chunk_no, page_no, attempt, response_id, retry,
           route = 'accepted' AND (doc ->> 'next_url') <> '' AS goes_on
    FROM attempts WHERE attempt = 3 OR (attempt < 3 AND NOT retry)
    QUALIFY attempt = min(attempt) OVER (PARTITION BY run_id, {SERIES}, chunk_no, page_no)),
asked AS (
    SELECT DISTINCT run_id, {SERIES}, chunk_no, 0 AS page_no FROM bar_responses
    UNION ALL
    SELECT run_id, {SERIES}, chunk_no, page_no + 1 FROM asked NATURAL JOIN endings WHERE goes_on)
SELECT asked.*, coalesce(attempt, 3)::INT AS calls, response_id, coalesce(retry, true) AS gave_up
FROM asked NATURAL LEFT JOIN endings"""

LANE_PACING = """
SELECT run_id, lane, count(*) AS calls, count(*) FILTER (http_status = 429) AS rate_limited,
       count(*) FILTER (gap < 12000000) AS too_soon, max(in_minute) AS busiest_minute
FROM (SELECT *, micros - lag(micros) OVER calls AS gap,
             count(*) OVER (calls RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS in_minute
      FROM (SELECT DISTINCT response_id, run_id, lane, http_status, epoch_us(received_at) AS micros
            FROM bar_responses)
      WINDOW calls AS (PARTITION BY run_id, lane ORDER BY micros))
GROUP BY ALL"""
