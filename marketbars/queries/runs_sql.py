"""DuckDB SQL for the results of `marketbars.queries.runs`."""

from marketbars.queries.inputs_sql import (
    BAR_DAY,
    MULTIPLIER,
    RESULTS,
    SERIES,
    UNITS_PER_DAY,
    VALID_TIMEFRAME,
)

_REDACTED_REASON = r"""regexp_replace(reason, '\?[^ \n"]*', '', 'g')"""
_TOTALS = """
    count(*) FILTER (ok) AS successes, count(*) FILTER (NOT ok) AS failures, sum(if(ok, bars, 0))::BIGINT AS bars"""

RUN_REPORTS = f"""
SELECT run_id, 'failed' AS report, {SERIES}, concat(from_day, '..', to_day) AS date_range, {_REDACTED_REASON} AS reason
FROM {RESULTS} WHERE NOT ok
UNION ALL
SELECT DISTINCT run_id, 'success', {SERIES}, NULL, NULL FROM job_results WHERE ok"""

RUN_TOTALS = f"""
SELECT run_id, 'series' AS level, {SERIES}, NULL::BIGINT AS lane, {_TOTALS} FROM {RESULTS} GROUP BY run_id, {SERIES}
UNION ALL BY NAME
SELECT run_id, 'lane' AS level, lane, {_TOTALS} FROM {RESULTS} WHERE lane IS NOT NULL GROUP BY run_id, lane
UNION ALL BY NAME
SELECT run_id, 'total' AS level, {_TOTALS} FROM {RESULTS} GROUP BY run_id"""

FAILURE_DIGESTS = f"""
SELECT run_id, len(entries) AS failures,
       if(failures <= 6, array_to_string(entries, '; '),
          concat(array_to_string(entries[:5], '; '), ' (+', failures - 5, ' more)')) AS digest
FROM (SELECT run_id, list(concat(ticker, ': ', {_REDACTED_REASON}) ORDER BY {SERIES}, result_id) AS entries
      FROM {RESULTS} WHERE NOT ok GROUP BY run_id)"""

FAILURE_STREAKS = f"""
SELECT {SERIES}, arg_min(result_id, place) AS first_result_id, min(run_id) AS first_run_id,
       max(run_id) AS last_run_id, count(*) AS failures, count(*) FILTER (reason = 'no data') AS no_data,
       max(place) = max(results) AS ongoing
FROM (SELECT *, row_number() OVER (PARTITION BY {SERIES} ORDER BY run_id, result_id) AS place,
             row_number() OVER (PARTITION BY {SERIES}, ok ORDER BY run_id, result_id) AS place_among_alike,
             count(*) OVER (PARTITION BY {SERIES}) AS results
      FROM {RESULTS})
WHERE NOT ok GROUP BY {SERIES}, place - place_among_alike HAVING count(*) >= 3"""

JOB_COVERAGE = f"""
SELECT result_id, {SERIES}, greatest(to_day - from_day + 1, 0) AS days,
       days * greatest(1, {UNITS_PER_DAY} // {MULTIPLIER}) AS max_bars, max_bars + max_bars // 5 AS capacity,
       coalesce(times, 0) AS stored, days - coalesce(filled_days, 0) AS empty_days
FROM {RESULTS}
LEFT JOIN (SELECT result_id, count(DISTINCT t) AS times, count(DISTINCT {BAR_DAY}) AS filled_days
           FROM job_results JOIN stored_bars USING ({SERIES})
           WHERE {BAR_DAY} BETWEEN from_day AND to_day GROUP BY ALL) USING (result_id)
WHERE {VALID_TIMEFRAME}"""
