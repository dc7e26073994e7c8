"""DuckDB SQL equivalents of the queries in `marketbars.queries.universe`."""

from marketbars.queries.inputs_sql import (
    INSTRUMENT,
    has_json_type,
    json_or_null,
    trim_whitespace,
)

_PAGES = f"(SELECT DISTINCT *, {json_or_null('body')} AS doc FROM listing_pages)"
_NORMALIZED_SYMBOL = f"upper({trim_whitespace('raw')})"

SYMBOL_LISTS = f"""
WITH lists AS (
    SELECT file_id,
           CASE WHEN lower(path) LIKE '%.txt'
                THEN list_filter(string_split(content, chr(10)), lambda line: {trim_whitespace("line")} NOT LIKE '#%')
                WHEN lower(path) LIKE '%.json' AND json_type(doc) = 'ARRAY'
                     AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$[*]'))
                THEN json_extract_string(doc, '$[*]') END AS symbols
    FROM (SELECT *, {json_or_null("content")} AS doc FROM setup_files WHERE kind = 'symbols'))
SELECT file_id, {_NORMALIZED_SYMBOL} AS ticker, row_number() OVER (PARTITION BY file_id ORDER BY min(place))::INT AS position
FROM (SELECT file_id, unnest(symbols) AS raw, generate_subscripts(symbols, 1) AS place FROM lists)
WHERE ticker <> '' GROUP BY file_id, ticker"""

_STRICT_CSV_FIELD = '(?:"(?:[^"]|"")*"|[^,"]*)'
_LENIENT_CSV_FIELD = '(?:"(?:[^"]|"")*"?)?[^,\\n]*'

CSV_CONSTITUENTS = f"""
WITH records AS (
    SELECT page_id, config_id, unnest(texts) AS record, generate_subscripts(texts, 1) AS place
    FROM (SELECT *, list_filter(
                 regexp_extract_all(replace(body, chr(13) || chr(10), chr(10)), '{_LENIENT_CSV_FIELD}(?:,{_LENIENT_CSV_FIELD})*'),
                 lambda text: text <> '') AS texts
          FROM {_PAGES} WHERE kind = 'csv' AND http_status = 200)),
sound AS (
    SELECT *, list_transform(regexp_extract_all(record || ',', '({_STRICT_CSV_FIELD}),', 1),
                             lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) AS fields
    FROM records WHERE regexp_full_match(record, '{_STRICT_CSV_FIELD}(?:,{_STRICT_CSV_FIELD})*')),
headers AS (
    SELECT page_id, len(fields) AS width,
           list_position(list_transform(fields, lambda f: lower({trim_whitespace("f")})), 'symbol') AS wanted
    FROM sound WHERE place = 1)
SELECT page_id, row_number() OVER (PARTITION BY page_id ORDER BY place)::INT AS position, config_id,
       upper({trim_whitespace("fields[wanted]")}) AS ticker
FROM sound JOIN headers USING (page_id) WHERE place > 1 AND len(fields) = width AND ticker <> ''"""


def _wiki_symbols_sql(kind: str, pattern: str) -> str:
    return f"""
    SELECT DISTINCT page_id, config_id,
           unnest(regexp_extract_all(json_extract_string(doc, '/parse/wikitext/*'), '{pattern}', 1)) AS ticker
    FROM {_PAGES} WHERE kind = '{kind}' AND json_type(doc, '/parse/wikitext/*') = 'VARCHAR'"""


TABLE_SYMBOLS = _wiki_symbols_sql("wiki_table", r"(?m)^\| ([A-Z0-9]+) \|\|")
TEMPLATE_SYMBOLS = _wiki_symbols_sql(
    "wiki_template", r"\{\{(?:NYSE|NASDAQ) link\|([A-Z.]+)\}\}"
)

_VENDOR_PAGES = f"""(
    SELECT *, coalesce(
        http_status = 200 AND json_type(doc) = 'OBJECT'
        AND {has_json_type("doc", "$.next_url", "VARCHAR")} AND {has_json_type("doc", "$.results", "ARRAY")}
        AND list_has_all(['OBJECT'], json_type(doc, '$.results[*]'))
        AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$.results[*].ticker'))
        AND (kind = 'etf' OR list_has_all(['BOOLEAN', 'NULL'], json_type(doc, '$.results[*].active'))),
        false) AS sound
    FROM {_PAGES} WHERE kind IN ('catalog', 'etf'))"""

_LOADS = f"""(
    SELECT config_id, kind, subject,
           CASE WHEN bool_and(sound) THEN kind
                WHEN first(http_status ORDER BY page_id) FILTER (NOT sound) = 403 THEN 'skipped'
                ELSE 'error' END AS status
    FROM {_VENDOR_PAGES} GROUP BY config_id, kind, subject)"""

_LOAD_MEMBERS = f"""(
    SELECT DISTINCT config_id, kind, subject, upper({trim_whitespace("(entry ->> 'ticker')")}) AS ticker
    FROM (SELECT *, unnest(json_extract(doc, '$.results[*]')) AS entry
          FROM {_VENDOR_PAGES} JOIN {_LOADS} USING (config_id, kind, subject) WHERE status = kind)
    WHERE ticker <> '' AND (kind = 'etf' OR (entry ->> 'active') = 'true'))"""

_FUNDS = """(
    FROM (VALUES ('sp500', 'SPY'), ('nasdaq100', 'QQQ'), ('dji', 'DIA'), ('russell2000', 'IWM'))
    AS funds(group_name, subject))"""

CATALOG_SYMBOLS = f"SELECT config_id, subject AS market, ticker FROM {_LOAD_MEMBERS} WHERE kind = 'catalog'"

FUND_CONSTITUENTS = f"""
SELECT config_id, group_name, ticker FROM {_LOAD_MEMBERS} JOIN {_FUNDS} USING (subject) WHERE kind = 'etf'"""

PAGE_CHAINS = f"""
WITH RECURSIVE linked AS (
    SELECT page_id, config_id, kind, subject, cursor_url,
           CASE WHEN sound THEN nullif(doc ->> 'next_url', '') END AS link,
           count(*) OVER (PARTITION BY config_id, kind, subject) AS load_size
    FROM {_VENDOR_PAGES}),
steps AS (
    SELECT a.page_id, b.page_id AS next_id, a.load_size
    FROM linked a JOIN linked b USING (config_id, kind, subject) WHERE a.link = b.cursor_url),
reached(page_id, depth) AS (
    SELECT page_id, 0 FROM linked WHERE cursor_url IS NULL
    UNION
    SELECT next_id, depth + 1 FROM reached JOIN steps USING (page_id) WHERE depth < load_size)
SELECT page_id, config_id, kind, subject,
       (SELECT min(depth) FROM reached WHERE reached.page_id = linked.page_id) AS depth,
       link IS NOT NULL AND page_id NOT IN (SELECT page_id FROM steps) AS dangling
FROM linked"""

_ENABLED_SPECS = f"""(
    SELECT spec_id, config_id, coalesce(must_validate, false) AS must_validate,
           coalesce(nullif(lower({trim_whitespace("s.source")}), ''), 'massive') AS source,
           coalesce(nullif({trim_whitespace("s.asset_class")}, ''), 'stocks') AS asset_class,
           CASE lower(s.asset_class) WHEN 'forex' THEN 'fx' WHEN 'crypto' THEN 'crypto'
                                     WHEN 'indices' THEN 'indices' ELSE 'stocks' END AS market,
           list_distinct(list_transform(coalesce(group_names, []),
                                        lambda raw: nullif(lower({trim_whitespace("raw")}), ''))) AS group_names,
           list_distinct(list_transform(coalesce(tickers, []), lambda raw: nullif({_NORMALIZED_SYMBOL}, ''))) AS tickers
    FROM asset_specs s WHERE enabled)"""

_NAMED_GROUPS = f"(SELECT spec_id, config_id, unnest(group_names) AS group_name FROM {_ENABLED_SPECS})"

ENABLED_ASSETS = f"""
SELECT config_id, spec_id, source, asset_class, group_name, len(tickers)::INT AS explicit_symbols, must_validate
FROM {_ENABLED_SPECS} LEFT JOIN {_NAMED_GROUPS} USING (spec_id, config_id)"""

FIRST_OCCURRENCES = f"""
SELECT spec_id, {_NORMALIZED_SYMBOL} AS ticker, row_number() OVER (PARTITION BY spec_id ORDER BY min(place))::INT AS position
FROM (SELECT spec_id, unnest(tickers) AS raw, generate_subscripts(tickers, 1) AS place FROM asset_specs)
WHERE ticker <> '' GROUP BY spec_id, ticker"""

SYMBOL_VALIDITY = f"""
SELECT ticker, reason IS NULL AS valid, reason FROM (
    SELECT ticker,
           CASE WHEN lookup_id IS NULL THEN 'no lookup'
                WHEN http_status = 404 THEN 'not found'
                WHEN http_status IS DISTINCT FROM 200 THEN 'lookup failed'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' OR NOT (
                     {has_json_type("doc", "$.status", "VARCHAR")} AND {has_json_type("doc", "$.results", "OBJECT")}
                     AND {has_json_type("doc", "$.results.active", "BOOLEAN")}) THEN 'malformed'
                WHEN (doc ->> 'status') IS DISTINCT FROM 'OK' THEN 'not ok'
                WHEN (doc ->> '$.results.active') IS DISTINCT FROM 'true' THEN 'inactive' END AS reason
    FROM (SELECT DISTINCT unnest(tickers) AS ticker FROM {_ENABLED_SPECS} WHERE must_validate)
    LEFT JOIN (SELECT *, {json_or_null("body")} AS doc FROM ticker_lookups
               QUALIFY lookup_id = max(lookup_id) OVER (PARTITION BY ticker)) USING (ticker))"""

GROUP_MEMBERS = f"""
WITH wanted AS (SELECT DISTINCT config_id, group_name FROM {_NAMED_GROUPS} WHERE group_name <> 'all'),
free AS (
    SELECT DISTINCT config_id, subject AS group_name, ticker
    FROM (SELECT page_id, 'sp500' AS subject, ticker FROM ({CSV_CONSTITUENTS})
          UNION ALL SELECT page_id, 'nasdaq100', ticker FROM ({TABLE_SYMBOLS})
          UNION ALL SELECT page_id, 'dji', ticker FROM ({TEMPLATE_SYMBOLS}))
    JOIN listing_pages USING (page_id, subject))
SELECT config_id, group_name, ticker, 'free' AS status FROM wanted JOIN free USING (config_id, group_name)
UNION ALL
SELECT config_id, group_name, ticker, coalesce(status, 'error')
FROM wanted ANTI JOIN free USING (config_id, group_name)
LEFT JOIN (FROM {_LOADS} JOIN {_FUNDS} USING (subject) WHERE kind = 'etf') USING (config_id, group_name)
LEFT JOIN ({FUND_CONSTITUENTS}) USING (config_id, group_name)"""

WHOLE_MARKETS = f"""
SELECT spec_id, ticker, config_id, market, coalesce(status, 'error') AS status
FROM {_ENABLED_SPECS}
LEFT JOIN (SELECT config_id, subject AS market, status FROM {_LOADS} WHERE kind = 'catalog')
     USING (config_id, market)
LEFT JOIN ({CATALOG_SYMBOLS}) USING (config_id, market)
WHERE list_contains(group_names, 'all')"""

_SPEC_ROWS = f"""(
    SELECT spec_id, ticker, status FROM {_NAMED_GROUPS} JOIN ({GROUP_MEMBERS}) USING (config_id, group_name)
    UNION ALL SELECT spec_id, ticker, status FROM ({WHOLE_MARKETS})
    UNION ALL SELECT spec_id, unnest(tickers), 'explicit' FROM {_ENABLED_SPECS})"""

SPEC_SYMBOLS = f"""
SELECT spec_id, config_id, {INSTRUMENT}, bool_or(status = 'explicit') AS explicit
FROM {_SPEC_ROWS} JOIN {_ENABLED_SPECS} USING (spec_id) WHERE ticker IS NOT NULL GROUP BY ALL"""

VALIDATED_SPEC_SYMBOLS = f"""
FROM ({SPEC_SYMBOLS})
WHERE NOT (explicit AND spec_id IN (SELECT spec_id FROM asset_specs WHERE must_validate)
           AND ticker IN (SELECT ticker FROM ({SYMBOL_VALIDITY}) WHERE NOT valid))"""

TARGETS = f"""
SELECT config_id, {INSTRUMENT}, concat_ws(':', {INSTRUMENT}) AS progress_key
FROM ({VALIDATED_SPEC_SYMBOLS})
WHERE spec_id IN (SELECT max(spec_id) FROM {_ENABLED_SPECS} GROUP BY config_id, asset_class)
  AND config_id NOT IN (
      SELECT config_id FROM {_ENABLED_SPECS} LEFT JOIN {_SPEC_ROWS} USING (spec_id)
      GROUP BY config_id, spec_id HAVING count(ticker) = 0 OR bool_or(status = 'error'))"""

DISTINCT_TARGETS = f"SELECT {INSTRUMENT}, progress_key, count(*) AS configs FROM ({TARGETS}) GROUP BY ALL"

DRIFT = f"""
SELECT {INSTRUMENT},
       CASE WHEN t.timeframes IS NULL THEN 'new' WHEN w.configs IS NULL THEN 'retired' ELSE 'kept' END AS status,
       coalesce(w.configs, 0) AS configs, coalesce(t.timeframes, 0) AS timeframes
FROM ({DISTINCT_TARGETS}) w
FULL JOIN (SELECT {INSTRUMENT}, count(DISTINCT timeframe) AS timeframes FROM tracked_series GROUP BY ALL) t
     USING ({INSTRUMENT})"""

DOWNLOADED_PAGES = f"""
WITH RECURSIVE served AS MATERIALIZED (
    SELECT DISTINCT config_id, kind, subject, cursor_url, page_id, http_status, link
    FROM listing_pages
    LEFT JOIN (SELECT page_id, nullif(doc ->> 'next_url', '') AS link FROM {_VENDOR_PAGES} WHERE sound) USING (page_id)
    QUALIFY page_id = max(page_id) OVER (PARTITION BY config_id, kind, subject, cursor_url)),
free AS (
    SELECT config_id, kind, subject FROM {_NAMED_GROUPS}
    JOIN (VALUES ('sp500', 'csv'), ('nasdaq100', 'wiki_table'), ('dji', 'wiki_template')) AS lists(subject, kind)
      ON group_name = subject),
filled AS (
    SELECT config_id, subject AS group_name FROM free JOIN served USING (config_id, kind, subject)
    WHERE cursor_url IS NULL AND page_id IN (SELECT page_id FROM ({CSV_CONSTITUENTS})
        UNION SELECT page_id FROM ({TABLE_SYMBOLS}) UNION SELECT page_id FROM ({TEMPLATE_SYMBOLS}))),
wanted AS MATERIALIZED (
    FROM free
    UNION SELECT config_id, 'etf', subject
          FROM {_NAMED_GROUPS} ANTI JOIN filled USING (config_id, group_name) JOIN {_FUNDS} USING (group_name)
    UNION SELECT config_id, 'catalog', market FROM {_ENABLED_SPECS} WHERE 'all' IN group_names),
asked AS (
    SELECT config_id, kind, subject, []::VARCHAR[] AS cursors, page_id, http_status, link
    FROM wanted LEFT JOIN (FROM served WHERE cursor_url IS NULL) USING (config_id, kind, subject)
    UNION ALL
    SELECT a.config_id, a.kind, a.subject, list_append(a.cursors, a.link), s.page_id, s.http_status, s.link
    FROM asked a LEFT JOIN served s
      ON s.config_id = a.config_id AND s.kind = a.kind AND s.subject = a.subject AND s.cursor_url = a.link
    WHERE a.link IS NOT NULL AND NOT list_contains(a.cursors, a.link))
SELECT config_id, kind, subject, len(cursors)::INT AS page_no, page_id AS reply_id, http_status,
       coalesce(list_contains(cursors, link), false) AS looped
FROM asked
UNION ALL
SELECT config_id, 'lookup', ticker, 0, lookup_id, http_status, false
FROM (SELECT DISTINCT config_id, unnest(tickers) AS ticker FROM {_ENABLED_SPECS} WHERE must_validate)
LEFT JOIN (FROM ticker_lookups QUALIFY lookup_id = max(lookup_id) OVER (PARTITION BY ticker)) USING (ticker)"""
