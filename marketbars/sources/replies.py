"""Parse and classify vendor responses to bar requests, and explode them into typed bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from marketbars.functions.days import end_ms, start_ms
from marketbars.functions.documents import all_match, is_string, parse_document
from marketbars.functions.evaluation import with_computed
from marketbars.functions.numbers import JSON_NUMBER
from marketbars.functions.text import join_matching_names, strip_query_strings
from marketbars.operators.bars import with_defaults
from marketbars.schemas import BAR, PRICES

# Volume and trade count arrive as integers, decimals, exponents or quoted numbers, so they are read as strings.
_BODY_SCHEMA = """struct<
    status: variant, ticker: variant, next_url: variant, resultsCount: bigint,
    results: array<struct<t: bigint, o: double, h: double, l: double, c: double, v: string, vw: double, n: string>>>"""

_ROUTE = "CASE string(document.status) WHEN 'OK' THEN 'accepted' WHEN 'DELAYED' THEN 'skipped' ELSE 'error' END"
_REASON = f"""
    CASE WHEN http_status IS NULL THEN 'API call failed'
         WHEN http_status = 429 THEN 'API rate limit (429)'
         WHEN http_status != 200 THEN concat('API status ', http_status)
         WHEN document IS NULL THEN 'parse JSON'
         WHEN {_ROUTE} = 'error' THEN concat('API status not OK: ', coalesce(string(document.status), ''))
    END"""


def decode_responses(responses: DataFrame) -> DataFrame:
    """Parse each response's `body` into columns and classify the response, without a shuffle.

    `route` is `accepted` for status OK, `skipped` for DELAYED, and otherwise `error` with a `reason`; errors
    keep their body for the quarantine table. `well_formed` is true for an HTTP 200 whose entire body was parsed
    successfully. Only then are `results`, `stated_ticker` and `stated_count` populated. An accepted response may have
    a `link` to its next page.
    """
    all_bars_valid = all_match(
        "bar",
        "doc.results",
        f"bar IS NOT NULL AND {_is_valid_count('bar.v')} AND {_is_valid_count('bar.n')}",
    )
    is_valid = (
        f"{is_string('doc.status', 'doc.ticker', 'doc.next_url')} AND {all_bars_valid}"
    )
    document = parse_document(
        "IF(http_status = 200, body, NULL)", _BODY_SCHEMA, is_valid
    )
    return with_computed(
        responses.withColumn("error", strip_query_strings("error")), document=document
    ).selectExpr(
        "* EXCEPT (body, document)",
        f"{_ROUTE} AS route",
        f"{_REASON} AS reason",
        f"IF({_ROUTE} = 'error', body, NULL) AS body",
        "document IS NOT NULL AS well_formed",
        f"IF({_ROUTE} = 'accepted', string(document.next_url), NULL) AS link",
        "string(document.ticker) AS stated_ticker",
        "document.resultsCount AS stated_count",
        "coalesce(array_size(document.results), 0) AS bar_count",
        "document.results",
    )


def explode_bars(decoded: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode `results` into one typed bar per row, preceded by `keep_cols` and a zero-based `position`.

    Volume and trade count are cast through double and truncated toward zero.
    """
    exploded = decoded.selectExpr(*keep_cols, "posexplode(results) AS (position, bar)")
    bar_fields = (
        "bar.* EXCEPT (v, vw, n)",
        "bigint(double(bar.v)) AS v",
        "bar.vw",
        "bigint(double(bar.n)) AS n",
    )
    return with_defaults(exploded.selectExpr(*keep_cols, "position", *bar_fields))


def extract_raw_bars(responses: DataFrame) -> DataFrame:
    """Extract the raw vendor bars from well-formed responses, one row per `response_id` and `position`.

    Missing fields are null. Volume and trade count are preserved verbatim in `v_text` and `n_text`, with
    `v_quoted` and `n_quoted` flags. A JSON parser would normalize numeric literals, so they are quoted before
    parsing and prefixed with `#`, which cannot occur in a valid quoted number.
    """
    deduplicated = (
        responses.filter("http_status = 200")
        .select("response_id", "http_status", "body", "error")
        .distinct()
    )
    well_formed = decode_responses(deduplicated.withColumn("text", col("body"))).filter(
        "well_formed"
    )
    quoted_body = rf"""regexp_replace(text, r'("(?:[vn]|\\u00(?:76|6[eE]))"\s*:\s*)({JSON_NUMBER})', '$1"#$2"')"""
    # Parse fields as strings so that a value overridden by a duplicate JSON key can have any type.
    fields_ddl = ", ".join(f"{name}: string" for name in BAR)
    results = f"from_json(from_json({quoted_body}, 'results string').results, 'array<struct<{fields_ddl}>>')"
    exploded = with_computed(well_formed, spelt=results).selectExpr(
        "response_id", "posexplode(spelt) AS (position, bar)"
    )
    return exploded.selectExpr(
        "response_id",
        "position",
        "bigint(bar.t) AS t",
        *(f"double(bar.{name}) AS {name}" for name in (*PRICES, "vw")),
        *(f"trim(LEADING '#' FROM bar.{name}) AS {name}_text" for name in "vn"),
        *(f"(bar.{name} NOT LIKE '#%') IS TRUE AS {name}_quoted" for name in "vn"),
    )


def compute_cast_losses(raw_bars: DataFrame) -> DataFrame:
    """Return the fractional volume lost to casting and the fields that default to 0, for each raw bar."""
    volume = "coalesce(double(v_text), 0)"
    null_checks = {name: col(name).isNull() for name in ("t", *PRICES)} | {
        "v": col("v_text").isNull()
    }
    return raw_bars.select(
        "response_id",
        "position",
        *(f"{name}_{suffix}" for name in "vn" for suffix in ("text", "quoted")),
        expr(f"{volume} - bigint({volume})").alias("v_lost"),
        join_matching_names(null_checks).alias("zero_filled"),
    )


def find_inconsistent_responses(decoded: DataFrame) -> DataFrame:
    """Find accepted responses with a count or ticker mismatch, or with bars out of order or outside the request range."""
    bounds = {"from_ms": start_ms("from_day"), "to_ms": end_ms("to_day")}
    accepted = decoded.filter("route = 'accepted'").withColumns(bounds)
    checks = {
        "miscounted": "coalesce(stated_count != bar_count, false)",
        "wrong_ticker": "coalesce(stated_ticker != ticker, false)",
        "outside_range": "bigint(size(filter(times, t -> t < from_ms OR t > to_ms)))",
        "out_of_order": "bigint(size(filter(times, (t, place) -> t <= get(times, place - 1))))",
    }
    with_timestamps = with_computed(
        accepted, times="transform(coalesce(results.t, array()), t -> coalesce(t, 0))"
    )
    return (
        with_computed(with_timestamps, **checks)
        .filter("miscounted OR wrong_ticker OR outside_range > 0 OR out_of_order > 0")
        .select("response_id", *checks)
        .distinct()
    )


def _is_valid_count(text_expr: str) -> str:
    is_json_number = rf"{text_expr} RLIKE r'\A{JSON_NUMBER}\z'"
    return f"({text_expr} IS NULL OR {is_json_number} AND abs(try_cast({text_expr} AS double)) < power(2, 63))"
