"""Key columns and input table schemas."""

INSTRUMENT = ["source", "asset_class", "ticker"]
SERIES = [*INSTRUMENT, "timeframe"]
JOB = ["run_id", *SERIES]
MARKET = ["source", "asset_class"]
WATERMARK_KEY = ["progress_key", "timeframe"]

PRICES = ["o", "h", "l", "c"]
BAR = ["t", *PRICES, "v", "vw", "n"]

# Natural key of a bar. Spark sorts fastest when the leading column has high cardinality.
BAR_KEY = ["ticker", "timeframe", "t", *MARKET]

# Deduplication order: among stored rows with the same bar key, the one that sorts highest on these columns is current.
VERSION = ["run_id", "row_no"]

# Defaults for configs and archived files that omit the source or asset class.
DEFAULT_SOURCE = "massive"
DEFAULT_ASSET_CLASS = "stocks"

INSTRUMENT_DDL = "source string, asset_class string, ticker string"
SERIES_DDL = f"{INSTRUMENT_DDL}, timeframe string"
BAR_DDL = (
    "t bigint, o double, h double, l double, c double, v bigint, vw double, n bigint"
)
CHUNK_DDL = "chunk_no int, chunk_count int, from_day date, to_day date"

TABLES = {
    "ticks": f"seq bigint, {INSTRUMENT_DDL}, ts timestamp, price double, size bigint, reported_at timestamp",
    "stored_bars": f"{SERIES_DDL}, {BAR_DDL}, run_id bigint, row_no int",
    "splits": f"split_id bigint, {INSTRUMENT_DDL}, ex_day date, ratio double",
    "tracked_series": SERIES_DDL,
    "progress_entries": "progress_key string, timeframe string, last_day string",
    "job_results": (
        f"result_id bigint, run_id bigint, {SERIES_DDL}, from_day date, to_day date, settled_day date, "
        "ok boolean, reason string, bars bigint, lane bigint, finished_at timestamp"
    ),
    "bar_responses": (
        f"response_id bigint, run_id bigint, run_day date, {SERIES_DDL}, {CHUNK_DDL}, page_no int, "
        "lane bigint, http_status int, body string, error string, received_at timestamp"
    ),
    "refetch_responses": (
        f"response_id bigint, {SERIES_DDL}, from_day date, to_day date, page_no int, "
        "http_status int, body string, error string, received_at timestamp"
    ),
    "asset_specs": (
        "spec_id bigint, config_id bigint, source string, asset_class string, enabled boolean, "
        "group_names array<string>, tickers array<string>, must_validate boolean"
    ),
    "listing_pages": (
        "page_id bigint, config_id bigint, kind string, subject string, cursor_url string, "
        "http_status int, body string"
    ),
    "ticker_lookups": "lookup_id bigint, ticker string, http_status int, body string",
    "setup_files": "file_id bigint, kind string, path string, content string",
    "packet_files": "file_id bigint, path string, modified_at timestamp, content string",
}
