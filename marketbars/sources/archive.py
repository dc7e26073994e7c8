"""Read an archive of packet files, where each file's series is identified only by its path."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketbars.functions.bar_text import CSV_HEADER, INTEGER_COLUMNS
from marketbars.functions.days import DAY_PATTERN
from marketbars.functions.documents import all_match, parse_document
from marketbars.functions.evaluation import let, with_computed
from marketbars.functions.timeframes import LABEL_PATTERN
from marketbars.operators.bars import with_defaults
from marketbars.operators.ordered import latest
from marketbars.schemas import BAR, BAR_DDL, BAR_KEY, DEFAULT_SOURCE, SERIES
from marketbars.sinks.folders import Folder
from marketbars.sinks.packets import FORMATS, PacketStore
from marketbars.sources.files import RECURSIVE_READ_OPTIONS, read_folder

# CLASS/TICKER/TICKER_LABEL_DAYS.EXTENSION. Legacy names have no timeframe label, as all bars were minute bars then.
_PACKET_PATH = rf"/([^/]+)/([^/]+)/\2_(?:({LABEL_PATTERN})_)?{DAY_PATTERN}(?:_to_{DAY_PATTERN})?\.([a-z]+)\z"
UNLABELLED_TIMEFRAME = "1min"

_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_CSV_LINE_PATTERN = ",".join(
    _INTEGER if name in INTEGER_COLUMNS else _DECIMAL for name in BAR
)
_CSV_PACKET_PATTERN = (
    rf"\A(?:\r?\n)*+{CSV_HEADER}(?:(?:\r?\n)++{_CSV_LINE_PATTERN})*+(?:\r?\n)*+\z"
)
_INVALID_PATH_REASON = "not a packet path"


class Archive(NamedTuple):
    """An archive's `bars`, plus the `path` and `reason` of each `rejected` file."""

    bars: DataFrame
    rejected: DataFrame


def decode_packet_files(files: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Return one row per CSV or JSON file with its series and `bars`, or the `reason` the whole file was rejected."""
    json_bars = parse_document(
        "content",
        f"array<struct<{BAR_DDL}>>",
        all_match("bar", "doc", "bar IS NOT NULL"),
    )
    bars = f"CASE ending WHEN 'csv' THEN {_csv_bars_expr()} WHEN 'json' THEN {json_bars} END"
    reason = f"""
        CASE WHEN ending NOT IN ('csv', 'json') THEN '{_INVALID_PATH_REASON}'
             WHEN content IS NULL THEN 'no content'
             WHEN bars IS NULL THEN concat('malformed ', ending)
        END"""
    decoded = with_computed(_with_series_columns(files, source), bars=bars)
    return decoded.selectExpr(
        "file_id", "path", "modified_at", *SERIES, "bars", f"{reason} AS reason"
    )


def extract_archived_bars(decoded: DataFrame) -> DataFrame:
    """Deduplicate bars by series and time, keeping the last occurrence in the newest file and its `file_id`."""
    return _get_latest_bars(_explode_bars(decoded))


def read_archive(
    spark: SparkSession, folder: str, source: str = DEFAULT_SOURCE
) -> Archive:
    """Read packets of all formats under a folder. Return bars deduplicated by series and time, and rejected files.

    The folder holds either a `PacketStore` or files named after their series, in which case the newest file wins.
    """
    if Folder(spark, folder).exists("manifest"):
        store_dfs = (
            PacketStore(spark, folder, file_format).read() for file_format in FORMATS
        )
        bars = latest(
            reduce(DataFrame.union, store_dfs), BAR_KEY, ["packet", *BAR]
        ).select(*SERIES, *BAR)
        return Archive(
            with_defaults(bars), spark.createDataFrame([], "path string, reason string")
        )

    text_files = decode_packet_files(read_folder(spark, folder, "*.{csv,json}"), source)
    other_files = _with_series_columns(
        read_folder(spark, folder).filter("path NOT RLIKE '[.](csv|json)$'"), source
    )
    invalid_paths = other_files.filter("ending != 'parquet'").select(
        "path", lit(_INVALID_PATH_REASON).alias("reason")
    )
    reader = spark.read.schema(BAR_DDL).options(
        pathGlobFilter="*.parquet", **RECURSIVE_READ_OPTIONS
    )
    parquet_rows = reader.parquet(folder).selectExpr(
        "*",
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path",
        "xxhash64(_metadata.file_path) AS file_id",
        "_metadata.file_modification_time AS modified_at",
        "_metadata.row_index AS pos",
    )
    parquet_bars = _with_series_columns(parquet_rows, source).filter(
        "ending = 'parquet'"
    )
    bars = _get_latest_bars(
        _explode_bars(text_files).unionByName(parquet_bars, allowMissingColumns=True)
    )
    return Archive(
        bars.drop("file_id"),
        text_files.select("path", "reason").dropna().union(invalid_paths),
    )


def _explode_bars(decoded: DataFrame) -> DataFrame:
    return decoded.selectExpr("*", "posexplode(bars)").select("*", "col.*")


def _with_series_columns(df: DataFrame, source: str) -> DataFrame:
    asset_class, ticker, label, extension = (
        f"regexp_extract(path, r'{_PACKET_PATH}', {n})" for n in (1, 2, 3, 4)
    )
    return df.withColumn("source", lit(source)).selectExpr(
        "*",
        f"{asset_class} AS asset_class",
        f"{ticker} AS ticker",
        f"coalesce(nullif({label}, ''), '{UNLABELLED_TIMEFRAME}') AS timeframe",
        f"{extension} AS ending",
    )


def _get_latest_bars(bars: DataFrame) -> DataFrame:
    return latest(
        with_defaults(bars), BAR_KEY, ["modified_at", "file_id", "pos"]
    ).select(*SERIES, *BAR, "file_id")


def _csv_bars_expr() -> str:
    lines = r"regexp_extract_all(content, r'(?m)^[-+.0-9].*', 0)"
    parsed = f"IF(content RLIKE r'{_CSV_PACKET_PATTERN}', transform({lines}, line -> from_csv(line, '{BAR_DDL}')), NULL)"
    no_overflow = " AND ".join(f"bar.{name} IS NOT NULL" for name in INTEGER_COLUMNS)
    return let(
        "parsed", parsed, f"IF({all_match('bar', 'parsed', no_overflow)}, parsed, NULL)"
    )
