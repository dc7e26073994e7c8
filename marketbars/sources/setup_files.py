"""Parse symbol lists and progress files, which are maintained by hand or left by earlier deployments.

The input has one row per file, with `file_id`, `path` and `content`, which is null for a missing file.
"""

from pyspark.sql import DataFrame

from marketbars.functions.days import parse_day
from marketbars.functions.documents import all_match, is_string, parse_document
from marketbars.functions.evaluation import with_computed
from marketbars.functions.symbols import trim
from marketbars.functions.timeframes import Timeframe
from marketbars.operators.ordered import latest


def decode_symbol_files(files: DataFrame) -> DataFrame:
    """Parse each file into its raw `symbols`, or a rejection `reason`.

    A `.txt` file has one symbol per line, and lines starting with `#` are comments. A `.json` file holds an array.
    """
    json_array = parse_document(
        "content", "array<variant>", all_match("element", "doc", is_string("element"))
    )
    symbols = rf"""
        CASE WHEN path ILIKE '%.txt' THEN filter(split(content, r'\n'), line -> NOT startswith({trim("line")}, '#'))
             WHEN path ILIKE '%.json' THEN cast({json_array} AS array<string>)
        END"""
    reason = """
        CASE WHEN NOT path ILIKE ANY ('%.txt', '%.json') THEN 'unsupported ending'
             WHEN content IS NULL THEN 'missing file'
             WHEN symbols IS NULL THEN 'malformed JSON'
        END"""
    return with_computed(files, symbols=symbols).selectExpr(
        "file_id", "path", "symbols", f"{reason} AS reason"
    )


def decode_progress_files(files: DataFrame) -> DataFrame:
    """Parse each file into key-to-day `entries` and a `state` of `ok`, `missing` or `corrupt`.

    A missing file is expected on the first run. A corrupt file is an error, because treating it as empty would
    silently restart every backfill.
    """
    days_by_key = parse_document(
        "content",
        "map<string,variant>",
        all_match("day", "map_values(doc)", is_string("day")),
    )
    entries = f"cast(map_entries({days_by_key}) AS array<struct<progress_key: string, day_text: string>>)"
    state = "CASE WHEN content IS NULL THEN 'missing' WHEN entries IS NULL THEN 'corrupt' ELSE 'ok' END"
    return with_computed(files, entries=entries).selectExpr(
        "file_id", "path", "entries", f"{state} AS state"
    )


def explode_progress_entries(decoded: DataFrame, timeframe: Timeframe) -> DataFrame:
    """Return one watermark per file and key, with the raw `day_text`; `last_day` is null if it cannot be parsed.

    Progress files have no timeframe, so the caller supplies it. A key with fewer than two colons is a bare ticker.
    """
    entries = decoded.selectExpr("file_id", "posexplode(entries)").selectExpr(
        "file_id", "pos", "col.*"
    )
    key_parts = "IF(progress_key LIKE '%:%:%', split(progress_key, ':', 3), NULL)"
    watermarks = latest(entries, ["file_id", "progress_key"], ["pos"]).selectExpr(
        "file_id",
        "progress_key",
        f"{key_parts}[0] AS source",
        f"{key_parts}[1] AS asset_class",
        f"coalesce({key_parts}[2], progress_key) AS ticker",
        f"'{timeframe.label}' AS timeframe",
        "day_text",
    )
    return watermarks.withColumn("last_day", parse_day("day_text"))
