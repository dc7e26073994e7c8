"""Decode downloaded symbol lists: CSV files, wiki pages, the vendor's catalog and fund holdings.

A *load* is the set of pages that share a `config_id`, `kind` and `subject`. Free lists have a single page.
Vendor lists are paginated, and are used only if every page of the load is valid.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from marketbars.functions.documents import all_match, is_string, parse_document
from marketbars.functions.evaluation import let, with_computed
from marketbars.functions.symbols import clean_symbols, trim

CSV = "csv"
WIKI_TABLE = "wiki_table"
WIKI_TEMPLATE = "wiki_template"
CATALOG = "catalog"
ETF = "etf"
PAGED_KINDS = (CATALOG, ETF)
LOAD_KEY = ["config_id", "kind", "subject"]

# Symbols are extracted from a CSV column, the first cell of a wiki table row, or an exchange link template.
SYMBOL_COLUMN = "symbol"
TABLE_ROW_PATTERN = r"(?md)^\| ([A-Z0-9]+) \|\|"
LINK_TEMPLATE_PATTERN = r"\{\{(?:NYSE|NASDAQ) link\|([A-Z.]+)\}\}"

# A CSV record ends at the first line feed outside a quoted field. A valid record has no quotes in unquoted fields.
_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
_LENIENT_CSV_FIELD = rf'(?:{_QUOTED_FIELD_PREFIX}"?)?+[^,\n]*+'
_STRICT_CSV_FIELD = rf'(?:{_QUOTED_FIELD_PREFIX}"|[^,"]*+)'
_LENIENT_CSV_RECORD = rf"(?=[^\n]){_LENIENT_CSV_FIELD}(?:,{_LENIENT_CSV_FIELD})*+"
_STRICT_CSV_RECORD = rf"\A{_STRICT_CSV_FIELD}(?:,{_STRICT_CSV_FIELD})*+\z"

_SUCCESSFUL_BODY = "IF(http_status = 200, body, NULL)"
_FAILURE_REASON = f"""
    CASE WHEN content.symbols IS NOT NULL THEN NULL
         WHEN http_status IS NULL THEN 'call failed'
         WHEN http_status != 200 THEN concat('HTTP status ', http_status)
         WHEN kind = '{CSV}' THEN 'no symbol column'
         WHEN kind IN {PAGED_KINDS} THEN 'malformed body'
         ELSE 'no symbol found'
    END"""


def decode_pages(pages: DataFrame, *kinds: str) -> DataFrame:
    """Replace `body` with its parsed content for pages of the given kinds (all by default).

    `symbols` holds a page's cleaned symbols in order, including duplicates, and `link` holds the next-page
    URL. Invalid pages get a `failure` reason instead. This does not shuffle or deduplicate pages.
    """
    exprs_by_kind = {
        CSV: _content_expr(_csv_symbols_expr()),
        WIKI_TABLE: _content_expr(_wiki_symbols_expr(TABLE_ROW_PATTERN)),
        WIKI_TEMPLATE: _content_expr(_wiki_symbols_expr(LINK_TEMPLATE_PATTERN)),
        CATALOG: _vendor_content_expr(
            "ticker: variant, active: boolean", listed="entry.active"
        ),
        ETF: _vendor_content_expr("ticker: variant", listed="true"),
    }
    kinds = kinds or tuple(exprs_by_kind)
    branches = " ".join(f"WHEN '{kind}' THEN {exprs_by_kind[kind]}" for kind in kinds)
    decoded = with_computed(
        pages.filter(col("kind").isin(*kinds)), content=f"CASE kind {branches} END"
    )
    return decoded.selectExpr(
        "page_id",
        *LOAD_KEY,
        "cursor_url",
        "http_status",
        "content.*",
        f"{_FAILURE_REASON} AS failure",
    )


def failed_pages(decoded: DataFrame) -> DataFrame:
    """Return the distinct failed pages with their `failure` reason."""
    return (
        decoded.filter("failure IS NOT NULL")
        .select("page_id", *LOAD_KEY, "http_status", "failure")
        .distinct()
    )


def failed_loads(decoded: DataFrame) -> DataFrame:
    """Return the first failed page of each load that has one."""
    first_failure = F.min(struct("page_id", "http_status", "failure")).alias("first")
    return (
        decoded.filter("failure IS NOT NULL")
        .groupBy(*LOAD_KEY)
        .agg(first_failure)
        .select(*LOAD_KEY, "first.*")
    )


def get_load_members(decoded: DataFrame, failed: DataFrame) -> DataFrame:
    """Return each load's distinct symbols as `ticker`, excluding the `failed` loads."""
    return (
        decoded.selectExpr(*LOAD_KEY, "explode(symbols) AS ticker")
        .distinct()
        .join(failed, LOAD_KEY, "left_anti")
    )


def _content_expr(symbols: str, link: str = "NULL") -> str:
    return f"struct({symbols} AS symbols, string({link}) AS link)"


def _vendor_content_expr(entry_fields: str, listed: str) -> str:
    schema = f"struct<next_url: variant, results: array<struct<{entry_fields}>>>"
    entries_valid = all_match(
        "entry", "doc.results", f"entry IS NOT NULL AND {is_string('entry.ticker')}"
    )
    page = parse_document(
        _SUCCESSFUL_BODY, schema, f"{is_string('doc.next_url')} AND {entries_valid}"
    )
    symbols = clean_symbols(
        f"transform(page.results, entry -> IF({listed}, string(entry.ticker), NULL))"
    )
    content = _content_expr(
        f"coalesce({symbols}, array())",
        "IF(string(page.next_url) != '', page.next_url, NULL)",
    )
    return let("page", page, f"IF(page IS NOT NULL, {content}, NULL)")


def _wiki_symbols_expr(pattern: str) -> str:
    schema = "struct<parse: struct<wikitext: struct<`*`: variant>>>"
    page = parse_document("body", schema, is_string("doc.parse.wikitext.`*`"))
    matches = f"regexp_extract_all(string({page}.parse.wikitext.`*`), r'{pattern}', 1)"
    return let("found", matches, "IF(size(found) > 0, found, NULL)")


def _csv_symbols_expr() -> str:
    """Build SQL that extracts the symbol column from well-formed records with as many fields as the header."""

    def unquote(field: str) -> str:
        inner = f"substr({field}, 2, length({field}) - 2)"
        return f"""IF(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""

    text = rf"regexp_replace({_SUCCESSFUL_BODY}, r'\r(?=\n|\z)', '')"
    fields = f"IF(record RLIKE r'{_STRICT_CSV_RECORD}', regexp_extract_all(record || ',', r'({_STRICT_CSV_FIELD}),', 1), NULL)"
    records = f"transform(regexp_extract_all({text}, r'{_LENIENT_CSV_RECORD}', 0), record -> {fields})"
    header = "get(records, 0)"
    col_index = f"int(array_position(transform({header}, name -> lower({trim(unquote('name'))})), '{SYMBOL_COLUMN}'))"
    rows = f"filter(records, (record, number) -> number > 0 AND array_size(record) = size({header}))"
    values = f"IF(place > 0, transform({rows}, record -> {unquote('element_at(record, place)')}), NULL)"
    return clean_symbols(let("records", records, let("place", col_index, values)))
