"""Download the symbol lists and lookups that configs need, deduplicating requests across configs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, format_string, when

from marketbars.functions.text import map_lookup
from marketbars.operators import universe
from marketbars.plans.targets import Listings
from marketbars.sinks.tables import publish
from marketbars.sources.list_sources import ListSource
from marketbars.sources.listings import CATALOG, ETF, LOAD_KEY, decode_pages

LOOKUP = "lookup"

# Vendor endpoints for listings and symbol lookups, and the free constituent list URL for each index group.
CATALOG_REQUEST = "/v3/reference/tickers?market=%s&active=true&limit=1000&order=asc"
HOLDINGS_REQUEST = "/etf-global/v1/constituents?ticker=%s"
LOOKUP_REQUEST = "/v3/reference/tickers/%s"
_WIKI_SECTION = "https://en.wikipedia.org/w/api.php?action=parse&page={}&prop=wikitext&section={}&format=json"
FREE_LIST_URLS = {
    "sp500": "https://raw.githubusercontent.com/datasets/s-and-p-500-companies/master/data/constituents.csv",
    "nasdaq100": _WIKI_SECTION.format("Nasdaq-100", 12),
    "dji": _WIKI_SECTION.format("Dow_Jones_Industrial_Average", 1),
}


def free_list_requests(
    enabled_specs: DataFrame, urls: Mapping[str, str] = FREE_LIST_URLS
) -> DataFrame:
    """Build the load key and `request` for the free list of each group in the enabled specs."""
    requests = universe.explode_spec_groups(enabled_specs).select(
        "config_id",
        map_lookup(universe.GROUP_FREE_LISTS, "group_name"),
        "group_name",
        map_lookup(urls, "group_name"),
    )
    return requests.toDF(*LOAD_KEY, "request").dropna().distinct()


def vendor_list_requests(enabled_specs: DataFrame, pages: DataFrame) -> DataFrame:
    """Build the paid API requests: catalogs, and fund holdings for groups whose free list has no members."""
    free_pages = decode_pages(pages, *universe.GROUP_FREE_LISTS.values())
    unresolved = universe.with_group_status(
        universe.explode_spec_groups(enabled_specs), free_pages
    ).filter("status != 'free'")
    is_all = col("group_name") == universe.ALL
    fund = map_lookup(universe.GROUP_FUNDS, "group_name")
    requests = unresolved.select(
        "config_id",
        when(is_all, CATALOG).otherwise(ETF),
        when(is_all, col("market")).otherwise(fund),
        when(is_all, format_string(CATALOG_REQUEST, "market")).otherwise(
            format_string(HOLDINGS_REQUEST, fund)
        ),
    )
    return requests.toDF(*LOAD_KEY, "request").dropna().distinct()


def lookup_requests(enabled_specs: DataFrame) -> DataFrame:
    """Build a lookup `request` for each `ticker` that needs validation, per config."""
    symbols = (
        universe.symbols_to_validate(enabled_specs)
        .select("config_id", "ticker")
        .distinct()
    )
    encoded_ticker = expr(
        "replace(replace(url_encode(ticker), '+', '%20'), '%3A', ':')"
    )
    return symbols.withColumn("request", format_string(LOOKUP_REQUEST, encoded_ticker))


def download(
    specs: DataFrame,
    source: ListSource,
    folder: str,
    free_urls: Mapping[str, str] = FREE_LIST_URLS,
) -> Listings:
    """Download the data needed to resolve `specs` to `folder`, and return listings backed by those files.

    The steps run sequentially because they share credentials and their rate limits.
    """
    enabled_specs = universe.enabled_specs(specs)
    response_cols = "http_status", "body", "error"

    def download_pages(name: str, requests: DataFrame, paged: bool) -> DataFrame:
        responses = source.pages(requests, paged=paged).withColumnRenamed(
            "response_id", "page_id"
        )
        return publish(
            responses.select(
                "page_id", *LOAD_KEY, "page_no", "cursor_url", "looped", *response_cols
            ),
            f"{folder}/{name}",
        )

    free_pages = download_pages(
        "free_pages", free_list_requests(enabled_specs, free_urls), paged=False
    )
    vendor_pages = download_pages(
        "vendor_pages", vendor_list_requests(enabled_specs, free_pages), paged=True
    )
    responses = source.lookups(
        lookup_requests(enabled_specs).drop("config_id").distinct()
    )
    lookups = publish(
        responses.selectExpr("response_id AS lookup_id", "ticker", *response_cols),
        f"{folder}/lookups",
    )
    return Listings(specs, free_pages.unionByName(vendor_pages), lookups)


def download_log(listings: Listings) -> DataFrame:
    """Return every page and lookup requested for each config, with its response ID and HTTP status."""
    pages = listings.pages.selectExpr(
        *LOAD_KEY, "page_no", "page_id AS reply_id", "http_status", "looped"
    )
    lookups = lookup_requests(universe.enabled_specs(listings.specs)).join(
        listings.lookups, "ticker"
    )
    lookup_exprs = (
        "config_id",
        f"'{LOOKUP}'",
        "ticker",
        "0",
        "lookup_id",
        "http_status",
        "false",
    )
    return pages.union(lookups.selectExpr(*lookup_exprs))
