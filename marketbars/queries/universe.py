"""Jobs that read symbol lists and resolve which instruments to fetch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, explode_outer, lit, size

from marketbars.functions.symbols import first_occurrences
from marketbars.operators import universe
from marketbars.operators.watermarks import progress_key
from marketbars.plans import downloads
from marketbars.plans.targets import resolve
from marketbars.queries import inputs
from marketbars.schemas import INSTRUMENT
from marketbars.session import checkpoint, resolve_output_folder
from marketbars.sinks.tables import publish
from marketbars.sources import listings
from marketbars.sources.list_sources import RecordedListSource
from marketbars.sources.setup_files import decode_symbol_files
from marketbars.sources.tables import read_table


def read_symbol_lists(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Read manually maintained symbol files into normalized, deduplicated lists, preserving order.

    Files that cannot be read are reported in `rejected_files`.
    """
    files = checkpoint(
        decode_symbol_files(
            read_table(spark, data_dir, "setup_files").filter("kind = 'symbols'")
        )
    )
    rejected_files = files.filter("reason IS NOT NULL").drop("symbols")
    publish(rejected_files, f"{resolve_output_folder(spark, out_dir)}/rejected_files")
    return universe.explode_symbols(files, ["file_id"], first_occurrences("symbols"))


def read_constituent_csv(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Extract the symbol column from downloaded CSVs of index constituents, keeping duplicates.

    Failed downloads and files without the column are reported in `failed_pages`.
    """
    pages = _load_public_list_pages(spark, data_dir, listings.CSV, out_dir)
    symbols = universe.explode_symbols(pages, ["page_id", "config_id"], "symbols")
    return symbols.select("page_id", "position", "config_id", "ticker").distinct()


def extract_table_symbols(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Extract the symbol at the start of each table row in downloaded wiki pages.

    Pages with no symbols are reported in `failed_pages`.
    """
    return _distinct_symbols(
        _load_public_list_pages(spark, data_dir, listings.WIKI_TABLE, out_dir)
    )


def extract_template_symbols(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Extract symbols from the exchange link templates in downloaded wiki pages.

    Pages with no symbols are reported in `failed_pages`.
    """
    return _distinct_symbols(
        _load_public_list_pages(spark, data_dir, listings.WIKI_TEMPLATE, out_dir)
    )


def scan_catalog(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """List each market's active symbols from the vendor's paginated catalog.

    Loads with a failed page are excluded entirely and reported in `failed_loads`.
    """
    members = _get_complete_load_members(spark, data_dir, listings.CATALOG, out_dir)
    return members.select("config_id", col("subject").alias("market"), "ticker")


def scan_etf_constituents(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """List each index group's members from the holdings of the ETF that tracks it.

    Loads with a failed page are excluded entirely and reported in `failed_loads`.
    """
    members = _get_complete_load_members(spark, data_dir, listings.ETF, out_dir)
    return members.select(
        "config_id", universe.fund_group("subject").alias("group_name"), "ticker"
    ).dropna()


def plan_listing_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct requests needed to resolve targets, with the number of configs that share each.

    ETF holdings are requested only when a config's public list for the group had no members.
    """
    specs = _load_enabled_specs(spark, data_dir)
    lookups = downloads.lookup_requests(specs).withColumnRenamed("ticker", "subject")
    requests = (
        downloads.free_list_requests(specs)
        .unionByName(
            downloads.vendor_list_requests(
                specs, read_table(spark, data_dir, "listing_pages")
            )
        )
        .unionByName(lookups.withColumn("kind", lit(downloads.LOOKUP)))
    )
    return requests.groupBy("kind", "subject", "request").agg(
        count("*").alias("configs")
    )


def download_listings(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Fetch the symbol lists and lookups that the configs need, public lists first, following pagination links.

    Responses are replayed from recorded tables instead of live servers, and stored with their bodies for target
    resolution. Returns one row per config and requested page; `looped` flags a page whose link was already followed.
    """
    specs, pages, lookups = inputs.listings(spark, data_dir)
    downloaded = downloads.download(
        specs, RecordedListSource(pages, lookups), resolve_output_folder(spark, out_dir)
    )
    return downloads.download_log(downloaded)


def follow_page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each download's pagination links to order its pages and detect missing pages and cycles."""
    return universe.page_chains(
        _load_listing_pages(spark, data_dir, *listings.PAGED_KINDS)
    )


def enabled_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the enabled specs with defaults applied, one row per spec and group."""
    return _load_enabled_specs(spark, data_dir).select(
        "config_id",
        "spec_id",
        "source",
        "asset_class",
        explode_outer("group_names").alias("group_name"),
        size("tickers").alias("explicit_symbols"),
        "must_validate",
    )


def dedup_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and deduplicate each spec's explicit symbols, preserving first-occurrence order."""
    specs = read_table(spark, data_dir, "asset_specs")
    return universe.explode_symbols(specs, ["spec_id"], first_occurrences("tickers"))


def validate_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate explicit symbols against the vendor's latest lookup, with a reason for each invalid symbol."""
    return universe.validate_symbols(
        _load_enabled_specs(spark, data_dir),
        read_table(spark, data_dir, "ticker_lookups"),
    )


def drop_invalid_explicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each enabled spec's symbols, excluding explicit symbols that fail validation."""
    lookups = read_table(spark, data_dir, "ticker_lookups")
    invalid_symbols = universe.removed_symbols(
        _load_enabled_specs(spark, data_dir), lookups
    )
    symbols = resolve_universe(spark, data_dir)
    return symbols.join(invalid_symbols, ["spec_id", "ticker"], "left_anti").select(
        *symbols.columns
    )


def resolve_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each configured index group's members from its public list, falling back to ETF holdings."""
    spec_groups = universe.explode_spec_groups(
        _load_enabled_specs(spark, data_dir)
    ).filter(col("group_name") != universe.ALL)
    pages = checkpoint(
        _load_listing_pages(
            spark, data_dir, listings.ETF, *universe.GROUP_FREE_LISTS.values()
        )
    )
    groups = universe.with_group_status(spec_groups.drop("spec_id").distinct(), pages)
    return universe.with_members(groups, pages).select(
        "config_id", "group_name", "ticker", "status"
    )


def expand_all_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the `all` group to every active symbol in the market for the spec's asset class."""
    spec_groups = universe.explode_spec_groups(
        _load_enabled_specs(spark, data_dir)
    ).filter(col("group_name") == universe.ALL)
    pages = checkpoint(_load_listing_pages(spark, data_dir, listings.CATALOG))
    members = universe.with_members(
        universe.with_group_status(spec_groups, pages), pages
    )
    return members.select("spec_id", "ticker", "config_id", "market", "status")


def resolve_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of each enabled spec's group members and explicit symbols, before validation."""
    specs = _load_enabled_specs(spark, data_dir)
    pages = checkpoint(_load_listing_pages(spark, data_dir))
    return universe.spec_symbols(
        specs,
        universe.with_group_status(universe.explode_spec_groups(specs), pages),
        pages,
    )


def resolve_targets(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Resolve the instruments to fetch from each config's specs, downloaded lists and symbol lookups.

    Writes `targets`, and reports exclusions in `failed_configs`, `skipped_groups` and
    `removed_symbols`.
    """
    return resolve(inputs.listings(spark, data_dir)).publish(
        resolve_output_folder(spark, out_dir)
    )


def build_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct target instruments across all configs, each with its progress key and config count."""
    targets = resolve(inputs.listings(spark, data_dir)).targets
    return targets.groupBy(*INSTRUMENT, progress_key()).agg(count("*").alias("configs"))


def universe_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current targets with the tracked series to find instruments to add, keep or retire."""
    targets = resolve(inputs.listings(spark, data_dir)).targets
    return universe.detect_universe_drift(
        targets, read_table(spark, data_dir, "tracked_series")
    )


def _load_enabled_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return universe.enabled_specs(read_table(spark, data_dir, "asset_specs"))


def _load_listing_pages(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    return listings.decode_pages(read_table(spark, data_dir, "listing_pages"), *kinds)


def _load_public_list_pages(
    spark: SparkSession, data_dir: str, kind: str, out_dir: str | None
) -> DataFrame:
    pages = checkpoint(_load_listing_pages(spark, data_dir, kind))
    publish(
        listings.failed_pages(pages),
        f"{resolve_output_folder(spark, out_dir)}/failed_pages",
    )
    return pages


def _distinct_symbols(pages: DataFrame) -> DataFrame:
    return pages.select(
        "page_id", "config_id", explode("symbols").alias("ticker")
    ).distinct()


def _get_complete_load_members(
    spark: SparkSession, data_dir: str, kind: str, out_dir: str | None
) -> DataFrame:
    pages = checkpoint(_load_listing_pages(spark, data_dir, kind))
    failed_loads = publish(
        listings.failed_loads(pages),
        f"{resolve_output_folder(spark, out_dir)}/failed_loads",
    )
    return listings.get_load_members(pages, failed_loads)
