"""From the asset sections of configs to the instruments to fetch.

A *spec* is one asset section: a class, index groups and explicit tickers. The operators work on all configs
at once, and take downloaded lists as `sources.listings.decode_pages` gives them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, explode, expr, lit, when

from marketbars.functions.documents import is_string, parse_document
from marketbars.functions.evaluation import with_computed
from marketbars.functions.symbols import (
    clean_names,
    clean_symbols,
    first_occurrences,
    trim,
)
from marketbars.functions.text import map_lookup
from marketbars.operators.graphs import shortest_paths
from marketbars.operators.ordered import latest
from marketbars.operators.watermarks import progress_key
from marketbars.schemas import DEFAULT_ASSET_CLASS, DEFAULT_SOURCE, INSTRUMENT
from marketbars.session import checkpoint
from marketbars.sources.listings import (
    CATALOG,
    CSV,
    ETF,
    LOAD_KEY,
    WIKI_TABLE,
    WIKI_TEMPLATE,
)

# For each index group, the fund that tracks it and the kind of its free list; for each class, its market.
GROUP_FUNDS = {"sp500": "SPY", "nasdaq100": "QQQ", "dji": "DIA", "russell2000": "IWM"}
GROUP_FREE_LISTS = {"sp500": CSV, "nasdaq100": WIKI_TABLE, "dji": WIKI_TEMPLATE}
CLASS_MARKETS = {
    "stocks": "stocks",
    "crypto": "crypto",
    "forex": "fx",
    "indices": "indices",
}

# The group that stands for a whole market.
ALL = "all"

# A list of symbols is named by its group, and for the group `all` also by its market.
_LIST_KEYS = ["config_id", "group_name", "market"]


def explode_symbols(lists: DataFrame, keys: Sequence[str], symbols: str) -> DataFrame:
    """One row per element of an array of symbols, as `ticker`, with its `position` from 1."""
    return lists.selectExpr(*keys, f"posexplode({symbols})").selectExpr(
        *keys, "col AS ticker", "pos + 1 AS position"
    )


def fund_group(fund: str) -> Column:
    """The index group that a fund tracks, or null."""
    return map_lookup({symbol: group for group, symbol in GROUP_FUNDS.items()}, fund)


def enabled_specs(specs: DataFrame) -> DataFrame:
    """The enabled specs with defaults filled in, their lists cleaned, and the `market` of their class."""
    enabled = specs.filter("enabled").withColumn(
        "market", map_lookup(CLASS_MARKETS, "lower(asset_class)")
    )
    return enabled.selectExpr(
        "spec_id",
        "config_id",
        f"coalesce(nullif(lower({trim('source')}), ''), '{DEFAULT_SOURCE}') AS source",
        f"coalesce(nullif({trim('asset_class')}, ''), '{DEFAULT_ASSET_CLASS}') AS asset_class",
        f"coalesce(market, '{CLASS_MARKETS[DEFAULT_ASSET_CLASS]}') AS market",
        f"coalesce({clean_names('group_names')}, array()) AS group_names",
        f"coalesce({first_occurrences('tickers')}, array()) AS tickers",
        "coalesce(must_validate, false) AS must_validate",
    )


def explode_spec_groups(enabled: DataFrame) -> DataFrame:
    """One row per spec and group that it names. `market` is empty except for the group `all`."""
    groups = enabled.selectExpr("*", "explode(group_names) AS group_name")
    return groups.selectExpr(
        "spec_id",
        "config_id",
        "group_name",
        f"IF(group_name = '{ALL}', market, '') AS market",
    )


def with_group_status(groups: DataFrame, pages: DataFrame) -> DataFrame:
    """Add where each group's members come from (`status`), and whether there are any (`has_members`).

    A free list with members wins (`free`). Otherwise the vendor's load decides: `etf` or `catalog` if it is
    whole, `skipped` if the plan does not cover it (HTTP 403), and `error` if it failed or is missing.
    """
    measures = (
        "bool_or(status = 'free' AND array_size(symbols) > 0) AS free_members",
        "bool_or(status != 'free' AND array_size(symbols) > 0) AS vendor_members",
        "max(IF(status != 'free', status, NULL)) AS vendor_kind",
        "min(IF(status != 'free' AND failure IS NOT NULL, struct(page_id, http_status), NULL)) AS first_failure",
    )
    status = """
        CASE WHEN free_members THEN 'free'
             WHEN vendor_kind IS NOT NULL AND first_failure IS NULL THEN vendor_kind
             WHEN first_failure.http_status = 403 THEN 'skipped'
             ELSE 'error'
        END"""
    has_members = "(free_members OR first_failure IS NULL AND vendor_members) IS TRUE"
    lists = _pages_by_list(pages).groupBy(*_LIST_KEYS).agg(*map(expr, measures))
    judged = groups.join(lists, _LIST_KEYS, "left")
    return judged.selectExpr(
        *groups.columns, f"{status} AS status", f"{has_members} AS has_members"
    )


def with_members(groups: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per group with a status and member, as `ticker`; a group without members has a null one.

    The two cases are built apart, because a list with very many members can be split only in an inner join.
    """
    members = (
        _pages_by_list(pages)
        .selectExpr(*_LIST_KEYS, "status", "explode(symbols) AS ticker")
        .distinct()
    )
    filled = groups.join(members, [*_LIST_KEYS, "status"])
    return filled.unionByName(
        groups.filter("NOT has_members"), allowMissingColumns=True
    )


def symbols_to_validate(enabled: DataFrame) -> DataFrame:
    """The explicit symbols of the specs that ask for validation. Group members are never checked."""
    return enabled.filter("must_validate").selectExpr(
        "config_id", "spec_id", "explode(tickers) AS ticker"
    )


def validate_symbols(enabled: DataFrame, lookups: DataFrame) -> DataFrame:
    """Judge each explicit symbol of the specs that ask for it by its latest lookup."""
    reply = parse_document(
        "body",
        "struct<status: variant, results: struct<active: boolean>>",
        is_string("doc.status"),
    )
    finding = """
        CASE WHEN http_status = 404 THEN 'not found'
             WHEN http_status IS DISTINCT FROM 200 THEN 'lookup failed'
             WHEN reply IS NULL THEN 'malformed'
             WHEN string(reply.status) IS DISTINCT FROM 'OK' THEN 'not ok'
             WHEN reply.results.active IS NOT TRUE THEN 'inactive'
        END"""
    findings = with_computed(lookups, reply=reply).selectExpr(
        "ticker", "lookup_id", f"{finding} AS finding"
    )
    reason = "IF(lookup_id IS NULL, 'no lookup', finding)"
    return (
        symbols_to_validate(enabled)
        .select("ticker")
        .distinct()
        .join(latest(findings, ["ticker"], ["lookup_id"]), "ticker", "left")
        .selectExpr("ticker", f"{reason} IS NULL AS valid", f"{reason} AS reason")
    )


def removed_symbols(enabled: DataFrame, lookups: DataFrame) -> DataFrame:
    """The explicit symbols that each spec loses to validation, with the `reason`."""
    invalid = validate_symbols(enabled, lookups).filter("NOT valid")
    return (
        symbols_to_validate(enabled)
        .join(invalid, "ticker")
        .select("config_id", "spec_id", "ticker", "reason")
    )


def failed_configs(specs: DataFrame, groups: DataFrame) -> DataFrame:
    """The configs that cannot be resolved, with the `reason` of their first bad spec.

    `specs` is the table as written, disabled specs included, and `groups` comes from `with_group_status`.
    """
    per_spec = groups.groupBy("spec_id").agg(
        expr("min(IF(status = 'error', group_name, NULL)) AS bad_group"),
        bool_or("has_members").alias("filled"),
    )
    problem = f"""
        CASE WHEN enabled IS NOT TRUE THEN NULL
             WHEN bad_group IS NOT NULL THEN concat('cannot load group ', bad_group)
             WHEN (filled OR array_size({clean_symbols("tickers")}) > 0) IS NOT TRUE THEN 'no symbols'
        END"""
    first_problem = "min_by(concat('spec ', spec_id, ': ', problem), spec_id) FILTER (WHERE problem IS NOT NULL)"
    return (
        specs.join(per_spec, "spec_id", "left")
        .withColumn("problem", expr(problem))
        .groupBy("config_id")
        .agg(
            expr(f"IF(bool_or(enabled), {first_problem}, 'nothing enabled') AS reason")
        )
        .filter("reason IS NOT NULL")
    )


def spec_symbols(enabled: DataFrame, groups: DataFrame, pages: DataFrame) -> DataFrame:
    """Each spec's distinct instruments: its explicit tickers (`explicit`) and its groups' members."""
    spec = ["spec_id", "config_id", "source", "asset_class"]
    filled = groups.filter("has_members").join(
        enabled.select(*spec), ["spec_id", "config_id"]
    )
    members = with_members(filled, pages).select(
        *spec, "ticker", lit(False).alias("explicit")
    )
    explicit = enabled.select(
        *spec, explode("tickers").alias("ticker"), lit(True).alias("explicit")
    )
    return (
        members.unionByName(explicit)
        .groupBy(*spec, "ticker")
        .agg(bool_or("explicit").alias("explicit"))
    )


def targets(
    enabled: DataFrame,
    groups: DataFrame,
    pages: DataFrame,
    failed: DataFrame,
    removed: DataFrame,
) -> DataFrame:
    """The instruments that each sound config asks for. Of two specs for one class, the later one counts."""
    deciding = latest(enabled, ["config_id", "asset_class"], ["spec_id"]).join(
        failed, "config_id", "left_anti"
    )
    kept = spec_symbols(deciding, groups, pages).join(
        removed, ["spec_id", "ticker"], "left_anti"
    )
    return kept.select("config_id", *INSTRUMENT, progress_key())


def detect_universe_drift(wanted: DataFrame, tracked: DataFrame) -> DataFrame:
    """Compare targets with tracked series: each instrument is `new`, `kept` or `retired`."""
    counts = (
        wanted.select(*INSTRUMENT, "config_id")
        .unionByName(tracked.distinct(), allowMissingColumns=True)
        .groupBy(*INSTRUMENT)
        .agg(
            count("config_id").alias("configs"), count("timeframe").alias("timeframes")
        )
    )
    status = (
        when(col("timeframes") == 0, "new")
        .when(col("configs") == 0, "retired")
        .otherwise("kept")
    )
    return counts.select(*INSTRUMENT, status.alias("status"), "configs", "timeframes")


def page_chains(pages: DataFrame) -> DataFrame:
    """Each page's `depth` in links from the first page of its load, and whether its own link is `dangling`.

    The graph's nodes are addresses and its edges are pages, so it is no larger than the input even when
    many pages share an address. The root is the empty address, which no link has.
    """
    cursor = col("cursor_url")
    address = when(cursor.isNull(), "").when(cursor != "", cursor)
    linked = checkpoint(
        pages.select("page_id", *LOAD_KEY, address.alias("node"), "link").distinct()
    )
    edges = linked.select(
        *LOAD_KEY, col("node").alias("src"), col("link").alias("dst")
    ).dropna()
    served = linked.selectExpr(*LOAD_KEY, "node AS link", "true AS served").distinct()
    return (
        linked.join(
            shortest_paths(edges, LOAD_KEY, root=""), [*LOAD_KEY, "node"], "left"
        )
        .join(served, [*LOAD_KEY, "link"], "left")
        .select(
            "page_id",
            *LOAD_KEY,
            when(col("node") == "", 0).otherwise(col("hops")).alias("depth"),
            (col("link").isNotNull() & col("served").isNull()).alias("dangling"),
        )
    )


def _pages_by_list(pages: DataFrame) -> DataFrame:
    """The pages that serve a group, with the `status` that the group has when it takes its members there."""
    kind, subject = col("kind"), col("subject")
    is_free = map_lookup(GROUP_FREE_LISTS, "subject") == kind
    group = (
        when(kind == CATALOG, ALL)
        .when(kind == ETF, fund_group("subject"))
        .when(is_free, subject)
    )
    return pages.withColumns(
        {
            "group_name": group,
            "market": when(kind == CATALOG, subject).otherwise(""),
            "status": when(is_free, "free").otherwise(kind),
        }
    ).filter("group_name IS NOT NULL")
