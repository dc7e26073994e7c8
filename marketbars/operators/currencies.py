"""Cross rates: the value of every currency in one home currency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct, substring

from marketbars.operators.graphs import shortest_paths

# `C:` followed by the base and quote currency codes. The close is the price of one base unit in the quote currency.
_CURRENCY_PAIR_PATTERN = r"\AC:[A-Z]{6}\z"


def cross_rates(closes: DataFrame, home_currency: str = "USD") -> DataFrame:
    """Compute each currency's `rate` in the home currency per source and day, via the shortest path of quoted pairs.

    `via_ticker` is the last pair on the path. Ties between equally short paths are broken by the lowest ticker.
    """
    pairs = closes.filter(
        (col("asset_class") == "forex") & col("ticker").rlike(_CURRENCY_PAIR_PATTERN)
    )
    base = substring("ticker", 3, 3)
    quote = substring("ticker", 6, 3)

    def build_edge(src: Column, dst: Column, weight: Column) -> Column:
        return struct(src.alias("src"), dst.alias("dst"), weight.alias("weight"))

    bidirectional_edges = array(
        build_edge(quote, base, col("c")), build_edge(base, quote, 1 / col("c"))
    )
    edges = pairs.select(
        "source", "day", col("ticker").alias("label"), inline(bidirectional_edges)
    )
    return shortest_paths(
        edges, ["source", "day"], root=home_currency
    ).withColumnsRenamed({"node": "currency", "label": "via_ticker", "product": "rate"})
