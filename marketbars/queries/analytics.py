"""Analytics jobs: returns, indicators, screens, similarity and approximate aggregates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketbars.functions.timeframes import FIVE_MINUTES
from marketbars.operators import (
    coverage,
    daily,
    indicators,
    portfolios,
    risk,
    similarity,
    ticks,
)
from marketbars.operators.currencies import cross_rates
from marketbars.queries import LAST_RUN_DAY, inputs
from marketbars.queries.universe import resolve_groups
from marketbars.schemas import DEFAULT_ASSET_CLASS, DEFAULT_SOURCE
from marketbars.sources.tables import read_table

# (fast, slow) moving average window lengths, in days.
TREND_RULES = ((5, 20), (10, 50), (50, 200))


def daily_returns(
    spark: SparkSession, data_dir: str, *, today: date = LAST_RUN_DAY
) -> DataFrame:
    """Compute split-adjusted closes and daily returns from stored daily bars."""
    return daily.adjusted_returns(
        inputs.closes(spark, data_dir), read_table(spark, data_dir, "splits"), today
    )


def max_drawdown(
    spark: SparkSession, data_dir: str, *, today: date = LAST_RUN_DAY
) -> DataFrame:
    """Compute each instrument's cumulative return and maximum drawdown."""
    return daily.drawdowns(daily_returns(spark, data_dir, today=today))


def backtest_trend_rules(
    spark: SparkSession, data_dir: str, *, today: date = LAST_RUN_DAY
) -> DataFrame:
    """Backtest three moving-average rules over every instrument's split-adjusted history, with trading costs."""
    return daily.trend_backtests(
        daily_returns(spark, data_dir, today=today), TREND_RULES
    )


def backtest_momentum_portfolios(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = LAST_RUN_DAY,
    lookback_weeks: int = 4
) -> DataFrame:
    """Rank each market's instruments weekly by trailing return, and track each quintile's value and turnover."""
    holdings = portfolios.momentum_holdings(
        daily_returns(spark, data_dir, today=today), lookback_weeks=lookback_weeks
    )
    return portfolios.portfolio_results(holdings).withColumnRenamed(
        "portfolio", "quintile"
    )


def realized_risk_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate minute bars into daily realized variance, its downside and jump-robust components, and illiquidity."""
    return risk.realized_measures(inputs.stored_bars(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten gainers and losers by open-to-close return, per day and asset class."""
    return daily.top_movers(inputs.closes(spark, data_dir))


def unusual_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen for days on which an instrument traded at least three times its typical volume."""
    return daily.unusual_volume(inputs.closes(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's beta against the rest of its asset class."""
    return daily.market_betas(inputs.returns(spark, data_dir))


def group_index_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-weight index levels for each configured index group from its current constituents."""
    constituents = resolve_groups(spark, data_dir).select(
        "config_id",
        "group_name",
        lit(DEFAULT_SOURCE).alias("source"),
        lit(DEFAULT_ASSET_CLASS).alias("asset_class"),
        "ticker",
    )
    return daily.index_levels(constituents, inputs.returns(spark, data_dir))


def usd_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's daily USD cross rate via the shortest path of quoted pairs."""
    return cross_rates(inputs.closes(spark, data_dir), "USD").withColumnRenamed(
        "rate", "usd_rate"
    )


def rolling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar moving average, volatility bands, price channel and average volume for every bar."""
    return indicators.rolling_statistics(inputs.stored_bars(spark, data_dir))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages and the average true range over each full series."""
    return indicators.exponential_averages(inputs.stored_bars(spark, data_dir))


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's running intraday VWAP and cumulative volume."""
    return indicators.running_vwap(inputs.stored_bars(spark, data_dir), FIVE_MINUTES)


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated instrument pairs, such as share classes and tracker funds."""
    return similarity.correlated_pairs(inputs.returns(spark, data_dir))


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group highly correlated instruments into connected components, so each exposure is counted once."""
    return similarity.correlation_clusters(inputs.returns(spark, data_dir))


def approx_nearest_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find about five approximate nearest neighbours per instrument by return similarity, as hedges or proxies."""
    return similarity.nearest_instruments(inputs.returns(spark, data_dir))


def approx_trade_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each instrument's daily median price and its typical and upper-tail trade sizes."""
    return ticks.trade_quantiles(inputs.trades(spark, data_dir))


def approx_busiest_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the instruments that account for at least 1% of a day's trades."""
    return ticks.busiest_instruments(inputs.trades(spark, data_dir))


def approx_active_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 30-day distinct counts of instruments with bars, to monitor coverage."""
    return coverage.active_instruments(inputs.stored_bars(spark, data_dir))
