"""Tests that each built-in job exactly matches its reference SQL, including column names and types."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from marketbars.queries import (
    analytics,
    analytics_sql,
    bars,
    bars_sql,
    cycles,
    cycles_sql,
    progress,
    progress_sql,
    runs,
    runs_sql,
    streams,
    streams_sql,
    universe,
    universe_sql,
)
from tests.support import assert_matches_sql

JOBS_AND_SQL = {
    universe.read_symbol_lists: universe_sql.SYMBOL_LISTS,
    universe.read_constituent_csv: universe_sql.CSV_CONSTITUENTS,
    universe.extract_table_symbols: universe_sql.TABLE_SYMBOLS,
    universe.extract_template_symbols: universe_sql.TEMPLATE_SYMBOLS,
    universe.scan_catalog: universe_sql.CATALOG_SYMBOLS,
    universe.scan_etf_constituents: universe_sql.FUND_CONSTITUENTS,
    universe.download_listings: universe_sql.DOWNLOADED_PAGES,
    universe.follow_page_chains: universe_sql.PAGE_CHAINS,
    universe.enabled_assets: universe_sql.ENABLED_ASSETS,
    universe.dedup_symbols: universe_sql.FIRST_OCCURRENCES,
    universe.validate_symbols: universe_sql.SYMBOL_VALIDITY,
    universe.drop_invalid_explicit: universe_sql.VALIDATED_SPEC_SYMBOLS,
    universe.resolve_groups: universe_sql.GROUP_MEMBERS,
    universe.expand_all_group: universe_sql.WHOLE_MARKETS,
    universe.resolve_universe: universe_sql.SPEC_SYMBOLS,
    universe.resolve_targets: universe_sql.TARGETS,
    universe.build_targets: universe_sql.DISTINCT_TARGETS,
    universe.universe_drift: universe_sql.DRIFT,
    progress.import_watermarks: progress_sql.IMPORTED_WATERMARKS,
    progress.write_watermarks: progress_sql.READABLE_WATERMARKS,
    progress.lookup_watermarks: progress_sql.SERIES_WATERMARKS,
    progress.seed_watermarks: progress_sql.SEEDED_WATERMARKS,
    progress.pending_ranges: progress_sql.PENDING_RANGES,
    progress.split_ranges: progress_sql.CHUNKS,
    progress.clamp_unsettled: progress_sql.SETTLED_CHUNKS,
    progress.advance_watermarks: progress_sql.ADVANCED_WATERMARKS,
    progress.audit_watermarks: progress_sql.WATERMARK_AUDIT,
    progress.plan_gap_refetch: progress_sql.MISSING_RANGES,
    progress.plan_split_refetch: progress_sql.STALE_RANGES,
    progress.plan_refetch_chunks: progress_sql.REFETCH_CHUNKS,
    cycles.crawl_from_config: cycles_sql.TARGET_STATUS,
    cycles.crawl_cycle: cycles_sql.CYCLE_OUTCOMES,
    cycles.crawl_in_waves: cycles_sql.JOBS_BY_WAVE,
    cycles.close_cycle: cycles_sql.PROGRESS_AND_DIGEST,
    cycles.refetch_ranges: cycles_sql.BARS_AFTER_REFETCH,
    cycles.backfill_history: cycles_sql.BACKFILLED_BARS,
    cycles.daily_gap_fill: cycles_sql.FIVE_DAY_TOTALS,
    cycles.resume_stopped_cycle: cycles_sql.STORED_PER_SERIES,
    cycles.ingest_bars: cycles_sql.INGESTED_BARS,
    runs.write_run_report: runs_sql.RUN_REPORTS,
    runs.run_summary: runs_sql.RUN_TOTALS,
    runs.failure_digest: runs_sql.FAILURE_DIGESTS,
    runs.failure_streaks: runs_sql.FAILURE_STREAKS,
    runs.bar_coverage: runs_sql.JOB_COVERAGE,
    bars.time_bars: bars_sql.FIVE_MINUTE_BARS,
    bars.calendar_bars: bars_sql.CALENDAR_BARS,
    bars.rollup_bars: bars_sql.ROLLED_UP_BARS,
    bars.session_bars: bars_sql.SESSION_BARS,
    bars.adjust_bars: bars_sql.ADJUSTED_BARS,
    bars.reconcile_splits: bars_sql.SPLIT_FINDINGS,
    bars.publish_daily_panel: bars_sql.DAILY_PANEL,
    bars.fill_bar_gaps: bars_sql.FILLED_BARS,
    bars.validate_bars: bars_sql.BAR_FAULTS,
    bars.infer_market_calendar: bars_sql.MARKET_CALENDARS,
    bars.reconcile_timeframes: bars_sql.RECONCILED_DAYS,
    bars.compare_sources: bars_sql.SOURCE_AGREEMENT,
    bars.price_spikes: bars_sql.PRICE_SPIKES,
    bars.ticks_asof_bars: bars_sql.TRADES_WITH_LAST_BAR,
    analytics.daily_returns: analytics_sql.ADJUSTED_RETURNS,
    analytics.max_drawdown: analytics_sql.DRAWDOWNS,
    analytics.backtest_trend_rules: analytics_sql.TREND_BACKTESTS,
    analytics.backtest_momentum_portfolios: analytics_sql.MOMENTUM_PORTFOLIOS,
    analytics.realized_risk_measures: analytics_sql.REALIZED_MEASURES,
    analytics.top_movers: analytics_sql.TOP_MOVERS,
    analytics.unusual_volume: analytics_sql.UNUSUAL_VOLUME,
    analytics.market_beta: analytics_sql.MARKET_BETAS,
    analytics.group_index_levels: analytics_sql.INDEX_LEVELS,
    analytics.usd_cross_rates: analytics_sql.DOLLAR_RATES,
    analytics.rolling_statistics: analytics_sql.ROLLING_STATISTICS,
    analytics.exponential_averages: analytics_sql.EXPONENTIAL_AVERAGES,
    analytics.running_vwap: analytics_sql.RUNNING_VWAP,
    analytics.correlated_pairs: analytics_sql.CORRELATED_PAIRS,
    analytics.correlation_clusters: analytics_sql.CORRELATION_CLUSTERS,
    analytics.approx_busiest_instruments: analytics_sql.BUSIEST_INSTRUMENTS,
    streams.ingest_incremental: streams_sql.INGESTED_PER_SERIES,
    streams.stream_watermarks: streams_sql.LATEST_COMPLETED_DAYS,
    streams.stream_run_progress: streams_sql.RUN_PROGRESS,
    streams.stream_lane_errors: streams_sql.LANE_ERRORS,
    streams.stream_settled_bars: streams_sql.SETTLED_BARS,
    streams.stream_latest_prices: streams_sql.PRICE_BOARD,
    streams.stream_trading_spells: streams_sql.TRADING_SESSIONS,
    streams.stream_hourly_rollup: streams_sql.HOURLY_BARS,
}


@pytest.fixture(scope="module")
def comparisons(spark, request, odd_dir):
    """Run the selected comparisons concurrently, since a single job on tiny tables leaves most cores idle."""
    data_dirs = {"odd": odd_dir}
    if "TEST_DATA_DIR" in os.environ:
        data_dirs["realistic"] = request.getfixturevalue("data_dir")

    def compare(job, tables):
        assert_matches_sql(
            job(spark.newSession(), data_dirs[tables]),
            JOBS_AND_SQL[job],
            data_dirs[tables],
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    runnable_cases = [case for case in selected_cases if case["tables"] in data_dirs]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["tables"]): pool.submit(compare, **case)
        for case in runnable_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["realistic", "odd"])
@pytest.mark.parametrize("job", JOBS_AND_SQL)
def test_job_matches_reference_sql(comparisons, job, tables):
    if (job, tables) not in comparisons:
        pytest.skip("TEST_DATA_DIR is not set")
    comparisons[job, tables].result()
