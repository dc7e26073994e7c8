"""Resolve configs to the instruments to fetch."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from marketbars.operators import universe
from marketbars.session import checkpoint
from marketbars.sinks.tables import publish_tables
from marketbars.sources.listings import decode_pages


class Listings(NamedTuple):
    """Inputs to `resolve`, with the `asset_specs`, `listing_pages` and `ticker_lookups` schemas."""

    specs: DataFrame
    pages: DataFrame
    lookups: DataFrame


class Resolution(NamedTuple):
    """The targets of all valid configs, plus the excluded configs, groups and symbols and why they were excluded."""

    targets: DataFrame
    failed_configs: DataFrame
    skipped_groups: DataFrame
    removed_symbols: DataFrame

    def publish(self, folder: str) -> DataFrame:
        """Write each table to a subfolder of the same name, and return the targets read back from storage."""
        return publish_tables(folder, **self._asdict())["targets"]


def resolve(listings: Listings) -> Resolution:
    """Resolve every config. Pages are decoded once and checkpointed to shared storage for downstream steps."""
    enabled_specs = universe.enabled_specs(listings.specs)
    pages = checkpoint(decode_pages(listings.pages))
    groups = checkpoint(
        universe.with_group_status(universe.explode_spec_groups(enabled_specs), pages)
    )
    failed = universe.failed_configs(listings.specs, groups)
    removed = universe.removed_symbols(enabled_specs, listings.lookups)
    skipped = groups.filter("status = 'skipped'").select(
        "config_id", "spec_id", "group_name"
    )
    return Resolution(
        universe.targets(enabled_specs, groups, pages, failed, removed),
        failed,
        skipped,
        removed,
    )
