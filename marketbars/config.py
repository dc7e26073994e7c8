"""A deployment's YAML config: where and what to crawl. See `config.example.yaml`."""

from dataclasses import dataclass
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from marketbars.plans.crawl import CrawlSettings
from marketbars.schemas import TABLES

# Maps each key of the `data` section to its `CrawlSettings` field and type.
_DATA_KEYS = {
    "dir": ("folder", str),
    "format": ("file_format", str),
    "timespan": ("timespan", str),
    "multiplier": ("multiplier", int),
    "backfillYears": ("backfill_years", int),
}
_BOOLEAN_VALUES = {"true": True, "false": False}


@dataclass(frozen=True)
class Config:
    """Validated crawl settings, plus the asset sections as `asset_specs` rows."""

    settings: CrawlSettings
    assets: list[dict]

    def specs(self, spark: SparkSession) -> DataFrame:
        """Return the asset sections as a DataFrame."""
        return spark.createDataFrame(self.assets, TABLES["asset_specs"])


def load_config(path: str, today: date) -> Config:
    """Load and validate a config file. Raises ValueError if a setting is invalid or no asset section is enabled."""
    raw_config = _read_yaml(path)
    settings = {}
    for key, value in (raw_config.get("data") or {}).items():
        if key not in _DATA_KEYS:
            raise ValueError(f"unknown setting data.{key}")
        name, convert = _DATA_KEYS[key]
        settings[name] = convert(value)
    assets = [
        {
            "spec_id": spec_id,
            "config_id": 0,
            "source": raw_config.get("provider"),
            "asset_class": section.get("class"),
            "enabled": _parse_bool(section, "enabled"),
            "group_names": section.get("groups") or [],
            "tickers": section.get("tickers") or [],
            "must_validate": _parse_bool(section, "validate"),
        }
        for spec_id, section in enumerate(raw_config.get("assets") or [])
    ]
    if not any(asset["enabled"] for asset in assets):
        raise ValueError("no asset section is enabled")
    if "folder" not in settings:
        raise ValueError("data.dir must name a folder that all executors share")
    return Config(CrawlSettings(today=today, **settings), assets)


def _read_yaml(path: str) -> dict:
    """Load YAML with all scalars as strings, so tickers such as ON or 0700 are not coerced to booleans or numbers."""
    try:
        import yaml
    except ImportError as exc:
        raise ValueError("reading a config file needs the package PyYAML") from exc
    return yaml.load(Path(path).read_text(encoding="utf-8"), yaml.BaseLoader) or {}


def _parse_bool(section: dict, key: str) -> bool:
    value = str(section.get(key) or "false").lower()
    if value not in _BOOLEAN_VALUES:
        raise ValueError(f"{key} must be true or false, not {value!r}")
    return _BOOLEAN_VALUES[value]
