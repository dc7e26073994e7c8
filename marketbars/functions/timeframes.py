"""The `Timeframe` type and column expressions for timeframe labels such as `5min`."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    expr,
    lit,
    month,
    pmod,
    when,
    year,
)

from marketbars.functions.days import (
    DAY_MS,
    FIRST_MONDAY,
    HOUR_MS,
    MINUTE_MS,
    day_of,
    start_ms,
)
from marketbars.functions.text import map_lookup

# Maps each label suffix to its timespan.
TIMESPANS = {"min": "minute", "h": "hour", "d": "day", "wk": "week", "mo": "month"}
SUFFIXES = {timespan: suffix for suffix, timespan in TIMESPANS.items()}

# Durations of the timespans whose buckets are aligned to the Unix epoch.
EPOCH_ALIGNED_MS = {"minute": MINUTE_MS, "hour": HOUR_MS, "day": DAY_MS}

MAX_MULTIPLIER = 9999
LABEL_PATTERN = f"[1-9][0-9]{{0,3}}(?:{'|'.join(TIMESPANS)})"
_LABEL_SUFFIX = "trim(LEADING '0123456789' FROM timeframe)"


@dataclass(frozen=True)
class Timeframe:
    """The duration of a bar: a number of minutes, hours, days, weeks or months.

    Buckets are half-open UTC intervals, `[start, end)`. Minutes, hours and days are aligned to
    the Unix epoch, weeks to Monday 1970-01-05 and months to January 1970.
    """

    multiplier: int
    timespan: str

    def __post_init__(self) -> None:
        object.__setattr__(self, "timespan", self.timespan.strip().lower())
        if self.timespan not in SUFFIXES:
            raise ValueError(
                f"timespan must be one of {', '.join(SUFFIXES)}, not {self.timespan!r}"
            )
        if (
            not isinstance(self.multiplier, int)
            or not 1 <= self.multiplier <= MAX_MULTIPLIER
        ):
            raise ValueError(
                f"multiplier must be from 1 to {MAX_MULTIPLIER}, not {self.multiplier!r}"
            )

    @classmethod
    def parse(cls, label: str) -> "Timeframe":
        """Parse a timeframe label such as `15min` or `1wk`."""
        if not re.fullmatch(LABEL_PATTERN, label):
            raise ValueError(f"not a timeframe label: {label!r}")
        suffix = label.lstrip("0123456789")
        return cls(int(label.removesuffix(suffix)), TIMESPANS[suffix])

    @property
    def label(self) -> str:
        """The label used for this timeframe in tables and file names."""
        return f"{self.multiplier}{SUFFIXES[self.timespan]}"

    @property
    def width_ms(self) -> int:
        """The bucket width in milliseconds. Raises ValueError for months, which have no fixed width."""
        if self.timespan == "month":
            raise ValueError("months have no fixed width")
        return self.multiplier * (
            7 * DAY_MS if self.timespan == "week" else EPOCH_ALIGNED_MS[self.timespan]
        )

    @property
    def _origin_ms(self) -> int:
        return FIRST_MONDAY * DAY_MS if self.timespan == "week" else 0

    def bucket_start(self, epoch_ms: str) -> Column:
        """Truncate a timestamp to the start of its bucket, both in epoch milliseconds."""
        if self.timespan != "month":
            return expr(
                f"{epoch_ms} - pmod({epoch_ms} - {self._origin_ms}, {self.width_ms})"
            )
        day = day_of(epoch_ms)
        epoch_months = (year(day) - 1970) * 12 + month(day) - 1
        start_month = epoch_months - pmod(epoch_months, lit(self.multiplier))
        return start_ms(add_months(date_from_unix_date(lit(0)), start_month))

    def nests_in(self, coarser: "Timeframe") -> bool:
        """Check whether each bucket of this timeframe is fully contained in one bucket of `coarser`."""
        if self.timespan == "month":
            return (
                coarser.timespan == "month"
                and coarser.multiplier % self.multiplier == 0
            )
        if coarser.timespan == "month":
            return DAY_MS % self.width_ms == 0
        offset_ms = coarser._origin_ms - self._origin_ms
        return coarser.width_ms % self.width_ms == 0 and offset_ms % self.width_ms == 0


FIVE_MINUTES = Timeframe(5, "minute")
ONE_HOUR = Timeframe(1, "hour")
ONE_DAY = Timeframe(1, "day")


def has_valid_label() -> Column:
    """Check whether a row's `timeframe` is a valid label."""
    return expr(rf"timeframe RLIKE r'\A{LABEL_PATTERN}\z'")


def is_intraday() -> Column:
    """Check whether a row's `timeframe` is in minutes or hours."""
    return expr("endswith(timeframe, 'min') OR endswith(timeframe, 'h')")


def label_multiplier() -> Column:
    """Extract the multiplier from a row's `timeframe`, or return null if the label is invalid."""
    return when(
        has_valid_label(),
        expr(f"try_cast(replace(timeframe, {_LABEL_SUFFIX}) AS bigint)"),
    )


def label_timespan() -> Column:
    """Return the timespan of a row's `timeframe`, or null if the suffix is unknown."""
    return map_lookup(TIMESPANS, _LABEL_SUFFIX)


def label_units_per_day() -> Column:
    """Return the number of timespan units per day for a row's `timeframe`, with a minimum of 1."""
    per_day = {
        suffix: DAY_MS // EPOCH_ALIGNED_MS.get(timespan, DAY_MS)
        for suffix, timespan in TIMESPANS.items()
    }
    return map_lookup(per_day, _LABEL_SUFFIX)


def label_grid_ms() -> Column:
    """Return the interval in milliseconds that bar timestamps align to, for a minute, hour or day `timeframe`."""
    unit_ms_by_suffix = {
        SUFFIXES[timespan]: unit_ms for timespan, unit_ms in EPOCH_ALIGNED_MS.items()
    }
    return label_multiplier() * map_lookup(unit_ms_by_suffix, _LABEL_SUFFIX)
