"""Business calendar: seasons and rental date expressions."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    inline,
    lit,
    struct,
    when,
)


@dataclass(frozen=True)
class Season:
    """A trading period with inclusive start and end dates."""

    first_day: date
    last_day: date

    @classmethod
    def starting(cls, year: int) -> "Season":
        """Return the regular season from 1 December of ``year`` to the following 31 May."""
        return cls(date(year, 12, 1), date(year + 1, 5, 31))

    def __str__(self) -> str:
        return f"{self.first_day} to {self.last_day}"

    @property
    def year(self) -> int:
        return self.first_day.year

    @property
    def days(self) -> int:
        return (self.last_day - self.first_day).days + 1

    def contains(self, date_col: Column) -> Column:
        """Check whether a date is in the season. Timestamps match up to 00:00 on the last day."""
        return date_col.between(self.first_day, self.last_day)


FIRST_SEASON = Season.starting(2022)
SECOND_SEASON = Season.starting(2023)
SEASONS = (FIRST_SEASON, SECOND_SEASON)


def season_start_year(date_col: Column, seasons: tuple[Season, ...]) -> Column:
    """Return the start year of the season containing ``date_col``, or null if there is none."""
    return coalesce(
        *(when(season.contains(date_col), season.year) for season in seasons)
    )


def explode_seasons(seasons: tuple[Season, ...]) -> Column:
    """Explode a row into one per season, adding ``season``, ``first_day`` and ``season_days``."""
    season_structs = [
        struct(
            lit(season.year).alias("season"),
            lit(season.first_day).alias("first_day"),
            lit(season.days).alias("season_days"),
        )
        for season in seasons
    ]
    return inline(array(*season_structs))


def agreed_days() -> Column:
    """Return a rental's billable days: zero if same-day, negative if the dates are reversed."""
    return datediff("return_date", "start_date")


def rental_start_timestamp() -> Column:
    """Return midnight on a rental's start date, used for its payment and automatic log events."""
    return col("start_date").cast("timestamp_ntz")
