"""Parameters shared by the panel jobs."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class PanelConfig:
    """Column names, season and year ranges of one panel.

    The defaults describe a corn-yield panel keyed by region and year with a
    growing season of April to September, trained on 2000-2019 and held out
    on 2020-2025.
    """

    entity: str = "State"
    year: str = "Year"
    month: str = "Month"
    target: str = "corn_yield_bu_acre"
    temp: str = "avg_temp_growing"
    rain: str = "total_rain_growing"
    season_months: tuple[int, ...] = (4, 5, 6, 7, 8, 9)
    train_years: tuple[int, int] = (2000, 2019)
    holdout_years: tuple[int, int] = (2020, 2025)
    scenario_year_cap: int = 2024
    measures: tuple[str, ...] = field(default=("corn_yield_bu_acre", "avg_temp_growing", "total_rain_growing"))

    @property
    def keys(self) -> list[str]:
        return [self.entity, self.year]

    @property
    def panel_columns(self) -> list[str]:
        return [self.year, self.entity, self.target, self.temp, self.rain]


DEFAULT = PanelConfig()
