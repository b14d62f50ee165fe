"""Daily forecast settings and date helpers for a forecast run."""

from dataclasses import dataclass
from datetime import date, timedelta


def add_months(day: date, months: int) -> date:
    """Add `months` to `day` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def month_starts(start: date, end: date) -> list[date]:
    """Return the first day of every month that overlaps `[start, end)`."""
    last_day = end - timedelta(days=1)
    n_months = (last_day.year - start.year) * 12 + last_day.month - start.month + 1
    return [add_months(start, offset) for offset in range(n_months)]


def date_key(day: date) -> int:
    """Convert `day` to a yyyyMMdd integer."""
    return day.year * 10000 + day.month * 100 + day.day


@dataclass(frozen=True)
class ForecastSettings:
    """Settings for modelling the daily series and aggregating them into monthly forecasts.

    Attributes:
        history_start: First day of every series. Only order lines after it are used.
        lags: Number of preceding days used as lag features.
        penalty: L2 regularization strength in the ridge loss.
        horizon_days: Number of days to forecast. 180 leaves the sixth month a few days short.
        daily_floor: Daily predictions below this threshold are treated as zero demand.
        cap_sigmas: Cap on a monthly forecast, in standard deviations of the monthly history.
            The mean is not added, so very steady demand is capped below its usual level.
        holdout_days: Number of days a holdout run is shifted back from the run date.
    """

    history_start: date = date(2022, 1, 1)
    lags: int = 24
    penalty: float = 1.0
    horizon_days: int = 180
    daily_floor: float = 0.1
    cap_sigmas: float = 3.0
    holdout_days: int = 180

    def __post_init__(self) -> None:
        for name in ("lags", "penalty", "horizon_days", "cap_sigmas"):
            if not getattr(self, name) > 0:
                raise ValueError(f"{name} must be positive, not {getattr(self, name)}")

    def cutoff(self, run_date: date) -> date:
        """Return the first forecast day: the start of the month after the run date.

        All days before the cutoff are used for training, even those still in the future, so the run date
        should fall in the last complete month.
        """
        return add_months(run_date, 1)

    def holdout_cutoff(self, run_date: date) -> date:
        """Return the cutoff for a run `holdout_days` before `run_date`."""
        return self.cutoff(run_date - timedelta(days=self.holdout_days))

    def horizon_end(self, cutoff: date) -> date:
        """Return the exclusive end date of the forecast horizon."""
        return cutoff + timedelta(days=self.horizon_days)

    def forecast_months(self, cutoff: date) -> list[date]:
        """Return the first day of each month that overlaps the forecast horizon."""
        return month_starts(cutoff, self.horizon_end(cutoff))

    def require_history(self, cutoff: date) -> None:
        """Raise `ValueError` if `cutoff` leaves no training day with a full set of lags."""
        days = (cutoff - self.history_start).days
        if days <= self.lags:
            raise ValueError(
                f"cutoff {cutoff} leaves {days} days of history; over {self.lags} are needed"
            )

    def training_days(self, cutoff: date) -> int:
        """Validate `cutoff` with `require_history` and return the number of days of history before it."""
        self.require_history(cutoff)
        return (cutoff - self.history_start).days


DEFAULT_SETTINGS = ForecastSettings()
