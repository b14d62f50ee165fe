"""Next-day forecasts from stored models, refreshed as order lines are booked."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    col,
    collect_list,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    inline,
    sequence,
    sort_array,
    struct,
    to_date,
    transform,
    unix_date,
)
from pyspark.sql.streaming import DataStreamReader

from sparecast.functions.dates import year_and_month
from sparecast.functions.numbers import array_sum
from sparecast.models.ridge import predict_next_day
from sparecast.operators.joins import broadcast_if_small
from sparecast.operators.order_lines import sum_by_day
from sparecast.operators.part_lists import build_pushdown_filter
from sparecast.schemas import SERIES_KEYS, SERIES_DDL
from sparecast.settings import DEFAULT_SETTINGS, ForecastSettings
from sparecast.streaming.demand import DeduplicatedBookingsJob
from sparecast.streaming.state import reduce_readings_by_key
from sparecast.streaming.tables import (
    MONTH_COLUMNS,
    INITIAL_BATCH_ID,
    BatchTable,
    filter_to_matching_months,
)


def _aggregate_latest_days(
    n_days: int, days: np.ndarray, quantities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum quantities per booked day over the last `n_days` days. Late bookings never move the window backwards."""
    in_window = days > days.max() - n_days
    days, day_indices = np.unique(days[in_window], return_inverse=True)
    return days, np.bincount(day_indices, quantities[in_window])


class NextDayForecast(DeduplicatedBookingsJob):
    """Forecasts the day after the latest booked day for each series with a model.

    `models` is a table from `ridge.fit_models` and is never refitted. Bookings dated after their
    posting date are ignored, so that a mistyped date cannot move a series into the future.
    The state store holds each series' latest booked days, so a batch reads only the history months in its lag window.
    A filter on the batch's parts is pushed down to the models scan, which skips most models if they are sorted by part.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        models: DataFrame,
        settings: ForecastSettings = DEFAULT_SETTINGS,
    ):
        super().__init__(spark, folder, settings)
        self._models = models.select(*SERIES_KEYS, "intercept", "weights")
        day_ddl = f"{SERIES_DDL}, ds date"
        self._forecasts = BatchTable(
            spark, f"{folder}/forecasts", f"{day_ddl}, window_qty double, qty double"
        )
        self._history = BatchTable(
            spark,
            f"{folder}/days",
            f"{day_ddl}, qty double, year int, month int",
            MONTH_COLUMNS,
        )
        if not self._history.has(INITIAL_BATCH_ID):
            self._history.add(
                sum_by_day(self.usable(history)).select("*", *year_and_month("ds")),
                INITIAL_BATCH_ID,
            )

    def read(self, reader: DataStreamReader, source_path: str) -> DataFrame:
        bookings = self.usable(super().read(reader, source_path)).filter(
            col("ds") <= to_date("posted_at")
        )
        reduction = partial(_aggregate_latest_days, self.settings.lags)
        return reduce_readings_by_key(
            bookings.withColumn("moment", unix_date("ds")), SERIES_KEYS, reduction
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        bookings = batch.withColumn(
            "ds", transform("moments", lambda day: date_from_unix_date(day))
        )
        bookings = bookings.withColumn("next_day", date_add(array_max("ds"), 1))
        next_days = broadcast_if_small(bookings.select(*SERIES_KEYS, "next_day"))
        models = self._models.filter(build_pushdown_filter(batch)).join(
            next_days, [*SERIES_KEYS]
        )
        model_inputs = self._recent_days(bookings, next_days).join(
            models, [*SERIES_KEYS]
        )
        qty = predict_next_day(col("recent"), self.settings)
        self._forecasts.add(
            model_inputs.withColumns(
                {
                    "ds": col("next_day"),
                    "window_qty": array_sum("recent.qty"),
                    "qty": qty,
                }
            ),
            batch_id,
        )

    def _recent_days(self, bookings: DataFrame, next_days: DataFrame) -> DataFrame:
        """Build a `recent` array per series with the `lag` (days before `next_day`) and `qty` of each booked day."""
        window = sequence(
            date_sub("next_day", self.settings.lags), date_sub("next_day", 1)
        )
        lag_dates = (
            bookings.select("next_day").distinct().select(explode(window).alias("ds"))
        )
        history = filter_to_matching_months(
            self._history.read(), lag_dates.select(*year_and_month("ds"))
        ).join(next_days, [*SERIES_KEYS])
        return (
            history.select(*SERIES_KEYS, "next_day", "ds", "qty")
            .union(
                bookings.select(
                    *SERIES_KEYS, "next_day", inline(arrays_zip("ds", "quantities"))
                )
            )
            .withColumn("lag", datediff("next_day", "ds"))
            .filter(col("lag").between(1, self.settings.lags))
            .groupBy(*SERIES_KEYS, "lag")
            .agg(F.sum("qty").alias("qty"))
            .groupBy(*SERIES_KEYS)
            .agg(sort_array(collect_list(struct("lag", "qty"))).alias("recent"))
        )

    def result(self) -> DataFrame:
        return self._forecasts.latest(SERIES_KEYS)
