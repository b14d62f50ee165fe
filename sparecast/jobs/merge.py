"""Incremental updates to a stored forecast table.

Each job overwrites the table with the merged rows in a single write, so a failure leaves the existing rows
intact. The merged rows include change-tracking columns, which are persisted if the target schema has them.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from sparecast.functions.numbers import finite
from sparecast.operators.joins import broadcast_if_small
from sparecast.operators.order_lines import filter_usable_lines, append_arrivals
from sparecast.plans.forecast import forecast_series, build_forecast_table
from sparecast.schemas import FORECAST, SERIES_KEYS, SERIES_MONTH_KEYS
from sparecast.session import materialize
from sparecast.settings import DEFAULT_SETTINGS, ForecastSettings
from sparecast.sources.tables import Table


def upsert_forecast(target: Table, forecast: DataFrame) -> None:
    """Upsert `forecast` into `target` by series and month, keeping unmatched target rows.

    Duplicate keys in the target are deduplicated to their largest finite quantity.
    The merged rows include `old_qty` and an `action`: 'inserted', 'updated' or 'kept'.
    """
    is_new, qty = col("is_new"), finite("qty")
    existing = target.read().select(*FORECAST.names, lit(False).alias("is_new"))
    in_source = bool_or(is_new)
    in_target = bool_or(~is_new)
    new_qty = F.max(when(is_new, qty))
    old_qty = F.max(when(~is_new, qty))
    target.replace(
        existing.union(forecast.select(*FORECAST.names, lit(True)))
        .groupBy(*SERIES_MONTH_KEYS)
        .agg(
            when(in_source, new_qty).otherwise(old_qty).alias("qty"),
            old_qty.alias("old_qty"),
            when(~in_target, "inserted")
            .when(in_source, "updated")
            .otherwise("kept")
            .alias("action"),
        )
    )


def find_affected_series(
    arrivals: DataFrame, existing: DataFrame, start: date, cutoff: date
) -> DataFrame:
    """Return the series in `arrivals` that have demand before the cutoff or are missing from the `existing` forecast."""
    incoming = (
        filter_usable_lines(arrivals, start)
        .groupBy(*SERIES_KEYS)
        .agg(bool_or(col("ds") < cutoff).alias("is_late"))
    )
    known = existing.select(*SERIES_KEYS).distinct().withColumn("is_known", lit(True))
    return (
        incoming.join(known, [*SERIES_KEYS], "left")
        .filter(col("is_late") | col("is_known").isNull())
        .select(*SERIES_KEYS)
    )


def refresh_affected_series(
    history: DataFrame,
    arrivals: DataFrame,
    target: Table,
    run_date: date,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> int:
    """Refit only the series affected by `arrivals`, replace their rows in `target`, and return the series count.

    `arrivals` must contain all bookings since the `history` snapshot. The merged rows include a `refreshed` flag.
    """
    cutoff = settings.cutoff(run_date)
    existing = target.read().select(*FORECAST.names)
    affected_series = materialize(
        find_affected_series(arrivals, existing, settings.history_start, cutoff),
        "touched-series",
    )
    n_affected = affected_series.count()
    affected_series = broadcast_if_small(affected_series)
    order_lines = append_arrivals(history, arrivals).join(
        affected_series, [*SERIES_KEYS], "semi"
    )
    refitted = build_forecast_table(
        forecast_series(order_lines, cutoff, settings)
    ).withColumn("refreshed", lit(True))
    unchanged = existing.join(affected_series, [*SERIES_KEYS], "anti").withColumn(
        "refreshed", lit(False)
    )
    target.replace(unchanged.unionByName(refitted))
    return n_affected
