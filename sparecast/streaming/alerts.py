"""Alerts for series whose booked demand exceeds the month's standing forecast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from sparecast.functions.numbers import finite, zero_if_null
from sparecast.operators.groups import GroupedRows, top_n_per_key
from sparecast.operators.joins import broadcast_if_small, semi_join
from sparecast.schemas import FORECAST, SERIES_DDL, SERIES_MONTH_KEYS, conform_to_schema
from sparecast.session import materialize
from sparecast.settings import DEFAULT_SETTINGS, ForecastSettings
from sparecast.streaming.demand import DeduplicatedBookingsJob
from sparecast.streaming.tables import (
    MONTH_COLUMNS,
    INITIAL_BATCH_ID,
    BatchTable,
    filter_to_matching_months,
)

_SERIES_MONTH_DDL = f"{SERIES_DDL}, year int, month int"
_BOOKING_ORDER = ("posted_at", "entry_id")


def find_first_overruns(entries: DataFrame) -> DataFrame:
    """Return the first entry per series and month that takes the running total from within `plan_qty` to above it.

    The total starts at `history_qty`. If that already exceeds the plan, returns must first bring it back within plan.
    """
    plan_qty = col("plan_qty")
    running_qty = col("running_qty")
    sort_key = struct(*_BOOKING_ORDER)
    running_totals = (
        GroupedRows.of(entries, *SERIES_MONTH_KEYS)
        .with_running_sums(_BOOKING_ORDER, booked=col("qty"))
        .transform(
            lambda df: df.withColumn("running_qty", col("history_qty") + col("booked"))
        )
        .with_totals(first_within=F.min(when(running_qty <= plan_qty, sort_key)))
        .rows()
    )
    was_within_plan = (col("history_qty") <= plan_qty) | (
        col("first_within") < sort_key
    )
    overruns = running_totals.filter((running_qty > plan_qty) & was_within_plan)
    return top_n_per_key(overruns, SERIES_MONTH_KEYS, _BOOKING_ORDER).select(
        *SERIES_MONTH_KEYS, *_BOOKING_ORDER, "running_qty"
    )


class PlanOverrunAlerts(DeduplicatedBookingsJob):
    """Maintains one alert per series and month in which bookings exceeded the standing forecast.

    Late-arriving data can change which entry crossed the plan, or show that none did. Entries for months with a plan
    are therefore persisted, and each batch reads and recomputes only the months it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        standing: DataFrame,
        settings: ForecastSettings = DEFAULT_SETTINGS,
    ):
        super().__init__(spark, folder, settings)
        entry_ddl = "entry_id long, posted_at timestamp_ntz"
        plan_ddl = f"{_SERIES_MONTH_DDL}, plan_qty double"
        self._plans = BatchTable(
            spark, f"{folder}/plans", f"{plan_ddl}, history_qty double", MONTH_COLUMNS
        )
        self._entries = BatchTable(
            spark,
            f"{folder}/entries",
            f"{_SERIES_MONTH_DDL}, {entry_ddl}, qty double",
            MONTH_COLUMNS,
        )
        self._alerts = BatchTable(
            spark, f"{folder}/alerts", f"{plan_ddl}, {entry_ddl}, running_qty double"
        )
        if not self._plans.has(INITIAL_BATCH_ID):
            self._plans.add(self._planned_months(history, standing), INITIAL_BATCH_ID)

    def _planned_months(self, history: DataFrame, standing: DataFrame) -> DataFrame:
        """Return the maximum standing forecast and the historical demand for each series and month with a forecast."""
        plans = (
            conform_to_schema(standing, FORECAST)
            .groupBy(*SERIES_MONTH_KEYS)
            .agg(F.max(finite("qty")).alias("plan_qty"))
        )
        history_totals = (
            self.usable(history)
            .groupBy(*SERIES_MONTH_KEYS)
            .agg(F.sum("qty").alias("qty"))
        )
        return (
            plans.dropna()
            .join(history_totals, [*SERIES_MONTH_KEYS], "left")
            .withColumn("history_qty", zero_if_null("qty"))
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        bookings = self.usable(batch)
        plans = filter_to_matching_months(self._plans.read(), bookings)
        affected_plans = materialize(
            semi_join(plans, bookings, SERIES_MONTH_KEYS), "touched-months"
        )
        plan_lookup = broadcast_if_small(affected_plans)
        self._entries.add(
            bookings.join(plan_lookup, [*SERIES_MONTH_KEYS], "left_semi"), batch_id
        )
        entries = filter_to_matching_months(self._entries.read(), affected_plans).join(
            plan_lookup, [*SERIES_MONTH_KEYS]
        )
        # An affected month with no overrun gets a tombstone row (null `entry_id`) that retracts any earlier alert.
        self._alerts.add(
            affected_plans.join(
                find_first_overruns(entries), [*SERIES_MONTH_KEYS], "left"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._alerts.latest(SERIES_MONTH_KEYS).filter(
            col("entry_id").isNotNull()
        )
