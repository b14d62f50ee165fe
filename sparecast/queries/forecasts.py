"""Queries that generate, update and report on the monthly demand forecast."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, posexplode, when

from sparecast.jobs.forecast import run_forecast
from sparecast.jobs.merge import refresh_affected_series, upsert_forecast
from sparecast.models import ridge
from sparecast.operators.launches import new_parts
from sparecast.operators.order_lines import pack_series
from sparecast.plans import forecast
from sparecast.queries.defaults import HISTORY_START, RUN_DATE
from sparecast.schemas import FORECAST, LAUNCH_FORECASTS, SERIES_KEYS, conform_to_schema
from sparecast.session import new_scratch_path
from sparecast.settings import DEFAULT_SETTINGS
from sparecast.sources.datasets import load_table
from sparecast.sources.tables import CsvTable, ParquetTable, store

# Fitted coefficients below this magnitude are floating-point noise around an exact 0.
NEGLIGIBLE_WEIGHT = 1e-9


def _run_forecast(spark: SparkSession, data_dir: str, run_date: date) -> DataFrame:
    history = load_table(spark, data_dir, "demand_history")
    return forecast.forecast_series(history, DEFAULT_SETTINGS.cutoff(run_date))


def _load_standing_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_to_schema(
        load_table(spark, data_dir, "standing_forecasts"), FORECAST
    )


def _get_or_create_target(
    initial_rows: DataFrame, output: str, audit_columns: str = ""
) -> ParquetTable:
    """Return the forecast table in `output`, creating it from `initial_rows` if it doesn't exist."""
    schema_ddl = ", ".join(filter(None, [FORECAST.toDDL(), audit_columns]))
    target = ParquetTable(initial_rows.sparkSession, f"{output}/forecast", schema_ddl)
    if not target.current():
        target.replace(
            target.empty().unionByName(initial_rows, allowMissingColumns=True)
        )
    return target


def demand_forecast_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the forecast table with each series' monthly history and six capped forecast months.

    This is the production run; see `run_forecast` for quarantine and fallback handling. Returns the stored
    `forecast` table, with one row per series and month.
    """
    output = output or new_scratch_path(spark, "refresh")
    target = ParquetTable(spark, f"{output}/forecast", FORECAST)
    run_forecast(
        load_table(spark, data_dir, "demand_history"), target, run_date, output
    )
    return target.read()


def demand_forecast_holdout(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Run the forecast as of six months earlier, holding out the later days.

    Appends to `holdout_forecast` and returns that table. Daily actuals from the cutoff onward are excluded from
    training and written to the `held_out` table.
    """
    output = output or new_scratch_path(spark, "holdout")
    target = ParquetTable(spark, f"{output}/holdout_forecast", FORECAST)
    run_forecast(
        load_table(spark, data_dir, "demand_history"),
        target,
        run_date,
        output,
        holdout=True,
    )
    return target.read()


def demand_forecast_listed_parts(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Append forecasts for newly launched parts to the standing forecast table and return it.

    New parts need forecasts before the next full run. Existing rows are unchanged, so duplicate (series, month)
    keys are possible; use `forecast_upsert` to merge instead.
    """
    output = output or new_scratch_path(spark, "listed-parts")
    target = _get_or_create_target(_load_standing_forecasts(spark, data_dir), output)
    parts = new_parts(load_table(spark, data_dir, "launch_actuals"))
    run_forecast(
        load_table(spark, data_dir, "demand_history"),
        target,
        run_date,
        output,
        parts=parts,
    )
    return target.read()


def forecast_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Upsert the new forecast months into the standing forecast table, recording each row's previous quantity.

    Returns one row per series and month, with `action` set to 'inserted', 'updated' or 'kept'. Duplicate
    existing rows are resolved by taking the largest quantity.
    """
    output = output or new_scratch_path(spark, "upsert")
    target = _get_or_create_target(
        _load_standing_forecasts(spark, data_dir),
        output,
        "old_qty double, action string",
    )
    upsert_forecast(
        target, forecast.forecast_months(_run_forecast(spark, data_dir, run_date))
    )
    return target.read()


def late_arrival_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Incrementally refresh the forecast table, refitting only series affected by late-arriving order lines.

    The quantities match a full run over history and arrivals. `refreshed` flags series that received demand
    dated before the cutoff or were new to the table.
    """
    output = output or new_scratch_path(spark, "late-refresh")
    published_forecast = forecast.build_forecast_table(
        _run_forecast(spark, data_dir, run_date)
    )
    target = _get_or_create_target(published_forecast, output, "refreshed boolean")
    history = load_table(spark, data_dir, "demand_history")
    arrivals = load_table(spark, data_dir, "demand_arrivals")
    refresh_affected_series(history, arrivals, target, run_date)
    return target.read()


def forecast_revision(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute how each monthly forecast changes when rerun a month later with the newly booked demand.

    Large revisions disrupt purchasing. Returns one row per series and month covered by both forecast horizons;
    `old_qty` and `revision` are null for series that appear only in the later run.
    """
    history = load_table(spark, data_dir, "demand_history")
    arrivals = load_table(spark, data_dir, "demand_arrivals")
    return forecast.compute_forecast_revision(
        history, arrivals, DEFAULT_SETTINGS.cutoff(run_date)
    )


def floor_and_cap_impact(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Measure the impact of the daily floor and monthly cap on each series' forecast.

    Totals cover the six forecast months and are not rounded. `uncapped_qty` is null where the model diverged,
    and `wiped_out` flags forecasts zeroed by a cap of 0.
    """
    return forecast.floor_and_cap_impact(_run_forecast(spark, data_dir, run_date))


def forecast_band_clamp(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Clamp monthly forecasts between the 15th and 85th percentiles of the last six months of demand.

    This gives a more conservative order quantity. Returns the published `qty`, the series' percentile band and
    `clamped_qty` for each series and forecast month.
    """
    return forecast.clamp_to_recent_months(_run_forecast(spark, data_dir, run_date))


def forecast_network_totals(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate the forecast at part, warehouse, stream and network level, alongside prior-year demand.

    Returns one row per month, `level` and `member`. Each level covers all series, so all four sum to the same
    total.
    """
    return forecast.compute_network_totals(_run_forecast(spark, data_dir, run_date))


def forecast_horizon_export(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Export the forecast as CSV in the supplier format, with one column per month, and read it back.

    Returns one row per part and warehouse, summed across streams, with `m1` as the first forecast month. Each
    export replaces the previous one in `supplier_forecast`.
    """
    output = output or new_scratch_path(spark, "horizon-export")
    export = CsvTable(spark, f"{output}/supplier_forecast", LAUNCH_FORECASTS)
    export.replace(
        forecast.pivot_for_suppliers(_run_forecast(spark, data_dir, run_date))
    )
    return export.read()


def _fit_and_store_models(
    spark: SparkSession, data_dir: str, run_date: date, output: str | None
) -> DataFrame:
    cutoff = DEFAULT_SETTINGS.cutoff(run_date)
    series = pack_series(
        load_table(spark, data_dir, "demand_history"), HISTORY_START, cutoff
    )
    output = output or new_scratch_path(spark, "ridge")
    # Sort by part to enable data skipping when reading the models for only a few parts.
    models = ridge.fit_models(series, cutoff, DEFAULT_SETTINGS).sortWithinPartitions(
        "part_id"
    )
    return store(models, f"{output}/ridge_models")


def ridge_model_table(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Fit and store each series' autoregressive model, and return the weight and latest demand for each lag.

    The stored `ridge_models` table is sufficient to produce a daily or next-day forecast. In the result, `lag_no`
    is the number of days before the cutoff, and the intercept is repeated on every row of a series.
    """

    def zero_if_negligible(col_name: str) -> Column:
        return (
            when(F.abs(col_name) < NEGLIGIBLE_WEIGHT, 0.0)
            .otherwise(col(col_name))
            .alias(col_name)
        )

    models = _fit_and_store_models(spark, data_dir, run_date, output)
    return models.select("*", posexplode("weights").alias("index", "weight")).select(
        *SERIES_KEYS,
        (col("index") + 1).alias("lag_no"),
        zero_if_negligible("weight"),
        get("recent", col("index")).alias("recent_qty"),
        zero_if_negligible("intercept"),
    )


def ridge_daily_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Forecast the next 180 days for each series using only the stored models.

    The daily floor is applied, but values are neither capped nor rounded. `qty` is null where a model diverged.
    """
    return ridge.forecast_days(
        _fit_and_store_models(spark, data_dir, run_date, output), DEFAULT_SETTINGS
    )
