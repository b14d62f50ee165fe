"""A resumable full forecast run that commits each batch separately."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    width_bucket,
    xxhash64,
)

from sparecast.operators.order_lines import is_recent, pack_series, filter_usable_lines
from sparecast.plans.forecast import forecast_packed, build_forecast_table
from sparecast.schemas import DEMAND_HISTORY, SERIES_DDL, conform_to_schema
from sparecast.session import single_row
from sparecast.settings import DEFAULT_SETTINGS, ForecastSettings
from sparecast.sources.tables import FolderTable, ParquetTable

logger = logging.getLogger(__name__)

DEFAULT_BATCHES = 4

_BATCHES_SCHEMA = "batch long, n_rows long, settings string"
_SERIES_SCHEMA = f"{SERIES_DDL}, days array<struct<day int, qty double>>, batch long"


@dataclass(frozen=True)
class BatchProgress:
    """Progress after a batch commit, including the source row count of the pending batches."""

    batch: int
    attempt: int
    rows_to_do: int


def _assign_part_batch(history: DataFrame, start: date, n_batches: int) -> Column:
    """Assign parts to batches using equal-width hash ranges.

    The ranges span the observed minimum to maximum hash, so that two parts end up in separate batches.
    """
    part_hash = xxhash64("part_id").cast("double")
    min_hash, max_hash = (
        filter_usable_lines(history, start)
        .agg(F.min(part_hash), F.max(part_hash))
        .first()
    )
    if min_hash == max_hash:
        return lit(1)
    bucket = width_bucket(part_hash, lit(min_hash), lit(max_hash), n_batches)
    return greatest(least(bucket, lit(n_batches)), lit(1))


def _load_or_stage_series(
    source: DataFrame,
    staging_dir: str,
    cutoff: date,
    n_batches: int,
    settings: ForecastSettings,
) -> tuple[DataFrame, dict[int, int]]:
    """Return the packed series with their `batch` and the source row count per batch, staged on the first attempt."""
    series_table = ParquetTable(
        source.sparkSession,
        f"{staging_dir}/series",
        _SERIES_SCHEMA,
        partition_by=["batch"],
    )
    batches_table = ParquetTable(
        source.sparkSession, f"{staging_dir}/batches", _BATCHES_SCHEMA
    )
    if not batches_table.current():
        history = conform_to_schema(source, DEMAND_HISTORY)
        start = settings.history_start
        batch = _assign_part_batch(history, start, n_batches).alias("batch")
        series_table.replace(pack_series(history, start, cutoff).select("*", batch))
        row_counts = (
            history.filter(is_recent(start))
            .groupBy(batch)
            .agg(count("*").alias("n_rows"))
        )
        batches_table.replace(row_counts.withColumn("settings", lit(repr(settings))))

    batch_metadata = sorted(batches_table.read().collect())
    if any(row.settings != repr(settings) for row in batch_metadata):
        raise ValueError(
            f"the run in {staging_dir} was started with other settings: {batch_metadata[0].settings}"
        )
    return series_table.read(), {row.batch: row.n_rows for row in batch_metadata}


def forecast_in_batches(
    source: DataFrame,
    target: FolderTable,
    run_date: date,
    run_dir: str,
    run_id: str,
    *,
    n_batches: int = DEFAULT_BATCHES,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> Iterator[BatchProgress]:
    """Truncate `target` and append forecasts in batches of whole parts, yielding progress after each commit.

    Calling this again with the same `run_id` resumes after the last commit, and is a no-op once the run
    is complete. The target itself tracks committed batches, so its data and commit log stay consistent.
    If the target has an `attempt` column, it records which attempt of the run committed each row.

    The source is read on the first attempt only. Its packed series are staged in `run_dir`, partitioned
    by batch, so all batches see the same snapshot and each reads only its own partition.
    """
    spark = source.sparkSession
    cutoff = settings.cutoff(run_date)
    settings.require_history(cutoff)
    run_key = f"{run_id}-{cutoff}"
    series, rows_by_batch = _load_or_stage_series(
        source, f"{run_dir}/{run_key}", cutoff, n_batches, settings
    )

    target.replace(target.empty(), label=f"{run_key}-start")
    committed_labels = target.labels()
    pending_batches = [
        batch for batch in rows_by_batch if f"{run_key}-{batch}" not in committed_labels
    ]
    if not pending_batches:
        return

    attempts_table = ParquetTable(spark, f"{run_dir}/{run_key}/attempts", "attempt int")
    attempt = len(attempts_table.current()) + 1
    attempts_table.append(single_row(spark).select(lit(attempt).alias("attempt")))
    for n_completed, batch in enumerate(pending_batches, 1):
        forecast = forecast_packed(
            series.filter(col("batch") == batch), [cutoff], cutoff, settings
        )
        target.append(
            build_forecast_table(forecast).withColumn("attempt", lit(attempt)),
            label=f"{run_key}-{batch}",
        )
        progress = BatchProgress(
            batch,
            attempt,
            sum(rows_by_batch[pending] for pending in pending_batches[n_completed:]),
        )
        logger.info("committed %s", progress)
        yield progress
