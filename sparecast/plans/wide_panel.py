"""Daily demand in wide format: one row per day and one column per series, named by its `escaped_label`.

Millions of series cannot fit in one row as columns, so the series are partitioned into sheets small enough
to open in a spreadsheet or charting tool.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.csv
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, pmod, posexplode

from sparecast.functions.labels import escaped_label
from sparecast.operators.batches import to_arrow
from sparecast.operators.order_lines import pack_series, unpack_days
from sparecast.plans.history import zero_fill_daily_demand
from sparecast.schemas import FILES, SERIES_KEYS
from sparecast.session import materialize, get_task_count

SERIES_PER_SHEET = 200


def pivot_by_series(
    history: DataFrame, labels: Sequence[str], start: date, last_day: date
) -> DataFrame:
    """Pivot a short list of series to one row per day and one column per series. Unknown series are null."""
    label = escaped_label(*SERIES_KEYS)
    daily_demand = zero_fill_daily_demand(
        history.filter(label.isin(*labels)), start, last_day
    ).withColumn("label", label)
    return daily_demand.groupBy("ds").pivot("label", list(labels)).sum("qty")


@dataclass(frozen=True)
class SeriesSheets:
    """All series, each as a `label` and packed `days`, and the number of sheets to partition them into.

    Series are hash-partitioned by label, so sheet sizes stay roughly even despite skew in parts or warehouses.
    """

    series: DataFrame
    n_sheets: int
    start: date
    n_days: int

    @classmethod
    def deal(
        cls,
        history: DataFrame,
        start: date,
        last_day: date,
        series_per_sheet: int = SERIES_PER_SHEET,
    ) -> Self:
        """Build the sheets for all usable series, covering `start` through `last_day` inclusive."""
        end = last_day + timedelta(days=1)
        packed = pack_series(history, start, end).select(
            escaped_label(*SERIES_KEYS).alias("label"), "days"
        )
        series = materialize(packed, "labelled-series")
        n_sheets = max(math.ceil(series.count() / series_per_sheet), 1)
        return cls(series, n_sheets, start, (end - start).days)

    def csv_files(self) -> DataFrame:
        """Return each sheet as the `file_name` and `file_bytes` of a UTF-8 CSV, with `ds` and the labels as its header."""
        calendar = np.datetime64(self.start) + np.arange(self.n_days)

        def to_csv_file(
            sheet_id: int, labels: list[str], daily_demand: np.ndarray
        ) -> pa.Table:
            buffer = pa.BufferOutputStream()
            pyarrow.csv.write_csv(
                pa.table([calendar, *daily_demand], ["ds", *labels]), buffer
            )
            return pa.table(
                {
                    "file_name": [f"sheet-{sheet_id:06d}.csv"],
                    "file_bytes": [buffer.getvalue().to_pybytes()],
                }
            )

        return self._map(to_csv_file, FILES.toDDL())

    def day_rows(self) -> DataFrame:
        """Return one row per sheet and day, with `quantities` in the same order as `labels`."""

        def transpose_sheet(
            sheet_id: int, labels: list[str], daily_demand: np.ndarray
        ) -> pa.Table:
            return pa.table(
                {
                    "sheet": [sheet_id],
                    "labels": [labels],
                    "cells": to_arrow(daily_demand.T[np.newaxis]),
                }
            )

        sheets = self._map(
            transpose_sheet,
            "sheet long, labels array<string>, cells array<array<double>>",
        )
        days = sheets.select(
            "sheet", "labels", posexplode("cells").alias("day", "quantities")
        )
        return days.select(
            "sheet",
            date_add(lit(self.start), col("day")).alias("ds"),
            "labels",
            "quantities",
        )

    def _map(
        self,
        format_sheet: Callable[[int, list[str], np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call `format_sheet` with each sheet's ID, sorted labels and (series, day) demand matrix."""
        n_days = self.n_days

        def process_sheet(sheet: pa.Table) -> pa.Table:
            sheet = sheet.sort_by("label")
            daily_demand = unpack_days(sheet["days"].combine_chunks(), n_days)
            return format_sheet(
                sheet["sheet"][0].as_py(), sheet["label"].to_pylist(), daily_demand
            )

        n_tasks = min(self.n_sheets, get_task_count(self.series.sparkSession))
        bucketed_series = self.series.withColumn(
            "sheet", pmod(F.hash("label"), self.n_sheets)
        )
        return (
            bucketed_series.repartitionById(n_tasks, "sheet")
            .groupBy("sheet")
            .applyInArrow(process_sheet, schema)
        )
