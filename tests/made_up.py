"""Synthetic test data: factories for valid single rows, and a data directory of edge-case tables."""

import math
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from sparecast.settings import date_key
from sparecast.sources.datasets import TABLE_SCHEMAS

NAN, INF = math.nan, math.inf

# Keys that naive handling would merge, split, trim or cast to numbers.
EDGE_CASE_STRINGS = (
    "0123",
    "123",
    "1E2",
    "a",
    "A",
    "a ",
    " a",
    "",
    "a_b",
    "ａ",
    "零件𠀀",
    'x,"y"',
    "o'k",
    "l1\nl2",
    "%5F",
)


def make_order_line(
    part="P", day=20230105, qty=1.0, warehouse="W", stream="regular", flag="Y", kit=None
) -> tuple:
    return part, warehouse, day, stream, qty, "A", "B", "FAST", "4", kit, flag


def make_part_demand_row(part: str, month_offset: int, qty: float | None) -> tuple:
    """Build a `part_demand` row dated `month_offset` months after January 2020."""
    return (
        part,
        datetime(2020 + month_offset // 12, month_offset % 12 + 1, 1),
        "month",
        qty,
        "A",
        "B",
        "FAST",
        "n",
        "n",
        1,
    )


def make_extract_bytes(lines: Iterable[str]) -> bytes:
    return "".join(f"{line}\n" for line in ("表头", *lines)).encode("gb18030")


def _to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def table(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_parquet_file(path: Path, table_name: str, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)


def write_data_dir(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every table to `data_dir` and return its path. Tables not passed in are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_parquet_file(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


class EdgeCaseTables:
    """Generate random rows with nulls, non-finite numbers, duplicates and a hot key covering a third of each table."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def all(self) -> dict[str, list[tuple]]:
        table_names = [name for name in TABLE_SCHEMAS if name != "demand_exports"]
        return {name: getattr(self, name)() for name in table_names}

    def _mostly(self, default, *edge_cases, rate=0.08):
        return (
            self.random.choice(edge_cases) if self.random.random() < rate else default
        )

    def _key(self) -> str:
        return self._mostly("hot", *EDGE_CASE_STRINGS, rate=0.6)

    def _qty(self) -> float | None:
        return self._mostly(
            self.random.randint(1, 40) / 4,
            None,
            NAN,
            INF,
            -INF,
            0.0,
            -3.0,
            900.0,
            rate=0.2,
        )

    def _label(self, *labels: str) -> str | None:
        return self._mostly(self.random.choice(labels), None, "", "未分类")

    def _day(self, start_date: date, n_days: int) -> date:
        return start_date + timedelta(self.random.randrange(n_days))

    def _with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.choices(rows, k=len(rows) // 10) + rows[:3] * 30
        self.random.shuffle(rows)
        return rows

    def _order_line(self, start_date: date, n_days: int) -> tuple:
        edge_case_date_keys = (
            None,
            0,
            202305,
            20230229,
            20221301,
            20240229,
            20320517,
            99999999,
            120230101,
            20220101,
            -5,
        )
        return (
            self._mostly(self._key(), None, f"rare{self.random.randrange(40)}"),
            self._mostly(self.random.choice(["W", "b_W"]), None, ""),
            self._mostly(date_key(self._day(start_date, n_days)), *edge_case_date_keys),
            self._mostly("regular", "urgent", "Regular", None),
            self._qty(),
            self._label("A", "B"),
            self._label("A", "B"),
            self._label("FAST", "SLOW"),
            "4",
            self._mostly(None, "套件" * 1500, rate=0.01),
            self._mostly("Y", "N", "y", "Y ", "", None),
        )

    def demand_history(self) -> list[tuple]:
        steady_lines = [
            make_order_line(
                "steady", date_key(date(2022 + n // 12, n % 12 + 1, 9)), 30.0
            )
            for n in range(20)
        ]
        late_start_lines = [make_order_line("later", 20230904)]
        lines = [self._order_line(date(2021, 12, 1), 647) for _ in range(4000)]
        return self._with_copies(lines) + steady_lines + late_start_lines

    def demand_arrivals(self) -> list[tuple]:
        def make_row(entry_id: int) -> tuple:
            posted_at = datetime(2023, 9, 9) + timedelta(
                hours=12 * self.random.randrange(60)
            )
            return entry_id, posted_at, *self._order_line(date(2023, 8, 20), 50)

        return self._with_copies([make_row(entry_id) for entry_id in range(600)])

    def standing_forecasts(self) -> list[tuple]:
        def make_row() -> tuple:
            series_key = (
                self._key(),
                self.random.choice(["W", "b_W", "closed"]),
                "regular",
            )
            qty = self._mostly(
                self.random.randint(0, 9000) / 100, None, NAN, INF, 2000.0
            )
            return (
                *series_key,
                2023,
                self._mostly(self.random.randint(3, 12), 0, 13),
                qty,
            )

        return self._with_copies([make_row() for _ in range(600)])

    def part_demand(self) -> list[tuple]:
        def make_row() -> tuple:
            period = datetime(
                self.random.randint(2016, 2019), self.random.randint(1, 12), 1
            )
            return (
                self._mostly(self._key(), None),
                self._mostly(
                    period, None, period + timedelta(hours=8, microseconds=500)
                ),
                self._mostly("month", "week", "Month", None),
                0.0 if period < datetime(2016, 9, 1) else self._qty(),
                self._label("A", "B"),
                self._label("A"),
                self._label("FAST", "SLOW"),
                self._label("y", "n"),
                self._label("y", "n"),
                self._mostly(1, 2, None),
            )

        zero_qty_rows = [
            make_part_demand_row("unsold", month, 0.0) for month in range(14)
        ]
        null_qty_rows = [
            make_part_demand_row("unknown", month, None) for month in range(3)
        ]
        return self._with_copies(
            [make_row() for _ in range(900)] + zero_qty_rows + null_qty_rows
        )

    def _launch(self) -> tuple:
        return self._mostly(self._key(), None), self._mostly(
            "W", None, f"W{self.random.randrange(9)}", rate=0.3
        )

    def launch_actuals(self) -> list[tuple]:
        def make_row(launch_key: tuple) -> tuple:
            month = self._mostly(
                self.random.choice([202101, 202102]), None, 202113, 2021, 20210101
            )
            return (
                *launch_key,
                month,
                self._mostly("new", "old", "New", None),
                *(self._qty() for _ in range(6)),
            )

        rows_without_forecast = [make_row(("unforecast", "W")) for _ in range(20)]
        return self._with_copies(
            [make_row(self._launch()) for _ in range(200)] + rows_without_forecast
        )

    def launch_forecasts(self) -> list[tuple]:
        def make_forecast_qty() -> float | None:
            boundary_value = round(
                self.random.randint(1, 10)
                * self.random.choice([0.5, 0.7, 0.9, 1.1, 1.3, 2]),
                2,
            )
            return self._mostly(
                float(boundary_value),
                None,
                NAN,
                0.0,
                1e-20,
                0.009,
                0.01,
                -3.0,
                999999.0,
                rate=0.3,
            )

        return self._with_copies(
            [
                (*self._launch(), *(make_forecast_qty() for _ in range(6)))
                for _ in range(200)
            ]
        )

    def item_sales(self) -> list[tuple]:
        def make_row() -> tuple:
            day = self._mostly(self._day(date(2014, 5, 1), 130), None)
            return (
                self._mostly(1, 2, 3, 4, rate=0.6),
                day,
                self._qty(),
                self._qty(),
                None,
            )

        return self._with_copies(
            [make_row() for _ in range(500)] + [(5, None, 1.0, 1.0, 1.0)]
        )

    def multivariate_series(self) -> list[tuple]:
        def make_row(series_id: str, t: int) -> tuple:
            sine = math.sin(t / 4)
            return (
                series_id,
                t,
                sine,
                50 * sine + 100,
                7.0,
                math.cos(t / 4),
                self._mostly(-sine, None, NAN, rate=0.03),
            )

        lengths = {"hot": 200, "a": 70, "a ": 61, "": 16, "short": 8}
        rows = [
            make_row(series_id, 2 * step)
            for series_id, length in lengths.items()
            for step in range(length)
        ]
        return self.random.sample(rows, len(rows))

    def clamp_series(self) -> list[tuple]:
        rows = [
            (
                self._key(),
                self._mostly(self._day(date(2023, 8, 1), 30), None),
                self._qty(),
            )
            for _ in range(300)
        ]
        return self._with_copies([*rows, ("starts late", date(2023, 8, 20), 5.0)])
