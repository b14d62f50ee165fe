"""Explicit schemas for the input and output tables.

Schemas are never inferred: part numbers such as `0123` or `12345678E2` must remain strings.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# A series is the demand for one part at one warehouse through one demand stream.
SERIES_KEYS = ("part_id", "warehouse_id", "stream_id")
SERIES_MONTH_KEYS = (*SERIES_KEYS, "year", "month")
SERIES_DDL = ", ".join(f"{key} string" for key in SERIES_KEYS)

LAUNCH_KEYS = ("part_id", "warehouse_id")
LAUNCH_MONTH_COLUMNS = ("m1", "m2", "m3", "m4", "m5", "m6")
ITEM_COLUMNS = ("item_1", "item_2", "item_3")
MEASURE_COLUMNS = ("feature_0", "feature_1", "feature_2", "feature_3", "feature_4")


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


DEMAND_HISTORY = _build_schema(
    part_id=StringType(),
    warehouse_id=StringType(),
    date_key=IntegerType(),
    stream_id=StringType(),
    qty=DoubleType(),
    freq_class=StringType(),
    price_class=StringType(),
    qty_class=StringType(),
    part_char4=StringType(),
    kit=StringType(),
    forecast_flag=StringType(),
)
DEMAND_ARRIVALS = StructType(
    [*_build_schema(entry_id=LongType(), posted_at=TimestampNTZType()), *DEMAND_HISTORY]
)
PART_DEMAND = _build_schema(
    part_id=StringType(),
    period_start=TimestampNTZType(),
    period_type=StringType(),
    qty=DoubleType(),
    freq_class=StringType(),
    price_class=StringType(),
    qty_class=StringType(),
    is_slow_mover=StringType(),
    has_substitute=StringType(),
    assembly=IntegerType(),
)
FILES = _build_schema(file_name=StringType(), file_bytes=BinaryType())
LAUNCH_ACTUALS = _build_schema(
    **dict.fromkeys(LAUNCH_KEYS, StringType()),
    launch_month=IntegerType(),
    lifecycle=StringType(),
    **dict.fromkeys(LAUNCH_MONTH_COLUMNS, DoubleType()),
)
LAUNCH_FORECASTS = _build_schema(
    **dict.fromkeys(LAUNCH_KEYS, StringType()),
    **dict.fromkeys(LAUNCH_MONTH_COLUMNS, DoubleType()),
)
STANDING_FORECASTS = _build_schema(
    **dict.fromkeys(SERIES_KEYS, StringType()),
    plan_year=IntegerType(),
    plan_month=IntegerType(),
    plan_qty=DoubleType(),
)
ITEM_SALES = _build_schema(
    site_id=LongType(), ds=DateType(), **dict.fromkeys(ITEM_COLUMNS, DoubleType())
)
MULTIVARIATE_SERIES = _build_schema(
    series_id=StringType(),
    t=IntegerType(),
    **dict.fromkeys(MEASURE_COLUMNS, DoubleType()),
)
CLAMP_SERIES = _build_schema(series_id=StringType(), ds=DateType(), qty=DoubleType())
FORECAST = _build_schema(
    **dict.fromkeys(SERIES_KEYS, StringType()),
    year=IntegerType(),
    month=IntegerType(),
    qty=DoubleType(),
)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast the columns of `df` to match `schema`, raising `ValueError` if they cannot be mapped.

    Source systems use their own column names, so columns are matched by position. They are matched by name
    only when all expected names are present, because partitioning a table reorders columns and may add some.
    Otherwise, an expected name in the wrong position indicates a schema mismatch.
    """
    if df.schema == schema:
        return df
    found, expected = df.columns, schema.names
    misplaced = any(
        name != expected_name and name in expected
        for name, expected_name in zip(found, expected)
    )
    if set(expected) <= set(found):
        df = df.select(*expected)
    elif len(found) != len(expected) or misplaced:
        raise ValueError(
            f"expected the {len(expected)} columns {expected} in this order, found {found}"
        )
    casts = (
        f"cast({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return df.toDF(*expected).selectExpr(*casts)
