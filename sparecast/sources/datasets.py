"""Load input tables by name from a data directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from sparecast import schemas
from sparecast.operators.groups import GroupedRows
from sparecast.session import apply_defaults
from sparecast.sources import folders
from sparecast.sources.csv_files import GB18030, UTF8, read_csv
from sparecast.sources.part_tables import PartBuckets
from sparecast.sources.tables import ParquetTable

TABLE_SCHEMAS = {
    "demand_history": schemas.DEMAND_HISTORY,
    "demand_arrivals": schemas.DEMAND_ARRIVALS,
    "part_demand": schemas.PART_DEMAND,
    "demand_exports": schemas.FILES,
    "launch_actuals": schemas.LAUNCH_ACTUALS,
    "launch_forecasts": schemas.LAUNCH_FORECASTS,
    "standing_forecasts": schemas.STANDING_FORECASTS,
    "item_sales": schemas.ITEM_SALES,
    "multivariate_series": schemas.MULTIVARIATE_SERIES,
    "clamp_series": schemas.CLAMP_SERIES,
}

# Tables whose CSV files are not UTF-8.
CSV_ENCODINGS = {"part_demand": GB18030}


def read_input(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, as CSV if `path` ends in `.csv` and as Parquet otherwise.

    The path may be a file, a directory of files, a partitioned directory or a table written by a job.
    Every job starts here, so this also applies the session defaults that the library's plans rely on.
    """
    apply_defaults(spark)
    schema = TABLE_SCHEMAS[name]
    if path.endswith(".csv"):
        return read_csv(spark, path, schema, CSV_ENCODINGS.get(name, UTF8))
    paths = ParquetTable(spark, path, schema).current() or [path]
    # Spark's partition discovery supports only one root path at a time.
    if len(paths) > 1 and any(
        folders.glob_relative_paths(spark, root, "*=*") for root in paths
    ):
        return reduce(
            DataFrame.union, (_read_parquet(spark, [root], schema) for root in paths)
        )
    return _read_parquet(spark, paths, schema)


def _read_parquet(
    spark: SparkSession, paths: list[str], schema: StructType
) -> DataFrame:
    df = spark.read.parquet(*paths)
    # Spark infers partition column types and would read warehouse `001` as the integer 1.
    string_fields = {
        field.name: field for field in schema if field.dataType == StringType()
    }
    corrected_schema = StructType(
        [string_fields.get(field.name, field) for field in df.schema]
    )
    if corrected_schema != df.schema:
        df = spark.read.schema(corrected_schema).parquet(*paths)
    return schemas.conform_to_schema(df, schema)


def _resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    for path in (f"{data_dir}/{name}{suffix}" for suffix in (".parquet", ".csv", "")):
        if folders.exists(spark, path):
            return path
    raise FileNotFoundError(f"{data_dir} holds no {name}.parquet, {name}.csv or {name}")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the first of `<name>.parquet`, `<name>.csv` and `<name>` that exists in `data_dir`."""
    return read_input(spark, _resolve_table_path(spark, data_dir, name), name)


def load_by_part(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | GroupedRows:
    """Like `load_table`, but return rows grouped by part if the table was stored in `PartBuckets`."""
    path = _resolve_table_path(apply_defaults(spark), data_dir, name)
    return PartBuckets(spark, path, TABLE_SCHEMAS[name]).groups() or read_input(
        spark, path, name
    )
