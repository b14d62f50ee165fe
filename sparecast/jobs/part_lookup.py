"""Order-line history storage that supports lookups by part without a full table scan."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sparecast.operators.order_lines import is_recent
from sparecast.operators.part_lists import PartList
from sparecast.schemas import DEMAND_HISTORY, conform_to_schema
from sparecast.session import apply_defaults
from sparecast.sources.part_tables import PartLookup


def _get_lookup_table(spark: SparkSession, path: str) -> PartLookup:
    return PartLookup(apply_defaults(spark), path, DEMAND_HISTORY, order=["date_key"])


def store_history(source: DataFrame, path: str, *, append: bool = False) -> None:
    """Write all order lines unchanged to the table at `path`, overwriting it unless `append` is set."""
    table = _get_lookup_table(source.sparkSession, path)
    write = table.append if append else table.replace
    write(conform_to_schema(source, DEMAND_HISTORY))


def look_up_parts(
    spark: SparkSession, path: str, parts: PartList, start: date
) -> DataFrame:
    """Return the stored order lines for `parts` with a date key greater than `start`.

    The part list can be any length. Date keys are not checked to be valid calendar dates.
    """
    return _get_lookup_table(spark, path).lookup(parts).filter(is_recent(start))
