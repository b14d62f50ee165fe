"""Accuracy of the supplier's launch forecasts per warehouse, updated incrementally as actuals arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when
from pyspark.sql.streaming import DataStreamReader

from sparecast.operators.launches import OBSERVED, forecasts_for, scored_pairs
from sparecast.schemas import LAUNCH_ACTUALS
from sparecast.session import materialize
from sparecast.streaming.job import StreamJob
from sparecast.streaming.tables import BatchTable


class LaunchAccuracy(StreamJob):
    """Computes MAPE against observed actuals, per warehouse and month since launch."""

    def __init__(self, spark: SparkSession, folder: str, forecasts: DataFrame):
        super().__init__(spark, folder)
        self._forecasts = forecasts
        totals_ddl = "warehouse_id string, month_no int, n_scored long, n_zero_actual long, error_sum double"
        self._scores = BatchTable(spark, f"{folder}/scores", totals_ddl)

    @staticmethod
    def _totals(df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in ("n_scored", "n_zero_actual", "error_sum")
        )
        return df.groupBy("warehouse_id", "month_no").agg(*sums)

    def read(self, reader: DataStreamReader, source_path: str) -> DataFrame:
        return reader.schema(LAUNCH_ACTUALS).parquet(source_path)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Scoring reads the forecasts several times, so first materialize those matching the batch in a single scan.
        forecasts = materialize(
            forecasts_for(batch, self._forecasts), "batch-forecasts"
        )
        weight = col("weight")
        is_zero = col("actual") == 0
        pairs = scored_pairs(batch, forecasts, OBSERVED).select(
            "launch.warehouse_id",
            "month_no",
            when(is_zero, 0).otherwise(weight).alias("n_scored"),
            when(is_zero, weight).otherwise(0).alias("n_zero_actual"),
            (col("error") * weight).alias("error_sum"),
        )
        self._scores.add(self._totals(pairs), batch_id)

    def result(self) -> DataFrame:
        totals = self._totals(self._scores.read())
        return totals.withColumn("mape", try_divide("error_sum", "n_scored")).drop(
            "error_sum"
        )
