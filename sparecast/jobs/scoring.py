"""Jobs to train the boosted model once and score incoming demand extracts with it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from sparecast.models.boosting import DEFAULT_BOOSTING, BoostingSettings
from sparecast.models.model_store import load_model, save_model
from sparecast.operators.groups import GroupedRows
from sparecast.plans import boosted
from sparecast.plans.features import ROW_COLUMNS, feature_table
from sparecast.session import materialize
from sparecast.sources import extracts


def train_model(
    part_demand: DataFrame | GroupedRows,
    model_path: str,
    since: date,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> None:
    """Fit the model on all feature rows with a known quantity from `since` onwards, and save it to `model_path`."""
    features = materialize(feature_table(part_demand, since), "features")
    save_model(
        features.sparkSession, boosted.train_on_all(features, settings), model_path
    )


def score_extracts(
    spark: SparkSession, model_path: str, landing_dir: str, since: date
) -> DataFrame:
    """Return the saved model's `prediction` for each feature row built from the accepted extract lines.

    Lag features are computed from these lines, but the trees and category encodings are not refitted. `known_part`
    indicates whether the part was seen in training. Rows with unknown quantities, features or categories are still
    scored; the prediction is null only if the model had no training rows.
    """
    model = load_model(spark, model_path)
    accepted_lines = extracts.filter_accepted_lines(
        extracts.read_extract_lines(spark.read, landing_dir)
    )
    features = feature_table(
        materialize(accepted_lines.drop("file_name"), "accepted-lines"), since
    )
    scored = model.apply(model.categories.attach(features), model.inputs())
    prediction = when(lit(model.trees is not None), col("prediction")).alias(
        "prediction"
    )
    return scored.select(
        *ROW_COLUMNS,
        "lag_1",
        "prev_mean",
        col("part_id_seen").alias("known_part"),
        prediction
    )
