"""Queries that ingest and profile monthly demand per part and build the training table from it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sparecast.jobs.ingest import ingest_extracts
from sparecast.operators.part_lists import PartList, filter_by_parts
from sparecast.plans import features, part_profile
from sparecast.queries.defaults import FEATURES_SINCE
from sparecast.session import materialize, new_scratch_path
from sparecast.sources.csv_files import GB18030
from sparecast.sources.datasets import load_by_part, load_table
from sparecast.sources.extracts import restore_archived_name, unpack_archive
from sparecast.sources.tables import CsvTable, store


def _load_part_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "part_demand")


def demand_export_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Unpack the archived extracts into a landing directory and ingest them, quarantining malformed lines.

    Returns one row per data line, with null fields unless its status is `accepted`. Accepted lines are
    written to the `part_demand` table, and the raw text of rejected lines to `quarantine`.
    """
    landing_dir = new_scratch_path(spark, "landing")
    unpack_archive(load_table(spark, data_dir, "demand_exports"), landing_dir)
    lines = ingest_extracts(
        spark, landing_dir, output or new_scratch_path(spark, "extracts")
    )
    return lines.withColumn("file_name", restore_archived_name(col("file_name")))


def monthly_demand_profile(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Profile demand by quantity class and substitution flag, along with history length per part.

    Returns the count, mean, standard deviation, min, max and exact quartiles per `section` and `label`. The
    `input_counts` table reports the number of input rows and distinct monthly parts.
    """
    output = output or new_scratch_path(spark, "profile")
    part_demand = _load_part_demand(spark, data_dir)
    summaries = materialize(part_profile.summarise_parts(part_demand), "part-summaries")
    store(part_profile.input_counts(summaries), f"{output}/input_counts")
    return part_profile.profile_demand(part_demand, summaries)


def trimmed_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each part's numbered months starting at its first demand, excluding parts that never sold.

    Later zeros and duplicate periods are kept, and missing months are not filled in. `n_trimmed` is the number
    of leading zeros removed for the part.
    """
    return part_profile.build_trimmed_series(
        load_by_part(spark, data_dir, "part_demand")
    )


def monthly_demand_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five trimmed rows, ordered by part and time."""
    return part_profile.preview(_load_part_demand(spark, data_dir))


def missing_month_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each part's monthly series. After a gap, lags look further back than their offsets suggest.

    Returns one row per gap, with its `first_missing` month and its length in months.
    """
    return part_profile.find_missing_months(_load_part_demand(spark, data_dir))


def class_value_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and parts for each distinct value of each class column.

    Returns one row per `attribute` and `label` in the trimmed rows, including null, to expose inconsistent
    spellings. A part whose class changed is counted under each of its values.
    """
    return part_profile.count_class_values(_load_part_demand(spark, data_dir))


def segment_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the list of parts in each segment, defined by classes, substitution flag and assembly.

    Segments are derived from the trimmed rows that have all five attributes. A part whose classes changed
    appears in multiple lists.
    """
    return part_profile.collect_parts_by_segment(_load_part_demand(spark, data_dir))


def segment_part_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per segment and part, for catalogues whose segments are too large for `segment_members`."""
    return part_profile.get_segment_parts(_load_part_demand(spark, data_dir))


def fast_mover_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each fast-moving part's monthly demand into time-ordered arrays for charting.

    `periods` and `quantities` are parallel arrays of the part's trimmed rows in class 'FAST', including
    duplicates and unknown quantities.
    """
    return part_profile.collect_class_series(_load_part_demand(spark, data_dir), "FAST")


def fast_mover_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per distinct point of `fast_mover_series`, for histories too long or repetitive for an array.

    `copies` is the number of the part's rows with that period and quantity.
    """
    return part_profile.count_class_points(_load_part_demand(spark, data_dir), "FAST")


def demand_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = FEATURES_SINCE,
    parts: PartList | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build the monthly training table: eleven lags, six-period rolling statistics and calendar features.

    Returns one row per trimmed monthly row from `since` onward, with features computed only from earlier rows.
    The `repeated_periods` table reports duplicate periods per part. `parts` filters both to the listed parts.
    """
    output = output or new_scratch_path(spark, "features")
    part_demand = filter_by_parts(load_by_part(spark, data_dir, "part_demand"), parts)
    store(part_profile.repeated_periods(part_demand), f"{output}/repeated_periods")
    return features.feature_table(part_demand, since)


def feature_table_export(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = FEATURES_SINCE,
    output: str | None = None,
) -> DataFrame:
    """Export the training table as GB18030 CSV, with historical peaks added and gaps filled, and read it back.

    See `features.export_table` for how it differs from the training table. Each export replaces the previous
    one in `feature_export`.
    """
    output = output or new_scratch_path(spark, "features")
    export_df = features.export_table(
        load_by_part(spark, data_dir, "part_demand"), since
    )
    csv_table = CsvTable(spark, f"{output}/feature_export", export_df.schema, GB18030)
    csv_table.replace(export_df)
    return csv_table.read()


def naive_baseline_errors(
    spark: SparkSession, data_dir: str, *, since: date = FEATURES_SINCE
) -> DataFrame:
    """Compute the errors of three naive monthly baselines that a trained model should beat.

    Returns one row per quantity class and `method`: the 'last' value, or the 'mean' or 'median' of the last six.
    All three are evaluated on the same rows.
    """
    return features.baseline_errors(
        features.feature_table(_load_part_demand(spark, data_dir), since)
    )
