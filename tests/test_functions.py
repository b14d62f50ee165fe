"""Tests for column expressions and forecast cutoff dates, using hand-computed expected values."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, when

from sparecast.functions import dates, errors, intermittent, labels, numbers
from sparecast.schemas import DEMAND_HISTORY, conform_to_schema
from sparecast.settings import DEFAULT_SETTINGS, ForecastSettings
from tests.made_up import EDGE_CASE_STRINGS, INF, NAN, make_order_line, table


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="double"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [result for [result] in df.select(column_fn(col("value"))).collect()]

    return evaluate


@pytest.mark.parametrize(
    ("run_date", "cutoff", "holdout_cutoff"),
    [
        (date(2023, 8, 15), date(2023, 9, 1), date(2023, 3, 1)),
        (date(2023, 12, 15), date(2024, 1, 1), date(2023, 7, 1)),
        (date(2023, 6, 15), date(2023, 7, 1), date(2023, 1, 1)),
    ],
)
def test_cutoffs_use_next_month_start_across_year_boundaries(
    run_date, cutoff, holdout_cutoff
):
    assert DEFAULT_SETTINGS.cutoff(run_date) == cutoff
    assert DEFAULT_SETTINGS.holdout_cutoff(run_date) == holdout_cutoff


def test_training_days_must_exceed_lags():
    assert (
        ForecastSettings(history_start=date(2022, 1, 7)).training_days(date(2022, 2, 1))
        == 25
    )
    with pytest.raises(ValueError, match="24 days"):
        ForecastSettings(history_start=date(2022, 1, 8)).training_days(date(2022, 2, 1))


@pytest.mark.parametrize("setting", ["lags", "penalty", "horizon_days", "cap_sigmas"])
def test_rejects_non_positive_settings(setting):
    with pytest.raises(ValueError, match=f"{setting} must be positive"):
        ForecastSettings(**{setting: 0})


def test_date_key_parsing_matches_python_date(apply):
    def reference_parse_date(key):
        try:
            return (
                date(key // 10000, key // 100 % 100, key % 100)
                if len(str(key)) == 8
                else None
            )
        except (TypeError, ValueError):
            return None

    keys = [
        year * 10000 + month_day
        for year in (1900, 2000, 2023, 2024)
        for month_day in range(1340)
    ]
    keys += [
        None,
        0,
        202305,
        9991231,
        99999999,
        120230101,
        -20230101,
        -(2**31),
        2**31 - 1,
    ]
    parsed_dates = apply(
        lambda key: when(dates.is_valid_date_key(key), dates.parse_date_key(key)),
        keys,
        "int",
    )
    assert parsed_dates == list(map(reference_parse_date, keys))


def test_month_key_label_requires_valid_yyyymm(apply):
    keys = [202101, 202112, 202113, 202100, 20211, 20210101, None]
    assert apply(dates.month_key_label, keys, "int") == [
        "2021-01",
        "2021-12",
        *[None] * 5,
    ]


def test_calendar_fields_use_monday_zero_and_iso_weeks(apply):
    def build_calendar_array(timestamp):
        return array(*dates.calendar_fields(timestamp).values())

    assert apply(build_calendar_array, [datetime(2021, 1, 1, 23)], "timestamp_ntz") == [
        [1, 1, 4, 1, 53, 1]
    ]


def test_non_finite_numbers_become_null(apply):
    assert apply(numbers.finite, [1.5, -1e308, NAN, INF, -INF, None]) == [
        1.5,
        -1e308,
        *[None] * 4,
    ]


def test_rounding_is_half_even_on_the_binary_value(apply):
    assert apply(numbers.round_half_even, [0.125, 0.375, 1.015, 8.345]) == [
        0.12,
        0.38,
        1.01,
        8.35,
    ]
    assert str(apply(numbers.round_half_even, [-0.001])) == "[0.0]"


def test_clamping_preserves_nulls_and_boundary_values(apply):
    assert apply(
        lambda v: numbers.replace_below(v, 0.1, 0.0), [-1.0, 0.09, 0.1, None]
    ) == [0, 0, 0.1, None]
    assert apply(lambda v: numbers.cap_at(v, lit(3.0)), [2.0, 4.0, NAN, INF, None]) == [
        2,
        3,
        3,
        3,
        None,
    ]
    assert apply(lambda v: numbers.cap_at(v, lit(None)), [4.0]) == [4]
    assert apply(
        lambda v: numbers.clamp(v, lit(1.0), lit(3.0)), [0.0, 2.0, 9.0, None]
    ) == [1, 2, 3, None]


def test_array_statistics(apply):
    arrays = [[22.0, 23.0, 24.0, 30.0, 35.0, 38.0], [5.0], []]
    assert apply(
        lambda a: numbers.sorted_quantile(a, 0.15), arrays, "array<double>"
    ) == [22.75, 5, None]
    stddevs = apply(
        numbers.array_stddev,
        [*arrays, [0.1] * 20, [1e9, 1e9 + 1, 1e9 + 2]],
        "array<double>",
    )
    assert stddevs == [pytest.approx(np.std(arrays[0], ddof=1)), None, None, 0, 1]


def test_croston_rate_is_smoothed_size_over_smoothed_interval(apply):
    def compute_rate(demand):
        return intermittent.croston_rate(
            intermittent.demand_sizes(demand), intermittent.demand_intervals(demand)
        )

    arrays = [[0.0, 10.0, 0.0, -1.0, 0.0, 20.0, 0.0], [4.0, 4.0], [0.0, 0.0], []]
    assert apply(intermittent.demand_intervals, arrays, "array<double>") == [
        [2, 4],
        [1, 1],
        [],
        [],
    ]
    assert apply(compute_rate, arrays, "array<double>") == pytest.approx(
        [0.95 * 11 / 2.2, 0.95 * 4, 0, 0]
    )


def test_demand_pattern_classification_at_thresholds(apply):
    adi_cv2_pairs = [[1.0, 0.48], [1.31, 0.49], [1.32, 0.0], [1.32, 0.49], [3.0, None]]
    patterns = apply(
        lambda pair: intermittent.demand_pattern(pair[0], pair[1]),
        adi_cv2_pairs,
        "array<double>",
    )
    assert patterns == ["smooth", "erratic", "intermittent", "lumpy", "rare"]


def test_error_buckets_are_closed_on_the_left(apply):
    values = [0.0, 0.1, 0.3, 0.5, 1.0, 100000.0, -0.01, None]
    assert apply(errors.error_bucket, values) == [
        *errors.BUCKET_LABELS,
        None,
        None,
        None,
    ]


def test_normal_form_ignores_case_width_and_surrounding_whitespace(apply):
    assert apply(
        labels.normal_form,
        ["0a 1_", " 0A 1_ ", "０ａ\u3000１＿\u3000", "零件"],
        "string",
    ) == [*["0A 1_"] * 3, "零件"]


def test_escaping_prevents_series_label_collisions(spark):
    keys = [
        (part, warehouse)
        for part in (*EDGE_CASE_STRINGS, "_", "a_")
        for warehouse in (*EDGE_CASE_STRINGS, "_", "b_a")
    ]
    series = spark.createDataFrame(keys, "part string, warehouse string")
    assert series.select(
        labels.series_label("part", "warehouse")
    ).distinct().count() < len(keys)
    assert series.select(
        labels.escaped_label("part", "warehouse")
    ).distinct().count() == len(keys)


def test_conform_to_schema_matches_by_position_or_name_and_rejects_mismatches(spark):
    history = table(spark, "demand_history", [make_order_line()])
    renamed_df = history.withColumn(
        "date_key", col("date_key").cast("decimal(8)")
    ).toDF(*"甲乙丙丁戊己庚辛壬癸子")
    assert conform_to_schema(renamed_df, DEMAND_HISTORY).collect() == history.collect()
    reordered_df = history.select(*reversed(history.columns))
    assert (
        conform_to_schema(
            reordered_df.withColumn("load_day", lit(1)), DEMAND_HISTORY
        ).collect()
        == history.collect()
    )
    for invalid_df in (
        history.drop("kit"),
        renamed_df.withColumn("丑", lit(1)),
        reordered_df.withColumnRenamed("kit", "set"),
    ):
        with pytest.raises(ValueError, match="11 columns"):
            conform_to_schema(invalid_df, DEMAND_HISTORY)
