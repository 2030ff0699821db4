import math
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import NAN, columns, trip, trips
from tests.compare import assert_rows_equal, assert_tables_equal, collect_column
from tests.odd_tables import make_valid_trips
from tripflow.operators import features
from tripflow.plans.training import train_test_split


def is_near_the_training_share(is_training) -> bool:
    return abs(is_training.mean() - 0.8) <= 0.01 + 2 / math.sqrt(len(is_training))


@pytest.fixture(scope="module")
def rows_with_many_copies(spark):
    return features.training_table(
        trips(spark, make_valid_trips(3000, seed=3) + [trip()] * 3000)
    )


def test_time_features_use_pickup_time_not_file_month(spark):
    sunday_night_trip = trip(pickup=datetime(2023, 12, 31, 23, 55), month="2024-02")
    features_df = features.training_table(trips(spark, [trip()], [sunday_night_trip]))
    assert_rows_equal(
        features_df,
        [
            (1, 2, 2.0, 8, 2, 1, 0, 1, 10.0, 10.0),
            (1, 2, 2.0, 23, 1, 12, 1, 0, 10.0, 10.0),
        ],
    )


def test_drops_only_rows_with_missing_feature_or_label(spark):
    incomplete_trips = [
        trip(miles=NAN),
        trip(fare=None),
        trip(pickup=None),
        trip(minutes=None),
        trip(pu=None),
    ]
    assert (
        features.training_table(
            trips(spark, [*incomplete_trips, trip(total_amount=NAN)])
        ).count()
        == 1
    )


def test_split_ratio_holds_per_fleet_hour_and_month(spark, data_root):
    split_pdf = train_test_split(spark, str(data_root / "sf0.01")).toArrow().to_pandas()
    split_pdf = split_pdf.drop_duplicates().assign(
        is_training=lambda pdf: pdf.split_name == "train"
    )
    assert is_near_the_training_share(split_pdf.is_training)
    for column in ("fleet_int", "hour", "month_num"):
        assert (
            split_pdf.groupby(column)
            .is_training.apply(is_near_the_training_share)
            .all()
        )


def test_content_split_is_deterministic_and_keeps_duplicates_together(
    rows_with_many_copies,
):
    df = rows_with_many_copies
    split_df = features.split_by_content(df)
    shuffled_df = df.repartition(5).select(*reversed(df.columns))
    assert_tables_equal(
        features.split_by_content(shuffled_df).select(*split_df.columns), split_df
    )
    assert_tables_equal(split_df.drop("split_name"), df)
    assert split_df.distinct().count() == df.distinct().count()


def test_training_split_keeps_ratio_with_duplicates_and_ignores_scan_partitioning(
    spark, rows_with_many_copies, tmp_path, settings
):
    path = str(tmp_path / "features.parquet")
    pq.write_table(rows_with_many_copies.toArrow(), path, row_group_size=500)
    split_df = features.split_for_training(spark.read.parquet(path))
    assert is_near_the_training_share(
        split_df.toArrow().to_pandas().split_name == "train"
    )
    expected_train = split_df.where(features.is_training_row()).toArrow()

    settings({"spark.sql.files.maxPartitionBytes": "10k"})
    multi_partition_df = features.split_for_training(spark.read.parquet(path))
    assert multi_partition_df.select(F.spark_partition_id()).distinct().count() > 3
    assert_tables_equal(
        multi_partition_df.where(features.is_training_row()), expected_train
    )
    assert_tables_equal(multi_partition_df.drop("split_name"), rows_with_many_copies)


def test_scaler_applies_to_new_rows_and_maps_constant_column_to_zero(spark):
    train_df = columns(spark, spread=[1.0, 2.0, 3.0], constant=[0.1] * 3)
    scaler = features.fit_scaler(train_df, train_df.columns)
    scaled_df = features.apply_scaler(
        columns(spark, spread=[5.0], constant=[9.0]), scaler
    )
    assert_rows_equal(scaled_df, [(5.0, 9.0, 3.0, 0.0)])


def test_single_row_scales_to_zero(spark):
    df = columns(spark, x=[4.0])
    scaled_df = features.apply_scaler(df, features.fit_scaler(df, ["x"]))
    assert collect_column(scaled_df, F.col("z_x")) == [0.0]
