from tests.builders import trip, trips
from tests.compare import assert_rows_equal
from tripflow.operators.drift import drift_by_month
from tripflow.operators.features import training_table


def test_price_increase_causes_drift_only_in_fare(spark):
    fares = {
        "2024-01": [10.0] * 4,
        "2024-02": [10.0, 30.0, 30.0, 30.0],
        "2024-03": [30.0],
    }
    records = [trip(fare=fare, month=month) for month in fares for fare in fares[month]]
    drift_df = drift_by_month(training_table(trips(spark, records), keep=["month"]))
    assert_rows_equal(
        drift_df.filter("column_name = 'fare_amount' OR shifted_share > 0").drop(
            "column_name"
        ),
        [("2024-01", 4, 0, None), ("2024-02", 4, 4, 0.75), ("2024-03", 1, 8, 0.625)],
    )
