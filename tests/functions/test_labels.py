from tests.builders import columns
from tests.compare import collect_column
from tripflow.functions import labels


def test_encoding_form_values_requires_exact_match(spark):
    df = columns(
        spark, word=["Domingo", "Lunes", "Sábado", "Sabado", "Yellow", "green", None]
    )
    assert collect_column(df, labels.encode_day_of_week("word")) == [
        1,
        2,
        7,
        None,
        None,
        None,
        None,
    ]
    assert collect_column(df, labels.encode_fleet("word")) == [
        None,
        None,
        None,
        None,
        1,
        None,
        None,
    ]


def test_out_of_range_day_or_month_has_null_label(spark):
    df = columns(spark, number=[0, 1, 4, 12, 13])
    assert collect_column(df, labels.day_label("number")) == [
        None,
        "Dom",
        "Mié",
        None,
        None,
    ]
    assert collect_column(df, labels.month_label("number")) == [
        None,
        "Ene",
        "Abr",
        "Dic",
        None,
    ]


def test_chart_labels_truncate_zones_and_format_fares(spark):
    df = columns(spark, zone=["🚕" * 30, None], fare=[12.5, 1234.0])
    assert collect_column(df, labels.zone_label("zone")) == ["🚕" * 28, None]
    assert collect_column(df, labels.fare_label("fare")) == ["$12.50", "$1234.00"]
