"""Dashboard figures and their labels on hand-made rows."""

from __future__ import annotations

import datetime as dt

from stratus.operators.dashboard import city_kpis, distinct_cities, format_kpis
from stratus.schemas import CURATED_SCHEMA

T0 = dt.datetime(2024, 1, 1)
ROWS = [
    ("Ha_Noi", T0, 21.0, 105.875, 18.0, 80.0, 0.0, 5.4),
    ("Ha_Noi", T0 + dt.timedelta(hours=1), 21.0, 105.875, 18.5, None, 0.2, 7.2),
    ("Ha_Noi", T0 + dt.timedelta(hours=2), 21.0, 105.875, None, 85.0, 0.0, 6.1),
]


def test_latest_temperature_stays_missing(spark):
    got = city_kpis(spark.createDataFrame(ROWS, CURATED_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [("Ha_Noi", None, 18.25, 82.5, 7.2)]


def test_labels_round_the_stored_value_once(spark):
    got = format_kpis(city_kpis(spark.createDataFrame(ROWS, CURATED_SCHEMA))).collect()
    assert [tuple(r) for r in got] == [("Ha_Noi", "HA_NOI", "nan °C", "18.2 °C", "82.5 %", "7.2 km/h")]
    rows = spark.createDataFrame([(0.35,), (18.75,), (18.249999999999996,), (-0.04,), (123456.78,)], "avg_temperature double")
    from stratus.functions import format_figure
    assert [r[0] for r in rows.select(format_figure("avg_temperature", "°C")).collect()] == [
        "0.3 °C", "18.8 °C", "18.2 °C", "-0.0 °C", "123456.8 °C"]


def test_empty_table_has_no_figures(spark):
    assert city_kpis(spark.createDataFrame([], CURATED_SCHEMA)).count() == 0


def test_city_picker_orders_by_first_reading_then_code(spark):
    rows = [("b", T0, 0.0, 0.0, None, None, None, None), ("B", T0, 0.0, 0.0, None, None, None, None),
            ("a", T0 + dt.timedelta(hours=1), 0.0, 0.0, None, None, None, None)]
    got = [(r["city_code"], r["ordinal"]) for r in
           distinct_cities(spark.createDataFrame(rows, CURATED_SCHEMA)).orderBy("ordinal").collect()]
    assert got == [("B", 1), ("b", 2), ("a", 3)]
