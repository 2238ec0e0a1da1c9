"""Linked groups, neighbouring cities and heat waves, compared with plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest

from stratus.operators.groups import linked_groups
from stratus.operators.regions import neighbouring_cities, regional_heat_waves
from stratus.plans.series import REGIONAL_HEAT_WAVES_SQL
from stratus.plans.series import regional_heat_waves as snapshot_waves
from stratus.schemas import CURATED_SCHEMA
from tests.compare import assert_same, duckdb_frame


def _plain_groups(links):
    first = {n: n for link in links for n in link}
    while True:
        low = [(min(first[a], first[b]), a, b) for a, b in links if first[a] != first[b]]
        if not low:
            return first
        for least, a, b in low:
            first[a] = min(first[a], least)
            first[b] = min(first[b], least)


def _graphs():
    draw = random.Random(5)
    yield "random", [(draw.randrange(60), draw.randrange(60)) for _ in range(45)]
    yield "star with a large centre", [(100, leaf) for leaf in range(30)]
    yield "path in shuffled order", list(itertools.pairwise(draw.sample(range(80), 80)))
    yield "loops and repeats", [(1, 1), (2, 3), (3, 2), (2, 3)]
    yield "none", []


@pytest.mark.parametrize("name, links", list(_graphs()), ids=lambda v: v if isinstance(v, str) else "")
def test_linked_groups_equal_plain_version(spark, name, links):
    found = linked_groups(spark.createDataFrame(links, "x long, y long")).collect()
    assert len(found) == len({r["member"] for r in found})
    assert {r["member"]: r["first"] for r in found} == _plain_groups(links)


def _km(a, b):
    (la, lo), (lb, lp) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    return 6371.0 * math.acos(max(-1.0, min(1.0, math.sin(la) * math.sin(lb) + math.cos(la) * math.cos(lb) * math.cos(lo - lp))))


@pytest.mark.parametrize("reach", [300.0, 1000.0, 9000.0, 30000.0])
def test_neighbours_equal_all_pairs_compared(spark, reach):
    draw = random.Random(3)
    places = {f"c{i:02d}": (draw.uniform(-90, 90), draw.uniform(-180, 180)) for i in range(40)}
    # Both sides of the date line, around a pole, and two cities in one place.
    places |= {"east": (10.0, 179.5), "west": (10.0, -179.5), "p1": (89.5, 0.0), "p2": (89.5, 180.0), "p3": (89.5, 0.0)}
    rows = [(code, lat, lon) for code, (lat, lon) in places.items()] + [("nowhere", None, 1.0)]
    pairs = neighbouring_cities(spark.createDataFrame(rows, "city_code string, lat double, lon double"), reach).collect()
    assert sorted(map(tuple, pairs)) == [
        (a, b) for a, b in itertools.combinations(sorted(places), 2) if _km(places[a], places[b]) <= reach]


def test_a_wave_passes_from_city_to_city(spark):
    cities = spark.createDataFrame([("a", 0.0, 0.0), ("b", 0.0, 8.0), ("c", 0.0, 16.0), ("far", 60.0, 90.0)], "city_code string, lat double, lon double")
    hot = {"a": [1, 2], "b": [2, 3, 7], "c": [3, 4], "far": [2], "unlisted": [2]}
    rows = [(city, dt.datetime(2024, 6, day, hour), None, None, 30.0 + day - hour, None, None, None)
            for city, days in hot.items() for day in days for hour in (0, 1)]
    rows += [("a", dt.datetime(2024, 6, 3), None, None, 29.9, None, None, None), ("a", dt.datetime(2024, 6, 4), None, None, None, None, None, None)]
    waves = regional_heat_waves(spark.createDataFrame(rows, CURATED_SCHEMA), cities)
    day = lambda d: dt.date(2024, 6, d)
    assert sorted(map(tuple, waves.collect())) == [
        (day(1), "a", day(4), 3, 6, 34.0), (day(2), "far", day(2), 1, 1, 32.0), (day(7), "b", day(7), 1, 1, 37.0)]
    assert regional_heat_waves(spark.createDataFrame([], CURATED_SCHEMA), cities).count() == 0


def test_waves_equal_reference_sql(spark, tables_odd):
    assert_same(snapshot_waves(spark, tables_odd), duckdb_frame(tables_odd, REGIONAL_HEAT_WAVES_SQL))
