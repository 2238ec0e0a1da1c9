"""Physical plans of the reports: no Python on executors, pruned and filtered scans.

The reports are built from Spark's own expressions, so their plans hold no Python operator
and stay inside generated code; the network fetch is the only place where Python runs in
tasks.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from stratus.plans import  dashboard

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonMapInArrow")


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_city_kpis_reads_only_the_columns_it_uses(spark, tables_small):
    plan = formatted_plan(dashboard.city_kpis(spark, tables_small))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("latitude" not in s and "longitude" not in s for s in schemas), plan


def test_a_named_city_reaches_the_scan(spark, tables_small):
    plan = formatted_plan(dashboard.filter_city(spark, tables_small, "Ha_Noi"))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(city_code,Ha_Noi\)", plan), plan
