"""Every batch query runs, and returns no rows, when all inputs are empty."""

from __future__ import annotations

import inspect

import pytest

from bonusguard.plans import configuration, estimates, history, models, payroll, presentation, publish, quality, reports
from bonusguard.sources.schemas import FACT_TABLES, INPUT_SCHEMAS

QUERIES = [
    (module.__name__.rsplit(".", 1)[-1], name, fn)
    for module in (reports, configuration, quality, publish, history, estimates, models, payroll, presentation)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__
    and not name.startswith("_")
    and [p.name for p in inspect.signature(fn).parameters.values() if p.default is p.empty] == ["spark", "source_dir"]
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-inputs")
    for name, schema in INPUT_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("module,name,fn", QUERIES, ids=[f"{m}.{n}" for m, n, _ in QUERIES])
def test_query_on_empty_inputs(spark, empty_dir, module, name, fn):
    rows = fn(spark, empty_dir).count()
    # The import reports one row per copied table; the quality report one row per check.
    expected = {"source_import": len(FACT_TABLES), "input_quality_report": 12}.get(name, 0)
    assert rows == expected


def test_entry_for_a_city_without_inputs(spark, empty_dir):
    assert publish.city_week_report_entry(spark, empty_dir, city="3412").count() == 0
