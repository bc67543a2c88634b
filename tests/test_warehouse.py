"""The warehouse import without a database: slices, reader options and conformed types."""

from __future__ import annotations

from decimal import Decimal
from types import SimpleNamespace

import duckdb
import pytest

from bonusguard.sources.schemas import FACT_TABLES, INPUT_SCHEMAS
from bonusguard.sources.warehouse import import_fact_tables, jdbc_table_reader, lake_table_reader, slice_predicates


def test_every_row_is_in_exactly_one_slice(spark):
    numbers = [None, 0, 1, -1, -7, 5, 63, 64, 18_000_000_000_000_000_600]
    rows = spark.createDataFrame([(None if n is None else Decimal(n),) for n in numbers], "id decimal(20,0)")
    for slices in (1, 2, 7):
        conditions = slice_predicates("id", slices)
        by_spark = [r.id for c in conditions for r in rows.filter(c).collect()]
        values = ", ".join(f"({'NULL' if n is None else n})" for n in numbers)
        by_duck = [r[0] for c in conditions for r in duckdb.sql(f"SELECT id FROM (VALUES {values}) v(id) WHERE {c}").fetchall()]
        for found in (by_spark, by_duck):
            assert len(conditions) == slices and sorted(map(str, found)) == sorted(map(str, numbers))


def test_reader_asks_for_sliced_tables():
    asked = []
    session = SimpleNamespace(read=SimpleNamespace(jdbc=lambda *a, **k: asked.append((a, k))))
    read = jdbc_table_reader(session, "jdbc:some:url", {"user": "u", "fetchsize": "1000"}, num_partitions=3, schema_prefix="ops.")
    for name in FACT_TABLES:
        read(name)
    assert [a for a, _ in asked] == [("jdbc:some:url", f"ops.{name}") for name in FACT_TABLES]
    for name, (_, options) in zip(FACT_TABLES, asked):
        column = "driver_id" if name == "counter_history" else "id"
        assert column in INPUT_SCHEMAS[name].fieldNames()
        assert options == {"predicates": slice_predicates(column, 3), "properties": {"user": "u", "fetchsize": "1000"}}


def test_import_conforms_types_and_refuses_missing_columns(spark, sf001, tmp_path):
    lake = lake_table_reader(spark, sf001)

    def drifted(name):
        # As a warehouse might hand them over: ids as text, one column more.
        frame = lake(name)
        return frame.withColumns({c: frame[c].cast("string") for c in frame.columns if c.endswith("id")} | {"extra": frame[frame.columns[0]]})

    counts = {r.table_name: r.rows for r in import_fact_tables(spark, drifted, str(tmp_path / "lake")).collect()}
    for name in FACT_TABLES:
        copy = spark.read.parquet(str(tmp_path / "lake" / f"{name}.parquet"))
        assert [(f.name, f.dataType) for f in copy.schema] == [(f.name, f.dataType) for f in INPUT_SCHEMAS[name]]
        assert copy.count() == counts[name] == lake(name).count() and copy.exceptAll(lake(name)).count() == 0
    with pytest.raises(Exception, match="created_ts"):
        import_fact_tables(spark, lambda name: lake(name).drop("created_ts"), str(tmp_path / "broken"))
