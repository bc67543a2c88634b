"""The localized view and the lake import keep the report's values and types."""

from __future__ import annotations

from pyspark.sql import functions as F

from bonusguard.operators.presentation import DISPLAY_HEADERS
from bonusguard.plans import presentation, reports
from bonusguard.sources.schemas import FACT_TABLES


def test_localized_view_renames_without_changing_values(spark, sf001):
    view = presentation.localized_summary_view(spark, sf001)
    summary = reports.fraud_summary(spark, sf001)
    assert view.columns[-9:] == list(DISPLAY_HEADERS.values())
    back = view.select(
        "city_id", "iso_year", "iso_week", *[F.col(h).alias(c) for c, h in DISPLAY_HEADERS.items()]
    )
    assert back.exceptAll(summary).count() == 0 and summary.exceptAll(back).count() == 0
    assert view.filter(F.col("sheet_name").isNull()).count() == 0
    assert dict(view.dtypes)["К списанию"] == "bigint"


def test_source_import_copies_every_fact_table(spark, sf001):
    counts = {r.table_name: r.rows for r in presentation.source_import(spark, sf001).collect()}
    assert set(counts) == set(FACT_TABLES)
    for name in FACT_TABLES:
        assert counts[name] == spark.read.parquet(f"{sf001}/{name}.parquet").count()
