"""The weekly summary as laid out for the per-city report workbook."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bonusguard.operators.runs import with_week_bounds
from bonusguard.sources.schemas import RUN_KEY

# Display headers of the workbook's summary block, in column order, as the report's
# readers know them (Russian): long call sign, short call sign, successful trips, trips
# selected as suspect, trips checked, confirmed fraud trips, successful less fraudulent,
# plan bonus received, to be deducted.
DISPLAY_HEADERS = {
    "driver_ext_id": "Длинный позывной",
    "driver_id": "Короткий позывной",
    "successful_trips": "Успешных поездок",
    "flagged_trips": "Поездок отобрано на фрод",
    "verified_trips": "Проверено поездок",
    "confirmed_fraud_trips": "Подтверждённых фрод поездок",
    "net_trips": "Успешных за вычетом фродовых",
    "bonus_awarded": "Получен бонус план",
    "clawback": "К списанию",
}


def localized_summary_view(summary: DataFrame, cities: DataFrame) -> DataFrame:
    """Summary rows with their city, destination key and sheet label, and the nine report
    columns under their display headers. Amounts stay integers."""
    named = cities.select("city_id", "city_name", "report_key")
    labelled = with_week_bounds(summary).join(named, "city_id", "left")
    return labelled.select(
        *RUN_KEY,
        "city_name",
        "report_key",
        F.col("label").alias("sheet_name"),
        *[F.col(column).alias(header) for column, header in DISPLAY_HEADERS.items()],
    )
