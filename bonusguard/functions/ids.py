"""Column expressions that turn stored identifiers into comparable values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bonusguard.sources.schemas import DRIVER_ID


def normalize_driver_id(text: Column) -> Column:
    """The numeric driver id a flag's driver text denotes, or NULL when it denotes none.

    Leading and trailing spaces (only the space character) are removed; what remains must
    be 1 to 20 ASCII digits. Leading zeros do not change the value, so '003', ' 3 ' and
    '3' all give 3. Inner spaces, signs, decimal points, letters and the empty string give
    NULL.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[0-9]{1,20}\z"), trimmed.cast(DRIVER_ID))


def driver_id_value(text: Column) -> Column:
    """The value of a driver text made only of digits, however many leading zeros it has.

    Used where a flag counts for a driver whenever its digits equal the driver's id in
    value: '0018000000000000000600' (22 characters) still denotes driver
    18000000000000000600. Anything but digits after trimming spaces gives NULL, as does a
    value too large for a driver id.
    """
    trimmed = F.trim(text)
    significant = F.regexp_replace(trimmed, r"^0+(?=[0-9])", "")
    return F.when(
        trimmed.rlike(r"^[0-9]+\z") & (F.length(significant) <= 20),
        significant.cast(DRIVER_ID),
    )


def digits_key(text: Column) -> Column:
    """Canonical text of a digits-only value: spaces trimmed and leading zeros removed.

    NULL unless the trimmed text is made only of ASCII digits. Comparing this with an
    integer key rendered as text matches by value without any overflow, however long the
    input is.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[0-9]+\z"), F.regexp_replace(trimmed, r"^0+(?=[0-9])", ""))
