"""Parsing of coordinate text from the premise records.

A coordinate text is usable when, trimmed of surrounding white space, it is a
plain decimal number: an optional sign, digits, and an optional fraction
('0', '-93.5', '30.', '.5').  Anything else ('', 'N/A', '1e3') is unusable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COORD_TYPE = "decimal(16,10)"
_PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def is_plain_decimal(text: Column) -> Column:
    return trimmed(text).rlike(_PLAIN_DECIMAL)


def coordinate_value(text: Column) -> Column:
    """decimal(16,10) of a usable text (rounded half up), else NULL."""
    return F.when(is_plain_decimal(text), trimmed(text).try_cast(COORD_TYPE))


def unusable_reason(lat: Column, lon: Column) -> Column:
    """'null', 'blank' or 'unparsable' for an unusable pair, NULL when usable."""
    return (
        F.when(lat.isNull() | lon.isNull(), F.lit("null"))
        .when((trimmed(lat) == "") | (trimmed(lon) == ""), F.lit("blank"))
        .when(~is_plain_decimal(lat) | ~is_plain_decimal(lon), F.lit("unparsable"))
    )
