"""Position functions: whole-degree cells, hemisphere signs and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for great-circle distances, in kilometres.
EARTH_RADIUS_KM = 6371.0088

_SIGNED_DECIMAL = r"^([+-]?)([0-9]*)([.][0-9]*)?$"
_SIGNED_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def truncate_cell(degrees: Column) -> Column:
    """Whole-degree cell index: truncation toward zero (-4.7 gives -4).

    Null when the value lies outside int range or is not finite.
    """
    return degrees.try_cast("int")


def text_to_cell(text: Column) -> Column:
    """Cell index of a coordinate written as text, truncated toward zero.

    Plain decimals are truncated on their digits, so no rounding can move a
    value across a cell edge; exponent forms go through a double.
    """
    t = F.trim(text)

    def m(i: int) -> Column:
        return F.regexp_extract(t, _SIGNED_DECIMAL, i)

    plain = F.concat(m(1), F.when(m(2) == "", F.lit("0")).otherwise(m(2))).try_cast("int")
    via_double = t.try_cast("double").try_cast("int")
    return (
        F.when(~t.rlike(_SIGNED_NUMBER), F.lit(None).cast("int"))
        .when(t.rlike(_SIGNED_DECIMAL), plain)
        .otherwise(via_double)
    )


def signed_degrees(value: Column, direction: Column, negative_letter: str) -> Column:
    """Negate an unsigned coordinate when its hemisphere letter is the negative
    one ('S' for latitude, 'W' for longitude), in either case."""
    return F.when(F.upper(direction) == negative_letter, -value).otherwise(value)


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in kilometres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.sin(dp / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin(dl / 2) ** 2
    # Clamp rounding overshoot above 1; unlike least(), a null stays null.
    root = F.sqrt(a)
    return 2 * F.lit(EARTH_RADIUS_KM) * F.asin(F.when(root > 1.0, F.lit(1.0)).otherwise(root))
