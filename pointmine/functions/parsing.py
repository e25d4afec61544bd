"""Validation of raw text lines: point lines 'x,y' and integer item lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pointmine.functions.geometry import finite

SPACE_TAB = " \t"

# One coordinate: optional sign, digits with at most one decimal point (at
# least one digit), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# One item: optional sign, then ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def strip_space_tab(c: Column) -> Column:
    return F.btrim(c, F.lit(SPACE_TAB))


def is_blank(line: Column) -> Column:
    return strip_space_tab(line) == F.lit("")


def parse_point_line(line: Column) -> Column:
    """Struct (x, y, reason) for a raw point line.  reason is null when the
    line is accepted, 'blank' for empty or white-space lines and otherwise a
    short rejection text; x and y are set only for accepted lines."""
    parts = F.split(line, ",", -1)
    fx = strip_space_tab(F.get(parts, 0))
    fy = strip_space_tab(F.get(parts, 1))
    x = fx.try_cast("double")
    y = fy.try_cast("double")
    well_formed = fx.rlike(NUMBER_PATTERN) & fy.rlike(NUMBER_PATTERN)
    reason = (
        F.when(is_blank(line), F.lit("blank"))
        .when(F.size(parts) != 2, F.lit("not two fields"))
        .when(~F.coalesce(well_formed, F.lit(False)), F.lit("not a decimal number"))
        .when(~(finite(x) & finite(y)), F.lit("not finite"))
    )
    return F.struct(
        F.when(reason.isNull(), x).alias("x"),
        F.when(reason.isNull(), y).alias("y"),
        reason.alias("reason"),
    )


def parse_item_line(line: Column) -> Column:
    """Struct (item, reason): item is the signed 64-bit value of a line that is
    an optional sign and ASCII digits after trimming spaces and tabs."""
    t = strip_space_tab(line)
    value = t.try_cast("bigint")
    reason = (
        F.when(t == F.lit(""), F.lit("empty"))
        .when(~t.rlike(INTEGER_PATTERN), F.lit("not an integer"))
        .when(value.isNull(), F.lit("out of 64-bit range"))
    )
    return F.struct(F.when(reason.isNull(), value).alias("item"), reason.alias("reason"))
