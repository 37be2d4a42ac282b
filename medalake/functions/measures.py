"""Parsing and validation of free-text heights and weights."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from medalake.domain import PLAUSIBLE_RANGES
from medalake.functions.names import column
from medalake.functions.parsing import to_finite_double
from medalake.functions.text import blank_to_null, normalized

CM_PER_INCH = 2.54
INCHES_PER_FOOT = 12

# Heights below this value are interpreted as metres, since no one is under 3 cm tall.
_MAX_HEIGHT_METRES = 3

_NUMBER = r"(\d++(?:[.,]\d++)?)"
_METRIC_HEIGHT = rf"\A{_NUMBER}(?: ?c?m)?\z"
_FEET_AND_INCHES = r"""\A(\d++)'(\d++)"\z"""
_METRIC_WEIGHT = rf"\A{_NUMBER}(?: ?kg)?\z"
_WEIGHT_RANGE = rf"\A{_NUMBER}(?:-|, ){_NUMBER}\z"


def _extract_number(text: Column, pattern: str, group: int = 1) -> Column:
    digits = F.translate(F.regexp_extract(text, pattern, group), ",", ".")
    return blank_to_null(digits).try_cast("double")


def height_cm(height: Column | str) -> Column:
    """Parse a number or text like ``180 cm``, ``1,80 m`` or ``5'11"`` into centimetres."""
    text = normalized(height)
    feet, inches = (_extract_number(text, _FEET_AND_INCHES, group) for group in (1, 2))
    value = F.coalesce(
        to_finite_double(text),
        _extract_number(text, _METRIC_HEIGHT),
        (feet * INCHES_PER_FOOT + inches) * CM_PER_INCH,
    )
    return F.when(value >= _MAX_HEIGHT_METRES, value).when(value > 0, value * 100)


def weight_kg(weight: Column | str) -> Column:
    """Parse a number, ``70 kg``, ``70,5`` or a range like ``70-75`` (midpoint) into kilograms."""
    text = normalized(weight)
    low, high = (_extract_number(text, _WEIGHT_RANGE, group) for group in (1, 2))
    value = F.coalesce(
        to_finite_double(text), _extract_number(text, _METRIC_WEIGHT), (low + high) / 2
    )
    return F.when(value > 0, value)


def plausible(measure: str, value: Column | None = None) -> Column:
    """Null out an implausible ``height`` or ``weight``. ``value`` defaults to the parsed column."""
    value = to_finite_double(measure) if value is None else value
    return F.when(value.between(*PLAUSIBLE_RANGES[measure]), value)


def body_mass_index(height: Column | str, weight: Column | str) -> Column:
    """Compute BMI (kg/m^2) from a numeric height in centimetres and weight in kilograms."""
    return column(weight) / (column(height) / 100) ** 2
