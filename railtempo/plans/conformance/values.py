"""Reading text as the kinds of value that the GTFS specification knows."""

from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql import functions as F

from railtempo.functions.clock import timetable_seconds
from railtempo.functions.csv_values import typed_value
from railtempo.schemas import DATE, DOUBLE, LONG

_TYPES = {"date": DATE, "integer": LONG, "number": DOUBLE}
_FORMS = {
    "color": r"^[0-9A-Fa-f]{6}\z",
    "currency": r"^[A-Z]{3}\z",
    "email": r"^[^@\s]++@[^@\s.]++\.[^@\s]++\z",
    "language": r"^[A-Za-z]{2,8}(-[A-Za-z0-9]{1,8})*+\z",
    "url": r"^https?://\S+\z",
}

# The kinds that are read into something other than text.
TYPED_KINDS = ("time", *_TYPES)
KINDS = (*TYPED_KINDS, *_FORMS, "timezone")


def parsed(text: Column, kind: str) -> Column:
    """The value that a text stands for, a time being in seconds; null if the text is none of its kind."""
    if kind in _TYPES:
        return typed_value(text, _TYPES[kind])
    if kind in _FORMS:
        return F.when(text.rlike(_FORMS[kind]), text)
    if kind == "time":
        return timetable_seconds(text)
    return F.when(
        F.find_in_set(text, F.lit(",".join(sorted(available_timezones())))) > 0, text
    )
