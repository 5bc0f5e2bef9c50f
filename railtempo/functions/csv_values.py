"""Expressions for splitting CSV lines into fields and parsing them into typed values.

Spark's CSV reader applies one schema to all files by position. Timetable exports vary in their columns and
column order, so lines are split into arrays here and mapped by name using each file's own header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from railtempo.schemas import DATE, DOUBLE, INT, LONG, TEXT

# Matches one field and its trailing comma. Possessive quantifiers prevent regex stack overflows on long fields.
_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"(?=,)|[^,]*+),'
_NUMBER_PATTERNS = {
    INT: r"^-?[0-9]+\z",
    LONG: r"^-?[0-9]+\z",
    DOUBLE: r"^-?[0-9]+(\.[0-9]+)?\z",
}
_DATE_PATTERN = r"^(?!0000)[0-9]{8}\z"

# Ordered from narrowest to widest. A column with no declared type gets the narrowest type that fits all its values.
INFERRED_TYPES = (LONG, DOUBLE, TEXT)


def _unquote(value: Column) -> Column:
    inner = F.substring(value, F.lit(2), F.length(value) - 2)
    return F.when(
        value.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(value)


def split_line(line: Column) -> Column:
    """Split a CSV line into fields, stripping enclosing quotes and unescaping doubled quotes.

    Unquoting happens here because doing it per column would make the generated code for wide tables too large
    for the JVM to compile, making parsing several times slower.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def empty_to_null(value: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(value != "", value)


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse a string as the given type, returning null if it is invalid. Dates must be in `yyyyMMdd` format.

    This is stricter than a cast, which would also accept `+1`, ` 1`, `1e3` and `NaN`.
    """
    if data_type == TEXT:
        return text
    if data_type == DATE:
        iso_date = F.concat_ws(
            "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
        )
        return F.when(text.rlike(_DATE_PATTERN), iso_date.try_cast(DATE))
    return F.when(text.rlike(_NUMBER_PATTERNS[data_type]), text.try_cast(data_type))


def infer_type_index(text: Column) -> Column:
    """Return the index in `INFERRED_TYPES` of the narrowest type a string parses as, or null for null input."""
    return F.coalesce(
        *(
            F.when(parse_value(text, data_type).isNotNull(), i)
            for i, data_type in enumerate(INFERRED_TYPES)
        )
    )
