"""String expressions for parsing and normalizing names and IDs."""

import string

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

TERMINAL_SEPARATOR = " - "


def terminal(route_long_name: Column | str, part_number: int) -> Column:
    """Extract a part (1-based) of a route name like `A - B`. Return "" if out of range, or null for a null name."""
    return F.split_part(route_long_name, F.lit(TERMINAL_SEPARATOR), F.lit(part_number))


def loose_id(identifier: Column | str) -> Column:
    """Normalize an ID by trimming spaces and lowercasing ASCII letters, since feeds are inconsistent in both."""
    return F.translate(
        F.trim(identifier), string.ascii_uppercase, string.ascii_lowercase
    )


def _normalize_nfd(names: pd.Series) -> pd.Series:
    return names.astype("string").str.normalize("NFD")


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and strip accents and punctuation so that spelling variants compare equal.

    Only Unicode decomposition runs in a pandas UDF, because Spark has no built-in for it.
    """
    unaccented = F.regexp_replace(
        F.pandas_udf(_normalize_nfd, StringType())(name), r"\p{M}+", ""
    )
    return F.trim(F.regexp_replace(F.lower(unaccented), r"[^\p{L}\p{Nd}]+", " "))
