"""Validation rules for archive contents and CSV structure."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtempo.plans.conformance.findings import (
    DOWNLOAD_ID,
    check,
    union_findings,
    error,
    warning,
)
from railtempo.plans.conformance.opened import Timetables, split_lines
from railtempo.plans.conformance.specification import (
    FILE_SPECS,
    REQUIRED_FILES,
    ZONES_FILE,
)
from railtempo.sources.archives import has_table
from railtempo.sources.members import column_names

_CSV_VALUE_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_CSV_LINE_PATTERN = rf"^{_CSV_VALUE_PATTERN}(?:,{_CSV_VALUE_PATTERN})*+\z"


def _spec_columns(attribute: str) -> Column:
    """Return the column names in the given `FileSpec` attribute for each row's table."""
    encoded_columns = ";".join(
        f"{table}:{' '.join(getattr(spec, attribute))}"
        for table, spec in FILE_SPECS.items()
    )
    names = F.str_to_map(F.lit(encoded_columns), F.lit(";"), F.lit(":"))[
        F.col("table_name")
    ]
    return F.array_remove(F.split(names, " "), "")


def check_files(timetables: Timetables) -> DataFrame:
    """Check for unreadable archives and missing, unknown or misplaced files."""
    archives = timetables.downloads
    alternatives = {
        "stops": ZONES_FILE,
        "calendar": "calendar_dates",
        **{name: name for name in REQUIRED_FILES},
    }
    missing_files = F.array(
        *(
            F.when(~has_table(name) & ~has_table(alternative), name)
            for name, alternative in alternatives.items()
        )
    )
    members = archives.select(DOWNLOAD_ID, F.inline("members"))
    return union_findings(
        check(
            archives,
            "archive",
            error("unreadable_archive", "problem IS NOT NULL"),
            example="problem",
        ),
        check(
            archives.select(DOWNLOAD_ID, F.explode(missing_files).alias("lacking")),
            F.col("lacking"),
            error("missing_required_file", "lacking IS NOT NULL"),
        ),
        check(
            archives.filter(~has_table("feed_info")),
            "feed_info",
            warning("missing_recommended_file", "true"),
        ),
        check(
            members.withColumn(
                "is_standard", F.col("table_name").isin(*FILE_SPECS, ZONES_FILE)
            ),
            "archive",
            warning("unknown_file", "NOT is_standard"),
            error("file_in_subfolder", "is_standard AND contains(member, '/')"),
            example="member",
        ),
    )


def check_headers(timetables: Timetables) -> DataFrame:
    """Check for missing, duplicate or unknown columns, and for empty files."""
    table = F.col("table_name")
    files = timetables.pieces.groupBy(DOWNLOAD_ID, "table_name", "header").agg(
        F.max("part").alias("last_part")
    )
    headers = timetables.pieces.filter("part = 0 AND header IS NOT NULL").select(
        DOWNLOAD_ID,
        "table_name",
        column_names().alias("names"),
        _spec_columns("required").alias("required"),
        _spec_columns("columns").alias("standard"),
    )
    return union_findings(
        check(
            files.withColumn("is_required", table.isin(*REQUIRED_FILES)),
            table,
            error("missing_header", "header IS NULL"),
            error(
                "empty_table", "header IS NOT NULL AND last_part = 0 AND is_required"
            ),
            warning(
                "empty_table",
                "header IS NOT NULL AND last_part = 0 AND NOT is_required",
            ),
        ),
        check(
            headers.withColumn("name", F.explode(F.array_union("names", "required"))),
            F.concat_ws(".", table, "name"),
            error("missing_required_column", "NOT array_contains(names, name)"),
            error(
                "repeated_column", "size(names) - size(array_remove(names, name)) > 1"
            ),
            error("column_without_name", "name = ''"),
            warning(
                "unknown_column", "name != '' AND NOT array_contains(standard, name)"
            ),
        ),
    )


def check_lines(timetables: Timetables) -> DataFrame:
    """Check for malformed CSV lines and invalid UTF-8."""
    lines = split_lines(timetables.pieces, width=F.size("names"))
    line = F.col("line")
    return union_findings(
        check(
            timetables.pieces,
            F.col("table_name"),
            error("invalid_encoding", "NOT is_valid_utf8(string(content))"),
        ),
        check(
            lines.withColumn(
                "badly_quoted", line.contains('"') & ~line.rlike(_CSV_LINE_PATTERN)
            ),
            F.col("table_name"),
            error("wrong_number_of_values", "size(values) != width"),
            error("stray_quote", "badly_quoted"),
            example="line",
        ),
    )


def check_composite_keys(timetables: Timetables) -> DataFrame:
    """Check for duplicate composite keys. Duplicates in `stop_times` are reported by its ordering check instead."""
    tables = [
        table
        for table, spec in FILE_SPECS.items()
        if len(spec.key) > 1 and table != "stop_times"
    ]
    key_indices = F.transform(
        _spec_columns("key"),
        lambda name: (F.array_position("names", name) - 1).cast("int"),
    )
    key = F.transform(
        "places", lambda index: F.coalesce(F.get("values", index), F.lit(""))
    )
    key_counts = (
        split_lines(
            timetables.pieces.filter(F.col("table_name").isin(tables)),
            places=key_indices,
        )
        .groupBy(DOWNLOAD_ID, "table_name", key.alias("key"))
        .agg(F.count("*").alias("copies"))
    )
    duplicate_key_rule = error("repeated_key", "copies > 1")
    return check(
        key_counts,
        F.col("table_name"),
        duplicate_key_rule,
        example="array_join(key, ',')",
        weight="copies",
    )
