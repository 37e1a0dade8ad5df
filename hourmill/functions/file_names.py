"""Naming conventions and name validation for hourly and staged files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourmill.functions.text import all_matching_labels, first_matching_label
from hourmill.functions.times import utc_date, utc_hour_of_day

# Bucket suffixes, path prefixes and file extensions for the landing and staging zones.
LANDING_BUCKET_SUFFIX = "-landing"
STAGING_BUCKET_SUFFIX = "-staging"
ARCHIVE_PREFIX = "event-archive/"
RAW_PREFIX = "event-archive/raw/"
RAW_SUFFIX = ".json.gz"
STAGED_PREFIX = "processed/"
STAGED_SUFFIX = ".ndjson.gz"

# Hourly files are named YYYY-MM-DD-H.json.gz. Valid ranges are 2011-2100 for the year, 1-12 for
# the month, 1-31 for the day and 0-23 for the hour.
_HOURLY_FILE_PATTERN = r"\A\d{4}-\d{2}-\d{2}-\d{1,2}\.json\.gz\z"
_DATE_PART_PATTERNS = {
    "year": r"(?:201[1-9]|20[2-9]\d|2100)",
    "month": r"(?:0[1-9]|1[0-2])",
    "day": r"(?:0[1-9]|[12]\d|3[01])",
    "hour": r"(?:[01]?\d|2[0-3])",
}


def hourly_file_name(hour: Column | str) -> Column:
    """Return the file name for a UTC hour. The hour is not zero-padded."""
    return F.concat(
        F.concat_ws("-", utc_date(hour), utc_hour_of_day(hour)), F.lit(RAW_SUFFIX)
    )


def hourly_file_sort_key(name: Column | str) -> Column:
    """Return a sort key for hourly file names, zero-padding the hour so 9 sorts before 10."""
    return F.regexp_replace(name, r"-(?=\d\.json\.gz\z)", "-0")


def file_name_errors(name: Column) -> Column:
    """Return the validation errors for an hourly file name, or an empty array if it is valid.

    A malformed name gets a single error. A well-formed name gets one error per out-of-range date
    part; the day is not validated against the month.
    """
    extension_checks = {
        "not_gz": ~name.endswith(".gz"),
        "not_json_gz": ~name.endswith(RAW_SUFFIX),
    }
    format_error = first_matching_label(extension_checks, otherwise="bad_format")
    range_errors = all_matching_labels(
        {
            f"bad_{date_part}": ~name.rlike(rf"\A(?:\d+-){{{index}}}{pattern}\D")
            for index, (date_part, pattern) in enumerate(_DATE_PART_PATTERNS.items())
        }
    )
    return F.when(name.rlike(_HOURLY_FILE_PATTERN), range_errors).otherwise(
        F.array(format_error)
    )


def is_hourly_name(name: Column) -> Column:
    """Return whether a name has no :func:`file_name_errors`. Cheap enough to evaluate per row."""
    return name.rlike(rf"\A{'-'.join(_DATE_PART_PATTERNS.values())}\.json\.gz\z")


def staged_name_error(name: Column) -> Column:
    """Return the reason the loader skips an object with this name, or null if the name is valid."""
    return first_matching_label(
        {
            "invalid_extension": name.isNull() | ~name.endswith(STAGED_SUFFIX),
            "invalid_prefix": ~name.startswith(STAGED_PREFIX),
        }
    )


def base_name(object_name: Column | str) -> Column:
    """Return the part of an object name after the last slash."""
    return F.substring_index(object_name, "/", -1)


def strip_prefix_and_suffix(name: Column, prefix: str, suffix: str) -> Column:
    """Strip the prefix and suffix from a name, or return null if either is missing."""
    length = F.length(name) - len(prefix + suffix)
    has_both = name.startswith(prefix) & name.endswith(suffix) & (length >= 0)
    return F.when(has_both, F.substr(name, F.lit(len(prefix) + 1), length))


def build_staged_name(file_name: Column, chunk_number: Column | int = 1) -> Column:
    """Build the staged object name for a chunk of an hourly file. Chunk numbers are 1-based."""
    stem = strip_prefix_and_suffix(file_name, "", RAW_SUFFIX)
    suffix = F.format_string(f"-chunk-%03d{STAGED_SUFFIX}", F.lit(chunk_number))
    return F.concat(F.lit(STAGED_PREFIX), stem, suffix)


def source_name(object_name: Column) -> Column:
    """Return a staged object's hourly source file name; the inverse of :func:`build_staged_name`."""
    stem = strip_prefix_and_suffix(object_name, STAGED_PREFIX, STAGED_SUFFIX)
    return F.concat(F.regexp_replace(stem, r"-chunk-\d+\z", ""), F.lit(RAW_SUFFIX))
