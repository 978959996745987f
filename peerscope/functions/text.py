"""String column helpers. Whitespace always means space, tab, CR and LF."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    get,
    ifnull,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    rlike,
    substr,
    substring,
    upper,
    when,
)

WHITE_SPACE = " \t\r\n"
INTEGER = r"-?[0-9]+"
PLAIN_DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"
UNKNOWN = "unknown"


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Return whether the string is null, empty or whitespace-only. The result is never null."""
    return fill_null(trim_whitespace(text), "") == ""


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def fill_null(value: Column | str, default: str | int | bool) -> Column:
    """Replace null with a literal default."""
    return ifnull(value, lit(default))


def capitalize(text: Column) -> Column:
    """Upper-case the first character and lower-case all others."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def full_match(text: Column | str, pattern: str) -> Column:
    """Return whether the entire string matches ``pattern``. Unlike ``$``, this doesn't allow a trailing newline."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def extract_first_group(text: Column | str, pattern: str) -> Column:
    """Return capture group 1 of the first match, or null (rather than '') if there is no match."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast a string that fully matches ``pattern``. Return null if it doesn't match or the cast fails."""
    return when(full_match(text, pattern), text.try_cast(data_type))
