"""String matching and normalization expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from payloom.functions.columns import as_column

# Company suffixes that payers may omit.
LEGAL_SUFFIXES = ("ltd", "inc")


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches the regex; a trailing newline is not ignored."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def strip_zeros(text: Column | str) -> Column:
    """Strip leading zeros only. An all-zero value becomes an empty string."""
    return F.ltrim(text, F.lit("0"))


def normalize_name(name: Column | str) -> Column:
    """Lowercase and trim a name, and collapse repeated spaces."""
    return F.regexp_replace(F.trim(F.lower(name)), " {2,}", " ")


def sorted_words(name: Column | str) -> Column:
    """Normalize a name to its sorted lowercase words, excluding legal suffixes."""
    words = F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{M}0-9]+"), 0)
    for suffix in LEGAL_SUFFIXES:
        words = F.array_remove(words, suffix)
    return F.array_join(F.sort_array(words), " ")


def contact(value: Column | str) -> Column:
    """Normalize a contact to a lowercase email address or the last ten digits of a phone number.

    Return null for short numbers and the all-zero placeholder, which do not identify anyone.
    """
    value = as_column(value)
    phone = F.right(F.regexp_replace(value, "[^0-9]+", ""), F.lit(10))
    is_phone = (F.length(phone) == 10) & (phone != "0" * 10)
    return F.when(value.contains("@"), F.lower(F.trim(value))).when(is_phone, phone)
