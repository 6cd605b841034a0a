"""Text column expressions, and a helper for passing input columns through an operator."""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class AliasedTable:
    """A DataFrame with its columns aliased to avoid name collisions with intermediate columns."""

    def __init__(self, table: DataFrame, prefix: str = "given"):
        self._names = {f"_{prefix}_{i}": name for i, name in enumerate(table.columns)}
        self._neutral = {
            name.lower(): alias for alias, name in reversed(self._names.items())
        }
        self.rows = table.toDF(*self._names)

    def __contains__(self, name: str) -> bool:
        return name.lower() in self._neutral

    def __getitem__(self, name: str) -> Column:
        return F.col(self._neutral[name.lower()])

    def showing(self, *names: str) -> DataFrame:
        """Return the aliased DataFrame with these columns added under their original names."""
        return self.rows.withColumns({name: self[name] for name in names})

    def restored(self, rows: DataFrame, **results: Column) -> DataFrame:
        """Restore the original columns and append ``results``, replacing any of the same name."""
        columns = [
            (
                results.pop(name.lower()).alias(name.lower())
                if name.lower() in results
                else F.col(alias).alias(name)
            )
            for alias, name in self._names.items()
        ]
        return rows.select(
            *columns, *(value.alias(name) for name, value in results.items())
        )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    The optimiser may inline a named column into a lambda, re-evaluating it for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_as_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def _normalize_whitespace(text: Column, fast_path: Column) -> Column:
    # Searching for or splitting on a single character is much cheaper than regex matching.
    has_rare_space = reduce(
        operator.or_, (text.contains(space) for space in "\t\v\f\r")
    )
    return F.when(
        has_rare_space, F.regexp_replace(text, r"[\x09-\x0D]", " ")
    ).otherwise(fast_path)


def split_into_words(text: Column) -> Column:
    """Split the text on ASCII whitespace, dropping empty tokens."""
    normalized = _normalize_whitespace(text, F.replace(text, F.lit("\n"), F.lit(" ")))
    return F.array_remove(F.split(normalized, " "), "")


def _lowercase_and_split(line: Column) -> Column:
    return F.split(F.lower(_normalize_whitespace(line, line)), " ")


def tokenize_line(line: Column) -> Column:
    """Split a line into lowercase words. The input must not contain newlines."""
    return F.array_remove(_lowercase_and_split(line), "")


def hash_line_words(line: Column) -> Column:
    """Return a 64-bit hash of each word that ``tokenize_line`` produces."""
    hashes = F.transform(_lowercase_and_split(line), lambda token: F.xxhash64(token))
    return F.array_remove(hashes, F.xxhash64(F.lit("")))


def split_into_lines(text: Column) -> Column:
    """Split the text on newlines. An empty string yields one empty line."""
    return F.split(text, "\n")


def has_word(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return text.rlike(r"[^\x20\x09-\x0D]")


def count_matching_chars(char_class: str, text: Column) -> Column:
    """Count the characters in the text that match a regex character class."""
    return F.length(text) - F.length(F.regexp_replace(text, f"{char_class}+", ""))


def remove_lines(text: Column, line_indices: Column) -> Column:
    """Remove the lines at the zero-based ``line_indices``. If that is null, keep the text as is."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_indices
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return F.when(line_indices.isNull(), text).otherwise(
        let(split_into_lines(text), join_remaining_lines)
    )


def hash_to_unit_interval(digest: Column) -> Column:
    """Map a 64-bit hash to a uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(digest, 12) + 0.5) / float(1 << 52)
