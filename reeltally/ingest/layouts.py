"""Record layouts and per-line validation for user, movie and rating files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, size, struct, when

from reeltally.functions.fields import parse_number, split_fields, tokens
from reeltally.operators.filters import filter_nonblank
from reeltally.operators.reshape import with_computed
from reeltally.sources.scratch import materialize

OK = "ok"
SHORT = "short"
BAD_NUMBER = "bad_number"

_REJECTED_COLUMNS = ("line_no", "file_path", "line", "status")

# (aggregates of the valid lines, invalid lines)
AggregationResult = tuple[DataFrame, DataFrame]


@dataclass(frozen=True)
class Field:
    """One field of a record layout.

    With ``may_be_empty``, an empty numeric field is valid and parses as null. An ``optional`` field
    may be missing or malformed without invalidating its line. An unnamed field must be present but
    is not parsed.
    """

    name: str | None = None
    data_type: str = "string"
    may_be_empty: bool = False
    optional: bool = False

    def value(self, text: Column) -> Column:
        """Parse ``text`` as the field's data type, returning null if it is missing or malformed."""
        return (
            text if self.data_type == "string" else parse_number(text, self.data_type)
        )


@dataclass(frozen=True)
class Layout:
    """Schema for the leading fields of a line. Extra fields are ignored and values are not trimmed.

    Fields are delimited by ``::`` or, if ``tokenized``, by any run of colons.
    """

    fields: tuple[Field, ...]
    tokenized: bool = False

    @property
    def names(self) -> list[str]:
        """The layout's output column names."""
        return [field.name for field in self.fields if field.name]

    def validate(self, lines: DataFrame) -> DataFrame:
        """Return the non-empty lines with a ``status`` and, if it is ``ok``, their parsed values."""
        raw_fields = tokens("line") if self.tokenized else split_fields("line")
        named_fields = [
            (field, get("_texts", i))
            for i, field in enumerate(self.fields)
            if field.name
        ]
        split_df = with_computed(filter_nonblank(lines), _texts=raw_fields)
        parsed_df = with_computed(
            split_df, **{field.name: field.value(text) for field, text in named_fields}
        )

        field_checks = (
            col(field.name).isNotNull() | (lit(field.may_be_empty) & (text == ""))
            for field, text in named_fields
            if not field.optional
        )
        status = (
            when(
                size("_texts") < sum(not field.optional for field in self.fields), SHORT
            )
            .when(reduce(and_, field_checks), OK)
            .otherwise(BAD_NUMBER)
        )
        values = (
            when(col("status") == OK, col(name)).alias(name) for name in self.names
        )
        return parsed_df.withColumn("status", status).select(
            *lines.columns, "status", *values
        )


USER_LAYOUT = Layout(
    (
        Field("user_id", "bigint"),
        Field("gender"),
        Field("age", "int", may_be_empty=True),
        Field("occupation", "int", may_be_empty=True),
        Field("zip"),
    )
)
MOVIE_LAYOUT = Layout((Field("movie_id", "bigint"), Field("title"), Field("genres")))
RATING_LAYOUT = Layout(
    (
        Field("user_id", "bigint"),
        Field("movie_id", "bigint"),
        Field("rating", "double"),
        Field("ts", "bigint", optional=True),
    )
)


def split_valid_invalid(
    checked: DataFrame, keep_order: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed values of valid lines, and the location, text and status of invalid lines.

    The input is read and parsed once for both outputs. Valid rows retain ``line_no`` only if
    ``keep_order`` is set.
    """
    is_invalid = col("status") != OK
    source_cols = (
        ["file_path", "line"] if keep_order else ["line_no", "file_path", "line"]
    )
    pruned_df = checked.withColumns(
        {name: when(is_invalid, col(name)) for name in source_cols}
    )
    parsed_df = materialize(pruned_df, "parsed")
    return parsed_df.filter(~is_invalid).drop(*source_cols, "status"), parsed_df.filter(
        is_invalid
    ).select(*_REJECTED_COLUMNS)


def tally(checked: DataFrame, keys: Sequence[str], *sums: Column) -> AggregationResult:
    """Like :func:`split_valid_invalid`, but aggregate the valid lines by key during parsing.

    Only those aggregates and the invalid lines are shuffled and materialized.
    """
    return split_aggregates(materialize_aggregates(checked, keys, *sums))


def materialize_aggregates(
    checked: DataFrame, keys: Sequence[str], *sums: Column
) -> DataFrame:
    """Materialize the aggregated groups for :func:`tally`. Each invalid line forms its own group."""
    rejected = when(col("status") != OK, struct(*_REJECTED_COLUMNS)).alias("rejected")
    return materialize(checked.groupBy(*keys, rejected).agg(*sums), "tallies")


def split_aggregates(groups: DataFrame) -> AggregationResult:
    """Split ``groups`` into the aggregates of valid lines and the invalid lines."""
    is_valid = col("rejected").isNull()
    return groups.filter(is_valid).drop("rejected"), groups.filter(~is_valid).select(
        "rejected.*"
    )


def parse_users_lenient(lines: DataFrame) -> DataFrame:
    """Parse user lines, treating any run of colons as one delimiter, and return the valid rows.

    This recovers lines written with ``:`` or ``:::``, but an empty field shifts later fields
    left. ``differs`` flags lines whose five raw fields differ from the strict parse, so that they
    can be reviewed.
    """
    layout = Layout(USER_LAYOUT.fields, tokenized=True)
    n_fields = len(layout.fields)
    differs = F.slice(tokens("line"), 1, n_fields) != F.slice(
        split_fields("line"), 1, n_fields
    )
    valid_df = layout.validate(lines).filter(col("status") == OK)
    return valid_df.select("line_no", *layout.names, differs.alias("differs"))
