"""Tests comparing column expressions with pure Python equivalents."""

import datetime as dt
import re
from functools import partial

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from reeltally.functions import fields, formatting, tags, times, titles
from reeltally.sources.text import decoded
from tests.support import table

# Each example is a whole column of values, so a few examples give enough coverage.
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def column_strategy(elements):
    return st.lists(elements, min_size=50, max_size=100)


def evaluate(spark, data_type, values, column_fn):
    df = table(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


@few_examples
@given(lines=column_strategy(st.text(":a \t", max_size=8)))
@example(lines=["1::::a:b::", "1:::A::", ""])
def test_field_splitting_and_tokenization(spark, lines):
    assert evaluate(spark, "string", lines, fields.split_fields) == [
        s.split("::") for s in lines
    ]
    tokens = [[token for token in line.split(":") if token] for line in lines]
    assert evaluate(spark, "string", lines, fields.tokens) == tokens
    assert evaluate(spark, "string", lines, fields.first_token) == [
        "".join(t[:1]) for t in tokens
    ]


def test_separators_are_matched_literally(spark):
    assert evaluate(
        spark, "string", ["a.*b.c"], lambda c: fields.split_fields(c, ".*")
    ) == [["a", "b.c"]]
    assert evaluate(
        spark, "string", ["a]^b-\\c&&d"], lambda c: fields.tokens(c, "]^-\\&&")
    ) == [["a", "b", "c", "d"]]


@few_examples
@given(texts=column_strategy(st.text("019+-. e\n", max_size=5)))
@example(texts=["9" * 18, "9" * 19, "1\N{NEXT LINE}", "٣", "NaN", "1d", "007", "-0.50"])
def test_number_parsing_is_strict(spark, texts):
    for data_type, convert in (("int", int), ("bigint", int), ("double", float)):
        pattern = fields.NUMBER_PATTERNS[data_type]
        expected = [
            convert(text) if re.fullmatch(pattern, text) else None for text in texts
        ]
        parse = partial(fields.parse_number, data_type=data_type)
        assert evaluate(spark, "string", texts, parse) == expected


@few_examples
@given(texts=column_strategy(st.text("|aB \n", max_size=7)))
def test_tag_parsing(spark, texts):
    tag_lists = [
        text.rstrip("|").split("|") if text.rstrip("|") else [] for text in texts
    ]
    assert evaluate(spark, "string", [*texts, None], tags.tag_list) == [*tag_lists, []]
    distinct_tags = [
        list(dict.fromkeys(filter(None, tag_list))) for tag_list in tag_lists
    ]
    assert evaluate(spark, "string", [*texts, None], tags.tag_set) == [
        *distinct_tags,
        [],
    ]


def test_fixed_decimals_rounds_exact_binary_value(spark):
    values = [
        total / count for total in range(-50, 1200) for count in (3, 8, 40, 200, 1000)
    ]
    values += [
        4.625,
        4.475,
        4.525,
        1234567.895,
        1e15 + 0.125,
        -1e15 - 1.875,
        1e10 - 0.001,
    ]
    values += [
        sign * base**power
        for sign in (1, -1)
        for base in (2.0, 10.0)
        for power in range(308)
    ]
    expected = [f"{value:.2f}" for value in values]
    assert evaluate(spark, "double", values, formatting.fixed_decimals) == expected


@few_examples
@given(
    data=column_strategy(
        st.lists(st.sampled_from(b"A\x80\x90\xa0\xbf\xc0\xc2\xe0\xed\xf0\xf4"))
    )
)
def test_malformed_utf8_is_replaced_per_unicode_standard(spark, data):
    data = [bytes(values) for values in data]
    expected = [value.decode("utf-8", "replace") for value in data]
    assert (
        evaluate(spark, "binary", data, lambda value: decoded(value, "UTF-8"))
        == expected
    )


def test_utc_date_converts_only_valid_timestamps(spark):
    timestamps = [1, 86_399, 86_400, 2**32 - 1, 2**32, 0, -1, 2**63 - 1, None]
    expected = (
        [dt.date(1970, 1, 1)] * 2
        + [dt.date(1970, 1, 2), dt.date(2106, 2, 7)]
        + [None] * 5
    )
    assert evaluate(spark, "bigint", timestamps, times.utc_date) == expected


def test_release_year_extraction_and_title_normalization(spark):
    raw_titles = [
        " Road,  THE (1972) ",
        "É (1990) II",
        "X (1991-1994)",
        "A (1)(2001)\n",
        None,
    ]
    assert (
        evaluate(spark, "string", raw_titles, titles.release_year)
        == [1972] + [None] * 4
    )
    assert evaluate(spark, "string", raw_titles[:2], titles.normalized_title) == [
        "the road (1972)",
        "É (1990) ii",
    ]
