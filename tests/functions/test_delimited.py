from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, IntegerType, LongType

from sluice.functions.delimited import parse_field, split_fields
from sluice.sources.rows import from_rows
from tests.by_hand import parse_csv_fields, cast_text_value

TEXTS = [
    *(
        "0",
        "-0",
        "007",
        "-12",
        "+1",
        " 1",
        "1 ",
        "1\n",
        "1.",
        ".5",
        "1.50",
        "-0.25",
        "1e3",
        "1d",
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        "9223372036854775808",
        "9" * 400,
        "١٢",
    ),
    *(
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024-02-29T00:00:00",
        "0000-01-01",
        "1500-01-01",
    ),
    *("true", "false", "True", "t", "NaN", "Infinity", "-", None),
]


def _evaluate(spark, texts, column_fn):
    df = from_rows(spark, ((text,) for text in texts), "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


@pytest.mark.parametrize("separator", [",", "\t", "|", "^"])
def test_split_fields_matches_reference_for_all_short_lines(spark, separator):
    alphabet = [separator, '"', "𠮷", " "]
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product(alphabet, repeat=length)
    ]
    actual = _evaluate(spark, lines, lambda line: split_fields(line, separator))
    assert actual == {line: parse_csv_fields(line, separator) for line in lines}


def test_split_fields_handles_long_fields_and_many_columns(spark):
    lines = ['1,"' + 'a""\\' * 100_000 + '"', ",".join(['"a"'] * 50_000)]
    assert _evaluate(spark, lines, split_fields) == {
        line: parse_csv_fields(line) for line in lines
    }


@pytest.mark.parametrize(
    "data_type",
    [IntegerType(), LongType(), DoubleType(), DateType(), BooleanType()],
    ids=str,
)
def test_parse_field_accepts_only_strictly_formatted_values(spark, data_type):
    actual = _evaluate(spark, TEXTS, lambda text: parse_field(text, data_type))
    assert actual == {text: cast_text_value(text, data_type) for text in TEXTS}


@pytest.mark.parametrize("separator", ["", ",,", '"'])
def test_split_fields_rejects_invalid_separators(spark, separator):
    with pytest.raises(ValueError, match="separator"):
        split_fields(F.lit("a"), separator)
