"""Test column expressions against Python's built-in arithmetic and parsers."""

import csv
import io
import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from modelwatch.functions import csv_text, maps, periods, pvalues, values
from tests.building import INF, NAN, make_df


def evaluate(spark, schema, inputs, expression):
    df = make_df(
        spark, schema, [item if isinstance(item, tuple) else (item,) for item in inputs]
    )
    return [row[0] for row in df.select(expression).collect()]


def test_as_number_parses_only_decimal_and_scientific_notation(spark):
    valid_cases = {
        " 0.8": 0.8,
        "7.1e-01": 0.71,
        "-.5": -0.5,
        "+3. ": 3.0,
        "1E3": 1000.0,
    }
    invalid_inputs = [
        "0,81",
        "78%",
        "nan",
        "inf",
        "1d",
        "0x1p3",
        "",
        " ",
        "1\n",
        "\t1",
        "1e",
        ".",
        "١",
        None,
    ]
    parsed = evaluate(
        spark,
        "text string",
        [*valid_cases, *invalid_inputs],
        values.as_number(col("text")),
    )
    assert parsed == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_parse_integer_accepts_only_in_range_integers(spark):
    inputs = [" +7 ", "-2147483648", "2147483648", "1.0", "1e2", ""]
    parsed = evaluate(
        spark, "text string", inputs, values.parse_integer(col("text"), "int")
    )
    assert parsed == [7, -2147483648, None, None, None, None]


def test_infinities_are_neither_finite_nor_missing(spark):
    rows = [(1.0, -0.0), (None, 1.0), (NAN, None), (INF, 1.0), (1.0, -INF)]
    schema = "a double, `b c` double"
    assert evaluate(spark, schema, rows, values.all_finite(["a", "b c"])) == [
        True,
        *[False] * 4,
    ]
    assert evaluate(spark, schema, rows, values.missing_cells(["a", "b c"])) == [
        0,
        1,
        2,
        0,
        0,
    ]


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('ab," é', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(300)
    ]
    records.append(["1", 'a long, "quoted" note ' * 5000, ""])
    lines = []
    for index, fields in enumerate(records):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="", quoting=index % 2).writerow(fields)
        lines.append(buffer.getvalue())
    assert (
        evaluate(spark, "line string", lines, csv_text.split_fields(col("line")))
        == records
    )


def test_split_fields_preserves_unmatched_quotes(spark):
    fields = evaluate(
        spark, "line string", ['a"b,"c,d'], csv_text.split_fields(col("line"))
    )
    assert fields == [['a"b', '"c', "d"]]


def test_periods_ignore_the_session_time_zone(spark):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30)
    sunday_night = datetime(2025, 3, 9, 23, 59, 59)
    timestamps = [dst_gap_timestamp, sunday_night, datetime(2025, 3, 10, 6), None]
    weeks = evaluate(spark, "t timestamp_ntz", timestamps, periods.week_start("t"))
    assert weeks == [date(2025, 3, 3), date(2025, 3, 3), date(2025, 3, 10), None]
    windows = evaluate(
        spark, "t timestamp_ntz", timestamps, periods.window_start("t", 6)
    )
    assert windows == [
        datetime(2025, 3, 9),
        datetime(2025, 3, 9, 18),
        timestamps[2],
        None,
    ]
    with pytest.raises(ValueError, match="divide a day"):
        periods.window_start("t", 5)


def test_merge_maps_skips_null_values_and_null_maps(spark):
    rows = [
        ({"a": "1", "b": "2"}, {"a": "3", "b": None, "c": None}),
        (None, {"a": "1"}),
        (None, None),
    ]
    schema = "base map<string,string>, changes map<string,string>"
    merged = evaluate(spark, schema, rows, maps.merge_maps(col("base"), col("changes")))
    assert merged == [{"a": "3", "b": "2"}, {"a": "1"}, {}]


def test_chi_square_p_value_matches_closed_forms(spark):
    closed_forms = {
        1: lambda x: math.erfc(math.sqrt(x / 2)),
        2: lambda x: math.exp(-x / 2),
        3: lambda x: math.erfc(math.sqrt(x / 2))
        + math.sqrt(2 * x / math.pi) * math.exp(-x / 2),
        4: lambda x: (1 + x / 2) * math.exp(-x / 2),
    }
    cases = [
        (x, k)
        for x in (0.0, 1e-12, 0.5, 3.84, 28.0, 72.0, 90.0, 1e15)
        for k in closed_forms
    ]
    actual = evaluate(
        spark, "x double, k int", cases, pvalues.chi_square_p_value(col("x"), col("k"))
    )
    assert actual == pytest.approx([closed_forms[k](x) for x, k in cases], abs=1e-12)


def test_ks_p_value_matches_published_values(spark):
    p_value_expr = pvalues.ks_p_value(col("gap"), lit(200), lit(200))
    actual = evaluate(spark, "gap double", [0.0, 0.019, 0.1, 0.1358, 1.0], p_value_expr)
    assert actual == pytest.approx([1, 1, 0.27, 0.05, 0], abs=1e-4)
