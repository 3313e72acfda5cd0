"""Unit tests for column expressions. The malformed inputs are synthetic test data."""

import csv
import io
import json
import random
import sys
import unicodedata

from pyspark.sql.functions import col, transform

from forecourt.functions import dates, delimited, documents, numbers, paths, text
from tests.support import day, make_df, parse_utc


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = make_df(spark, f"place int, given {data_type}", enumerate(inputs))
    table = df.select("place", column_fn(col("given"))).toArrow().sort_by("place")
    return table.column(1).to_pylist()


def assert_maps(spark, column_fn, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, column_fn, expected, data_type))) == expected
    )


def test_to_number_accepts_only_finite_decimals(spark):
    valid = {"12": 12, " -1.5 ": -1.5, "+.5": 0.5, "5.": 5, "1E3": 1000, "007": 7}
    invalid = [
        "",
        ".",
        "-",
        "NaN",
        "Infinity",
        "1e999",
        "12d",
        "1f",
        "0x10",
        "1,234",
        "1 2",
        "1\n",
        "١٢",
        None,
    ]
    assert_maps(spark, numbers.to_number, valid | dict.fromkeys(invalid))


def test_to_whole_number_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    expected = {
        2.5: 3,
        -2.5: -3,
        0.49999999999999994: 0,
        2147483647.4: 2147483647,
        2147483647.5: None,
    }
    assert_maps(spark, numbers.to_whole_number, expected, "double")


def test_to_iso_date_requires_valid_date_in_strict_format(spark):
    invalid = [
        "2023-02-29",
        "2024-13-01",
        "2024-1-1",
        "2024-01-01 ",
        "0000-01-01",
        "2024",
        "",
        None,
    ]
    assert_maps(
        spark,
        dates.to_iso_date,
        {"2024-02-29": day("2024-02-29")} | dict.fromkeys(invalid),
    )


def test_parses_month_labels(spark):
    valid = {
        "janv-20": day("2020-01-01"),
        "NOV-24": day("2024-11-01"),
        "Dec -25": day("2025-12-01"),
        "mars-69": day("1969-03-01"),
        "juil-68": day("2068-07-01"),
    }
    invalid = [
        "JANV-20",
        "août-24",
        "mai-24",
        "Jan20",
        "Jan-2020",
        " Jan-20",
        "Total",
        "",
    ]
    assert_maps(spark, dates.label_month, valid | dict.fromkeys(invalid))


def test_full_mapping_parses_all_french_months(spark):
    labels = [
        f"{name}-24"
        for name in "janv févr mars avr mai juin juil août sept oct nov déc".split()
    ]
    months = evaluate(
        spark, lambda label: dates.label_month(label, dates.ALL_FRENCH_MONTHS), labels
    )
    assert [month_start.month for month_start in months] == list(range(1, 13))


def test_utc_day_truncates_timestamp_to_utc_date(spark):
    expected = {
        parse_utc("2025-01-05T23:59:59.999999"): day("2025-01-05"),
        parse_utc("1969-12-31T23:59:59.5"): day("1969-12-31"),
    }
    assert_maps(spark, dates.utc_day, expected, "timestamp")


def test_month_arithmetic_crosses_year_boundary(spark):
    expected = {
        day("2024-12-31"): day("2025-01-01"),
        day("2024-01-15"): day("2024-02-01"),
    }
    assert_maps(
        spark,
        lambda date_col: dates.month_start(dates.month_index(date_col) + 1),
        expected,
        "date",
    )


def test_text_functions_handle_unicode_whitespace(spark):
    separators = {
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code))[0] == "Z"
    }
    assert set(text.WHITE_SPACE) == separators | set("\t\n\v\f\r\x85")
    assert evaluate(
        spark, text.strip, [f"{text.WHITE_SPACE}a b{text.WHITE_SPACE}"]
    ) == ["a b"]
    assert evaluate(spark, text.fold_name, ["-Žur \xa0-NIK\t"]) == ["žur nik"]


def test_extracts_path_components(spark):
    assert_maps(spark, paths.folder, {"a/b/c.csv": "a/b", "c.csv": "", "a\n/c": "a\n"})
    assert_maps(spark, paths.file_name, {"a/b/c.csv": "c.csv", "c.csv": "c.csv"})
    expected_years = {
        "year=1/year=2/a": "1",
        "x/year=2/a": "2",
        "fiscal_year=1/a": "",
        "year=1.json": "",
    }
    assert_maps(
        spark, lambda path: paths.extract_partition_value(path, "year"), expected_years
    )


def test_csv_parsing_round_trips_csv_writer_output(spark):
    rng = random.Random(3)
    rows = [
        [
            "".join(rng.choices('a,"é \\', k=rng.randrange(5)))
            for _ in range(rng.randint(2, 6))
        ]
        for _ in range(300)
    ]
    rows.append(['"' * 20_000, "x," * 50_000])
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["Make", "a,b"], *rows])

    def parse_csv_rows(csv_col):
        lines = delimited.data_lines(csv_col)
        return transform(
            lines,
            lambda line: transform(delimited.split_raw_cells(line), delimited.unquote),
        )

    assert evaluate(spark, parse_csv_rows, [buffer.getvalue()]) == [rows]
    csv_with_bom = delimited.BYTE_ORDER_MARK + buffer.getvalue()
    assert evaluate(spark, delimited.header_names, [csv_with_bom]) == [["Make", "a,b"]]


def test_parse_document_requires_exactly_one_json_value(spark):
    valid = ["{}", " [1, 2]\n", "null", '"text"', "7", '{"a": 1, "a": 2}']
    invalid = [
        "",
        " ",
        "{",
        "{} x",
        "{}{}",
        "1, 2",
        "1]",
        "[1,]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        None,
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_maps(
        spark, lambda json_col: documents.parse_document(json_col).isNotNull(), expected
    )


def test_flattens_deeply_nested_json(spark):
    nested = "end"
    for _ in range(60):
        nested = {"K": nested, "Empty": {}}
    record = {
        "Text": " a ",
        "Flag": False,
        "Null": None,
        "List": [{"x": 1.0}],
        "Sum": {"N": 1.5},
        **nested,
    }

    def flatten_json(json_col):
        return documents.leaves(
            documents.extract_path(
                documents.parse_document(json_col), "", documents.JSON_OBJECT_SCHEMA
            )
        )

    (leaves,) = evaluate(spark, flatten_json, [json.dumps(record)])
    assert {tuple(leaf.values()) for leaf in leaves} == {
        ("text", "text", " a "),
        ("flag", "flag", "false"),
        ("list", "list", '[{"x":1}]'),
        ("sum.n", "number", "1.5"),
        (".".join("k" * 60), "text", "end"),
    }
