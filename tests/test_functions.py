"""Test column expressions against known values and Python's built-in formatting."""

from __future__ import annotations

import random
from datetime import date
from pathlib import PurePosixPath

from pyspark.sql.functions import array, col

from sectionqc.functions.csv_text import first_data_record, header_record, split_fields
from sectionqc.functions.formatting import (
    format_six_decimals,
    format_three_significant_digits,
    format_thousands,
)
from sectionqc.functions.naming import extract_barcode, extract_imaging_date
from sectionqc.functions.paths import folder_name, resolve_path
from sectionqc.workspace import create_local_dataframe
from tests.support import INF, NAN


def evaluate(spark, expression, values, data_type="string"):
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [row[0] for row in df.select(expression).collect()]


def test_extract_barcode(spark):
    cases = {
        "output-AB12__0001__0987654321__20250603__101500": "0987654321",
        "output-AB12__0001__Section_1__20240305__093000/": "Section_1",
        "a___b__20250101__000000": "b",
        "x__A__20250101__000000__20250202__111111": "A",
        "x__a__b__c__20250603__101500__v2": "c",
    }
    unparseable_names = [
        "output__20250101__000000",
        "x__A__20250101__000000_",
        "/p/noid/",
        "__a" + "_a" * 9000,
    ]
    cases |= {name: name for name in unparseable_names}
    assert evaluate(spark, extract_barcode(col("value")), cases) == list(cases.values())


def test_extract_imaging_date(spark):
    cases = {
        "x__A__20250603__101500": date(2025, 6, 3),
        "20240101__A__20250603__101500": date(2025, 6, 3),
        "x__A__20251301__000000__20250101__20240101": date(2025, 1, 1),
        "x__20240229__z": date(2024, 2, 29),
        "x__A__20250230__000000": None,
        "x__00000101__y": None,
        "20240101/no date": None,
    }
    assert evaluate(spark, extract_imaging_date(col("value")), cases) == list(
        cases.values()
    )


def test_paths_resolve_like_posix_paths(spark):
    paths = ["/a/b/", "a/.", "a/..", "", "/", "a//b", "./.a/./b.", "/./", " a /é\n"]
    expected_paths = [str(PurePosixPath("/base", path)) for path in paths]
    assert (
        evaluate(spark, resolve_path("/base/", col("value")), paths) == expected_paths
    )
    expected_names = [PurePosixPath(path).name for path in paths]
    assert evaluate(spark, folder_name(col("value")), paths) == expected_names


def test_resolve_path_accepts_base_uri(spark):
    resolved_col = resolve_path("hdfs://host/x", col("value"))
    assert evaluate(spark, resolved_col, ["y/"]) == ["hdfs://host/x/y"]


def test_csv_parsing_preserves_quoted_commas_and_line_breaks(spark):
    text = '\ufeff\r\n"a,1",b,\r\n\n"x\r\n""y""", 2 \r\nnot"read'
    records_col = array(
        *(
            split_fields(record_fn("value"))
            for record_fn in (header_record, first_data_record)
        )
    )
    assert evaluate(spark, records_col, [text]) == [
        [["a,1", "b", ""], ['x\r\n"y"', " 2 "]]
    ]


def make_doubles_near_ties():
    rng = random.Random(2)
    near_ties = [
        float(f"{rng.randrange(100, 1000)}5e{power}")
        for power in range(-14, 24)
        for _ in range(40)
    ]
    binary_fractions = [
        numerator / 2**bits for numerator in range(1, 400, 2) for bits in range(9)
    ]
    random_values = [
        rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 9) for _ in range(2000)
    ]
    edge_cases = [
        0.0,
        999.5,
        999.4999,
        9.995e-5,
        9.9949e-5,
        1e-4,
        5e-7,
        5.1e-7,
        1.5e-6,
        1e300,
        1e-300,
    ]
    return near_ties + binary_fractions + random_values + edge_cases


def test_format_three_significant_digits_rounds_exact_binary_value(spark):
    values = make_doubles_near_ties()
    formatted = evaluate(
        spark,
        format_three_significant_digits("value"),
        [*values, NAN, -INF, None],
        "double",
    )
    assert formatted == [f"{value:.3g}" for value in values] + ["NA"] * 3


def test_format_six_decimals_rounds_exact_binary_value(spark):
    values = [value for value in make_doubles_near_ties() if abs(value) < 1e9]
    formatted = evaluate(spark, format_six_decimals("value"), [*values, None], "double")
    assert formatted == [f"{value:.6f}" for value in values] + ["NA"]


def test_format_thousands(spark):
    values = [0, 999, -1000, 12480, 2**63 - 1]
    formatted = evaluate(spark, format_thousands("value"), [*values, None], "long")
    assert formatted == [f"{value:,}" for value in values] + ["NA"]
