import csv
import io
import math
import random

import pytest
from pyspark.sql.functions import col, expr

from touchline.functions.cells import MISSING_TOKENS, as_id, as_number, as_text
from touchline.functions.numeric import ROUND_NUMERIC_SQL, is_finite, round_numeric
from touchline.functions.text import display_name, name_key, natural_sort_key
from touchline.operators.frames import create_local_df


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, cases: dict, input_type="string"):
        input_df = create_local_df(
            spark, [(value,) for value in cases], f"value {input_type}"
        )
        actual = [row[0] for row in input_df.select(column_fn(col("value"))).collect()]
        assert dict(zip(cases, actual)) == cases

    return assert_outputs


def test_as_text_returns_null_only_for_exact_missing_tokens(check):
    unchanged = [" NA", "NA ", "na", "NAN", "none", " ", "0"]
    check(
        as_text,
        dict.fromkeys([*MISSING_TOKENS, None]) | {text: text for text in unchanged},
    )


def test_as_id_trims_whitespace_and_preserves_string_type(check):
    trimmed = {"\tm1 ": "m1", "\x1fm 1　\n": "m 1", "\x85m1 ": "m1", " NA ": "NA"}
    unchanged = {"007": "007", "​m1": "​m1", "M1": "M1"}
    check(as_id, trimmed | unchanged | dict.fromkeys([" ", "\t ", "NA", None]))


def test_as_number_parses_decimals_booleans_and_infinity(check):
    decimals = {
        "0": 0,
        " 2\t": 2,
        "07": 7,
        "1e3": 1000,
        "+.5": 0.5,
        "5.": 5,
        "-1.5E-1\r\n": -0.15,
    }
    special_literals = {
        "True": 1,
        " FALSE ": 0,
        "inf": math.inf,
        " -Infinity\x0b": -math.inf,
    }
    check(
        as_number, decimals | special_literals | {"+INF": math.inf, "1e999": math.inf}
    )


def test_as_number_returns_null_for_invalid_input(check):
    malformed = [
        "NAN",
        "55%",
        "1,5",
        "1d",
        "1f",
        "0x1p3",
        "1_000",
        " ",
        ".",
        "e3",
        "1e",
        "--1",
        "+true",
    ]
    edge_cases = [" 1", "1\x00", "1 ", "١", "ınf", "infinit", "9" * 200_000 + "x"]
    check(as_number, dict.fromkeys([*malformed, *edge_cases, *MISSING_TOKENS, None]))


@pytest.mark.parametrize("function", [round_numeric, lambda _: expr(ROUND_NUMERIC_SQL)])
def test_round_numeric_first_rounds_to_fifteen_significant_digits(check, function):
    halfway_cases = {
        1.005: 1.01,
        0.285: 0.29,
        -0.125: -0.13,
        1.0049999999999997: 1.01,
        1.00499999999: 1.0,
    }
    extreme_cases = {
        1e300: 1e300,
        1e-300: 0.0,
        math.inf: math.inf,
        -math.inf: -math.inf,
        None: None,
    }
    check(function, halfway_cases | extreme_cases, "double")


def test_is_finite_excludes_nan_and_infinity(check):
    check(
        is_finite,
        {1e308: True, math.inf: False, -math.inf: False, math.nan: False},
        "double",
    )


def test_display_name_matches_python_title_case(check):
    slugs = [
        "passes_3rd_zone",
        "xG",
        "goals-by-head",
        "posesión_área",
        "keeper's_throws",
    ]
    slugs += ["km.walked", "_a__b_", "duels_(air)", "ÉLAN", ""]
    check(display_name, {slug: slug.replace("_", " ").title() for slug in slugs})


def test_name_key_normalises_spelling_variants(check):
    variants = ["Müller, Jörg", "JORG MULLER", " Jörg  Müller", 'Jörg "Jo" Müller']
    edge_cases = {
        "Łukasz O'Bøß": "lukasz oboss",
        "李 明": "明 李",
        "...": None,
        None: None,
    }
    check(name_key, dict.fromkeys(variants, "jorg muller") | edge_cases)


def test_natural_sort_key_orders_file_names_numerically(spark):
    names = [
        "day2-b",
        "day10-a",
        "part-00009",
        "part-99999",
        "part-100000-c2",
        "part-100000-c10",
    ]
    input_df = create_local_df(
        spark, [(name,) for name in sorted(names)], "name string"
    )
    assert [
        row.name for row in input_df.orderBy(natural_sort_key("name")).collect()
    ] == names
