import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from erario.functions import codes, labels, periods, text, values
from erario.functions.money import ratio
from erario.operators.control import create_small_table
from erario.schemas import MONEY
from tests.support.tables import row, table

NBSP = "\N{NO-BREAK SPACE}"

TEXT_CASES = {
    text.trimmed: {
        f"{NBSP} a b\N{IDEOGRAPHIC SPACE}": "a b",
        "\ta\n": "\ta\n",
        " ": "",
    },
    text.non_blank: {" a ": "a", f" {NBSP}": None, "": None},
    text.zero_stripped: {"0044672": "44672", " 030": "30", "000": None, "0 1": " 1"},
    text.word_set: {"Año 2, año-2 (ano)": ["2", "ANO", "AÑO"], "...": []},
    codes.registry_cui: {
        " 2000001.00 ": "2000001",
        "2000001.5": None,
        "2000001.": None,
        "02000001": None,
        "2000001\n": None,
        "٢٠٠٠٠٠١": None,
    },
    values.parse_number: {
        " -1.250 ": Decimal("-1.25"),
        "9" * 18: Decimal("9" * 18),
        **dict.fromkeys(["9" * 19, "NaN", "1,250.50", "1e5", "+1", ".5", "1\t", ""]),
    },
    values.parse_int: {f"{NBSP}07": 7, "-1": -1, "2026.0": None, "2147483648": None},
    values.parse_time: {
        " 2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(
            ["2023-02-30 00:00:00", "2024-01-01 24:00:00", "0000-01-01 00:00:00"]
        ),
        **dict.fromkeys(
            ["2024-01-01 23:59:60", "2024-01-01", "2024-1-1 0:0:0", "17/03/2024"]
        ),
    },
    values.parse_period: {"202409.0": date(2024, 9, 1), "202413": None, "20249": None},
    values.parse_flag: {" sí": True, "SI": True, "no": False, "S/D": None},
}


def evaluate(spark, function, inputs, data_type):
    df = create_small_table(spark, [(value,) for value in inputs], f"value {data_type}")
    column = "value" if data_type == "string" else F.col("value")
    return [result for (result,) in df.select(function(column)).collect()]


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_string_parsing_and_normalization(spark, function):
    cases = TEXT_CASES[function] | {None: None}

    assert dict(zip(cases, evaluate(spark, function, cases, "string"))) == cases


def test_money_rounds_half_away_from_zero(spark):
    raw_amounts = ["0.005", "-0.005", "1.004" + "9" * 60]

    parsed = evaluate(
        spark, lambda value: values.parse_number(value, MONEY), raw_amounts, "string"
    )

    assert parsed == [Decimal("0.01"), Decimal("-0.01"), Decimal("1.00")]


def test_spreadsheet_code_truncates_toward_zero(spark):
    cells = [2000001.9, -3.7, -0.5, 1e20, math.nan, math.inf, None]

    actual = evaluate(spark, codes.spreadsheet_code, cells, "double")

    assert actual == ["2000001", "-3", "0", "1" + "0" * 20, None, None, None]


def test_invalid_months_return_placeholder_name_and_null_date(spark):
    months = [9, 0, 13, -1, None]

    assert (
        evaluate(spark, periods.month_name, months, "int") == ["Set"] + ["Sin mes"] * 4
    )
    start_dates = evaluate(
        spark, lambda month: periods.month_start(F.lit(2026), month), months, "int"
    )
    assert start_dates == [date(2026, 9, 1)] + [None] * 4


def test_stamp_formats_time_in_session_timezone_dst_gap(spark):
    timestamps = [datetime(2026, 3, 8, 7, 30, 0, 999), datetime(2027, 1, 1, 3), None]

    formatted = evaluate(spark, periods.stamp, timestamps, "timestamp_ntz")

    assert formatted == ["2026-03-08 02:30:00", "2026-12-31 22:00:00", None]


def test_last_closed_year_advances_on_february_first():
    assert periods.last_closed_year(date(2027, 1, 31)) == 2025
    assert periods.last_closed_year(date(2027, 2, 1)) == 2026


def test_ratio_is_equal_for_equivalent_decimal_fractions(spark):
    pairs = [("0.1", "0.3"), ("0.7", "2.1"), ("1", "0"), ("1", "-1")]
    df = create_small_table(
        spark,
        [tuple(map(Decimal, pair)) for pair in pairs],
        "a decimal(20,2), b decimal(20,2)",
    )

    actual = [value for (value,) in df.select(ratio(F.col("a"), F.col("b"))).collect()]

    assert actual == [1 / 3, 1 / 3, None, None]


def test_labels_trim_codes_but_classifier_path_does_not(spark):
    name_fields = {
        "pliego_nombre": "ENTE ",
        "generica_nombre": "BIEN",
        "especifica_det_nombre": "OBRA",
    }
    code_fields = {
        "pliego": " 016 ",
        "tipo_transaccion": "2",
        "generica": " 6",
        "subgenerica_det": None,
    }
    ledger_df = table(
        spark, "ledger", [row(**name_fields, **code_fields), {"pliego": "016"}]
    )

    actual_df = ledger_df.select(
        labels.label("pliego"), labels.spending_class_label(), labels.classifier_path()
    )

    assert actual_df.collect() == [
        ("016. ENTE ", "2.6.BIEN", "2. 6.1.1.1.OBRA"),
        (None, None, ""),
    ]
