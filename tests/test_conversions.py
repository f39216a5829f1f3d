"""The malformed values below are synthetic test data."""

from datetime import date, datetime
from decimal import Decimal
from math import inf, nan

import pytest

from tablecook.functions import conversions
from tablecook.operators.typed import cast_to_cooked_type, parse_source_value
from tablecook.plans.cooking import CookRules
from tablecook.sources.catalog import CatalogColumn
from tests.support import assert_rows_equal, plan_of

DAY = date(2018, 2, 12)
INVALID_TIMESTAMPS = [
    "2018-02-12",
    "2018-02-30 01:00:00",
    "2018-02-12T09:30:00",
    "2018-2-12 09:30:00",
    "x",
    "",
    None,
]
INVALID_TIMESTAMPS += [
    "2018-02-12 24:00:00",
    "2018-02-12 09:60:00",
    "2018-02-12 09:30:00.",
    "2018-02-12 09:30:00Z",
]


@pytest.fixture
def check(frame):
    """Provide a function that asserts each input string converts to its expected value for a given source type."""

    def assert_conversions(
        data_type, rules, cases, precision_scale=(None, None), date_format=None
    ):
        cast_expr = cast_to_cooked_type(
            CatalogColumn("a.b c", 1, data_type, *precision_scale), rules, date_format
        )
        input_df = frame("`a.b c` STRING", [(text,) for text in cases]).repartition(1)
        assert_rows_equal(input_df.select("*", cast_expr), cases.items())

    return assert_conversions


def test_integers_preserve_sign_and_parse_placeholder(check):
    valid = {
        "42": 42,
        "007": 7,
        "-5": -5,
        "+5": 5,
        " 7": 7,
        "7\n": 7,
        "#": -1,
        " # ": -1,
        "0" * 30 + "1": 1,
    }
    boundaries = {
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
        "2147483648": None,
        "9" * 50: None,
    }
    invalid = dict.fromkeys(
        ["1#", "1.0", "1,000", "abc", "-", "−5", "٣", "", " ", None], 0
    )
    check("int", CookRules.STANDARD, valid | boundaries | invalid)


def test_legacy_integers_accept_only_digits(check):
    invalid = dict.fromkeys(["-5", "+5", "#", " 7", "7\n", "1.0", "", None], 0)
    check("int", CookRules.LEGACY, {"42": 42, "007": 7, "2147483648": None} | invalid)


@pytest.mark.parametrize("rules", [CookRules.STANDARD, CookRules.LEGACY])
def test_double_conversion(check, rules):
    valid = {
        "1.5": 1.5,
        "-2e3": -2000.0,
        ".5": 0.5,
        "5.": 5.0,
        " 3 ": 3.0,
        "+1.5E-2": 0.015,
        "1e999": inf,
    }
    non_finite = {"nan": nan, "-NaN": nan, " inf ": inf, "+INF": inf, "-Infinity": -inf}
    invalid = dict.fromkeys(
        ["1d", "1f", "0x1p3", "1_0", "1,000", ".", "e5", "1e", "#", "", None], 0.0
    )
    check("float", rules, valid | non_finite | invalid | {"1" * 50_000 + "x": 0.0})


def test_timestamps_are_truncated_to_dates(check):
    times = ["00:00:00", "09:30:00.0", "15:30:00", "23:59:59.999999999999"]
    check(
        "datetime",
        CookRules.STANDARD,
        {f"{DAY} {time}": DAY for time in times} | dict.fromkeys(INVALID_TIMESTAMPS),
    )


def test_legacy_timestamps_are_null_outside_12_hour_range(check):
    cases = {
        f"{DAY} {hour:02d}:30:00": DAY if 1 <= hour <= 12 else None
        for hour in range(24)
    }
    check("datetime2", CookRules.LEGACY, cases | dict.fromkeys(INVALID_TIMESTAMPS))


@pytest.mark.parametrize("rules", [CookRules.STANDARD, CookRules.LEGACY])
def test_supports_custom_date_format(check, rules):
    invalid = [
        "2-12-2018",
        "02-30-2018",
        "02-12-18",
        "02-12-2018 x",
        " 02-12-2018",
        '"02-12-2018"',
        "",
        None,
    ]
    invalid += [
        "02-12-2018\x01",
        "02-12-2018\n",
        "02-12-20188",
        "02-12-+20188",
        "2018-02-12 09:30:00",
    ]
    check(
        "datetime",
        rules,
        {"02-12-2018": DAY} | dict.fromkeys(invalid),
        date_format="MM-dd-yyyy",
    )


@pytest.mark.parametrize(
    "data_type", ["bigint", "money", "date", "bit", "varchar", "INT", "Float"]
)
def test_other_types_pass_through_as_strings(check, data_type):
    check(data_type, CookRules.STANDARD, {" 007 ": " 007 ", "#": "#", None: None})


def test_rich_integers_are_null_on_overflow_or_invalid_input(check):
    check(
        "tinyint",
        CookRules.RICH,
        {"255": 255, " -3 ": -3, "32768": None, "#": None, "1.0": None, None: None},
    )
    check("bigint", CookRules.RICH, {str(2**63 - 1): 2**63 - 1, str(2**63): None})
    check("int", CookRules.RICH, {"5": 5, "x": None})


def test_rich_decimals_use_catalog_precision_and_scale(check):
    valid = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        " 1e2 ": Decimal(100),
        "-.5": Decimal("-0.5"),
    }
    valid |= dict.fromkeys(["1e-9999", "1e-999999999"], Decimal(0))
    invalid = dict.fromkeys(["999.995", "1,000", "1e999999999", "n/a", "nan", None])
    check("decimal", CookRules.RICH, valid | invalid, precision_scale=(5, 2))
    check("money", CookRules.RICH, {"1.23455": Decimal("1.2346")})
    check("numeric", CookRules.RICH, {"1.0000000001": Decimal("1.0000000001")})


def test_rich_floats_booleans_dates_and_timestamps(check):
    check(
        "real",
        CookRules.RICH,
        {"0.5": 0.5, "25e-2": 0.25} | dict.fromkeys(["1e39", "nan", "inf", "2f", "2%"]),
    )
    check(
        "bit",
        CookRules.RICH,
        {"TRUE": True, " 1": True, "False": False, "0": False, "yes": None, "t": None},
    )
    check(
        "date",
        CookRules.RICH,
        {" 2018-02-12 ": DAY, "2018-2-12": None, "2018-02-30": None},
    )
    # This timestamp falls in a daylight saving gap in the session time zone.
    check(
        "datetime2",
        CookRules.RICH,
        {" 2024-03-10 02:30:00.1234569 ": datetime(2024, 3, 10, 2, 30, 0, 123456)},
    )


def test_version_ordering_preserves_sub_microsecond_precision(frame):
    fractions = ["", ".000", ".0000001", ".00000010", ".0000002", ".5"]
    input_df = frame(
        "at STRING", [(f"{DAY} 10:00:00{fraction}",) for fraction in fractions]
    )
    values = [
        row[0]
        for row in input_df.select(
            parse_source_value(CatalogColumn("at", 1, "datetime2", 7))
        ).collect()
    ]
    assert values[0] == values[1] < values[2] == values[3] < values[4] < values[5]


def test_sql_functions_run_without_python_udfs(spark, frame):
    conversions.register_sql_functions(spark)
    input_df = frame(
        "text STRING", [("-5",), ("#",), (f"{DAY} 15:00:00",), (None,)]
    ).repartition(1)
    result_df = spark.sql(
        "SELECT convert_int(text), convert_double(text), convert_day(text), udfConvertInt(text) FROM {texts}",
        texts=input_df,
    )
    default_date = date(1900, 1, 1)
    assert_rows_equal(
        result_df,
        [
            (-5, -5.0, default_date, -5),
            (-1, 0.0, default_date, -1),
            (0, 0.0, DAY, 0),
            (0, 0.0, default_date, 0),
        ],
    )
    assert "Python" not in plan_of(result_df)
