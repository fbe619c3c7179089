"""Tests for the column functions, using Python arithmetic as the reference."""

from __future__ import annotations

import math
import random
import struct
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plumbline.functions import numbers, text, weeks
from plumbline.operators.files import parse_section
from plumbline.rules import DEFAULT_RULES, Rules


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def apply(request, spark):
    """Evaluate a column function on a list of values, with ANSI mode on and off."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def evaluate(function, values):
        df = session.createDataFrame(pa.table({"x": list(values)})).repartition(1)
        return df.select(function(F.col("x"))).toArrow()[0].to_pylist()

    return evaluate


def assert_maps(apply, function, cases: dict) -> None:
    assert dict(zip(cases, apply(function, cases), strict=True)) == cases


def make_edge_case_doubles(scale: int) -> list[float]:
    """Generate rounding ties at a decimal scale, their neighbours, and doubles of all magnitudes."""
    rng = random.Random(scale)
    digits = [
        *range(1500),
        *(rng.randrange(10 ** rng.randint(4, 16)) for _ in range(5000)),
    ]
    ties = [float(f"{n}5e-{scale + 1}") for n in digits]
    near_ties = [
        math.nextafter(tie, direction) for tie in ties for direction in (0, math.inf)
    ]
    short_decimals = [
        float(f"{rng.randrange(10 ** rng.randint(1, 17))}e{rng.randint(-9, 16)}")
        for _ in ties
    ]
    random_doubles = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(1000)]
    powers = [base**n for base in (2.0, 10.0) for n in range(-30, 101)]
    samples = [0.0, 2e23, *ties, *near_ties, *short_decimals, *random_doubles, *powers]
    return [x for x in samples + [-x for x in samples[::3]] if math.isfinite(x)]


def format_expected_number(number: float) -> str | None:
    if abs(number) >= 1e30:
        return None
    rounded = Decimal(repr(number)).quantize(
        Decimal("1e-7"), ROUND_HALF_UP, Context(prec=50)
    )
    formatted = f"{rounded if rounded else abs(rounded):f}"
    return formatted[:-5] + formatted[-5:].rstrip("0")


def test_formats_numbers_with_two_to_seven_decimal_places(apply):
    cases = {
        1.0: "1.00",
        -2.5: "-2.50",
        0.00390625: "0.0039063",
        -1e-8: "0.00",
        1e7: "10000000.00",
    }
    null_cases = dict.fromkeys([math.nan, -math.inf, 1e30, None])
    assert_maps(apply, numbers.print_number, cases | null_cases)


def test_formatting_rounds_shortest_decimal_representation(apply):
    values = make_edge_case_doubles(7)
    results = zip(values, apply(numbers.print_number, values), strict=True)
    assert [
        (x, actual) for x, actual in results if actual != format_expected_number(x)
    ] == []


def test_round_to_hundredths_uses_exact_binary_value(apply):
    values = make_edge_case_doubles(2)
    results = zip(values, apply(numbers.round_to_hundredths, values), strict=True)
    assert [
        (x, actual) for x, actual in results if repr(actual) != repr(round(x, 2) + 0.0)
    ] == []


def test_round_to_integer_rounds_ties_to_even(apply):
    assert_maps(
        apply, numbers.round_to_integer, {0.5: 0, 1.5: 2, -2.5: -2, 2.51: 3, None: None}
    )


def test_parse_decimal_accepts_only_finite_decimal_numbers(apply):
    valid = {" 1.5 ": 1.5, "+.5": 0.5, "5.": 5.0, "-1E3": -1000.0, "007": 7.0}
    invalid = [
        "",
        ".",
        "1,5",
        "3d",
        "3f",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "1\n",
        "١",
        "1_0",
    ]
    invalid.append(None)
    assert_maps(apply, numbers.parse_decimal, valid | dict.fromkeys(invalid))


def test_parse_integer_returns_null_for_malformed_or_out_of_range_values(apply):
    cases = {"07": 7, "-2147483648": -(2**31)}
    cases |= dict.fromkeys(["2147483648", "+1", " 1", "1.0", "-"])
    assert_maps(apply, lambda col: numbers.parse_integer(col, "int"), cases)


def test_strip_removes_unicode_whitespace_but_keeps_byte_order_mark(apply):
    cases = {"\u00a0\t a \t b\u2003\u0085": "a \t b", "\ufeffa ": "\ufeffa", " \t": ""}
    assert_maps(apply, text.strip_white_space, cases)


def test_without_last_character_removes_whole_code_point(apply):
    assert_maps(
        apply, text.without_last_character, {"Дверь😀": "Дверь", "x": "", "": None}
    )


def test_weeks_start_on_monday_across_dst_transition(apply):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    cases = {
        dst_gap_time: datetime(2024, 3, 11),
        datetime(2024, 3, 10, 23, 59, 59, 999999): datetime(2024, 3, 11),
        datetime(2024, 3, 11): datetime(2024, 3, 18),
    }
    assert_maps(
        apply,
        lambda time: weeks.add_one_week(weeks.week_start(time.cast("timestamp_ntz"))),
        {str(time): monday for time, monday in cases.items()},
    )
    assert apply(lambda _: weeks.wall_clock(dst_gap_time), [0]) == [dst_gap_time]


def test_parse_section_uses_first_matching_rule(apply):
    cases = {
        "X_КР_АР": "АР",
        "X_КРОВЛЯ": "КР",
        "X-АПТ": "СС",
        "X-КЖ.rvt": "КР",
        "X_ТМ": "ИТП",
    }
    unmatched = dict.fromkeys(["X_ар", "X_AP", "АР", "X АР", "", None], "Прочее")
    assert_maps(
        apply, lambda name: parse_section(name, DEFAULT_RULES), cases | unmatched
    )


def test_parse_section_uses_custom_rules(apply):
    rules = Rules.from_mapping(
        {"section_tokens": [["ARC", "A"]], "token_separators": ["."]}
    )
    assert_maps(
        apply,
        lambda name: parse_section(name, rules),
        {"x.ARC": "A", "x_ARC": "Прочее"},
    )
