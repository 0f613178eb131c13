"""Test column expressions against handwritten cases and Python arithmetic. Invalid inputs are synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow as pa
import pytest

from tests.tables import make_timestamp
from touchmark.config import NAMING_RULES
from touchmark.functions.casts import parse_id, parse_time, to_amount
from touchmark.functions.days import truncate_to_hour, whole_hours_between
from touchmark.functions.naming import infer_product_label


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, **columns) -> list:
        return (
            spark.createDataFrame(pa.table(columns))
            .select(expression)
            .toArrow()[0]
            .to_pylist()
        )

    return evaluate_expression


def test_parses_offer_ids(evaluate):
    cases = {
        "12": 12,
        " 0012 ": 12,
        "+12.0": 12,
        "11.5": 12,
        "-11.5": -12,
        "0." + "4" + "9" * 60: 0,
        "0" * 60 + "7": 7,
        "9" * 18: 10**18 - 1,
        "9" * 18 + ".5": None,
        "1" + "0" * 50: None,
        **dict.fromkeys(
            [
                "",
                " ",
                "12.",
                ".5",
                "1e3",
                "1 2",
                "12\n",
                "\t12",
                "١٢",
                "--1",
                "NaN",
                None,
            ]
        ),
    }
    assert dict(zip(cases, evaluate(parse_id("text"), text=list(cases)))) == cases


def test_parses_timestamps(evaluate):
    cases = {
        "2024-03-10": make_timestamp("03-10"),
        " 2024-03-10T00:30:00 ": make_timestamp("03-10 00:30"),
        "2024-02-29 23:59:59.5": make_timestamp("02-29 23:59:59.5"),
        "0001-01-01": datetime.min,
        "1582-10-10": datetime(1582, 10, 10),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-13-01",
                "0000-01-01",
                "2024-1-1",
                "2024",
                "today",
                "",
                None,
            ]
        ),
        **dict.fromkeys(
            f"2024-01-01{suffix}"
            for suffix in ["T", " 24:00:00", " 23:59:60", " 10:00", "\n", " 10:00:00Z"]
        ),
        **dict.fromkeys(
            f"2024-01-01 10:00:00{suffix}" for suffix in [".", ".1234567", "+03:00"]
        ),
    }
    assert dict(zip(cases, evaluate(parse_time("text"), text=list(cases)))) == cases


def test_to_amount_rounds_shortest_decimal_representation(evaluate):
    rng = random.Random(0)
    values = [
        1.005,
        2.675,
        -0.125,
        -0.0,
        5e-324,
        2e22,
        2.82879384806159e17,
        9.999999999999999e22,
        1e23,
        1e300,
    ]
    values += [math.nan, math.inf, -math.inf]
    values += [
        float(f"{rng.randint(-(10**8), 10**8)}5e{rng.randint(-4, 15)}")
        for _ in range(3000)
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(0, 24) for _ in range(3000)]

    def compute_expected_amount(value: float) -> Decimal | None:
        if not abs(value) < 1e23:
            return None
        return Decimal(repr(value)).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=40)
        )

    assert evaluate(to_amount("value"), value=values) == [
        compute_expected_amount(value) for value in values
    ]


def test_hour_functions_ignore_daylight_saving_time(spark):
    pairs = [
        ("03-09 23:30", "03-10 01:30"),
        ("03-10 00:30", "03-10 00:29:59.999999"),
        ("03-10", "03-10 00:59:59.999999"),
    ]
    df = spark.createDataFrame(
        [(make_timestamp(a), make_timestamp(b)) for a, b in pairs],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert df.select(
        whole_hours_between("a", "b"), truncate_to_hour("b")
    ).collect() == [
        (2, make_timestamp("03-10 01:00")),
        (-1, make_timestamp("03-10")),
        (0, make_timestamp("03-10")),
    ]


def test_infers_product_labels_from_naming_rules(evaluate):
    cases = [
        ("Q1 DOLPHIN promo", "P1", "dolphin"),
        ("Q1 PS pills", "P1", "dolphin"),
        ("Q1 dolphin+PS promo", "P1", "dolphin"),
        ("dolphin promo", "P1", None),
        ("Q1\N{NO-BREAK SPACE}dolphin promo", "P1", None),
        ("Q1 casatka promo", "P1", "casatka"),
        ("LN_spring", "P1", "pills"),
        ("LNXspring", "P1", None),
        ("Gepard base", "P1", "gepard"),
        ("Gepard base", None, "gepard"),
        ("Gepard base", "gepard_save", "gepard"),
        ("Gepard base", "gepard_saved", "gepard_saved"),
        ("Gepard_save plus", "P1", "gepard_saved"),
        ("Monkey home", "gepard_save", "gepard_saved"),
        ("Monkey home", "GEPARD_SAVE", "monkey"),
        ("Service alert", "P1", "No product"),
        ("Lion club", "P1", "No product"),
        ("lion club", "P1", None),
        ("x" * 5000 + " monkey", "P1", "monkey"),
        (None, "gepard_saved", None),
    ]
    campaign_names, product_codes, expected_labels = map(list, zip(*cases))
    assert (
        evaluate(
            infer_product_label(NAMING_RULES),
            campaign_nm=campaign_names,
            product_cd=product_codes,
        )
        == expected_labels
    )
