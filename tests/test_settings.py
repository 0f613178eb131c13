"""Tests for settings validation at construction time and deserialization from JSON."""

from __future__ import annotations

import json
from dataclasses import asdict, replace

import pytest

from touchmark import Product, Settings

LOAN = Product("loan", "credit", "tariff", "customer", "number")
CARD = replace(LOAN, name="card", only_tariffs=["Card"])


@pytest.mark.parametrize(
    ("values", "message"),
    [
        ({"products": []}, "distinct names"),
        ({"products": [LOAN, LOAN]}, "distinct names"),
        ({"products": [replace(LOAN, name="No product")]}, "distinct names"),
        ({"products": [LOAN, CARD]}, "claim the same requests"),
        (
            {"products": [replace(LOAN, only_tariffs=["CARD"]), CARD]},
            "claim the same requests",
        ),
        ({"products": [replace(LOAN, customer_column="other"), CARD]}, "differently"),
        ({"channels": []}, "one channel"),
        ({"window_days": {"telegramm": 0}}, "a day or more"),
    ],
)
def test_rejects_invalid_settings(values, message):
    with pytest.raises(ValueError, match=message):
        Settings(**values)


def test_products_with_disjoint_tariffs_can_share_feed():
    assert Settings(
        products=[replace(LOAN, except_tariffs=["card"]), CARD]
    ).product_names == ["loan", "card"]


def test_tariff_filters_are_off_by_default_and_set_per_product():
    assert {product.tariff_filter for product in Settings().products} == {None}
    products = Settings().with_tariff_filters({"pills": "курс"}).products
    assert {product.name for product in products if product.tariff_filter} == {"pills"}
    with pytest.raises(ValueError, match="walrus"):
        Settings().with_tariff_filters({"walrus": "x"})


def test_settings_json_round_trip():
    serialized = json.dumps(asdict(Settings()))
    assert json.dumps(asdict(Settings.from_dict(json.loads(serialized)))) == serialized


@pytest.mark.parametrize(
    "values",
    [
        {"chanels": ["sms"]},
        {"channels": "sms"},
        {"naming_rules": [{"label": "pills", "name_has": "pills"}]},
    ],
)
def test_from_dict_rejects_unknown_keys_and_wrong_types(values):
    with pytest.raises(ValueError):
        Settings.from_dict(values)
