"""Business settings: products, channels, response windows and campaign naming rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from itertools import combinations
from typing import Any

NO_PRODUCT = "No product"
MOBILE_CHANNEL = "mob_app"


@dataclass(frozen=True)
class Product:
    """Source feed and feed-specific column mapping for a product's requests.

    Products that share a feed split it by tariff name using ``only_tariffs`` and
    ``except_tariffs``. ``tariff_filter`` is an optional substring filter on the tariff name. All three
    filters are case-insensitive and exclude requests with no tariff name.
    """

    name: str
    feed: str
    tariff_column: str
    customer_column: str
    request_column: str
    only_tariffs: Sequence[str] = ()
    except_tariffs: Sequence[str] = ()
    tariff_filter: str | None = None

    @property
    def mapping(self) -> dict[str, str]:
        """Mapping from canonical request column names to the feed's source columns."""
        source_columns = (self.tariff_column, self.customer_column, self.request_column)
        return dict(
            zip(
                ("product_nm", "customer_id", "request_id"),
                map(str.lower, source_columns),
            )
        )

    def excludes(self, other: Product) -> bool:
        """Return whether the tariff lists guarantee that this product's tariffs are disjoint from those of ``other``."""
        included_tariffs = {tariff.upper() for tariff in self.only_tariffs}
        if included_tariffs and other.only_tariffs:
            return included_tariffs.isdisjoint(
                tariff.upper() for tariff in other.only_tariffs
            )
        return bool(included_tariffs) and included_tariffs <= {
            tariff.upper() for tariff in other.except_tariffs
        }


@dataclass(frozen=True)
class NamingRule:
    """Rule that assigns ``label`` to campaigns matching any include pattern and no exclude pattern.

    All patterns are literal substrings. ``name_has`` and ``unless_name_has`` are case-insensitive;
    the product code patterns and ``cased_name_has`` are case-sensitive.
    """

    label: str
    name_has: Sequence[str] = ()
    cased_name_has: Sequence[str] = ()
    code_has: Sequence[str] = ()
    unless_name_has: Sequence[str] = ()
    unless_code_has: Sequence[str] = ()


# Default products: name, feed, then the feed's tariff, customer ID and request ID columns.
# The savings tariff in the gepard feed is treated as a separate product.
SAVINGS_TARIFFS = ("Накопительный",)
PRODUCTS = (
    Product("dolphin", "dolphin", "product_nm", "customer_id", "request_id"),
    Product("casatka", "casatka", "product_name", "customer_id", "request_id"),
    Product("pills", "pills", "product_type", "gold_customer_id", "pills_request_id"),
    Product(
        "gepard",
        "gepard",
        "depo_product",
        "customer_id",
        "depo_request_id",
        except_tariffs=SAVINGS_TARIFFS,
    ),
    Product("monkey", "monkey", "product_nm", "customer_id", "mrtg_request_id"),
    Product(
        "gepard_saved",
        "gepard",
        "depo_product",
        "customer_id",
        "depo_request_id",
        only_tariffs=SAVINGS_TARIFFS,
    ),
)

# Optional tariff filters: baby tariffs for dolphin and adult tariffs for casatka.
TARIFF_FILTERS = {"dolphin": "малыш", "casatka": "взрослый"}

# Keyword rules that map campaign names and product codes to a product. The first match wins.
NAMING_RULES = (
    NamingRule("dolphin", name_has=(" dolphin ", " ps ", " dolphin+ps ")),
    NamingRule("casatka", name_has=(" casatka ",)),
    NamingRule("pills", name_has=("pills", "ln_")),
    NamingRule(
        "gepard",
        name_has=("gepard",),
        unless_name_has=("gepard_save",),
        unless_code_has=("gepard_saved",),
    ),
    NamingRule("gepard_saved", name_has=("gepard_save",), code_has=("gepard_save",)),
    NamingRule("monkey", name_has=("monkey",)),
    NamingRule(
        NO_PRODUCT,
        name_has=("alert",),
        cased_name_has=("Giraffik", "Rhinocerus", "Lion", "Cobra"),
    ),
)

# Response window length per channel, in calendar days including the contact date.
WINDOW_DAYS = {"telegramm": 1, "telepathy": 7, MOBILE_CHANNEL: 7}


@dataclass(frozen=True)
class Settings:
    """Business configuration that is not read from the source tables.

    Attributes:
        products: Products whose requests are attributed to contacts.
        channels: Outbound channels included in the report.
        window_days: Response window per channel. Requests are never attributed to a channel without one.
        naming_rules: Rules used to rebuild the campaign dictionary, in order of precedence.
        mobile_markers: Product codes in the mobile app export that represent events rather than offers.
        mobile_id_base: Offset for the synthetic contact IDs of mobile offers. Must exceed all real IDs.
    """

    products: Sequence[Product] = PRODUCTS
    channels: Sequence[str] = ("telegramm", "telepathy")
    window_days: Mapping[str, int] = field(default_factory=WINDOW_DAYS.copy)
    naming_rules: Sequence[NamingRule] = NAMING_RULES
    mobile_markers: Sequence[str] = ("Rejected", "Convert")
    mobile_id_base: int = 10_000_000_000

    def __post_init__(self) -> None:
        names = self.product_names
        if not names or len(set(names)) != len(names) or NO_PRODUCT in names:
            raise ValueError(
                f"Products need distinct names other than {NO_PRODUCT!r}, got {names}"
            )
        for left, right in combinations(self.products, 2):
            if left.feed == right.feed and left.mapping != right.mapping:
                raise ValueError(
                    f"{left.name} and {right.name} map the columns of feed {left.feed} differently"
                )
            if left.feed == right.feed and not (
                left.excludes(right) or right.excludes(left)
            ):
                raise ValueError(
                    f"{left.name} and {right.name} claim the same requests of feed {left.feed}"
                )
        if not self.channels:
            raise ValueError("At least one channel must be reported")
        if min(self.window_days.values(), default=0) < 1:
            raise ValueError(
                f"Response windows must last a day or more, got {dict(self.window_days)}"
            )

    @classmethod
    def from_dict(cls, values: Mapping[str, Any]) -> Settings:
        """Build settings from parsed JSON, using defaults for omitted keys."""
        values = dict(values)
        for name, config_cls in (("products", Product), ("naming_rules", NamingRule)):
            if name in values:
                values[name] = tuple(
                    _from_json(config_cls, entry) for entry in values[name]
                )
        return _from_json(cls, values)

    @property
    def product_names(self) -> list[str]:
        return [product.name for product in self.products]

    @property
    def channel_windows(self) -> dict[str, int]:
        """Response window in days for each reported outbound channel that has one configured."""
        return {
            channel: self.window_days[channel]
            for channel in self.channels
            if channel in self.window_days
        }

    @property
    def longest_window(self) -> int:
        return max(self.window_days.values())

    def for_product(self, name: str) -> Settings:
        """Return a copy of these settings restricted to a single product."""
        if name not in self.product_names:
            raise ValueError(
                f"Unknown product {name!r}; the products are {', '.join(self.product_names)}"
            )
        return replace(
            self,
            products=tuple(
                product for product in self.products if product.name == name
            ),
        )

    def with_tariff_filters(self, filters: Mapping[str, str]) -> Settings:
        """Return a copy of these settings with the tariff filter set for each product in ``filters``."""
        unknown_products = sorted(set(filters) - set(self.product_names))
        if unknown_products:
            raise ValueError(
                f"Tariff filters name unknown products: {', '.join(unknown_products)}"
            )
        products = tuple(
            replace(
                product, tariff_filter=filters.get(product.name, product.tariff_filter)
            )
            for product in self.products
        )
        return replace(self, products=products)


def _from_json(config_cls: type, values: Mapping[str, Any]) -> Any:
    """Build a dataclass from parsed JSON, rejecting unknown keys.

    A bare string in place of a list of strings is also rejected, as it would be iterated character by character.
    """
    for config_field in fields(config_cls):
        if config_field.type == "Sequence[str]" and isinstance(
            values.get(config_field.name), str
        ):
            raise ValueError(f"Setting {config_field.name} must be a list of texts")
    try:
        return config_cls(**values)
    except TypeError as error:
        raise ValueError(f"Bad settings: {error}") from error
