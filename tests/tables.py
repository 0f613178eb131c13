"""Small source tables for the tests. All rows are synthetic, and invalid values are intentional."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from touchmark.config import PRODUCTS
from touchmark.schemas import INPUT_TABLES, REACTION_FLAGS, to_ddl

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_PRODUCTS_BY_NAME = {product.name: product for product in PRODUCTS}


def make_timestamp(value: str | datetime | None) -> datetime | None:
    """A time in 2024, written like ``01-31`` or ``01-31 23:59:59``."""
    return datetime.fromisoformat(f"2024-{value}") if isinstance(value, str) else value


class Tables:
    """Builder for the source and planning tables. Tables start empty, and omitted columns default to null."""

    def __init__(self) -> None:
        self.rows: dict[str, list[dict]] = defaultdict(list)

    def add(self, table: str, **row) -> Tables:
        self.rows[table].append(row)
        return self

    def add_once(self, table: str, **row) -> Tables:
        return self if row in self.rows[table] else self.add(table, **row)

    def contact(
        self, contact_id, customer, timestamp, channel="telepathy", **columns
    ) -> Tables:
        row = {
            "contact_id": contact_id,
            "customer_id": customer,
            "contact_dttm": make_timestamp(timestamp),
            "channel_cd": channel,
        }
        return self.add("contact_history", **row, **columns)

    def offer(self, contact_id, offer_id, product="pills", campaign=None) -> Tables:
        """Add an offer to a contact, along with the lookup rows that map it to ``product``."""
        campaign = campaign or f"{product} campaign"
        return (
            self.add(
                "contact_offers",
                contact_id=contact_id,
                offer_id=offer_id,
                campaign_cd=campaign,
            )
            .add_once("personal_offers", offer_id=offer_id, product_cd=product)
            .add_once("campaigns", campaign_cd=campaign, campaign_nm=campaign)
            .add_once(
                "campaign_dict",
                campaign_nm=campaign,
                product_cd=product,
                crm_prod_nm=product,
            )
        )

    def touch(
        self,
        contact_id,
        customer,
        timestamp,
        channel="telepathy",
        product="pills",
        campaign=None,
        **columns,
    ):
        """Register the customer and add a contact with one offer, whose id is ``contact_id + 10``."""
        return (
            self.contact(contact_id, customer, timestamp, channel, **columns)
            .offer(contact_id, contact_id + 10, product, campaign)
            .add_once("client_register", gold_customer_id=customer)
        )

    def request(
        self,
        request_id,
        customer,
        timestamp,
        product="pills",
        tariff="Курс",
        issue=(None, None, None),
        **columns,
    ):
        """Add a request using feed-specific column names. ``issue`` is an (id, timestamp, amount) tuple."""
        spec = _PRODUCTS_BY_NAME[product]
        feed_columns = {
            spec.tariff_column: tariff,
            spec.customer_column: customer,
            spec.request_column: request_id,
        }
        issue_columns = {
            "issue_id": issue[0],
            "issue_dt": make_timestamp(issue[1]),
            "issue_sum": issue[2],
        }
        return self.add(
            "product_requests",
            feed=spec.feed,
            request_dt=make_timestamp(timestamp),
            **feed_columns,
            **issue_columns,
            **columns,
        )

    def batch(self, customer, timestamp, product="pills") -> Tables:
        return self.add(
            "batch_contacts",
            customer_id=customer,
            contact_dt=make_timestamp(timestamp),
            crm_prod_nm=product,
        )

    def write(self, folder: Path) -> str:
        folder.mkdir(exist_ok=True)
        for name in INPUT_TABLES:
            pq.write_table(self._arrow(name), folder / f"{name}.parquet")
        return str(folder)

    def frame(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.createDataFrame(self._arrow(name), to_ddl(INPUT_TABLES[name]))

    def _arrow(self, name: str) -> pa.Table:
        schema = pa.schema(
            {
                column: _ARROW_TYPES[data_type]
                for column, data_type in INPUT_TABLES[name].items()
            }
        )
        return pa.Table.from_pylist(self.rows[name], schema)


def generate_messy_tables(seed: int) -> Tables:
    """Generate random low-cardinality data so that ties, duplicates, nulls and boundary values are common."""
    rng, tables = random.Random(seed), Tables()
    # Dates are an attribution window, a week or a month apart, and span a daylight saving time transition.
    days = [
        "03-03",
        "03-09",
        "03-10",
        "03-11",
        "03-17",
        "04-09",
        "04-16",
        "05-01",
        "05-19",
        "05-20",
        "06-03",
        "06-30",
    ]
    time_offsets = [
        timedelta(0),
        timedelta(minutes=30),
        timedelta(hours=12),
        timedelta(hours=12, seconds=20),
    ]
    timestamps = [
        make_timestamp(day) + offset
        for day in days
        for offset in [*time_offsets, timedelta(days=1, microseconds=-1)]
    ]
    customers = [*range(-2, 14), *[2**40] * 8]
    products = list(_PRODUCTS_BY_NAME)
    product_codes = [
        "pills_30",
        "gepard_term",
        "gepard_save",
        "gepard_saved_plus",
        "CSK-02",
    ]
    campaign_codes = ["C1", "C2", "C3", "C4", "c4", "～", "🎁"]
    campaign_names = [
        "Q1 PS pills",
        "Зима Gepard",
        "LN_весна",
        "Lion 🎁",
        "Lion ～",
        "Monkey",
        "x casatka x",
        "",
    ]

    def choice_or_null(values):
        return None if rng.random() < 0.06 else rng.choice(values)

    def add_random_rows(table: str, count: int, **choices) -> None:
        for _ in range(count):
            tables.add(
                table,
                **{
                    column: choice_or_null(values) for column, values in choices.items()
                },
            )

    add_random_rows(
        "contact_history",
        420,
        contact_id=range(-5, 300),
        channel_cd=["telegramm", "telepathy"] * 6
        + ["email", "sms", "mob_app", "Telegramm", ""],
        contact_history_status_cd=["SENT", "HELD"],
        contact_dttm=timestamps,
        ctrl_grp_flg=[0, 0, 0, 0, 1, 2],
        customer_id=customers,
        delivery_status=["SENT", "READ", "READ", "FAILED", "failed"],
        participant_id=range(9000),
    )
    for row in rng.sample(tables.rows["contact_history"], 60):
        overrides = rng.choice(
            [
                {"delivery_status": "FAILED"},
                {"ctrl_grp_flg": 1},
                {"channel_cd": "telepathy"},
            ]
        )
        tables.add("contact_history", **{**row, **overrides})
    add_random_rows(
        "contact_offers",
        420,
        contact_id=range(-5, 310),
        offer_id=range(-5, 150),
        campaign_cd=[*campaign_codes, "C9"],
    )
    add_random_rows(
        "personal_offers",
        190,
        offer_id=range(-5, 160),
        participant_id=range(5),
        product_cd=product_codes,
    )
    flags = dict.fromkeys(REACTION_FLAGS, [0, 0, 0, 1])
    add_random_rows(
        "customer_reactions",
        900,
        offer_id=range(150),
        gold_customer_id=customers,
        **flags,
    )
    add_random_rows(
        "client_register", 20, gold_customer_id=range(-2, 14), branch_entity_id=range(5)
    )
    tables.add("client_register", gold_customer_id=2**40, branch_entity_id=1)
    add_random_rows("branch_dict", 5, branch_id=range(4), branch_nm=["Север", "Юг"])
    add_random_rows(
        "product_dict", 5, product_cd=product_codes, product_name=["Лайт", "Макси"]
    )
    add_random_rows(
        "campaigns", 12, campaign_cd=campaign_codes, campaign_nm=campaign_names
    )
    labels = [*products, "pills", "pills", "gepard", "No product", "Pills"]
    add_random_rows(
        "campaign_dict",
        80,
        campaign_nm=campaign_names + product_codes,
        product_cd=product_codes,
        crm_prod_nm=labels,
    )
    add_random_rows("batch_contacts", 500, customer_id=customers, contact_dt=timestamps)
    for row in tables.rows["batch_contacts"]:
        row["crm_prod_nm"] = rng.choice([*products, "pills", "walrus"])
    add_random_rows(
        "mobile_offers",
        200,
        gold_customer_id=customers,
        creation_dt=[
            *map(str, timestamps),
            "2024-03-10",
            " 2024-03-10T00:30:00.0 ",
            "2024-02-30",
            "17.03.2024",
            "",
        ],
        offer_id=[
            "12",
            "012",
            "11.5",
            " 12.0 ",
            "-0.5",
            "7",
            "8",
            "9" * 19,
            "OF-7",
            "1e3",
            "",
        ],
        product_cd=[*product_codes, "Rejected", "Convert", "convert"],
        campaign_cd=campaign_codes[-2:],
    )
    tariffs = ["Накопительный", "НАКОПИТЕЛЬНЫЙ", "Накопительный "]
    tariffs += ["Для малышей", "Старт\nВзрослый", " старт", "Старт", ""]
    amounts = [
        0.0,
        1.005,
        2.675,
        -0.125,
        100.0,
        2500.5,
        7e6,
        float("nan"),
        float("inf"),
        1e30,
    ]
    for _ in range(600):
        issue = (
            (
                choice_or_null(range(200)),
                choice_or_null([*timestamps, make_timestamp("07-01")]),
                choice_or_null(amounts),
            )
            if rng.random() < 0.6
            else (None,) * 3
        )
        product = rng.choice([*products, "pills"])
        tables.request(
            choice_or_null(range(120)),
            choice_or_null(customers),
            choice_or_null(timestamps),
            product,
            choice_or_null(tariffs),
            issue,
            start_dt=choice_or_null(timestamps),
        )
    tables.add(
        "product_requests",
        feed="walrus",
        request_id=1,
        customer_id=1,
        request_dt=timestamps[0],
        issue_sum=5.0,
    )

    # Add low-activity customers whose latest offer is not masked by others and whose recipient ids link transitively.
    for customer in range(1000, 1040):
        for contact_id in rng.sample(range(customer * 100, customer * 100 + 9), 2):
            extra_columns = {
                "ctrl_grp_flg": choice_or_null([0, 0, 1]),
                "participant_id": choice_or_null(range(90)),
            }
            tables.touch(
                contact_id, customer, choice_or_null(timestamps[:9]), **extra_columns
            )
            add_random_rows(
                "customer_reactions",
                2,
                offer_id=[contact_id + 10],
                gold_customer_id=[customer],
                **flags,
            )
        tables.request(
            customer, customer, choice_or_null(timestamps[:9]), rng.choice(products)
        )

    for rows in tables.rows.values():
        rows.extend(rng.sample(rows, len(rows) // 15))
        rng.shuffle(rows)

    channels = ["telegramm", "telepathy", "sms", "Telepathy"]
    waves = [make_timestamp("06-24"), make_timestamp("07-01"), make_timestamp("07-08")]
    add_random_rows(
        "channel_costs",
        30,
        channel_cd=channels,
        cost_cents=[-5, 0, 7, 120, 2**62],
        valid_from=timestamps[3:20:3],
    )
    add_random_rows(
        "channel_capacities",
        60,
        booking_id=range(40),
        channel_cd=channels,
        wave_dttm=waves,
        slot_cnt=range(-1, 4),
    )
    return tables
