"""Plan the next campaign wave by assigning products and channels to customers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchmark.audits.pressure import (
    CONTACT_LIMIT,
    LIMIT_WINDOW_HOURS,
    get_sent_contacts,
)
from touchmark.functions.days import truncate_to_day, hours_interval, start_of_day
from touchmark.functions.measures import total
from touchmark.models.habits import HABIT_LEVELS, daily_habits, habit_level, with_habits
from touchmark.operators.capacity import assign_within_capacity
from touchmark.operators.joins import (
    build_dimension_grid,
    skew_safe_join,
    union_by_name,
)
from touchmark.operators.touches import JOURNEY_KEY, filter_delivered
from touchmark.plans.mart import Mart, Source
from touchmark.schemas import AMOUNT
from touchmark.scratch import pin

# Prior weight, in touches, for smoothing a habit level's response rate toward its product and channel's rate.
_PRIOR_TOUCHES = 50


def allocate_offers_under_capacity(
    spark: SparkSession,
    source: Source,
    capacities: Mapping[str, int] | None = None,
    wave_day: str | None = None,
) -> DataFrame:
    """Assign at most one product and channel to each registered customer, maximizing total expected value.

    An offer's ``expected_sum`` is its ``response_rate`` times the product's mean issued amount per request.
    The rate is estimated from past touches with the same product, channel and habit level (request
    frequency). Customers are excluded if one more contact would exceed the frequency cap. The solution
    is exact: no other allocation within the capacities has a greater total.

    Args:
        spark: The Spark session.
        source: The directory containing the source tables, or a ``Mart``.
        capacities: The maximum number of contacts per channel. Defaults to the capacity booked for
            the wave in ``channel_capacities``.
        wave_day: The date of the wave; only earlier data is used. Defaults to the first booked wave
            after the last contact, or the day after that contact if ``capacities`` is given.
    """
    mart = Mart.of(spark, source)
    history = mart.table("contact_history")
    known_channels = list(mart.settings.channel_windows)
    if capacities is not None and (
        not capacities
        or set(capacities) - set(known_channels)
        or min(capacities.values()) < 0
    ):
        raise ValueError(
            f"Capacities must give 0 or more contacts to some of {known_channels}, got {dict(capacities)}"
        )
    next_day = F.date_add(truncate_to_day(F.max("contact_dttm")), 1)
    day = date.fromisoformat(wave_day) if wave_day else history.agg(next_day).first()[0]
    if capacities is None:
        blocks = _booked_blocks(mart.table("channel_capacities"), known_channels)
        if not wave_day:
            day = blocks.filter(F.col("day") >= day).agg(F.min("day")).first()[0]
        booked_slots = dict(
            blocks.filter(F.col("day") == day)
            .groupBy("channel_cd")
            .sum("slot_cnt")
            .collect()
        )
        capacities = {
            channel: booked_slots.get(channel, 0) for channel in known_channels
        }
    wave_start = start_of_day(F.lit(day))

    channels = list(capacities)
    offers = _best_offers(
        _eligible_customers(mart, wave_start),
        _estimate_offer_values(mart, channels, wave_start),
        channels,
    )
    assignments = assign_within_capacity(
        offers, "customer_id", F.col("offers.cents"), list(capacities.values())
    )
    offer = F.get("offers", "option")
    return assignments.select(
        "customer_id",
        offer["crm_prod_nm"].alias("crm_prod_nm"),
        F.get(F.lit(channels), "option").alias("channel_cd"),
        offer["response_rate"].alias("response_rate"),
        (offer["cents"].cast(AMOUNT) / 100).cast(AMOUNT).alias("expected_sum"),
        F.get(F.lit(list(capacities.values())), "option")
        .cast("bigint")
        .alias("channel_capacity"),
    )


def _booked_blocks(bookings: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Return distinct blocks with positive capacity and their wave ``day``. Different blocks sharing an ID are kept."""
    blocks = bookings.select(
        "booking_id",
        "channel_cd",
        truncate_to_day("wave_dttm").alias("day"),
        "slot_cnt",
    )
    return blocks.filter(
        F.col("channel_cd").isin(*channels) & (F.col("slot_cnt") > 0)
    ).distinct()


def _estimate_offer_values(
    mart: Mart, channels: Sequence[str], wave_start: Column
) -> DataFrame:
    """Estimate the ``response_rate`` and expected ``cents`` for each product, channel and habit level."""
    closed_touches = pin(
        filter_delivered(mart.dated_touches).filter(F.col("window_end") <= wave_start)
    )
    products = mart.settings.product_names
    grid = build_dimension_grid(
        closed_touches.sparkSession,
        crm_prod_nm=products,
        channel_cd=channels,
        own_habit=HABIT_LEVELS,
    )
    counts = (
        union_by_name(
            grid,
            with_habits(closed_touches, daily_habits(closed_touches, mart.requests)),
        )
        .groupBy(grid.columns)
        .agg(
            F.count("responded").alias("touches"),
            F.count_if("responded").alias("responses"),
        )
    )
    offer_window = Window.partitionBy("crm_prod_nm", "channel_cd")
    prior_rate = F.try_divide(
        F.sum("responses").over(offer_window), F.sum("touches").over(offer_window)
    )
    smoothed_rate = (F.col("responses") + _PRIOR_TOUCHES * prior_rate) / (
        F.col("touches") + _PRIOR_TOUCHES
    )
    issued_amount = F.when(F.col("issue_dt") < wave_start, F.col("issue_sum"))
    value_per_request = (
        mart.current_requests.filter(F.col("request_dt") < wave_start)
        .groupBy("crm_prod_nm")
        .agg((total(issued_amount).cast("double") / F.count("*")).alias("money"))
    )
    rates = counts.select(*grid.columns, smoothed_rate.alias("response_rate")).join(
        value_per_request, "crm_prod_nm"
    )
    return rates.withColumn(
        "cents",
        F.round(100 * F.col("response_rate") * F.col("money")).try_cast("bigint"),
    )


def _eligible_customers(mart: Mart, wave_start: Column) -> DataFrame:
    """Return the registered customers below the frequency cap, with their ``own_habit`` for each product."""
    contact_time = F.col("contact_dttm")
    products = mart.settings.product_names
    recent_contacts = get_sent_contacts(mart.table("contact_history")).filter(
        (contact_time > wave_start - hours_interval(LIMIT_WINDOW_HOURS))
        & (contact_time <= wave_start)
    )
    past_requests = mart.requests.filter(F.col("request_dt") < wave_start).select(
        *JOURNEY_KEY, truncate_to_day("request_dt").alias("day")
    )
    registered = mart.table("client_register").selectExpr(
        "gold_customer_id AS customer_id", "true AS registered"
    )
    request_days = F.array(
        *(F.count_if(F.col("crm_prod_nm") == product) for product in products)
    )
    observed_days = F.datediff(
        truncate_to_day(wave_start), past_requests.agg(F.min("day")).scalar()
    )
    return (
        union_by_name(registered, recent_contacts, past_requests.distinct())
        .dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            (F.bool_or("registered") & (F.count("contact_id") < CONTACT_LIMIT)).alias(
                "open"
            ),
            F.map_from_arrays(F.lit(products), request_days).alias("request_days"),
        )
        .filter("open")
        .select("customer_id", F.explode("request_days").alias("crm_prod_nm", "days"))
        .select(
            *JOURNEY_KEY, habit_level(F.col("days"), observed_days).alias("own_habit")
        )
    )


def _best_offers(
    customers: DataFrame, offer_values: DataFrame, channels: Sequence[str]
) -> DataFrame:
    """Return each customer's highest-value offer per channel in the array column ``offers``."""
    offer = F.struct("cents", "crm_prod_nm", "response_rate")
    best_per_channel = (
        F.max(F.when(F.col("channel_cd") == channel, offer)) for channel in channels
    )
    candidates = skew_safe_join(
        customers,
        offer_values.filter("cents > 0"),
        ["crm_prod_nm", "own_habit"],
        "inner",
    )
    return candidates.groupBy("customer_id").agg(
        F.array(*best_per_channel).alias("offers")
    )
