"""Dashboard queries over the star schema.

Each takes gold DataFrames (fact and dimensions) and aggregates before it
joins: a fact is reduced to one row per day, route or stop first, so only
those small results meet the dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregate.functions.calendar import calendar_day
from faregate.functions.values import whole_amount
from faregate.operators.dimensions import join_dimension, join_roles, stack_roles, top_k


def revenue_and_trips(df: DataFrame, by: list[str]) -> DataFrame:
    return df.groupBy(*by).agg(
        F.sum("payment_amount").cast("bigint").alias("revenue"),
        F.count(F.lit(1)).alias("trips"),
    )


def daily_revenue(fct: DataFrame) -> DataFrame:
    """Fare income and trips per tap-in day; a NULL day forms its own row."""
    return revenue_and_trips(fct, ["date_key"])


def weekend_vs_weekday(fct: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Income and trips on weekend days against weekdays.

    The fact is first reduced to one row per day, then labelled by the
    calendar and summed again, so the join sees one row per day.
    """
    days = daily_revenue(fct)
    labelled = join_dimension(days, dim_date, "date_key", "date_key", {"is_weekend": "is_weekend"}, small=False)
    return labelled.groupBy("is_weekend").agg(
        F.sum("revenue").cast("bigint").alias("revenue"),
        F.sum("trips").cast("bigint").alias("trips"),
    )


def revenue_by_corridor(fct_corridor: DataFrame, dim_corridor: DataFrame) -> DataFrame:
    """Income and trips for every route present in the corridor-keyed fact."""
    routes = revenue_and_trips(fct_corridor, ["corridor_id"])
    named = join_dimension(
        routes, dim_corridor, "corridor_id", "corridor_id", {"corridor_name": "corridor_name"}, small=False
    )
    return named.select("corridor_id", "corridor_name", "revenue", "trips")


def busiest_corridors(fct_corridor: DataFrame, dim_corridor: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` routes with most trips, ties by route code; '-1' ranks like any other."""
    trips = fct_corridor.groupBy("corridor_id").agg(F.count(F.lit(1)).alias("trips"))
    best = top_k(trips, "trips", k, ["corridor_id"])
    named = join_dimension(
        best, dim_corridor, "corridor_id", "corridor_id", {"corridor_name": "corridor_name"}, fact_bounded=True
    )
    return named.select("corridor_id", "corridor_name", "trips").orderBy(F.desc("trips"), "corridor_id")


STOP_ROLES = {"tap_in": {"station_id": "tap_in_id"}, "tap_out": {"station_id": "tap_out_id"}}


def busiest_stops(fct: DataFrame, dim_station: DataFrame, role: str = "tap_in", k: int = 10) -> DataFrame:
    """The ``k`` stops with most taps as tap-in, tap-out or ``both``; ties by stop code.

    With ``both`` each trip counts once under each of its two stops (twice
    when they are equal); the roles are stacked in one scan.
    """
    roles = STOP_ROLES if role == "both" else {role: STOP_ROLES[role]}
    stops = stack_roles(fct, roles)
    taps = stops.groupBy("station_id").agg(F.count(F.lit(1)).alias("taps"))
    best = top_k(taps, "taps", k, ["station_id"])
    named = join_dimension(
        best, dim_station, "station_id", "station_id", {"station_name": "station_name"}, fact_bounded=True
    )
    return named.select("station_id", "station_name", "taps").orderBy(F.desc("taps"), "station_id")


def origin_destination_trips(fct: DataFrame) -> DataFrame:
    """Trips and income per (tap-in stop, tap-out stop) pair."""
    return fct.groupBy("tap_in_id", "tap_out_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("payment_amount").cast("bigint").alias("revenue"),
    )


def trips_with_stations(fct: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Each trip with its origin and destination stop attributes (count preserved).

    The station dimension is sized by the network; it is broadcast once its
    size is checked, and joined once per role.
    """
    dims = dim_station.select(
        "station_id",
        F.col("station_name").alias("name"),
        F.col("station_latitude").alias("latitude"),
        F.col("station_longitude").alias("longitude"),
    )
    out = join_roles(
        fct, dims, "station_id", {"origin_": "tap_in_id", "destination_": "tap_out_id"},
        ["name", "latitude", "longitude"],
    )
    return out.select(
        "transaction_id", "card_id", "date_key", "payment_amount",
        "tap_in_id", "origin_name", "origin_latitude", "origin_longitude",
        "tap_out_id", "destination_name", "destination_latitude", "destination_longitude",
    )


def trips_with_dimensions(
    fct_corridor: DataFrame, dim_cards: DataFrame, dim_date: DataFrame, dim_corridor: DataFrame
) -> DataFrame:
    """The corridor-keyed fact with card, calendar and route attributes (count preserved).

    Cards grow with the data, so that join stays a shuffle join (both sides
    are keyed by card). Calendar and routes are small and checked before
    they are broadcast.
    """
    out = join_dimension(
        fct_corridor, dim_cards, "card_id", "card_id",
        {"card_bank_name": "card_bank_name", "customer_birthdate": "customer_birthdate"},
        small=False,
    )
    out = join_dimension(out, dim_date, "date_key", "date_key", {"day_name": "day_name", "is_weekend": "is_weekend"})
    out = join_dimension(out, dim_corridor, "corridor_id", "corridor_id", {"corridor_name": "corridor_name"})
    return out.select(
        "transaction_id", "card_id", "card_bank_name", "customer_birthdate", "date_key",
        "day_name", "is_weekend", "corridor_id", "corridor_name", "payment_amount",
    )


def gender_by_corridor(fct_corridor: DataFrame, dim_corridor: DataFrame) -> DataFrame:
    """Trips per route split by the card holder's recorded sex, for planning
    women-only services: 'F', 'M', any other recorded value, and unrecorded.

    One partial aggregate per route, then the route names join the small result.
    """
    g = F.col("customer_gender")
    routes = fct_corridor.groupBy("corridor_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(g == "F").alias("female_trips"),
        F.count_if(g == "M").alias("male_trips"),
        F.count_if(g.isNotNull() & ~g.isin("F", "M")).alias("other_trips"),
        F.count_if(g.isNull()).alias("unrecorded_trips"),
    )
    named = join_dimension(
        routes, dim_corridor, "corridor_id", "corridor_id", {"corridor_name": "corridor_name"}, small=False
    )
    return named.select(
        "corridor_id", "corridor_name", "trips", "female_trips", "male_trips", "other_trips", "unrecorded_trips",
        (F.col("female_trips") / F.col("trips")).alias("female_share"),
    )


def hourly_tap_profile(stg: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Trips and income per hour of tap-in, for weekdays and weekend days apart.

    Trips are the staged rows with a transaction code (the trip fact's rows);
    rows are first reduced per (day, hour), then labelled by the calendar.
    """
    trips = stg.where(F.col("transaction_id").isNotNull() & F.col("tap_in_timestamp").isNotNull())
    per_hour = trips.groupBy(
        F.to_date("tap_in_timestamp").alias("date_key"), F.hour("tap_in_timestamp").alias("hour")
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("payment_amount").alias("revenue"))
    labelled = join_dimension(per_hour, dim_date, "date_key", "date_key", {"is_weekend": "is_weekend"}, small=False)
    return labelled.groupBy("is_weekend", "hour").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        F.sum("revenue").cast("bigint").alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("days"),
    )


def card_bank_share(fct: DataFrame, dim_cards: DataFrame) -> DataFrame:
    """Trips and income per tap-in day and card issuer, with the issuer's share
    of the day's trips, for the issuer reports.

    The card join is a shuffle join on the card key (both sides grow with the
    data and come out of staging keyed by card); the daily shares are a
    window over the small per-(day, issuer) result.
    """
    banked = join_dimension(fct, dim_cards, "card_id", "card_id", {"card_bank_name": "card_bank_name"}, small=False)
    per_bank = banked.groupBy("date_key", "card_bank_name").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("payment_amount").cast("bigint").alias("revenue"),
    )
    day = Window.partitionBy("date_key")
    return per_bank.select(
        "date_key", "card_bank_name", "trips", "revenue",
        (F.col("trips") / F.sum("trips").over(day)).alias("trip_share"),
    )


def revenue_restatements(deliveries: DataFrame) -> DataFrame:
    """Which delivery changed which day's income: by new trips, and by versions that replace earlier ones.

    A version that replaces another takes it out of its day and enters its own;
    both changes belong to its delivery. Versions without a card or tap-in time count nowhere.
    """
    trip = Window.partitionBy("transID").orderBy("arrival_no")
    counts = F.when(F.col("payCardID").isNotNull(), calendar_day("tapInTime"))
    versions = deliveries.where("transID IS NOT NULL").select("transID", "arrival_no", "delivery_id", counts.alias("day"), whole_amount("payAmount").cast("bigint").alias("fare"))
    before = versions.withColumns({"first": F.row_number().over(trip) == 1, "old_day": F.lag("day").over(trip), "old_fare": F.lag("fare").over(trip)})
    entry = lambda day, trips, fare: F.struct(F.col(day).alias("date_key"), F.lit(trips).alias("trips"), fare.alias("fare"))
    moves = before.select("delivery_id", "first", F.inline(F.array(entry("day", 1, F.col("fare")), entry("old_day", -1, -F.col("old_fare"))))).where("date_key IS NOT NULL")
    total = lambda value, first: F.coalesce(F.sum(F.when(F.col("first") == first, F.col(value))), F.lit(0)).cast("bigint")
    changes = {"new_trips": total("trips", True), "new_revenue": total("fare", True), "trips_change": total("trips", False), "revenue_change": total("fare", False)}
    found = moves.groupBy("delivery_id", "date_key").agg(*(c.alias(name) for name, c in changes.items()))
    return found.where(" OR ".join(f"{name} <> 0" for name in changes))
