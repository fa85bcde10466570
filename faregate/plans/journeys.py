"""How passengers move: load per route, missing exits, and journeys over several rides.

All of these take staged trips with one row for each trip (``transit.CORRECTED``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregate.functions.calendar import calendar_day
from faregate.plans.transit import UNKNOWN_KEY

#: A passenger who boards again within so many minutes of getting off is changing.
TRANSFER_MINUTES = 60


def corridor_peak_load(stg: DataFrame) -> DataFrame:
    """Most passengers under way at once for each route, direction and day of boarding, and since when.

    A passenger counts from the tap-in on, and no more at the tap-out. Boardings
    and exits are first summed by second, so however busy a route is, its day
    is a sweep over at most some ten thousand sums.
    """
    group = ["corridor_id", "direction", "date_key"]
    rides = stg.where("tap_in_timestamp < tap_out_timestamp").withColumn("date_key", calendar_day("tap_in_timestamp"))
    moves = F.array(
        F.struct(F.col("tap_in_timestamp").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("tap_out_timestamp").alias("at"), F.lit(-1).alias("change")),
    )
    sums = rides.select(*group, F.inline(moves)).groupBy(*group, "at").agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("boardings"))
    riders = F.sum("change").over(Window.partitionBy(*group).orderBy("at"))
    peak = F.min(F.struct((-F.col("riders")).alias("fewer"), "at"))
    found = sums.withColumn("riders", riders).groupBy(*group).agg(F.sum("boardings").alias("trips"), peak.alias("peak"))
    return found.select(*group, "trips", (-F.col("peak.fewer")).alias("peak_riders"), F.col("peak.at").alias("peak_start"))


def infer_missing_tap_outs(stg: DataFrame) -> DataFrame:
    """Where passengers without a tap-out probably got off: where their card boards next that day.

    After the day's last trip, that is where the day began (``basis`` 'return').
    No stop is inferred if it is unknown or the one the trip started from.
    """
    day = Window.partitionBy("card_id", calendar_day("tap_in_timestamp")).orderBy("tap_in_timestamp", F.asc_nulls_last("transaction_id"))
    trips = stg.where("tap_in_timestamp IS NOT NULL").select(
        "transaction_id", "card_id", "tap_in_id", "tap_in_timestamp", "tap_out_id", F.lead("tap_in_id").over(day).alias("next"), F.first("tap_in_id").over(day).alias("first")
    )
    stop = F.coalesce("next", "first")
    known = (stop != UNKNOWN_KEY) & (stop != F.col("tap_in_id"))
    basis = F.when(~known, "none").when(F.col("next").isNull(), "return").otherwise("next_trip")
    return trips.where(F.col("tap_out_id") == UNKNOWN_KEY).select("transaction_id", "card_id", "tap_in_id", "tap_in_timestamp", F.when(known, stop).alias("inferred_tap_out_id"), basis.alias("basis"))


def linked_journeys(stg: DataFrame, transfer_minutes: int = TRANSFER_MINUTES) -> DataFrame:
    """Rides joined into journeys: a ride goes on with the card's ride before if it starts soon after that one's end.

    A ride that starts before the last one ended, or after one without a tap-out, starts a new journey.
    """
    card = Window.partitionBy("card_id").orderBy("tap_in_timestamp", F.asc_nulls_last("transaction_id"))
    off = F.lag("tap_out_timestamp").over(card)
    soon = F.col("tap_in_timestamp").between(off, off + F.make_dt_interval(mins=F.lit(transfer_minutes)))
    rides = stg.where("tap_in_timestamp IS NOT NULL").withColumns({"starts": (~F.coalesce(soon, F.lit(False))).cast("int"), "ride": F.row_number().over(card)})
    first = F.min(F.struct("ride", "transaction_id", "tap_in_timestamp", "tap_in_id"))
    journeys = rides.withColumn("journey", F.sum("starts").over(card.rowsBetween(Window.unboundedPreceding, 0))).groupBy("card_id", "journey").agg(
        first.alias("first"), F.max(F.struct("ride", "tap_out_id")).alias("last"), F.count(F.lit(1)).alias("trips"), F.sum("payment_amount").cast("bigint").alias("revenue")
    )
    return journeys.select(
        F.col("first.transaction_id").alias("first_transaction_id"), "card_id", F.col("first.tap_in_timestamp").alias("started_at"),
        F.col("first.tap_in_id").alias("origin_id"), F.col("last.tap_out_id").alias("destination_id"), "trips", "revenue",
    )


def bridge_corridor_station(stg: DataFrame) -> DataFrame:
    """Which stops each route serves in each direction, their place along it, and how many board and get off.

    A trip finds its route and stop here in both roles, so joining on route, direction and stop
    never multiplies trips. The place is the sequence number that trips give most often.
    """
    sighting = lambda role, boards: F.struct(F.col(f"{role}_id").alias("station_id"), F.col(f"{role}_sequence").alias("place"), F.lit(boards).alias("boards"))
    stops = ["corridor_id", "direction", "station_id"]
    seen = stg.select("corridor_id", "direction", F.inline(F.array(sighting("tap_in", True), sighting("tap_out", False))))
    places = seen.groupBy(*stops, "place").agg(F.count(F.lit(1)).alias("n"), F.count_if("boards").alias("boardings"))
    usual = F.max(F.when(F.col("place").isNotNull(), F.struct("n", (-F.col("place")).alias("earlier"))))
    found = places.groupBy(*stops).agg(usual.alias("usual"), F.sum("boardings").alias("boardings"), (F.sum("n") - F.sum("boardings")).alias("alightings"))
    position = F.when(F.col("station_id") != UNKNOWN_KEY, -F.col("usual.earlier"))
    return found.select(*stops, position.alias("position"), "boardings", "alightings")
