"""The transit star schema: staging (silver) and the gold dimensions and facts.

Raw tap records arrive with the fare system's camelCase export names. The
staging model cleans them; the gold models are built from staging only.
Every function returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregate.functions.calendar import calendar_day, is_weekend, weekday_name
from faregate.functions.values import whole_amount
from faregate.operators.cleaning import (
    Pair,
    apply_donors,
    cast_columns,
    deduplicate,
    fill_unknown,
    first_by_order,
    pair_donors,
    rename_columns,
    require_keys,
)
from faregate.operators.dimensions import (
    collapse_by_key,
    label_unknown_member,
    observed_dates,
    stack_roles,
)
from faregate.operators.joins import bounded_lookup

# The 22 raw tap columns, in export order, with their types.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("transID", T.StringType()),
        T.StructField("payCardID", T.LongType()),
        T.StructField("payCardBank", T.StringType()),
        T.StructField("payCardName", T.StringType()),
        T.StructField("payCardSex", T.StringType()),
        T.StructField("payCardBirthdate", T.IntegerType()),
        T.StructField("corridorID", T.StringType()),
        T.StructField("corridorName", T.StringType()),
        T.StructField("direction", T.IntegerType()),
        T.StructField("tapInStops", T.StringType()),
        T.StructField("tapInStopsName", T.StringType()),
        T.StructField("tapInStopsLat", T.DoubleType()),
        T.StructField("tapInStopsLon", T.DoubleType()),
        T.StructField("stopStartSeq", T.IntegerType()),
        T.StructField("tapInTime", T.TimestampNTZType()),
        T.StructField("tapOutStops", T.StringType()),
        T.StructField("tapOutStopsName", T.StringType()),
        T.StructField("tapOutStopsLat", T.DoubleType()),
        T.StructField("tapOutStopsLon", T.DoubleType()),
        T.StructField("stopEndSeq", T.IntegerType()),
        T.StructField("tapOutTime", T.TimestampNTZType()),
        T.StructField("payAmount", T.DoubleType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Raw export name -> staging name, in staging column order.
STAGING_NAMES = [
    ("transID", "transaction_id"),
    ("payCardID", "card_id"),
    ("payCardBank", "card_bank_name"),
    ("payCardName", "card_holder_name"),
    ("payCardSex", "customer_gender"),
    ("payCardBirthdate", "customer_birthdate"),
    ("payAmount", "payment_amount"),
    ("tapInStopsLat", "tap_in_latitude"),
    ("tapInStopsLon", "tap_in_longitude"),
    ("tapOutStopsLat", "tap_out_latitude"),
    ("tapOutStopsLon", "tap_out_longitude"),
    ("corridorName", "corridor_name"),
    ("corridorID", "corridor_id"),
    ("direction", "direction"),
    ("tapInStopsName", "tap_in_name"),
    ("tapInStops", "tap_in_id"),
    ("stopStartSeq", "tap_in_sequence"),
    ("stopEndSeq", "tap_out_sequence"),
    ("tapOutStopsName", "tap_out_name"),
    ("tapOutStops", "tap_out_id"),
    ("tapInTime", "tap_in_timestamp"),
    ("tapOutTime", "tap_out_timestamp"),
]
STAGING_COLUMNS = [new for _, new in STAGING_NAMES]

# Raw (code, name) pairs that repair each other.
REPAIR_PAIRS = [
    ("corridorID", "corridorName"),
    ("tapInStops", "tapInStopsName"),
    ("tapOutStops", "tapOutStopsName"),
]

# Unknown-member sentinels of the staging model (the tap-out name has a
# lower-case "out"), and the label of the unknown station.
UNKNOWN_KEY = "-1"
SENTINELS = {
    "corridor_id": UNKNOWN_KEY,
    "corridor_name": "Unknown Route",
    "tap_in_id": UNKNOWN_KEY,
    "tap_in_name": "Unknown Tap In Name",
    "tap_out_id": UNKNOWN_KEY,
    "tap_out_name": "Unknown Tap out Name",
}
UNKNOWN_STATION_NAME = "Unknown/Glitch Station"

# Staging casts: coordinates to DOUBLE and tap times to wall-clock timestamps.
STAGING_TYPES = {
    "tap_in_latitude": "double",
    "tap_in_longitude": "double",
    "tap_out_latitude": "double",
    "tap_out_longitude": "double",
    "tap_in_timestamp": "timestamp_ntz",
    "tap_out_timestamp": "timestamp_ntz",
}

# Deduplication keys and the leading sort columns that pick the survivor.
DEDUP_ORDER = {
    "card_id": ("payCardID", ["tapInTime", "transID"]),
    "transaction_id": ("transID", ["tapInTime", "payCardID"]),
}


@dataclass(frozen=True)
class StagingOptions:
    """How staging resolves duplicates and missing keys.

    The defaults keep one trip per card and let rows with a missing partner
    value form one donor group. ``CORRECTED`` keeps one row per transaction
    and gives rows with a missing partner no donor.
    """

    dedup_key: str = "card_id"
    null_group: bool = True
    strict_casts: bool = True


DEFAULT = StagingOptions()
CORRECTED = StagingOptions(dedup_key="transaction_id", null_group=False)


def cardholder_rows(raw: DataFrame) -> DataFrame:
    """Tap rows that carry a card; a trip without a card never happened."""
    return require_keys(raw, ["payCardID"])


def survivor_order(dedup_key: str) -> tuple[str, list]:
    key, first = DEDUP_ORDER[dedup_key]
    return key, first_by_order(first, RAW_COLUMNS)


def deduplicate_taps(raw: DataFrame, dedup_key: str = "card_id") -> DataFrame:
    """One whole raw row per card (or per transaction code) with a fixed survivor.

    The survivor has the earliest tap-in, then the smallest transaction code
    (or card), then the remaining columns ascending, NULLs last.
    """
    key, order = survivor_order(dedup_key)
    return deduplicate(raw, [key], order)


def repair_donors(kept: DataFrame, options: StagingOptions = DEFAULT) -> tuple[DataFrame, bool]:
    """Donor values for the code/name pairs, from all card-holding rows.

    Returns the donor table written to the checkpoint folder (so the planner
    broadcasts it when its measured size is small) and the broadcast hint to
    use with it. Its size follows the route network, not the number of taps.
    """
    donors = pair_donors(kept, REPAIR_PAIRS, null_group=options.null_group)
    return bounded_lookup(donors)


def stage_trips_with_raw(raw: DataFrame, options: StagingOptions = DEFAULT) -> DataFrame:
    """Staging columns plus the surviving row's raw codes and names.

    Order of work: drop card-less rows; compute donors from all kept rows;
    keep one survivor per key; repair the survivor's codes and names from the
    donors (reading only original values); rename, cast, default the fare and
    fill sentinels. Donors come from all kept rows, so repairing after
    deduplication gives the same values as repairing before, on far fewer rows.
    """
    kept = cardholder_rows(raw.select(RAW_COLUMNS))
    donors, small = repair_donors(kept, options)
    return stage_survivors(deduplicate_taps(kept, options.dedup_key), donors, options, small)


def stage_survivors(
    survivors: DataFrame, donors: DataFrame, options: StagingOptions = DEFAULT, small: bool = False, codes_of: Sequence[Pair] = ()
) -> DataFrame:
    """Raw rows as staging has them: repaired from a donor table, renamed, cast and filled up.

    For readers that need some codes only, ``codes_of`` names their pairs; nothing else is repaired then.
    """
    pairs = [(name, code) for code, name in codes_of] or REPAIR_PAIRS
    paired = [code for code, _ in codes_of] or [c for pair in REPAIR_PAIRS for c in pair]
    repaired = apply_donors(
        survivors, donors, pairs, options.null_group, small, both_ways=not codes_of,
        into={c: f"__filled_{c}" for c in paired},
    )
    staged = repaired.select(
        *[
            F.col(f"__filled_{src}").alias(dst) if src in paired else F.col(src).alias(dst)
            for src, dst in STAGING_NAMES
        ],
        *[F.col(src).alias(f"raw_{src}") for src in paired],
    )
    staged = staged.withColumn(
        "payment_amount", whole_amount("payment_amount", options.strict_casts)
    )
    staged = cast_columns(staged, STAGING_TYPES, options.strict_casts)
    return fill_unknown(staged, SENTINELS)


def stage_trips(raw: DataFrame, options: StagingOptions = DEFAULT) -> DataFrame:
    """The staging (silver) relation: one cleaned row per card (or transaction)."""
    return stage_trips_with_raw(raw, options).select(STAGING_COLUMNS)


def staging_renames(raw: DataFrame) -> DataFrame:
    """The 22 raw columns under their staging names, values and types unchanged."""
    return rename_columns(raw, STAGING_NAMES)


CARD_ATTRIBUTES = ["card_bank_name", "customer_birthdate"]
STATION_ATTRIBUTES = ["station_name", "corridor_id", "corridor_name", "station_latitude", "station_longitude"]


def dim_cards(stg: DataFrame) -> DataFrame:
    """One row per card with its greatest bank name and birth year.

    Staging is already hash-partitioned by card after the card-level
    deduplication, so this aggregate adds no shuffle there.
    """
    return collapse_by_key(stg, "card_id", CARD_ATTRIBUTES)


STATION_ROLES = {
    "tap_in": {
        "station_id": "tap_in_id",
        "station_name": "tap_in_name",
        "station_latitude": "tap_in_latitude",
        "station_longitude": "tap_in_longitude",
    },
    "tap_out": {
        "station_id": "tap_out_id",
        "station_name": "tap_out_name",
        "station_latitude": "tap_out_latitude",
        "station_longitude": "tap_out_longitude",
    },
}


def station_sightings(
    stg: DataFrame,
    shared: tuple[str, ...] = ("corridor_id", "corridor_name"),
    role_col: str | None = None,
) -> DataFrame:
    """Tap-in and tap-out stop sightings stacked under common names, one scan."""
    stacked = stack_roles(stg, STATION_ROLES, shared=shared, role_col=role_col)
    return stacked.where(F.col("station_id").isNotNull())


def dim_station(stg: DataFrame, with_corridor: bool = True) -> DataFrame:
    """One row per stop seen in either role, each attribute its own MAX.

    The unknown stop '-1' is labelled 'Unknown/Glitch Station'. The
    ``with_corridor=False`` shape is purely geographic.
    """
    shared = ("corridor_id", "corridor_name") if with_corridor else ()
    attrs = ["station_name", *shared, "station_latitude", "station_longitude"]
    dim = collapse_by_key(station_sightings(stg, shared), "station_id", attrs)
    dim = label_unknown_member(dim, "station_id", "station_name", UNKNOWN_STATION_NAME, UNKNOWN_KEY)
    return dim.select("station_id", *attrs)


def dim_station_geo(stg: DataFrame) -> DataFrame:
    return dim_station(stg, with_corridor=False)


def dim_date(stg: DataFrame) -> DataFrame:
    """One row per calendar day with any staged tap-in or tap-out, in date order."""
    return calendar(observed_dates(stg, ["tap_in_timestamp", "tap_out_timestamp"]))


def calendar(days: DataFrame) -> DataFrame:
    """The attributes of each ``date_key``, in date order."""
    d = F.col("date_key")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        weekday_name(d).alias("day_name"),
        F.when(is_weekend(d), F.lit(True)).otherwise(F.lit(False)).alias("is_weekend"),
    ).orderBy("date_key")


def dim_corridor(stg: DataFrame) -> DataFrame:
    """One row per route code with its greatest name ('-1' is an ordinary row)."""
    return collapse_by_key(stg, "corridor_id", ["corridor_name"])


def fct_transaction(stg: DataFrame, with_corridor: bool = False) -> DataFrame:
    """Staged trips that have a transaction code; ``date_key`` is the tap-in day."""
    facts = stg.where(F.col("transaction_id").isNotNull())
    date_key = calendar_day("tap_in_timestamp").alias("date_key")
    if with_corridor:
        return facts.select(
            "transaction_id", "card_id", date_key, "corridor_id", "tap_in_id", "tap_out_id",
            "customer_gender", F.col("payment_amount").cast("int").alias("payment_amount"),
        )
    return facts.select(
        "transaction_id", "card_id", "customer_gender",
        F.col("payment_amount").cast("int").alias("payment_amount"),
        date_key, "tap_in_id", "tap_out_id",
    )


def fct_transaction_corridor(stg: DataFrame) -> DataFrame:
    return fct_transaction(stg, with_corridor=True)
