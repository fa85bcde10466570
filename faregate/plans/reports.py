"""Check and audit reports over raw taps and the built models.

These make data problems visible: repeated codes, missing keys, orphans,
rows lost by deduplication, values filled from donors. Each is one
aggregate plan; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregate.functions.calendar import calendar_day
from faregate.functions.values import whole_amount
from faregate.operators.dimensions import stack_roles
from faregate.operators.joins import materialize
from faregate.operators.quality import check_accepted_values, check_unique, orphans
from faregate.plans.transit import (
    RAW_COLUMNS,
    SENTINELS,
    cardholder_rows,
    dim_cards,
    dim_corridor,
    dim_date,
    dim_station,
    deduplicate_taps,
)


def rows_to_frame(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def check_unique_transaction(stg: DataFrame) -> DataFrame:
    """Repeated non-null staging transaction codes and how often each occurs."""
    return check_unique(stg, "transaction_id")


def check_unique_raw_transid(raw: DataFrame) -> DataFrame:
    """Raw transaction codes on more than one row: ``n`` rows, ``distinct_rows`` different rows.

    ``distinct_rows = 1`` means the code only comes back as exact re-sent copies.
    Repeated codes are found first, so that whole rows of other codes never move.
    """
    whole_row = F.struct(*[F.col(c) for c in RAW_COLUMNS])
    repeated = materialize(check_unique(raw.select("transID"), "transID").select("transID"))
    return (
        raw.join(repeated, "transID", "left_semi")
        .groupBy("transID")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(whole_row).alias("distinct_rows"))
        .where(F.col("n") > 1)
    )


STAGING_NOT_NULL = [
    ("transaction_id", "error"),
    ("card_id", "error"),
    ("payment_amount", "error"),
    ("card_bank_name", "warn"),
]


def check_not_null_staging(stg: DataFrame) -> DataFrame:
    """NULL counts of the four checked staging columns, in one pass."""
    counts = stg.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c, _ in STAGING_NOT_NULL]
    )
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_rows"), F.lit(s).alias("severity"))
        for c, s in STAGING_NOT_NULL
    ]
    return counts.select(F.inline(F.array(*entries)))


def check_accepted_gender(stg: DataFrame) -> DataFrame:
    """Genders other than exactly 'M' or 'F' (missing ones ignored), with counts."""
    return check_accepted_values(stg, "customer_gender", ["M", "F"], where="customer_gender IS NOT NULL")


def check_station_orphans(fct: DataFrame, station: DataFrame) -> DataFrame:
    """Fact station keys, per role, with no row in the station dimension."""
    roles = {"tap_in": {"station_id": "tap_in_id"}, "tap_out": {"station_id": "tap_out_id"}}
    keys = stack_roles(fct, roles, shared=("card_id",), role_col="role")
    return orphans(keys, "station_id", station, "station_id", small=None).select("card_id", "role", "station_id")


def check_date_relationship(fct: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact rows whose non-null date has no calendar row."""
    return orphans(fct, "date_key", calendar, "date_key", small=None).select("card_id", "date_key")


def check_card_relationship(fct: DataFrame, cards: DataFrame) -> DataFrame:
    """Fact rows whose card has no card-dimension row (a join of two large sides)."""
    return orphans(fct, "card_id", cards, "card_id", small=False).select("card_id", "transaction_id")


def check_corridor_relationship(fct_corridor: DataFrame, corridors: DataFrame) -> DataFrame:
    """Corridor-keyed fact rows with a NULL route key ('null') or an unknown one ('orphan')."""
    missing = fct_corridor.where(F.col("corridor_id").isNull()).select(
        "card_id", "corridor_id", F.lit("null").alias("problem")
    )
    unknown = orphans(fct_corridor, "corridor_id", corridors, "corridor_id", small=None).select(
        "card_id", "corridor_id", F.lit("orphan").alias("problem")
    )
    return missing.unionByName(unknown)


def key_health(dim: DataFrame, name: str, key: str) -> DataFrame:
    """One row: the dimension's rows, repeated non-null keys and NULL keys."""
    per_key = dim.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
    ).select(F.lit(name).alias("dimension"), "rows", "duplicate_keys", "null_keys")


def check_dimension_keys(stg: DataFrame) -> DataFrame:
    """Primary-key health of every dimension built from staging."""
    return rows_to_frame(
        [
            key_health(dim_cards(stg), "dim_cards", "card_id"),
            key_health(dim_station(stg), "dim_station", "station_id"),
            key_health(dim_date(stg), "dim_date", "date_key"),
            key_health(dim_corridor(stg), "dim_corridor", "corridor_id"),
        ]
    )


def total(c: str | Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def check_raw_quality(raw: DataFrame) -> DataFrame:
    """The staging column checks applied to raw taps, as one row of counts.

    A first aggregate per transaction code carries the row-level counts, a
    second sums them, so repeated codes are found in the same single pass.
    """
    bad_gender = F.col("payCardSex").isNotNull() & ~F.col("payCardSex").isin("M", "F")
    per_code = raw.groupBy("transID").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("payCardID").isNull()).alias("null_card"),
        F.count_if(F.col("payAmount").isNull()).alias("null_fare"),
        F.count_if(F.col("payCardBank").isNull()).alias("null_bank"),
        F.count_if(bad_gender).alias("bad_gender_rows"),
    )
    return per_code.agg(
        total("n").alias("rows"),
        total(F.when(F.col("transID").isNull(), F.col("n"))).alias("null_trans_id"),
        total("null_card").alias("null_card"),
        total("null_fare").alias("null_fare"),
        total("null_bank").alias("null_bank"),
        F.count_if(F.col("transID").isNotNull() & (F.col("n") > 1)).cast("bigint").alias("repeated_trans_ids"),
        total("bad_gender_rows").alias("bad_gender_rows"),
    )


def layer_reconciliation(raw: DataFrame, stg: DataFrame, fct: DataFrame) -> DataFrame:
    """Rows, revenue and distinct cards of bronze, staging and fact side by side."""
    def layer(df: DataFrame, name: str, amount: Column, card: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(amount), F.lit(0)).cast("bigint").alias("revenue"),
            F.count_distinct(F.col(card)).alias("cards"),
        ).select(F.lit(name).alias("layer"), "rows", "revenue", "cards")

    return rows_to_frame(
        [
            layer(raw, "bronze", whole_amount("payAmount"), "payCardID"),
            layer(stg, "staging", F.col("payment_amount"), "card_id"),
            layer(fct, "fact", F.col("payment_amount"), "card_id"),
        ]
    )


def observed_dates_raw(raw: DataFrame) -> DataFrame:
    """Calendar days of any raw tap-in or tap-out, with tap-in and tap-out counts."""
    roles = {
        "in": {"date_key": "__in_day"},
        "out": {"date_key": "__out_day"},
    }
    days = raw.select(
        calendar_day("tapInTime").alias("__in_day"), calendar_day("tapOutTime").alias("__out_day")
    )
    stacked = stack_roles(days, roles, role_col="role").where(F.col("date_key").isNotNull())
    return stacked.groupBy("date_key").agg(
        F.count_if(F.col("role") == "in").cast("bigint").alias("taps_in"),
        F.count_if(F.col("role") == "out").cast("bigint").alias("taps_out"),
    )


IMPUTED = [
    ("corridor_id", "corridorID"),
    ("corridor_name", "corridorName"),
    ("tap_in_id", "tapInStops"),
    ("tap_in_name", "tapInStopsName"),
    ("tap_out_id", "tapOutStops"),
    ("tap_out_name", "tapOutStopsName"),
]


def imputation_report(stg_with_raw: DataFrame) -> DataFrame:
    """Per repaired column: survivors with a raw NULL, filled from donors or by sentinel."""
    aggs = []
    for col, raw_col in IMPUTED:
        was_null = F.col(f"raw_{raw_col}").isNull()
        got_sentinel = was_null & (F.col(col) == F.lit(SENTINELS[col]))
        aggs += [
            F.count_if(was_null).alias(f"{col}__raw"),
            F.count_if(was_null & ~(F.col(col) == F.lit(SENTINELS[col]))).alias(f"{col}__donor"),
            F.count_if(got_sentinel).alias(f"{col}__sentinel"),
        ]
    counts = stg_with_raw.agg(*aggs)
    entries = [
        F.struct(
            F.lit(col).alias("column_name"),
            F.col(f"{col}__raw").cast("bigint").alias("raw_nulls"),
            F.col(f"{col}__donor").cast("bigint").alias("donor_filled"),
            F.col(f"{col}__sentinel").cast("bigint").alias("sentinel_filled"),
        )
        for col, _ in IMPUTED
    ]
    return counts.select(F.inline(F.array(*entries)))


def card_trip_loss(raw: DataFrame) -> DataFrame:
    """Per card with more than one trip code: what card-level deduplication discards.

    Per-card totals come from partial aggregates over (card, code) pairs and
    fares; the survivor's fare comes from the same deduplication staging uses
    (a partial top-1 per card before the shuffle), so a card that taps every
    day never has to fit in one task. Both sides are keyed by card.
    """
    kept = cardholder_rows(raw)
    fare = whole_amount("payAmount")
    per_card = kept.groupBy("payCardID").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        (F.count_distinct("transID") + F.max(F.col("transID").isNull().cast("int"))).alias("distinct_trips"),
        F.sum(fare).alias("total"),
    )
    survivor = deduplicate_taps(kept, "card_id").select("payCardID", fare.alias("kept_fare"))
    return per_card.where(F.col("distinct_trips") > 1).join(survivor, "payCardID").select(
        F.col("payCardID").alias("card_id"),
        F.col("raw_rows").cast("bigint").alias("raw_rows"),
        F.col("distinct_trips").cast("bigint").alias("distinct_trips"),
        (F.col("distinct_trips") - 1).cast("bigint").alias("lost_trips"),
        (F.col("total") - F.col("kept_fare")).cast("bigint").alias("lost_revenue"),
    )
