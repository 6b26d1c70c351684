"""Star-schema queries over the reservation fact table and its dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulse.operators.joins import bounded_broadcast


def count_by_dimension(fact: DataFrame, dim: DataFrame, key: str, label: str,
                       count_name: str = "n") -> DataFrame:
    """Fact rows per dimension label (inner join: facts without a dimension row drop out),
    most frequent first. The dimension is broadcast after a size check, so the fact table
    is never shuffled, only per-label partial counts."""
    d = bounded_broadcast(dim.select(key, label))
    return (fact.select(key).join(d, key, "inner")
            .groupBy(label).agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.desc(count_name), F.asc(label)))


def clean_label(c: str):
    """A free-text label compared without case or surrounding spaces; null stays null."""
    return F.lower(F.trim(F.col(c)))


def revenue_by_channel(fact: DataFrame, channel: str = "desc_canal",
                       amount: str = "importe", cancelled: str = "fecha_cancelacion") -> DataFrame:
    """Per sales channel (case and surrounding spaces ignored; a missing channel is its own
    group): reservations, cancelled ones, and the revenue of the kept ones with a positive
    amount. Largest revenue first."""
    kept = F.col(cancelled).isNull() & (F.col(amount) > 0)
    return (fact.groupBy(clean_label(channel).alias("channel"))
            .agg(F.count(F.lit(1)).alias("reservations"),
                 F.count(F.col(cancelled)).alias("cancelled"),
                 F.coalesce(F.sum(F.when(kept, F.col(amount))), F.lit(0))
                 .cast("decimal(22,2)").alias("revenue"))
            .orderBy(F.desc("revenue"), F.asc_nulls_last("channel")))


def departs_after_arrival() -> Column:
    """Whether a reservation's dates make a stay of at least one night; missing dates don't."""
    return F.coalesce(F.col("fecha_salida") > F.col("fecha_entrada"), F.lit(False))


def nightly_occupancy(reservations: DataFrame, hotels: DataFrame) -> DataFrame:
    """Per hotel and night: stays, rooms, guests and the revenue that falls on the night, an
    equal part of each stay's amount. Cancelled reservations don't count. Nights are added up
    on the map side, so the shuffle carries hotels and nights, not stays."""
    stays = reservations.where(departs_after_arrival() & F.col("fecha_cancelacion").isNull())
    nights = F.datediff("fecha_salida", "fecha_entrada")
    amount = F.coalesce(F.col("importe").cast("double"), F.lit(0.0)) / nights
    guests = F.coalesce("adultos", F.lit(0)) + F.coalesce("menores", F.lit(0))
    per_night = (
        stays.select("id_hotel", F.explode(F.sequence("fecha_entrada", F.date_sub("fecha_salida", 1)))
                     .alias("night"), F.coalesce("habitaciones", F.lit(0)).alias("rooms"),
                     guests.alias("guests"), amount.alias("revenue"))
        .groupBy("id_hotel", "night")
        .agg(F.count(F.lit(1)).alias("stays"), F.sum("rooms").alias("rooms"),
             F.sum("guests").alias("guests"), F.sum("revenue").alias("revenue")))
    names = bounded_broadcast(hotels.groupBy("id_hotel").agg(F.min("desc_hotel").alias("desc_hotel")))
    return per_night.join(names, "id_hotel", "left").select(
        "id_hotel", "night", "desc_hotel", "stays", "rooms", "guests", "revenue")


def primary_key_values(table: DataFrame, key: str) -> DataFrame:
    """Distinct values of a primary key with their rows ``n`` and whether they are ``broken``:
    null, or in more than one row."""
    return (table.groupBy(F.col(key).alias("value")).agg(F.count(F.lit(1)).alias("n"))
            .withColumn("broken", F.col("value").isNull() | (F.col("n") > 1)))


def foreign_key_values(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Distinct values of a foreign key with their rows ``n`` and whether they are ``broken``:
    not null and missing from the dimension."""
    known = dim.select(F.col(key).alias("value"), F.lit(True).alias("known")).distinct()
    return (fact.groupBy(F.col(key).alias("value")).agg(F.count(F.lit(1)).alias("n"))
            .join(known, "value", "left")
            .select("value", "n", (F.col("value").isNotNull() & F.col("known").isNull())
                    .alias("broken")))


def key_summary(values: DataFrame, table: str, key: str, kind: str) -> DataFrame:
    """One row for a key: the rows of its table and those that break it."""
    def rows(n):
        return F.coalesce(F.sum(n), F.lit(0)).cast("bigint")
    return values.agg(rows("n").alias("row_count"),
                      rows(F.when(F.col("broken"), F.col("n"))).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
        F.lit(kind).alias("key_kind"), "row_count", "violations")


def rows_with_broken_keys(fact: DataFrame, keys: dict[str, DataFrame]) -> DataFrame:
    """Rows of ``fact`` in which one of the ``keys`` has a broken value. Broken values are
    usually few, and then the fact table isn't shuffled."""
    found, broken = fact, F.lit(False)
    for key, values in keys.items():
        bad = values.where("broken").select(F.col("value").alias(f"_{key}"),
                                            F.lit(True).alias(f"_bad_{key}"))
        found = found.join(bounded_broadcast(bad), F.col(key).eqNullSafe(F.col(f"_{key}")), "left")
        broken = broken | F.col(f"_bad_{key}").isNotNull()
    return found.where(broken).select(*fact.columns)
