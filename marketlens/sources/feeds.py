"""Vendor movers, aircraft states and radar frame lists, flattened to rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.jsonfn import is_number, parse_object, vtype
from ..functions.numeric import parse_number, parse_whole

MOVERS_PER_REPLY = 20


def _items_of(payloads: DataFrame, key: str) -> DataFrame:
    obj = (payloads.where(F.col("status") == 200)
           .select("fetched_at", F.element_at(parse_object("body"), F.lit(key)).alias("v")))
    return (obj.where(vtype(F.col("v")).startswith("ARRAY"))
            .select("fetched_at", F.try_variant_get("v", "$", "array<variant>").alias("items")))


def _field(item: Column, key: str, parse) -> tuple[Column, Column]:
    """(value, ok): 0 when the key is missing; ok is false when present but unusable."""
    raw = F.try_variant_get(item, f"$.{key}", "variant")
    text = F.try_variant_get(item, f"$.{key}", "string")
    present = raw.isNotNull()
    value = parse(text)
    return (F.when(present, value).otherwise(F.lit(0)),
            ~present | value.isNotNull())


def read_movers(payloads: DataFrame) -> DataFrame:
    """First 20 most-actively-traded items per reply, numeric strings parsed.

    A missing number is 0; a number that is present but null or malformed
    drops that item only.
    """
    items = _items_of(payloads, "most_actively_traded").select(
        "fetched_at", F.posexplode(F.slice("items", 1, MOVERS_PER_REPLY)).alias("pos", "it"))
    it = F.col("it")
    price, ok_p = _field(it, "price", parse_number)
    change, ok_c = _field(it, "change_amount", parse_number)
    pct, ok_pct = _field(it, "change_percentage",
                         lambda s: parse_number(F.regexp_replace(s, "%", "")))
    volume, ok_v = _field(it, "volume", parse_whole)
    rows = items.select(
        "fetched_at", F.col("pos").cast("int").alias("pos"),
        F.coalesce(F.try_variant_get(it, "$.ticker", "string"), F.lit("")).alias("ticker"),
        price.cast("double").alias("price"), change.cast("double").alias("change"),
        pct.cast("double").alias("change_pct"), volume.cast("bigint").alias("volume"),
        (ok_p & ok_c & ok_pct & ok_v).alias("_ok"))
    return rows.where("_ok").drop("_ok")


# Slots of an aircraft state array (counted from 0).
FLIGHT_SLOTS = {"callsign": 1, "origin": 2, "lon": 5, "lat": 6, "altitude_m": 7,
                "speed_ms": 9, "heading": 10}


def flight_snapshots(payloads: DataFrame) -> DataFrame:
    """Usable snapshots with their states as ``items``, those without aircraft included."""
    snaps = _items_of(payloads, "states")
    return snaps.where(F.forall("items", lambda x: vtype(x).startswith("ARRAY")))


def read_flight_states(payloads: DataFrame) -> DataFrame:
    """One row per aircraft state of each usable snapshot."""
    snaps = flight_snapshots(payloads)
    states = snaps.select("fetched_at", F.posexplode("items").alias("pos", "s"))
    s = F.col("s")

    def slot(i):
        return F.try_variant_get(s, f"$[{i}]", "variant")

    def number(i):
        v = slot(i)
        return F.when(is_number(v), F.try_variant_get(v, "$", "double"))

    cols = [F.try_variant_get(slot(FLIGHT_SLOTS[c]), "$", "string").alias(c)
            for c in ("callsign", "origin")]
    cols += [number(FLIGHT_SLOTS[c]).alias(c)
             for c in ("lon", "lat", "altitude_m", "speed_ms", "heading")]
    return states.select("fetched_at", F.col("pos").cast("int").alias("pos"), *cols)


def latest_radar_frame(payloads: DataFrame) -> DataFrame:
    """The last past frame of each usable radar snapshot: host + path and its time."""
    obj = (payloads.where(F.col("status") == 200)
           .select("fetched_at", parse_object("body").alias("o"))
           .where(F.col("o").isNotNull()))
    past = F.try_variant_get(F.element_at("o", F.lit("radar")), "$.past", "array<variant>")
    host = F.try_variant_get(F.element_at("o", F.lit("host")), "$", "string")
    df = obj.select("fetched_at", host.alias("host"), past.alias("past")).where(
        F.size("past") > 0)
    last = F.element_at("past", -1)
    secs = F.try_variant_get(last, "$.time", "double")
    return df.select(
        "fetched_at",
        F.concat("host", F.try_variant_get(last, "$.path", "string")).alias("url"),
        F.timestamp_micros((secs * F.lit(1e6)).cast("bigint")).alias("frame_ts"))
