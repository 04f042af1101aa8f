"""Product-event reports: page sequences, sessions, travel, properties, traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import json as fj
from cadence.functions.keys import surrogate_key
from cadence.functions.numeric import haversine_distance
from cadence.functions.text import regexp_instr
from cadence.functions.timestamps import hours_between
from cadence.functions.urls import url_host, url_parameter, url_path
from cadence.operators.sequence import ordered_sequence
from cadence.operators.staging import VIEWED_PAGE
from cadence.plans.staging import staged
from cadence.sources.raw import read_raw

API_DOCS_PATTERN = "/docs/api/[a-z]+"


def events(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Distinct stored events, optionally only some columns.

    Repeated deliveries are copies sharing a ``uuid``, so de-duplicating the
    projected columns (``uuid`` always included) keeps one row per event while
    the scan reads only those columns.
    """
    ev = read_raw(spark, root, "event_data")
    if columns:
        ev = ev.select("uuid", *[c for c in columns if c != "uuid"])
    return ev.distinct()


def device_page_occurrence(spark: SparkSession, root: str) -> DataFrame:
    """Page views numbered per device, with the device's next page-view time."""
    pv = staged(spark, root, "stage_event_data").where(
        (F.col("activity") == VIEWED_PAGE) & F.col("ts").isNotNull() & F.col("anonymous_customer_id").isNotNull())
    return ordered_sequence(pv.select("activity_id", "anonymous_customer_id", "ts"),
                            ["anonymous_customer_id"], "ts", ["activity_id"],
                            number="page_view_occurrence", following={"next_page_view_at": "ts"})


def session_page_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per session: entry and exit page, page views, start, end and device.

    Entry and exit rows come from ``min_by``/``max_by`` aggregates, which Spark
    combines map-side, so a very long session is not one sorted partition.
    """
    pv = staged(spark, root, "stage_event_data").where(
        (F.col("activity") == VIEWED_PAGE) & F.col("ts").isNotNull() & F.col("feature_session_id").isNotNull())
    order = F.struct("ts", "activity_id")
    row = F.struct(F.col("feature_path").alias("path"), F.col("anonymous_customer_id").alias("device"))
    g = pv.groupBy(F.col("feature_session_id").alias("session_id")).agg(
        F.min_by(row, order).alias("first"), F.max_by(row, order).alias("last"),
        F.count(F.lit(1)).cast("bigint").alias("page_views"),
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"))
    return g.select("session_id", F.col("first.device").alias("device"), "started_at", "ended_at",
                    F.col("first.path").alias("entry_path"), F.col("last.path").alias("exit_path"), "page_views")


def with_geo(df: DataFrame) -> DataFrame:
    v = fj.parse(F.col("properties"))
    return df.withColumn("__v", v).withColumn("lat", fj.typed_field(F.col("__v"), "$geoip_latitude", "double")) \
        .withColumn("lon", fj.typed_field(F.col("__v"), "$geoip_longitude", "double")).drop("__v")


def device_travel_distance(spark: SparkSession, root: str) -> DataFrame:
    """Distance and time between consecutive geo-located events of each device."""
    ev = with_geo(events(spark, root, "distinct_id", "ts", "properties")
                  .where(F.col("ts").isNotNull() & F.col("distinct_id").isNotNull()))
    ev = ev.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("uuid", "distinct_id", "ts", "lat", "lon")
    seq = ordered_sequence(ev, ["distinct_id"], "ts", ["uuid"],
                           previous={"prev_uuid": "uuid", "prev_ts": "ts", "prev_lat": "lat", "prev_lon": "lon"})
    seq = seq.where(F.col("prev_uuid").isNotNull())
    miles = haversine_distance(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"), "mi")
    km = haversine_distance(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"), "km")
    return seq.select("uuid", "distinct_id", "ts", "prev_uuid", miles.alias("distance_miles"),
                      km.alias("distance_km"),
                      hours_between(F.col("prev_ts"), F.col("ts")).alias("hours_since_prev"))


def event_properties_extract(spark: SparkSession, root: str) -> DataFrame:
    """Typed browser, OS, screen width and location fields from the properties JSON."""
    ev = events(spark, root, "properties").select("uuid", fj.parse(F.col("properties")).alias("v"))
    v = F.col("v")
    return ev.select("uuid", fj.typed_field(v, "$browser", "string").alias("browser"),
                     fj.typed_field(v, "$os", "string").alias("os"),
                     fj.typed_field(v, "$screen_width", "int").alias("screen_width"),
                     fj.typed_field(v, "$geoip_latitude", "double").alias("geo_lat"),
                     fj.typed_field(v, "$geoip_longitude", "double").alias("geo_lon"))


def traffic_by_url(spark: SparkSession, root: str) -> DataFrame:
    """Events and devices by URL host, path and campaign source."""
    u = F.col("current_url")
    return events(spark, root, "current_url", "distinct_id").groupBy(
        url_host(u).alias("url_host"), url_path(u).alias("url_path"),
        url_parameter(u, "utm_source").alias("utm_source")).agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_distinct("distinct_id").cast("bigint").alias("devices"))


def url_pattern_position(spark: SparkSession, root: str, pattern: str = API_DOCS_PATTERN) -> DataFrame:
    """Where the first API-docs reference starts in each event URL (0 when none)."""
    return events(spark, root, "current_url").select(
        "uuid", regexp_instr(F.col("current_url"), pattern).cast("int").alias("match_position"))


def page_view_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Page views keyed by MD5 of device and time, for streams without a source id."""
    ev = events(spark, root, "distinct_id", "ts", "event").where(F.col("event") == "$pageview")
    key = surrogate_key([F.col("distinct_id"), F.col("ts")], null_text="",
                        dtypes=[ev.schema["distinct_id"].dataType, ev.schema["ts"].dataType])
    return ev.select("uuid", "distinct_id", "ts", key.alias("surrogate_key"))


def sample_events(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each distinct event kept independently with probability ``fraction``."""
    return events(spark, root).sample(withReplacement=False, fraction=fraction, seed=seed)
