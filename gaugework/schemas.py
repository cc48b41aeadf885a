"""Declared schemas of the raw inputs and of the tables the operators produce.

Reading with a declared schema keeps column order and types stable, lets an
empty input give an empty table with the right columns, and avoids a schema
inference pass over large inputs.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

DATUM = T.StructType([T.StructField("vertical_datum", S), T.StructField("horizontal_datum", S)])

STATION_PROPERTIES = T.StructType(
    [T.StructField(name, S) for name in (
        "id", "agency_code", "agency_name", "monitoring_location_number",
        "monitoring_location_name", "district_code", "country_code", "country_name",
        "state_code", "state_name", "county_code", "county_name", "site_type_code", "site_type",
    )]
    + [T.StructField("altitude", T.DoubleType()), T.StructField("drainage_area", T.DoubleType()),
       T.StructField("hydrologic_unit_code", S), T.StructField("time_zone_abbreviation", S),
       T.StructField("datum", DATUM)]
)

POINT = T.StructType([T.StructField("type", S), T.StructField("coordinates", T.ArrayType(T.DoubleType()))])

STATION_FEATURES = T.StructType([
    T.StructField("feature_id", S),
    T.StructField("properties", STATION_PROPERTIES),
    T.StructField("geometry", POINT),
])

# The ten columns of a raw reading, in stored order.
RAW_READING_COLUMNS = (
    "id", "monitoring_location_id", "parameter_code", "statistic_id", "time", "value",
    "unit_of_measure", "approval_status", "qualifier", "last_modified",
)

READING_PROPERTIES = T.StructType(
    [T.StructField(c, S) for c in RAW_READING_COLUMNS[:8]]
    + [T.StructField("qualifier", T.ArrayType(S)), T.StructField("last_modified", S)]
)

RAW_READINGS = READING_PROPERTIES

PAGE_LINK = T.StructType([T.StructField("rel", S), T.StructField("href", S), T.StructField("type", S)])

# A recorded answer of the feature service.
SERVICE_LOG = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("collection", S), T.StructField("url", S),
    T.StructField("page_offset", T.LongType()), T.StructField("parameter_code", S),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("http_status", T.IntegerType()), T.StructField("body", S),
])

READING_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("request_sites", S),
    T.StructField("time_range", S),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", S),
])

# People's verdicts on single readings.
READING_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()), T.StructField("reading_id", S), T.StructField("last_modified", S),
    T.StructField("reviewed_at", T.TimestampType()), T.StructField("verdict", S),
])

PARAMETER_CATALOG = T.StructType([
    T.StructField("id", S), T.StructField("parameter_name", S), T.StructField("parameter_group", S),
    T.StructField("unit_of_measure", S), T.StructField("parameter_description", S),
])

STATISTIC_CATALOG = T.StructType([
    T.StructField("id", S), T.StructField("statistic_name", S), T.StructField("statistic_description", S),
])

# The six station attributes attached to each reading, in joined-table order.
STATION_ATTRIBUTES = (
    "agency_name", "monitoring_location_name", "country_name", "state_name", "county_name", "site_type",
)

# The sixteen columns of the cleaned table, in order.
CLEAN_COLUMNS = (
    "id", "monitoring_location_id", "monitoring_location_name", "site_type", "time",
    "last_modified", "parameter_code", "parameter_name", "value", "unit_of_measure",
    "statistic_id", "statistic_description", "approval_status", "agency_name", "state_name",
    "county_name",
)

CLEAN_READINGS = T.StructType([
    T.StructField("id", S), T.StructField("monitoring_location_id", S),
    T.StructField("monitoring_location_name", S), T.StructField("site_type", S),
    T.StructField("time", T.TimestampNTZType()), T.StructField("last_modified", T.TimestampType()),
    T.StructField("parameter_code", S), T.StructField("parameter_name", S),
    T.StructField("value", T.DoubleType()), T.StructField("unit_of_measure", S),
    T.StructField("statistic_id", S), T.StructField("statistic_description", S),
    T.StructField("approval_status", S), T.StructField("agency_name", S),
    T.StructField("state_name", S), T.StructField("county_name", S),
])

TABLE_SCHEMAS = {
    "station_features": STATION_FEATURES,
    "daily_readings": RAW_READINGS,
    "reading_pages": READING_PAGES,
    "service_log": SERVICE_LOG,
    "reading_reviews": READING_REVIEWS,
    "parameter_catalog": PARAMETER_CATALOG,
    "statistic_catalog": STATISTIC_CATALOG,
}
