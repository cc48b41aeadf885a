"""Small hand-made inputs with known answers; every row here is made up for the tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from gaugework.schemas import PARAMETER_CATALOG, RAW_READINGS, STATION_FEATURES, STATISTIC_CATALOG


def station(feature_id, sid, name):
    attrs = None if sid is None else "X"
    props = (sid, "A1", attrs, "1", name, "35", "US", attrs, "NM", attrs, "001", attrs, "ST", attrs,
             None, None, None, None, (None, None))
    return (feature_id, props, None)


def golden(spark: SparkSession):
    """Stations, code tables and twelve readings covering the cleaning and summary rules."""
    stations = spark.createDataFrame([
        station("S1", "S1", "ALPHA CREEK, NM"),
        station("S2", "S2", "BETA RIVER, NM"),
        station("S3", None, "GAMMA SPRING, NM"),
        station("other", "S4", "DELTA WASH, NM"),
        station("S4", "S4", "DELTA WASH, NM"),
    ], STATION_FEATURES)
    params = spark.createDataFrame([
        ("00060", "Discharge", None, None, None), ("00060", "Discharge", None, None, None),
        ("00010", "Temperature", None, None, None), ("00011", "Temperature F", None, None, None),
        ("00065", "Gage height", None, None, None),
    ], PARAMETER_CATALOG)
    stats = spark.createDataFrame([("00001", None, "Maximum"), ("00003", None, "Mean")], STATISTIC_CATALOG)
    lm = "2024-01-05T10:00:00+02:00"

    def r(i, site, code, stat, time, value, unit, qual=None):
        return (i, site, code, stat, time, value, unit, "Provisional", qual, lm)

    readings = spark.createDataFrame([
        r("d01", "S1", "00060", "00003", "2024-01-01", "10.0", "ft3/s"),
        r("d02", "S1", "00060", "00003", "2024-01-02", "0", "ft3/s"),
        r("d03", "S1", "00060", "00003", "  2024-01-03  ", "5.5", "ft3/s"),
        r("d04", "S1", "00010", "00003", "2024-01-01", "4.0", "degC"),
        r("d05", "S1", "00010", "00003", "2024-01-02", "6.0", "degC"),
        r("d06", "S1", "00010", "00001", "2024-01-02", "8.0", "degC"),
        r("d07", "S2", "00060", "00003", "2024-01-01", None, "ft3/s", ["ICE"]),
        r("d08", "S2", "00060", "00003", "2024-01-02", "Ice", "ft3/s"),
        r("d09", "S2", "00060", "00003", "2024-01-03", "0.125", "ft3/s"),
        r("d10", "S2", "00060", "00003", "bad", "2.0", "ft3/s"),
        r("d11", "S3", "00060", "00003", "2024-01-01", "7.0", "ft3/s"),
        r("d12", "S1", "99999", "00003", "2024-01-01", "1.0", "ft"),
    ], RAW_READINGS)
    return readings, stations, params, stats
