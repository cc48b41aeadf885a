"""From raw readings to the typed, labelled sixteen-column cleaned table.

Every step here is narrow or a join against a lookup side, so cleaning a large
readings table reads it once and never shuffles it when the lookups are small:
the value filter runs before any join, and lookup sides are broadcast after a
size check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugework.functions import parse_instant, parse_time, parse_value
from gaugework.operators.joins import BROADCAST_MAX_ROWS, lookup_side
from gaugework.schemas import CLEAN_COLUMNS, RAW_READING_COLUMNS, STATION_ATTRIBUTES


def station_lookup(stations: DataFrame) -> DataFrame:
    """The station side of the reading join: ``location_id`` and six attributes."""
    return stations.select(
        F.col("properties.id").alias("location_id"),
        *[F.col(f"properties.{a}").alias(a) for a in STATION_ATTRIBUTES],
    )


def join_stations(
    readings: DataFrame, stations: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Attach station attributes to every reading by station id, keeping unknown stations.

    A reading pairs with every station row carrying its id (repeated stations
    repeat it); a null id matches only a null id; unmatched readings stay once
    with null attributes.
    """
    side = lookup_side(station_lookup(stations), max_broadcast_rows)
    joined = readings.join(
        side, readings["monitoring_location_id"].eqNullSafe(side["location_id"]), "left"
    )
    return joined.select(*[readings[c] for c in readings.columns], "location_id", *STATION_ATTRIBUTES)


def code_labels(catalog: DataFrame, label: str) -> DataFrame:
    """Distinct ``(id, label)`` pairs of a code table; a code with two labels keeps both."""
    return catalog.select("id", label).distinct()


def _join_label(readings: DataFrame, catalog: DataFrame, key: str, label: str) -> DataFrame:
    pairs = lookup_side(code_labels(catalog, label).withColumnRenamed("id", "_code"))
    joined = readings.join(pairs, readings[key].eqNullSafe(pairs["_code"]), "left")
    return joined.drop("_code")


def join_parameter_names(readings: DataFrame, parameter_catalog: DataFrame) -> DataFrame:
    """Add ``parameter_name`` from distinct code-name pairs; unknown codes get null."""
    return _join_label(readings, parameter_catalog, "parameter_code", "parameter_name")


def join_statistic_names(readings: DataFrame, statistic_catalog: DataFrame) -> DataFrame:
    """Add ``statistic_description`` from distinct code-description pairs."""
    return _join_label(readings, statistic_catalog, "statistic_id", "statistic_description")


def parse_readings(readings: DataFrame) -> DataFrame:
    """Type the raw readings: time as a day timestamp, value as double, last_modified as UTC.

    Unreadable text becomes null; every row is kept and other columns are unchanged.
    """
    return readings.withColumns({
        "time": parse_time("time"),
        "value": parse_value("value"),
        "last_modified": parse_instant("last_modified"),
    })


def drop_null_values(parsed: DataFrame) -> DataFrame:
    """Keep rows whose parsed value is present; zeros, negatives and undated rows stay."""
    return parsed.where(F.col("value").isNotNull())


def typed_readings(readings: DataFrame) -> DataFrame:
    """Parsed readings with a value, without ``qualifier``: what the cleaned table keeps of the raw ones."""
    return drop_null_values(parse_readings(readings.select(*RAW_READING_COLUMNS)).drop("qualifier"))


def clean_readings(
    readings: DataFrame,
    stations: DataFrame,
    parameter_catalog: DataFrame,
    statistic_catalog: DataFrame,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """The cleaned table: parsed, null values dropped, station and code labels attached.

    ``qualifier`` and ``country_name`` are dropped; text is neither trimmed nor recased.
    """
    return label_readings(typed_readings(readings), stations, parameter_catalog, statistic_catalog, max_broadcast_rows)


def label_readings(
    typed: DataFrame,
    stations: DataFrame,
    parameter_catalog: DataFrame,
    statistic_catalog: DataFrame,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """The cleaned table from ``typed_readings``: station attributes and code labels attached."""
    joined = join_stations(typed, stations, max_broadcast_rows)
    labelled = join_statistic_names(join_parameter_names(joined, parameter_catalog), statistic_catalog)
    return labelled.select(*CLEAN_COLUMNS)


def clean_joined(joined: DataFrame, parameter_catalog: DataFrame, statistic_catalog: DataFrame) -> DataFrame:
    """Clean an already station-joined table (the join_stations output)."""
    typed = drop_null_values(parse_readings(joined))
    labelled = join_statistic_names(join_parameter_names(typed, parameter_catalog), statistic_catalog)
    return labelled.select(*CLEAN_COLUMNS)


def trailing_window(clean: DataFrame, as_of: str, days: int) -> DataFrame:
    """Rows whose time lies in ``[as_of - days, as_of]``; undated rows are left out.

    ``as_of`` is a zone-free date-time text such as ``2025-09-30 00:00:00``.
    """
    end = F.lit(as_of).try_cast("timestamp_ntz")
    start = end - F.make_dt_interval(F.lit(int(days)))
    return clean.where(F.col("time").between(start, end))


def filter_by_attributes(df: DataFrame, allowed: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rows whose value in every listed column is one of its allowed texts; null never matches."""
    cond = F.lit(True)
    for column, values in allowed.items():
        cond = cond & F.coalesce(F.col(column).isin(list(values)), F.lit(False))
    return df.where(cond)


def filter_series(clean: DataFrame, site: str, parameter: str,
                  site_col: str = "monitoring_location_name", parameter_col: str = "parameter_name") -> DataFrame:
    """One site's readings of one parameter, by exact name."""
    return clean.where((F.col(site_col) == F.lit(site)) & (F.col(parameter_col) == F.lit(parameter)))


def reading_problems(readings: DataFrame) -> DataFrame:
    """Raw readings with their ``value_problem`` and ``time_problem`` (null when readable)."""

    def problem(raw: str, parsed) -> F.Column:
        return (F.when(F.col(raw).isNull(), F.lit("missing"))
                .when(parsed.isNull(), F.lit("unparseable")))

    return readings.withColumns({
        "value_problem": problem("value", parse_value("value")),
        "time_problem": problem("time", parse_time("time")),
    })


def quarantine_unparseable(readings: DataFrame) -> DataFrame:
    """Raw readings whose value or day is missing or unreadable, with the reasons."""
    return (reading_problems(readings)
            .where(F.col("value_problem").isNotNull() | F.col("time_problem").isNotNull())
            .select("id", "monitoring_location_id", "value", "time", "value_problem", "time_problem"))


def readable_readings(readings: DataFrame) -> DataFrame:
    """Raw readings with neither a value nor a day problem: the rows that go on to cleaning."""
    return (reading_problems(readings)
            .where(F.col("value_problem").isNull() & F.col("time_problem").isNull())
            .drop("value_problem", "time_problem"))


def range_flags(clean: DataFrame, bounds: Mapping[str, tuple[float | None, float | None]]) -> DataFrame:
    """Cleaned rows with ``reason`` 'below' or 'above' their code's inclusive bounds, else null.

    ``bounds`` maps a parameter code to ``(lower, upper)``; either may be None.
    Codes without bounds are never flagged.
    """
    reason = F.lit(None).cast("string")
    for code, (lower, upper) in bounds.items():
        is_code = F.col("parameter_code") == F.lit(code)
        if lower is not None:
            reason = F.when(is_code & (F.col("value") < F.lit(float(lower))), F.lit("below")).otherwise(reason)
        if upper is not None:
            reason = F.when(is_code & (F.col("value") > F.lit(float(upper))), F.lit("above")).otherwise(reason)
    return clean.withColumn("reason", reason)


def range_validation(clean: DataFrame, bounds: Mapping[str, tuple[float | None, float | None]]) -> DataFrame:
    """Cleaned rows outside their parameter's physical bounds, with the reason."""
    return (range_flags(clean, bounds).where(F.col("reason").isNotNull())
            .select("id", "monitoring_location_id", "parameter_code", "time", "value", "reason"))
