"""Data-quality profiles of raw and joined readings.

Profiles over the station-joined readings never run the join on the raw rows:
readings are first aggregated per station id (map-side partial aggregation
collapses even a very hot station), and the station side is reduced to one row
per id with its multiplicity.  A reading that matches ``k`` station rows appears
``k`` times in the joined table, so its counts are scaled by ``k``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugework.functions import parse_value, percentage, round2
from gaugework.operators.joins import lookup_side
from gaugework.schemas import RAW_READING_COLUMNS, STATION_ATTRIBUTES

SITE_ID = "monitoring_location_id"


def station_multiplicity(stations: DataFrame) -> DataFrame:
    """Per station id (null included): number of station rows and null count of each attribute."""
    props = stations.select(F.col("properties.id").alias("_sid"),
                            *[F.col(f"properties.{a}").alias(a) for a in STATION_ATTRIBUTES])
    return props.groupBy("_sid").agg(
        F.count(F.lit(1)).alias("_k"),
        *[F.count_if(F.col(a).isNull()).alias(f"_null_{a}") for a in STATION_ATTRIBUTES],
    )


def _with_multiplicity(per_site: DataFrame, stations: DataFrame) -> DataFrame:
    side = lookup_side(station_multiplicity(stations))
    joined = per_site.join(side, per_site[SITE_ID].eqNullSafe(side["_sid"]), "left")
    return joined.withColumn("_k", F.coalesce(F.col("_k"), F.lit(1)))


def count_sites(readings: DataFrame) -> DataFrame:
    """Distinct non-null station ids (the station join keeps every reading, so it is skipped)."""
    return readings.agg(F.count_distinct(SITE_ID).alias("unique_sites"))


def site_quality_counts(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station id over the station-joined readings: rows, parsed non-null, missing and zero counts.

    Readings are counted per id before meeting the stations, and the counts are
    scaled by the number of station rows sharing the id, which is what the join
    would have multiplied them by.
    """
    value = parse_value("value")
    per_site = readings.groupBy(SITE_ID).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(value).alias("_nonnull"),
        F.count_if(value == 0).alias("_zeros"),
    )
    scaled = _with_multiplicity(per_site, stations)
    k = F.col("_k")
    return scaled.select(
        SITE_ID,
        (F.col("_rows") * k).alias("total_rows"),
        (F.col("_nonnull") * k).alias("total_non_null_obs"),
        ((F.col("_rows") - F.col("_nonnull")) * k).alias("missing_value_count"),
        (F.col("_zeros") * k).alias("zero_value_count"),
    )


def site_quality_rates(counts: DataFrame) -> DataFrame:
    """Adds ``missing_pct`` (of all rows) and ``zero_pct`` (of non-null rows), rounded to two places."""
    return counts.withColumns({
        "missing_pct": round2(percentage(F.col("missing_value_count"), F.col("total_rows"))),
        "zero_pct": round2(percentage(F.col("zero_value_count"), F.col("total_non_null_obs"))),
    })


def profile_observations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station id over the joined readings: rows, parsed non-null, missing and zero counts, rates."""
    return site_quality_rates(site_quality_counts(readings, stations))


def top_zero_sites(profile: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` station ids with the most zero readings, ranked (ties by id)."""
    top = profile.orderBy(F.desc("zero_value_count"), F.asc(SITE_ID)).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("zero_value_count"), F.asc(SITE_ID))).cast("int"))
    return ranked.select("rank", *profile.columns)


JOINED_COLUMNS = (*RAW_READING_COLUMNS, "location_id", *STATION_ATTRIBUTES)


def null_profile(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Missing count and share of every column of the station-joined readings, ranked.

    Reading columns are counted per station id and scaled by the id's station rows;
    a station attribute is missing on every joined row of an unmatched reading, and
    on ``rows x null_count`` rows of a matched one.
    """
    per_site = readings.groupBy(SITE_ID).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_rnull_{c}") for c in RAW_READING_COLUMNS],
    )
    side = lookup_side(station_multiplicity(stations))
    j = per_site.join(side, per_site[SITE_ID].eqNullSafe(side["_sid"]), "left")
    matched = F.col("_k").isNotNull()
    k = F.coalesce(F.col("_k"), F.lit(1))
    rows = F.col("_rows")

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    counts = {c: total(F.col(f"_rnull_{c}") * k) for c in RAW_READING_COLUMNS}
    # location_id is the matched properties.id: null when unmatched or matched on a null id.
    counts["location_id"] = total(F.when(F.col("_sid").isNull(), rows * k).otherwise(0))
    for a in STATION_ATTRIBUTES:
        counts[a] = total(F.when(matched, rows * F.col(f"_null_{a}")).otherwise(rows))
    agg = j.agg(total(rows * k).alias("_total"), *[v.alias(c) for c, v in counts.items()])

    stacked = agg.select("_total", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing_count")) for c in JOINED_COLUMNS
    ])).alias("_c")).select("_c.column_name", "_c.missing_count", "_total")
    out = stacked.withColumn(
        "missing_pct", round2(percentage(F.col("missing_count"), F.col("_total")))
    ).withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("missing_count"), F.asc("column_name"))).cast("int"))
    return out.select("column_name", "missing_count", "missing_pct", "rank")


def unit_conflicts(readings: DataFrame) -> DataFrame:
    """Station and parameter pairs whose non-null unit texts take two or more values."""
    return (readings.groupBy(SITE_ID, "parameter_code")
            .agg(F.sort_array(F.collect_set("unit_of_measure")).alias("units"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.size("units") >= 2))


def unmatched_sites(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Station ids in the readings that no station feature carries, with their reading counts."""
    per_site = readings.groupBy(SITE_ID).agg(F.count(F.lit(1)).alias("rows"))
    known = lookup_side(stations.select(F.col("properties.id").alias("_sid")).where(F.col("_sid").isNotNull()).distinct())
    return per_site.join(known, per_site[SITE_ID] == known["_sid"], "left_anti")


def unmatched_codes(readings: DataFrame, parameter_catalog: DataFrame, statistic_catalog: DataFrame) -> DataFrame:
    """Parameter and statistic codes used by readings but absent from the code tables."""

    def missing(kind: str, col: str, catalog: DataFrame) -> DataFrame:
        used = readings.groupBy(F.col(col).alias("code")).agg(F.count(F.lit(1)).alias("rows"))
        known = lookup_side(catalog.select(F.col("id").alias("_id")).where(F.col("_id").isNotNull()).distinct())
        return (used.join(known, used["code"] == known["_id"], "left_anti")
                .select(F.lit(kind).alias("kind"), "code", "rows"))

    return (missing("parameter", "parameter_code", parameter_catalog)
            .unionByName(missing("statistic", "statistic_id", statistic_catalog)))


def duplicate_station_ids(stations: DataFrame) -> DataFrame:
    """Station ids on two or more features, with their sorted distinct names."""
    return (stations.where(F.col("properties.id").isNotNull())
            .groupBy(F.col("properties.id").alias("id"))
            .agg(F.count(F.lit(1)).alias("feature_rows"),
                 F.sort_array(F.collect_set("properties.monitoring_location_name")).alias("names"))
            .where(F.col("feature_rows") >= 2)
            .select("id", "feature_rows", F.size("names").alias("distinct_names"), "names"))


def qualifier_profile(readings: DataFrame) -> DataFrame:
    """How many readings carry each qualifier code, plus a null-code row for readings with none."""
    codes = readings.select(F.explode_outer(F.array_compact(F.array_distinct("qualifier"))).alias("code"))
    per_code = codes.groupBy("code").agg(F.count(F.lit(1)).alias("rows"))
    total = F.broadcast(readings.agg(F.count(F.lit(1)).alias("_all")).withColumn("_one", F.lit(1)))
    joined = per_code.withColumn("_one", F.lit(1)).join(total, "_one")
    return joined.select("code", "rows", round2(percentage(F.col("rows"), F.col("_all"))).alias("pct"))


def approval_breakdown(clean: DataFrame) -> DataFrame:
    """Per station and parameter: approved, provisional and other cleaned readings."""
    status = F.col("approval_status")
    agg = clean.groupBy(SITE_ID, "parameter_code").agg(
        F.count_if(status == "Approved").alias("approved"),
        F.count_if(status == "Provisional").alias("provisional"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.select(SITE_ID, "parameter_code", "approved", "provisional",
                      (F.col("rows") - F.col("approved") - F.col("provisional")).alias("other"), "rows")


def site_parameter_matrix(readings: DataFrame) -> DataFrame:
    """Per station: sorted distinct parameter codes, their number and the reading count."""
    return (readings.groupBy(SITE_ID)
            .agg(F.sort_array(F.collect_set("parameter_code")).alias("parameter_codes"),
                 F.count(F.lit(1)).alias("rows"))
            .select(SITE_ID, "parameter_codes", F.size("parameter_codes").alias("n_parameters"), "rows"))


def stations_by_area(flat_stations: DataFrame) -> DataFrame:
    """Distinct station ids per state, county and site type of the flat station table."""
    return (flat_stations.where(F.col("id").isNotNull())
            .groupBy("state_name", "county_name", "site_type")
            .agg(F.count_distinct("id").alias("stations")))
