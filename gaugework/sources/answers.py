"""Tables rebuilt from recorded answers of the feature service, without asking it again.

A log of answers holds failed attempts, repeats and leftovers beside the answers that count.  A
run reads it as it would have read the service: it starts from the first page of every request and
goes where each answer's ``next`` link leads.  One join per page would take as many joins as the longest
request has pages.  So the links are chained: after each join they lead twice as far, and a
request of a thousand pages is followed in ten.

Only urls and ids take part in that; the answers' bodies are read once more at the end, for those found.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugework.operators.joins import lookup_side
from gaugework.schemas import PARAMETER_CATALOG, POINT, RAW_READINGS, STATION_PROPERTIES, STATISTIC_CATALOG
from gaugework.sources.pages import decoded, exact_features, next_link
from gaugework.workspace import cut_lineage, stored_table

# The service's collections and the tables that their features form.
COLLECTIONS = {"monitoring-locations": "station_features", "parameter-codes": "parameter_catalog",
               "statistic-codes": "statistic_catalog", "daily": "daily_readings"}
PROPERTIES = {"station_features": STATION_PROPERTIES, "parameter_catalog": PARAMETER_CATALOG,
              "statistic_catalog": STATISTIC_CATALOG, "daily_readings": RAW_READINGS}


def latest_answers(log: DataFrame) -> DataFrame:
    """``url``, ``response_id`` and ``next_url`` of each url's latest answer with status 200 and a readable body."""
    read = decoded(log.where(F.col("http_status") == 200)).where("_is_json")
    found = read.select("url", "fetched_at", "response_id", next_link(F.col("_env.links")).alias("next_url"))
    latest = found.groupBy("url").agg(F.max_by(F.struct("response_id", "next_url"), F.struct("fetched_at", "response_id")).alias("_a"))
    return latest.select("url", "_a.*")


def first_requests(log: DataFrame, parameter_codes: Sequence[str]) -> DataFrame:
    """The urls of all first pages; of readings only those asked for by one of ``parameter_codes``."""
    wanted = (F.col("collection") != "daily") | F.coalesce(F.col("parameter_code").isin(list(parameter_codes)), F.lit(False))
    return log.where((F.col("page_offset") == 0) & wanted).select("url").distinct()


def follow_links(starts: DataFrame, answers: DataFrame) -> DataFrame:
    """Every ``url`` that ``starts`` lead to by the answers' next links, themselves included, each once."""
    reached = stored_table(starts.distinct(), "urls")
    links = answers.where("next_url is not null").select("url", "next_url")
    n = reached.count()
    while True:
        onward = reached.join(links, "url").select(F.col("next_url").alias("url"))
        reached = stored_table(reached.unionByName(onward).distinct(), "urls")
        before, n = n, reached.count()
        if n == before:
            return reached
        links = stored_table(links.join(links.toDF("next_url", "_far"), "next_url").select("url", F.col("_far").alias("next_url")), "urls")


def requested_answers(log: DataFrame, parameter_codes: Sequence[str]) -> DataFrame:
    """The rows of ``log`` that answer a requested url; raises if one has none, naming up to twenty."""
    answers = cut_lineage(latest_answers(log))
    found = cut_lineage(follow_links(first_requests(log, parameter_codes), answers).join(answers, "url", "left"))
    missing = [r["url"] for r in found.where("response_id is null").orderBy("url").limit(20).collect()]
    if missing:
        raise RuntimeError("requests without an answer: " + ", ".join(missing))
    return log.join(lookup_side(found.select("response_id")), "response_id", "left_semi")


def fetched_table(answers: DataFrame, table: str) -> DataFrame:
    """The features of one collection's answers as rows of ``table``, repeats kept, numbers in text columns as sent."""
    collection = next(c for c, t in COLLECTIONS.items() if t == table)
    feature = T.StructType([T.StructField("id", T.StringType()), T.StructField("properties", PROPERTIES[table]),
                            T.StructField("geometry", POINT)])
    rows = exact_features(decoded(answers.where(F.col("collection") == collection)), feature)
    if table == "station_features":
        return rows.select(F.col("_f.id").alias("feature_id"), "_f.properties", "_f.geometry")
    return rows.select("_f.properties.*")
