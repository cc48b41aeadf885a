"""Corpus jobs of ``(spark, root)``: each reads its whole tables in ``root`` and applies one operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugework.llm.byte_bpe import default_rank_file, read_ranks, token_digests
from gaugework.llm.fill_in_middle import fill_digests
from gaugework.llm.importance_sampling import draw_like_target
from gaugework.llm.license_scan import document_licenses
from gaugework.llm.line_dedup import dedup_lines
from gaugework.llm.mixing import mix_sources
from gaugework.llm.personal_data import example_spans, fit_span_model, span_digests
from gaugework.llm.quality_classifier import score_documents
from gaugework.llm.quality_rules import apply_quality_rules
from gaugework.llm.sharding import document_shards
from gaugework.llm.simhash import near_duplicates
from gaugework.sources.tables import read_table


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every document judged by rules whose cutoffs keep false rejection of good documents low."""
    return apply_quality_rules(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded with the multilingual vocabulary and decoded again, as digests."""
    return token_digests(read_table(spark, root, "documents"), read_ranks(default_rank_file()))


def shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents placed in forty shards of near equal bytes."""
    return document_shards(read_table(spark, root, "documents"))


def licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices found in every document."""
    return document_licenses(read_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document scored for quality by its nearest labelled neighbours."""
    return score_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the smallest document of its near-duplicate group."""
    return near_duplicates(read_table(spark, root, "documents"))


def unique_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat elsewhere, exactly or nearly."""
    return dedup_lines(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its chance to be sampled and whether it was."""
    return mix_sources(read_table(spark, root, "documents"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: strict formats, and looser finds that boosted trees accept."""
    return span_digests(read_table(spark, root, "documents"), fit_span_model(example_spans(spark)))


def benchmark_like_sample(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and a tenth of them drawn in that proportion."""
    return draw_like_target(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def fill_in_middle_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its middle moved to the end, as digests, and restored again."""
    return fill_digests(read_table(spark, root, "documents"))
