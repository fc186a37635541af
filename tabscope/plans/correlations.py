"""Correlation jobs over the numeric columns of the raw data sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.operators import correlation as corr
from tabscope.plans import job
from tabscope.sources.tables import LISTINGS, PAYMENTS, read_table


@job
def pearson_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson (or point-biserial) coefficient of every numeric pair of card_payments."""
    df = read_table(spark, base_dir, PAYMENTS)
    return corr.labelled_pearson(df).select(
        "column1", "column2", "method", F.round("r", 4).alias("correlation"), "n")


@job
def spearman_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank correlation of every numeric pair of card_payments that is not point-biserial."""
    df = read_table(spark, base_dir, PAYMENTS)
    return corr.reportable_spearman(df).select(
        "column1", "column2", F.round("r", 4).alias("correlation"), "n")


@job
def correlation_pvalues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-sided p-value and significance of each reported correlation."""
    df = read_table(spark, base_dir, PAYMENTS)
    return corr.with_p_values(corr.all_correlations(df)).select(
        "column1", "column2", "method", "p_value", "significant")


@job
def top_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten strongest correlations of card_payments across methods."""
    df = read_table(spark, base_dir, PAYMENTS)
    return corr.top_correlations(corr.all_correlations(df)).select(
        "rank", "column1", "column2", "method", "correlation")


@job
def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson matrix of the first twenty numeric columns of home_listings."""
    return corr.correlation_matrix(read_table(spark, base_dir, LISTINGS))
