"""Fuzzy name matching for projects whose codes are missing or unreliable."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.text import is_not_blank, word_set
from erario.operators.similarity import find_best_matches, find_similar_pairs
from erario.reports.watchlist import watchlist_entries
from erario.sources.catalog import read_table
from erario.sources.usable import filter_valid_registry_rows


def suggest_name_matches(
    watchlist: DataFrame, detail: DataFrame, threshold: Fraction = Fraction("0.65")
) -> DataFrame:
    """Match each description without a code to the registered project with the most similar name.

    Ties are broken by the smallest `cui`. Both `cui` and `similarity` are null if no match reaches
    the threshold.
    """
    entries = watchlist_entries(watchlist)
    uncoded_entries = (
        entries.filter(F.isnull("code") & is_not_blank("actividad"))
        .drop("code")
        .distinct()
    )
    descriptions = uncoded_entries.withColumns(
        {"id": F.sha2("actividad", 256), "words": word_set("actividad")}
    )

    # A project can have several names. Prefix each name's id with `cui` so ties break on `cui`.
    name_column = "nombre_inversion"
    project_names = (
        filter_valid_registry_rows(detail)
        .select("cui", name_column)
        .dropna()
        .distinct()
    )
    candidates = project_names.withColumns(
        {
            "id": F.concat_ws(" ", "cui", F.sha2(name_column, 256)),
            "words": word_set(name_column),
        }
    )

    suggestions = descriptions.join(
        find_best_matches(descriptions, candidates, threshold), "id", "left"
    )
    cui = F.substring_index("match", " ", 1)
    return suggestions.select("actividad", cui.alias("cui"), "similarity")


def find_duplicate_candidates(
    detail: DataFrame, threshold: Fraction = Fraction("0.8")
) -> DataFrame:
    """Find all project pairs (`cui_a` < `cui_b`) whose name similarity is at least `threshold`.

    If a project has several names, the lexicographically smallest is used.
    """
    projects = (
        filter_valid_registry_rows(detail)
        .groupBy("cui")
        .agg(word_set(F.min("nombre_inversion")))
    )
    pairs = find_similar_pairs(projects.toDF("id", "words"), threshold)
    return pairs.toDF("cui_a", "cui_b", "similarity")


def watchlist_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a registered project for each watchlist description that lacks a code."""
    watchlist = read_table(spark, data_dir, "watchlist")
    return suggest_name_matches(
        watchlist, read_table(spark, data_dir, "registry_detail")
    )


def duplicate_project_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report likely duplicate projects, with different codes but near-identical names."""
    return find_duplicate_candidates(read_table(spark, data_dir, "registry_detail"))
