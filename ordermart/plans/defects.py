"""Dirty copies of clean order tables, for exercising the cleaning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import scoring
from ordermart.sources import generate
from ordermart.sources.tables import read_source


def inject_defects(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """The clean table of `source_dir` as a dirty raw batch with the generator's defects."""
    return generate.inject_defects(read_source(spark, source_dir, "order_history"), seed)


def score_cleaning(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """How many damaged orders a full rebuild of the clean table rejects, drops, or keeps right or wrong.

    The clean table of `source_dir` is damaged, so the right values of every row are known.
    """
    return scoring.cleaning_scores(generate.damaged_copy(read_source(spark, source_dir, "order_history"), seed))
