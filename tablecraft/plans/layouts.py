"""Rectangle-layout jobs over a folder holding ``tile_layouts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecraft.operators import rectangles
from tablecraft.session import read_table


def _layouts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tile_layouts")


def rectangle_overlaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return rectangles.overlaps(_layouts(spark, folder))


def layout_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    return rectangles.layout_scores(_layouts(spark, folder))


def cell_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return rectangles.cell_coverage(_layouts(spark, folder))


def best_and_worst_layouts_job(spark: SparkSession, folder: str) -> DataFrame:
    return rectangles.best_and_worst(rectangles.layout_scores(_layouts(spark, folder)))


def layout_repairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return rectangles.repairs(_layouts(spark, folder))
