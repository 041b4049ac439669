"""Model evaluation reports over a scored-points table (label plus probability)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtflow.operators import evaluation as ev
from courtflow.sources import tables


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.binary_metrics(tables.point_scores(spark, tables_dir)).select(
        "model", "n", "accuracy", "log_loss", "baseline", "lift")


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.roc_auc(tables.point_scores(spark, tables_dir))


def class_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.class_report(tables.point_scores(spark, tables_dir))


def calibration_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.calibration_table(tables.point_scores(spark, tables_dir), ["model"]).select(
        "model", "bin", "n", "mean_pred", "mean_actual", "gap")
