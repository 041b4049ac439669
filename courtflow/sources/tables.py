"""Read the Parquet tables of a table folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtflow.schemas import TABLES


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``{tables_dir}/{name}.parquet`` read with the declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def point_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "point_feed")


def match_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "match_rows")


def odds_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "odds_log")


def point_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "point_scores")


def run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_log")


def player_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "player_codes")
