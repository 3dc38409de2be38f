"""Catalog tables over stored folders, in any catalog configured for the session."""

from __future__ import annotations

from pyspark.sql import SparkSession


def ensure_database(spark: SparkSession, name: str) -> None:
    """Create the database (namespace) if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")


def publish_folder(spark: SparkSession, database: str, table: str, folder: str) -> None:
    """Let the catalog table ``database.table`` show the Parquet files in ``folder``, whatever it showed before."""
    name = f"`{database}`.`{table}`"
    spark.sql(f"DROP TABLE IF EXISTS {name}")  # an external table: its files stay
    spark.catalog.createTable(f"{database}.{table}", path=folder, source="parquet")
