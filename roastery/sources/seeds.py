"""Lookup tables (seeds): typed loads that replace earlier contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.schemas import SEED_DDL, struct
from roastery.sources.raw import check_schema


def read_seed_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a header CSV lookup with its declared types.

    ``FAILFAST`` makes a value that does not fit its type (say a fee of
    ``abc`` or one with too many digits) fail the load instead of becoming NULL.
    """
    return (
        spark.read.option("header", "true")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")  # a header in another order fails instead of loading swapped columns
        .schema(struct(SEED_DDL[name]))
        .csv(path)
    )


def read_seed_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet lookup, refusing it when a column is missing or retyped."""
    declared = struct(SEED_DDL[name])
    check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def stacked_lookups(countries: DataFrame, methods: DataFrame) -> DataFrame:
    """Both lookups in one relation: lookup, code, name, region, fee_percent."""
    return countries.select(
        F.lit("country_codes").alias("lookup"),
        F.col("country_code").alias("code"),
        F.col("country_name").alias("name"),
        F.col("region"),
        F.lit(None).cast("decimal(5,2)").alias("fee_percent"),
    ).unionByName(
        methods.select(
            F.lit("payment_methods").alias("lookup"),
            F.col("payment_method").alias("code"),
            F.col("display_name").alias("name"),
            F.lit(None).cast("string").alias("region"),
            F.col("fee_percent"),
        )
    )


STACKED_LOOKUPS_SQL = """
SELECT 'country_codes' AS lookup, country_code AS code, country_name AS name, region,
       CAST(NULL AS DECIMAL(5,2)) AS fee_percent
FROM country_codes
UNION ALL
SELECT 'payment_methods', payment_method, display_name, NULL, fee_percent FROM payment_methods
"""
