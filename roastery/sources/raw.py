"""Raw sources read by logical name with their declared schema.

A source lives at ``{root}/{name}.parquet`` (a file or a folder of files).
The declared schema is applied, never inferred; before reading, the stored
schema is compared with it, so a missing or retyped column fails the read
instead of silently turning into NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roastery.schemas import RAW_DDL, SEED_DDL, raw_schema

# Every raw table and lookup the shop lands.
SOURCE_TABLES = tuple(RAW_DDL) + tuple(SEED_DDL)


class SchemaMismatch(ValueError):
    """A stored table does not carry its declared columns and types."""


def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(stored: StructType, declared: StructType, name: str) -> None:
    """Raise ``SchemaMismatch`` listing declared columns missing or retyped."""
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_source(
    spark: SparkSession,
    root: str,
    name: str,
    schema: StructType | None = None,
    check_all_files: bool = False,
) -> DataFrame:
    """Read source ``name`` under ``root`` with its declared schema.

    The stored schema comes from one file's footer.  With ``check_all_files``
    every file must carry every declared column with its type: Spark merges all
    footers, which finds retyped columns, and files in which a column has no
    value at all are opened for their own schema.  That reads the table once.
    """
    declared = schema or raw_schema(name)
    path = source_path(root, name)
    reader = spark.read.option("mergeSchema", str(check_all_files).lower())
    check_schema(reader.parquet(path).schema, declared, name)
    rows = spark.read.schema(declared).parquet(path)
    if check_all_files:
        filled = rows.groupBy(F.col("_metadata.file_path").alias("_file")).agg(
            F.least(*[F.count(F.col(c)) for c in declared.fieldNames()], F.lit(1)).alias("_least")
        )
        for row in filled.where("_least = 0").select("_file").collect():
            check_schema(spark.read.parquet(row["_file"]).schema, declared, f"{name}, file {row['_file']}")
    return rows


class Sources:
    """Lazily opened raw tables of one landing root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_source(self.spark, self.root, name)
        return self._tables[name]
