"""Reading the warehouse inputs by name, with declared schemas for the lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of the source accounts table, in source order.
ACCOUNT_SCHEMA = T.StructType(
    [
        T.StructField("player_id", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("platform", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("country_source", T.StringType()),
        T.StructField("birth_year", T.IntegerType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("is_internal", T.BooleanType()),
        T.StructField("consent_analytics", T.BooleanType()),
        T.StructField("referral_code", T.StringType()),
    ]
)

# Lineage columns that the bronze load adds to every landed row.
LINEAGE_FIELDS = [
    T.StructField("_ingested_at", T.TimestampType()),
    T.StructField("_source_file", T.StringType()),
]

BRONZE_SCHEMA = T.StructType(
    ACCOUNT_SCHEMA.fields + LINEAGE_FIELDS + [T.StructField("ingest_date", T.DateType())]
)

LOOKUP_SCHEMAS = {
    "country_codes": T.StructType(
        [
            T.StructField("country_code", T.StringType()),
            T.StructField("alpha3", T.StringType()),
            T.StructField("country_name", T.StringType()),
            T.StructField("region", T.StringType()),
        ]
    ),
    "platforms": T.StructType(
        [
            T.StructField("platform_code", T.StringType()),
            T.StructField("platform_name", T.StringType()),
            T.StructField("platform_family", T.StringType()),
        ]
    ),
    "age_bands": T.StructType(
        [
            T.StructField("age_band_label", T.StringType()),
            T.StructField("min_age", T.IntegerType()),
            T.StructField("max_age", T.IntegerType()),
            T.StructField("is_minor", T.BooleanType()),
            T.StructField("sort_order", T.IntegerType()),
        ]
    ),
    "campaigns": T.StructType(
        [
            T.StructField("campaign_id", T.StringType()),
            T.StructField("channel", T.StringType()),
            T.StructField("partner", T.StringType()),
        ]
    ),
}

# The key column of each lookup.
LOOKUP_KEYS = {
    "country_codes": "country_code",
    "platforms": "platform_code",
    "age_bands": "age_band_label",
    "campaigns": "campaign_id",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table from ``tables_dir``.

    Lookups are read with their declared schema; other tables keep the schema
    stored in their files (bronze grows columns over time).
    """
    path = table_path(tables_dir, name)
    schema = LOOKUP_SCHEMAS.get(name)
    if schema is not None:
        return spark.read.schema(schema).parquet(path)
    return spark.read.parquet(path)


def seed_load(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Load a lookup from a CSV file with a header, using its declared types.

    Empty fields become NULL (an empty band bound is a NULL bound), and text
    such as the region ``NA`` stays text.
    """
    schema = LOOKUP_SCHEMAS[name]
    return (
        spark.read.option("header", True)
        .option("nullValue", "")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


class Inputs:
    """Lazy access to the named tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
