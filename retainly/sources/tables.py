"""Reading the four exports and the dimension glossary from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("agents", "runs", "calls", "classifications", "dimension_glossary")

# Tables that a reader keeps beside the exports: the group each tool is reported under.
LOOKUPS = ("tool_groups",)

# The 14 categorical classification dimensions, in the order the exports declare them.
DIMENSIONS = (
    "team_orientation",
    "domain_knowledge_depth",
    "operational_scope",
    "data_flow_direction",
    "autonomy_level",
    "functional_archetype",
    "tone_and_persona",
    "execution_dataset",
    "output_modality",
    "domain_industry_vertical",
    "state_persistence",
    "external_integration_scope",
    "use_case_context",
    "implied_end_date",
)

SEGMENTS = ("dormant", "failure", "success", "unknown")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One export table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy handles on the exports of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES + LOOKUPS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)


def unique_rows(df: DataFrame, *columns: str) -> DataFrame:
    """The given columns, the table's key among them, with repeated export rows removed.

    Rows equal in the key are exact copies, so distinct rows are one per key, and filters on
    any of the columns still reach the scan.
    """
    return df.select(*dict.fromkeys(columns)).distinct()
