"""Scans of the server's relational tables and raw event log.

Each table has a declared schema.  A scan selects only the columns its caller
names, so Parquet reads only those columns (``ReadSchema`` in the plan) and
filters applied afterwards are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "preprints": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("provider_id", T.LongType()),
        T.StructField("created", T.TimestampType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("machine_state", T.StringType()),
        T.StructField("spam_status", T.IntegerType()),
        T.StructField("date_published", T.TimestampType()),
        T.StructField("date_withdrawn", T.TimestampType()),
        T.StructField("has_coi", T.BooleanType()),
        T.StructField("has_data_links", T.StringType()),
        T.StructField("data_links", T.StringType()),
        T.StructField("why_no_data", T.StringType()),
        T.StructField("article_doi", T.StringType()),
        T.StructField("ever_public", T.BooleanType()),
        T.StructField("is_published", T.BooleanType()),
    ]),
    "preprint_log": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("preprint_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("created", T.TimestampType()),
        T.StructField("params", T.StringType()),
    ]),
    "providers": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("code", T.StringType()),
    ]),
    "guids": T.StructType([
        T.StructField("_id", T.StringType()),
        T.StructField("object_id", T.LongType()),
        T.StructField("content_type_id", T.IntegerType()),
    ]),
    "contributors": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("preprint_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
    ]),
    "page_events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("visitor_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("arm", T.BooleanType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]),
    "search_responses": T.StructType([
        T.StructField("response_id", T.LongType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("pull", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_scan(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one table under ``root`` with its declared schema.

    The declared schema is applied by casting the file's columns, so a file
    written with zone-less timestamps or narrower integers reads the same way.
    """
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(root, name))
    wanted = columns or schema.fieldNames()
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name not in wanted:
            continue
        if field.name in present:
            col = df[field.name]
            if df.schema[field.name].dataType != field.dataType:
                col = col.cast(field.dataType)
            cols.append(col.alias(field.name))
    return df.select(*cols)


class Tables:
    """Lazy handles on the study's tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def scan(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return table_scan(self.spark, self.root, name, columns)

    @property
    def preprints(self) -> DataFrame:
        return self.scan("preprints")

    @property
    def preprint_log(self) -> DataFrame:
        return self.scan("preprint_log")

    @property
    def providers(self) -> DataFrame:
        return self.scan("providers")

    @property
    def guids(self) -> DataFrame:
        return self.scan("guids")

    @property
    def contributors(self) -> DataFrame:
        return self.scan("contributors")

    @property
    def page_events(self) -> DataFrame:
        return self.scan("page_events")

    @property
    def search_responses(self) -> DataFrame:
        return self.scan("search_responses")
