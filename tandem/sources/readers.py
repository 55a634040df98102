"""Readers with fixed schemas and a quarantine for rows that cannot be used.

No reader infers a schema: inference costs an extra pass over the input and
lets one odd file change column types. Rows that cannot be used (missing key
fields, short CSV lines, unparseable JSON) are never silently dropped when a
quarantine folder is given: they are written there for inspection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CONDITIONS_SCHEMA = T.StructType(
    [
        T.StructField("start", T.DateType()),
        T.StructField("stop", T.DateType()),
        T.StructField("patient", T.StringType()),
        T.StructField("encounter", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

NEWS_POSTS_SCHEMA = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("collected_at", T.TimestampType()),
        T.StructField("outlet", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("is_retweet", T.BooleanType()),
    ]
)

PATIENTS_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("birthdate", T.DateType()),
        T.StructField("deathdate", T.DateType()),
        T.StructField("gender", T.StringType()),
        T.StructField("race", T.StringType()),
        T.StructField("ethnicity", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("zip", T.StringType()),
        T.StructField("healthcare_expenses", T.DoubleType()),
    ]
)

ENCOUNTERS_SCHEMA = T.StructType(
    [
        T.StructField("encounter_id", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("start_ts", T.TimestampType()),
        T.StructField("stop_ts", T.TimestampType()),
        T.StructField("encounter_class", T.StringType()),
        T.StructField("base_cost", T.DoubleType()),
    ]
)

CONDITION_CODES_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("code_system", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("is_chronic", T.BooleanType()),
    ]
)

NEWS_OUTLETS_SCHEMA = T.StructType(
    [
        T.StructField("outlet", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("followers", T.LongType()),
        T.StructField("verified", T.BooleanType()),
    ]
)

_CORRUPT = "_corrupt_record"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a fixed schema (columns are pruned by the scan)."""
    return spark.read.schema(schema).parquet(path)


def read_conditions(spark: SparkSession, path: str) -> DataFrame:
    """The condition records table, with its fixed schema."""
    return read_table(spark, path, CONDITIONS_SCHEMA)


def read_transactions(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    basket_col: str | int = "patient",
    item_col: str | int = "code",
    quarantine_path: str | None = None,
) -> DataFrame:
    """Project (basket_id, item) transactions from condition records.

    ``fmt="parquet"`` reads the conditions table and takes the named columns.
    ``fmt="csv"`` reads headerless comma-separated text with six string fields
    and takes the fields by position (0-based ``basket_col`` and ``item_col``,
    by default 2 and 4). Values are kept exactly as stored (no trimming or case
    change), and repeated rows are kept. Rows with a null basket or item, and
    CSV lines that have an empty one or not six fields, are left out of the result
    and, when ``quarantine_path`` is given, appended there as they were read. Other
    fields may be empty. Quotes inside a quoted CSV field are doubled.
    """
    if fmt == "parquet":
        raw = read_conditions(spark, path)
        b = basket_col if isinstance(basket_col, str) else CONDITIONS_SCHEMA.names[basket_col]
        i = item_col if isinstance(item_col, str) else CONDITIONS_SCHEMA.names[item_col]
        good = F.col(b).isNotNull() & F.col(i).isNotNull()
        if quarantine_path:
            raw.where(~good).write.mode("append").parquet(quarantine_path)
        return raw.where(good).select(F.col(b).alias("basket_id"), F.col(i).alias("item"))
    if fmt == "csv":
        bpos = basket_col if isinstance(basket_col, int) else 2
        ipos = item_col if isinstance(item_col, int) else 4
        fields = [T.StructField(f"f{j}", T.StringType()) for j in range(6)]
        schema = T.StructType(fields + [T.StructField(_CORRUPT, T.StringType())])
        raw = (
            spark.read.schema(schema)
            .option("header", "false")
            .option("escape", '"')
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", _CORRUPT)
            .csv(path)
        )
        # A line with another number of fields than the schema is marked as corrupt.
        filled = lambda pos: F.coalesce(F.col(f"f{pos}"), F.lit("")) != ""
        good = filled(bpos) & filled(ipos) & F.col(_CORRUPT).isNull()
        if quarantine_path:
            bad = raw.where(~good).select(
                F.coalesce(F.col(_CORRUPT), F.to_csv(F.struct(*[F.col(f"f{j}") for j in range(6)]))).alias("value")
            )
            bad.write.mode("append").text(quarantine_path)
        return raw.where(good).select(F.col(f"f{bpos}").alias("basket_id"), F.col(f"f{ipos}").alias("item"))
    raise ValueError(f"unsupported format {fmt!r}")


def read_documents(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    id_field: str = "tweet_id",
    text_field: str = "text",
    quarantine_path: str | None = None,
    time_field: str | None = None,
) -> DataFrame:
    """Project (doc_id bigint, text string) documents; ``time_field`` of JSON records adds a timestamp column of that name.

    ``fmt="parquet"`` reads the news posts table. ``fmt="json"`` reads one JSON
    record per line with a fixed schema; other keys are ignored, and ids may be
    numbers or quoted numbers. Records are parsed as data, never evaluated. A line
    that does not parse or has no whole number as its id is left out and, when
    ``quarantine_path`` is given, appended there as text. Null and
    empty texts are kept; repeated rows are kept.
    """
    if fmt == "parquet":
        return read_table(spark, path, NEWS_POSTS_SCHEMA).select(
            F.col(id_field).alias("doc_id"), F.col(text_field).alias("text")
        )
    if fmt == "json":
        schema = T.StructType(
            [
                T.StructField(id_field, T.StringType()),
                T.StructField(text_field, T.StringType()),
                *([T.StructField(time_field, T.TimestampType())] if time_field else []),
                T.StructField(_CORRUPT, T.StringType()),
            ]
        )
        raw = (
            spark.read.schema(schema)
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", _CORRUPT)
            .json(path)
        )
        doc_id = F.col(id_field).try_cast("long")
        good = F.col(_CORRUPT).isNull() & doc_id.isNotNull()
        if quarantine_path:
            raw.where(~good).select(F.coalesce(F.col(_CORRUPT), F.to_json(F.struct(id_field, text_field))).alias("value")).write.mode(
                "append"
            ).text(quarantine_path)
        return raw.where(good).select(doc_id.alias("doc_id"), F.col(text_field).alias("text"), *([time_field] if time_field else []))
    raise ValueError(f"unsupported format {fmt!r}")


def read_news_posts(spark: SparkSession, path: str) -> DataFrame:
    """The collected news posts table, with its fixed schema."""
    return read_table(spark, path, NEWS_POSTS_SCHEMA)
