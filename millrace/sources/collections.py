"""Document collections (reviews and the product catalogue).

Exports of a document store reach Spark as JSON lines, Parquet or, where the
MongoDB Spark connector is installed, straight from the database
(``format="mongodb"``).  Reading always uses an explicit schema for the
known collections so that a sample cannot mistype a field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.time import utc_date_of_epoch

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("reviewer_id", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("reviewer_name", T.StringType()),
        T.StructField("helpful", T.ArrayType(T.LongType())),
        T.StructField("review_text", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("summary", T.StringType()),
        T.StructField("unix_review_time", T.LongType()),
        T.StructField("review_time", T.StringType()),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField(
            "sales_rank",
            T.StructType(
                [T.StructField("category", T.StringType()), T.StructField("rank", T.LongType())]
            ),
        ),
        T.StructField("description", T.StringType()),
    ]
)


def read_collection(
    spark: SparkSession,
    source: str | None = None,
    format: str = "json",
    schema: T.StructType | None = None,
    **options: str,
) -> DataFrame:
    """Load a document collection.

    ``source`` is a path for file formats; for ``mongodb`` pass the
    connection through ``options`` (for example ``connection.uri``,
    ``database`` and ``collection``) and leave ``source`` empty.
    """
    reader = spark.read.format(format).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(source) if source else reader.load()


def read_reviews(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Reviews with the fixed review schema (columns reordered to match it)."""
    df = read_collection(spark, path, format=format, schema=REVIEW_SCHEMA)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in REVIEW_SCHEMA.fields])


def read_products(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Catalogue rows with the fixed product schema."""
    df = read_collection(spark, path, format=format, schema=PRODUCT_SCHEMA)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in PRODUCT_SCHEMA.fields])


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with exact repeated rows collapsed, plus ``review_date``.

    Rows equal in every column (nulls equal, lists compared element-wise)
    become one; ``review_date`` is the UTC date of ``unix_review_time``.
    """
    return reviews.dropDuplicates().withColumn(
        "review_date", utc_date_of_epoch("unix_review_time")
    )


def dedupe_products(products: DataFrame) -> DataFrame:
    """One catalogue row per ``asin``.

    The export repeats a product as an identical whole row, so any row of an
    asin is the row.  ``dropDuplicates(["asin"])`` keeps one per key with a
    partial (map-side) aggregate, so a product repeated many times never
    gathers all its copies in one task.
    """
    return products.dropDuplicates(["asin"])
