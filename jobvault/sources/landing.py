"""Reading landed result pages: parse once with a declared schema, split valid from quarantined.

A landed row is *valid* when its HTTP status is 200 and its body parses as a JSON
object whose ``pages`` is an integer. Everything else goes to quarantine with a
reason. Copies of one ``page_uid`` are identical rows, so they are collapsed by
key after parsing, when the rows are already narrow: the raw bodies are never
shuffled for de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from jobvault.schemas import BODY_SCHEMA, RESULT_PAGES_SCHEMA

LANDING_COLUMNS = ["page_uid", "search_id", "area_id", "load_day", "page_no", "fetched_at", "http_status", "body"]


def read_result_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed pages with the declared column types (Parquet scan, no inference)."""
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in RESULT_PAGES_SCHEMA.fields])


#: Closes the array around a body; its page count cannot occur in a real one.
_LAST = -2147483648


def parse_body(body: Column, schema: StructType = BODY_SCHEMA) -> Column:
    """The body as the elements of a JSON array with one more at its end; keys outside ``schema`` are ignored.

    A parser stops after the first object of a text. Within the array, whatever
    follows that object makes further elements, an invalid array, or one that
    closes before its last element.
    """
    return F.from_json(F.concat(F.lit("["), body, F.lit(f', {{"pages": {_LAST}}}]')), ArrayType(schema), {"mode": "PERMISSIVE"})


def with_parsed(pages: DataFrame, schema: StructType = BODY_SCHEMA) -> DataFrame:
    """Adds ``j`` (parsed body) and ``reason`` (NULL for a valid row).

    The parsed body comes out of a generator, so filters on its fields do not
    repeat the parse. Bodies of failed fetches are not parsed.
    """
    parsed = F.when(F.col("http_status") == 200, parse_body(F.col("body"), schema))
    parsed = pages.select("*", F.explode(F.array(parsed)).alias("objects"))
    parsed = parsed.withColumn("j", F.when((F.size("objects") == 2) & (F.get("objects", F.lit(1))["pages"] == _LAST), F.col("objects")[0])).drop("objects")
    reason = (
        F.when(F.col("http_status") != 200, F.lit("http_status"))
        .when(F.col("body").isNull(), F.lit("no_body"))
        .when(F.col("j").isNull(), F.lit("not_json_object"))
        .when(F.col("j.pages").isNull(), F.lit("pages_not_integer"))
    )
    return parsed.withColumn("reason", reason)


def valid_pages(pages: DataFrame, schema: StructType = BODY_SCHEMA) -> DataFrame:
    """Parsed valid pages, one row per landed row (copies not yet collapsed)."""
    return with_parsed(pages.where(F.col("http_status") == 200), schema).where(F.col("reason").isNull())


def landing_scan(pages: DataFrame) -> DataFrame:
    """One row per distinct valid page_uid with the counts reported in its body."""
    v = valid_pages(pages).select(
        "page_uid",
        "search_id",
        "load_day",
        "page_no",
        F.col("j.pages").alias("pages"),
        F.col("j.found").alias("found"),
        F.coalesce(F.size("j.items"), F.lit(0)).cast("int").alias("n_items"),
    )
    # size() of a NULL array is -1 under legacy settings; a page without items has 0.
    v = v.withColumn("n_items", F.greatest(F.col("n_items"), F.lit(0)))
    return v.dropDuplicates(["page_uid"])


def quarantine(pages: DataFrame) -> DataFrame:
    """One row per distinct invalid page_uid with its reason."""
    q = with_parsed(pages).where(F.col("reason").isNotNull())
    return q.select("page_uid", "search_id", "load_day", "page_no", "http_status", "reason").dropDuplicates(
        ["page_uid"]
    )


def landing_counts(pages: DataFrame) -> DataFrame:
    """Valid and quarantined distinct pages per load day."""
    p = with_parsed(pages).select("page_uid", "load_day", F.col("reason").isNull().alias("valid")).dropDuplicates(
        ["page_uid"]
    )
    return p.groupBy("load_day").agg(
        F.count_if(F.col("valid")).alias("valid_pages"),
        F.count_if(~F.col("valid")).alias("quarantined_pages"),
    )
