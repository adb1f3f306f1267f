"""Declared schemas of the landing data, the stage batch and the vault tables.

Every JSON body is parsed with ``BODY_SCHEMA``; nothing is ever inferred from the
data. Two field types are chosen so the flattening rules can be expressed:

* ``archived`` is a VARIANT, so a JSON boolean ``true`` can be told apart from
  the JSON string ``"true"`` (only the string form marks a vacancy archived).
* ``experience`` is a MAP, so a missing ``id``/``name`` key can be told apart
  from a key holding null (area fields are kept only when the key exists).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

ITEM_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("published_at", T.StringType()),
        T.StructField("archived", T.VariantType()),
        T.StructField("type", T.StructType([T.StructField("id", T.StringType())])),
        T.StructField(
            "employer",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("accredited_it_employer", T.BooleanType()),
                ]
            ),
        ),
        T.StructField("experience", T.MapType(T.StringType(), T.StringType())),
        T.StructField(
            "area",
            T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())]),
        ),
        T.StructField(
            "salary",
            T.StructType(
                [
                    T.StructField("from", MONEY),
                    T.StructField("to", MONEY),
                    T.StructField("currency", T.StringType()),
                    T.StructField("gross", T.BooleanType()),
                ]
            ),
        ),
    ]
)

BODY_SCHEMA = T.StructType(
    [
        T.StructField("found", T.LongType()),
        T.StructField("pages", T.IntegerType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("per_page", T.IntegerType()),
        T.StructField("items", T.ArrayType(ITEM_SCHEMA)),
    ]
)

# Bodies with the requirement text of each item, which only the text analyses read.
REQUIREMENT_BODY_SCHEMA = T.StructType(
    BODY_SCHEMA.fields[:-1]
    + [
        T.StructField(
            "items",
            T.ArrayType(
                T.StructType(
                    ITEM_SCHEMA.fields
                    + [T.StructField("snippet", T.StructType([T.StructField("requirement", T.StringType())]))]
                )
            ),
        )
    ]
)

RESULT_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_uid", T.LongType()),
        T.StructField("search_id", T.LongType()),
        T.StructField("area_id", T.IntegerType()),
        T.StructField("load_day", T.DateType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# The sixteen stage columns, in table order.
STAGE_COLUMNS = [
    "id",
    "vacancy_name",
    "published_at",
    "is_archive",
    "is_open",
    "employer_id",
    "employer_name",
    "is_accredited_it_employer",
    "experience_id",
    "experience_name",
    "area_id",
    "area_name",
    "salary_from",
    "salary_to",
    "salary_currency",
    "is_gross",
]

STAGE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("vacancy_name", T.StringType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("is_archive", T.BooleanType()),
        T.StructField("is_open", T.BooleanType()),
        T.StructField("employer_id", T.IntegerType()),
        T.StructField("employer_name", T.StringType()),
        T.StructField("is_accredited_it_employer", T.BooleanType()),
        T.StructField("experience_id", T.StringType()),
        T.StructField("experience_name", T.StringType()),
        T.StructField("area_id", T.IntegerType()),
        T.StructField("area_name", T.StringType()),
        T.StructField("salary_from", MONEY),
        T.StructField("salary_to", MONEY),
        T.StructField("salary_currency", T.StringType()),
        T.StructField("is_gross", T.BooleanType()),
    ]
)

DAY_STAGE_SCHEMA = T.StructType([T.StructField("load_day", T.DateType())] + STAGE_SCHEMA.fields)

SETTINGS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

MART_BUCKETS = [
    # (prefix, column holding the label, label, order of the last two measures)
    ("intern", "grade", "Intern", ("max", "min")),
    ("junior", "grade", "Junior", ("min", "max")),
    ("middle", "grade", "Middle", ("min", "max")),
    ("senior", "grade", "Senior", ("min", "max")),
    ("lead", "grade", "Team Lead", ("max", "min")),
    ("no_exp", "experience_name", "Нет опыта", ("min", "max")),
    ("low_exp", "experience_name", "От 1 года до 3 лет", ("min", "max")),
    ("mid_exp", "experience_name", "От 3 до 6 лет", ("min", "max")),
    ("high_exp", "experience_name", "Более 6 лет", ("min", "max")),
]
