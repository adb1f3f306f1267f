import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from jobvault.functions import rules


def _one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_role_and_grade_rules(spark):
    titles = [
        ("Senior International Data Analyst",),
        ("data engineer",),
        ("Стажёр Data Engineer",),
        ("Старший Аналитик данных",),
        ("Team Lead Data Scientist",),
        ("Руководитель группы Дата Инженер",),
        (None,),
    ]
    got = spark.createDataFrame(titles, "t string").select(
        rules.classify_type(F.col("t")).alias("type"), rules.classify_grade(F.col("t")).alias("grade")
    ).collect()
    assert [(r.type, r.grade) for r in got] == [
        ("Data Analyst", "Intern"),
        (None, None),
        ("Data Engineer", None),
        ("Data Analyst", "Middle"),
        ("Data Scientist", "Team Lead"),
        ("Data Engineer", "Team Lead"),
        (None, None),
    ]


def test_international_is_intern_before_senior(spark):
    got = _one(spark, rules.classify_grade(F.col("t")), [("International Data Analyst",)], "t string")
    assert got == ["Intern"]


def test_salary_key_text(spark):
    data = [
        (Decimal("100"), Decimal("200"), "RUR", True),
        (Decimal("300"), None, "RUR", False),
        (None, Decimal("80"), "RUR", False),
        (None, None, None, False),
        (Decimal("1000"), Decimal("2000"), "USD", False),
        (Decimal("150000.50"), Decimal("0.25"), "EUR", True),
        (Decimal("1000"), Decimal("150000"), "RUR", False),
        (Decimal("10001"), Decimal("50000"), "RUR", False),
    ]
    got = _one(
        spark,
        rules.salary_key(F.col("a"), F.col("b"), F.col("c"), F.col("d")),
        data,
        "a decimal(18,2), b decimal(18,2), c string, d boolean",
    )
    assert got == [
        "100200RURt",
        "3000.0RURf",
        "0.080RURf",
        "0.00.0f",
        "10002000USDf",
        "150000.50.25EURt",
        "1000150000RURf",
        "1000150000RURf",
    ]


def test_salary_value_is_lower_plus_half_upper(spark):
    data = [(Decimal("100"), Decimal("200")), (Decimal("300"), Decimal("0")), (Decimal("0"), Decimal("80")), (None, None)]
    got = _one(spark, rules.salary_value(F.col("a"), F.col("b")).cast("double"), data, "a decimal(18,2), b decimal(18,2)")
    assert got == [200.0, 300.0, 40.0, 0.0]


def test_expiry_counts_whole_days(spark):
    ts = dt.datetime(2024, 2, 1)
    data = [(dt.datetime(2024, 1, 1, 0, 0, 0),), (dt.datetime(2024, 1, 1, 0, 0, 1),), (None,)]
    got = _one(spark, rules.expired(F.col("p"), F.lit(ts).cast("timestamp_ntz")), data, "p timestamp_ntz")
    assert got == [True, False, False]


def test_change_detection_treats_null_as_empty(spark):
    data = [(None, ""), ("a", "a"), ("a", None), (None, None)]
    got = _one(spark, rules.differs(F.col("a"), F.col("b"), "text"), data, "a string, b string")
    assert got == [False, False, True, False]


def test_search_match_ignores_case_but_not_spacing(spark):
    data = [("DATA ENGINEER",), ("Data  Engineer",), ("аналитик ДАННЫХ",), ("Дата Инженер",), ("Стажёр",), (None,)]
    got = _one(spark, rules.search_match(F.col("t")), data, "t string")
    assert got == [True, False, True, True, False, False]
    upper = _one(spark, rules.search_match(F.upper(F.col("t"))), data, "t string")
    assert upper == got
