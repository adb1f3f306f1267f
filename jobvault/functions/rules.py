"""Column expressions for the loader's business rules.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phrases of the three saved role searches, as the searches spell them.
SEARCH_PHRASES = [
    "Data Engineer",
    "Инженер данных",
    "Дата Инженер",
    "Data Analyst",
    "Аналитик данных",
    "Data Scientist",
]

# Role rules: label and the title phrases that select it, tried top to bottom,
# matched as case-sensitive substrings.
ROLE_RULES = [
    ("Data Engineer", ["Data Engineer", "Инженер данных", "Дата Инженер"]),
    ("Data Analyst", ["Data Analyst", "Аналитик данных"]),
    ("Data Scientist", ["Data Scientist"]),
]

# Grade rules: label and the title phrases that select it, first match wins.
GRADE_RULES = [
    ("Intern", ["Стажер", "Intern"]),
    ("Junior", ["Младший", "Junior"]),
    ("Middle", ["Старший", "Middle"]),
    ("Senior", ["Ведущий", "Senior"]),
    ("Team Lead", ["Руководитель группы", "Team Lead"]),
]

# The salary key of a vacancy posted without any salary.
NO_SALARY_KEY = "0.00.0f"

# Null stand-ins used when comparing stored and incoming satellite attributes.
NULL_TEXT = ""
NULL_FLAG = False
NULL_TIME = "1900-01-01 00:00:00"


def _any_contains(title: Column, phrases: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [title.contains(p) for p in phrases])


def _first_match(title: Column, rules: list[tuple[str, list[str]]]) -> Column:
    expr = None
    for label, phrases in rules:
        cond = _any_contains(title, phrases)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def classify_type(title: Column) -> Column:
    """Role of a title; NULL when no rule matches (never a catch-all label)."""
    return _first_match(title, ROLE_RULES)


def classify_grade(title: Column) -> Column:
    """Grade of a title; NULL when no rule matches."""
    return _first_match(title, GRADE_RULES)


def search_match(title: Column) -> Column:
    """True when the lower-cased title contains one of the search phrases.

    Exact substrings: white space is not collapsed and ``ё`` differs from ``е``.
    A NULL title gives false.
    """
    low = F.lower(title)
    return F.coalesce(_any_contains(low, [p.lower() for p in SEARCH_PHRASES]), F.lit(False))


def words(text: Column) -> Column:
    """The distinct lower-cased words of a text: runs of letters, digits, ``+`` and ``#``, as in ``c++`` or ``c#``."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}+#]+"), F.lit(0)))


def amount_text(amount: Column) -> Column:
    """Plain decimal text without trailing fractional zeros; NULL prints ``0.0``."""
    s = amount.cast("decimal(18,2)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(s, "0+$", ""), "\\.$", "")
    return F.coalesce(trimmed, F.lit("0.0"))


def salary_key(salary_from: Column, salary_to: Column, currency: Column, gross: Column) -> Column:
    """Business key of a salary offer: the four parts joined with no separator.

    Distinct offers can share a key, e.g. (1000, 150000) and (10001, 50000).
    """
    flag = F.when(F.coalesce(gross, F.lit(False)), F.lit("t")).otherwise(F.lit("f"))
    return F.concat(amount_text(salary_from), amount_text(salary_to), F.coalesce(currency, F.lit("")), flag)


def surrogate_key(source: Column | str, external_id: Column) -> Column:
    """Stable hub key: depends only on the source label and business key."""
    src = F.lit(source) if isinstance(source, str) else source
    return F.md5(F.concat_ws("\u001f", src, external_id))


def link_key(left_key: Column, right_key: Column) -> Column:
    """Stable link key: depends only on the two hub keys it joins."""
    return F.md5(F.concat_ws("\u001f", left_key, right_key))


def salary_value(stored_from: Column, stored_to: Column) -> Column:
    """The figure the reports aggregate: lower bound plus HALF the upper bound.

    Bounds are the stored ones, where a missing bound is already 0, so
    (100, 200) gives 200, (300, 0) gives 300 and (0, 80) gives 40. Exact decimal.
    """
    half = F.lit(0.5).cast("decimal(1,1)")
    return F.coalesce(stored_from, F.lit(0).cast("decimal(18,2)")) + F.coalesce(
        stored_to, F.lit(0).cast("decimal(18,2)")
    ) * half


def normalised(col: Column, kind: str) -> Column:
    """Replace NULL by the stand-in of its kind, for change detection."""
    if kind == "text":
        return F.coalesce(col, F.lit(NULL_TEXT))
    if kind == "flag":
        return F.coalesce(col, F.lit(NULL_FLAG))
    if kind == "time":
        return F.coalesce(col, F.lit(NULL_TIME).cast("timestamp_ntz"))
    raise ValueError(kind)


def differs(a: Column, b: Column, kind: str) -> Column:
    """True when two attribute values differ once NULLs are replaced (never NULL)."""
    return normalised(a, kind) != normalised(b, kind)


def expired(published_at: Column, ts: Column) -> Column:
    """Published 31 whole days or more before ``ts`` (30 days 23:59:59 is not)."""
    return F.coalesce(published_at <= ts - F.expr("INTERVAL 31 DAYS"), F.lit(False))


def day_ts(day: Column) -> Column:
    """Run time of a load day: the day at 00:00:00, without time zone."""
    return day.cast("timestamp_ntz")
