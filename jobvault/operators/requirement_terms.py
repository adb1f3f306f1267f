"""What employers ask for: terms of the requirement texts by role, and the pay that goes with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobvault.functions import rules
from jobvault.operators import ingest


def _role_items(pages: DataFrame) -> DataFrame:
    """Items of the role searches inside the look-back window that have a role and a requirement text."""
    days = ingest.lookback_days(F.col("load_day"), ingest.first_load_day(pages))
    return (
        ingest.requirement_rows(pages)
        .where(rules.search_match(F.col("vacancy_name")) & ingest.inside_window(F.col("published_at"), F.col("load_day"), days))
        .withColumn("type", rules.classify_type(F.col("vacancy_name")))
        .where(F.col("type").isNotNull() & F.col("requirement").isNotNull())
    )


def terms_by_role(pages: DataFrame) -> DataFrame:
    """Per role and term: the vacancies whose requirement has it, and their share of the role's vacancies.

    The texts of a vacancy are brought together before they are taken apart, so
    its terms are made distinct within its own row and no task holds those of many
    vacancies. A frequent term reaches its last task as one partial count per
    task. Texts without terms still count among the role's vacancies.
    """
    texts = _role_items(pages).select("type", "id", "requirement").distinct()
    terms = F.array_distinct(F.flatten(F.transform(F.collect_list("requirement"), rules.words)))
    found = texts.groupBy("type", "id").agg(terms.alias("terms")).select("type", F.explode("terms").alias("term"))
    counts = found.groupBy("type", "term").agg(F.count("*").alias("vacancies"))
    totals = texts.select("type", "id").distinct().groupBy("type").agg(F.count("*").alias("total"))
    # One row per role rule, whatever the size of the data.
    return counts.join(F.broadcast(totals), "type").select("type", "term", "vacancies", (F.col("vacancies") / F.col("total")).alias("share"))


def _median(offers: DataFrame, keys: list[str]) -> DataFrame:
    """Number of offers and exact median value per key, from counts per distinct value."""
    counts = offers.groupBy(*keys, "value").agg(F.count("*").alias("n"))
    return counts.groupBy(*keys).agg(F.sum("n").alias("offers"), F.percentile("value", F.lit(0.5), F.col("n")).alias("median_pay"))


def pay_by_term(pages: DataFrame) -> DataFrame:
    """Per role, currency and term: offers, their median salary figure, and its ratio to the median of all offers.

    An offer is a distinct vacancy, role, currency and figure. Offers without a
    currency form a group of their own. The ratio is null where the median of
    all offers is 0.
    """
    paid = _role_items(pages).where(F.col("salary_from").isNotNull() | F.col("salary_to").isNotNull())
    texts = paid.select(
        "type",
        F.col("salary_currency").alias("currency"),
        "id",
        rules.salary_value(F.col("salary_from"), F.col("salary_to")).cast("double").alias("value"),
        "requirement",
    ).distinct()
    offer = ["type", "currency", "id", "value"]
    found = texts.select(*offer, F.explode(rules.words(F.col("requirement"))).alias("term")).distinct()
    per_term = _median(found, ["type", "currency", "term"])
    overall = _median(texts.select(*offer).distinct(), ["type", "currency"]).select(
        F.col("type").alias("role"), F.col("currency").alias("unit"), F.col("median_pay").alias("usual")
    )
    return per_term.join(overall, (F.col("type") == F.col("role")) & F.col("currency").eqNullSafe(F.col("unit"))).select(
        "type", "currency", "term", "offers", "median_pay", F.try_divide("median_pay", "usual").alias("premium")
    )
