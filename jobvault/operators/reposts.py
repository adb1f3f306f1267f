"""Vacancies posted again under new ids, and the job openings behind them.

Two postings belong to one opening if employer and area are the same, the
titles share most of their words, and so do the requirement texts. The search is
an exact set-similarity join:

* Postings that are equal in all four are one text from then on.
* The words of a text are ordered from rare to frequent over the whole table.
  Two texts as similar as asked then share a word among the first few of each
  (prefix filter), so only texts of one employer and area with such a word meet.
* A template that an employer posts again and again would make all its pairs
  meet. Such texts are first compared with one text of their group. After that
  only texts that are not yet connected meet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobvault.functions import rules
from jobvault.operators import ingest
from jobvault.operators.components import connected_components
from jobvault.session import save_table

TEXT_PERCENT = 80  # shared words of two requirement texts, of all their words
TITLE_PERCENT = 60  # the same for titles: an added grade or remark passes, another role does not


def _word_set(text: Column) -> Column:
    """Words in a fixed order, with ``ё`` and ``е`` taken as one letter."""
    return F.array_sort(rules.words(F.translate(text, "ёЁ", "еЕ")))


def _alike(a: Column, b: Column, percent: int) -> Column:
    return 100 * F.size(F.array_intersect(a, b)) >= percent * F.size(F.array_union(a, b))


def _postings(rows: DataFrame) -> DataFrame:
    """The texts of every vacancy with a key for equal ones, which may come twice; vacancies without words to compare are left out."""
    employer = F.coalesce(F.col("employer_id").cast("string"), F.concat(F.lit("name "), "employer_name"), F.lit(""))
    p = rows.select("id", "employer_id", "employer_name", "posted_area", "vacancy_name", "requirement").distinct()
    p = p.select(
        "id",
        employer.alias("employer"),
        F.coalesce("posted_area", F.lit("")).alias("area"),
        _word_set(F.col("vacancy_name")).alias("title"),
        _word_set(F.col("requirement")).alias("words"),
    ).where("size(title) > 0 and size(words) > 0")
    return p.withColumn("text", F.unhex(F.md5(F.to_json(F.struct("employer", "area", "title", "words")))))


def _entries(texts: DataFrame, percent: int) -> DataFrame:
    """One row per text and word of its prefix, with the place of the word in the text's order."""
    tokens = texts.select("text", F.explode("words").alias("word"))
    counts = save_table(tokens.groupBy("word").agg(F.count("*").alias("n")), "word-counts")
    ordered = tokens.join(counts, "word").groupBy("text").agg(F.sort_array(F.collect_list(F.struct("n", "word"))).alias("ordered"))
    size = F.size("ordered")
    needed = F.ceil(size * percent / 100).cast("int")
    prefixes = ordered.select("text", size.alias("size"), F.posexplode(F.slice("ordered", F.lit(1), size - needed + 1)).alias("place", "w"))
    return prefixes.join(texts.select("text", "employer", "area", "title"), "text").select(
        "employer", "area", F.col("w.word").alias("word"), "title", "text", "size", "place"
    )


def _can_match(percent: int) -> Column:
    """Whether two texts that first meet at this word can still share enough words."""
    shared = 1 + F.least(F.col("a.size") - F.col("a.place") - 1, F.col("b.size") - F.col("b.place") - 1)
    return shared * (100 + percent) >= percent * (F.col("a.size") + F.col("b.size"))


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole texts are alike, each with the smallest vacancy of either text."""
    a = texts.select(F.col("text").alias("a"), F.col("words").alias("a_words"), F.col("id").alias("a_id"))
    b = texts.select(F.col("text").alias("b"), F.col("words").alias("b_words"), F.col("id").alias("b_id"))
    both = pairs.join(a, "a").join(b, "b").where(_alike(F.col("a_words"), F.col("b_words"), percent))
    return both.drop("a_words", "b_words")


def repost_links(rows: DataFrame, text_percent: int = TEXT_PERCENT, title_percent: int = TITLE_PERCENT) -> DataFrame:
    """Pairs ``vacancy_id`` < ``repost_id`` of vacancies that advertise the same job.

    ``rows`` are those of :func:`jobvault.operators.ingest.requirement_rows`. Every
    pair holds by itself, and the pairs connect all vacancies that any chain of
    such pairs connects. They are not all pairs of a group. A vacancy without a
    title or requirement text has no pair. One that changed counts with each of its
    texts.
    """
    postings = save_table(_postings(rows), "postings")
    texts = save_table(
        postings.groupBy("text").agg(F.min("id").alias("id"), *[F.any_value(c).alias(c) for c in ("employer", "area", "title", "words")]),
        "posting-texts",
    )
    entries = save_table(_entries(texts, text_percent), "posting-words")

    group = ["employer", "area", "word", "title"]
    first = save_table(entries.groupBy(*group).agg(F.min("text").alias("a")), "first-texts")
    to_first = entries.join(first, group).where(F.col("a") != F.col("text")).select("a", F.col("text").alias("b")).distinct()
    near_first = save_table(_confirmed(to_first, texts, text_percent), "links-to-first")

    joined = connected_components(near_first.select("a", "b"))
    entries = entries.join(joined.withColumnRenamed("node", "text"), "text", "left")
    entries = save_table(entries.withColumn("component", F.coalesce("component", "text")), "posting-words")
    block = ["employer", "area", "word"]
    open_blocks = entries.groupBy(*block).agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    unconnected = save_table(entries.join(open_blocks.select(*block), block, "left_semi"), "open-words")
    pairs = (
        unconnected.alias("a")
        .join(unconnected.alias("b"), [F.col(f"a.{c}") == F.col(f"b.{c}") for c in block])
        .where("a.component < b.component")
        .where(_can_match(text_percent) & _alike(F.col("a.title"), F.col("b.title"), title_percent))
        .select(F.col("a.text").alias("a"), F.col("b.text").alias("b"), F.col("a.component").alias("ca"), F.col("b.component").alias("cb"))
        .distinct()
    )
    # One link is enough to connect two components.
    across = _confirmed(pairs, texts, text_percent).groupBy("ca", "cb").agg(F.min(F.struct("a_id", "b_id")).alias("ids"))

    equal = postings.join(texts.select("text", F.col("id").alias("a_id")), "text").select("a_id", F.col("id").alias("b_id"))
    links = equal.union(near_first.select("a_id", "b_id")).union(across.select("ids.a_id", "ids.b_id"))
    return (
        links.where("a_id <> b_id")
        .select(F.least("a_id", "b_id").alias("vacancy_id"), F.greatest("a_id", "b_id").alias("repost_id"))
        .distinct()
    )


def job_openings(boards: list[DataFrame]) -> DataFrame:
    """One row per job opening over the landed pages of several boards, however often it was posted.

    Columns: the smallest id of its postings, their number, the number of boards
    that had it, first, last and number of days seen, and the roles of its titles.
    """
    rows = reduce(DataFrame.unionByName, [ingest.requirement_rows(p).withColumn("board", F.lit(i)) for i, p in enumerate(boards)])
    links = repost_links(rows)
    openings = connected_components(links.select(F.col("vacancy_id").alias("a"), F.col("repost_id").alias("b")))
    seen = rows.select("id", "board", "load_day", rules.classify_type(F.col("vacancy_name")).alias("type")).distinct()
    seen = seen.join(openings, seen["id"] == openings["node"], "left")
    # The sets are bounded by the calendar, the boards and the role rules.
    return seen.groupBy(F.coalesce("component", "id").alias("opening_id")).agg(
        F.countDistinct("id").alias("postings"),
        F.size(F.collect_set("board")).alias("boards"),
        F.min("load_day").alias("first_day"),
        F.max("load_day").alias("last_day"),
        F.size(F.collect_set("load_day")).cast("long").alias("days_seen"),
        F.sort_array(F.collect_set("type")).alias("types"),
    )
