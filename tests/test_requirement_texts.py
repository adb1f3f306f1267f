"""Reposted vacancies and job openings against all pairs, and terms counted by hand (all postings are made up for the tests)."""

import datetime as dt
import random
import re

from jobvault.operators import reposts, requirement_terms
from jobvault.schemas import RESULT_PAGES_SCHEMA
from tests.test_ingest import D1, D2, item, page

POSTING = "id int, employer_id int, employer_name string, posted_area string, vacancy_name string, requirement string"


def _groups(links):
    """Every linked vacancy with the smallest one that it reaches."""
    least = {x: x for pair in links for x in pair}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def _words(text):
    return set((text or "").lower().replace("ё", "е").split())


def _linked(a, b):
    def shared(x, y, percent):
        return bool(x and y) and 100 * len(x & y) >= percent * len(x | y)

    place = (a[1] or a[2], a[3]) == (b[1] or b[2], b[3])
    return place and shared(_words(a[4]), _words(b[4]), 60) and shared(_words(a[5]), _words(b[5]), 80)


def _all_links(rows):
    return {(min(a[0], b[0]), max(a[0], b[0])) for i, a in enumerate(rows) for b in rows[:i] if a[0] != b[0] and _linked(a, b)}


def _postings(seed):
    """Templates that drift word by word, so that chains of near copies arise, under a few titles."""
    rnd = random.Random(seed)
    titles = ["Data Engineer", "Senior Data Engineer", "data  engineer", "Data Analyst", "Стажёр Data Analyst", "Стажер Data Analyst", None]
    rows = []
    for template in range(12):
        text = [f"w{rnd.randrange(60)}" for _ in range(rnd.choice([1, 4, 12, 25]))]
        for _ in range(12):
            if rnd.random() < 0.6:
                text = [*text]
                text[rnd.randrange(len(text))] = f"w{rnd.randrange(60)}"
            employer = rnd.choice([(1, "Acme"), (1, "Acme Ltd"), (None, "Hidden")])
            requirement = rnd.choice([" ".join(text)] * 9 + [None, ""])
            rows.append((rnd.randrange(1, 120), *employer, rnd.choice(["1", "1", None]), rnd.choice(titles), requirement))
    return rows


def test_reposts_connect_what_all_pairs_connect(spark):
    for seed in (1, 2):
        rows = _postings(seed)
        got = {tuple(r) for r in reposts.repost_links(spark.createDataFrame(rows, POSTING)).collect()}
        want = _all_links(rows)
        assert want and got <= want
        assert _groups(got) == _groups(want)


def test_a_template_posted_many_times_does_not_give_all_its_pairs(spark):
    base = [f"w{i}" for i in range(30)]
    rows = [(i, 1, "Acme", "1", "Data Engineer", " ".join([*base, f"x{i}"])) for i in range(1, 401)]
    links = reposts.repost_links(spark.createDataFrame(rows, POSTING)).collect()
    assert len(links) < 2 * len(rows)
    assert set(_groups([tuple(r) for r in links]).values()) == {1}


def test_no_postings_no_reposts(spark):
    assert reposts.repost_links(spark.createDataFrame([], POSTING)).count() == 0


def test_the_words_of_postings_are_not_shuffled_to_find_equal_ones(spark):
    rows = spark.createDataFrame([(1, 7, "Acme", "North", "Data Engineer", "sql")], POSTING)
    plan = reposts._postings(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1


def _text(requirement):
    return {"requirement": requirement, "responsibility": None}


def test_openings_count_each_job_once(spark):
    text = "python sql spark airflow kafka"
    own = [
        page(1, D1, 0, [item(5, "Data Engineer", snippet=_text(text)), item(6, "Бухгалтер", snippet=_text(None))]),
        page(2, D2, 0, [item(5, "Data Engineer", snippet=_text(text))]),
    ]
    other = [page(1, dt.date(2026, 3, 9), 0, [item(3, "DATA ENGINEER", snippet=_text("SQL, Python; Spark / Airflow (Kafka)"))])]
    boards = [spark.createDataFrame(rows, RESULT_PAGES_SCHEMA) for rows in (own + own[:1], other)]
    got = {tuple(r) for r in reposts.job_openings(boards).select("opening_id", "postings", "boards", "first_day", "last_day", "days_seen").collect()}
    assert got == {(3, 2, 2, D1, dt.date(2026, 3, 9), 3), (6, 1, 1, D1, D1, 1)}
    types = {r.opening_id: r.types for r in reposts.job_openings(boards).collect()}
    assert types == {3: ["Data Engineer"], 6: []}


def test_terms_and_their_pay(spark):
    def pay(low, high, currency="RUR"):
        return {"from": low, "to": high, "currency": currency}

    items = [
        item(1, "Data Engineer", snippet=_text("C++, SQL. sql"), salary=pay(100, None)),
        item(2, "Data Engineer", snippet=_text("SQL и ещё"), salary=pay(200, 200)),
        item(3, "Data Engineer", snippet=_text("..."), salary=pay(None, 20)),
        item(4, "Data Engineer", snippet=_text(None), salary=pay(900, None)),
        item(5, "Data Analyst", snippet=_text("c#"), salary=pay(0, None, None)),
        item(6, "Бухгалтер", snippet=_text("SQL")),
    ]
    pages = spark.createDataFrame([page(1, D1, 0, items), page(1, D1, 0, items), page(2, D1, 0, items[:2])], RESULT_PAGES_SCHEMA)
    terms = {(r.type, r.term): (r.vacancies, r.share) for r in requirement_terms.terms_by_role(pages).collect()}
    e, a = "Data Engineer", "Data Analyst"
    assert terms == {(e, "c++"): (1, 1 / 3), (e, "sql"): (2, 2 / 3), (e, "и"): (1, 1 / 3), (e, "ещё"): (1, 1 / 3), (a, "c#"): (1, 1.0)}
    pays = {(r.type, r.currency, r.term): (r.offers, r.median_pay, r.premium) for r in requirement_terms.pay_by_term(pages).collect()}
    assert pays == {
        (e, "RUR", "c++"): (1, 100.0, 1.0),
        (e, "RUR", "sql"): (2, 200.0, 2.0),
        (e, "RUR", "и"): (1, 300.0, 3.0),
        (e, "RUR", "ещё"): (1, 300.0, 3.0),
        (a, None, "c#"): (1, 0.0, None),
    }


def test_terms_are_made_distinct_within_a_vacancy(spark):
    # The vacancy changed its text on the second day; a term of both texts counts once.
    rows = [page(1, D1, 0, [item(1, "Data Engineer", snippet=_text("sql spark"))]), page(1, D2, 0, [item(1, "Data Engineer", published_at=f"{D2}T08:00:00+0300", snippet=_text("sql kafka"))])]
    terms = requirement_terms.terms_by_role(spark.createDataFrame(rows, RESULT_PAGES_SCHEMA))
    assert {(r.term, r.vacancies) for r in terms.collect()} == {("sql", 1), ("spark", 1), ("kafka", 1)}
    # No aggregate holds a row for every term of every vacancy.
    assert not re.search(r"Aggregate \[type#\d+, id#\d+, term#\d+", terms._jdf.queryExecution().optimizedPlan().toString())
