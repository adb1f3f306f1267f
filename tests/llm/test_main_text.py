"""Main texts of small made-up pages, written out by hand."""

import pytest

from jobvault.llm.main_text import extract_main_text, main_text

PARAGRAPHS = [
    "The town council met on Monday, and after four hours of debate it agreed on a plan: two new bridges.",
    "Work begins in May. Residents who live near the river, however, fear noise and dust; some want to sue.",
    "“We heard them,” said the mayor, “and we will build walls.” Costs rise to 12 million.",
]
BODY = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
MENU = "<ul>" + "".join(f'<li><a href="/{w}">{w}</a></li>' for w in ("Home", "News", "Sport", "Weather")) + "</ul>"


@pytest.mark.parametrize(
    "page",
    [
        f"<html><head><title>T</title><style>p{{}}</style></head><body><nav>{MENU}</nav><article><h1>Bridges</h1>{BODY}</article><footer>&copy; Paper.</footer></body></html>",
        f"<body><header><h2>The Paper</h2></header><div class='page'>{MENU}<div id=story><h1>Bridges</h1>{BODY}</div></div><aside><p>Rain, wind, and more rain.</p></aside>",
        f"<div class='cookie-notice'><p>We use cookies, and so do our partners. Agree?</p></div><main><header><h1>Bridges</h1></header>{BODY}<section id='comments'>{BODY}</section></main>",
        f"<DIV><H1>Bridges</H1>{BODY}<FORM>Your mail, please: <INPUT></FORM></DIV><script>var a = '</p><p>no, no.</p>';</script><!-- <p>old, old.</p> -->",
        f"<div class=top>{MENU}</div><div class=text><h1>Bridges</h1>{BODY.replace('</p>', '')}</div><div class=bottom>{MENU}</div>",
    ],
)
def test_the_article_stays_alone(page):
    assert main_text(page).split("\n\n") == ["Bridges", *PARAGRAPHS]


def test_one_long_paragraph_does_not_outweigh_its_heading():
    page = f"<body><h1>Short</h1><p>{'word, ' * 9000}</p>" + "<p>x.</p>" * 40
    assert main_text(page).split("\n\n") == ["Short", ("word, " * 9000).strip(), *["x."] * 40]


def test_references_white_space_and_open_elements():
    page = "<article><h1>A &amp;amp; B</h1><p><b>one,\n <i>two</i>&nbsp;three<br>four.<br><p>x &lt;p&gt; y<p title='a > b'>1 < 2<ul><li>p<li>q</ul>"
    assert main_text(page).split("\n\n") == ["A &amp; B", "one, two three four.", "x <p> y", "1 < 2", "p", "q"]


def test_odd_pages_and_columns(spark):
    rows = [(1, "u", None, "old", 7), (1, "u", None, "old", 7), (2, None, "", None, None), (3, "v", "plain words", "", 0), (4, "v", "<p>a</p" + " <" * 2000, "", 0), (5, "w", f"<article>{BODY * 2000}", "", 0)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, site string, html string, text string, n_chars int").withColumnRenamed("site", "a.b"))
    assert found.columns == ["page_id", "a.b", "text", "n_chars"]
    got = sorted((r[0], r["text"], r["n_chars"]) for r in found.collect())
    assert got[:4] == [(1, "", 0), (1, "", 0), (2, "", 0), (3, "plain words", 11)]
    assert got[4][1].startswith("a") and got[5] == (5, "\n\n".join(PARAGRAPHS * 2000), len("\n\n".join(PARAGRAPHS * 2000)))
    assert extract_main_text(spark.createDataFrame([], "page_id long, html string")).count() == 0
