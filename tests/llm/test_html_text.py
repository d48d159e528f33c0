"""Main text of pages; the pages are made up for these tests."""

import pytest

from tessera.llm import html_text

PROSE = "The report of the court was read to the jury and it took most of the day."
LE_PROSE = "Le rapport de la cour est dans les mains du jury et il le lit pour une heure."


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("<p></p><script>var a = '<p>no</p>';</script>", ""),
        (f"<title>T</title><nav>Home</nav><article><h1>A &amp; B</h1><p>{PROSE}<p>Yes.</article><footer>Bye</footer>", f"A & B\n{PROSE}\nYes."),
        (f"<article><p>{PROSE}</p><p>a <b>b</b>c\n\t d<br>e</p></article>", f"{PROSE}\na bc d e"),
        (f"<body><header>Site</header><main><h2>Top</h2><p>{PROSE}</p><form>Search it</form></main><p>{PROSE}</p>", f"Top\n{PROSE}"),
        (f"<div class='menu-bar'>{PROSE}</div><div id=content><p>{LE_PROSE}</p></div><div class='ad'>{PROSE}</div>", None),
        (f"<article><p>{PROSE}</p></article><section id=comments><article class=comment><p>{PROSE} Me too.</p></article></section>", PROSE),
        (f"<div class='has sidebar'><article><p>{PROSE}</p></article></div>", PROSE),
        (f"<p>{PROSE}</p><ul><li><a href=1>One</a><li><a href=2>Two</a></ul><p>{PROSE}</p>", f"{PROSE}\n{PROSE}"),
        (f"<h1>Head</h1><p>{PROSE}</p><ul><li><a href=1>One more</a><li><a href=2>Two more</a><li>of three</ul>", f"Head\n{PROSE}"),
        (f"<p>{PROSE}</p><p><a href=1>Read the study</a></p>", f"{PROSE}\nRead the study"),
        ("<article><p>Short.<p>Shorter", "Short.\nShorter"),
        (f"<p hidden>{PROSE}</p><p style='display: none'>{PROSE}</p><p>{PROSE}</p></div></p></article>", PROSE),
    ],
)
def test_main_text(html, text):
    assert html_text.main_text(html) == (LE_PROSE if text is None else text)


def test_long_pages_are_read_to_the_end():
    page = "<article>" + "".join(f"<p>{PROSE} {i}</p>" for i in range(20_000)) + "</article>"
    assert html_text.main_text(page).count("\n") == 19_999


def test_extract_keeps_every_row(spark):
    rows = [(1, "u", "<article><p>Ünï.</article>", "x"), (1, "u", None, "y"), (None, None, "<p>", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = html_text.extract(pages).select("row.page_id", "row.url", "text", "n_chars").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, "u", "Ünï.", 4), (1, "u", "", 0), (None, None, "", 0)], key=str)
    assert html_text.extract(pages.limit(0)).count() == 0
