"""Test leaf block parsing on handwritten cases and text extraction on held-out pages. All pages are synthetic."""

import html
import re
from random import Random

import pytest

from cardwarden.llm import queries
from cardwarden.llm.crf import ChainModel
from cardwarden.llm.html_blocks import parse_page
from cardwarden.llm.html_extraction import (
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from tests.llm.corpus import collect_by_id, generate_text, add_conflicting_columns

LABELLED_PAGE_SCHEMA = "page_id bigint, html string, main_text string"


def generate_div_only_page(rng: Random, n_paragraphs: int) -> tuple[str, str]:
    """Return a page's HTML and main text. Sections are plain ``div``s, so only structure and text identify the article."""
    lines = [
        generate_text(rng, 5),
        *(f"{generate_text(rng, rng.randint(25, 70))}." for _ in range(n_paragraphs)),
    ]
    menu = "".join(
        f"<li><a href='/'>{generate_text(rng, 1)}</a>" for _ in range(rng.randint(2, 6))
    )
    article = f"<h1>{lines[0]}</h1>" + "".join(f"<p>{line}</p>" for line in lines[1:])
    comments = "".join(
        f"<div><b>ka</b><p>{generate_text(rng, 20)}.</p></div>"
        for _ in range(rng.randint(0, 3))
    )
    sections = (
        f"<ul>{menu}</ul>",
        generate_text(rng, 9),
        article,
        comments,
        f"&copy; {generate_text(rng, 6)}",
    )
    return "".join(f"<div>{section}</div>" for section in sections), "\n".join(lines)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    rows = [
        (page_id, *generate_div_only_page(rng, rng.randint(1, 8)))
        for page_id in range(80)
    ]
    rows += [(80, None, "ka"), (81, "<p>ka", None), (82, "<br>", "")]
    return train_extractor(spark.createDataFrame(rows, LABELLED_PAGE_SCHEMA))


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<p>a <b>b</b>c\n\t d<p>&lt;e&gt;&nbsp;&#233;&amp;amp;",
            ["a bc d", "<e> é&amp;"],
        ),
        (
            "<title>t</title><script>x='</p><p>'</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        ("<div>a<p>b</p>c<br>d</div>e</span></p>f", ["a", "b", "c", "d", "ef"]),
        (
            "<p>a<span hidden>b</span><i style='DISPLAY: none'>c</i>d<p hidden>e<p>f",
            ["ad", "f"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td><ul><li>c<li>d</table>1 < 2",
            ["a", "b", "c", "d", "1 < 2"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
        (
            "<![x[ ]]><p title='>'>a&#"
            + "9" * 5000
            + ";<?x?><svg/>b"
            + "<a " * 200_000,
            ["a\ufffdb"],
        ),
        (None, []),
    ],
    ids=[
        "white space",
        "unseen",
        "mixed content",
        "hidden",
        "implied ends",
        "deep",
        "hostile",
        "null",
    ],
)
def test_leaf_blocks(markup, blocks):
    assert [block.text for block in parse_page(markup).blocks] == blocks


def test_extracts_exact_text_from_held_out_pages_without_semantic_markup(spark, model):
    rng = Random(1)
    rows = [
        (page_id, *generate_div_only_page(rng, n_paragraphs))
        for page_id, n_paragraphs in enumerate([*range(1, 41), 3000])
    ]
    extracted = extract_main_text(
        spark.createDataFrame(rows, LABELLED_PAGE_SCHEMA), model
    ).collect()
    assert len(extracted) == 41 and all(row.text == row.main_text for row in extracted)


def test_model_trained_only_on_long_pages_extracts_main_text(spark):
    rng = Random(2)
    rows = [(page_id, *generate_div_only_page(rng, 1200)) for page_id in range(13)]
    long_page_model = train_extractor(
        spark.createDataFrame(rows[1:], LABELLED_PAGE_SCHEMA)
    )
    held_out = extract_main_text(
        spark.createDataFrame(rows[:1], LABELLED_PAGE_SCHEMA), long_page_model
    ).first()
    assert held_out.n_kept == 1201 and held_out.text == held_out.main_text


def test_long_page_with_repeated_lines_yields_deterministic_label_window(
    spark, monkeypatch
):
    monkeypatch.setattr(
        ChainModel, "fit", lambda examples, **_: bytes(examples.first().labels)
    )
    markup = "<p>ka<p>menu<h1>ka</h1>" + "<p>lo<p>advert" * 3000 + "<p>lo"
    pages_df = spark.createDataFrame(
        [(1, markup, "ka\nabsent" + "\nlo" * 3000)], LABELLED_PAGE_SCHEMA
    )
    all_labels = train_extractor(pages_df, max_blocks=10_000)
    assert list(all_labels) == [0, 0, 1, *[1, 0] * 3000, 0]
    window, rerun_window = (train_extractor(pages_df, max_blocks=50) for _ in range(2))
    assert len(window) == 50 and window in all_labels and window == rerun_window


def test_pages_without_text_yield_empty_strings(spark, model):
    rows = [(1, None), (2, ""), (2, ""), (None, "<p> <script>ka")]
    pages_df = spark.createDataFrame(rows, "page_id bigint, html string")
    extracted_df = extract_main_text(
        add_conflicting_columns(pages_df, "text", "n_kept"), model
    )
    assert [tuple(row)[2:] for row in extracted_df.collect()] == [("", 0, 0)] * 4
    assert extract_main_text(pages_df.limit(0), model).count() == 0


def test_model_without_training_data_extracts_nothing(spark):
    pages_df = spark.createDataFrame([(1, "<p>ka", "ka")], LABELLED_PAGE_SCHEMA)
    assert (
        extract_main_text(pages_df, train_extractor(pages_df.limit(0))).first().text
        == ""
    )


def test_markup_labels_exclude_boilerplate_in_and_around_article(spark):
    markup = """<body class="has-sidebar"><form><header><h1><a>Site</a></h1></header><nav>Menu</nav><main><p>Outside
        <article class="tag-social"><header><h1>The headline</h1><p>Byline</header>
        <p>The first paragraph, which is the longest by far.
        <div class="ad-slot">Buy</div><ul><li>A point</ul><section id="userComments"><article>No</article></section>
        </article><article><h3>A teaser</h3></article></main><aside>Also</aside><footer>End</footer></form>"""
    labelled_df = label_by_markup(
        spark.createDataFrame([(markup,), ("<p>Unmarked",), (None,)], "html string")
    )
    expected = (
        "The headline\nThe first paragraph, which is the longest by far.\nA point"
    )
    assert [row.main_text for row in labelled_df.collect()] == [expected]


def test_main_texts_returns_article_lines(spark, sample_data):
    extracted = collect_by_id(queries.main_texts(spark, sample_data), "page_id")
    for page in queries.table(spark, sample_data, "pages").collect():
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        expected = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        assert tuple(extracted[page.page_id])[1:4] == (
            page.url,
            expected,
            len(expected),
        )
