import html
import re

import pytest

from garrigue.llm import page_templates
from garrigue.llm.page_templates import (
    deduce_templates,
    extract_main_text,
    select_nested_classes,
)
from garrigue.llm.queries import page_main_text
from tests.llm.corpus import load_input_rows, generate_text, with_clashing_columns
from tests.support import create_df, collect_tuples

DDL = "page_id bigint, url string, html string"

# Synthetic site layouts. The first has no semantic markup to identify its sections.
LAYOUTS = {
    "plain": (
        "<body><div><p>Welcome to our site, {banner}</p></div><div><h2>{title}</h2>{body}"
        "<p>Please sign up for more.</p></div><div><p>Run by us since long ago.</p></div>"
    ),
    "table": (
        "<table><tr><td><a href=/>Home</a> <a href=/{n}>{other}</a><td class=c2><h1>{title}</h1>"
        "{body}<tr><td>{banner}</table>"
    ),
    "marked": (
        "<form><div class='page with-sidebar'><div id=header><h1>Site</h1></div>"
        "<div class=cookieBar>{other}</div><h1>{title}</h1><div class='post post-{n}'>{body}"
        "<div class=ad-slot>{other}</div></div><div id=comments><p>{other}</p></div></div></form>"
    ),
    "semantic": (
        "<header><h1>Site</h1></header><main><article><header><h1>{title}</h1></header>"
        "<section>{body}</section><aside>{other}</aside><footer>{other}</footer></article>"
        "<section><article class=comment><p>{other} {banner}</p></article></section></main>"
    ),
    "unmarked comments": (
        "<div class=a><h1>{title}</h1><div class=b>{body}</div></div><div class=c><h3>Opinions</h3>"
        "<div class=d><p>{other}</p></div><div class=d><p>{other} too</p></div></div>"
    ),
    "long comments inside the post": (
        "<title>{title} | Site</title><h1>Site</h1><div class=a><h2>{title}</h2>{body}"
        "<div class=c><h3>Opinions</h3><div class=d><div>{n}</div><p>{other} {other} {other}"
    ),
    "rotating advert": "<article><h1>{title}</h1><div class=x>Offer {offer}</div>{body}</article>",
}


def generate_page(layout, page_number):
    blocks = [
        generate_text(12, 100 * page_number + i) for i in range(2 + page_number % 4)
    ]
    page = LAYOUTS[layout].format(
        n=page_number,
        offer=page_number % 2,
        title=blocks[0],
        body="".join(f"<p>{block}</p>" for block in blocks[1:]),
        other=generate_text(15, -page_number - 7),
        banner=generate_text(300, 5),
    )
    return page, "\n\n".join(blocks)


def extract_texts(spark, html_pages, url="https://one.example/"):
    pages_df = create_df(
        spark, DDL, [(page_id, url, page) for page_id, page in enumerate(html_pages)]
    )
    return [
        text
        for _, text in collect_tuples(extract_main_text(pages_df), "page_id", "text")
    ]


@pytest.fixture(params=["broadcast", "joined"])
def either_lookup(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(page_templates, "BROADCAST_TOKENS", -1)


def test_page_main_text_matches_article_elements(spark, data_dir, either_lookup):
    expected = []
    for page_id, url, page in sorted(
        load_input_rows(data_dir, "pages", "page_id", "url", "html")
    ):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        expected.append(
            (page_id, url, text := "\n\n".join(filter(None, blocks)), len(text))
        )
    assert collect_tuples(page_main_text(spark, data_dir)) == expected


def test_infers_separate_template_per_host(spark, either_lookup):
    samples = [
        (
            f"http://Site{host}.example:80/{page_number}",
            *generate_page(layout, page_number),
        )
        for host, layout in enumerate(LAYOUTS)
        for page_number in range(12)
    ]
    rows = [(page_id, url, page) for page_id, (url, page, _) in enumerate(samples)]
    actual = collect_tuples(
        extract_main_text(create_df(spark, DDL, rows).repartition(5)), "page_id", "text"
    )
    assert [text for _, text in actual] == [article for *_, article in samples]


def test_extraction_without_semantic_markup_requires_template(spark):
    pages, articles = zip(*(generate_page("plain", i) for i in range(9)))
    assert all("Welcome" in text for text in extract_texts(spark, pages, url=None))
    boilerplate_page = LAYOUTS["plain"].format(
        banner=generate_text(300, 5), title="", body=""
    )
    assert extract_texts(spark, [*pages, boilerplate_page]) == [*articles, ""]


def test_keeps_template_for_small_section_of_large_host(spark, either_lookup):
    samples = [generate_page("plain" if i < 9 else "semantic", i) for i in range(300)]
    pages, articles = zip(*samples)
    assert extract_texts(spark, pages) == list(articles)


def test_equivalence_classes_group_tokens_by_occurrence_vector(spark):
    html_pages = (
        "<div>Top</div>" + f"<p>{n}</p>" * n + "<li>Odd" * (n % 2) for n in range(12)
    )
    rows = [(page_id, "//host", page) for page_id, page in enumerate(html_pages)]
    classes_df = deduce_templates(create_df(spark, DDL, rows)).selectExpr(
        "support", "size(tokens)"
    )
    assert collect_tuples(classes_df) == [(6, 3), (11, 2), (12, 3)]


def test_only_ordered_and_nested_classes_are_valid():
    tokens = [1, 3, 4, 3, 4, 7, 2, 8, 6, 5, 9]
    crossing = [7, 8]
    reversed_order = [5, 6]
    absent = [1, 99]
    assert select_nested_classes(
        tokens, [[1, 2, 9], [3, 4], crossing, reversed_order, absent]
    ) == [
        [1, 2, 9],
        [3, 4],
    ]


def test_duplicate_articles_and_shared_lines_are_not_treated_as_boilerplate(spark):
    page, article = generate_page("semantic", 3)
    assert extract_texts(spark, [page] * 8) == [article] * 8
    near_duplicates = [
        page.replace("</section><aside>", f"<p>{n}</p></section><aside>")
        for n in range(8)
    ]
    assert extract_texts(spark, near_duplicates) == [
        f"{article}\n\n{n}" for n in range(8)
    ]
    unique_samples = [generate_page("semantic", i) for i in range(4, 9)]
    samples = [(page, article)] * 8 + unique_samples
    assert extract_texts(spark, [page for page, _ in samples]) == [
        article for _, article in samples
    ]


EDGE_CASE_PAGES = {
    None: "",
    "": "",
    "<nav>Menu</nav><footer>End</footer>": "",
    f"<article><h1>Short</h1><p>news</article><div><p>{'chat ' * 500}</div>": "Short\n\nnews",
    "bare  text < 3": "bare text < 3",
    "<div>one<br> <br>two</div>": "one\n\ntwo",
    "<div><div>one</div><h3>two</h3><div>three</div></div>": "one\n\ntwo\n\nthree",
    "<P>a&amp;b&nbsp;&#233;\n c<br>d <b>bo</b>ld<p title='>'>&lt;p&gt;</div><p>cut <a hr": (
        "a&b é c d bold\n\n<p>\n\ncut"
    ),
    "<title>t</title><script>'</p>'</script><!-- <p>c --><p hidden>h<p>x<style>p{}": "x",
    "<p>&#" + "9" * 5000 + ";": "�",
    "<div>" * 20_000 + "deep": "deep",
    "<article>" + "<p>long</p>" * 50_000: "\n\n".join(["long"] * 50_000),
}


@pytest.mark.parametrize("url", [None, "no address", "https://odd.example"])
def test_handles_edge_case_rows_and_column_name_collisions(spark, url, either_lookup):
    rows = [
        (page_id or None, url, page) for page_id, page in enumerate(EDGE_CASE_PAGES)
    ] * 2
    pages_df = with_clashing_columns(
        create_df(spark, DDL, rows), "host", "classes", "text", "token"
    )
    actual = collect_tuples(extract_main_text(pages_df), "page_id", "text")
    assert [text for _, text in actual] == [
        text for text in EDGE_CASE_PAGES.values() for _ in range(2)
    ]


def test_handles_empty_input(spark):
    assert extract_texts(spark, []) == []
