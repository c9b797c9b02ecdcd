"""Test the parser on malformed HTML, inference against brute-force enumeration, and the model on synthetic held-out pages."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from reelpulse.llm import extraction
from reelpulse.llm.dom import DomTreeParser
from reelpulse.llm.forest import Forest
from tests.llm.support import create_documents_df, random_text
from tests.support import rows_of

LABELLED_SCHEMA = "html string, main_text string"


def page(seed: int, paragraphs: int | None = None) -> tuple[str, str]:
    """Generate ``(html, main_text)`` for an article of mixed-length paragraphs with a menu, advert and comments of similar text."""
    rng = random.Random(seed)

    def generate_paragraphs(count: int) -> list[str]:
        return [random_text(rng, rng.choice([1, 5, 60])) + "." for _ in range(count)]

    title, (first, *rest) = random_text(rng, 4), generate_paragraphs(
        paragraphs or rng.randint(1, 8)
    )
    advert = f'<div class="ad-slot">{generate_paragraphs(1)[0]}</div>' * rng.randrange(
        2
    )
    tag = rng.choice(["article", "div"])
    article = f"<{tag}><h1>{title}</h1><p>{first}{advert}{''.join(f'<p>{text}' for text in rest)}</{tag}>"
    comments = f'<div id="comments">{"".join(f"<p>{text}</p>" for text in generate_paragraphs(rng.randrange(9)))}</div>'
    menu = "".join(
        f'<li><a href="/">{text}</a>' for text in random_text(rng, 4).split()
    )
    return (
        f"<body><ul>{menu}</ul>{article}{comments}<footer>{generate_paragraphs(1)[0]}",
        "\n\n".join([title, first, *rest]),
    )


def run_extraction(
    spark, model: extraction.ContentModel, html_pages: list[str | None]
) -> list[str]:
    extracted = create_documents_df(spark, list(enumerate(html_pages))).select(
        "doc_id", model.main_text("text")
    )
    return [text for _, text in sorted(rows_of(extracted))]


@pytest.fixture(scope="module")
def model(spark) -> extraction.ContentModel:
    return extraction.train(
        create_documents_df(
            spark,
            [*map(page, range(80)), page(0), (None, "x"), ("<p>x", None), ("", "")],
            LABELLED_SCHEMA,
        )
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a<b>b</b> &amp;\n c&nbsp;&#x6e29;<br>d<p>e", ["ab & c 温 d", "e"]),
        ('<title>t</title><script>"</p>"</script><style>p{}</style><!-- c -->x', ["x"]),
        ("<div>a<p><b>b<p>c</b>d</div>e</p>f<hr>g", ["a", "b", "cd", "e", "f", "g"]),
        (
            '<p hidden>a<p style="display: none">b<p>c<button><div>d</div></button>e',
            ["ce"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td><ul><li>c<li>d</table></span></div>e",
            ["a", "b", "c", "d", "e"],
        ),
        pytest.param(
            "&#" + "9" * 5000 + ";&#xd800;",
            ["\ufffd\ufffd"],
            id="impossible references",
        ),
        ("<![odd]>a < b<![CDATA[x]]><?php y ?>", ["a < b"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(html, blocks):
    assert [node.text for node in DomTreeParser().read(html) if node.text] == blocks


def test_random_markup_parses_to_valid_tree():
    rng, parser = random.Random(1), DomTreeParser()
    tags = "p b a li ul td tr table h1 h2 div svg button body head html span".split()
    fragments = [
        *(
            template.format(tag)
            for tag in tags
            for template in ("<{}>", "</{}>", "<{}/>", "<{} hidden>")
        ),
        *"x<&",
        "<![",
        "&#",
    ]
    for _ in range(3000):
        nodes = parser.read("".join(rng.choices(fragments, k=25)))
        for index, node in enumerate(nodes[1:], start=1):
            assert node.parent < index and nodes[node.parent].depth + 1 == node.depth


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(2)
    parents = np.array([0, 0, 1, 1, 0, 4, 6, 6])
    depths = np.array([0, 1, 2, 2, 1, 2, 0, 1])
    node_scores = rng.normal(size=8)
    edge_scores = rng.normal(size=(8, 2, 2))
    labellings = np.array(list(itertools.product((0, 1), repeat=8)))
    children = np.flatnonzero(depths)
    weights = np.exp(
        labellings @ node_scores
        + edge_scores[
            children, labellings[:, parents[children]], labellings[:, children]
        ].sum(axis=1)
    )

    node_marginals, edge_marginals, log_partition = extraction.compute_marginals(
        Forest(parents, depths), node_scores, edge_scores
    )
    assert log_partition == pytest.approx(np.log(weights.sum()))
    assert node_marginals == pytest.approx(weights @ labellings / weights.sum())
    assert edge_marginals[2, 1, 0] == pytest.approx(
        weights @ (labellings[:, 1] > labellings[:, 2]) / weights.sum()
    )


def test_held_out_pages_are_extracted_exactly(spark, model):
    html_pages, expected_texts = zip(*map(page, range(100, 200)))
    assert (
        np.mean(np.array(run_extraction(spark, model, html_pages)) == expected_texts)
        >= 0.97
    )
    block_to_element = np.array(model.edge_weights[-1])
    assert np.trace(block_to_element) > np.trace(block_to_element[::-1])


def test_distinguishes_div_wrapped_paragraphs_from_boilerplate_divs(spark):
    def make_div_wrapped_page(seed: int) -> tuple[str, str]:
        rng = random.Random(seed)
        lengths = rng.choices([3, 20, 60], k=rng.randint(4, 9))
        title, before, after, *paragraphs = (
            random_text(rng, length) for length in lengths
        )
        content_div, *boilerplate_divs = (
            f'<div class="c{class_id}"><p>{{}}</p></div>'
            for class_id in rng.sample(range(999), 3)
        )
        article = (
            f"<div><h2>{title}</h2>{''.join(map(content_div.format, paragraphs))}</div>"
        )
        html = f'<body><h1><a href="/">site</a></h1>{boilerplate_divs[0].format(before)}{article}{boilerplate_divs[1].format(after)}'
        return html, "\n\n".join([title, *paragraphs])

    model = extraction.train(
        create_documents_df(
            spark, list(map(make_div_wrapped_page, range(40))), LABELLED_SCHEMA
        )
    )
    html_pages, expected_texts = zip(*map(make_div_wrapped_page, range(100, 200)))
    assert tuple(run_extraction(spark, model, html_pages)) == expected_texts


def test_handles_empty_long_and_deeply_nested_pages(spark, model):
    long_page = page(1, paragraphs=6_000)
    nested_html = "<div>" * 3_000 + page(2)[0]
    texts = run_extraction(
        spark, model, [None, "", "<script>x</script>", long_page[0], nested_html]
    )
    assert texts == ["", "", "", long_page[1], page(2)[1]]
    assert run_extraction(spark, model, []) == []


def test_keeps_all_blocks_when_training_set_is_empty(spark):
    assert run_extraction(
        spark,
        extraction.train(create_documents_df(spark, [], LABELLED_SCHEMA)),
        ["<nav>a</nav>b"],
    ) == ["a\n\nb"]
