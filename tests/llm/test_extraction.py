import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stockcast.llm import lstm, queries
from stockcast.llm.extraction import extract_main_text, fit_labeller, label_blocks
from stockcast.llm.html_blocks import parse_blocks
from stockcast.llm.page_layouts import generate_synthetic_pages
from tests.llm.corpora import to_multiset, prose, table

PAGES_SCHEMA = "page_id long, url string, html string"

# All pages in this file are synthetic. Their layouts are hand-written and are not used for training.
TITLE, *PARAGRAPHS = ARTICLE = [
    prose(1, 6),
    prose(2, 70),
    prose(3, 12),
    prose(4, 95),
    prose(5, 40),
]
BODY = "".join(f"<p>{text}</p>\n" for text in PARAGRAPHS)
LINKS = "".join(f"<li><a href=/{seed}>{prose(seed, 2)}</a>" for seed in range(5))
LAYOUTS = {
    "semantic": f"""<body class="has-sidebar"><header><h1><a href=/>Site</a></h1><nav><ul>{LINKS}</ul></nav></header>
        <div role=dialog>We use cookies. <button>OK</button></div><main><article><header><h1>{TITLE}</h1></header>
        {BODY}<div class="ad-slot">{prose(6, 14)}</div><footer>Filed under news</footer></article>
        <section id=comments><h2>Comments</h2><article><p>{prose(7, 60)}</p></article></section></main>
        <aside><p>{prose(8, 45)}</p></aside><form><label>Email</label><input></form><footer>{prose(9, 20)}</footer>""",
    "classes": f"""<div id=topMenu><ul>{LINKS}</ul></div><div class=wrap><div class="col sidebar"><p>{prose(6, 50)}
        </div><div class="col entry-content"><h2>{TITLE}</h2>{BODY}</div><div class=user-comment><b>Ann</b>
        <p>{prose(7, 55)}</div></div><div class=site-foot>{prose(8, 25)}</div>""",
    "meaningless classes": f"""<div class=x1><ul>{LINKS}</ul></div><div class=x2><h1>{TITLE}</h1>{BODY}</div>
        <div class=x3><h3>2 replies</h3><div><b>Ann</b><p>{prose(6, 30)}</div><div><b>Bo</b><p>{prose(7, 45)}</div>
        </div><div class=x4>&copy; {prose(8, 12)}</div>""",
    "table": f"""<table><tr><td colspan=2><a href=/>Home</a> | <a href=/n>News</a><tr><td><ul>{LINKS}</ul>
        <td><h1>{TITLE}</h1>{BODY}<tr><td colspan=2>&copy; {prose(8, 10)}</table>""",
    "wrappers": f"""<form><nav><ul>{LINKS}</ul></nav><div class="layout with-sidebar"><article class="tag-social">
        <h1>{TITLE}</h1>{BODY.replace("<p>", "<section><p>").replace("</p>", "</section>")}</article>
        <div class=rail><p>{prose(6, 50)}</div></div><footer>{prose(8, 20)}</footer></form>""",
    "article alone": f"<h1>{TITLE}</h1>{BODY}",
}


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return fit_labeller(queries.read_table(spark, small_dir, "pages"))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p> a&amp;b\n c&nbsp;<b>d</b>e<p>&#233;&lt;p&gt;", ["a&b c de", "é<p>"]),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- c -->a<p hidden>b</p>c',
            ["a", "c"],
        ),
        (
            "<div>a<br>b<br> <br>c<ul><li>d<li>e</ul>f</span></div>",
            ["a b", "c", "d", "e", "f"],
        ),
        ("<b><p>a</b> b</p>", ["a b"]),
        ("<![x y]>a&#" + "9" * 5000 + ";", ["a\N{REPLACEMENT CHARACTER}"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["references", "unseen", "breaks", "misnested", "malformed", "deep"],
)
def test_parse_blocks_returns_visible_text(page, blocks):
    assert [block.text for block in parse_blocks(page)] == blocks


TAGS = [
    f"<{slash}{tag}>"
    for slash in ("", "/")
    for tag in "p div li td tr a b br body svg".split()
]


@given(st.lists(st.sampled_from([*TAGS, "<", "<!", "&#", "x", " "])).map("".join))
def test_parse_blocks_handles_malformed_html(page):
    assert all(
        block.text == " ".join(block.text.split()) != "" for block in parse_blocks(page)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = lstm.BidirectionalLstm.untrained(4, 3, rng).weights
    network = lstm.BidirectionalLstm(
        {name: values.astype(np.float64) for name, values in weights.items()}
    )
    features = rng.normal(size=(8, 4))
    lengths = np.array([2, 0, 5, 1])
    labels = rng.integers(0, 2, 8)

    def perturbed_loss(name, index, step):
        network.weights[name][index] += step
        scores = network.scores(network.embed(features), lengths)
        network.weights[name][index] -= step
        return np.mean(np.logaddexp(0, scores) - labels * scores)

    for name, gradients in network.gradients(features, lengths, labels).items():
        for index, gradient in np.ndenumerate(gradients):
            numerical_gradient = (
                perturbed_loss(name, index, 1e-6) - perturbed_loss(name, index, -1e-6)
            ) / 2e-6
            assert gradient == pytest.approx(numerical_gradient, abs=1e-7)


def test_lstm_uses_bidirectional_context():
    rng = np.random.default_rng(1)

    def make_example():
        features = np.zeros((6, 2), np.float32)
        features[0, 0], features[-1, 1] = rng.integers(0, 2, 2)
        return features, np.full(6, features.sum() == 2, np.float32)

    network = lstm.train([make_example() for _ in range(400)], seed=1, width=8)
    for features, labels in (make_example() for _ in range(20)):
        assert np.array_equal(
            network.scores(network.embed(features), np.array([6])) > 0, labels
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(model, layout):
    blocks = parse_blocks(LAYOUTS[layout])
    assert [
        block.text
        for block, is_content in zip(blocks, label_blocks(model, [blocks])[0])
        if is_content
    ] == ARTICLE


def test_label_accuracy_on_held_out_synthetic_pages(model):
    pages, labels = zip(*generate_synthetic_pages([prose(0, 5000)], 200, seed=7))
    assert (
        np.mean(np.concatenate(label_blocks(model, pages)) == np.concatenate(labels))
        > 0.98
    )


def test_extracts_articles_from_held_out_crawled_pages(spark, medium_dir, model):
    def extract_article(page):
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        ]
        return "\n".join(filter(None, texts))

    pages = queries.read_table(spark, medium_dir, "pages")
    expected = [
        (page.page_id, page.url, text := extract_article(page.html), len(text))
        for page in pages.collect()
    ]
    assert to_multiset(extract_main_text(pages, model)) == to_multiset(expected)


def test_edge_cases_produce_one_output_row_per_input_row(spark, model):
    long_article = [prose(seed, 40) for seed in range(5000)]
    long_page = f"<nav><ul>{LINKS}</ul></nav><article><p>{'<p>'.join(long_article)}</article><footer>End</footer>"
    pages = {
        None: "",
        "": "",
        "<script>x</script>": "",
        f"<nav><ul>{LINKS}</ul></nav>": "",
    }
    pages |= {
        long_page: "\n".join(long_article),
        LAYOUTS["semantic"]: "\n".join(ARTICLE),
    }
    keys = [(1, "a"), (1, "a"), (None, None)]
    result_df = extract_main_text(
        table(spark, [(*key, page) for key in keys for page in pages], PAGES_SCHEMA),
        model,
    )
    assert to_multiset(result_df) == to_multiset(
        (*key, text, len(text)) for key in keys for text in pages.values()
    )


def test_fit_and_extract_handle_empty_input(spark):
    pages = table(spark, [], PAGES_SCHEMA)
    assert (
        extract_main_text(pages, fit_labeller(pages, composed_pages=10)).collect() == []
    )
