"""Test HTML block parsing, BiLSTM gradients and main text extraction from sample and hand-written pages."""

import re
from html import unescape

import numpy as np
import pytest

from tests.llm.corpora import create_corpus_df, generate_text
from tests.support import read_input_rows, collect_sorted_tuples
from trunkline.llm import queries
from trunkline.llm.html_blocks import leaf_blocks
from trunkline.llm.html_extraction import (
    LabellerTrainingConfig,
    extract_main_text,
    fit_labeller,
    train_labeller,
)
from trunkline.llm.lstm import BiLstm

# Synthetic page layouts not seen in training. @ is a placeholder for an article block and ~ for boilerplate text.
LAYOUTS = [
    """<body class="home has-sidebar"><div id="cookieConsent"><p>~</p><button>OK</button></div>
    <header><h1>Daily</h1><nav><a href="/">Home</a></nav></header><main><article><h1>@</h1><p>@</p>
    <div class="ad-box">~</div><p>@</p><ul><li>@<li>@</ul></article>
    <section id="comments"><h3>3 comments</h3><div class="comment"><p>~</p></div><div class="comment"><p>~</p></div>
    </section></main><aside><p>~</p></aside><footer><p>~</p></footer>""",
    """<div id="top"><a href="/">Start</a> | <a href="/a">News</a></div><div class="wrap">
    <div class="left-sidebar"><p>~</p></div><div class="story-body"><h2>@</h2><p>@</p><p>@</p><p>@</p></div>
    <div class="user-comments"><p>~</p><p>~</p><p>~</p></div></div><div id="footer">~</div>""",
    """<div class="x1"><ul><li><a href="/">One</a><li><a href="/b">Two</a></ul></div>
    <div class="q7"><h1>@</h1><p>@</p><p>@</p><p>@</p><p>@</p></div>
    <div class="z2"><h3>Replies</h3><div><b>ann</b><p>~</p></div><div><b>bo</b><p>~</p></div></div>
    <div>&copy; 2024</div>""",
    """<table><tr><td class="menu"><a href="/">Home</a><br><a href="/b">Shop</a>
    <td class="content"><h1>@</h1>@<br><br>@<br><br>@<tr><td class="copyright">~</table>""",
    """<form id="page"><nav><a href="/">Home</a></nav><div class="post"><h1>@</h1><p>@</p><blockquote>@</blockquote>
    <p>@</p><div class="share-buttons"><a href="/s">Tweet</a></div></div>
    <div class="newsletter-signup"><p>~</p><input name="mail"></div></form>""",
    """<nav><a href="/">Home</a></nav><article><h1>@</h1><p>@</p><p>@</p><aside>~</aside><p>@</p>
    <div class="comments"><article class="comment"><p>~</p></article></div>
    <form><label>Name</label></form></article>""",
    """<nav><a href="/">Home</a><a href="/b">Help</a></nav><footer>~</footer>""",
]


@pytest.fixture(scope="module")
def labeller(sample):
    return fit_labeller([row["html"] for row in read_input_rows(sample, "pages")[:100]])


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp; b&nbsp;&#233;\n <b>c</b>d<p>e<br>f", ["a & b é cd", "e", "f"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- no -->yes',
            ["yes"],
        ),
        ('<div hidden><p>no</div><p style="display: none">no<p>yes', ["yes"]),
        ("</div></b>1 < 2 <![endif]--><![odd[x]]><p>AT&T", ["1 < 2", "AT&T"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
    ],
    ids=["inline", "invisible", "hidden", "broken", "deep"],
)
def test_leaf_blocks(html, blocks):
    assert [block.text for block in leaf_blocks(html)] == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm(
        {
            name: values.astype(float)
            for name, values in BiLstm.random(5, 3, seed=0).parameters.items()
        }
    )
    inputs = rng.normal(size=(8, 5))
    lengths = np.array([4, 1, 3])
    labels = np.array([1, 0, -1, 1, 0, 1, 1, 0])

    def compute_loss():
        logits = network.logits(inputs, lengths)
        return ((np.logaddexp(0, logits) - labels * logits) * (labels >= 0)).mean()

    for name, gradient in network.gradients(inputs, lengths, labels).items():
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        network.parameters[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=0
        )


def test_extracts_articles_from_sample_pages(spark, sample):
    def extract_article(html):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None, (" ".join(unescape(fragment).split()) for fragment in fragments)
            )
        )

    pages = read_input_rows(sample, "pages")
    expected = sorted(
        (page["page_id"], page["url"], text := extract_article(page["html"]), len(text))
        for page in pages
    )
    assert collect_sorted_tuples(queries.page_texts(spark, sample)) == expected


@pytest.mark.parametrize("number", range(len(LAYOUTS)))
def test_labeller_handles_unseen_layouts(labeller, number):
    article_blocks = []

    def fill_placeholder(match):
        is_heading = re.search(r"<h\d>$", match.string[: match.start()])
        text = (
            generate_text(match.start(), 6)
            if is_heading
            else generate_text(match.start(), 15 + match.start() % 30) + "."
        )
        article_blocks.extend([text] * (match[0] == "@"))
        return text

    assert labeller.main_texts([re.sub("[@~]", fill_placeholder, LAYOUTS[number])]) == [
        "\n".join(article_blocks)
    ]


def test_handles_edge_case_pages(spark, labeller):
    lines = [f"{generate_text(seed, 12)}." for seed in range(5000)]
    long_html = (
        "<nav><a>Home</a></nav><article>"
        + "".join(f"<p>{line}" for line in lines)
        + "<p>😀</article><footer>End"
    )
    pages = [{"page_id": 1, "html": long_html}] * 2
    pages += [{"page_id": 2, "html": ""}, {"url": "u"}, {"page_id": 3, "html": "<p>"}]
    text = "\n".join([*lines, "😀"])
    assert collect_sorted_tuples(
        extract_main_text(create_corpus_df(spark, pages, "pages"), labeller)
    ) == [
        (None, "u", "", 0),
        (1, None, text, len(text)),
        (1, None, text, len(text)),
        (2, None, "", 0),
        (3, None, "", 0),
    ]


@pytest.mark.parametrize(
    "rows",
    [[], [{"page_id": 1}, {"page_id": 2, "html": "\ue000"}]],
    ids=["no rows", "no text"],
)
def test_training_succeeds_without_usable_text(spark, rows):
    pages = create_corpus_df(spark, rows, "pages")
    labeller = train_labeller(
        pages, LabellerTrainingConfig(composed_pages=30, epochs=1)
    )
    assert extract_main_text(pages, labeller).count() == len(rows)
