import re
from collections import Counter
from html import unescape

import numpy as np
import pytest

from tests.llm.made_up import get_executed_plan, prose, table, with_conflicting_columns
from waypost.llm.bilstm import BiLSTM
from waypost.llm.extraction import block_vectors, train_labeller
from waypost.llm.html_blocks import CONTENT, FURNITURE, split_blocks
from waypost.llm.page_layouts import generate_labelled_page
from waypost.llm.queries import read_table

PAGE_SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def labeller(spark, small_city):
    return train_labeller(read_table(spark, small_city, "pages"))


# Synthetic HTML, some of it malformed.
@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<P>a <b>b</b>c<br>d\n\t e</P><div> f </div>", ["a bc d e", "f"]),
        (
            "&lt;p&gt; &amp;amp; &#x41;&#66;&eacute;&nbsp;&bogus; 1 < 2 > 0",
            ["<p> &amp; ABé &bogus; 1 < 2 > 0"],
        ),
        (
            'a<script>x = "</p><p>y"</script >b<!-- <p>c --><style>p{}</style><title>d</title>',
            ["ab"],
        ),
        ("<p title='>' class=\"<\">a</x></li><p>b<svg/>c<img alt=it's>d", ["a", "bcd"]),
        ("<p>a<!-- cut off", ["a"]),
        ("<p>a<script>cut off", ["a"]),
        ('<p>a<div class="cut', ["a"]),
        pytest.param(f"&#{'9' * 5000};&#{'0' * 5000}65;", ["\ufffdA"], id="numbers"),
        pytest.param(
            "<div>" * 20_000 + "deep" + "</x>" * 20_000 + "<a " * 20_000,
            ["deep"],
            id="deep",
        ),
    ],
)
def test_split_blocks_extracts_text(html, texts):
    assert [block.text for block in split_blocks(html)] == texts


def test_block_paths_include_landmark_flags():
    html = (
        "<body class=sidebar><header>a</header><div class='page has-sidebar'><article><header>b</header><p>c"
        "<div id=adBox>d</div><p hidden>e<p>f</article><ul><li class=comment>g<li><a href=/>h</a></ul>"
    )
    blocks = split_blocks(html)
    mask = CONTENT | FURNITURE
    assert [block.path & mask for block in blocks] == [
        FURNITURE,
        CONTENT,
        CONTENT,
        mask,
        mask,
        CONTENT,
        FURNITURE,
        0,
    ]
    assert [block.text for block in blocks if block.linked] == ["h"]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = BiLSTM(
        *(5 * param.astype(float) for param in BiLSTM.untrained(3, 2, rng))
    )
    vectors = rng.normal(size=(9, 3))
    lengths = np.array([2, 0, 4, 3])
    labels = rng.integers(2, size=9)

    def compute_loss() -> float:
        return np.logaddexp(
            0, network.logits(vectors, lengths) * (1 - 2 * labels)
        ).mean()

    for param, gradient in zip(network, network.gradients(vectors, lengths, labels)):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_logits_depend_on_whole_page_but_not_other_pages():
    rng = np.random.default_rng(2)
    network = BiLSTM.untrained(3, 4, rng)
    vectors = rng.normal(size=(10, 3))
    lengths = np.array([2, 5, 3])
    perturbed = vectors.copy()
    perturbed[4] += 1
    affected = network.logits(perturbed, lengths) != network.logits(vectors, lengths)
    assert np.flatnonzero(affected).tolist() == [2, 3, 4, 5, 6]


def test_extracts_articles_from_held_out_pages(spark, city, labeller):
    pages = read_table(spark, city, "pages")
    articles = {
        row.page_id: re.search("(?s)<article>(.*)</article>", row.html)[1]
        for row in pages.collect()
    }
    expected = {
        key: " ".join(unescape(re.sub("<[^>]*>", " ", html)).split())
        for key, html in articles.items()
    }
    result_df = labeller.extract(pages)
    assert {
        row.page_id: row.text for row in result_df.collect()
    } == expected and "Exchange" not in get_executed_plan(result_df)


def test_removes_boilerplate_not_present_in_sample_pages(labeller):
    first, second, boilerplate = (prose(60, seed) + "." for seed in range(3))
    semantic_html = (
        f"<div class=cookie-notice>{boilerplate}</div><header><h1>Site</h1></header><main><article><h1>Title</h1><p>{first}"
        f"<div class=ad>Buy</div><p>{second}</article><section id=comments><article><p>{boilerplate}</article></section>"
        f"</main><aside><p>{boilerplate}</aside><form><label>Mail</label></form><footer>Small print</footer>"
    )
    menu = "<div><ul><li><a href=/>Home</a><li><a href=/>News</a><li><a href=/>About us</a></ul></div>"
    plain_html = f"<div>Site</div>{menu}<div><h1>Title</h1><p>{first}<p>{second}</div>{menu}<div>Small print</div>"
    assert (
        labeller.main_texts([semantic_html, plain_html])
        == [f"Title {first} {second}"] * 2
    )


def test_accuracy_on_held_out_layouts(labeller):
    rng = np.random.default_rng(99)
    words = prose(5000, 9).split()
    pages = [generate_labelled_page(words, rng) for _ in range(300)]
    vectors = block_vectors([block for blocks, _ in pages for block in blocks])
    predictions = (
        labeller.network.logits(vectors, np.array([len(blocks) for blocks, _ in pages]))
        > 0
    )
    assert (
        np.mean(predictions == np.concatenate([labels for _, labels in pages])) > 0.97
    )


def test_handles_edge_cases_and_conflicting_columns(spark, labeller):
    lines = [prose(20, seed) for seed in range(8000)]
    rows = [
        (1, None, None, ""),
        (2, "u", "", ""),
        (3, "u", "<nav>Home</nav><footer>End</footer>", ""),
    ]
    rows += [(5, "u", "hello", "hello"), (6, "u", "<p>Hi there</p>", "Hi there")]
    rows += [(None, "u", "<article><p>😀 once</article>", "😀 once")] * 2
    rows += [
        (
            4,
            "u",
            f"<article><p>{'<p>'.join(lines)}</article><footer>End",
            " ".join(lines),
        )
    ]
    result = labeller.extract(
        with_conflicting_columns(table(spark, rows, PAGE_SCHEMA), "text n_chars")
    ).collect()
    assert Counter(map(tuple, result)) == Counter(
        (key, url, text, len(text)) for key, url, _, text in rows
    )


def test_handles_empty_input(spark):
    empty_df = table(spark, [], PAGE_SCHEMA)
    assert train_labeller(empty_df, layouts=5).extract(empty_df).collect() == []
