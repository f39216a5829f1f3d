"""Tests for main text extraction. All HTML pages are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from tablecook.errors import NoDataError
from tablecook.llm.crf import ChainModel, fit_chain_model
from tablecook.llm.html_blocks import extract_leaf_blocks
from tablecook.llm.main_text import extract_main_text, train_extractor
from tests.llm.support import random_text
from tests.support import assert_rows_equal

LABELLED_SCHEMA = "html STRING, main_text STRING"


def labelled_page(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(1, 50) for _ in range(rng.randint(2, 7))]
    title, *paragraphs = main_blocks = [
        random_text(rng.random(), length) for length in lengths
    ]

    def make_boilerplate(template):
        return template.format(
            random_text(rng.random(), rng.randint(1, 50))
        ) * rng.randint(0, 2)

    body = "".join(
        f"<p>{paragraph}</p>" + make_boilerplate('<div class="ad">{}</div>')
        for paragraph in paragraphs
    )
    suffix = make_boilerplate('<div id="comments"><p>{}</p></div>') + make_boilerplate(
        "<footer>{}</footer>"
    )
    return make_boilerplate(
        "<nav><a>{}</a></nav>"
    ) + f"<article><h1>{title}</h1>{body}</article>{suffix}", "\n".join(main_blocks)


def count_features(model, chain, states):
    """Return the feature counts for a label sequence, in the same shape as the model weights."""
    counts = np.zeros(model.weights.shape)
    counts[-1, states[0]] += 1
    for features, state in zip(chain, states):
        counts[[model.numbers[name] for name in features], state] += 1
    for prev_state, state in pairwise(states):
        counts[len(model.numbers) + prev_state, state] += 1
    return counts


@pytest.fixture(scope="module")
def model(frame):
    pages = [*map(labelled_page, range(80)), (None, "x"), ("<nav>x</nav>", None)]
    return train_extractor(frame(LABELLED_SCHEMA, pages), max_pages=60)


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p> a\n <b>b</b>c<br>d&nbsp;&amp;lt; &#x1F600;<p>e", ["a bc d &lt; 😀", "e"]),
        (
            '<title>t</title><script>x="</p>"</script>a<style>p{}</style><!-- <p>c -->b',
            ["ab"],
        ),
        (
            '<div title="a>b">1 < 2<ul><li>x<li>y</ul>tail</span></div></div>',
            ["1 < 2", "x", "y", "tail"],
        ),
        ('<p hidden>a<p style="display: none">b<p>c<svg><text>d</text></svg>', ["c"]),
        ("<![odd]>a&#" + "1" * 5000 + ";", ["a�"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("a" + "<b x='" * 100_000, ["a"]),
    ],
    ids=["inline", "unseen", "unclosed", "hidden", "malformed", "deep", "endless tag"],
)
def test_extracts_leaf_blocks(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


def test_decode_finds_highest_scoring_label_sequence():
    model = ChainModel({"a": 0, "b": 1}, np.random.default_rng(1).normal(size=(6, 3)))
    chains = [[["a"], [], ["b"], ["a", "b"], ["b"]], [["b"]], [[], ["a"], ["a"]]]
    best_paths = [
        max(
            product(range(3), repeat=len(chain)),
            key=lambda path: np.vdot(count_features(model, chain, path), model.weights),
        )
        for chain in chains
    ]
    assert model.decode([[], *chains, []]).tolist() == [
        state for states in best_paths for state in states
    ]


def test_fit_converges_to_zero_gradient():
    examples = [
        ([["a"], ["b"], ["b"]], (0, 1, 1)),
        ([["b"], ["a", "b"]], (0, 0)),
        ([["a"], [], ["b"]], (1, 0, 1)),
    ]
    model = fit_chain_model(
        [chain for chain, _ in examples],
        [state for _, states in examples for state in states],
        2,
    )
    gradient = -0.3 * model.weights
    for chain, states in examples:
        counts = np.array(
            [
                count_features(model, chain, path)
                for path in product(range(2), repeat=len(chain))
            ]
        )
        gradient += count_features(model, chain, states) - np.average(
            counts, 0, np.exp((counts * model.weights).sum(axis=(1, 2)))
        )
    assert np.abs(gradient).max() < 1e-3


def test_extracts_main_text_from_unseen_pages(frame, model):
    extracted = extract_main_text(
        frame(LABELLED_SCHEMA, map(labelled_page, range(100, 150))),
        model,
        separator="\n",
    ).collect()
    assert all(row.text == row.main_text for row in extracted)


def test_handles_edge_case_pages_and_column_name_collision(frame, model):
    paragraphs = [f"paragraph {i} of a long article." for i in range(5000)]
    pages = [(None, ""), (None, ""), ("", ""), ("<nav><a>Home</a></nav>", "")]
    pages.append(
        (
            "<article><h1>Title</h1><p>" + "<p>".join(paragraphs),
            " ".join(["Title", *paragraphs]),
        )
    )
    assert_rows_equal(
        extract_main_text(
            frame("html STRING, text INT", [(html, 1) for html, _ in pages]), model
        ),
        pages,
    )


def test_handles_empty_input_and_rejects_empty_training_set(frame, model):
    assert_rows_equal(extract_main_text(frame(LABELLED_SCHEMA), model), [])
    with pytest.raises(NoDataError):
        train_extractor(frame(LABELLED_SCHEMA))
