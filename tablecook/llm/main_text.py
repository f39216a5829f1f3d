"""Main text extraction from web pages, using a conditional random field (CRF) to label each page's leaf blocks.

A block is labelled ``MAIN`` (main text), ``INSET`` (boilerplate within the main text, such as an advert), or
``BEFORE`` or ``AFTER`` the main text. These four states let the CRF learn that an article does not resume once the
comments have begun. The features describe a block's ancestors and text structure, and are mostly language-independent.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import compress

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tablecook.errors import NoDataError
from tablecook.llm.arrays import RaggedArray, bounded_slices, sizes_to_offsets
from tablecook.llm.columns import sanitize_text
from tablecook.llm.crf import ChainModel, fit_chain_model
from tablecook.llm.html_blocks import Block, Element, extract_leaf_blocks
from tablecook.llm.samples import bounded_sample

BEFORE, MAIN, INSET, AFTER = STATES = range(4)
_HTML_CHUNK_BYTES = 1 << 20
# Keywords that are common in notices, adverts and footers.
_BOILERPLATE_PATTERN = re.compile(
    r"©|\b(?:copyright|all rights reserved|cookies?|privacy policy|subscribe|newsletter|sign (?:in|up)|log ?in"
    r"|advertisement|sponsored|share this|read more|related|comments?|reply)\b"
)
_MAX_BOILERPLATE_WORDS = 40
_PAGE_TAGS = ("body", "html", "")


def _may_be_article(element: Element) -> bool:
    """Check that no ancestor is a boilerplate zone. An article may have a header, and a form may wrap a whole page."""
    return element.zones <= (
        {"content", "header", "form"} if "content" in element.zones else set()
    )


def _get_container(block: Block) -> Element:
    """Return the element that directly contains the block, such as the ``div`` around a paragraph."""
    element = block.element.block_level
    return (
        element.container
        if element.end_block - element.first_block == 1 and element.tag != "td"
        else element
    )


def _measure_unlinked_text(blocks: Sequence[Block]) -> Counter[Element]:
    """Score each container by the non-link text length of its direct blocks, heavily discounting boilerplate zones."""
    text_scores: Counter[Element] = Counter()
    for block in blocks:
        in_boilerplate_zone = block.element.zone not in ("none", "content")
        discount = (0.001 if in_boilerplate_zone else 1) * (
            1 if _may_be_article(block.element) else 0.001
        )
        text_scores[_get_container(block)] += (
            len(block.text) * (1.01 - block.link_share) * discount
        )
    return text_scores


def _find_headline(
    blocks: Sequence[Block], text_scores: Counter[Element]
) -> int | None:
    """Return the index of the block most likely to be the article title, as opposed to the site title."""

    def sort_key(index: int) -> tuple:
        block = blocks[index]
        is_h1 = "h1" in block.element.tags
        return (
            "content" in block.element.zones,
            not block.link_share,
            is_h1,
            text_scores[_get_container(block)],
        )

    headings = (
        index for index, block in enumerate(blocks) if block.element.tags & {"h1", "h2"}
    )
    return max(
        (index for index in headings if _may_be_article(blocks[index].element)),
        key=sort_key,
        default=None,
    )


def _has_boilerplate_keyword(block: Block) -> bool:
    return block.text.count(" ") < _MAX_BOILERPLATE_WORDS and bool(
        _BOILERPLATE_PATTERN.search(block.text.lower())
    )


def _starts_with_boilerplate(
    element: Element | None, has_keyword: Sequence[bool]
) -> bool:
    """Check whether the element or its container opens with a boilerplate block, such as a comments heading."""
    for _ in range(2):
        if element is None or element.tag in _PAGE_TAGS:
            break
        if has_keyword[element.first_block]:
            return True
        element = element.container
    return False


def _tree_distance_feature(reference: Element | None, index: int, block: Block) -> str:
    """Encode the DOM distance as the levels from ``reference`` up to a common ancestor, then down to the block."""
    for up in range(4):
        if reference is None:
            break
        if reference.holds(index):
            down = block.element.block_level.depth - reference.depth
            is_whole_page = reference.tag in _PAGE_TAGS
            return f"{up}/{min(down, 3)}/{is_whole_page}"
        reference = reference.container
    return "far"


def block_features(blocks: Sequence[Block]) -> list[list[str]]:
    """Return the feature names for each block."""
    text_scores = _measure_unlinked_text(blocks)
    has_keyword = [_has_boilerplate_keyword(block) for block in blocks]
    main_container = max(text_scores, key=text_scores.get, default=None)
    headline = _find_headline(blocks, text_scores)
    link_containers = {
        _get_container(block) for block in blocks if block.link_share > 0.8
    }
    title = None if headline is None else blocks[headline].element.block_level
    # A zone that covers the whole page does not indicate boilerplate.
    zone_sizes = Counter(zone for block in blocks for zone in block.element.zones)
    boilerplate_zones = {
        zone for zone, size in zone_sizes.items() if size < len(blocks)
    } - {"content", "header"}
    has_article = any(
        "article" in block.element.tags and _may_be_article(block.element)
        for block in blocks
    )

    def build_features(index: int, block: Block) -> list[str]:
        element = block.element
        num_words = block.text.count(" ") + 1
        tag = element.block_level.tag
        in_content = "content" in element.zones
        link_bucket = round(3 * block.link_share)
        container = _get_container(block)
        main_distance = _tree_distance_feature(main_container, index, block)
        title_distance = (
            "none" if title is None else _tree_distance_feature(title, index, block)
        )
        return [
            "bias",
            *(f"within={name}" for name in element.tags),
            *(f"zone={name}" for name in element.zones),
            f"tag={tag}",
            f"aside={element.zone in boilerplate_zones}",
            f"within_aside={bool(element.zones & boilerplate_zones)}",
            f"nearest={element.zone}",
            f"nearest={element.zone},{in_content},{tag == 'h1'}",
            f"content={'content' in zone_sizes},{in_content}",
            f"article={has_article},{'article' in element.tags}",
            f"core={main_distance}",
            f"title={title_distance}",
            f"core,title={main_distance[0]},{title_distance[0]},{element.zone}",
            f"prose={round(3 * (text_scores[container] / text_scores[main_container]) ** 0.5)},{element.zone == 'none'}",
            f"beside_links={container in link_containers},{container is main_container}",
            f"under_cue={_starts_with_boilerplate(container, has_keyword)},{main_container.holds(index)}",
            f"after_title={None if title is None else index >= headline}",
            f"words={min(num_words.bit_length(), 7)}",
            f"links={link_bucket}",
            f"links={link_bucket},{tag}",
            f"sentence={block.text[-1] in '.!?…。'}",
            f"cue={has_keyword[index]},{in_content}",
        ]

    return [build_features(index, block) for index, block in enumerate(blocks)]


def _label_blocks(blocks: Sequence[Block], main_text: str) -> list[int]:
    lines = {" ".join(line.split()) for line in main_text.split("\n")}
    main_indices = [i for i, block in enumerate(blocks) if block.text in lines] or [
        len(blocks)
    ]
    return [
        (
            MAIN
            if block.text in lines
            else (
                BEFORE
                if i < main_indices[0]
                else INSET if i < main_indices[-1] else AFTER
            )
        )
        for i, block in enumerate(blocks)
    ]


def train_extractor(labelled_pages: DataFrame, max_pages: int = 1000) -> ChainModel:
    """Train the extractor on pages with ``html`` and ``main_text`` columns, the latter with one main block per line.

    A null ``main_text`` means the page has no main text. Rows with null or empty ``html`` are ignored.

    :param max_pages: maximum number of training pages. They are sampled by hash and fitted in a single process.
    """
    pages = labelled_pages.select(
        sanitize_text("html").alias("html"),
        sanitize_text("main_text").alias("main_text"),
    )
    sample = bounded_sample(pages.where("html <> ''"), max_pages).collect()
    if not sample:
        raise NoDataError("there are no labelled pages to learn from")
    parsed = [(extract_leaf_blocks(page.html), page.main_text) for page in sample]
    labels = [
        state
        for blocks, main_text in parsed
        for state in _label_blocks(blocks, main_text)
    ]
    return fit_chain_model(
        [block_features(blocks) for blocks, _ in parsed], labels, len(STATES)
    )


def predict_main_texts(
    pages: Sequence[str], model: ChainModel, separator: str = " "
) -> list[str]:
    """Return the text of each page's predicted main blocks, in page order and joined by ``separator``."""
    parsed = [extract_leaf_blocks(html) for html in pages]
    states = model.decode([block_features(blocks) for blocks in parsed])
    is_main = RaggedArray(
        states == MAIN, sizes_to_offsets([len(blocks) for blocks in parsed])
    )
    main_blocks = (
        compress(blocks, is_main.row(page_index))
        for page_index, blocks in enumerate(parsed)
    )
    return [separator.join(block.text for block in blocks) for blocks in main_blocks]


def extract_main_text(
    pages: DataFrame, model: ChainModel, separator: str = " "
) -> DataFrame:
    """Add a ``text`` column with the main text extracted from each page's full ``html``, without a shuffle.

    The text is empty for null or empty pages and for pages without an article. All rows, including duplicates,
    and all other columns are preserved. An existing ``text`` column is overwritten.
    """

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html in batches:
            for chunk in bounded_slices(
                pc.binary_length(html).to_numpy(), _HTML_CHUNK_BYTES
            ):
                yield pa.array(
                    predict_main_texts(html[chunk].to_pylist(), model, separator),
                    pa.string(),
                )

    return pages.withColumn("text", extract(sanitize_text("html")))
