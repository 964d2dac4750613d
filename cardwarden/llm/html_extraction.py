"""Extract the main text of web pages with a linear-chain conditional random field over their leaf blocks.

Viterbi decoding labels each block as article or boilerplate, based on its ancestors' tags and attributes, its own
text, and the labels of its neighbours. The model is trained on labelled pages, which have ``html`` and the expected
``main_text``. Extraction does not shuffle.
"""

import random
from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardwarden.llm.arrays import lengths_to_offsets
from cardwarden.llm.crf import EXAMPLE_SCHEMA, ChainModel, build_example_batch
from cardwarden.llm.frames import annotate, sample_distinct_rows
from cardwarden.llm.html_blocks import Page, parse_page
from cardwarden.llm.html_features import PageLayout

# Default limits on the number of training pages and the number of blocks used per page.
MAX_TRAINING_PAGES = 2_000
MAX_TRAINING_BLOCKS = 1_000

_L2_PENALTY = 0.3
# SequenceMatcher can take cubic time, so pages with more blocks than this try a linear subsequence match first.
_MAX_SEARCH_BLOCKS = 1_000


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Return the pages whose tags, classes or roles identify an article, with its text as ``main_text``.

    These weak labels need no manual annotation and train the model to find articles in pages without such markup.
    """

    def extract_marked_texts(htmls: pa.Array) -> list[list[str]]:
        return [
            [
                _join_kept_blocks(page, PageLayout(page).marked)
                for page in map(parse_page, htmls.to_pylist())
            ]
        ]

    return annotate(pages, ["html"], "main_text string", extract_marked_texts).filter(
        "main_text != ''"
    )


def train_extractor(
    labelled_pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    seed: int = 0,
    max_blocks: int = MAX_TRAINING_BLOCKS,
) -> ChainModel:
    """Fit a model on a seeded sample of at most ``max_pages`` distinct labelled pages.

    ``main_text`` has one line per article block. Pages with a null ``html`` or ``main_text`` are ignored. A model
    trained on no pages extracts nothing.

    Pages with more than ``max_blocks`` blocks contribute a seeded random window of that size. Labels and features are
    computed on the full page before slicing.
    """

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            page = parse_page(row["html"])
            window = _sample_block_window(
                len(page.blocks), max_blocks, random.Random(f"{seed} {row['html']}")
            )
            labels = _align_blocks(page, row["main_text"])[window]
            yield build_example_batch(
                PageLayout(page).feature_slots()[:, window],
                labels,
                lengths_to_offsets([len(labels)]),
            )

    pages = labelled_pages.selectExpr(
        *(f"make_valid_utf8({name}) AS {name}" for name in ("html", "main_text"))
    )
    sampled = sample_distinct_rows(
        pages.filter("main_text IS NOT NULL"), "html", max_pages, seed
    )
    return ChainModel.fit(
        sampled.mapInArrow(build_examples, EXAMPLE_SCHEMA), n_labels=2, l2=_L2_PENALTY
    )


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Add each page's main ``text``, total block count ``n_blocks`` and extracted block count ``n_kept``.

    The text has one line per extracted block, in document order, with character references decoded and whitespace
    collapsed. It is empty for pages without an article and for null or empty ``html``. Long or malformed pages are
    parsed in full. Returns one row per input row, including duplicates.
    """

    def extract(htmls: pa.Array) -> list[list]:
        parsed = [parse_page(html) for html in htmls.to_pylist()]
        offsets = lengths_to_offsets([len(page.blocks) for page in parsed])
        slots = np.hstack([PageLayout(page).feature_slots() for page in parsed])
        labels = np.split(model.decode(slots, offsets), offsets[1:-1])
        return [
            list(map(_join_kept_blocks, parsed, labels)),
            np.diff(offsets),
            list(map(np.count_nonzero, labels)),
        ]

    return annotate(
        pages, ["html"], "text string, n_blocks bigint, n_kept bigint", extract
    )


def _join_kept_blocks(page: Page, is_kept) -> str:
    return "\n".join(block.text for block in compress(page.blocks, is_kept))


def _sample_block_window(n_blocks: int, max_blocks: int, rng: random.Random) -> slice:
    """Return a window around a random block, so that a page's first and last blocks are adequately sampled too."""
    start = max(
        0, min(rng.randint(0, n_blocks) - max_blocks // 2, n_blocks - max_blocks)
    )
    return slice(start, start + max_blocks)


def _align_blocks(page: Page, main_text: str) -> np.ndarray:
    """Label the blocks that match lines of ``main_text``, aligning in order to exclude duplicates in menus."""
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    texts = [block.text for block in page.blocks]
    labels = np.zeros(len(page.blocks), np.int8)
    if len(texts) > _MAX_SEARCH_BLOCKS and (
        matched_indices := _match_subsequence(texts, lines)
    ):
        labels[matched_indices] = 1
        return labels
    matcher = SequenceMatcher(None, texts, lines, autojunk=False)
    for start, _, length in matcher.get_matching_blocks():
        labels[start : start + length] = 1
    return labels


def _match_subsequence(texts: list[str], lines: list[str]) -> list[int]:
    """Return the indices of ``lines`` in ``texts``, skipping missing lines, or an empty list if the order differs.

    Runs in linear time: a forward pass finds the earliest end, and a backward pass from there finds the latest start.
    """
    unique_texts = set(texts)
    lines, forward_iter, end = (
        [line for line in lines if line in unique_texts],
        enumerate(texts, 1),
        0,
    )
    for line in lines:
        if not (
            end := next(
                (match_end for match_end, text in forward_iter if text == line), 0
            )
        ):
            return []
    backward_iter = reversed(range(end))
    return [
        next(i for i in backward_iter if texts[i] == line) for line in reversed(lines)
    ]
