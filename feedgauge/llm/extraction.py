"""Extract the main text of web pages using a minimum cut between content and boilerplate.

Each block of a page is a graph node. A logistic classifier scores its log-odds of being content, which set its source
or sink capacity. Blocks that are adjacent, or close in the DOM tree, are linked by edges that penalise labelling them
differently. As a result, a short line inside the article is kept, while a long one in the navigation is dropped.
"""

import math
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.boosting import sigmoid
from feedgauge.llm.min_cut import solve_min_cut
from feedgauge.llm.page_blocks import HEADINGS, Block, Element, parse_page
from feedgauge.llm.page_regions import Region, classify_block_regions
from feedgauge.llm.selection import select_k_smallest, hash_uniform

MAX_TRAINING_PAGES = 1000
MAX_TRAINING_BLOCKS = 50_000

# Default feature weights before any training, in the order returned by ``_block_features``.
PRIOR_WEIGHTS = (0.0, 0.8, -5.0, 0.5, 1.5, -3.0)
_PRIOR_STRENGTH = 0.05

# Log-odds added by a block's region. Its feature score is capped at ``_FEATURE_SCORE_LIMIT`` but has no lower bound.
_REGION_LOG_ODDS = {
    Region.FURNITURE: -12,
    Region.OUTSIDE: -4,
    Region.LIKELY_ARTICLE: 3,
    Region.MARKED_ARTICLE: 4,
}
_FEATURE_SCORE_LIMIT = 3.0

# Capacities are integers, in hundredths of log-odds.
_COST_SCALE = 100
_ADJACENT_COST = 20
_SIBLING_COST = 120
_COUSIN_COST = 30

# Common phrases in boilerplate notices and labels. Notices are short, so longer blocks aren't searched.
_BOILERPLATE_PATTERN = re.compile(
    r"©|\b(?:advertisement|all rights reserved|cookies|newsletter|privacy policy|share this|sign (?:in|up)|sponsored)\b"
)
_NOTICE_CHARS = 250


def extract_main_text(
    html: Column | str, weights: Sequence[float] = PRIOR_WEIGHTS
) -> Column:
    """Return a page's content blocks in document order, one per line, using the given classifier ``weights``.

    Null, empty and all-boilerplate pages yield an empty string. Malformed HTML is parsed roughly as a browser would
    parse it, and plain text is treated as one block. Ties between content and boilerplate resolve to boilerplate.
    Page length and nesting depth are unlimited. Other rows and columns have no effect, so duplicates get the same text.
    """

    @F.arrow_udf("string")
    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page.as_py() or "", weights) for page in pages],
            pa.string(),
        )

    return extract_batch(html)


def extract_page_text(html: str, weights: Sequence[float] = PRIOR_WEIGHTS) -> str:
    page = parse_page(html)
    features = np.reshape(
        [_block_features(block) for block in page.blocks], (-1, len(weights))
    )
    log_odds = np.minimum(features @ weights, _FEATURE_SCORE_LIMIT) + [
        _REGION_LOG_ODDS[region] for region in classify_block_regions(page)
    ]
    content_mask = solve_min_cut(
        np.rint(_COST_SCALE * log_odds).astype(int).tolist(),
        _build_block_edges(page.blocks),
    )
    return "\n".join(
        block.text for block, is_content in zip(page.blocks, content_mask) if is_content
    )


def fit_block_classifier(
    pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_blocks: int = MAX_TRAINING_BLOCKS,
) -> tuple[float, ...]:
    """Fit weights for ``extract_main_text`` on blocks whose markup identifies them as article or boilerplate.

    Training uses at most ``max_blocks`` blocks from up to ``max_pages`` page ids sampled by hash. The weights
    are regularised toward ``PRIOR_WEIGHTS``, and equal them if there are no training examples.
    """

    @F.arrow_udf("array<array<double>>")
    def extract_examples(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_training_examples(html.as_py() or "") for html in html_batch],
            pa.list_(pa.list_(pa.float64())),
        )

    sampled_ids = select_k_smallest(
        pages.select("page_id").dropna(), max_pages, hash_uniform("page_id")
    )
    examples = (
        pages.select("page_id", "html")
        .join(F.broadcast(sampled_ids), "page_id", "left_semi")
        .select(
            "page_id", F.posexplode(extract_examples("html")).alias("place", "example")
        )
        .orderBy(F.xxhash64("page_id", "place"), "example")
        .limit(max_blocks)
        .toArrow()
    )
    training_data = (
        pc.list_flatten(examples["example"])
        .to_numpy()
        .reshape(-1, len(PRIOR_WEIGHTS) + 1)
    )
    return tuple(
        _fit_logistic_regression(training_data[:, 1:], training_data[:, 0]).tolist()
    )


def _block_features(block: Block) -> tuple[float, ...]:
    """Return the intercept, log length, link density, and flags for sentence ending, heading and boilerplate notice."""
    text = block.text
    log_length = math.log(max(len(text), 10) / 60)
    is_notice = (
        len(text) <= _NOTICE_CHARS
        and _BOILERPLATE_PATTERN.search(text.lower()) is not None
    )
    return (
        1.0,
        log_length,
        block.link_share,
        text.endswith((".", "!", "?")),
        block.element.tag in HEADINGS,
        is_notice,
    )


def _extract_training_examples(html: str) -> list[list[float]]:
    page = parse_page(html)
    labels = {Region.FURNITURE: 0.0, Region.MARKED_ARTICLE: 1.0}
    block_regions = zip(page.blocks, classify_block_regions(page))
    return [
        [labels[region], *map(float, _block_features(block))]
        for block, region in block_regions
        if region in labels
    ]


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, num_iterations: int = 50
) -> np.ndarray:
    """Fit L2-regularised weights by Newton steps, using the 1/4 bound on logistic curvature to avoid overshooting."""
    weights = np.array(PRIOR_WEIGHTS)
    l2_penalty = _PRIOR_STRENGTH * len(labels) + 1
    hessian_bound = features.T @ features / 4 + l2_penalty * np.eye(len(weights))
    for _ in range(num_iterations):
        gradient = features.T @ (sigmoid(features @ weights) - labels) + l2_penalty * (
            weights - PRIOR_WEIGHTS
        )
        weights -= np.linalg.solve(hessian_bound, gradient)
    return weights


def _build_block_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield edges linking each block to its predecessor and to the last blocks with the same parent and grandparent."""
    last_index: dict[tuple[Element, int], int] = {}
    for index, block in enumerate(blocks):
        if index:
            yield index - 1, index, _ADJACENT_COST
        ancestor = block.element
        for cost in (_SIBLING_COST, _COUSIN_COST):
            ancestor = ancestor.outer
            if (ancestor, cost) in last_index:
                yield last_index[ancestor, cost], index, cost
            last_index[ancestor, cost] = index
