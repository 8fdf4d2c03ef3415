"""Extract the main text of web pages as a maximum-scoring subsequence.

Words get positive scores and tags negative ones, using weights learned from labelled pages. A single linear scan finds
the contiguous region with the largest sum. See Pasternack and Roth, 'Extracting Article Text from the Web with Maximum
Subsequence Segmentation' (2009).

Semantic elements (``<article>`` and ``<main>``) are only hints: markup is penalized less inside them, and a region gets
a bounded bonus for starting or ending at their boundaries. A word of prose scores the same regardless of its position.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Container, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from citylake.llm.arrays import rechunk_batches
from citylake.llm.corpus import hash_fraction, sanitize_text
from citylake.llm.markup import (
    ARTICLE,
    LINKED_PROSE,
    MAIN,
    TEXT_TAGS,
    UNDECLARED,
    WORDS,
    Token,
    tokenize_html,
)

SAMPLE_PAGES = 5000

# Cost of a tag that never appears in content, measured in words with content probability 1.
_TAG_COST = 3.25
_MIN_WEIGHT = 1e-3
# Pseudo-count given to the prior content probability.
_PRIOR_TOKENS = 20
# Cost multiplier for tags and links inside a semantic element, so that a table does not split the element.
_SEMANTIC_COST_FRACTION = 0.05
# Bonus for starting or ending at a semantic element's boundary, measured in words with content probability 1.
_EDGE_BONUS = 40.0
# Cap the total markup cost in a semantic element below that bonus, so that even a long gallery does not split its text.
_MAX_SEMANTIC_COST = _EDGE_BONUS / 2


@dataclass(frozen=True)
class TokenWeights:
    """The in-content count and total count for each token kind.

    Counts are not split by zone: when labels are derived from the markup, the zone would leak the label.
    """

    counts: Mapping[str, tuple[int, int]] = field(default_factory=dict)

    def score(self, token: Token) -> float:
        """Score a token from its smoothed content probability ``p``.

        Prose scores ``p`` per word and links ``2p - 1`` per word. Tags are penalized in proportion to ``1 - p``.
        """
        content_count, total_count = self.counts.get(token.kind, (0, 0))
        probability = (content_count + _PRIOR_TOKENS * _content_prior(token)) / (
            total_count + _PRIOR_TOKENS
        )
        if token.kind == WORDS:
            return token.size * probability
        score = (
            token.size * (2 * probability - 1)
            if token.text
            else -max(_TAG_COST * (1 - probability), _MIN_WEIGHT)
        )
        return (
            score * _SEMANTIC_COST_FRACTION
            if score < 0 and token.zone != UNDECLARED
            else score
        )


def label_by_markup(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """Auto-label pages whose words are mostly in semantic elements, using the text of those elements as ``main_text``.

    Pages come from a hash-based sample of about ``sample_pages`` rows. A page with other text between its semantic
    elements is skipped, since the markup does not identify which of them is the content.
    """

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, "html"):
            texts = (
                _extract_semantic_text(tokenize_html(page))
                for page in chunk["html"].to_pylist()
            )
            yield chunk.append_column("main_text", pa.array(texts, pa.string()))

    sample = pages.filter(
        hash_fraction("page_id", "html") < sample_pages / max(pages.count(), 1)
    ).select(sanitize_text("html"))
    return sample.mapInArrow(label_partition, "html string, main_text string").filter(
        "main_text <> ''"
    )


def fit_token_weights(labelled: DataFrame) -> TokenWeights:
    """Fit token weights from ``html`` pages labelled with ``main_text`` (one block per line). Null labels are skipped.

    Content spans the first through the last block of the main text, including their enclosing tags. The number of token
    kinds is fixed, so the collected counts are small regardless of input size.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content_counts = Counter()
        total_counts = Counter()
        for chunk in rechunk_batches(batches, "html"):
            for page, main_text in zip(
                chunk["html"].to_pylist(), chunk["main_text"].to_pylist(), strict=True
            ):
                for token, is_content in _label_tokens(page, main_text):
                    content_counts[token.kind] += token.size * is_content
                    total_counts[token.kind] += token.size
        if total_counts:
            rows = [
                (kind, content_counts[kind], total)
                for kind, total in total_counts.items()
            ]
            yield pa.record_batch(
                list(map(pa.array, zip(*rows, strict=True))),
                ["kind", "inside", "total"],
            )

    training_pages = labelled.filter(isnotnull("main_text")).select(
        sanitize_text("html"), sanitize_text("main_text")
    )
    partial_counts = training_pages.mapInArrow(
        count_partition, "kind string, inside long, total long"
    )
    kind_counts = partial_counts.groupBy("kind").sum("inside", "total").collect()
    return TokenWeights(
        {kind: (content_count, total) for kind, content_count, total in kind_counts}
    )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Return ``page_id``, ``url`` and the ``text`` of the highest-scoring region of each row's full ``html``.

    Blocks are joined with newlines in page order, with character references decoded and whitespace collapsed.
    Boilerplate and link lists are removed, even inside the region. A heading or paragraph consisting of a single link
    is kept if it lies between other text. A null page, or one without such a region, yields an empty string. Duplicate
    rows and null ids or URLs are preserved; other columns are ignored.
    """

    def extract_page_text(page: str) -> str:
        tokens = tokenize_html(page)
        return _tokens_to_text(
            tokens[
                find_max_score_region(
                    _score_tokens(tokens, weights), *_find_semantic_boundaries(tokens)
                )
            ]
        )

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, "html"):
            texts = pa.array(
                map(extract_page_text, chunk["html"].to_pylist()), pa.string()
            )
            yield chunk.drop_columns("html").append_column("text", texts)

    typed_pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), sanitize_text("html")
    )
    return typed_pages.mapInArrow(
        extract_partition, "page_id long, url string, text string"
    )


def find_max_score_region(
    scores: Iterable[float], starts: Container[int] = (), ends: Container[int] = ()
) -> slice:
    """Find the maximum-sum contiguous region using Kadane's algorithm.

    A bonus is added if the region's first index is in ``starts``, and another if its last index is in ``ends``. Ties
    go to the first region, and the result is empty if no sum is positive.
    """
    best_score = 0.0
    region = slice(0, 0)
    total = 0.0
    start = 0
    for index, score in enumerate(scores):
        if total <= (start_bonus := _EDGE_BONUS * (index in starts)):
            total, start = start_bonus, index
        total += score
        if (candidate_score := total + _EDGE_BONUS * (index in ends)) > best_score:
            best_score = candidate_score
            region = slice(start, index + 1)
    return region


def _score_tokens(tokens: Iterable[Token], weights: TokenWeights) -> Iterator[float]:
    for zone, run in groupby(tokens, lambda token: token.zone):
        scores = list(map(weights.score, run))
        cost = -sum(score for score in scores if score < 0)
        if zone != UNDECLARED and cost > _MAX_SEMANTIC_COST:
            scores = [
                score * _MAX_SEMANTIC_COST / cost if score < 0 else score
                for score in scores
            ]
        yield from scores


def _content_prior(token: Token) -> float:
    return 0.9 if token.kind == WORDS or token.kind.strip("</>") in TEXT_TAGS else 0.1


def _tokens_to_text(tokens: Iterable[Token]) -> str:
    blocks = [token for token in tokens if token.kind in (WORDS, LINKED_PROSE)]
    prose_indices = [index for index, block in enumerate(blocks) if block.kind == WORDS]
    return (
        "\n".join(
            block.text for block in blocks[prose_indices[0] : prose_indices[-1] + 1]
        )
        if prose_indices
        else ""
    )


def _has_word_majority(tokens: Iterable[Token], *zones: str) -> bool:
    return (
        sum(
            token.size if token.zone in zones else -token.size
            for token in tokens
            if token.kind == WORDS
        )
        > 0
    )


def _extract_semantic_text(tokens: Sequence[Token]) -> str:
    """Return the text of all semantic elements, or "" if other text separates them or has at least as many words."""
    runs = groupby(
        (token for token in tokens if token.text),
        lambda block: block.zone != UNDECLARED,
    )
    semantic_runs = [list(run) for is_semantic, run in runs if is_semantic]
    return (
        _tokens_to_text(semantic_runs[0])
        if len(semantic_runs) == 1 and _has_word_majority(tokens, ARTICLE, MAIN)
        else ""
    )


def _find_semantic_boundaries(tokens: Sequence[Token]) -> tuple[set[int], set[int]]:
    """Return the start and end indices of the prose in semantic elements, provided they hold most of the page's words.

    When a main element consists mostly of articles, text before them is usually a title or lead, while text after them
    is usually supplementary. In that case only the main element's start counts as a boundary, not its end.
    """
    starts, ends = set(), set()
    if not _has_word_majority(tokens, ARTICLE, MAIN):
        return starts, ends
    end_zones = (ARTICLE,) if _has_word_majority(tokens, ARTICLE) else (ARTICLE, MAIN)
    for zone, run in groupby(
        enumerate(tokens), lambda indexed_token: indexed_token[1].zone
    ):
        if zone != UNDECLARED and (
            prose_indices := [index for index, token in run if token.kind == WORDS]
        ):
            starts.add(prose_indices[0])
            if zone in end_zones:
                ends.add(prose_indices[-1])
    return starts, ends


def _label_tokens(page: str, main_text: str) -> Iterator[tuple[Token, bool]]:
    """Yield ``(token, is_content)`` for each token in the page."""
    tokens = tokenize_html(page)
    blocks = set(main_text.split("\n")) - {""}
    matched_indices = [
        index for index, token in enumerate(tokens) if token.text in blocks
    ]
    content_range = (
        range(matched_indices[0] - 1, matched_indices[-1] + 2)
        if matched_indices
        else ()
    )
    for index, token in enumerate(tokens):
        yield token, index in content_range
