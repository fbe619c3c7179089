"""Extract the main text of web pages using tag-path ratios.

Based on Wu, Li, Hu and Wu, "Web news extraction via path ratios" (CIKM 2013). An article's blocks
share a few tag paths with high text and punctuation density. These metrics are aggregated per
root-to-leaf path and fused into one score; see `path_ratios`. The scores are then smoothed over
each block's enclosing elements and in document order, so that headings, lists and tables stay with
their article. Blocks that score close to the page's maximum are classified as content.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, compress, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm import batches
from plumbline.llm.columns import carried, text_or_empty
from plumbline.llm.html_blocks import Block, Element, parse_blocks
from plumbline.llm.page_layout import BOILERPLATE_WORDS, get_element_settings
from plumbline.llm.path_ratios import BlockRatios, path_of, compute_ratios_by, run_of

# Score bonus for a container with a headline, or with a tag or name that marks it as content.
# It is worth two or three paragraphs, so hints dominate on short pages and ratios on all others.
_HINT_SCORE = 2000
# Decay factor for a score propagated across a container boundary.
_INHERITED_SCORE_RATIO = 0.6
_MIN_DENSE_BLOCKS = 3
_TITLE_TAGS = {"h1", "h2", "h3"}


def extract(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Replace the ``html`` column with the extracted main ``text`` and its length, ``n_chars``.

    A block is content if it scores at least ``threshold`` times the page's best score. Character
    references are decoded, whitespace within a block is collapsed, and blocks are separated by a
    blank line. Null, empty and boilerplate-only pages produce empty text. There is no limit on page
    length or nesting depth. Rows are processed independently, so null and duplicate keys have no
    effect. Empty input returns an empty DataFrame.
    """
    passthrough = carried(pages, "html", "text", "n_chars")
    input_df = pages.select(passthrough, text_or_empty("html").alias("text"))

    def extract_batch(batch: pa.RecordBatch) -> batches.Batches:
        texts = [
            extract_main_text(html, threshold) for html in batch["text"].to_pylist()
        ]
        yield pa.record_batch(
            {"carried": batch["carried"], "text": pa.array(texts, pa.string())}
        )

    extracted_df = batches.map_texts(
        input_df,
        extract_batch,
        batches.schema_with_carried_column(input_df, "text string"),
    )
    return extracted_df.select(
        "carried.*", "text", F.length("text").cast("long").alias("n_chars")
    )


def extract_main_text(html: str, threshold: float = 0.5) -> str:
    """Extract the main text of one page. If containers tie for best score, the first is used."""
    blocks = parse_blocks(html, BOILERPLATE_WORDS)
    scored_blocks = _PageScores(blocks).smoothed() if blocks else []
    return "\n\n".join(
        block.text for block, score in scored_blocks if score >= threshold
    )


class _PageScores:
    """Fused tag-path scores for one page, distributed over the containers that hold their text."""

    def __init__(self, blocks: Sequence[Block]) -> None:
        self._runs = compute_ratios_by(run_of, blocks)
        reference_length = max(
            self._runs.values(), key=lambda run: run.fused
        ).text_ratio
        is_dense = [
            _is_dense(self._runs[run_of(block)], reference_length) for block in blocks
        ]
        self._settings = get_element_settings(blocks, is_dense)
        self._blocks = [
            block for block in blocks if self._settings[block.element].weight
        ]
        self._headed = {
            self._container(b) for b in self._blocks if b.element.tag == "h1"
        }
        first_tags = {
            self._container(block): block.element.tag
            for block in reversed(self._blocks)
        }
        self._titled = {
            container for container, tag in first_tags.items() if tag in _TITLE_TAGS
        }
        dense_blocks = compress(blocks, is_dense)
        self._dense = [
            block for block in dense_blocks if self._settings[block.element].weight == 1
        ]
        path_ratios = compute_ratios_by(path_of, self._blocks)
        score_per_char = {
            path: ratios.fused / ratios.characters
            for path, ratios in path_ratios.items()
        }
        self._scores: dict[Element, float] = defaultdict(float)
        for block in self._blocks:
            score = (
                score_per_char[path_of(block)]
                * len(block.text)
                * self._prose_share(block)
            )
            self._scores[self._container(block)] += (
                score * self._settings[block.element].weight
            )

    def smoothed(self) -> list[tuple[Block, float]]:
        """Return each non-boilerplate block with its smoothed score, relative to the best score.

        A block inherits part of the article's score if article content precedes and follows it.
        """
        if not any(self._scores.values()):
            return []
        scores = self._shares()
        weights = list(map(self._prose_share, self._blocks))
        weighted = [
            score * weight for score, weight in zip(scores, weights, strict=True)
        ]
        context_scores = map(
            min,
            accumulate(weighted, max),
            reversed(list(accumulate(reversed(weighted), max))),
        )
        return [
            (block, max(score, _INHERITED_SCORE_RATIO * context_score * weight))
            for block, score, context_score, weight in zip(
                self._blocks, weighted, context_scores, weights, strict=True
            )
        ]

    def _container(self, block: Block) -> Element:
        return self._settings[block.element].container

    def _outer(self, container: Element) -> Element | None:
        return container.parent and self._settings[container.parent].container

    def _prose_share(self, block: Block) -> float:
        return 1 if block.element.tag == "h1" else self._runs[run_of(block)].prose_share

    def _is_under_headline(self, container: Element) -> bool:
        """Return whether the container, or its non-root parent container, has a headline."""
        parent = self._outer(container)
        return container in self._headed or (
            parent in self._headed and parent.parent is not None
        )

    def _peak(self) -> tuple[Element, float]:
        """Return the best container and its score with hint bonuses. A lone headline gets none."""
        prose_containers = {
            self._container(block)
            for block in self._blocks
            if block.element.tag != "h1" and self._prose_share(block)
        }

        def score_with_hints(container: Element) -> float:
            setting = self._settings[container]
            n_hints = (
                self._is_under_headline(container)
                + setting.is_declared
                + setting.in_article
            )
            bonus = (
                _HINT_SCORE * n_hints * setting.weight
                if container in prose_containers
                else 0
            )
            return self._scores[container] + bonus

        best = max(self._scores, key=score_with_hints)
        return best, score_with_hints(best)

    def _shares(self) -> list[float]:
        """Return each block's relative score, from its container or an enclosing article part.

        The root's score applies only to its own blocks, since it contains the whole page.
        Ancestors of the best container propagate their scores only to sections.
        """
        best, best_score = self._peak()
        best_blocks = [
            block for block in self._blocks if self._container(block) is best
        ]
        headline = self._headline_above(best, best_blocks[0])
        ancestors = self._reach(best, headline)
        article_root = ancestors[-1] if ancestors else best
        scores = self._continuations(
            article_root, best_blocks, bool(ancestors)
        ) | dict.fromkeys([best, *ancestors], 1.0)
        for element, setting in self._settings.items():
            parent = self._outer(element)
            if (
                setting.container is element
                and parent in scores
                and parent.parent is not None
            ):
                is_section = (
                    element.tag == "section" or {element, article_root} <= self._titled
                )
                if is_section or parent not in ancestors:
                    should_decay = not is_section and element.tag not in (
                        "article",
                        "td",
                    )
                    inherited = scores[parent] * (
                        _INHERITED_SCORE_RATIO if should_decay else 1
                    )
                    scores[element] = max(scores.get(element, 0), inherited)
        for container, score in self._scores.items():
            scores[container] = max(
                scores.get(container, 0), _INHERITED_SCORE_RATIO * score / best_score
            )
        return [
            1 if block is headline else scores[self._container(block)]
            for block in self._blocks
        ]

    def _ancestors(self, container: Element) -> Iterator[Element]:
        """Yield ancestor containers, innermost first, excluding the root."""
        while (container := self._outer(container)) and container.parent is not None:
            yield container

    def _within(self, *roots: Element) -> set[Element]:
        subtree = set(roots)
        for element in self._settings:
            if element.parent in subtree:
                subtree.add(element)
        return subtree

    def _reach(self, best: Element, headline: Block | None) -> list[Element]:
        """Return the ancestors of ``best`` up to the one holding its headline, else while titled."""
        ancestors = list(self._ancestors(best))
        if headline is None:
            is_complete = best in self._headed or self._settings[best].in_article
            return (
                []
                if is_complete
                else list(takewhile(self._titled.__contains__, ancestors))
            )
        headline_ancestors = {
            self._container(headline),
            *self._ancestors(self._container(headline)),
        }
        return next(
            (
                ancestors[:n]
                for n, ancestor in enumerate(ancestors, start=1)
                if ancestor in headline_ancestors
            ),
            [],
        )

    def _continuations(
        self, article_root: Element, best_blocks: Sequence[Block], is_bounded: bool
    ) -> dict[Element, float]:
        """Score the containers that share the highest-scoring tag path among ``best_blocks``.

        If a headline or title bounds the article at ``article_root``, matches inside it get the
        full score, as does any dense prose there. Otherwise they are scored by block length. An
        article, or a container with its own headline, is complete and has no continuations.
        """
        body = max(best_blocks, key=lambda b: self._runs[run_of(b)].fused)
        setting = self._settings[article_root]
        same_path_blocks = [
            block for block in self._blocks if path_of(block) == path_of(body)
        ]
        if is_bounded:
            candidates = {
                self._container(block) for block in (*same_path_blocks, *self._dense)
            }
            return dict.fromkeys(candidates & self._within(article_root), 1.0)
        if setting.in_article or (
            article_root in self._headed and article_root.tag != "section"
        ):
            return {}
        reference_length = (
            1
            if article_root.tag == "section"
            else max(self._runs[run_of(body)].text_ratio, 1)
        )
        return {
            self._container(block): min(
                self._runs[run_of(block)].text_ratio / reference_length, 1
            )
            for block in same_path_blocks
            if self._settings[block.element].is_declared == setting.is_declared
        }

    def _headline_above(self, best: Element, first_block: Block) -> Block | None:
        """Find the last headline before ``best`` that is in an ancestor, or nearby and not a link.

        Return None for an article that starts with a heading, since it already has a title.
        """
        if best in self._headed or (
            self._settings[best].in_article and best in self._titled
        ):
            return None
        ancestors = set(self._ancestors(best))
        nearby = self._within(*ancestors)
        for block in reversed(self._blocks[: self._blocks.index(first_block)]):
            if block.element.tag == "h1":
                container = self._container(block)
                is_nearby = container.path == best.path or container in nearby
                is_ancestor = container in ancestors or container.parent is None
                if is_ancestor or (is_nearby and block.prose_chars):
                    return block
        return None


def _is_dense(run: BlockRatios, reference_length: float) -> bool:
    """Return whether a run has enough blocks, punctuation and text to be article prose."""
    is_long = (
        _MIN_DENSE_BLOCKS * run.text_ratio >= reference_length and run.prose_share == 1
    )
    return run.blocks >= _MIN_DENSE_BLOCKS and run.punctuation_ratio >= 1 and is_long
