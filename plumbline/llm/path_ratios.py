"""Compute text and punctuation ratios for blocks that share a tag path."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass, field

from plumbline.llm.html_blocks import Block, Element

# Weight of a path's total length in its score, relative to its length per parent element.
_LENGTH_EXPONENT = 0.25


@dataclass
class BlockRatios:
    """Aggregates over a group of blocks. ``length`` counts the characters outside links."""

    blocks: int = 0
    characters: int = 0
    length: int = 0
    punctuation: int = 0
    holders: set[Element | None] = field(default_factory=set)

    @property
    def text_ratio(self) -> float:
        """The mean number of non-link characters per block."""
        return self.length / self.blocks

    @property
    def punctuation_ratio(self) -> float:
        """The mean number of punctuation marks per block."""
        return self.punctuation / self.blocks

    @property
    def prose_share(self) -> float:
        """A factor that falls linearly from 1 to 0 as link density rises from 50% to 100%."""
        return min(1, 2 * self.length / self.characters)

    @property
    def fused(self) -> float:
        """A score combining total length, length per parent element and punctuation ratio.

        An article's paragraphs share one parent, whereas comments and teasers each have their own.
        """
        length_per_parent = self.length / len(self.holders)
        weighted_length = self.length**_LENGTH_EXPONENT * length_per_parent ** (
            1 - _LENGTH_EXPONENT
        )
        return weighted_length * (1 + math.log1p(self.punctuation_ratio))


def compute_ratios_by(
    key: Callable[[Block], Hashable], blocks: Iterable[Block]
) -> dict[Hashable, BlockRatios]:
    """Group blocks by ``key``, such as `path_of` or `run_of`, and compute each group's ratios."""
    ratios_by_key: dict[Hashable, BlockRatios] = defaultdict(BlockRatios)
    for block in blocks:
        ratios = ratios_by_key[key(block)]
        ratios.blocks += 1
        ratios.characters += len(block.text)
        ratios.length += block.prose_chars
        ratios.punctuation += block.punctuation
        ratios.holders.add(block.element.parent)
    return ratios_by_key


def path_of(block: Block) -> int:
    """Return the id of the block's tag path from the root."""
    return block.element.path


def run_of(block: Block) -> tuple[int, Element | None]:
    """Return the block's tag path and parent, to group siblings in, say, one list or section."""
    return block.element.path, block.element.parent
