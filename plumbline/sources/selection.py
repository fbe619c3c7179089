"""Predicate pushdown on file IDs, so that sources can skip unselected files."""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass, field
from itertools import batched, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.operators.joins import BloomFilter

MAX_CELLS = 10_000
# A scan evaluates every range for each row, whereas an IN list of any length takes constant time.
_MAX_RANGES_PER_SCAN = 48
# A gap that prunes less than this fraction of the scanned IDs isn't worth another range predicate.
_MIN_GAP_FRACTION = 0.01
# Well within database limits on IN list size and chained conditions.
_CELLS_PER_STATEMENT = 200


@dataclass(frozen=True)
class FileSelection:
    """Selects files whose ID bucket (``file_id >> shift``) is in ``cells``, sorted ascending.

    The selection has a bounded size regardless of file count and translates to a simple pushdown
    predicate. It is exact for up to `MAX_CELLS` files. Beyond that, buckets widen and match more
    adjacent IDs, so results must still be joined to the requested files. The optional ``wanted``
    Bloom filter drops most of these false positives right after the scan.
    """

    cells: tuple[int, ...]
    shift: int = 0
    wanted: BloomFilter | None = field(default=None, compare=False, repr=False)

    @classmethod
    def of(cls, files: DataFrame, max_cells: int | None = None) -> FileSelection:
        """Build the tightest selection covering every ``file_id``. ``files`` must be cheap to scan."""
        limit, shift = max(max_cells or MAX_CELLS, 2), 0
        while True:
            cells_df = files.select(F.shiftright("file_id", shift)).dropna().distinct()
            cells = sorted(cell for (cell,) in cells_df.take(limit + 1))
            if len(cells) <= limit:
                return cls(tuple(cells), shift)
            shift = shift + 1 if shift else _estimate_shift(files, limit)

    def ranges(self, max_ranges: int | None = None) -> list[tuple[int, int]]:
        """Return inclusive ID ranges, merging across the smallest gaps to fit ``max_ranges``."""
        gaps = [
            (b - a, index)
            for index, (a, b) in enumerate(pairwise(self.cells), 1)
            if b - a > 1
        ]
        largest_gaps = sorted(gaps, reverse=True)[: max_ranges and max_ranges - 1]
        bounds = (
            [0, *sorted(index for _, index in largest_gaps), len(self.cells)]
            if self.cells
            else []
        )
        return [
            (
                self.cells[start] << self.shift,
                ((self.cells[end - 1] + 1) << self.shift) - 1,
            )
            for start, end in pairwise(bounds)
        ]

    def reaches(self, low: int, high: int) -> bool:
        """Return whether the selection overlaps the inclusive ID range ``low`` to ``high``."""
        index = bisect_left(self.cells, low >> self.shift)
        return index < len(self.cells) and self.cells[index] <= high >> self.shift

    def condition(self) -> Column:
        """Build the ``file_id`` predicate for a file scan.

        The ranges prune row groups and pages using min/max statistics, and the IN list prunes row
        groups using dictionary filtering.
        """
        ranges = self.ranges(self._worthwhile_ranges())
        range_predicate = " OR ".join(
            f"file_id BETWEEN {low} AND {high}" for low, high in ranges
        )
        if ranges == self.ranges():
            return F.expr(range_predicate or "false")
        cell_expr = f"shiftright(file_id, {self.shift})" if self.shift else "file_id"
        return F.expr(
            f"({range_predicate}) AND {cell_expr} IN ({', '.join(f'{n}L' for n in self.cells)})"
        )

    def _worthwhile_ranges(self) -> int:
        gaps = sorted((b - a - 1 for a, b in pairwise(self.cells)), reverse=True)
        scanned_cells = len(self.cells) + sum(gaps)
        num_ranges = 1
        for gap in gaps[: _MAX_RANGES_PER_SCAN - 1]:
            if gap < scanned_cells * _MIN_GAP_FRACTION:
                break
            scanned_cells = scanned_cells - gap
            num_ranges = num_ranges + 1
        return num_ranges

    def thinned(self, df: DataFrame) -> DataFrame:
        """Apply the ``wanted`` Bloom filter, if set, to drop most rows of unrequested files."""
        return df if self.wanted is None else self.wanted.passing(df)

    def sql_conditions(self, column: str, wanted: int) -> list[str]:
        """Build disjoint SQL predicates that together cover all selected files.

        Returns about ``wanted`` predicates, or more if needed to limit their length.
        """
        chunk_size = min(max(-(-len(self.cells) // wanted), 1), _CELLS_PER_STATEMENT)
        range_groups = (
            FileSelection(cells, self.shift).ranges()
            for cells in batched(self.cells, chunk_size)
        )
        return [_build_range_predicate(column, ranges) for ranges in range_groups] or [
            "1 = 0"
        ]


def _estimate_shift(files: DataFrame, max_cells: int) -> int:
    by_shift = files.selectExpr("file_id", "explode(sequence(1, 63)) as shift").groupBy(
        "shift"
    )
    counts_df = by_shift.agg(
        F.expr("approx_count_distinct(shiftright(file_id, shift)) as cells")
    )
    return counts_df.filter(F.col("cells") <= max_cells).agg(F.min("shift")).first()[0]


def _build_range_predicate(column: str, ranges: list[tuple[int, int]]) -> str:
    predicates = [
        f"{column} BETWEEN {low} AND {high}" for low, high in ranges if low < high
    ]
    if single_ids := [str(low) for low, high in ranges if low == high]:
        predicates.append(f"{column} IN ({', '.join(single_ids)})")
    return f"({' OR '.join(predicates)})"


def filter_selected_files(df: DataFrame, files: FileSelection | None) -> DataFrame:
    """Filter ``df`` to the selected files, or return it unchanged if there is no selection."""
    return df if files is None else files.thinned(df.filter(files.condition()))
