"""The reporting categories: a small lookup list inlined into query plans as literals."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelkpi.functions.columns import Expression, to_column

# Default category for lines without a label.
UNKNOWN_CATEGORY = "Unknown"

# Wide results have up to three columns per category.
MAX_CATEGORIES = 999

# The basket jobs encode a set of categories as a bitmask in a single bigint.
MAX_BITS = 63


@dataclass(frozen=True)
class Categories:
    """Category labels and their column aliases, in display order."""

    labels: tuple[str, ...]
    aliases: tuple[str, ...]

    def __post_init__(self) -> None:
        if not 0 < len(self.labels) <= MAX_CATEGORIES:
            raise ValueError(
                f"The category list must have 1 to {MAX_CATEGORIES} entries"
            )
        counts = {len(self.aliases), len(set(self.aliases)), len(set(self.labels))}
        if counts != {len(self.labels)}:
            raise ValueError("Every category needs its own label and its own alias")

    @classmethod
    def from_table(cls, category_df: DataFrame) -> Categories:
        """Collect the categories. An oversized table is rejected without collecting all of it."""
        sorted_df = category_df.orderBy("category_order", "aftersales_category")
        rows = sorted_df.limit(MAX_CATEGORIES + 1).collect()
        return cls(
            tuple(row.aftersales_category for row in rows),
            tuple(row.category_alias for row in rows),
        )

    def __len__(self) -> int:
        return len(self.labels)

    @cached_property
    def label_array(self) -> Column:
        """All labels as a literal array."""
        return F.lit(list(self.labels))

    @cached_property
    def alias_array(self) -> Column:
        """All aliases as a literal array."""
        return F.lit(list(self.aliases))

    def lists(self, label: Expression = "aftersales_category") -> Column:
        """Return whether ``label`` exactly matches a listed category."""
        return F.array_contains(self.label_array, to_column(label))

    def index(self, label: Expression = "aftersales_category") -> Column:
        """Return the zero-based index of a listed label in display order."""
        return (F.array_position(self.label_array, to_column(label)) - 1).cast("int")

    def bit(self, label: Expression = "aftersales_category") -> Column:
        """Return a bitmask with only the bit for this listed label set."""
        if len(self) > MAX_BITS:
            raise ValueError(f"Basket analysis takes 1 to {MAX_BITS} categories")
        return F.call_function("shiftleft", F.expr("1L"), self.index(label))

    def in_order(self, map_col: str, default: Column) -> Column:
        """Convert a map keyed by label to an array in display order, using ``default`` if missing."""
        values = F.col(map_col)
        return F.transform(
            self.label_array, lambda label: F.coalesce(values[label], default)
        )
