"""Scoring weights, defined as (feature, tag, weight) rows."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from stopwise.errors import WeightsError

GLOBAL_TAG = "global"
ZERO_SUM_TOLERANCE = 1e-8
MAX_WEIGHTS = 10_000


class Weight(NamedTuple):
    """A feature's weight in both the global score and its tag's score. May be negative."""

    feature: str
    tag: str
    weight: float


class Weights:
    """A set of feature weights. The implicit ``global`` tag includes all of them."""

    def __init__(self, rows: Iterable[tuple[str, str, float]]):
        self.rows = tuple(Weight(*row) for row in rows)
        for row in self.rows:
            if (
                not row.feature
                or row.tag in (None, "", GLOBAL_TAG)
                or row.weight is None
                or not math.isfinite(row.weight)
            ):
                raise WeightsError(
                    "bad_weight",
                    f"{row} needs a feature, a tag of its own and a finite weight",
                )

    @classmethod
    def from_frame(cls, df: DataFrame) -> Weights:
        """Load weights from a DataFrame with ``feature``, ``tag`` and ``weight`` columns."""
        rows = df.selectExpr("feature", "tag", "double(weight)").take(MAX_WEIGHTS + 1)
        if len(rows) > MAX_WEIGHTS:
            raise WeightsError(
                "too_many_weights",
                f"a set has one weight per feature column, not over {MAX_WEIGHTS}",
            )
        return cls(rows)

    @property
    def features(self) -> list[str]:
        """Feature names, in input order."""
        return [row.feature for row in self.rows]

    @property
    def tags(self) -> list[str]:
        """Distinct tags: ``global``, then the rest in order of first appearance."""
        return [GLOBAL_TAG, *dict.fromkeys(row.tag for row in self.rows)]

    def of(self, tag: str) -> list[Weight]:
        """Return the weights that contribute to a tag's score."""
        if tag not in self.tags:
            raise WeightsError("unknown_tag", f"no weight has the tag {tag}")
        return [row for row in self.rows if tag in (GLOBAL_TAG, row.tag)]

    def total(self, tag: str) -> float | None:
        """Return the signed sum of a tag's weights (the score's denominator), or None if it is effectively zero."""
        total = math.fsum(row.weight for row in self.of(tag))
        return total if abs(total) > ZERO_SUM_TOLERANCE else None

    def check(self, known_features: Collection[str] | None = None) -> None:
        """Raise ``WeightsError`` for a zero weight sum, unknown features or duplicate features, in that order."""
        if self.total(GLOBAL_TAG) is None:
            raise WeightsError("zero_weights", "the weights sum to zero")
        if known_features is not None and (
            unknown := sorted(set(self.features) - set(known_features))
        ):
            raise WeightsError(
                "unknown_feature", f"there are no features named {', '.join(unknown)}"
            )
        if duplicates := [
            feature for feature, count in Counter(self.features).items() if count > 1
        ]:
            raise WeightsError(
                "repeated_feature",
                f"{', '.join(duplicates)} may have only one weight each",
            )
