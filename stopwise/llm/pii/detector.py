"""Classification of candidate spans with gradient-boosted trees, and redaction of the detected PII."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame

from stopwise.functions.expressions import literal, named_columns, translate
from stopwise.llm.documents import (
    DOCUMENT_KEY,
    join_as_struct,
    unique_column_name,
    replace_text,
)
from stopwise.llm.pii.candidates import FEATURES, PII_TYPES, extract_candidates
from stopwise.runtime.scratch import materialize, release

# One of these folds of the annotated documents is held out to calibrate the margins and select thresholds.
CALIBRATION_FOLDS = 4
TRAINING_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class PiiDetector:
    """A GBT classifier compiled to SQL for its ``margin`` and calibrated ``probability``, with per-type thresholds.

    Valid matches of the base patterns are always treated as PII. Any other candidate is accepted if it meets the
    threshold for its PII type and isn't contained in another accepted span.
    """

    margin: str
    probability: str
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        annotated: DataFrame,
        min_precision: float = 0.98,
        num_trees: int = 12,
        max_depth: int = 5,
    ) -> PiiDetector:
        """Fit a detector on ``doc_id``, ``text`` and ``spans``, an array of (``kind``, ``start``, ``end``) structs.

        Each PII type's threshold is the lowest calibrated probability, at least 0.5, that achieves ``min_precision``
        on the holdout set. Types that never achieve it use only the base patterns, as do all types if the training
        or holdout set is empty.
        """
        examples = materialize(_label_candidates(annotated), "pii-examples")
        split_counts = dict(examples.groupBy("held_out").count().collect())
        if len(split_counts) < 2:
            return cls("0D", "0D", {})
        coalesced = examples.coalesce(
            math.ceil(split_counts[False] / TRAINING_ROWS_PER_TASK)
        )
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        training = assembler.transform(coalesced.filter("NOT held_out"))
        model = GBTClassifier(
            maxIter=num_trees,
            maxDepth=max_depth,
            stepSize=0.5,
            minInstancesPerNode=5,
            seed=0,
        ).fit(training)
        margin = " + ".join(
            f"{literal(weight)} * {_tree_sql(iter(tree.toDebugString.splitlines()[1:]))}"
            for weight, tree in zip(model.treeWeights, model.trees)
        )
        held_out = materialize(
            coalesced.filter("held_out").select(
                "kind", "label", *named_columns(margin=margin)
            ),
            "pii-margins",
        )
        probability = _calibration_sql(held_out)
        thresholds = _select_thresholds(
            held_out.select("kind", "label", *named_columns(probability=probability)),
            min_precision,
        )
        release(examples, held_out)
        return cls(margin, probability, thresholds)

    def find(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the detected PII ``spans`` for each row.

        Each span has ``start``, ``kind``, ``end``, ``base`` and ``probability``. Spans are sorted by start and then
        kind, use code point offsets, and may partially overlap. The full text is searched; null or empty text has no
        spans. Ids may be null or duplicated, and every row gets the spans of its own text. Other columns are ignored,
        and empty input returns no rows.
        """
        keys = documents.select(*named_columns(document=DOCUMENT_KEY))
        joined = keys.join(self._spans(documents), "document", "left")
        return joined.select(
            "document.doc_id", *named_columns(spans="nvl(spans, array())")
        )

    def redact(self, documents: DataFrame) -> DataFrame:
        """Replace PII spans with placeholders such as "[EMAIL]", keeping all rows and columns. Null text stays null."""
        pii_col = unique_column_name(documents, "found")
        joined = join_as_struct(
            documents, DOCUMENT_KEY, self._spans(documents), "document", pii_col
        )
        # Emit the gap before each span, then its placeholder. Slicing a character array keeps the runtime linear.
        gap = "array_join(slice(letters, int(span.covered) + 1, int(greatest(span.start - span.covered, 0))), '')"
        parts = f"transform({pii_col}.cuts, span -> {gap} || '[' || upper(span.kind) || ']')"
        redacted = (
            f"transform(array(split(text, '')), letters -> array_join({parts}, ''))[0]"
        )
        text = f"if({pii_col} IS NULL, text, {redacted} || substr(text, int({pii_col}.last_end) + 1))"
        return replace_text(joined, documents.columns, text)

    def _spans(self, documents: DataFrame) -> DataFrame:
        """Collect ``spans`` per ``document`` with PII; ``cuts`` holds those that extend past all preceding spans."""
        window_prefix = "ORDER BY start, end DESC, base DESC, probability DESC, kind ROWS BETWEEN UNBOUNDED PRECEDING"
        prev_max_end = f"nvl(max(end) OVER (PARTITION BY document {window_prefix} AND 1 PRECEDING), 0)"
        kind_order = translate(
            "kind", {kind: index for index, kind in enumerate(PII_TYPES)}, "INT"
        )
        span = "struct(start, kind, end, base, probability) AS span"
        sorted_spans = f"array_sort(collect_list(struct(start, {kind_order}, {span})))"
        accepted = (
            extract_candidates(documents)
            .select(
                "document",
                "kind",
                "start",
                "end",
                "base",
                *named_columns(margin=self.margin),
            )
            .groupBy("document", "kind", "start", "end")
            .agg(*named_columns(base="max(base)", margin="max(margin)"))
            .select("*", *named_columns(probability=self.probability))
            .filter(
                f"base OR probability >= {translate('kind', self.thresholds, 'DOUBLE')}"
            )
            .select("*", *named_columns(covered=prev_max_end))
            .filter("base OR end > covered")
        )
        redactions = "array_sort(collect_list(struct(start, covered, kind)) FILTER (WHERE end > covered))"
        spans = accepted.groupBy("document").agg(
            *named_columns(
                spans=f"{sorted_spans}.span", cuts=redactions, last_end="max(end)"
            )
        )
        return materialize(spans, "pii-spans")


def _label_candidates(annotated: DataFrame) -> DataFrame:
    labels = annotated.select(
        *named_columns(document=DOCUMENT_KEY, span="explode(spans)")
    )
    labels = labels.select(
        "document", "span.kind", "span.start", "span.end", *named_columns(label="1D")
    ).distinct()
    joined = extract_candidates(annotated).join(
        labels, ["document", "kind", "start", "end"], "left"
    )
    label_and_split = named_columns(
        label="nvl(label, 0)",
        held_out=f"pmod(document.digest, {CALIBRATION_FOLDS}) = 0",
    )
    return joined.select("kind", *FEATURES, *label_and_split)


def _tree_sql(lines: Iterator[str]) -> str:
    """Convert the lines of a decision tree's ``toDebugString`` to nested SQL conditionals."""
    line = next(lines).strip()
    if split := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line):
        left_sql = _tree_sql(lines)
        next(lines)
        return f"if({list(FEATURES)[int(split[1])]} <= {math.floor(float(split[2]))}, {left_sql}, {_tree_sql(lines)})"
    return f"{float(line.removeprefix('Predict: ')):.6f}D"


def _calibration_sql(held_out: DataFrame) -> str:
    """Fit an isotonic regression of label on ``margin`` and return a SQL step function split at margin midpoints."""
    model = IsotonicRegression(featuresCol="margin").fit(held_out)
    margins = model.boundaries.toArray().tolist()
    probs = model.predictions.toArray().tolist()
    steps = [
        f"WHEN margin < {literal((low + high) / 2)} THEN {literal(prob)}"
        for low, high, prob, next_prob in zip(margins, margins[1:], probs, probs[1:])
        if prob < next_prob
    ]
    return (
        f"CASE {' '.join(steps)} ELSE {literal(probs[-1])} END"
        if steps
        else literal(probs[-1])
    )


def _select_thresholds(held_out: DataFrame, min_precision: float) -> dict[str, float]:
    counts = held_out.groupBy("kind", "probability").agg(
        *named_columns(right="sum(label)", chosen="count(*)")
    )
    window = "OVER (PARTITION BY kind ORDER BY probability DESC)"
    precision_curve = counts.select(
        "*", *named_columns(precision=f"sum(right) {window} / sum(chosen) {window}")
    )
    eligible = precision_curve.filter(
        f"precision >= {literal(min_precision)} AND probability >= 0.5"
    )
    return dict(
        eligible.groupBy("kind")
        .agg(*named_columns(threshold="min(probability)"))
        .collect()
    )
