"""Weighted source mixing with word-level budgets, implemented in pure Spark SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.errors import ConfigurationError
from stopwise.functions.expressions import literal, named_columns
from stopwise.llm.documents import join_as_struct, unique_column_name, replace_text
from stopwise.operators.ranking import with_row_numbers
from stopwise.runtime.scratch import materialize, release

_WORD_COUNT = r"bigint(nvl(regexp_count(text, r'\S+'), 0))"
# Wrap the source in a struct to make the join key null-safe.
_SOURCE_KEY = "named_struct('source', source)"


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = documents.select(
        *named_columns(unnamed="source IS NULL"), "source"
    ).distinct()
    numbered = with_row_numbers(sources, ["unnamed", "source"], "place", start=0)
    weights = ", ".join(literal(float(weight)) for weight in cycle)
    return numbered.select(
        "source", *named_columns(weight=f"array({weights})[int(place % {len(cycle)})]")
    )


class Mixture:
    """A weighted mix of sources with a total budget of ``budget_share`` times the corpus word count.

    The budget is allocated using a table of ``source`` and ``weight``. Each source is capped at ``max_epochs`` epochs,
    and any shortfall is redistributed to the others by weight. A source contributes full epochs first. Its last epoch
    selects documents ordered by a hash of ``seed`` and their ids, and truncates the final document at the word that
    reaches the target. Each row derives its contribution from this single cutoff per source, so texts are never sorted.

    Words are delimited by ASCII whitespace. Null and empty texts have no words and are never selected. Null is treated
    as a regular source, and sources without a positive weight contribute nothing. Rows with the same source, id and
    size are treated identically; if the cutoff falls on them, they split the remaining words evenly, rounded down.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: DataFrame,
        budget_share: float = 1.0,
        max_epochs: int = 3,
        seed: int = 0,
    ):
        if budget_share < 0 or max_epochs < 1:
            raise ConfigurationError(
                "a mixture needs a budget that isn't negative, and at least one epoch"
            )
        self._documents, self._seed = documents, seed
        self._sizes = materialize(
            documents.select(
                "doc_id", *named_columns(origin=_SOURCE_KEY, size=_WORD_COUNT)
            ),
            "sizes",
        )
        sources = materialize(
            _join_source_weights(self._sizes, weights, max_epochs), "sources"
        )
        budgets = _allocate_budgets(sources, budget_share)
        self._cuts = materialize(
            budgets.join(self._last_documents(budgets), "origin", "left"), "cuts"
        )
        release(sources)

    def plan(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, source ``target``, words ``taken`` and ``source``."""
        joined = join_as_struct(self._sizes, "origin", self._cuts, "origin", "cut")
        words_taken = named_columns(taken=self._taken("size", "cut"))
        return joined.select(
            "doc_id",
            "size",
            "cut.source_size",
            "cut.target",
            *words_taken,
            "origin.source",
        )

    def documents(self) -> DataFrame:
        """Return each document once per epoch that selects it, truncated if the cutoff falls inside it."""
        size_col, cutoff_col, words_col = (
            unique_column_name(self._documents, name)
            for name in ("size", "cut", "words")
        )
        joined = join_as_struct(
            self._documents.withColumn(size_col, F.expr(_WORD_COUNT)),
            _SOURCE_KEY,
            self._cuts,
            "origin",
            cutoff_col,
        )
        words_per_epoch = f"array_append(array_repeat({size_col}, int({cutoff_col}.epochs)), {self._in_last_epoch(size_col, cutoff_col)})"
        repeated = joined.withColumn(
            words_col, F.expr(f"explode(array_remove({words_per_epoch}, 0L))")
        )
        truncated_text = rf"array_join(slice(split(text, r'(?<=\S)(?=\s)'), 1, int({words_col})), '')"
        return replace_text(
            repeated,
            self._documents.columns,
            f"if({words_col} = {size_col}, text, {truncated_text})",
        )

    def _turn(self, size_col: str) -> str:
        return f"named_struct('key', xxhash64({self._seed}, doc_id), 'doc_id', doc_id, 'size', {size_col})"

    def _in_last_epoch(self, size_col: str, cutoff_col: str) -> str:
        sort_key = self._turn(size_col)
        return f"CASE WHEN {sort_key} < {cutoff_col}.turn THEN {size_col} WHEN {sort_key} = {cutoff_col}.turn THEN {cutoff_col}.last_words ELSE 0 END"

    def _taken(self, size_col: str, cutoff_col: str) -> str:
        return f"{cutoff_col}.epochs * {size_col} + {self._in_last_epoch(size_col, cutoff_col)}"

    def _last_documents(self, budgets: DataFrame) -> DataFrame:
        """Return the sort key (``turn``) and words to keep (``last_words``) for each source's cutoff document.

        Hash keys are uniformly distributed, so equal-width ranges are balanced without sampling for boundaries.
        A document's prefix sum is its running total within its range plus the totals of all preceding ranges.
        """
        key_counts = (
            self._sizes.filter("size > 0")
            .groupBy("origin", *named_columns(turn=self._turn("size")))
            .count()
        )
        range_columns = named_columns(
            part="floor((turn.key / pow(2, 64) + 0.5D) * ranges)",
            words="turn.size * count",
        )
        bucketed = materialize(key_counts, "turns").join(
            budgets.select("origin", "ranges", "rest"), "origin"
        )
        bucketed = bucketed.select("*", *range_columns)
        totals = bucketed.groupBy("origin", "part").agg(
            *named_columns(total="sum(words)")
        )
        offset = named_columns(
            offset="sum(total) OVER (PARTITION BY origin ORDER BY part) - total"
        )
        running_total = "sum(words) OVER (PARTITION BY task, origin, part ORDER BY turn ROWS UNBOUNDED PRECEDING)"
        num_partitions = _get_shuffle_partitions(budgets)
        return (
            bucketed.join(totals.select("origin", "part", *offset), ["origin", "part"])
            # Assign a source's ranges to consecutive partitions, which balances large sources better than hashing.
            .select(
                "*",
                *named_columns(
                    task=f"int(pmod(hash(origin) + part, {num_partitions}))"
                ),
            )
            .repartitionById(num_partitions, "task")
            .select("*", *named_columns(before=f"offset + {running_total} - words"))
            .filter("before < rest AND rest <= before + words")
            .select(
                "origin", "turn", *named_columns(last_words="(rest - before) div count")
            )
        )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _join_source_weights(
    sizes: DataFrame, weights: DataFrame, max_epochs: int
) -> DataFrame:
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy(*named_columns(origin=_SOURCE_KEY))
        .agg(*named_columns(weight="sum(weight)"))
    )
    totals = sizes.groupBy("origin").agg(
        *named_columns(source_size="sum(size)", documents="count(*)")
    )
    limits = named_columns(
        weight="double(nvl(weight, 0))",
        supply=f"if(weight > 0, {max_epochs} * source_size, 0)",
    )
    return totals.join(positive_weights, "origin", "left").select(
        *totals.columns, *limits
    )


def _allocate_budgets(sources: DataFrame, budget_share: float) -> DataFrame:
    """Compute each source's word ``target``, full ``epochs``, remaining words (``rest``) and number of sort ``ranges``.

    Uses water-filling: raise the words per unit of weight until no more sources are exhausted. This takes a few
    aggregation passes.
    """
    words_per_weight, num_exhausted = 0.0, None
    while True:
        is_exhausted = f"supply <= {literal(words_per_weight)} * weight"
        totals = sources.agg(
            *named_columns(
                words="nvl(sum(source_size), 0)", documents="nvl(sum(documents), 1)"
            ),
            *named_columns(
                exhausted=f"count_if({is_exhausted})",
                supplied=f"nvl(sum(supply) FILTER (WHERE {is_exhausted}), 0)",
            ),
            *named_columns(
                open_weight=f"sum(weight) FILTER (WHERE NOT {is_exhausted})"
            ),
        ).first()
        if totals.exhausted == num_exhausted or not totals.open_weight:
            break
        words_per_weight = max(
            words_per_weight,
            (budget_share * totals.words - totals.supplied) / totals.open_weight,
        )
        num_exhausted = totals.exhausted
    budget = "bigint(round(target))"
    epoch_size = "greatest(source_size, 1)"
    return sources.select(
        "origin",
        "source_size",
        *named_columns(
            target=f"least(double(supply), {literal(words_per_weight)} * weight)"
        ),
        *named_columns(
            ranges=f"ceil(documents / {totals.documents} * {_get_shuffle_partitions(sources)})"
        ),
    ).select(
        "*",
        *named_columns(
            epochs=f"{budget} div {epoch_size}", rest=f"{budget} % {epoch_size}"
        ),
    )
