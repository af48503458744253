"""Mixing sources by weights that change during training, with built-in functions only.

A schedule gives a source's weight at evenly spaced moments from the start of training (time 0)
to its end (time 1), and is linear in between. Its integral sets the source's share of the budget.
Each source is a shuffled stream of whole documents that starts over when it runs out. A document
is due at the time when the source's cumulative demand for words reaches its middle, and sorting
all draws by that time gives the training order.

A size is a number of words. Documents without words are never drawn, nor are those of a source
without a schedule. Null is a source like any other. Rows that repeat id and text are one document.
The result depends on the rows and the seed alone, not on how they are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.documents import WORD_PATTERN, distinct_documents
from orderlake.llm.ranges import with_offset
from orderlake.operators.joins import lookup_join
from orderlake.sources.scratch import materialize


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. Its frames share `doc_key`.

    `sizes` has a row per document: `doc_id`, `source`, `size`, `source_size` and the source's
    `target`. `draws` has a row per use of a document: `doc_id`, `source`, `size`, `epoch`, `time`
    and `position`, which is the number of words trained on before it.
    """

    documents: DataFrame
    sizes: DataFrame
    draws: DataFrame

    def in_training_order(self) -> DataFrame:
        """The original rows, once per draw, range-sorted by position."""
        drawn = self.documents.join(self.draws.select("doc_key", "position"), "doc_key")
        return drawn.select("position", "row").orderBy("position").select("row.*")


def build_ramp_schedules(
    docs: DataFrame, mean_weights: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Schedules that all start at the lowest weight and rise steadily, to the given averages.

    The sources take the `mean_weights` in turn, by code point and with null last.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    mean = F.lit([float(weight) for weight in mean_weights])[turn % len(mean_weights)]
    start = F.lit(float(min(mean_weights)))
    return (
        docs.select("source")
        .distinct()
        .withColumn("weights", F.array(start, 2 * mean - start))
    )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Mix `docs` by the `schedules`, which hold one row of `source` and `weights` per source.

    The sources share `budget_share` times all words. No target exceeds `max_epochs` times its
    source, and the excess goes to the others by weight. The words drawn from a source are within
    half a document of its target.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "the budget cannot be negative, and at least one epoch must be allowed"
        )
    documents = distinct_documents(docs)
    sized = materialize(
        documents.select(
            "doc_key",
            "doc_id",
            _source_key(F.col("row.source")),
            F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("size"),
        )
    )
    sources = materialize(
        _compute_source_targets(sized, schedules, budget_share, max_epochs)
    )
    sizes = lookup_join(sized, sources, "source_key", spread="doc_key")
    sizes = sizes.withColumn("source", F.col("source_key.source"))

    shuffled = ["source_key", F.xxhash64("doc_key", F.lit(seed)), "doc_key"]
    streams = with_offset(sizes.filter("size > 0"), shuffled, F.col("size"), "offset")
    due = materialize(
        streams.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
        )
        .withColumn(
            "middle", F.expr("epoch * source_size + offset - source_offset + size / 2")
        )
        .filter("middle < target")
        .withColumn("demand", F.expr("middle / target * weight"))
        .transform(_with_schedule_time)
        .select("doc_key", "doc_id", "source", "size", "epoch", "time")
    )
    return MixPlan(
        documents,
        sizes.select("doc_key", "doc_id", "source", "size", "source_size", "target"),
        with_offset(due, ["time", "doc_key", "epoch"], F.col("size"), "position"),
    )


def _source_key(source: Column) -> Column:
    """A source as a join key under which null equals null."""
    return F.struct(source.cast("string").alias("source")).alias("source_key")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Each schedule with `integrals` up to each of its moments, and the last as `weight`."""
    given = F.first(F.col("weights").cast("array<double>"))
    is_valid = (
        (F.count("*") == 1)
        & (F.size(given) >= 2)
        & F.forall(given, lambda weight: (weight >= 0) & (weight < float("inf")))
    )
    refusal = F.raise_error(
        "a source needs one schedule of two or more weights, none negative"
    )
    weights = F.col("weights")
    spans = F.size("weights") - 1

    def add_span(integrals: Column, span: Column) -> Column:
        area = (weights[span] + weights[span + 1]) / 2 / spans
        return F.array_append(integrals, integrals[span] + area)

    from_zero = F.array(F.lit(0)).cast("array<double>")
    return (
        schedules.groupBy(_source_key(F.col("source")))
        .agg(F.when(is_valid, given).otherwise(refusal).alias("weights"))
        .withColumn(
            "integrals",
            F.aggregate(F.sequence(F.lit(0), spans - 1), from_zero, add_span),
        )
        .withColumn("weight", F.element_at("integrals", -1))
    )


def _compute_source_targets(
    sized: DataFrame, schedules: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Per source, its schedule, its `target`, and the words in it and in the sources before it.

    Sources fill up in the order of their limit per weight. Supposing that all before a source are
    full gives a level of words per weight for the rest, and the highest such level is the true
    one. The windows hold one row per source.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy("source_key").rowsBetween(Window.unboundedPreceding, 0)
    filling = Window.orderBy(F.desc(F.try_divide("limit", "weight")), "source_key")
    not_full = filling.rowsBetween(Window.unboundedPreceding, 0)
    budget = budget_share * F.sum("source_size").over(everything)
    in_full_sources = F.sum("limit").over(everything) - F.sum("limit").over(not_full)
    level = F.try_divide(budget - in_full_sources, F.sum("weight").over(not_full))
    return (
        sized.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(_integrate_schedules(schedules), "source_key", "left")
        .fillna({"weight": 0.0})
        .withColumn("limit", F.expr("if(weight > 0, source_size, 0)") * max_epochs)
        .withColumn("level", level)
        .withColumn(
            "target",
            F.least("limit", F.col("weight") * F.max("level").over(everything)),
        )
        .withColumn(
            "source_offset", F.sum("source_size").over(by_name) - F.col("source_size")
        )
        .drop("limit", "level")
    )


def _with_schedule_time(draws: DataFrame) -> DataFrame:
    """Add the `time` at which the integral of the source's schedule reaches `demand`.

    Within a span the integral is a quadratic. Its root is taken in the form that also holds when
    the weight does not change.
    """
    spans = F.size("weights") - 1
    passed = F.size(F.filter("integrals", lambda integral: integral < F.col("demand")))
    span = F.least(passed, spans) - 1
    first = F.col("weights")[span]
    last = F.col("weights")[span + 1]
    area = (F.col("demand") - F.col("integrals")[span]) * spans
    reached = F.sqrt(F.greatest(first * first + 2 * (last - first) * area, F.lit(0.0)))
    return draws.withColumn("time", (span + 2 * area / (first + reached)) / spans)
