"""Temperature-based source mixing: weight each source by a power of its token share, then sample it by block."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from nearstock.llm.frames import word_count
from nearstock.operators.joins import join_dimension
from nearstock.session import written

# Running sums over shuffled blocks use 2^10 parallel ranges, so no task holds all the blocks of a large source.
RANGE_BITS = 10
TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixTarget:
    """Constraints on the mixture. If ``evenness`` and ``max_epochs`` conflict, ``max_epochs`` takes precedence.

    ``evenness`` is the minimum entropy of the weights, as a fraction of the entropy of uniform weights; if None,
    the mixture is as uniform as ``max_epochs`` allows. ``max_epochs`` limits how often a source is repeated.
    ``budget_tokens`` is the size of the mixture and defaults to the size of the corpus.
    """

    evenness: float | None = 0.95
    max_epochs: float = 4.0
    budget_tokens: int | None = None
    block_tokens: int = 16_384
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 <= (self.evenness or 0) <= 1
            or min(self.max_epochs, self.block_tokens) <= 0
        ):
            raise ValueError(f"Not a usable target: {self}")

    def budget(self, corpus_tokens: int) -> int:
        return corpus_tokens if self.budget_tokens is None else self.budget_tokens


def _bisect(predicate: Callable[[float], bool], safe: float, wished: float) -> float:
    """Return the value closest to ``wished`` that satisfies a monotone predicate known to hold at ``safe``."""
    if predicate(wished):
        return wished
    while abs(wished - safe) > TOLERANCE:
        midpoint = (safe + wished) / 2
        safe, wished = (midpoint, wished) if predicate(midpoint) else (safe, midpoint)
    return safe


def solve_exponent(sources_by_size: Mapping[int, int], target: MixTarget) -> float:
    """Return the exponent, from 0 (uniform) to 1 (proportional), given the number of sources per token count."""
    if not sources_by_size:
        return 1.0
    tokens = sum(size * count for size, count in sources_by_size.items())
    budget = target.budget(tokens)
    min_size = min(sources_by_size)
    if budget > target.max_epochs * tokens:
        raise ValueError(
            f"{tokens} tokens cannot fill a budget of {budget} in {target.max_epochs} epochs"
        )

    def total_weight(exponent: float) -> float:
        return math.fsum(
            count * size**exponent for size, count in sources_by_size.items()
        )

    def meets_entropy_target(exponent: float) -> bool:
        log_sum = math.fsum(
            count * size**exponent * math.log(size)
            for size, count in sources_by_size.items()
        )
        entropy = math.log(total_weight(exponent)) - exponent * log_sum / total_weight(
            exponent
        )
        return (
            entropy
            >= target.evenness * math.log(sum(sources_by_size.values())) - TOLERANCE
        )

    def within_epoch_limit(exponent: float) -> bool:
        return (
            budget * min_size ** (exponent - 1) / total_weight(exponent)
            <= target.max_epochs + TOLERANCE
        )

    entropy_exponent = (
        0.0
        if target.evenness is None
        else _bisect(meets_entropy_target, safe=0.0, wished=1.0)
    )
    return _bisect(within_epoch_limit, safe=1.0, wished=entropy_exponent)


def mix_sources(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """Return one row per sample: the document's columns, its source's ``weight``, ``epoch`` and ``position``.

    ``docs`` requires ``doc_id`` and ``source``; ``tokens`` is a row's size, by default the word count of ``text``.
    Each source's documents are hashed into blocks, which are reshuffled every epoch. The last epoch stops
    at the first document that would exceed the source's budget, so no text is truncated.
    ``position`` is the fraction of that budget used before the sample; sorting by it interleaves the sources.

    Sampling depends only on the rows and the seed. A null source is treated like any other. Rows without tokens
    are never sampled, and duplicate rows count separately. Input columns with the same names as the three added
    ones are overwritten. Raises ``ValueError`` if the corpus cannot fill the budget within ``max_epochs``.
    """
    token_count = (word_count() if tokens is None else tokens).cast("bigint")
    # The explode keeps Spark from evaluating the word count twice, once for the filter and once for the projection.
    rows = docs.select(
        struct("*").alias("row"),
        struct("source").alias("origin"),
        explode(array(token_count)).alias("tokens"),
    )
    # Hash the text too, if present, so rows with a null or duplicate id spread across blocks in a stable order.
    hash_cols = [f"row.{name}" for name in ("doc_id", "text") if name in docs.columns]
    rows = rows.filter(col("tokens") > 0).withColumn(
        "lot", xxhash64(lit(target.seed), *hash_cols, "tokens")
    )
    doc_sizes = written(rows.drop("row"), "document-sizes")
    budgets = written(_compute_source_budgets(doc_sizes, target), "source-budgets")

    def assign_blocks(df: DataFrame) -> DataFrame:
        return join_dimension(df, budgets, "origin", "inner").withColumn(
            "block", pmod("lot", col("blocks"))
        )

    block_epochs = _expand_block_epochs(assign_blocks(doc_sizes), target.seed)
    sampled = (
        assign_blocks(rows)
        .join(block_epochs.hint("merge"), ["origin", "block"])
        .withColumn(
            "before", _exclusive_running_sum("tokens", ["origin", "block"], ["lot"])
        )
        .select("*", inline("visits"))
        .withColumn("spent", col("start") + col("before"))
        .filter(col("spent") + col("tokens") <= col("budget"))
    )
    row = col("row").withField("weight", col("weight")).withField("epoch", col("epoch"))
    return sampled.select(
        row.withField("position", col("spent") / col("budget")).alias("row")
    ).select("row.*")


def _compute_source_budgets(doc_sizes: DataFrame, target: MixTarget) -> DataFrame:
    source_totals = doc_sizes.groupBy("origin").agg(F.sum("tokens").alias("total"))
    total = col("total")
    # Safe to collect: T tokens yield fewer than sqrt(2T) distinct totals, regardless of the number of sources.
    size_counts = dict(source_totals.groupBy("total").count().collect())
    exponent = solve_exponent(size_counts, target)
    weight = F.pow(total, exponent) / math.fsum(
        count * size**exponent for size, count in size_counts.items()
    )
    budget = F.round(
        weight * target.budget(sum(size * count for size, count in size_counts.items()))
    )
    return source_totals.withColumns(
        {
            "weight": weight,
            "budget": least(budget, total * float(target.max_epochs)).cast("bigint"),
            "blocks": ceil(total / target.block_tokens),
        }
    )


def _exclusive_running_sum(
    value_col: str, keys: list[str], order_by: list[str]
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - col(value_col)


def _expand_block_epochs(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """For each block, list the epochs in which it starts within its source's budget, with its token offset in each."""
    blocks = doc_sizes.filter(col("budget") > 0).groupBy(
        "origin", "block", "total", "budget"
    )
    last_epoch = ceil(col("budget") / col("total")).cast("int") - 1
    permuted = (
        blocks.agg(F.sum("tokens").alias("tokens"))
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("turn", xxhash64(lit(seed), "origin", "epoch", "block"))
        .withColumn("range", shiftright("turn", 64 - RANGE_BITS))
    )
    range_keys = ["origin", "epoch", "range"]
    ranges = permuted.groupBy(*range_keys).agg(F.sum("tokens").alias("tokens"))
    ranges = ranges.select(
        *range_keys,
        _exclusive_running_sum("tokens", ["origin", "epoch"], ["range"]).alias(
            "range_start"
        ),
    )
    start = (
        col("epoch") * col("total")
        + col("range_start")
        + _exclusive_running_sum("tokens", range_keys, ["turn", "block"])
    )
    return (
        permuted.join(ranges.hint("merge"), range_keys)
        .withColumn("start", start)
        .filter(col("start") < col("budget"))
        .groupBy("origin", "block")
        .agg(collect_list(struct("epoch", "start")).alias("visits"))
    )
