"""Mixing sources to target weights by temperature.

Source shares of all tokens are raised to an exponent below one and
normalised, which flattens the mixture.  The exponent is found by repeated
bisection.  Each source then fills its token budget with whole permutations
of its documents, one block after the other, the last one cut to the budget.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.storage import Workspace
from lakeshore.session import read_table

STEPS = 16          # exponents tried in one pass over the source totals
PASSES = 5          # each narrows the bracket by STEPS
RUN_ROWS = 10_000   # documents of a source whose token totals are added up together


def word_count(text: Column) -> Column:
    """White-space separated words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def shuffle_place(block: Column | str, seed: int) -> Column:
    """Where a document stands in a block's permutation, as a number from 0 to 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), block, "doc_id"), 11) / float(2**53)


def source_weights(totals: DataFrame, entropy: float | None = None, repeats: float = 2.0,
                   budget: int | None = None) -> DataFrame:
    """Weight and number of repetitions of every source, from (source, tokens) rows.

    ``entropy`` is the wanted entropy of the weights as a share of the
    largest possible one; None flattens as far as ``repeats`` allows.  No
    source is used more than ``repeats`` times over: where both cannot hold,
    the repetition limit does.  Without a ``budget`` of tokens the mixture is
    as small as it can be while using every document at least once.

    Each pass evaluates a row of exponents in one aggregate over the sources
    and keeps the interval where the limits turn, so the sources themselves
    never reach the driver.
    """
    base = totals.where("tokens > 0")
    all_tokens, sources, most, least = base.agg(F.sum("tokens"), F.count("*"), F.max("tokens"), F.min("tokens")).first()
    if not all_tokens:
        return totals.withColumns({"weight": F.lit(0.0), "epochs": F.lit(1.0)})
    if budget and budget > repeats * all_tokens:
        raise ValueError(f"{budget} tokens need more than {repeats} repetitions of {all_tokens}")
    share = F.col("tokens") / F.lit(float(all_tokens))

    def whole(exponent: float, norm: float) -> float:
        """Tokens of the mixture: the largest source is used once unless a budget says otherwise."""
        return budget or all_tokens * norm * (most / all_tokens) ** (1 - exponent)

    def too_flat(exponent: float, norm: float, logs: float) -> bool:
        """Whether a larger exponent is needed, or still reaches the wanted entropy."""
        used = whole(exponent, norm) / all_tokens * (least / all_tokens) ** (exponent - 1) / norm
        reached = entropy is not None and math.log(norm) - exponent * logs / norm >= entropy * math.log(sources)
        return used > repeats * (1 + 1e-12) or reached

    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * i / STEPS for i in range(STEPS + 1)]
        sums = base.agg(*[F.sum(F.pow(share, F.lit(a))) for a in tried],
                        *[F.sum(F.pow(share, F.lit(a)) * F.ln(share)) for a in tried]).first()
        fit = next((i for i, a in enumerate(tried) if not too_flat(a, sums[i], sums[STEPS + 1 + i])), STEPS)
        low, high = tried[max(fit - 1, 0)], tried[fit]
        norm = sums[fit]
    raised = F.when(F.col("tokens") > 0, F.pow(share, F.lit(high))).otherwise(0.0)
    return totals.withColumn("weight", raised / norm).withColumn(
        "epochs", F.when(F.col("tokens") > 0, whole(high, norm) * F.col("weight") / F.col("tokens")).otherwise(1.0))


def _with_cuts(sized: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Add where the last, partial block of each source ends within its permutation.

    Token totals are first added up over runs of the permutation; only the
    run in which the budget ends is then read document by document.
    """
    placed = (sized.join(plan, sized["source"].eqNullSafe(plan["source"])).drop(sized["source"])
              .withColumn("place", shuffle_place("full", seed))
              .withColumn("run", F.floor(F.col("place") * F.ceil(F.col("docs") / RUN_ROWS))))
    by_source = Window.partitionBy("source")
    runs = placed.groupBy("source", "run", "rest").agg(F.sum("size").alias("in_run"))
    ends = (runs.withColumn("before", F.sum("in_run").over(by_source.orderBy("run")) - F.col("in_run"))
            .where("before <= rest AND rest < before + in_run").select(F.col("source").alias("key"), F.col("run").alias("last"), "before"))
    near = placed.join(ends, placed["source"].eqNullSafe(ends["key"]) & (placed["run"] == ends["last"]))
    cuts = (near.withColumn("upto", F.col("before") + F.sum("size").over(by_source.orderBy("place")))
            .where("upto > rest").groupBy("key").agg(F.min("place").alias("cut")))
    return plan.join(cuts, plan["source"].eqNullSafe(cuts["key"]), "left").drop("key")


def mix_sources(docs: DataFrame, tokens: Column | None = None, entropy: float | None = None, repeats: float = 2.0,
                budget: int | None = None, seed: int = 0) -> DataFrame:
    """Documents as often as the mixture uses them, with ``mix_block``, ``mix_order`` and ``mix_weight``.

    ``mix_block`` numbers a source's permutations from 0; sorting by
    ``mix_order`` (from 0 to about 1) interleaves the sources at their weights in every
    part of the mixture.  ``tokens`` measures a document (default: its
    white-space separated words).  See ``source_weights`` for the limits.

    A null source is a source of its own.  Documents without tokens come
    along with every block of their source; a source without any is used
    once.  Equal rows are used equally often.  An empty table gives an empty
    mixture.  Columns of these three names are replaced.
    """
    work = Workspace(docs.sparkSession, "mixing")
    measure = word_count(F.col("text")) if tokens is None else tokens
    sized = work.keep(docs.select("source", "doc_id", measure.alias("size")))
    totals = work.keep(sized.groupBy("source").agg(F.sum("size").alias("tokens"), F.count("*").alias("docs")))
    plan = (source_weights(totals, entropy, repeats, budget)
            .withColumn("full", F.floor(F.col("epochs") + 1e-9))
            .withColumn("rest", F.greatest(F.lit(0.0), F.col("epochs") - F.col("full")) * F.col("tokens")))
    # Written, so that the join below knows its true size.
    plan = work.keep(_with_cuts(sized, work.keep(plan), seed)).select(F.col("source").alias("mix_source"), F.struct(
        "weight", "epochs", "full", "cut").alias("mix_plan"))
    docs = docs.drop("mix_block", "mix_order", "mix_weight")
    last = F.when(shuffle_place("mix_plan.full", seed) < F.col("mix_plan.cut"), 1).otherwise(0)
    used = (docs.join(plan, docs["source"].eqNullSafe(plan["mix_source"]))
            .withColumn("mix_used", F.col("mix_plan.full") + last).where("mix_used > 0")
            .withColumn("mix_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("mix_used") - 1))))
    return used.withColumns({
        "mix_order": (F.col("mix_block") + shuffle_place("mix_block", seed)) / F.col("mix_plan.epochs"),
        "mix_weight": F.col("mix_plan.weight"),
    }).drop("mix_source", "mix_plan", "mix_used")


def run_source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed by source, as flat as at most two repetitions allow."""
    return mix_sources(read_table(spark, root, "documents")).select("doc_id", "source", "mix_weight", "mix_block", "mix_order")
