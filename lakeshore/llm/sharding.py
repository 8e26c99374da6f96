"""Shards for multidimensional file pruning, along a Hilbert curve.

Each metadata dimension is quantised into equally full steps.  Sorting by the
cell's place on the Hilbert curve keeps documents that are near in every
dimension together, so cutting the order into runs gives files with narrow
value ranges in all dimensions at once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.storage import Workspace
from lakeshore.session import read_table

BITS = 4           # steps per dimension: 2 ** BITS
ACCURACY = 10_000  # of the approximate quantiles that bound the steps
RUN_ROWS = 10_000  # documents of one cell that are numbered together


def document_dimensions() -> dict[str, Column]:
    """The dimensions that readers of documents filter on: language, source and length."""
    return {"lang": F.col("lang"), "source": F.col("source"), "n_chars": F.col("n_chars").cast("double")}


def hilbert_index(steps: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a cell given by its step in every dimension."""
    n = len(steps)
    turns = F.array(*[F.struct(F.lit(1 << level).cast("long").alias("bit"), F.lit(i).alias("axis"))
                      for level in range(bits - 1, 0, -1) for i in range(n)])

    def turn(x: Column, t: Column) -> Column:
        """Orient the smaller cubes inside one level: flip the first axis, or swap it with another."""
        lower, own = t["bit"] - 1, F.element_at(x, t["axis"] + 1)
        swap = F.element_at(x, 1).bitwiseXOR(own).bitwiseAND(lower)
        return F.transform(x, lambda v, axis: v.bitwiseXOR(
            F.when(own.bitwiseAND(t["bit"]) != 0, F.when(axis == 0, lower).otherwise(F.lit(0).cast("long")))
            .when((axis == 0) | (axis == t["axis"]), swap).otherwise(F.lit(0).cast("long"))))

    def interleave(x: Column) -> Column:
        """Gray-code the axes and join their bits, the highest level first."""
        axes = [x[0]]
        for i in range(1, n):
            axes.append(axes[-1].bitwiseXOR(x[i]))
        index = F.lit(0).cast("long")
        for level in range(bits - 1, -1, -1):
            odd = F.bit_count(F.shiftright(axes[-1], level + 1)).cast("long")
            for axis in axes:
                bit = F.shiftright(axis, level).bitwiseXOR(odd).bitwiseAND(F.lit(1).cast("long"))
                index = F.shiftleft(index, 1) + bit
        return index

    place = F.array(*[s.cast("long") for s in steps])
    return F.transform(F.array(F.aggregate(turns, place, turn) if bits > 1 else place), interleave)[0]


def text_bounds(docs: DataFrame, text: Column, steps: int, work: Workspace) -> list[str]:
    """The whole values that cut the rows, sorted by a text column, into equally full steps.

    Rows are counted per value, and the counts added up within ranges of
    values, so neither many rows of one value nor very many values gather in
    one task.
    """
    counts = docs.select(text.alias("value")).where("value IS NOT NULL").groupBy("value").agg(F.count("*").alias("n"))
    # Written, so that the ranges stay the same in what follows.
    ranges = work.keep(counts.repartitionByRange("value").select("value", "n", F.spark_partition_id().alias("range")))
    sums = ranges.groupBy("range").agg(F.sum("n").alias("sum"))
    before = sums.select("range", (F.sum("sum").over(Window.orderBy("range")) - F.col("sum")).alias("before"))
    total = sums.agg(F.sum("sum")).first()[0]
    if not total:
        return []
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("range").orderBy("value"))
    found = (ranges.join(F.broadcast(before), "range").withColumn("upto", upto)
             .select("value", F.expr(f"(upto - n) * {steps} div {total} + 1").alias("low"), F.expr(f"least(upto * {steps} div {total}, {steps - 1})").alias("high"))
             .where("low <= high").select("value", F.explode(F.sequence("low", "high")).alias("step")))
    return [r["value"] for r in found.orderBy("step").collect()]


def steps_below(value: Column, bounds: list) -> Column:
    """How many bounds lie below a value; none below a missing one."""
    if not bounds:
        return F.lit(0)
    return F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: F.coalesce(bound < value, F.lit(False))))


def curve_cells(docs: DataFrame, dimensions: Mapping[str, Column], work: Workspace, bits: int = BITS) -> Column:
    """The Hilbert index of each document's cell; a missing value counts as the smallest.

    Texts are compared as a whole, all other dimensions as numbers.
    """
    steps, bounds = 1 << bits, {}
    kinds = dict(docs.select(*[x.alias(name) for name, x in dimensions.items()]).dtypes)
    numbers = {name: x for name, x in dimensions.items() if kinds[name] != "string"}
    if numbers:
        shares = [i / steps for i in range(1, steps)]
        bounds = docs.agg(*[F.percentile_approx(x, shares, ACCURACY).alias(name) for name, x in numbers.items()]).first().asDict()
    bounds |= {name: text_bounds(docs, x, steps, work) for name, x in dimensions.items() if kinds[name] == "string"}
    return hilbert_index([steps_below(x, bounds[name] or []) for name, x in dimensions.items()], bits)


def shard_along_curve(docs: DataFrame, shards: int, dimensions: Mapping[str, Column] | None = None,
                      bits: int = BITS) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (from 0 within the shard) to every document.

    Shards are consecutive runs of the curve order whose sizes differ by one
    row at most.  Documents of one cell are ordered by a hash of their id and
    numbered in runs of bounded length, so a cell or value that very many
    documents share is split like any other.

    Missing values sort first.  Repeated rows get slots of their own.  With
    fewer documents than shards some shards stay empty.  Columns named shard
    or slot, or beginning with curve_, are replaced; all others pass through.
    """
    work = Workspace(docs.sparkSession, "sharding")
    docs = docs.drop("shard", "slot", *[c for c in docs.columns if c.startswith("curve_")])
    placed = docs.withColumns({
        "curve_cell": curve_cells(docs, dimensions or document_dimensions(), work, bits),
        "curve_place": F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(2**53)})
    cells = placed.groupBy("curve_cell").agg(F.count("*").alias("n"))
    cells = work.keep(cells.select(  # one row per cell of the grid at most
        "curve_cell", "n", F.ceil(F.col("n") / RUN_ROWS).alias("curve_runs"),
        (F.sum("n").over(Window.orderBy("curve_cell")) - F.col("n")).alias("curve_first")))
    rows = cells.agg(F.sum("n")).first()[0] or 1
    in_runs = (placed.join(F.broadcast(cells.drop("n")), "curve_cell")
               .withColumn("curve_run", F.floor(F.col("curve_place") * F.col("curve_runs"))))
    runs = in_runs.groupBy("curve_cell", "curve_run", "curve_first").agg(F.count("*").alias("n"))
    runs = work.keep(runs.select("curve_cell", "curve_run", (F.col("curve_first") - F.col("n") + F.sum("n").over(
        Window.partitionBy("curve_cell").orderBy("curve_run"))).alias("curve_before")))
    number = F.row_number().over(Window.partitionBy("curve_cell", "curve_run").orderBy("curve_place", "doc_id"))
    return (in_runs.join(runs, ["curve_cell", "curve_run"])
            .withColumn("curve_position", F.col("curve_before") + number - 1)
            .withColumn("shard", F.expr(f"cast(curve_position * {shards} div {rows} AS int)"))
            .withColumn("slot", F.expr(f"curve_position - (shard * {rows}L + {shards - 1}) div {shards}"))
            .select(*docs.columns, "shard", "slot"))


def in_shard_order(sharded: DataFrame) -> DataFrame:
    """Rows range-partitioned and sorted by shard and slot, ready to be written as prunable files."""
    return sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")


def run_curve_shards(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """The shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = Workspace(spark, "sizes").keep(read_table(spark, root, "documents").select(
        "doc_id", "lang", "source", "n_chars", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(F.encode(text, "utf-8")).alias("text_crc32")))
    return shard_along_curve(sized, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
