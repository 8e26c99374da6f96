"""Columns of text spans: (kind, start, end) in characters, ends exclusive."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def span_array(found: list[list[tuple[str, int, int]]]) -> pa.Array:
    """Spans per text as an Arrow column of type SPANS."""
    return pa.array([[dict(zip(("kind", "start", "end"), x, strict=True)) for x in spans] for spans in found], pa.list_(SPAN))


def in_text_order(spans: Column | str, kinds: Sequence[str]) -> Column:
    """Spans sorted by start and then by the order of the kinds, as ``kind:start:end`` joined by commas."""
    order = F.array(*[F.lit(x) for x in kinds])
    keyed = F.array_sort(F.transform(spans, lambda x: F.struct(
        x["start"].alias("start"), F.array_position(order, x["kind"]).alias("rank"), x["end"].alias("end"), x["kind"].alias("kind"))))
    return F.array_join(F.transform(keyed, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def span_report(found: DataFrame, spans: str, base: Sequence[str], kinds: Sequence[str]) -> DataFrame:
    """Per document: the count of each base kind, a digest of the base spans, and all spans as text."""
    counts = [F.expr(f"cast(size(filter({spans}, x -> x.kind = '{kind}')) AS long)").alias(f"n_{kind}") for kind in base]
    plain = F.filter(spans, lambda x: x["kind"].isin(*base))
    return found.select("doc_id", *counts, F.sha2(in_text_order(plain, kinds), 256).alias("base_sha256"),
                        in_text_order(spans, kinds).alias("spans"))
