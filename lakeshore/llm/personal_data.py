"""Personal data in documents, found by format and by context.

Formats give the first entities: e-mail addresses, IP addresses, payment
cards and telephone numbers.  Labels such as ``member no:`` and words of
running text such as ``my member number is`` that mostly stand beside known
entities become patterns; other values in their place are identifiers whose
format nobody listed, and in turn vouch for further patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.contexts import MARK, Values, context_name, values_of
from lakeshore.llm.spans import SPANS, span_array, span_report
from lakeshore.llm.storage import Workspace
from lakeshore.llm.words import chunks
from lakeshore.session import read_table

KINDS = ("email", "ip", "card", "phone")
FOUND = "context"   # the kind of spans found through their label or the words around them
ROUNDS = 3          # of scoring labels by values and values by labels
SUPPORT = 5.0       # known values a label needs
CONFIDENCE = 0.8    # share of a label's distinct values that must be known
CONTEXT_SHARE = 1e-4  # of all values in contexts that one context needs
DIGITS = 3          # an identifier of unlisted format has at least so many

DIGIT = re.compile("[0-9]")
LOCAL = re.compile("[A-Za-z0-9._%+-]*")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SEPARATOR = re.compile(r"[:=#]\x20?[\"']?")
LABEL = re.compile(r"[^\W\d_]+(\x20[^\W\d_]+)?\x20?$")
LABEL_LENGTH = 40
VALUE = re.compile(r"[^\s\"',;]+")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(x) * 2 for x in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(x - 9 if x > 9 else x for x in doubled)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Address spans.  Each @ is looked at once, so long runs of letters cost linear time."""
    found, free = [], 0  # free: where the next address may begin
    for at in re.finditer("@", text):
        before = LOCAL.match(text[free:at.start()][::-1]).end()
        domain = DOMAIN.match(text, at.end())
        free = domain.end() if before and domain else max(free, at.end())
        if before and domain:
            found.append((at.start() - before, free))
    return found


def entities(text: str) -> list[tuple[str, int, int]]:
    """Spans of known formats: leftmost, not overlapping within a kind; invalid matches are passed over."""
    found = [("email", *x) for x in emails(text)] if "@" in text else []
    if DIGIT.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(x) <= 3 and int(x or 0) < 256 for x in (y.lstrip("0") for y in m[0].split(".")))]
        for kind, pattern, least, most in (("card", CARD, 12, 19), ("phone", PHONE, 9, 15)):
            for m in pattern.finditer(text):
                digits = "".join(DIGIT.findall(m[0]))
                if least <= len(digits) <= most and (kind == "phone" or passes_luhn(digits)):
                    found.append((kind, *m.span()))
    return found


def labelled_values(text: str, known: list[tuple[str, int, int]]) -> list[dict]:
    """Every ``label: value`` of a text, and whether the value is a known entity."""
    ends = {start: end for _, start, end in known}
    found = []
    for mark in SEPARATOR.finditer(text):
        label = LABEL.search(text[max(0, mark.start() - LABEL_LENGTH):mark.start()])
        start = mark.end()
        value = VALUE.match(text, start)
        if label and value:
            end = ends.get(start) or start + len(value[0].rstrip(".:)"))
            if end > start:
                found.append({"label": label[0].strip().lower(), "value": text[start:end].lower(),
                              "start": start, "end": end, "known": start in ends})
    return found


FIELDS = "array<struct<label:string,value:string,start:bigint,end:bigint,known:boolean>>"
FIELD = pa.struct([("label", pa.string()), ("value", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("known", pa.bool_())])


def read_values(texts: list[str]) -> tuple[list, list[list[dict]], Values]:
    """Known entities, labelled values and all values in running text of a chunk of texts."""
    found = [entities(x) for x in texts]
    fields = [labelled_values(x, y) for x, y in zip(texts, found, strict=True)]
    spans = [[*((x["start"], x["end"], False) for x in labelled), *((start, end, True) for _, start, end in known)]
             for labelled, known in zip(fields, found, strict=True)]
    return found, fields, values_of(pa.array(texts, pa.string()), spans)


def extract(texts: pa.Array) -> pa.Array:
    """Known entities of every text, and its values under labels and, where they may be identifiers, in contexts."""
    all_found, all_fields = [], []
    for _, part in chunks(texts):
        plain = part.to_pylist()
        found, fields, values = read_values(plain)
        for i in np.flatnonzero(values.known | (values.digits >= DIGITS)):
            row, start, end = int(values.text[i]), int(values.start[i]), int(values.end[i])
            fields[row] += [{"label": context_name(x), "value": plain[row][start:end].lower(), "start": start, "end": end,
                             "known": bool(values.known[i])} for x in values.contexts[i].tolist() if x]
        all_found += found
        all_fields += fields
    return pa.StructArray.from_arrays([span_array(all_found), pa.array(all_fields, pa.list_(FIELD))], ["entities", "fields"])


def ordinary_values(docs: DataFrame, contexts: np.ndarray, limits: np.ndarray) -> DataFrame:
    """The other words that stand in some contexts, as (label, value) rows.

    ``contexts`` are sorted.  A context in which one task alone meets more
    distinct words than its limit gets a null value instead: no further word
    can make it trusted.
    """
    shared = docs.sparkSession.sparkContext.broadcast((contexts, limits))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, most = shared.value
        words: dict[int, set[str]] = {}
        hopeful = np.ones(len(keys), dtype=bool)
        for batch in batches:
            for _, part in chunks(batch["text"]):
                plain = part.to_pylist()
                values = read_values(plain)[2]
                place = np.searchsorted(keys, values.contexts).clip(max=len(keys) - 1)
                ordinary = ~(values.known | (values.digits >= DIGITS))
                for i, shape in np.argwhere((keys[place] == values.contexts) & hopeful[place] & ordinary[:, None]):
                    at = int(place[i, shape])
                    if hopeful[at]:
                        found = words.setdefault(at, set())
                        found.add(plain[values.text[i]][values.start[i]:values.end[i]].lower())
                        if len(found) > most[at]:
                            hopeful[at] = False
                            del words[at]
        pairs = [(at, x) for at, found in words.items() for x in found] + [(at, None) for at in np.flatnonzero(~hopeful)]
        yield pa.record_batch({"label": pa.array([context_name(int(keys[at])) for at, _ in pairs], pa.string()),
                               "value": pa.array([x for _, x in pairs], pa.string())})

    return docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(read, "label string, value string")


def trusted_labels(fields: DataFrame, work: Workspace, rounds: int = ROUNDS, support: float = SUPPORT,
                   confidence: float = CONFIDENCE) -> DataFrame:
    """Labels whose values are mostly identifiers, from (label, value, known) rows, with their number of values.

    A context also needs a share of all values in contexts.  In a large
    corpus chance alone puts some known values into every frequent context,
    and the share bounds how many contexts can pass, at any size.

    Each round scores labels by the mean score of their distinct values, then
    values by the labels that hold them.  Known entities keep a score of 1.
    """
    pairs = work.keep(fields.groupBy("label", "value").agg(F.max("known").cast("double").alias("score")))
    first = pairs
    in_context = F.col("label").startswith(MARK)
    needed = F.when(in_context, max(support, CONTEXT_SHARE * pairs.where(in_context).count())).otherwise(support)
    for step in range(rounds):
        labels = pairs.groupBy("label").agg(F.sum("score").alias("support"), F.avg("score").alias("confidence"),
                                             F.count("*").alias("n_values"))
        labels = work.keep(labels.where((F.col("support") >= needed) & (F.col("confidence") >= confidence)))
        if step < rounds - 1:
            vouched = work.keep(  # so that the join below can split a value that stands under very many labels
                first.join(labels, "label").groupBy("value")
                .agg((1 - F.exp(F.sum(F.log(1.000001 - F.col("confidence"))))).alias("vouched")))
            pairs = first.join(vouched, "value", "left").select(
                "label", "value", F.greatest("score", F.coalesce("vouched", F.lit(0.0))).alias("score"))
    return labels.select("label", "n_values")


def trusted_patterns(docs: DataFrame, fields: DataFrame, work: Workspace, confidence: float = CONFIDENCE, **options) -> DataFrame:
    """Labels and contexts whose values are mostly identifiers.

    Contexts are scored twice: over values that may be identifiers, and those
    that pass over all words that stand in them anywhere.
    """
    hopeful = trusted_labels(fields, work, confidence=confidence, **options)
    # At most 1 / CONTEXT_SHARE contexts.
    found = sorted((int(x["label"][len(MARK):], 16), x["n_values"]) for x in hopeful.where(F.col("label").startswith(MARK)).collect())
    if not found:
        return hopeful
    contexts, values = (np.array(x, dtype=np.uint64) for x in zip(*found, strict=True))
    others = work.keep(ordinary_values(docs, contexts, values * (1 / confidence - 1) + 1e-6))
    seen = (fields.select("label", "value", "known").join(hopeful, "label", "left_semi")
            .union(others.where("value IS NOT NULL").withColumn("known", F.lit(False))))
    return trusted_labels(seen.join(others.where("value IS NULL"), "label", "left_anti"), work, confidence=confidence, **options)


def find_personal_data(docs: DataFrame, **options) -> DataFrame:
    """Spans of personal data per row: (doc_id, personal), kinds as in KINDS and then ``context``.

    A value under a trusted label or in a trusted context counts as an
    identifier when it holds three digits or more and is no known entity.  Positions count characters.  Null
    and empty texts have none; repeated rows are reported each.  Columns
    other than doc_id and text are ignored.  ``options``: see
    ``trusted_labels``.
    """
    work = Workspace(docs.sparkSession, "personal_data")
    read = F.arrow_udf(extract, f"struct<entities:{SPANS},fields:{FIELDS}>")
    found = work.keep(docs.select("doc_id", read(F.coalesce("text", F.lit(""))).alias("x"))
                      .select("doc_id", "x.*", F.monotonically_increasing_id().alias("row")))
    fields = found.select("row", F.explode("fields").alias("field")).select("row", "field.*")
    unseen = fields.where(~F.col("known") & (F.regexp_count("value", F.lit("[0-9]")) >= DIGITS))
    span = F.struct(F.lit(FOUND).alias("kind"), "start", "end")
    more = (unseen.join(trusted_patterns(docs, fields, work, **options), "label", "left_semi")
            .groupBy("row").agg(F.collect_set(span).alias("more")))
    return found.join(more, "row", "left").select(
        "doc_id", F.concat("entities", F.coalesce("more", F.array().cast(SPANS))).alias("personal"))


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of all documents by kind and position."""
    return span_report(find_personal_data(read_table(spark, root, "documents")), "personal", KINDS, (*KINDS, FOUND))
