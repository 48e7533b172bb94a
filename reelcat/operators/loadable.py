"""Tell raw rows that can be loaded from those that would cost their whole table.

The rules are those of the cleaners.  Here a broken rule sets aside its row only, and
rows that refer to a row set aside go with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcat.functions import coerce_integer, strict_integer
from reelcat.functions.nulls import NULL_TOKENS
from reelcat.operators.cleaning import absent_references, parent_keys
from reelcat.operators.integrity import STRICT_CHECKS
from reelcat.schema import TableSpec

# Required columns that cleaning fills, so that they are never null.
FILLED = {"primaryTitle", "originalTitle", "isAdult", "primaryName", "title"}
# How cleaning reads the other required columns that are not text.
READ_AS = {"numVotes": coerce_integer, "ordering": strict_integer}


def mark_problems(raw: DataFrame, spec: TableSpec, parents: dict[str, DataFrame], keep: Callable[[str, DataFrame], DataFrame],
                  null_tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """``raw`` with ``problems``: the sorted reasons why a row cannot be loaded, none for most.

    * ``bad_value``: a value that cleaning refuses; it does not count as null.
    * ``not_null``: a required column has no value after cleaning.
    * ``duplicate_key``: several rows have this key, as cleaning reads it.
    * ``orphan``: a reference names no loadable row of ``parents``, the loadable raw rows by table.

    Repeated keys and references without a parent are few.  They are looked for among keys and
    ids alone and stored by ``keep``, which returns them, so that no whole row is shuffled.
    """
    tokens = tuple(null_tokens)
    value = {c: F.when(~F.col(c).isin(list(tokens)), F.col(c)) for c in spec.columns}
    refused = {c: rule(value[c]) for c, rule in STRICT_CHECKS.get(spec.name, {}).items()}
    read = {c: READ_AS.get(c, lambda v: v)(value[c]) for c in {*spec.required, *spec.key}}
    missing = [read[c].isNull() & ~refused.get(c, F.lit(False)) for c in spec.required if c not in FILLED]
    any_of = lambda flags: reduce(Column.__or__, flags, F.lit(False))

    whole_key = ~any_of([read[k].isNull() for k in spec.key])
    key = F.when(whole_key, F.struct(*(read[k].alias(k) for k in spec.key)))
    keys = raw.select(key.alias("repeated")).where("repeated is not null")
    hashes = keep("repeated_hashes", keys.groupBy(F.xxhash64("repeated").alias("hash")).count().where("count > 1").select("hash"))
    repeated = keep("repeated_keys", keys.join(hashes, F.xxhash64("repeated") == F.col("hash"), "left_semi")
                    .groupBy("repeated").count().where("count > 1").select("repeated"))
    marked = raw.select(F.struct(*spec.columns).alias("row"), key.alias("key"), any_of(refused.values()).alias("bad"), any_of(missing).alias("null"),
                        *(value[r.column].alias(f"ref{i}") for i, r in enumerate(spec.references)))
    marked = marked.join(repeated, F.col("key") == F.col("repeated"), "left")
    orphan = F.lit(False)
    for i, reference in enumerate(spec.references):
        loadable = parent_keys(parents[reference.parent], reference.parent_column, tokens)
        absent = keep(f"absent_{reference.column}", absent_references(raw.select(value[reference.column].alias("ref")), "ref", loadable))
        marked = marked.join(absent.withColumnRenamed("_absent", f"absent{i}"), F.col(f"ref{i}") == F.col(f"absent{i}"), "left")
        orphan = orphan | F.col(f"absent{i}").isNotNull()
    reasons = {"bad_value": F.col("bad"), "duplicate_key": F.col("repeated").isNotNull(), "not_null": F.col("null"), "orphan": orphan}
    return marked.select("row.*", F.array_compact(F.array(*(F.when(flag, name) for name, flag in reasons.items()))).alias("problems"))
