"""Remove long byte strings that an earlier document, or an earlier place, already has.

The positions of all texts are sorted by the bytes that follow them, first by a
short rank, then by longer ones; positions whose rank is unique drop out on the
way.  Sorting every position would move many times the corpus, so the first rank
is taken at sampled positions only: the least hash among the short strings inside
a long one.  Equal long strings sample the same place, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from reelcat.llm.scratch import Scratch

LEAST = 100  # bytes of a repeated string
SHORT = 24  # bytes of the first rank
GROUP = 20_000  # segments of one short string up to which one task compares them together

SEGMENTS = "rank long, content long, doc_id long, mark long, start int, last int, covered boolean"
JUDGED = "rank long, doc_id long, mark long, start int, last int, covered boolean"
JUDGED_COLUMNS = ["rank", "doc_id", "mark", "start", "last", "covered"]
OPEN = "rank long, doc_id long, mark long, start int, bytes binary"
COVERED = "doc_id long, mark long, start int, last int"
WINDOWS = "rank long, window long, doc_id long, mark long, start int"
RESULT = "n_bytes long, n_removed long, n_spans long, kept binary"

FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                    0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)
BYTE_VALUES = np.random.default_rng(5).integers(1, 2 ** 63, 256, dtype=np.uint64)


def short_ranks(data: np.ndarray) -> np.ndarray:
    """Hash of the SHORT bytes from every position, from hashes of ever longer strings."""
    ranks, eight = BYTE_VALUES[data], None
    for factor, offset in zip(FACTORS, (1, 2, 4, 8, 8)):
        following = ranks if eight is None else eight[len(eight) - len(ranks):]
        ranks = ranks[:-offset] * factor + following[offset:]
        if offset == 4:
            eight = ranks
    ranks ^= ranks >> np.uint64(29)
    ranks *= FACTORS[5]
    return ranks ^ ranks >> np.uint64(32)


def least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def segments(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of long strings that sample the same position: its rank, first and last start of each run."""
    if len(text) < LEAST:
        return (np.zeros(0, np.int64),) * 3
    ranks = short_ranks(np.frombuffer(text, np.uint8))
    low = np.uint64(0xFFFFFFFF)
    # The position behind the upper half of its rank: the minimum also says where it is, leftmost first.
    sampled = least_in_window(ranks & ~low | np.arange(len(ranks), dtype=np.uint64), LEAST - SHORT + 1) & low
    starts = np.flatnonzero(np.append(True, sampled[1:] != sampled[:-1]))
    return ranks[sampled[starts]].view(np.int64), starts, np.append(starts[1:], len(sampled)) - 1


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _repeats_place(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by rank and content: the first ones of a content, and the ones that stand later than it."""
    rank, content = rows["rank"].to_numpy(), rows["content"].to_numpy()
    first = np.append(True, (rank[1:] != rank[:-1]) | (content[1:] != content[:-1]))[:len(rows)]
    leader = np.flatnonzero(first)[np.cumsum(first) - 1]
    later = np.zeros(len(rows), bool)  # and not at the same place of a repeated row
    for column in ("doc_id", "start"):
        values = rows[column].to_numpy()
        later |= values != values[leader]
    return np.flatnonzero(first), later


def _segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Segments of all texts; those that follow an equal one of the same batch are covered already."""
    for batch in batches:
        batch = batch.sort_values("doc_id", kind="stable")
        found, content = [], []
        for text in batch["text"]:
            data = text.encode("utf-8")
            found.append(segments(data))
            content += [_signed(xxh3_64_intdigest(data[a:b + LEAST])) for a, b in zip(*map(np.ndarray.tolist, found[-1][1:]))]
        counts = [len(rank) for rank, *_ in found]
        rank, start, last = map(np.concatenate, zip(*found)) if found else ([], [], [])
        rows = pd.DataFrame({"rank": rank, "content": np.array(content, np.int64),
                             "doc_id": np.repeat(batch["doc_id"].to_numpy(), counts),
                             "mark": np.repeat(batch["mark"].to_numpy(), counts), "start": start, "last": last})
        rows = rows.iloc[np.argsort(rows["rank"].to_numpy() ^ rows["content"].to_numpy(), kind="stable")]
        yield rows.assign(covered=_repeats_place(rows)[1])


def _judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare neighbours in sorted segments.

    A segment whose content stands before it is covered.  The first of its content
    stays open if another content shares its rank, and is settled if none does.
    """
    held = None  # the first segment of the last content so far
    for batch in batches:
        done = batch["covered"].to_numpy(bool)
        yield batch[done][JUDGED_COLUMNS]
        batch = batch[~done].assign(shared=False)
        if held is not None:
            batch = pd.concat([held, batch], ignore_index=True)
        if batch.empty:
            continue
        firsts, later = _repeats_place(batch)
        rank = batch["rank"].to_numpy()
        neighbour = rank[firsts][1:] == rank[firsts][:-1]
        shared = np.append(False, neighbour) | np.append(neighbour, False) | batch["shared"].to_numpy(bool)[firsts]
        held = batch.iloc[firsts[-1:]].assign(shared=shared[-1])
        use = later.copy()
        use[firsts[:-1][shared[:-1]]] = True
        yield batch[use].assign(covered=later[use])[JUDGED_COLUMNS]
    if held is not None and held["shared"].iloc[0]:
        yield held.assign(covered=False)[JUDGED_COLUMNS]


def _cut_open(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, mark, text, found in zip(batch["doc_id"], batch["mark"], batch["text"], batch["segments"]):
            data = text.encode("utf-8")
            rows += [(s["rank"], doc_id, mark, s["start"], data[s["start"]:s["last"] + LEAST]) for s in found]
        yield pd.DataFrame(rows, columns=["rank", "doc_id", "mark", "start", "bytes"])


def _windows(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All long strings of open segments: the number of the segment's row, start and hash of each."""
    counts = np.array([len(b) - LEAST + 1 for b in rows["bytes"]])
    row = np.repeat(np.arange(len(rows)), counts)
    start = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + rows["start"].to_numpy()[row]
    window = np.fromiter((xxh3_64_intdigest(b[i:i + LEAST]) for b, n in zip(rows["bytes"], counts.tolist()) for i in range(n)),
                         np.uint64, len(row))
    return row, start, window


def _list_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        row, start, window = _windows(batch)
        yield batch[["rank", "doc_id", "mark"]].iloc[row].assign(window=window.view(np.int64), start=start)[
            ["rank", "window", "doc_id", "mark", "start"]]


def _repeated_windows(rows: pd.DataFrame) -> pd.DataFrame:
    """Long strings of open segments that stand at an earlier place too, joined to runs."""
    row, start, window = _windows(rows)
    rank, doc_id = rows["rank"].to_numpy()[row], rows["doc_id"].to_numpy()[row]
    order = np.lexsort((start, doc_id, window, rank))
    row, start, window, rank, doc_id = (x[order] for x in (row, start, window, rank, doc_id))
    first = np.append(True, (rank[1:] != rank[:-1]) | (window[1:] != window[:-1]))[:len(row)]
    leader = np.flatnonzero(first)[np.cumsum(first) - 1]
    later = np.flatnonzero((doc_id != doc_id[leader]) | (start != start[leader]))
    later = later[np.lexsort((start[later], row[later]))]
    row, start = row[later], start[later]
    begins = np.append(True, (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1))[:len(row)]
    ends = np.append(begins[1:], True)[:len(row)]
    own = rows.iloc[row[begins]]
    return pd.DataFrame({"doc_id": own["doc_id"].to_numpy(), "mark": own["mark"].to_numpy(),
                         "start": start[begins], "last": start[ends]})


def _compare_open(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare open segments group by group; a group lies in one task, its rows next to each other."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        same = batch["rank"] == batch["rank"].iloc[-1]
        if not same.all() or held and held[-1]["rank"].iloc[-1] != batch["rank"].iloc[-1]:
            yield _repeated_windows(pd.concat([*held, batch[~same]], ignore_index=True))
            held = []
        held.append(batch[same])
    if held:
        yield _repeated_windows(pd.concat(held, ignore_index=True))


def _spread_windows(listed: DataFrame) -> DataFrame:
    """Long strings that stand at an earlier place too, each compared on its own.

    A short string that many different texts share has more segments than a task
    should hold, so its long strings are spread by their own hash.
    """
    place = F.struct("doc_id", "start")
    firsts = listed.groupBy("rank", "window").agg(F.min(place).alias("first"), F.max(place).alias("final")).where(
        "first < final").drop("final")
    return listed.join(firsts, ["rank", "window"]).where(place != F.col("first")).select(
        "doc_id", "mark", "start", F.col("start").alias("last"))


def _remove(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, own in zip(texts, spans):
        data = text.encode("utf-8")
        kept, at, removed, runs = [], 0, 0, 0
        for start, last in sorted((s["start"], s["last"]) for s in (own if own is not None else ())):
            end = last + LEAST
            if start > at or not runs:
                kept.append(data[at:start])
                runs += 1
                removed += end - start
            else:
                removed += max(0, end - at)
            at = max(at, end)
        kept.append(data[at:])
        rows.append((len(data), removed, runs, b"".join(kept)))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def _remove_batches(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, spans in batches:
        yield _remove(texts, spans)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Texts without the bytes of strings of ``LEAST`` bytes that also start earlier.

    Earlier is a smaller ``doc_id`` or, in the same document, an earlier start;
    strings are judged on the input.  Returns ``doc_id``, ``n_bytes`` of the UTF-8
    text, ``n_removed``, ``n_spans`` (runs removed) and ``kept`` (remaining bytes).
    A null text counts as empty.  A null ``doc_id`` counts as the largest.  Rows
    with the same ``doc_id`` don't count as earlier to each other.  Other columns
    are not read.
    """
    scratch = Scratch(docs.sparkSession, "repeated-text")
    plain = docs.select(F.col("doc_id").alias("_given"), F.coalesce("doc_id", F.lit(2 ** 63 - 1)).alias("doc_id"),
                        F.coalesce("text", F.lit("")).alias("text"))
    # The digest tells rows apart that share a doc_id; there are none as a rule.
    unique = plain.groupBy("doc_id").count().where("count > 1").isEmpty()
    plain = plain.withColumn("mark", F.lit(0).cast("long") if unique else F.xxhash64("text"))
    found = plain.where(F.octet_length("text") >= LEAST).select("doc_id", "mark", "text").mapInPandas(_segments, SEGMENTS)
    # Covered segments need no neighbours, so a very common string is spread by document.
    ordered = found.repartition("rank", F.when(F.col("covered"), F.col("doc_id"))).sortWithinPartitions("rank", "content", "doc_id", "start")
    judged = scratch.save(ordered.mapInPandas(_judge, JUDGED), "judged")

    unsettled = judged.where("not covered")
    texts = plain.select("doc_id", "mark", "text")
    texts = texts if unique else texts.dropDuplicates(["doc_id", "mark"])

    def cut(segments: DataFrame) -> DataFrame:
        of_document = segments.groupBy("doc_id", "mark").agg(F.collect_list(F.struct("rank", "start", "last")).alias("segments"))
        return texts.join(of_document.hint("shuffle_hash"), ["doc_id", "mark"]).mapInPandas(_cut_open, OPEN)

    crowded = scratch.save(unsettled.groupBy("rank").count().where(F.col("count") > GROUP).select("rank"), "crowded")
    none_crowded = crowded.isEmpty()
    few = unsettled if none_crowded else unsettled.join(crowded, "rank", "left_anti")
    windows = cut(few).repartition("rank").sortWithinPartitions("rank").mapInPandas(_compare_open, COVERED)
    covered = scratch.save(windows, "windows").unionByName(judged.where("covered").select("doc_id", "mark", "start", "last"))
    if not none_crowded:
        listed = cut(unsettled.join(crowded, "rank", "left_semi")).mapInPandas(_list_windows, WINDOWS)
        covered = covered.unionByName(_spread_windows(scratch.save(listed, "listed")))

    spans = covered.groupBy(F.col("doc_id").alias("_doc"), F.col("mark").alias("_mark")).agg(
        F.collect_list(F.struct("start", "last")).alias("spans"))
    remove = F.pandas_udf(_remove_batches, RESULT)
    return plain.join(spans.hint("shuffle_hash"), (F.col("doc_id") == F.col("_doc")) & (F.col("mark") == F.col("_mark")), "left").select(
        F.col("_given").alias("doc_id"), remove("text", "spans").alias("_r")).select("doc_id", "_r.*")


def summarise_repeats(docs: DataFrame) -> DataFrame:
    """What ``remove_repeats`` takes from every document, with a digest of the bytes it keeps."""
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
