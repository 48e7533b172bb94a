"""Write pages as WARC archives and read archives back, split over many tasks.

Archives are read in pieces at every occurrence of the version line that starts a
record.  A payload may hold that line too, so a piece is only a candidate: it
names the offset where its record would end and the next one start.  Records are
the candidates that this chain reaches from the start of the file.  Each block of
a file follows the chain inside itself; pointer jumping over the blocks' exits
then finds where the chain enters every block, in as many rounds as the logarithm
of the number of blocks in a file.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcat.llm.scratch import Scratch

VERSION = "WARC/1.0\r\n"
RECORD_END = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
ID = "urn:page:"
HEX_GROUPS = (1, 11, 21, 31)  # a SHA-1 digest in four parts of 40 bits, eight characters each
PIECE = "file string, block long, at long, size long, text binary"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a payload in base 32, upper case."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), at, 10), 16, 32), 8, "0") for at in HEX_GROUPS]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write one record for every row of ``pages`` (``page_id``, ``url``, ``html``) to files in the folder ``path``.

    Of the rows with the same payload of at least ``least_bytes`` bytes, that with the
    smallest ``page_id`` is stored as a response; the others become revisits that refer
    to it and carry no payload.  Rows that repeat the smallest id are responses as well,
    and so are all rows of a payload without any id.  A null ``html`` counts as empty, a
    null ``url`` is left out, and line ends in a ``url`` are escaped.
    """
    scratch = Scratch(pages.sparkSession, "archive")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("size"), payload_digest(html.cast("binary")).alias("digest"))
    # Only payloads that occur more than once; small enough to broadcast or not, as Spark measures.
    shared = scratch.save(rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"), "shared")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    name = lambda page_id: F.concat(F.lit(f"<{ID}"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    body = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", name(F.col("page_id"))),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Refers-To", F.when(revisit, name(F.col("first")))),
        ("WARC-Profile", F.when(revisit, SAME_PAYLOAD)),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(body)),
    ]
    lines = [F.coalesce(F.concat(F.lit(f"{field}: "), value, F.lit("\r\n")), F.lit("")) for field, value in fields]
    record = F.concat(F.lit(VERSION), *lines, F.lit("\r\n"), body)
    rows.join(shared, "digest", "left").select(record.alias("value")).write.option("lineSep", RECORD_END).text(path)


def _header(text: Column) -> Column:
    return F.substring_index(text, RECORD_END, 1)


def _field(header: Column, field: str) -> Column:
    """A field of a header, or null."""
    return F.nullif(F.regexp_extract(header, rf"(?i)(?:^|\r\n){field}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to every piece its place within its block; the pieces of a block follow each other."""
    block, upto = None, 0
    for batch in batches:
        sizes = [len(VERSION) + (n or 0) for n in pc.binary_length(batch["text"]).to_pylist()]
        places = []
        for key, size in zip(zip(batch["file"].to_pylist(), batch["block"].to_pylist()), sizes):
            if key != block:
                block, upto = key, 0
            places.append(upto)
            upto += size
        yield pa.RecordBatch.from_arrays([batch["file"], batch["block"], pa.array(places, pa.int64()), pa.array(sizes, pa.int64()),
                                          batch["text"]], ["file", "block", "at", "size", "text"])


def _find_exits(block: pd.DataFrame) -> pd.DataFrame:
    """Where the chain from each candidate leaves the block; the last candidates are settled first."""
    leaves: dict[int, int] = {}
    for place, after in sorted(zip(block["place"].tolist(), block["next"].tolist()), reverse=True):
        leaves[place] = leaves.get(after, after)
    return pd.DataFrame({"file": block["file"].iloc[0], "place": list(leaves), "exit": list(leaves.values())})


def _find_records(block: pd.DataFrame) -> pd.DataFrame:
    """Which record each piece of a block belongs to; null before the place where the chain enters the block."""
    block = block.sort_values("place")
    after = dict(zip(block["place"].tolist(), block["next"].tolist()))
    record, belongs, expected = None, [], block["entry"].iloc[0]
    for place in block["place"].tolist():
        if place == expected:
            record, expected = place, after[place]
        belongs.append(record)
    return block[["file", "block", "at", "place", "next"]].assign(record=pd.array(belongs, "Int64"))


def _enter_blocks(scratch: Scratch, exits: DataFrame) -> DataFrame:
    """Places where the chains from the starts of the files enter their blocks.

    Every round doubles the number of blocks that a jump crosses, and applies the
    jumps to all places reached so far.
    """
    entries = exits.where("place = 0").select("file", "place").distinct()
    jumps = scratch.save(exits.join(exits.select("file", F.col("place").alias("exit")), ["file", "exit"], "left_semi"), "jumps0")
    for step in range(1, 64):
        if jumps.isEmpty():
            break
        more = entries.join(jumps, ["file", "place"]).select("file", F.col("exit").alias("place"))
        entries = scratch.save(entries.union(more).distinct(), f"entries{step}")
        jumps = scratch.save(jumps.join(jumps.select("file", F.col("place").alias("exit"), F.col("exit").alias("further")), ["file", "exit"]).select(
            "file", "place", F.col("further").alias("exit")), f"jumps{step}")
    return entries


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``header`` (text) and ``body`` (the bytes that Content-Length spans) of every record of the archives in ``path``.

    Version lines inside payloads do not start records.  An empty archive has none.  A
    file whose chain of records breaks off before its end raises an error.
    """
    scratch = Scratch(spark, "archive")
    pieces = scratch.save(spark.read.option("lineSep", VERSION).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("text")).mapInArrow(_place, PIECE), "pieces", compression="zstd")

    blocks = pieces.groupBy("file", "block").agg(F.sum("size").alias("size"))
    upto = Window.partitionBy("file").orderBy("block")
    blocks = blocks.select("file", "block", (F.sum("size").over(upto) - F.col("size")).alias("base"))
    header = _header(F.col("text").cast("string"))
    spans = F.octet_length(header) + _field(header, "Content-Length").try_cast("long") + 2 * len(RECORD_END) + len(VERSION)
    place = F.col("base") + F.col("at")
    # What stands before the first version line of a file leads to the first record; -1 marks a candidate without a length.
    candidates = scratch.save(pieces.select("file", "block", "at", "size", spans.alias("spans")).join(blocks, ["file", "block"]).select(
        "file", "block", "at", place.alias("place"), (place + F.col("size")).alias("end"),
        F.when(place == 0, F.col("size")).otherwise(F.coalesce(place + F.col("spans"), F.lit(-1))).alias("next")), "candidates")

    exits = candidates.groupBy("file", "block").applyInPandas(_find_exits, "file string, place long, exit long")
    entries = _enter_blocks(scratch, scratch.save(exits, "exits"))
    entered = candidates.join(entries, ["file", "place"]).groupBy("file", "block").agg(F.min("place").alias("entry"))
    belongs = scratch.save(candidates.join(entered, ["file", "block"], "left").groupBy("file", "block").applyInPandas(
        _find_records, "file string, block long, at long, place long, next long, record long"), "belongs")

    ends = candidates.groupBy("file").agg(F.max("end").alias("end"))
    broken = belongs.where("place = record").groupBy("file").agg(F.max("next").alias("last"), F.min("next").alias("first")).join(
        ends, "file").where("last != end or first < 0").select("file").head()
    if broken:
        raise ValueError(f"the records of {broken.file} break off before its end")

    # Records whose payload holds version lines are put together again; all others are one piece.
    last = belongs.groupBy("file", "block").agg(F.max("record").alias("last"))
    before = last.select("file", "block", F.last("last", ignorenulls=True).over(upto.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    inner = belongs.where("record is null or record != place").join(before, ["file", "block"]).select(
        "file", "block", "at", "place", F.coalesce("record", "before").alias("record"))
    heads = belongs.where("record = place").join(inner.select("file", "record").distinct(), ["file", "record"], "left_semi")
    parts = scratch.save(inner.unionByName(heads.select(*inner.columns)), "parts")
    key = ["file", "block", "at"]
    whole = pieces.where("not (block = 0 and at = 0)").join(parts, key, "left_anti").select("file", F.col("text").cast("string").alias("text"))
    joined = pieces.join(parts, key).groupBy("file", "record").agg(
        F.sort_array(F.collect_list(F.struct("place", F.col("text").cast("string").alias("text")))).alias("all")).select(
        "file", F.array_join("all.text", VERSION).alias("text"))
    header = _header(F.col("text"))
    body = F.substring(F.col("text").cast("binary"), F.octet_length(header) + len(RECORD_END) + 1, _field(header, "Content-Length").cast("int"))
    return whole.unionByName(joined).select("file", header.alias("header"), body.alias("body"))


def page_records(records: DataFrame) -> DataFrame:
    """Pages in the records of ``read_archive``: ``page_id``, ``record_type``, ``refers_to`` and ``payload`` (null in revisits).

    ``payload_bytes`` and ``payload_digest`` describe the full payload: they are
    measured where it is stored, and taken from the header of a revisit.
    """
    header, http = F.col("header"), _header(F.col("body").cast("string"))
    page = lambda field: F.regexp_extract(_field(header, field), f"^<{ID}(-?[0-9]+)>$", 1).try_cast("long")
    stored = F.col("record_type") == "response"
    payload = F.when(stored, F.substring(F.col("body"), F.octet_length(http) + len(RECORD_END) + 1, F.octet_length("body")))
    return records.select(
        page("WARC-Record-ID").alias("page_id"), _field(header, "WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
        "body", _field(http, "Content-Length").cast("long").alias("told_bytes"),
        F.regexp_replace(_field(header, "WARC-Payload-Digest"), "^sha1:", "").alias("told_digest")).withColumn("payload", payload).select(
        "page_id", F.when(stored, F.octet_length("payload")).otherwise(F.col("told_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, payload_digest(F.col("payload"))).otherwise(F.col("told_digest")).alias("payload_digest"),
        "record_type", "refers_to", "payload")


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` to archives in the folder ``path`` and return what is read back, without the payloads."""
    write_archive(pages, path)
    return page_records(read_archive(pages.sparkSession, path)).drop("payload")
