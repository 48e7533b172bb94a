"""Find secrets in texts through a ledger of scanned contents.

Every text is addressed by its SHA-256 digest.  A digest is scanned once for
each version of the rules, whatever the number of documents or earlier versions
that carry it; the ledger keeps what was found, and findings are joined back to
every document with that content.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat.llm.scratch import Scratch

# Rules in the order in which spans with the same start are listed: kind, pattern,
# the group whose length counts, and its least length.
RULES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
)
# Cheap tests that a text must pass before a rule's pattern is tried on it.
ASSIGN_WORDS = ("passw", "secret", "token", "api")
LONG_HEX = re.compile(r"[0-9a-f]{16}")

SPANS = "array<struct<kind:string,start:int,end:int>>"
LEDGER = f"blob string, rules string, spans {SPANS}"
REMOVED = "[secret]"


def rules_version() -> str:
    """Digest of the rules; findings of other versions don't count as scanned."""
    return hashlib.sha256(repr([(k, p.pattern, p.flags, g, n) for k, p, g, n in RULES]).encode()).hexdigest()[:16]


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in code points, by start and then by rule."""
    lower = text.lower()
    worth = {"assign": any(w in lower for w in ASSIGN_WORDS), "access": "AKIA" in text,
             "hex": LONG_HEX.search(text) is not None}
    found = [(m.start(), order, kind, m.end()) for order, (kind, pattern, group, least) in enumerate(RULES) if worth[kind]
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _read_ledger(docs: DataFrame, path: str) -> DataFrame:
    try:
        return docs.sparkSession.read.schema(LEDGER).parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return docs.sparkSession.createDataFrame([], LEDGER)


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        spans = [[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)] for t in batch["text"]]
        yield pd.DataFrame({"blob": batch["blob"], "spans": spans})


def scan_contents(docs: DataFrame, ledger_path: str | None = None) -> DataFrame:
    """``blob`` and ``spans`` of every content with secrets that the ledger knows after scanning ``docs``.

    ``ledger_path`` names the ledger that earlier scans have filled; contents that it
    lacks are scanned and appended.  Without one the ledger serves this scan alone.
    """
    scratch = Scratch(docs.sparkSession, "secret-scan")
    ledger_path = ledger_path or f"{scratch.root}/ledger"
    version = rules_version()
    text = F.coalesce("text", F.lit(""))
    known = _read_ledger(docs, ledger_path).where(F.col("rules") == version).select("blob")
    # One document stands for each unseen content.  The copies of a very common
    # text differ in doc_id, so the join that fetches the texts stays even.
    unseen = docs.select("doc_id", F.sha2(text, 256).alias("blob")).join(known, "blob", "left_anti").groupBy("blob").agg(
        F.min("doc_id").alias("first_id"))
    texts = docs.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("blob"))
    chosen = texts.join(unseen.withColumnRenamed("blob", "_blob").hint("shuffle_hash"),
                        F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("blob") == F.col("_blob")), "left_semi")
    chosen.select("blob", "text").mapInPandas(_scan, f"blob string, spans {SPANS}").select(
        "blob", F.lit(version).alias("rules"), "spans").write.mode("append").parquet(ledger_path)
    # A content is listed twice if rows repeat or two scans ran at once; either entry will do.
    # Stored, the findings join directly with documents, so that Spark can split the copies of a very common text.
    return scratch.save(_read_ledger(docs, ledger_path).where((F.col("rules") == version) & (F.size("spans") > 0)).select(
        "blob", "spans").dropDuplicates(["blob"]), "findings")


def scan_documents(docs: DataFrame, ledger_path: str | None = None) -> DataFrame:
    """``doc_id``, ``blob`` (digest of the text) and ``spans`` of every row of ``docs``.

    ``ledger_path`` is that of ``scan_contents``.  A null text counts as empty.  Rows
    that repeat stay, each with its findings; a null or repeated ``doc_id`` does no
    harm.  Other columns are not read.
    """
    addressed = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob"))
    return addressed.join(scan_contents(docs, ledger_path), "blob", "left").select(
        "doc_id", "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def report_secrets(docs: DataFrame, ledger_path: str | None = None) -> DataFrame:
    """Per document the number of secrets of each kind and their positions as text."""
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scan_documents(docs, ledger_path).select(
        "doc_id", *(count(kind) for kind, *_ in RULES), F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))


def redact_secrets(docs: DataFrame, ledger_path: str | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a marker; all rows and columns stay."""
    found = scan_contents(docs, ledger_path)

    @F.pandas_udf("string")
    def redacted(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, own in zip(texts, spans):
            if text is None:
                out.append(None)
                continue
            kept, at = [], 0
            for span in own:
                if span["end"] > at:
                    kept += [text[at:max(at, span["start"])], REMOVED if span["start"] >= at else ""]
                    at = span["end"]
            out.append("".join(kept) + text[at:])
        return pd.Series(out, dtype=object)

    # One join for all rows, so that texts are shuffled once; Python gets only those with secrets.
    marked = docs.select(F.struct("*").alias("document"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob")).join(found, "blob", "left")
    dirty = F.col("spans").isNotNull()
    cleaned = marked.select("document", dirty.alias("dirty"), redacted(F.when(dirty, F.col("document.text")), "spans").alias("redacted"))
    text = F.when(F.col("dirty"), F.col("redacted")).otherwise(F.col("document.text"))
    return cleaned.select(F.col("document").withField("text", text).alias("document")).select("document.*")
