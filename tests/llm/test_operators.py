"""Corpus operators against brute force on small tables, with nulls, empty texts and repeated rows."""

import hashlib
import math
import os
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelcat.llm import (
    bpe, language_id, mixing, near_vectors, page_text, repeated_text, secret_scan, similar_texts, token_counts, top_k,
)
from reelcat.llm.jobs import piece_vocabulary, tokenizer_text

DOCS = "doc_id long, text string, lang string, source string, size long"


def table(spark, texts, langs=None, sources=None):
    rows = [(i, t, (langs or {}).get(i), (sources or {}).get(i), -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def words(seed, count, size=400):
    draw = random.Random(seed)
    return [f"w{draw.randrange(size)}" for _ in range(count)]


# Made-up texts with odd characters, a special token's string and one very long word.
ODD_TEXTS = [None, "", " ", "it's  a\n\n test\t", "naïve café 漢字 \U0001f600 x²", "a<|endoftext|> b", "ab" * 3000, "the " * 50, "the " * 50]


def test_encoding_equals_the_tokenizers_library(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    vocabulary = tokenizer_text(spark)
    encoded = {r.doc_id: r for r in bpe.encode_documents(table(spark, ODD_TEXTS), vocabulary).collect()}
    counted = {r.doc_id: r for r in token_counts.count_tokens(table(spark, ODD_TEXTS), vocabulary).collect()}
    for i, text in enumerate(ODD_TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert encoded[i].ids == ids and encoded[i].intact
        assert (counted[i].n_tokens, counted[i].n_bytes) == (len(ids), len((text or "").encode()))


def test_redaction_joins_texts_with_findings_once(spark):
    # The secret is made up for the test.
    docs = table(spark, ["password = abcdefgh12345678", "nothing here", None])
    clean = secret_scan.redact_secrets(docs)
    assert clean._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    assert {r.doc_id: r.text for r in clean.collect()} == {
        r.doc_id: r.text and r.text.replace("password = abcdefgh12345678", secret_scan.REMOVED) for r in docs.collect()}


def test_secrets_are_found_once_and_joined_to_all_copies(spark, tmp_path):
    # Made-up credentials.
    texts = ["password: abcdefghijkl123", "password: abcdefghijkl123", "token=short", None, "é AKIA" + "A1" * 8, "0123456789abcdef0"]
    ledger = str(tmp_path / "ledger")
    found = {r.doc_id: r for r in secret_scan.report_secrets(table(spark, texts), ledger).collect()}
    assert [found[i].spans for i in range(6)] == ["assign:0:25", "assign:0:25", "", "", "access:2:22", "hex:0:17"]
    scanned = spark.read.parquet(ledger).count()
    assert scanned == 5
    secret_scan.scan_documents(table(spark, texts + ["new"]), ledger).count()
    assert spark.read.parquet(ledger).count() == scanned + 1
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(table(spark, texts)).collect()}
    assert clean[0] == "[secret]" and clean[2] == "token=short" and clean[3] is None


@pytest.mark.parametrize("group", [repeated_text.GROUP, 1])  # with 1, every shared short string counts as crowded
def test_repeated_bytes_equal_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(repeated_text, "GROUP", group)
    passage = " ".join(words(1, 60))
    texts = [None, "", passage + " first end", "x" * 500, "other start " + passage, passage, passage[20:150] + passage[:130]]
    texts += [" ".join(words(9, 80)), " ".join(words(9, 80)[:40] + ["edited"] + words(9, 80)[40:])]
    # One phrase in many surroundings, some of which repeat in part.
    texts += [" ".join(words(50 + i % 7, 15) + words(2, 12) + words(80 + i % 5, 15)) for i in range(30)]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        covered = set()
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                covered.update(range(at, at + 100))
            seen.add(data[at:at + 100])
        expected[i] = (len(covered), hashlib.sha256(bytes(b for p, b in enumerate(data) if p not in covered)).hexdigest())
    result = repeated_text.summarise_repeats(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_removed, r.kept_sha256) for r in result} == expected


def test_pages(spark):
    pages = [(1, "http://a.org/1", "<nav>menu</nav><article><h1>T&amp;x</h1><p>one\n two<p>three<div class='comments'>no</div></article>"),
             (2, "http://a.org/2", None),
             (3, "http://a.org/3", "<p>a b c d e f g h i</p><p>own words</p>"),
             (4, "http://a.org/4", "<p>a b c d e f g h i</p><p>more</p><script>x</script>")]
    found = page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {1: "T&x\none two\nthree", 2: "", 3: "own words", 4: "more"}


def test_story_outside_the_marked_elements(spark):
    menu = "<div>a b c d e f g h i</div>"
    pages = [(1, "http://a.org/1", menu + "<main></main><div>once upon a hill</div>"),
             (2, "http://a.org/2", menu + "<article>card</article><div>long ago at sea</div><article>card</article>"),
             (3, "http://a.org/3", menu + "<article>tales from there</article><div>by me</div>")]
    found = page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {1: "once upon a hill", 2: "long ago at sea", 3: "tales from there"}
    assert {r.n_repeated for r in found} == {2}


@pytest.mark.parametrize("html, text", [
    ("<h2 id='related-work'>Related work</h2><p>a", ["Related work", "a"]),
    ("<section id='Social_history'><p>a</section><section id='comments'>b</section>", ["a", "b"]),
    ("<p class='notice-period'>a<p>b", ["a", "b"]),
    ("<p class='notice'>no <b>no<p>a<p class='ad'>no<ul><li>b</ul>", ["a", "b"]),
    ("<div class='reader-comments'>no</div><ul id='comment-thread'>no</ul><div class='user-comments-list'>no</div>"
     "<div class='replies'>no</div><div class='responses'>no</div><div class='site-nav'>no</div>a", ["a"]),
    ("<div class='big social-share'>no</div><div id='comments'>no</div><div class='related-posts'>no</div>a", ["a"]),
])
def test_names_within_an_article(html, text):
    assert page_text.parse_page(f"<article>{html}</article>").article == text


def test_short_articles_and_teasers(spark):
    pages = [(1, "http://a.org/1", "<article>Short note.</article><div>I liked this note a lot, said a reader</div>"),
             (2, "http://a.org/2", "<main><h1>A day</h1></main><p>Copyright of all pages lies with their owners"),
             (3, "http://a.org/3", "<article><a href='/x'>All about x and much more</a></article><div>Once more</div>"),
             (4, "http://a.org/4", "<article><a href='/x'>Only a link</a></article>")]
    found = page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {1: "Short note.", 2: "A day", 3: "Once more", 4: "Only a link"}


def two_languages(spark, more=()):
    """A table of texts in two made-up languages of few syllables each, and their languages."""
    make = lambda syllables, seed: " ".join("".join(random.Random(seed * 999 + i).choices(syllables, k=3)) for i in range(60))
    texts = [make(("ba", "do", "ki") if i % 2 else ("schu", "en", "ge"), i) for i in range(80)]
    langs = {i: "xa" if i % 2 else "xb" for i in range(80)}
    return table(spark, [*texts, *more], langs), texts, langs


def test_words_outside_the_vocabulary(spark):
    run = "\u4e16\u754c\u4eba" * 20
    _, texts, _ = two_languages(spark)
    more = [text + " " + run[:n] for text, n in zip(texts, (46, 50, 54, 60))] + ["\u00bd \u00b2 \u2167"]
    docs, _, langs = two_languages(spark, more)
    found = {r.doc_id: r for r in language_id.identify_languages(docs, piece_vocabulary()).collect()}
    assert all(found[80 + i].lang_pred == langs[i] and 0 <= found[80 + i].score <= 1 for i in range(4))
    assert found[84].lang_pred == "und"


@pytest.mark.parametrize("letters", [1, 10, 31, 50, 60, 200])
def test_word_probability_sums_all_segmentations(letters):
    pieces = {"\u2581": (0.1, 0.01), "a": (1e-7, 0.2), "ab": (0.2, 1e-6), "b": (0.01, 0.02), "bab": (0.1, 0.3)}
    model = language_id.LanguageModel(["x", "y"], pieces)
    word = "".join(random.Random(letters).choices("abc", k=letters))
    for k, found in enumerate(model.log_likelihoods([word])[0]):
        whole, sums = "\u2581" + word, [Fraction(1)]
        for end in range(1, len(whole) + 1):
            ways = [sums[start] * Fraction(pieces[whole[start:end]][k]) for start in range(end) if whole[start:end] in pieces]
            sums.append(sum(ways) if ways else sums[-1] * Fraction(language_id.LETTER_FLOOR))
        exact = math.log(sums[-1].numerator) - math.log(sums[-1].denominator)
        assert found == pytest.approx(exact, rel=1e-9)


def test_languages(spark):
    docs, _, langs = two_languages(spark, [None, "12 !"])
    found = {r.doc_id: r for r in language_id.identify_languages(docs, piece_vocabulary()).collect()}
    assert all(found[i].lang_pred == langs[i] for i in range(80))
    assert found[80].lang_pred == found[81].lang_pred == "und"


def test_mixture_follows_targets(spark):
    texts = [" ".join(words(i, 300)) for i in range(400)] + [None, ""]
    sources = {i: "abc"[min(i % 8, 2)] for i in range(400)}
    rows = mixing.mix_sources(table(spark, texts, sources=sources)).collect()
    assert len(rows) == len(texts) and all(r.taken <= 2 * r["size"] for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * 300 * 400)
    for source in "abc":
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.02)


def test_mixture_fills_the_slots_of_its_shards(spark):
    docs = table(spark, [" ".join(words(i, 300)) for i in range(1200)], sources={i: "ab"[i % 2] for i in range(1100)})
    pieces, taken, slots = mixing.mix_blocks(docs).collect(), Counter(), Counter()
    for r in pieces:
        taken[r.doc_id] += r.words
        slots[r.shard, r.slot, r.source, r.block] += r.words
    assert {r.doc_id: r.taken for r in mixing.mix_sources(docs).collect()} == {i: taken[i] for i in range(1200)}
    assert len({s[:2] for s in slots}) == len(slots) and len({s[0] for s in slots}) > 1
    assert max(slots.values()) == mixing.BLOCK_WORDS and sum(n < mixing.BLOCK_WORDS for n in slots.values()) <= 6


def test_blocks_are_permuted(spark):
    for size in (1, 2, 3, 1000, 166_667):
        orders = [[r[0] for r in spark.range(size).coalesce(4).select(
            mixing.permuted(F.col("id"), F.lit(size).cast("long"), F.lit(key).cast("long"))).collect()] for key in (1, 2)]
        assert all(sorted(order) == list(range(size)) for order in orders)
        if size >= 1000:
            assert sum(a == b for a, b in zip(*orders)) < 20
            for order in orders:  # neighbours lie a third of the range apart on average, by no fixed step
                steps = Counter((b - a) % size for a, b in zip(order, order[1:]))
                assert steps.most_common(1)[0][1] < 20
                assert sum(abs(b - a) for a, b in zip(order, order[1:])) / size ** 2 == pytest.approx(1 / 3, abs=0.05)


def test_shards_mix_their_sources(spark):
    sizes = spark.createDataFrame([("a", 200_000, 300_000.0), ("b", 200_000, 300_000.0), (None, 100, 200.0)],
                                  "source string, source_size long, target double")
    slots = mixing.numbered_slots(mixing.draw_slots(sizes, 7)).collect()
    shards = {}
    for r in sorted(slots, key=lambda r: (r.shard, r.slot)):
        shards.setdefault(r.shard, []).append(r.source)
    for sources in shards.values():
        changes = sum(x != y for x, y in zip(sources, sources[1:]))
        assert 0.4 < changes / len(sources) < 0.6
    drawn = Counter((r.source, r.block) for r in slots)
    assert max(drawn.values()) == 2 and len(drawn) == 2 * 1563 + 1


def test_similar_texts_equal_brute_force(spark):
    base = words(3, 200)
    texts = [" ".join(base[:i * 5] + ["new"] + base[i * 5:]) for i in range(12)] + [" ".join(base[:150]), None, "", "two words", "two words"]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    near = lambda a, b: a and b and len(a & b) >= 0.8 * len(a | b)
    expected = {i: sum(bool(near(s, t)) for j, t in enumerate(sets) if j != i) for i, s in enumerate(sets)}
    rows = similar_texts.join_similar(table(spark, texts)).collect()
    assert {r.doc_id: r.n_links for r in rows} == expected
    assert sorted(r.doc_id for r in rows if r.kept) == sorted({r.class_id for r in rows})


@pytest.mark.parametrize("doc_id", [None, 7])
def test_similar_texts_that_share_an_id(spark, doc_id):
    base = words(3, 200)
    texts = [" ".join(base[:i * 5] + ["new"] + base[i * 5:]) for i in range(12)] + [" ".join(words(i, 50)) for i in range(4, 8)]
    docs = spark.createDataFrame([(doc_id, t, None, None, -1) for t in texts + texts[-1:]], DOCS)
    assert sorted(r.n_links for r in similar_texts.join_similar(docs).collect()) == [0] * 3 + [1] * 2 + [11] * 12
    kept = [r.text for r in similar_texts.keep_one_of_each(docs).collect()]
    assert len(kept) == 5 and set(kept) > set(texts[12:])


def vectors(spark, count=300):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(count // 3, 16))
    rows = [(i, (base[i % len(base)] + draw.normal(size=16) * 0.1).tolist(), i % 2) for i in range(count)]
    rows += [(count, None, 1), (count + 1, [float("nan")] * 16, 1), (count + 2, [0.0] * 16, 1), (count + 3, rows[0][1], None)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), rows


def test_vector_links_equal_brute_force(spark):
    frame, rows = vectors(spark)
    data = np.array([np.float32(v) for _, v, _ in rows[:300]], np.float64)
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    label = np.arange(300) % 2
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(300, dtype=bool)
    found = {r.vec_id: r for r in near_vectors.link_vectors(frame).collect()}
    assert linked.any() and [found[i].n_links for i in range(304)] == [*linked.sum(1).tolist(), 0, 0, 0, 0]
    assert all(found[i].component_id == found[int(j)].component_id for i in range(300) for j in np.flatnonzero(linked[i]))
    assert Counter(r.kept for r in found.values())[True] == len({r.component_id for r in found.values()})


def test_top_k_equals_brute_force(spark):
    frame, rows = vectors(spark)
    whole = np.array([np.floor(np.float32(v).astype(np.float64) * 64) for _, v, _ in [*rows[:300], *rows[302:]]]).astype(int)
    ids = [*range(300), 302, 303]
    expected = set()
    for q in range(0, 300, 20):
        scores = sorted((-int(s), i) for s, i in zip(whole @ whole[q], ids) if i != q)[:20]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in top_k.search(frame, F.col("vec_id") % 20 == 0).collect()} == expected


CLASHING = ("document", "found", "spans", "blob", "copies", "taken_id", "col", "key", "kept_key", "rows", "number", "row", "digest", "words", "_p", "_key")


def test_stages_leave_clashing_columns_alone(spark):
    docs, texts, _ = two_languages(spark, ["password: abcdefghijkl123 badoki dokiba bakido"])  # made-up credentials
    docs = docs.withColumns({name: F.concat(F.lit(name), "doc_id") for name in CLASHING})
    for stage in (lambda d: language_id.keep_identified(d, piece_vocabulary()), secret_scan.redact_secrets, mixing.mix_documents,
                  similar_texts.keep_one_of_each):
        kept = stage(docs)
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert len({r.doc_id for r in rows}) > 40 and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in CLASHING)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    for result in (bpe.encode_documents(docs, tokenizer_text(spark)), secret_scan.redact_secrets(docs), mixing.mix_documents(docs),
                   repeated_text.remove_repeats(docs), similar_texts.keep_one_of_each(docs),
                   language_id.keep_identified(docs, piece_vocabulary()), near_vectors.link_vectors(none),
                   top_k.search(none, F.col("vec_id") % 20 == 0)):
        assert result.count() == 0
