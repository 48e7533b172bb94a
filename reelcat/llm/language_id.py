"""Language identification by unigram pieces, summed over all ways to cut a word.

The pieces are those of a public vocabulary.  Each language has a probability
for every piece; a word's probability in a language is the sum over all its
segmentations into pieces, which the forward algorithm gives.  A text's score
adds up its words, so the whole text counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelcat.llm.bpe import chunks

LETTERS = regex.compile(r"\p{L}+")
UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 300  # labelled documents that the model is fitted on
PASSES = 2  # of expectation maximisation
SMOOTHING = 0.1  # expected occurrences that every piece has in every language
LETTER_FLOOR = 1e-7  # probability of a letter that no piece covers
LONGEST_LEARNED = 40
LEAST_FLOAT = 1e-300
CACHED_WORDS = 700_000  # per worker, some 150 MB
PREDICTED = "lang_pred string, score double"


def word_pieces(model: bytes) -> list[str]:
    """Lower-case pieces of letters of a sentencepiece model; a leading mark stands for a word's start."""
    processor = SentencePieceProcessor(model_proto=model)
    pieces = {processor.id_to_piece(i).lower() for i in range(processor.get_piece_size())}
    return sorted(p for p in pieces if LETTERS.fullmatch(p.removeprefix("▁")) or p == "▁")


@dataclass
class LanguageModel:
    """Piece probabilities, one value for each language."""

    languages: list[str]
    pieces: dict[str, tuple[float, ...]]

    def __post_init__(self):
        self.longest = max(map(len, self.pieces), default=1)
        self.floor = (LETTER_FLOOR,) * len(self.languages)
        self._numbers = {piece: i for i, piece in enumerate(self.pieces, 1)}
        self._table = np.array([self.floor, *self.pieces.values()])
        # Letters up to which the probability of any word fits a float.
        self._short = int(np.log(LEAST_FLOAT) / np.log(self._table.min(initial=LETTER_FLOOR)))

    def cuts(self, word: str) -> list[list[tuple[int, tuple[float, ...]]]]:
        """For each end in the marked word, the pieces that end there: (start, probabilities)."""
        known, longest = self.pieces.get, self.longest
        return [[(start, p) for start in range(max(0, end - longest), end) if (p := known(word[start:end]))]
                or [(end - 1, self.floor)] for end in range(1, len(word) + 1)]

    def log_likelihoods(self, words: list[str]) -> np.ndarray:
        """Log of each word's probability in each language, over all segmentations."""
        out = np.zeros((len(words), len(self.languages)))
        by_length = defaultdict(list)
        for i, word in enumerate(words):
            by_length[len(word) + 1].append(i)
        for length, of in by_length.items():
            marked = ["▁" + words[i] for i in of]
            out[of] = self._forward(marked, length) if length <= self._short else [self._forward_long(w) for w in marked]
        return out

    def _forward(self, words: list[str], length: int) -> np.ndarray:
        """The forward algorithm on words of one length, side by side."""
        number, none = self._numbers.get, repeat(0)
        sums = [np.ones((len(words), len(self.languages)))]
        for end in range(1, length + 1):
            total, covered = np.zeros_like(sums[0]), np.zeros(len(words), bool)
            for start in range(max(0, end - self.longest), end):
                pieces = np.fromiter(map(number, [w[start:end] for w in words], none), np.int64, len(words))
                having = np.flatnonzero(pieces)
                total[having] += sums[start][having] * self._table[pieces[having]]
                covered[having] = True
            total[~covered] = sums[end - 1][~covered] * LETTER_FLOOR
            sums.append(total)
        return np.log(sums[-1])

    def _forward_long(self, word: str) -> np.ndarray:
        """The same for a word whose probability is too small for a float: sums are rescaled on the way."""
        recent, shift = {0: np.ones(len(self.languages))}, np.zeros(len(self.languages))
        for end, at in enumerate(self.cuts(word), 1):
            recent[end] = sum(recent[start] * np.array(p) for start, p in at)
            recent.pop(end - self.longest, None)
            if recent[end].min() < 1e-100:
                largest = np.max(list(recent.values()), axis=0)
                recent = {e: value / largest for e, value in recent.items()}
                shift += np.log(largest)
        return np.log(recent[len(word)]) + shift


def fit(words: dict[str, dict[str, int]], pieces: list[str]) -> LanguageModel:
    """Fit piece probabilities to each language's word counts by expectation maximisation."""
    languages = sorted(words)
    model = LanguageModel(languages, {p: (1 / len(pieces),) * len(languages) for p in pieces})
    for _ in range(PASSES):
        expected = [defaultdict(float) for _ in languages]
        for k, language in enumerate(languages):
            for word, count in words[language].items():
                marked = "▁" + word
                cuts = model.cuts(marked)
                forward = [1.0]
                for at in cuts:
                    forward.append(sum(forward[start] * p[k] for start, p in at))
                backward = [0.0] * len(cuts) + [1.0]
                for end in range(len(cuts), 0, -1):
                    for start, p in cuts[end - 1]:
                        backward[start] += p[k] * backward[end]
                        if forward[-1]:
                            expected[k][marked[start:end]] += count * forward[start] * p[k] * backward[end] / forward[-1]
        sums = [sum(e.get(p, 0) for p in pieces) + SMOOTHING * len(pieces) for e in expected]
        model = LanguageModel(languages, {
            p: tuple((e.get(p, 0) + SMOOTHING) / s for e, s in zip(expected, sums)) for p in pieces})
    return model


def train(labelled: DataFrame, vocabulary: bytes, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit a model to ``text`` and ``lang`` of labelled rows.

    About ``per_language`` different documents of each language are used, chosen
    by a hash of their text, and of them words of up to ``LONGEST_LEARNED`` letters.  Rows without
    text or ``lang`` are left out; without any, the model knows no language.
    """
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("lang", "text")
    shares = {lang: per_language / count for lang, count in usable.groupBy("lang").count().collect()}
    sample: dict[str, dict[str, int]] = {lang: {} for lang in shares}
    if shares:
        share = F.element_at(F.create_map(*(F.lit(x) for pair in shares.items() for x in pair)), F.col("lang"))
        chosen = usable.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30)).dropDuplicates()
        words = chosen.select("lang", F.explode(F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)")).alias("word"))
        counted = words.where(F.length("word") <= LONGEST_LEARNED).groupBy("lang", "word").count().toPandas()
        for lang, rows in counted.groupby("lang"):
            sample[lang] = dict(zip(rows["word"], rows["count"]))
    return fit(sample, word_pieces(vocabulary))


def predict_column(docs: DataFrame, model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang_pred`` and ``score``, the probability of that language, for each text."""
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.pieces))

    @F.pandas_udf(PREDICTED)
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = LanguageModel(*shared.value)
        known: dict[str, int] = {}
        table = np.zeros((0, len(own.languages)))
        for texts in batches:
            rows = []
            for some in chunks(texts):
                words = [LETTERS.findall(text.lower()) for text in some]
                if len(known) > CACHED_WORDS:
                    known, table = {}, table[:0]
                new = list(set(chain.from_iterable(words)).difference(known)) if own.languages else []
                known.update(zip(new, range(len(known), len(known) + len(new))))
                table = np.concatenate([table, own.log_likelihoods(new)])
                for text in words:
                    if not text or not own.languages:
                        rows.append((UNKNOWN, 0.0))
                        continue
                    totals = table[np.fromiter(map(known.__getitem__, text), np.int64, len(text))].sum(0)
                    best = int(totals.argmax())
                    rows.append((own.languages[best], float(1 / np.exp(totals - totals[best]).sum())))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    return predicted(text)


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by a checksum of their id, that models are not fitted on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Predicted language of every document, learned from those not held out.

    ``lang_pred`` is ``und`` and ``score`` 0 for a text that is null or has no
    letters.  Repeated rows stay; of other columns only ``lang`` is read, and
    only to learn from.
    """
    model = train(docs.where(~is_held_out(F.col("doc_id"))), vocabulary)
    predicted = predict_column(docs, model, F.col("text"))
    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), predicted.alias("_p")).select(
        "doc_id", "held_out", "_p.*")


def keep_identified(docs: DataFrame, vocabulary: bytes, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the learned languages; columns stay as they are."""
    model = train(docs.where(~is_held_out(F.col("doc_id"))), vocabulary)
    predicted = docs.select(F.struct("*").alias("document"), predict_column(docs, model, F.col("text")).alias("found"))
    return predicted.where((F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= least_score)).select("document.*")
