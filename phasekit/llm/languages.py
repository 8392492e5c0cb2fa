"""Identifies the language of texts word by word with a conditional random field.

A word's affixes, letter n-grams and presence in the lexicons of the languages
vote for its label; learned transitions tie it to its neighbours, so that short
or shared words take the language around them and a text may switch between
languages. Forward-backward gives each word's probabilities, and a text's
language is the one with the highest mean over its words.
"""

from __future__ import annotations

import itertools
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from phasekit.llm.common import in_slices, remembered

WORD = re.compile(r"[^\W\d_]+")
#: Words that are labelled together; longer texts are labelled window by window.
WINDOW = 128
BUCKETS = 1 << 17
#: Characters of each language, on average, that the model is fitted on, and the longest
#: text among them: the driver fits it.
SAMPLE, LONGEST = 500_000, 50_000
STEPS, RATE, DECAY = 40, 0.15, 1e-3
#: Words whose votes a Python worker remembers: about 65 MB of them.
KNOWN_WORDS = 500_000
UNKNOWN = "und"


def features(word: str, lexicon: dict[str, str]) -> list[int]:
    """Buckets of a lower-case word's features."""
    edged = f"^{word}$"
    names = [f"p{word[:n]}" for n in (1, 2, 3)] + [f"s{word[-n:]}" for n in (1, 2, 3)]
    names += [edged[k:k + n] for n in (2, 3) for k in range(len(edged) - n + 1)]
    if word in lexicon:
        names.append(f"lexicon {lexicon[word]}")
    return [zlib.crc32(x.encode("utf-8", "replace")) % BUCKETS for x in names]


def windows(lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Places of all words in a table of windows, and whether each cell has a word."""
    rows = np.array([-(-n // WINDOW) for n in lengths])
    first = np.cumsum(rows) - rows
    sizes = np.array(lengths)
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    place = np.repeat(first, sizes) * WINDOW + within
    used = np.zeros(rows.sum() * WINDOW, bool)
    used[place] = True
    return place, used.reshape(-1, WINDOW)


def forward_backward(votes: np.ndarray, used: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each cell's label probabilities, and the expected number of each transition.
    ``votes`` is windows x words x labels; all windows advance together."""
    a = np.exp(transitions - transitions.max()).astype(votes.dtype)
    e = np.exp(votes - votes.max(axis=2, keepdims=True))
    e[~used] = 1.0
    forward, backward = np.empty_like(e), np.ones_like(e)
    forward[:, 0] = e[:, 0] / e[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, e.shape[1]):
        step = (forward[:, t - 1] @ a) * e[:, t]
        forward[:, t] = step / step.sum(axis=1, keepdims=True)
    expected = np.zeros_like(a)
    for t in range(e.shape[1] - 2, -1, -1):
        ahead = e[:, t + 1] * backward[:, t + 1]
        step = ahead @ a.T
        pair = forward[:, t, :, None] * a * ahead[:, None, :]
        pair /= pair.sum(axis=(1, 2), keepdims=True)
        expected += pair[used[:, t + 1]].sum(axis=0)
        # Cells after the last word say nothing about the words before them.
        backward[:, t] = np.where(used[:, t + 1, None], step / step.sum(axis=1, keepdims=True), 1.0)
    both = forward * backward
    return both / both.sum(axis=2, keepdims=True), expected


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: dict[str, str]


def fit(rows: list[tuple[str, str]]) -> Model:
    """A model from (text, language) pairs, by gradient steps on the likelihood of
    the label sequences in which every word has its text's language."""
    languages = sorted({lang for _, lang in rows})
    split = [(WORD.findall(text.lower()), languages.index(lang)) for text, lang in rows]
    split = [(words, label) for words, label in split if words]
    seen = Counter((word, label) for words, label in split for word in words)
    totals = Counter(word for words, _ in split for word in words)
    lexicon = {word: languages[label] for (word, label), n in seen.items() if n >= 3 and n >= 0.8 * totals[word]}
    index = {word: k for k, word in enumerate(totals)}
    own = [features(word, lexicon) for word in index]
    buckets = np.array(list(itertools.chain.from_iterable(own)), np.int64)
    of_word = np.repeat(np.arange(len(own)), list(map(len, own)))
    words = np.array([index[w] for words, _ in split for w in words])
    gold = np.repeat([label for _, label in split], [len(w) for w, _ in split])
    place, used = windows([len(w) for w, _ in split])
    n, labels = used.size, len(languages)
    truth = np.zeros((labels, labels))
    inner = used[:, 1:].ravel()
    table = np.zeros(n, int)
    table[place] = gold
    np.add.at(truth, (table.reshape(used.shape)[:, :-1].ravel()[inner], table.reshape(used.shape)[:, 1:].ravel()[inner]), 1)

    weights, transitions = np.zeros((BUCKETS, labels)), np.zeros((labels, labels))
    moments = [np.zeros_like(weights), np.zeros_like(transitions)]
    squares = [np.zeros_like(weights), np.zeros_like(transitions)]
    for step in range(1, STEPS + 1):
        by_word = np.stack([np.bincount(of_word, weights[buckets, k], len(own)) for k in range(labels)], axis=1)
        votes = np.zeros((n, labels), np.float32)
        votes[place] = by_word[words]
        chance, expected = forward_backward(votes.reshape(*used.shape, labels), used, transitions)
        off = chance.reshape(n, labels)[place]
        off[np.arange(len(gold)), gold] -= 1
        word_off = np.stack([np.bincount(words, off[:, k], len(own)) for k in range(labels)], axis=1)
        slope = np.stack([np.bincount(buckets, word_off[of_word, k], BUCKETS) for k in range(labels)], axis=1)
        for k, (value, gradient) in enumerate(((weights, slope), (transitions, expected - truth))):
            gradient = gradient / len(gold) + DECAY * value / 100
            moments[k] = 0.9 * moments[k] + 0.1 * gradient
            squares[k] = 0.99 * squares[k] + 0.01 * gradient**2
            value -= RATE * moments[k] / (1 - 0.9**step) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-8)
    return Model(languages, weights.astype(np.float32), transitions, lexicon)


class Labeller:
    """Labels words, and remembers their votes in one table."""

    def __init__(self, model: Model):
        self.model = model
        self.known: dict[str, int] = {}
        self.votes = np.zeros((0, len(model.languages)), np.float32)

    def learn(self, words: set[str]) -> None:
        """Adds the votes of new words; those without a letter, such as fractions, get none."""
        new = words.difference(self.known)
        voting = [w for w in new if any(map(str.isalpha, w))]
        self.known.update(dict.fromkeys(new, -1))
        self.known.update(zip(voting, range(len(self.votes), len(self.votes) + len(voting)), strict=True))
        if voting:
            made = [self.model.weights[features(w, self.model.lexicon)].sum(axis=0) for w in voting]
            self.votes = np.concatenate([self.votes, np.stack(made)])

    def chances(self, texts: list[str]) -> list[np.ndarray]:
        """For each text, the language probabilities of its words."""
        words = [WORD.findall(text.lower()) for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known, self.votes = {}, self.votes[:0]
        self.learn(set(itertools.chain.from_iterable(words)))
        rows = [[k for k in map(self.known.__getitem__, own) if k >= 0] for own in words]
        lengths = list(map(len, rows))
        if not any(lengths):
            return [np.zeros((0, len(self.model.languages)))] * len(texts)
        place, used = windows(lengths)
        flat = np.fromiter(itertools.chain.from_iterable(rows), np.int64, sum(lengths))
        votes = np.zeros((used.size, len(self.model.languages)), np.float32)
        votes[place] = self.votes[flat]
        chance, _ = forward_backward(votes.reshape(*used.shape, -1), used, self.model.transitions)
        return np.split(chance.reshape(used.size, -1)[place], np.cumsum(lengths)[:-1])


def learn(labelled: DataFrame, id_col: str, text_col: str, lang_col: str) -> Model | None:
    """Fits a model on whole texts of about ``SAMPLE`` characters in each language, picked
    by a hash of their ids among those of up to ``LONGEST``; None without any such text."""
    text, size = F.col(text_col), F.char_length(text_col)
    rows = labelled.where(F.col(lang_col).isNotNull() & (size <= LONGEST) & text.rlike(r"\p{L}")).select(
        F.pmod(F.xxhash64(id_col), F.lit(1_000_000)).alias("place"), text.alias("text"), F.col(lang_col).alias("lang"))
    share = F.lit(0.0)
    for row in rows.groupBy("lang").agg(F.sum(F.char_length("text")).alias("n")).collect():
        share = F.when(F.col("lang") == row.lang, min(1.0, SAMPLE / row.n)).otherwise(share)
    sample = [(r.text, r.lang) for r in rows.where(F.col("place") < share * 1_000_000).select("text", "lang").collect()]
    return fit(sorted(sample)) if sample else None


def held_out(id_col: str) -> Column:
    """True for the third of all documents that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def identify(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id``, ``lang``, ``score`` (its mean probability over
    the words, 0 to 1), ``certainty`` (the mean probability of each word's own best
    language, which mixed texts keep high), ``shares`` (the mean for each of the
    model's languages) and ``row``, the input row.

    Texts that are null or have no letter, and all texts without a model, are
    ``und`` with score and certainty 0. Only the text decides.
    """
    rows = docs.select(F.struct(docs.columns).alias("row"))
    given = F.col("row")[id_col].alias("id")
    if model is None:
        return rows.select(given, F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("certainty"),
                           F.array().cast("array<double>").alias("shares"), "row")
    key = "languages", zlib.crc32(model.weights.tobytes())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = remembered(key, lambda: Labeller(model))
        for batch in in_slices(batches):
            texts = batch.column(0).field(text_col).to_pylist()
            chances = own.chances([text or "" for text in texts])
            means = [x.mean(axis=0) if len(x) else None for x in chances]
            lang = [UNKNOWN if m is None else model.languages[int(m.argmax())] for m in means]
            score = [0.0 if m is None else min(1.0, float(m.max())) for m in means]
            certainty = [min(1.0, float(x.max(axis=1).mean())) if len(x) else 0.0 for x in chances]
            shares = pa.array([[] if m is None else m.tolist() for m in means], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(score), pa.array(certainty), shares, batch.column(0)],
                                             names=["lang", "score", "certainty", "shares", "row"])

    made = StructType.fromDDL("lang string, score double, certainty double, shares array<double>")
    return rows.mapInArrow(run, StructType([*made, rows.schema["row"]])).select(given, "*")
