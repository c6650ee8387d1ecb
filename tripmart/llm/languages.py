"""Language identification of mixed-language text, word by word.

Training counts each language's letter trigrams and scripts over all labelled
texts. A word's score under a language is the log-likelihood of its trigrams;
languages that don't use the word's script are out. A Viterbi pass over each
text's words, with a penalty for every change of language, then labels spans.
Texts are scored a batch at a time: step t handles word t of every text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.shared import map_columns, table

BINS = 1 << 16
#: Text labelled at once: the work on each letter takes up to a hundred times its size.
SLICE_BYTES = 1 << 20
UNKNOWN = "und"
#: First code points of Unicode's script ranges; letters between two of them share a script.
SCRIPT_STARTS = np.array([
    0x0000, 0x0370, 0x0400, 0x0530, 0x0590, 0x0600, 0x0700, 0x0750, 0x0780, 0x0900, 0x0980, 0x0A00, 0x0A80, 0x0B00,
    0x0B80, 0x0C00, 0x0C80, 0x0D00, 0x0D80, 0x0E00, 0x0E80, 0x0F00, 0x1000, 0x10A0, 0x1100, 0x1200, 0x13A0, 0x1780,
    0x1800, 0x1E00, 0x1F00, 0x2000, 0x3040, 0x3100, 0x4E00, 0xAC00, 0xD7B0, 0xF900, 0xFB00, 0xFB1D, 0xFB50, 0xFF00])
#: Ranges that continue an earlier one: Latin, Greek, Hebrew, Arabic, Han.
CONTINUED = {0x1E00: 0x0000, 0x1F00: 0x0370, 0x0750: 0x0600, 0xF900: 0x4E00, 0xFB00: 0x0000, 0xFB1D: 0x0590,
             0xFB50: 0x0600, 0xFF00: 0x0000}
LEAST_SCRIPT_SHARE = 0.001


class Model(NamedTuple):
    languages: list[str]
    likelihood: np.ndarray  # languages x trigram bins, natural logarithms
    scripts: np.ndarray  # languages x scripts, whether the language uses it


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case form if it is a letter, else 0."""
    out = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        if (x := chr(c)).isalpha():
            out[c] = ord(low) if len(low := x.lower()) == 1 else c
    return out


@lru_cache(maxsize=1)
def _script_ids() -> np.ndarray:
    starts = SCRIPT_STARTS.tolist()
    return np.array([starts.index(CONTINUED.get(s, s)) for s in starts])


class Words(NamedTuple):
    """The words of a batch of texts: runs of letters."""

    codes: np.ndarray  # trigram bin of each letter
    first: np.ndarray  # index of each word's first letter in ``codes``
    length: np.ndarray
    text: np.ndarray  # which text
    start: np.ndarray  # code point in that text
    script: np.ndarray


def split_words(texts: list[str | None]) -> Words:
    parts = [np.frombuffer((t or "").encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
    gap = np.zeros(1, np.uint32)
    flat = _letters()[np.concatenate([gap, *(x for p in parts for x in (p, gap))])]
    begins = np.cumsum([1, *(len(p) + 1 for p in parts)])[:-1]
    at = np.flatnonzero(flat)
    mix = (flat[at - 1] * np.uint32(0x9E3779B1)) ^ (flat[at] * np.uint32(0x85EBCA77)) ^ (
        flat[at + 1] * np.uint32(0xC2B2AE3D))
    codes = (mix ^ (mix >> np.uint32(15))) & np.uint32(BINS - 1)
    first = np.flatnonzero(flat[at - 1] == 0)
    where = at[first]
    text = np.searchsorted(begins, where, "right") - 1
    script = _script_ids()[np.searchsorted(SCRIPT_STARTS, flat[where], "right") - 1]
    return Words(codes, first, np.diff(np.append(first, len(at))), text, where - begins[text], script)


def _counter():
    def count(langs: list, texts: list) -> list:
        rows: list[tuple] = []
        lang = np.array(langs, object)
        for name in sorted(set(langs)):
            words = split_words([texts[i] for i in np.flatnonzero(lang == name)])
            for kind, values, weights in (("trigram", words.codes, None), ("script", words.script, words.length)):
                n = np.bincount(values, weights)
                rows += [(name, kind, int(i), int(n[i])) for i in np.flatnonzero(n)]
        return [list(x) for x in zip(*rows)] or [[], [], [], []]

    return count


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Trigram and script counts of each language, over every labelled text.

    The driver gets one number for each language and bin, whatever the number
    of texts. Rows with a NULL language or text teach nothing.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    schema = T.StructType([T.StructField("lang", T.StringType()), T.StructField("kind", T.StringType()),
                           T.StructField("bin", T.IntegerType()), T.StructField("n", T.LongType())])
    counts = (map_columns(rows, _counter, schema, SLICE_BYTES).groupBy("lang", "kind", "bin").agg(F.sum("n").alias("n"))
              .toPandas())
    languages = sorted(counts["lang"].unique())
    row = {name: i for i, name in enumerate(languages)}

    def matrix(kind: str, width: int) -> np.ndarray:
        out, part = np.zeros((len(languages), width)), counts[counts["kind"] == kind]
        out[part["lang"].map(row).to_numpy(int), part["bin"].to_numpy(int)] = part["n"].to_numpy()
        return out

    grams, scripts = matrix("trigram", BINS) + 0.5, matrix("script", len(SCRIPT_STARTS))
    return Model(languages, np.log(grams / grams.sum(1, keepdims=True)).astype(np.float32),
                 scripts >= LEAST_SCRIPT_SHARE * np.maximum(scripts.sum(1, keepdims=True), 1))


def label_words(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word, texts apart: ``scores`` words x languages, ``counts`` words of each text."""
    begins = np.cumsum(counts) - counts
    order = np.argsort(-counts, kind="stable")
    begins, counts = begins[order], counts[order]
    active = np.searchsorted(-counts, -np.arange(counts.max(initial=0)), "left")
    best = np.zeros((len(counts), scores.shape[1]))
    back = np.zeros(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    for t, k in enumerate(active):
        now = best[:k]
        top = now.argmax(1)
        switched = now[np.arange(k), top] - penalty
        moves = switched[:, None] > now
        back[begins[:k] + t] = np.where(moves, top[:, None], own)
        best[:k] = np.where(moves, switched[:, None], now) + scores[begins[:k] + t]
    labels, current = np.zeros(len(scores), np.int16), best.argmax(1)
    for t in range(len(active) - 1, -1, -1):
        k = active[t]
        labels[begins[:k] + t] = current[:k]
        current[:k] = back[begins[:k] + t, current[:k]]
    return labels


def _labeller(shared, penalty: float):
    model: Model = shared.value
    n_langs = len(model.languages)

    def label(*columns: list) -> list:
        *columns, texts = columns
        ids = columns[0]
        words = split_words(texts)
        if not n_langs or not len(words.first):
            return [*columns, [UNKNOWN] * len(ids), [0.0] * len(ids), [[] for _ in ids]]
        scores = np.stack([np.add.reduceat(row[words.codes], words.first) for row in model.likelihood], 1)
        allowed = model.scripts[:, words.script].T
        scores = np.where(allowed | ~allowed.any(1, keepdims=True), scores, scores.min() - 1e3)
        counts = np.bincount(words.text, minlength=len(texts))
        labels = label_words(scores, counts, penalty)
        letters = np.bincount(words.text * n_langs + labels, words.length, len(texts) * n_langs).reshape(-1, n_langs)
        total, top = letters.sum(1), letters.argmax(1)
        names = [model.languages[i] if n else UNKNOWN for i, n in zip(top, total)]
        share = (letters.max(1) / np.maximum(total, 1)).tolist()
        new = np.flatnonzero(np.diff(words.text, prepend=-1) | np.diff(labels, prepend=-1))
        last = np.append(new[1:], len(labels)) - 1
        spans: list[list[dict]] = [[] for _ in ids]
        for text, a, b, lang in zip(words.text[new].tolist(), words.start[new].tolist(),
                                    (words.start[last] + words.length[last]).tolist(), labels[new].tolist()):
            spans[text].append({"start": a, "end": b, "lang": model.languages[lang]})
        return [*columns, names, share, spans]

    return label


def identify_languages(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text",
                       penalty: float = 12.0, others: Sequence[str] = ()) -> DataFrame:
    """``<id_col>, <others>, lang_pred, score, spans`` of every text.

    ``spans`` are (start, end, lang) in code points, ends exclusive.
    ``lang_pred`` is the language of most letters and ``score`` its share of
    them; a NULL text, one without letters, or any text under a model without
    languages gets ``und`` and 0. ``penalty`` is the log-likelihood a change
    of language costs. Repeated rows give repeated rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([
        *[T.StructField(c, docs.schema[c].dataType) for c in (id_col, *others)], T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()), T.StructField("spans", T.ArrayType(T.StructType([
            T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
            T.StructField("lang", T.StringType())])))])
    return map_columns(docs.select(id_col, *others, F.col(text_col).alias("_text")), lambda: _labeller(shared, penalty), schema,
                       SLICE_BYTES)


def held_out(id_col: str = "doc_id"):
    """Whether a document belongs to the fifth that nothing is learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def language_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled four fifths of the documents."""
    docs = table(spark, source_dir, "documents")
    model = learn_languages(docs.where(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score",
                                                  "spans")
