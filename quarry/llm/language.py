"""Language of texts, also of texts that mix languages.

The script of a word narrows which languages it can belong to. Each language then scores the word
by its letter trigrams, and a Viterbi pass over the words, with a penalty for each switch, labels
spans of one language. The text's language is the one whose spans cover most letters.

All scores of a slice of texts are computed at once over its bytes. A text needs its own Viterbi
pass only if some stretch of words speaks for another language strongly enough to pay for a
switch; for all others one language throughout is already the best path.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import map_records

BUCKETS = 1 << 16
#: Scripts by the first byte of a letter in UTF-8: Latin, Greek, Cyrillic, Armenian and Hebrew,
#: Arabic, Indic and other South Asian, East Asian.
_SCRIPT_STARTS = ((0x41, 1), (0xCD, 2), (0xD0, 3), (0xD5, 4), (0xD8, 5), (0xE0, 6), (0xE1, 1), (0xE3, 7), (0xEE, 1))
SCRIPTS = 8


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each byte: its value in lower case (0 outside words), and its script."""
    lower = np.zeros(256, np.uint32)
    script = np.zeros(256, np.uint8)
    for b in range(256):
        if 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80:
            lower[b] = b | 0x20 if b < 0x80 else b
            script[b] = 1 if b < 0xC0 else max((s for s in _SCRIPT_STARTS if s[0] <= b), key=lambda s: s[0])[1]
    return lower, script


_LOWER, _SCRIPT = _byte_tables()


class Words:
    """The words of a slice of texts: trigram codes of their bytes, and where each word starts."""

    def __init__(self, texts: list[str | None]):
        parts = [(t or "").encode() for t in texts]
        data = np.frombuffer(b"\0".join([b"", *parts, b""]), np.uint8)
        lower = _LOWER[data]
        inside = lower > 0
        codes = np.zeros(len(data), np.uint32)
        codes[1:-1] = (lower[:-2] * 0x9E3779B1 + lower[1:-1] * 0x85EBCA77 + lower[2:] * 0xC2B2AE3D) >> 16
        self.starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
        self.lengths = ends - self.starts
        self.codes = codes[inside]
        self.at = np.concatenate([[0], np.cumsum(self.lengths)])[:-1]
        self.script = np.maximum.reduceat(_SCRIPT[data[inside]], self.at) if len(self.at) else np.zeros(0, np.uint8)
        text_ends = np.cumsum([len(p) + 1 for p in parts])
        self.text = np.searchsorted(text_ends, self.starts, side="right")
        self.bounds = np.searchsorted(self.text, np.arange(len(parts) + 1))


@dataclass
class LanguageModel:
    """``scores[l, bucket]``: log-probability of a trigram; ``fits[l, script]``: 0 or a penalty."""

    languages: list[str]
    scores: np.ndarray
    fits: np.ndarray
    switch: float = 25.0

    def word_scores(self, words: Words) -> np.ndarray:
        """One row per language, one column per word."""
        if not len(words.at):
            return np.zeros((len(self.languages), 0))
        return np.stack([np.add.reduceat(row[words.codes], words.at) + fit[words.script]
                         for row, fit in zip(self.scores, self.fits)]).astype(np.float64)

    def predict(self, texts: list[str | None]):
        """For each text its language, a score from 0 to 1 and its spans.

        The score is the share of letters in words that themselves speak for the language.
        Spans are (language, first word, end word).
        """
        words = Words(texts)
        scores = self.word_scores(words)
        best = scores.max(axis=0, initial=-np.inf)
        switching = self._may_switch(words, scores)
        for n, text in enumerate(texts):
            a, b = words.bounds[n], words.bounds[n + 1]
            if a == b or not _has_letter(text):
                yield "und", 0.0, []
                continue
            own, lengths = scores[:, a:b], words.lengths[a:b]
            if switching[n]:
                path = viterbi(own, self.switch)
                language = int(np.argmax(np.bincount(path, lengths, len(self.languages))))
                cuts = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), b - a]
                spans = [(self.languages[path[i]], i, j) for i, j in zip(cuts, cuts[1:])]
            else:
                language = int(np.argmax(own.sum(axis=1)))
                spans = [(self.languages[language], 0, int(b - a))]
            yield self.languages[language], float(lengths[own[language] >= best[a:b]].sum() / lengths.sum()), spans

    def _may_switch(self, words: Words, scores: np.ndarray) -> np.ndarray:
        """Which texts have a stretch of words that gains over half a switch in another language.

        Without such a stretch, no path with switches beats the best single language: n
        stretches in other languages cost at least n - 1 switches.
        """
        n = len(words.bounds) - 1
        out = np.zeros(n, bool)
        if not len(words.at):
            return out
        full = words.bounds[:-1] < words.bounds[1:]
        starts = words.bounds[:-1][full]
        single = np.zeros(n, np.int64)
        single[full] = np.add.reduceat(scores, starts, axis=1).argmax(axis=0)
        ours = scores[single[words.text], np.arange(scores.shape[1])]
        for other in scores:
            gain = other - ours
            total = np.cumsum(gain)
            before = total - gain
            # Each text's sums are set below all earlier ones, so the running minimum restarts.
            apart = words.text * (np.ptp(total) + np.ptp(gain) + 1.0)
            lowest = np.minimum.accumulate(before - apart)
            out[full] |= np.maximum.reduceat(total - apart - lowest, starts) > self.switch / 2
        return out


def viterbi(scores: np.ndarray, switch: float) -> np.ndarray:
    """The path of languages with the highest sum of scores less ``switch`` for each change."""
    n = scores.shape[1]
    back = []
    total = scores[:, 0].tolist()
    for column in scores[:, 1:].T.tolist():
        top = max(total)
        lead, entry = total.index(top), top - switch
        back.append([k if t >= entry else lead for k, t in enumerate(total)])
        total = [(t if t >= entry else entry) + s for t, s in zip(total, column)]
    path = np.empty(n, np.int64)
    path[-1] = total.index(max(total))
    for i in range(n - 2, -1, -1):
        path[i] = back[i][path[i + 1]]
    return path


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def fit_language_model(df: DataFrame, text_col: str = "text", lang_col: str = "lang", key_col: str = "doc_id",
                       fit_rows: int = 20_000) -> LanguageModel | None:
    """Count trigrams and scripts per language over about ``fit_rows`` rows with a language.

    The rows are chosen by a hash of ``key_col``, so the same table gives the same model; with
    fewer labelled rows all are used. Only the counts reach the driver: at most 65,536 trigram
    buckets for each language. None if no row has both a text and a language.
    """
    known = df.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    share = fit_rows / max(known.count(), 1)
    if share < 1:
        known = known.where(F.pmod(F.xxhash64(key_col), F.lit(1 << 30)) < int(share * (1 << 30)))

    def make():
        counts: dict[str, np.ndarray] = {}

        def apply(langs, texts):
            for lang in set(langs):
                words = Words([t for name, t in zip(langs, texts) if name == lang])
                held = counts.setdefault(lang, np.zeros(BUCKETS + SCRIPTS, np.int64))
                held[:BUCKETS] += np.bincount(words.codes, minlength=BUCKETS)
                held[BUCKETS:] += np.bincount(words.script, minlength=SCRIPTS)
            return []

        apply.finish = lambda: ((lang, int(i), int(held[i])) for lang, held in counts.items() for i in np.flatnonzero(held))
        return apply

    counted = map_records(known, [lang_col, text_col], make, "lang string, bucket int, n long", max_chars=1_000_000)
    table = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    if table.empty:
        return None
    languages = sorted(table.lang.unique())
    counts = np.zeros((len(languages), BUCKETS + SCRIPTS))
    counts[np.searchsorted(languages, table.lang), table.bucket] = table.n
    trigrams, scripts = counts[:, :BUCKETS] + 0.5, counts[:, BUCKETS:]
    scores = np.log(trigrams / trigrams.sum(axis=1, keepdims=True))
    rare = scripts < 0.005 * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    rare &= ~rare.all(axis=0)  # a script that no language is known by narrows nothing
    return LanguageModel(languages, scores.astype(np.float32), np.where(rare, -50.0, 0.0))


def predict_language(df: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every text: the id, ``lang_pred``, ``score`` and ``spans``.

    ``spans`` lists (lang, start, end) by word number. A text that is null or has no letter gets
    ``und``, score 0 and no spans, and so does every text without a model.
    """
    id_type = df.schema[id_col].dataType.simpleString()

    def make():
        def apply(keys, texts):
            found = model.predict(texts) if model else [("und", 0.0, [])] * len(texts)
            for key, (lang, score, spans) in zip(keys, found):
                yield key, lang, score, [{"lang": a, "start": int(b), "end": int(c)} for a, b, c in spans]
        return apply

    return map_records(df, [id_col, text_col], make,
                       f"`{id_col}` {id_type}, lang_pred string, score double, spans array<struct<lang:string,start:int,end:int>>",
                       max_chars=1_000_000)
