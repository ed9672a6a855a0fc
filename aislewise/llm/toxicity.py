"""Toxic spans and document scores from a linear-chain conditional random field over words.

Words are tagged clean or toxic. A word's evidence is the sum of learned weights of the word
and its beginnings, so inflected and compounded forms of an insult count too; transition
weights tie neighbours together. A document is one chain. It is laid out in columns of
``CHAIN`` words, which are worked on side by side, and messages are carried from column to
column. Forward-backward marginals give every word's probability of being toxic. A document's
score comes from its strongest word and the expected number of toxic words; its spans are the
words over one half.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import nsmallest

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.labelled import sample_per_label

CHAIN = 64
_WORD = re.compile(r"[^\W\d_]+")
_SPACE = re.compile(r"\s")


def _slices(text: str, size: int = 1 << 20) -> Iterator[tuple[int, str]]:
    """``text`` with offsets, in slices of about ``size`` characters that end at a space."""
    start = 0
    while start < len(text):
        cut = _SPACE.search(text, start + size)
        end = cut.end() if cut else len(text)
        yield start, text[start:end]
        start = end


def features(word: str) -> list[str]:
    """The whole word, marked by a final blank, and its beginnings of three to eight letters."""
    return [word + " ", *(word[:n] for n in range(3, min(8, len(word)) + 1))]


def marginals(evidence: np.ndarray, valid: np.ndarray, move: np.ndarray, start: float | np.ndarray,
              transitions: bool = False, end: float | np.ndarray = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic tag at each place and, if ``transitions``, the expected number
    of each transition.

    ``evidence`` (places x chains) is the score of the toxic tag against the clean one,
    ``valid`` marks real words (chains are filled from the front), ``move[i, j]`` is the score
    of tag j after tag i, ``start`` that of beginning with the toxic tag and ``end`` that of
    ending with it (both may differ by chain).
    """
    toxic = np.exp(np.clip(evidence, -30, 30))
    m = np.exp(move).astype(toxic.dtype)
    ahead = np.empty((2, *evidence.shape), toxic.dtype)  # of the tags, given the words so far
    one = np.exp(start).astype(toxic.dtype) * toxic[0]
    ahead[0, 0], ahead[1, 0] = 1 / (1 + one), one / (1 + one)
    for t in range(1, len(toxic)):
        a, b = ahead[0, t - 1], ahead[1, t - 1]
        clean, one = a * m[0, 0] + b * m[1, 0], (a * m[0, 1] + b * m[1, 1]) * toxic[t]
        total = clean + one
        ahead[0, t], ahead[1, t] = clean / total, one / total
    out, moved = np.empty_like(toxic), np.zeros((2, 2))
    back = np.ones((2, evidence.shape[1]), toxic.dtype)
    back[1] = np.exp(end)
    for t in range(len(toxic) - 1, -1, -1):
        one, clean = ahead[1, t] * back[1], ahead[0, t] * back[0]
        out[t] = one / (one + clean)
        if t:
            later = np.stack([back[0], back[1] * toxic[t]])
            if transitions:
                both = ahead[:, None, t - 1] * m[:, :, None] * later[None]
                moved += (both / both.sum((0, 1)) * valid[t]).sum(2)
            back = m @ later
            back = np.where(valid[t], back / back.sum(0), 1.0)
    return out * valid, moved


def carried(evidence: np.ndarray, valid: np.ndarray, move: np.ndarray, start: float,
            columns: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The ``start`` and ``end`` scores that make ``marginals`` of columns equal those of whole
    documents, of which each has the next ``columns[k]`` columns.

    Each column is first summed up as the weights of its last tag given its first one, so the walk
    from column to column takes one small step for ``CHAIN`` words.
    """
    toxic, m = np.exp(np.clip(evidence, -30, 30)), np.exp(move)
    through = np.zeros((2, 2, evidence.shape[1]))  # first tag, last tag, column
    through[0, 0], through[1, 1] = 1, toxic[0]
    for t in range(1, len(toxic)):
        a, b = through[:, 0], through[:, 1]
        moved = np.stack([a * m[0, 0] + b * m[1, 0], (a * m[0, 1] + b * m[1, 1]) * toxic[t]], 1)
        through = np.where(valid[t], moved / moved.sum((0, 1)), through)
    (cc, ct), (tc, tt) = through.tolist()
    (stay, turn), (leave, keep) = m.tolist()
    before, after = np.full(evidence.shape[1], np.exp(start)), np.ones(evidence.shape[1])
    first = 0
    for count in columns:
        odds = float(np.exp(start))
        for k in range(first, first + count - 1):
            clean, one = cc[k] + odds * tc[k], ct[k] + odds * tt[k]
            before[k + 1] = odds = (clean * turn + one * keep) / (clean * stay + one * leave)
        odds = 1.0
        for k in range(first + count - 1, first, -1):
            clean, one = cc[k] + odds * ct[k], tc[k] + odds * tt[k]
            after[k - 1] = odds = (leave * clean + keep * one) / (stay * clean + turn * one)
        first += count
    return np.log(before), np.log(after)


def chains(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A document's words as columns of ``CHAIN`` places, and which places hold words."""
    columns = -(-len(scores) // CHAIN)
    valid = (np.arange(columns * CHAIN) < len(scores)).reshape(columns, CHAIN).T
    return np.pad(scores, (0, columns * CHAIN - len(scores))).reshape(columns, CHAIN).T, valid


@dataclass
class ToxicityModel:
    weights: dict[str, float] = field(default_factory=dict)
    base: float = -8.0
    move: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    start: float = 0.0
    document: np.ndarray = field(default_factory=lambda: np.array([-4.0, 0.0, 0.0]))

    def __post_init__(self) -> None:
        self.known: dict[str, float] = {}

    def evidence(self, word: str) -> float:
        found = self.known.get(word)
        if found is None:
            if len(self.known) > 100_000:
                self.known.clear()
            found = self.known[word] = self.base + sum(self.weights.get(f, 0.0) for f in features(word.lower()))
        return found

    def word_marginals(self, texts: list[str]) -> list[np.ndarray]:
        """Of each text, every word's probability of being toxic."""
        known, evidence, out = self.known, self.evidence, []
        batch, size = [], 0
        for k, text in enumerate(texts):
            parts = [np.array([known.get(w) or evidence(w) for w in _WORD.findall(s)], np.float32)
                     for _, s in _slices(text)]
            batch.append(np.concatenate([np.zeros(0, np.float32), *parts]))
            size += len(batch[-1])
            if size > 1 << 17 or k == len(texts) - 1:
                laid = [chains(scores) for scores in batch]
                scores, valid = (np.concatenate([x[i] for x in laid], 1) for i in (0, 1))
                columns = [x[0].shape[1] for x in laid]
                start, end = carried(scores, valid, self.move, self.start, columns)
                tagged, _ = marginals(scores, valid, self.move, start, end=end)
                out += [t.T.ravel()[:len(s)]
                        for s, t in zip(batch, np.split(tagged, np.cumsum(columns)[:-1], 1), strict=True)]
                batch, size = [], 0
        return out

    def score(self, words: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-self.document @ _summary(words))))


def _summary(words: np.ndarray) -> np.ndarray:
    sure = words[words > 0.5]
    return np.array([1.0, words.max(initial=0.0), np.log1p(sure.sum())])


def _without_copies(words: list[list[str]]) -> list[int]:
    """Positions of texts that are no near copies of earlier ones: at most half of their eight
    lowest shingle hashes occurred before. Copies would make their chance words look telling."""
    seen: set[int] = set()
    kept = []
    for k, text in enumerate(words):
        lowest = nsmallest(8, {zlib.crc32(" ".join(run).encode())
                               for run in zip(text, text[1:], text[2:], strict=False)})
        if 2 * len(seen.intersection(lowest)) <= len(lowest):
            kept.append(k)
        seen.update(lowest)
    return kept


def _markers(words: list[set[str]], toxic: np.ndarray) -> set[str]:
    """Features found in toxic documents far more often than chance allows: the log-likelihood
    ratio must exceed what the largest of as many random features would reach."""
    inside, outside = Counter(), Counter()
    for found, label in zip(words, toxic, strict=True):
        (inside if label else outside).update({f for w in found for f in features(w)})
    names = list(inside)
    a, b = np.array([inside[f] for f in names], float), np.array([outside[f] for f in names], float)
    pos, neg = max(1, toxic.sum()), max(1, (1 - toxic).sum())
    rate = (a + b) / (pos + neg)

    def fit(k, n, p):
        return k * np.log(np.maximum(p, 1e-12)) + (n - k) * np.log(np.maximum(1 - p, 1e-12))

    gain = fit(a, pos, a / pos) + fit(b, neg, b / neg) - fit(a, pos, rate) - fit(b, neg, rate)
    strong = (gain > np.log(max(2, len(names))) + 1) & (a / pos > 20 * b / neg)
    return {f for f, s in zip(names, strong, strict=True) if s and len(f) > 3}


def train_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         label_col: str = "toxic",
                         per_label: int = 2500, max_chars: int = 10_000, most_chains: int = 12_000,
                         epochs: int = 80) -> ToxicityModel:
    """Learn from about ``per_label`` rows of ``labels`` for each label (0 and 1) and those of
    their texts that have 1 to ``max_chars`` characters. Words of toxic documents that carry a
    marker of toxic documents are labelled toxic, all other words clean, and the field is
    fitted to these labels on up to ``most_chains`` passages of ``CHAIN`` words. Near copies count once. Without texts of both labels the
    model scores everything low."""
    chosen = sample_per_label(labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
                              .where("label IN (0, 1)"),
                              "label", "id", per_label)
    texts = docs.select(F.col(id_col).alias("id"),
                        F.col(text_col).alias("text")).where(f"length(text) BETWEEN 1 AND {max_chars}")
    taken = texts.join(F.broadcast(chosen), "id").orderBy("id", "text",
                                                          "label").toPandas()  # as few rows as were chosen
    words = [_WORD.findall(t.lower()) for t in taken["text"]]
    kept = _without_copies(words)
    taken, words = taken.iloc[kept], [words[k] for k in kept]
    toxic = taken["label"].to_numpy(np.int64)
    if len(set(toxic)) < 2:
        return ToxicityModel()
    marked = _markers([set(w) for w in words], toxic)
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for ws in words for w in ws))}
    insult = np.array([any(f in marked for f in features(w)) for w in vocabulary], bool)
    seen = Counter(f for w in vocabulary for f in features(w))
    names = {f: i + 1 for i, f in enumerate(f for f, n in seen.items() if n > 1 or f[-1] == " ")}
    own = np.zeros((len(vocabulary), 7), np.int64)  # 0: no feature
    for i, w in enumerate(vocabulary):
        ids = [names.get(f, 0) for f in features(w)]
        own[i, :len(ids)] = ids

    laid = [(*chains(np.array([vocabulary[w] for w in ws], np.int64)), t)
            for ws, t in zip(words, toxic, strict=True) if ws]
    ids, valid = (np.concatenate([x[i] for x in laid], 1) for i in (0, 1))
    target = insult[ids] & valid & np.concatenate([np.full(x[0].shape[1], x[2]) for x in laid]).astype(bool)
    rng = np.random.default_rng(7)
    order = np.argsort(rng.random(ids.shape[1]) - target.any(0)
                       * (rng.random(ids.shape[1]) < 0.7))[:most_chains]
    ids, valid, target = ids[:, order], valid[:, order], target[:, order]

    model, step = ToxicityModel(), 1.5
    weight, scale = np.zeros(len(names) + 1), np.full(len(names) + 1, 1e-6)
    rest, rest_scale = np.array([-4.0, 0, 0, 0, 0, 0]), np.full(6, 1e-6)  # base, start, moves
    moved = np.array([[(valid[1:] & (target[:-1] == i) & (target[1:] == j)).sum() for j in (False, True)]
                      for i in (False, True)])
    for _ in range(epochs):  # adaptive gradient steps on the likelihood, with a small penalty
        tagged, expected = marginals(weight[own].sum(1)[ids] + rest[0], valid, rest[2:].reshape(2, 2), rest[1],
                                     True)
        error = (tagged - target) * valid
        per_word = np.bincount(ids.ravel(), error.ravel(), len(own))
        slope = np.bincount(own.ravel(), np.repeat(per_word, own.shape[1]), len(weight)) + 0.05 * weight
        slope[0] = 0
        scale += slope ** 2
        weight -= step * slope / np.sqrt(scale)
        slope = np.array([error.sum(), error[0].sum(), *(expected - moved).ravel()]) + 0.05 * rest
        rest_scale += slope ** 2
        rest -= step * slope / np.sqrt(rest_scale)
    model.weights = {f: float(weight[i]) for f, i in names.items() if abs(weight[i]) > 1e-3}
    model.base, model.start, model.move = float(rest[0]), float(rest[1]), rest[2:].reshape(2, 2)

    x = np.array([_summary(m) for m in model.word_marginals(list(taken["text"]))])
    prior = labels.where(f"{label_col} IN (0, 1)").agg(F.avg(label_col)).first()[0]
    share = np.where(toxic == 1, prior / toxic.sum(), (1 - prior) / (1 - toxic).sum())
    model.document = np.zeros(3)
    for _ in range(50):  # Newton steps of a logistic fit in which labels weigh as in the whole table
        p = 1 / (1 + np.exp(-x @ model.document))
        slope = x.T @ (share * (p - toxic)) + 1e-4 * model.document
        model.document = model.document - np.linalg.solve((x.T * (share * p * (1 - p))) @ x + 1e-4 * np.eye(3),
                                                          slope)
    model.known = {}
    return model


def score_toxicity(model: ToxicityModel, text: Column | str) -> Column:
    """Struct of ``score`` (0 to 1) and ``spans``, the toxic words' offsets in code points
    (end exclusive; neighbouring toxic words form one span), over the whole text. NULL and
    wordless texts get the score of a text without toxic words and no spans; repeated rows get
    equal scores."""

    @F.pandas_udf("score double, spans array<struct<start:int,end:int>>")
    def of(texts: pd.Series) -> pd.DataFrame:
        values = [t or "" for t in texts]
        tagged = model.word_marginals(values)
        return pd.DataFrame({"score": [model.score(m) for m in tagged],
                             "spans": [_spans(t, m) for t, m in zip(values, tagged, strict=True)]})

    return of(text)


def _spans(text: str, words: np.ndarray) -> list[dict[str, int]]:
    spans, last = [], -2
    if words.max(initial=0.0) <= 0.5:
        return spans
    places = (m.span() for m in _WORD.finditer(text))
    for k, (start, end) in enumerate(places):
        if words[k] > 0.5:
            if last == k - 1:
                spans[-1]["end"] = end
            else:
                spans.append({"start": start, "end": end})
            last = k
    return spans
