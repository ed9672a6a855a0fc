"""Language of texts by a small convolutional network over bytes.

A text is cut into windows of a fixed number of bytes. Filters two, three and four bytes wide
slide over each window, the strongest response of each filter is kept, and a softmax layer
turns these into a probability per language. A document's probabilities are those of all its
windows, weighted by the bytes in them. The network is trained in numpy on a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.labelled import sample_per_label

UNDETERMINED = "und"
WIDTHS = (2, 3, 4)
_MARGIN = max(WIDTHS) - 1

#: ASCII letters in lower case; every other ASCII byte reads as a space, 0 is padding.
_FOLD = np.array([32 if b < 128 and not chr(b).isalpha() else b + 32 if 65 <= b <= 90 else b
                  for b in range(256)], np.uint8)


def windows_of(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte windows (zero-padded, with a margin for the widest filter), the text that each
    belongs to, and the number of text bytes in each."""
    coded = [np.frombuffer(t.encode("utf-8", "replace"), np.uint8) for t in texts]
    counts = np.array([-(-len(c) // size) for c in coded], np.int64)
    flat = np.zeros(int(counts.sum()) * size, np.uint8)
    used = np.zeros(int(counts.sum()), np.int64)
    at = 0
    for c, n in zip(coded, counts, strict=True):
        flat[at * size:at * size + len(c)] = _FOLD[c]
        used[at:at + n] = size
        if n:
            used[at + n - 1] = len(c) - (n - 1) * size
        at += n
    return np.pad(flat.reshape(-1, size),
                  ((0, 0), (0, _MARGIN))), np.repeat(np.arange(len(texts)), counts), used


@dataclass
class ByteConvNet:
    """Filters as one table of weights per filter position and byte value."""

    classes: list[str]
    size: int = 256
    filters: int = 16
    seed: int = 7
    tables: dict[int, np.ndarray] = field(init=False)

    def __post_init__(self) -> None:
        rng = np.random.default_rng(self.seed)
        self.tables = {w: rng.normal(0, 0.3, (w, 256, self.filters)).astype(np.float32) for w in WIDTHS}
        for table in self.tables.values():
            table[:, 0] = 0  # padding
        self.dense = rng.normal(0, 0.2, (len(WIDTHS) * self.filters, len(self.classes))).astype(np.float32)
        self.bias = np.zeros(len(self.classes), np.float32)

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 6, batch: int = 128,
            rate: float = 0.01) -> ByteConvNet:
        """Adam on the cross-entropy; every class weighs the same."""
        rng = np.random.default_rng(self.seed)
        weight = (len(labels) / np.maximum(1, np.bincount(labels, minlength=len(self.classes)))
                  / len(self.classes))[labels]
        params = [*self.tables.values(), self.dense, self.bias]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for start in range(0, len(order), batch):
                some = order[start:start + batch]
                step += 1
                grads = self._gradients(windows[some], labels[some], weight[some].astype(np.float32))
                for p, g, (m, v) in zip(params, grads, moments, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        return self

    def _gradients(self, x: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        rows, columns = np.arange(len(x)), np.arange(self.filters)
        peaks, pooled = [], []
        for w, table in self.tables.items():
            response = sum(table[k][x[:, k:k + self.size]] for k in range(w))
            peaks.append(response.argmax(1))
            pooled.append(np.take_along_axis(response, peaks[-1][:, None], 1)[:, 0])
        hidden = np.maximum(np.concatenate(pooled, 1), 0)
        error = _softmax(hidden @ self.dense + self.bias)
        error[rows, labels] -= 1
        error *= weight[:, None] / len(x)
        back = (error @ self.dense.T) * (hidden > 0)
        grads = []
        for i, (w, table) in enumerate(self.tables.items()):
            grad, part = np.zeros_like(table), back[:, i * self.filters:(i + 1) * self.filters]
            for k in range(w):
                np.add.at(grad[k], (x[rows[:, None], peaks[i] + k], columns[None]), part)
            grad[:, 0] = 0
            grads.append(grad)
        return [*grads, hidden.T @ error, error.sum(0)]

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, ...]:
        """Summed weights of two neighbouring bytes, so that a look-up serves two positions."""
        def pair(a, b):
            return (a[:, None] + b[None]).reshape(-1, self.filters)

        two, three, four = (self.tables[w] for w in WIDTHS)
        return pair(*two), pair(*three[:2]), pair(*four[:2]), pair(*four[2:])

    def probabilities(self, windows: np.ndarray, batch: int = 512) -> np.ndarray:
        """Class probabilities of each window."""
        two, three, left, right = self._pairs
        out = [np.zeros((0, len(self.classes)), np.float32)]
        for start in range(0, len(windows), batch):
            x = windows[start:start + batch]
            ids = x[:, :-1].astype(np.int32) * 256 + x[:, 1:]
            here, later = ids[:, :self.size], ids[:, 2:2 + self.size]
            pooled = [two.take(here, 0).max(1)]
            response = three.take(here, 0)
            response += self.tables[3][2].take(x[:, 2:2 + self.size], 0)
            pooled.append(response.max(1))
            response = left.take(here, 0)
            response += right.take(later, 0)
            pooled.append(response.max(1))
            out.append(_softmax(np.maximum(np.concatenate(pooled, 1), 0) @ self.dense + self.bias))
        return np.concatenate(out)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         label_col: str = "lang",
                         per_language: int = 1500, chars: int = 600) -> ByteConvNet:
    """Fit the network on about ``per_language`` rows of each label, ``chars`` characters
    from a place of each text chosen by the hash of its id. Rows with a NULL or empty text or a NULL
    label teach nothing. Half of the windows are cut short, so that short texts are learned too."""
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                           F.col(label_col).alias("label"))
    start = F.pmod(F.xxhash64("id"), F.greatest(F.length("text") - chars, F.lit(0)) + 1) + 1
    taken = (sample_per_label(rows.where("length(text) > 0"), "label", "id", per_language)
             .select("id", "label", F.substring("text", start, F.lit(chars)).alias("text"))
             .orderBy("id", "text").toPandas())
    net = ByteConvNet(sorted(taken["label"].unique()))
    if not net.classes:
        return net
    windows, owner, used = windows_of(list(taken["text"]), net.size)
    rng = np.random.default_rng(net.seed)
    length = np.where(rng.random(len(used)) < 0.5, rng.integers(6, net.size + 1, len(used)), net.size)
    windows = np.where(np.arange(windows.shape[1])[None] < length[:, None], windows, 0).astype(np.uint8)
    return net.fit(windows, np.searchsorted(net.classes, taken["label"])[owner])


def predict_language(net: ByteConvNet, text: Column | str) -> Column:
    """Struct of ``lang_pred`` and ``score``, its probability, from the whole text.

    NULL texts and texts without a letter are ``und`` with score 0, and so is everything if
    the network learned no language.
    """

    @F.pandas_udf("lang_pred string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        lang, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if net.classes and t and any(c.isalpha() for c in t)]
        at, values = 0, list(texts)
        while at < len(known):  # some megabytes of text at a time
            some, n = [], 0
            while at < len(known) and n < 1 << 22:
                some.append(known[at])
                n += len(values[known[at]])
                at += 1
            windows, owner, used = windows_of([values[i] for i in some], net.size)
            total = np.zeros((len(some), len(net.classes)))
            np.add.at(total, owner, net.probabilities(windows) * used[:, None])
            total /= total.sum(1, keepdims=True)
            lang[some] = np.array(net.classes, object)[total.argmax(1)]
            score[some] = total.max(1)
        return pd.DataFrame({"lang_pred": lang, "score": np.minimum(score, 1.0)})

    # Spark may run a deterministic function again for every use of its result, as in a filter
    return of.asNondeterministic()(text)
