"""Language identification with a small bidirectional recurrent network.

The network reads the UTF-8 bytes of a text in windows. In each direction a
gated recurrent layer carries a state from byte to byte; at every position
both states together give a probability for each language. A document's
probabilities are the means over all its positions. Training runs
backpropagation through time in numpy, on a bounded sample of windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 96  # bytes that the network reads at once
STATE = 8  # size of a direction's state
SAMPLE_WINDOWS = 6000  # bound of the training sample, over all languages
STEPS, BATCH, RATE = 150, 192, 0.03
AT_ONCE = 4096  # windows that are read together
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")


@dataclass
class Direction:
    """Weights of one gated recurrent layer: rows are reset, update and candidate."""

    table: np.ndarray  # (256, 3 * state): what each byte adds, biases included
    inner: np.ndarray  # (3 * state, state)

    def step(self, seen: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state (state, windows) after the bytes ``seen``, and what backpropagation needs."""
        n = len(state)
        given, held = self.table.take(seen, axis=0, mode="clip").T, self.inner @ state
        gates = held[:2 * n] + given[:2 * n]
        np.tanh(gates, out=gates)  # the logistic function by way of tanh; the halved input is in the weights
        gates *= 0.5
        gates += 0.5
        candidate = gates[:n] * held[2 * n:]
        candidate += given[2 * n:]
        np.tanh(candidate, out=candidate)
        new = state - candidate
        new *= gates[n:]
        new += candidate
        return new, gates, candidate, held


@dataclass
class Network:
    languages: list[str]
    forward: Direction
    backward: Direction
    heads: np.ndarray  # (languages, 2 * state)
    bias: np.ndarray  # (languages, 1)

    def weights(self) -> list[np.ndarray]:
        return [self.forward.table, self.forward.inner, self.backward.table, self.backward.inner, self.heads, self.bias]

    def label(self, windows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Summed probabilities (windows, languages) over the first ``sizes``
        positions of each window of ``windows`` (windows, bytes)."""
        steps, n = windows.T.astype(np.intp), self.forward.inner.shape[1]
        state = np.zeros((n, len(windows)), np.float32)
        left = np.empty((len(steps), len(self.languages), len(windows)), np.float32)
        for t, seen in enumerate(steps):
            state = self.forward.step(seen, state)[0]
            np.matmul(self.heads[:, :n], state, out=left[t])
        state, total = np.zeros_like(state), np.zeros(left.shape[1:], np.float32)
        for t in range(len(steps) - 1, -1, -1):
            state = self.backward.step(steps[t], state)[0]
            odds = left[t]
            odds += self.heads[:, n:] @ state
            odds += self.bias
            np.exp(odds, out=odds)
            odds *= (t < sizes) / odds.sum(axis=0)
            total += odds
        return total.T


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=0))
    return x / x.sum(axis=0)


def train(texts: list[bytes], labels: list[str], seed: int = 3) -> Network:
    """Fit a network to windows of bytes; every position of a window should
    give the window's label. With no windows it knows no language."""
    rng, languages = np.random.default_rng(seed), sorted(set(labels))
    n, k = STATE, len(languages)

    def drawn(*shape: int, scale: float = 0.3) -> np.ndarray:
        return (rng.standard_normal(shape) * scale).astype(np.float32)

    net = Network(languages, Direction(drawn(256, 3 * n), drawn(3 * n, n)), Direction(drawn(256, 3 * n), drawn(3 * n, n)),
                  drawn(k, 2 * n), np.zeros((k, 1), np.float32))
    if not texts:
        return net
    windows = np.zeros((len(texts), WINDOW), np.uint8)
    for row, text in zip(windows, texts, strict=True):
        row[:len(text[:WINDOW])] = np.frombuffer(text[:WINDOW], np.uint8)
    sizes = np.array([min(len(t), WINDOW) for t in texts])
    truth = np.searchsorted(languages, labels)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights()]
    for step in range(1, STEPS + 1):
        pick = rng.integers(0, len(texts), BATCH)
        rate = RATE * (1 - step / (STEPS + 1))
        for w, g, (mean, square) in zip(net.weights(), gradients(net, windows[pick], sizes[pick], truth[pick]), moments, strict=True):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return net


def gradients(net: Network, windows: np.ndarray, sizes: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all positions, in the order of ``weights``."""
    steps, n = windows.T.astype(np.intp), net.forward.inner.shape[1]
    runs, order = [], range(len(steps))
    for side, times in ((net.forward, order), (net.backward, order[::-1])):
        state, run = np.zeros((n, len(windows)), np.float32), {}
        for t in times:
            new, *rest = side.step(steps[t], state)
            run[t] = (state, new, *rest)
            state = new
        runs.append(run)
    states = np.stack([np.concatenate([runs[0][t][1], runs[1][t][1]]) for t in order])
    wrong = softmax((net.heads @ states + net.bias).transpose(1, 0, 2))
    wrong[truth, :, np.arange(len(truth))] -= 1
    wrong *= (np.arange(len(steps))[:, None] < sizes) / np.float32(sizes.sum())
    wrong = wrong.transpose(1, 0, 2)  # (time, languages, windows)
    heads = np.einsum("tkb,tnb->kn", wrong, states, optimize=True)
    above = net.heads.T @ wrong
    out = []
    for side, run, times, part in ((net.forward, runs[0], order[::-1], slice(0, n)), (net.backward, runs[1], order, slice(n, 2 * n))):
        later, inner = np.zeros((n, len(windows)), np.float32), np.zeros_like(side.inner)
        given = np.empty((len(steps), 3 * n, len(windows)), np.float32)
        for t in times:
            before, _, gates, candidate, held = run[t]
            reset, update = gates[:n], gates[n:]
            later = later + above[t, part]
            into = later * (1 - update) * (1 - candidate * candidate)
            # d logistic(2x) / dx = 2 s (1 - s): the gates' input is halved
            given[t, :n] = 2 * into * held[2 * n:] * reset * (1 - reset)
            given[t, n:2 * n] = 2 * later * (before - candidate) * update * (1 - update)
            given[t, 2 * n:] = into
            back = np.concatenate([given[t, :2 * n], into * reset])
            inner += back @ before.T
            later = later * update + side.inner.T @ back
        flat, seen = given.transpose(1, 0, 2).reshape(3 * n, -1), steps.ravel()
        out += [np.stack([np.bincount(seen, row, 256) for row in flat], axis=1).astype(np.float32), inner]
    return [*out, heads, wrong.sum(axis=(0, 2))[:, None]]


def training_windows(docs: DataFrame, sample: int = SAMPLE_WINDOWS) -> tuple[list[bytes], list[str]]:
    """One window from a pseudorandom place of each labelled text; the
    ``sample`` windows with the smallest hash, a bounded random sample."""
    where = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int")
    cuts = (docs.where("lang is not null and text is not null").where(F.trim("text") != "")
            .select("lang", F.substring("text", where + 1, F.lit(WINDOW)).alias("cut"), F.xxhash64("text").alias("draw")))
    rows = cuts.orderBy("draw", "cut", "lang").limit(sample).collect()
    return [r.cut.encode() for r in rows], [r.lang for r in rows]


def document_scores(net: Network, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Language and its probability for each whole text. Texts with no letter are ``und`` with score 0."""
    raw = [t.encode() if t and LETTER.search(t) else b"" for t in texts]
    sizes = np.array([len(r) for r in raw], np.int64)
    counts = -(-sizes // WINDOW)
    first = np.cumsum(counts) - counts
    windows = np.zeros((int(counts.sum()), WINDOW), np.uint8)
    flat = windows.reshape(-1)
    for text, at in zip(raw, (first * WINDOW).tolist(), strict=True):
        flat[at:at + len(text)] = np.frombuffer(text, np.uint8)
    filled = np.full(len(windows), WINDOW)
    some = counts > 0
    filled[(first + counts - 1)[some]] = (sizes - (counts - 1) * WINDOW)[some]
    sums = np.zeros((len(raw), len(net.languages)))
    if len(windows) and net.languages:
        parts = [net.label(windows[i:i + AT_ONCE], filled[i:i + AT_ONCE]) for i in range(0, len(windows), AT_ONCE)]
        sums[some] = np.add.reduceat(np.concatenate(parts), first[some], axis=0, dtype=np.float64)
    else:
        some[:] = False
    means = sums / np.maximum(sizes, 1)[:, None]
    best = means.argmax(axis=1) if net.languages else np.zeros(len(raw), int)
    names = [net.languages[b] if s else UNDETERMINED for b, s in zip(best, some, strict=True)]
    return names, np.where(some, np.clip(means.max(axis=1, initial=0), 0, 1), 0.0)


def identify(docs: DataFrame, known: DataFrame | None = None, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` (a language of the training rows, or ``und``
    if the text is null or has no letter) and ``score``, its probability.

    The network learns from the rows of ``known`` (by default ``docs``) whose
    ``lang`` is not null; nothing but the text goes into a prediction. Every row
    stays; columns of these names are replaced.
    """
    net = train(*training_windows(docs if known is None else known))
    docs = docs.select([F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")])
    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = document_scores(net, batch.column(text_column).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(labelled, schema)
