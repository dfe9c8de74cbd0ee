"""Language of texts by a bidirectional gated recurrent network over bytes.

Texts are read in windows of WINDOW bytes, forwards and backwards.  Every
position gets a probability for each language, and a text's probabilities are
the mean over all its positions.  The network is trained in numpy by
backpropagation through time on a bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotbook.llm import textcols

WINDOW = 64
UNITS = 8
SLAB = 2048
UNKNOWN = "und"


def _squash(x: np.ndarray) -> np.ndarray:
    return x / (1 + np.abs(x))


@dataclass
class Network:
    """Weights of both directions: index 0 reads forwards, 1 backwards.

    Arrays have units first and windows last, so that numpy works on long rows.
    """

    languages: list[str]
    bytes: np.ndarray  # (2, 3 units, 256): input to update gate, reset gate and candidate
    states: np.ndarray  # (2, 3 units, units): the same from the state before
    labels: np.ndarray  # (2, languages, units)
    bias: np.ndarray  # (languages, 1)

    @classmethod
    def new(cls, languages: list[str], seed: int = 0) -> Network:
        draw = np.random.default_rng(seed).normal
        sizes = (2, 3 * UNITS, 256), (2, 3 * UNITS, UNITS), (2, len(languages), UNITS)
        weights = [draw(0, scale, size).astype(np.float32) for scale, size in zip((0.5, 0.4, 0.3), sizes)]
        return cls(languages, *weights, np.zeros((len(languages), 1), np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.bytes, self.states, self.labels, self.bias]

    def step(self, side: int, codes: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """(new state, update gate, reset gate, candidate, recurrent input) after one byte each."""
        given = self.bytes[side].take(codes, axis=1)
        before = self.states[side] @ state
        gates = _squash(given[: 2 * UNITS] + before[: 2 * UNITS])
        gates *= 0.5
        gates += 0.5
        update, reset = gates[:UNITS], gates[UNITS:]
        inner = before[2 * UNITS :]
        candidate = _squash(given[2 * UNITS :] + reset * inner)
        return candidate + update * (state - candidate), update, reset, candidate, inner

    def label(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probability of each language over all bytes of each row; zeros for empty rows."""
        sizes = np.diff(offsets)
        windows = -(-sizes // WINDOW)
        row = np.repeat(np.arange(len(sizes)), windows)
        begin = offsets[row] + (np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)) * WINDOW
        length = np.minimum(offsets[row + 1] - begin, WINDOW)
        turn = np.argsort(-length, kind="stable")  # longest first: the open ones are always in front
        total = np.zeros((len(sizes), len(self.languages)))
        for start in range(0, len(turn), SLAB):
            part = turn[start : start + SLAB]
            chance = self._label_windows(data, begin[part], length[part])
            for k, own in enumerate(chance):
                total[:, k] += np.bincount(row[part], own, len(sizes))
        return total / np.maximum(sizes, 1)[:, None]

    def _label_windows(self, data: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
        """(language, window): sums of the probabilities over each window's positions."""
        times = int(length[0])
        logits = np.empty((times, len(self.languages), len(begin)), np.float32)
        logits[:] = self.bias
        open_at = np.searchsorted(-length, -np.arange(times), "left")
        for side in (0, 1):
            state = np.zeros((UNITS, len(begin)), np.float32)
            for t, n in enumerate(open_at.tolist()):
                place = np.full(n, t) if side == 0 else length[:n] - 1 - t
                state = self.step(side, data[begin[:n] + place], state[:, :n])[0]
                if side == 0 or length[n - 1] == times:
                    logits[place[0], :, :n] += self.labels[side] @ state
                else:
                    logits[place, :, np.arange(n)] += (self.labels[side] @ state).T
        logits -= logits.max(1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(1, keepdims=True)
        logits *= (np.arange(times)[:, None] < length)[:, None]
        return logits.sum(0)

    def gradients(self, codes: np.ndarray, language: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """(loss, gradient of each weight) for windows (time, window) of known language."""
        times, count = codes.shape
        order = (np.arange(times), np.arange(times)[::-1])
        logits = np.zeros((times, len(self.languages), count), np.float32) + self.bias
        steps: list[list[tuple]] = [[], []]
        for side in (0, 1):
            state = np.zeros((UNITS, count), np.float32)
            for t in order[side]:
                new = self.step(side, codes[t], state)
                steps[side].append((state, *new))
                state = new[0]
                logits[t] += self.labels[side] @ state
        chance = np.exp(logits - logits.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        own = (slice(None), language, np.arange(count))
        loss = -float(np.log(chance[own] + 1e-9).mean())
        error = chance
        error[own] -= 1
        error /= times * count
        grads = [np.zeros_like(w) for w in self.weights()]
        grads[3] += error.sum((0, 2))[:, None]
        for side in (0, 1):
            back = np.zeros((UNITS, count), np.float32)
            given = np.zeros((3 * UNITS, times, count), np.float32)
            for t, (state, new, update, reset, candidate, inner) in zip(order[side][::-1], reversed(steps[side])):
                grads[2][side] += error[t] @ new.T
                back = back + self.labels[side].T @ error[t]
                inside = back * (1 - update) * (1 - np.abs(candidate)) ** 2
                # The gates are squash / 2 + 1/2, so their slope is (1 - |2 gate - 1|)^2 / 2.
                to_update = back * (state - candidate) * (1 - np.abs(2 * update - 1)) ** 2 / 2
                to_reset = inside * inner * (1 - np.abs(2 * reset - 1)) ** 2 / 2
                given[:, t] = np.concatenate((to_update, to_reset, inside))
                recurrent = np.concatenate((to_update, to_reset, inside * reset))
                grads[1][side] += recurrent @ state.T
                back = back * update + self.states[side].T @ recurrent
            for k in range(3 * UNITS):
                grads[0][side][k] = np.bincount(codes.ravel(), given[k].ravel(), 256)
        return loss, grads


def train(texts: list[bytes], languages: list[str], rounds: int = 120, rows: int = 256, seed: int = 0) -> Network:
    """Fit a network by Adam on windows drawn evenly over languages."""
    names = sorted(set(languages))
    network = Network.new(names, seed)
    windows: list[list[bytes]] = [[] for _ in names]
    for text, language in zip(texts, languages):
        own = windows[names.index(language)]
        own += [text[i : i + WINDOW] for i in range(0, len(text) - WINDOW + 1, WINDOW)] or [text.ljust(WINDOW)]
    tables = [np.frombuffer(b"".join(w), np.uint8).reshape(-1, WINDOW) for w in windows]
    rng = np.random.default_rng(seed)
    mean = [np.zeros_like(w) for w in network.weights()]
    square = [np.zeros_like(w) for w in network.weights()]
    for step in range(1, rounds + 1):
        language = rng.integers(len(names), size=rows)
        codes = np.stack([tables[k][rng.integers(len(tables[k]))] for k in language]).T
        rate = 0.03 * (1 - step / (rounds + 1)) + 0.001
        for w, g, m, s in zip(network.weights(), network.gradients(codes, language)[1], mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)
    return network


def labelled_sample(docs: DataFrame, per_language: int, sample_bytes: int) -> tuple[list[bytes], list[str]]:
    """About ``per_language`` texts of each language, chosen by a hash of doc_id, at most ``sample_bytes`` of each.

    Longer texts give windows spread over their whole length, placed by a hash of doc_id.
    """
    known = docs.where("lang is not null and text is not null and length(text) > 0")
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return [], []
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    pairs = [x for lang, n in counts.items() for x in (F.lit(lang), F.lit(per_language / n))]
    whole, size = F.encode("text", "UTF-8"), F.octet_length("text")
    count = max(sample_bytes // WINDOW, 1)
    windows = []
    for k in range(count):
        place = (k + F.pmod(F.xxhash64("doc_id", F.lit(k)), F.lit(1024)) / 1024) / count
        windows.append(F.substr(whole, (F.floor((size - WINDOW) * place) + 1).cast("int"), F.lit(WINDOW)))
    part = F.when(size <= sample_bytes, whole).otherwise(F.concat(*windows)).alias("part")
    rows = known.where(share < F.create_map(*pairs)[F.col("lang")]).select("doc_id", "lang", part).collect()
    rows.sort(key=lambda row: (row["doc_id"] is None, row["doc_id"], bytes(row["part"])))
    return [bytes(row["part"]) for row in rows], [row["lang"] for row in rows]


def identify_languages(
    docs: DataFrame, held_out: Column, per_language: int = 300, sample_bytes: int = 2000
) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every row of ``docs`` (doc_id, text, lang).

    The network learns from rows with a language for which ``held_out`` is false,
    a sample bounded by ``per_language`` texts of ``sample_bytes`` bytes; only the
    text goes into a prediction.  ``score`` is the mean probability of the
    predicted language over all positions.  Null texts and texts without a
    letter are UNKNOWN with score 0, as are all if no row has a language.
    Other columns are ignored.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    texts, languages = labelled_sample(docs.where(~held_out), per_language, sample_bytes)
    network = train(texts, languages) if texts else None
    letters = np.zeros(256, bool)
    letters[[*range(65, 91), *range(97, 123)]] = True

    def predict(batch: pa.RecordBatch) -> list[pa.Array]:
        data, offsets = textcols.flat(batch.column("text"))
        chance = network.label(data, offsets) if network else np.zeros((batch.num_rows, 1))
        lettered = textcols.row_sums(letters[data], offsets) > 0
        for row in np.flatnonzero(~lettered):
            lettered[row] = any(map(str.isalpha, data[offsets[row] : offsets[row + 1]].tobytes().decode("utf-8", "ignore")))
        lettered &= network is not None
        names = [network.languages[k] if ok else UNKNOWN for k, ok in zip(chance.argmax(1), lettered)]
        return [pa.array(names, pa.string()), pa.array(np.where(lettered, np.clip(chance.max(1), 0, 1), 0.0))]

    asked = docs.select("doc_id", held_out.alias("held_out"), "text")
    return textcols.extended(asked, "lang_pred string, score double", predict).drop("text")
