"""Language of documents by a bidirectional gated recurrent network over bytes.

The network reads whole texts byte by byte in both directions and gives every position a probability for
each language. It reads in windows that overlap by ``MARGIN`` bytes on either side, so a position knows the words
around it. A document's probabilities are the means over the positions of its letters.

The network is small and trained here, by backpropagation through time in numpy, on a bounded
sample of labelled documents: about ``SAMPLE_DOCS`` of each language and ``SAMPLE_WINDOWS`` windows of each
document, both picked by hash from the whole table and the whole text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.arrays import Block, map_texts, mix, piece_hash, row_of, spread
from starload.session import stored

SAMPLE_DOCS = 400
SAMPLE_WINDOWS = 6
# Bytes of a text that a window labels, and bytes that it reads before and after them.
CORE = 80
MARGIN = 8
# Windows read together.
TOGETHER = 2048
UNKNOWN = "und"
# Languages with fewer labelled documents have no least score.
FEW_DOCS = 40
# Ids that may be sent to every task; beyond it, documents meet them by a shuffle.
BROADCAST_IDS = 2_000_000

LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def cores(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of the parts that the windows label; together they are all bytes."""
    sizes = np.diff(block.offsets)
    first = np.concatenate([[0], np.cumsum(-(-sizes // CORE))])
    row = row_of(first)
    starts = block.offsets[row] + spread(np.zeros(len(sizes), np.int64), np.diff(first)) * CORE
    return starts, np.minimum(starts + CORE, block.offsets[row + 1]), row


def windows(block: Block, starts: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Lower-case bytes of the windows around some cores, one a row; beyond the text's ends they are 0."""
    at = starts[:, None] + np.arange(-MARGIN, CORE + MARGIN)
    inside = (at >= block.offsets[row][:, None]) & (at < block.offsets[row + 1][:, None])
    return np.where(inside, LOWER[block.data.take(at, mode="clip")], 0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class ByteNetwork:
    """Recurrent units with one gate in both directions, and a softmax over languages at each byte.

    The gate of a unit decides both how much of its state goes into the new value and how much that value counts.
    """

    def __init__(self, languages: list[str], units: int = 8, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.languages, self.units = languages, units
        small = lambda *shape: draw.normal(0, 1 / np.sqrt(units), shape).astype(np.float32)
        self.weights = {"out": small(2 * units, len(languages)), "bias": np.zeros(len(languages), np.float32)}
        for way in ("on", "back"):  # of the gates, then of the new values
            self.weights |= {f"{way}_in": small(2, 256, units), f"{way}_state": small(2, units, units)}

    def _read(self, way: str, texts: np.ndarray, steps: list | None = None) -> np.ndarray:
        """States after each byte of equally long texts, ``(length, texts, units)``."""
        inputs, state_in = self.weights[f"{way}_in"], self.weights[f"{way}_state"]
        h = np.zeros((len(texts), self.units), np.float32)
        states = np.empty((texts.shape[1], *h.shape), np.float32)
        for t in range(texts.shape[1]) if way == "on" else reversed(range(texts.shape[1])):
            x, s = inputs.take(texts[:, t], 1, mode="clip"), h @ state_in
            gate = _sigmoid(x[0] + s[0])
            new = np.tanh(x[1] + gate * s[1])
            if steps is not None:
                steps.append((t, h, gate, new, s[1]))
            h = h + gate * (new - h)
            states[t] = h
        return states

    def probabilities(self, texts: np.ndarray, on: list | None = None, back: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities at each byte, ``(length, texts, languages)``, and the states behind them."""
        states = np.concatenate([self._read("on", texts, on), self._read("back", texts, back)], 2)
        scores = np.exp(np.clip(states @ self.weights["out"] + self.weights["bias"], -40, 40))
        return scores / (scores @ np.ones((scores.shape[2], 1), np.float32)), states

    def gradients(self, texts: np.ndarray, labels: np.ndarray) -> tuple[dict, float]:
        """Gradients of the mean cross-entropy over the positions of letters, by backpropagation through time."""
        on, back, u = [], [], self.units
        p, states = self.probabilities(texts, on, back)
        every = np.arange(len(texts))
        weight = LETTERS[texts].T / np.float32(LETTERS[texts].sum())
        loss = float(-(np.log(p[:, every, labels] + 1e-9) * weight).sum())
        p[:, every, labels] -= 1
        p *= weight[..., None]
        out = {"out": np.tensordot(states, p, ((0, 1), (0, 1))), "bias": p.sum((0, 1))}
        errors = p @ self.weights["out"].T
        for way, steps, error in (("on", on, errors[..., :u]), ("back", back, errors[..., u:])):
            state_in = self.weights[f"{way}_state"]
            d_in, d_state, dh = np.zeros_like(self.weights[f"{way}_in"]), np.zeros_like(state_in), 0
            for t, h, gate, new, s in reversed(steps):
                dh = dh + error[t]
                d_new = dh * gate * (1 - new * new)
                d_gate = (dh * (new - h) + d_new * s) * gate * (1 - gate)
                np.add.at(d_in[0], texts[:, t], d_gate)
                np.add.at(d_in[1], texts[:, t], d_new)
                d_s = np.stack([d_gate, d_new * gate])
                d_state += h.T @ d_s
                dh = dh * (1 - gate) + (d_s @ state_in.transpose(0, 2, 1)).sum(0)
            out |= {f"{way}_in": d_in, f"{way}_state": d_state}
        return out, loss

    def train(self, texts: np.ndarray, labels: np.ndarray, steps: int = 300, batch: int = 128, rate: float = 0.02) -> float:
        """Adam over random batches of equally long texts with letters; returns the mean loss of the last tenth."""
        draw, losses = np.random.default_rng(1), []
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            some = draw.integers(0, len(texts), batch)
            slopes, loss = self.gradients(texts[some], labels[some])
            losses.append(loss)
            for name, g in slopes.items():
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.01 * (g * g - square[name])
                fit = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                self.weights[name] -= (fit * mean[name] / (np.sqrt(square[name]) + 1e-6)).astype(np.float32)
        return float(np.mean(losses[-(steps // 10 or 1) :]))


def _some_labelled(docs: DataFrame, label: str, key: str, text: str, sample_docs: int) -> DataFrame | None:
    """``(label, text)`` of about ``sample_docs`` documents of each language; None if none has a label."""
    rows = docs.where(F.col(label).isNotNull() & F.col(text).isNotNull()).select(
        F.col(label).cast("string").alias("label"), F.col(text).alias("text"), F.xxhash64(F.col(key)).alias("pick"))
    counts = rows.groupBy("label").count().collect()  # a row for each language
    if not counts:
        return None
    share = F.lit(0.0)
    for row in counts:
        share = F.when(F.col("label") == row["label"], min(1.0, sample_docs / row["count"])).otherwise(share)
    return rows.where(F.abs(F.col("pick") % 1_000_000) < share * 1_000_000).select("label", "text")


def sample_windows(docs: DataFrame, label: str = "lang", key: str = "doc_id", text: str = "text",
                   sample_docs: int = SAMPLE_DOCS) -> tuple[list[bytes], list[str]]:
    """Windows with letters and their documents' labels, from a bounded sample of labelled documents."""
    some = _some_labelled(docs, label, key, text, sample_docs)
    if some is None:
        return [], []

    def make(batch: pa.RecordBatch, block: Block) -> dict:
        starts, ends, row = cores(block)
        letters = np.concatenate([[0], np.cumsum(LETTERS[block.data])])
        has = letters[ends] > letters[starts]
        starts, ends, row = starts[has], ends[has], row[has]
        order = np.lexsort((mix(piece_hash(block.data, starts, ends)), row))
        first = np.searchsorted(row[order], np.arange(len(batch) + 1))
        own = [order[a : min(b, a + SAMPLE_WINDOWS)] for a, b in zip(first[:-1], first[1:])]
        return {"label": batch.column("label"),
                "windows": pa.array([[w.tobytes() for w in windows(block, starts[k], row[k])] for k in own], pa.list_(pa.binary()))}

    found = map_texts(some, make, "label string, windows array<binary>").orderBy("label", F.hash("windows")).collect()
    return [bytes(w) for r in found for w in r["windows"]], [r["label"] for r in found for _ in r["windows"]]


def train_network(docs: DataFrame, label: str = "lang", key: str = "doc_id", text: str = "text") -> ByteNetwork | None:
    """A network for the languages in ``label``; None if no document has both a label and letters."""
    texts, labels = sample_windows(docs, label, key, text)
    if not texts:
        return None
    names = sorted(set(labels))
    network = ByteNetwork(names)
    network.train(np.frombuffer(b"".join(texts), np.uint8).reshape(len(texts), -1), np.searchsorted(names, labels))
    return network


def pooled(network: ByteNetwork, block: Block) -> np.ndarray:
    """Mean probabilities over the letters of each text; zeros where it has none."""
    starts, _, row = cores(block)
    texts, core = len(block.offsets) - 1, slice(MARGIN, MARGIN + CORE)
    sums = np.zeros((texts, len(network.languages) + 1))
    for k in range(0, len(starts), TOGETHER):
        own = row[k : k + TOGETHER]
        read = windows(block, starts[k : k + TOGETHER], own)
        letters = LETTERS[read[:, core]].T.astype(np.float32)
        found = np.einsum("twl,tw->wl", network.probabilities(read)[0][core], letters)
        np.add.at(sums, own, np.column_stack([found, letters.sum(0)]))
    return sums[:, :-1] / np.maximum(sums[:, -1:], 1)


def identify(docs: DataFrame, network: ByteNetwork | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, lang_pred, score)`` for each whole text, read from the text alone.

    A text that is NULL or has no letters gets ``und`` and 0. Other columns are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(key, F.col(text).alias("text"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    if network is None:
        return rows.select(key, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    names = np.array(network.languages)

    def make(batch: pa.RecordBatch, block: Block) -> dict:
        means = pooled(network, block)
        lettered = batch.column("lettered").to_numpy(zero_copy_only=False)
        return {key: batch.column(key), "lang_pred": np.where(lettered, names[means.argmax(1)], UNKNOWN),
                "score": np.where(lettered, np.clip(means.max(1), 0, 1), 0.0)}

    return map_texts(rows, make, f"{key} {kind}, lang_pred string, score double")


def train_with_limits(docs: DataFrame, label: str = "lang", key: str = "doc_id", text: str = "text") -> tuple[ByteNetwork | None, dict[str, float]]:
    """A network for all languages in ``label``, and the least score of texts in each.

    The least scores come from all labelled documents that are held out and that the network labels right: one in a
    thousand scores less. They are set a tenth lower, as texts without a label may be rarer. A language
    with few documents has none held out and no least score.
    """
    counts = docs.where(F.col(label).isNotNull() & F.col(text).isNotNull()).groupBy(F.col(label).cast("string").alias("label")).count()
    many = [row["label"] for row in counts.where(F.col("count") >= FEW_DOCS).collect()]  # a row for each language
    apart = held_out(key) & F.coalesce(F.col(label).cast("string").isin(many), F.lit(False))
    network = train_network(docs.where(~apart), label, key, text)
    if network is None or not many:
        return network, {}
    labelled = docs.where(apart & F.col(text).isNotNull()).select(F.col(label).cast("string").alias("label"), F.col(text).alias("text"))
    right = identify(labelled, network, "label").where("lang_pred = label")
    rows = right.groupBy("label").agg(F.percentile_approx("score", 0.001).alias("least")).collect()
    return network, {row["label"]: 0.9 * row["least"] for row in rows}


def recognised(docs: DataFrame, network: ByteNetwork | None, least_scores: dict[str, float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with all their columns, but for those without a language or with less than its least score.

    Rows that share an id go together; a document without an id stays.
    """
    found = identify(docs, network, key, text)
    limits = F.create_map(*(F.lit(x) for pair in ({UNKNOWN: 0.0} | least_scores).items() for x in pair))
    low = F.col("score") < F.coalesce(F.try_element_at(limits, F.col("lang_pred")), F.lit(0.0))
    rejected = stored(found.where((F.col("lang_pred") == UNKNOWN) | low).select(F.col(key).alias("_rejected")), "rejected")
    few = rejected.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(rejected) if few else rejected, F.col(key) == F.col("_rejected"), "left_anti")


def held_out(key: str = "doc_id") -> F.Column:
    """A quarter of the documents, by a checksum of their id, kept apart to test what a network learned."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_held_out(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``identify`` with a network that learned from the documents not held out."""
    network = train_network(docs.where(~held_out(key)), key=key)
    return identify(docs, network, key).select(key, held_out(key).alias("held_out"), "lang_pred", "score")
