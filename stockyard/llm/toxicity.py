"""Toxicity scores of whole texts from a small recurrent network trained in numpy.

Each word gives the network three inputs: how much more often the word stands in toxic texts
than in others, and the largest and mean value of the same measure for its character
sequences, which carries over to inflected or newly compounded forms.  A bidirectional gated
recurrent network reads windows of words that overlap, attention pools its states, and the
score of a text is that of its most toxic window, so no part of a long text is left out.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.words import split_words, utf8_texts

WINDOW, STRIDE = 48, 36
HIDDEN = 8
TABLE_BITS = 20
INPUTS = 3
WINDOWS_AT_ONCE = 4096


def places(codes: np.ndarray) -> np.ndarray:
    """Table places of 64-bit codes."""
    return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)


def word_codes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table places of the words, of their sequences of four bytes (the space on either side
    counts as one), and where each word's sequences start."""
    joined = b" " + b" ".join(words) + b" " * 8
    size = len(joined) - 8
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8, size + 1) == 32)
    eight = np.ndarray((size,), "<u8", joined, strides=(1,))
    left = np.repeat(spaces[1:], np.diff(spaces)) - np.arange(size)
    grams = places(eight & np.uint64(0xFFFFFFFF))
    grams[left < 3] = 0
    starts = spaces[:-1]
    kept = np.minimum(np.diff(spaces), 8).astype(np.uint64) * np.uint64(8)
    begins = eight[starts] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - kept))
    return places(begins + np.add.reduceat(grams, starts) * np.uint64(0xD6E8FEB86659FD93)), grams, starts


def leaning(toxic: np.ndarray, clean: np.ndarray, share: float, weight: float = 10.0) -> np.ndarray:
    """Log ratio of how often toxic and clean texts hold something, drawn towards 0 for what
    few texts hold."""
    ratio = (toxic + weight * share) / (clean + weight * (1 - share))
    return np.log(ratio * (1 - share) / share).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """A gated recurrent network in both directions with attention pooling."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)
        self.weights = {
            "attend": draw(2 * HIDDEN, 1),
            "out": draw(2 * HIDDEN, 1),
            "bias": np.zeros(1, np.float32),
        }
        for way in "fb":
            self.weights |= {
                f"in_{way}": draw(INPUTS, 3 * HIDDEN),
                f"gates_{way}": draw(HIDDEN, 2 * HIDDEN),
                f"new_{way}": draw(HIDDEN, HIDDEN),
                f"bias_{way}": np.zeros(3 * HIDDEN, np.float32),
            }

    def read(self, inputs: np.ndarray, way: str, steps: list | None) -> np.ndarray:
        """States after each word, inputs being (word, window, input); ``steps`` collects what
        the gradient needs."""
        w, state = self.weights, np.zeros((inputs.shape[1], HIDDEN), np.float32)
        states = np.zeros((len(inputs), *state.shape), np.float32)
        for t in range(len(inputs)) if way == "f" else reversed(range(len(inputs))):
            given = inputs[t] @ w[f"in_{way}"] + w[f"bias_{way}"]
            gates = sigmoid(given[:, : 2 * HIDDEN] + state @ w[f"gates_{way}"])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[:, 2 * HIDDEN :] + (reset * state) @ w[f"new_{way}"])
            if steps is not None:
                steps.append((t, state, update, reset, new))
            state = state + update * (new - state)
            states[t] = state
        return states

    def forward(self, inputs: np.ndarray, held: np.ndarray, steps: dict | None = None):
        """(logit, attention, pooled, states) of windows; ``held`` marks their words."""
        ways = [self.read(inputs, way, None if steps is None else steps.setdefault(way, [])) for way in "fb"]
        states = np.concatenate(ways, axis=2)
        attention = np.where(held, (states @ self.weights["attend"])[:, :, 0], -1e9)
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = (attention[:, :, None] * states).sum(axis=0)
        return (pooled @ self.weights["out"])[:, 0] + self.weights["bias"], attention, pooled, states

    def gradients(self, inputs: np.ndarray, held: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over windows."""
        w, steps = self.weights, {}
        logit, attention, pooled, states = self.forward(inputs, held, steps)
        error = ((sigmoid(logit) - labels) / len(labels)).astype(np.float32)[:, None]
        grads = {name: np.zeros_like(value) for name, value in w.items()}
        grads["out"], grads["bias"] = pooled.T @ error, error.sum(axis=0)
        d_pooled = error @ w["out"].T
        d_attention = attention * ((states - pooled) * d_pooled).sum(axis=2)
        grads["attend"] = np.einsum("tb,tbh->h", d_attention, states)[:, None]
        d_states = attention[:, :, None] * d_pooled + d_attention[:, :, None] * w["attend"][:, 0]
        for way, part in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
            d_state = np.zeros_like(d_states[0, :, part])
            for t, state, update, reset, new in reversed(steps[way]):
                d_state = d_state + d_states[t, :, part]
                d_new = d_state * update * (1 - new**2)
                d_kept = d_new @ w[f"new_{way}"].T
                d_gates = np.concatenate(
                    [d_state * (new - state) * update * (1 - update), d_kept * state * reset * (1 - reset)], axis=1
                )
                d_given = np.concatenate([d_gates, d_new], axis=1)
                grads[f"in_{way}"] += inputs[t].T @ d_given
                grads[f"bias_{way}"] += d_given.sum(axis=0)
                grads[f"gates_{way}"] += state.T @ d_gates
                grads[f"new_{way}"] += (reset * state).T @ d_new
                d_state = d_state * (1 - update) + d_kept * reset + d_gates @ w[f"gates_{way}"].T
        return grads

    def train(self, inputs: np.ndarray, held: np.ndarray, labels: np.ndarray, epochs: int, seed: int = 0) -> None:
        """Fit by Adam on small batches of windows, given as (word, window, input)."""
        rng, step = np.random.default_rng(seed), 0
        mean = {name: np.zeros_like(value) for name, value in self.weights.items()}
        square = {name: np.zeros_like(value) for name, value in self.weights.items()}
        batches = max(1, len(labels) // 128)
        for _ in range(max(epochs, 400 // batches)):
            for some in np.array_split(rng.permutation(len(labels)), batches):
                step += 1
                for name, g in self.gradients(inputs[:, some], held[:, some], labels[some]).items():
                    mean[name] += 0.1 * (g - mean[name])
                    square[name] += 0.01 * (g**2 - square[name])
                    size = np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8
                    self.weights[name] -= 0.01 * mean[name] / (1 - 0.9**step) / size


@dataclass
class ToxicityModel:
    """Trained tables and network; a few megabytes, whatever the corpus holds."""

    words: np.ndarray
    grams: np.ndarray
    network: Network

    def inputs(self, text: bytes) -> np.ndarray:
        """The network's inputs for every word of a text."""
        parts = [np.zeros((0, INPUTS), np.float32)]
        for words in split_words(text):
            if words:
                codes, grams, starts = word_codes(words)
                values = self.grams[grams]
                mean = np.add.reduceat(values, starts) / np.diff(np.append(starts, len(values)))
                parts.append(np.stack([self.words[codes], np.maximum.reduceat(values, starts), mean], axis=1))
        return np.concatenate(parts)

    def score(self, texts: pa.Array) -> np.ndarray:
        """The score of each text: that of its highest-scoring window."""
        scores = np.zeros(len(texts))
        owners, waiting = [], []

        def read() -> None:
            if waiting:
                logit = self.network.forward(*stacked(waiting))[0]
                np.maximum.at(scores, owners, sigmoid(logit))
            owners.clear()
            waiting.clear()

        for owner, text in enumerate(utf8_texts(texts)):
            for window in windows(self.inputs(text)):
                owners.append(owner)
                waiting.append(window)
                if len(waiting) == WINDOWS_AT_ONCE:
                    read()
        read()
        return scores


def windows(inputs: np.ndarray) -> list[np.ndarray]:
    """Overlapping windows that together hold every word; one for a text without words."""
    return [inputs[at : at + WINDOW] for at in range(0, max(1, len(inputs) - WINDOW + STRIDE), STRIDE)]


def stacked(some: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Windows as one (word, window, input) array, and which places hold a word."""
    sizes = np.array([len(window) for window in some])
    held = np.arange(WINDOW) < sizes[:, None]
    inputs = np.zeros((len(some), WINDOW, INPUTS), np.float32)
    inputs[held] = np.concatenate(some)
    return np.ascontiguousarray(inputs.transpose(1, 0, 2)), held.T


def fit(texts: list[str], labels: np.ndarray, epochs: int = 12) -> ToxicityModel:
    """Train on labelled texts.  Half of them give the tables of words and character
    sequences, the other half trains the network, so that it learns how far to trust the
    tables on texts they have not seen.  Without texts of both kinds the model scores every
    text alike: 1 if all are toxic, else 0."""
    model = ToxicityModel(np.zeros(1 << TABLE_BITS, np.float32), np.zeros(1 << TABLE_BITS, np.float32), Network())
    labels = np.asarray(labels, np.float32)
    if len(set(labels.tolist())) < 2:
        model.network.weights["out"][:] = 0
        model.network.weights["bias"][:] = 30 if labels.any() else -30
        return model
    order = np.argsort(labels, kind="stable")
    tables, rest = order[::2], order[1::2]
    held = np.zeros((2, 2, 1 << TABLE_BITS), np.float32)
    for k in tables:
        for words in split_words(texts[k].encode()):
            if words:
                codes, grams, _ = word_codes(words)
                held[0, int(labels[k]), np.unique(codes)] += 1
                held[1, int(labels[k]), np.unique(grams)] += 1
    share = float(np.clip(labels[tables].mean(), 0.001, 0.999))
    model.words = leaning(held[0, 1], held[0, 0], share)
    model.grams = leaning(held[1, 1], held[1, 0], share)
    model.grams[0] = 0
    chosen = []
    for k in rest:
        some = windows(model.inputs(texts[k].encode()))
        chosen.append(max(some, key=lambda window: np.maximum(window, 0).sum()))
    model.network.train(*stacked(chosen), labels[rest], epochs)
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept back from training: one in five, by its id."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 5 == 0, F.lit(False))


def train_on_labels(
    documents: DataFrame, labels: DataFrame, most_texts: int = 12_000, most_bytes: int = 12_000
) -> ToxicityModel:
    """Train on a bounded sample of the labelled documents that are not held out: at most
    ``most_texts`` of them, chosen by a hash of the id, and only texts of up to
    ``most_bytes``, in which a label says most about each word.  ``labels`` needs doc_id and
    toxic (0 or 1); an id with several labels is toxic if any of them says so."""
    sample = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_texts)
    )
    rows = (
        documents.select("doc_id", "text")
        .where(F.octet_length("text") <= most_bytes)
        .join(F.broadcast(sample), "doc_id")
        .orderBy(F.xxhash64("doc_id"), F.xxhash64("text"))
        .limit(most_texts)
        .select("text", "toxic")
        .collect()
    )
    return fit([row["text"] for row in rows], np.array([row["toxic"] for row in rows]))


def toxicity_score(text: Column, model: ToxicityModel, spark) -> Column:
    """Scores from 0 to 1 of a text column; a null text is scored as an empty one."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(shared.value.score(texts))

    return score(text)


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 for a score of 0.5 or more) for each row of
    ``documents``, from a model trained on ``labels``.

    A null or empty text has no words and gets the score of such texts; equal texts score alike;
    an empty table gives no rows.  Without labels of both kinds all texts score alike.
    """
    model = train_on_labels(documents, labels)
    score = toxicity_score(F.col("text"), model, documents.sparkSession)
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with a score below 0.5, with all their columns; nulls, empty texts and
    repeated rows as in ``toxicity_report``."""
    model = train_on_labels(documents, labels)
    return documents.where(toxicity_score(F.col("text"), model, documents.sparkSession) < 0.5)
