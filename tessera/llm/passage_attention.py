"""Document quality by attention over passages (multiple-instance learning).

Only whole documents are labelled, while what makes a document bad may stand in
a few of its passages.  Each passage (``PASSAGE_WORDS`` words) is encoded as a
vector ``h`` of measurements passed through a learned layer.  Gated attention
weighs the passages, ``a_k ~ exp(w . (tanh(V h_k) * sigmoid(U h_k)))``, and a
logistic unit scores the weighted mean.  Encoder, attention and score are
trained together from the documents' labels.

Training uses at most ``Settings.sample_documents`` labelled documents, drawn by
a hash of their ids, so the driver holds a bounded set of small vectors.  Every
document is scored over all of its passages.

NULL texts count as empty; an empty text is one passage without words.  Rows
without a label are only scored, labels that are NULL are not used, and one of
repeated labels counts.  Without both classes in the sample there is nothing to
learn, and an error says so.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PASSAGE_WORDS = 100
#: Signs whose share of a passage is measured.
SIGNS = (b"|", b"!", b"#", b"$", b"%", b"&", b"*", b"<>{}[]\\^~=_", b".", b",", b";:?", b"'\"()-", b"0123456789")
_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = _UPPER.lower()
N_MEASURES = len(SIGNS) + 10


@dataclass(frozen=True)
class Settings:
    """Bound of the training sample and how the model is trained."""

    sample_documents: int = 6000
    hidden: int = 16
    attention: int = 8
    steps: int = 400
    rate: float = 0.02
    decay: float = 1e-4
    seed: int = 7


def measure(words: list[bytes]) -> list[float]:
    """Measurements of one passage."""
    text = b" ".join(words)
    size = len(text) or 1
    n = len(words) or 1

    def share(signs: bytes) -> float:
        return (len(text) - len(text.translate(None, signs))) / size

    distinct = len(set(words))
    pairs = len(set(zip(words, words[1:], strict=False)))
    longest = max(map(len, words), default=0)
    return [
        *[min(1.0, 10 * share(signs)) for signs in SIGNS],
        share(_UPPER), share(_LOWER), len(words) / PASSAGE_WORDS, min(size / n, 20) / 20, min(longest, 60) / 60,
        distinct / n, (pairs + 1) / n, float(not words), float(len(words) < 5), float(len(words) < 20),
    ]


def passages(text: str) -> np.ndarray:
    """One row of measurements for each passage."""
    words = text.encode().split()
    return np.array([measure(words[i : i + PASSAGE_WORDS]) for i in range(0, len(words) or 1, PASSAGE_WORDS)], np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Model:
    """Encoder, gated attention and score."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """``x`` holds the passages of all documents one after another, ``first`` each document's first row."""
        w = self.weights
        counts = np.diff(np.append(first, len(x)))
        h = np.tanh((x - w["mean"]) / w["scale"] @ w["E"] + w["e"])
        t, g = np.tanh(h @ w["V"]), _sigmoid(h @ w["U"])
        energy = (t * g) @ w["w"]
        energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, first), counts))
        a = energy / np.repeat(np.add.reduceat(energy, first), counts)
        z = np.add.reduceat(a[:, None] * h, first)
        return {"counts": counts, "h": h, "t": t, "g": g, "a": a, "z": z, "p": _sigmoid(z @ w["c"] + w["b"])}

    def score(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self._forward(x, first)["p"]

    @classmethod
    def train(cls, x: np.ndarray, first: np.ndarray, labels: np.ndarray, settings: Settings) -> Model:
        """Full-batch training with Adam on the logistic loss."""
        if len(np.unique(labels)) < 2:
            raise ValueError("the labelled sample must have documents of both classes")
        random = np.random.default_rng(settings.seed)

        def draw(*shape: int) -> np.ndarray:
            return random.normal(0, shape[0] ** -0.5, shape)

        fixed = {"mean": x.mean(0), "scale": x.std(0) + 1e-3}
        learned = {
            "E": draw(x.shape[1], settings.hidden), "e": np.zeros(settings.hidden),
            "V": draw(settings.hidden, settings.attention), "U": draw(settings.hidden, settings.attention),
            "w": draw(settings.attention), "c": draw(settings.hidden), "b": np.zeros(()),
        }
        model = cls(fixed | learned)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in learned.items()}
        inputs = (x - fixed["mean"]) / fixed["scale"]
        for step in range(1, settings.steps + 1):
            for name, slope in model._slopes(inputs, model._forward(x, first), labels).items():
                slope = slope + settings.decay * model.weights[name]
                m, v = moments[name]
                m, v = moments[name] = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
                fit = (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
                model.weights[name] = model.weights[name] - settings.rate * fit
        return model

    def _slopes(self, inputs: np.ndarray, f: dict[str, np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        w, h, t, g, a = self.weights, f["h"], f["t"], f["g"], f["a"]
        error = (f["p"] - labels) / len(labels)
        dz = np.repeat(error[:, None] * w["c"], f["counts"], axis=0)
        da = (dz * h).sum(1)
        first = np.append(0, np.cumsum(f["counts"])[:-1])
        denergy = a * (da - np.repeat(np.add.reduceat(a * da, first), f["counts"]))
        dt = denergy[:, None] * w["w"] * g * (1 - t**2)
        dg = denergy[:, None] * w["w"] * t * g * (1 - g)
        dh = (a[:, None] * dz + dt @ w["V"].T + dg @ w["U"].T) * (1 - h**2)
        return {
            "E": inputs.T @ dh, "e": dh.sum(0), "V": h.T @ dt, "U": h.T @ dg, "w": (t * g).T @ denergy,
            "c": f["z"].T @ error, "b": error.sum(),
        }


def _stack(bags: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(bags), np.append(0, np.cumsum([len(b) for b in bags])[:-1]).astype(np.int64)


def _measure_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [passages(text.as_py() or "").tobytes() for text in batch["text"]]
        yield pa.RecordBatch.from_pydict({"label": batch["label"], "passages": pa.array(vectors, pa.binary())})


def train(docs: DataFrame, labels: DataFrame, label: str, settings: Settings = Settings()) -> Model:
    """Fit a model to the 0/1 column ``label`` of ``labels``, which names documents by doc_id."""
    order = F.xxhash64("doc_id")
    sample = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
        .orderBy(order, "doc_id").limit(settings.sample_documents)
    )
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "label", "text")
        .mapInArrow(_measure_texts, "label double, passages binary").toArrow()
    )
    if not len(rows):
        raise ValueError("no document has a label")
    # Sorted, so that the order in which tasks end changes nothing.
    bags = sorted(zip(rows["passages"].to_pylist(), rows["label"].to_pylist(), strict=True))
    x, first = _stack([np.frombuffer(b, np.float32).reshape(-1, N_MEASURES) for b, _ in bags])
    return Model.train(x.astype(np.float64), first, np.array([y for _, y in bags]), settings)


def score(docs: DataFrame, model: Model, columns: Sequence[str] | None = None, name: str = "score") -> DataFrame:
    """``columns`` of ``docs`` (all unless given) and the likelihood of label 1 in the new column ``name``."""
    columns = list(docs.columns if columns is None else columns)
    schema = T.StructType([*[docs.schema[c] for c in columns], T.StructField(name, T.DoubleType())])
    weights = {k: np.asarray(v) for k, v in model.weights.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(weights)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                scores = model.score(*_stack([passages(text.as_py() or "") for text in part["text"]]))
                yield part.select(columns).append_column(name, pa.array(scores, pa.float64()))

    return docs.select(*dict.fromkeys([*columns, "text"])).mapInArrow(run, schema)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that is kept from training."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds == 0
