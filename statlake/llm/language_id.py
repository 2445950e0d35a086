"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the bytes of one word at a time, forwards and backwards, and
gives every byte position a chance for each language.  A document's chances pool
those of all its positions by their mean logarithm.  Because a word is read without
its neighbours, a worker evaluates each distinct word once and then only looks up
its pooled positions, so whole texts of any length are judged.

The network is trained here by backpropagation through time, in numpy, on words drawn
from about ``SAMPLE_ROWS`` labelled documents for each language.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.batches import slices, texts_of
from statlake.operators.joins import join_checked
from statlake.sources.tables import read_table

SAMPLE_ROWS = 400
SAMPLE_WORDS = 150
HIDDEN = 24
# Longer words are read in pieces of this many bytes.
PIECE = 24
CACHE_WORDS = 400_000
UNKNOWN = "und"

# ASCII characters that are no letters separate words.
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    """Lower-cased words in UTF-8, cut at ASCII characters that are no letters."""
    return text.lower().encode().translate(_LETTERS_ONLY).split()


def pieces_of(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as padded rows of bytes, the lengths of the rows, and the word each belongs to."""
    parts, owner = [], []
    for k, word in enumerate(words):
        for start in range(0, len(word), PIECE):
            parts.append(word[start:start + PIECE])
            owner.append(k)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    width = int(lengths.max(initial=1))
    rows = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in parts), np.uint8)
    return rows.reshape(len(parts), width), lengths, np.array(owner, np.int64)


def backwards(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each position of each row, the mirrored position; padding stays in place."""
    at = np.arange(rows.shape[1])
    return np.where(at < lengths[:, None], lengths[:, None] - 1 - at, at)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class ByteNetwork:
    """Two gated recurrent layers, one for each direction, and a softmax at every byte."""

    def __init__(self, n_labels: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.15).astype(np.float32)
        self.p = {"out": draw(2 * HIDDEN, n_labels), "bias": np.zeros(n_labels, np.float32)}
        for way in "fb":  # forwards, backwards; gates: update, reset, candidate
            self.p |= {f"x{way}": draw(256, 3 * HIDDEN), f"u{way}": draw(HIDDEN, 2 * HIDDEN),
                       f"c{way}": draw(HIDDEN, HIDDEN)}

    def _read(self, way: str, rows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The hidden state after each byte, rows x positions x HIDDEN."""
        x, u, c = (self.p[k + way] for k in "xuc")
        state = np.zeros((len(rows), HIDDEN), np.float32)
        states = np.empty((*rows.shape, HIDDEN), np.float32)
        for t in range(rows.shape[1]):
            given = x[rows[:, t]]
            gates = _sigmoid(given[:, :2 * HIDDEN] + state @ u)
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            candidate = np.tanh(given[:, 2 * HIDDEN:] + (reset * state) @ c)
            if keep is not None:
                keep.append((state, update, reset, candidate))
            state = state + update * (candidate - state)
            states[:, t] = state
        return states

    def log_chances(self, rows: np.ndarray, lengths: np.ndarray, keep: tuple | None = None):
        """Log-probabilities at every position, and the states they were made from."""
        mirror = backwards(rows, lengths)
        ahead = self._read("f", rows, keep and keep[0])
        back = self._read("b", np.take_along_axis(rows, mirror, 1), keep and keep[1])
        states = np.concatenate([ahead, np.take_along_axis(back, mirror[..., None], 1)], 2)
        score = states @ self.p["out"] + self.p["bias"]
        score -= score.max(2, keepdims=True)
        return score - np.log(np.exp(score).sum(2, keepdims=True)), states, mirror

    def gradients(self, rows: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean cross-entropy over all positions, by backpropagation through time."""
        keep: tuple = ([], [])
        logs, states, mirror = self.log_chances(rows, lengths, (keep[0], keep[1]))
        wrong = np.exp(logs)
        wrong[np.arange(len(rows)), :, labels] -= 1
        wrong *= (np.arange(rows.shape[1]) < lengths[:, None])[..., None] / lengths.sum()
        slopes = {"out": np.einsum("nth,ntl->hl", states, wrong), "bias": wrong.sum((0, 1))}
        into = wrong @ self.p["out"].T
        slopes |= self._back("f", rows, into[..., :HIDDEN], keep[0])
        return slopes | self._back("b", np.take_along_axis(rows, mirror, 1),
                                   np.take_along_axis(into[..., HIDDEN:], mirror[..., None], 1), keep[1])

    def _back(self, way: str, rows: np.ndarray, into: np.ndarray, kept: list) -> dict[str, np.ndarray]:
        u, c = self.p["u" + way], self.p["c" + way]
        slope_x, slope_u, slope_c = np.zeros_like(self.p["x" + way]), np.zeros_like(u), np.zeros_like(c)
        later = np.zeros((len(rows), HIDDEN), np.float32)
        for t in range(rows.shape[1] - 1, -1, -1):
            state, update, reset, candidate = kept[t]
            d = later + into[:, t]
            d_candidate = d * update * (1 - candidate * candidate)
            through = d_candidate @ c.T
            d_gates = np.hstack([d * (candidate - state) * update * (1 - update),
                                 through * state * reset * (1 - reset)])
            later = d * (1 - update) + through * reset + d_gates @ u.T
            slope_c += (reset * state).T @ d_candidate
            slope_u += state.T @ d_gates
            np.add.at(slope_x, rows[:, t], np.hstack([d_gates, d_candidate]))
        return {"x" + way: slope_x, "u" + way: slope_u, "c" + way: slope_c}


def train(words: list[bytes], labels: np.ndarray, n_labels: int, steps: int = 400, batch: int = 256,
          rate: float = 0.01, seed: int = 1) -> ByteNetwork:
    """Fit the network to labelled words with Adam steps on random batches."""
    network, rng = ByteNetwork(n_labels, seed), np.random.default_rng(seed)
    rows, lengths, owner = pieces_of(words)
    labels = labels[owner]
    first = {k: np.zeros_like(v) for k, v in network.p.items()}
    second = {k: np.zeros_like(v) for k, v in network.p.items()}
    for step in range(1, steps + 1):
        at = rng.integers(0, len(rows), batch)
        width = lengths[at].max()
        slopes = network.gradients(rows[at, :width], lengths[at], labels[at])
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, slope in slopes.items():
            first[k] += 0.1 * (slope - first[k])
            second[k] += 0.01 * (slope * slope - second[k])
            scale = np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8
            network.p[k] -= (pace / (1 - 0.9 ** step) * first[k] / scale).astype(np.float32)
    return network


class PooledWords:
    """For each word met: the sum of its positions' log-chances, and their number."""

    def __init__(self, network: ByteNetwork):
        self.network = network
        self.clear()

    def clear(self) -> None:
        self.places: dict[bytes, int] = {}
        self.sums = np.zeros((0, len(self.network.p["bias"]) + 1), np.float64)

    def _evaluate(self, words: list[bytes]) -> np.ndarray:
        out = np.zeros((len(words), self.sums.shape[1]))
        words = sorted(enumerate(words), key=lambda w: len(w[1]))  # rows of similar length together
        for start in range(0, len(words), 4096):
            places, some = zip(*words[start:start + 4096], strict=True)
            rows, lengths, owner = pieces_of(list(some))
            logs = self.network.log_chances(rows, lengths)[0]
            logs *= (np.arange(rows.shape[1]) < lengths[:, None])[..., None]
            np.add.at(out, np.array(places)[owner], np.hstack([logs.sum(1), lengths[:, None]]))
        return out

    def mean_logs(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """The mean log-chance of each language over all positions of each text."""
        if len(self.places) > CACHE_WORDS:
            self.clear()
        new = list({w for words in texts for w in words} - self.places.keys())
        if new:
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new)), strict=True))
            self.sums = np.vstack([self.sums, self._evaluate(new)])
        pooled = []
        for words in texts:
            at = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
            total = self.sums[at].sum(0)
            pooled.append(total[:-1] / max(1, total[-1]))
        return pooled


def _training_words(docs: DataFrame) -> tuple[list[bytes], np.ndarray, list[str]]:
    """Words from all over about SAMPLE_ROWS texts of each language, with their labels."""
    labelled = docs.filter("lang IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "text", F.col("lang").alias("label"))
    sizes = labelled.groupBy("label").agg((SAMPLE_ROWS / F.count(F.lit(1))).alias("_share"))
    # The hash of its doc_id puts each document somewhere between 0 and 1.
    drawn_at = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    texts = texts_of(join_checked(labelled, sizes, ["label"]).filter(drawn_at < F.col("_share")), others=("label",))

    def run(batches):
        for batch in slices(batches):
            drawn = []
            for i, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                words = words_of(text)
                at = np.random.default_rng(abs(i)).permutation(len(words))[:SAMPLE_WORDS]
                drawn.append(b" ".join(words[k] for k in sorted(at)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array(drawn, pa.binary())],
                                             ["doc_id", "label", "words"])

    rows = sorted(texts.mapInArrow(run, "doc_id long, label string, words binary").collect())
    names = sorted({r.label for r in rows})
    pairs = [(w, names.index(r.label)) for r in rows for w in bytes(r.words).split()]
    return [w for w, _ in pairs], np.array([k for _, k in pairs], np.int64), names


@lru_cache(maxsize=1)
def _pooled(key: bytes) -> PooledWords:
    import pickle

    return PooledWords(pickle.loads(key))


def identify(docs: DataFrame, learn_from: DataFrame) -> DataFrame:
    """One row per document: doc_id, lang_pred, score.

    ``learn_from`` has doc_id, text and lang; rows with a null lang teach nothing.
    The score is the chance of the predicted language.  A text that is null or has no
    letter gets ``und`` with score 0, as does every text when there is nothing to learn
    from.  Rows that repeat a doc_id are judged each on its own; other columns are ignored.
    """
    import pickle

    words, labels, names = _training_words(learn_from)
    model = pickle.dumps(train(words, labels, len(names))) if words else b""
    model = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        pooled = _pooled(model.value) if names and model.value else None
        for batch in slices(batches):
            texts = batch["text"].to_pylist()
            known = [pooled is not None and any(map(str.isalpha, t)) for t in texts]
            logs = pooled.mean_logs([words_of(t) for t, k in zip(texts, known, strict=True) if k]) if pooled else []
            logs = iter(logs)
            languages, scores = [], []
            for k in known:
                if k:
                    chances = np.exp(10 * (log := next(logs)) - 10 * log.max())
                    languages.append(names[int(log.argmax())])
                    scores.append(float(1 / chances.sum()))
                else:
                    languages.append(UNKNOWN)
                    scores.append(0.0)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return texts_of(docs).mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them; the others are held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return identify(docs, docs.filter(~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
