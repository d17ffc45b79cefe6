"""Language identification with a byte convolutional network.

The network learns from every window of all labelled texts and is applied to every window of every text,
so a long document is judged by all of its content. Defined results for odd input: a null text, and
a text without any letter, is ``und`` with score 0; repeated rows get equal answers; an empty table
gives an empty result; without a labelled text everything is ``und``.

To drop texts in no learned language, the network also learns an output for foreign text, made from the labelled
windows by other alphabets, swapped letters and encoded data. How sure it must be is set on all windows of a quarter of the
labelled texts, held back from training, by length, as a few letters tell less than a page.
"""

from __future__ import annotations

import base64
import copy
import random
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.textconv import ByteConvNet, byte_windows, gather_windows, softmax

UNKNOWN = "und"
WINDOW_BYTES = 128
# Windows scored at once bound a task's memory whatever the length of a text.
BLOCK = 16384
# Texts from each of these sizes in bytes on have a least score of their own; shorter ones cannot be judged.
SIZES = (8, 16, 32, 64, 128)
# The limit is this part of the score that all but one in a thousand held-back windows reach: clean texts differ more
# than the windows do, and foreign text scores far lower.
MARGIN = 0.5
# First letters of alphabets that foreign text is made in, besides the Latin one.
ALPHABETS = (0x3B1, 0x430, 0x5D0, 0x627, 0x915, 0xE01, 0x10D0, 0x3042, 0x4E00, 0xAC00)

# Tasks go on from a trained network, in smaller steps than the first training.
TASK_RATE, TASK_BATCH = 0.003, 64
# A window of a rare language counts for at most so many others; a single text would else outweigh all that a task learns.
MOST_WEIGHT = 20
# Scores of held-back windows are counted by this part of one.
SCORE_STEPS = 10_000


@dataclass
class LanguageModel:
    """A trained network and the languages its outputs stand for."""

    languages: list[str]
    net: ByteConvNet | None
    least_scores: tuple[float, ...] = (0.0,) * len(SIZES)

    def keeps(self, texts: pa.Array) -> np.ndarray:
        """Whether each text is in a learned language, as far as its length lets the network tell."""
        known, share = self.shares(texts)
        sizes = np.array([len((t or "").encode()) for t in texts.to_pylist()], int)
        least = np.array([0.0, *self.least_scores])[np.searchsorted(SIZES, sizes, side="right")]
        return known & (share[:, : len(self.languages)].sum(axis=1) >= least)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score of every text. The score is the mean probability over its windows."""
        known, share = self.shares(texts)
        if not known.any():
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        share = share[:, : len(self.languages)]
        names = [self.languages[b] if k else UNKNOWN for b, k in zip(share.argmax(axis=1), known)]
        return names, np.where(known, share.max(axis=1), 0.0)

    def shares(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Which texts can be judged, and each text's mean probability of every output over its windows."""
        known = np.array([any(map(str.isalpha, t or "")) for t in texts.to_pylist()], bool)
        if self.net is None or not known.any():
            return np.zeros(len(texts), bool), np.zeros((len(texts), len(self.languages)))
        total = np.zeros((len(texts), len(self.net.offset)))
        for windows, owner in text_windows(texts, known):
            chances = softmax(self.net.logits(windows))
            for k in range(total.shape[1]):
                total[:, k] += np.bincount(owner, chances[:, k], len(texts))
        return known, total / np.maximum(total.sum(axis=1, keepdims=True), 1e-12)


def text_windows(texts: pa.Array, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of windows that cover each wanted text whole, and the place of each window's text."""
    if not wanted.any():
        return
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    starts, ends = offsets[:-1], np.where(wanted, offsets[1:], offsets[:-1])
    at, owner = byte_windows(data, starts, ends, WINDOW_BYTES)
    for i in range(0, len(at), BLOCK):
        part = owner[i : i + BLOCK]
        yield gather_windows(data, at[i : i + BLOCK], ends[part], WINDOW_BYTES), part


def as_windows(cuts: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(c[:WINDOW_BYTES].ljust(WINDOW_BYTES, b"\0") for c in cuts), np.uint8).reshape(-1, WINDOW_BYTES)


def foreign_text(text: str, pick: random.Random) -> str:
    """Text of the same layout in no learned language: swapped or random letters, another alphabet, or encoded data."""
    kind = pick.randrange(5)
    if kind == 0:
        return base64.b64encode(pick.randbytes(WINDOW_BYTES)).decode() if pick.random() < 0.5 else pick.randbytes(WINDOW_BYTES).hex()
    if kind == 2:
        drawn = iter(pick.choices(string.ascii_lowercase, k=len(text)))
        return "".join([next(drawn) if c.isalpha() else c for c in text])
    letters = sorted({c for c in set(text.lower()) if c.isalpha()}.union(string.ascii_lowercase))
    if kind == 1:
        first = pick.choice(ALPHABETS)
        swapped = {c: chr(first + pick.randrange(24)) for c in letters}
    else:
        swapped = dict(zip(letters, pick.sample(letters, len(letters))))
    return text.translate({ord(c): s.upper() if c.isupper() else s for c in set(text) for s in [swapped.get(c.lower(), c)]})


def with_foreign(windows: np.ndarray, labels: np.ndarray, foreign: int, pick: random.Random) -> tuple[np.ndarray, np.ndarray]:
    """The windows, and foreign text made from each under the label ``foreign``; half of them are cut to any shorter length."""
    made = as_windows([foreign_text(w.tobytes().rstrip(b"\0").decode(errors="ignore"), pick).encode() for w in windows])
    rng = np.random.default_rng(pick.getrandbits(32))
    both = np.concatenate([windows, made])
    sizes = np.where(rng.random(len(both)) < 0.5, WINDOW_BYTES, rng.integers(SIZES[0], WINDOW_BYTES, len(both)))
    both = np.where(np.arange(WINDOW_BYTES) < sizes[:, None], both, 0).astype(np.uint8)
    return both, np.concatenate([labels, np.full(len(made), foreign)])


def learn_in_tasks(texts: DataFrame, languages: list[str], net: ByteConvNet, weight: np.ndarray, seed: int) -> ByteConvNet:
    """``net`` after every window of ``texts(text, lang)``: each task goes on from it with its own texts, and the results are averaged."""
    foreign = len(net.offset) > len(languages)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, count = copy.deepcopy(net), 0
        learn, rng, pick = own.learner(TASK_RATE), np.random.default_rng(seed), random.Random(seed)
        for batch in batches:
            lang = np.array([languages.index(name) for name in batch.column(1).to_pylist()], int)
            for windows, owner in text_windows(batch.column(0), np.ones(len(lang), bool)):
                count += len(windows)
                labels = lang[owner]
                if foreign:
                    windows, labels = with_foreign(windows, labels, len(languages), pick)
                order = rng.permutation(len(labels))
                for i in range(0, len(order), TASK_BATCH):
                    part = order[i : i + TASK_BATCH]
                    learn(windows[part], labels[part], weight)
        if count:
            params = np.concatenate([p.ravel() for p in own.params()])
            yield pa.RecordBatch.from_arrays([pa.array([count]), pa.array([params], pa.list_(pa.float32()))], names=["n", "params"])

    learned = texts.select("text", "lang").mapInArrow(apply, "n long, params array<float>").select("n", F.posexplode("params").alias("place", "value"))
    mean = learned.groupBy("place").agg((F.sum(F.col("n") * F.col("value").cast("double")) / F.sum("n")).alias("value")).collect()
    values, at, net = np.array([r.value for r in sorted(mean)], np.float32), 0, copy.deepcopy(net)
    for p in net.params():
        p[...] = values[at : at + p.size].reshape(p.shape)
        at += p.size
    return net


def find_least_scores(held: DataFrame, net: ByteConvNet) -> tuple[float, ...]:
    """For each of ``SIZES``, ``MARGIN`` of the score that all but one in a thousand windows of ``held(text)`` reach at that length."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(SIZES), SCORE_STEPS + 1), int)
        for batch in batches:
            for windows, _ in text_windows(batch.column(0), np.ones(batch.num_rows, bool)):
                for found, size in zip(counts, SIZES):
                    # A little padding behind the text gives the same responses as a whole window of it.
                    whole = windows[windows[:, size - 1] > 0].copy()[:, : size + max(net.widths)]
                    whole[:, size:] = 0
                    scores = softmax(net.logits(whole))[:, :-1].sum(axis=1)
                    found += np.bincount((scores.clip(0, 1) * SCORE_STEPS).astype(int), minlength=SCORE_STEPS + 1)
        place, step = counts.nonzero()
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(step), pa.array(counts[place, step])], names=["place", "step", "n"])

    counts = np.zeros((len(SIZES), SCORE_STEPS + 1), int)
    for r in held.select("text").mapInArrow(apply, "place long, step long, n long").groupBy("place", "step").agg(F.sum("n").alias("n")).collect():
        counts[r.place, r.step] = r.n
    # Without a window of some length nothing is asked of texts of that length.
    reached = [np.searchsorted(found.cumsum(), 0.001 * found.sum(), side="right") if found.any() else 0 for found in counts]
    return tuple(MARGIN * float(step) / SCORE_STEPS for step in reached)


def train_language_model(labelled: DataFrame, per_language: int = 400, windows_per_text: int = 8,
                         seed: int = 7, foreign: bool = False) -> LanguageModel:
    """Train on all of ``labelled(text, lang)``; with ``foreign``, also to tell text in none of the languages.

    Networks can only be averaged if they start alike. So a first one is trained on ``windows_per_text`` windows of about
    ``per_language`` texts of each language, which bounds what reaches the driver. All texts are then learned from where they
    lie, whole. A rerun over the same files trains the same network, up to rounding.
    """
    rows = labelled.select("text", "lang").where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
    held = F.pmod(F.xxhash64("text", F.lit(seed - 1)), F.lit(4)) == 0
    learned = rows.where(~held) if foreign else rows
    totals = learned.groupBy("lang").agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes")).collect()
    languages = sorted(r.lang for r in totals)
    if not languages:
        return LanguageModel([], None)
    draw = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    rate = F.create_map(*[F.lit(x) for r in totals for x in (r.lang, min(1.0, per_language / r.n))])[F.col("lang")]
    # Only the drawn windows leave the executors, however long the texts are.
    size = F.greatest(F.length("text") - WINDOW_BYTES, F.lit(0)) + 1
    cuts = [F.substring("text", (1 + F.pmod(F.xxhash64("text", F.lit(seed + 1 + i)), size)).cast("int"), F.lit(WINDOW_BYTES))
            for i in range(windows_per_text)]
    first = learned.where(draw < rate).select("lang", F.explode(F.array_distinct(F.array(*cuts))).alias("cut")).collect()
    first.sort()
    windows, labels = as_windows([r.cut.encode() for r in first]), np.array([languages.index(r.lang) for r in first])
    if foreign:
        windows, labels = with_foreign(windows, labels, len(languages), random.Random(seed))
    net = ByteConvNet(len(languages) + foreign, filters=16 if foreign else 8, seed=seed).fit(windows, labels, epochs=6, seed=seed)
    share = np.array([r.bytes for r in sorted(totals)], float)
    share = np.append(share / share.sum() / 2, 0.5) if foreign else share / share.sum()
    weight = np.minimum(1 / share / len(share), MOST_WEIGHT).astype(np.float32)
    net = learn_in_tasks(learned, languages, net, weight, seed)
    return LanguageModel(languages, net, find_least_scores(rows.where(held), net)) if foreign else LanguageModel(languages, net)


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns of ``docs`` plus ``lang_pred`` and ``score`` (0 to 1) for every text."""
    keep = ["doc_id"] if keep is None else keep
    schema = T.StructType([*docs.select(*keep).schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = model.predict(batch.column(len(keep)))
            columns = [batch.column(i) for i in range(len(keep))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(names, pa.string()), pa.array(scores)], names=schema.names)

    return docs.select(*keep, "text").mapInArrow(apply, schema)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text the model keeps.

    A model that had no labelled text to learn from judges nothing, and all rows stay.
    """
    if model.net is None:
        return docs
    place = docs.columns.index("text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.keeps(batch.column(place)), pa.bool_()))

    return docs.mapInArrow(apply, docs.schema)
