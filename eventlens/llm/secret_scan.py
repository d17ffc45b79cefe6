"""Secret scanning: fixed patterns plus a character network over every other token that could be a key.

Patterns find the plain cases: a credential assigned to a telling name, an access key id, a long
hexadecimal run. A convolutional network then judges every other token of twelve characters or more,
together with the text around it. Long tokens are judged in overlapping windows, and the best one counts. The network
learns from labelled findings: keys of many kinds against addresses, ids, names and words. Its threshold is the highest
that keeps the wanted recall on findings held back from training.

Defined results for odd input: a null or empty text has no spans; repeated rows get equal answers;
an empty table gives an empty result, and as labelled texts leaves made-up findings to learn from.
Positions count code points, ends are exclusive.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.labelled_tokens import HARMLESS, HARMLESS_TOKENS, KEYS, SURROUNDINGS
from eventlens.llm.textconv import ByteConvNet

# Pattern kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "network")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_ASSIGNED, LEAST_ACCESS = 12, 18
# What the network looks at besides the patterns' matches.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=@:-]{12,}")
# Bytes given to the network: text before the token, the token or a part of it, text after it.
BEFORE, INSIDE, AFTER = 24, 48, 8
# Windows scored at once bound a task's memory whatever the length of a text.
BLOCK = 1 << 16
SPANS = "array<struct<kind:string,start:int,end:int>>"


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind index, end) of every pattern match, in order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= LEAST_ACCESS]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def other_candidates(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Tokens that may be keys and that no pattern match overlaps. Both lists are walked once."""
    i, reach = 0, 0
    for m in CANDIDATE.finditer(text):
        while i < len(spans) and spans[i][0] < m.end():
            reach = max(reach, spans[i][2])
            i += 1
        if reach <= m.start():
            yield m.span()


def in_context(text: str, start: int, end: int, with_cue: bool = True) -> list[bytes]:
    """A token and its surroundings as windows of bytes, each half over the next; ``with_cue=False`` blanks what precedes it."""
    windows = []
    for at in range(start, max(end - INSIDE // 2, start + 1), INSIDE // 2):
        before = text[max(0, at - BEFORE) : at].encode()[-BEFORE:] if with_cue or at > start else b""
        stop = min(at + INSIDE, end)
        windows.append(b"".join([before.rjust(BEFORE, b"\0"), text[at:stop].encode().ljust(INSIDE, b"\0"),
                                 text[stop : stop + AFTER].encode()[:AFTER].ljust(AFTER, b"\0")]))
    return windows


def as_windows(rows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.uint8).reshape(-1, BEFORE + INSIDE + AFTER)


@dataclass
class SecretModel:
    """A trained network, the scale and shift that calibrate its margin, and the accepted probability."""

    net: ByteConvNet
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 1.0

    def chances(self, windows: np.ndarray) -> np.ndarray:
        logits = self.net.logits(windows)
        margin = np.clip(self.scale * (logits[:, 1] - logits[:, 0]) + self.shift, -30, 30)
        return 1 / (1 + np.exp(-margin))


def labelled_findings(docs: DataFrame, texts: int = 4000, seed: int = 7) -> DataFrame:
    """Labelled windows from about ``texts`` sampled texts: (window, secret).

    Values that a pattern caught are findings, with and without the words before them, so that the network learns keys
    and not only their cue. Tokens made of short words and numbers are harmless. All others are unknown and left
    out; made-up keys and harmless tokens take the place of one in each text.
    """
    total = docs.count()
    draw = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    sample = docs.where("text IS NOT NULL").where(draw < min(1.0, texts / max(total, 1))).select("text")

    def label(text: str) -> Iterator[tuple[bytes, int]]:
        pick = random.Random(zlib.crc32(text.encode()) + seed)
        spans = pattern_spans(text)
        for start, kind, end in spans:
            if kind < 2:
                start = ASSIGN.match(text, start).start(2) if kind == 0 else start
                yield in_context(text, start, end)[0], 1
                yield in_context(text, start, end, with_cue=False)[0], 1
        others = list(other_candidates(text, spans))
        for start, end in others:
            if HARMLESS.fullmatch(text, start, end):
                yield pick.choice(in_context(text, start, end)), 0
        for secret in (0, 1):
            start, end = pick.choice(others or [(len(text), len(text))])
            yield made_window(text[:start], text[end:], secret, pick), secret

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [row for text in batch.column(0).to_pylist() for row in label(text)]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.binary()), pa.array([s for _, s in found], pa.int32())],
                                             names=["window", "secret"])

    return sample.mapInArrow(apply, "window binary, secret int")


def made_window(before: str, after: str, secret: int, pick: random.Random) -> bytes:
    """A made-up key, or harmless token, between two texts: one window that holds the telling part."""
    lead, token = pick.choice(KEYS if secret else HARMLESS_TOKENS)(pick)
    text = before[-BEFORE:] + lead + token
    start = len(text) - len(token)
    if lead and len(token) < INSIDE:
        # Where the window begins in a long token is a matter of chance.
        start -= pick.randrange(min(len(lead), INSIDE - len(token)) + 1)
    return in_context(text + after[:AFTER], start, len(text))[0]


def train_secret_model(findings: DataFrame, most: int = 4000, recall: float = 0.95, seed: int = 7) -> SecretModel:
    """Train on ``findings(window, secret)``, at most ``most`` rows of each label, and as many made-up ones.

    A third of the rows is held back: on it the margin is calibrated by logistic regression, and the
    threshold is set to the highest that still finds ``recall`` of the secrets.
    """
    findings = findings.persist()
    rows = [(bytes(r.window), r.secret) for label in (0, 1) for r in
            findings.where(F.col("secret") == label).orderBy(F.xxhash64("window"), "window").limit(most).collect()]
    findings.unpersist()
    pick = random.Random(seed)
    rows += [(made_window(*pick.choice(SURROUNDINGS), secret, pick), secret) for _ in range(most) for secret in (0, 1)]
    windows, labels = as_windows([w for w, _ in rows]), np.array([s for _, s in rows], int)
    held = np.random.default_rng(seed).random(len(rows)) < 1 / 3
    model = SecretModel(ByteConvNet(2, widths=(2, 4, 6), filters=16, seed=seed).fit(windows[~held], labels[~held], seed=seed))
    logits, truth = model.net.logits(windows[held]), labels[held]
    margin = logits[:, 1] - logits[:, 0]
    for _ in range(500):
        error = 1 / (1 + np.exp(-np.clip(model.scale * margin + model.shift, -30, 30))) - truth
        model.scale -= 0.05 * float((error * margin).mean())
        model.shift -= 0.05 * float(error.mean())
    model.threshold = float(np.quantile(model.chances(windows[held])[truth == 1], 1 - recall, method="lower"))
    return model


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """One row (doc_id, spans) per row of ``docs``; spans are (kind, start, end) by start, then kind."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[tuple[int, int, int]]] = []
            tokens: list[tuple[int, int, int]] = []
            windows: list[bytes] = []

            def judge() -> None:
                chances = model.chances(as_windows(windows)) if windows else []
                for row, start, end in sorted({t for t, chance in zip(tokens, chances) if chance >= model.threshold}):
                    if (start, 3, end) not in found[row][-1:]:
                        found[row].append((start, 3, end))
                tokens.clear()
                windows.clear()

            for row, text in enumerate(batch.column(1).to_pylist()):
                spans = pattern_spans(text or "")
                found.append(list(spans))
                for start, end in other_candidates(text or "", spans):
                    for window in in_context(text, start, end):
                        tokens.append((row, start, end))
                        windows.append(window)
                        if len(windows) == BLOCK:
                            judge()
            judge()
            spans = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(f)] for f in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["doc_id", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(apply, f"doc_id {id_type}, spans {SPANS}")
