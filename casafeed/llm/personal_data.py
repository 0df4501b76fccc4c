"""Personal data in texts: exact rules for four kinds, and a character LSTM with CRF for what rules miss.

The model reads windows of characters, forwards and backwards, and a conditional random field picks the best
sequence of tags. It is trained with numpy on spans labelled in a sample of texts. All kinds it knows hold a digit
or an @, so only windows around these are read. Overlapping windows are reconciled in one sequence of tags for the
text, each character taking the tag from the window that shows most of its surroundings.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casafeed.llm.sampling import sample_documents
from casafeed.session import spread

KINDS = ("email", "ip", "card", "phone")
#: What the model tags; a secret is a quoted access token or key.
TAGS = ("", *KINDS, "secret")
WINDOW, STEP, AROUND = 64, 32, 24
HIDDEN = 24
#: Texts that the model is trained on at most, and windows taken from them.
SAMPLE, WINDOWS = 1500, 3000
STEPS = 400
RESULT = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"

Span = tuple[int, int, str]  # start, end (exclusive), kind

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SECRET = re.compile(r"(?i)(?:token|key|secret|password)\s*=\s*\"([0-9a-z+/_=-]{16,})\"")
_OTHER = re.compile(r"[^A-Za-z0-9._%+-]")
_SIGN = re.compile("[0-9@]")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = "0246813579"
    return sum(int(doubled[int(d)] if i % 2 else d) for i, d in enumerate(reversed(digits))) % 10 == 0


def holds(span: str, kind: str) -> bool:
    """Whether a span can be of its kind: number of digits, check digit, range of parts."""
    digits = "".join(c for c in span if "0" <= c <= "9")
    if kind == "ip":
        parts = span.split(".")
        return len(parts) == 4 and all(p.isdecimal() and len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts)
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    if kind == "phone":
        return 10 <= len(digits) <= 15
    if kind == "email":
        return "@" in span and "." in span
    return len(span) >= 16 and bool(digits)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and not _OTHER.match(text, start - 1):
            start -= 1
        end = _DOMAIN.match(text, at + 1) if start < at else None
        if end:
            done = end.end()
            yield start, done
        else:
            done = at + 1
        at = text.find("@", done)


def rule_spans(text: str) -> list[Span]:
    """Spans of the four kinds, leftmost first and without overlap within a kind; matches that fail a check go."""

    found = [(a, b, "email") for a, b in _emails(text)] if "@" in text else []
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if holds(m[0], "ip")]
    found += [(*m.span(), "card") for m in _CARD.finditer(text) if holds(m[0], "card")]
    if "+" in text:
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if holds(m[0], "phone")]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def labelled_spans(text: str) -> list[Span]:
    """Spans to train on: those of the rules and quoted values of tokens, keys and passwords.

    Numbers as long as a card's are labelled whatever their check digit is: the model learns the form, and
    ``holds`` checks the digit.
    """
    long = [(*m.span(), "card") for m in _CARD.finditer(text) if 14 <= sum(c.isdecimal() for c in m[0]) <= 19]
    return [s for s in rule_spans(text) if s[2] != "card"] + long + [(*m.span(1), "secret") for m in _SECRET.finditer(text)]


def characters(text: str) -> np.ndarray:
    """Model input for each character: 1 to 95 for printable ASCII, 0 for all others."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.where((codes > 31) & (codes < 127), codes - 31, 0).astype(np.uint8)


def windows(codes: np.ndarray) -> list[tuple[int, bool]]:
    """Starts of the windows that cover the surroundings of all digits and @, and whether each begins a region."""
    marks = np.flatnonzero(((codes >= 17) & (codes <= 26)) | (codes == 33))
    if not len(marks):
        return []
    cuts = np.flatnonzero(np.diff(marks) > 2 * AROUND)
    out = []
    for first, last in zip(marks[[0, *(cuts + 1)]], marks[[*cuts, -1]], strict=True):
        start, stop = max(0, first - AROUND), last + AROUND
        out.append((int(start), True))
        out += [(int(s), False) for s in range(start + STEP, stop - STEP, STEP)]
    return out


def cut(codes: np.ndarray, starts: list[int]) -> np.ndarray:
    """The windows' characters, filled with 0 beyond the text."""
    padded = np.concatenate([codes, np.zeros(WINDOW, codes.dtype)])
    return padded[np.array(starts, np.int64)[:, None] + np.arange(WINDOW)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _lse(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


@dataclass
class Tagger:
    """Weights by name: input (by character), recurrent and output weights of both directions, and transitions."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, seed: int = 5) -> Tagger:
        random, h, k = np.random.default_rng(seed), HIDDEN, len(TAGS)
        weights = {"change": np.zeros((k, k)), "out_bias": np.zeros(k)}
        for way in "fb":
            bias = np.concatenate([np.zeros(h), np.ones(h), np.zeros(2 * h)])
            weights |= {f"in_{way}": random.normal(0, 0.2, (96, 4 * h)) + bias, f"own_{way}": random.normal(0, h**-0.5, (h, 4 * h)), f"out_{way}": random.normal(0, h**-0.5, (h, k))}
        return cls({name: w.astype(np.float32) for name, w in weights.items()})

    def read(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States after each character of the windows x, in reading order, and what the gradient needs."""
        given, own = self.weights[f"in_{way}"], self.weights[f"own_{way}"]
        state = cell = np.zeros((len(x), HIDDEN), np.float32)
        states, kept = [], []
        for column in x.T:
            gates = given[column] + state @ own
            let = _sigmoid(gates[:, : 3 * HIDDEN])
            new = np.tanh(gates[:, 3 * HIDDEN :])
            before, cell = cell, let[:, HIDDEN : 2 * HIDDEN] * cell + let[:, :HIDDEN] * new
            squashed = np.tanh(cell)
            kept.append((column, state, before, let, new, squashed))
            state = let[:, 2 * HIDDEN :] * squashed
            states.append(state)
        return np.stack(states), kept

    def emissions(self, x: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Score of each tag at each character (first axis)."""
        (ahead, a), (back, b) = self.read(x, "f"), self.read(x[:, ::-1], "b")
        back = back[::-1]
        w = self.weights
        return ahead @ w["out_f"] + back @ w["out_b"] + w["out_bias"], (ahead, back, a, b)

    def decode(self, x: np.ndarray) -> np.ndarray:
        """Best tags of each window by Viterbi."""
        scores, _ = self.emissions(x)
        best, origin = scores[0], []
        for row in scores[1:]:
            paths = best[:, :, None] + self.weights["change"]
            origin.append(paths.argmax(1))
            best = paths.max(1) + row
        tags = [best.argmax(1)]
        for back in reversed(origin):
            tags.append(back[np.arange(len(x)), tags[-1]])
        return np.stack(tags[::-1], 1)

    def slopes(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags y, and its gradient."""
        scores, (ahead, back, kept_f, kept_b) = self.emissions(x)
        length, n, k = scores.shape
        change = self.weights["change"]
        left, right = [scores[0]], [np.zeros((n, k), np.float32)]
        for row in scores[1:]:
            left.append(_lse(left[-1][:, :, None] + change, 1) + row)
        for row in scores[:0:-1]:
            right.append(_lse(change + (row + right[-1])[:, None, :], 2))
        left, right = np.stack(left), np.stack(right[::-1])
        total = _lse(left[-1], 1)
        wanted = np.eye(k, dtype=np.float32)[y.T]
        expected = np.exp(left + right - total[:, None])
        pairs = np.exp(left[:-1, :, :, None] + change + (scores[1:] + right[1:])[:, :, None, :] - total[:, None, None])
        slope = {"change": (pairs.sum((0, 1)) - np.einsum("tna,tnb->ab", wanted[:-1], wanted[1:])) / n}
        truth = (scores * wanted).sum((0, 2)) + change[y[:, :-1], y[:, 1:]].sum(1)
        down = (expected - wanted) / n
        slope["out_bias"] = down.sum((0, 1))
        for way, states, kept, flow in (("f", ahead, kept_f, down), ("b", back, kept_b, down[::-1])):
            slope[f"out_{way}"] = np.einsum("tnh,tnk->hk", states, down)
            slope |= self._unroll(way, kept, flow @ self.weights[f"out_{way}"].T)
        return float((total - truth).mean()), slope

    def _unroll(self, way: str, kept: list, flow: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of one direction's weights, from that of its states in reading order."""
        own, h = self.weights[f"own_{way}"], HIDDEN
        given, recurrent = np.zeros_like(self.weights[f"in_{way}"]), np.zeros_like(own)
        state = cell = 0.0
        for (column, before, cell_before, let, new, squashed), extra in zip(reversed(kept), flow[::-1], strict=True):
            state = state + extra
            enter, stay, leave = let[:, :h], let[:, h : 2 * h], let[:, 2 * h :]
            cell = cell + state * leave * (1 - squashed**2)
            gates = np.concatenate([cell * new * enter * (1 - enter), cell * cell_before * stay * (1 - stay), state * squashed * leave * (1 - leave), cell * enter * (1 - new**2)], 1)
            given += np.eye(96, dtype=np.float32)[column].T @ gates
            recurrent += before.T @ gates
            state, cell = gates @ own.T, cell * stay
        return {f"in_{way}": given, f"own_{way}": recurrent}


def train(texts: list[str], spans: list[list[Span]], most: int = WINDOWS, steps: int = STEPS) -> Tagger | None:
    """Train on the windows of texts with labelled spans; None if no text has a window."""
    xs, ys = [], []
    for text, known in zip(texts, spans, strict=True):
        codes = characters(text)
        if starts := [s for s, _ in windows(codes)]:
            tags = np.zeros(len(codes), np.uint8)
            for start, end, kind in known:
                tags[start:end] = TAGS.index(kind)
            xs.append(cut(codes, starts))
            ys.append(cut(tags, starts))
    if not xs:
        return None
    random, tagger = np.random.default_rng(3), Tagger.fresh()
    x, y = np.concatenate(xs), np.concatenate(ys)
    chosen = random.permutation(len(x))[:most]
    x, y = x[chosen], y[chosen]
    mean = {name: np.zeros_like(w) for name, w in tagger.weights.items()}
    second = {name: np.zeros_like(w) for name, w in tagger.weights.items()}
    for step in range(1, steps + 1):
        part = random.integers(0, len(x), 64)
        _, slope = tagger.slopes(x[part], y[part])
        scale = min(1.0, 5 / (sum(float((g**2).sum()) for g in slope.values()) ** 0.5 + 1e-9))
        rate = 0.015 * (1 - step / (steps + 1))
        for name, g in slope.items():
            mean[name] = 0.9 * mean[name] + 0.1 * scale * g
            second[name] = 0.99 * second[name] + 0.01 * (scale * g) ** 2
            tagger.weights[name] -= (rate * mean[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return tagger


def model_spans(texts: list[str], tagger: Tagger, at_once: int = 2048) -> list[list[Span]]:
    """Spans of equal tags in each text, after its windows are reconciled."""
    places, tags, inputs = [], [], []
    for i, text in enumerate(texts):
        codes = characters(text)
        if found := windows(codes):
            places += [(i, start, first) for start, first in found]
            inputs.append(cut(codes, [start for start, _ in found]))
    if not places:
        return [[] for _ in texts]
    x = np.concatenate(inputs)
    tags = np.concatenate([tagger.decode(x[k : k + at_once]) for k in range(0, len(x), at_once)])
    whole: dict[int, np.ndarray] = {}
    for (i, start, first), row in zip(places, tags, strict=True):
        line = whole.setdefault(i, np.zeros(len(texts[i]) + WINDOW, np.uint8))
        skip = 0 if first else (WINDOW - STEP) // 2
        line[start + skip : start + WINDOW] = row[skip:]
    out: list[list[Span]] = [[] for _ in texts]
    for i, line in whole.items():
        line = line[: len(texts[i])]
        cuts = [0, *(np.flatnonzero(np.diff(line)) + 1), len(line)]
        out[i] = [(int(a), int(b), TAGS[line[a]]) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if line[a]]
    return out


def find_spans(texts: list[str], tagger: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans of the rules, and the plausible spans of the model that meet none of them."""
    near = [i for i, t in enumerate(texts) if _SIGN.search(t)]
    out: list[tuple[list[Span], list[Span]]] = [([], []) for _ in texts]
    added = model_spans([texts[i] for i in near], tagger) if tagger else [[] for _ in near]
    for i, more in zip(near, added, strict=True):
        base = rule_spans(texts[i])
        out[i] = base, [
            (a, b, kind) for a, b, kind in more if holds(texts[i][a:b], kind) and all(b <= start or end <= a for start, end, _ in base)
        ]
    return out


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda s: (s[0], TAGS.index(s[2]))))


def _report(tagger: Tagger | None) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find_spans([t or "" for t in batch["text"].to_pylist()], tagger)
            counts = [pa.array([sum(s[2] == kind for s in base) for base, _ in found], pa.int64()) for kind in KINDS]
            sums = pa.array([hashlib.sha256(_joined(base).encode()).hexdigest() for base, _ in found], pa.string())
            spans = pa.array([_joined(base + more) for base, more in found], pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *counts, sums, spans], [c.split()[0] for c in RESULT.split(", ")])

    return run


def _redact(tagger: Tagger | None) -> Callable:
    def hidden(text: str | None, spans: list[Span]) -> str | None:
        out, done = [], 0
        for start, end, kind in sorted(spans):
            if end > done:  # spans of two kinds may overlap
                out += [text[done:start], f"<{kind}>"] if start >= done else []
                done = end
        return "".join([*out, text[done:]]) if spans else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            found = find_spans([t or "" for t in texts], tagger)
            new = pa.array([hidden(t, base + more) for t, (base, more) in zip(texts, found, strict=True)], batch["text"].type)
            yield batch.set_column(batch.schema.get_field_index("text"), "text", new)

    return run


def fit_tagger(docs: DataFrame, most: int = SAMPLE) -> Tagger | None:
    """Train on the labelled spans of at most ``most`` documents with a digit or an @."""
    ids = docs.where(F.col("text").rlike("[0-9@]")).select("doc_id").distinct()
    texts = [r.text or "" for r in sample_documents(docs.select("doc_id", F.col("text").cast("string")), ids, most).select("text").collect()]
    return train(texts, [labelled_spans(t) for t in texts])


def personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Counts and spans (kind:start:end, in characters) for every row of ``docs`` (doc_id, text).

    Null texts count as empty. Rows that repeat a doc_id are reported each; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return spread(docs).mapInArrow(_report(tagger), RESULT)


def redact(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Put <kind> in the place of all personal data in ``text``; all else stays as it is."""
    return spread(docs).mapInArrow(_redact(tagger), docs.schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of all documents, by rules and by a model trained on a sample of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return personal_data(docs, fit_tagger(docs))
