"""Personal data in texts: patterns first, then a skip-chain conditional random field.

Patterns find what is written in full. The field labels every token with a digit or an at sign. It
ties each token to the next one in the text, and to the next one that repeats it or its digits,
however distant. Messages along these ties carry what is certain in one place to where the same
number stands in a shorter form. Weights are learned from the tokens that the patterns label.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import ship_package

KINDS = ("email", "ip", "card", "phone")
#: A further span needs this probability, and a repeated token is this sure to have the same label.
CERTAIN, AGREEMENT = 0.95, 0.98
ROUNDS = 15
#: Digits that an unlike token must end in to count as a short form of another.
SHORT_FORM = 7
#: The fewest digits of a card number.
CARD_DIGITS = 16
MAX_DIGITS = {"card": 19, "phone": 15}

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def _digits(text: str) -> int:
    return len(_NOT_DIGIT.sub("", text))


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from the left; each local part is read backwards from its at sign, so that long words cost nothing."""
    done = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            done = m.end()
            yield start, done


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) that are personal data by their form, by kind and place."""
    spans = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(n := p.lstrip("0")) <= 3 and int(n or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if CARD_DIGITS <= len(digits) <= MAX_DIGITS["card"] and _luhn(digits):
            spans.append(("card", *m.span()))
    return spans + [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= _digits(m[0]) <= MAX_DIGITS["phone"]]


def _undecided(text: str) -> list[tuple[str, int, int]]:
    """Matches with more digits than one number has: they may hold several, which the patterns don't tell apart."""
    return [(k, *m.span()) for k, p in (("card", _CARD), ("phone", _PHONE)) for m in p.finditer(text) if _digits(m[0]) > MAX_DIGITS[k]]


def _tokens(text: str) -> list[tuple[int, int, str]]:
    return [(*m.span(), m[0]) for m in _TOKEN.finditer(text) if "@" in m[0] or _NOT_DIGIT.sub("", m[0])]


def _shape(token: str) -> str:
    n = len(_NOT_DIGIT.sub("", token))
    marks = "".join(c for c in "@+(.-" if c in token)
    return f"{min(n, 20)}{marks}{'a' if any(map(str.isalpha, token)) else ''}"


def _features(tokens: list[tuple[int, int, str]]) -> list[tuple[str, str, str]]:
    """The shapes of each token and of its neighbours, if they follow directly."""
    shapes = [_shape(t) for _, _, t in tokens]
    near = [b[0] - a[1] == 1 for a, b in zip(tokens, tokens[1:])]
    return [("=" + s, "<" + shapes[i - 1] if i and near[i - 1] else "<", ">" + shapes[i + 1] if i < len(near) and near[i] else ">")
            for i, s in enumerate(shapes)]


def _labels(tokens: list[tuple[int, int, str]], spans: list[tuple[str, int, int]]) -> list[int]:
    """0, or the number of the first kind (from 1) with a span that overlaps the token."""
    out = [0] * len(tokens)
    ends = np.array([t[1] for t in tokens])
    for kind, start, end in reversed(spans):
        i = int(np.searchsorted(ends, start, "right"))
        while i < len(tokens) and tokens[i][0] < end:
            out[i] = KINDS.index(kind) + 1
            i += 1
    return out


class Field:
    """Log potentials of labels for each feature, and for labels of neighbours."""

    def __init__(self, weights: dict[str, np.ndarray], chain: np.ndarray) -> None:
        self.weights, self.chain = weights, chain
        other = (1 - AGREEMENT) / len(KINDS)
        self.skip = np.log(np.full((len(KINDS) + 1,) * 2, other) + np.eye(len(KINDS) + 1) * (AGREEMENT - other))

    def marginals(self, tokens: list[tuple[int, int, str]], known: list[int]) -> np.ndarray:
        """Probability of each label for each token, by loopy sum-product messages."""
        n, k = len(tokens), len(KINDS) + 1
        node = np.array([sum(self.weights.get(f, np.zeros(k)) for f in fs) for fs in _features(tokens)])
        node[np.flatnonzero(known)] = -30.0
        node[np.flatnonzero(known), np.array(known)[np.flatnonzero(known)]] = 0.0
        edges = [(i, i + 1, self.chain) for i in range(n - 1) if tokens[i + 1][0] - tokens[i][1] == 1]
        last: dict[str, int] = {}
        for i, (_, _, token) in enumerate(tokens):
            digits = _NOT_DIGIT.sub("", token)
            for form in {token.lower().strip(".,;:!?()\"'"), digits[-SHORT_FORM:] if len(digits) >= SHORT_FORM else ""} - {""}:
                if form in last:
                    edges.append((last[form], i, self.skip))
                last[form] = i
        if not edges:
            return _softmax(node)
        a, b = np.array([e[0] for e in edges]), np.array([e[1] for e in edges])
        source, target = np.concatenate([a, b]), np.concatenate([b, a])
        tie = np.array([e[2] for e in edges] + [e[2].T for e in edges])
        back = np.concatenate([np.arange(len(a)) + len(a), np.arange(len(a))])
        message = np.zeros((len(source), k))
        for _ in range(ROUNDS):
            belief = node.copy()
            np.add.at(belief, target, message)
            inbound = (belief[source] - message[back])[:, :, None] + tie
            top = inbound.max(axis=1, keepdims=True)
            new = np.log(np.exp(inbound - top).sum(axis=1)) + top[:, 0]
            message = 0.5 * message + 0.5 * (new - new.max(axis=1, keepdims=True))
        np.add.at(node, target, message)
        return _softmax(node)

    def further_spans(self, text: str, spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
        """Spans that the patterns miss: tokens side by side with one certain label, apart from known spans.

        A number as long as a card's is one only with the right check digit.
        """
        tokens = _tokens(text)
        known = _labels(tokens, spans)
        if all(known):
            return []
        found: list[list] = []
        for (start, end, token), old, p in zip(tokens, known, self.marginals(tokens, known)):
            label = int(p.argmax())
            if old or not label or p[label] < CERTAIN:
                continue
            end -= len(token) - len(token.rstrip(".,;:!?)\"'"))
            start += len(token) - len(token.lstrip("(\"'"))
            follows = found and found[-1][0] == KINDS[label - 1] and not text[found[-1][2] : start].strip(" ()")
            if follows and (found[-1][0] != "card" or max(_digits(text[found[-1][1] : found[-1][2]]), _digits(token)) < CARD_DIGITS):
                found[-1][2] = end
            elif start < end:
                found.append([KINDS[label - 1], start, end])
        return [(k, a, b) for k, a, b in found if k != "card" or _digits(text[a:b]) < CARD_DIGITS or _luhn(_NOT_DIGIT.sub("", text[a:b]))]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each combination of features has each label, and each label follows another.

    Tokens that the patterns leave undecided don't count, or the field would learn to miss them too.
    """
    for batch in batches:
        seen: Counter = Counter()
        for text in batch.column("text"):
            text = text.as_py()
            tokens = _tokens(text)
            labels = _labels(tokens, pattern_spans(text))
            sure = [bool(y) or not open_ for y, open_ in zip(labels, _labels(tokens, _undecided(text)))]
            seen.update((" ".join(f), y) for f, y, s in zip(_features(tokens), labels, sure) if s)
            seen.update((f"~{x}", y) for x, y, a, b, s, t in zip(labels, labels[1:], tokens, tokens[1:], sure, sure[1:]) if s and t and b[0] - a[1] == 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in seen], pa.string()), pa.array([k[1] for k in seen], pa.int64()), pa.array(list(seen.values()), pa.int64())],
            ["features", "label", "n"])


def with_marks(docs: DataFrame) -> DataFrame:
    """doc_id and text; texts without a digit and an at sign hold no personal data and are sent on empty."""
    return docs.select("doc_id", F.when(F.col("text").rlike("[0-9@]"), F.col("text")).otherwise("").alias("text"))


def learn_field(docs: DataFrame, steps: int = 300) -> Field:
    """Learn the potentials from all of ``docs`` (doc_id, text), by what the patterns find there.

    The driver gets a count for each combination of token shapes, not for each token.
    """
    ship_package(docs.sparkSession)
    counts = with_marks(docs).where("text != ''").mapInArrow(_observe, "features string, label long, n long").groupBy("features", "label").agg(F.sum("n").alias("n")).toPandas()
    k = len(KINDS) + 1
    chain = np.ones((k, k))
    for x, y, n in counts[counts.features.str.startswith("~")].itertuples(index=False):
        chain[int(x[1:]), y] += n
    chain = np.log(chain / chain.sum(axis=1, keepdims=True) / (chain.sum(axis=0) / chain.sum()))
    rows = counts[~counts.features.str.startswith("~")].sort_values(["features", "label"])
    names = sorted({f for fs in rows.features for f in fs.split(" ")})
    place = {f: i for i, f in enumerate(names)}
    at = np.array([[place[f] for f in fs.split(" ")] for fs in rows.features], int).reshape(-1, 3)
    label, share = rows.label.to_numpy(int), rows.n.to_numpy(float) / max(1, rows.n.sum())
    weights, speed = np.zeros((len(names), k)), np.full((len(names), k), 1e-8)
    for _ in range(steps if len(rows) else 0):
        error = (np.eye(k)[label] - _softmax(weights[at].sum(axis=1))) * share[:, None]
        step = -1e-5 * weights
        np.add.at(step, at.ravel(), np.repeat(error, 3, axis=0))
        speed += step**2
        weights += 0.5 * step / np.sqrt(speed)
    return Field(dict(zip(names, weights)), np.clip(chain, -3, 3))


def find_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """Return doc_id, base_spans and spans for every row of ``docs`` (doc_id, text).

    Both are arrays of kind, start and end in code points, by kind and start; ``spans`` also has what
    the field adds. A NULL or empty text has none.
    """
    ship_package(docs.sparkSession)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    entry = lambda s: {"kind": s[0], "start": s[1], "end": s[2]}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, full = [], []
            for text in batch.column("text"):
                text = text.as_py()
                spans = pattern_spans(text) if text else []
                more = field.further_spans(text, spans) if text else []
                base.append([entry(s) for s in spans])
                full.append([entry(s) for s in sorted(spans + more, key=lambda s: (KINDS.index(s[0]), s[1]))] if more else base[-1])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(base, pa.list_(span)), pa.array(full, pa.list_(span))], ["doc_id", "base_spans", "spans"])

    kind = "array<struct<kind:string,start:long,end:long>>"
    return with_marks(docs).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, base_spans {kind}, spans {kind}")
