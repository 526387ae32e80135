"""Secrets in texts: known forms, and strings that look random to character models."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.llm.store import prepare
from tarn.llm.words import slices

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: What a secret may look like without a known form: one unbroken run that holds a letter or a digit.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[+/_=-]*[A-Za-z0-9])[A-Za-z0-9+/_=-]{16,}")
DIGIT = re.compile(r"[0-9]")
KINDS = ("assign", "access", "hex", "random")
#: Texts that ordinary identifiers are learned from, at most.
SAMPLE_TEXTS = 2_000
#: Words drawn from each of them, and long strings, at most; evenly over the whole text.
TEXT_WORDS = 40
SAMPLE_STRINGS = 20_000
#: Mean log-likelihood ratio per character from which a string counts as random.
LEAST_RATIO = 0.5
#: Share of ordinary strings without a digit that may pass for random.
FALSE_ALARMS = 0.001

_CLASSES = "".join(map(chr, range(33, 127)))
_CODE = np.full(256, len(_CLASSES), np.int64)
_CODE[[ord(c) for c in _CLASSES]] = np.arange(len(_CLASSES))


def _codes(text: str) -> np.ndarray:
    return _CODE[np.frombuffer(text.encode("latin-1", "replace"), np.uint8)]


@dataclass(frozen=True)
class CharacterModel:
    """Log probability of a character after another, for random strings less that for ordinary ones."""

    ratio: np.ndarray
    #: From which mean ratio a string without a digit counts as random.
    least_letters: float = LEAST_RATIO

    @staticmethod
    def _log_chain(samples: Iterable[str]) -> np.ndarray:
        counts = np.full((len(_CLASSES) + 1,) * 2, 0.05)
        for sample in samples:
            codes = _codes(sample)
            np.add.at(counts, (codes[:-1], codes[1:]), 1)
        return np.log(counts / counts.sum(1, keepdims=True))

    @classmethod
    def fit(cls, samples: Iterable[tuple[str, int]]) -> CharacterModel:
        """From (string, label): 1 for random strings, 0 for ordinary identifiers."""
        samples = list(samples)
        return cls(cls._log_chain(s for s, y in samples if y) - cls._log_chain(s for s, y in samples if not y))

    def held_against(self, ordinary: Iterable[str]) -> CharacterModel:
        """The model with the bound for strings without a digit that few of these ordinary ones pass."""
        scores = [self.score(s) for s in ordinary if not DIGIT.search(s)]
        return replace(self, least_letters=max(LEAST_RATIO, float(np.quantile(scores, 1 - FALSE_ALARMS)))) if scores else self

    def score(self, text: str) -> float:
        """Mean log-likelihood ratio per character; above 0: likelier random."""
        codes = _codes(text)
        return float(self.ratio[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0


def random_strings(n: int, seed: int = 3) -> list[str]:
    """Random strings over the alphabets that keys are written in."""
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    alphabets = [np.array(list(x)) for x in (digits + "abcdef", upper + digits, lower + digits, lower + upper + digits, lower + upper + digits + "+/")]
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(alphabets[i % len(alphabets)], rng.integers(16, 48))) for i in range(n)]


def _evenly(found: list[str], n: int) -> list[str]:
    """At most ``n`` of the strings, at even distances from the first to the last."""
    return found if len(found) <= n else [found[i * len(found) // n] for i in range(n)]


def ordinary_strings(text: str, n: int = TEXT_WORDS) -> tuple[list[str], list[str]]:
    """Words outside known forms, and long strings without a known form, from all over the text."""
    clean = HEX.sub(" ", ACCESS.sub(" ", ASSIGN.sub(" ", text)))
    return _evenly(re.findall(r"[A-Za-z]{2,}", clean), n), _evenly(CANDIDATE.findall(clean), n)


def identifiers(words: list[str], n: int) -> list[str]:
    """``n`` names built from the words as programs and links do."""
    if not words:
        words = ["get", "set", "user", "name", "value", "index", "file", "path", "item", "count"]
    forms = ["{a}_{b}_{c}", "{a}{B}{C}", "{a}-{b}-{c}", "{A}_{B}{i}", "{a}/{b}/{i}", "{a}{i}", "{U}_{V}", "{a}{b}{c}"]
    out = []
    for i in range(n):
        a, b, c = (words[(i * 3 + k) % len(words)] for k in range(3))
        out.append(forms[i % len(forms)].format(a=a, b=b, c=c, A=a.title(), B=b.title(), C=c.title(), U=a.upper(), V=b.upper(), i=2000 + i % 100))
    return out


def fit_on(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> CharacterModel:
    """A model from generated random strings and identifiers in the words of at most SAMPLE_TEXTS documents.

    The documents with the least hashed ids serve, so reruns learn the same.  Each gives up to TEXT_WORDS words
    from all over its text.  Every fifth text is held out to set the bound for strings without a digit.
    """
    least = docs.select(F.col(doc_id).alias("id"), F.xxhash64(doc_id).alias("h")).where(F.col("id").isNotNull()).orderBy("h", "id").limit(SAMPLE_TEXTS).distinct()
    sample = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(least), "id").select("h", "text")

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            words, runs = zip(*(ordinary_strings(x.decode("utf-8", "replace")) for x in texts))
            yield pa.RecordBatch.from_arrays([rows["h"], *(pa.array(x, pa.list_(pa.string())) for x in (words, runs))], names=["h", "words", "runs"])

    drawn = sorted(prepare(sample).mapInArrow(draw, "h long, words array<string>, runs array<string>").limit(SAMPLE_TEXTS).collect())
    held, learned = drawn[::5], [r for i, r in enumerate(drawn) if i % 5]
    ordinary = identifiers([w for r in learned for w in r["words"]], SAMPLE_STRINGS)
    model = CharacterModel.fit([*((s, 1) for s in random_strings(SAMPLE_STRINGS)), *((s, 0) for s in ordinary)])
    names = identifiers([w for r in held for w in r["words"]], SAMPLE_STRINGS // 4)
    return model.held_against([s for s in names if len(s) >= 16] + [s for r in held for s in r["runs"]])


def find_secrets(text: str, model: CharacterModel, least: float = LEAST_RATIO) -> list[tuple[int, int, int]]:
    """(start, end, kind) of every secret, in order; kinds are indexes into KINDS.

    Known forms are reported as they stand, even where they overlap.  A candidate that overlaps none of
    them is added if the models find it random.
    """
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    known = list(found)
    for m in CANDIDATE.finditer(text):
        # rules drawn with dashes or slashes say nothing about the letters beside them
        what, bound = (m[0], least) if DIGIT.search(m[0]) else (m[0].strip("+/_=-"), max(least, model.least_letters))
        if all(m.end() <= a or m.start() >= b for a, b, _ in known) and model.score(what) >= bound:
            found.append((m.start(), m.end(), 3))
    return sorted(found, key=lambda x: (x[0], x[2]))


def scan_secrets(docs: DataFrame, model: CharacterModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id and ``secrets``, an array of (kind, start, end) in code points.

    Null and empty texts have none.  Rows are judged one by one, so repeated ids give repeated rows.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for rows, texts in slices(batches):
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in find_secrets(x.decode("utf-8", "replace"), sent.value)] for x in texts]
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(found, kind)], names=["doc_id", "secrets"])

    rows = prepare(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, secrets array<struct<kind: string, start: int, end: int>>"
    return rows.mapInArrow(scan, schema)


def secrets_report(docs: DataFrame, model: CharacterModel | None = None) -> DataFrame:
    """doc_id, how many secrets of each known form, a digest of those, and all spans as ``kind:start:end``."""
    found = scan_secrets(docs, model or fit_on(docs))

    def of(kind):
        return F.filter("secrets", lambda s: s["kind"] == kind)

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in KINDS),
        F.sha2(written(known), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
