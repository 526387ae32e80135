"""Personal data in texts, replaced by surrogates of the same kind and form."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.llm.names import find_names, listed, name_case, others
from tarn.llm.store import prepare
from tarn.llm.words import slices
from tarn.session import work_path

EMAIL = re.compile(r"(?<![\w.+-])[\w+-][\w.+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Runs that may be a number of one of the kinds below.
DIGITS = re.compile(r"(?<![\w.])[+(]?[0-9][0-9 ()/.-]{5,}[0-9](?!\w)", re.ASCII)
NUMBERS = (
    ("ip", re.compile(r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.{0,3}\d)", re.ASCII)),
    ("ssn", re.compile(r"\d{3}-\d{2}-\d{4}(?![\d-])", re.ASCII)),
    ("card", re.compile(r"(?:\d{4}[ -]?){3}\d{1,7}(?!\d)", re.ASCII)),
    ("phone", re.compile(r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d)[\d .-]{5,14}\d|\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)", re.ASCII)),
    # national numbers: pairs after 0x, an area code with a leading 0, Spanish groups, and Russian ones after 8
    ("phone", re.compile(
        r"(?:0[1-9]([ .-]?)\d\d(?:\1\d\d){3}|01[5-7]\d{8,9}|\(?0[1-9]\d{1,4}\)?(?: ?[/-] ?| )(?:\d{5,9}|\d{3,4}[ -]\d{3,5}|\d{2,4}(?:[ -]\d{2,4}){2,3})"
        r"|[6-9]\d\d([ .-])\d\d\2\d\d\2\d\d|9\d([ .-])\d{3}\3\d\d\3\d\d|8[ -]?\(?\d{3}\)?[ -]?\d{3}[ -]\d\d[ -]\d\d)(?!\d)", re.ASCII)),
)
#: What announces a phone number, and a number of any layout after it.
PHONE_CUE = re.compile(r"\b(?:tel|phone|telephone|telefon|téléphone|teléfono|fax|mobile?|móvil|portable|cell|handy|whatsapp|call(?: me| us)?(?: at| on)?|тел|телефон)\b[.:]{0,2} ?(?:(?:number|nr|no|is|ist|est|es)\b[.:]? ?)?$", re.IGNORECASE)
CALLED = re.compile(r"\(?\d(?:[ ()/.-]{0,3}\d){6,12}(?!\d)", re.ASCII)
#: A number that is of no kind, with what opens it.
SKIP = re.compile(r"[+(]*[0-9]*", re.ASCII)
IBAN = re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b", re.ASCII)
#: Endings of family names that tell the gender.
ENDINGS = re.compile(r"(?:овна|евна|ович|евич|ова|ева|ина|ская|ов|ев|ин|ский)$")

#: Characters that stand in for each other, so that a surrogate can be read and spoken like the original.
CLASSES = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ", "àáâäèéêëìíîïòóôöùúûü", "ÀÁÂÄÈÉÊËÌÍÎÏÒÓÔÖÙÚÛÜ")
_CLASS_OF = {c: x for x in CLASSES for c in x}


def _walk(x: int, size: int, key: bytes, back: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``: Feistel rounds, repeated until the number is in range."""
    half = max(1, (size.bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = x >> half, x & mask
        for r in (range(3, -1, -1) if back else range(4)):
            if back:
                left, right = right ^ (_digest(key, r, left) & mask), left
            else:
                left, right = right, left ^ (_digest(key, r, right) & mask)
        x = left << half | right
        if x < size:
            return x


def _digest(key: bytes, r: int, x: int) -> int:
    return int.from_bytes(hashlib.blake2b(x.to_bytes(x.bit_length() // 8 + 1, "little"), key=key, salt=bytes([r]), digest_size=64).digest(), "little")


def derange(x: int, size: int, key: bytes) -> int:
    """A keyed one-to-one map of the numbers below ``size`` that leaves none in place (unless there is just one)."""
    return _walk((_walk(x, size, key) + 1) % size, size, key, back=True)


def _respell(text: str, key: bytes) -> str:
    """Each character becomes one of its class; texts of one pattern stay distinct."""
    classes = [_CLASS_OF.get(c, c) for c in text]
    x, size = 0, 1
    for c, own in zip(text, classes):
        x, size = x * len(own) + own.index(c), size * len(own)
    x, out = derange(x, size, key), []
    for own in reversed(classes):
        x, i = divmod(x, len(own))
        out.append(own[i])
    return "".join(reversed(out))


def _given(name: str, key: bytes) -> str:
    if listed(name):
        lists = [(part, others(part)) for part in name.split("-")]
        return "-".join(names[derange(names.index(part), len(names), key)] for part, names in lists)
    new = _respell(name, key)
    while listed(new):
        new = _respell(new, key)
    return new


def _stem(name: str) -> int:
    """Length of a family name without the ending that tells the gender."""
    ending = ENDINGS.search(name)
    return ending.start() if ending and ending.start() > 1 else len(name)


def _family(name: str, key: bytes) -> str:
    cut = _stem(name)
    new = _respell(name[:cut], key) + name[cut:]
    # a name without an ending gets none, or it could meet one that has it
    while _stem(new) != cut:
        new = _respell(new[:cut], key) + name[cut:]
    return new


def same_value(kind: str, value: str) -> str:
    """One form for all ways to write ``value``: numbers without separators, addresses without leading zeros."""
    if kind == "ip":
        return ".".join(str(int(x)) for x in value.split("."))
    return value if kind in ("email", "given", "family") else "".join(filter(str.isalnum, value))


@lru_cache(100_000)
def surrogate(kind: str, value: str, key: bytes) -> str:
    """The same for each mention of ``value``, whatever separators a number is written with."""
    own = hashlib.blake2b(kind.encode(), key=key, digest_size=32).digest()
    if kind == "email":
        body, _, top = value.rpartition(".")
        return f"{_respell(body, own)}.{top}"
    if kind == "ip":
        x = derange(int.from_bytes(bytes(map(int, value.split("."))), "big"), 1 << 32, own)
        return ".".join(map(str, x.to_bytes(4, "big")))
    if kind in ("given", "family"):
        new = (_given if kind == "given" else _family)(name_case(value), own)
        return new.upper() if value.isupper() else new
    head = value[:2] if kind == "iban" else ""
    plain = [c for c in value[len(head):] if c.isalnum()]
    new = iter(_respell("".join(plain), own))
    return head + "".join(next(new) if c.isalnum() else c for c in value[len(head):])


def find_private(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of personal data, in order and without overlap; the first of two that overlap stays."""
    found = [(m.start(), m.end(), "email") for m in EMAIL.finditer(text)] if "@" in text else []
    for run in DIGITS.finditer(text):
        at = run.start()
        while at < run.end():
            hit = next(((m.end(), kind) for kind, pattern in NUMBERS if (m := pattern.match(text, at, run.end()))), None)
            if not hit and at == run.start() and PHONE_CUE.search(text, max(0, at - 30), at) and (m := CALLED.match(text, at, run.end())):
                hit = m.end(), "phone"
            if hit:
                found.append((at, *hit))
            at = hit[0] if hit else SKIP.match(text, at).end()
            while at < run.end() and text[at] in " .-)/":
                at += 1
    found += [(m.start(), m.end(), "iban") for m in IBAN.finditer(text)]
    found += find_names(text)
    out: list[tuple[int, int, str]] = []
    for start, end, kind in sorted(found, key=lambda x: (x[0], -x[1])):
        if not out or start >= out[-1][1]:
            out.append((start, end, kind))
    return out


def replace_private(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``private``: what was replaced by what.

    A surrogate depends on the key and the value alone: a value has the same one everywhere, and two values
    of a kind never share one.  Numbers keep their layout, names their gender and script, letters and digits their
    class.  ``private`` has kind, start and end in the old text, a keyed fingerprint of the value, and the
    surrogate.  Null stays null; texts without personal data stay as they are.  A column of that
    name is replaced.
    """
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()
    docs = prepare(docs)
    kept = [c for c in docs.columns if c.lower() not in ("private", text.lower())]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("surrogate", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "__text"):
            new, private = [], []
            for old, missing in zip(texts, rows["__text"].is_null().to_pylist()):
                value, found, parts, at = old.decode("utf-8", "replace"), [], [], 0
                for start, end, what in find_private(value):
                    original = value[start:end]
                    other = surrogate(what, original, secret)
                    mark = hashlib.blake2b(same_value(what, original).encode(), key=secret, digest_size=12).hexdigest()
                    found.append({"kind": what, "start": start, "end": end, "value": mark, "surrogate": other})
                    parts += [value[at:start], other]
                    at = end
                new.append(None if missing else "".join([*parts, value[at:]]))
                private.append(found)
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(new, pa.string()), pa.array(private, kind)], names=[*kept, text, "private"])

    columns = [F.col(f"`{c}`") for c in kept]
    empty = F.lit(None).cast("array<struct<kind: string, start: int, end: int, value: string, surrogate: string>>").alias("private")
    return docs.select(*columns, F.col(text).alias("__text")).mapInArrow(run, docs.select(*columns, F.col(text).cast("string").alias(text), empty).schema)


def collisions(replaced: DataFrame) -> DataFrame:
    """Surrogates (kind, surrogate) that stand for more than one value; separators in numbers don't count."""
    found = replaced.select(F.explode("private").alias("p")).select("p.kind", "p.value", "p.surrogate")
    plain = F.when(F.col("kind").isin("email", "ip", "given", "family"), F.col("surrogate")).otherwise(F.regexp_replace("surrogate", r"[^\p{L}\p{N}]", ""))
    return found.select("kind", "value", plain.alias("surrogate")).distinct().groupBy("kind", "surrogate").count().where("count > 1").select("kind", "surrogate")


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``replace_private``, written to a table and checked there: an error tells if two values share a surrogate.

    Null and empty texts, repeated rows and empty tables stay as they are.
    """
    path = work_path(docs.sparkSession, "surrogates")
    replace_private(docs, key, text).write.parquet(path)
    replaced = docs.sparkSession.read.parquet(path)
    shared = collisions(replaced).first()
    if shared:
        raise ValueError(f"the surrogate {shared['surrogate']!r} of kind {shared['kind']} stands for several values")
    return replaced
