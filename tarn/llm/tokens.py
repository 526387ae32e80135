"""Token counts of whole texts, as a given tokenizer file yields them."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.llm.store import prepare
from tarn.llm.words import hash_pieces, slices

#: Counts kept for pieces seen before; a full cache is emptied.
CACHED_PIECES = 1_000_000


def _load(name: str, content: bytes) -> tuple[Callable[[list[str]], list[int]], bool]:
    """A function from texts to token counts, and whether spaces between words always end a token."""
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(x) for x in model.encode(texts, num_threads=1)], False
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(content.decode("utf-8"))
    model.no_truncation()
    model.no_padding()
    # byte-level rules with their own pattern never join a word to the white space after it
    plain = model.normalizer is None and "ByteLevel" in type(model.pre_tokenizer).__name__ and "use_regex=True" in repr(model.pre_tokenizer)
    return lambda texts: [len(x) for x in model.encode_batch_fast(texts, add_special_tokens=False)], plain


def safe_starts(data: np.ndarray) -> np.ndarray:
    """Where a piece may begin: at a lone space or line feed between two characters that are surely no white space.

    Those are visible ASCII characters and letters of two bytes from U+00C0 on.
    """
    visible = (data > 0x20) & (data < 0x7F)
    lead = (data >= 0xC3) & (data <= 0xDF)
    before = visible.copy()
    before[1:] |= lead[:-1]
    at = np.flatnonzero((data[1:-1] == 0x20) | (data[1:-1] == 0x0A)) + 1
    return at[before[at - 1] & (visible | lead)[at + 1]]


def _pieces(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The joined texts, where their pieces start and end, and the first piece of each text."""
    joined = b"\n".join(texts)
    offsets = np.cumsum([0, *(len(x) + 1 for x in texts)])
    inner = safe_starts(np.frombuffer(joined, np.uint8))
    inner = inner[~np.isin(inner, offsets - 1)]
    starts = np.union1d(inner, offsets[:-1])
    last = np.searchsorted(starts, offsets[1:]) - 1
    ends = np.append(starts[1:], 0)
    ends[last] = offsets[1:] - 1
    return joined, starts, ends, np.searchsorted(starts, offsets[:-1])


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of ``text``; null counts as empty.

    ``tokenizer`` is a ``.json`` or ``.model`` file that the caller can read; its content goes to the
    executors.  No begin, end or padding tokens are added and nothing is cut off.  Tasks handle
    texts in slices of equal bytes.  With a byte-level vocabulary a text is split where a token can't
    reach across, and each distinct piece is encoded once; other vocabularies get whole texts.
    Columns of the result's names are replaced.
    """
    docs = prepare(docs)
    with open(tokenizer, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    name = os.path.basename(tokenizer)
    kept = [c for c in docs.columns if c.lower() not in ("n_bytes", "n_tokens")]
    docs = docs.select(*(F.col(f"`{c}`") for c in kept), F.col(text).alias("__text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode, splits = _load(name, content.value)
        values = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
        known: dict[int, int] = {}
        for rows, texts in slices(batches, "__text"):
            if splits:
                joined, starts, ends, first = _pieces(texts)
                hashes, example, which = np.unique(hash_pieces(np.frombuffer(joined, np.uint8), starts, ends, values), return_index=True, return_inverse=True)
                if len(known) > CACHED_PIECES:
                    known.clear()
                keys = hashes.tolist()
                new = [i for i, k in enumerate(keys) if k not in known]
                at = example[new]
                found = encode([joined[a:b].decode("utf-8", "replace") for a, b in zip(starts[at].tolist(), ends[at].tolist())])
                known.update(zip((keys[i] for i in new), found))
                each = np.fromiter((known[k] for k in keys), np.int64, len(keys))
                totals = np.add.reduceat(each[which], first)
            else:
                totals = np.array(encode([x.decode("utf-8", "replace") for x in texts]), np.int64)
            sizes = pa.array([len(x) for x in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], sizes, pa.array(totals, pa.int64())], names=[*kept, "n_bytes", "n_tokens"])

    schema = docs.select(*(F.col(f"`{c}`") for c in kept), F.lit(0).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_tokens")).schema
    return docs.mapInArrow(count, schema)
