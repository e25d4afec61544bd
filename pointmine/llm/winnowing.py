"""Document fingerprints by winnowing.

Every run of GRAM bytes has a hash.  Of each WINDOW consecutive runs the one
with the smallest hash is kept, the rightmost of equal ones, with its position.
Two texts that share GRAM + WINDOW - 1 bytes therefore share a kept hash, and
its positions say where.

Short texts have smaller windows, so that two of them still share a kept hash
when a third of one is replaced.  A smaller window keeps all that a larger one
keeps and more, so short and long texts compare as before.  The shortest texts
hold too few whole runs: they have the hashes of all pairs of bytes instead, and
so do somewhat longer ones besides their own, to be compared with them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pointmine.llm.arrays import byte_codes, runs

GRAM = 12
WINDOW = 16
#: Texts of fewer bytes do not hold a run in two thirds of their length.
SHORT = GRAM * 3 // 2
#: Two thirds of a text of fewer bytes need not share a kept hash with it, so its pairs of bytes are compared.
SURE = (GRAM + WINDOW - 1) * 3 // 2
#: Texts of fewer bytes know their pairs of bytes; a longer one is no edit of a text shorter than SURE.
PAIRED = 4 * SURE


def winnow(text: bytes, gram: int | None = None, window: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes of a text and their positions in bytes, by position.

    Without `gram` and `window` they are GRAM and WINDOW, or less for a short text.
    A text shorter than a run counts as one run; an empty text has none.
    """
    data = np.frombuffer(text, np.uint8)
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    gram = gram or (GRAM if len(data) >= SHORT else 2)
    window = window or (min(WINDOW, max(1, len(data) // 2 - gram + 1)) if len(data) >= SHORT else 1)
    hashes = runs(byte_codes()[data], min(gram, len(data)))
    window = min(window, len(hashes))
    # The position counts down in the low bits: equal hashes then compare by it, and the rightmost is smallest.
    bits = np.uint64(max(24, len(hashes).bit_length()))
    last = np.uint64((1 << int(bits)) - 1)
    best = hashes >> bits << bits | last - np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= window:
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    if width < window:
        best = np.minimum(best[: len(best) - (window - width)], best[window - width :])
    positions = np.unique((last - (best & last)).astype(np.int64))
    return hashes[positions], positions


def digest(kept: tuple[np.ndarray, np.ndarray]) -> str:
    """The kept hashes and positions as 32 hexadecimal digits."""
    return hashlib.blake2b(kept[0].tobytes() + kept[1].tobytes(), digest_size=16).hexdigest()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of kept hashes that two texts have in common, repeats counted; two empty texts are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    (x, n), (y, m) = (np.unique(v, return_counts=True) for v in (a, b))
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    return float(2 * np.minimum(n[i], m[j]).sum() / (len(a) + len(b)))


@dataclass(frozen=True)
class Fingerprint:
    """Kept hashes of a text with their positions, and all hashes of its pairs of bytes if it is not long."""

    kept: tuple[np.ndarray, np.ndarray]
    pairs: np.ndarray | None
    short: bool

    @classmethod
    @lru_cache(maxsize=4)
    def of(cls, text: str) -> Fingerprint:
        data = text.encode()
        return cls(winnow(data), winnow(data, 2, 1)[0] if len(data) < PAIRED else None, len(data) < SURE)

    def near(self, other: Fingerprint) -> float:
        """Likeness of two texts, by pairs of bytes if one of them is too short for runs."""
        if (self.short or other.short) and self.pairs is not None and other.pairs is not None:
            return likeness(self.pairs, other.pairs)
        return likeness(self.kept[0], other.kept[0])


def compare_texts(rows: DataFrame) -> DataFrame:
    """Fingerprint texts and edited texts, and compare each text with its edit and with another text.

    One row per row of `rows` (doc_id, text, edited, next; null texts are empty):
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited
    and near_next (likeness from 0 to 1).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for texts in zip(*(batch.column(c) for c in ("text", "edited", "next")), strict=True):
                text, edited, after = (x.as_py() or "" for x in texts)
                own, changed = Fingerprint.of(text), Fingerprint.of(edited)
                near = own.near(changed), own.near(Fingerprint.of(after))
                out.append((len(text), hashlib.sha256(edited.encode()).hexdigest(), digest(own.kept), digest(changed.kept), *near))
            columns = zip(*out, strict=True) if out else [[]] * (len(_ARROW) - 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, f.type) for x, f in zip(columns, list(_ARROW)[1:], strict=True))], schema=_ARROW)

    return rows.select("doc_id", "text", "edited", "next").mapInArrow(run, _COMPARED)


_COMPARED = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string())]
    + [("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]
)
