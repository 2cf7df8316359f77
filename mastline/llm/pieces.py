"""Cuts whole Arrow text columns into short pieces with numpy and remembers what each
distinct piece maps to.

Texts repeat the same few words over and over, so the tokenizer operators encode each
distinct piece once per worker and look the others up. A piece boundary is described by a
256 x 256 table of neighbouring bytes; every caller fills it with pairs between which its
tokenizer can never join characters, so that pieces can be encoded one by one.
Pieces are identified by a 64-bit hash of their bytes: a polynomial one, which numpy works out for
all of them at once, or a digest for long ones, among which regular texts make polynomials collide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa

# Bytes looked at together; a piece longer than this widens the window it lies in.
WINDOW = 1 << 19
# Distinct pieces one worker remembers; later ones are encoded again when they recur.
REMEMBERED = 1_200_000

# Longest pieces with a polynomial hash. Modulo a power of two, it gives some pairs of texts of a
# thousand letters the same value, whatever its base.
SHORT = 128
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

# A word is a run of ASCII letters, digits and non-ASCII bytes; case is ignored for A-Z.
WORD = np.zeros(256, bool)
WORD[48:58] = WORD[65:91] = WORD[97:123] = WORD[128:] = True
WORD_CUT = WORD[:, None] != WORD[None, :]
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its texts; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(at) or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(WINDOW, 1 << (n - 1).bit_length()) + 1
    if size not in _powers:
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps))
        if size > WINDOW + 1:
            return tuple(tables)  # for one very long piece only; not kept
        _powers[size] = tuple(tables)
    return _powers[size]


def hash_spans(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes; equal bytes give equal hashes wherever they lie."""
    powers, inverse = _power_tables(len(buf) + 1)
    sums = np.empty(len(buf) + 1, np.uint64)
    sums[0] = 0
    np.cumsum((buf.astype(np.uint64) + np.uint64(1)) * powers[:len(buf)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    for i in np.flatnonzero(ends - starts > SHORT).tolist():
        hashes[i] = int.from_bytes(blake2b(buf[starts[i]:ends[i]].tobytes(), digest_size=8).digest(), "little")
    return hashes


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def windows(buf: np.ndarray, offsets: np.ndarray, cut: np.ndarray,
            keep: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (bytes, starts, ends, text numbers) of consecutive pieces, a window at a time.

    Texts are cut at their own ends and where ``cut`` allows it between two bytes; only
    pieces whose first byte is in ``keep`` are given out.
    """
    flat, at, width = cut.ravel(), 0, WINDOW
    while at < len(buf):
        w = buf[at:at + width]
        edge = np.empty(len(w) + 1, bool)
        edge[0] = True
        edge[1:-1] = flat[(w[:-1].astype(np.uint16) << 8) | w[1:]]
        inside = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, at + len(w), "right")] - at
        edge[-1] = at + len(w) == len(buf)
        edge[inside] = True
        edges = np.flatnonzero(edge)
        if len(edges) < 2:
            width *= 2
            continue
        width = WINDOW
        starts, ends = edges[:-1], edges[1:]
        kept = keep[w[starts]]
        starts, ends = starts[kept], ends[kept]
        yield w[:edges[-1]], starts, ends, np.searchsorted(offsets, starts + at, "right") - 1
        at += int(edges[-1])


class Memory:
    """What each distinct piece maps to, learned with ``encode`` (pieces -> values)."""

    def __init__(self, encode: Callable[[list[bytes]], list], most: int = REMEMBERED):
        self.encode, self.most, self.known = encode, most, {}

    def look_up(self, buf: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list]:
        """For each span the number of its distinct piece, and the values of these pieces."""
        codes, distinct = pd.factorize(hash_spans(buf, starts, ends))
        keys = distinct.tolist()
        values = list(map(self.known.get, keys))
        missing = [i for i, v in enumerate(values) if v is None]
        if missing:
            first = np.empty(len(keys), np.int64)
            first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
            raw = buf.tobytes()
            spans = zip(starts[first[missing]].tolist(), ends[first[missing]].tolist())
            for i, value in zip(missing, self.encode([raw[a:b] for a, b in spans])):
                values[i] = value
                if len(self.known) < self.most:
                    self.known[keys[i]] = value
        return codes, values


def expand(codes: np.ndarray, values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a run of pieces and how many each piece has, from packed ids by distinct piece."""
    sizes = np.fromiter(map(len, values), np.int64, len(values)) // 4
    flat = np.frombuffer(b"".join(values), "<u4")
    counts = sizes[codes]
    shift = (np.cumsum(sizes) - sizes)[codes] - (np.cumsum(counts) - counts)
    return flat[np.repeat(shift, counts) + np.arange(int(counts.sum()))], counts


def word_hashes(column: pa.Array, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
    """Hashes of all lower-cased words of a text column and the offsets of the texts' words;
    then, for each length in ``prefixes``, the hashes of the words' first bytes."""
    buf, offsets = text_buffer(column)
    buf = LOWER[buf]
    parts, counts = [[] for _ in range(1 + len(prefixes))], np.zeros(len(column) + 1, np.int64)
    for w, starts, ends, text in windows(buf, offsets, WORD_CUT, WORD):
        parts[0].append(hash_spans(w, starts, ends))
        for part, n in zip(parts[1:], prefixes):
            part.append(hash_spans(w, starts, np.minimum(ends, starts + n)))
        counts[1:] += np.bincount(text, minlength=len(column))
    hashes = [np.concatenate(p) if p else np.zeros(0, np.uint64) for p in parts]
    return hashes[0], np.cumsum(counts), *hashes[1:]


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Cut a record batch into runs of rows of about ``most_bytes`` of text each."""
    _, offsets = text_buffer(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to
