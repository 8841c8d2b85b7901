"""Word hashes of whole texts, computed on Arrow buffers inside tasks.

A word is a maximal run of bytes other than space and \\x09-\\x0D. Words are hashed with a
polynomial over randomised byte values (64 bits), so equal words have equal hashes in every
task and on every executor. Texts of any length are handled in chunks of about a megabyte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Finalising bit mixer on uint64: every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_classes(*groups: bytes, rest: int = 0) -> np.ndarray:
    """Class of every byte: 1 for the first group, 2 for the second and so on, `rest` for all others."""
    table = np.full(256, rest, np.uint8)
    for number, group in enumerate(groups, 1):
        table[np.frombuffer(group, np.uint8)] = number
    return table


def _byte_values(fold_case: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[65:91] += np.uint64(32)
    return mix((codes + np.uint64(1)) * np.uint64(_BASE)) | np.uint64(1)


_SPACES = bytes([0x20, *range(0x09, 0x0E)])
SPACE = byte_classes(_SPACES).astype(bool)
#: Bytes that are part of words; class 0 separates them.
WORDS = byte_classes(bytes(set(range(256)) - set(_SPACES)))
_VALUES = {True: _byte_values(True), False: _byte_values(False)}


def powers(n: int) -> np.ndarray:
    """The hash base raised to 0 .. n-1, modulo 2**64."""
    out = np.full(n, _BASE, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = powers(1 << 12)


def utf8_buffers(texts) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets (one more than texts, from 0) and bytes of a string array; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return offsets - offsets[0], data[offsets[0] : offsets[-1]]


def _chunk_end(data: np.ndarray, offsets: np.ndarray, at: int) -> int:
    """The first place from `at` on where no word is cut: a space or the start of a text."""
    if at >= len(data):
        return len(data)
    stop = int(offsets[np.searchsorted(offsets, at)])
    for start in range(at, stop, 4096):
        found = np.flatnonzero(SPACE[data[start : min(start + 4096, stop)]])
        if len(found):
            return start + int(found[0])
    return stop


def word_hashes(texts, fold_case: bool = True, classes: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and where each text's words begin in them.

    The second array has one entry more than there are texts. fold_case maps A-Z to a-z. With
    other classes a word is a run of bytes of one class, and class 0 belongs to no word.
    """
    offsets, data = utf8_buffers(texts)
    values, hashes, starts, begin = np.where(classes > 0, _VALUES[fold_case], 0), [], [], 0
    while begin < len(data):
        end = _chunk_end(data, offsets, begin + CHUNK_BYTES)
        part = data[begin:end]
        kinds = classes[part]
        changed = np.empty(len(part), bool)
        changed[0] = True
        np.not_equal(kinds[1:], kinds[:-1], out=changed[1:])
        first, last = np.searchsorted(offsets, (begin, end))
        changed[offsets[first:last] - begin] = True
        at = np.flatnonzero(changed & (kinds > 0))
        if len(at):
            lengths = np.diff(at, append=len(part))
            place = np.arange(at[0], len(part)) - np.repeat(at, lengths)
            longest = int(lengths.max())
            power = _POWERS if longest <= len(_POWERS) else powers(longest)
            hashes.append(np.add.reduceat(values[part[at[0] :]] * power[place], at - at[0]))
            starts.append(at + begin)
        begin = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return mix(np.concatenate(hashes)), np.searchsorted(np.concatenate(starts), offsets)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every `width` neighbouring words of one text; a text with fewer words is one shingle."""
    width = min(width, len(words))
    if width < 2:
        return mix(words + np.uint64(1))
    count = len(words) - width + 1
    hashes = words[:count]
    for at in range(1, width):
        word = words[at : at + count]
        hashes = hashes * np.uint64(_BASE) + (word ^ (word >> np.uint64(32)))
    return hashes
