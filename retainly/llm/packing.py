"""Packing of tokenized documents into as few fixed-length sequences as possible.

Documents become token ids with one end id each; only those longer than a sequence are cut.
How to fill sequences depends on the lengths of the pieces alone, and there are at most as many
lengths as a sequence has tokens. So the plan is made from the count of pieces per length. The
first packing is the better one of best fit and of full completion, where the longest piece left
opens a sequence and the fullest filling for the rest of it is applied as often as the counts
allow. Bin completion improves it: undominated fillings are enumerated for sequences packed anew,
and branches whose waste is beyond what one sequence less allows are cut.

The pieces then look up their places by their rank among all pieces
of their length, which Spark counts in salted groups, so that no length is ranked in one task.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainly.sources.io import written

SEQUENCE = 4096
END_ID = 1
#: Bytes that a worker spends on the ids of words it has met. Beyond them it starts anew.
REMEMBERED = 160_000_000
#: Documents that are tokenized at once.
TOKENIZED = 250
#: Sequences packed anew at once, and the steps that the search may take for one filling and for all of them.
REPACKED, FILLING_STEPS, SEARCH_STEPS = 40, 300, 3000
#: Mixes of wasteful and full sequences that are tried in a row without success before the plan stands.
MIXES = 12


#: Latin letters whose small form is one letter, then ASCII marks without the apostrophe. The
#: tokenizer cuts such a word between the two parts and nowhere else.
_SIMPLE = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")


def _byte_letters() -> list[str]:
    """The letter by which byte-level vocabularies write each byte: itself if visible, else one from 256 up."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return [chr(byte) if byte in visible else chr(256 + hidden.index(byte)) for byte in range(256)]


class WordTokenizer:
    """Token ids of texts, with each distinct word tokenized once.

    For lower-casing byte-level vocabularies that drop white space and never join tokens across it.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core already
        from tokenizers import Tokenizer

        self.tokenizer, self.letters = Tokenizer.from_file(path), _byte_letters()
        self.forget()

    def forget(self) -> None:
        self.known, self.parts, self.held = {"": b""}, {"": b""}, 0

    def part(self, text: str) -> bytes:
        """Ids of letters or marks that the tokenizer does not cut."""
        found = self.parts.get(text)
        if found is None:
            spelled = text if text.isascii() else "".join([self.letters[byte] for byte in text.encode()])
            found = self.parts[text] = array("I", [token.id for token in self.tokenizer.model.tokenize(spelled)]).tobytes()
            self.held += _ENTRY + len(text) + len(found)
        return found

    def learn(self, words: set[str]) -> None:
        others = []
        for word in words:
            simple = _SIMPLE.fullmatch(word)
            if simple:
                self.known[word] = self.part(simple[1].lower()) + self.part(simple[2])
            else:
                others.append(word)
        for word, encoded in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[word] = array("I", encoded.ids).tobytes()
        self.held += sum(_ENTRY + len(word) + len(self.known[word]) for word in words)

    def __call__(self, texts: list[str | None]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text, without an end id. Null counts as empty."""
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        if self.held > REMEMBERED:
            self.forget()
        self.learn({word for words in split for word in words} - self.known.keys())
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))


#: What Python itself needs for a word, its ids and their place in a dictionary.
_ENTRY = 200
_TOKENIZERS: dict[str, WordTokenizer] = {}
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenized_pieces(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """One row per piece of at most `sequence` tokens: (doc_id, piece, start, length, ids_crc32[, ids])."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = _TOKENIZERS.setdefault(tokenizer, None) or WordTokenizer(tokenizer)
        _TOKENIZERS[tokenizer] = tokenize  # later tasks of this worker find its words again
        end = np.array([END_ID], "<u4").tobytes()
        names = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
        for batch in batches:
            for begin in range(0, len(batch), TOKENIZED):
                some, columns = batch.slice(begin, TOKENIZED), [[] for _ in names]
                for doc_id, ids in zip(some.column(0).to_pylist(), tokenize(some.column(1).to_pylist())):
                    ids += end
                    for number, start in enumerate(range(0, len(ids), 4 * sequence)):
                        part = ids[start : start + 4 * sequence]
                        row = [doc_id, number, start // 4, len(part) // 4, zlib.crc32(part), np.frombuffer(part, "<i4")]
                        for column, value in zip(columns, row):
                            column.append(value)
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(pieces, PIECES + (", ids array<int>" if with_ids else ""))


def best_fit(histogram: dict[int, int], sequence: int = SEQUENCE) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over counts: (piece lengths of a sequence, number of such sequences).

    Pieces of one length, and open sequences of one filling, are handled together.
    """
    open_by_room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    rooms: list[int] = []
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                # None has room: open sequences and fill them with as many pieces as fit.
                fit = min(sequence // length, left)
                pattern, times = (length,) * fit, left // fit
                room = sequence - fit * length
            else:
                old = rooms[at]
                filling, there = open_by_room[old].pop()
                fit = min(old // length, left)
                times = min(there, left // fit)
                pattern, room = filling + (length,) * fit, old - fit * length
                if there > times:
                    open_by_room[old].append((filling, there - times))
                elif not open_by_room[old]:
                    del open_by_room[old], rooms[at]
            left -= fit * times
            if room not in open_by_room:
                open_by_room[room] = []
                insort(rooms, room)
            open_by_room[room].append((pattern, times))
    return [group for groups in open_by_room.values() for group in groups]


def fillings(lengths: list[int], counts: Counter, room: int, steps: list[int], begin: int = 0) -> Iterator[tuple[int, ...]]:
    """Undominated fillings of the room by pieces of the given descending lengths, longest first.

    A filling that leaves room for another piece is dominated by the one with it. steps[0] is
    the number of pieces that may still be tried.
    """
    extended = False
    for at in range(begin, len(lengths)):
        length = lengths[at]
        if length <= room and counts[length]:
            if steps[0] <= 0:
                return
            steps[0] -= 1
            extended = True
            counts[length] -= 1
            try:
                for rest in fillings(lengths, counts, room - length, steps, at):
                    yield (length, *rest)
            finally:
                counts[length] += 1
    if not extended and not any(length <= room and counts[length] for length in lengths[:begin]):
        yield ()


def complete(sizes: Counter, bins: int, sequence: int) -> list[tuple[int, ...]] | None:
    """The pieces packed into at most `bins` sequences by bin completion, or None if the search finds no way."""
    allowed = bins * sequence - sum(length * count for length, count in sizes.items())
    steps = SEARCH_STEPS

    def search(waste: int) -> list[tuple[int, ...]] | None:
        nonlocal steps
        lengths = sorted((length for length, count in sizes.items() if count), reverse=True)
        if not lengths:
            return []
        longest = lengths[0]
        sizes[longest] -= 1
        choices = sorted(set(fillings(lengths, sizes, sequence - longest, [FILLING_STEPS])), key=lambda x: (-sum(x), len(x)))
        for filling in choices:
            wasted = waste + sequence - longest - sum(filling)
            if wasted > allowed or steps <= 0:
                break
            steps -= 1
            sizes.subtract(filling)
            found = search(wasted)
            sizes.update(filling)
            if found is not None:
                sizes[longest] += 1
                return [(longest, *filling), *found]
        sizes[longest] += 1
        return None

    return search(0) if allowed >= 0 else None


def fullest(lengths: list[int], counts: Counter, room: int) -> tuple[int, ...]:
    """Pieces of the given descending lengths that fill the room as far as any do, from the longest ones that can."""
    reached, steps, mask = 1, [], (2 << room) - 1  # bit n is set when some pieces add up to n
    for length in lengths:
        left, times = min(counts[length], room // length), 1
        while left > 0:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= reached << length * times & mask
            left, times = left - times, 2 * times
        if reached >> room:
            break
    total, filling = reached.bit_length() - 1, []
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            total -= length * times
            filling += [length] * times
    return tuple(reversed(filling))


def full_completion(histogram: dict[int, int], sequence: int = SEQUENCE) -> list[tuple[tuple[int, ...], int]]:
    """Like best_fit, but every sequence gets the fullest filling behind the longest piece left."""
    counts, lengths, patterns = Counter(histogram), sorted(histogram, reverse=True), []
    while lengths:
        longest = lengths[0]
        counts[longest] -= 1
        pattern = (longest, *fullest(lengths, counts, sequence - longest))
        counts[longest] += 1
        times = min(counts[length] // often for length, often in Counter(pattern).items())
        patterns.append((pattern, times))
        for length in pattern:
            counts[length] -= times
        lengths = [length for length in lengths if counts[length]]
    return patterns


def least_sequences(histogram: dict[int, int], sequence: int = SEQUENCE) -> int:
    """A number of sequences that no packing can go below.

    For each limit, pieces that leave less than it are alone, those over a half need one sequence
    each, and pieces from the limit to a half only fit beside the latter or into further ones.
    """
    counts = np.zeros(sequence + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(sequence + 1))
    half, limits = sequence // 2, np.arange(1, sequence // 2 + 1)
    middle, large = number[sequence - limits] - number[half], number[-1] - number[half]
    rest = total[sequence - limits] - total[limits - 1] - middle * sequence
    return int(max(-(-total[-1] // sequence), large + max(0, (-(-rest // sequence)).max(initial=0))))


def plan(histogram: dict[int, int], sequence: int = SEQUENCE) -> list[tuple[tuple[int, ...], int]]:
    """(piece lengths of a sequence, number of such sequences) that place all pieces of the histogram.

    While there may be a better plan, the most wasteful sequences are packed anew into one less.
    When that fails, other mixes of wasteful and full ones are tried, always the same for a histogram.
    """
    histogram = {length: count for length, count in histogram.items() if count}
    patterns = min(best_fit(histogram, sequence), full_completion(histogram, sequence), key=lambda x: sum(times for _, times in x))
    least, failed, dice = least_sequences(histogram, sequence), 0, random.Random(0)
    while failed < MIXES and sum(times for _, times in patterns) > least:
        patterns.sort(key=lambda x: sequence - sum(x[0]))
        left, waste, taken = [times for _, times in patterns], 0, []

        def take(at: int) -> int:
            left[at] -= 1
            taken.append(patterns[at][0])
            return sequence - sum(patterns[at][0])

        for _ in range(2 * failed):
            at = dice.randrange(len(patterns))
            waste += take(at) if left[at] else 0
        at = len(patterns) - 1
        while at >= 0 and len(taken) < REPACKED + 2 * failed and waste < 1.5 * sequence:
            if left[at]:
                waste += take(at)
            else:
                at -= 1
        better = complete(Counter(length for pattern in taken for length in pattern), len(taken) - 1, sequence) if waste >= sequence else None
        failed = failed + 1 if better is None else 0
        if better is not None:
            patterns = [*((pattern, times) for (pattern, _), times in zip(patterns, left) if times), *Counter(better).items()]
    return patterns


def place_pieces(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """pieces with sequence_id and offset. Needs doc_id, piece and length; other columns are kept."""
    counted = pieces.groupBy("length").count().collect()  # one row per length, at most `sequence`
    slots = []
    first = 0
    for pattern, times in plan({row["length"]: row["count"] for row in counted}, sequence):
        offset = 0
        for length in pattern:
            slots.append((length, first, offset, times))
            offset += length
        first += times
    slots.sort()
    length, first, offset, times = np.array(slots or [(0, 0, 0, 0)], np.int64).T
    before = np.cumsum(times) - times
    rank_from = before - before[np.searchsorted(length, length)]  # rank of the first piece in a slot, among those of its length
    key = (length << 44) + rank_from

    @F.pandas_udf("sequence_id long, offset long")
    def slot(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(key, (lengths.to_numpy() << 44) + ranks.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": first[at] + ranks.to_numpy() - rank_from[at], "offset": offset[at]})

    salts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)).cast("int"))
    groups = salted.groupBy("length", "_salt").agg(F.count(F.lit(1)).alias("_rows"))
    ahead = F.coalesce(F.sum("_rows").over(Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    groups = groups.select("length", "_salt", ahead.alias("_ahead"))
    within = F.row_number().over(Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")) - 1
    ranked = salted.withColumn("_within", within).join(groups, ["length", "_salt"])
    placed = ranked.withColumn("_slot", slot("length", F.col("_ahead") + F.col("_within")))
    return placed.select(*pieces.columns, "_slot.sequence_id", "_slot.offset")


def pack_documents(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """Where every piece of every document goes: its tokens, its sequence and its offset there.

    Null and empty texts are a lone end id. Repeated rows are packed as often as they occur.
    With with_ids the rows also hold the token ids. An empty table gives an empty result; other
    columns of docs are ignored.
    """
    return place_pieces(written(tokenized_pieces(docs, tokenizer, sequence, with_ids), "pieces"), sequence)


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
