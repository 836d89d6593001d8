"""Packing of documents into token sequences of equal length, with as little room left as can be.

Only lengths matter for packing, so it is planned on their histogram: patterns of two to four
lengths that fill a sequence exactly are repeated as often as a non-negative least-squares fit
to the histogram says, rounded down. What is left is packed by best fit, longest first. Longer
patterns can use up the short documents that long ones need beside them, so this is done with
patterns of up to two, three and four lengths, and the plan with the fewest sequences counts. It
says for each length which of its documents go where, and every document looks up its own place.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagetables.llm.bpe import BYTE_CHARACTERS
from pagetables.llm.sharding import with_slots
from pagetables.llm.wordhash import text_slices, utf8_buffer

#: How these tokenizer files cut text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts are encoded in parts of about so many characters.
PART = 1 << 20
#: The fast encoder takes quadratic time on words of more characters; texts with such go to the plain one.
LONG_WORD = 1000
#: Patterns that are tried for each length or sum of two lengths.
PARTNERS = 4
FIT_STEPS = 300
#: Pieces of one length are numbered in blocks of about so many.
BLOCK_ROWS = 1000


@lru_cache(maxsize=2)
def _encoders(tokenizer_json: str) -> tuple[Tokenizer, tiktoken.Encoding | None]:
    """The tokenizer, and a faster one with equal results if all merges come in the order of their ids."""
    rules = json.loads(tokenizer_json)
    byte_of = {character: byte for byte, character in enumerate(BYTE_CHARACTERS)}
    special = {token["content"]: token["id"] for token in rules["added_tokens"]}
    vocabulary = {word: i for word, i in rules["model"]["vocab"].items() if word not in special}
    merged = [vocabulary["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in rules["model"]["merges"]]
    plain = Tokenizer.from_str(tokenizer_json)
    plain.no_truncation()
    plain.no_padding()
    if merged != sorted(merged):
        return plain, None
    ranks = {bytes(byte_of[c] for c in word): i for word, i in vocabulary.items()}
    return plain, tiktoken.Encoding("fast", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def _parts(text: str) -> Iterator[str]:
    """The text in parts that are encoded alike alone and together: cut before a space that follows a word."""
    start = 0
    while len(text) - start > PART:
        cut = text.find(" ", start + PART)
        while cut > 0 and text[cut - 1].isspace():
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def _has_long_word(text: str) -> bool:
    """A run of LONG_WORD characters with or without spaces covers half as many, counted from a multiple of that."""
    half = LONG_WORD // 2
    return " " * LONG_WORD in text or any(text.find(" ", i, i + half) < 0 for i in range(0, len(text) - half + 1, half))


def encode(text: str, tokenizer_json: str) -> np.ndarray:
    """Token ids of a text, as the tokenizers library gives them without added special tokens."""
    plain, fast = _encoders(tokenizer_json)
    ids = []
    for part in _parts(text):
        if fast and not _has_long_word(part):
            special = "all" if any(mark in part for mark in fast.special_tokens_set) else set()
            ids.append(fast.encode_to_numpy(part, allowed_special=special, disallowed_special=()))
        else:
            ids.append(np.array(plain.encode(part, add_special_tokens=False).ids, np.uint32))
    return ids[0] if len(ids) == 1 else np.concatenate(ids)


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """doc_id, piece, start, length and ids of every document's pieces of at most capacity tokens.

    A document is its text's ids, then end_id, so null and empty texts have one token. Longer ones
    are cut into full pieces; what is over goes into the first. start counts the document's tokens
    before the piece; ids holds unsigned 32-bit integers, little-endian.
    """
    rules = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    ids_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = utf8_buffer(batch.column(1))
            for first, last in text_slices(offsets):
                rows, pieces, starts, lengths, ids = [], [], [], [], []
                for row in range(first, last):
                    tokens = np.append(encode(batch.column(1)[row].as_py() or "", rules.value), np.uint32(end_id)).astype("<u4")
                    over = len(tokens) % capacity or capacity
                    edges = [0, *range(over, len(tokens) + 1, capacity)]
                    rows += [row] * (len(edges) - 1)
                    pieces += range(len(edges) - 1)
                    starts += edges[:-1]
                    lengths += np.diff(edges).tolist()
                    ids += [tokens[a:b].tobytes() for a, b in zip(edges, edges[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {ids_type}, piece int, start long, length long, ids binary")


def exact_patterns(counts: np.ndarray) -> np.ndarray:
    """Rows of up to four lengths, padded with 0, that fill a sequence exactly. counts[i]: documents of length i.

    For each sum, the two lengths that both have the most documents are preferred.
    """
    capacity = len(counts) - 1
    pairs = [np.zeros((0, 2), np.int64)]
    for total in range(1, capacity + 1):
        low = np.arange(1, total // 2 + 1)
        plenty = np.minimum(counts[low], counts[total - low])
        best = low[np.argsort(-plenty, kind="stable")[:PARTNERS]]
        best = best[np.minimum(counts[best], counts[total - best]) > 0]
        pairs.append(np.stack([best, total - best], 1))
    found = {(0, 0, *pair) for pair in pairs[capacity].tolist()}
    if counts[capacity]:
        found.add((0, 0, 0, capacity))
    for length in np.flatnonzero(counts[:capacity]).tolist():
        if length and counts[capacity - length]:
            found.add((0, 0, *sorted((length, capacity - length))))
        found |= {(0, *sorted((length, *pair))) for pair in pairs[capacity - length].tolist() if length}
    for total in range(1, capacity // 2 + 1):
        found |= {tuple(sorted(a + b)) for a in pairs[total].tolist() for b in pairs[capacity - total].tolist()}
    return np.array(sorted(found), np.int64).reshape(-1, 4)


def fitted_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often to use each pattern: the non-negative least-squares fit to the counts, by multiplicative updates."""
    wanted = counts.astype(float)
    wanted[0] = 0
    repeats = np.full(len(patterns), 1.0)
    goal = wanted[patterns].sum(1)
    for _ in range(FIT_STEPS):
        used = np.bincount(patterns.ravel(), np.repeat(repeats, patterns.shape[1]), len(counts))
        used[0] = 0
        repeats *= goal / np.maximum(used[patterns].sum(1), 1e-12)
    return repeats


class Plan:
    """Which documents of each length go where.

    A row of runs says: the documents of one length from number first_rank on go, one each, into
    the sequences from first_sequence on, at offset. There are some ten thousand runs, however
    many documents: each step of best fit uses up a length or a group of equal sequences.
    """

    def __init__(self, counts: np.ndarray, most_lengths: int = 4):
        self.left = counts.astype(np.int64)
        self.placed = np.zeros_like(self.left)
        self.capacity, self.sequences = len(counts) - 1, 0
        self.runs: list[tuple[int, int, int, int]] = []
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: groups of sequences, as first and number
        patterns = exact_patterns(counts)
        patterns = patterns[(patterns > 0).sum(1) <= most_lengths]
        repeats = np.floor(fitted_repeats(patterns, counts)).astype(np.int64)
        for i in np.argsort(-repeats, kind="stable"):
            self._repeat(patterns[i][patterns[i] > 0], int(repeats[i]))
        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                self._best_fit(length)

    def _put(self, length: int, times: int, sequence: int, offset: int) -> None:
        self.runs.append((length, int(self.placed[length]), sequence, offset))
        self.placed[length] += times
        self.left[length] -= times

    def _repeat(self, lengths: np.ndarray, times: int) -> None:
        each, needed = np.unique(lengths, return_counts=True)
        times = min(times, int((self.left[each] // needed).min()))
        if times:
            for length, offset in zip(lengths.tolist(), (np.cumsum(lengths) - lengths).tolist()):
                self._put(length, times, self.sequences, offset)
            self.sequences += times

    def _best_fit(self, length: int) -> None:
        """Fill the sequences with the least room that still takes the length, or new ones."""
        left, room = int(self.left[length]), min((room for room, groups in self.open.items() if room >= length and groups), default=0)
        if room:
            first, number = self.open[room].pop()
        else:
            room, first, number = self.capacity, self.sequences, -(-left // (self.capacity // length))
            self.sequences += number
        each = min(room // length, left)
        times = min(number, left // each)
        for i in range(each):
            self._put(length, times, first, self.capacity - room + i * length)
        if room > each * length:
            self.open[room - each * length].append((first, times))
        if number > times:
            self.open[room].append((first + times, number - times))


def best_plan(counts: np.ndarray) -> Plan:
    """The plan with the fewest sequences. counts[i]: documents of length i, up to the length of a sequence."""
    return min((Plan(counts, most) for most in (2, 3, 4)), key=lambda plan: plan.sequences)


def with_places(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """pieces (doc_id, length and more) with the sequence_id that each goes to and its offset there.

    Sequences hold at most capacity tokens and have no gaps before or between pieces. length
    lies from 1 to capacity. pieces is read several times: pass a stored or checkpointed table.
    Columns sequence_id and offset are replaced.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, rows in pieces.groupBy("length").count().collect():
        counts[length] = rows
    runs = np.array(sorted(best_plan(counts).runs), np.int64).reshape(-1, 4)
    plan = pieces.sparkSession.sparkContext.broadcast((runs[:, 0] << 48 | runs[:, 1], runs))

    @F.arrow_udf("sequence_id: long, offset: long")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        starts, runs = plan.value
        rank = rank.to_numpy(zero_copy_only=False)
        run = runs[np.searchsorted(starts, length.to_numpy(zero_copy_only=False) << 48 | rank, side="right") - 1]
        return pa.StructArray.from_arrays([pa.array(run[:, 2] + rank - run[:, 1]), pa.array(run[:, 3])], ["sequence_id", "offset"])

    own = [column for column in pieces.columns if column not in ("sequence_id", "offset")]
    rank = "_" * (1 + max(map(len, own)))
    blocks = F.get(F.lit((counts // BLOCK_ROWS + 1).tolist()), F.col("length").cast("int"))
    ranked = with_slots(pieces.select(own), "length", "doc_id", rank, blocks=blocks)
    return ranked.withColumn(rank, place("length", rank)).select(*own, f"{rank}.*")
