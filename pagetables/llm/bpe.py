"""Byte-pair encoding by guess and check, for vocabularies that mark word ends.

Each word is first cut greedily into its longest vocabulary entries. That guess is the true
encoding exactly if every entry can arise by merging and no merge would have crossed the border
of two neighbours; both are checked for all words at once. Only words that fail are merged
step by step.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.llm.wordhash import SLICE_BYTES, text_slices, utf8_buffer

#: Pieces of text between spaces whose encodings a worker keeps; beyond that it starts afresh.
KEPT_PIECES = 1 << 19
NEVER = np.int64(1) << 40
#: Words of more characters are merged one by one, others in groups of so many.
LONG_WORD = 40
MERGED_TOGETHER = 4096
#: How this kind of tokenizer cuts normalised text into words; what matches nothing is dropped.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
#: str.split() takes these for white space, the rule above doesn't.
ODD_SPACE = re.compile(r"[\x1c-\x1f]")


def _printable_bytes() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if printable, else one from 256 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = iter(range(256, 512))
    return [chr(byte if byte in own else next(other)) for byte in range(256)]


BYTE_CHARACTERS = _printable_bytes()


class IdLists:
    """Lists of ids, numbered in the order they were added."""

    def __init__(self):
        self.flat, self.starts = array("i"), array("q", [0])

    def add(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.starts.frombytes((len(self.flat) + np.cumsum(sizes)).astype(np.int64).tobytes())
        self.flat.frombytes(ids.astype(np.int32).tobytes())

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists of these numbers end to end, and their sizes."""
        starts, flat = np.frombuffer(self.starts, np.int64), np.frombuffer(self.flat, np.int32) if self.flat else np.zeros(0, np.int32)
        sizes = starts[numbers + 1] - starts[numbers]
        before = np.cumsum(sizes) - sizes
        return flat[np.repeat(starts[numbers] - before, sizes) + np.arange(sizes.sum())], sizes


class Encoder:
    """Encodes and decodes as the tokenizer file's rules say, without added special tokens."""

    def __init__(self, tokenizer_json: str):
        rules = json.loads(tokenizer_json)
        model = rules["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = model["vocab"]
        special = {token["content"]: token["id"] for token in rules["added_tokens"]}
        self.special = special
        self.split_special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.words_of = regex.compile(WORDS).findall
        n = 1 + max([*self.ids.values(), *special.values()])
        names = [""] * n
        for token, i in [*self.ids.items(), *special.items()]:
            names[i] = token
        self.names = pa.array(names)
        # Finds entries in words that end with a line break, which stands for the mark of a word's end.
        self.matcher, self.width = ahocorasick.Automaton(), np.zeros(n, np.int64)
        for token, i in self.ids.items():
            text = token.removesuffix(self.end) + "\n" if self.end and token.endswith(self.end) else token
            self.matcher.add_word(text, i)
            self.width[i] = len(text)
        self.matcher.make_automaton()
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        left, right, made = (np.array([self.ids[x] for x in part], np.int64) for part in ([a for a, _ in merges], [b for _, b in merges], [a + b for a, b in merges]))
        order = np.argsort(left * n + right, kind="stable")
        self.n, self.pairs, self.pair_rank, self.made = n, (left * n + right)[order], order.astype(np.int64), made
        self.merge_of, self.made_list = dict(zip(self.pairs[::-1].tolist(), self.pair_rank[::-1].tolist())), made.tolist()
        # The merge that makes each entry; entries of one character have none.
        self.born, self.left, self.right = np.full(n, -1, np.int64), np.arange(n), np.arange(n)
        first = np.arange(len(made))[::-1]
        self.born[made[first]], self.left[made[first]], self.right[made[first]] = first, left[first], right[first]
        composed = self.born >= 0
        self.reachable = np.ones(n, bool)
        self.reachable[composed] = self.compatible(self.left[composed], self.right[composed], self.born[composed])
        while (now := self.reachable & self.reachable[self.left] & self.reachable[self.right]).sum() < self.reachable.sum():
            self.reachable = now
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, int] = {}
        self.pieces: dict[str, int] = {}
        self.word_ids, self.piece_ids = IdLists(), IdLists()

    def compatible(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether a and b stay apart side by side, up to the merge numbered before.

        Goes back in time: the later-made of the two is undone, and the parts that then touched
        must not have merged before it was made. Of equal merges the left one comes first.
        """
        a, b, limit = a.copy(), b.copy(), np.broadcast_to(before, a.shape).astype(np.int64)
        apart, open_ = np.ones(len(a), bool), np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            key = x * self.n + y
            place = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            merged = (self.pairs[place] == key) & (self.pair_rank[place] < limit[open_])
            apart[open_[merged]] = False
            undo_left, whole = self.born[x] > self.born[y], (self.born[x] < 0) & (self.born[y] < 0)
            limit[open_] = np.where(undo_left, self.born[x], self.born[y] + 1)
            a[open_], b[open_] = np.where(undo_left, self.right[x], x), np.where(undo_left, y, self.left[y])
            open_ = open_[~merged & ~whole]
        return apart

    def guess(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Longest entries from the left, the word each belongs to, and which words they don't cover."""
        found = np.fromiter(chain.from_iterable(self.matcher.iter_long("\n".join([*words, ""]))), np.int64).reshape(-1, 2)
        size = np.fromiter(map(len, words), np.int64, len(words)) + 1
        word = np.searchsorted(np.cumsum(size), found[:, 0], side="right")
        covered = np.bincount(word, self.width[found[:, 1]], len(words))
        return found[:, 1], word, covered != size

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of the merge of a and b, NEVER if there is none."""
        key = a * self.n + b
        place = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[place] == key) & (a >= 0) & (b >= 0), self.pair_rank[place], NEVER)

    def merge_all(self, words: list[str]) -> list[list[int]]:
        """merge() for many words at once: each step makes the next merge of every word that has one."""
        done: list[list[int]] = [[]] * len(words)
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        while order and len(words[order[-1]]) > LONG_WORD:
            i = order.pop()
            done[i] = self.merge(words[i])
        for first in range(0, len(order), MERGED_TOGETHER):
            own = order[first : first + MERGED_TOGETHER]
            starts = [[*map(self.ids.get, words[i][:-1]), self.ids.get(words[i][-1] + self.end)] for i in own]
            starts = [[part for part in parts if part is not None] for parts in starts]
            # One more column than parts, so that there is always a next one to move up.
            wide = max(map(len, starts)) + 2
            parts = np.array([row + [-1] * (wide - len(row)) for row in starts], np.int64)
            ranks = np.full(parts.shape, NEVER)
            ranks[:, :-1] = self.ranks(parts[:, :-1], parts[:, 1:])
            row, columns = np.arange(len(own)), np.arange(wide)
            while len(row):
                at = ranks.argmin(1)
                rank = ranks[np.arange(len(row)), at]
                ended = rank == NEVER
                for i, ids in zip(row[ended].tolist(), parts[ended].tolist()):
                    done[own[i]] = ids[: ids.index(-1)]
                row, parts, ranks, at, rank = (x[~ended] for x in (row, parts, ranks, at, rank))
                here = np.arange(len(row))
                moved = np.minimum(columns + (columns > at[:, None]), wide - 1)
                parts, ranks = np.take_along_axis(parts, moved, 1), np.take_along_axis(ranks, moved, 1)
                parts[here, at] = self.made[rank]
                ranks[here, at] = self.ranks(parts[here, at], parts[here, at + 1])
                later = here[at > 0]
                ranks[later, at[later] - 1] = self.ranks(parts[later, at[later] - 1], parts[later, at[later]])
        return done

    def merge(self, word: str) -> list[int]:
        """Apply the merges one by one, lowest number first, then leftmost; unknown characters are left out."""
        parts = [self.ids.get(c) for c in word[:-1]] + [self.ids.get(word[-1] + self.end)]
        parts = [part for part in parts if part is not None]
        if len(parts) > 100:
            return self._merge_long(parts)
        merge_of, n, none = self.merge_of.get, self.n, int(NEVER)
        ranks = [merge_of(a * n + b, none) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < none:
            i = ranks.index(least)
            parts[i : i + 2] = [self.made_list[least]]
            del ranks[i]
            if i:
                ranks[i - 1] = merge_of(parts[i - 1] * n + parts[i], none)
            if i < len(ranks):
                ranks[i] = merge_of(parts[i] * n + parts[i + 1], none)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same with a queue of merges, for words whose ranks are too many to search each time."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        rank = lambda i: self.merge_of.get(parts[i] * self.n + parts[after[i]]) if after[i] < len(parts) else None
        queue = [(r, i) for i in range(len(parts)) if (r := rank(i)) is not None]
        heapq.heapify(queue)
        while queue:
            r, i = heapq.heappop(queue)
            if parts[i] < 0 or rank(i) != r:
                continue
            gone = after[i]
            parts[i], parts[gone], after[i] = self.made_list[r], -1, after[gone]
            if after[i] < len(parts):
                before[after[i]] = i
            for k in (i, before[i]):
                if k >= 0 and (new := rank(k)) is not None:
                    heapq.heappush(queue, (new, k))
        return [part for part in parts if part >= 0]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and the number of each word's."""
        flat, word, failed = self.guess(words)
        failed[word[~self.reachable[flat]]] = True
        inner = np.flatnonzero((word[1:] == word[:-1]) & ~failed[word[1:]])
        pairs, which = np.unique(flat[inner] * self.n + flat[inner + 1], return_inverse=True)
        failed[word[inner[~self.compatible(pairs // self.n, pairs % self.n)[which]]]] = True
        wrong = np.flatnonzero(failed)
        merged = self.merge_all([words[i] for i in wrong])
        right = ~failed[word]
        word = np.concatenate([word[right], np.repeat(wrong, [len(ids) for ids in merged])])
        flat = np.concatenate([flat[right], np.fromiter(chain.from_iterable(merged), np.int64)])
        return flat[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces of normalised text between spaces, and keep the results."""
        words = [[piece] if piece.isalpha() else self.words_of(piece) for piece in pieces]
        flat = [word for own in words for word in own]
        if new := [word for word in set(flat) if word not in self.words]:
            spelled = [word if word.isascii() and word.isprintable() else "".join(map(BYTE_CHARACTERS.__getitem__, word.encode())) for word in new]
            self.words.update(zip(new, range(len(self.words), len(self.words) + len(new))))
            self.word_ids.add(*self.encode_words(spelled))
        ids, sizes = self.word_ids.take(np.fromiter(map(self.words.__getitem__, flat), np.int64, len(flat)))
        before = np.concatenate([[0], np.cumsum(sizes)])
        at = before[np.concatenate([[0], np.cumsum([len(own) for own in words])]).astype(np.int64)]
        self.pieces.update(zip(pieces, range(len(self.pieces), len(self.pieces) + len(pieces))))
        self.piece_ids.add(ids, np.diff(at))

    def _split(self, text: str) -> list[str]:
        if self.split_special and "<|" in text and len(parts := self.split_special.split(text)) > 1:
            return [piece for i, part in enumerate(parts) for piece in ([part] if i % 2 else self._split(part))]
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")  # sigma keeps one lower case, also at a word's end
        return text.lower().split(" ") if ODD_SPACE.search(text) else text.lower().split()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the number of each text's."""
        pieces = [self._split(text) for text in texts]
        flat = [piece for own in pieces for piece in own]
        if len(self.pieces) > KEPT_PIECES:
            self.forget()
        coded = pa.array(flat, pa.string()).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [piece for piece in distinct if piece not in self.pieces]
        for token in self.special.keys() & new:
            self.pieces[token] = len(self.pieces)
            self.piece_ids.add(np.array([self.special[token]]), np.array([1]))
        self.learn([piece for piece in new if piece not in self.special])
        numbers = np.fromiter(map(self.pieces.__getitem__, distinct), np.int64, len(distinct))
        ids, sizes = self.piece_ids.take(numbers[coded.indices.to_numpy()])
        before = np.concatenate([[0], np.cumsum(sizes)])
        at = before[np.concatenate([[0], np.cumsum([len(own) for own in pieces])]).astype(np.int64)]
        return ids, np.diff(at)


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> Encoder:
    return Encoder(tokenizer_json)


def _slices(column: pa.Array) -> Iterator[list[str]]:
    """The texts as strings, a slice at a time: a batch of them at once can take several times its size."""
    for first, last in text_slices(utf8_buffer(column)[1], SLICE_BYTES):
        yield [value or "" for value in column.slice(first, last - first).to_pylist()]


def with_token_ids(docs: DataFrame, tokenizer_json: str, column: str = "token_ids") -> DataFrame:
    """docs with the ids of each whole text; tokenizer_json is the text of the tokenizer's file.

    Null or empty texts have no ids. Special tokens written out in a text get their own ids. A
    column of that name is replaced.
    """
    rules = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.arrow_udf("array<int>")
    def encode(text: pa.Array) -> pa.Array:
        encoder = _encoder(rules.value)
        parts = [encoder.encode(own) for own in _slices(text)] or [encoder.encode([])]
        ids, sizes = (np.concatenate(x) for x in zip(*parts))
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(ids, pa.int32()))

    return docs.withColumn(column, encode("text"))


def with_decoded_text(docs: DataFrame, tokenizer_json: str, ids: str = "token_ids", column: str = "decoded") -> DataFrame:
    """docs with the vocabulary entries of the ids, joined by spaces, as this kind of tokenizer decodes."""
    rules = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        names, flat = _encoder(rules.value).names, token_ids.flatten()
        at = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(token_ids), 0).to_numpy())])
        parts = [
            pc.binary_join(pa.ListArray.from_arrays(pa.array(at[first : last + 1] - at[first], pa.int32()), names.take(flat[at[first] : at[last]])), " ")
            for first, last in text_slices(at, SLICE_BYTES)
        ]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return docs.withColumn(column, decode(ids))
