"""Token ids of whole texts, made by the tokenizers library with each distinct word encoded once.

Both supported kinds of tokenizer cut a text into words before they merge anything, and no
merge crosses such a cut. A text can therefore be split at its spaces, each distinct word sent
to the library once, and the ids put together again: the result is the same as for the whole
text, at a fraction of the time.
"""

from __future__ import annotations

import json
import os
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shopharvest.llm.tables import ragged

# White space other than single spaces and line feeds; such texts go to the library whole.
_IRREGULAR = (
    r"[ \n][ \n]|[\t\x0b\x0c\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# A comma or full stop after a letter or digit is a word of its own.
_MARKS = (",", ".")
_MARKED = r"[\pL\pN][,.]$"

# Byte-level merges work on printable characters: a byte that is not printable in Latin-1
# stands as the next free character from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTES = {b: 0x100 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_CHARACTERS = np.array([_BYTES.get(b, b) for b in range(256)], "<u4")
_SPACE = chr(_BYTES[0x20])
_WHITE = "".join(chr(_BYTES.get(b, b)) for b in " \u00a0".encode())

# Words after a space, and those of them that are nothing but simple letters.
_SPACED = "^ [^ ]"
_LETTERS = r"^ [A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{24f}]+$"
# Such words go to the library in runs, which costs less than one call for each.
_RUN = 32


def _joined(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.uint32, int(sizes.sum())), sizes


@cache
def tokenizer(path: str, most_words: int = 1_000_000) -> WordTokenizer:
    """The tokenizer of a file, kept with its known words for the next tasks of this worker."""
    return WordTokenizer(path, most_words)


class WordTokenizer:
    """Encodes batches of texts; ``most_words`` bounds the words remembered between batches."""

    def __init__(self, path: str, most_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        splitter = settings.get("pre_tokenizer") or {}
        parts = splitter.get("pretokenizers", [splitter])
        # A space belongs to the word after it, or to no word at all.
        self.space_joins = parts[0].get("type") == "ByteLevel" and parts[0].get("use_regex", True)
        space_drops = parts[0].get("type") == "Split" and parts[0].get("behavior") == "Removed"
        self.by_word = (self.space_joins and not parts[0].get("add_prefix_space")) or space_drops
        self.most_words = most_words
        marks = [self.tokenizer.encode(mark, add_special_tokens=False).ids for mark in _MARKS]
        self.by_word = self.by_word and all(len(ids) == 1 for ids in marks)
        self.mark_ids = np.array([ids[0] for ids in marks if ids], np.uint32)
        # The merge step alone, for words that need no cutting.
        self.merges = Tokenizer(self.tokenizer.model)
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.opens[[k for token, k in vocabulary.items() if token[:1] == _SPACE]] = True
        # Words can share a run if no merge, but those of white space alone, reaches over the space between them.
        self.in_runs = self.space_joins and not any(_SPACE in t[1:] and t.strip(_WHITE) for t in vocabulary)
        self.words = pa.array([], pa.large_string())
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.again = np.zeros(0, bool)  # words that came again since others were last forgotten

    def _forget(self) -> None:
        """Forget the words that never came again, or all if the others are too many as well."""
        kept = self.again & (2 * self.again.sum() <= self.most_words)
        sizes = self.sizes[kept]
        self.words = self.words.filter(pa.array(kept))
        self.ids = self.ids[ragged(self.starts[kept], sizes)]
        self.starts, self.sizes = np.cumsum(sizes) - sizes, sizes
        self.again = np.zeros(len(sizes), bool)

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _joined([e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def _runs(self, words: pa.Array, letters: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that each begin with a space."""
        sizes = pc.utf8_length(words)
        text = "".join(words.to_pylist())
        if letters:
            sizes = pc.binary_length(words)
            text = _CHARACTERS[np.frombuffer(text.encode(), np.uint8)].tobytes().decode("utf-32-le")
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False))
        cuts = [0, *ends[_RUN - 1 : -1 : _RUN].tolist(), len(text)]
        encoder = self.merges if letters else self.tokenizer
        runs = encoder.encode_batch_fast([text[a:b] for a, b in zip(cuts, cuts[1:])], add_special_tokens=False)
        ids, _ = _joined([e.ids for e in runs])
        return ids, np.diff(np.flatnonzero(self.opens[ids]), append=len(ids))

    def _single(self, word: str) -> list[int]:
        """Ids of a word of simple letters, else none."""
        if self.space_joins or not word.isalpha() or max(word) >= "\u0250" or "\u0130" in word:
            return []
        word = word.lower()
        return [t.id for t in self.tokenizer.model.tokenize(word if word.isascii() else word.encode().decode("latin-1").translate(_BYTES))]

    def _singly(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = words.to_pylist()
        found = [self._single(word) for word in words]
        other = [k for k, ids in enumerate(found) if not ids]
        for k, encoding in zip(
            other, self.tokenizer.encode_batch_fast([words[k] for k in other], add_special_tokens=False)
        ):
            found[k] = encoding.ids
        return _joined(found)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode words not seen before and remember them; gives their slots."""
        slots = np.empty(len(words), np.int64)
        kind = np.zeros(len(words), np.int8)
        if self.in_runs:
            kind += pc.match_substring_regex(words, _SPACED).to_numpy(zero_copy_only=False)
            kind += pc.match_substring_regex(words, _LETTERS).to_numpy(zero_copy_only=False)
        for k in range(3):
            some = words.filter(pa.array(kind == k))
            if len(some):
                ids, sizes = self._runs(some, k == 2) if k else self._singly(some)
                slots[kind == k] = np.arange(len(some)) + len(self.words)
                self.words = pa.concat_arrays([self.words, some])
                self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
                self.sizes = np.concatenate([self.sizes, sizes])
                self.ids = np.concatenate([self.ids, ids])
        self.again = np.append(self.again, np.zeros(len(words), bool))
        return slots

    def _slots(self, words: pa.Array) -> np.ndarray:
        """Where the ids of each word lie, after encoding the words not seen before."""
        if len(self.words) > self.most_words:
            self._forget()
        found = pc.index_in(words, value_set=self.words)
        new = found.is_null()
        slots = found.fill_null(0).to_numpy().astype(np.int64)
        self.again[found.drop_null().to_numpy()] = True
        if found.null_count:
            words = words.filter(new).dictionary_encode()
            slots[new.to_numpy(zero_copy_only=False)] = self._learn(words.dictionary)[words.indices.to_numpy()]
        return slots

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each text has."""
        odd = np.full(len(texts), not self.by_word)
        if self.by_word and self.space_joins:
            odd = pc.match_substring_regex(texts, _IRREGULAR).to_numpy(zero_copy_only=False)
        if odd.any():
            counts = np.zeros(len(texts), np.int64)
            whole, whole_sizes = self._whole(texts.filter(pa.array(odd)).to_pylist())
            split, split_sizes = self._encode_words(texts.filter(pa.array(~odd)))
            counts[odd], counts[~odd] = whole_sizes, split_sizes
            ids = np.empty(int(counts.sum()), np.uint32)
            mark = np.repeat(odd, counts)
            ids[mark], ids[~mark] = whole, split
            return ids, counts
        return self._encode_words(texts)

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        parts = pc.split_pattern(pc.replace_substring(texts, "\n", " \n "), " ")
        per_text = pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
        words = pc.list_flatten(parts).dictionary_encode()
        code, known = words.indices.to_numpy(), words.dictionary
        if self.space_joins:
            # The first word of a text or line has no space before it, nor has a line feed.
            spaced = np.ones(len(code), bool)
            spaced[(np.cumsum(per_text) - per_text)[per_text > 0]] = False
            feed = np.flatnonzero(code == pc.index(known, "\n").as_py())
            spaced[feed] = False
            spaced[feed[feed + 1 < len(code)] + 1] = False
            # Words with a space come first, then those without one.
            code = code + np.where(spaced, 0, len(known)).astype(code.dtype)
            used = np.zeros(len(known) * 2, bool)
            used[code] = True
            bare = known.filter(pa.array(used[len(known) :]))
            known = known.filter(pa.array(used[: len(known)]))
            space, nothing = (pa.scalar(x, known.type) for x in (" ", ""))
            known = pa.concat_arrays([pc.binary_join_element_wise(space, known, nothing), bare])
            code = (np.cumsum(used, dtype=code.dtype) - 1)[code]
        marked = pc.match_substring_regex(known, _MARKED)
        slot = self._slots(pc.if_else(marked, pc.utf8_slice_codeunits(known, 0, -1), known))
        # Ids of each distinct word with its mark, then of all words in order.
        marked = np.flatnonzero(marked.to_numpy(zero_copy_only=False))
        sizes = self.sizes[slot]
        sizes[marked] += 1
        ids = np.append(self.ids, np.uint32(0))[ragged(self.starts[slot], sizes)]
        ends = np.cumsum(sizes)
        full_stop = pc.ends_with(known.take(pa.array(marked)), _MARKS[1]).to_numpy(zero_copy_only=False)
        ids[ends[marked] - 1] = self.mark_ids[full_stop.astype(np.int64)]
        starts, sizes = (ends - sizes)[code], sizes[code]
        ids = ids[ragged(starts, sizes)]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(per_text)])]
        return ids, np.diff(ends)


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after each text's own."""
    ends = np.cumsum(counts + 1)
    out = np.empty(len(ids) + len(counts), np.uint32)
    own = np.ones(len(out), bool)
    own[ends - 1] = False
    out[own] = ids
    out[~own] = end_id
    return out, counts + 1
