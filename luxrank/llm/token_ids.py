"""Token ids of whole text batches, with each distinct word tokenized once per worker.

Made for tokenizers that split texts on white space and drop it, so that a
text's ids are those of its words one after the other. Words are found and
recognised by 64-bit hashes; only words not seen before reach the tokenizer.
"""

from __future__ import annotations

import json
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa

from luxrank.llm.words import NOT_SPACE, prefix_sums, span_hashes, text_buffer, word_spans

# Words remembered at most; beyond it the memory starts afresh.
MAX_WORDS = 1_500_000
_SLOT_BITS = 21
_LETTERS = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
_LETTER = np.zeros(256, dtype=bool)
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[[ord("."), ord(",")]] = True


def tokenizer_json(folder: str | None = None) -> str:
    """The definition of the word tokenizer in a folder (``TOKENIZER_DIR`` if none is given)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class WordTokenizer:
    """Encodes texts as the tokenizers library does, without special tokens added."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        model = json.loads(definition)["model"]
        suffix = model.get("end_of_word_suffix")
        self._ends_word = np.zeros(max(self._tokenizer.get_vocab().values()) + 1, dtype=bool)
        if suffix:
            self._ends_word[[i for token, i in model["vocab"].items() if token.endswith(suffix)]] = True
        # The bare model takes words in lower case if the tokenizer folds case.
        self._direct = all(
            self._tokenizer.encode(word, add_special_tokens=False).ids
            == [token.id for token in self._tokenizer.model.tokenize(word.lower())]
            for word in ("Tokenizers", "lower", "XYZW")
        )
        self._forget()

    def vocabulary_range(self) -> tuple[int, int]:
        """The smallest and the largest id."""
        return 0, len(self._ends_word) - 1

    def _forget(self) -> None:
        self._slot_hash = np.zeros(1 << _SLOT_BITS, dtype=np.uint64)
        self._slot_word = np.zeros(1 << _SLOT_BITS, dtype=np.int32)
        self._start = np.zeros(1 << 16, dtype=np.int64)
        self._size = np.zeros(1 << 16, dtype=np.int32)
        self._ids = np.zeros(1 << 18, dtype=np.uint32)
        self._words = self._used = 0

    def _tokenize(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words, and how many each has."""
        parts: list[list[int]] = [[]] * len(words)
        plain, letters, rest = [], [], []
        for i, word in enumerate(words):
            (plain if self._direct and word.isalpha() else letters if _LETTERS.fullmatch(word) else rest).append(i)
        model = self._tokenizer.model
        for i in plain:
            parts[i] = [token.id for token in model.tokenize(words[i].lower().decode())]
        # A run of letters is one token sequence, whose last id ends the word.
        for first in range(0, len(letters), 200):
            some = letters[first : first + 200]
            text = b" ".join([words[i] for i in some]).decode()
            ids = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            ends = (np.flatnonzero(self._ends_word[ids]) + 1).tolist()
            if len(ends) == len(some):
                for i, begin, end in zip(some, [0, *ends], ends):
                    parts[i] = ids[begin:end]
            else:
                rest += some
        texts = [words[i].decode() for i in rest]
        for i, encoding in zip(rest, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            parts[i] = encoding.ids
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        return np.fromiter(chain.from_iterable(parts), np.uint32, sizes.sum()), sizes

    def _learn(self, words: list[bytes]) -> np.ndarray:
        """Remember the ids of new words and return the words' numbers."""
        ids, sizes = self._tokenize(words)
        while self._words + len(words) > len(self._start):
            self._start, self._size = np.resize(self._start, 2 * len(self._start)), np.resize(self._size, 2 * len(self._size))
        while self._used + len(ids) > len(self._ids):
            self._ids = np.resize(self._ids, 2 * len(self._ids))
        numbers = np.arange(self._words, self._words + len(words))
        self._start[numbers] = self._used + np.cumsum(sizes) - sizes
        self._size[numbers] = sizes
        self._ids[self._used : self._used + len(ids)] = ids
        self._words, self._used = self._words + len(words), self._used + len(ids)
        return numbers

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (unsigned 32-bit), and where each text's begin; null is empty."""
        data, offsets = text_buffer(texts)
        found, places = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        sizes = [np.zeros(0, np.int64)]
        for part, starts, ends, at in word_spans(data, offsets, NOT_SPACE):
            # A full stop or comma after a letter always begins a token.
            cut = np.zeros(len(part), dtype=bool)
            cut[1:] = _STOP[part[1:]] & _LETTER[part[:-1]]
            cut[starts] = False
            cuts = np.flatnonzero(cut)
            starts = np.sort(np.concatenate([starts, cuts]), kind="stable")
            ends = np.sort(np.concatenate([ends, cuts]), kind="stable")
            hashes = span_hashes(prefix_sums(part, fold_case=False), starts, ends)
            if self._words > MAX_WORDS:
                self._forget()
            slots = hashes >> np.uint64(64 - _SLOT_BITS)
            number = self._slot_word[slots].astype(np.int64)
            missing = np.flatnonzero(self._slot_hash[slots] != hashes)
            if len(missing):
                new, first, again = np.unique(hashes[missing], return_index=True, return_inverse=True)
                first = missing[first]
                learned = self._learn([part[a:b].tobytes() for a, b in zip(starts[first].tolist(), ends[first].tolist())])
                number[missing] = learned[again]
                self._slot_hash[new >> np.uint64(64 - _SLOT_BITS)] = new
                self._slot_word[new >> np.uint64(64 - _SLOT_BITS)] = learned
                # Where new words met in one slot, the last one written has it.
                kept = self._slot_hash[new >> np.uint64(64 - _SLOT_BITS)] == new
                self._slot_word[new[kept] >> np.uint64(64 - _SLOT_BITS)] = learned[kept]
            size = self._size[number].astype(np.int64)
            total = np.cumsum(size)
            index = np.repeat(self._start[number] - (total - size), size) + np.arange(total[-1] if len(total) else 0)
            found.append(self._ids[index])
            places.append(starts + at)
            sizes.append(size)
        before = np.append(0, np.cumsum(np.concatenate(sizes)))
        return np.concatenate(found), before[np.searchsorted(np.concatenate(places), offsets)]
