"""Token ids for batches of texts, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from siftline.llm.batches import (
    to_binary_array,
    from_binary_array,
    counts_to_offsets,
    slice_by_bytes,
    concat_ranges,
)
from siftline.llm.words import Words

_REMEMBERED_WORDS = 1_500_000
_CACHE_BYTES = 32 << 20
# Up to the end of Cyrillic, no two letters compose into one.
_PLAIN_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
_WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
# The first bytes of the combining accents, which may compose with a letter in one case only.
_COMBINING_MARK_LEAD_BYTES = (b"\xcc", b"\xcd")
_OTHER, _SPACE, _LETTER, _SIGN = range(4)
# Capitals, and words with every kind of gap and sign between them.
_PROBE_TEXT = " Two  words,\tthen\n\n3 more: it's\r\nin\vNew\fYORK . " + "a".join(
    string.punctuation
)


class Encoder:
    """Encodes texts without adding special tokens.

    Most words of a corpus have been seen before. If the tokenizer ignores case and white space, the ids
    of a text are those of its words, so each word is encoded once and looked up from then on. The memory
    of words is bounded, and starts afresh when it is full. Any other tokenizer is given whole texts.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._forget()

    def __reduce__(self):
        return Encoder, (self._definition,)

    @cached_property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each of some texts has, and all the ids in order. Null counts as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        return (
            self._encode_by_words(texts) if self._goes_by_words else self._encode(texts)
        )

    def _encode_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_counts, words = zip(
            *(self._cut(texts[piece]) for piece in slice_by_bytes(texts)), strict=True
        )
        numbered = pa.chunked_array(words).dictionary_encode().chunks
        numbers = self._learn(numbered[-1].dictionary)
        counts = []
        ids = []
        for per_text, piece in zip(word_counts, numbered, strict=True):
            known = numbers[piece.indices.to_numpy()]
            starts = self._offsets[known]
            sizes = self._offsets[1:][known] - starts
            counts.append(
                np.add.reduceat(sizes, counts_to_offsets(per_text)[:-1], dtype=np.int64)
            )
            ids.append(self._ids[concat_ranges(starts, sizes)])
        return np.concatenate(counts), np.concatenate(ids)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _specials(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _kind_of_byte(self) -> bytes:
        signs = set(string.punctuation).difference(*self._specials)
        kinds = (
            {" ": _SPACE}
            | dict.fromkeys(string.ascii_letters, _LETTER)
            | dict.fromkeys(signs, _SIGN)
        )
        return bytes(kinds.get(chr(byte), _OTHER) for byte in range(256))

    @cached_property
    def _spellings(self) -> dict[str, str]:
        """How each plain letter reaches the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        letters = [] if normalizer is None or splitter is None else _PLAIN_LETTERS
        split = {
            letter: splitter.pre_tokenize_str(normalizer.normalize_str(letter))
            for letter in letters
        }
        return {
            letter: parts[0][0] for letter, parts in split.items() if len(parts) == 1
        }

    @cached_property
    def _goes_by_words(self) -> bool:
        probes = [
            pa.array([f"{_PROBE_TEXT} {more}"])
            for more in ("".join(self._spellings), " ".join(self._specials))
        ]
        return all(
            np.array_equal(self._encode(each)[1], self._encode_by_words(each)[1])
            for each in probes
        )

    def _cut(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Cut texts before each space, and between a letter and a sign. Gives their counts of words, and the words."""
        sizes, data = from_binary_array(
            pc.binary_join_element_wise("", texts, " "), np.uint8
        )
        raw = data.tobytes().translate(_WHITESPACE_TO_SPACE)
        lowered = raw.lower()
        delicate = [
            *_COMBINING_MARK_LEAD_BYTES,
            *(special.encode().lower() for special in self._specials),
        ]
        raw = raw if any(each in lowered for each in delicate) else lowered
        kinds = np.frombuffer(raw.translate(self._kind_of_byte), np.uint8)
        opens = kinds == _SPACE
        opens[1:] |= (kinds[:-1] == _LETTER) & (kinds[1:] == _SIGN)
        starts = np.flatnonzero(opens)
        words = to_binary_array(
            np.diff(starts, append=len(raw)), np.frombuffer(raw, np.uint8)
        ).view(pa.string())
        return np.diff(np.searchsorted(starts, counts_to_offsets(sizes))), words

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Give each distinct word its number in the memory, after encoding those that are not in it yet."""
        if len(self._words) > _REMEMBERED_WORDS or self._words.nbytes > _CACHE_BYTES:
            self._forget()
        words = pc.ascii_ltrim_whitespace(words)
        hashes = np.zeros(len(words), np.uint64)
        spelled = Words(words)
        hashes[spelled.counts > 0] = spelled.hashes()
        order = np.argsort(hashes)
        places = np.searchsorted(self._hashes, hashes[order], "right")
        numbers = np.empty(len(words), np.int32)
        numbers[order] = self._numbers[places - 1]
        is_new = pc.not_equal(self._words.take(numbers), words).to_numpy(
            zero_copy_only=False
        )[order]

        new = order[is_new]
        is_plain = (
            pc.binary_length(
                pc.utf8_ltrim(words.take(new), "".join(self._spellings))
            ).to_numpy()
            == 0
        )
        for some, encode in (
            (new[is_plain], self._encode_plain),
            (new[~is_plain], self._encode),
        ):
            numbers[some] = len(self._words) + np.arange(len(some))
            counts, ids = encode(words.take(some))
            self._offsets = np.concatenate(
                [self._offsets[:-1], counts_to_offsets(counts) + len(self._ids)],
                dtype=np.int32,
            )
            self._words, self._ids = pa.concat_arrays(
                [self._words, words.take(some)]
            ), np.concatenate([self._ids, ids])
        self._hashes = np.insert(self._hashes, places[is_new], hashes[new])
        self._numbers = np.insert(self._numbers, places[is_new], numbers[new])
        return numbers

    def _forget(self) -> None:
        """Keep only the empty word. ``_hashes`` ascend, and ``_numbers`` tells which word has each."""
        self._hashes, self._numbers = np.zeros(1, np.uint64), np.zeros(1, np.int32)
        self._words, self._offsets, self._ids = (
            pa.array([""]),
            np.zeros(2, np.int32),
            np.zeros(0, np.uint32),
        )

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """A word of plain letters needs no splitting, so it goes straight to the model, which is far quicker."""
        spellings = str.maketrans(self._spellings)
        tokenize = self._tokenizer.model.tokenize
        counts, ids = [], []
        for word in words.to_numpy(zero_copy_only=False):
            tokens = tokenize(word.translate(spellings))
            counts.append(len(tokens))
            ids += [token.id for token in tokens]
        return np.array(counts, np.int64), np.array(ids, np.uint32)

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        counts, ids = [], [np.zeros(0, np.uint32)]
        for piece in slice_by_bytes(texts, 16 << 10):
            encodings = self._tokenizer.encode_batch_fast(
                texts[piece].to_pylist(), add_special_tokens=False
            )
            lists = [encoding.ids for encoding in encodings]
            counts.extend(map(len, lists))
            ids.append(np.fromiter(chain.from_iterable(lists), np.uint32))
        return np.array(counts, np.int64), np.concatenate(ids)
