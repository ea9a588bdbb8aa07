"""Token ids for batches of texts, from a ``tokenizers`` file."""

from __future__ import annotations

import os
import string
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

CACHE_BYTES = 32 << 20
# The letters of ASCII and the accented ones of Latin-1. None combines with its neighbours, and each is lowered alone.
PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_WORDS_PER_CALL = 256
_ID_LISTS = pa.list_(pa.int32())


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """A tokenizer's definition. It travels with the job, so the executors need no copy of the file."""
    return Path(path).read_text(encoding="utf-8")


class Encoder:
    """Encodes texts. If the tokenizer drops white space, each word is encoded once and then remembered.

    If it also lowers letters, splits off punctuation and marks the ends of words, ``Word,`` is remembered as ``word``
    and ``,``, and words of ``PLAIN_LETTERS`` go straight to its model. The ids are the same either way.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._drops_space = self._ids(" a \t\n\v\f\r b. c ") == self._ids(
            "a"
        ) + self._ids("b.") + self._ids("c")
        self._bare = self._bare_model()
        self._known = pa.record_batch(
            {"word": pa.array([], pa.string()), "ids": pa.array([], _ID_LISTS)}
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text, without added special tokens."""
        if not self._drops_space:
            return pa.array(map(self._ids, texts.to_pylist()), _ID_LISTS)
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        coded = words.flatten().dictionary_encode()
        look_up = self._look_up_in_parts if self._bare else self._look_up
        by_word = look_up(coded.dictionary).take(coded.indices)
        return pa.ListArray.from_arrays(
            by_word.offsets.take(words.offsets), by_word.values
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _bare_model(self) -> _BareModel | None:
        """The model alone, if a trial of every plain letter and punctuation mark shows that it gives the same ids."""
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        marks_ends = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        if not marks_ends or not all(
            token.lstrip(PLAIN_LETTERS).strip(string.punctuation) for token in added
        ):
            return None
        bare = _BareModel(self._tokenizer)
        words = [PLAIN_LETTERS, *PLAIN_LETTERS]
        lowers = bare.encode(pc.utf8_lower(pa.array(words))).to_pylist() == list(
            map(self._ids, words)
        )
        splits = all(
            self._ids(f"a{mark}") == self._ids("a") + self._ids(mark)
            for mark in string.punctuation
        )
        return bare if lowers and splits else None

    def _look_up_in_parts(self, vocabulary: pa.Array) -> pa.ListArray:
        """Every word is two parts: its lowered letters and its closing punctuation, or else itself and nothing."""
        rests = pc.utf8_ltrim(vocabulary, PLAIN_LETTERS)
        is_plain = pc.equal(pc.ascii_rtrim(rests, string.punctuation), "")
        heads = pc.if_else(
            is_plain,
            pc.utf8_lower(pc.ascii_rtrim(vocabulary, string.punctuation)),
            vocabulary,
        )
        coded = pa.concat_arrays(
            [heads, pc.if_else(is_plain, rests, "")]
        ).dictionary_encode()
        by_part = self._look_up(coded.dictionary).take(
            coded.indices.to_numpy().reshape(2, -1).T.ravel()
        )
        return pa.ListArray.from_arrays(by_part.offsets[::2], by_part.values)

    def _look_up(self, vocabulary: pa.Array) -> pa.ListArray:
        while self._known.nbytes > CACHE_BYTES:
            # Frequent words are met early, so the newest ones make room.
            self._known = self._known.slice(0, self._known.num_rows * 3 // 4)
        asked_as = pc.index_in(self._known["word"], vocabulary).fill_null(-1).to_numpy()
        rows = np.full(len(vocabulary), -1)
        rows[asked_as[asked_as >= 0]] = np.flatnonzero(asked_as >= 0)
        unknown = vocabulary.filter(rows < 0)
        rows[rows < 0] = self._known.num_rows + np.arange(len(unknown))
        learned = pa.record_batch(
            {"word": unknown, "ids": self._encode_unknown(unknown)}
        )
        self._known = pa.concat_batches([self._known, learned])
        return self._known["ids"].take(rows)

    def _encode_unknown(self, words: pa.Array) -> pa.ListArray:
        if not self._bare:
            return self._encode_words(words.to_pylist())
        only_letters = pc.equal(pc.utf8_ltrim(words, PLAIN_LETTERS), "")
        is_plain = pc.and_not(only_letters, pc.equal(words, "")).to_numpy(
            zero_copy_only=False
        )
        plain = self._bare.encode(words.filter(is_plain))
        others = words.filter(~is_plain).to_pylist()
        places = (
            np.where(is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain))
            - 1
        )
        return pa.concat_arrays([plain, self._encode_words(others)]).take(places)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        ids, counts = [], [np.zeros(1, np.int64)]
        for first in range(0, len(words), _WORDS_PER_CALL):
            some = words[first : first + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(" ".join(some), add_special_tokens=False)
            ids += encoding.ids
            next_starts = np.cumsum([len(word) + 1 for word in some])
            owners = next_starts.searchsorted([end for _, end in encoding.offsets])
            counts.append(np.bincount(owners, minlength=len(some)))
        offsets = pa.array(np.cumsum(np.concatenate(counts)), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))


class _BareModel:
    """A tokenizer's model without the normaliser, split pattern and offsets, which cost more than its merging."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._tokenizer = Tokenizer(tokenizer.model)
        self._tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), as_bytes]
        )
        suffix = tokenizer.model.end_of_word_suffix
        self._last_ids = np.array(
            [
                number
                for token, number in tokenizer.get_vocab().items()
                if token.endswith(suffix)
            ]
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """The ids of words that need no normalising or splitting. The last id of each tells where it ends."""
        cuts = pa.array(
            [*range(0, len(words), _WORDS_PER_CALL), len(words)], pa.int32()
        )
        lines = pc.binary_join(pa.ListArray.from_arrays(cuts, words), " ").to_pylist()
        # A batch of one line stays on the task's own core.
        encoded = (
            self._tokenizer.encode_batch_fast([line], add_special_tokens=False)[0].ids
            for line in lines
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        ends = np.flatnonzero(np.isin(ids, self._last_ids)) + 1
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), ids)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """The worker's encoder, which keeps its words from task to task."""
    return Encoder(definition)
