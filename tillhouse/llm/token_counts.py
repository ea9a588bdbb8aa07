"""Count byte-level BPE tokens without materializing token ids."""

from __future__ import annotations

import json
import re
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.execution import map_slices, repartition_if_small
from tillhouse.llm.tokenizing import read_tokenizer

CACHED_WORDS = 1_000_000
LONGEST_CACHED_WORD = 48
# No token spans a non-whitespace character and a following space, so words split here can be counted independently.
_WORD_BREAK = re.compile(r" (?<=\S )")

Ranks = dict[tuple[str, str], int]


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count the tokens in each document using the ``tokenizers`` file at ``tokenizer_path``.

    No BOS or EOS token is added, and a special token in the text counts as one. Tokens are counted map-side, and
    each worker caches per-word counts to avoid repeating BPE merges.

    Returns ``doc_id``, ``n_bytes`` and ``n_tokens`` for every input row, including duplicates and rows with null
    ids. Other input columns are ignored. Null and empty texts have zero tokens, long texts are not truncated, and
    the leftmost pair merges first when ranks tie. Empty input returns an empty DataFrame.
    """
    definition = read_tokenizer(tokenizer_path)
    _require_plain_byte_level(json.loads(definition))
    texts = repartition_if_small(
        docs.select(F.col("doc_id").cast("long"), text_or_empty())
    )
    texts_with_size = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    return map_slices(
        texts_with_size,
        "text",
        partial(_count_batch_tokens, definition=definition),
        "doc_id long, n_bytes long, n_tokens long",
    )


def merged_length(symbols: str, ranks: Ranks) -> int:
    """Return the token count after applying all BPE merges to ``symbols``, lowest rank first.

    Tokens are kept in a linked list and candidate pairs in a heap. A heap entry is stale once either token changes.
    """
    tokens: list[str | None] = [*symbols, None]
    next_index = list(range(1, len(tokens) + 1))
    prev_index = list(range(-1, len(symbols)))
    heap = [
        (ranks[pair], left, pair)
        for left, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        _, left, (first, second) = heappop(heap)
        right = next_index[left]
        if tokens[left] != first or tokens[right] != second:
            continue
        n_merges += 1
        before = prev_index[left]
        after = next_index[right]
        tokens[left], tokens[right] = first + second, None
        next_index[left], prev_index[after] = after, left
        if (pair := (tokens[before], tokens[left])) in ranks:
            heappush(heap, (ranks[pair], before, pair))
        if (pair := (tokens[left], tokens[after])) in ranks:
            heappush(heap, (ranks[pair], left, pair))
    return len(symbols) - n_merges


class TokenCounter(dict[str, int]):
    """BPE token counter whose dictionary entries cache the token counts of words preceded by a space."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self._ranks = {
            (first, second): rank for rank, (first, second) in enumerate(pairs)
        }
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

    def count(self, text: str) -> int:
        segments = self._special.split(text)
        total = len(segments) - 1
        for segment in segments:
            words = iter(_WORD_BREAK.split(segment))
            total += self._merge(next(words)) + sum(map(self.__getitem__, words))
        return total

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            for _ in range(CACHED_WORDS // 4):
                self.popitem()
        count = self._merge(" " + word)
        if len(word) <= LONGEST_CACHED_WORD:
            self[word] = count
        return count

    def _merge(self, text: str) -> int:
        return sum(
            merged_length(symbols, self._ranks) for symbols, _ in self._split(text)
        )


@lru_cache(maxsize=1)
def _get_token_counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def _count_batch_tokens(docs: pa.RecordBatch, definition: str) -> pa.RecordBatch:
    counts = list(map(_get_token_counter(definition).count, docs["text"].to_pylist()))
    return docs.select(["doc_id", "n_bytes"]).append_column(
        "n_tokens", pa.array(counts, pa.int64())
    )


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or "merges" not in model
        or any(unsupported_options)
    ):
        raise ValueError(
            "token counts need a plain byte-level BPE tokenizer, without normaliser or word markers"
        )
