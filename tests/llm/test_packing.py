"""Packing: every token comes back from the sequences, and related documents share them."""

from __future__ import annotations

import math
import string
import tracemalloc
import zlib
from collections import Counter, defaultdict
from collections.abc import Sequence
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_input_rows,
    prose,
    with_conflicting_columns,
    random_words,
)
from tillhouse.llm import bm25, neighbours, packing, queries, tokenizing
from tillhouse.llm.bm25 import (
    Bm25Index,
    SeedBlock,
    corpus_statistics,
    seed_entries,
    seed_lists,
    term_lists,
)
from tillhouse.llm.neighbours import TopKMatches
from tillhouse.llm.packing import assemble_sequences, pack_by_retrieval
from tillhouse.llm.tokenizing import (
    PLAIN_LETTERS,
    Encoder,
    encoder_for,
    read_tokenizer,
    resolve_tokenizer_path,
)

EOD_TOKEN_ID = queries.END_OF_DOCUMENT


def token_ids_by_document(
    rows: Sequence[tuple], name: str
) -> dict[int | None, list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return {
        doc_id: [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            EOD_TOKEN_ID,
        ]
        for doc_id, text in rows
    }


def contiguous_lengths(pieces: Sequence[Row], group: str, position: str) -> dict:
    """The length of each document or sequence, whose pieces must follow each other from 0."""
    ends = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[position]):
        assert piece[position] == ends[piece[group]] and piece.length > 0
        ends[piece[group]] += piece.length
    return ends


def test_a_shard_scores_by_bm25_with_the_statistics_of_the_whole_corpus(spark, chance):
    vocabulary = random_words(chance, 30)
    bags = [
        Counter(chance.choices(vocabulary, k=chance.randint(1, 40))) for _ in range(20)
    ]
    mean_length = sum(bag.total() for bag in bags) / len(bags)

    def weight(term: str, bag: Counter) -> float:
        holders = sum(term in other for other in bags)
        rarity = math.log(1 + (len(bags) - holders + 0.5) / (holders + 0.5))
        return (
            rarity
            * bag[term]
            * 2.2
            / (bag[term] + 1.2 * (0.25 + 0.75 * bag.total() / mean_length))
        )

    texts = [", ".join(bag.elements()) for bag in bags]
    index = Bm25Index(
        pa.array(texts[:8]), corpus_statistics(make_documents(spark, enumerate(texts)))
    )
    assert index.scores(0) == pytest.approx(
        [sum(weight(term, bag) for term in bags[0]) for bag in bags[:8]]
    )


@pytest.fixture(scope="module")
def definition() -> str:
    return read_tokenizer(resolve_tokenizer_path(queries.PACKING_TOKENIZER))


@pytest.fixture(scope="module")
def tokenizer(definition) -> Tokenizer:
    return Tokenizer.from_str(definition)


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.one_of(st.text(), st.text("aE's1. \n\x0b\x1c\x85\xa0\u0301\u0344\u2000İΣ각"))
    )
)
def test_encoding_word_by_word_gives_the_ids_of_the_whole_text(
    definition, tokenizer, texts
):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        encoder_for(definition).encode(pa.array(texts, pa.string())).to_pylist()
        == expected
    )


def matches_reference_tokenizer(
    encoder: Encoder, tokenizer: Tokenizer, text: str
) -> bool:
    return encoder.encode(pa.array([text])).to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text(PLAIN_LETTERS)
        | st.text(string.punctuation, max_size=3)
        | st.sampled_from(
            [
                " ",
                "\n",
                "'S",
                "7",
                "J\u030c",
                "<|endoftext|>",
                "<|ENDOFTEXT|>",
                "</w>",
                "×",
            ]
        )
    )
)
def test_plain_words_among_punctuation_and_special_strings_keep_their_ids(
    definition, tokenizer, parts
):
    assert matches_reference_tokenizer(
        encoder_for(definition), tokenizer, "".join(parts)
    )


@pytest.mark.parametrize(
    "habit", ["keeps case", "keeps punctuation on its word", "has an added word"]
)
def test_a_tokenizer_with_other_habits_keeps_its_own_ids(definition, habit):
    altered = Tokenizer.from_str(definition)
    if habit == "keeps case":
        altered.normalizer = normalizers.NFC()
    elif habit == "keeps punctuation on its word":
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        altered.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), as_bytes]
        )
    else:
        altered.add_tokens(["c++"])
    assert matches_reference_tokenizer(
        Encoder(altered.to_str()), altered, "Written in C++, École or école. c++"
    )


def test_words_that_a_full_cache_forgets_are_encoded_again(
    definition, tokenizer, chance
):
    texts = [", ".join(random_words(chance, 600)).title() for _ in range(3)]
    with patch.object(tokenizing, "CACHE_BYTES", 4096):
        assert all(
            matches_reference_tokenizer(encoder_for(definition), tokenizer, text)
            for text in texts * 2
        )


@pytest.mark.parametrize(
    "name", [queries.PACKING_TOKENIZER, queries.COUNTING_TOKENIZER]
)
def test_every_token_of_odd_rows_comes_back_from_the_sequences(spark, chance, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "It's <|endoftext|>ΟΔΟΣ  x<|startoftext|>",
        "w" * 3000,
        prose(chance, 20_000),
        *["tie"] * 40,
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, texts[4])]
    docs = with_conflicting_columns(make_documents(spark, rows))
    packed = pack_by_retrieval(
        docs, resolve_tokenizer_path(name), EOD_TOKEN_ID, window=64, shard_bytes=40_000
    )
    pieces = packed.collect()
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}

    restored = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        sequence = sequences[piece.sequence_id]
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
        restored[piece.doc_id] += np.frombuffer(sequence.token_ids, "<u4")[
            piece.offset :
        ][: piece.length].tolist()
    assert restored == token_ids_by_document(rows, name)
    lengths = contiguous_lengths(pieces, "sequence_id", "offset").values()
    assert max(lengths) == 64 and sum(length < 64 for length in lengths) <= 4


def test_documents_on_one_topic_share_their_sequences(spark, chance):
    topics = [random_words(chance, 40) for _ in range(6)]
    rows = [
        (number, " ".join(chance.choices(topics[number % 6], k=30)))
        for number in range(240)
    ]
    pieces = pack_by_retrieval(
        make_documents(spark, rows),
        resolve_tokenizer_path(queries.PACKING_TOKENIZER),
        EOD_TOKEN_ID,
        window=512,
    )

    topics_in = defaultdict(set)
    for piece in pieces.collect():
        topics_in[piece.sequence_id].add(piece.doc_id % 6)
    assert len(topics_in) > 30 and sum(
        len(found) > 1 for found in topics_in.values()
    ) <= len(topics)


def test_related_documents_meet_although_the_index_has_many_shards(spark, chance):
    shared = [prose(chance, 60) for _ in range(200)]
    docs = make_documents(
        spark,
        [
            (number, f"{shared[number % 200]} {prose(chance, 5)}")
            for number in range(400)
        ],
    )
    pieces = pack_by_retrieval(
        docs,
        resolve_tokenizer_path(queries.PACKING_TOKENIZER),
        EOD_TOKEN_ID,
        window=8192,
        shard_bytes=8000,
    )

    sequence_of = {piece.doc_id: piece.sequence_id for piece in pieces.collect()}
    assert len(set(sequence_of.values())) > 20
    assert (
        sum(sequence_of[number] == sequence_of[number + 200] for number in range(200))
        > 140
    )


def test_a_seed_gets_its_best_neighbours_from_other_shards(spark, chance):
    shared = [prose(chance, 5) for _ in range(150)]
    docs = make_documents(
        spark,
        [
            (number, f"{shared[number % 150]} {prose(chance, 40)}")
            for number in range(300)
        ],
    )
    pieces = pack_by_retrieval(
        docs,
        resolve_tokenizer_path(queries.PACKING_TOKENIZER),
        EOD_TOKEN_ID,
        window=10**6,
        shard_bytes=15_000,
    )

    seed, *taken = (
        piece.doc_id
        for piece in pieces.orderBy("sequence_id", "offset").limit(2).collect()
    )
    assert taken == [(seed + 150) % 300]


@pytest.mark.parametrize("matches", [packing.MATCHES_PER_PASS, 8])
def test_every_document_taken_is_the_best_unused_one_in_the_corpus(
    spark, chance, matches
):
    vocabulary = random_words(chance, 400)
    rarer_and_rarer = [1 / rank for rank in range(1, 401)]
    texts = [
        " ".join(chance.choices(vocabulary, rarer_and_rarer, k=chance.randint(0, 40)))
        for _ in range(60)
    ]
    docs = make_documents(spark, enumerate(texts))
    grow = packing._grow_chains
    choices = []

    def recording(search, filled, window):
        by_slot = {row.slot: row for row in search._index.collect()}
        for placed in grow(search, filled, window):
            choices.extend(
                (by_slot[row["slot"]], row["chain"], row["position"])
                for row in placed.to_pylist()
            )
            yield placed

    with patch.multiple(
        packing, _grow_chains=recording, MATCHES_PER_PASS=matches, LEAST_DEPTH=2
    ):
        with patch.object(bm25, "MOST_DENSE_TERMS", 5):
            pack_by_retrieval(
                docs,
                resolve_tokenizer_path(queries.PACKING_TOKENIZER),
                EOD_TOKEN_ID,
                window=256,
                shard_bytes=3000,
            )

    whole = Bm25Index(pa.array(texts), corpus_statistics(docs))
    unused = set(range(len(texts)))
    seeds = {}
    for doc, chain, position in choices:
        if position % 256:
            scores = whole.scores(seeds[chain])
            assert scores[doc.doc_id] == pytest.approx(
                scores[list(unused)].max(), rel=1e-5
            )
        if position % 256 == 0 or position % 256 + doc.doc_tokens >= 256:
            seeds[chain] = doc.doc_id
        unused.remove(doc.doc_id)
    assert not unused and len(seeds) > 1


def test_the_terms_of_the_seeds_are_inverted_in_tasks(spark, chance):
    vocabulary = random_words(chance, 4000)
    grow = packing._grow_chains
    peaks = []
    docs = make_documents(
        spark,
        [(number, " ".join(chance.sample(vocabulary, 3000))) for number in range(300)],
    )

    def traced(search, filled, window):
        tracemalloc.start()
        try:
            placed = list(grow(search, filled, window))
            peaks.append((len(filled), tracemalloc.get_traced_memory()[1]))
        finally:
            tracemalloc.stop()
        return placed

    with patch.multiple(packing, _grow_chains=traced, SEQUENCES_PER_CHAIN=1):
        pack_by_retrieval(
            docs,
            resolve_tokenizer_path(queries.PACKING_TOKENIZER),
            EOD_TOKEN_ID,
            window=12_000,
            shard_bytes=500_000,
        )

    ((seeds, peak),) = peaks
    bytes_of_terms = seeds * 3000 * 8
    assert seeds > 200 and peak < bytes_of_terms


@pytest.mark.parametrize("distinct_scores", [1, 50, 10**6])
def test_the_best_matches_are_exact_although_few_scores_are_ranked(distinct_scores):
    generator = np.random.default_rng(7)
    depth = 10
    step = 25
    scores = generator.integers(0, distinct_scores, (5000, 300)).astype(np.float32)
    matches = TopKMatches(scores.shape[1], depth, step)
    steps = generator.permutation(np.arange(len(scores)).reshape(-1, step))
    ranked = sum(matches.offer(scores[numbers], numbers) for numbers in steps)

    found = ~np.sort(matches.greatest())[:, ::-1] & 0xFFFFFFFF
    assert found.tolist() == np.argsort(-scores.T, kind="stable")[:, :depth].tolist()
    assert ranked < scores.size / 10


@pytest.mark.parametrize("size", [1, 250, 300])
def test_a_block_of_seeds_gives_the_scores_of_each_seed_alone(spark, chance, size):
    common = random_words(chance, 200)
    rare = random_words(chance, 3000)
    mixed = (
        chance.choices(common, k=chance.choice([0, 1, 150]))
        + chance.choices(rare, k=20)
        for _ in range(320)
    )
    texts = pa.array(["", *map(" ".join, mixed), " ".join(common + rare), ""])
    statistics = corpus_statistics(make_documents(spark, enumerate(texts.to_pylist())))
    lists = term_lists(texts)
    entries = seed_entries(lists["terms"][:size], np.arange(size), 1)
    with patch.object(bm25, "_STRIPS_AT_ONCE", 100):
        scores = SeedBlock(
            pa.table(seed_lists(entries, size)), size, statistics
        ).scores(**lists)

    whole = Bm25Index(texts, statistics)
    np.testing.assert_allclose(
        scores.T, [whole.scores(seed) for seed in range(size)], rtol=1e-5
    )


def test_terms_that_only_long_documents_share_are_multiplied_and_give_the_same_scores(
    spark, chance
):
    jargon = random_words(chance, 300)
    plain = random_words(chance, 2000)
    long = [" ".join(chance.sample(jargon, 200)) for _ in range(100)]
    texts = pa.array(
        [
            jargon[0],
            *long[:50],
            "",
            f"{jargon[1]} {plain[0]}",
            *long[50:],
            *chance.choices(plain, k=5000),
        ]
    )
    size = 110
    statistics = corpus_statistics(make_documents(spark, enumerate(texts.to_pylist())))
    lists = term_lists(texts[:size])
    block = SeedBlock(
        pa.table(seed_lists(seed_entries(lists["terms"], np.arange(size), 1), size)),
        size,
        statistics,
    )
    with patch.object(block, "_add_lists", wraps=block._add_lists) as add_lists:
        scores = block.scores(**lists)

    whole = Bm25Index(texts, statistics)
    np.testing.assert_allclose(
        scores.T, [whole.scores(seed)[:size] for seed in range(size)], rtol=1e-6
    )
    *_, strips_followed, _ = add_lists.call_args.args
    assert strips_followed.sum() < 2 * size


def test_later_passes_read_fewer_documents_and_give_the_same_pieces(spark, chance):
    vocabulary = random_words(chance, 400)
    map_batches = neighbours.map_batches
    searched = []
    docs = make_documents(
        spark,
        [(number, " ".join(chance.choices(vocabulary, k=20))) for number in range(80)],
    )

    def counting(rows, task, schema):
        searched.append(rows.count())
        return map_batches(rows, task, schema)

    def pieces() -> list[Row]:
        path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
        return sorted(
            pack_by_retrieval(
                docs, path, EOD_TOKEN_ID, window=256, shard_bytes=4000
            ).collect()
        )

    expected = pieces()
    with patch.multiple(neighbours, map_batches=counting, LEAST_REWRITTEN_TOKENS=0):
        assert pieces() == expected
    assert searched[0] == 80 and searched[-1] < 40


def test_no_rows_give_no_rows(spark):
    assert queries.packing_manifest(make_documents(spark, [])).collect() == []


def test_the_query_accounts_for_every_token_with_little_padding(spark, small_archive):
    ids = token_ids_by_document(
        read_input_rows(small_archive, "documents", "doc_id", "text"),
        queries.PACKING_TOKENIZER,
    )
    pieces = queries.retrieval_packing(spark, small_archive).collect()

    assert contiguous_lengths(pieces, "doc_id", "start") == {
        doc_id: len(own) for doc_id, own in ids.items()
    }
    for piece in pieces:
        own = np.array(ids[piece.doc_id], "<u4")
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(own),
            zlib.crc32(own[piece.start :][: piece.length]),
        )
    lengths = contiguous_lengths(pieces, "sequence_id", "offset").values()
    assert max(lengths) == 4096 and sum(lengths) > 0.99 * 4096 * len(lengths)
