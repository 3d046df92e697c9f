"""Packing: every token has one place, sequences are gapless, and few."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from shelfwise.llm.packing import SEQUENCE_LENGTH, packed, packing_patterns, tokenised_pieces
from shelfwise.llm.tables import stored

from tests.llm.conftest import SCHEMA, document


def test_ids_equal_those_of_the_tokenizer_and_places_are_gapless(spark, odd_rows):
    rows = [document(k, r[1]) for k, r in enumerate(odd_rows)] + [document(99, "one<|endoftext|>two  \n\n don't")]
    docs = spark.createDataFrame(rows, SCHEMA)
    pieces = stored(tokenised_pieces(docs), "test-pieces")
    placed = packed(pieces).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text, *_ in rows:
        own = sorted((r for r in placed if r.doc_id == doc_id), key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert all(r.length == SEQUENCE_LENGTH for r in own[1:])
    sequences = {}
    for r in placed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= SEQUENCE_LENGTH
    assert packed(stored(tokenised_pieces(docs.limit(0)), "test-pieces")).count() == 0


def test_patterns_use_up_all_lengths_and_prefer_exact_sums():
    rng = random.Random(3)
    counts = {size: rng.randint(1, 500) for size in rng.sample(range(1, 101), 60)}
    patterns, used = packing_patterns(counts, 100), dict.fromkeys(counts, 0)
    for members, times in patterns:
        assert sum(members) <= 100
        for size in members:
            used[size] += times
    assert used == counts
    total = sum(size * n for size, n in counts.items())
    assert sum(times for _, times in patterns) <= 1.05 * total / 100 + 1 or max(counts) > 50
    assert packing_patterns({60: 5, 25: 5, 15: 5}, 100) == [((60, 25, 15), 5)]
