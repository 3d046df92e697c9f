"""Packing along the curve: every id has one place, nothing is padded, and similar documents are neighbours."""

import itertools
import os
import random

import numpy as np
from tokenizers import Tokenizer

from shelfwise.llm.curve_packing import SEQUENCE_LENGTH, hilbert_key, packed_along_curve

from tests.llm.conftest import SCHEMA, document, invented


def sequences_of(rows):
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        sequences.setdefault(r.sequence_id, []).append(r)
    return sequences


def test_all_ids_are_placed_once_without_padding(spark, odd_rows):
    rows = [document(k, r[1]) for k, r in enumerate(odd_rows)] + [document(99, " " * 1_000_000 + "end"), document(None, "no id")]
    placed = packed_along_curve(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text, *_ in rows:
        own = sorted((r for r in placed if r.doc_id == doc_id), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in own] == [0, *itertools.accumulate(r.length for r in own[:-1])]
        assert {r.doc_tokens for r in own} == {len(ids)}
    for own in sequences_of(placed).values():
        assert [r.offset for r in own] == [0, *itertools.accumulate(r.length for r in own[:-1])]
        total = sum(r.length for r in own)
        assert total <= SEQUENCE_LENGTH and total & (total - 1) == 0


def test_repeated_rows_are_packed_as_often_as_they_occur(spark):
    rows = [document(5, "one two three four")] * 7
    placed = packed_along_curve(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sum(r.length for r in placed) == 7 * placed[0].doc_tokens


def test_similar_documents_share_sequences(spark):
    rng = random.Random(4)
    rows = [document(k, invented(rng, 100, "abcdef" if k % 2 else "mnopqr")) for k in range(400)]
    placed = packed_along_curve(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    mixed = sum(len({r.doc_id % 2 for r in own}) > 1 for own in sequences_of(placed).values())
    assert mixed < 0.1 * len(sequences_of(placed))


def test_neighbours_on_the_curve_are_neighbours_in_space():
    points = np.array(list(itertools.product(range(8), repeat=3)))
    keys = hilbert_key(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_no_documents(no_docs):
    assert packed_along_curve(no_docs).count() == 0
