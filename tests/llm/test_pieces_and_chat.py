"""Piece codec against the vocabulary's own library; chat repair against trying every repair."""

import os
from collections import defaultdict
from itertools import product

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm.chat import (BEGIN, BLOCK_TURNS, FILL, INSERT, MERGE, RELABEL, ROLES, cheapest_path, formatted,
                                in_blocks, _BY_ROLE)
from shelfwise.llm.pieces import MODEL, PieceCodec, encoded


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.characters(exclude_categories=["Cs"], exclude_characters="▁\0"), max_size=60))
def test_ids_and_round_trip(codec, text):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    assert codec.encode(text) == model.encode(text)
    assert codec.decode(codec.encode(text)) == text


def test_odd_documents_are_restored(odd_docs, no_docs):
    rows = encoded(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(r.restored for r in rows)
    assert all(not r.ids for r in rows if r.doc_id in (4, 5))
    assert encoded(no_docs).count() == 0


def cost(roles, chosen):
    """Cost of giving the turns these roles, or None if that is not legal."""
    total, before = 0, None
    for given_role, role in zip(roles, chosen):
        total += 0 if given_role == role else FILL if given_role not in ROLES else RELABEL
        if role == before:
            total += MERGE
        elif role == "system" and before is not None:
            return None
        elif role == "assistant" and before != "user":
            total += INSERT
        before = role
    return total


@pytest.mark.parametrize("length", [1, 2, 3, 4])
def test_repairs_are_the_cheapest(length):
    for roles in product((*ROLES, None), repeat=length):
        states = cheapest_path([_BY_ROLE[r] for r in roles], BEGIN)
        possible = [c for chosen in product(ROLES, repeat=length) if (c := cost(roles, chosen)) is not None]
        assert cost(roles, [ROLES[s - 1] for s in states]) == min(possible)


def test_conversations_alternate_and_keep_all_text(spark):
    turns = [(1, 0, "user", "hi"), (1, 1, "user", "there"), (1, 2, "assistant", None), (2, 0, "assistant", "first"),
             (3, None, None, "?"), (None, 0, "bot", "x"), (4, 0, "system", "s"), (4, 1, "User ", "q"), (4, 1, "User ", "q")]
    turns += [(5, k, ROLES[1 + k % 2], f"t{k}") for k in range(1500)]  # made-up turns, in more than one block
    rows = formatted(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert len(rows) == len(turns)
    texts = defaultdict(str)
    for r in sorted(rows, key=lambda r: (r.conv_id or 0, -1 if r.turn is None else r.turn)):
        texts[r.conv_id] += r.rendered
    assert texts[1] == "<|user|>\nhi\nthere<|end|>\n<|assistant|>\n<|end|>\n"
    assert texts[2] == "<|user|>\n<|end|>\n<|assistant|>\nfirst<|end|>\n"
    assert texts[5].count("<|user|>") == texts[5].count("<|assistant|>") == 750 and texts[5].count("<|end|>") == 1500
    assert formatted(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_blocks_are_bounded_whatever_the_turn_numbers(spark):
    """Made-up turns: one conversation repeats its turn numbers, one has none, one has equal rows only."""
    turns = [("a", k % 3, "user", f"t{k}") for k in range(2000)] + [("b", None, "user", f"t{k}") for k in range(1300)]
    turns += [("c", 0, "user", "hi")] * 1500 + [("d", 5, "user", "x")]
    rows = in_blocks(spark.createDataFrame(turns, "conv_id string, turn long, role string, text string").repartition(5)).collect()
    by_conversation = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.conv_id, r.number)):
        by_conversation[r.conv_id].append(r)
    for name, found in by_conversation.items():
        expected = sorted((t[1:] for t in turns if t[0] == name), key=lambda t: (t[0] or 0, *t[1:]))
        assert [(r.turn, r.role, r.text) for r in found] == expected
        assert [(r.number, r.block) for r in found] == [(k, k // BLOCK_TURNS) for k in range(len(expected))]
