"""Exact duplicates against grouping by the text without white space."""

import hashlib
import re
from collections import Counter, defaultdict

from shelfwise.llm.exact_dedup import exact_duplicates, without_exact_duplicates


def bare(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_groups_equal_texts_without_white_space(odd_docs, odd_rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in odd_rows:
        groups[bare(text)].append((-len(text or ""), doc_id is None, doc_id or 0))
    expected = Counter()
    for text, members in groups.items():
        keep = min(members)
        for _, none, doc_id in members:
            expected[None if none else doc_id, None if keep[1] else keep[2], len(members),
                     hashlib.sha256(text.encode()).hexdigest()] += 1
    found = exact_duplicates(odd_docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)


def test_one_row_of_each_group_stays_with_its_columns(odd_docs, odd_rows, no_docs):
    kept = without_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    rows = [tuple(r) for r in kept.collect()]
    assert sorted(bare(r[1]) for r in rows) == sorted({bare(r[1]) for r in odd_rows})
    assert set(rows) <= set(odd_rows)
    assert exact_duplicates(no_docs).count() == without_exact_duplicates(no_docs).count() == 0
