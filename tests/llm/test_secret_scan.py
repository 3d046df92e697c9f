"""Secret spans against regular expressions in Python.  All credentials here are made up for the test."""

import math
import random
import re
from collections import Counter

from shelfwise.llm.secret_scan import KINDS, WINDOW, redacted, secret_spans

FORMS = {"assign": (re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 1, 6),
         "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20), "hex": (re.compile(r"[0-9a-f]+"), 0, 24)}
TEXTS = [None, "", "nothing here", "password=hunter22 and Token: 'abc'", "PASSWD = \"s3cr3t-value\" 😀 api_key:qwertyuiop",
         "passwordpassword=xx token=token=abcdef", "AKIA" + "A1B2C3D4E5F6G7H8", "AKIASHORT AKIA" + "Z" * 30,
         "é" * 50 + "0123456789abcdef01234567" + " " + "f" * 24 + "g", "secret\n=novalue secret  =  0f" + "0f" * 20,
         "id 123e4567-e89b-12d3-a456-426614174000 end", "key Zx9Qw7Er5Ty3Ui1Op8As6Df4Gh2Jk0 end",
         "path/to/some/long/folder-name/2026/01/file", "a" * 50_000 + " token=abcdefgh", "token=ſecret9 ſecret=abcdefg"]


def test_known_forms_match_everywhere_and_random_strings_are_added(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, start string")
    for row in secret_spans(docs).collect():
        expected = sorted((m.start(), KINDS.index(kind), m.end()) for kind, (form, group, least) in FORMS.items()
                          for m in form.finditer(row.text or "") if len(m[group]) >= least)
        found = [tuple(s) for s in row.secret_spans]
        assert [s for s in found if s[1] < KINDS.index("entropy")] == expected, row.text
        entropy = [row.text[a:b] for a, k, b in found if k == KINDS.index("entropy")]
        if "Zx9Q" in (row.text or ""):
            assert entropy and entropy[0] in row.text.split()[1]
        if "e89b" in (row.text or "") or "path/" in (row.text or ""):
            assert not entropy  # on the allow-list


def test_very_long_strings(spark):
    rng = random.Random(2)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    slug, image = "ab-12-" * 20_000 + "ab", "".join(rng.choices(letters, k=1_000_000))  # made up for the test
    docs = spark.createDataFrame([(1, f"see {slug} now"), (2, f"data {image} end")], "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.secret_spans if s.kind_rank == KINDS.index("entropy")] for r in secret_spans(docs).collect()}
    assert found[1] == []
    (start, _, end), = found[2]
    assert start < 100 and end > 999_900


def plain_entropy_span(text):
    """First start and last end of the windows over the threshold, each counted anew."""
    least = 3.0 if re.fullmatch("[0-9a-fA-F]+", text) else 3.5 if re.fullmatch("[a-z0-9]+|[A-Z0-9]+", text) else 3.8
    hot = [k for k in range(len(text) - WINDOW + 1)
           if -sum(n / WINDOW * math.log2(n / WINDOW) for n in Counter(text[k:k + WINDOW]).values()) >= least - 1e-9]
    return (hot[0], hot[-1] + WINDOW) if hot else None


def test_entropy_spans_equal_counting_every_window(spark):
    rng = random.Random(6)
    texts = ["9" + "".join(rng.choices(letters, k=rng.randint(20, 60))) + "z"  # made up for the test
             for letters in ("ab01", "abcdefghijkmnpqrstuvwxyz23456789", "ABCDEFGHJKMNPQRSTUVWXYZabcdefghijkmnpqrstuvwxyz23456789") for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in secret_spans(docs).collect():
        found = [(s.start, s.end) for s in row.secret_spans if s.kind_rank == KINDS.index("entropy")]
        wanted = plain_entropy_span(row.text)
        assert found == ([wanted] if wanted else []), row.text


def test_redaction_removes_spans_and_nothing_else(spark):
    docs = spark.createDataFrame([(1, "a password=hunter22 b", "x"), (2, None, "x"), (3, "clean", None)],
                                 "doc_id long, text string, extra string")
    assert [tuple(r) for r in redacted(docs).orderBy("doc_id").collect()] == [
        (1, "a [SECRET] b", "x"), (2, None, "x"), (3, "clean", None)]
    assert redacted(docs.limit(0)).count() == 0


def test_placeholder_words_hide_only_what_they_are_part_of(spark):
    key = "Zx9Qw7Er5Ty3Ui1Op8As6Df4Gh2Jk0"  # made up, like all credentials here
    shown = [f"example_service_key={key}", f"example_db_key={key}", f"your_s3_key={key}", f"docs/example/{key}", f"EXAMPLE-{key}",
             f"changeme=aB/{key}", f"placeholder_key={key}=", f"{key}=example"]
    hidden = ["wJ4lrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY", "key=your_own_api_key_goes_here_123", "docs/example/2026/01/some-long-page-name",
              "example_id=123e4567-e89b-12d3-a456-426614174000", "Zx9Qw7ErChangeMe5Ty3Ui1Op8"]
    docs = spark.createDataFrame([(i, f"set {t} now", "x") for i, t in enumerate(shown + hidden)], "doc_id long, text string, extra string")
    rows = {r.doc_id: r.text for r in redacted(docs).collect()}
    assert [rows[i] for i in range(len(shown)) if key[:20] in rows[i] or key[10:] in rows[i] or "[SECRET]" not in rows[i]] == []
    assert [rows[len(shown) + i] for i in range(len(hidden))] == [f"set {t} now" for t in hidden]
