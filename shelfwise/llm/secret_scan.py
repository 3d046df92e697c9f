"""Secrets in texts: known credential forms, and strings too random to be language.

Known forms are assignments to password-like names, access keys and long hexadecimal
strings.  Beyond them, a window slides over every candidate string (letters and digits
without a gap).  The entropy of its characters is kept up to date from the counts of the
character that enters and the one that leaves; a string whose entropy passes the threshold
of its character class is reported from the first such window to the last.  An allow-list
suppresses candidates that are random by nature but not secret, such as UUIDs.  It never
suppresses the known forms.  Placeholder words from manuals suppress only the random string that
they are part of: where a candidate has such a word, names and paths around its values are cut
off first, and each value is judged by itself.

Everything runs as DataFrame functions, inside the row: nothing is shuffled.  NULL and
empty texts have no spans.  Positions count Unicode characters from 0; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import read_table

#: Order of kinds at equal starts.
KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = (r"((?i:password|passwd|secret|token|api_?key)[\x22\x27]?\x20*[:=]\x20*[\x22\x27]?"
          r"([A-Za-z0-9+/_.=-]+))")
ACCESS = r"(AKIA[A-Z0-9]+)"
HEX = r"((?<![0-9a-f])[0-9a-f]{24,})"
WINDOW = 20
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
CANDIDATE = rf"((?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{{{WINDOW},}})"
#: Least entropy in bits of WINDOW characters, by the characters that a candidate uses.
CLASS_THRESHOLDS = ((r"^[0-9a-fA-F]+$", 3.0), (r"^(?:[a-z0-9]+|[A-Z0-9]+)$", 3.5), (r"^.*$", 3.8))
ALLOWED = (
    "{0} rlike r'^[0-9a-fA-F]{{8}}-(?:[0-9a-fA-F]{{4}}-){{3}}[0-9a-fA-F]{{12}}$'",  # UUID
    # Words and numbers in paths, slugs and dates; a pattern that repeats a group would need stack for each part.
    "({0} rlike '[/_=-]' and forall(split({0}, '[/_=-]+'), part -> part rlike '^(?:[A-Za-z]+|[0-9]{{1,4}})$'))",
    "{0} rlike r'(?i)0123456789|abcdefghij'",  # written-out alphabets
)

PLACEHOLDER = r"(?i:example|changeme|placeholder|your[_-])"
#: A value within a candidate: what follows = if no placeholder is in it, else from the first piece on that is no plain word or number.
VALUE = (rf"((?:(?<==)(?![^=]*{PLACEHOLDER})|(?<![A-Za-z0-9+])(?!(?:[A-Za-z]+|[0-9]{{1,4}})(?:[/_=-]|$)))"
         rf"(?=[^=]*[0-9])(?=[^=]*[A-Za-z])[^=]{{{WINDOW},}}(?:=+$)?)")

_SPAN = "struct<start:int,kind_rank:int,end:int>"


def _matches(text: str, pattern: str) -> str:
    """SQL for the leftmost matches: array of (start, value); group 1 of ``pattern`` is the match.

    Each match is taken with the gap before it, starting where the last one ended (``\\G``),
    so that the gaps' lengths give the positions.
    """
    found = rf"regexp_extract_all({text}, r'(?s)\G(.*?){pattern}', %d)"
    gaps, values = found % 1, found % 2
    return (f"aggregate(zip_with({gaps}, {values}, (gap, value) -> struct(gap, value)),"
            f" struct(0 as at, cast(array() as array<struct<start:int,value:string>>) as found),"
            f" (a, m) -> struct(a.at + length(m.gap) + length(m.value) as at,"
            f" concat(a.found, array(struct(a.at + length(m.gap) as start, m.value as value))) as found),"
            f" a -> a.found)")


def _weight(count: str) -> str:
    return f"if({count} > 0, {count} * log2(greatest({count}, 1)), 0D)"


def _hot_range(value: str) -> str:
    """SQL for (lo, hi), the hull of the windows of ``value`` over its threshold; hi is 0 if none is.

    The state holds each character's count in the window and the sum of count * log2(count);
    the entropy is log2(WINDOW) - sum / WINDOW.  Threshold and characters are looked up once.
    """
    least = "case " + " ".join(f"when {value} rlike r'{p}' then {t}D" for p, t in CLASS_THRESHOLDS) + " end"
    places = f"transform(split({value}, ''), c -> locate(c, '{ALPHABET}') - 1)"
    return f"""transform(array(struct({places} as places, {least} as least)), v -> aggregate(
      transform(v.places, (place, k) -> struct(k + 1 as i, place as enter, if(k >= {WINDOW}, v.places[k - {WINDOW}], -1) as leave)),
      struct(array_repeat(0, {len(ALPHABET)}) as counts, 0D as total, size(v.places) as lo, 0 as hi),
      (a, s) -> transform(array(a.total + if(s.enter = s.leave, 0D,
            {_weight('(a.counts[s.enter] + 1)')} - {_weight('a.counts[s.enter]')}
            + if(s.leave < 0, 0D, {_weight('(a.counts[greatest(s.leave, 0)] - 1)')}
                                  - {_weight('a.counts[greatest(s.leave, 0)]')}))),
          total -> struct(
            transform(a.counts, (n, c) -> n + if(c = s.enter, 1, 0) - if(c = s.leave, 1, 0)) as counts,
            total as total,
            if(s.i >= {WINDOW} and log2({WINDOW}) - total / {WINDOW} >= v.least, least(a.lo, s.i - {WINDOW}), a.lo) as lo,
            if(s.i >= {WINDOW} and log2({WINDOW}) - total / {WINDOW} >= v.least, s.i, a.hi) as hi))[0],
      a -> struct(a.lo as lo, a.hi as hi)))[0]"""


def _spans(text: str, pattern: str, kind: str, check: str = "true") -> Column:
    rank = KINDS.index(kind)
    return F.expr(f"transform(filter({_matches(text, pattern)}, m -> {check}),"
                  f" m -> struct(m.start as start, {rank} as kind_rank, m.start + length(m.value) as end))")


def secret_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secret_spans``: array of (start, kind_rank, end), sorted.

    The costly expressions run only on texts in which a cheap scan finds the form.
    """
    none = F.expr(f"cast(array() as array<{_SPAN}>)")
    text = F.coalesce(F.col("text"), F.lit(""))
    long_enough = f"length(regexp_extract(m.value, r'{ASSIGN}', 2)) >= 6"
    candidates = (f"flatten(transform({_matches('text', CANDIDATE)}, c -> if(c.value rlike r'{PLACEHOLDER}',"
                  f" transform({_matches('c.value', VALUE)}, v -> struct(c.start + v.start as start, v.value as value)), array(c))))")
    entropy = F.expr(
        f"transform(filter(transform(filter({candidates}, m -> not (" +
        " or ".join(test.format("m.value") for test in ALLOWED) +
        f")), m -> struct(m.start as start, m.value as value, {_hot_range('m.value')} as hot)),"
        f" m -> m.hot.hi > 0 and not substr(m.value, m.hot.lo + 1, m.hot.hi - m.hot.lo) rlike r'{PLACEHOLDER}'),"
        f" m -> struct(m.start + m.hot.lo as start, {KINDS.index('entropy')} as kind_rank, m.start + m.hot.hi as end))")
    return docs.withColumn("secret_spans", F.sort_array(F.concat(
        F.when(text.rlike(ASSIGN), _spans("text", ASSIGN, "assign", long_enough)).otherwise(none),
        F.when(text.contains("AKIA"), _spans("text", ACCESS, "access", "length(m.value) >= 20")).otherwise(none),
        F.when(text.rlike(HEX), _spans("text", HEX, "hex")).otherwise(none),
        F.when(text.rlike(CANDIDATE), entropy).otherwise(none))))


def redacted(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret span of ``text`` replaced by ``mask``; overlapping spans are merged."""
    merged = F.expr(f"""concat(aggregate(secret_spans, struct(0 as at, '' as done),
        (a, s) -> struct(greatest(a.at, s.end) as at,
            if(s.end <= a.at, a.done, concat(a.done, substr(text, a.at + 1, greatest(s.start - a.at, 0)),
                                             if(s.start < a.at and a.at > 0, '', '{mask}'))) as done),
        a -> concat(a.done, substr(text, a.at + 1))))""")
    rows = secret_spans(docs.select(F.struct("*").alias("row"), "text"))
    text = F.when(F.size("secret_spans") > 0, merged).otherwise(F.col("text"))
    return rows.select(*(text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def _listed(spans: str) -> Column:
    names = ", ".join(f"'{k}'" for k in KINDS)
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', array({names})[s.kind_rank], s.start, s.end)), ',')")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts of the known forms, their digest and every span."""
    found = secret_spans(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.expr(f"cast(size(filter(secret_spans, s -> s.kind_rank = {KINDS.index(kind)})) as long)")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"),
                        F.sha2(_listed("filter(secret_spans, s -> s.kind_rank < 3)"), 256).alias("base_sha256"),
                        _listed("secret_spans").alias("spans"))
