"""Finding secrets by fixed patterns, and by what zstandard cannot compress.

Three patterns catch the obvious cases. Beyond them, any long string in a sensitive place, such as
after "Bearer" or as the password of a URL, is a candidate. Its novelty is the number of bytes that
it adds when it is compressed behind its surrounding text, with a dictionary of identifiers as a
primer. A name or a placeholder is made of known parts and adds little. A random key adds about a
byte per character, and as much as its own characters do when shuffled. Such strings are reported.

The scan shuffles nothing. Learning the dictionary shuffles only counts of words.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from random import Random
from statistics import median
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.llm.batches import (
    apply_arrow_udf,
    decode_texts,
    map_batches,
    text_bytes,
    with_struct_fields,
)

# The kinds of secret that a pattern finds, each with the least length of the group `secret`.
PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"(?P<secret>[A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(?P<secret>AKIA[A-Z0-9]+)", 20),
    "hex": (r"(?P<secret>[0-9a-f]{24,})", 24),
}
NOVEL = "novel"
_SPANS = "array<struct<kind string, start int, end int>>"

# What makes the text after it sensitive: a telling word, or the user name in a URL.
_SENSITIVE_KEYWORDS = (
    "auth|bearer|cookie|cred|key|pass|private|pwd|secret|session|signature|token"
)
_SENSITIVE = rf"(?ai:{_SENSITIVE_KEYWORDS})|://[^\s/:@]*:"
# Every kind of secret needs one of these. An automaton rules out the other texts in a single pass.
_PREFILTER_PATTERN = rf"(?i:{_SENSITIVE_KEYWORDS})|://|AKIA|[0-9a-f]{{24}}"
_CANDIDATE = r"[A-Za-z0-9+/_-]+={0,2}"
_NEXT_PART = rf"\.({_CANDIDATE})"
# A sign that leaves its value to the next line, also with a quote, a bracket or a YAML block mark.
_OPEN_ASSIGNMENT = r"""[:=][\x20\t"'`(\[|>+\\-]*+\r?\n\s*+"""
# The body of a key block. One that was cut off reaches to the next block or the end of the text.
_KEY_BLOCK = (
    r"(?s)-----BEGIN [A-Z0-9 ]*KEY(?: BLOCK)?-----(.*?)(?=-----(?:END|BEGIN) |\Z)"
)
# Base64 over several lines, which may be quoted or end in an escape. Only the last can be short.
_BASE64_LINE = r"(?<!\\)[A-Za-z0-9+/]{16,}+={0,2}"
_LINE_BREAK = r"""(?:\s|\\[rn]|["'](?:\s*+[+,])?)++"""
_LAST_LINE = r"""[A-Za-z0-9+/=]++(?=[\x20\t]*+(?:[\r\n"'\\]|\Z))"""
_WRAPPED = (
    rf"{_BASE64_LINE}(?:{_LINE_BREAK}{_BASE64_LINE})*+(?:{_LINE_BREAK}{_LAST_LINE})?"
)
# Names of one case without a digit are words, however rare. Keys are all but never like that.
_PLAIN_NAME = r"[A-Z]?[a-z/_-]*|[A-Z/_-]*"
# Only plain words enter the dictionary, or a key that leaked often enough would hide itself.
_IDENTIFIER = r"(?<![A-Za-z0-9])[A-Za-z][a-z]{4,15}(?![A-Za-z0-9])"

# Words that names and placeholders in code are commonly made of.
_COMMON_WORDS = """
    access account admin api application argument attribute auth authentication authorization
    base bearer buffer cache callback certificate change client config configuration connection
    context create credential current data database default delete description development
    directory dummy encoded encryption endpoint environment error example expiration factory file
    format function generate get handler header here host identifier index input insert instance
    internal key length load local login manager message method name number object option output
    parameter parse password path placeholder private production project property provider public
    read redacted refresh replace request resource response result sample secret server service
    session setting signature source storage store string system temporary test timeout token
    type update user username validate value variable version with your
""".split()

# Whole bytes and table headers make one measurement noisy, so the median of several is taken,
# each behind a different sample of names. These also give a text without context a letter model.
_MEASUREMENTS = 7


class Span(NamedTuple):
    """Where a secret lies, in code points from 0, with an exclusive end."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class NoveltyRules:
    """A candidate starts at most `reach` characters after a sensitive word, on the same line.

    If that line ends in a ':' or '=' within reach, the reach starts anew on the next one. The
    further dot-joined parts of a string are candidates at any distance, as is a key block's body.

    Each must add `min_bytes_per_character`, or `ample_bytes` in all since long keys get a code
    table of their own, and at least `min_share_of_shuffled` of what its shuffled characters add.
    """

    min_length: int = 16
    reach: int = 40
    context: int = 512
    min_bytes_per_character: float = 0.75
    ample_bytes: int = 64
    min_share_of_shuffled: float = 0.93


class Scanner:
    """Scans single texts. It holds a compressor, and so is made inside the task that uses it."""

    def __init__(
        self, identifiers: Sequence[str] = (), rules: NoveltyRules = NoveltyRules()
    ):
        spellings = (
            f"_{word}_{word.capitalize()}_{word.upper()}_" for word in _COMMON_WORDS
        )
        primer = " ".join([*identifiers, *spellings]).encode()
        dictionary = zstandard.ZstdCompressionDict(
            primer, zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compress = zstandard.ZstdCompressor(
            9, dictionary, write_content_size=False
        ).compress
        self._lead_ins = [
            " ".join(
                word[1:4] + "_" + word[:3].capitalize() for word in _COMMON_WORDS[skip:]
            )
            for skip in range(0, 5 * _MEASUREMENTS, 5)
        ]
        self._rules = rules
        self._candidate = re.compile(_CANDIDATE)
        self._next_part = re.compile(_NEXT_PART)
        self._to_next_line = re.compile(rf"[^\n]{{0,{rules.reach}}}{_OPEN_ASSIGNMENT}")
        self._wrapped = re.compile(_WRAPPED)
        self._base64_line = re.compile(_BASE64_LINE)

    def scan(self, text: str, whole_matches: bool = False) -> list[Span]:
        """All secrets by start, then by kind as in `PATTERNS`, with novel ones last."""
        hits = [
            (kind, match)
            for kind, (pattern, min_length) in PATTERNS.items()
            for match in re.finditer(pattern, text)
            if len(match["secret"]) >= min_length
        ]
        spans = [
            Span(kind, *match.span(0 if whole_matches else "secret"))
            for kind, match in hits
        ]
        known = {match.span("secret") for _, match in hits}
        bodies = list(self._key_bodies(text))
        spans += [Span(NOVEL, *place) for place in bodies if place not in known]
        spans += [
            Span(NOVEL, *place)
            for place in self._candidates(text)
            if place not in known
            and not _is_covered(place, bodies)
            and self._is_incompressible(text, *place)
        ]
        return sorted(spans, key=lambda span: span.start)

    def novelty(self, candidate: str, context: str) -> float:
        """The compressed bytes that `candidate` adds to `context`."""
        return median(
            len(self._compress(f"{lead_in}{context}{candidate}".encode()))
            - len(self._compress(f"{lead_in}{context}".encode()))
            for lead_in in self._lead_ins
        )

    def _is_incompressible(self, text: str, start: int, end: int) -> bool:
        rules, candidate = self._rules, text[start:end]
        around = (
            text[end : end + rules.context]
            + text[max(start - rules.context, 0) : start]
        )
        # A key does not become harmless by being repeated.
        context = around.replace(candidate, "")
        added = self.novelty(candidate, context)
        if added < min(
            rules.min_bytes_per_character * len(candidate), rules.ample_bytes
        ):
            return False
        shuffled = "".join(Random(0).sample(candidate, len(candidate)))
        return added >= rules.min_share_of_shuffled * self.novelty(shuffled, context)

    def _could_be_key(self, string: str) -> bool:
        is_long = len(string) >= self._rules.min_length
        return is_long and not re.fullmatch(_PLAIN_NAME, string.rstrip("="))

    def _candidates(self, text: str) -> Iterator[tuple[int, int]]:
        """Long strings in sensitive places. No string is looked at twice."""
        done = 0
        for word in re.finditer(_SENSITIVE, text):
            places = []
            if word.end() > done:
                done = word.end()
                if rest_of_name := self._candidate.match(text, word.end() - 1):
                    places += self._further_parts(text, rest_of_name.end())
                    done = places[-1][1] if places else rest_of_name.end()
            next_line = self._to_next_line.match(text, word.end())
            for start in [word.end(), next_line.end()] if next_line else [word.end()]:
                in_reach = text[start : start + self._rules.reach + 1].partition("\n")[
                    0
                ]
                while first := self._candidate.search(
                    text, done, start + len(in_reach)
                ):
                    string = self._candidate.match(text, first.start())
                    places += [string.span(), *self._further_parts(text, string.end())]
                    done = places[-1][1]
            yield from (
                place for place in places if self._could_be_key(text[slice(*place)])
            )

    def _further_parts(self, text: str, end: int) -> Iterator[tuple[int, int]]:
        """The strings that dots join to the one which ends at `end`."""
        while part := self._next_part.match(text, end):
            yield part.span(1)
            end = part.end()

    def _key_bodies(self, text: str) -> Iterator[tuple[int, int]]:
        """The bodies of key blocks that are novel as a whole or in any line, each in one piece.

        A key's fixed framing and its short last line would not be novel on their own.
        """
        for block in re.finditer(_KEY_BLOCK, text):
            for body in self._wrapped.finditer(text, *block.span(1)):
                lines = self._base64_line.finditer(text, *body.span())
                places = [line.span() for line in lines if self._could_be_key(line[0])]
                verdicts = (
                    self._is_incompressible(text, *at) for at in [*places, body.span()]
                )
                if places and any(verdicts):
                    yield body.span()


def _is_covered(place: tuple[int, int], places: Sequence[tuple[int, int]]) -> bool:
    """Whether one of `places`, which are in order and apart, covers `place`.

    Its first character is not counted, as that may be the letter of an escaped line break.
    """
    before = bisect_right(places, place[0] + 1, key=lambda other: other[0])
    return before > 0 and place[1] <= places[before - 1][1]


def learn_identifiers(docs: DataFrame, size: int = 4096) -> list[str]:
    """The `size` words that the most documents share, counted over all of them, commonest last."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            counts = Counter()
            for text in decode_texts(batch["text"]):
                counts.update(set(re.findall(_IDENTIFIER, text)))
            yield list(counts), list(counts.values())

    tallies = map_batches(
        docs.select(text_bytes().alias("text")), tally, "word string, count long"
    )
    counts = tallies.groupBy("word").agg(F.sum("count").alias("count"))
    commonest = (
        counts.filter("count > 1")
        .orderBy(F.desc("count"), "word")
        .limit(size)
        .collect()
    )
    return [word for word, _ in reversed(commonest)]


def find_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = (),
    rules: NoveltyRules = NoveltyRules(),
    whole_matches: bool = False,
) -> DataFrame:
    """Add `secrets`: the (`kind`, `start`, `end`) of each secret in the whole `text`, in order.

    The span of an assignment is its value; with `whole_matches` it starts at the name. Spans of
    different kinds may overlap. A null or empty text has none. Every row stays, repeated ones too,
    and a column of the same name is replaced.
    """
    scan = partial(_scan_batch, identifiers, rules, whole_matches=whole_matches)
    return docs.withColumn(
        "secrets", apply_arrow_udf(docs.sparkSession, scan, _SPANS, text_bytes())
    )


def redact_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = (),
    rules: NoveltyRules = NoveltyRules(),
    placeholder: str = "<SECRET>",
) -> DataFrame:
    """Like `find_secrets`, and add `redacted`: the text with each stretch of secrets replaced."""

    def without(text: pa.BinaryScalar, spans: list[Span]) -> str:
        text = text.as_py().decode(errors="replace")
        parts = []
        done = 0
        for span in spans:
            if span.start >= done:
                parts += [text[done : span.start], placeholder]
            done = max(done, span.end)
        return "".join([*parts, text[done:]])

    def redact(texts: pa.Array) -> list[tuple]:
        """Clean texts are not sent back."""
        found = zip(texts, _scan_batch(identifiers, rules, texts), strict=True)
        return [
            (spans, without(text, spans) if spans else None) for text, spans in found
        ]

    columns = f"secrets {_SPANS}, redacted string"
    scanned = with_struct_fields(
        docs, apply_arrow_udf(docs.sparkSession, redact, columns, text_bytes())
    )
    return scanned.withColumn("redacted", F.coalesce("redacted", "text"))


def _scan_batch(
    identifiers: Sequence[str],
    rules: NoveltyRules,
    texts: pa.Array,
    whole_matches: bool = False,
) -> list[list]:
    suspects = pc.if_else(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN), texts, b""
    )
    scanner = Scanner(identifiers, rules)
    return [scanner.scan(text, whole_matches) for text in decode_texts(suspects)]
