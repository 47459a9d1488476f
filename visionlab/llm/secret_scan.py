"""Secrets in texts: known shapes, and random strings that a vocabulary splits into many tokens."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F

from .vocabulary import encoding

#: Kinds of spans in the order that breaks ties of their start.
KNOWN_KINDS = ("assign", "access", "hex")
KINDS = (*KNOWN_KINDS, "random")

ASSIGNMENT = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: The shortest accepted value of an assignment. A shorter one still uses up its text.
ASSIGNED_CHARS = 6
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_STRING = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
#: Hex digits of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 digests.
DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
UUID = re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
#: How web pages and lock files write the digest of a file.
CHECKSUM = re.compile(r"sha(1|256|384|512)-[A-Za-z0-9+/_-]+=*")
#: A random string has an unbroken part at least this long; paths, dates, ISBNs and build names do not.
PART_CHARS = 16
#: Random letters and digits give 1.3 to 1.9 characters a token, names and words more than 2.
MOST_CHARS_PER_TOKEN = 2.0


def looks_random(text: str, vocabulary: tiktoken.Encoding, most_chars_per_token: float) -> bool:
    """Whether ``text`` costs unusually many tokens and is no digest, UUID, number or name.

    Its longest part without signs decides. A part of letters only counts if
    capitals follow small letters, since long plain words are rare words too.
    """
    if UUID.fullmatch(text) or CHECKSUM.fullmatch(text) or (len(text) in DIGEST_LENGTHS and re.fullmatch("[0-9a-f]+|[0-9A-F]+", text)):
        return False
    part = max(re.split("[^A-Za-z0-9]+", text), key=len)
    if len(part) < PART_CHARS or part.isdigit() or not re.search("[0-9]|[a-z][A-Z]", part):
        return False
    return len(part) <= most_chars_per_token * len(vocabulary.encode_ordinary(part))


def secret_spans(text: str, vocabulary: tiktoken.Encoding,
                 most_chars_per_token: float = MOST_CHARS_PER_TOKEN) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, end exclusive, by start and then kind.

    Known shapes are found per kind, from left to right without overlap.
    Random strings are added where no known shape lies.
    """
    spans = [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[1]) >= ASSIGNED_CHARS]
    spans += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX_STRING.finditer(text)]
    known = sorted((a, b) for _, a, b in spans)
    starts, ends = [a for a, _ in known], [0, *accumulate((b for _, b in known), max)]
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        # of the known spans that start before this one ends, none may end after its start
        if ends[bisect_left(starts, end)] <= start and looks_random(m[0], vocabulary, most_chars_per_token):
            spans.append(("random", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def spans_column(text, ranks, most_chars_per_token: float = MOST_CHARS_PER_TOKEN):
    """Secrets of each text as an array of ``kind, start, end``; null is an empty text.

    ``ranks`` is a broadcast rank file of the vocabulary.
    """

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = encoding(ranks.value)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in texts:
            found = (secret_spans(t.as_py() or "", vocabulary, most_chars_per_token) for t in batch)
            yield pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found], kind)

    return scan.asNondeterministic()(text)


def mask(text: str, spans: list[dict]) -> str:
    """``text`` with each span replaced by ``[kind]``; of overlapping spans the first names the gap."""
    parts, done = [], 0
    for s in spans:
        if s["start"] >= done:
            parts += [text[done:s["start"]], f"[{s['kind']}]"]
        done = max(done, s["end"])
    return "".join([*parts, text[done:]])


def mask_column(text, spans):
    """Each text with its spans masked; null stays null."""

    @F.arrow_udf("string")
    def cover(rows: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rows:
            yield pa.array([t.as_py() if not t.is_valid or not len(s) else mask(t.as_py(), s.as_py())
                            for t, s in zip(batch.field(0), batch.field(1))], pa.string())

    return cover(F.struct(text.alias("text"), spans.alias("spans")))


def masked_column(text, ranks, most_chars_per_token: float = MOST_CHARS_PER_TOKEN):
    """Each text with its secrets masked, found and replaced in one pass; null stays null."""

    @F.arrow_udf("string")
    def cover(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = encoding(ranks.value)
        for batch in texts:
            yield pa.array([cover_text(t.as_py(), vocabulary) if t.is_valid else None for t in batch], pa.string())

    def cover_text(text: str, vocabulary: tiktoken.Encoding) -> str:
        return mask(text, [dict(zip(("kind", "start", "end"), s)) for s in secret_spans(text, vocabulary, most_chars_per_token)])

    return cover.asNondeterministic()(text)
