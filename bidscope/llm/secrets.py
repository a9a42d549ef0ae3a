"""Finding credentials in text, also under layers of encoding.

A text is searched as it stands and again with its URL and Unicode escapes
decoded, however often they were escaped.  No pattern holds a percent sign or a
backslash, so a credential that shows between two decodings still shows after
the last one.  Tokens that are base64, compressed or not, on one line or many,
hold texts of their own, which are searched the same way.  Each distinct token
is unpacked once, so texts that hold themselves end, and what is found under it
counts at every place where it stands.  Whatever is found is mapped back to the
characters of the original text that encode it.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import re
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm import textbytes as tb
from bidscope.llm.native import documents

Span = tuple[int, int]
Place = tuple[int, int, int]  # start, kind, end

KINDS = ("assign", "access", "hex")
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_CHARS = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

ESCAPE = re.compile(r"(?:%|\\x)([0-9A-Fa-f]{2})|\\u([0-9A-Fa-f]{4})")
ESCAPE_CHARS = frozenset("%\\xu0123456789abcdefABCDEF")
REACH = 5  # an escape's characters on one side of any one of them, at most
PACKED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
NEXT_LINE = re.compile(r"(?:\r?\n|(?:\\r)?\\n)[ \t]*([A-Za-z0-9+/_-]+={0,2})")
UP_TO_BREAK = re.compile(r"""(?s:.*)[^A-Za-z0-9+/_.=\-"'\s:%\\]""")  # the last character that no pattern holds
PIECE = 1 << 20  # bytes of a compressed layer that are read at once


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Credentials in the text as it stands: ``(start, kind, end)``."""
    found = []
    low = text.lower()
    if any(word in low for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_CHARS]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return found


def _unescaped(text: str) -> tuple[str, Callable[[int, int], Span]] | None:
    """The text with escapes decoded until none is left, and where each span of it comes from.

    A decoded character may complete another escape with its neighbours.
    Escapes never overlap, so their order does not matter, and one pass that
    looks a few characters back does.  Characters beyond ASCII, which no pattern
    holds, become a replacement character for each escape.
    """
    pieces: list[tuple[int, int, str | None]] = []  # start and end in the text, and the character if it is decoded
    at = 0
    while match := ESCAPE.search(text, at):
        if match.start() > at:
            pieces.append((at, match.start(), None))
        start, at = match.span()
        while True:
            code = int(match[1] or match[2], 16)
            new = chr(code) if code < 0x80 else "\ufffd"
            if new not in ESCAPE_CHARS:
                break
            before = "".join(c or text[max(a, b - REACH):b] for a, b, c in pieces[-REACH:])[-REACH:]
            around = before + new + text[at:at + REACH]
            match = next((m for m in ESCAPE.finditer(around) if m.start() <= len(before) < m.end()), None)
            if not match:
                break
            at += match.end() - len(before) - 1
            back = len(before) - match.start()
            while back:
                start, end, char = pieces.pop()
                if char is None and end - start > back:
                    pieces.append((start, end - back, None))
                    start = end - back
                back -= 1 if char else min(back, end - start)
        pieces.append((start, at, new))
    if not pieces:
        return None
    pieces.append((at, len(text), None))
    starts = [0, *accumulate(1 if char else end - start for start, end, char in pieces)]

    def origin(start: int, end: int) -> Span:
        first, last = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
        old, _, char = pieces[first]
        begin = old if char else old + start - starts[first]
        old, stop, char = pieces[last]
        return begin, stop if char else old + end - starts[last]

    return "".join(char or text[start:end] for start, end, char in pieces), origin


def _packed(text: str) -> Iterator[tuple[int, str, int]]:
    """Tokens that may be base64: ``(start, token, end)``.

    A token that ends its line is also joined with the lines after it, as long
    as they have one length.  A shorter line may be the last of the token or
    what follows it, so the token is given with it and without.
    """
    width, next_end = 0, None
    for match in PACKED.finditer(text):
        yield match.start(), match[0], match.end()
        inside = match.end() == next_end  # among lines of one length, joined already
        width = width if inside else len(match[0])
        line = NEXT_LINE.match(text, match.end())
        next_end = line.end() if line and len(line[1]) == width else None
        if inside:
            continue
        lines, end, length = [match[0]], match.end(), None
        while not lines[-1].endswith("=") and (line := NEXT_LINE.match(text, end)):
            if length and len(line[1]) != length:
                if len(lines) > 1:
                    yield match.start(), "".join(lines), end
                if len(line[1]) < length:
                    yield match.start(), "".join([*lines, line[1]]), line.end()
                break
            lines.append(line[1])
            end, length = line.end(), len(line[1])
        else:
            if len(lines) > 1:
                yield match.start(), "".join(lines), end


def _inflated(data: bytes) -> Iterator[bytes]:
    unzip = zlib.decompressobj(47)
    while data and not unzip.eof:
        yield unzip.decompress(data, PIECE)
        data = unzip.unconsumed_tail
    yield unzip.flush()


def _decoded(parts: Iterable[bytes]) -> Iterator[str]:
    """Bytes as text, cut only after characters that no pattern holds, so no match is cut.

    So a piece is as long as the longest run without such a character, if that is longer than the parts.
    """
    decoder, held = codecs.getincrementaldecoder("utf-8")(), []
    for part in parts:
        new = decoder.decode(part)
        if cut := UP_TO_BREAK.match(new):
            yield "".join([*held, cut[0]])
            held, new = [], new[cut.end():]
        held.append(new)
    yield "".join([*held, decoder.decode(b"", True)])


def _search(text: str) -> tuple[set[Place], set[tuple[int, str, int]]]:
    """Credentials and packed tokens of a text and of what its escapes decode to, as places in the text."""
    found, tokens = set(plain_spans(text)), set(_packed(text))
    if decoded := _unescaped(text):
        inner, origin = decoded
        for items, out in ((plain_spans(inner), found), (_packed(inner), tokens)):
            for start, what, end in items:
                first, last = origin(start, end)
                out.add((first, what, last))
    return found, tokens


def _unpack(token: str) -> tuple[set[int], set[str]]:
    """Kinds of credentials in the text that a base64 token holds, compressed or not, and the tokens in that text."""
    token = token.rstrip("=").translate({45: 43, 95: 47})
    try:
        data = base64.b64decode(token + "=" * (-len(token) % 4))
    except binascii.Error:
        return set(), set()
    packed = data[:2] == b"\x1f\x8b" or data[:1] == b"\x78"
    for parts in ([_inflated(data)] if packed else []) + [[data]]:  # a plain text can start like a compressed one
        kinds, inner = set(), set()
        try:
            for piece in _decoded(parts):
                found, tokens = _search(piece)
                kinds |= {kind for _, kind, _ in found}
                inner |= {inside for _, inside, _ in tokens}
        except (zlib.error, UnicodeDecodeError):
            continue
        return kinds, inner
    return set(), set()


def _kinds_under(tokens: set[str]) -> dict[str, set[int]]:
    """Kinds of credentials under each token, however deep; each distinct token is unpacked once."""
    kinds: dict[str, set[int]] = {}
    holders = defaultdict(set)
    work = list(tokens)
    while work:
        token = work.pop()
        if token not in kinds:
            kinds[token], inner = _unpack(token)
            for inside in inner:
                holders[inside].add(token)
            work += inner
    known = [(token, kind) for token, held in kinds.items() for kind in held]
    while known:
        token, kind = known.pop()
        for holder in holders[token]:
            if kind not in kinds[holder]:
                kinds[holder].add(kind)
                known.append((holder, kind))
    return kinds


def all_spans(text: str) -> list[Place]:
    """Credentials in the text and under its encodings, as places in the text."""
    found, tokens = _search(text)
    kinds = _kinds_under({token for _, token, _ in tokens})
    return sorted(found | {(start, kind, end) for start, token, end in tokens for kind in kinds[token]})


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tb.slices(batches, "text"):
        rows = []
        for text in batch.column("text").to_pylist():
            plain = sorted(plain_spans(text or ""))
            counts = [sum(kind == k for _, kind, _ in plain) for k in range(len(KINDS))]
            rows.append([*counts, _listed(plain), _listed(all_spans(text or ""))])
        new = dict(zip(NEW, zip(*rows)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(new[c], batch.schema.field(i).type) if c in new else batch.column(i)
             for i, c in enumerate(batch.schema.names)], batch.schema.names)


NEW = ["n_assign", "n_access", "n_hex", "plain_spans", "spans"]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add the credentials found in ``text``; a null text has none.

    New columns, which replace others of their names: ``n_assign``,
    ``n_access`` and ``n_hex`` count those that stand in plain sight,
    ``plain_spans`` lists them as ``kind:start:end`` in code points, and
    ``spans`` lists them together with the encoded ones.  Each row stands alone.
    """
    zero, none = F.lit(0).cast("long"), F.lit("")
    rows = docs.drop(*NEW).select("*", *[(zero if c.startswith("n_") else none).alias(c) for c in NEW])
    return rows.mapInArrow(_scan, rows.schema)


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document, plain and encoded."""
    found = find_secrets(documents(spark, tables_dir).select("doc_id", "text"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("plain_spans", 256).alias("base_sha256"), "spans")
