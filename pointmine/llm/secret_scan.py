"""Find credentials in texts.

Three patterns find secrets of known form.  Others are found by novelty: a long
run of letters and digits near a word such as `key` or `auth` is compressed
behind its surroundings with a dictionary of common identifiers.  Names, words
and repeated values cost few extra bytes there; random strings cost nearly their
full information, and are reported.  Credentials of several parts, such as keys
over many lines or tokens with dots, are announced once for all their parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmine.llm.corpus import replace_text

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]+")
#: Candidates for novelty: long runs after a word that announces a credential; the letter of an escaped line break is not part of them.
CANDIDATE = re.compile(rb"(?!(?<=\\)[nr])(?=[^A-Za-z]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
#: What stands between the parts of one credential: a dot or a line break, which may be escaped.
JOINT = re.compile(rb"\.|\r?\n[\x20\t]*|(?:\\r)?\\n")
#: The last line of a key, if it is too short for a candidate.
REST = re.compile(rb"(?:%b)([A-Za-z0-9+/=]{1,15})(?=(?:%b)-----END)" % (JOINT.pattern, JOINT.pattern))
#: Parts of names in mixed case, and the share of letters in them from which a run without digits is a name.
#: Long words are as novel as random letters, so novelty alone cannot tell them apart.
NAME_PARTS = re.compile(rb"[A-Z]?[a-z]{3,}|(?<![A-Za-z])[A-Z]+(?![a-z])")
NAMED = 0.7
SENSITIVE = re.compile(rb"key|secret|token|passw|pwd|auth|bearer|credential|private|login|signature", re.IGNORECASE)
#: Bytes before a candidate in which such a word counts, and bytes on each side that it is compressed with.
NEAR = 40
AROUND = 1000
#: Extra compressed bytes per byte of a candidate from which it is random; hexadecimal digits hold half a byte each.
NOVELTY = 0.5
#: Names and values that are common in code and configuration.
IDENTIFIERS = (
    "access_key account address admin api_key application attribute auth_token authorization base64 bearer boolean "
    "certificate class client_id client_secret config connection const content-type cookie credential database default "
    "description development email encoding endpoint environment example false filename function host identifier import "
    "integer interface language length localhost login message namespace none null object option organization package "
    "parameter password permission placeholder port private_key production property public_key redirect_uri reference "
    "refresh_token repository request response return secret_key security server service session_id settings signature "
    "staging storage string subscription template timeout timestamp true undefined username utf-8 value variable version "
    "0123456789 1234567890 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ xxxxxxxxxxxxxxxxxxxxxxxx 00000000000000000000"
)

_HEX_MARKS = bytes(0x78 if chr(b) in "0123456789abcdef" else 0x20 for b in range(256))
_RUN_MARKS = bytes(0x78 if chr(b) in "0123456789+/_=-" or chr(b).isalpha() and b < 128 else 0x20 for b in range(256))


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=content, write_content_size=False, write_checksum=False)


def novelty(text: bytes, start: int, end: int, dictionary: bytes = IDENTIFIERS.encode()) -> float:
    """Compressed bytes that text[start:end] adds to its surroundings, per byte."""
    before, after = text[max(0, start - AROUND) : start], text[end : end + AROUND]
    compress = _compressor(dictionary).compress
    return (len(compress(after + before + text[start:end])) - len(compress(after + before))) / (end - start)


def _is_name(run: bytes) -> bool:
    """Whether a run has no digit and consists of words."""
    letters = run.translate(None, b"+/_=-")
    if not letters.isalpha():
        return False
    return letters.islower() or letters.isupper() or sum(map(len, NAME_PARTS.findall(run))) >= NAMED * len(letters)


def scan(text: bytes) -> list[tuple[int, int, int, int]]:
    """Secrets as (start, kind number, end, start of the value) in bytes, in order."""
    found = []
    lower = text.lower()
    if any(word in lower for word in (b"passw", b"secret", b"token", b"api")):
        found += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if b"AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    if b"x" * 32 in text.translate(_HEX_MARKS):
        found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text) if m.end() - m.start() >= 32]
    if SENSITIVE.search(lower) and b"x" * 16 in text.translate(_RUN_MARKS):
        known, passed = sorted(found), 0
        reach = len(text)  # end of the last announced part
        open_spans: list[tuple[int, int]] = []  # (kind number, end) of known spans that a later candidate may touch
        for m in CANDIDATE.finditer(text):
            start, end = m.span()
            while passed < len(known) and known[passed][0] < end:
                open_spans.append(known[passed][1:3])
                passed += 1
            within = open_spans = [span for span in open_spans if start < span[1]]
            announced = SENSITIVE.search(text, max(0, start - NEAR), start) or JOINT.fullmatch(text, reach, start) or any(KINDS[kind] != "hex" for kind, _ in within)
            if not announced or not within and _is_name(m[0]):
                continue
            reach = max([end, *(b for _, b in within)])
            if not within and novelty(text, start, end) >= NOVELTY:
                found.append((start, 3, end, start))
            if rest := REST.match(text, reach):
                found.append((rest.start(1), 3, rest.end(1), rest.start(1)))
    return sorted(found)


def code_points(text: bytes, offsets: set[int]) -> dict[int, int]:
    """The number of code points before each of some byte offsets, in one pass."""
    out, done, count = {}, 0, 0
    for offset in sorted(offsets):
        count += len(text[done:offset].decode())
        out[offset], done = count, offset
    return out


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row (doc_id, secrets) per row of `docs` (doc_id, text).

    secrets lists kind, first and end (code points, end exclusive) of each
    secret by position, then kind.  Null and empty texts have none.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("first", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column("text").cast(pa.binary()):
                text = value.as_py() or b""
                spans = scan(text)
                place = code_points(text, {x for a, _, b, _ in spans for x in (a, b)})
                rows.append([{"kind": KINDS[k], "first": place[a], "end": place[b]} for a, k, b, _ in spans])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "secrets"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, secrets array<struct<kind:string,first:bigint,end:bigint>>")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and positions of secrets per row of `docs` (doc_id, text).

    doc_id, n_assign, n_access, n_hex, base_sha256 (digest of the spans of these
    three kinds, as kind:start:end joined by commas) and spans (all kinds,
    joined likewise).  Null and empty texts have none.
    """

    def joined(secrets):
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["first"], s["end"])), ",")

    def of(*kinds: str):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(k)).cast("bigint").alias(f"n_{k}") for k in KINDS[:3]]
    return find_secrets(docs).select("doc_id", *counts, F.sha2(joined(of(*KINDS[:3])), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def hide(text: str, mark: str = "[secret]") -> str:
    """The text with a mark in place of every secret value; names before a value stay."""
    data, out, done = text.encode(), [], 0
    for start, end in sorted((value, end) for _, _, end, value in scan(data)):
        if end > done:
            out += [data[done:start], mark.encode()] if start >= done else []
            done = end
    return b"".join([*out, data[done:]]).decode() if done else text


def hide_secrets(docs: DataFrame) -> DataFrame:
    """All documents with all their columns; secrets in `text` are replaced by a mark."""
    return replace_text(docs, lambda texts: [hide(t) for t in texts])
