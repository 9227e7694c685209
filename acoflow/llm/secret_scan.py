"""Finds credentials in texts, by their shape and by how badly they compress.

Three shapes are always reported: an assignment to a password-like name, an
access key id, and a long hexadecimal string. Credentials of no known shape are
found by novelty: each long string close behind a sensitive word is compressed with
a zstandard dictionary of the text around it and of common identifiers. Names,
paths and prose reuse pieces of that dictionary and shrink; random strings don't.
Other copies of the string are no part of the dictionary.

A null text counts as empty and has no spans. Spans count code points and
exclude their end. Overlapping spans of different kinds are all reported.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acoflow.llm.storage import read_table, text_udf

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# Words after which a credential may stand, within REACH characters on the same line.
SENSITIVE = re.compile(r"auth|bearer|credential|private|passphrase|pwd|secret|token|signature|[_ -]key",
                       re.ASCII | re.IGNORECASE)
REACH = 40
SHORTEST = 16  # characters of a string worth measuring
PART = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
CANDIDATE = re.compile(rf"{PART.pattern}(?:\.[A-Za-z0-9+/_=-]+)*")  # a signed token joins its parts by dots
AROUND = 2000  # characters on each side that prime the dictionary
NOVELTY = 0.8  # marginal bytes per character from which a string counts as random
LONG = 64  # characters from which the compressor also codes single characters by frequency
ENTROPY = 0.9  # the same for long strings, as a share of what random ones of equal alphabet take

IDENTIFIERS = (
    "account address application array authorization background boolean button callback certificate class client "
    "collection column component config connection constructor container content context controller count current "
    "database default definition description destination device directory document element encoding endpoint error "
    "event exception export extends factory false field filename filter format function generate handler header "
    "height identifier implements import index information initialize input instance integer interface internal "
    "length library listener location manager message method module name namespace number object operation option "
    "output package parameter parent password path pattern permission position prefix previous private process "
    "project property protected provider public query reference register repository request resource response result "
    "return schema secret section select sequence server service session setting source standard start static status "
    "string structure template timestamp title token transaction transport true type undefined update username "
    "utility validate value variable version window 0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ"
).encode()


def marginal_bytes(candidate: str, around: str, identifiers: bytes = IDENTIFIERS) -> int:
    """Bytes that `candidate` adds to text already holding `around` and `identifiers`."""
    primed = zstandard.ZstdCompressionDict(identifiers + b" " + around.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    press = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False, write_dict_id=False)
    return len(press.compress(candidate.encode())) - len(press.compress(b""))


def surroundings(text: str, start: int, end: int) -> str:
    """The text on both sides of a string, without other copies of it."""
    string, reach = text[start:end], AROUND + end - start
    before = text[max(0, start - reach):start].replace(string, " ")[-AROUND:]
    return before + text[end:end + reach].replace(string, " ")[:AROUND]


def random_bytes(string: str) -> int:
    """Compressed size of a random string with the length and the alphabet of `string`."""
    drawn = "".join(random.Random(0).choices(sorted(set(string)), k=len(string)))
    return marginal_bytes(drawn, "", b"")


def is_novel(text: str, start: int, end: int) -> bool:
    string = text[start:end]
    if sum(bool(re.search(x, string)) for x in ("[a-z]", "[A-Z]", "[0-9]")) < 2:
        return False
    size = marginal_bytes(string, surroundings(text, start, end))
    return size >= NOVELTY * len(string) or len(string) >= LONG and size >= ENTROPY * random_bytes(string)


def novel_strings(text: str) -> Iterator[tuple[int, int]]:
    """Strings near a sensitive word of which a part mixes kinds of characters and hardly compresses."""
    done = 0
    for word in SENSITIVE.finditer(text):
        end = word.end() + REACH + SHORTEST
        line = text.find("\n", word.end(), end)
        done = max(done, word.end())
        while near := CANDIDATE.search(text, done, end if line < 0 else line):
            found = CANDIDATE.match(text, near.start())
            done = found.end()
            if any(is_novel(text, *part.span()) for part in PART.finditer(text, *found.span())):
                yield found.span()


def find_spans(text: str | None) -> list[tuple[int, int, int]]:
    """(start, index of the kind, end) of every finding, in order."""
    text = text or ""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans + [(start, 3, end) for start, end in novel_strings(text)])


def listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


FOUND = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_novel long"


def scan(texts: pd.Series) -> pd.DataFrame:
    """A row of FOUND for each text."""
    rows = []
    for spans in map(find_spans, texts):
        counts = [sum(kind == k for _, kind, _ in spans) for k in range(4)]
        base = listed([x for x in spans if x[1] < 3])
        rows.append((*counts[:3], hashlib.sha256(base.encode()).hexdigest(), listed(spans), counts[3]))
    return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_novel"])


def without_secrets(texts: pd.Series) -> pd.Series:
    """The texts with every finding replaced by [secret]; overlapping findings become one."""
    def clean(text):
        parts, done = [], 0
        for start, _, end in find_spans(text):
            if start >= done:
                parts += [text[done:start], "[secret]"]
            done = max(done, end)
        return "".join(parts) + text[done:] if parts else text
    return texts.map(clean, na_action="ignore")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """`docs` with the secrets in `text` replaced; null texts stay null."""
    return docs.withColumn("text", text_udf("string")(without_secrets)("text"))


def scan_documents(spark: SparkSession, location: str) -> DataFrame:
    """One row per document: findings by kind, a digest of the shaped ones, and all spans."""
    docs = read_table(spark, location, "documents")
    return docs.select("doc_id", text_udf(FOUND)(scan)("text").alias("found")).select("doc_id", "found.*")
