"""Secret scan: credential patterns, and strings near sensitive words that a primed compressor can't shorten.

A random key adds about as many compressed bytes as it holds bits of entropy,
even after a compressor has seen the text around it and a dictionary of common
identifiers. A path, an identifier or a repeated word costs little. So every
long token near a sensitive word is appended to its surroundings, and its
marginal compressed size decides whether it is reported.
"""

from __future__ import annotations

import re

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.shared import map_columns, table

#: Credential assignments, access key ids and long hexadecimal strings, in order of precedence at one start.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "novel")

#: Words that make a nearby string sensitive.
SENSITIVE = re.compile(r"password|passwd|passphrase|secret|token|api.?key|private.?key|access.?key|credential|bearer|"
                       r"authorization|signature|client.?id|AKIA", re.IGNORECASE | re.ASCII)
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
DIGIT = re.compile(r"[0-9]")
CASE_CHANGE = re.compile(r"[a-z](?=[A-Z])|[A-Z](?=[a-z])")

#: Identifiers that code and configuration files are full of; the compressor starts with them.
IDENTIFIERS = (
    "import from return function class public private static const let var def self this null None true false "
    "string int float bool void new try except catch finally raise throw if else elif for while break continue "
    "https://www.example.com http://localhost:8080/api/v1/users index.html application/json content-type text/html "
    "utf-8 charset user_id client_id request_id session_id created_at updated_at timestamp config settings "
    "environment production development staging database username hostname port path file directory version "
    "password secret token api_key access_key private_key authorization bearer credential signature "
    "0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 2020-01-01T00:00:00Z "
    "00000000-0000-0000-0000-000000000000 0000000000000000 1111111111111111 xxxxxxxxxxxxxxxx deadbeef")
SPACE = re.compile(r"\s*")
#: The short last line of a key block.
REST = re.compile(r"\s{1,20}[A-Za-z0-9+/=]{1,63}(?=\s{1,20}-----END)")
AROUND = 200
NEAR = 60


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """Matches of the credential patterns as (start, end, kind), in order."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def is_word_like(token: str) -> bool:
    """Whether ``token`` has no digit and its letters come as in words and identifiers.

    Long words are new to the compressor too. Random letters change case
    again and again, or have fewer vowels than a word.
    """
    if DIGIT.search(token):
        return False
    vowels = sum(map(token.count, "aeiouAEIOU"))
    return 3 * len(CASE_CHANGE.findall(token)) < len(token) and 4 * vowels >= sum(map(str.isalpha, token))


class Novelty:
    """Marginal compressed bytes of a string, given what surrounds it and the identifier dictionary."""

    def __init__(self) -> None:
        primer = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._compressor = zstandard.ZstdCompressor(level=19, dict_data=primer, write_content_size=False)

    def __call__(self, before: str, candidate: str, after: str) -> float:
        """Marginal bytes for each byte of the candidate."""
        around = f"{after}\n{before}".encode()
        size = lambda data: len(self._compressor.compress(data))
        return (size(around + candidate.encode()) - size(around)) / len(candidate.encode())


def _scanner(least_novelty: float):
    novelty = Novelty()

    def scores(text: str, spans: list[tuple[int, int, str]]) -> list[tuple[int, int, str, float]]:
        fresh = lambda a, b: novelty(text[max(0, a - AROUND):a], text[a:b], text[b:b + AROUND])
        out = [(a, b, kind, fresh(a, b)) for a, b, kind in spans]
        words = [m.span() for m in SENSITIVE.finditer(text)]
        last, reach, covered, k, i = 0, -1, 0, 0, 0
        for m in CANDIDATE.finditer(text) if words else ():
            start, end = m.span()
            while k < len(words) and words[k][0] <= end + NEAR:
                reach = max(reach, words[k][1] + NEAR)
                k += 1
            if start < last or start > reach:
                continue
            rest = REST.match(text, end)
            last = rest.end() if rest else end
            while i < len(spans) and spans[i][0] < last:
                covered = max(covered, spans[i][1])
                i += 1
            secret = covered > start
            if not secret and not is_word_like(m[0]) and (share := fresh(start, last)) >= least_novelty:
                out.append((start, last, "novel", share))
                secret = True
            # A secret may go on in the next lines, and a block of lines may begin with one that is no secret.
            reach = max(reach, last + NEAR if secret else SPACE.match(text, last).end())
        return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))

    def scan(ids: list, texts: list) -> list:
        found = []
        for text in texts:
            text = text or ""
            spans = plain_spans(text)
            found.append([dict(zip(("start", "end", "kind", "novelty"), s)) for s in scores(text, spans)])
        return [ids, found]

    return scan


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 least_novelty: float = 0.6) -> DataFrame:
    """Secrets in every text: ``<id_col>, secrets``, an array of (start, end, kind, novelty) in order.

    Places are code points, ends exclusive. Kinds ``assign``, ``access`` and
    ``hex`` are pattern matches, reported whatever their novelty; ``novel``
    are strings near a sensitive word or another secret near one, outside those
    matches, whose marginal compressed size is at least ``least_novelty`` of
    their length; so all lines of a key block are measured. Its short last line
    is part of the line before. Strings of fewer than 16 characters are not
    measured, as a short word costs as much as a short key, nor are strings
    without a digit that read like words (see ``is_word_like``). A NULL text
    is like an empty one; repeated rows give repeated rows.
    """
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType),
        T.StructField("secrets", T.ArrayType(T.StructType([
            T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
            T.StructField("kind", T.StringType()), T.StructField("novelty", T.DoubleType())])))])
    return map_columns(docs.select(id_col, text_col), lambda: _scanner(least_novelty), schema)


def secret_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: matches of each pattern, a digest of their places, and all places found."""
    found = scan_secrets(table(spark, source_dir, "documents"))
    places = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    of = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("bigint")
    return found.select(
        "doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(places(F.filter("secrets", lambda s: s.kind != "novel")), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"))
