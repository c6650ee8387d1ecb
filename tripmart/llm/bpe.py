"""Byte-level BPE: long texts are split by pre-tokens in overlapping chunks, so that many tasks can share one.

A pre-token never depends on what stands before it. So where the pre-tokens
of two overlapping chunks begin one at the same place, they agree from there
on, and the text can be cut there. A cut after a white-space character is not
used, because the pattern looks ahead past white space. The pieces are encoded
apart, and their ids joined. Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.shared import map_columns, table

#: The vocabularies' split pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file: base64 of a token's bytes and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_starts(text: str, after: int, before: int) -> list[int]:
    """Starts of pre-tokens from ``after`` to ``before`` that follow no white space."""
    return [p for m in regex.finditer(PATTERN, text) if after <= (p := m.start()) <= before and p
            and not text[p - 1].isspace()]


def _encoder(ranks, decoded: bool):
    encoding = _encoding(ranks.value)

    def encode(*columns: list) -> list:
        ids = [encoding.encode_to_numpy(t or "", disallowed_special=()).astype("<u4") for t in columns[-1]]
        out = [*columns[:-1], [x.tobytes() for x in ids]]
        return [*out, [encoding.decode_bytes(x.tolist()) for x in ids]] if decoded else out

    return encode


def _decoder(ranks):
    encoding = _encoding(ranks.value)

    def decode(*columns: list) -> list:
        return [*columns[:-1], [None if x is None else encoding.decode_bytes(np.frombuffer(x, "<u4").tolist())
                                for x in columns[-1]]]

    return decode


def _with(df: DataFrame, *names: str) -> T.StructType:
    return T.StructType([*df.schema.fields[:-1], *[T.StructField(n, T.BinaryType()) for n in names]])


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk: int = 65536, overlap: int = 1024, decoded: bool = False) -> DataFrame:
    """``<id_col>, ids``: the token ids of every text as little-endian unsigned 32-bit integers.

    ``decoded`` adds ``bytes``, what the ids decode to. The worker that encodes
    a piece also decodes it, so each task holds the vocabulary once.

    Texts of up to ``chunk`` code points are encoded as they are. Longer ones
    are read in chunks that overlap by ``overlap``, cut where the chunks'
    pre-tokens meet, and dealt out in pieces. Where they don't meet within the
    overlap (one pre-token fills it), the text isn't cut there. A NULL text is
    like an empty one (no ids); repeated rows give repeated rows.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    made = ("ids", "bytes") if decoded else ("ids",)
    n = F.char_length("text")
    short = rows.where(n <= chunk)
    short = map_columns(short, lambda: _encoder(ranks, decoded), _with(short, *made))

    # Equal rows of long texts have equal ids, so one row number isn't needed: they are encoded once and counted.
    long = rows.where(n > chunk).groupBy("id", "text").agg(F.count(F.lit(1)).alias("copies"))
    long = long.withColumn("key", F.struct("id", F.xxhash64("text"), F.md5("text"))).withColumn("n", n)
    chunks = long.select("key", "copies", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(chunk))).alias("at"),
                         "text").select("key", "copies", "at", F.substring(
                             "text", F.col("at") + 1, F.lit(chunk + overlap)).alias("text"))
    # All rows with a chunk's start in one place would be one task for one text: deal out the chunks.
    chunks = chunks.repartition("key", "at")
    joints = map_columns(chunks, lambda: _joints(chunk, overlap), T.StructType([
        *chunks.schema.fields, T.StructField("head", T.ArrayType(T.IntegerType())),
        T.StructField("tail", T.ArrayType(T.IntegerType()))]))
    order = Window.partitionBy("key").orderBy("at")
    cut = F.array_min(F.array_intersect("tail", F.lead("head").over(order)))
    pieces = (joints.withColumn("cut", cut).withColumn("from", F.coalesce(F.lag("cut").over(order), F.lit(0)))
              .withColumn("open", F.lag(F.col("cut").isNull(), 1, False).over(order)))
    # A chunk without a meeting place runs on into the next one: such chunks are one piece.
    end = F.coalesce(F.col("cut") + chunk, F.lit(chunk))
    own = F.substring("text", F.col("from") + 1, end - F.col("from"))
    pieces = (pieces.withColumn("piece", F.sum(F.when(F.col("open"), 0).otherwise(1)).over(order))
              .groupBy("key", "copies", "piece")
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", own.alias("own")))),
                                            lambda x: x.own), "").alias("text")))
    coded = map_columns(pieces, lambda: _encoder(ranks, decoded), _with(pieces, *made))
    whole = coded.groupBy("key", "copies").agg(F.array_sort(F.collect_list(F.struct("piece", *made))).alias("all"))
    joined = [F.aggregate(F.transform("all", lambda x: x[c]), F.lit(b""), lambda a, b: F.concat(a, b)).alias(c) for c in made]
    whole = whole.select(F.col("key.id").alias("id"), *joined,
                         F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy")).drop("copy")
    return short.unionByName(whole).withColumnRenamed("id", id_col)


def _joints(chunk: int, overlap: int):
    def find(keys: list, copies: list, ats: list, texts: list) -> list:
        heads = [safe_starts(t[:2 * overlap], 1, overlap) if at else [] for at, t in zip(ats, texts)]
        tails = [[p - chunk for p in safe_starts(t, chunk + 1, chunk + overlap - 1)] if len(t) > chunk else []
                 for t in texts]
        return [keys, copies, ats, texts, heads, tails]

    return find


def decode_ids(coded: DataFrame, ranks_path: str, ids_col: str = "ids") -> DataFrame:
    """Add ``bytes``: the joined bytes of the tokens in ``ids_col`` (NULL for NULL), which takes its place."""
    ranks = coded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    rows = coded.select(*[c for c in coded.columns if c != ids_col], ids_col)
    return map_columns(rows, lambda: _decoder(ranks), _with(rows, "bytes"))


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text of ``docs`` and decode the ids: token count, and digests of the ids and of the bytes."""
    coded = encode_texts(docs, ranks_path, decoded=True)
    n_tokens: Column = (F.octet_length("ids") / 4).cast("bigint")
    return coded.select("doc_id", n_tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("bytes", 256).alias("decoded_sha256"))


def token_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and round-trip digests of every document, by the vocabulary in the folder TOKENIZER_DIR."""
    return token_digests(table(spark, source_dir, "documents"), default_ranks())


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
