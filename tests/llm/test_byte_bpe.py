"""Byte-pair encoding against the tokenizer library, and exact round trips."""

import base64
import os
import random

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from orderstar.llm.byte_bpe import VOCABULARY_FILE, BytePairCodec, Tokenizer

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as f:
    VOCABULARY = f.read()
CODEC = BytePairCodec(VOCABULARY)
LIBRARY = tiktoken.Encoding(
    "own", pat_str=PATTERN, special_tokens={},
    mergeable_ranks={base64.b64decode(a): int(b) for a, b in map(bytes.split, VOCABULARY.splitlines())},
)


def check(texts):
    for text, ids in zip(texts, CODEC.encode([t.encode() for t in texts]), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == LIBRARY.encode_ordinary(text)
        assert CODEC.decode(ids) == text.encode()
        assert CODEC.offsets(ids)[-1] == len(text.encode())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("astrevlmdS'’ \n\t\0  é中٣٤5.,!-😀́")), max_size=40), max_size=6))
def test_every_context_of_marks_and_spaces(texts):
    check(texts)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(max_size=60), max_size=5))
def test_any_text(texts):
    check(texts)


def test_every_code_point():
    check(["".join(f"a{chr(c)}1" for c in range(s, s + 4096) if not 0xD800 <= c < 0xE000) for s in range(0, 0x110000, 4096)])


def test_long_pieces_and_texts():
    rng = random.Random(4)
    check(["x" * 70000, "".join(rng.choice("abcdefghé") for _ in range(30000)), "it's " * 300000, " " * 5000 + "'s", ""])


def test_columns(spark):
    bpe = Tokenizer(spark)
    df = spark.createDataFrame([(1, None), (2, ""), (3, "Don't  stop é\n"), (3, "Don't  stop é\n")], "doc_id long, text string")
    rows = df.select("doc_id", "text", bpe.encode(df["text"]).alias("ids")).withColumn("back", bpe.decode(F.col("ids"))).collect()
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == LIBRARY.encode_ordinary(r.text or "")
        assert bytes(r.back).decode() == (r.text or "")
    assert df.limit(0).select(bpe.encode(df["text"])).collect() == []
    both = df.select(bpe.encode(df["text"]).alias("ids"), bpe.round_trip(df["text"]).alias("both")).collect()
    assert [r.both.ids for r in both] == [r.ids for r in both]
    assert [bytes(r.both.decoded).decode() for r in both] == [r.text or "" for r in rows]


def test_round_trip_is_one_call(spark):
    df = spark.createDataFrame([("some text",)], "text string").select(Tokenizer(spark).round_trip(F.col("text")).alias("c"))
    plan = df.select(F.sha2("c.ids", 256), F.octet_length("c.ids"), F.sha2("c.decoded", 256))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("run(") == 1
