"""Licence texts found by a digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, copyright lines, titles and
spelling, none of which changes the licence.  All that is taken out, and the digest of what
is left is looked up among those of known licences.  Whole texts are compared: a licence
inside a longer text is not reported.
"""

from __future__ import annotations

import hashlib
import re
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderstar.llm.tables import in_slices

LICENCE_TEXTS = Path(__file__).parent / "licences"

_NOTICE = re.compile(r"(?:^\W*|(?<=, ))(?:copyright\b\s*(?:\(c\)|©|[0-9<\[{]|by\b)|\(c\)|©|all rights reserved\W*$).*(?:(?:(?<=,)|(?<=,\r))\n.*\S.*)*$", re.I | re.M)
_ITEM_B = re.compile(r"\(b\)", re.I)
_ITEM_C = re.compile(r"^[^\w\n(]*\(c\)", re.I | re.M)
_TITLE = re.compile(r"\A\W*(?:the\s+)?[\w\s.-]{1,60}?\blicen[cs]e\b[\s:#*=-]*(?:\([\w\s.-]+\)\s*)?$", re.I | re.M)
# Some licences end here and go on with advice on applying them, which copies often leave out.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"
_WORD = re.compile(r"[^\W_]+")
_HYPHENS = re.compile("[-‐-―]")

# Spellings that licence matching treats as the same word.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "acknowledgement": "acknowledgment", "authorisation": "authorization", "authorised": "authorized",
    "favour": "favor", "fulfil": "fulfill", "judgement": "judgment", "organisation": "organization",
    "whilst": "while", "wilful": "willful", "owner": "holder", "owners": "holders",
    "https": "http",
}


def canonical(text: str | None) -> str:
    """The words of a text that identify a licence; empty for null."""
    text = text or ""
    if b := _ITEM_B.search(text):  # then a line that begins with (c) is the next item, not a notice
        text = text[: b.end()] + _ITEM_C.sub("c", text[b.end() :])
    text = _TITLE.sub("", _NOTICE.sub("", text), count=1)
    words = _WORD.findall(_HYPHENS.sub("", text.lower()))
    return " ".join([SPELLINGS.get(w, w) for w in words])


@F.arrow_udf(StringType())
def canonical_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of the canonical form, in hexadecimal."""
    return pa.array([hashlib.sha256(canonical(t).encode("utf-8", "replace")).hexdigest() for part in in_slices(texts) for t in part], pa.string())


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence, licence_text) of the texts that come with the library, named by SPDX id.

    GNU licences have no -only or -or-later, which their text leaves open.  A text with advice
    after its terms has a second row without it."""
    rows = [(p.stem, p.read_text(encoding="utf-8")) for p in sorted(LICENCE_TEXTS.glob("*.txt"))]
    rows += [(name, text.partition(_END_OF_TERMS)[0] + _END_OF_TERMS) for name, text in rows if _END_OF_TERMS in text]
    return spark.createDataFrame(rows, "licence string, licence_text string")


def find_licences(documents: DataFrame, licences: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, licence (null where the text is none) and digest.

    ``licences`` has licence and licence_text; of licences with the same canonical text the
    first by name is reported.  Null texts, and texts of which nothing is left, are no
    licence.  Repeated documents are each reported."""
    nothing = hashlib.sha256(b"").hexdigest()
    known = licences.select("licence", canonical_digest("licence_text").alias("known_digest")).where(F.col("known_digest") != nothing)
    known = known.groupBy("known_digest").agg(F.min("licence").alias("licence"))
    found = documents.select(F.col(doc_id).alias("doc_id"), canonical_digest(F.col(text)).alias("digest"))
    return found.join(known, found["digest"] == known["known_digest"], "left").select("doc_id", "licence", "digest")
