"""City spellings and complaint words against plain Python versions, on odd tables and made-up rows."""

import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from orderstar.entities import ENTITIES
from orderstar.operators.clean import clean
from orderstar.operators.ranking import first_per_key, review_ranking
from orderstar.plans.wording import complaint_words, conform_cities
from orderstar.sources.exports import read_raw
from orderstar.sources.store import TableStore

# Unicode's White_Space characters.
WHITE = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def _plain_cities(customers, sellers):
    ids = {kind: defaultdict(set) for kind in ("customer", "seller")}
    for kind, rows in (("customer", customers), ("seller", sellers)):
        for r in rows:
            state, city, own = r[f"{kind}_state"], r[f"{kind}_city"], r[f"{kind}_id"]
            if state is not None and city is not None:
                ids[kind][state.strip(WHITE), city] |= {own} - {None}
    places = defaultdict(list)
    for state, city in ids["customer"].keys() | ids["seller"].keys():
        bare = "".join(c for c in unicodedata.normalize("NFD", city) if not unicodedata.category(c).startswith("M"))
        counts = [len(ids[kind].get((state, city), ())) for kind in ("customer", "seller")]
        places[state, re.sub(f"[{WHITE}]+", " ", bare).strip(" ")].append((sum(counts), city, *counts))
    return {(state, city, max(group)[1], c, s) for (state, _), group in places.items() for _, city, c, s in group}


def _conformed(customers, sellers):
    rows = [tuple(r) for r in conform_cities(customers, sellers).collect()]
    assert len(rows) == len(set(rows))
    standard = {(state, spelling): city for state, spelling, city, _, _ in rows}
    assert all(standard[state, city] == city for (state, _), city in standard.items())
    return set(rows)


def test_cities_with_accents_white_space_and_ties(spark):
    customers = [("c1", "são paulo", "SP"), ("c2", "sao paulo", "SP"), ("c2", "sao paulo", "SP"), ("c3", "são \t paulo", "\tSP "),
                 (None, "são paulo", "SP"), ("c4", "sao\xa0paulo", "RJ"), ("c5", None, "SP"), ("c6", "sao paulo", None), ("c7", "", "SP")]
    sellers = [("s1", "são paulo", "SP\n"), ("s2", "sao paulo", "SP"), (None, "ångermanland", "SP")]
    a = spark.createDataFrame(customers, "customer_id string, customer_city string, customer_state string")
    b = spark.createDataFrame(sellers, "seller_id string, seller_city string, seller_state string")
    got = _conformed(a, b)
    assert ("SP", "sao paulo", "são paulo", 1, 1) in got  # a tie: the accented spelling is greater
    assert ("RJ", "sao\xa0paulo", "sao\xa0paulo", 1, 0) in got
    assert got == _plain_cities(a.collect(), b.collect())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_cities_of_the_exports(spark, data_dir, folder):
    customers, sellers = (clean(read_raw(spark, f"{data_dir}/{folder}", e), ENTITIES[e]) for e in ("customers", "sellers"))
    assert _conformed(customers, sellers) == _plain_cities(customers.collect(), sellers.collect())


def _plain_words(reviews):
    total, low_total, found, low = 0, 0, Counter(), Counter()
    for r in reviews:
        if r.review_score is None:
            continue
        words = set()
        for text in (r.review_comment_title or "", r.review_comment_message or ""):
            kinds = "".join(unicodedata.category(c)[0] for c in text)
            words |= {text[m.start() : m.end()].lower() for m in re.finditer("L[LM]*", kinds)}
        if words:
            bad = r.review_score in (1, 2)
            total, low_total = total + 1, low_total + bad
            found.update(words)
            low.update(words if bad else ())
    usual = low_total / total if total else 0
    return {w: (n, low[w], low[w] / n, low[w] / n / usual if usual else None) for w, n in found.items()}


def _check_words(reviews, store):
    got = {r.word: tuple(r)[1:] for r in complaint_words(reviews, store).collect()}
    plain = _plain_words(first_per_key(reviews, "review_id", review_ranking()).collect())
    assert got.keys() == plain.keys()
    assert all(got[w] == pytest.approx(plain[w]) for w in plain)
    return got


def test_words_of_the_exports(spark, data_dir, tmp_path):
    reviews = clean(read_raw(spark, f"{data_dir}/odd", "order_reviews"), ENTITIES["order_reviews"])
    assert len(_check_words(reviews, TableStore(spark, str(tmp_path)))) > 20


def test_words_of_made_up_reviews(spark, tmp_path):
    rows = [("r1", "o1", 1, "Péssimo", "PÉSSIMO! don't\r\nbuy2day 😡"), ("r2", "o1", 5, None, "bom"), ("r3", "o1", 2, "", "12 !"),
            ("r4", "o1", None, "ruim", "ruim"), (None, "o1", 1, "ruim", None), ("r5", "o1", 4, "péssimo", "\u0301x bom")]
    schema = "review_id string, order_id string, review_score int, review_comment_title string, review_comment_message string"
    full = lambda rows: spark.createDataFrame(rows, schema).selectExpr(
        "*", "cast(null as timestamp_ntz) review_creation_date", "cast(null as timestamp_ntz) review_answer_timestamp"
    )
    got = _check_words(full(rows), TableStore(spark, str(tmp_path / "a")))
    assert got["péssimo"] == (1, 1, 1.0, 3.0) and "ruim" not in got and got["day"][0] == 1
    assert set(_check_words(full(rows[1:2]), TableStore(spark, str(tmp_path / "b"))).values()) == {(1, 0, 0.0, None)}
    assert _check_words(full([]), TableStore(spark, str(tmp_path / "c"))) == {}
