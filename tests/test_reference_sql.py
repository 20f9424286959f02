"""Report jobs compared with the independent DuckDB statements beside them."""

import math

import duckdb
import pytest

from orderstar.operators import clean
from orderstar.plans import dimensions, jobs, measures

TABLES = [
    "raw_customers", "raw_orders", "raw_order_items", "raw_order_payments", "raw_order_reviews",
    "raw_products", "raw_sellers", "raw_category_translation", "product_extracts", "seller_extracts",
]
REPORTS = sorted(
    [(measures, k) for k in dir(measures) if k.endswith("_SQL") and k != "STAR_LINES_SQL" and not k.startswith("_")]
    + [(dimensions, k) for k in dir(dimensions) if k.endswith("_SQL") and not k.startswith("_")]
    + [(clean, k) for k in dir(clean) if k.endswith("_SQL")]
    + [(jobs, "UNION_EXPORTS_SQL")],
    key=lambda p: p[1],
)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/sf0.001/{t}.parquet'")
    return con


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("module,constant", REPORTS, ids=[k for _, k in REPORTS])
def test_job_matches_reference_sql(spark, data_dir, duck, module, constant):
    name = constant[:-4].lower()
    want = sorted(duck.execute(getattr(module, constant)).fetchall(), key=repr)
    got = sorted((tuple(r) for r in getattr(jobs, name)(spark, f"{data_dir}/sf0.001").collect()), key=repr)
    assert len(want) == len(got)
    for w, g in zip(want, got):
        assert len(w) == len(g) and all(_close(x, y) for x, y in zip(w, g)), (w, g)
