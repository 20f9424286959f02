import datetime as dt
import os

import pytest

from orderstar.entities import ENTITIES, EXTRACT_TABLES, ORDER_PAYMENTS, ORDER_REVIEWS, RAW_TABLES
from orderstar.sources.csv import read_csv_export
from orderstar.sources.exports import CsvExports, csv_exports, entity_name, file_manifest, read_table, route
from orderstar.sources.landing import load_exports
from orderstar.sources.store import TableStore


def test_routing_by_name_before_first_dot():
    assert route("raw_orders.parquet").name == "orders"
    assert entity_name("raw_category_translation.parquet") == "product_category_name_translation"
    assert route("order_items.2019.csv").name == "order_items"
    with pytest.raises(ValueError, match="unknown"):
        route("unknown.csv")
    with pytest.raises(ValueError):
        route("Orders.csv")


def test_manifest_lists_own_visible_files(spark, tmp_path):
    (tmp_path / "raw_orders.parquet").write_bytes(b"x" * 10)
    (tmp_path / ".hidden").write_bytes(b"x")
    (tmp_path / "_meta").write_bytes(b"x")
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "inner.csv").write_bytes(b"x")
    rows = [tuple(r) for r in file_manifest(spark, str(tmp_path)).collect()]
    assert rows == [("raw_orders.parquet", "raw_orders", 10)]


def test_csv_binds_by_header_and_keeps_text_whole(spark, tmp_path):
    # Made-up review rows with quoted line breaks, doubled quotes, spaces and emoji.
    a = ('review_id,order_id,review_score,review_comment_title,review_comment_message,'
         'review_creation_date,review_answer_timestamp\n'
         '"r1","o1",5,"  Ótimo ","linha 1\r\nlinha ""2"" 🙂",2018-01-01 00:00:00.000000,2018-01-02 10:00:00.123456\n'
         '"r2","o2",,"",,2018-01-01 00:00:00.000000,\n')
    b = ('review_answer_timestamp,review_creation_date,review_comment_message,review_comment_title,'
         'review_score,order_id,review_id\n'
         ',2018-02-01 00:00:00.000000,"a\nb",,1,"o3","r3"\n')
    os.makedirs(tmp_path / "in")
    (tmp_path / "in" / "a.csv").write_bytes(a.encode("utf-8"))
    (tmp_path / "in" / "b.csv").write_bytes(b.encode("utf-8"))
    rows = {r.review_id: r for r in read_csv_export(spark, str(tmp_path / "in"), ORDER_REVIEWS).collect()}
    assert rows["r1"].review_comment_title == "  Ótimo "
    assert rows["r1"].review_comment_message == 'linha 1\r\nlinha "2" 🙂'
    assert rows["r2"].review_comment_title == "" and rows["r2"].review_comment_message is None
    assert rows["r2"].review_score is None and rows["r2"].review_answer_timestamp is None
    assert rows["r3"].review_score == 1 and rows["r3"].review_comment_message == "a\nb"


def test_csv_malformed_record_fails(spark, tmp_path):
    os.makedirs(tmp_path / "bad")
    (tmp_path / "bad" / "x.csv").write_text(
        "review_id,order_id,review_score,review_comment_title,review_comment_message,"
        "review_creation_date,review_answer_timestamp\n\"r1\",\"o1\",5\n"
    )
    with pytest.raises(Exception):
        read_csv_export(spark, str(tmp_path / "bad"), ORDER_REVIEWS).collect()


PAYMENT_HEADER = ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"]


def _payments(folder, delimiter, ending, *records):
    """A made-up payment export."""
    os.makedirs(folder)
    lines = [delimiter.join(r) + ending for r in (PAYMENT_HEADER, *records)]
    with open(f"{folder}/part.csv", "w", encoding="utf-8", newline="") as f:
        f.write("".join(lines))
    return str(folder)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_csv_takes_both_line_endings_and_any_delimiter(spark, tmp_path, ending):
    path = _payments(tmp_path / "in", ";", ending, ["o1", "1", '"a;\nb"', "2", "10.5"], ["o2", "1", "", "", "3"])
    rows = sorted(tuple(r) for r in read_csv_export(spark, path, ORDER_PAYMENTS, delimiter=";").collect())
    assert rows == [("o1", 1, "a;\nb", 2, 10.5), ("o2", 1, None, None, 3.0)]


@pytest.mark.parametrize("blank", ["   ", '""'])
def test_csv_refuses_blank_numbers(spark, tmp_path, blank):
    path = _payments(tmp_path / "in", ",", "\n", ["o1", "1", "card", blank, "10.5"])
    with pytest.raises(Exception, match="payment_installments"):
        read_csv_export(spark, path, ORDER_PAYMENTS).collect()


def test_exports_load_from_csv_with_their_file_names(spark, tmp_path):
    path = _payments(tmp_path / "raw_order_payments.csv", ",", "\r\n", ["o1", "1", "card", "2", "10.5"], ["o1", "1", "card", "2", "10.5"])
    store = TableStore(spark, str(tmp_path / "store"))
    assert [tuple(r) for r in load_exports(spark, [path], store).collect()] == [("order_payments", 2, 1)]
    assert {r.source_file for r in store.read("raw_order_payments").collect()} == {"part.csv"}


def test_the_last_export_of_an_entity_counts(spark, tmp_path):
    first = _payments(tmp_path / "order_payments.1.csv", ",", "\n", ["o1", "1", "card", "2", "10.5"], ["o2", "1", "card", "2", "1"])
    last = _payments(tmp_path / "order_payments.2.csv", ",", "\n", ["o3", "1", "card", "2", "3"])
    none = _payments(tmp_path / "order_payments.3.csv", ",", "\n")
    store = TableStore(spark, str(tmp_path / "store"))
    assert [tuple(r) for r in load_exports(spark, [first, last], store).collect()] == [("order_payments", 2, 2), ("order_payments", 1, 1)]
    assert [r.order_id for r in store.read("processed_order_payments").collect()] == ["o3"]
    assert [tuple(r) for r in load_exports(spark, [none], store).collect()] == [("order_payments", 0, 0)]


def test_csv_with_other_record_end_and_delimiter(spark, tmp_path):
    # Made-up payments: the file ends its records in CR LF and separates fields by semicolons.
    (tmp_path / "p.csv").write_bytes(
        b'order_id;payment_sequential;payment_type;payment_installments;payment_value\r\n"o\r\n1";1;"a;b";;1.5\r\n"o\n2";2;"";3;\r\n'
    )
    rows = {tuple(r) for r in read_csv_export(spark, str(tmp_path / "p.csv"), ORDER_PAYMENTS, ";").collect()}
    assert rows == {("o\r\n1", 1, "a;b", None, 1.5), ("o\n2", 2, "", 3, None)}


def test_folder_of_csv_exports(spark, tmp_path):
    for name in [*ENTITIES, *EXTRACT_TABLES.values()]:
        (tmp_path / f"{name}.csv").write_text("x\n")
    found = csv_exports(spark, str(tmp_path), ";")
    assert found.keys() == {*RAW_TABLES.values(), *EXTRACT_TABLES.values()} and found.delimiter == ";"
    assert found["raw_category_translation"].endswith("/product_category_name_translation.csv")
    (tmp_path / "orders.csv").rename(tmp_path / "purchases.csv")
    with pytest.raises(ValueError, match="purchases"):
        csv_exports(spark, str(tmp_path))
    (tmp_path / "purchases.csv").rename(tmp_path / "customers.2.csv")
    with pytest.raises(ValueError, match="second export of raw_customers"):
        csv_exports(spark, str(tmp_path))
    (tmp_path / "customers.2.csv").rename(tmp_path / ".customers")
    with pytest.raises(FileNotFoundError, match="raw_orders"):
        csv_exports(spark, str(tmp_path))


def test_extracts_read_from_csv_have_their_time(spark, tmp_path):
    (tmp_path / "seller_extracts.csv").write_text(
        'seller_state,seller_id,extracted_at,seller_city,seller_zip_code_prefix\n"SP","s1",2019-09-01 00:00:00.000000,"x","01001"\n'
    )
    row = read_table(spark, CsvExports({"seller_extracts": str(tmp_path / "seller_extracts.csv")}), "seller_extracts").first()
    assert row.asDict() == {
        "extracted_at": dt.datetime(2019, 9, 1), "seller_id": "s1", "seller_zip_code_prefix": "01001", "seller_city": "x", "seller_state": "SP",
    }
