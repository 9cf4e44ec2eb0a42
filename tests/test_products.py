"""Tests for product naming and classification against hand-written expected results."""

from pyspark.sql.functions import col

from tests.shops import make_dataframe, row, write_shop
from tests.support import assert_same_rows
from tillscope import Settings, Shop
from tillscope.functions.text import extract_pack_size
from tillscope.operators.customers import customer_sales_stats
from tillscope.operators.products import product_master, sort_catalog


def test_last_matching_keyword_rule_takes_precedence(spark):
    names = [
        "Sport SUNSCREEN",
        "Sunscreen Lotion",
        "Cleansing Scrub",
        "Eclipse Sunscreen",
        "Lip Bundle",
        None,
    ]
    export = make_dataframe(
        spark,
        "order_export",
        [row("#1", str(sku), item_name=name) for sku, name in enumerate(names)],
    )
    assert [
        tuple(product) for product in sort_catalog(product_master(export)).collect()
    ] == [
        ("BUNDLE", "BUNDLE", "4", "Lip Bundle"),
        ("CLEANSING", "SCRUB", "2", "Cleansing Scrub"),
        ("DRYNESS", "LOTION", "1", "Sunscreen Lotion"),
        ("OTHER", "BALM", "3", "Eclipse Sunscreen"),
        ("OTHER", "OTHER", "5", None),
        ("SUNPROTECTION", "SUNSCREEN", "0", "Sport SUNSCREEN"),
    ]


def test_category_uses_first_row_and_description_uses_first_non_null_name(spark):
    rows = [
        row("#1"),
        row("#1", item_name="Body Wash"),
        row("#1", item_name="Lotion"),
        row("#1", ""),
        row("#1", None),
    ]
    assert_same_rows(
        product_master(make_dataframe(spark, "order_export", rows)),
        [("OTHER", "OTHER", "A", "Body Wash")],
    )


def test_keywords_and_families_are_configurable(spark):
    settings = Settings(
        category_keywords=(("tea", "TEA"),), category_families=(("TEA", "DRINKS"),)
    )
    export = make_dataframe(
        spark, "order_export", [row("#1", item_name="Green Tea Lotion")]
    )
    assert_same_rows(
        product_master(export, settings), [("DRINKS", "TEA", "A", "Green Tea Lotion")]
    )


def test_product_master_can_be_used_as_catalog(spark, tmp_path):
    rows = [
        row("#1", "A", item_name="Body Wash"),
        row("#2", "B", item_name="Lotion"),
        row("#3", "A"),
    ]
    shop = Shop(
        spark, write_shop(tmp_path, order_export=rows), Settings(keyword_catalog=True)
    )
    family_stats = customer_sales_stats(shop.lines, shop.catalog, "product_h0").drop(
        "email", "last_trans_date"
    )
    assert family_stats.first().asDict() == {
        "tot_trans_count": 3,
        "transcount_cleansing": 2,
        "transcount_dryness": 1,
    }


def test_extracts_pack_sizes(spark):
    cases = [
        ("Stick SPF 50 - 6.5 FL OZ", 6.5, "fl oz"),
        ("3 x 30 ml", 30.0, "ml"),
        ("2 Gel Packs (12g)", 12.0, "g"),
        ("v1.2.5oz", 2.5, "oz"),
        ("SPF 30", None, None),
        ("4  oz", None, None),
        (None, None, None),
    ]
    names = spark.createDataFrame([case[:1] for case in cases], "name string")
    assert_same_rows(
        names.withColumn("size", extract_pack_size(col("name"))).select(
            "name", "size.*"
        ),
        cases,
    )
