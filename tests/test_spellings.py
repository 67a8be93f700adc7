import re

from pyspark.sql import functions as F

from ordermill.analytics.spellings import product_spellings, with_catalog_spelling
from ordermill.queries import audits, reports
from tests import builders
from tests.comparison import assert_rows, connect_duckdb, collect_sorted_rows


def test_product_spellings_classifies_each_match_type(spark):
    long_name = "Very " * 400 + "Long Rope"
    catalog_names = [
        "Oak Desk D-12",
        "Größe Cap",
        "Blue Mug",
        "Blue Rug",
        "Pen",
        "Twin",
        "TWIN",
        long_name,
    ]
    # The misspellings are intentional test data.
    expected = {
        "Oak Desk D-12": ("Oak Desk D-12", "exact"),
        "TWIN": ("TWIN", "exact"),
        " oak  desk\nd-12": ("Oak Desk D-12", "variant"),
        "GRÖSSE CAP": ("Größe Cap", "variant"),
        "Oak Dsk D-12": ("Oak Desk D-12", "typo"),
        "OAK DESKS D-12": ("Oak Desk D-12", "typo"),
        "Oak Dask D-12": ("Oak Desk D-12", "typo"),
        "Oak Dsek D-12": ("Oak Desk D-12", "typo"),
        long_name[:-1]: (long_name, "typo"),
        "Oak Eskd D-12": (None, "unmatched"),
        "Oak Desk D-13": (None, "unmatched"),
        "Oak Desk D-12 Tester": (None, "unmatched"),
        long_name[:-4] + "Wire": (None, "unmatched"),
        "Pan": (None, "unmatched"),
        "": (None, "unmatched"),
        "Blue Jug": (None, "ambiguous"),
        "twin": (None, "ambiguous"),
    }
    orders = builders.orders(spark, *({"product": name} for name in [*expected, None]))
    duplicate_name_row = {"product": catalog_names[0], "category": "Home"}
    catalog = builders.catalog(
        spark, *({"product": name} for name in catalog_names), duplicate_name_row
    )
    assert_rows(
        product_spellings(orders, catalog),
        [(name, *match, 1) for name, match in expected.items()],
    )


def test_exploded_deletion_variants_are_not_broadcast(spark, capsys):
    # The misspelling is intentional test data.
    spellings = product_spellings(
        builders.orders(spark, {"product": "Staplr"}), builders.catalog(spark, {})
    )
    spellings.explain()
    assert set(re.findall(r"(\w+Join) \[shortened", capsys.readouterr().out)) == {
        "SortMergeJoin"
    }
    assert_rows(spellings, [("Staplr", "Stapler", "typo", 1)])


def test_orders_join_materialized_corrections_without_shuffle(spark, capsys):
    # The misspelling is intentional test data.
    orders = builders.orders(spark, {"product": "Staplr"}, {})
    corrected_df = with_catalog_spelling(
        orders, product_spellings(orders, builders.catalog(spark, {}))
    )
    corrected_df.explain()
    assert not re.search("shortened|hashpartitioning", capsys.readouterr().out)
    assert_rows(corrected_df.select("product"), [("Stapler",)] * 2)


def test_sample_typo_corrections_match_brute_force_edit_distance(spark, data_dir):
    with connect_duckdb(data_dir) as conn:
        conn.sql(
            r"CREATE MACRO form(name) AS trim(regexp_replace(replace(lower(name), 'ß', 'ss'), '\s+', ' ', 'g'))"
        )
        expected = conn.sql("""
            SELECT ordered.product, arg_min(listed.product, damerau_levenshtein(ordered.form, listed.form))
            FROM (SELECT DISTINCT product, form(product) AS form FROM order_history) AS ordered,
                (SELECT DISTINCT product, form(product) AS form FROM product_catalog) AS listed
            WHERE abs(length(ordered.form) - length(listed.form)) <= 1
            GROUP BY ALL
            HAVING min(damerau_levenshtein(ordered.form, listed.form)) <= 1
        """).fetchall()
    matched_df = audits.merge_product_spellings(spark, data_dir).where(
        "catalog_product IS NOT NULL"
    )
    assert_rows(matched_df.select("product", "catalog_product"), expected)


def test_merging_spellings_reduces_row_count_and_preserves_totals(spark, data_dir):
    agg_exprs = F.sum("total_quantity"), F.sum("total_revenue")
    unmerged_df = reports.sales_by_product(spark, data_dir)
    merged_df = audits.sales_by_catalog_product(spark, data_dir)
    assert merged_df.count() < unmerged_df.count()
    assert_rows(
        merged_df.agg(*agg_exprs), collect_sorted_rows(unmerged_df.agg(*agg_exprs))
    )
