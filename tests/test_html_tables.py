"""Table extraction on constructed pages and on the stored pages."""

from __future__ import annotations

from lodestar.plans import documents
from lodestar.sources.html_tables import extract_html_tables


def test_cells_positions_and_attrs(spark):
    # Made-up pages for the test.
    html = (
        "<html><body><p>x</p><table class='t'><tr><th>Name</th><th>Qty</th></tr>"
        "<tr><td>Bolt &amp; nut</td><td> 4 </td></tr></table>"
        "<table><tr><td>other</td></tr></table></body></html>"
    )
    pages = spark.createDataFrame([(1, html), (2, "<p>no tables</p>"), (3, None)], "page_id long, html string")
    got = sorted(tuple(r) for r in extract_html_tables(pages).collect())
    assert got == [(1, 0, 0, 0, "Name"), (1, 0, 0, 1, "Qty"), (1, 0, 1, 0, "Bolt & nut"), (1, 0, 1, 1, "4"), (1, 1, 0, 0, "other")]
    only = extract_html_tables(pages, attrs={"class": "t"}).select("table_index").distinct().collect()
    assert [r[0] for r in only] == [0]


def test_stored_pages_run(spark, small):
    out = documents.extract_html_tables(spark, small)
    assert out.columns == ["page_id", "table_index", "row_index", "col_index", "text"]
    out.count()
