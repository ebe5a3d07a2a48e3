"""Table cells from stored web pages.

Pages are parsed inside ``mapInPandas`` with the standard library HTML
parser, one Arrow batch of pages at a time, so parsing runs in parallel
on the executors next to the data and never gathers pages on the driver.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame


class _TableCells(HTMLParser):
    """Collects (table, row, column, text) for every cell of every table, nested ones included."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.cells: list[tuple[int, int, int, str]] = []
        self.attrs: list[dict[str, str]] = []
        self._stack: list[list[int]] = []
        self._text: list[str] | None = None
        self._tables = 0

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self._stack.append([self._tables, -1, -1])
            self.attrs.append({k: v or "" for k, v in attrs})
            self._tables += 1
        elif not self._stack:
            return
        elif tag == "tr":
            self._stack[-1][1] += 1
            self._stack[-1][2] = -1
        elif tag in ("td", "th"):
            if self._stack[-1][1] < 0:
                self._stack[-1][1] = 0
            self._stack[-1][2] += 1
            self._text = []

    def handle_endtag(self, tag):
        if not self._stack:
            return
        if tag in ("td", "th") and self._text is not None:
            t, r, c = self._stack[-1]
            self.cells.append((t, r, c, " ".join("".join(self._text).split())))
            self._text = None
        elif tag == "table":
            self._stack.pop()

    def handle_data(self, data):
        if self._text is not None:
            self._text.append(data)


def parse_tables(html: str) -> tuple[list[tuple[int, int, int, str]], list[dict[str, str]]]:
    parser = _TableCells()
    parser.feed(html or "")
    parser.close()
    return parser.cells, parser.attrs


def extract_html_tables(pages: DataFrame, key: str = "page_id", html: str = "html", attrs: dict[str, str] | None = None) -> DataFrame:
    """One row per table cell: page key, table index, row, column (all from 0) and cell text.

    ``attrs`` keeps only tables whose attributes include all the given
    name/value pairs (for example ``{"class": "wikitable"}``).
    """
    key_type = dict(pages.dtypes)[key]

    def run(batches):
        for pdf in batches:
            rows = []
            for k, doc in zip(pdf[key], pdf[html]):
                cells, table_attrs = parse_tables(doc)
                keep = {i for i, a in enumerate(table_attrs) if not attrs or all(a.get(n) == v for n, v in attrs.items())}
                rows += [(k, t, r, c, text) for t, r, c, text in cells if t in keep]
            yield pd.DataFrame(rows, columns=[key, "table_index", "row_index", "col_index", "text"])

    schema = f"{key} {key_type}, table_index int, row_index int, col_index int, text string"
    return pages.select(key, html).mapInPandas(run, schema)
