"""Arrays, JSON maps, nested records, regex fields and log lines as column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def array_statistics(arr: Column, low: float, high: float, fahrenheit_to_celsius: bool = False) -> list[Column]:
    """Per row: elements strictly inside (low, high), sum, product and mean, optionally in Celsius."""
    values = F.transform(arr, lambda x: (x - 32) * 5 / 9) if fahrenheit_to_celsius else arr
    d = F.transform(values, lambda x: x.cast("double"))
    return [
        F.size(F.filter(d, lambda x: (x > low) & (x < high))).alias("inside"),
        F.aggregate(d, F.lit(0.0), lambda acc, x: acc + x).alias("total"),
        F.aggregate(d, F.lit(1.0), lambda acc, x: acc * x).alias("product"),
        (F.aggregate(d, F.lit(0.0), lambda acc, x: acc + x) / F.size(d)).alias("mean"),
    ]


def matrix_margins(df: DataFrame, key: str, arr: str) -> DataFrame:
    """Row, column and grand totals of a matrix whose rows are arrays, marking the largest on each axis.

    ``axis`` is row (``position`` is its ``key``), column (its place from 1) or all (no
    position); ``total`` and ``mean`` are those of the non-null elements there. Rows and
    columns without any are left out; shorter rows lack the later columns. Columns are
    summed up where the rows lie, so only one row per column and task is shuffled.
    """
    present = F.filter(F.transform(F.col(arr), lambda x: x.cast("double")), lambda x: x.isNotNull())
    total = F.aggregate("present", F.lit(0.0), lambda acc, x: acc + x)
    rows = df.select(F.col(key).alias("position"), present.alias("present")).where(F.size("present") > 0)
    rows = rows.select(F.lit("row").alias("axis"), F.col("position").cast("long").alias("position"), total.alias("total"), F.size("present").alias("n"))
    elements = df.select(F.posexplode(arr).alias("place", "x")).where(F.col("x").isNotNull())
    columns = elements.groupBy("place").agg(F.sum(F.col("x").cast("double")).alias("total"), F.count("*").alias("n"))
    columns = columns.select(F.lit("column").alias("axis"), (F.col("place") + 1).cast("long").alias("position"), "total", "n")
    whole = columns.agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where(F.col("n") > 0)
    whole = whole.select(F.lit("all").alias("axis"), F.lit(None).cast("long").alias("position"), "total", "n")
    margins = rows.unionByName(columns).unionByName(whole)
    largest = margins.groupBy(F.col("axis").alias("of")).agg(F.max("total").alias("largest"))
    marked = margins.join(F.broadcast(largest), F.col("axis") == F.col("of"))  # three rows
    return marked.select("axis", "position", "total", (F.col("total") / F.col("n")).alias("mean"), (F.col("total") == F.col("largest")).alias("is_largest"))


def nest_records(key: Column, fields: dict[str, Column]) -> Column:
    """A record as compact JSON keyed by ``key``: {key: {field: value, ...}}."""
    return F.to_json(F.create_map(key.cast("string"), F.struct(*[c.alias(n) for n, c in fields.items()])))


def extract_mentions(df: DataFrame, key: str, text: str, patterns: Mapping[str, str]) -> DataFrame:
    """One row per match of the named ``patterns``: ``kind``, ``match_no`` from 1 in text order, and ``mention``.

    Matches of one pattern don't overlap; equal matches are listed each time.
    """
    found = F.array(*(F.struct(F.lit(kind).alias("kind"), F.regexp_extract_all(F.col(text), F.lit(p), F.lit(0)).alias("found")) for kind, p in patterns.items()))
    kinds = df.select(F.col(key), F.explode(found).alias("k"))
    return kinds.select(key, "k.kind", F.posexplode("k.found").alias("place", "mention")).select(key, "kind", (F.col("place") + 1).alias("match_no"), "mention")


def extract_fields(text: Column, pattern: str, names: Sequence[str], full_match: bool = True) -> list[Column]:
    """Capture groups as named columns plus a ``valid`` flag; ``full_match`` anchors the pattern."""
    p = f"^(?:{pattern})$" if full_match else pattern
    ok = text.rlike(p)
    return [F.when(ok, F.regexp_extract(text, p, i + 1)).alias(n) for i, n in enumerate(names)] + [F.coalesce(ok, F.lit(False)).alias("valid")]


def split_log_lines(line: Column, sep: str, schema: str, empty_is_zero: bool = False) -> list[Column]:
    """Typed fields of a delimited line and its field count (an empty line counts 1 unless ``empty_is_zero``)."""
    count = F.size(F.split(line, sep, -1))
    if empty_is_zero:
        count = F.when(line == "", F.lit(0)).otherwise(count)
    return [F.from_csv(line, schema, {"sep": sep}).alias("fields"), count.alias("n_fields")]


# Options for ``from_json`` that go with ``is_json_object``.
STRICT_JSON = {"allowSingleQuotes": "false"}


def is_json_object(text: Column) -> Column:
    """Whether a text is one whole JSON object, with nothing before or after it; null is not.

    As the only element of an array, and as the first of two, it must leave the array
    whole: ``{...}],[{...}`` would end it early. Names in single quotes pass here, so
    read the text with ``STRICT_JSON``.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(text.rlike(r"^\s*\{") & text.rlike(r"\}\s*$") & alone & followed, F.lit(False))
