"""Personal data in texts: fixed shapes, and identifiers recognised by how they are introduced.

E-mail and network addresses, card and phone numbers have shapes that a pattern
finds. Others don't, but texts introduce them alike: ``token = "..."``, or "my
customer number is ...". Such patterns are learnt from the corpus (bootstrapping, as
in Agichtein and Gravano's Snowball, 2000):

* values of a known shape, and long hexadecimal keys, are the seeds;
* the words before a seed, and the label before its ``=`` or ``:``, are its patterns;
* a pattern is trusted by the share of its different values that are trusted;
* a value is trusted if any trusted pattern introduces it anywhere in the corpus.

Spark scores patterns and values in turn until no more patterns are trusted. All
values of trusted patterns are then personal data too, whatever their shape. Words
introduce only what has a digit, so ordinary words are never values.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.session import cut_lineage
from lodestar.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)])) + "._%+-"
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# A mark between a label and its value, and the value.
LABELLED = re.compile(r"[=:]\x20?[\"']?([^\s\"'=:]{6,})")
LABEL = re.compile(r"([A-Za-z_][A-Za-z0-9_-]{1,30})\x20?$")
KEY = re.compile(r"[0-9A-Fa-f]{32,}")
LEAST_LENGTH = 5

# What words may introduce: a piece of text with a digit. The words are the last ones before it.
WITH_DIGIT = re.compile(r"(?<!\S)[^\s0-9]*[0-9]\S*")
AROUND = ".,;:!?()[]<>\"'#*$%&=|"
WORDS = re.compile(r"([^\W\d_]+)[\x20\t,]+([^\W\d_]+)[\x20\t]+[\"'(]?$")

# A pattern needs so many different values, and so large a share of trusted ones.
LEAST_VALUES, LEAST_SHARE = 5, 0.6
FOUND = "struct<spans:array<struct<start:int,kind:int,end:int>>,labelled:array<struct<label:string,value:string,start:int,end:int,seed:boolean>>>"


def digits_of(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    doubled = (d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits)))
    return sum(doubled) % 10 == 0


def shaped_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of each address and number of a known shape, in order; kinds by their place in ``KINDS``."""
    found, last = [], 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        before = text[last : m.start()]
        start = last + len(before.rstrip(LOCAL))
        if start < m.start():
            found.append((start, 0, m.end()))
            last = m.end()
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x[-3:]) <= 255 for x in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if m.end() - m.start() >= 12 and 12 <= len(d := digits_of(m[0])) <= 19 and passes_luhn(d)]
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15] if "+" in text else []
    return sorted(found)


def labelled_values(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
    """Values that a label introduces, and which of them are seeds: of a known shape, or a long hexadecimal key."""
    found = []
    for m in LABELLED.finditer(text):
        label = LABEL.search(text, max(0, m.start() - 33), m.start())
        if label:
            start, value = m.start(1), m[1].rstrip(".,;!?)#*$%&")
            end = start + len(value)
            seed = bool(KEY.fullmatch(value)) or any(a < end and start < b for a, _, b in spans)
            found.append({"label": label[1].lower(), "value": value, "start": start, "end": end, "seed": seed})
    return found


def worded_values(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
    """Values with a digit and the two words before each; those in ``spans`` and long hexadecimal keys are seeds."""
    found = [(start, end, True) for start, _, end in spans]
    for m in WITH_DIGIT.finditer(text):
        value = m[0].strip(AROUND)
        start = m.start() + len(m[0]) - len(m[0].lstrip(AROUND))
        end = start + len(value)
        if len(value) >= LEAST_LENGTH and not any(a < end and start < b for a, _, b in spans):
            found.append((start, end, bool(KEY.fullmatch(value))))
    rows = []
    for start, end, seed in found:
        words = WORDS.search(text, max(0, start - 60), start)
        if words:
            rows.append({"label": f"{words[1]} {words[2]}".lower(), "value": text[start:end], "start": start, "end": end, "seed": seed})
    return rows


def scan_text(text: str | Column) -> Column:
    """Column of the shaped spans and labelled values of a text column; a null text has none."""

    @F.arrow_udf(FOUND)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
        labelled = pa.struct([("label", pa.string()), ("value", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("seed", pa.bool_())])
        for batch in batches:
            rows = []
            for value in batch:
                whole = value.as_py() or ""
                spans = shaped_spans(whole)
                rows.append({"spans": [dict(zip(("start", "kind", "end"), s)) for s in spans], "labelled": labelled_values(whole, spans) + worded_values(whole, spans)})
            yield pa.array(rows, pa.struct([("spans", pa.list_(span)), ("labelled", pa.list_(labelled))]))

    return scan(text)


def trusted_labels(labelled: DataFrame) -> DataFrame:
    """Patterns (``label``) that introduce personal data, learnt from rows of ``label``, ``value`` and ``seed``.

    A frequent label's rows are summed up before they meet. Patterns with fewer than
    ``LEAST_VALUES`` different values are never trusted.
    """
    edges = cut_lineage(labelled.groupBy("label", "value").agg(F.max("seed").alias("seed")))
    trusted, known = None, -1
    while True:
        if trusted is None:
            scored = edges.withColumn("sure", F.col("seed"))
        else:
            values = edges.join(trusted, "label").select("value", F.lit(True).alias("told")).distinct()
            scored = edges.join(values, "value", "left").withColumn("sure", F.col("seed") | F.coalesce("told", F.lit(False)))
        shares = scored.groupBy("label").agg(F.count("*").alias("n"), F.avg(F.col("sure").cast("int")).alias("share"))
        trusted = cut_lineage(shares.where((F.col("n") >= LEAST_VALUES) & (F.col("share") >= LEAST_SHARE)).select("label"))
        count = trusted.count()
        if count <= known or count == 0:
            return trusted
        known = count


def introduced_spans(scanned: DataFrame) -> DataFrame:
    """Spans that trusted labels introduce, per (``id``, ``text_hash``), for rows of these and ``found``."""
    labelled = scanned.where(F.size("found.labelled") > 0).select("id", "text_hash", F.explode("found.labelled").alias("v")).select("id", "text_hash", "v.*")
    return labelled.join(trusted_labels(labelled), "label").groupBy("id", "text_hash").agg(F.collect_set(F.struct("start", F.lit(len(KINDS)).alias("kind"), "end")).alias("introduced"))


def with_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``text_hash``, ``base`` and ``spans`` of each document, spans as (start, kind, end) in code points.

    ``base`` has the known shapes, ``spans`` these and the introduced values that
    they don't cover in full, as kind ``len(KINDS)``; such spans may overlap.
    """
    scanned = cut_lineage(docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), scan_text(text_column).alias("found")))
    more = introduced_spans(scanned).select(F.col("id").alias("other"), F.col("text_hash").alias("other_hash"), "introduced")
    joined = scanned.join(more, F.col("id").eqNullSafe(F.col("other")) & (F.col("text_hash") == F.col("other_hash")), "left")
    base = F.col("found.spans")
    reach = lambda s: F.aggregate(base, s.getField("start"), lambda at, b: F.when(b.getField("start") <= at, F.greatest(at, b.getField("end"))).otherwise(at))
    readable = lambda s: reach(s) < s.getField("end")
    return joined.select("id", "text_hash", base.alias("base"), F.when(F.col("introduced").isNull(), base).otherwise(F.array_sort(F.concat(base, F.filter("introduced", readable)))).alias("spans"))


def mask_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets; other columns stay as they are."""
    found = with_personal_data(docs, id_column, text_column).where(F.size("spans") > 0).dropDuplicates(["id", "text_hash"])
    text = docs[text_column]
    same = docs[id_column].eqNullSafe(found["id"]) & (F.xxhash64(docs[text_column]) == found["text_hash"])
    names = F.array(*(F.lit(f"[{kind}]") for kind in (*KINDS, "secret")))

    def step(done: Column, span: Column) -> Column:
        start = F.greatest(span.getField("start"), done.getField("at"))
        between = F.substring(text, done.getField("at") + 1, start - done.getField("at"))
        hidden = F.when(span.getField("end") > done.getField("at"), F.concat(between, F.get(names, span.getField("kind")))).otherwise("")
        return F.struct(F.concat(done.getField("parts"), F.array(hidden)).alias("parts"), F.greatest(span.getField("end"), done.getField("at")).alias("at"))

    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("at"))
    rest = lambda done: F.concat(F.array_join(done.getField("parts"), ""), F.substring(text, done.getField("at") + 1, F.length(text)))
    masked = F.when(found["spans"].isNull(), text).otherwise(F.aggregate(found["spans"], start, step, rest))
    return docs.join(found, same, "left").select(*(masked.alias(c) if c == text_column else docs[c] for c in docs.columns))


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and digests of every document's personal data, one row per row of ``documents``."""
    found = with_personal_data(read_table(spark, root, "documents", ["doc_id", "text"]))
    names = F.array(*(F.lit(kind) for kind in (*KINDS, "secret")))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.getField("kind")), s.getField("start"), s.getField("end"))), ",")
    count = lambda k: F.size(F.filter("base", lambda s: s.getField("kind") == k)).cast("long")
    return found.select(
        F.col("id").alias("doc_id"),
        *(count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)),
        F.sha2(written("base"), 256).alias("base_sha256"),
        written("spans").alias("spans"),
    )
