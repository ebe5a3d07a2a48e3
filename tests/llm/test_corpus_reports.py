"""The corpus pipeline on made-up documents, and reports on whole tables against plain Python."""

from __future__ import annotations

import hashlib
import os

import pandas as pd
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from lodestar.llm import decontamination, piece_encoding, quality_rules
from lodestar.llm.workers import tokenizer_file
from tests.llm.test_decontamination import expected
from tests.llm.test_quality_rules import expected_counts
from tests.llm.texts import prose


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def table(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def test_pipeline_applies_every_stage(spark, tmp_path):
    passage = " ".join(f"question{k}" for k in range(14))
    texts = {i: prose(i) for i in range(150)}
    texts[150] = texts[3]  # a copy
    texts[151] = f"{prose(151)} {passage} {prose(152)}"  # holds a benchmark passage
    texts[152] = f"{prose(153)} Write to someone@example.org today. {prose(154)}"  # a made-up address
    texts[153] = "buy now " * 200
    rows = [(i, t, "en", "web", len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(out) == set(range(150)) | {152}
    assert all(r.decodes_exactly and r.n_tokens == len(r.ids) for r in out.values())
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    assert model.decode(list(out[7].ids)) == texts[7]
    masked = model.decode(list(out[152].ids))
    assert "example.org" not in masked and masked.startswith(prose(153)) and masked.endswith(prose(154))


def test_contamination_report_equals_plain_python(spark, odd):
    items = [(r.item_id, r.text) for r in table(odd, "benchmark").itertuples()]
    got = {r.doc_id: (r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in decontamination.contaminated_documents(spark, odd).collect()}
    docs = table(odd, "documents")
    assert len(got) == len(docs)
    # Searching plainly takes time, so every seventh document is compared besides all that are hit.
    for at, doc in enumerate(docs.itertuples()):
        if at % 7 == 0 or got[doc.doc_id][3]:
            hits, found = expected(doc.text, items)
            assert got[doc.doc_id] == (hits, len(found), sha256(",".join(sorted(map(str, found)))), hits > 0)


def test_piece_report_equals_the_library(spark, odd):
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in piece_encoding.document_pieces(spark, odd).collect()}
    docs = table(odd, "documents")
    assert len(got) == len(docs)
    for doc in docs.itertuples():
        ids = model.encode(doc.text or "")
        assert got[doc.doc_id] == (len(ids), sha256(",".join(map(str, ids))), sha256(model.decode(ids)))


def test_quality_report_equals_plain_python(spark, odd):
    judged = quality_rules.judge_documents(spark, odd)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = {r.doc_id: r for r in judged.collect()}
    docs = table(odd, "documents")
    assert len(got) == len(docs) and judged.where(F.col("base_failed") & F.col("kept")).isEmpty()
    for doc in docs.itertuples():
        row, want = got[doc.doc_id], expected_counts(doc.text)
        assert tuple(row[c] for c in counts) == want
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)
