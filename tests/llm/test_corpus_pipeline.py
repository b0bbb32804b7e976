"""Every stage keeps the columns of documents, and its decisions take effect."""

from __future__ import annotations

import random

import corpus_pipeline
from corpus_pipeline import STAGES


def test_stages(spark, tmp_path):
    draw = random.Random(17)
    prose = lambda n: " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 8))) for _ in range(n))
    shared, item = prose(12), prose(40)
    texts = [prose(80) for _ in range(40)]
    texts[3] += f"\n{shared}"
    texts[7] = f"{shared.upper()}\n{texts[7]}"
    texts[11] = f"{texts[11]} {item} {prose(5)}"
    texts += [texts[20] + " end", "too short", "spam " * 100, None]
    rows = [(i, text, "en", "made up", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns, kept = docs.columns, {}
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept["quality_rules"]) == set(range(41))
    assert kept["line_dedup"][3] == texts[3] and kept["line_dedup"][7] == texts[7].split("\n")[1]
    assert set(kept["near_duplicates"]) == set(range(40))
    assert set(kept["decontamination"]) == set(range(40)) - {11}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(range(40)) - {11}
