"""End-to-end tests that each pipeline stage consumes the previous stage's output."""

from collections import Counter
from random import Random

import corpus_pipeline
from tests.llm import plain

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, output_dir, rows, labels, benchmark_items):
    tables = {
        "documents": plain.table(
            spark, rows, DOCUMENTS_SCHEMA, ["row", "size", "score", "position"]
        ),
        "labels": plain.table(spark, labels, "doc_id long, quality int"),
        "benchmark": plain.table(spark, benchmark_items, "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(str(output_dir / f"{name}.parquet"))
    return tables["documents"].columns


def test_stages_drop_only_injected_bad_documents(spark, tmp_path, monkeypatch):
    rng = Random(0)
    clean_texts = {n: plain.prose(rng, 100 + n) for n in range(90)}
    spam_texts = {n: "BUY!! NOW$$$ " * n for n in range(100, 130)}
    benchmark_text = plain.prose(rng, 20)
    injected_texts = {
        200: clean_texts[5],
        201: f"{clean_texts[6]} w1",
        202: f"{plain.prose(rng, 120)} {benchmark_text}",
    }
    sources = ["a", "b", "b", "c", None]
    rows = [
        (n, text, None, sources[n % 5], None)
        for n, text in (clean_texts | spam_texts | injected_texts).items()
    ]
    labels = [(n, int(n in clean_texts)) for n in clean_texts | spam_texts]
    columns = write_corpus(
        spark, tmp_path, rows + rows[:1], labels, [(1, benchmark_text)]
    )

    stage_inputs = {}

    def spy_on_stage(name, stage_fn):
        def run(spark, docs, sf_dir):
            assert docs.columns == columns
            stage_inputs[name] = Counter(row.doc_id for row in docs.collect())
            return stage_fn(spark, docs, sf_dir)

        return name, run

    stages = [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    sharded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert stage_inputs["jaccard_join"] == Counter([0, *clean_texts, *injected_texts])
    assert stage_inputs["decontamination"] == Counter([*clean_texts, 202])
    assert stage_inputs["source_mixing"] == Counter(list(clean_texts))
    assert (
        set(stage_inputs["sharding"]) < set(clean_texts)
        and max(stage_inputs["sharding"].values()) > 1
    )
    assert Counter(row.doc_id for row in sharded) == stage_inputs["sharding"]
    assert {row.shard for row in sharded} == set(range(16))
    assert all(row.text == clean_texts[row.doc_id] for row in sharded)


def test_handles_corpus_without_words_labels_or_benchmark_items(spark, tmp_path):
    rows = [(None,) * 5, (1, None, None, None, None), (2, "", "", "", 0)]
    write_corpus(spark, tmp_path, rows, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
