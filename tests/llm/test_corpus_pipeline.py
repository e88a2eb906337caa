"""End-to-end tests of the five-stage pipeline, using a synthetic corpus with one case per stage."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.texts import replace_words, generate_text

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "source": "string",
        "n_chars": "int64",
        "key": "string",
    },
    "labels": {"doc_id": "int64", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def write_corpus(output_dir, **tables):
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_docs = {doc_id: generate_text(100, doc_id) for doc_id in range(300)} | {
        300: generate_text(20_000, "long"),
        None: generate_text(30, "nameless"),
    }
    # The toxic term "grump" and the password are dummy test values.
    toxic_docs = {
        doc_id: f"{generate_text(40, doc_id)} grump {generate_text(5, -doc_id)} grump"
        for doc_id in range(400, 480)
    }
    benchmark_text = generate_text(30, "item")
    prefix = generate_text(20, "before")
    suffix = generate_text(20, "after")
    rejected_docs = {
        500: clean_docs[1],
        501: replace_words(clean_docs[2], 1, 0),
        502: f"{generate_text(500, 502)} {benchmark_text}",
        504: None,
        505: "",
    }
    texts = [
        *(clean_docs | toxic_docs | rejected_docs).items(),
        (3, clean_docs[3]),
        (503, f"{prefix} password=Zx81kQ02mB7vTy {suffix}"),
    ]
    docs = [
        (doc_id, text, None, len(text or ""), "passed on") for doc_id, text in texts
    ]
    labels = [
        *((doc_id, 0) for doc_id in range(200)),
        *((doc_id, 1) for doc_id in range(400, 460)),
    ]

    mixture_df = corpus_pipeline.run(
        spark,
        write_corpus(
            tmp_path, documents=docs, labels=labels, benchmark=[(1, benchmark_text)]
        ),
    )
    assert mixture_df.columns == [*SCHEMAS["documents"], "weight", "epoch", "position"]
    rows = mixture_df.collect()
    assert {row.doc_id: row.text for row in rows} == clean_docs | {
        503: f"{prefix} [SECRET] {suffix}"
    }
    assert len(rows) == len(clean_docs) + 1
    assert all(row.n_chars == len(row.text) and row.key == "passed on" for row in rows)


def test_empty_corpus_returns_empty_mixture(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0
