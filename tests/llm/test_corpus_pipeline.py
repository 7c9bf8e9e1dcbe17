"""The test corpus, including its email address, is synthetic."""

import os
from collections import defaultdict
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from placegrid.llm.tables import SCHEMAS
from placegrid.llm.tokens import DEFAULT_VOCABULARY, TOKEN_TYPE
from placegrid.runtime import materialize_as_parquet
from tests.llm.corpus import junk, prose


def write_tables(spark, data_dir, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(2).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_docs = {i: prose(60 + 3 * i, i) for i in range(90)}
    low_quality_docs = {i: junk(i, i) for i in range(100, 130)}
    edge_case_docs = {
        200: None,
        201: "",
        202: clean_docs[80],
        203: clean_docs[81] + " Indeed.",
        204: f"{prose(200, 204)} {prose(25, 999)} {prose(50, 205)}",
        205: f"{prose(90, 206)} jo@mail.example.com {prose(90, 207)}",
        None: prose(100, 208),
    }
    rows = [
        *clean_docs.items(),
        *low_quality_docs.items(),
        *edge_case_docs.items(),
        (5, clean_docs[5]),
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=[
            (doc_id, text, None, "web", text and len(text) or None)
            for doc_id, text in rows
        ],
        labels=[
            (doc_id, int(doc_id in clean_docs), None)
            for doc_id in [*range(60), *range(100, 120)]
        ],
        benchmark=[(1, prose(25, 999)), (None, None)],
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").selectExpr(
        "*", "1 AS matches", "2 AS kept", "3 AS label"
    )
    remaining_ids = {doc_id for doc_id, _ in rows}
    expected_dtypes = docs_df.dtypes
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES,
        [{*low_quality_docs, 200, 201}, {202, 203}, {204}, set()],
    ):
        docs_df = materialize_as_parquet(stage(spark, docs_df, data_dir))
        remaining_ids -= dropped_ids
        assert (
            docs_df.dtypes == expected_dtypes
            and {row.doc_id for row in docs_df.collect()} == remaining_ids
        )
    assert docs_df.where("n_chars != length(text)").isEmpty()

    token_ids = defaultdict(list)
    for piece in (
        corpus_pipeline.pack_sequences(spark, docs_df, data_dir)
        .orderBy("piece")
        .collect()
    ):
        token_ids[piece.doc_id] += np.frombuffer(piece.ids, TOKEN_TYPE).tolist()
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
    expected = {
        **clean_docs,
        205: edge_case_docs[205].replace("jo@mail.example.com", "[EMAIL]"),
        None: edge_case_docs[None],
    }
    assert {
        doc_id: tokenizer.decode(tokens[:-1]) for doc_id, tokens in token_ids.items()
    } == expected


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, documents=[], labels=[], benchmark=[])
    assert corpus_pipeline.run(spark, data_dir).collect() == []
