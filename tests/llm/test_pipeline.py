"""End-to-end tests that each corpus pipeline stage removes exactly the expected documents."""

import random
from collections import Counter

from pyspark.sql.functions import lit

import corpus_pipeline
from forecourt.runtime import materialize
from tests.llm.brute_force import piece_model
from tests.llm.corpus import (
    apply_random_edits,
    generate_labelled_corpus,
    prose,
    write_corpus,
)


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path):
    rng = random.Random(8)
    rows = generate_labelled_corpus()
    original = prose(rng, 300)
    unlabelled = [
        None,
        "",
        *(
            " ".join(apply_random_edits(rng, original, num_edits))
            for num_edits in (1, 0, 0, 2)
        ),
    ]
    texts = dict([row[:2] for row in rows] + list(enumerate(unlabelled, start=1_000)))
    docs = [
        (doc_id, text, ["books", "web", None][doc_id % 3])
        for doc_id, text in texts.items()
    ]
    data_dir = write_corpus(
        tmp_path, docs + docs[:30], [(row[0], *row[2:]) for row in rows]
    )

    colliding_columns = (
        "score",
        "predicted",
        "keep",
        "kept",
        "rate",
        "copies",
        "given",
        "own",
        "ids",
        "with.dot",
    )
    current_df = input_df = spark.read.parquet(
        f"{data_dir}/documents.parquet"
    ).withColumns(dict.fromkeys(colliding_columns, lit("x")))
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert current_df.dtypes == input_df.dtypes and set(current_df.first()[3:]) == {
            "x"
        }
        current_df = materialize(stage(spark, current_df, data_dir), name)
        ids_by_stage[name] = Counter(
            row.doc_id for row in current_df.select("doc_id").collect()
        )

    clean_ids = {doc_id for doc_id, _, quality, toxic in rows if quality and not toxic}
    assert texts.keys() - ids_by_stage["toxicity"] == {
        doc_id for doc_id, _, _, toxic in rows if toxic
    }
    assert set(ids_by_stage["quality"]) == clean_ids | {1_002, 1_003, 1_004, 1_005}
    assert ids_by_stage["near_duplicates"] == Counter(clean_ids | {1_002})
    source_counts = Counter(doc_id % 3 for doc_id in ids_by_stage["mixing"].elements())
    assert (
        ids_by_stage["mixing"].keys() <= ids_by_stage["near_duplicates"].keys()
        and source_counts[0] > 2 * source_counts[1] > 2 * source_counts[2]
    )
    assert ids_by_stage["sentencepiece"] == ids_by_stage["mixing"]
    assert all(
        row.ids == piece_model().encode(texts[row.doc_id])
        for row in current_df.collect()
    )


def test_empty_corpus_produces_no_rows(spark, empty_corpus):
    result = corpus_pipeline.run(spark, empty_corpus)
    assert (
        result.columns == ["doc_id", "source", "n_tokens", "ids"] and result.isEmpty()
    )
