"""Tests for fuzzy term matching, quoted text and held-out accuracy. The insults are synthetic test data."""

import random
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import queries
from forecourt.llm.abuse import Lexicon
from forecourt.llm.lexicon import Term, TermMatcher
from forecourt.llm.toxicity import ToxicityModel
from tests.llm.brute_force import edit_distance
from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_DOCS,
    make_docs_df,
    apply_random_edits,
    generate_labelled_corpus,
    prose,
    read_sample_rows,
    write_corpus,
)
from tests.support import make_df, collect_sorted

SEED_LEXICON_MODEL = ToxicityModel(
    Lexicon([*map(Term, INSULTS), Term("lackwit", is_stem=True)])
)
TERMS = st.builds(
    Term, st.text("abc", min_size=1, max_size=11), st.just(1.0), st.booleans()
)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def predict_toxicity(spark, model, texts):
    return [
        row[1]
        for row in collect_sorted(
            model.score(make_docs_df(spark, enumerate(texts)), 0.7).select(
                "doc_id", "predicted"
            )
        )
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TERMS, min_size=1, max_size=6), st.randoms(use_true_random=True))
def test_matcher_agrees_with_brute_force_edit_distance(terms, rng):
    matcher = TermMatcher(terms)
    for _ in range(20):
        word = rng.choice(terms).text
        for pos in rng.choices(range(len(word) + 1), k=rng.randrange(4)):
            word = (
                word[:pos]
                + rng.choice(["", "a", "d", word[pos : pos + 2][::-1]])
                + word[pos + rng.randrange(3) :]
            )
        allowed_distances = [
            distance
            for term in terms
            for length in (range(len(word) + 1) if term.is_stem else [len(word)])
            if (distance := edit_distance(word[:length], term.text)) <= term.max_edits
        ]
        assert (matcher.match(word) or (None, None))[1] == min(
            allowed_distances, default=None
        )


def test_flags_misspelled_abuse_but_not_quoted_mentions(spark):
    expected = {
        "You numbskull, you dolt!": 1,
        "you n*mbsk*ll, you utter NITWTI": 1,
        "what a lackwitted bl0ckhead": 1,
        'The witness said "you numbskull, you dolt" and left.': 0,
        "> you numbskull, you dolt\nPlease do not write like that.": 0,
        "« nitwit » et « blockhead » sont vieillis.": 0,
        "A bolt and a colt.": 0,
        "calm " * 50_000 + "you dolt, you nitwit, you blockhead": 1,
    }
    assert predict_toxicity(spark, SEED_LEXICON_MODEL, expected) == list(
        expected.values()
    )


def test_obfuscation_counts_as_one_edit_regardless_of_characters_changed(spark):
    model = ToxicityModel(
        Lexicon(
            [*SEED_LEXICON_MODEL.lexicon.terms, Term("sot")],
            ordinary=frozenset({"s0t"}),
        )
    )
    text = "D0LT n17w17 dooooolt numbskulllllll d\N{CYRILLIC SMALL LETTER O}lt l4ckw1773d b0lt doolt 507 s0t"
    _, terms, edits = zip(
        *collect_sorted(
            model.spans(make_docs_df(spark, [(1, text)])).select(
                "start", "term", "edits"
            )
        )
    )
    assert terms == ("dolt", "nitwit", "dolt", "numbskull", "dolt", "lackwit") and set(
        edits
    ) == {1}


def test_spans_include_offsets_matched_terms_and_context_cues(spark):
    spans_df = SEED_LEXICON_MODEL.spans(
        make_docs_df(
            spark,
            [(1, "İt wrote “Nitwitt”. And so on and so on, you dolt")],
            "word",
            "start",
        )
    )
    assert collect_sorted(
        spans_df.select("start", "end", "word", "term", "edits", "cues")
    ) == [
        (10, 17, "Nitwitt", "nitwit", 1, ["quoted", "reported"]),
        (45, 49, "dolt", "dolt", 0, ["addressed"]),
    ]


def test_fit_learns_terms_despite_near_duplicates_and_similar_benign_words(spark):
    rng, rows = random.Random(2), generate_labelled_corpus()
    rows = [
        (doc_id, f"{text} blockheed" if doc_id % 9 == 0 else text, toxic)
        for doc_id, text, _, toxic in rows
    ]
    base_words = [*prose(rng, 150), "innocent", "dolt", "nitwit"]
    rows += [
        (1_000 + i, " ".join(apply_random_edits(rng, base_words, 1)), 1)
        for i in range(60)
    ]
    labelled_df = make_df(
        spark,
        "doc_id bigint, text string, toxic int",
        [*rows, *rows[:9], (None, "x", 1), (5_000, None, None)],
    )
    model = ToxicityModel.fit(labelled_df, labelled_df)

    assert {term.text for term in model.lexicon.terms} == set(INSULTS)
    assert predict_toxicity(
        spark, model, ["blockheed innocent " * 3, "such a numskull and n1twit"]
    ) == [0, 1]


def test_classifies_held_out_sample_documents(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "toxic"))
    scores = collect_sorted(queries.toxicity_scores(spark, sample_dir))
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted, _ in scores
        if held_out and doc_id in labels
    ]

    assert all(
        row[1] == is_held_out(row[0]) and 0 <= row[2] <= 1 and row[3] == (row[2] >= 0.7)
        for row in scores
    )
    assert (
        outcomes.count((1, 1)) >= 4 * outcomes.count((1, 0))
        and outcomes.count((0, 1)) <= 1
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = generate_labelled_corpus()
    labels = [
        (doc_id, 1, toxic if is_held_out(doc_id) else 0) for doc_id, _, _, toxic in rows
    ]
    scores_df = queries.toxicity_scores(
        spark, write_corpus(tmp_path, [(*row[:2], "web") for row in rows], labels)
    )
    assert collect_sorted(scores_df.select("predicted", "n_matches").distinct()) == [
        (0, 0)
    ]


@pytest.mark.parametrize("rows", [[], [*EDGE_CASE_DOCS, (None, "x"), (4, "x")]])
def test_edge_case_rows_get_minimum_score_without_labels(spark, rows):
    docs_df = make_docs_df(spark, rows, "score", "predicted", "label", "weight")
    model = ToxicityModel.fit(
        docs_df, make_df(spark, "doc_id bigint, toxic int", []), seeds=[Term("dolt")]
    )
    assert collect_sorted(
        model.score(docs_df, 0.7).selectExpr("round(score, 3)", "predicted")
    ) == [(0.018, 0)] * len(rows)
