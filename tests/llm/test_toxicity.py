"""Tests for grammar-based, clause-level toxicity scoring. All insults and threats are synthetic."""

import random
from collections import Counter

from orderlake.llm import queries
from orderlake.llm.toxicity import REJECT_THRESHOLD, ToxicityModel, fit_toxicity
from orderlake.llm.toxicity_grammar import CASCADE, Matcher, Symbol, arc_table
from tests.llm.support import (
    DOCUMENTS_DDL,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_values

LABELS_DDL = "doc_id long, label int"

TOXIC = [
    "You are an idiot.",
    "YOU’RE a complete moron!",
    "I will kill you",
    "Kill yourself.",
    "I said you are an idiot.",
    "It is not hard, but you are an idiot.",
    'A 5" nail. You worthless loser.',
    "Ich töte dich.",
]
HARMLESS = [
    "You are not an idiot.",
    "I will never hurt you.",
    "They said you are an idiot.",
    'The note read "I will kill you".',
    "Kill the process before you leave.",
    "Too much salt can hurt you.",
    "Thank you. That was a stupid mistake of mine.",
    "Scumble is a painting technique.",
]


def test_composed_arc_table_matches_sequential_transducers():
    symbols = random.Random(0).choices(
        list(Symbol), [8] + [1] * (len(Symbol) - 1), k=20_000
    )
    expected = [(symbol, 1.0) for symbol in symbols]
    for transducer in CASCADE:
        state = None
        for i, (symbol, weight) in enumerate(expected):
            state, output_symbol, factor = transducer(state, symbol)
            expected[i] = (output_symbol, weight * factor)

    state = 0
    for symbol, expected_arc in zip(symbols, expected):
        state, *arc = arc_table()[state][symbol]
        assert tuple(arc) == expected_arc


def test_default_model_handles_targets_negation_and_reported_speech(spark):
    filtered = ToxicityModel().filter(documents(spark, TOXIC + HARMLESS))

    assert sorted(collect_values(filtered, "text")) == sorted(HARMLESS)


def test_matcher_returns_clause_spans():
    text = "İyi 😀 day. You stupid idiot; we will hurt you\nBye"
    _, clauses = Matcher(ToxicityModel().insults).match(text)

    assert [
        (text[start:end], kind, weight) for start, end, kind, weight in clauses
    ] == [
        ("You stupid idiot", "insult", 4.5),
        ("we will hurt you", "threat", 3.0),
    ]


def test_fit_learns_new_insults_and_stems_but_ignores_duplicated_text(spark):
    duplicates = [f"{generate_text('copied')} quokka snarfle{n}" for n in range(40)]
    toxic = [
        f"{generate_text(n)} snarfle{n} {generate_text(-n, 9)} groxling"
        for n in range(1, 30)
    ] + duplicates
    texts = toxic + [generate_text(n + 100) for n in range(200)]
    labels = [(n, int(n < len(toxic))) for n in range(len(texts))]
    labels += [(None, 1), (0, None), (999, 1)]
    model = fit_toxicity(documents(spark, texts), make_df(spark, labels, LABELS_DDL))

    assert model.insults.keys() - ToxicityModel().insults.keys() == {
        "snarf*",
        "groxling",
    }
    unseen = documents(
        spark, ["Snarfing groxling.", "Your groxlet.", "You are not a groxling."]
    )
    assert collect_values(model.filter(unseen), "doc_id") == [1, 2]


def test_predicts_held_out_toxicity_labels(spark, large_dir):
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    scored = (
        queries.toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    confusion_matrix = Counter(
        map(tuple, scored.select("toxic", "predicted").collect())
    )

    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * (
        confusion_matrix[0, 0] + confusion_matrix[0, 1]
    )


def test_edge_case_rows_score_below_threshold_and_preserve_other_columns(spark):
    docs = with_conflicting_columns(make_df(spark, edge_case_rows(), DOCUMENTS_DDL))
    model = fit_toxicity(
        docs, make_df(spark, [(900, 0), (903, 0), (904, 0), (905, 1)], LABELS_DDL)
    )
    scored = model.score(docs)

    assert all(
        0 < score < REJECT_THRESHOLD for score in collect_values(scored, "score")
    )
    assert Counter(scored.drop("score", "clauses").collect()) == Counter(
        docs.drop("score", "clauses").collect()
    )


def test_empty_input_returns_default_model_and_no_scores(spark):
    docs = documents(spark, [])
    model = fit_toxicity(docs, make_df(spark, [], LABELS_DDL))

    assert model == ToxicityModel()
    assert model.score(docs).collect() == []
