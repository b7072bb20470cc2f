"""All insults and threats in this module are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeloom.llm.queries import document_toxicity, table
from lakeloom.llm.toxicity import grammar
from lakeloom.llm.toxicity.clauses import find_clauses
from lakeloom.llm.toxicity.grammar import INPUT_SYMBOLS, Symbol, Term, clause_machine
from lakeloom.llm.toxicity.lexicon import SEED_LEXICON
from lakeloom.llm.toxicity.scoring import ToxicityModel, score_toxicity, train_toxicity
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import generate_text, words

AIMED_INSULT = Term.INSULT | Term.TARGETED
AGAIN = Term.INSULTS_AGAIN


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You are an IDIOT.", [AIMED_INSULT]),
        ("Take out the trash. You did", [Term.INSULT]),
        ("you stupid, worthless clown", [AIMED_INSULT | AGAIN]),
        ("You aren’t an idiot", [AIMED_INSULT | Term.NEGATED]),
        ("No, you idiot", [AIMED_INSULT]),
        ("not a fool but a liar", [Term.INSULT | Term.NEGATED, Term.INSULT | AGAIN]),
        ("I'll hurt you!", [Term.THREAT | Term.TARGETED]),
        ("I will never hurt you", [Term.THREAT | Term.TARGETED | Term.NEGATED]),
        ("kill the process", [Term.HARM]),
        (
            "Kim said you are a loser. You loser",
            [AIMED_INSULT | Term.REPORTED, AIMED_INSULT | AGAIN],
        ),
        (
            "“Stop. You moron” it read\nidiot—you",
            [AIMED_INSULT | Term.REPORTED, AIMED_INSULT | AGAIN],
        ),
        ("A skilled classic", []),
    ],
)
def test_find_clauses_returns_expected_term_flags(text, terms):
    actual = find_clauses(
        pa.array([f"{text}\nThe end", None, text]), SEED_LEXICON, clause_machine()
    )["clauses"]
    assert [
        [clause["terms"] for clause in clauses] for clauses in actual.to_pylist()
    ] == [terms, [], terms]


@given(st.lists(st.sampled_from(INPUT_SYMBOLS), min_size=1, max_size=30))
@settings(deadline=None)
def test_composed_transducer_matches_sequential_stages(symbols):
    expected, tape = [0] * len(symbols), list(symbols)
    stages = [grammar.INSULTS, grammar.THREATS, grammar.TARGETS]
    stages += [grammar.NEGATIONS, grammar.REPORTED_SPEECH, grammar.CLAUSES]
    for state, transition in stages:
        for index, symbol in enumerate(tape):
            state, tape[index], weight = transition(state, symbol)
            expected[index] |= weight
    assert clause_machine().run(np.array(symbols)).tolist() == expected


def test_state_resets_at_end_of_text():
    assert {arcs[Symbol.TEXT_END] for arcs in clause_machine().next_states} == {0}


def test_model_without_labels_flags_only_targeted_abuse(documents, frame):
    model = train_toxicity(
        documents([(1, "text")]),
        frame("doc_id long, toxic int", (1, None), (2, 1), (None, 1)),
    )
    assert model == ToxicityModel()
    long_toxic_text = generate_text(random.Random(0), 200_000) + " I will kill you"
    benign_texts = [
        None,
        "",
        "You are not an idiot",
        'It says "you idiot"',
        "Take out the trash",
    ]
    rows = [
        *enumerate(benign_texts),
        (7, "You idiot"),
        (7, "You idiot"),
        (None, long_toxic_text),
    ]
    scored_df = score_toxicity(documents(rows), model)
    assert collect_sorted_rows(scored_df.filter("predicted = 1"), "doc_id") == [
        (None,),
        (7,),
        (7,),
    ]
    assert scored_df.filter("score > 0 AND score < 1").count() == len(rows)
    assert score_toxicity(documents([]), model).collect() == []


def test_training_adds_new_insults_and_prunes_benign_seed_terms(documents, frame):
    rng = random.Random(1)

    def make_text(toxic):
        insults = " ".join(f"grumb{word}" for word in words(rng, 2 * toxic, "south"))
        return f"{generate_text(rng, 50)} Take out the trash. {insults}"

    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    docs_df = documents((doc_id, make_text(toxic)) for doc_id, toxic in labels)
    model = train_toxicity(
        docs_df,
        frame("doc_id long, toxic int", *labels[:250], labels[0]),
        most_labelled=200,
    )
    assert set(model.lexicon) ^ set(SEED_LEXICON) == {"grumb*", "trash"}
    assert (
        collect_sorted_rows(score_toxicity(docs_df, model), "doc_id", "predicted")
        == labels
    )


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = (
        document_toxicity(spark, data_dir)
        .filter("held_out")
        .join(table(spark, data_dir, "labels"), "doc_id")
    )
    predicted, toxic = np.array(
        collect_sorted_rows(held_out_df, "predicted", "toxic")
    ).T
    assert (predicted & toxic).sum() > 0.95 * predicted.sum()
    # The recall threshold is lower because 5% of texts labelled toxic are only a few words long, with no distinguishing terms.
    assert (predicted & toxic).sum() > 0.93 * toxic.sum()
