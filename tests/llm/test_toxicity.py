"""Toxicity scoring and deobfuscation tests. The insults and their obfuscated forms are synthetic."""

import random

import pyarrow as pa
import pytest

from pacetally.llm.corpus import LABELS
from pacetally.llm.deobfuscation import Deobfuscator, count_ngrams
from pacetally.llm.queries import toxicity_scores
from pacetally.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_substitutions,
    words,
)
from tests.support import assert_rows_equal, create_df, collect_sorted_rows

INSULTS = ["idiot", "loser", "stupid", "worthless"]


@pytest.fixture(scope="module")
def model(spark):
    rng, examples = random.Random(1), []
    for seed in range(300):
        doc_words = (
            words(seed, 60)
            + ["good", "letter"]
            + rng.choices(INSULTS, k=3 * (seed % 5 == 0))
        )
        examples.append(
            (" ".join(rng.sample(doc_words, len(doc_words))), seed % 5 == 0)
        )
    examples += [
        (with_substitutions(f"{generate_text('family')} idiot loser", [7], seed), True)
        for seed in range(200)
    ]
    labels = [
        (doc_id, 1, int(is_toxic)) for doc_id, (_, is_toxic) in enumerate(examples)
    ] + [(None, 1, 1), (9001, 1, None)]
    docs = create_documents_df(
        spark, [*enumerate(text for text, _ in examples), *EDGE_CASE_TEXTS]
    )
    return fit_toxicity(docs, create_df(spark, labels, LABELS.schema))


@pytest.mark.parametrize(
    ("disguised", "restored"),
    [
        ("you 1d10t", "you idiot"),
        ("w0r7h1e$$ l()ser", "worthless loser"),
        ("you s t u p i d loser", "you stupid loser"),
        ("i.d.i.o.t l-o-s-e-r", "idiot loser"),
        ("stuuuuupid looooserrr", "stupid loser"),
        ("5 t u u u p 1 d", "stupid"),
        ("lоsеr id​iot", "loser idiot"),
        ("a good letter from 2025 costs $40.", "a good letter from 2025 costs $40."),
    ],
)
def test_restores_obfuscated_text_and_preserves_plain_text(model, disguised, restored):
    assert model.restore_texts(pa.array([disguised])).to_pylist() == [restored]


def test_prefilter_does_not_skip_restorable_words(model):
    rng = random.Random(2)
    obfuscated = [
        f" {word[:pos]}{rng.choice([word[pos], *'o0.é!'])}{word[pos:]}"
        for word in INSULTS * 9
        for pos in range(5)
    ]
    assert model.restore_texts(pa.array(obfuscated)).to_pylist() == list(
        map(model.deobfuscator.restore, obfuscated)
    )


def test_obfuscation_does_not_change_toxicity_score(spark, model):
    docs = create_documents_df(
        spark,
        [
            (1, f"{generate_text(1, 30)} stupid idiot"),
            (2, f"{generate_text(1, 30)} $7up1d i d i o t"),
        ],
    )
    (plain_score,), (obfuscated_score,) = collect_sorted_rows(
        score_toxicity(docs, model).select("score")
    )
    assert plain_score == obfuscated_score > 0.5


def test_drops_long_document_with_toxic_suffix_and_keeps_edge_cases(spark, model):
    toxic_text = f"{generate_text('rant', 30_000)} {' '.join(INSULTS * 3)}"
    clean_rows = [*EDGE_CASE_TEXTS, (1, generate_text("family")), (2, "z" * 20_000)]
    assert_rows_equal(
        drop_toxic(
            create_documents_df(spark, [*clean_rows, (None, toxic_text)]), model
        ),
        collect_sorted_rows(create_documents_df(spark, clean_rows)),
    )


def test_model_trained_without_toxic_examples_keeps_all_rows(spark):
    docs = create_documents_df(spark, [(1, "idiot"), (2, None)])
    assert (
        drop_toxic(
            docs, fit_toxicity(docs, create_df(spark, [], LABELS.schema))
        ).count()
        == 2
    )


def test_held_out_recall_and_false_positive_rate(spark, large_dir):
    scored_df = (
        toxicity_scores(spark, large_dir)
        .where("held_out")
        .join(LABELS.read(spark, large_dir), "doc_id")
    )
    positive_rate_by_label = dict(
        collect_sorted_rows(scored_df.groupBy("toxic").avg("predicted"))
    )
    assert positive_rate_by_label[1] >= 0.9 and positive_rate_by_label[0] <= 0.01


def test_restores_symbol_only_words_and_trailing_symbols_but_not_numbers_or_punctuation():
    texts = [
        f"{generate_text(seed, 60)} ass idiot fool maniac loser" for seed in range(100)
    ]
    model = ToxicityModel(Deobfuscator(count_ngrams(pa.array(texts))))
    obfuscated_cases = {
        "you @$$": "you ass",
        "4$$": "ass",
        "idio+": "idiot",
        "foo|": "fool",
        "mania(": "maniac",
    }
    plain_texts = [
        "loser!",
        "idiot!!!",
        "455",
        "1000",
        "$40.",
        "@$40",
        "$$$",
        "1 0 5 3",
        "1.2.3",
        "2025-01-07",
        "(1)",
        "+",
    ]
    assert model.restore_texts(
        pa.array([*obfuscated_cases, *plain_texts])
    ).to_pylist() == [*obfuscated_cases.values(), *plain_texts]
