"""Test toxicity detection: the automaton against a reference edit distance, and the model on held-out labels.

All insults and sentences in this module are synthetic.
"""

import math
import re
from functools import cache
from itertools import compress

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobloom.llm import lexicon, queries, toxicity
from jobloom.llm.lexicon import STEM_MARKER, FuzzyLexicon, allowed_edits, passes_for
from jobloom.llm.spellings import SpellingMatcher
from jobloom.llm.toxicity import SEED_TERMS, THRESHOLD, ToxicityModel
from jobloom.llm.toxicity_training import fit_toxicity_model
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, records, read_sample_table


@cache
def distance(one, other):
    if not one or not other:
        return len(one + other)
    substitution_cost = distance(one[1:], other[1:]) + (
        not passes_for(other[0], one[0])
    )
    transposition_cost = (
        distance(one[2:], other[2:]) + 1
        if len(one) > 1 and one[1::-1] == other[:2]
        else substitution_cost
    )
    return min(
        substitution_cost,
        transposition_cost,
        distance(one[1:], other) + 1,
        distance(one, other[1:]) + 1,
    )


def find_reference_match(terms, word):
    matches = []
    for term_index, term in enumerate(terms):
        is_stem = term.endswith(STEM_MARKER)
        edits = (
            distance(term[:-1], word[: len(term) - 1])
            if is_stem
            else distance(term, word)
        )
        if edits <= allowed_edits(term):
            matches.append((edits, is_stem, -len(term), term_index))
    return (min(matches)[3], min(matches)[0]) if matches else None


TERMS = st.builds(
    str.__add__,
    st.text("abc", min_size=2, max_size=10),
    st.sampled_from(["", "", STEM_MARKER]),
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(TERMS, max_size=12), st.lists(st.text("abcd*4á", max_size=11), max_size=30)
)
def test_automaton_matches_reference_edit_distance(terms, words):
    automaton = FuzzyLexicon(terms)
    transposed = [
        term[0] + term[2:0:-1] + term[3:]
        for term in (term.strip(STEM_MARKER) for term in terms)
    ]
    for word in (
        *words,
        *transposed,
        *(
            term.strip(STEM_MARKER)[1:] + suffix
            for term in terms
            for suffix in ("", "d", "ad")
        ),
    ):
        assert automaton[word] == find_reference_match(terms, word)


def test_state_cache_eviction_preserves_matches(monkeypatch):
    monkeypatch.setattr(lexicon, "_MEMO_ENTRIES", 1)
    automaton = FuzzyLexicon(SEED_TERMS)
    for word in ("id1ot", "imbecil", "table", "scumbagg", "id1ot"):
        assert automaton[word] == find_reference_match(SEED_TERMS, word)


def test_wrong_first_letter_matches_only_without_other_edits():
    expected = {
        "bathetic": (0, 1),
        "apthetic": (0, 1),
        "patetik": (0, 2),
        "athletic": None,
    }
    assert {word: SpellingMatcher(["pathetic"])[word] for word in expected} == expected


def test_flags_misspelled_abuse_but_not_quotations(spark):
    expected = {
        "You stupid idiot.": True,
        "you st*pid id1ot": True,
        "You ＳＴＵＰＩＤ morron!!": True,
        f"{prose(1, 60_000)} You stupid idiot, you moron, you loser.": True,
        'An unclosed " mark does not excuse you, stupid idiot.': True,
        'She said "you stupid idiot" and regretted it.': False,
        f'"{prose(2, 100)} you stupid idiot {prose(3, 100)}"': False,
        "Keep your word, idiot": True,
        "The word idiot once was a medical term.": False,
        "Thank you for the kind note.": False,
    }
    scores = collect_by_doc_id(
        ToxicityModel.from_terms().rate(create_documents_df(spark, list(expected))),
        "score",
    )
    assert [scores[doc_id] >= THRESHOLD for doc_id in range(len(expected))] == list(
        expected.values()
    )


def get_flagged_texts(spark, texts):
    scores = collect_by_doc_id(
        ToxicityModel.from_terms().rate(create_documents_df(spark, texts)), "score"
    )
    return [text for doc_id, text in enumerate(texts) if scores[doc_id] >= THRESHOLD]


def test_flags_obfuscated_terms(spark):
    transposed_and_elongated = [
        "stpuid",
        "idoit",
        "stuuuupid",
        "idiooooot",
        "assssshole",
    ]
    confusables = [
        "5tup1d",
        "1d10t",
        "105er",
        "$cum",
        "@idiot",
        "stüpíd",
        "\u0455tu\u0440id",
    ]
    masked_and_split = [
        "f**k",
        "b***h",
        "s.t.u.p.i.d",
        "i d i o t",
        "m-o-r-o-n",
        "stu\u200bp\u200bid",
        "id\xadi\xadot",
    ]
    texts = [
        f"Go away, you {word}."
        for word in (*transposed_and_elongated, *confusables, *masked_and_split)
    ]
    assert get_flagged_texts(spark, texts) == texts


def test_does_not_flag_benign_words_similar_to_toxic_terms(spark):
    texts = [
        "Come closer, you will lose the lower one.",
        "You can use this idiom if you pitch a batch.",
        "You are ducking, and your banker wanders under the moon.",
        "Your codes are 10537 and 1 0 5 3 7, and your product is a*b*c*d.",
        "you " + "a" * 200_000 + " b" * 100_000 + " c" + "*" * 100_000,
    ]
    assert get_flagged_texts(spark, texts) == []


def test_single_quotes_and_blockquotes_mark_quotations_but_apostrophes_do_not(spark):
    quoted = [
        "A fan shouted 'you stupid idiot' at the referee.",
        "A fan shouted ‘you’re a stupid idiot!’ at the referee.",
        "Please do not talk like this:\n> you stupid idiot",
    ]
    abusive = [
        "Don't, you stupid idiot, it isn't yours.",
        "The dogs' bowl, you stupid idiot, not the cats' bowl.",
        "> I like it\nyou stupid idiot",
        "2 > 1, you stupid idiot",
    ]
    assert get_flagged_texts(spark, quoted + abusive) == abusive


def test_handles_nulls_duplicates_and_empty_input(spark):
    model = ToxicityModel.from_terms()
    docs_df = with_clashing_columns(
        create_documents_df(
            spark, [None, "", (None, "fine"), (None, "fine"), "you stupid idiot"]
        )
    )
    scored_rows = records(model.rate(docs_df))
    assert sorted(row["terms"] for row in scored_rows) == [
        [],
        [],
        [],
        [],
        ["idiot", "stupid"],
    ]
    assert len({row["score"] for row in scored_rows}) == 2 and all(
        0 < row["score"] <= 1 for row in scored_rows
    )
    assert_same_rows(model.keep_civil(docs_df), docs_df.filter("NOT doc_id <=> 4"))
    assert model.rate(create_documents_df(spark, [])).isEmpty()


def create_labels_df(spark, rows):
    return with_clashing_columns(spark.createDataFrame(rows, "doc_id long, toxic int"))


def test_learns_stems_without_overfitting_to_duplicated_toxic_text(spark):
    texts = [
        prose(n)
        + f" zorgle{'abcdefg'[n % 7]} and zorgle{'hijkl'[n % 5]}" * (n % 8 == 0)
        for n in range(160)
    ]
    near_duplicates = [f"{prose(999, 300)} harmless zorglea {n}" for n in range(200)]
    labels_df = create_labels_df(
        spark,
        [(n, int(n % 8 == 0 or n >= 160)) for n in range(360)]
        + [(1, None), (None, 1), (0, 0)],
    )
    model = fit_toxicity_model(
        with_clashing_columns(create_documents_df(spark, texts + near_duplicates)),
        labels_df,
    )
    eval_texts = [
        f"{prose(500)} zorglezzz or zorglewww",
        f"{prose(501)} harmless harmless harmless",
        prose(999, 300),
    ]
    scores = collect_by_doc_id(
        model.rate(create_documents_df(spark, eval_texts)), "score"
    )
    assert scores[0] >= THRESHOLD and max(scores[1], scores[2]) < 0.2


def test_learns_terms_of_any_length(spark):
    long_stem = "donaudampfschiffskapitaensdepp"
    insults = [
        "xq xq",
        f"{long_stem}a {long_stem}b",
        f"{long_stem}c {long_stem}d",
        "z" * 2000,
    ]
    texts = [f"{prose(n)} {insults[n // 5 % 4] * (n % 5 == 0)}" for n in range(400)]
    labels_df = create_labels_df(
        spark, [(n, int(n % 5 == 0)) for n in range(400)] + [(400, 0)]
    )
    model = fit_toxicity_model(
        create_documents_df(spark, [*texts, "filler " * 50_000]), labels_df
    )
    assert {"xq", long_stem + STEM_MARKER, insults[3]} <= set(
        model.terms
    ) and f"x{STEM_MARKER}" not in model.terms


def test_allowlists_similar_benign_word_and_still_flags_typos(spark):
    texts = [
        f"{prose(n)} {('blorfle blorfle', 'blorfie', '', '', '')[n % 5]}"
        for n in range(200)
    ]
    model = fit_toxicity_model(
        create_documents_df(spark, texts),
        create_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(200)]),
    )
    scores = collect_by_doc_id(
        model.rate(create_documents_df(spark, ["you blorfie", "you blorffle"])), "score"
    )
    assert (
        "blorfie" in model.ordinary_words and scores[0] < 0.2 and scores[1] >= THRESHOLD
    )


def test_labels_determine_whether_quotations_are_flagged(spark):
    texts = [
        f"{prose(n, 40)} {('idiot moron', '“idiot moron”', '', '')[n % 4]}"
        for n in range(200)
    ]
    strict_model = fit_toxicity_model(
        create_documents_df(spark, texts),
        create_labels_df(spark, [(n, int(n % 4 < 2)) for n in range(200)]),
    )
    quotation_df = create_documents_df(spark, [f"{prose(500, 40)} “idiot moron”"])
    assert (
        strict_model.coefficients[3] > 1
        and strict_model.keep_civil(quotation_df).isEmpty()
    )
    assert not ToxicityModel.from_terms().keep_civil(quotation_df).isEmpty()


@pytest.fixture(scope="module")
def model(spark, sample_root):
    folder = str(sample_root / "sf0.1")
    return queries.train_toxicity_model(queries.read_documents(spark, folder), folder)


TYPO_GENERATORS = {
    "wrong first letter": lambda word: f"y{word[1:]}",
    "wrong middle letter": lambda word: f"{word[: len(word) // 2]}y{word[len(word) // 2 + 1 :]}",
    "wrong last letter": lambda word: f"{word[:-1]}q",
    "surplus letter": lambda word: f"{word[:2]}y{word[2:]}",
    "first two swapped": lambda word: word[1::-1] + word[2:],
}


@pytest.mark.parametrize("typo", TYPO_GENERATORS.values(), ids=TYPO_GENERATORS)
def test_flags_90_percent_of_true_positives_after_typo_injection(
    spark, sample_root, model, typo
):
    matcher = SpellingMatcher(model.terms, model.ordinary_words)

    def inject_typo(match):
        return typo(match[0]) if matcher[match[0].lower()] else match[0]

    toxic_ids = {
        row["doc_id"]
        for row in read_sample_table(sample_root / "sf0.1", "labels")
        if row["toxic"]
    }
    texts = [
        row["text"]
        for row in read_sample_table(sample_root / "sf0.1", "documents")
        if row["doc_id"] in toxic_ids
    ]
    true_positives = [
        row["text"]
        for row in records(model.rate(create_documents_df(spark, texts)))
        if row["score"] >= THRESHOLD
    ]
    false_negatives_df = model.keep_civil(
        create_documents_df(
            spark, [re.sub(r"\w+", inject_typo, text) for text in true_positives]
        )
    )
    assert false_negatives_df.count() <= 0.1 * len(true_positives)


def test_trained_model_flags_typos_and_scores_match_brute_force(
    spark, sample_root, model
):
    folder = str(sample_root / "sf0.1")
    misspelled_df = create_documents_df(
        spark, ["you are pathetik", "you are pathtic", "you are worthles"]
    )
    assert model.trust[:, 0].all() and model.keep_civil(misspelled_df).isEmpty()

    matcher = SpellingMatcher(model.terms, model.ordinary_words)
    scores = collect_by_doc_id(queries.toxicity_scores(spark, folder), "score")
    for row in read_sample_table(folder, "documents"):
        tokens = toxicity.tokenize(row["text"] or "")
        quoted_positions = toxicity._find_quoted_positions(tokens)
        matches = [
            (pos, matcher[token]) for pos, token in enumerate(tokens) if matcher[token]
        ]
        weights = {
            pos: model.trust[match]
            / (tokens.count(tokens[pos]) if match[1] == 2 else 1)
            for pos, match in matches
        }
        context_flags = {
            pos: toxicity._get_context_flags(tokens, pos, pos in quoted_positions)
            for pos in weights
        }
        match_scores = {
            pos: weights[pos]
            * math.prod(compress(toxicity.CONTEXT_WEIGHTS, context_flags[pos]))
            for pos in weights
        }
        context_ratios = [
            sum(weights[pos] * context_flags[pos][n] for pos in weights)
            / (sum(weights.values()) + 1)
            for n in range(3)
        ]
        window_scores = [
            sum(score for pos, score in match_scores.items() if 0 <= pos - start < 200)
            for start in match_scores
        ]
        density = 100 * sum(match_scores.values()) / (len(tokens) + 50)
        logit = model.coefficients @ [
            1,
            math.log1p(max(window_scores, default=0)),
            math.log1p(density),
            *context_ratios,
        ]
        assert scores[row["doc_id"]] == pytest.approx(
            1 / (1 + math.exp(-logit)), abs=1e-6
        )


@pytest.mark.parametrize("rows", [[], [(0, 1)], [(0, 0), (7, 1)]])
def test_falls_back_to_seed_terms_when_a_class_is_missing(spark, rows):
    assert (
        fit_toxicity_model(
            create_documents_df(spark, [None, "text"]), create_labels_df(spark, rows)
        ).terms
        == SEED_TERMS
    )


def test_precision_and_recall_on_held_out_documents(spark, sample_root):
    folder = str(sample_root / "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_table(folder, "labels")
    }
    rows = [
        row
        for row in records(queries.toxicity_scores(spark, folder).filter("held_out"))
        if row["doc_id"] in labels
    ]
    true_positives = sum(row["predicted"] and labels[row["doc_id"]] for row in rows)
    assert true_positives >= 0.97 * sum(row["predicted"] for row in rows)
    assert true_positives >= 0.9 * sum(labels[row["doc_id"]] for row in rows)


def test_held_out_labels_do_not_leak_into_training(spark, small_samples, tmp_path):
    scores_df = queries.toxicity_scores(spark, small_samples)
    labels_df = spark.read.parquet(f"{small_samples}/labels.parquet").join(
        scores_df, "doc_id"
    )
    labels_df.selectExpr(
        "doc_id", "IF(held_out, 1 - toxic, toxic) AS toxic"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_documents(spark, small_samples).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), scores_df)
