"""All addresses, numbers and names in these tests are synthetic."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from statistics import mean

import pytest
from pyspark.sql.functions import col, length

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    load_sample_rows,
    with_extra_columns,
)
from tests.support import assert_same_rows, data_dir, get_query_plan
from tillscope.llm import queries
from tillscope.llm.personal_data import mask_spans, personal_spans, spelled
from tillscope.llm.sanitisation import CORPUS_STRICTNESS, find_revealing_terms, sanitise
from tillscope.scaling.scratch import materialize


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    reversed_digits = extract_digits(value)[::-1]
    return (
        12 <= len(reversed_digits) <= 19
        and sum(
            reversed_digits[::2]
            + [sum(divmod(2 * d, 10)) for d in reversed_digits[1::2]]
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return ",".join(label for *_, label in sorted(spans))


def test_spans_match_reference_regexes(spark):
    fragments = [*"01.-+ @_(😀é\n", "a@b.c", "255", "256", "007", ".1.2.3"]
    fragments += ["4111 1111 1111 1111", "+1 (555) 010-0199", "000000"]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=size))
        for size in [*range(25)] * 80 + [128, 129, 3000]
    ]
    result = documents(spark, texts).select(
        "text", spelled(personal_spans(col("text")))
    )
    assert_same_rows(result, [(text, reference_spans(text)) for text in texts])


def test_long_runs_avoid_stack_overflow_and_quadratic_time(spark):
    cases = {
        "7" * 300_000 + " a@b.c": "7" * 300_000 + " [EMAIL]",
        "a@" + "b." * 100_000 + "c": "[EMAIL]",
        "é 10.0.0.1," * 20_000: "é [IP]," * 20_000,
        "\ufeffx@y.z\ufeff +4111 1111 1117 😀 1.2.3.4@a.bc!": "\ufeff[EMAIL]\ufeff [PHONE] 😀 [EMAIL]!",
    }
    cleaned = documents(spark, list(cases)).select(
        mask_spans(col("text"), personal_spans(col("text")))
    )
    assert [text for text, in cleaned.collect()] == list(cases.values())


def make_quasi_identifier_corpus():
    """Build a corpus where a surname and a place occur only with one email address, and `oboe` occurs mostly with it."""
    entity_texts = [
        f"{word} Quixby of Karrowfen, oboe: QB@mail.example"
        for word in ("ka", "lo", "mi")
    ]
    duplicates = ["ka Zunder z@mail.example"] * 5
    return (
        entity_texts
        + duplicates
        + ["an oboe of ka: mail karst example"]
        + [generate_text(seed, 30) for seed in range(60)]
    )


def test_uniquely_identifying_terms_are_generalised_or_redacted(spark):
    texts = make_quasi_identifier_corpus()
    expected = [
        f"{word} [REDACTED] of kar*, oboe: [EMAIL]" for word in ("ka", "lo", "mi")
    ]
    expected += ["ka [REDACTED] [EMAIL]"] * 5
    assert_same_rows(sanitise(documents(spark, texts)), enumerate(expected + texts[8:]))


def test_stricter_threshold_masks_terms_in_texts_without_the_entity(spark):
    cleaned = dict(
        sanitise(
            documents(spark, make_quasi_identifier_corpus()), strictness=1.2
        ).collect()
    )
    assert (
        "oboe" not in cleaned[8]
        and cleaned[8].startswith("an ")
        and cleaned[9] == make_quasi_identifier_corpus()[9]
    )


def test_masks_name_next_to_address_but_not_distant_rare_word(spark):
    filler = generate_text(0, 60)
    texts = [
        f"Wimbrel {filler} Quixby qb@mail.example",
        f"10.9.8.7 Zunder {filler} Snipe",
        filler,
    ]
    expected = [
        f"Wimbrel {filler} [REDACTED] [EMAIL]",
        f"[IP] [REDACTED] {filler} Snipe",
        filler,
    ]
    assert_same_rows(sanitise(documents(spark, texts)), enumerate(expected))


def test_partially_identifying_name_is_flagged_with_and_without_personal_data(
    spark, tmp_path
):
    texts = [
        "Quixby ka qb@mail.example",
        "Quixby ka",
        *(f"ka {generate_text(seed, 10)}" for seed in range(60)),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.personal_data_spans(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.spans for row in rows if row.spans} == {
        0: "term:0:6,email:10:25",
        1: "term:0:6",
    }


def test_name_far_from_address_is_flagged_in_every_text_containing_it(spark, tmp_path):
    texts = [
        f"Quixby {'ka ' * 200}qb@mail.example",
        "ka quixby",
        *(f"ka {generate_text(seed, 10)}" for seed in range(60)),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.personal_data_spans(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.spans for row in rows if row.spans} == {
        0: "term:0:6,email:607:622",
        1: "term:3:9",
    }


def test_texts_are_not_shuffled_when_term_table_is_too_large_to_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tillscope.llm.documents.lookup_table", lambda df: materialize(df).hint("merge")
    )
    long_text = "".join(
        random.Random(0).choices(["ka ", "İ😀", " -- ", "QUIXBY\n", "quixby."], k=9000)
    )
    texts = [
        "Quixby ka qb@mail.example",
        long_text,
        *(f"ka {generate_text(seed, 10)}" for seed in range(60)),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.personal_data_spans(spark, str(tmp_path))
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", get_query_plan(result))
    assert shuffle_inputs and not any(
        re.search(r"\btext#", columns) for columns in shuffle_inputs
    )
    expected = ",".join(
        f"term:{match.start()}:{match.end()}"
        for match in re.finditer("QUIXBY|quixby", long_text)
    )
    assert {row.doc_id: row.spans for row in result.collect() if row.spans} == {
        0: "term:0:6,email:10:25",
        1: expected,
    }


def test_single_cooccurrence_masks_only_names_and_unique_words(spark):
    other_texts = [
        "Quixby oboe",
        *(f"ka mail example {generate_text(seed, 10)}" for seed in range(60)),
    ]
    cleaned = sanitise(
        documents(spark, ["Quixby oboe snipe7 qb@mail.example", *other_texts]),
        1.5,
        everywhere=False,
    )
    assert_same_rows(
        cleaned, enumerate(["[REDACTED] oboe [REDACTED] [EMAIL]", *other_texts])
    )


def test_distant_name_is_linked_by_independent_texts_but_not_near_duplicates(spark):
    first, second, third = (
        " ".join(f"{letter}{i}" for i in range(100)) for letter in "abc"
    )
    gap = "ka " * 100
    texts = [f"Quixby {body} {gap}qb@mail.example" for body in (first, second)]
    texts += [
        f"Zunder {body} {gap}z@mail.example"
        for body in (third, replace_random_words(third, 0, 5))
    ]
    expected = [
        re.sub(r"\S+@\S+", "[EMAIL]", text).replace("Quixby", "[REDACTED]")
        for text in texts
    ]
    assert_same_rows(
        sanitise(documents(spark, [*texts, "ka"])), enumerate([*expected, "ka"])
    )


def test_word_overlapping_an_address_is_fully_masked(spark):
    texts = ["équixby@mail.example", "équipe"]
    assert_same_rows(
        sanitise(documents(spark, texts)), enumerate(["[EMAIL]", "équipe"])
    )


def test_disclosure_scores_match_python_reference(spark):
    texts = [
        f"{generate_text(seed, 25)} topic{seed % 9} u{seed % 6 if seed < 30 else seed}@x.example"
        for seed in range(90)
    ]
    word_sets = [set(re.findall(r"\w+", text)) for text in texts]
    entities = [text.split()[-1] for text in texts]
    term_doc_counts = Counter(word for words in word_sets for word in words)
    entity_doc_counts = Counter(entities)
    nearby_pairs = {
        (match[0], entity)
        for text, entity in zip(texts, entities)
        for match in re.finditer(r"\w+", text)
        if match.start() >= text.index(entity) - 80
    }
    expected = {}
    cooccurrences = Counter(
        (w, e) for words, e in zip(word_sets, entities) for w in words
    )
    duplication_factors = {
        entity: mean(n for (_, other), n in cooccurrences.items() if other == entity)
        for entity in entity_doc_counts
    }
    for (term, entity), pair_count in cooccurrences.items():
        independent_count = math.floor(pair_count / duplication_factors[entity] + 0.5)
        pmi = math.log2(
            pair_count * 90 / term_doc_counts[term] / entity_doc_counts[entity]
        )
        is_distinctive = pair_count >= 2 or pair_count == term_doc_counts[term]
        is_linked = (
            (term, entity) in nearby_pairs
            and is_distinctive
            or independent_count >= 2
            and independent_count * pmi > math.log2(45)
        )
        if is_linked and pmi >= math.log2(90 / entity_doc_counts[entity]) / 1.5:
            expected[term] = max(pmi, expected.get(term, 0))
    result = find_revealing_terms(documents(spark, texts), strictness=1.5)
    assert len(expected) > 6 and {
        row.term: row.bits for row in result.collect()
    } == pytest.approx(expected)


def test_edge_case_rows_preserve_columns(spark):
    long_text = generate_text(1, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.cd",
        "a@b.cd",
        long_text,
        f"{long_text} Yarrowby 10.9.8.7",
        f"Yarrowby 10.9.8.7 {long_text}",
    ]
    docs = with_extra_columns(
        documents(spark, texts, [None] * len(texts)),
        "spans",
        "term",
        "text_key",
        "finding",
        "a.b",
    )
    cleaned = sanitise(docs.withColumn("n_chars", length("text")))
    expected = [
        *EDGE_CASE_TEXTS,
        "[EMAIL]",
        "[EMAIL]",
        long_text,
        f"{long_text} [REDACTED] [IP]",
        f"[REDACTED] [IP] {long_text}",
    ]
    assert_same_rows(
        cleaned,
        [
            (None, text, *["extra"] * 5, None if text is None else len(text))
            for text in expected
        ],
    )


def test_masks_adjacent_numbers(spark):
    cases = {
        "10.0.0.17 4111111111111111": "[IP] [NUMBER]",
        "+1 (555) 010-0199 4111111111111112": "[NUMBER] 4111111111111112",
        "+1 (555) 010-0199, 4111111111111111": "[PHONE], [CARD]",
    }
    assert_same_rows(sanitise(documents(spark, list(cases))), enumerate(cases.values()))


def test_masks_secret_assignments_but_not_keyword_mentions(spark):
    # These credentials are made up for the test.
    cases = {
        'ka token = "0123456789abcdef0123456789abcdef" lo': "ka [SECRET] lo",
        "API_KEY=madeUp0000madeUp1111==, 'password': 'not-a-real-one-12345'": "[SECRET], '[SECRET]",
        "a token: incomprehensibilities, secret = 42": "a token: incomprehensibilities, secret = 42",
    }
    assert_same_rows(sanitise(documents(spark, list(cases))), enumerate(cases.values()))


def test_names_have_wider_masking_window_than_other_rare_words(spark):
    distances = (0, 60, 132, 210)
    texts = [
        f"Q{chr(97 + n)}xby snipe{n} {'ka ' * (distance // 3)}u{n}@mail.example"
        for n, distance in enumerate(distances)
    ]
    cleaned = dict(sanitise(documents(spark, [*texts, "ka"])).collect())
    assert [("xby" in cleaned[n], "snipe" in cleaned[n]) for n in range(4)] == [
        (False, distance > 80) for distance in distances
    ]


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).collect() == []


def test_sample_spans_match_reference_without_python_udfs(spark):
    result = queries.personal_data_spans(spark, data_dir("sf0.01"))
    assert not any(
        keyword in get_query_plan(result)
        for keyword in ("EvalPython", "Arrow", "Pandas")
    )
    rows_by_id = {row.doc_id: row for row in result.collect()}
    docs = queries.read_table(spark, data_dir("sf0.01"), "documents")
    terms = {
        row.term
        for row in find_revealing_terms(
            docs, CORPUS_STRICTNESS, near_chars=None
        ).collect()
    }
    for document in load_sample_rows("documents", "sf0.01"):
        row, base_spans = rows_by_id[document["doc_id"]], reference_spans(
            document["text"]
        )
        assert list(row[1:6]) == [
            *map(base_spans.count, REFERENCE_RULES),
            sha256(base_spans.encode()).hexdigest(),
        ]
        extra_kinds = ("term", "number", "secret")
        assert (
            ",".join(
                span
                for span in row.spans.split(",")
                if not span.startswith(extra_kinds)
            )
            == base_spans
        )
        spans = [
            (kind, int(start), int(end))
            for kind, start, end in re.findall(r"(\w+):(\d+):(\d+)", row.spans)
        ]
        covered_offsets = {
            offset
            for kind, start, end in spans
            if kind != "term"
            for offset in range(start, end)
        }
        term_spans = {(start, end) for kind, start, end in spans if kind == "term"}
        expected = {
            match.span()
            for match in re.finditer(r"[^\W_]+", document["text"])
            if match[0].lower() in terms
        }
        assert term_spans <= expected and all(
            covered_offsets.issuperset(range(*span)) for span in expected - term_spans
        )
    assert any("term" in row.spans for row in rows_by_id.values())
