import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_row_counts,
    make_edge_case_documents,
    generate_text,
    word_ngrams,
    with_conflicting_columns,
    split_into_words,
)
from waybill.llm.repetition import RepetitionRules, drop_repetitive, measure_repetition


def reports(frame, texts, rules=RepetitionRules()):
    df = frame("text string", *((text,) for text in texts))
    return [
        row[0] for row in df.select(measure_repetition(F.col("text"), rules)).collect()
    ]


def brute_force_counts(text):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    ngram_counts = Counter(word_ngrams(words, 5))
    repeat_starts = [
        start
        for start, ngram in enumerate(word_ngrams(words, 5))
        if ngram_counts[ngram] > 1
    ]
    repeat_positions = {
        start + offset for start in repeat_starts for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeat_positions),
        "base_failed": len(words) < 10 or 100 * len(repeat_positions) > 20 * len(words),
        "repeat_chars": sum(len(words[position]) for position in repeat_positions),
    }, repeat_positions


def brute_force_maximal_repeats(words):
    repeats = [
        (start, start + length)
        for length in range(5, len(words))
        for start, ngram in enumerate(word_ngrams(words, length))
        if word_ngrams(words, length).count(ngram) > 1
    ]
    return [
        a for a in repeats if sum(b[0] <= a[0] and a[1] <= b[1] for b in repeats) == 1
    ]


def generate_random_texts(count):
    rng = random.Random(0)
    fragments = ["a ", "a\n", "é# ", "é#\r\n", " \n"]
    return ["".join(rng.choices(fragments, k=rng.randrange(45))) for _ in range(count)]


def test_metrics_match_brute_force_on_random_and_edge_case_texts(frame):
    texts = generate_random_texts(300) + [
        text for _, text in make_edge_case_documents()
    ]
    for text, report in zip(texts, reports(frame, texts), strict=True):
        counts, repeat_positions = brute_force_counts(text)
        assert {name: report[name] for name in counts} == counts
        assert {
            position for span in report.spans for position in range(*span)
        } == repeat_positions
        assert not (report.kept and report.base_failed)


def test_maximal_repeats_match_brute_force(frame):
    texts = generate_random_texts(150)
    for text, report in zip(texts, reports(frame, texts), strict=True):
        lengths = [
            end - start
            for start, end in brute_force_maximal_repeats(split_into_words(text))
        ]
        assert report.n_maximal_repeats == len(lengths)
        assert report.longest_repeat == max(lengths, default=0)


def test_thresholds_are_inclusive(frame):
    def repeat_passage(passage, n_filler_words):
        return (
            f"{passage} {' '.join(f'{n:04}' for n in range(n_filler_words))} {passage}"
        )

    short_passage = "aaaa bbbb cccc dddd eeee"
    longer_passage = "aaaaa bbbb cccc dddd eeee"
    texts = [
        repeat_passage(short_passage, 40),
        repeat_passage(short_passage, 39),
        repeat_passage(longer_passage, 40),
    ]
    texts += [repeat_passage(generate_text(0, length), 3000) for length in (200, 201)]
    flags = [(report.base_failed, report.kept) for report in reports(frame, texts)]
    assert flags == [
        (False, True),
        (True, False),
        (False, False),
        (False, True),
        (False, False),
    ]


def test_drop_repetitive_leaves_retained_rows_unchanged(frame):
    valid_rows = [
        (1, generate_text(1, 50)),
        (1, generate_text(1, 50)),
        (None, generate_text(2, 10)),
    ]
    documents = with_conflicting_columns(
        frame(DOCUMENTS_SCHEMA, *valid_rows, (2, None), (3, "la " * 50))
    )
    assert drop_repetitive(documents).columns == documents.columns
    assert collect_row_counts(drop_repetitive(documents), "doc_id", "text") == Counter(
        valid_rows
    )
    assert drop_repetitive(frame(DOCUMENTS_SCHEMA)).collect() == []
