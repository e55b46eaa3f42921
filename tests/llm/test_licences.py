from __future__ import annotations

from random import Random

import pytest

from quotelake.llm.licence_texts import LICENCE_NAMES, LICENCE_NOTICES
from quotelake.llm.licences import LicenceScanner
from quotelake.llm.queries import licence_findings
from quotelake.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    apply_to_texts,
    plain_words,
    prose,
    read_rows_by_id,
    write_corpus,
)


def mentions(text: str | None) -> list[tuple[str, int]]:
    words = plain_words(text)
    phrases = [(label, plain_words(name)) for label, name in LICENCE_NAMES]
    return [
        (label, n)
        for n in range(len(words))
        for label, name in phrases
        if words[n : n + len(name)] == name
    ]


def test_matching_statistics_and_occurrences_match_brute_force():
    rng = Random(0)
    for _ in range(300):
        sequences = [
            rng.choices(range(3), k=rng.randint(1, 12))
            for _ in range(rng.randint(1, 4))
        ]
        end_positions = {}
        for sequence_id, sequence in enumerate(sequences):
            for end in range(len(sequence)):
                for start in range(end + 1):
                    end_positions.setdefault(
                        tuple(sequence[start : end + 1]), []
                    ).append((sequence_id, end))
        automaton, text = SuffixAutomaton(sequences), rng.choices(range(4), k=30)
        occurrences = automaton.occurrences(sequences, 1)
        for pos, length, state in automaton.matching_statistics(enumerate(text)):
            longest = next(
                (
                    suffix
                    for n in range(pos + 1)
                    if (suffix := tuple(text[n : pos + 1])) in end_positions
                ),
                (),
            )
            assert (length, occurrences.get(state)) == (
                len(longest),
                end_positions.get(longest),
            )


def test_every_notice_matches_in_full_with_correct_label(spark):
    findings = apply_to_texts(
        spark,
        LicenceScanner().scan,
        [f"ka ri {text.upper()} mu" for _, text in LICENCE_NOTICES],
    )
    for (label, text), finding in zip(LICENCE_NOTICES, findings):
        word_count = len(plain_words(text))
        assert finding.spans == [(label, 2, word_count + 1, 0, word_count - 1, 1.0)]


def test_matches_chain_across_edits_but_not_long_gaps_or_reordering(spark):
    words = [f"t{n}" for n in range(30)]
    scanner = LicenceScanner([], [("own", " ".join(words))])
    texts = [
        [*words[:10], "acme", "ltd", *words[11:20], *words[22:]],
        [*words[:15], *["filler"] * 21, *words[15:]],
        [*words[15:], *words[:15]],
        [*words, *words],
    ]
    spans = [
        finding.spans
        for finding in apply_to_texts(spark, scanner.scan, map(" ".join, texts))
    ]
    assert spans == [
        [("own", 0, 28, 0, 29, 0.9)],
        [],
        [],
        [("own", 0, 29, 0, 29, 1.0), ("own", 30, 59, 0, 29, 1.0)],
    ]
    with pytest.raises(ValueError, match="needs a word"):
        LicenceScanner([("empty", "?!")])


def test_base_columns_match_brute_force(spark, data_dir, tmp_path):
    rng = Random(1)
    vocabulary = (
        "MIT license Apache general public under the GNU licenses submit é _ -".split()
    )
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(0, 150))) for _ in range(200)
    ]
    texts += [
        None,
        "",
        "mit",
        "license",
        "mit_license",
        "mit\xa0license",
        f"{prose(rng, 100_000)} MIT\nLicense",
    ]
    texts += [
        "general public license " * 5000,
        *(row["text"] for row in read_rows_by_id(data_dir, "documents").values()),
    ]
    documents = [(n, text, None, None, None) for n, text in enumerate(texts)]
    rows = licence_findings(
        spark, write_corpus(tmp_path, documents=[*documents, documents[0]])
    ).collect()
    assert len(rows) == len(texts) + 1 and any(
        row.labels != row.base_labels for row in rows
    )
    for row in rows:
        matches = mentions(texts[row.doc_id])
        positions = [pos for _, pos in matches]
        labels = {label for label, _ in matches}
        assert row.n_words == len(plain_words(texts[row.doc_id]))
        assert row[2:6] == (
            len(matches),
            min(positions, default=None),
            max(positions, default=None),
            ",".join(sorted(labels)),
        )
        assert labels <= set(row.labels.split(",")) and (
            0.5 <= row.score <= 1 if row.labels else row.score == 0
        )
