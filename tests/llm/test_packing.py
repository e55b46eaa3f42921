from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

from pyspark.sql.functions import xxhash64

from quotelake.llm.packing import best_fit, fill_sequences, pack_documents
from quotelake.llm.queries import SEQUENCE_TOKENS, packed_sequences
from quotelake.llm.tokens import Tokeniser
from quotelake.sources.inputs import read_table
from quotelake.sources.scratch import materialize
from tests.comparing import collect_rows
from tests.llm.corpus import apply_to_texts, make_df_with_conflicting_columns, prose

DOCUMENT_SCHEMA = "doc_id bigint, tokens int, site string, family bigint"


def run_packing(df, capacity=100, **options):
    return pack_documents(
        df, capacity, length="tokens", source="site", cluster="family", **options
    )


def validate_and_group_bins(pieces, capacity) -> dict[int, list]:
    """Group pieces by bin, asserting that each bin is contiguous, within capacity and repeats no source or cluster."""
    bins = defaultdict(list)
    for piece in sorted(
        (piece for piece in pieces if piece.n_tokens),
        key=lambda piece: piece.bin_offset,
    ):
        bin_pieces = bins[piece.bin_id]
        assert (
            piece.bin_offset
            == sum(other.n_tokens for other in bin_pieces)
            <= capacity - piece.n_tokens
        )
        for column in ("source", "cluster"):
            assert piece[column] is None or piece[column] not in [
                other[column] for other in bin_pieces
            ]
        bin_pieces.append(piece)
    return bins


def test_best_fit_assigns_each_piece_to_tightest_compatible_bin():
    rng = Random(0)
    pieces = [
        (rng.randint(1, 20), rng.choice([None, *"aaabcd"]), rng.randrange(9))
        for _ in range(600)
    ]
    bins, expected = [], []
    for length, source, cluster in pieces:
        candidate_bins = [
            (20 - used, bin_id)
            for bin_id, bin_pieces in enumerate(bins)
            if (used := sum(size for size, _, _ in bin_pieces)) + length <= 20
            and not any(
                cluster == family or (source and source == site)
                for _, site, family in bin_pieces
            )
        ]
        remaining_capacity, bin_id = min(candidate_bins, default=(20, len(bins)))
        bins += [[]] if bin_id == len(bins) else []
        bins[bin_id].append((length, source, cluster))
        expected.append((bin_id, 20 - remaining_capacity))
    assert list(best_fit(*zip(*pieces), 20)) == expected


def test_pooled_packing_is_efficient_and_order_independent_with_skewed_keys(
    uncoalesced_spark,
):
    rng = Random(1)
    docs = [
        (n, rng.randint(1, 99), "hot" if n % 3 == 0 else f"s{n % 40}", n * (n % 3 != 1))
        for n in range(3000)
    ]
    packed_df = run_packing(
        make_df_with_conflicting_columns(uncoalesced_spark, DOCUMENT_SCHEMA, docs),
        pool_pieces=500,
    )
    pieces = packed_df.collect()
    assert sorted((piece.doc_id, piece.n_tokens) for piece in pieces) == [
        doc[:2] for doc in docs
    ]
    assert sum(doc[1] for doc in docs) > 0.93 * 100 * len(
        validate_and_group_bins(pieces, 100)
    )
    reordered_df = make_df_with_conflicting_columns(
        uncoalesced_spark, DOCUMENT_SCHEMA, docs[::-1]
    ).repartition(5)
    assert collect_rows(run_packing(reordered_df, pool_pieces=500)) == Counter(
        map(tuple, pieces)
    )


def test_packing_handles_long_empty_duplicate_and_null_rows(spark):
    docs = [
        (1, 250, "a", 1),
        (2, 100, "a", 2),
        (3, 0, "a", 3),
        (4, None, None, None),
        (5, -1, "a", 5),
    ]
    docs += [
        (6, 10, "b", 6),
        (6, 10, "b", 6),
        (None, 5, None, None),
        (None, 5, None, None),
    ]
    pieces = run_packing(
        make_df_with_conflicting_columns(spark, DOCUMENT_SCHEMA, docs)
    ).collect()
    expected_splits = [
        (1, 0, 0, 100),
        (1, 1, 100, 100),
        (1, 2, 200, 50),
        (2, 0, 0, 100),
        (3, 0, 0, 0),
        (4, 0, 0, 0),
        (5, 0, 0, 0),
    ]
    actual = Counter(
        (piece.doc_id, piece.piece, piece.first_token, piece.n_tokens)
        for piece in pieces
    )
    assert actual == Counter(expected_splits + [(6, 0, 0, 10), (None, 0, 0, 5)] * 2)
    assert len(validate_and_group_bins(pieces, 100)) == 5 and all(
        piece.n_tokens or piece.bin_id is None for piece in pieces
    )
    assert (
        run_packing(
            make_df_with_conflicting_columns(spark, DOCUMENT_SCHEMA, [])
        ).collect()
        == []
    )


def test_chunked_tokenisation_matches_full_text_tokenisation(spark):
    texts = [
        None,
        "",
        "it's  <|endoftext|>\n\n é",
        prose(Random(2), 40_000, "жи").replace("ло ", "ло.  \n"),
    ]
    expected = [Tokeniser()._encoding.encode_ordinary(text or "") for text in texts]
    assert apply_to_texts(spark, Tokeniser().ids, texts) == expected
    assert apply_to_texts(spark, Tokeniser().count, texts) == list(map(len, expected))
    char_runs = ["x" * 200_000, " " * 200_000]
    assert (
        list(
            map(
                Tokeniser()._encoding.decode,
                apply_to_texts(spark, Tokeniser().ids, char_runs),
            )
        )
        == char_runs
    )


def test_sample_documents_round_trip_through_packed_sequences(spark, data_dir):
    plan_df = materialize(packed_sequences(spark, data_dir))
    docs_df = read_table(spark, data_dir, "documents")
    sequences_df = fill_sequences(
        plan_df, docs_df, tokens=Tokeniser().ids("text"), cluster=xxhash64("text")
    )
    sequences = {row.bin_id: row for row in sequences_df.collect()}
    pieces = plan_df.collect()
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.piece):
        assert piece.bin_offset in sequences[piece.bin_id].starts
        tokens_by_doc[piece.doc_id] += sequences[piece.bin_id].tokens[
            piece.bin_offset :
        ][: piece.n_tokens]
    decode = Tokeniser()._encoding.decode
    assert {n: decode(ids) for n, ids in tokens_by_doc.items()} == dict(
        docs_df.select("doc_id", "text").collect()
    )
    assert sum(map(len, tokens_by_doc.values())) > 0.97 * SEQUENCE_TOKENS * len(
        validate_and_group_bins(pieces, SEQUENCE_TOKENS)
    )
