import random
import struct
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spokeslice.llm.encoding import build_text_encoder, resolve_tokenizer_path
from spokeslice.llm.packing import (
    BestFitPacker,
    Piece,
    merge_leftovers,
    pack_documents,
    explode_pieces,
)
from tests.llm.support import documents, generate_words, with_clashing_columns

TOKENIZER_PATH = resolve_tokenizer_path("word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(str(TOKENIZER_PATH))
ENCODE = build_text_encoder(TOKENIZER.to_str())
FRAGMENTS = [
    *"aJzÉßñµªİΣ7.,;:!?'s<|>- \t\n\x0b\x1c\x85\xa0́̌　中😀",
    "<|endoftext|>",
    "'ll",
    "The",
]


def reference_token_ids(
    text: str | None, *extra_ids: int, tokenizer: Tokenizer = TOKENIZER
) -> bytes:
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, *extra_ids]
    return struct.pack(f"<{len(ids)}I", *ids)


def make_piece(length: int) -> Piece:
    return Piece(0, 0, length, bytes(4 * length))


def get_piece_lengths(windows) -> list[list[int]]:
    return [[piece.length for piece in window.pieces] for window in windows]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text())
def test_word_by_word_encoding_matches_reference_tokenizer(text):
    assert ENCODE.__name__ == "word_by_word"
    assert ENCODE([text.encode(), b"", text.encode()]) == [
        reference_token_ids(text),
        b"",
        reference_token_ids(text),
    ]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    text = "Two  spaces,\nthen a line."
    assert build_text_encoder(tokenizer.to_str())([text.encode()]) == [
        reference_token_ids(text, tokenizer=tokenizer)
    ]


def test_packer_uses_best_fit_window_and_closes_fullest_when_none_fits():
    packer = BestFitPacker(capacity=10, limit=2, max_padding=10)
    closed = [
        window
        for length in (5, 7, 2, 10, 6, 4)
        for window in packer.place(make_piece(length))
    ]
    assert get_piece_lengths(closed) == [[10], [7, 2], [6, 4]]
    assert get_piece_lengths(packer.open) == [[5]]


def test_window_exceeding_max_padding_is_filled_before_closing():
    packer = BestFitPacker(capacity=10, limit=1, max_padding=1)
    closed = [
        window for length in (6, 6, 7, 3) for window in packer.place(make_piece(length))
    ]
    assert get_piece_lengths(closed) == [[6, 4], [2, 7]]
    assert closed[1].pieces[0].start == 4


def test_merge_leftovers_uses_minimum_number_of_windows():
    assert [
        sum(window)
        for window in get_piece_lengths(merge_leftovers([make_piece(6)] * 5, 10, 0))
    ] == [10, 10, 10]
    assert get_piece_lengths(
        merge_leftovers([make_piece(6)] * 3 + [make_piece(4)], 10, 10)
    ) == [[6, 4], [6], [6]]


def test_packs_every_token_once_with_bounded_padding(spark):
    rng = random.Random(1)
    texts = [" ".join(generate_words(rng, rng.randrange(25))) for _ in range(600)]
    texts += [None, "", " \n", " ".join(generate_words(rng, 20_000))]
    docs = with_clashing_columns(documents(spark, enumerate(texts), partitions=20))
    sequences = pack_documents(
        docs, TOKENIZER_PATH, end_id=1, capacity=128, open_windows=4, max_padding=2
    )
    by_document = defaultdict(bytes)
    by_sequence = defaultdict(bytes)
    pieces = explode_pieces(sequences).collect()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (4 * piece.start, 4 * piece.length) == (
            len(by_document[piece.doc_id]),
            len(piece.token_ids),
        )
        by_document[piece.doc_id] += piece.token_ids
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert 4 * piece.offset == len(by_sequence[piece.sequence_id])
        assert 4 * piece.doc_tokens == len(by_document[piece.doc_id])
        by_sequence[piece.sequence_id] += piece.token_ids

    assert by_document == {
        doc_id: reference_token_ids(text, 1) for doc_id, text in enumerate(texts)
    }
    assert sorted(by_sequence.items()) == sorted(
        (row.sequence_id, row.token_ids) for row in sequences.collect()
    )
    padding = [128 - len(ids) // 4 for ids in by_sequence.values()]
    assert min(padding) >= 0 and sum(padding) <= 2 * len(padding) + 2 * 128


def test_packs_duplicate_rows_and_rows_with_null_ids(spark):
    records = [(1, "a b"), (1, "a b"), (1, "c"), (None, "d"), (None, None)]
    pieces = explode_pieces(
        pack_documents(documents(spark, records), TOKENIZER_PATH, end_id=1)
    ).collect()
    assert Counter((p.doc_id, p.token_ids) for p in pieces) == Counter(
        (n, reference_token_ids(t, 1)) for n, t in records
    )
    assert len({piece.sequence_id for piece in pieces}) == 1
