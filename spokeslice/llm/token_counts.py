"""Count SentencePiece tokens, skipping BPE merges for words that are already single tokens.

A pre-token is a run of spaces followed by a word. If no vocabulary piece contains a space after a non-space character,
merges cannot cross pre-token boundaries, so a text's token count is the sum of the counts of its pre-tokens.
"""

import re
from pathlib import Path

from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from spokeslice.llm.documents import text_bytes
from spokeslice.llm.tasks import make_arrow_udf

# SentencePiece encodes spaces as this marker and treats the marker as a space in input text.
_SPACE_MARKER = "▁"
_PRE_TOKEN = re.compile(rb" +[^ ]*")
_MAX_CACHED_WORDS = 1 << 19
_MAX_CACHED_WORD_LENGTH = 64
_PROBE_TEXT = " A  ﬁ\tＡ\né "


def find_single_token_words(model: SentencePieceProcessor) -> list[bytes]:
    """Return the pre-tokens that encode to a single token, verified by encoding each vocabulary piece on its own.

    Raises ``ValueError`` if the model's token counts are not additive over pre-tokens.
    """
    pieces = [
        model.id_to_piece(token_id).replace(_SPACE_MARKER, " ")
        for token_id in range(model.get_piece_size())
    ]
    if any(" " in piece.lstrip(" ") for piece in pieces):
        raise ValueError("the vocabulary has tokens that span words")
    if (
        " " not in pieces
        or model.normalize(_PROBE_TEXT).replace(_SPACE_MARKER, " ") != f" {_PROBE_TEXT}"
    ):
        raise ValueError(
            "the model must put one space before a text and otherwise leave it unchanged"
        )
    # The model adds the leading space itself. A single space has nothing to merge with, so it is always one token.
    verified = [
        word
        for token_id, word in enumerate(pieces)
        if word[0] == " " and model.encode(word[1:]) == [token_id]
    ]
    return [piece.encode() for piece in (" ", *verified)]


class TokenCounter(dict):
    """Cache of token counts by pre-token, seeded with single-token words. Other pre-tokens are encoded on a miss."""

    def __init__(self, model: SentencePieceProcessor) -> None:
        super().__init__(dict.fromkeys(find_single_token_words(model), 1))
        self._model = model

    def __missing__(self, pre_token: bytes) -> int:
        n_tokens = len(self._model.encode(pre_token[1:]))
        if len(self) < _MAX_CACHED_WORDS and len(pre_token) <= _MAX_CACHED_WORD_LENGTH:
            self[pre_token] = n_tokens
        return n_tokens

    def count(self, text: bytes) -> int:
        normalised = b" " + text.replace(_SPACE_MARKER.encode(), b" ") if text else b""
        return sum(map(self.__getitem__, _PRE_TOKEN.findall(normalised)))


def with_token_counts(docs: DataFrame, model_path: str | Path) -> DataFrame:
    """Add ``n_tokens``, the exact SentencePiece BPE token count of each text, excluding BOS and EOS tokens.

    Rows are counted independently, without a shuffle. Null and empty texts have 0 tokens. An existing ``n_tokens``
    column is overwritten.
    """
    counter = TokenCounter(SentencePieceProcessor(model_file=str(model_path)))
    return docs.withColumn(
        "n_tokens", make_arrow_udf(counter.count, "bigint")(text_bytes())
    )
