"""Text to token ids, encoding every distinct piece of text once per worker.

A vocabulary cuts a text into pieces (a run of letters, a digit, a run of other
characters) and merges only within these. Running text repeats its pieces, and a
table of known ones saves most of the tokenizer's work.

Texts are cut here as the vocabulary would cut them. Texts with characters whose
handling is less plain, and other kinds of vocabulary, go by whole words instead:
all vocabularies used here split text at white space.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

END_ID = 2
VOCABULARY = "word_bpe_49k.json"
# Characters of pieces and words kept in the tables, with an allowance for each.
TABLE_CHARS = 40 << 20
WORD_OVERHEAD = 32

# The steps of a vocabulary whose pieces PIECES finds in a lower-case text.
NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
PRETOKENIZERS = [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
]
LETTERS, NUMBERS = "a-zªµºß-öø-ÿĀ-ſȘ-țЀ-ҁҊ-ӿぁ-ゔァ-ヺ一-龥가-힣", "0-9²³¹¼-¾"
PIECES = re.compile(rf"[{LETTERS}]+|'(?:[stmd]|re|ve|ll)|[{NUMBERS}]|[^\s{LETTERS}{NUMBERS}]+")
# Characters outside these may combine with others, or change class or case between versions of Unicode.
UNUSUAL = re.compile("[^\0-\x1b\x20-įı-ſȘ-țЀ-ҁҊ-ӿ‐-‧‰-⁞€™、-〃〈-】ぁ-ゔァ-ヺ一-龥가-힣]")


def default_vocabulary() -> str:
    """The path of the default vocabulary in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def id_type(vocabulary: str) -> np.dtype:
    """The narrowest little-endian unsigned type that holds every id."""
    return np.dtype("<u2" if _encoder(vocabulary).size <= 1 << 16 else "<u4")


@functools.lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> "WordEncoder":
    return WordEncoder(vocabulary)


class Known(dict):
    """Ids by text; what is not there yet is encoded when it is asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode, self.chars = encode, 0

    def __missing__(self, text: str) -> bytes:
        ids = self[text] = self.encode(text)
        self.chars += len(text) + WORD_OVERHEAD
        return ids


class WordEncoder:
    """Encodes texts; its tables of pieces and words are emptied once they are full."""

    def __init__(self, vocabulary: str, table_chars: int = TABLE_CHARS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already fill the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.size = self.tokenizer.get_vocab_size()
        self.code = "H" if self.size <= 1 << 16 else "I"
        steps = json.loads(self.tokenizer.to_str())
        self.added = [token["content"] for token in steps["added_tokens"]]
        self.cuts_plainly = (
            (steps["normalizer"] or {}).get("normalizers") == NORMALIZERS
            and (steps["pre_tokenizer"] or {}).get("pretokenizers") == PRETOKENIZERS
            and not any(token["normalized"] for token in steps["added_tokens"])
        )
        self.model, self.table_chars = self.tokenizer.model, table_chars
        self._empty()

    def _empty(self) -> None:
        self.pieces, self.words = Known(self._piece), Known(self._word)

    def _piece(self, piece: str) -> bytes:
        if not (piece.isascii() and piece.isprintable()):
            [(piece, _)] = self.tokenizer.pre_tokenizer.pre_tokenize_str(piece)  # its bytes as characters
        return array(self.code, [token.id for token in self.model.tokenize(piece)]).tobytes()

    def _word(self, word: str) -> bytes:
        if self._is_plain(word):
            return self._plain(word)
        return array(self.code, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _is_plain(self, text: str) -> bool:
        return self.cuts_plainly and not UNUSUAL.search(text) and not any(token in text for token in self.added)

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(text.lower())))

    def encode(self, texts: Iterable[str | None], end_id: int | None = END_ID) -> Iterator[bytes]:
        """The ids of each text as little-endian bytes, `end_id` last; null is empty."""
        end = b"" if end_id is None else array(self.code, [end_id]).tobytes()
        for text in texts:
            text = text or ""
            if self._is_plain(text):
                ids = self._plain(text)
            else:
                ids = b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))
            if self.pieces.chars + self.words.chars > self.table_chars:
                self._empty()
            yield ids + end


def encoded_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: str, end_id: int | None = END_ID
) -> Iterator[tuple[object, bytes]]:
    """(first column's value, ids) for each row of (key, text) batches, in order."""
    encoder = _encoder(vocabulary)
    for batch in batches:
        yield from zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist(), end_id))
