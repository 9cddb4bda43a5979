"""Token ids of whole texts, for Arrow columns in Python workers.

Both kinds of tokenizer end a token wherever a space follows a printable ASCII
character. So texts are cut there, and equal pieces ("words") are encoded once;
the ids equal those of the uncut text. This also keeps the memory that very
long texts need in bounds.
"""

from __future__ import annotations

import itertools
import json
from functools import cached_property, lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from lakeforge.llm.words import text_bytes

#: How byte-level BPE cuts a text before it merges bytes.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The cutter of ``tiktoken`` runs out of stack on white space of some hundred thousand characters.
LONG_WORD = 10_000


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """A byte-level BPE tokenizer from the text of its JSON file.

    ``special`` says whether strings of special tokens inside a text become
    those tokens; otherwise they are ordinary text.
    """

    def __init__(self, text: bytes, special: bool) -> None:
        config = json.loads(text)
        added = {t["content"]: t["id"] for t in config["added_tokens"]}
        to_byte = _byte_of_character()
        entries = {i: bytes(to_byte[c] for c in t) for t, i in config["model"]["vocab"].items() if t not in added}
        self.token_bytes = [entries.get(i, b"") for i in range(max([*entries, *added.values()]) + 1)]
        for content, i in added.items():
            self.token_bytes[i] = content.encode()
        self._short = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks={t: i for i, t in entries.items()}, special_tokens=added)
        self._text, self._special = text, special

    @cached_property
    def _long(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._text)
        tokenizer.encode_special_tokens = not self._special
        return tokenizer

    def encode(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word."""
        encode = partial(self._short.encode, allowed_special="all") if self._special else self._short.encode_ordinary
        return [encode(w) if len(w) <= LONG_WORD else self._long.encode(w, add_special_tokens=False).ids for w in words]


class PieceBpe:
    """A sentence-piece tokenizer from the bytes of its model file; words must start with the space that it adds."""

    def __init__(self, model: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.token_bytes = [self._bytes(i) for i in range(self._model.get_piece_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self._model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word. The model gives an empty text none, so a lone space gets its own token here."""
        return [ids or [self._model.piece_to_id("▁")] for ids in self._model.encode([w[1:] for w in words], num_threads=1)]


@lru_cache(maxsize=4)
def byte_bpe(text: bytes, special: bool = False) -> ByteBpe:
    """One tokenizer per Python worker, however many tasks it runs."""
    return ByteBpe(text, special)


@lru_cache(maxsize=4)
def piece_bpe(model: bytes) -> PieceBpe:
    """One tokenizer per Python worker, however many tasks it runs."""
    return PieceBpe(model)


def list_array(offsets: np.ndarray, values: pa.Array) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), values)


class WordTable:
    """The distinct words of some texts; text i has the words ``distinct[which[bounds[i] : bounds[i + 1]]]``."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = text_bytes(texts)
        first = np.zeros(len(data), bool)
        first[1:] = (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
        first[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(first)
        ends = np.append(starts, len(data)).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])
        coded = words.dictionary_encode()
        self.distinct, self.which = coded.dictionary, coded.indices.to_numpy()
        self.bounds = np.searchsorted(starts, offsets)

    def encode(self, tokenizer: ByteBpe | PieceBpe) -> pa.LargeListArray:
        """Token ids of every distinct word."""
        sizes, ids = [np.zeros(1, np.int64)], [np.empty(0, np.int32)]
        for first in range(0, len(self.distinct), 4096):
            found = tokenizer.encode(self.distinct[first : first + 4096].to_numpy(zero_copy_only=False).tolist())
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(itertools.chain.from_iterable(found), np.int32, sizes[-1].sum()))
        return list_array(np.cumsum(np.concatenate(sizes)), pa.array(np.concatenate(ids)))

    def spread(self, by_word: pa.LargeListArray) -> pa.LargeListArray:
        """Token ids of every text, from those of the distinct words."""
        lists = by_word.take(pa.array(self.which))
        ends = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False)))
        return list_array(ends[self.bounds], pc.list_flatten(lists))

    def sums(self, by_word: np.ndarray) -> np.ndarray:
        """For every text, the sum of a number that each distinct word has."""
        return np.diff(np.append(0, np.cumsum(by_word[self.which]))[self.bounds])
