"""Fast BPE encoding that produces the same token IDs as the ``tokenizers`` library.

Each distinct word in a chunk is encoded once. Short Latin-1 words, which need no normalization
beyond lowercasing, use vectorized BPE merges. All other words fall back to the library.
"""

from __future__ import annotations

import json
import string
from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

_MAX_PLAIN_CHARACTERS = 32
# Printable Latin-1, excluding "<" because special tokens start with it.
_PLAIN_WORD = rf"^[!-;=-~¡-ÿ]{{1,{_MAX_PLAIN_CHARACTERS}}}$"
_PROBE_TEXT = f" It's\tA \n 12,5 Ærø école <|endoftext|>x {' '.join(string.punctuation)} naïve..."
_NO_SYMBOL = -1


class MergeTable:
    """Byte-level BPE merge rules, vectorized over batches of short words."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        # Spaces and non-printable bytes map to characters from U+0100 up; others map to themselves.
        escaped = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        chars = [
            chr(256 + escaped.index(byte) if byte in escaped else byte)
            for byte in range(256)
        ]
        self._inner = np.array([vocab[char] for char in chars], np.int32)
        self._final = np.array([vocab[char + suffix] for char in chars], np.int32)
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in model["merges"]]
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in model["merges"]], np.int32
        )

    def apply(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Encode the words delimited by ``offsets``, padding each to its length with `_NO_SYMBOL`.

        Words are processed as matrix rows, longest first. Each pass applies the lowest-ranked merge
        in every row, shortening the rows to match the length of the words added in the next pass.
        """
        result = np.full(len(data), _NO_SYMBOL, np.int32)
        lengths = np.diff(offsets)
        max_len = lengths.max(initial=0)
        starts = offsets[:0]
        symbols = np.empty((0, max_len + 1), np.int32)
        ranks = np.empty((0, max_len + 1), np.uint32)
        for length in range(max_len, 0, -1):
            new_starts = offsets[:-1][lengths == length]
            new_symbols = np.full((len(new_starts), length + 1), _NO_SYMBOL, np.int32)
            new_symbols[:, :-1] = self._inner[
                data[new_starts[:, None] + np.arange(length)]
            ]
            new_symbols[:, -2] = self._final[data[new_starts + length - 1]]
            starts = np.append(starts, new_starts)
            symbols = np.vstack([symbols, new_symbols])
            ranks = np.vstack(
                [ranks, self._rank(new_symbols, np.roll(new_symbols, -1, axis=1))]
            )

            best_pos = ranks.argmin(axis=1)
            best_rank = ranks[np.arange(len(best_pos)), best_pos]
            can_merge = best_rank < len(self._merged)
            result[starts[~can_merge, None] + np.arange(length)] = symbols[
                ~can_merge, :-1
            ]

            keep = can_merge[:, None] & (np.arange(length + 1) != best_pos[:, None])
            symbols = symbols[keep].reshape(-1, length)
            ranks = ranks[keep].reshape(-1, length)
            starts = starts[can_merge]
            best_pos = best_pos[can_merge]
            rows = np.arange(len(symbols))
            symbols[rows, best_pos] = self._merged[best_rank[can_merge]]
            for left in (best_pos - 1, best_pos):
                ranks[rows, left] = self._rank(
                    symbols[rows, left], symbols[rows, left + 1]
                )
        return result

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the maximum uint32 value if it has no merge rule."""
        ranks = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return ranks.astype(np.uint32).reshape(left.shape)


class WordEncoder:
    """Text encoder that matches the tokenizer's output, without added special tokens or truncation.

    Requires a byte-level BPE tokenizer that lowercases, pre-tokenizes by regex and drops whitespace.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self.id_type = np.dtype("<u2" if self.vocabulary_size <= 1 << 16 else "<u4")
        config = json.loads(tokenizer_json)
        try:
            pattern = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
            self._parts = regex.compile(rf"\n|{pattern}")
            self._merges = MergeTable(config["model"])
            is_compatible = (
                self.encode([_PROBE_TEXT.encode()])
                == self._by_library([_PROBE_TEXT]).to_pylist()
            )
        except (KeyError, TypeError):
            is_compatible = False
        if not is_compatible:
            raise ValueError(
                "Expected byte-level BPE that lower-cases and drops white space"
            )

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the token IDs of each UTF-8 text, packed as `id_type`."""
        decoded = pa.array(
            (text.decode(errors="replace") for text in texts), pa.string()
        )
        word_lists = pc.ascii_split_whitespace(decoded)
        words = word_lists.values.dictionary_encode()
        is_plain = pc.match_substring_regex(words.dictionary, _PLAIN_WORD)
        is_fallback = pc.invert(is_plain)
        plain, fallback = (
            np.asarray(words.dictionary.filter(mask))
            for mask in (is_plain, is_fallback)
        )
        packed = pa.concat_arrays([self._by_merging(plain), self._by_library(fallback)])
        ids_by_word = packed.take(pc.sort_indices(pc.sort_indices(is_fallback)))
        return _concat_slices(
            ids_by_word.take(words.indices), word_lists.offsets
        ).to_pylist()

    def _by_library(self, words: Iterable[str]) -> pa.Array:
        encodings = (
            self._tokenizer.encode(word, add_special_tokens=False) for word in words
        )
        return pa.array(
            (np.array(e.ids, self.id_type).tobytes() for e in encodings), pa.binary()
        )

    def _by_merging(self, words: Iterable[str]) -> pa.Array:
        # The newline after each word marks the word boundary and becomes an empty pre-token.
        matches = pa.array(
            self._parts.findall("\n".join([*words, ""]).lower()), pa.string()
        )
        pretokens = pc.ascii_rtrim(matches, "\n").dictionary_encode()
        offsets = np.append(0, np.cumsum(pc.binary_length(pretokens.dictionary)))
        data = _concat_slices(
            pretokens.dictionary.cast(pa.binary()), [0, len(offsets) - 1]
        )[0].as_py()
        ids = self._merges.apply(np.frombuffer(data, np.uint8), offsets)

        is_id = ids != _NO_SYMBOL
        packed = pa.array(ids[is_id].astype(self.id_type)).view(
            pa.binary(self.id_type.itemsize)
        )
        ids_by_pretoken = _concat_slices(
            packed.cast(pa.binary()), np.append(0, np.cumsum(is_id))[offsets]
        )
        word_ends = np.flatnonzero(pc.equal(matches, "\n")) + 1
        return _concat_slices(
            ids_by_pretoken.take(pretokens.indices), np.append(0, word_ends)
        )


def _concat_slices(
    values: pa.Array, offsets: np.ndarray | pa.Array | list[int]
) -> pa.Array:
    """Concatenate the binary values between each pair of consecutive offsets."""
    return pc.binary_join(pa.ListArray.from_arrays(offsets, values), b"")
