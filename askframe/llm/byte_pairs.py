"""Byte-level byte-pair encoding (BPE) of words and decoding of token IDs, using a Hugging Face tokenizer file."""

from __future__ import annotations

import heapq
import json
import re
import string
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from askframe.llm.texts import (
    Words,
    lengths_to_offsets,
    to_binary_array,
    is_space,
    text_bytes,
)

# A run of Latin-1 letters with an optional leading space is a single pre-token and needs no further splitting.
_SINGLE_PRETOKEN_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def _byte_alphabet() -> dict[str, int]:
    """Build the character-to-byte map. Visible Latin-1 bytes keep their code point; the rest count up from U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte): byte
        for byte in range(256)
    }


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
        or any(re.search(r"\s", token["content"]) for token in config["added_tokens"])
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer, a prefix space or affixes is supported"
        )


class BytePairModel:
    """The vocabulary and ranked merges of a BPE tokenizer."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        _require_plain_byte_level(config)
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        self._alphabet = alphabet
        self._byte_ids = [vocab[character] for character in alphabet]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged_ids = [vocab[left + right] for left, right in merges]
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = ByteLevel(add_prefix_space=False)

        id_to_bytes = {
            i: bytes(map(alphabet.get, token))
            for token, i in vocab.items()
            if token not in self._added
        }
        id_to_bytes |= {i: token.encode() for token, i in self._added.items()}
        # The last entry is an empty placeholder for out-of-vocabulary IDs.
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )
        self._opens_word = np.arange(256) > 0x20
        self._opens_word[
            [*_UNICODE_SPACE_LEAD_BYTES, *(token.encode()[0] for token in self._added)]
        ] = False
        self._is_letter = np.isin(np.arange(256), list(string.ascii_letters.encode()))
        self._ends_letters = (np.arange(256) < 0x80) & ~self._is_letter
        self._ends_letters[list("".join(self._added).encode())] = False

    def split(self, texts: pa.Array) -> Words:
        """Split texts into words, each with its leading space, only at guaranteed pre-token boundaries."""
        data, offsets = text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        # The last whitespace character before a word is attached to it if it is a space, and split off otherwise.
        space_indices = np.flatnonzero(is_space(data) & ~is_boundary[1:])
        space_indices = space_indices[self._opens_word[data[space_indices + 1]]]
        is_boundary[space_indices] = is_boundary[
            space_indices[data[space_indices] != 0x20] + 1
        ] = True
        is_boundary[1:-1] |= self._is_letter.take(data[:-1]) & self._ends_letters.take(
            data[1:]
        )
        boundaries = np.flatnonzero(is_boundary)
        encoded = to_binary_array(data, boundaries).dictionary_encode()
        return Words(
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
            encoded.dictionary,
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the exact token IDs for each word produced by `split`."""
        is_single_pretoken = pc.match_substring_regex(
            words.cast(pa.string()), _SINGLE_PRETOKEN_PATTERN
        ).to_pylist()
        encoded = [
            (self._merge if is_single else self._encode)(word)
            for word, is_single in zip(words.tolist(), is_single_pretoken)
        ]
        return pa.array(encoded, pa.list_(pa.int32()))

    def _encode(self, word: bytes) -> list[int]:
        ids = []
        for part in self._added_pattern.split(word.decode()):
            if part in self._added:
                ids.append(self._added[part])
            else:
                for pretoken, _ in self._splitter.pre_tokenize_str(part):
                    ids += self._merge(bytes(map(self._alphabet.get, pretoken)))
        return ids

    def _merge(self, pretoken: bytes) -> list[int]:
        """Apply all BPE merges in rank order, leftmost first. A heap keeps the runtime near linear on long inputs."""
        get_rank, end = self._ranks.get, len(pretoken)
        # The trailing None is a sentinel for both ends of the linked list. Positions removed by a merge also hold None.
        ids = [*map(self._byte_ids.__getitem__, pretoken), None]
        next_pos = list(range(1, end + 2))
        prev_pos = list(range(-1, end))
        merge_heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(ids)))
            if rank is not None
        ]
        heapq.heapify(merge_heap)
        while merge_heap:
            rank, pos = heapq.heappop(merge_heap)
            right = next_pos[pos]
            if get_rank((ids[pos], ids[right])) != rank:
                continue
            ids[pos], ids[right] = self._merged_ids[rank], None
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[right]] = pos
            for left in (prev_pos[pos], pos):
                if (
                    left >= 0
                    and (rank := get_rank((ids[left], ids[next_pos[left]]))) is not None
                ):
                    heapq.heappush(merge_heap, (rank, left))
        return [i for i in ids if i is not None]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text. Null and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        data, offsets = text_bytes(
            self._spellings.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        joined = to_binary_array(
            data,
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )


@lru_cache(maxsize=1)
def load_byte_pairs(definition: str) -> BytePairModel:
    """Parse a tokenizer definition, caching the most recent model per process."""
    return BytePairModel(definition)
