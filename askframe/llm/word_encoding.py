"""Speed up Hugging Face tokenizers that discard whitespace by encoding each distinct word only once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from askframe.llm.texts import split_words

_ID_LIST_TYPE = pa.list_(pa.int32())
_MAX_CACHE_BYTES = 12 * 1024**2
# End of the Latin letter range, which excludes combining characters.
_LATIN_END = 0x250
_CLOSING_MARKS = ".,;:!?)#$%&*"
# Full-text and per-word encodings of this string differ for any tokenizer that preserves whitespace.
_SPACING_PROBE = " One  two,\nthree.\t'll 45 \r\n"


class WordEncoder:
    """A tokenizer wrapper with a size-bounded cache of token ids per word.

    Normalization and pre-tokenization dominate tokenizer time, so it is probed once for Latin letters that it only
    lowercases and never splits. *Plain* words (those letters plus optional trailing punctuation) skip both steps.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spellings = self._plain_letters()
        self._letters = "".join(map(chr, self._spellings)) or " "
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LIST_TYPE)

    def encode_whole(self, texts: pa.Array) -> pa.ListArray:
        """Encode each full text with the tokenizer, bypassing the cache."""
        return pa.array(
            [self._encode(text) for text in texts.to_pylist()], _ID_LIST_TYPE
        )

    def encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts word by word using the cache. Matches `encode_whole` if `drops_white_space` is true."""
        words = split_words(texts.cast(pa.string()))
        is_plain = pc.match_substring_regex(
            words.distinct, f"^[{self._letters}]+[{_CLOSING_MARKS}]*$"
        )
        stems = pc.ascii_lower(pc.ascii_rtrim(words.distinct, _CLOSING_MARKS))
        separated = pc.binary_join_element_wise(
            stems, pc.utf8_ltrim(words.distinct, self._letters), " "
        )
        parts = split_words(pc.if_else(is_plain, separated, words.distinct))
        return words.concatenate(parts.concatenate(self._look_up(parts.distinct)))

    def drops_white_space(self) -> bool:
        probe = pa.array([_SPACING_PROBE])
        return self.encode_by_word(probe) == self.encode_whole(probe)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        # `index_in` rebuilds a hash table from its second argument on every call, so pass the smaller array there.
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        tokenize = self._tokenizer.model.tokenize
        plain_mask = pc.match_substring_regex(misses, f"^[{self._letters}]+$")
        encoded = [
            (
                [token.id for token in tokenize(word.translate(self._spellings))]
                if is_plain
                else self._encode(word)
            )
            for word, is_plain in zip(
                misses.to_numpy(zero_copy_only=False),
                plain_mask.to_numpy(zero_copy_only=False),
            )
        ]
        ids = pa.concat_arrays([self._ids, pa.array(encoded, _ID_LIST_TYPE)])
        if self._words.nbytes + misses.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, misses]), ids
        return ids.take(cache_indices)

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _plain_letters(self) -> dict[int, str]:
        """Map plain letters to their normalized forms. Empty if added tokens conflict or punctuation is not split off."""
        added = (
            token.content.strip(_CLOSING_MARKS)
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if any(token.isalpha() or not token for token in added):
            return {}
        if any(
            self._pieces(f"a{punctuation}") != ["a", punctuation]
            for punctuation in _CLOSING_MARKS
        ):
            return {}
        translation_table = {}
        for letter in filter(str.isalpha, map(chr, range(_LATIN_END))):
            normalized = "".join(self._pieces(letter))
            if (
                self._pieces(f"a{letter}a")
                == self._pieces(f"a{letter.lower()}a")
                == [f"a{normalized}a"]
            ):
                translation_table[ord(letter)] = normalized
        return translation_table


@lru_cache(maxsize=1)
def load_word_encoder(definition: str) -> WordEncoder:
    """Return a per-process encoder, so its word cache is reused across all tasks on a worker."""
    return WordEncoder(definition)
