"""Token counting from a vocabulary file, used for chunk sizes, prompt budgets and cost estimates."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import sys
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column

from askframe.functions.batches import make_batch_udf, broadcast_bounded

LengthFunction = Callable[[str], int]

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern that both vocabularies above apply before BPE merges.
BYTE_PAIR_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# With that pattern, a space that precedes a word always starts a new token.
_SPACE_BEFORE_WORD = re.compile(r" (?=\S)")

# Words and short lines repeat often, so their token counts are cached within these limits.
_SHORT_TEXT_LENGTH = 64
_MAX_CACHE_BYTES = 12 * 1024**2
# Memory overhead per dict entry, excluding the key string.
_CACHE_ENTRY_BYTES = 40


class _TokenCountCache(dict[str, int]):
    """Size-bounded cache of lazily computed token counts."""

    def __init__(self, count: LengthFunction):
        self._count = count
        self._weight = 0

    def __missing__(self, text: str) -> int:
        num_tokens = self._count(text)
        if len(text) <= _SHORT_TEXT_LENGTH:
            if self._weight >= _MAX_CACHE_BYTES:
                self.clear()
                self._weight = 0
            self[text] = num_tokens
            self._weight += sys.getsizeof(text) + _CACHE_ENTRY_BYTES
        return num_tokens


def _make_per_word_counter(count: LengthFunction) -> LengthFunction:
    """Build a token counter that sums cached per-word counts. The result is exact for `BYTE_PAIR_PATTERN`."""
    first_word_cache = _TokenCountCache(count)
    prefixed_word_cache = _TokenCountCache(lambda word: count(" " + word))

    def count_tokens(text: str) -> int:
        first_word, *remaining_words = _SPACE_BEFORE_WORD.split(text)
        return first_word_cache[first_word] + sum(
            map(prefixed_word_cache.__getitem__, remaining_words)
        )

    return count_tokens


def _load_tiktoken(content: bytes, pattern: str) -> LengthFunction:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "vocabulary", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )

    def count_tokens(text: str) -> int:
        return len(encoding.encode(text, disallowed_special=()))

    return (
        _make_per_word_counter(count_tokens)
        if pattern == BYTE_PAIR_PATTERN
        else _TokenCountCache(count_tokens).__getitem__
    )


def _load_hugging_face(content: bytes, _pattern: str) -> LengthFunction:
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count_tokens(text: str) -> int:
        return len(tokenizer.encode(text, add_special_tokens=False))

    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
    return (
        _make_per_word_counter(count_tokens)
        if is_plain_byte_level
        else _TokenCountCache(count_tokens).__getitem__
    )


def _load_sentencepiece(content: bytes, _pattern: str) -> LengthFunction:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return _TokenCountCache(lambda text: len(processor.encode(text))).__getitem__


_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_hugging_face,
    ".model": _load_sentencepiece,
}

# Tokenizers loaded by this Python worker, reused across tasks.
_tokenizer_cache: dict[tuple[str, str], LengthFunction] = {}


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file: tiktoken ranks (`.tiktoken`), Hugging Face (`.json`) or SentencePiece (`.model`).

    Special tokens are never added, and any that appear in the input are tokenized as ordinary text. The file only
    needs to exist on the driver.
    """

    path: Path
    pattern: str = BYTE_PAIR_PATTERN

    def __post_init__(self) -> None:
        if self.path.suffix not in _LOADERS:
            raise ValueError(
                f"the vocabulary {self.path} must end in one of {', '.join(_LOADERS)}"
            )
        if not self.path.is_file():
            raise FileNotFoundError(f"there is no vocabulary at {self.path}")

    @classmethod
    def named(
        cls, name: str = DEFAULT_VOCABULARY, folder: str | None = None
    ) -> Vocabulary:
        """Resolve the vocabulary `name` in `folder` (default: `$TOKENIZER_DIR`). An absolute path is used as is."""
        return cls(Path(folder or os.environ.get("TOKENIZER_DIR", ""), name))

    def opener(self) -> Callable[[], LengthFunction]:
        """Broadcast the file to the executors and return a factory that tasks call to get a token counter."""
        content = self.path.read_bytes()
        cache_key = (hashlib.sha256(content).hexdigest(), self.pattern)
        broadcast_content = broadcast_bounded(content, len(content))
        suffix = self.path.suffix
        return lambda: _load_cached(cache_key, suffix, lambda: broadcast_content.value)


def _load_cached(
    cache_key: tuple[str, str], suffix: str, content: Callable[[], bytes]
) -> LengthFunction:
    if cache_key not in _tokenizer_cache:
        _tokenizer_cache[cache_key] = _LOADERS[suffix](content(), cache_key[1])
    return _tokenizer_cache[cache_key]


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return the number of tokens in the full text, or 0 for null."""
    load_counter = vocabulary.opener()

    def init_task() -> Callable[[pa.Array], pa.Array]:
        count_tokens = load_counter()

        def count_batch(texts: pa.Array) -> pa.Array:
            encoded = texts.fill_null("").dictionary_encode()
            return pa.array(
                map(count_tokens, encoded.dictionary.to_pylist()), pa.int32()
            ).take(encoded.indices)

        return count_batch

    return make_batch_udf(init_task, "int")(text)
