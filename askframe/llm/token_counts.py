"""Count WordPiece tokens in linear time without materializing them (Song et al., "Fast WordPiece", EMNLP 2021)."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Iterable
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from askframe.functions.batches import broadcast_bounded
from askframe.llm.frames import with_struct_fields
from askframe.llm.texts import run_sums, make_sliced_udf, split_words, sanitize_text

_WORD_START, _WORD_INSIDE, _NO_LINK = 0, 1, -1
_BYTES_PER_NODE = 160
_CACHED_WORDS = 1 << 17


class WordPieceVocabulary(NamedTuple):
    """A WordPiece vocabulary, split into word-initial and continuation pieces."""

    starting: frozenset[str]
    continuing: frozenset[str]

    @classmethod
    def from_tokens(cls, tokens: Iterable[str], prefix: str = "##") -> Self:
        """Build a vocabulary from tokens, where `prefix` marks continuation pieces."""
        tokens = set(tokens) - {""}
        prefixed = {
            token for token in tokens if token.startswith(prefix) and token != prefix
        }
        return cls(
            frozenset(tokens - prefixed),
            frozenset(token.removeprefix(prefix) for token in prefixed),
        )

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a WordPiece tokenizer `.json`, a text file with one token per line, or a SentencePiece `.model`.

        SentencePiece prefixes word-initial pieces instead. Its unprefixed single characters are valid in both positions.
        """
        path = Path(path)
        if path.suffix == ".json":
            model = json.loads(path.read_bytes())["model"]
            if model["type"] != "WordPiece":
                raise ValueError(
                    f"{path} holds a {model['type']} model, not word pieces"
                )
            return cls.from_tokens(model["vocab"], model["continuing_subword_prefix"])
        if path.suffix != ".model":
            return cls.from_tokens(path.read_text("utf-8").split("\n"))
        model = SentencePieceProcessor(model_file=str(path))
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        pieces = {
            model.id_to_piece(i)
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        }
        unprefixed = {piece for piece in pieces if "▁" not in piece}
        initial = {
            piece[1:]
            for piece in pieces - unprefixed
            if piece[1:] and "▁" not in piece[1:]
        }
        return cls(
            frozenset(initial | {piece for piece in unprefixed if len(piece) == 1}),
            frozenset(unprefixed),
        )


class WordPieceAutomaton:
    """A byte-level vocabulary trie with failure links, for matching words without backtracking.

    When a node has no edge for the next byte, greedy longest-match would emit tokens and restart on the remaining
    bytes. For each node, `pops` stores the number of tokens emitted and `links` the node those remaining bytes reach.
    """

    def __init__(self, vocabulary: WordPieceVocabulary):
        children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = set()
        for root, pieces in (
            (_WORD_START, vocabulary.starting),
            (_WORD_INSIDE, vocabulary.continuing),
        ):
            for piece in sorted(pieces):
                node = root
                for byte in piece.encode():
                    node = children[node].setdefault(byte, len(children))
                    if node == len(children):
                        children.append({})
                terminal_nodes.add(node)
        self.edges = {
            node << 8 | byte: child
            for node, edges in enumerate(children)
            for byte, child in edges.items()
        }
        self.links = [_NO_LINK] * len(children)
        self.pops = [0] * len(children)

        queue = deque([_WORD_START, _WORD_INSIDE])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                failure = (
                    (_WORD_INSIDE, 1)
                    if node in terminal_nodes
                    else self._fail_over(parent, byte)
                )
                self.links[node], self.pops[node] = failure
                queue.append(node)

    def _fail_over(self, node: int, byte: int) -> tuple[int, int]:
        """Follow failure links until `byte` matches, and return the next node and the number of tokens emitted."""
        pop_count = 0
        while self.links[node] != _NO_LINK:
            node, pop_count = self.links[node], pop_count + self.pops[node]
            if next_node := self.edges.get(node << 8 | byte):
                return next_node, pop_count
        return _NO_LINK, 0

    def count(self, word: bytes) -> int:
        """Return the word's token count under greedy longest-match, or 0 if it cannot be tokenized."""
        node = _WORD_START
        total = 0
        get_edge = self.edges.get
        for byte in word:
            if next_node := get_edge(node << 8 | byte):
                node = next_node
                continue
            node, pop_count = self._fail_over(node, byte)
            if node == _NO_LINK:
                return 0
            total += pop_count
        while node not in (_WORD_INSIDE, _NO_LINK):
            node, total = self.links[node], total + self.pops[node]
        return total if node == _WORD_INSIDE else 0


def count_word_pieces(
    documents: DataFrame, vocabulary: WordPieceVocabulary
) -> DataFrame:
    """Add `n_words, n_tokens, n_unknown_words` to every row, without a shuffle.

    Words are split on ASCII whitespace and matched with no normalization or length limit. A word that cannot be
    tokenized counts as one unknown token. Null and empty texts count as 0, and rows are not deduplicated.
    """
    automaton = WordPieceAutomaton(vocabulary)
    broadcast_automaton = broadcast_bounded(
        automaton, _BYTES_PER_NODE * len(automaton.links)
    )

    def make_counter() -> Callable[[pa.Array], pa.Array]:
        count_tokens = lru_cache(_CACHED_WORDS)(broadcast_automaton.value.count)

        def count_batch(texts: pa.Array) -> pa.StructArray:
            words = split_words(texts)
            distinct = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
            token_counts = np.fromiter(
                map(count_tokens, distinct), np.int64, len(distinct)
            )[words.codes]
            unknown_counts = run_sums(token_counts == 0, words.edges)
            columns = [
                np.diff(words.edges),
                run_sums(token_counts, words.edges) + unknown_counts,
                unknown_counts,
            ]
            return pa.StructArray.from_arrays(
                columns, ["n_words", "n_tokens", "n_unknown_words"]
            )

        return count_batch

    count_udf = make_sliced_udf(
        make_counter, "n_words bigint, n_tokens bigint, n_unknown_words bigint"
    )
    return with_struct_fields(documents, count_udf(sanitize_text()))
