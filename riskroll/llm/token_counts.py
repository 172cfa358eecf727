"""Count the tokens of texts under a unigram model, with the work shared between words that begin alike.

A word's best segmentation is the one whose pieces have the largest total log-probability. The forward scores of
a word's prefixes depend on those prefixes alone, so the distinct words of a batch go into a trie and each trie
node is scored once. The nodes at which words end keep the number of pieces, and a text's count is the sum over
its words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame

WORD_START = "▁"
CACHED_WORDS = 1_000_000


def piece_scores(model: bytes) -> dict[str, float]:
    """Log-probabilities of a vocabulary's pieces, by Zipf's law from their rank.

    The vocabulary lists its pieces by falling frequency but gives no probabilities; the one of rank r is taken
    as 1 / (r * ln n) of n pieces.
    """
    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = [i for i in range(len(vocabulary)) if not (vocabulary.IsControl(i) or vocabulary.IsUnknown(i) or vocabulary.IsByte(i))]
    spread = math.log(len(ids))
    # Merges come first in the file and single characters last, though characters are the commonest pieces.
    ids.sort(key=lambda i: (len(vocabulary.IdToPiece(i)) > 1, i))
    return {vocabulary.IdToPiece(i): -math.log((rank + 1) * spread) for rank, i in enumerate(ids)}


class UnigramCounter:
    """Numbers of pieces of words. A character outside the vocabulary counts as one token per UTF-8 byte."""

    def __init__(self, scores: dict[str, float]):
        self.unknown = min(scores.values()) - 10
        self.pieces: dict = {}
        for piece, score in scores.items():
            node = self.pieces
            for char in piece:
                node = node.setdefault(char, {})
            node[""] = score
        self.counts: dict[str, int] = {}

    def add(self, words: set[str]) -> None:
        """Score all new ``words`` in one walk through their trie.

        In sorted order, words with a common prefix follow each other, so the walk is a stack of nodes: what the
        next word shares with the last one stays, and only the rest is scored.
        """
        if len(self.counts) > CACHED_WORDS:
            self.counts.clear()
        last = ""
        # For every prefix: its best score, its number of tokens, and the pieces that go on beyond it.
        stack: list[tuple[float, int, list]] = [(0.0, 0, [])]
        for word in sorted(words.difference(self.counts)):
            shared = 0
            for a, b in zip(word, last, strict=False):
                if a != b:
                    break
                shared += 1
            del stack[shared + 1 :]
            for char in word[shared:]:
                score, tokens, going = stack[-1]
                best = (score + self.unknown, tokens + len(char.encode("utf-8", "surrogatepass")))
                after = []
                for node, begun, count in [*going, (self.pieces, score, tokens)]:
                    if (node := node.get(char)) is not None:
                        after.append((node, begun, count))
                        if (own := node.get("")) is not None and (begun + own, -count - 1) > (best[0], -best[1]):
                            best = (begun + own, count + 1)
                stack.append((*best, after))
            self.counts[word] = stack[-1][1]
            last = word


@lru_cache(maxsize=1)
def _counter(model: bytes) -> UnigramCounter:
    """One counter for all tasks of a Python worker, so that its words stay known."""
    return UnigramCounter(piece_scores(model))


def token_counts(documents: DataFrame, model: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_tokens) of every row; words are what white space separates.

    Null and empty texts have no words. Null ids and repeated rows are kept; other columns are ignored.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(model)
        for batch in batches:
            texts = [[WORD_START + w for w in (t or "").split()] for t in batch[text]]
            counter.add(set().union(*texts))
            tokens = [sum(map(counter.counts.__getitem__, words)) for words in texts]
            yield pd.DataFrame({"doc_id": batch[doc_id], "n_words": [len(w) for w in texts], "n_tokens": tokens})

    id_type = documents.schema[doc_id].dataType.simpleString()
    return documents.select(doc_id, text).mapInPandas(count, f"doc_id {id_type}, n_words long, n_tokens long")
