"""Token counts by greedy longest match, without building the tokens.

The vocabulary is a trie.  Every node knows how many tokens are complete once no
longer match is possible, and the node that stands for what is left of its string.
A word is read once, character by character; where the trie has no way on, the
count of the node is added and reading goes on from its failure link.
"""

from __future__ import annotations

import os
from collections import deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchline.llm.common import documents, map_batches, whole_text

#: Marks the start of a word in the vocabulary.
START = "▁"
WORD_CACHE, CACHED_BYTES = 400_000, 48


class PieceCounter:
    """Counts tokens per word; a character in no piece counts as its UTF-8 bytes."""

    def __init__(self, pieces: list[str], start: str = START):
        self.start, self.known = start, {}
        costs = {c: len(c.encode()) for p in pieces for c in p} | dict.fromkeys(pieces, 1)
        self.ways: list[dict[str, int]] = [{}]
        complete = [0]
        for piece, cost in costs.items():
            node = 0
            for char in piece:
                if char not in self.ways[node]:
                    self.ways[node][char] = len(self.ways)
                    self.ways.append({})
                    complete.append(0)
                node = self.ways[node][char]
            complete[node] = cost
        self.popped, self.left = complete, [0] * len(complete)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for char, node in self.ways[parent].items():
                waiting.append(node)
                if not complete[node]:  # never for single characters
                    self.popped[node], self.left[node] = self._follow(self.popped[parent], self.left[parent], char)

    def _follow(self, count: int, node: int, char: str) -> tuple[int, int]:
        """Tokens and node after one more character."""
        ways = self.ways
        while char not in ways[node]:
            if not node:
                return count + len(char.encode()), 0
            count += self.popped[node]
            node = self.left[node]
        return count, ways[node][char]

    def count(self, word: str) -> int:
        total, node = 0, 0
        for char in self.start + word:
            total, node = self._follow(total, node, char)
        while node:
            total, node = total + self.popped[node], self.left[node]
        return total

    def count_all(self, words: list[bytes]) -> int:
        """Tokens of all words together; frequent words are looked up."""
        known, total = self.known, 0
        for word in words:
            found = known.get(word)
            if found is None:
                found = self.count(word.decode("utf-8", "replace"))
                if len(word) <= CACHED_BYTES:
                    if len(known) > WORD_CACHE:
                        known.clear()
                    known[word] = found
            total += found
        return total


def load_pieces(path: str) -> list[str]:
    """The ordinary pieces of a sentencepiece model."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def piece_counts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_tokens) for every document; null and empty texts have none.

    Words are separated by ASCII white space.  ``vocabulary`` is the path of a
    sentencepiece model that every executor can read.
    """
    counter = None

    def work(batch: dict[str, list]) -> dict[str, list]:
        nonlocal counter
        counter = counter or PieceCounter(load_pieces(vocabulary))
        n_words, n_tokens = [], []
        for text in batch.pop("text"):
            words = text.split()
            n_words.append(len(words))
            n_tokens.append(counter.count_all(words))
        return batch | {"n_words": n_words, "n_tokens": n_tokens}

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    return map_batches(texts, work, f"doc_id {kind}, n_words bigint, n_tokens bigint")


def piece_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words and greedy word pieces every document has."""
    return piece_counts(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
