"""SentencePiece ids of texts by merge rounds over flat arrays, and texts from ids.

All new words of many texts lie one after another in one array of symbols, first one for each character.
In each round every word finds the best rank among its neighbouring pairs and merges the leftmost
pair of that rank, all words at once; words without a pair that the vocabulary
knows leave the arrays.  The order of merges within a word is that of the library, so the ids are too.

A repeated pair is merged everywhere in a word at once where that can't change the outcome: when every
merge that the new piece could take part in ranks behind it.  Other pairs merge one by one, and in a word of
``LONG_WORD`` symbols or more, such as a long run of spaces, that many rounds would each pass over the
whole word.  Those words keep their pairs in a queue by rank and place instead, with the same merges.

For models of type BPE with byte fallback, identity normalisation and a dummy prefix, whose pieces
have spaces only at their start.
"""

from __future__ import annotations

import heapq
import os
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.llm.frames import column
from sparkmeans.llm.word_ids import WordIds, id_lists, joined, remembered

SPACE = "▁"
NO_PAIR = np.iinfo(np.int32).max
LONG_WORD = 2_000
SHIFT = np.int64(1 << 21)  # above every symbol: pieces, then characters that are no piece


class MergeTable:
    """The vocabulary as arrays: which pairs of symbols merge, into what, and in which order."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.size = model.get_piece_size()
        special = {i for i in range(self.size) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.byte_ids = np.zeros(256, np.int32)
        for i in range(self.size):
            if model.is_byte(i):
                self.byte_ids[int(model.id_to_piece(i)[3:5], 16)] = i
        pieces = {model.id_to_piece(i): i for i in range(self.size) if i not in special}
        self.symbol_of = np.arange(0x110000, dtype=np.int64) + self.size
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = i
        self.joined = {piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)}
        symbol = lambda part: pieces.get(part, int(self.symbol_of[ord(part)]) if len(part) == 1 else None)
        scores = sorted({model.get_score(i) for i in pieces.values()}, reverse=True)
        rank_of = {score: rank for rank, score in enumerate(scores)}
        self.rank = np.full(self.size, NO_PAIR, np.int32)
        ties = np.zeros(len(scores), np.int64)
        for i in pieces.values():
            self.rank[i] = rank_of[model.get_score(i)]
            ties[self.rank[i]] += 1
        merges = [
            (left * int(SHIFT) + right, i)
            for piece, i in pieces.items() for cut in range(1, len(piece))
            if (left := symbol(piece[:cut])) is not None and (right := symbol(piece[cut:])) is not None
        ]
        self.keys, self.merged = np.array(sorted(merges), np.int64).reshape(-1, 2).T.copy()
        # Pieces that can be merged everywhere at once: nothing made from them ranks before them.
        first_use = np.full(self.size, NO_PAIR, np.int64)
        for side in (self.keys // SHIFT, self.keys % SHIFT):
            known = side < self.size
            np.minimum.at(first_use, side[known], self.rank[self.merged[known]])
        self.everywhere = (first_use > self.rank) & (ties[np.minimum(self.rank, len(scores) - 1)] == 1)
        self.texts = pa.array([b"" if model.is_control(i) else bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                      else " ⁇ ".encode() if model.is_unknown(i) else model.id_to_piece(i).replace(SPACE, " ").encode() for i in range(self.size)], pa.binary())

    def divide(self, word: str) -> tuple[str, ...]:
        """Cut a word between characters that are neighbours in no piece: no merge crosses there."""
        cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.joined]
        return tuple(word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])) if cuts else (word,)

    def pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols merges into, or -1."""
        key = left * SHIFT + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.merged[at], -1)


def merge_long_word(symbols: list[int], table: MergeTable) -> list[int]:
    """The symbols of one word after all merges, each merge taken from a queue in its order."""
    n = len(symbols)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    known: dict[tuple[int, int], tuple[int, int]] = {}

    def merge_of(left: int, right: int) -> tuple[int, int]:
        """The rank of a pair and the piece that it becomes."""
        if (left, right) not in known:
            piece = int(table.pairs(np.array([left]), np.array([right]))[0])
            known[left, right] = (NO_PAIR if piece < 0 else int(table.rank[piece]), piece)
        return known[left, right]

    queue = []
    for i in range(n - 1):
        rank = merge_of(symbols[i], symbols[i + 1])[0]
        if rank != NO_PAIR:
            queue.append((rank, i, symbols[i], symbols[i + 1]))
    heapq.heapify(queue)
    while queue:
        _, i, left, right = heapq.heappop(queue)
        j = after[i]
        if symbols[i] != left or j >= n or symbols[j] != right:
            continue  # one of the two has merged with another since
        symbols[i], symbols[j] = merge_of(left, right)[1], -1
        after[i] = after[j]
        if after[j] < n:
            before[after[j]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < n and (rank := merge_of(symbols[a], symbols[b])[0]) != NO_PAIR:
                heapq.heappush(queue, (rank, a, symbols[a], symbols[b]))
    return [s for s in symbols if s >= 0]


def merge_words(words: list[str], table: MergeTable) -> list[bytes]:
    """Ids of each word as little-endian 32-bit integers."""
    if not any(words):
        return [b""] * len(words)
    points = np.frombuffer("".join(words).encode("utf-32-le", "replace"), "<u4")
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    symbols = table.symbol_of[points]
    word = np.repeat(np.arange(len(words)), lengths)
    done_symbols, done_words = [], []
    long_words = np.flatnonzero(lengths >= LONG_WORD)
    if len(long_words):
        bounds = np.cumsum(lengths)
        for i in long_words:
            merged = merge_long_word(symbols[bounds[i] - lengths[i] : bounds[i]].tolist(), table)
            done_symbols.append(np.array(merged, np.int64))
            done_words.append(np.full(len(merged), i))
        short = lengths[word] < LONG_WORD
        symbols, word = symbols[short], word[short]

    def look_up(at: np.ndarray) -> None:
        """Find what the symbols at these places merge into with the next symbol."""
        at = at[(at >= 0) & (at < len(symbols))]
        following = np.minimum(at + 1, len(symbols) - 1)
        found = table.pairs(symbols[at], symbols[following])
        found[(word[at] != word[following]) | (following == at)] = -1
        target[at] = found
        rank[at] = np.where(found < 0, NO_PAIR, table.rank[found])

    target, rank = np.empty(len(symbols), np.int64), np.empty(len(symbols), np.int32)
    look_up(np.arange(len(symbols)))
    while len(symbols):
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        best = np.minimum.reduceat(rank, starts)
        sizes = np.diff(starts, append=len(symbols))
        active = np.repeat(best != NO_PAIR, sizes)
        if not active.all():
            done_symbols.append(symbols[~active])
            done_words.append(word[~active])
            symbols, word, target, rank = (x[active] for x in (symbols, word, target, rank))
            best, sizes = best[best != NO_PAIR], sizes[best != NO_PAIR]
            if not len(symbols):
                break
        at = np.flatnonzero(rank == np.repeat(best, sizes))
        leftmost = np.diff(word[at], prepend=-1) != 0
        # In a run of overlapping pairs every second one can merge.
        run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        nth = np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))
        at = at[leftmost | (table.everywhere[target[at]] & (nth % 2 == 0))]
        symbols[at] = target[at]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        at = at - np.arange(len(at))  # one symbol has gone for each merge before
        symbols, word, target, rank = (x[keep] for x in (symbols, word, target, rank))
        look_up(np.concatenate((at - 1, at)))
    symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
    order = np.argsort(word, kind="stable")
    symbols, word = symbols[order], word[order]
    unknown = symbols >= table.size
    if unknown.any():  # characters that are no piece become their bytes
        points, inverse = np.unique(symbols[unknown] - table.size, return_inverse=True)
        spelled = [table.byte_ids[np.frombuffer(chr(p).encode("utf-8", "replace"), np.uint8)] for p in points]
        lengths = np.ones(len(symbols), np.int64)
        lengths[unknown] = np.array([len(x) for x in spelled])[inverse]
        symbols, word = np.repeat(symbols, lengths), np.repeat(word, lengths)
        symbols[np.repeat(unknown, lengths)] = np.concatenate([spelled[i] for i in inverse])
    ends = np.searchsorted(word, np.arange(len(words) + 1)) * 4
    ids = symbols.astype("<i4").tobytes()
    return [ids[a:b] for a, b in zip(ends, ends[1:])]


def spaced_words(texts: list[str]) -> pa.ListArray:
    """Words with the spaces before them; a text gets a space in front unless it is empty."""
    marked = pa.array([SPACE + text.replace(" ", SPACE) if text else "" for text in texts], pa.string())
    # No plain space is left, so one can show where a word starts.
    return pc.split_pattern(pc.replace_substring_regex(marked, f"({SPACE}+)", r" \1"), " ")


def ids_of(texts: pa.Array, model_file: str, end_id: int | None) -> pa.ListArray:
    """The ids of each text, ``end_id`` last; a missing text is empty."""
    end = b"" if end_id is None else np.array([end_id], "<i4").tobytes()
    table = remembered(model_file, lambda: MergeTable(model_file))
    words = remembered(f"{model_file} words", lambda: WordIds(spaced_words, partial(merge_words, table=table), table.divide))
    return id_lists([x + end for x in words.of(texts)])


def texts_of(ids: pa.ListArray, model_file: str) -> pa.Array:
    """The text that each list of ids spells, without the space that encoding put in front."""
    pieces = remembered(model_file, lambda: MergeTable(model_file)).texts
    spelled = joined(ids.offsets, pieces.take(ids.values))
    return pa.array([x.removeprefix(b" ").decode("utf-8", "replace") for x in spelled], pa.string())


def encode_texts(docs: DataFrame, model_file: str, *, text: str = "text", ids: str = "ids", end_id: int | None = 2) -> DataFrame:
    """Add the text's ids as an array, ``end_id`` last; a missing text is empty."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return ids_of(texts, model_file, end_id)

    return docs.withColumn(ids, encode(column(text)))


def decode_ids(docs: DataFrame, model_file: str, *, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that the ids spell, without the space that encoding put in front."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return texts_of(lists.fill_null([]), model_file)

    return docs.withColumn(text, decode(column(ids)))


def encode_and_decode(docs: DataFrame, model_file: str, *, text: str = "text", ids: str = "ids", decoded: str = "decoded",
                      end_id: int | None = 2) -> DataFrame:
    """Add the text's ids and the text that they spell, in one pass.

    With :func:`encode_texts` and :func:`decode_ids` in one query, Spark would encode each text twice.
    """

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def both(texts: pa.Array) -> pa.Array:
        lists = ids_of(texts, model_file, end_id)
        return pa.StructArray.from_arrays([lists, texts_of(lists, model_file)], ["ids", "decoded"])

    result = both(column(text))
    return docs.withColumns({ids: result["ids"], decoded: result["decoded"]})


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all documents; ``$TOKENIZER_DIR`` holds the model.  Returns counts and digests."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    decoded = encode_and_decode(docs, model_file)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
