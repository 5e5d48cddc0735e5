"""Packing tokenised documents into training sequences of a fixed length.

How full the sequences get depends only on how many pieces there are of each length, a histogram of
at most as many classes as a sequence has tokens.  The covering problem over it has one variable for
each way to fill a sequence (a configuration), far too many to list.  It is solved by multiplicative weights:
a class's weight falls as its pieces are covered; each round a knapsack dynamic program finds
the most valuable configurations at these weights, and the rounds cover the pieces with fractions of sequences.
These are rounded down, but up where a configuration fills its sequence to the last token, as long as its pieces
last.  That matters where there are many lengths with few pieces each: then every fraction is below one.  What is
left is placed by best fit.  Should best fit alone need fewer sequences, its plan is used.  All of it works on counts, so it costs the same for a thousand documents as for a trillion.

Pieces then find their places by their rank among pieces of equal length.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkmeans.llm.frames import column, payload, stored, unpacked, with_rank
from sparkmeans.llm.word_ids import WordIds, remembered

PRICING_ROUNDS = 300
LEARNING_RATE = 8.0
ROUND_SHARE = 0.02  # of a length's pieces, covered by one round at most
NEARLY_BEST = 0.005
ASCII_SPACE = re.compile(r"[\t-\r]")
ENDS_PLAINLY = re.compile(r"([^\W\d_]+)([.,;:!?*$%&]*)")

Configuration = tuple[dict[int, int], int]


def without_punctuation(word: str) -> tuple[str, ...]:
    """A word and the plain punctuation at its end, which the tokenizer never joins; ASCII words in lower case."""
    match = ENDS_PLAINLY.fullmatch(word)
    if not match:
        return (word,)
    letters, rest = match.groups()
    letters = letters.lower() if letters.isascii() else letters
    return (letters, rest) if rest else (letters,)


def word_tokenizer(tokenizer_file: str) -> WordIds:
    """The ids of texts under a tokenizer that treats words between white space on their own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(tokenizer_file)

    def encode(words: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    split = lambda texts: pc.split_pattern(pa.array([ASCII_SPACE.sub(" ", text) for text in texts], pa.string()), " ")
    return WordIds(split, encode, without_punctuation)


def split_into_pieces(docs: DataFrame, tokenizer_file: str, *, text: str = "text", end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """One row for each piece: the document's columns, ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.  A document is its tokens and then
    ``end_id``; only a longer one than ``capacity`` is cut, and only its last piece is shorter.  A missing text is
    empty.  The tokenizer must drop white space, and its file must be readable on every machine.
    """
    outputs = ("piece", "start", "length", "ids")
    end = np.array([end_id], "<u4").tobytes()
    size = capacity * 4

    @F.arrow_udf("array<binary>")
    def pieces(texts: pa.Array) -> pa.Array:
        ids = (x + end for x in remembered(tokenizer_file, lambda: word_tokenizer(tokenizer_file)).of(texts))
        return pa.array([[x[i : i + size] for i in range(0, len(x), size)] for x in ids], pa.list_(pa.binary()))

    cut = docs.select(*payload(docs, outputs), F.posexplode(pieces(column(text))).alias("piece", "ids"))
    return cut.select(
        *unpacked(docs, outputs), "piece", (F.col("piece").cast("long") * capacity).alias("start"),
        F.expr("cast(octet_length(ids) div 4 as long)").alias("length"), "ids",
    )


def best_configurations(lengths: np.ndarray, values: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each length the most valuable multiset that holds it and fits, by one dynamic program over the room used.

    Returns the multisets' values, and their members as pairs of the length that a multiset is for and a member,
    both as positions in ``lengths``.
    """
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        n = fitting[room]
        best[room] = best[room - 1]
        if n:
            total = best[room - lengths[:n]] + values[:n]
            top = total.argmax()
            if total[top] > best[room]:
                best[room], last[room] = total[top], top
    filled = np.maximum.accumulate(np.where(last >= 0, np.arange(capacity + 1), 0))
    owner = np.arange(len(lengths))
    owners, members, room = [owner], [owner], filled[capacity - lengths]
    while (more := room > 0).any():
        owner, room = owner[more], room[more]
        owners.append(owner)
        members.append(last[room])
        room = filled[room - lengths[last[room]]]
    return values + best[capacity - lengths], np.concatenate(owners), np.concatenate(members)


def fractional_cover(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[dict[int, int], float]]:
    """Configurations and how often each is used, parts of a sequence included; the last priced come first.

    They cover all pieces unless ``PRICING_ROUNDS`` end first, as they do with thousands of lengths.
    A round uses the configurations that are nearly the most valuable, none of them so often that more than
    ``ROUND_SHARE`` of a length's pieces are covered.
    """
    covered, cover = np.zeros(len(lengths)), []
    for _ in range(PRICING_ROUNDS):
        if covered.min() >= 1:
            break
        value, owner, member = best_configurations(lengths, lengths * np.exp(-LEARNING_RATE * covered), capacity)
        good = value >= (1 - NEARLY_BEST) * value.max()
        owner, member = owner[good[owner]], member[good[owner]]
        pairs, each = np.unique(owner * len(lengths) + member, return_counts=True)
        owner, member = np.divmod(pairs, len(lengths))
        own = np.zeros(len(lengths))
        own[owner[owner == member]] = each[owner == member]
        times = np.where(own > 0, ROUND_SHARE * counts / np.maximum(own, 1), 0)
        load = np.bincount(member, times[owner] * each, len(lengths)) / counts
        slower = np.ones(len(lengths))
        np.minimum.at(slower, owner, ROUND_SHARE / np.maximum(load[member], ROUND_SHARE))
        times *= slower
        covered += np.bincount(member, times[owner] * each, len(lengths)) / counts
        cover.append((owner, member, each, times))
    total: dict[tuple[tuple[int, int], ...], float] = {}
    for owner, member, each, times in reversed(cover):
        edges = np.flatnonzero(np.diff(owner, prepend=-1, append=-1))
        for a, b in zip(edges, edges[1:]):
            config = tuple(zip(lengths[member[a:b]].tolist(), each[a:b].tolist()))
            total[config] = total.get(config, 0.0) + float(times[owner[a]])
    return [(dict(config), times) for config, times in total.items()]


def whole_sequences(histogram: dict[int, int], capacity: int) -> list[Configuration]:
    """The fractional cover in whole sequences, the most used configurations first, as far as the pieces go."""
    left, plan = dict(histogram), []
    lengths = np.array(sorted(left))
    cover = fractional_cover(lengths, np.array([left[x] for x in lengths.tolist()]), capacity)
    for config, share in sorted(cover, key=lambda used: -used[1]):
        full = sum(x * n for x, n in config.items()) == capacity
        times = min(int(share) + full, *(left[x] // n for x, n in config.items()))
        if times:
            plan.append((config, times))
            for x, n in config.items():
                left[x] -= n * times
    return plan


def best_fit(left: dict[int, int], capacity: int) -> list[Configuration]:
    """Place counted pieces, longest first, each where it leaves the least room.

    Sequences with equal contents are handled as one group with a count.
    """
    groups: dict[int, list[Configuration]] = defaultdict(list)
    rooms: list[int] = []

    def put(config: dict[int, int], count: int, room: int) -> None:
        if count:
            if not groups[room]:
                insort(rooms, room)
            groups[room].append((config, count))

    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                config, count = groups[room].pop()
                if not groups[room]:
                    rooms.pop(at)
            else:
                config, count, room = {}, n, capacity
            each = min(room // length, n)
            filled = min(count, n // each)
            if at < len(rooms) or config:
                put(config, count - filled, room)
            put(config | {length: each}, filled, room - each * length)
            n -= each * filled
    return [group for same in groups.values() for group in same]


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[Configuration]:
    """Configurations (pieces of each length) with the number of sequences that use them."""
    left = {length: n for length, n in histogram.items() if n}
    whole = [({capacity: 1}, left.pop(capacity))] if capacity in left else []
    if not left:
        return whole
    plain = best_fit(left, capacity)
    plan = whole_sequences(left, capacity)
    for config, times in plan:
        for x, n in config.items():
            left[x] -= n * times
    plan += best_fit({x: n for x, n in left.items() if n}, capacity)
    return whole + min(plan, plain, key=lambda groups: sum(times for _, times in groups))


def pack_pieces(pieces: DataFrame, *, length: str = "length", capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece, in as few sequences as the plan finds.

    Pieces of equal length are interchangeable.  Lengths run from 1 to ``capacity``.  The table is read several
    times: pass a stored one.
    """
    outputs = ("sequence_id", "offset")
    histogram = {r[0]: r[1] for r in pieces.groupBy(column(length)).count().collect()}
    if any(x is None or not 1 <= x <= capacity for x in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    slots, first, used = [], 0, defaultdict(int)
    for config, times in plan_sequences(histogram, capacity):
        offset = 0
        for x, n in config.items():
            slots.append((x, used[x], n, first, offset))
            used[x] += n * times
            offset += n * x
        first += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 5)
    starts = (table[:, 0] << 48) + table[:, 1]

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        x, rank = lengths.to_numpy().astype(np.int64), ranks.to_numpy()
        _, begin, each, sequence, offset = table[np.searchsorted(starts, (x << 48) + rank, side="right") - 1].T
        return pa.StructArray.from_arrays([pa.array(sequence + (rank - begin) // each), pa.array(offset + (rank - begin) % each * x)], ["sequence_id", "offset"])

    keyed = pieces.select(*payload(pieces, outputs), column(length).alias("length"), F.xxhash64(*[column(c) for c in pieces.columns]).alias("tie"))
    drawn = keyed.withColumn("draw", F.shiftrightunsigned("tie", 11) / F.lit(float(1 << 53)))
    ranked = with_rank(drawn, ["length"], "draw", ["draw", "tie"], "rank", "same")
    return ranked.withColumn("place", place("length", "rank")).select(*unpacked(pieces, outputs), "place.sequence_id", "place.offset")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens; ``$TOKENIZER_DIR`` holds the vocabulary."""
    return pack_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def pack_texts(docs: DataFrame) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids instead of the ids."""
    pieces = split_into_pieces(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pack_pieces(stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))))
