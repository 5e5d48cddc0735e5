"""An interpolated modified Kneser-Ney trigram model, counted by Spark and mapped into memory by workers.

1. Words are counted: every task adds up its own words, and each hash range of the vocabulary is summed and
   written as sorted arrays.  A word's place in them is its number, but the most frequent words come first, since small
   numbers compress better.
2. Triples of neighbouring words are counted by their context, the first two words.  Contexts that can be more
   frequent than a file is large are spread over several files by the third word.  Each file also says, for each pair,
   how many triples of the file end with it and what follows it.
3. These statistics are summed for each pair and written, and say the same of each word to the last step, which
   sums them by hash range.  So pairs and words are counted by the different words before them.
4. Texts are scored against the files, which workers map into memory and search with sorted keys.

The files lie in the shared checkpoint folder.  Only their names and a few totals reach Spark's driver.
"""

from __future__ import annotations

import mmap
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.llm.frames import column, shared_path, stored
from sparkmeans.llm.word_hashes import hash_words, mixed
from sparkmeans.llm.word_ids import remembered

TEXT_AT_ONCE = 8 << 20
TEXT_PER_RANGE = 48 << 20
TEXT_PER_FILE = 12 << 20
FREQUENT = 8_192  # words of each hash range that are numbered by how frequent they are
START, END = np.uint64(1), np.uint64(2)  # stand for a text's start and end among the word hashes
NUMBER_BITS = np.uint64(32)
NUMBER = np.uint64((1 << 32) - 1)
NO_PAIR = np.iinfo(np.uint64).max


def packed(*arrays: np.ndarray) -> bytes:
    """Equally long arrays of whole numbers, compressed; the first is sorted and stored as differences."""
    first = np.diff(arrays[0], prepend=arrays[0].dtype.type(0))
    planes = b"".join(np.ascontiguousarray(a.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes() for a in (first, *arrays[1:]))
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes, count: int) -> list[np.ndarray]:
    planes = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True), np.uint8)
    arrays = [np.ascontiguousarray(x.T).view("<u8").ravel() for x in planes.reshape(count, 8, -1)]
    return [np.cumsum(arrays[0], dtype=np.uint64), *arrays[1:]]


def summed(rows: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Add up the values of equal keys; keys come first and sorted.  Copies one column at a time."""
    keys = np.concatenate([row[0] for row in rows])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
    found = [keys[starts]]
    for i in range(1, len(rows[0])):
        values = np.concatenate([row[i] for row in rows])[order]
        found.append(np.add.reduceat(values, starts) if len(keys) else values)
    return found


def write_table(folder: str, keys: np.ndarray, *columns: np.ndarray, short: bool = False) -> str:
    """Write sorted keys and whole numbers for each to a new file; only a task that succeeds tells its name.

    Few combinations of numbers occur, so each row holds the place of its own among them.  ``short`` keeps only the first
    48 bits of keys, which must be spread evenly: 16 by an index of where rows with these bits begin, 32 in each row.
    """
    mark = np.zeros(len(keys), np.uint64)
    for column in columns:
        mark = mixed(mark + column.astype(np.uint64))
    _, at, place = np.unique(mark, return_index=True, return_inverse=True)
    place = place.astype(np.min_scalar_type(len(at)))
    head = [len(keys), len(at), place.itemsize, *(column[at] for column in columns)]
    index = [np.searchsorted(keys >> np.uint64(48), np.arange(1 << 16, dtype=np.uint64)), len(keys), (keys >> np.uint64(16)) & NUMBER]
    store, path = fs.FileSystem.from_uri(folder)
    name = f"{uuid.uuid4().hex}.bin"
    store.create_dir(path)
    with store.open_output_stream(f"{path}/{name}") as out:
        for kind, arrays in (("<u8", head), ("<u4", index) if short else ("<u8", [keys])):
            out.write(np.concatenate([np.atleast_1d(array).astype(kind) for array in arrays]).tobytes())
        out.write(place.tobytes())
    return f"{folder}/{name}"


def first_places(index: np.ndarray, rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key of a table with ``short`` keys is, or would be; searches all keys at once, by halves."""
    begin, end = (index[(keys >> np.uint64(48)).astype(int) + i].astype(int) for i in (0, 1))
    wanted = (keys >> np.uint64(16)) & NUMBER
    while (unsettled := begin < end).any():
        middle = (begin + end) // 2
        below = rows[np.minimum(middle, len(rows) - 1)] < wanted
        begin, end = np.where(unsettled & below, middle + 1, begin), np.where(unsettled & ~below, middle, end)
    return begin


def map_file(uri: str) -> np.ndarray:
    """The file's bytes, mapped; files of a remote store are first copied to the worker's own folder."""

    def opened() -> np.ndarray:
        store, path = fs.FileSystem.from_uri(uri)
        local = store.type_name == "local"
        with open(path, "rb") if local else tempfile.TemporaryFile() as file:
            if not local:
                with store.open_input_stream(path) as remote:
                    while block := remote.read(1 << 24):
                        file.write(block)
                file.flush()
            size = os.fstat(file.fileno()).st_size
            return np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), np.uint8) if size else np.empty(0, np.uint8)

    return remembered(uri, opened)


@dataclass
class SortedFiles:
    """Tables of sorted keys and whole numbers, in several files (see :func:`write_table`)."""

    files: list[str]
    rows: list[int]
    columns: int
    short: bool = False

    def find(self, part: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row in its file (-1: none) and numbers (0: none) for each key; sorted by part."""
        row, values = np.full(len(keys), -1), np.zeros((self.columns, len(keys)))
        edges = np.searchsorted(part, np.arange(len(self.files) + 1))
        for uri, size, a, b in zip(self.files, self.rows, edges, edges[1:]):
            if a < b and size:
                at, found = self.look_up(map_file(uri), keys[a:b])
                row[a:b][at >= 0] = at[at >= 0]
                values[:, a:b][:, at >= 0] = found
        return row, values

    def look_up(self, data: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of each key (-1: none), and the numbers of those found."""
        rows, kinds, width = (int(x) for x in data[:24].view("<u8"))
        head = 24 + 8 * self.columns * kinds
        numbers, places = data[24:head].view("<u8").reshape(self.columns, kinds), data[len(data) - rows * width :].view(f"<u{width}")
        stored_keys = data[head : len(data) - rows * width].view("<u4" if self.short else "<u8")
        if self.short:
            index, stored_keys = stored_keys[: (1 << 16) + 1], stored_keys[(1 << 16) + 1 :]
            at = first_places(index, stored_keys, keys)
            inside = at < index[(keys >> np.uint64(48)).astype(int) + 1]
            keys = (keys >> np.uint64(16)) & NUMBER
        else:
            at = np.searchsorted(stored_keys, keys)
            inside = at < rows
        at = np.where(inside & (stored_keys[np.minimum(at, rows - 1)] == keys), at, -1)
        return at, numbers[:, places[at[at >= 0]]]


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Some rows, the hashes of their tokens (each text's end included), and where each text's tokens end."""
    for batch in batches:
        begin, size = 0, 0
        for i, text in enumerate(batch["text"]):
            size += len(text.as_buffer()) if text.is_valid else 0
            if size >= TEXT_AT_ONCE or i + 1 == len(batch):
                rows = batch.slice(begin, i + 1 - begin)
                words = [(t.as_buffer().to_pybytes() if t.is_valid else b"").lower() for t in rows["text"]]
                counts = np.array([len(w.split()) for w in words])
                hashes = np.maximum(hash_words(b"\n".join(words))[0], END + np.uint64(1))
                yield rows, np.insert(hashes, np.cumsum(counts), END), np.cumsum(counts + 1)
                begin, size = i + 1, 0


def hash_range(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def by_part(part: np.ndarray, parts: int, *arrays: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Packed rows for each part that has any; the arrays' order is kept."""
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    for i in np.flatnonzero(np.diff(edges)):
        own = order[edges[i] : edges[i + 1]]
        yield int(i), packed(*(a[own] for a in arrays))


def packed_rows(parts: Iterator[tuple[int, bytes]]) -> pa.RecordBatch:
    part, data = zip(*parts)
    return pa.record_batch({"part": pa.array(part, pa.int64()), "data": pa.array(data, pa.binary())})


def discounts(counts: np.ndarray) -> np.ndarray:
    """What to take from counts of 0, 1, 2 and more, given how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (float(x) for x in counts)
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.75, 1.0])
    y = n1 / (n1 + 2 * n2)
    return np.array([0, *(float(np.clip(i - (i + 1) * y * b / a, 0.05, i)) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))])


@dataclass
class LanguageModel:
    """Where the model's files lie, and its totals; discounts are those of words, pairs and triples."""

    folder: str
    words: SortedFiles
    followers: SortedFiles
    pairs: SortedFiles
    triples: SortedFiles
    tokens: int
    vocabulary: int
    pair_kinds: int
    discounts: list[np.ndarray]
    word_backoff: float

    def scores(self, hashes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Tokens, known tokens, base score and score of each text, in decimal logarithms."""
        distinct, inverse = np.unique(np.append(hashes, START), return_inverse=True)
        number, count, (before, *after) = numbered(self.words, self.followers, distinct)
        word, start = inverse[:-1], inverse[-1]
        last = preceding(word, ends, start)
        chance = discounted(before, self.discounts[0]) / max(1, self.pair_kinds) + self.word_backoff / (self.vocabulary + 1)

        pair = np.append(pair_keys(number, last, word), pair_keys(number, start, start))
        pairs, which = np.unique(pair, return_inverse=True)
        before, *after_pair = find_spread(self.pairs, spread(pairs, len(self.pairs.files)), mixed(pairs))
        chance = interpolated(before[which[:-1]], self.discounts[1], after, last, chance[word])

        context = preceding(np.arange(len(word)), ends, len(word))
        known = np.flatnonzero((pair[context] != NO_PAIR) & (number[word] >= 0))
        most = self.most(count, last, ends, start)
        file, key = triple_keys(pair[context][known], number[word][known].astype(np.uint64), most[known], self.tokens, len(self.triples.files))
        seen = np.zeros(len(word))
        seen[known] = find_spread(self.triples, file, key)[0]
        chance = interpolated(seen, self.discounts[2], after_pair, which[context], chance)

        base = np.log10((count[word] + 1) / (self.tokens + self.vocabulary + 1))
        sums = [np.add.reduceat(x, np.append(0, ends[:-1])) for x in ((count[word] > 0).astype(np.int64), base, np.log10(chance))]
        return np.diff(ends, prepend=0), *sums

    @staticmethod
    def most(count: np.ndarray, last: np.ndarray, ends: np.ndarray, start: int) -> np.ndarray:
        """How often the two words before each token can follow each other at most: as often as the rarer one occurs."""
        return np.minimum(count[last], count[preceding(last, ends, start)])


def preceding(tokens: np.ndarray, ends: np.ndarray, start: int) -> np.ndarray:
    """What stands before each token; the first of a text follows ``start``."""
    found = np.append(start, tokens[:-1])
    found[ends[:-1]] = start
    return found


def discounted(counts: np.ndarray, discount: np.ndarray) -> np.ndarray:
    return np.maximum(counts - discount[np.minimum(counts, 3).astype(int)], 0)


def interpolated(counts: np.ndarray, discount: np.ndarray, after: list[np.ndarray], context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Chance after a context, given what follows each context (see :func:`sides`) and the chance after the shorter one."""
    one, two, more, rest = after
    total = one + 2 * two + rest
    backoff = np.where(total > 0, (discount[1] * one + discount[2] * two + discount[3] * more) / np.maximum(total, 1), 1.0)
    return discounted(counts, discount) / np.maximum(total, 1)[context] + backoff[context] * shorter


def pair_keys(number: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Both words' numbers in one; ``NO_PAIR`` where one is unknown."""
    first, second = number[first], number[second]
    return np.where((first < 0) | (second < 0), NO_PAIR, (first.astype(np.uint64) << NUMBER_BITS) | second.astype(np.uint64))


def spread(keys: np.ndarray, files: int) -> np.ndarray:
    return (mixed(keys) % np.uint64(files)).astype(np.int64)


def triple_keys(context: np.ndarray, word: np.ndarray, most: np.ndarray, tokens: int, files: int) -> tuple[np.ndarray, np.ndarray]:
    """File and 64-bit hash of each triple.

    A context that occurs up to ``most`` times is spread over as many files as that number of tokens fills.
    """
    context, word = mixed(context), mixed(word)
    shares = (most * files // max(1, tokens)).astype(np.uint64) + np.uint64(1)
    return ((context % np.uint64(files) + word % shares) % np.uint64(files)).astype(np.int64), mixed(context + word * np.uint64(3))


def numbered(words: SortedFiles, followers: SortedFiles | None, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Number (-1: unknown) and count of sorted hashes, and what ``followers`` says of them."""
    part = hash_range(hashes, len(words.files))
    row, (count, rank) = words.find(part, hashes)
    ranges = len(words.files)
    first = np.cumsum([FREQUENT * ranges, *words.rows[:-1]])
    number = np.where(rank > 0, (rank.astype(np.int64) - 1) * ranges + part, np.where(row < 0, -1, row + first[part]))
    if followers is None:
        return number, count, None
    known = np.flatnonzero(number >= 0)
    values = np.zeros((followers.columns, len(hashes)))
    values[:, known] = followers.find(part[known], number[known].astype(np.uint64))[1]
    return number, count, values


def number_range(words: SortedFiles, number: np.ndarray) -> np.ndarray:
    """The hash range of each word, given its number (see :func:`numbered`)."""
    ranges = len(words.files)
    first = np.cumsum([FREQUENT * ranges, *words.rows[:-1]])
    return np.where(number < FREQUENT * ranges, number % ranges, np.searchsorted(first, number, side="right") - 1)


def find_spread(files: SortedFiles, part: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The numbers of keys in any order."""
    order = np.lexsort((keys, part))
    values = np.empty((files.columns, len(keys)))
    values[:, order] = files.find(part[order], keys[order])[1]
    return values


def in_order(written: list, parts: int, columns: int, short: bool = False) -> SortedFiles:
    """The files by part; parts that got no rows have none."""
    files = {row["part"]: row for row in written}
    return SortedFiles([files[i]["file"] if i in files else "" for i in range(parts)], [files[i]["rows"] if i in files else 0 for i in range(parts)], columns, short)


def sides(context: np.ndarray, ending: np.ndarray, count: np.ndarray) -> list[np.ndarray]:
    """What counted sequences say of the shorter ones in them.

    For each: the sequences that end with it; of those that it is the context of, how many have a count of 1,
    of 2 and of more; and the sum of the latter's counts.
    """
    none, one = np.zeros(len(count), np.uint64), np.ones(len(count), np.uint64)
    more = count >= 3
    few = [x.astype(np.uint64) for x in (count == 1, count == 2, more, count * more)]
    return summed([[context, none, *few], [ending, one, none, none, none, none]])


WRITTEN = "part long, data binary, length int, file string, rows long, kinds array<long>"


def written_row(length: int, file: str, counts: np.ndarray) -> dict[str, list]:
    """Tells of a file of sequences of ``length`` words: how many counts are 1, 2, 3, 4, and 3 or more, and their sum."""
    kinds = [*(int((counts == i).sum()) for i in range(1, 5)), int((counts >= 3).sum()), int(counts.sum())]
    return {"data": [None], "length": [length], "file": [file], "rows": [len(counts)], "kinds": [kinds]}


def summed_up(parts: DataFrame, step: Callable[[pd.DataFrame], tuple[dict[str, list], Iterator[tuple[int, bytes]]]]) -> DataFrame:
    """Let ``step`` write a file for each part and pass on what it says to the parts of the next step.

    Rows that tell of files go along under numbers below zero.
    """

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        if key[0] < 0:
            return rows
        row, parts = step(rows)
        following = pd.DataFrame(list(parts), columns=["part", "data"]).assign(length=0, file=None, rows=0, kinds=None)
        written = pd.DataFrame({"part": [-1 - key[0]], **row})
        return pd.concat([written, following]) if len(following) else written

    return parts.groupBy("part").applyInPandas(run, WRITTEN)


def train(docs: DataFrame, *, text: str = "text") -> LanguageModel:
    """Count the model over all texts; a missing one is empty and still has an end.

    Holds up to 2**32 different words.  Words are known by 64-bit hashes, pairs and triples by 48 bits
    within one of the files, each of which holds about ``TEXT_PER_FILE`` bytes' worth: one look-up in 100 million
    finds a pair or triple that isn't there.
    """
    texts = docs.select(column(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    folder = shared_path(docs.sparkSession, "language-model")
    folder = folder if ":" in folder else f"file://{folder}"
    ranges, files = int(size // TEXT_PER_RANGE + 1), int(size // TEXT_PER_FILE + 1)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes, ends in portions(batches):
            word, count = np.unique(hashes, return_counts=True)
            yield packed_rows(by_part(hash_range(np.append(START, word), ranges), ranges, np.append(START, word), np.append(len(ends), count)))

    def write_words(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        word, count = summed([unpacked(x, 2) for x in rows["data"]])
        rank = np.zeros(len(word), np.uint64)  # from 1; 0 for words that aren't frequent
        most = np.argsort(-count.astype(np.int64), kind="stable")[:FREQUENT]
        rank[most] = np.arange(1, len(most) + 1)
        return pd.DataFrame({"part": [key[0]], "file": [write_table(folder, word, count, rank)], "rows": [len(word)], "total": [int(count[word != START].sum())]})

    schema = "part long, file string, rows long, total long"
    written = texts.mapInArrow(count_words, "part long, data binary").groupBy("part").applyInPandas(write_words, schema).collect()
    words, tokens = in_order(written, ranges, 2), sum(r["total"] for r in written)

    def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes, ends in portions(batches):
            distinct, inverse = np.unique(np.append(hashes, START), return_inverse=True)
            number, count, _ = numbered(words, None, distinct)
            word, start = inverse[:-1], inverse[-1]
            last = preceding(word, ends, start)
            context, word = pair_keys(number, preceding(last, ends, start), last), number[word].astype(np.uint64)
            file, key = triple_keys(context, word, LanguageModel.most(count, last, ends, start), tokens, files)
            _, at, count = np.unique(key, return_index=True, return_counts=True)
            order = np.argsort(context[at])
            at, count = at[order], count[order]
            yield packed_rows(by_part(file[at], files, context[at], word[at], count))

    def write_triples(rows: pd.DataFrame) -> tuple:
        context, word, count = (np.concatenate(x) for x in zip(*(unpacked(x, 3) for x in rows["data"])))
        keys = triple_keys(context, word, np.zeros(1), tokens, files)[1]
        found, at = np.unique(keys, return_index=True)
        count = summed([[keys, count]])[1]
        statistics = sides(context[at], ((context[at] & NUMBER) << NUMBER_BITS) | word[at], count)
        return written_row(3, write_table(folder, found, count, short=True), count), by_part(spread(statistics[0], files), files, *statistics)

    def write_pairs(rows: pd.DataFrame) -> tuple:
        pair, before, *after = summed([unpacked(x, 6) for x in rows["data"]])
        ends = before > 0  # all but the two starts before a text
        statistics = sides(pair[ends] >> NUMBER_BITS, pair[ends] & NUMBER, before[ends])
        ranged = number_range(words, statistics[0].astype(np.int64))
        order = np.argsort(mixed(pair))
        file = write_table(folder, mixed(pair)[order], *(x[order] for x in (before, *after)), short=True)
        return written_row(2, file, before), by_part(ranged, ranges, *statistics)

    def write_followers(rows: pd.DataFrame) -> tuple:
        number, before, *after = summed([unpacked(x, 6) for x in rows["data"]])
        return written_row(1, write_table(folder, number, before, *after), before), iter(())

    counted = texts.mapInArrow(count_triples, "part long, data binary")
    for step in (write_triples, write_pairs, write_followers):
        counted = summed_up(counted, step)
    written = counted.select((-1 - F.col("part")).alias("part"), "length", "file", "rows", "kinds").collect()
    by_length = [[row for row in written if row["length"] == length] for length in (1, 2, 3)]
    kinds = [sum((np.array(row["kinds"]) for row in rows), np.zeros(6)) for rows in by_length]
    discount, pair_kinds = [discounts(x[:4]) for x in kinds], int(kinds[0][5])
    followers, pairs, triples = (in_order(rows, *shape) for rows, shape in zip(by_length, ((ranges, 5), (files, 5, True), (files, 1, True))))
    return LanguageModel(
        folder, words, followers, pairs, triples, tokens, max(0, sum(words.rows) - 1), pair_kinds,
        discount, float((discount[0][1:] * kinds[0][[0, 1, 4]]).sum() / max(1, pair_kinds)),
    )


def with_scores(docs: DataFrame, model: LanguageModel, *, text: str = "text") -> DataFrame:
    """Add ``lm``: tokens, known tokens, base score and score of each text (decimal logarithms).

    The perplexity is ``10 ** (-score / n_tokens)``.  A missing text is empty: its end is its only token.
    """

    @F.arrow_udf("struct<n_tokens: long, n_known: long, base_score: double, score: double>")
    def scores(texts: pa.Array) -> pa.Array:
        found = [model.scores(hashes, ends) for _, hashes, ends in portions(iter([pa.record_batch({"text": texts})]))]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["n_tokens", "n_known", "base_score", "score"])

    return docs.withColumn("lm", scores(column(text)))


def delete_model(model: LanguageModel) -> None:
    """Delete the files that training wrote."""
    store, path = fs.FileSystem.from_uri(model.folder)
    store.delete_dir(path)


def held_out(key: str) -> Column:
    """Whether a document is kept from training: a seventh, by its key's checksum."""
    return F.coalesce(F.crc32(column(key).cast("string")) % 7 == 2, F.lit(False))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on all documents but the held-out ones, and score every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", held_out("doc_id").alias("held_out"))
    model = train(docs.where("NOT held_out"))
    scored = stored(with_scores(docs, model).select("doc_id", "held_out", "lm.n_tokens", "lm.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "lm.base_score", "lm.score"))
    delete_model(model)
    return scored
