"""Cut documents into token pieces and pack the pieces into as few fixed-length sequences as possible.

Only lengths matter to the packing, and there are at most ``capacity`` of them. Spark counts the pieces of each
length; the driver solves the packing on those counts, whatever the number of documents; and Spark then gives
every piece its place. The solver is bin completion: around the largest piece left it tries the undominated
fillings of the sequence, least waste first, and prunes a branch whose waste rules out a better solution than
the best one known, which starts as best-fit decreasing.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskroll.llm.storage import releasing, stored

CAPACITY = 4096
END_OF_TEXT = 1
SEARCH_STEPS = 5_000
OPEN_NODES = 32  # points of the search that keep their list of fillings in memory
CACHED_PARTS = 200_000

# How the tokenizer splits text in lower case, for ASCII and the letters of Western European languages.
_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")
_OTHER = re.compile(r"[^\x00-\x7fÀ-ÖØ-öø-ÿ]")
# Characters at which str.split() splits although the tokenizer does not take them for white space.
_NOT_BLANK = "\x1c\x1d\x1e\x1f"
# The model spells bytes as characters: printable ones as themselves, the others from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {b: b for b in _PRINTABLE} | {b: 256 + i for i, b in enumerate(sorted({*range(256)} - {*_PRINTABLE}))}
Filling = tuple[tuple[int, int], ...]  # (length, how many of it in one sequence)


class _Ids(dict):
    """Ids of the keys looked up so far, worked out at the first look."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, key: str) -> bytes:
        ids = self[key] = self.encode(key)
        return ids


class TextEncoder:
    """Token ids of whole texts, as little-endian bytes, with the ids of each distinct word computed once.

    The tokenizer never merges across white space or from letters to other characters, so a text's ids are
    those of its parts in turn: first the parts between white space, then the words in each of them.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [*_NOT_BLANK, *(token.content for token in added)]
        self.merge = self.tokenizer.model.tokenize
        self.words = _Ids(self._word)
        self.parts = _Ids(self._part)

    def _ids(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes:
        plain = word.isascii() and word.isprintable()
        spelled = word if plain else word.encode().decode("latin-1").translate(_BYTES)
        ids = [token.id for token in self.merge(spelled)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _part(self, part: str) -> bytes:
        if _OTHER.search(part):
            return self._ids(part)
        return b"".join([self.words[w] for w in _WORDS.findall(part.lower())])

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            return self._ids(text)
        if len(self.parts) > CACHED_PARTS:
            self.parts.clear()
            self.words.clear()
        return b"".join(map(self.parts.__getitem__, text.split()))


def token_pieces(documents: DataFrame, tokenizer_json: str, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every piece of every row's text.

    A text's tokens and an end-of-text id are cut after every ``capacity`` ids. Null and empty texts consist of
    the end-of-text id alone. Null ids and repeated rows are kept; other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks already use all cores
        encoder = TextEncoder(tokenizer_json)  # ends with its task: workers live on, and other jobs need their memory
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in releasing(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encoder.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    types = [pa.string() if id_type == "string" else pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def _doublings(n: int) -> Iterator[int]:
    """Parts of ``n`` from which every number up to ``n`` can be added up."""
    part = 1
    while n:
        yield min(part, n)
        n -= min(part, n)
        part *= 2


def fillings(counts: np.ndarray, room: int) -> Iterator[tuple[Filling, int]]:
    """All fillings of ``room`` with the lengths at hand and the waste of each, least waste first.

    The sums that the shortest lengths can reach are kept as bits of one number for each length, so that no
    combination is begun that misses the wanted sum. Of equal waste, those with the largest lengths come first.
    """
    lengths = np.flatnonzero(counts[: room + 1]).tolist()
    stock = [min(int(counts[x]), room // x) for x in lengths]
    reach, within = [1], (1 << room + 1) - 1
    for length, n in zip(lengths, stock, strict=True):
        sums = reach[-1]
        for part in _doublings(n):
            sums |= sums << part * length & within
        reach.append(sums)

    def adding_up(total: int, first: int) -> Iterator[Filling]:
        if not total:
            yield ()
        for i in range(min(first, bisect_right(lengths, total)) - 1, -1, -1):
            if not reach[i + 1] >> total & 1:
                return
            for n in range(min(stock[i], total // lengths[i]), 0, -1):
                rest = total - n * lengths[i]
                if reach[i] >> rest & 1:
                    for more in adding_up(rest, i):
                        yield ((lengths[i], n), *more)

    for total in range(room, -1, -1):
        if reach[-1] >> total & 1:
            for filling in adding_up(total, len(lengths)):
                yield filling, room - total


def is_dominated(filling: Filling, waste: int, counts: np.ndarray) -> bool:
    """Whether a length left out could take the place of some that are in, these fitting where it would have gone.

    Such a filling is no better than the exchanged one, as is one that leaves room for a further length.
    """
    sums, several = 1, 0  # as bits: the sums of any lengths in the filling, and those of two or more
    spare = counts > 0
    for length, n in filling:
        spare[length] = counts[length] > n
        for part in _doublings(n):
            several |= (several | (sums if part > 1 else sums - 1)) << part * length
            sums |= sums << part * length
    larger, width = sums << 1, 1
    while width < waste:
        step = min(width, waste - width)
        larger |= larger << step
        width += step
    free = int.from_bytes(np.packbits(spare, bitorder="little").tobytes(), "little")
    return bool(free & (several | larger if waste else several))


def fewest_possible(counts: np.ndarray, capacity: int) -> int:
    """A lower bound: pieces over half the capacity stay apart, and medium ones must fit beside them or elsewhere."""
    sizes = np.arange(capacity + 1)
    number, total = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(counts * sizes))
    half = capacity // 2
    least = np.arange(half + 1)  # shorter pieces are left out of account
    apart = number[-1] - number[half + 1]
    beside = capacity * (number[capacity - least + 1] - number[half + 1]) - (total[capacity - least + 1] - total[half + 1])
    medium = total[half + 1] - total[least]
    return int(apart + max(0, (-(-(medium - beside) // capacity)).max()))


def best_fit_decreasing(counts: np.ndarray, capacity: int) -> list[tuple[Filling, int]]:
    """Sequences filled greedily with the largest length that still fits, alike ones grouped."""
    counts, plan = counts.copy(), []
    while counts.any():
        room, filling = capacity, Counter()
        while len(at_hand := np.flatnonzero(counts[: room + 1])):
            length = int(at_hand[-1])
            n = min(int(counts[length]), room // length)
            filling[length] += n
            counts[length] -= n
            room -= n * length
        times = 1 + min(int(counts[x]) // n for x, n in filling.items())
        for x, n in filling.items():
            counts[x] -= n * (times - 1)
        plan.append((tuple(filling.items()), times))
    return plan


def pack_lengths(counts: np.ndarray, capacity: int = CAPACITY, steps: int = SEARCH_STEPS) -> list[tuple[Filling, int]]:
    """Fillings and how often each is used, so that ``counts[x]`` pieces of length x are all placed.

    The search ends when a solution meets the lower bound, when no better one is possible, or ``steps`` fillings
    after it first had to turn back. In each case the best solution found places every piece.
    """
    size = lambda plan: sum(times for _, times in plan)
    counts = counts.copy()
    total = int((counts * np.arange(len(counts))).sum())
    bound = fewest_possible(counts, capacity)
    best = best_fit_decreasing(counts, capacity)
    plan: list[tuple[Filling, int]] = []
    lost = [0]
    nodes = [_Node()]
    turned = False
    while size(best) > bound and nodes and steps > 0:
        steps -= turned
        allowed = (size(best) - 1) * capacity - total
        choice = nodes[-1].next(counts, capacity, allowed - lost[-1]) if counts.any() else None
        if choice:
            filling, times, waste = choice
            for x, n in filling:
                counts[x] -= n * times
            plan.append((filling, times))
            lost.append(lost[-1] + waste * times)
            nodes.append(_Node())
            if len(nodes) > OPEN_NODES:
                nodes[-OPEN_NODES].close()
            continue
        if not counts.any() and size(plan) < size(best):
            best = list(plan)
        turned = True
        nodes.pop()
        if plan:
            filling, times = plan.pop()
            lost.pop()
            for x, n in filling:
                counts[x] += n * times
    return best


class _Node:
    """The fillings around the largest piece left that are still to be tried at one point of the search."""

    def __init__(self) -> None:
        self.listed, self.seen, self.once = None, 0, None

    def close(self) -> None:
        """Free the memory of the list; it is made again up to the same place if the search comes back."""
        self.listed = None

    def next(self, counts: np.ndarray, capacity: int, allowed: int) -> tuple[Filling, int, int] | None:
        """The next undominated filling, how often to use it, and its waste; None if the rest waste too much.

        A filling is first used as often as the pieces allow, and then once, to be followed by others.
        """
        if self.once:
            choice, self.once = self.once, None
            return choice if choice[2] <= allowed else None
        largest = int(np.flatnonzero(counts)[-1])
        others = counts.copy()
        others[largest] -= 1
        if self.listed is None:
            self.listed = islice(fillings(others, capacity - largest), self.seen, None)
        for filling, waste in self.listed:
            self.seen += 1
            if waste > allowed:
                return None
            if not is_dominated(filling, waste, others):
                around = tuple((Counter(dict(filling)) + Counter([largest])).items())
                times = min(int(counts[x]) // n for x, n in around)
                if times > 1:
                    self.once = around, 1, waste
                    times = min(times, allowed // waste) if waste else times
                return around, times, waste
        return None


def _slots(plan: list[tuple[Filling, int]]) -> pd.DataFrame:
    """Where the pieces of each length go: from rank ``rank`` on, ``per`` to a sequence, starting at ``offset``."""
    rows, next_rank, sequence = [], Counter(), 0
    for filling, times in plan:
        offset = 0
        for length, n in filling:
            rows.append((length, next_rank[length], sequence, n, offset))
            next_rank[length] += n * times
            offset += length * n
        sequence += times
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "per", "offset"]).sort_values(["length", "rank"])


def _ranked(pieces: DataFrame, sizes: list) -> DataFrame:
    """``pieces`` with ``rank``: 0, 1, ... within each length.

    A common length is dealt out over several groups, so that no group holds more than a small share of all
    pieces. There are at most as many groups as lengths plus four per shuffle partition.
    """
    spark = pieces.sparkSession
    share = max(1, sum(r["n"] for r in sizes) // (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))))
    groups = spark.createDataFrame([(r["length"], -(-r["n"] // share)) for r in sizes], "length long, groups long")
    dealt = pieces.join(F.broadcast(groups), "length").withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), "groups")
    )
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = dealt.groupBy("length", "group").agg(F.count("*").alias("n")).select(
        "length", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")
    )
    within = Window.partitionBy("length", "group").orderBy("doc_id", "piece", "ids_crc32")
    return (
        dealt.withColumn("place", F.row_number().over(within) - 1)
        .join(F.broadcast(firsts), ["length", "group"])
        .withColumn("rank", F.col("first") + F.col("place"))
        .drop("groups", "group", "place", "first")
    )


def pack_documents(documents: DataFrame, tokenizer_json: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of all texts with ``sequence_id`` and ``offset``, their place in the packed sequences.

    Pieces in a sequence follow each other without gaps from offset 0 on. See ``token_pieces`` for nulls, empty
    texts and repeated rows. An empty table gives an empty result.
    """
    pieces = stored(token_pieces(documents, tokenizer_json, capacity), "token-pieces")
    sizes = pieces.groupBy("length").agg(F.count("*").alias("n")).collect()  # at most ``capacity`` rows
    counts = np.zeros(capacity + 1, np.int64)
    for row in sizes:
        counts[row["length"]] = row["n"]
    slots = _slots(pack_lengths(counts, capacity))
    span = max(1, int(counts.max()) + 1)
    keys = (slots["length"] * span + slots["rank"]).to_numpy()
    columns = {c: slots[c].to_numpy() for c in ("rank", "sequence", "per", "offset")}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            at = np.searchsorted(keys, rows["length"] * span + rows["rank"], side="right") - 1
            slot = {c: v[at] for c, v in columns.items()}
            nth = rows["rank"] - slot["rank"]
            rows["sequence_id"] = slot["sequence"] + nth // slot["per"]
            rows["offset"] = slot["offset"] + nth % slot["per"] * rows["length"]
            yield rows.drop(columns="rank")

    ranked = _ranked(pieces, sizes).select(*pieces.columns, F.col("rank").cast("long").alias("rank"))
    schema = f"{', '.join(f'{c} {t}' for c, t in pieces.dtypes)}, sequence_id long, offset long"
    return ranked.mapInPandas(place, schema)
