"""Find benchmark passages in training documents by winnowed word fingerprints.

Every window of ten consecutive words is represented by the smallest hash among its 5-grams, the last one on
ties. Neighbouring windows mostly share that 5-gram, so only the first window of each run is kept as a
fingerprint. Two texts that share ten consecutive words therefore always share a fingerprint. Fingerprints of documents meet those of
the benchmark in a join, and each match is extended over the windows that the fingerprint stands for, which
are then compared in full.

All of it is DataFrame functions. Word hashes lie in one array per document; the windows are read from it by
position, inside generated code, so a document is never spread over a shuffle before a fingerprint matches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskroll.llm.storage import small_side, stored

WINDOW = 10
GRAM = 5
GRAMS_PER_WINDOW = WINDOW - GRAM + 1

# ASCII characters other than digits and letters separate words; every other character belongs to a word.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_hashes(text: Column) -> Column:
    """Hashes of the words of ``text``, with A-Z in lower case; null and wordless texts give an empty array."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    folded = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
    words = F.array_remove(F.split(folded, SEPARATORS), "")
    return F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<bigint>"))


def _fingerprints(hashed: DataFrame) -> DataFrame:
    """The first window of every run that shares one smallest 5-gram, and a row with start -1 for the text itself.

    Where words repeat, equal minima at different places begin new runs, so a run is never longer than the windows
    around one 5-gram. ``words`` holds the words of all windows that may share the fingerprint. The steps are separate columns, and
    the choice of rows is an ``explode``, to keep the optimizer from merging them: the merged expression would
    be too long for the JVM to compile.
    """
    start = F.col("start")
    own = ["doc_id", "text_hash", "n_words", "start", "words"]
    grams = [f"g{i}" for i in range(GRAMS_PER_WINDOW + 1)]
    near = [f"w{i}" for i in range(WINDOW + 1)]  # the word before the window, and the window
    chosen = F.when(start < 0, F.array(F.lit(None).cast("bigint"))).when(
        (start == 0) | (F.col("before") != F.col("minimum")) | (F.col("last") == F.col("minimum")), F.array("minimum")
    )
    return (
        hashed.select("*", F.explode(_starts(F.col("n_words"), WINDOW)).alias("start"))
        .select(*own, *[F.get("words", start + (i - 1)).alias(w) for i, w in enumerate(near)])
        .select(*own, *[_mixed(near[i : i + GRAM]).alias(g) for i, g in enumerate(grams)])
        .select(*own, F.least(*grams[:-1]).alias("before"), F.least(*grams[1:]).alias("minimum"), F.col(grams[-1]).alias("last"))
        .select(*own, F.explode(chosen).alias("fingerprint"))
        .withColumn("words", F.slice("words", F.greatest(start, F.lit(0)) + 1, WINDOW + GRAMS_PER_WINDOW - 1))
    )


def _gram(words: str, start: Column, length: int) -> Column:
    return F.xxhash64(*[F.get(F.col(words), start + i) for i in range(length)])


def _mixed(words: list) -> Column:
    """A cheap hash of a few neighbouring word hashes that depends on their order."""
    return reduce(lambda a, b: a.bitwiseXOR(b), [F.shiftleft(w, i) for i, w in enumerate(words)])


def _window_minimum(words: str, start: Column) -> Column:
    at = [F.get(F.col(words), start + i) for i in range(WINDOW)]
    return F.least(*[_mixed(at[i : i + GRAM]) for i in range(GRAMS_PER_WINDOW)])


def _starts(n_words: Column, length: int) -> Column:
    """Start positions of all windows of ``length`` words, preceded by -1, which stands for the text itself."""
    return F.sequence(F.lit(-1), F.greatest(n_words - length, F.lit(-1)))


def benchmark_windows(benchmark: DataFrame, item_id: str, text: str) -> DataFrame:
    """(length, window, fingerprint, item) of every window; an item of fewer than ten words is one window.

    Items without an id or without words have no windows.
    """
    items = benchmark.select(
        F.col(item_id).cast("string").alias("item"), word_hashes(F.col(text)).alias("words")
    ).where(F.col("item").isNotNull() & (F.size("words") > 0))
    long = (
        items.where(F.size("words") >= WINDOW)
        .select("item", "words", F.explode(_starts(F.size("words"), WINDOW)).alias("start"))
        .where(F.col("start") >= 0)
        .select(
            F.lit(WINDOW).alias("length"),
            _gram("words", F.col("start"), WINDOW).alias("window"),
            _window_minimum("words", F.col("start")).alias("fingerprint"),
            "item",
        )
    )
    short = items.where(F.size("words") < WINDOW).select(
        F.size("words").alias("length"),
        F.xxhash64(F.array_join(F.col("words").cast("array<string>"), " ")).alias("window"),
        F.lit(None).cast("bigint").alias("fingerprint"),
        "item",
    )
    return long.unionByName(short).distinct()


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    benchmark_text: str = "text",
) -> DataFrame:
    """For every row of ``documents``: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts the words inside any occurrence of a benchmark window, and ``items`` lists the benchmark
    items, as sorted strings, with at least one such window. Null and empty texts have no words and no hits.
    Repeated rows come back as often as they came in, and null ids are kept. Other columns are ignored.
    """
    windows = stored(benchmark_windows(benchmark, item_id, benchmark_text), "benchmark-windows")
    fingerprints = small_side(windows.select("fingerprint").where("fingerprint is not null").distinct())
    long_windows = small_side(windows.where(F.col("length") == WINDOW).select("window", "item"))
    short_lengths = [r.length for r in windows.where(F.col("length") < WINDOW).select("length").distinct().collect()]

    hashed = documents.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), word_hashes(F.col(text)).alias("words")
    ).withColumn("n_words", F.size("words"))
    start = F.col("start")
    prints = _fingerprints(hashed)
    keys = ["doc_id", "text_hash"]
    matched = prints.join(fingerprints.withColumn("known", F.lit(True)), "fingerprint", "left").where(
        (start < 0) | F.col("known")
    )
    extended = (
        matched.select(
            *keys, "n_words", "start", "words",
            F.explode(F.when(start < 0, F.array(F.lit(0))).otherwise(_starts(F.size("words"), WINDOW))).alias("shift"),
        )
        .where(F.col("shift") >= 0)
        .select(
            *keys, "n_words", F.when(start >= 0, start + F.col("shift")).alias("start"), F.lit(WINDOW).alias("length"),
            F.when(start >= 0, _gram("words", F.col("shift"), WINDOW)).alias("window"),
        )
    )
    hits = extended.join(long_windows, "window", "left").where(start.isNull() | F.col("item").isNotNull())
    if short_lengths:
        hits = hits.unionByName(_short_hits(hashed, windows, short_lengths))

    span = F.when(start.isNotNull(), F.struct(start.alias("from"), (start + F.col("length")).alias("to")))
    return (
        hits.groupBy(*keys)
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.array_sort(F.collect_set(span)).alias("spans"),
            F.array_sort(F.collect_set("item")).alias("items"),
            F.count(F.when(start.isNull(), 1)).cast("int").alias("copies"),
        )
        .select(*keys, "n_words", _covered("spans").alias("n_hit"), "items", F.explode(F.sequence(F.lit(1), "copies")))
        .drop("col")
    )


def _short_hits(hashed: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """Occurrences of benchmark items of fewer than ten words, each compared as one whole window."""
    start, length = F.col("start"), F.col("length")
    spots = (
        hashed.select("*", F.explode(F.array(*map(F.lit, sorted(lengths)))).alias("length"))
        .where(F.col("n_words") >= length)
        .select("*", F.explode(F.sequence(F.lit(0), F.col("n_words") - length)).alias("start"))
        .withColumn("window", F.xxhash64(F.array_join(F.slice("words", start + 1, length).cast("array<string>"), " ")))
        .drop("words")
    )
    return spots.join(small_side(windows.select("length", "window", "item")), ["length", "window"])


def _covered(spans: str) -> Column:
    """Number of positions in the union of sorted (from, to) spans."""
    step = lambda done, s: F.struct(
        (done["n"] + F.greatest(s["to"] - F.greatest(s["from"], done["reach"]), F.lit(0))).alias("n"),
        F.greatest(done["reach"], s["to"]).alias("reach"),
    )
    begin = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))
    return F.aggregate(spans, begin, step, lambda done: done["n"].cast("long"))


def without_benchmark_text(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that share no window with any benchmark item, with their own columns."""
    leaked = (
        benchmark_overlap(documents, benchmark)
        .where("n_hit > 0")
        .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
        .distinct()
    )
    leaked = stored(leaked, "benchmark-documents")  # mostly few, so that whole texts need no shuffle
    # Columns are named through their tables, as documents may have columns of any name.
    same = leaked["_id"].eqNullSafe(documents["doc_id"]) & (leaked["_hash"] == F.xxhash64(documents["text"]))
    return documents.join(small_side(leaked), same, "left_anti")
