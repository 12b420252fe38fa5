"""Language-model scores from a probabilistic suffix tree over words.

A context becomes a state of the tree if it occurs at least LEAST_COUNT times
and its next words are distributed differently from those after the next shorter
context. Next-word distributions are smoothed with that shorter context's. A
text is scored with the longest state that ends at each word.

Contexts have 1, 2, 3, 4, 6, 8, 12, 16, ... words, so that copied texts of any
length take few steps. One that is always followed by the same word needs no
longer ones, as these have the same next word. Strings are counted in Spark
tables until no context is left that longer ones could tell apart. They are
named by 64-bit hashes.

The log probability of a text is a sum of one weight for every string in it, so
scoring joins the strings of the texts to the table of weights. The weights of
the most frequent strings go to every task instead, as does a bit map of limited
size that holds back most strings without a weight; it may let some through but
never stops one that has a weight.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchguard.llm.common import bucket, read_documents, stored

LEAST_COUNT = 4
# Least mean log ratio (nats) between a state's and its parent's distribution.
MIN_DIVERGENCE = 0.01
# Observations that the parent's distribution is worth.
SMOOTHING = 5.0
# Most frequent strings whose weights are sent to every task.
FREQUENT = 1 << 20
MAP_BITS = 28  # at most
BLOCK_BITS = 22  # of a map, filled by one task
SECOND_PLACE = 0x5E3779B1  # odd factor that scatters a key to its second place in a map
# From contexts of this length on, only the runs of words that frequent strings cover are read.
RUNS_FROM = 4
PIECE = 1 << 20  # bytes of text handled at once, unless one text is longer
GROUP_STRINGS = 1 << 20  # strings counted together, about
START, END = np.uint64(1), np.uint64(2)
WHITE_SPACE = b" \t\n\r\x0b\x0c"
# A-Z count as a-z; white space adds nothing to a word.
BYTES = np.array([0 if i in WHITE_SPACE else bytes([i]).lower()[0] + 1 for i in range(256)],
                 np.uint64)


def mixed(codes: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers one to one; 0 stays 0."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    codes = (codes ^ (codes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return codes ^ (codes >> np.uint64(32))


def word_codes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in texts that begin at ``starts``, and each word's place in data."""
    values = BYTES[data]
    begins = values > 0
    after = begins[:-1].copy()
    begins[1:] &= ~after
    inside = starts[starts < len(data)]
    begins[inside] = values[inside] > 0
    places = np.flatnonzero(begins)
    if not len(places):
        return np.empty(0, np.uint64), places
    sizes = np.diff(places, append=len(data))
    offsets = np.arange(places[0], len(data)) - np.repeat(places, sizes)
    factors = mixed(np.arange(1, sizes.max() + 1, dtype=np.uint64)) | np.uint64(1)
    return mixed(np.add.reduceat(values[places[0]:] * factors[offsets], places - places[0])), places


def tokens(column: pa.Array):
    """Yield (first row, codes, places, sizes) for some texts at a time.

    ``codes`` holds each text's start, words and end one after the other,
    ``places`` their places in the text and ``sizes`` their number by text. A
    list column holds codes already.
    """
    if pa.types.is_list(column.type):
        sizes = np.diff(column.offsets.to_numpy())
        codes = column.flatten().to_numpy().view(np.uint64)
        yield 0, codes, np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes), sizes
        return
    column = column.cast(pa.large_string()).fill_null("")
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + PIECE, "right")) - 1)
        starts = bounds[row:stop] - bounds[row]
        words, at = word_codes(data[bounds[row]:bounds[stop]], starts)
        text = np.searchsorted(starts, at, "right") - 1
        sizes = np.bincount(text, minlength=stop - row) + 2
        first = np.cumsum(sizes) - sizes
        codes = np.empty(sizes.sum(), np.uint64)
        codes[first], codes[first + sizes - 1] = START, END
        codes[np.arange(len(words)) + 2 * text + 1] = words
        yield row, codes, np.arange(len(codes)) - np.repeat(first, sizes), sizes
        row = stop


def longer(strings: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The strings that end at each word, one word longer than ``strings``."""
    return np.append(codes[:1], mixed(strings[:-1]) ^ codes[1:])


def marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether a map from ``bit_map`` may hold the keys."""
    def is_set(at):
        return (bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)
                & np.uint8(1)).astype(bool)

    size = len(bits).bit_length() + 2
    found = is_set(keys >> np.uint64(64 - size))
    likely = np.flatnonzero(found)
    scattered = (keys[likely] >> np.uint64(32)) * np.uint64(SECOND_PLACE) & np.uint64(0xFFFFFFFF)
    found[likely] = is_set(scattered >> np.uint64(32 - size))
    return found


def bit_map(keys: DataFrame) -> np.ndarray:
    """Bit map of the leading halves of all keys, with 32 places or more for each while it can.

    Each key marks two places, so that few others pass even when the map is rather
    full. Tasks fill blocks of the map, so that only the map itself is collected.
    """
    size = min(MAP_BITS, max(10, (32 * keys.count()).bit_length()))
    inside = min(size, BLOCK_BITS)

    def pack(batches):
        for batch in batches:
            half = batch.column(0).to_numpy().view(np.uint64) >> np.uint64(32)
            second = half * np.uint64(SECOND_PLACE) & np.uint64(0xFFFFFFFF)
            places = np.sort((np.append(half, second) >> np.uint64(32 - size)).astype(np.uint32))
            blocks, first = np.unique(places >> np.uint32(inside), return_index=True)
            bounds = (4 * np.append(first, len(places))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(blocks.astype(np.int32)), pa.Array.from_buffers(
                pa.binary(), len(blocks), [None, pa.py_buffer(bounds), pa.py_buffer(places)])],
                ["block", "places"])

    def fill(group: pa.Table) -> pa.Table:
        is_set = np.zeros(1 << inside, bool)
        for run in group.column("places"):
            is_set[np.frombuffer(run.as_buffer(), np.uint32) & np.uint32((1 << inside) - 1)] = True
        return pa.table({"block": group.column("block").slice(0, 1),
                         "bits": [np.packbits(is_set, bitorder="little").tobytes()]})

    found = (keys.select("key").mapInArrow(pack, "block int, places binary")
             .groupBy("block").applyInArrow(fill, "block int, bits binary").toArrow())
    bits = np.zeros((1 << (size - inside), 1 << (inside - 3)), np.uint8)
    for block, part in zip(found.column("block").to_pylist(), found.column("bits")):
        bits[block] = np.frombuffer(part.as_buffer(), np.uint8)
    return bits.reshape(-1)


def frequent_ends(codes, places, length: int, bits) -> tuple[np.ndarray, np.ndarray]:
    """The string of ``length`` words that ends at each word, and whether it may be frequent."""
    strings = codes
    for _ in range(length - 1):
        strings = longer(strings, codes)
    return strings, (places >= length - 1) & marked(bits, strings)


def contexts(codes: np.ndarray, places: np.ndarray, sizes: np.ndarray):
    """Yield (length, ends, strings) for contexts of 1, 2, 3, 4, 6, 8, 12, 16, ... words.

    ``ends`` are the positions in ``codes`` where one ends, ``strings`` their
    hashes. From four words on, a hash is made of two of half the length, and
    texts whose size, given for each of their words, is no greater are left out.
    """
    ends = np.arange(len(codes))
    half, last = (1, codes), (2, longer(codes, codes))
    yield 1, ends, codes
    yield 2, ends[places >= 1], last[1][places >= 1]
    length, strings = 3, longer(last[1], codes)
    while True:
        full = places[ends] >= length - 1
        yield length, ends[full], strings[full]
        half, last = last, (length, strings)
        length = 2 * half[0]
        kept = sizes > length
        if not kept.any():
            return
        strings = mixed(np.append(half[1][:half[0]], mixed(half[1][:-half[0]]) + half[1][half[0]:]))
        ends, sizes, strings, last = ends[kept], sizes[kept], strings[kept], (last[0], last[1][kept])


def count_words(texts: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            for _, codes, _, _ in tokens(batch.column(0)):
                keys, n = np.unique(codes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)],
                                                 ["key", "n"])

    return texts.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def longer_strings(column: pa.Array, length: int, bits: np.ndarray):
    """Yield all strings one word longer than ``length`` that may be frequent, and their contexts.

    They come for some texts at a time. ``bits`` maps the frequent strings of ``length`` words.
    """
    for _, codes, places, _ in tokens(column):
        strings, ends = frequent_ends(codes, places, length, bits)
        # Both the string without its last and without its first word must be frequent.
        at = np.flatnonzero(ends[:-1] & ends[1:] & (places[1:] >= length))
        yield mixed(strings[at]) ^ codes[at + 1], strings[at]


def without_surplus(values: np.ndarray) -> np.ndarray:
    """Sorted values with LEAST_COUNT copies of each at most, which show that it is frequent."""
    return values[np.append(np.ones(min(LEAST_COUNT, len(values)), bool),
                            values[LEAST_COUNT:] != values[:-LEAST_COUNT])]


def frequent_map(texts: DataFrame, length: int, shared, n_tokens: int) -> np.ndarray:
    """Bit map of the strings one word longer than ``length`` that may be frequent.

    It counts halves of their hashes: most strings are rare, and halves take little
    room. They are shuffled in sorted runs, one for each group of neighbouring
    halves, as a row for every string would cost far more. ``n_tokens`` sets the
    number of groups, so that each stays small.
    """
    bits = max(0, n_tokens // GROUP_STRINGS).bit_length()

    def pack(batches):
        starts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(32 - bits)
        for batch in batches:
            for keys, _ in longer_strings(batch.column(0), length, shared.value):
                halves = without_surplus(np.sort((keys >> np.uint64(32)).astype(np.uint32)))
                bounds = np.append(np.searchsorted(halves, starts.astype(np.uint32)), len(halves))
                runs = pa.Array.from_buffers(pa.binary(), len(starts), [
                    None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(halves)])
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(starts), dtype=np.int32)), runs],
                                                 ["group", "halves"])

    def count(group: pa.Table) -> pa.Table:
        halves = np.sort(np.concatenate([np.frombuffer(run.as_buffer(), np.uint32)
                                         for run in group.column("halves")]))
        frequent = halves[LEAST_COUNT - 1:][halves[LEAST_COUNT - 1:] == halves[:1 - LEAST_COUNT]]
        keys = np.unique(frequent).astype(np.uint64) << np.uint64(32)
        return pa.table({"key": keys.view(np.int64)})

    return bit_map(stored(texts.mapInArrow(pack, "group int, halves binary")
                          .groupBy("group").applyInArrow(count, "key long"), "halves"))


def count_longer(texts: DataFrame, length: int, shared, wanted) -> DataFrame:
    """Frequent strings one word longer than ``length``: (key, context, n).

    ``shared`` maps the frequent strings of ``length`` words and ``wanted`` the
    longer ones that may be frequent.
    """
    def run(batches):
        for batch in batches:
            for keys, strings in longer_strings(batch.column(0), length, shared.value):
                kept = marked(wanted.value, keys)
                keys, first, n = np.unique(keys[kept], return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(strings[kept][first].view(np.int64)),
                     pa.array(n)], ["key", "context", "n"])

    return (texts.mapInArrow(run, "key long, context long, n long").groupBy("key")
            .agg(F.max("context").alias("context"), F.sum("n").alias("n"))
            .filter(F.col("n") >= LEAST_COUNT))


def runs_of(ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of words covered by strings of ``length`` words that end where ``ends`` is true.

    Returns the positions of their words, each word's place in its run, and the sizes of the runs.
    """
    edges = np.flatnonzero(np.diff(np.concatenate([[0], ends.view(np.int8), [0]])))
    first, stop = edges[::2] - length + 1, edges[1::2]
    sizes = stop - first
    places = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return places + np.repeat(first, sizes), places, sizes


def frequent_runs(texts: DataFrame, length: int, shared) -> DataFrame:
    """The runs of words in which every string of ``length`` words may be frequent."""
    def run(batches):
        for batch in batches:
            for _, codes, places, _ in tokens(batch.column(0)):
                at, _, sizes = runs_of(frequent_ends(codes, places, length, shared.value)[1], length)
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(sizes)), pa.int32()),
                    pa.array(codes[at].view(np.int64)))], ["codes"])

    return texts.mapInArrow(run, "codes array<long>")


def count_after(runs: DataFrame, lengths: list[int], shared) -> DataFrame:
    """Frequent strings of a context and a word: (length, context, key, tail, n, total).

    ``length`` is that of the context, one of the given ones, and ``tail`` the
    word after the next shorter context. ``shared`` maps the contexts just
    shorter than the first length that have several next words.
    """
    def run(batches):
        for batch in batches:
            for _, codes, places, sizes in tokens(batch.column(0)):
                following = np.append(codes[1:], np.uint64(0))
                ended = np.append(places[1:] == 0, True)
                shorter, is_open = np.zeros_like(codes), np.zeros(len(codes), bool)
                for length, ends, strings in contexts(codes, places, np.repeat(sizes + 1, sizes)):
                    if length > lengths[-1]:
                        break
                    if length in lengths:  # where the run ends, a context counts without a next word
                        at, found = ends[is_open[ends]], strings[is_open[ends]]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(at), length, np.int32)),
                             pa.array(found.view(np.int64))]
                            + [pa.array((mixed(x) ^ following[at]).view(np.int64), mask=ended[at])
                               for x in (found, shorter[at])], ["length", "context", "key", "tail"])
                    elif length < lengths[0]:
                        is_open[:] = False
                        is_open[ends] = marked(shared.value, strings)
                    shorter[ends] = strings

    return (runs.mapInArrow(run, "length int, context long, key long, tail long")
            .groupBy("length", "context", "key").agg(F.max("tail").alias("tail"),
                                                     F.count("*").alias("n"))
            .withColumn("total", F.sum("n").over(Window.partitionBy("context")))
            .filter((F.col("n") >= LEAST_COUNT) & F.col("key").isNotNull()))


@F.arrow_udf(T.LongType())
def without_first(key: pa.Array, context: pa.Array, context_tail: pa.Array) -> pa.Array:
    """The string without its first word, from its context's."""
    key, context, context_tail = (x.to_numpy().view(np.uint64) for x in (key, context, context_tail))
    return pa.array((key ^ mixed(context) ^ mixed(context_tail)).view(np.int64))


def grow(strings: DataFrame, below: DataFrame) -> DataFrame:
    """Next-word probabilities of counted strings, and what their contexts add.

    ``strings`` has (key, context, tail, n, total): total counts the context, and
    tail is the same next word after the next shorter context. ``below`` has the
    strings of that context: (key, n, total, log_next), log_next being
    log10 P(last word | the rest). Returns a table like it, with the context, the
    weight that each string adds and ``log_rest``, the weight of the shorter
    context's distribution; both are missing unless the context is a state. A
    context is ``open`` if it has several next words, and ``first`` marks one of
    its rows.
    """
    found = strings.join(below.select(
        F.col("key").alias("tail"), F.col("log_next").alias("shorter"),
        F.col("n").alias("tail_n"), F.col("total").alias("tail_total")), "tail")
    after = Window.partitionBy("context")
    ratio = F.log(F.col("n") / F.col("total") * F.col("tail_total") / F.col("tail_n"))
    found = found.select(
        "*", F.sum(F.col("n") * ratio).over(after).alias("gain"),
        (F.col("total") - F.sum("n").over(after)).alias("rest"),
        (F.col("tail_total") - F.sum("tail_n").over(after)).alias("tail_rest"),
        (F.max("n").over(after) < F.col("total")).alias("open"),
        (F.row_number().over(after.orderBy("key")) == 1).alias("first"))
    # Rare next words count as one.
    gain = F.col("gain") + F.when((F.col("rest") > 0) & (F.col("tail_rest") > 0), F.col("rest") * F.log(
        F.col("rest") / F.col("total") * F.col("tail_total") / F.col("tail_rest"))).otherwise(0)
    log_rest = F.log10((F.greatest("rest", F.lit(0)) + SMOOTHING) / (F.col("total") + SMOOTHING))
    log_next = F.log10(F.col("n") / (F.col("total") + SMOOTHING)
                       + F.pow(F.lit(10.0), F.col("log_rest") + F.col("shorter")))
    return stored(
        found.withColumn("log_rest", F.when(gain / F.col("total") >= MIN_DIVERGENCE, log_rest))
        .select("key", "context", "tail", "n", "total", "log_rest", "open", "first",
                F.coalesce(log_next, "shorter").alias("log_next"),
                (log_next - F.col("shorter") - F.col("log_rest")).alias("weight")), "level")


def weights_of(level: DataFrame) -> DataFrame:
    """The weights of a level's states: (key, n, base, weight, rest)."""
    none = F.lit(None).cast("double")

    def entry(key, n, weight, rest):
        return F.struct(F.col(key).alias("key"), F.col(n).alias("n"), none.alias("base"),
                        weight.alias("weight"), rest.alias("rest"))

    pair = F.array(entry("key", "n", F.col("weight"), none),
                   F.when(F.col("first"), entry("context", "total", none, F.col("log_rest"))))
    return level.filter("log_rest IS NOT NULL").select(F.inline(pair)).filter("key IS NOT NULL")


class Totals(NamedTuple):
    tokens: int
    distinct: int
    longest: int = 0  # words in the longest context
    repeated: np.ndarray | None = None  # bit map of the frequent strings of RUNS_FROM words

    @property
    def log_unseen(self) -> float:
        return float(np.log10(0.5 / (self.tokens + 0.5 * (self.distinct + 1))))


def train(docs: DataFrame, text_col: str = "text") -> tuple[Totals, DataFrame]:
    """Learn a tree from all texts.

    Returns its totals and the weights of all
    strings: (key, n, base, weight, rest). A word's base is its log probability
    by frequency alone, above that of an unseen word; longer strings have none.
    A text gets the weight of a string for its last word and the rest for the
    word that follows it.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    words = stored(count_words(texts), "word-counts")
    seen = words.filter(F.col("key") != int(START))
    totals = Totals(*seen.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first())
    base = F.log10((F.col("n") + 0.5) / 0.5)
    none = F.lit(None).cast("double")
    listed = seen.select("key", "n", base.alias("base"), base.alias("weight"), none.alias("rest"))
    weights = listed.filter(F.col("n") >= LEAST_COUNT)
    level = words.filter(F.col("n") >= LEAST_COUNT).select(
        "key", F.lit(0).cast("long").alias("tail"), "n", F.lit(totals.tokens).alias("total"),
        (base + totals.log_unseen).alias("log_next"))
    context = docs.sparkSession.sparkContext

    for length in range(1, RUNS_FROM):
        shared = context.broadcast(bit_map(level))
        below = level.select(F.col("key").alias("context"), F.col("tail").alias("context_tail"),
                             F.col("n").alias("total"))
        wanted = context.broadcast(frequent_map(texts, length, shared, totals.tokens))
        level = grow(count_longer(texts, length, shared, wanted).join(below, "context").withColumn(
            "tail", without_first("key", "context", "context_tail")), level)
        weights = weights.union(weights_of(level))
        shared.destroy()
        wanted.destroy()
    repeated = bit_map(level)
    shared = context.broadcast(repeated)
    runs = stored(frequent_runs(texts, RUNS_FROM, shared), "runs")
    shared.destroy()
    lengths, longest = [4, 6, 8, 12], RUNS_FROM - 1 if totals.tokens else 0
    while not (is_open := level.filter("open AND first").select(F.col("context").alias("key"))).isEmpty():
        shared = context.broadcast(bit_map(is_open))
        counted = stored(count_after(runs, lengths, shared), "next-words")
        shared.destroy()
        for length in lengths:
            level = grow(counted.filter(F.col("length") == length), level)
            weights, longest = weights.union(weights_of(level)), length
        lengths = [4 * length for length in lengths]
    weights = weights.groupBy("key").agg(
        F.max("n").alias("n"), F.max("base").alias("base"),
        *[F.coalesce(F.sum(x), F.lit(0.0)).alias(x) for x in ("weight", "rest")])
    rare = listed.filter(F.col("n") < LEAST_COUNT).fillna(0.0, "rest")  # no contexts
    return totals._replace(longest=longest, repeated=repeated), stored(weights.union(rare), "weights")


def weighted_strings(codes, places, longest: int, repeated):
    """Yield (length, ends, strings) for all strings of the texts that may have a weight.

    Beyond RUNS_FROM words these lie in runs of words that ``repeated``, the map
    of the frequent strings of that length, covers.
    """
    if not longest:
        return
    strings = codes
    for length in range(1, RUNS_FROM + 1):
        ends = np.flatnonzero(places >= length - 1)
        yield length, ends, strings[ends]
        if length < RUNS_FROM:
            strings = longer(strings, codes)
    at, places, sizes = runs_of((places >= RUNS_FROM - 1) & marked(repeated, strings), RUNS_FROM)
    codes = codes[at]
    # What follows a run counts for its last context.
    for length, ends, strings in contexts(codes, places, np.repeat(sizes + 1, sizes)):
        if length > longest:
            return
        if length >= RUNS_FROM:
            yield length, at[ends], strings
            inside = ends + 1 < len(codes)
            ends, strings = ends[inside] + 1, strings[inside]
            inside = places[ends] > 0
            yield length + 1, at[ends[inside]], mixed(strings[inside]) ^ codes[ends[inside]]


def key_groups(keys: np.ndarray) -> np.ndarray:
    """Where the keys of each combination of leading bits start in sorted ``keys``."""
    return np.searchsorted(keys, np.arange(-1 << 20, 1 << 20) << 43).astype(np.int32)


def look_up(keys: np.ndarray, groups: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of the first keys that are not below the wanted ones; the last key is the greatest long.

    Keys are hashes, so that each group holds few.
    """
    at = groups[(wanted >> 43) + (1 << 20)]
    below = np.flatnonzero(keys[at] < wanted)
    while len(below):
        at[below] += 1
        below = below[keys[at[below]] < wanted[below]]
    return at


def among_most_frequent(weights: DataFrame, most: int) -> Column:
    """Condition for about ``most`` of the most frequent strings, or all if there are fewer.

    Counts decide, and the hash among strings with the last count that has room, so
    that no task has to sort or hold the strings.
    """
    counts = weights.groupBy("n").agg(F.count("*").alias("strings"))
    reached = F.sum("strings").over(Window.orderBy(F.desc("n")))
    last = counts.withColumn("reached", reached).filter(F.col("reached") > most).orderBy(F.desc("n")).first()
    if last is None:
        return F.lit(True)
    room = most - (last["reached"] - last["strings"])
    return (F.col("n") > last["n"]) | (
        (F.col("n") == last["n"]) & (F.col("key") < (room << 64) // last["strings"] - (1 << 63)))


def score_texts(docs: DataFrame, model: tuple[Totals, DataFrame], id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Score every text with a trained tree.

    Returns one row per input row: the id, n_tokens (words and one end),
    n_known (tokens seen in training), train_tokens, base_score (log10
    probability by word frequency alone) and score (by the tree). A missing
    text counts as empty and has only its end. Repeated rows are scored each;
    other columns are ignored. A model trained on nothing knows no token. Store
    ``docs`` first if shuffles made them: a task that is run again must see the
    same rows in the same order.
    """
    totals, weights = model
    longest = totals.longest
    weights = weights.select("key", "n", "base", (F.col("weight") + F.col("rest")).alias("weight"))
    bits = bit_map(weights)
    is_sent = among_most_frequent(weights, FREQUENT)
    top = weights.filter(is_sent).drop("n").orderBy("key").toArrow()
    keys = np.append(top.column("key").to_numpy(), np.iinfo(np.int64).max)
    shared = docs.sparkSession.sparkContext.broadcast((
        bits, totals.repeated, keys, key_groups(keys),
        np.append(top.column("base").to_numpy(), np.nan),
        np.append(top.column("weight").to_numpy(), 0)))
    del bits, top

    def run(batches):
        bits, repeated, keys, groups, bases, listed = shared.value
        for batch in batches:
            for row, codes, places, sizes in tokens(batch.column(1)):
                text = np.repeat(np.arange(len(sizes)), sizes)
                known, base, score = np.zeros((3, len(sizes)))
                rare = []
                for length, ends, strings in weighted_strings(codes, places, longest, repeated):
                    at = marked(bits, strings)
                    wanted, owner = strings[at].view(np.int64), text[ends[at]]
                    found = look_up(keys, groups, wanted)
                    hit = keys[found] == wanted
                    rare.append((owner[~hit], wanted[~hit]))
                    found, owner = found[hit], owner[hit]
                    score += np.bincount(owner, listed[found], len(sizes))
                    if length == 1:
                        is_word = ~np.isnan(bases[found])
                        known += np.bincount(owner, is_word, len(sizes))
                        base += np.bincount(owner, np.where(is_word, bases[found], 0), len(sizes))
                owner, left = (np.concatenate(x) for x in zip(*rare)) if rare else (
                    np.empty(0, np.int64), np.empty(0, np.int64))
                rows = batch.column(2).slice(row, len(sizes))
                own = pa.StructArray.from_arrays([
                    batch.column(0).slice(row, len(sizes)), pa.array(sizes - 1),
                    pa.array(known.astype(np.int64)), pa.array(base), pa.array(score)],
                    schema["own"].dataType.names)
                # Texts spread over all tasks of the join by a scattered row number.
                yield pa.RecordBatch.from_arrays([rows, pa.array(mixed(
                    rows.to_numpy().view(np.uint64)).view(np.int64)), own], schema.names)
                yield pa.RecordBatch.from_arrays([rows.take(pa.array(owner)), pa.array(left), pa.nulls(
                    len(left), own.type)], schema.names)

    own = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("n_tokens", T.LongType()),
        T.StructField("n_known", T.LongType()), T.StructField("base_score", T.DoubleType()),
        T.StructField("score", T.DoubleType())])
    schema = T.StructType([T.StructField("row", T.LongType()), T.StructField("key", T.LongType()),
                           T.StructField("own", own)])
    scored = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                         F.monotonically_increasing_id().alias("row")).mapInArrow(run, schema)
    unsent = weights.filter(~is_sent)
    is_string = F.col("own").isNull()

    def total(own: str, rare: Column) -> Column:
        return F.sum(F.when(is_string, F.coalesce(rare, F.lit(0))).otherwise(F.col(f"own.{own}")))

    unseen = F.col("n_tokens") * totals.log_unseen
    return (scored.join(unsent.drop("n"), "key", "left").groupBy("row").agg(
        F.first("own.id", ignorenulls=True).alias("id"), F.sum("own.n_tokens").alias("n_tokens"),
        total("n_known", F.col("base").isNotNull().cast("long")).alias("n_known"),
        total("base_score", F.col("base")).alias("base_score"),
        total("score", F.col("weight")).alias("score"))
        .select(F.col("id").alias(id_col), "n_tokens", "n_known",
                F.lit(totals.tokens).cast("long").alias("train_tokens"),
                (unseen + F.col("base_score")).alias("base_score"),
                (unseen + F.col("score")).alias("score")))


HELD_OUT_OF = 5


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a fifth of them is held out from training."""
    docs, held_out = read_documents(spark, data_dir), bucket(F.col("doc_id"), HELD_OUT_OF) == 1
    scored = score_texts(docs, train(docs.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
