"""Phrases of two to four words that belong together, ranked for each language.

A phrase can only be frequent if the phrases within it are. Candidates are therefore
found length by length: tasks send on a run of words only if both shorter runs in it
were frequent, which a bitmap of fixed size tells (it may err towards yes, never towards
no). All candidates then go into double-array tries of bounded size, which are broadcast.
A task moves the states of all text positions along a trie together, one word at a time,
and counts the accepting states; the tasks' counts are added up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treelift.llm.common import bitmap, in_bitmap, saved
from treelift.llm.word_hashes import mix, utf8
from treelift.session import ship_package
from treelift.sources.tables import read_table

LONGEST = 4
LEAST = 30
REPORTED = 2000
# A phrase is dropped if a longer one around it is at least this frequent, in hundredths.
COVERED = 80
# Phrases that one trie holds.
PHRASES = 500_000
# Bytes of text and runs of words that a task looks at together.
SLICE, GATHERED = 1 << 20, 1 << 19
# A counting task reads so many words for each phrase of its trie: what it sends on stays small beside its texts.
WORDS_A_PHRASE = 40

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
STOPS, SPACES = ".,;:!?\n\x0b\x0c\r", " \t"

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BYTE = np.random.default_rng(13).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[list(UPPER.encode())] = _BYTE[list(LOWER.encode())]
_STOP, _GAP = np.zeros(256, bool), np.zeros(256, bool)
_STOP[list(STOPS.encode())] = _GAP[list((STOPS + SPACES).encode())] = True


def language_hashes(languages: pa.Array) -> np.ndarray:
    coded = languages.dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(name.as_py()) for name in coded.dictionary], np.uint64)
    return hashes[np.asarray(coded.indices)] if len(hashes) else np.zeros(0, np.uint64)


def words_of(texts: pa.Array, languages: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words of all texts, which differ by language, and each one's piece of text.

    Comes in slices that end between two pieces, so that long texts need no more memory.
    """
    data, begins = utf8(texts)
    language, low = language_hashes(languages), 0
    while low < len(data):
        high = min(len(data), low + SLICE)
        while high < len(data):
            stops = np.flatnonzero(_STOP[data[low:high]])
            cut = max(low + stops[-1] + 1 if len(stops) else low, begins[np.searchsorted(begins, high, "right") - 1])
            if cut > low:
                high = int(cut)
                break
            high = min(len(data), high + SLICE)
        part = data[low:high]
        gap, piece = _GAP[part], _STOP[part]
        opens = begins[np.searchsorted(begins, low):np.searchsorted(begins, high)] - low
        after = np.concatenate(([True], gap[:-1]))
        after[opens] = piece[opens] = True
        at = np.flatnonzero(~gap & after)
        if len(at):
            sizes = np.diff(np.append(at, len(part)))
            powers = np.ones(int(sizes.max()), np.uint64)
            powers[1:] = _FACTOR
            powers = np.multiply.accumulate(powers)
            place = np.arange(at[0], len(part)) - np.repeat(at, sizes)
            values = np.where(gap[at[0]:], np.uint64(0), _BYTE[part[at[0]:]]) * powers[place]
            text = np.searchsorted(begins, at + low, "right") - 1
            yield mix(np.add.reduceat(values, at - at[0]) + language[text]), np.cumsum(piece)[at]
        low = high


def longer(run: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of a run of words followed by one more word."""
    return mix(run * _FACTOR + word)


def _runs(words: np.ndarray, piece: np.ndarray, size: int) -> list[np.ndarray]:
    """Hashes of the runs of 1, 2 ... ``size`` words that begin at each position, whichever pieces they cross."""
    runs = [words]
    for step in range(1, size):
        runs.append(longer(runs[-1][:-1], words[step:]) if len(words) > step else words[:0])
    return runs


def _extended(size: int, marks: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of ``size`` words whose shorter runs are marked: (run, word, often), the run without its last word."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def counted() -> pa.RecordBatch:
        run, word = (np.concatenate(column) for column in zip(*held))
        _, first, often = np.unique(longer(run, word), return_index=True, return_counts=True)
        held.clear()
        return pa.record_batch([pa.array(run[first].view(np.int64)), pa.array(word[first].view(np.int64)), pa.array(often)], ["run", "word", "often"])

    for batch in batches:
        for words, piece in words_of(batch.column("text"), batch.column("lang")):
            if len(words) < size:
                continue
            run = _runs(words, piece, size - 1)[-1]
            known = in_bitmap(marks.value, run)
            at = np.flatnonzero(known[:-1] & known[1:] & (piece[size - 1:] == piece[:1 - size]))
            held.append((run[at], words[at + size - 1]))
            if sum(len(run) for run, _ in held) > GATHERED:
                yield counted()
    if held:
        yield counted()


class Trie:
    """A double-array trie over phrases, given as rows of word hashes with 0 behind the last word.

    A word is two signs, the digits of its place in the sorted ``alphabet``. The child of
    a state by a sign is at ``base[state] + sign`` if ``check`` there names the state.
    ``first`` holds the states of single words, ``phrase`` each state's row or -1.
    """

    def __init__(self, phrases: np.ndarray):
        self.alphabet = np.unique(phrases[phrases != 0])
        at = np.searchsorted(self.alphabet, phrases)
        signs = np.where((phrases == 0)[:, :, None], 0, np.stack(self.signs(at), axis=2)).reshape(len(phrases), -1)
        width = int(signs.max()) + 1
        # Several times the room that the edges need, so that bases are found by a few random trials.
        size = 64 * width + 6 * len(self.alphabet) + 3 * int((signs[:, 2:] > 0).sum())
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        free, trials = np.arange(size) > 0, np.random.default_rng(len(phrases))
        state = np.zeros(len(phrases), np.int64)
        for step in range(signs.shape[1]):
            rows = np.flatnonzero(signs[:, step])
            edges, edge = np.unique(state[rows] * width + signs[rows, step], return_inverse=True)
            state[rows] = self._placed(edges // width, edges % width, free, size - width, trials)[edge]
            if step == 1:
                self.first = np.zeros(len(self.alphabet), np.int32)
                self.first[at[:, 0]] = state
        self.phrase = np.full(size, -1, np.int32)
        self.phrase[state] = np.arange(len(phrases))

    @staticmethod
    def signs(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return places // 1024 + 1, places % 1024 + 1

    def _placed(self, parents: np.ndarray, codes: np.ndarray, free: np.ndarray, highest: int, trials: np.random.Generator) -> np.ndarray:
        """Give each edge (sorted by parent) a free state of its own; a parent's children share its base."""
        firsts = np.flatnonzero(np.concatenate(([True], parents[1:] != parents[:-1]))) if len(parents) else np.zeros(0, int)
        sizes = np.diff(np.append(firsts, len(parents)))
        states, claims = np.zeros(len(parents), np.int64), np.zeros(len(free), np.int32)
        for group in np.argsort(-sizes, kind="stable")[:int((sizes >= 32).sum())]:  # the largest first, while most is free
            own = slice(firsts[group], firsts[group] + sizes[group])
            fits = []
            while not len(fits):
                bases = trials.integers(1, highest, 64)
                fits = np.flatnonzero(free[bases[:, None] + codes[own]].all(axis=1))
            states[own] = bases[fits[0]] + codes[own]
            free[states[own]] = False
        left = np.flatnonzero((sizes > 1) & (sizes < 32))
        while len(left):  # all others at once; of those that want the same state, one gets it
            starts = np.cumsum(sizes[left]) - sizes[left]
            edge = np.arange(sizes[left].sum()) + np.repeat(firsts[left] - starts, sizes[left])
            group = np.repeat(left, sizes[left])
            wanted = np.repeat(trials.integers(1, highest, len(left)), sizes[left]) + codes[edge]
            claims[wanted] = group
            fits = np.logical_and.reduceat(free[wanted] & (claims[wanted] == group), starts)
            placed = np.repeat(fits, sizes[left])
            states[edge[placed]] = wanted[placed]
            free[wanted[placed]] = False
            left = left[~fits]
        alone = firsts[sizes == 1]
        states[alone] = np.flatnonzero(free)[:len(alone)]
        free[states[alone]] = False
        self.base[parents], self.check[states] = states - codes, parents
        return states

    def count(self, words: np.ndarray, piece: np.ndarray, size: int) -> np.ndarray:
        """How often each state is reached from any of the positions, by runs of 2 to ``size`` words."""
        place = np.searchsorted(self.alphabet, words)
        place[place == len(self.alphabet)] = 0
        known = self.alphabet[place] == words
        state = np.where(known, self.first[place], 0)
        at = np.flatnonzero(state)
        state, reached = state[at], []
        for step in range(1, size):
            inside = np.flatnonzero(at + step < len(words))
            inside = inside[known[at[inside] + step] & (piece[at[inside] + step] == piece[at[inside]])]
            at, state = at[inside], state[inside]
            for digit in range(2):
                child = self.base[state] + self.signs(place[at + step])[digit]
                moves = self.check[child] == state
                at, state = at[moves], child[moves]
            reached.append(state)
        return np.bincount(np.concatenate(reached), minlength=len(self.base))


def _occurrences(trie: Broadcast, numbers: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(len(trie.value.base), np.int64)
    for batch in batches:
        for words, piece in words_of(batch.column("text"), batch.column("lang")):
            total += trie.value.count(words, piece, LONGEST)
    found = np.flatnonzero((total > 0) & (trie.value.phrase >= 0))
    yield pa.record_batch([pa.array(numbers.value[trie.value.phrase[found]]), pa.array(total[found])], ["number", "often"])


def _candidates(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """Every phrase that may occur ``least`` times: number, lang, words and hashes (one per word)."""
    spark = docs.sparkSession

    @F.arrow_udf("long")
    def joined(run: pa.Array, word: pa.Array) -> pa.Array:
        return pa.array(longer(np.asarray(run).view(np.uint64), np.asarray(word).view(np.uint64)).view(np.int64))

    single = words.select("hash", "lang", F.array("word").alias("words"), F.array("hash").alias("hashes"))
    shorter, found = single, None
    for size in range(2, LONGEST + 1):
        marks = bitmap(shorter)
        runs = docs.mapInArrow(lambda batches, size=size, marks=marks: _extended(size, marks, batches), "run long, word long, often long")
        frequent = saved(runs.groupBy("run", "word").agg(F.sum("often").alias("often")).where(F.col("often") >= least).select("run", "word"), "runs")
        last = words.select(F.col("hash").alias("word"), F.col("word").alias("text"))
        shorter = saved(frequent.join(shorter.withColumnRenamed("hash", "run"), "run").join(last, "word").select(
            joined("run", "word").alias("hash"), "lang", F.concat("words", F.array("text")).alias("words"),
            F.concat("hashes", F.array("word")).alias("hashes")), "phrases")
        found = shorter if found is None else found.union(shorter)
    return saved(found.withColumn("number", F.monotonically_increasing_id()), "candidates")


def _counted(docs: DataFrame, candidates: DataFrame, words: int) -> DataFrame:
    """``candidates`` with ``often``, counted exactly in the ``words`` of ``docs`` by one trie for each ``PHRASES`` of them."""
    spark, counts = docs.sparkSession, None
    tries = max(1, math.ceil(candidates.count() / PHRASES))
    for share in range(tries):
        own = candidates.where(F.pmod(F.xxhash64("number"), F.lit(tries)) == share).select(
            "number", *[F.coalesce(F.get("hashes", F.lit(at)), F.lit(0)).alias(f"word{at}") for at in range(LONGEST)]).toArrow()
        if not len(own):
            continue
        phrases = np.stack([np.asarray(own[f"word{at}"]).view(np.uint64) for at in range(LONGEST)], axis=1)
        trie, numbers = spark.sparkContext.broadcast(Trie(phrases)), spark.sparkContext.broadcast(np.asarray(own["number"]))
        tasks = max(spark.sparkContext.defaultParallelism, words // (WORDS_A_PHRASE * len(own)))
        found = docs.coalesce(tasks).mapInArrow(lambda batches, trie=trie, numbers=numbers: _occurrences(trie, numbers, batches), "number long, often long")
        found = saved(found.groupBy("number").agg(F.sum("often").alias("often")), "occurrences")
        counts = found if counts is None else counts.union(found)
    return candidates.join(counts, "number") if counts is not None else candidates.withColumn("often", F.lit(0).cast("long"))


def _phrase(words) -> F.Column:
    return F.concat_ws(" ", words)


def collocations(docs: DataFrame, least: int = LEAST, reported: int = REPORTED) -> DataFrame:
    """Rank the phrases of ``docs`` (text, lang) that occur at least ``least`` times, by language.

    A-Z count as a-z. Words end at spaces and tabs, and no phrase crosses a line end or
    one of ``.,;:!?``. A phrase of ``a`` occurrences, cut in two parts of ``l`` and ``r``,
    scores 2,000,000 * a / (l + r), rounded down, by its worst cut. One that mostly occurs
    within a longer phrase is left out. Returns lang, rank, phrase, a, l, r, n (words of
    the language) and score: the best ``reported`` of each language, ties by frequency
    and then by the phrase's bytes. A null text is empty and a null language ``und``;
    copies count as often as they occur, and other columns play no part. Words and runs
    are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    read = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))

    @F.arrow_udf("long")
    def hashed(word: pa.Array, lang: pa.Array) -> pa.Array:
        found = [words for words, _ in words_of(word, lang)]
        return pa.array((np.concatenate(found) if found else np.zeros(0, np.uint64)).view(np.int64))

    gaps = r"[.,;:!?\x0A-\x0D\x20\x09]+"
    words = saved(read.select("lang", F.explode(F.split(F.translate("text", UPPER, LOWER), gaps)).alias("word")).where("word <> ''")
                  .groupBy("lang", "word").agg(F.count("*").alias("often")), "words")
    totals = words.groupBy("lang").agg(F.sum("often").alias("n"))
    words = saved(words.where(F.col("often") >= least).withColumn("hash", hashed("word", "lang")), "frequent")
    size = totals.agg(F.sum("n")).first()[0] or 0
    phrases = saved(_counted(read, _candidates(read, words, least), size).where(F.col("often") >= least)
                    .select("lang", "words", _phrase("words").alias("phrase"), F.col("often").alias("a")), "counted")

    known = phrases.select("lang", "phrase", F.col("a").alias("often")).union(words.select("lang", "word", "often"))
    size = F.size("words")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _phrase(F.slice("words", F.lit(1), F.col("k"))).alias("first"), _phrase(F.slice("words", F.col("k") + 1, size)).alias("rest"))
    parts = (cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("often").alias("l")), ["lang", "first"])
             .join(known.select("lang", F.col("phrase").alias("rest"), F.col("often").alias("r")), ["lang", "rest"]))
    score = F.expr("cast(2000000 * cast(a as decimal(20, 0)) div (l + r) as long)")
    scored = parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    within = F.expr("flatten(transform(sequence(2, size(words) - 1), held -> transform(sequence(1, size(words) - held + 1), at -> concat_ws(' ', slice(words, at, held)))))")
    around = phrases.where(size > 2).select("lang", F.explode(within).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    covered = F.col("longer").isNotNull() & (F.col("longer").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * COVERED)
    best = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    # Ranked in shares first, so that no task sorts all phrases of a language.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    kept = (scored.join(around, ["lang", "phrase"], "left").where(~covered).withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= reported)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= reported))
    return kept.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language of ``documents``."""
    return collocations(read_table(spark, folder, "documents"))
