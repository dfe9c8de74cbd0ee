"""Stupid-backoff scores of texts under an n-gram model of the whole corpus.

The model has words and word pairs.  A pair that other texts hold scores its
count there over that of its first word; any other falls back to ``backoff``
times the share of its second word.  The pairs of all documents are partitioned
by hash, counted there, given their counts and summed per document.
Pairs of the ``TOP_WORDS`` most frequent words, at most the square of that
number, are counted ahead and scored where the texts are read.  Any other pair
has a word outside them, so none is more than one in ``TOP_WORDS`` of all.

Every word has its own count.  Those with a share of the corpus of at least
``least_share``, at most 1 / ``least_share`` words, are a table that every task
gets.  Occurrences of the others are dealt out by word, with their neighbours:
all pairs with such a word are then in its group, where words and pairs are
counted and scored together, and no group is large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotbook.llm import textcols
from lotbook.llm.storage import stored

TOP_WORDS = 1024


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word with A-Z in lower case, word offsets per row)."""
    data = textcols.lower(data)
    starts, ends, words = textcols.words(data, offsets)
    return textcols.span_hashes(data, starts, ends).view(np.int64), words


def _tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values and how often each occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, int)
    return keys[first], np.diff(np.concatenate((first, [len(keys)])))


class Vocabulary:
    """Frequent words in the order of their hashes, numbered from 1.

    0 is every other word.  Its count is the total, a share whose logarithm is
    0: such words are scored where they are counted.  ``top`` numbers the most
    frequent words from 0 and is -1 for all others; ``top_pairs`` has the count
    of each pair of them.
    """

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, total: int):
        turn = np.argsort(hashes)
        self.hashes = hashes[turn]
        self.counts = np.concatenate(([max(total, 1)], counts[turn]))
        self.total = max(total, 1)
        self.top = np.full(len(self.counts), -1)
        most = np.argsort(-self.counts[1:], kind="stable")[:TOP_WORDS] + 1
        self.top[most] = np.arange(len(most))
        self.top_pairs = np.zeros(TOP_WORDS * TOP_WORDS, np.int64)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at + 1, 0)


    def top_places(self, number: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position of the first word, pair) wherever two of the most frequent words are neighbours in a row."""
        top = self.top[number]
        at = np.flatnonzero((row[1:] == row[:-1]) & (top[1:] >= 0) & (top[:-1] >= 0))
        return at, top[at] * TOP_WORDS + top[at + 1]


def _sharing(*keys: np.ndarray) -> np.ndarray:
    """For each entry, how many have the same keys."""
    turn = np.lexsort(keys)
    new = np.ones(len(turn), bool)
    new[1:] = np.any([key[turn[1:]] != key[turn[:-1]] for key in keys], axis=0)
    group = np.cumsum(new) - 1
    sizes = np.empty(len(turn), np.int64)
    sizes[turn] = np.bincount(group)[group]
    return sizes


def rare_scores(
    vocabulary: Vocabulary,
    word: np.ndarray,
    before: np.ndarray,
    after: np.ndarray,
    own_before: np.ndarray,
    own_after: np.ndarray,
    backoff: float,
) -> np.ndarray:
    """What each occurrence of a rare word adds to its text's score, given all occurrences of these words.

    ``before`` and ``after`` are the neighbours: numbers of frequent words,
    hashes of rare ones, 0 for none; ``own_before`` and ``own_after`` say how
    often the text itself has that pair.  The score is the logarithm of the
    word's share, and for each pair that other texts have what it gains over
    backing off.  Of a pair of rare words, the first word's group adds only
    that word's count.
    """
    count = np.log(_sharing(word))
    score = count - np.log(vocabulary.total)
    for other, own, leads in ((before, own_before, True), (after, own_after, False)):
        elsewhere = _sharing(other, word) - own
        frequent = (other > 0) & (other < len(vocabulary.counts))
        others = np.log(vocabulary.counts[np.where(frequent, other, 0)]) * frequent
        gain = np.log(np.maximum(elsewhere, 1)) - others + np.log(vocabulary.total / backoff)
        score += np.where((other != 0) & (elsewhere > 0), np.where(frequent | leads, gain, 0) - count, 0)
    return score


def corpus_vocabulary(texts: DataFrame, least_share: float) -> Vocabulary:
    """Counts of all words with at least ``least_share`` of the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in textcols.blocks(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in _tally(_word_hashes(data, offsets)[0])], ["word", "n"]
                )

    words = stored(texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    total = words.agg(F.sum("n")).first()[0] or 0
    frequent = words.where(F.col("n") >= least_share * total).toArrow()
    return Vocabulary(frequent["word"].to_numpy(), frequent["n"].to_numpy(), total)


def count_top_pairs(texts: DataFrame, vocabulary: Vocabulary) -> None:
    """Fill in how often each pair of the most frequent words comes in all texts."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(TOP_WORDS * TOP_WORDS, np.int64)
        for batch in batches:
            for rows, data, offsets in textcols.blocks(batch, "text"):
                hashes, cuts = _word_hashes(data, offsets)
                row = np.repeat(np.arange(rows.num_rows), np.diff(cuts))
                pairs, n = _tally(shared.value.top_places(shared.value.numbers(hashes), row)[1])
                seen[pairs] += n
        pairs = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(seen[pairs])], ["pair", "n"])

    counts = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    vocabulary.top_pairs[counts["pair"].to_numpy()] = counts["n"].to_numpy()


def score_texts(docs: DataFrame, backoff: float = 0.4, least_share: float = 1e-6) -> DataFrame:
    """(doc_id, n_words, log_score, mean_score) for every row of ``docs`` (doc_id, text).

    ``log_score`` sums the natural logarithms of all words' scores, the first by
    its share alone, and ``mean_score`` is that per word.  Counts come from all
    texts, but those of pairs leave the scored text out: a text that repeats
    itself is no likelier for it, and a pair that no other text has backs off.
    ``least_share`` does not change the scores.  Null, empty and blank texts have 0 words, log_score 0 and no mean.
    Rows that share a doc_id are scored as texts of their own and returned once,
    with their sum; other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    vocabulary = corpus_vocabulary(texts.select("text"), least_share)
    count_top_pairs(texts.select("text"), vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    shift = np.int64(32)
    occurrence = ["word", "before", "after", "own_before", "own_after"]

    def fallback(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        share = np.log(words.counts / words.total)
        for batch in batches:
            for rows, data, offsets in textcols.blocks(batch, "text"):
                hashes, cuts = _word_hashes(data, offsets)
                number = words.numbers(hashes)
                score = share[number] + np.log(backoff)
                row = np.repeat(np.arange(rows.num_rows), np.diff(cuts))
                at, pair = words.top_places(number, row)
                elsewhere = words.top_pairs[pair] - _sharing(row[at] * len(words.top_pairs) + pair)
                at, elsewhere = at[elsewhere > 0], elsewhere[elsewhere > 0]
                score[at + 1] = np.log(elsewhere / words.counts[number[at]])
                sums = np.concatenate(([0.0], np.cumsum(score)))
                sums = sums[cuts[1:]] - sums[cuts[:-1]] - np.log(backoff) * (np.diff(cuts) > 0)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.diff(cuts)), pa.array(sums)], ["doc_id", "n_words", "score"]
                )

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        for batch in batches:
            for rows, data, offsets in textcols.blocks(batch, "text"):
                hashes, cuts = _word_hashes(data, offsets)
                number = words.numbers(hashes)
                row = np.repeat(np.arange(rows.num_rows), np.diff(cuts))
                real = (row[1:] == row[:-1]) & (number[1:] > 0) & (number[:-1] > 0)
                real[words.top_places(number, row)[0]] = False
                pair, row = ((number[:-1] << shift) | number[1:])[real], row[1:][real]
                turn = np.lexsort((pair, row))
                pair, row = pair[turn], row[turn]
                new = np.ones(len(pair), bool)
                new[1:] = (pair[1:] != pair[:-1]) | (row[1:] != row[:-1])
                first = np.flatnonzero(new)
                n = np.diff(np.concatenate((first, [len(pair)]))).astype(np.int32)
                ids = rows.column("doc_id").take(pa.array(row[first]))
                yield pa.RecordBatch.from_arrays([ids, pa.array(pair[first]), pa.array(n)], ["doc_id", "pair", "n"])

    def gain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        for batch in batches:
            pair, n, elsewhere = (batch.column(c).to_numpy() for c in ("pair", "n", "elsewhere"))
            first, second = words.counts[pair >> shift], words.counts[pair & np.int64((1 << 32) - 1)]
            better = np.log(elsewhere / first) - np.log(backoff * second / words.total)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n * better)], ["doc_id", "gain"])

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        for batch in batches:
            for rows, data, offsets in textcols.blocks(batch, "text"):
                hashes, cuts = _word_hashes(data, offsets)
                number = words.numbers(hashes)
                key = np.where(number > 0, number, hashes)
                row = np.repeat(np.arange(rows.num_rows), np.diff(cuts))
                joined = row[1:] == row[:-1]
                before = np.concatenate(([0], np.where(joined, key[:-1], 0)))
                after = np.concatenate((np.where(joined, key[1:], 0), [0]))
                at = np.flatnonzero(number == 0)
                ids = rows.column("doc_id").take(pa.array(row[at]))
                columns = [c[at] for c in (key, before, after)]
                columns += [_sharing(row[at], columns[0], other).astype(np.int32) for other in columns[1:]]
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["doc_id", *occurrence])

    def score_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def scored(part: pa.Table) -> Iterator[pa.RecordBatch]:
            score = rare_scores(shared.value, *(part[c].to_numpy() for c in occurrence), backoff)
            yield from pa.table({"doc_id": part["doc_id"], "score": pa.array(score)}).to_batches()

        waiting: list[pa.RecordBatch] = []  # from the start of a word whose end is not here yet
        for batch in batches:
            if not batch.num_rows:
                continue
            word = batch.column("word").to_numpy()
            last = int(np.searchsorted(word, word[-1]))
            if last or (waiting and waiting[-1].column("word")[-1].as_py() != word[-1]):
                yield from scored(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            yield from scored(pa.Table.from_batches(waiting))

    # Dealt out by pair, the texts' pairs are counted and meet their counts in one shuffle.
    exploded = texts.mapInArrow(pairs, "doc_id long, pair long, n int")
    elsewhere = F.sum("n").over(Window.partitionBy("pair")) - F.col("n")
    found = exploded.withColumn("elsewhere", elsewhere).where("elsewhere > 0")
    gains = found.mapInArrow(gain, "doc_id long, gain double")
    raised = gains.groupBy("doc_id").agg(F.sum("gain").alias("score"))
    base = texts.mapInArrow(fallback, "doc_id long, n_words long, score double")
    by_word = texts.mapInArrow(rare, "doc_id long, word long, before long, after long, own_before int, own_after int")
    by_word = by_word.repartition("word")
    rest = by_word.sortWithinPartitions("word").mapInArrow(score_rare, "doc_id long, score double")
    added = raised.unionByName(rest).withColumn("n_words", F.lit(0).cast("long"))
    return (
        base.unionByName(added)
        .groupBy("doc_id")
        .agg(F.sum("n_words").alias("n_words"), F.sum("score").alias("log_score"))
        .withColumn("mean_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
    )
