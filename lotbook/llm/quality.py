"""Quality rules as weak supervision.

Each rule votes for a text, votes against it, or abstains.  No rule is trusted
outright: expectation-maximisation estimates from the votes over the whole
corpus how often each rule votes which way on good and on bad texts, and a text
stays if its posterior probability of being good is at least one half.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotbook.llm import textcols

#: rule: (votes against, votes for); neither means that it abstains.
RULES = {
    "length": ("n_words < 50", "n_words >= 100"),
    "word_length": ("word_chars > 12 * n_words or word_chars < 2 * n_words", "word_chars between 3 * n_words and 9 * n_words"),
    "symbols": ("10 * n_symbols > n_words", "50 * n_symbols <= n_words"),
    "symbol_share": ("20 * n_symbols > word_chars", "200 * n_symbols <= word_chars"),
    "letters": ("10 * n_letters < 8 * word_chars", "10 * n_letters >= 9 * word_chars"),
    "repeated_lines": ("10 * n_dup_lines > 3 * n_lines", "20 * n_dup_lines <= n_lines"),
    "repeated_words": ("5 * n_repeat_words > n_words", "20 * n_repeat_words <= n_words"),
    "capitals": ("2 * n_capitals > word_chars", "5 * n_capitals <= word_chars"),
    "exclamation": ("5 * n_exclaims > n_words", "50 * n_exclaims <= n_words"),
}
COUNTS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_letters long, n_capitals long, n_exclaims long"
)
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(0xC0, 256)]] = True  # all beyond ASCII count as letters


def _repeated(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(positions of hashes that occur more than once in their row, their keys)."""
    key = hashes ^ textcols.mix(np.arange(1, rows[-1] + 2, dtype=np.uint64))[rows] if len(rows) else hashes
    ordered = np.sort(key)
    often = textcols.distinct(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(often):
        return np.zeros(0, np.int64), key[:0]
    at = np.flatnonzero(often[np.minimum(np.searchsorted(often, key), len(often) - 1)] == key)
    return at, key[at]


def text_counts(batch: pa.RecordBatch) -> list[pa.Array]:
    """The columns of COUNTS for each text; zeros for a null or empty one."""
    data, offsets = textcols.flat(batch.column("text"))
    starts, ends, words = textcols.words(data, offsets)
    hashes = textcols.span_hashes(data, starts, ends)

    row = np.repeat(np.arange(batch.num_rows), np.diff(words))
    covered = np.zeros(len(starts) + 3, np.int64)
    if len(starts) >= 3:
        triple = np.flatnonzero(row[2:] == row[:-2])
        key = sum(hashes[triple + k] * np.uint64(2 * k * k + 6 * k + 3) for k in range(3))
        often = triple[_repeated(textcols.mix(key), row[triple])[0]]
        covered[often] += 1
        covered[often + 3] -= 1
    repeated = np.cumsum(covered)[: len(starts)] > 0

    breaks = np.flatnonzero(data == 10)
    line_starts = textcols.distinct(np.concatenate((offsets[:-1], breaks + 1)))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.concatenate((line_starts[1:], [len(data)]))
    line_ends = line_ends - (data[line_ends - 1] == 10) if len(line_starts) else line_starts
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_row = np.searchsorted(offsets, line_starts, "right") - 1
    again, line_keys = _repeated(textcols.span_hashes(data, line_starts, line_ends), line_row)
    again = np.delete(again, np.unique(line_keys, return_index=True)[1])  # all but the first of each

    counts = [
        np.diff(words),
        textcols.row_sums(~textcols.SPACE[data] & ((data & 0xC0) != 0x80), offsets),
        textcols.row_sums(_SYMBOL[data], offsets),
        np.bincount(line_row[again], minlength=batch.num_rows),
        textcols.row_sums(repeated, words),
        np.bincount(line_row, minlength=batch.num_rows),
        textcols.row_sums(_LETTER[data], offsets),
        textcols.row_sums((data >= 65) & (data <= 90), offsets),
        textcols.row_sums(data == ord("!"), offsets),
    ]
    return [pa.array(c.astype(np.int64)) for c in counts]


def vote(rule: str) -> Column:
    """0 against, 1 abstains, 2 for."""
    against, favour = RULES[rule]
    return F.when(F.expr(against), 0).when(F.expr(favour), 2).otherwise(1)


def estimate_rules(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, float]:
    """(log-likelihood ratio of each rule's votes, log prior odds) for a text being good.

    ``votes`` holds one row per vote pattern and ``counts`` its number of texts.
    Texts that no rule is against start as good.  An abstention says nothing,
    so its ratio stays 0; a vote against never speaks for a text.
    """
    good = np.where((votes == 0).any(1), 0.1, 0.9)
    weights = np.zeros((votes.shape[1], 3))
    prior = 0.0
    for _ in range(rounds):
        share = np.stack((counts * (1 - good), counts * good))
        against = (share @ (votes == 0) + 0.5) / (share @ (votes != 1) + 1)
        weights[:, 0] = np.minimum(np.log(against[1]) - np.log(against[0]), 0)
        weights[:, 2] = np.maximum(np.log1p(-against[1]) - np.log1p(-against[0]), 0)
        prior = float(np.log(share[1].sum() + 1) - np.log(share[0].sum() + 1))
        odds = prior + weights[np.arange(votes.shape[1]), votes].sum(1)
        new = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return weights, prior


def rate_quality(docs: DataFrame) -> DataFrame:
    """``docs`` with text counts, ``good`` (posterior probability), ``base_failed`` and ``kept``.

    Texts under 50 words, or with more than half of their words in repeated
    three-word runs, fail outright; null and empty texts are among them.  All
    other texts are judged by the posterior.  Columns of ``docs`` with the
    names of added columns are replaced; every row is returned.

    Only the number of texts per vote pattern reaches the driver, at most 3 to
    the power of the number of rules.
    """
    rules = list(RULES)
    base_failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    patterns = (
        textcols.extended(docs.select("text"), COUNTS, text_counts)
        .where(~base_failed)
        .groupBy(*(vote(r).alias(r) for r in rules))
        .count()
        .collect()
    )
    counted = textcols.extended(docs, COUNTS, text_counts)
    good = F.lit(1.0)
    if patterns:
        table = np.array([tuple(p) for p in sorted(patterns)])
        weights, prior = estimate_rules(table[:, :-1], table[:, -1])
        odds = F.lit(prior)
        for rule, (against, abstains, favour) in zip(rules, weights.tolist()):
            odds += F.element_at(F.array(F.lit(against), F.lit(abstains), F.lit(favour)), vote(rule) + 1)
        good = 1 / (1 + F.exp(-odds))
    return counted.withColumns({"good": good, "base_failed": base_failed}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("good") >= 0.5)
    )
