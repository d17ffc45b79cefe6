"""Quality rules over whole texts, computed with built-in functions only.

Two fixed rules drop fragments and texts that repeat themselves. The rest is judged by importance
weights: hashed word unigrams and bigrams are counted in the trusted texts and in the whole corpus,
and a text's score is the mean log-likelihood ratio of its n-grams between the two multinomials.

Defined results for odd input: a null text counts as one without words, so it fails the base rules;
a text of one word is scored by that word; repeated rows get equal answers; an empty table gives an
empty result; without trusted texts every ratio is 0 and only the base rules decide.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = "\t\n\x0b\x0c\r "
WHITE_PATTERN, SYMBOL_PATTERN = r"[\t-\r ]", "[#*$%&|<>]"
LEAST_WORDS, MOST_REPEATED_PERCENT, WINDOW_WORDS = 10, 20, 5


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def pieces_of(text: Column) -> Column:
    """The text cut at every character of ASCII white space; pieces between neighbouring ones are empty."""
    return F.split(text, WHITE_PATTERN)


def word_hashes(pieces: Column) -> Column:
    return F.transform(F.filter(pieces, lambda p: p != ""), lambda w: F.xxhash64(w))


def with_next(hashes: Column, runs: Column, length: int) -> Column:
    """Hashes of ``runs`` joined with what ``hashes`` holds ``length`` places on; the last ones have no partner."""
    return F.zip_with(runs, F.slice(hashes, length + 1, F.greatest(F.size(hashes), F.lit(1))), lambda a, b: F.xxhash64(a, b))


def repeated_words(windows: Column) -> Column:
    """Number of words inside a window that occurs twice or more, from the hashes of all windows of a text."""

    def covered(found: Column) -> Column:
        """From windows sorted by (hash, place): those equal to a neighbour, by place, each adding what the last left out."""
        at = F.sequence(F.lit(0), F.size(found) - 1)
        same = F.filter(at, lambda i: (found[i].h == F.get(found, i - 1).h) | (found[i].h == F.get(found, i + 1).h))
        places = F.sort_array(F.transform(same, lambda i: found[i].i))
        state = F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(
            places, state,
            lambda s, p: F.struct(p.alias("last"), (s.n + F.least(p - s.last, F.lit(WINDOW_WORDS))).alias("n")),
            lambda s: s.n,
        )

    # Sorting is needed only where some window repeats.
    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    some = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(some, bind(pairs, covered)).otherwise(0)


def slot_of(run: Column, slots: int) -> Column:
    return F.pmod(run, F.lit(slots)).cast("int")


def bigrams(hashes: Column) -> Column:
    return F.slice(with_next(hashes, hashes, 1), 1, F.greatest(F.size(hashes) - 1, F.lit(0)))


def ratio_weights(docs: DataFrame, trusted: DataFrame, slots: int = 8192, most_trusted: int = 20000) -> list[float]:
    """Log-likelihood ratio of every slot between the trusted texts and the corpus.

    The corpus is counted over all rows. ``trusted(doc_id)`` names texts of the target; of these
    ``most_trusted`` are used, chosen by hash, so that their ids can be sent to all tasks and both counts
    take one pass. One number per slot reaches the driver. One is added to every count.
    """
    ids = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_trusted)
    rows = docs.select("doc_id", "text").join(F.broadcast(ids.withColumn("target", F.lit(1))), "doc_id", "left")
    runs = bind(word_hashes(pieces_of(F.col("text"))), lambda h: F.concat(h, bigrams(h)))
    counts = rows.select("target", F.explode(runs).alias("run")).groupBy(slot_of(F.col("run"), slots).alias("slot")).agg(
        F.count("*").alias("raw"), F.count("target").alias("target")).collect()
    raw, target = {r.slot: r.raw for r in counts}, {r.slot: r.target for r in counts}
    if not any(target.values()):
        return [0.0] * slots
    shift = math.log((sum(raw.values()) + slots) / (sum(target.values()) + slots))
    return [round(math.log((target.get(i, 0) + 1) / (raw.get(i, 0) + 1)) + shift, 6) for i in range(slots)]


def score_quality(docs: DataFrame, weights: list[float], least_ratio: float = -0.2) -> DataFrame:
    """Counts, ``base_failed``, ``ratio`` and ``kept`` of every text; kept texts reach ``least_ratio``."""
    table = F.from_json(F.lit(str(weights)), "array<double>")
    text = F.coalesce(F.col("text"), F.lit(""))

    def total(runs: Column) -> Column:
        return F.aggregate(runs, F.lit(0.0), lambda s, run: s + F.get(table, slot_of(run, len(weights))))

    def from_hashes(hashes: Column) -> Column:
        size = F.size(hashes)

        def from_pairs(pairs: Column) -> Column:
            fours = with_next(pairs, pairs, 2)
            windows = F.slice(with_next(hashes, fours, 4), 1, F.greatest(size - WINDOW_WORDS + 1, F.lit(0)))
            return F.struct(
                size.alias("n_words"),
                F.when(size > WINDOW_WORDS, bind(windows, repeated_words)).otherwise(0).alias("n_repeat_words"),
                F.when(size > 0, (total(hashes) + total(pairs)) / (size + F.size(pairs))).alias("ratio"),
            )

        return bind(bigrams(hashes), from_pairs)

    def from_pieces(pieces: Column) -> Column:
        return F.struct((F.size(pieces) - 1).alias("spaces"), bind(word_hashes(pieces), from_hashes).alias("words"))

    lines = F.filter(F.split("text", "\n"), lambda s: F.btrim(s, F.lit(WHITE)) != "")
    rows = docs.select("doc_id", text.alias("text"))
    rows = rows.select(
        "doc_id", bind(pieces_of(F.col("text")), from_pieces).alias("found"), F.length("text").alias("length"),
        (F.size(F.split("text", SYMBOL_PATTERN)) - 1).cast("long").alias("n_symbols"),
        bind(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"),
    )
    n_words, n_repeated, ratio = (F.col(f"found.words.{c}") for c in ("n_words", "n_repeat_words", "ratio"))
    failed = (n_words < LEAST_WORDS) | (100 * n_repeated.cast("long") > MOST_REPEATED_PERCENT * n_words)
    return rows.select(
        "doc_id", n_words.cast("long").alias("n_words"), (F.col("length") - F.col("found.spaces")).cast("long").alias("word_chars"),
        "n_symbols", "n_dup_lines", n_repeated.cast("long").alias("n_repeat_words"), failed.alias("base_failed"), ratio.alias("ratio"),
        F.coalesce(~failed & (ratio >= least_ratio), F.lit(False)).alias("kept"),
    )
