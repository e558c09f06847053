"""Grouping the spellings of a word: rare words one edit away from a much more frequent one.

Two words are near if one inserted, deleted or replaced character turns one into the other. They are
found in a trie that is walked level by level: states (word, position, node, edits) join the level's
edges, and go on along their own letters or, once, past a letter that differs. A state whose edit is
spent when it reaches the end of another word makes the two neighbours.

The trie is built on the way, from the words that still share a node with others. An edge runs to the
next node where words part, so the levels grow with the words' branches and not with their length.
One edit leaves the first or the last half of the shorter word as it is. So words are walked from both
ends, in one trie for each length of the shorter word, and each walk starts behind half that length, where
few words are left together.

Defined results: null words are ignored; repeated rows are further occurrences; letter case counts;
an empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.session import shuffles_released, stored

MIN_LENGTH = 6
MIN_COUNT = 5
FORM_TIMES = 5  # a form is at least so many times as frequent as its variant

_STATE = ["word", "shorter", "position", "rest", "node", "edits", "other"]


def _common(low: str, high: str) -> Column:
    """The letters that two strings start with alike."""
    same = F.zip_with(F.split(low, ""), F.split(high, ""), lambda a, b: a.eqNullSafe(b))
    return F.when(F.col(low) == F.col(high), F.col(low)).otherwise(
        F.substring(low, F.lit(1), (F.array_position(same, F.lit(False)) - 1).cast("int"))
    )


def _after(text: str | Column, letters: str | Column) -> Column:
    return F.substring(text, F.length(letters) + 1, F.length(text))


def _letter_bit(text: Column) -> Column:
    """A long with one bit set for the first letter; different letters may share a bit."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(text) % 64)


def _goes_on(rest: Column) -> Column:
    """Whether words behind an edge's first letter may go on with these letters."""
    return F.col("seconds").bitwiseAND(_letter_bit(rest)) != 0


def _follow(states: DataFrame, rest: Column, label: Column, edits: Column) -> DataFrame:
    """States that can go along an edge's label with the letters they have left.

    ``last`` edges lead to the end of their only word; the others to a node.
    """
    fits = F.when(F.col("only").isNotNull(), rest == label).otherwise(rest.startswith(label))
    return states.where(fits).select(
        "word", "shorter", (F.col("position") + F.length("label")).alias("position"), _after(rest, label).alias("rest"),
        F.xxhash64("node", "letter").alias("node"), edits.alias("edits"), F.col("only").alias("other"),
    )


def near_words(words: DataFrame, word: str = "word") -> DataFrame:
    """All pairs (word, other) of distinct words that are one edit apart, in both directions."""
    with shuffles_released(words.sparkSession):
        return stored(_near_words(words, word), "near_words")


def _near_words(words: DataFrame, word: str) -> DataFrame:
    own = words.select(F.col(word).alias("word")).where("word is not null").distinct()
    # A trie holds the words of its length and those one letter longer. Only the former try edits in it.
    size = F.length("word")
    ends = [F.struct(F.lit(end).alias("end"), letters.alias("letters")) for end, letters in enumerate((F.col("word"), F.reverse("word")))]
    states = own.select("word", F.explode(F.sequence(F.greatest(size - 1, F.lit(0)), size)).alias("trie"))
    states = states.select("*", F.floor(F.col("trie") / 2).cast("int").alias("position"), F.explode(F.array(*ends)).alias("e")).select(
        "word", (F.col("trie") == size).alias("shorter"), "position", F.substring("e.letters", F.col("position") + 1, size).alias("rest"),
        F.xxhash64("trie", "e.end", F.substring("e.letters", F.lit(1), F.col("position"))).alias("node"),
        F.lit(0).alias("edits"), F.lit(None).cast("string").alias("other"),
    )
    states = stored(states, "spelling_states")
    found = []
    while not states.isEmpty():
        # The end of a word is an edge with an empty letter.
        states = states.withColumn("letter", F.substring("rest", 1, 1))
        edges = states.where("edits = 0").groupBy("node", "letter").agg(
            F.min("rest").alias("low"), F.max("rest").alias("high"), F.when(F.count(F.lit(1)) == 1, F.min("word")).alias("only"),
            F.min(F.length("rest")).alias("least"), F.max(F.length("rest")).alias("most"),
            F.bit_or(_letter_bit(F.substring("rest", 2, 1))).alias("seconds"),
        ).select("node", "letter", _common("low", "high").alias("label"), "only", "least", "most", "seconds")
        along = states.join(edges, ["node", "letter"]).where("length(rest) between least and most")
        along = _follow(along, F.col("rest"), F.col("label"), F.col("edits"))
        beside = states.where("edits = 0 and shorter").withColumnRenamed("letter", "own").join(edges, "node")
        beside = beside.where("letter != own and letter != ''")
        past = F.substring("label", F.lit(2), F.length("label"))
        # Words of the length that the edit makes must lie ahead, and one that goes on with the word's next letter.
        replaced = beside.where("own != '' and length(rest) between least and most").where(_goes_on(_after("rest", "own")))
        replaced = _follow(replaced, _after("rest", "own"), past, F.lit(1))
        inserted = beside.where("length(rest) + 1 between least and most").where(_goes_on(F.col("rest")))
        inserted = _follow(inserted, F.col("rest"), past, F.lit(1))
        # A deletion is an insertion seen from the other word. Words alone at their node have no neighbours ahead.
        step = stored(along.union(replaced).union(inserted).where("edits = 1 or other is null").select(*_STATE), "spelling_states")
        found.append(step.where("other is not null").select("word", "other"))
        states = step.where("other is null")
    if not found:
        return own.select("word", F.col("word").alias("other")).limit(0)
    pairs = reduce(DataFrame.union, found)
    both = pairs.union(pairs.select("other", "word")).distinct()
    return both.where(F.levenshtein("word", "other", 1) == 1)  # nodes are named by hashes


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each word's chain of forms; every round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        step = stored(step, "word_roots")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return roots


def group_spellings(
    occurrences: DataFrame, word: str = "word", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, form_times: int = FORM_TIMES
) -> DataFrame:
    """One row per word of enough letters and occurrences: its form and its root.

    ``occurrences`` has a row for every occurrence of a word. ``form`` is the most frequent near word (ties:
    the first in code-point order) if it is ``form_times`` as frequent as the word, else null; ``root`` is the
    last word reached by following forms, or the word itself. ``n``, ``n_near`` and ``form_n`` count the word's
    occurrences, its near words, and the form's occurrences.
    """
    with shuffles_released(occurrences.sparkSession):
        counts = occurrences.select(F.col(word).alias("word")).where(F.length("word") >= min_length)
        counts = stored(counts.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count), "word_counts")
        near = near_words(counts).join(counts.toDF("other", "other_n"), "other").groupBy("word").agg(
            F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("top")
        )
        formed = -F.col("top.less") >= form_times * F.col("n")
        judged = counts.join(near, "word", "left").select(
            "word", F.when(formed, F.col("top.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(formed, -F.col("top.less")).alias("form_n"),
        )
        judged = stored(judged, "word_forms")
        roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
