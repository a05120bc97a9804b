"""Groups of spelling variants: words one edit apart, each led to its usual form.

Two words one edit (an inserted, deleted or replaced character) apart agree on
everything before the edit or everything after it. Of two disjoint bigrams of a word,
the edit spares one, and the text on that bigram's far side with it. So every word
chooses two disjoint bigrams, its pivots, and looks for words with the same bigram in
the same place: counted from the front for the first pivot, from the end for the
second. Pivots are chosen among the word's rarest bigrams, its gram prefix, and only
looked for in the gram prefixes of other words: of two near words, the pivots of the
one whose prefix ends with the rarer bigram are in the prefix of the other.

Defined results: null and empty words are left out; repeated words count together; a
word without near words is its own root; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.tables import stored
from postpulse.operators.ranking import global_rank

#: Bigrams in a word's prefix. Three always hold two disjoint ones; more give a choice.
PREFIX_GRAMS = 5
#: A form occurs at least so many times as often as its variant.
FORM_FACTOR = 5
#: Framed words are long enough for a full prefix, whatever their length.
FRONT, BACK = "\x01\x02", "\x03\x04"


def count_words(occurrences: DataFrame, least_chars: int = 1, least_count: int = 1) -> DataFrame:
    """(word, n) of the column ``word``, without short and rare words."""
    kept = occurrences.where((F.char_length("word") >= least_chars) & (F.col("word") != ""))
    return kept.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def gram_prefixes(words: DataFrame, length: int = PREFIX_GRAMS) -> DataFrame:
    """(word, n, last, grams): each word's rarest bigrams in text order, with the rank of
    the least rare one. A bigram's rank is its place among all, the rarest first."""
    framed = words.select("word", "n", F.concat(F.lit(FRONT), "word", F.lit(BACK)).alias("framed"))
    placed = framed.select(
        "word", "n", F.explode(F.sequence(F.lit(1), F.char_length("framed") - 1)).alias("at"), "framed"
    ).select("word", "n", "at", F.substring("framed", F.col("at"), F.lit(2)).alias("gram"))
    counts = placed.groupBy("gram").agg(F.count(F.lit(1)).alias("uses"))
    ranks = global_rank(counts, [F.asc("uses"), F.asc("gram")]).select("gram", F.col("rank").alias("gram_rank"))
    per_word = (
        placed.join(ranks, "gram")
        .groupBy("word", "n")
        .agg(F.slice(F.array_sort(F.collect_list(F.struct("gram_rank", "at"))), 1, length).alias("rarest"))
    )
    return per_word.select(
        "word",
        "n",
        F.array_max("rarest")["gram_rank"].alias("last"),
        F.array_sort(F.transform("rarest", lambda g: g["at"])).alias("grams"),
    )


def gram_entries(prefixes: DataFrame) -> DataFrame:
    """(word, n, last, size, at, side, part): every prefix gram twice, with all that
    comes before it (side 0) and all that comes after it (side 1)."""
    framed = F.concat(F.lit(FRONT), "word", F.lit(BACK))
    placed = prefixes.select("word", "n", "last", framed.alias("framed"), F.explode("grams").alias("at"))
    sides = F.array(
        F.struct(F.lit(0).alias("side"), F.substring("framed", F.lit(1), F.col("at") + 1).alias("part")),
        F.struct(F.lit(1).alias("side"), F.expr("substring(framed, at)").alias("part")),
    )
    return placed.select("word", "n", "last", F.char_length("word").alias("size"), "at", F.inline(sides))


def choose_pivots(grams: Column) -> Column:
    """Positions (front, back) of the two disjoint grams with the fewest words to look at.

    ``grams`` lists (at, fronts, backs) in text order: how many words share the gram and
    all before it, and the gram and all after it. One pass keeps the best front pivot that
    has ended, the last gram, which the next one may still overlap, and the best pair.
    """
    front = "struct<uses:bigint,at:int>"
    pair = "struct<uses:bigint,front:int,back:int>"
    start = F.struct(
        F.lit(None).cast(front).alias("ended"), F.lit(None).cast(front).alias("latest"), F.lit(None).cast(pair).alias("pair")
    )

    def step(state: Column, gram: Column) -> Column:
        apart = F.when(state["latest"]["at"] <= gram["at"] - 2, state["latest"])
        best = F.least(state["ended"], apart)
        new = F.when(
            best.isNotNull(),
            F.struct((best["uses"] + gram["backs"]).alias("uses"), best["at"].alias("front"), gram["at"].alias("back")),
        )
        return F.struct(
            F.least(state["ended"], state["latest"]).alias("ended"),
            F.struct(gram["fronts"].alias("uses"), gram["at"].alias("at")).alias("latest"),
            F.least(state["pair"], new).alias("pair"),
        )

    return F.aggregate(grams, start, step)["pair"]


def near_pairs(words: DataFrame) -> DataFrame:
    """(word, near, near_n): all pairs of ``words`` (word, n) exactly one edit apart, in
    both directions."""
    entries = stored(gram_entries(gram_prefixes(words)), "spelling_grams")
    uses = entries.groupBy("side", "part").agg(F.count(F.lit(1)).alias("uses"))
    weighed = entries.join(uses, ["side", "part"]).groupBy("word", "n", "last", "size", "at").agg(
        F.max(F.when(F.col("side") == 0, F.col("uses"))).alias("fronts"),
        F.max(F.when(F.col("side") == 1, F.col("uses"))).alias("backs"),
    )
    chosen = weighed.groupBy("word", "n", "last", "size").agg(
        choose_pivots(F.array_sort(F.collect_list(F.struct("at", "fronts", "backs")))).alias("pivots")
    )
    framed = F.concat(F.lit(FRONT), "word", F.lit(BACK))
    pivots = chosen.withColumn("framed", framed).select(
        F.col("word").alias("asker"),
        F.col("n").alias("asker_n"),
        F.col("last").alias("asker_last"),
        F.explode(F.sequence(F.col("size") - 1, F.col("size") + 1)).alias("size"),
        F.array(
            F.struct(F.lit(0).alias("side"), F.expr("substring(framed, 1, pivots.front + 1)").alias("part")),
            F.struct(F.lit(1).alias("side"), F.expr("substring(framed, pivots.back)").alias("part")),
        ).alias("keys"),
    )
    asked = pivots.select("asker", "asker_n", "asker_last", "size", F.inline("keys"))
    found = asked.join(entries.select("word", "n", "last", "size", "side", "part"), ["side", "part", "size"]).where(
        (F.col("asker_last") <= F.col("last")) & (F.levenshtein("asker", "word", 1) == 1)
    )
    both = F.array(
        F.struct(F.col("asker").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
        F.struct(F.col("word").alias("word"), F.col("asker").alias("near"), F.col("asker_n").alias("near_n")),
    )
    return found.select(F.inline(both)).distinct()


def variant_groups(words: DataFrame, factor: int = FORM_FACTOR) -> DataFrame:
    """(word, n, n_near, form, form_n, root) of every row of ``words`` (word, n).

    A word's form is its most frequent near word, of equals the first in code-point order,
    if it occurs at least ``factor`` times as often; the root is where following the forms
    ends. ``factor`` is above 1, so that forms never lead in a circle.
    """
    words = stored(words, "spelling_words")
    first = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = near_pairs(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), first.alias("most"))
    frequent = -F.col("most.order") >= factor * F.col("n")
    forms = stored(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, F.col("most.form")).alias("form"),
            F.when(frequent, -F.col("most.order")).alias("form_n"),
        ),
        "spelling_forms",
    )
    roots = follow(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def follow(links: DataFrame) -> DataFrame:
    """``links`` (word, root) with every root followed to the last; each round doubles the
    steps taken, so a few rounds do."""
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(links.join(further, "root", "left"), "spelling_roots")
        if longer.where("further is not null").isEmpty():
            return links
        links = longer.select("word", F.coalesce("further", "root").alias("root"))
