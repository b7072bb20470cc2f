"""Map words to grammar symbols, using a small seed lexicon extended with entries learned from labelled data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.frames import Materializer
from lakeloom.llm.toxicity.grammar import ABUSE_CUES, Symbol

# An entry is either a lowercase word or a stem of one of these lengths followed by a "*" wildcard.
STEM_LENGTHS = (4, 5, 6, 7, 8)
MAX_CANDIDATES = 50_000
MIN_TOXIC_USES = 5
# Each occurrence in a non-toxic text cancels out this many occurrences in toxic texts.
NON_TOXIC_USE_PENALTY = 2
HIGH_CONFIDENCE_PRECISION = 0.95
MIN_USES_TO_REFUTE = 20

Lexicon = dict[str, Symbol]

# Common words of each class in English, German, French and Spanish.
SEED_WORDS = {
    Symbol.INSULT: """
        asshole bastard bitch clown coward creep cretin disgusting dumb fool freak idiot idiots imbecile jerk liar loser
        losers moron morons pathetic scum stupid trash ugly worthless
        abschaum arschloch dummkopf trottel versager abruti connard crétin imbécile salaud estúpido idiota imbécil
    """,
    Symbol.HARM: """
        destroy hurt kill murder punch shoot stab strangle torture
        töten umbringen erschießen frapper tuer golpear matar
    """,
    Symbol.INTENT: "will ll shall should gonna going want deserve deserves werde werden vais allons voy vamos",
    Symbol.TARGET: """
        you your yourself u he him she her they them du dich dir ihr euch tu toi vous tú usted eres ustedes
    """,
    Symbol.NEGATION: "not no never nobody neither nor hardly nicht kein keine nie pas jamais nunca jamás",
    Symbol.REPORT: """
        said says told wrote writes called calls claimed claims shouted quoted reported according
        sagte sagt nannte schrieb dit écrit traité dijo dice llamó escribió
    """,
    Symbol.CLAUSE_END: "but however because aber sondern weil mais pero sino porque",
}
SEED_LEXICON: Lexicon = {
    word: symbol for symbol, words in SEED_WORDS.items() for word in words.split()
}


def learn_lexicon(
    labelled_df: DataFrame, seed_lexicon: Lexicon, materialize: Materializer
) -> Lexicon:
    """Extend and prune ``seed_lexicon`` using rows of ``key``, ``text`` and ``toxic`` (0 or 1).

    An entry is counted once per distinct word it matches in a text. Entries that occur mostly in toxic texts are
    candidates, and the candidate with the highest support in each toxic text is added as an insult. It is marked
    doubtful unless it is frequent and nearly always toxic. Picking one per text filters out words that only co-occur
    with a real insult, such as the other words of a widely copied toxic text. Seed insult and harm words that are not
    predictive of these labels are dropped.
    """
    seed_cues = [word for word, symbol in seed_lexicon.items() if symbol in ABUSE_CUES]
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
    occurrences_df = labelled_df.withColumn("word", F.explode(words)).select(
        "key", "toxic", F.explode(_entries()).alias("entry")
    )
    counts_df = (
        occurrences_df.dropna()
        .groupBy("entry")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("uses"))
    )
    support = F.expr(f"toxic - {NON_TOXIC_USE_PENALTY} * (uses - toxic)")
    is_predictive = (F.col("toxic") >= MIN_TOXIC_USES) & (support > 0)
    relevant_counts_df = materialize(
        counts_df.filter(is_predictive | F.col("entry").isin(seed_cues))
    )

    is_high_confidence = F.expr(
        f"toxic + 1 >= {HIGH_CONFIDENCE_PRECISION} * (uses + 2) AS is_sure"
    )
    predictive_df = relevant_counts_df.filter(is_predictive).select(
        "entry", support.alias("support"), is_high_confidence
    )
    candidates_df = F.broadcast(
        predictive_df.orderBy(F.desc("support"), "entry").limit(MAX_CANDIDATES)
    )
    best_candidate = F.max(
        F.struct("support", F.length("entry"), "entry", "is_sure")
    ).alias("best")
    best_per_text_df = (
        occurrences_df.filter("toxic = 1")
        .join(candidates_df, "entry")
        .groupBy("key")
        .agg(best_candidate)
    )
    selected_entries = sorted(
        best_per_text_df.select("best.entry", "best.is_sure").distinct().collect()
    )
    learned_lexicon = {
        entry: Symbol.INSULT if confident else Symbol.DOUBTFUL_INSULT
        for entry, confident in selected_entries
    }

    base_rate = labelled_df.agg(F.avg("toxic")).first()[0] or 0
    uninformative_df = relevant_counts_df.filter(
        ~is_predictive
        & F.expr(f"uses >= {MIN_USES_TO_REFUTE} AND toxic <= {base_rate} * uses")
    )
    dropped_seeds = {row.entry for row in uninformative_df.collect()}
    return learned_lexicon | {
        word: seed_lexicon[word] for word in seed_lexicon if word not in dropped_seeds
    }


def _entries() -> Column:
    """Return an array of all entries that would match the ``word`` column, with nulls for stems longer than the word."""
    word = F.col("word")
    stems = (
        F.when(F.length(word) >= length, F.concat(word.substr(1, length), F.lit("*")))
        for length in STEM_LENGTHS
    )
    return F.array(word, *stems)
