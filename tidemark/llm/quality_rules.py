"""Rule-based document quality: length, repetition and distribution divergence.

A document's character classes and its use of the language's most common words
are two small histograms. Ordinary prose of one language has nearly the same
histograms everywhere; symbol noise, shouting, tables and word lists do not. The
Jensen-Shannon distance to the language's own reference tells them apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import GAP_CHARS, NOT_GAP, stored, words

# The most frequent function words of each language with a reference.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "im", "für", "ist"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "on", "with"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "del", "las", "por", "un", "para"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "que", "est", "dans"],
}

SYMBOLS = "[#*$%&|<>]"


def repeated_window_words(text_words: str, hash_bits: int = 64) -> str:
    """SQL for the words covered by three-word windows that occur at least twice in the text.

    Each window becomes one long: the upper bits of its hash, then its position in
    just as many low bits as the text needs. After one sort, windows with equal hashes are
    neighbours and the positions are still at hand, so the cost is n log n
    also for very long texts. Windows are equal if their words are; where neighbours with one hash differ, all others
    with it are compared. ``hash_bits`` only changes how often that happens.
    """
    bits = f"length(bin(size({text_words})))"
    window = f"xxhash64({text_words}[i], {text_words}[i + 1], {text_words}[i + 2])"
    window = window if hash_bits == 64 else f"shiftleft({window}, {64 - hash_bits})"
    windows = (f"if(size({text_words}) < 3, array(), transform(sequence(0, size({text_words}) - 3), i -> "
               f"coalesce(shiftleft(shiftright({window}, {bits}), {bits}) + i, 0L)))")

    def hashed(other: str) -> str:
        return f"shiftright({other}, b) = shiftright(x, b)"

    def same(other: str) -> str:
        place = "cast({} & (shiftleft(1L, b) - 1) AS int) + {}"
        equal = (f"{text_words}[{place.format(other, i)}] = {text_words}[{place.format('x', i)}]" for i in range(3))
        return " AND ".join([hashed(other), *equal])

    def neighbour(check) -> str:
        return f"((k + 1 < size(s) AND {check('s[k + 1]')}) OR (k > 0 AND {check('s[k - 1]')}))"

    repeated = (f"filter(s, (x, k) -> {neighbour(hashed)} AND ({neighbour(same)} OR "
                f"exists(s, y -> y <> x AND {same('y')})))")
    starts = f"sort_array(transform({repeated}, x -> x & (shiftleft(1L, b) - 1)))"
    covered = (f"aggregate({starts}, named_struct('n', 0L, 'end', 0L), (a, p) -> "
               "named_struct('n', a.n + p + 3 - greatest(p, a.end), 'end', p + 3), a -> a.n)")
    return (f"transform(array(sort_array({windows})), s -> "
            f"transform(array({bits}), b -> {covered})[0])[0]")


def _shares(counts: Column) -> Column:
    """Histogram counts as shares of their sum (all zero for an empty histogram)."""
    return F.transform(F.array(counts.cast("array<double>")), lambda c: F.transform(
        c, lambda x: F.try_divide(x, F.aggregate(c, F.lit(0.0), lambda a, y: a + y))))[0]


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms of shares, bin by bin."""
    def part(a, b):
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    total = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def document_statistics(docs: DataFrame) -> DataFrame:
    """Counts and histograms of every document, in one scan without a shuffle.

    Returns ``doc_id, lang, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words``, ``char_counts`` (letters other than capitals, capitals, gaps,
    digits, sentence punctuation, everything else) and ``common_counts`` (each common
    word of the document's language, then all other words; NULL without a list).
    """
    common = F.create_map(*[x for lang, ws in COMMON_WORDS.items()
                            for x in (F.lit(lang), F.array(*map(F.lit, ws)))])
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "lang", text.alias("text"), words(F.col("text")).alias("w"),
                       F.try_element_at(common, F.lower("lang")).alias("common"),
                       F.regexp_replace(text, "[\\p{L}&&[^\\p{Lu}]]+", "").alias("marks"))
    no_caps = F.regexp_replace("marks", "\\p{Lu}+", "")
    rows = rows.select("*", no_caps.alias("no_caps"),
                       F.expr("filter(w, x -> array_contains(common, x))").alias("found"),
                       F.filter(F.split("text", "\n"), lambda x: x.rlike(NOT_GAP)).alias("lines"))
    length = F.length
    gaps = length("no_caps") - length(F.translate("no_caps", GAP_CHARS, ""))
    digits = F.regexp_count("no_caps", F.lit("[0-9]"))
    stops = F.regexp_count("no_caps", F.lit("[-.,;:!?'\"()]"))
    others = length("no_caps") - gaps - digits - stops
    chars = F.array(*[c.cast("long") for c in (
        length("text") - length("marks"), length("marks") - length("no_caps"), gaps, digits, stops, others)])
    per_word = F.expr("transform(common, k -> cast(size(found) - size(array_remove(found, k)) AS bigint))")
    rest = F.array((F.size("w") - F.size("found")).cast("long"))
    return rows.select(
        "doc_id", "lang", F.size("w").cast("long").alias("n_words"),
        length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.regexp_count("no_caps", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(repeated_window_words("w")).alias("n_repeat_words"),
        chars.alias("char_counts"), F.concat(per_word, rest).alias("common_counts"))


def _typical_shares(shares: str, bins: int) -> Column:
    """Median share of each bin, which a minority of odd documents can't move."""
    medians = F.array(*[F.coalesce(F.percentile_approx(F.col(shares)[i], 0.5), F.lit(0.0)) for i in range(bins)])
    return _shares(medians)


def judge_documents(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
                    max_char_distance: float = 0.18, max_common_distance: float = 0.22,
                    min_chars_compared: int = 200, min_words_compared: int = 100,
                    min_reference_docs: int = 20) -> DataFrame:
    """Decide for every document whether it reads like ordinary prose of its language.

    ``docs`` needs ``doc_id, text, lang``. A document fails the base rules with fewer
    than ``min_words`` words or with more than ``max_repeat_percent`` percent of its
    words in repeated three-word windows. Otherwise it is rejected if either histogram
    is further from its language's reference than allowed. References are the median
    shares over all documents of the language that pass the base rules. Characters are compared for every
    document: without a language, or with one of fewer than ``min_reference_docs`` such documents, the nearest
    of all references counts, among them one over all languages.

    Guards and odd rows: texts under ``min_chars_compared`` characters or
    ``min_words_compared`` words are too short for the respective comparison; common words are
    compared only for languages with a word list. A NULL or empty text has zero words and fails. Repeated rows are judged one by one.

    Returns one row per input row: the statistics, ``base_failed``,
    ``char_distance, common_distance`` and ``kept``.
    """
    stats = document_statistics(docs).withColumn(
        "base_failed", (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    stats = stored(stats, "document-statistics")
    bins = len(next(iter(COMMON_WORDS.values()))) + 1
    references = (stats.where(~F.col("base_failed"))
                  .select(F.lower("lang").alias("__language"), _shares(F.col("char_counts")).alias("__c"),
                          _shares(F.col("common_counts")).alias("__w"))
                  .rollup("__language")
                  .agg(_typical_shares("__c", 6).alias("__chars"), _typical_shares("__w", bins).alias("__common"),
                       F.count(F.lit(1)).alias("__docs"), (F.grouping("__language") == 1).alias("__all")))
    usable = F.col("__docs") >= min_reference_docs
    references = stored(references.where(F.col("__all") | F.col("__language").isNotNull() & (
        usable | F.col("__language").isin(*COMMON_WORDS))), "language-references")
    every = references.where(F.col("__all") | usable).agg(F.collect_list("__chars").alias("__every"))
    own = references.where(~F.col("__all")).select("__language", F.when(usable, F.col("__chars")).alias("__chars"), "__common")
    # One row for each language with enough documents, and one row with all of them.
    judged = stats.join(F.broadcast(own), F.lower("lang") == F.col("__language"), "left").crossJoin(F.broadcast(every))
    shares = _shares(F.col("char_counts"))
    nearest = F.array_min(F.transform("__every", lambda r: js_distance(shares, r)))
    char_distance = F.when(F.aggregate("char_counts", F.lit(0).cast("long"), lambda a, x: a + x) >= min_chars_compared,
                           F.when(F.col("__chars").isNotNull(), js_distance(shares, F.col("__chars"))).otherwise(nearest))
    common_distance = F.when(F.col("n_words") >= min_words_compared,
                             js_distance(_shares(F.col("common_counts")), F.col("__common")))
    judged = judged.select("*", char_distance.alias("char_distance"), common_distance.alias("common_distance"))
    near = (F.coalesce(F.col("char_distance") <= max_char_distance, F.lit(True))
            & F.coalesce(F.col("common_distance") <= max_common_distance, F.lit(True)))
    return judged.select(*[c for c in stats.columns if c not in ("char_counts", "common_counts", "lang")],
                         "char_distance", "common_distance", (~F.col("base_failed") & near).alias("kept"))
