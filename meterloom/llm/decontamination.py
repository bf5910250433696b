"""Detect benchmark items in documents, including copies with changed numbers, names or units.

Both sides are normalised to templates that replace such values with typed placeholders, then joined
on the hashes of sliding template windows. Windows that match at the same relative offset form an
alignment. If its placeholder substitutions are consistent, all of its tokens count; otherwise only
the verbatim windows do.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    flatten,
    get,
    least,
    lit,
    lower,
    regexp_extract_all,
    rtrim,
    sequence,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from meterloom.llm.tables import deduplicate_by_id, stage_dataframe

TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,:/][0-9]++)*+|[%°$€£¥]"

# Placeholder tokens. All sort before any letter, and NAME sorts last among them.
NUMBER, UNIT, NAME = "#", "%", "@"

NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)

# Units of currency, length, mass, volume, time and energy. UNIT_NOUNS also match with a plural "s".
UNIT_SYMBOLS = """% ° $ € £ ¥ usd eur gbp percent mm cm m km ft foot feet inch inches mph kph mg g kg
    oz ml ms hz kw kwh celsius fahrenheit""".split()
UNIT_NOUNS = (
    """dollar cent euro pound millimeter millimetre centimeter centimetre meter metre
    kilometer kilometre yard mile gram kilogram ton tonne ounce lb liter litre gallon cup second
    minute hour day week month year degree joule calorie watt volt""".split()
)
UNITS = [*UNIT_SYMBOLS, *UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS)]

# Words that are capitalised because they start a sentence, not because they are proper nouns.
SENTENCE_STARTERS = """after an and as at before but by calculate each every find for from given he her his
    how if in is it let of on she so suppose that the then there these they this to we what when
    where which who why with you""".split()

SHORT_WINDOW = 4
MIN_PLAIN_WORDS = 2

# Keys are 8 bytes each, so the broadcast hash table stays below about 100 MB.
MAX_BROADCAST_KEYS = 2_000_000


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Flag documents that contain benchmark items.

    Returns ``doc_id``, ``contaminated``, ``n_items``, ``n_tokens`` (the longest match) and
    ``reparameterised`` for each document. See :func:`match_items` for the match criteria. Null or
    empty texts are never contaminated. Null and duplicate ids are handled by
    :func:`deduplicate_by_id`; extra columns are ignored.
    """
    texts = deduplicate_by_id(documents, "doc_id", "text")
    matches = match_items(
        texts, benchmark, window_size, min_tokens, min_coverage
    ).groupBy("doc_id")
    matches = matches.agg(
        count("*").alias("n_items"),
        F.max("n_tokens").alias("n_tokens"),
        bool_or("reparameterised").alias("reparameterised"),
    )
    results = (
        texts.select("doc_id").join(matches, "doc_id", "left").fillna(0).fillna(False)
    )
    return results.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", *matches.columns[1:]
    )


def match_items(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``n_tokens`` and ``reparameterised`` for each match.

    An item matches a document if matching windows cover at least ``min_tokens`` of its tokens, or a
    ``min_coverage`` fraction of them. Punctuation and whitespace are ignored, and all-lowercase or
    all-uppercase copies also match. Items shorter than ``window_size`` use four-token windows;
    anything shorter than that is too short to indicate contamination.
    """
    case_variants = array("text", lower("text"), upper("text"))
    items = benchmark.select("item_id", explode(case_variants).alias("text"))
    length = F.size("words")
    metadata_cols = {
        "form": xxhash64("template", "words"),
        "length": length,
        "width": when(length < window_size, SHORT_WINDOW).otherwise(window_size),
    }
    items = build_templates(items, "item_id").distinct().withColumns(metadata_cols)
    index = stage_dataframe(_build_windows(items, window_size), "item_windows")

    width_counts = dict(index.groupBy("width").count().collect())
    width_col = explode(lit(list(width_counts) or [window_size]))
    windows = _build_windows(
        build_templates(documents, "doc_id").withColumn("width", width_col), window_size
    )
    windows = windows.selectExpr("doc_id", "key", "at AS doc_at", "words AS doc_words")
    if sum(width_counts.values()) <= MAX_BROADCAST_KEYS:
        windows = windows.join(broadcast(index.select("key")), "key", "semi")
    window_matches = windows.hint("merge").join(index, "key")

    coverage = _find_covered_tokens(window_matches).groupBy(
        "doc_id", "item_id", "form", "length"
    )
    coverage = coverage.agg(
        count_distinct("token").alias("n_tokens"), bool_or("changed").alias("changed")
    )
    meets_threshold = col("n_tokens") >= least(
        lit(min_tokens), min_coverage * col("length")
    )
    return (
        coverage.filter(meets_threshold)
        .groupBy("doc_id", "item_id")
        .agg(
            F.max("n_tokens").alias("n_tokens"),
            bool_or("changed").alias("reparameterised"),
        )
    )


def build_templates(df: DataFrame, key: str) -> DataFrame:
    """Tokenise ``text`` and return ``key``, lowercase ``words`` and an equal-length ``template``.

    A name is a mixed-case word that is not a common sentence starter. Consecutive names collapse
    into a single placeholder.
    """

    def to_template_token(token: Column, word: Column) -> Column:
        is_name = (
            (token != word) & (token != upper(token)) & ~word.isin(SENTENCE_STARTERS)
        )
        return (
            when(word.between("0", ":") | word.isin(NUMBER_WORDS), NUMBER)
            .when(word.isin(UNITS), UNIT)
            .when(is_name, NAME)
            .otherwise(word)
        )

    def should_keep_token(_: Column, idx: Column) -> Column:
        return (
            (get("typed", idx) != NAME) | (idx == 0) | (get("typed", idx - 1) != NAME)
        )

    return (
        df.select(
            key, regexp_extract_all("text", lit(TOKEN_PATTERN), 0).alias("tokens")
        )
        .withColumn("words", transform("tokens", lambda token: lower(token)))
        .withColumn("typed", zip_with("tokens", "words", to_template_token))
        .select(
            key,
            F.filter("words", should_keep_token).alias("words"),
            F.filter("typed", should_keep_token).alias("template"),
        )
    )


def _build_windows(texts: DataFrame, window_size: int) -> DataFrame:
    """Explode ``words`` and ``template`` into sliding windows of each row's ``width``.

    Adds the start offset ``at`` and the join key ``key``. A window made up almost entirely of
    placeholders would match any numeric table, so its key hashes the literal words instead.
    """
    offset, width = col("at"), col("width")

    def build_join_key(size: int) -> Column:
        template, words = (
            [get(c, offset + n) for n in range(size)] for c in ("template", "words")
        )
        n_plain_words = reduce(
            operator.add, ((token > NAME).cast("int") for token in template)
        )
        is_selective = n_plain_words >= MIN_PLAIN_WORDS
        return when(is_selective, xxhash64(*template)).otherwise(xxhash64(*words))

    starts = when(F.size("words") >= width, sequence(lit(0), F.size("words") - width))
    join_key = when(width == window_size, build_join_key(window_size)).otherwise(
        build_join_key(SHORT_WINDOW)
    )
    return texts.withColumn("at", explode(starts)).withColumns(
        {
            "key": join_key,
            **{
                name: F.slice(name, offset + 1, width) for name in ("template", "words")
            },
        }
    )


def _find_covered_tokens(window_matches: DataFrame) -> DataFrame:
    """Return one row for each item ``token`` position covered by each alignment.

    Substitutions are consistent if a value repeated in the item always maps to the same
    replacement, and distinct names map to distinct replacements.
    """

    def build_substitution(kind: Column, idx: Column) -> Column:
        old, new = (
            when(kind == UNIT, rtrim(get(col_name, idx), lit("s"))).otherwise(
                get(col_name, idx)
            )
            for col_name in ("words", "doc_words")
        )
        substitution = struct(kind.alias("kind"), old.alias("old"), new.alias("new"))
        return when(kind <= NAME, substitution)

    def all_distinct(values: Column) -> Column:
        return F.size(values) == F.size(array_distinct(values))

    def collect_union(values: Column) -> Column:
        return array_distinct(flatten(collect_list(values)))

    group_cols = ["doc_id", "item_id", "form", "length"]
    substitutions = array_compact(transform("template", build_substitution))
    positions = sequence("at", col("at") + F.size("words") - 1)
    alignments = window_matches.groupBy(*group_cols, col("doc_at") - col("at")).agg(
        collect_union(positions).alias("matching"),
        collect_union(when(col("words") == col("doc_words"), positions)).alias(
            "verbatim"
        ),
        collect_union(substitutions).alias("slots"),
    )
    name_substitutions = F.filter("slots", lambda sub: sub["kind"] == NAME)
    is_consistent = all_distinct(col("slots.old")) & all_distinct(
        name_substitutions["new"]
    )
    is_changed = is_consistent & (F.size("verbatim") < F.size("matching"))
    covered = when(is_consistent, col("matching")).otherwise(col("verbatim"))
    return alignments.select(
        *group_cols, is_changed.alias("changed"), explode(covered).alias("token")
    )
