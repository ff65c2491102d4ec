"""License detection using MinHash over sliding windows, built on DataFrame functions only.

Each text is split into eight-word windows that overlap by two words, so every three-word shingle
falls entirely within one window. Windows and templates are hashed into single-row MinHash bands. A
window that shares a band with a template becomes a candidate, which is verified by counting how
many of the template's shingles occur in the surrounding text.

Suppose a text contains m of a template's n shingles. A band collides if one of those m has the
minimum hash across the template and its own window of w shingles, which happens with probability at
least m / (n + w - 1). The template with the lowest such probability determines the number of bands.

Matching runs map-side. Only verified matches are shuffled.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.corpus import prepare_texts
from logtally.llm.expressions import WORD
from logtally.llm.license_templates import CATEGORIES, LICENSES, License
from logtally.operators.frames import with_columns_once

MIN_CONTAINMENT = 0.8
FALSE_NEGATIVE_RATE = 1e-6
# Templates are broadcast, so their size is capped. The limit fits all SPDX license texts.
MAX_TEMPLATE_CHARS = 8_000_000

_SHINGLE_WORDS = 3
_WINDOW_SHINGLES = 6
_ZONE_WORDS = 256


def scan_licenses(
    documents: DataFrame,
    licenses: Sequence[License] = LICENSES,
    min_containment: float = MIN_CONTAINMENT,
    false_negative_rate: float = FALSE_NEGATIVE_RATE,
) -> DataFrame:
    """Detect license notices and return (doc_id, matches, category) for each document.

    A match is (license, category, containment, start, end), with zero-based word offsets. It marks
    a span containing at least ``min_containment`` of the shingles in one of the license's templates
    and is missed with probability at most ``false_negative_rate``. Where matches overlap, only the
    highest-scoring ones are kept, scored as shingles found minus shingles missing. Each license is
    listed once, in name order, with its best remaining match; ties go to the earliest.

    ``category`` is the most restrictive matched category, or null if there are no matches, as with
    null and empty texts. See ``corpus.prepare_texts`` for how irregular rows are handled.
    """
    texts = prepare_texts(documents)
    templates = _build_templates(documents.sparkSession, licenses)
    num_bands = compute_num_bands(
        templates.agg(F.collect_set(F.size("shingles"))).first()[0],
        min_containment,
        false_negative_rate,
    )
    verified = _verify_candidates(
        _retrieve_candidates(texts, templates, num_bands), templates, min_containment
    )
    best_matches = _select_best_matches(verified)

    matches = F.coalesce("matches", F.array())
    categories = F.array_intersect(F.lit(list(CATEGORIES)), matches["category"])
    return texts.join(best_matches, "doc_id", "left").select(
        "doc_id",
        matches.alias("matches"),
        F.try_element_at(categories, F.lit(-1)).alias("category"),
    )


def compute_num_bands(
    template_sizes: Sequence[int], min_containment: float, false_negative_rate: float
) -> int:
    """Return the band count that meets ``false_negative_rate`` for all template shingle counts."""
    if min(template_sizes) == 0:
        raise ValueError(f"every wording needs at least {_SHINGLE_WORDS} words")
    collision_prob = min(
        math.ceil(round(min_containment * size, 9)) / (size + _WINDOW_SHINGLES - 1)
        for size in template_sizes
    )
    return math.ceil(math.log(false_negative_rate) / math.log1p(-collision_prob))


def _tokenize(text: Column) -> Column:
    normalized = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.regexp_extract_all(normalized, F.lit(WORD), 0)


def _shingle_at(words: Column, start: Column) -> list[Column]:
    return [F.get(words, start + offset) for offset in range(_SHINGLE_WORDS)]


def _build_shingles(words: Column) -> Column:
    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - _SHINGLE_WORDS + 1, F.lit(0))
    )
    return F.transform(
        start_words, lambda _, start: F.concat_ws(" ", *_shingle_at(words, start))
    )


def _band_hash(shingle_hash: Column) -> Column:
    return F.xxhash64(shingle_hash.bitwiseXOR(F.col("band")))


def _with_bands(df: DataFrame, num_bands: int) -> DataFrame:
    return df.withColumn(
        "band", F.explode(F.lit(list(range(num_bands))).cast("array<long>"))
    )


def _build_templates(spark: SparkSession, licenses: Sequence[License]) -> DataFrame:
    wordings = [
        (lic.name, lic.category, text) for lic in licenses for text in lic.wordings
    ]
    if not 0 < sum(len(text) for *_, text in wordings) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the wordings must have 1 to {MAX_TEMPLATE_CHARS} characters in all"
        )
    literals = F.array(
        *(F.struct(*map(F.lit, (i, *row))) for i, row in enumerate(wordings))
    )
    df = spark.range(0, 1, 1, 1).select(F.inline(literals))
    df = df.toDF("template", "license", "category", "text")
    return with_columns_once(df, {"words": _tokenize(F.col("text"))}).select(
        "template",
        "license",
        "category",
        # Allow for the template's length plus an equal number of inserted words.
        (2 * F.size("words")).alias("reach"),
        F.array_distinct(_build_shingles(F.col("words"))).alias("shingles"),
    )


def _retrieve_candidates(
    texts: DataFrame, templates: DataFrame, num_bands: int
) -> DataFrame:
    """Return (doc_id, template, origin, stretch) with the words around each band collision."""

    def hash_shingle(shingle: Column) -> Column:
        return _band_hash(F.xxhash64(*_shingle_at(F.split(shingle, " "), F.lit(0))))

    signatures = _with_bands(templates, num_bands).select(
        "template",
        "reach",
        F.array_min(F.transform("shingles", hash_shingle)).alias("least"),
    )

    words = F.col("words")
    window_starts = F.sequence(F.lit(0), F.size(words), F.lit(_WINDOW_SHINGLES))
    windows = with_columns_once(texts, {"words": _tokenize(F.col("text"))}).select(
        "doc_id", "words", F.explode(window_starts).alias("start")
    )
    hash_columns = {
        f"shingle_{offset}": F.xxhash64(*_shingle_at(words, F.col("start") + offset))
        for offset in range(_WINDOW_SHINGLES)
    }
    window_bands = _with_bands(
        with_columns_once(windows, hash_columns), num_bands
    ).withColumn("least", F.least(*(_band_hash(F.col(name)) for name in hash_columns)))
    context_start = F.greatest(F.col("start") - F.col("reach"), F.lit(0))
    context_words = F.slice(
        words, context_start + 1, 2 * F.col("reach") + _WINDOW_SHINGLES
    )
    return window_bands.join(F.broadcast(signatures), "least").select(
        "doc_id",
        "template",
        context_start.alias("origin"),
        context_words.alias("stretch"),
    )


def _verify_candidates(
    candidates: DataFrame, templates: DataFrame, min_containment: float
) -> DataFrame:
    df = with_columns_once(candidates, {"present": _build_shingles(F.col("stretch"))})
    df = with_columns_once(
        df.join(F.broadcast(templates), "template"),
        {"common": F.array_intersect("present", "shingles")},
    )
    num_matched = F.size("common")
    num_shingles = F.size("shingles")

    def get_word_offset(index: int) -> Column:
        shingle = F.try_element_at("common", F.lit(index))
        return (F.col("origin") + F.array_position("present", shingle) - 1).cast("int")

    match = F.struct(
        "license",
        (num_shingles - 2 * num_matched).alias("cost"),
        get_word_offset(1).alias("start"),
        (get_word_offset(-1) + _SHINGLE_WORDS).alias("end"),
        (num_matched / num_shingles).alias("containment"),
        "category",
    )
    return df.filter(num_matched / num_shingles >= min_containment).select(
        "doc_id", match.alias("match")
    )


def _select_best_matches(verified: DataFrame) -> DataFrame:
    """Reduce (doc_id, match) rows to the best (doc_id, matches), using one shuffle on doc_id."""

    def rank_key(match: Column) -> Column:
        return F.struct(
            match["cost"].alias("cost"), (match["end"] - match["start"]).alias("words")
        )

    def is_tighter(other: Column, match: Column) -> Column:
        return (other["license"] == match["license"]) & (
            rank_key(other) < rank_key(match)
        )

    # Drop matches that span two notices first, or they would suppress the matches in between.
    tightest = _drop_dominated_matches(
        verified.repartition("doc_id").distinct(), is_tighter
    )
    non_dominated = _drop_dominated_matches(
        tightest, lambda other, match: other["cost"] < match["cost"]
    )
    best_per_license = non_dominated.groupBy("doc_id", "match.license").agg(
        F.min("match").alias("match")
    )
    fields = ("license", "category", "containment", "start", "end")
    match_list = F.collect_list(
        F.struct(*(F.col("match")[name].alias(name) for name in fields))
    )
    return best_per_license.groupBy("doc_id").agg(
        F.sort_array(match_list).alias("matches")
    )


def _drop_dominated_matches(
    matches: DataFrame, dominates: Callable[[Column, Column], Column]
) -> DataFrame:
    """Drop every match that an overlapping match ``dominates``.

    Matches are compared only within the fixed-size text zones they intersect, which keeps the cost
    linear even for a text made up entirely of notices.
    """
    match = F.col("match")
    zones = F.sequence(
        *(F.floor(match[bound] / _ZONE_WORDS) for bound in ("start", "end"))
    )
    zone_matches = F.collect_list(match).over(Window.partitionBy("doc_id", "zone"))

    def overlaps_and_dominates(other: Column) -> Column:
        overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
        return overlaps & dominates(other, match)

    return (
        matches.withColumn("zone", F.explode(zones))
        .withColumn("rivals", zone_matches)
        .groupBy("doc_id", "match")
        .agg(F.bool_or(F.exists("rivals", overlaps_and_dominates)).alias("is_beaten"))
        .filter(~F.col("is_beaten"))
        .drop("is_beaten")
    )
