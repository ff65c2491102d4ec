"""Mine user agent families from the strings themselves, without a list of known products.

The only assumption is the general format ``product/version (detail; detail; ...) product/version``.
Masking versions with ``#`` gives a string's normalized form, or *shape*; product names are always
preserved. Other variable parts are inferred from the details, in two steps:

1. A *slot* is the position after a given prefix in a product's details, such as after ``install``.
   If it has several distinct values and most of them occur in only one user agent, the values are
   treated as unique tokens and masked with ``#``.
2. If several shapes differ in only one detail, it is treated as a variable such as a device name
   and masked with ``*``. A detail with its own version, such as a platform, identifies a product;
   it is masked only at a position where unversioned details vary.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.text import QUOTE, WHITE_SPACE, ascii_lower
from logtally.operators.counts import count_by
from logtally.operators.frames import filter_not_null, with_columns_once
from logtally.sources.archive import archive_rows
from logtally.workspace import materialize

_TOKEN_CHAR = r'[^\s/();,\[\]"]'
_VERSION = rf"(?<=/)v?\d{_TOKEN_CHAR}*+|(?<=[ :])v?\d[\d._]*+(?!{_TOKEN_CHAR})"
# Comma-separated products, such as plug-ins, are treated as part of the preceding version.
_LISTED_PRODUCTS = rf"(?<=#)(?:(?:, ?+| \[){_TOKEN_CHAR}++/#)++\]?"
# Splitting here makes each detail one segment, following its opening parenthesis or semicolon.
_SEGMENT_BOUNDARY = r"(?=[();])|(?<=\(|; )|(?<=;)(?! )"
_DETAIL_DELIMITERS = ("(", ";", "; ")
_TOKEN_SHARE = 0.5


def normalize_agent(agent: Column) -> Column:
    """Lowercase the user agent, trim quotes and whitespace, and mask versions with ``#``."""
    trimmed = ascii_lower(F.btrim(agent, F.lit(WHITE_SPACE + QUOTE)))
    masked = F.regexp_replace(F.regexp_replace(trimmed, r"\s++", " "), _VERSION, "#")
    return F.regexp_replace(masked, _LISTED_PRODUCTS, "")


def _explode_details(shapes: DataFrame) -> DataFrame:
    """Return one row per detail, with its position and a hash of the shape's other segments."""
    segments = F.col("pieces")
    hashes = F.transform(
        segments, lambda segment, position: F.xxhash64(position, segment)
    )
    shape_hash = F.aggregate(
        hashes, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    segmented = with_columns_once(
        shapes, {"pieces": F.split("shape", _SEGMENT_BOUNDARY)}
    )
    return (
        with_columns_once(segmented, {"whole": shape_hash})
        .select("*", F.posexplode(segments).alias("position", "detail"))
        .filter(F.get(segments, F.col("position") - 1).isin(*_DETAIL_DELIMITERS))
        .filter(~F.col("detail").rlike(r"\A[();]"))
        .withColumn(
            "surroundings", F.col("whole").bitwiseXOR(F.xxhash64("position", "detail"))
        )
        .drop("pieces", "whole")
    )


def _replace_details(shapes: DataFrame, replacements: DataFrame) -> DataFrame:
    """Apply (shape, position, detail) replacements to each shape, and return (shape, pattern)."""
    replacement_map = F.map_from_entries(
        F.collect_list(F.struct("position", "detail"))
    ).alias("new")
    segments = F.transform(
        F.split("shape", _SEGMENT_BOUNDARY),
        lambda segment, position: F.coalesce(F.col("new")[position], segment),
    )
    joined = shapes.join(
        replacements.groupBy("shape").agg(replacement_map), "shape", "left"
    )
    return materialize(
        joined.select("shape", F.array_join(segments, "").alias("pattern"))
    )


def mask_tokens(shapes: DataFrame, min_variants: int) -> DataFrame:
    """Mask token slots with ``#`` in (shape, agents) rows, and return (shape, pattern)."""
    slot_keys = ["product", "lead"]
    slot_values = materialize(
        _explode_details(shapes)
        .filter(F.col("detail").rlike(r" [^ /]++\z"))
        .select(
            "shape",
            "agents",
            "position",
            F.regexp_extract("shape", r"\A[^/ (]*", 0).alias("product"),
            F.regexp_replace("detail", r" [^ ]++\z", "").alias("lead"),
            F.substring_index("detail", " ", -1).alias("value"),
        )
    )
    value_counts = slot_values.groupBy(*slot_keys, "value").agg(
        F.sum("agents").alias("agents")
    )
    slot_stats = value_counts.groupBy(*slot_keys).agg(
        F.count("*").alias("values"),
        F.count_if(F.col("agents") == 1).alias("seen_once"),
    )
    token_slots = slot_stats.filter(
        (F.col("values") >= min_variants)
        & (F.col("seen_once") > _TOKEN_SHARE * F.col("values"))
    )
    tokens = slot_values.join(materialize(token_slots), slot_keys, "semi")
    return _replace_details(
        shapes, tokens.withColumn("detail", F.concat("lead", F.lit(" #")))
    )


def mask_details(shapes: DataFrame, min_variants: int) -> DataFrame:
    """Return (shape, pattern) for distinct shapes, with ``*`` where unversioned details vary.

    Grouping a detail's variants by the hash of the other segments avoids pairwise comparisons.
    """
    details = materialize(
        _explode_details(shapes).filter(~F.col("detail").contains("/"))
    )
    unversioned = details.filter(~F.col("detail").endswith("#"))
    variant_groups = (
        unversioned.groupBy("surroundings")
        .count()
        .filter(F.col("count") >= min_variants)
    )
    devices = details.join(materialize(variant_groups), "surroundings", "semi")
    return _replace_details(shapes, devices.withColumn("detail", F.lit("*")))


def discover_families(rows: DataFrame, min_variants: int = 2) -> DataFrame:
    """Return each distinct user agent with its count, family pattern and family totals."""
    counts = count_by(filter_not_null(rows, "browser"), "browser")
    agents = materialize(counts.withColumn("shape", normalize_agent(F.col("browser"))))
    shapes = agents.groupBy("shape").agg(F.count("*").alias("agents"))
    tokens_masked = mask_tokens(shapes, min_variants)
    patterns = tokens_masked.select(F.col("pattern").alias("shape")).distinct()
    devices_masked = mask_details(patterns, min_variants).toDF("pattern", "family")

    agents_with_family = materialize(
        agents.join(tokens_masked, "shape").join(devices_masked, "pattern")
    )
    family_totals = agents_with_family.groupBy("family").agg(
        F.count("*").alias("family_agents"),
        F.sum("connection_count").alias("family_connections"),
    )
    return agents_with_family.join(materialize(family_totals), "family").select(
        "browser", "connection_count", "family", "family_agents", "family_connections"
    )


def agent_family_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the archive's user agents that differ only in versions, devices or install tokens."""
    return discover_families(archive_rows(spark, data_dir))
