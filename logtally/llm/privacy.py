"""Information-theoretic redaction of personal data (PII), built on DataFrame functions only.

Regular expressions detect the protected entities: email addresses, IP addresses, card numbers and
phone numbers. Masking them is not enough if a nearby name or username still identifies the owner.
Following Sanchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization"
(2016), the fraction of an entity c's information content that a term t discloses is

    PMI(c; t) / IC(c) = log(p(c, t) / (p(c) p(t))) / -log p(c)

with probabilities estimated over all documents. A term above the threshold is generalized to its
prefix if that prefix is frequent enough to be safe, and removed otherwise.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.corpus import join_texts, prepare_texts
from logtally.llm.expressions import (
    WORD,
    WORD_CHARACTER,
    Slicer,
    find_all,
    let,
    prefix_scan,
    with_slices,
    extract_words,
)
from logtally.operators.frames import with_columns_once
from logtally.workspace import Workspace

MAX_DISCLOSURE = 0.9
MIN_TEXTS = 2
TERM = "term"

_STEM_CHARS = 3
_SPANS_TYPE = "array<struct<kind:string, start:int, end:int, replacement:string>>"


@dataclass(frozen=True)
class EntityType:
    """An entity type, defined by a regex, a match validator and a canonicalization function."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column] = F.isnotnull
    canonical: Callable[[Column], Column] = F.lower


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), luhn_term
    )
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.length(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching linear
# and avoid stack overflows when a text is one very long word or number.
ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    EntityType("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    EntityType("card", r"[0-9](?:[ -]?[0-9])++", _is_card, _extract_digits),
    EntityType("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, _extract_digits),
)
_ENTITY_PREFILTER_PATTERN = "[0-9@]"


def sanitise(
    documents: DataFrame,
    protected_terms: Sequence[str] = (),
    max_disclosure: float = MAX_DISCLOSURE,
    min_texts: int = MIN_TEXTS,
    everywhere: bool = True,
) -> DataFrame:
    """Return (doc_id, spans, text) with each document's detected spans and redacted text.

    A span is (kind, start, end, replacement), with code point offsets into the original text. Spans
    are ordered by start, then by ``ENTITY_TYPES`` order. ``protected_terms`` are additional
    entities of kind ``protected``, and disclosing terms have kind ``term``. Spans of different
    kinds may overlap, in which case their union is redacted.

    A term co-occurs with an entity if both appear anywhere in the same document. They must co-occur
    in at least ``min_texts`` distinct texts, since a single text would flag all of its rare words.
    Disclosing terms are redacted in every document or, if ``everywhere`` is false, only in those
    containing an entity. Other texts are returned unchanged, with null as an empty string. See
    ``corpus.prepare_texts`` for how irregular rows are handled.
    """
    entity_types = list(ENTITY_TYPES)
    prefilter = _ENTITY_PREFILTER_PATTERN
    if protected_terms:
        alternation = "|".join(
            map(re.escape, sorted(protected_terms, key=len, reverse=True))
        )
        entity_types.append(
            EntityType(
                "protected",
                f"(?<!{WORD_CHARACTER})(?iu:{alternation})(?!{WORD_CHARACTER})",
            )
        )
        prefilter = f"{prefilter}|(?iu:{alternation})"

    texts = prepare_texts(documents)
    text = F.col("text")
    entities = F.when(
        text.rlike(prefilter), _find_entities(text, entity_types)
    ).otherwise(F.array())
    annotated = with_columns_once(texts, {"entities": entities})
    with Workspace(documents.sparkSession) as workspace:
        entity_docs = workspace.keep(annotated.filter(F.size("entities") > 0))
        disclosing_terms = workspace.keep(
            _find_disclosing_terms(
                texts, entity_docs, max_disclosure, min_texts, workspace
            )
        )
        glossaries = workspace.keep(
            _build_glossaries(texts if everywhere else entity_docs, disclosing_terms)
        )
        term_only_ids = glossaries.select("doc_id").join(entity_docs, "doc_id", "anti")
        term_only_docs = join_texts(texts, term_only_ids, "semi").withColumn(
            "entities", F.array()
        )
        redacted = workspace.result(
            _redact_documents(
                entity_docs.unionByName(term_only_docs), glossaries, len(entity_types)
            )
        )
    unchanged = join_texts(texts, redacted.select("doc_id"), "anti")
    return redacted.union(
        unchanged.select("doc_id", F.array().cast(_SPANS_TYPE), "text")
    )


def _build_span(
    match: Column, order: int, kind: str, replacement: Column, entity: Column
) -> Column:
    return F.struct(
        match["start"].alias("start"),
        F.lit(order).alias("order"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        replacement.alias("replacement"),
        entity.alias("entity"),
    )


def _find_entities(text: Column, entity_types: Sequence[EntityType]) -> Column:
    def find_spans(order: int, entity_type: EntityType) -> Column:
        valid_matches = F.filter(
            find_all(text, entity_type.pattern),
            lambda match: entity_type.is_valid(match["value"]),
        )
        label = F.lit(f"[{entity_type.name.upper()}]")
        return F.transform(
            valid_matches,
            lambda match: _build_span(
                match,
                order,
                entity_type.name,
                label,
                F.concat(label, entity_type.canonical(match["value"])),
            ),
        )

    return F.concat(
        *(
            find_spans(order, entity_type)
            for order, entity_type in enumerate(entity_types)
        )
    )


def _explode_terms() -> Column:
    return F.explode(F.array_distinct(extract_words(F.col("text")))).alias("term")


def _find_entity_mentions(
    entity_docs: DataFrame, min_texts: int, workspace: Workspace
) -> DataFrame:
    """Return (entity, doc_id, copies, with_entity) for entities in >= ``min_texts`` distinct texts.

    Identical texts are deduplicated to one representative document. Entities that occur in exactly
    the same texts are disclosed by the same terms, so only one of them is kept. This keeps repeated
    entity lists cheap to process.
    """
    entity = F.explode(F.array_distinct("entities.entity")).alias("entity")
    mentions = workspace.keep(
        with_columns_once(entity_docs, {"version": F.xxhash64("text")})
        .select("doc_id", "version", entity)
        .groupBy("entity", "version")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    entities = workspace.keep(
        mentions.groupBy("entity")
        .agg(
            F.sum("copies").alias("with_entity"),
            F.count("*").alias("texts"),
            F.bit_xor("version").alias("versions"),
        )
        .filter(F.col("texts") >= min_texts)
        .groupBy("with_entity", "versions")
        .agg(F.min("entity").alias("entity"))
    )
    return mentions.join(entities, "entity").select(
        "entity", "doc_id", "copies", "with_entity"
    )


def _find_disclosing_terms(
    texts: DataFrame,
    entity_docs: DataFrame,
    max_disclosure: float,
    min_texts: int,
    workspace: Workspace,
) -> DataFrame:
    """Return (term, replacement) for terms that exceed ``max_disclosure`` for any entity."""
    num_docs = float(texts.count())

    def information_content(count_column: str) -> Column:
        return F.log2(num_docs / F.col(count_column))

    terms = texts.select(_explode_terms())
    vocabulary = workspace.keep(
        terms.groupBy("term").agg(F.count("*").alias("with_term"))
    )
    vocabulary = vocabulary.withColumn("stem", F.left("term", F.lit(_STEM_CHARS)))

    pmi = information_content("with_term") - (
        information_content("with_both") - information_content("with_entity")
    )
    pmi_threshold = max_disclosure * information_content("with_entity")
    # PMI cannot exceed the term's information content, so the two document frequencies alone prune
    # most pairs. Terms are first checked against their text's most frequent entity, which has the
    # lowest threshold.
    may_disclose = (information_content("with_term") > pmi_threshold) & (
        F.col("with_term") >= min_texts
    )
    mentions = workspace.keep(_find_entity_mentions(entity_docs, min_texts, workspace))
    max_entity_counts = mentions.groupBy("doc_id").agg(
        F.max("with_entity").alias("with_entity")
    )
    candidates = workspace.keep(
        join_texts(entity_docs, max_entity_counts)
        .select("doc_id", "with_entity", _explode_terms())
        .join(vocabulary, "term")
        .filter(may_disclose)
        .drop("with_entity")
    )
    disclosing_terms = (
        mentions.join(candidates, "doc_id")
        .filter(may_disclose)
        .groupBy("entity", "with_entity", "term", "with_term", "stem")
        .agg(F.sum("copies").alias("with_both"), F.count("*").alias("texts"))
        .filter((F.col("texts") >= min_texts) & (pmi > pmi_threshold))
        .groupBy("term", "stem")
        .agg(F.min(pmi_threshold).alias("allowed"))
    )
    # A stem occurs in at least as many documents as its most frequent term, and PMI cannot exceed
    # the stem's information content, so this check errs on the side of removal.
    stems = workspace.keep(
        vocabulary.groupBy("stem").agg(F.max("with_term").alias("with_stem"))
    )
    is_safe = (information_content("with_stem") <= F.col("allowed")) & (
        F.col("stem") != F.col("term")
    )
    replacement = F.when(is_safe, F.concat("stem", F.lit("*"))).otherwise("[REMOVED]")
    return disclosing_terms.join(stems, "stem").select(
        "term", replacement.alias("replacement")
    )


def _build_glossaries(texts: DataFrame, disclosing_terms: DataFrame) -> DataFrame:
    """Return (doc_id, glossary), a term-to-replacement map, for documents with disclosing terms."""
    return (
        texts.select("doc_id", _explode_terms())
        .join(disclosing_terms, "term")
        .groupBy("doc_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("term", "replacement"))).alias(
                "glossary"
            )
        )
    )


def _redact_documents(
    affected_docs: DataFrame, glossaries: DataFrame, term_order: int
) -> DataFrame:
    text = F.col("text")

    def build_term_span(word: Column) -> Column:
        replacement = F.try_element_at("glossary", F.lower(word["value"]))
        return _build_span(word, term_order, TERM, replacement, F.lit(""))

    word_spans = F.transform(find_all(text, WORD), build_term_span)
    term_spans = F.filter(word_spans, lambda span: span["replacement"].isNotNull())
    all_spans = F.concat(
        "entities", F.when(F.isnull("glossary"), F.array()).otherwise(term_spans)
    )
    df = with_columns_once(
        affected_docs.join(glossaries, "doc_id", "left"),
        {"steps": let(F.sort_array(all_spans), _with_previous_max_end)},
    )
    reported_steps = F.filter(
        "steps", lambda step: _extends_coverage(step) | (step["span"]["kind"] != TERM)
    )
    spans = F.transform(
        reported_steps["span"],
        lambda span: F.struct(
            *(span[name] for name in ("kind", "start", "end", "replacement"))
        ),
    )
    return df.select(
        "doc_id",
        spans.cast(_SPANS_TYPE).alias("spans"),
        with_slices(text, _mask_text).alias("text"),
    )


def _with_previous_max_end(spans: Column) -> Column:
    """Pair each span with ``reached``, the maximum end offset of the preceding spans."""
    return let(
        prefix_scan(spans["end"], F.greatest),
        lambda max_ends: F.transform(
            spans,
            lambda span, index: F.struct(
                span.alias("span"),
                F.zeroifnull(F.get(max_ends, index - 1)).alias("reached"),
            ),
        ),
    )


def _extends_coverage(step: Column) -> Column:
    return step["span"]["end"] > step["reached"]


def _mask_text(slice_text: Slicer) -> Column:
    segments = F.transform(
        F.filter("steps", _extends_coverage),
        lambda step: F.concat(
            slice_text(step["reached"], step["span"]["start"]),
            step["span"]["replacement"],
        ),
    )
    last_end = F.zeroifnull(F.array_max(F.col("steps")["span"]["end"]))
    return F.concat(F.array_join(segments, ""), slice_text(last_end, F.length("text")))
