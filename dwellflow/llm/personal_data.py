"""Redact personal data (PII) and the terms that could re-identify it, entirely in the JVM.

Masking an address is not enough if the text keeps a name that only ever co-occurs with that address in the corpus. An
entity mentioned in a fraction p of all documents has an information content of -log p bits, and the amount a term
discloses is its pointwise mutual information (PMI) with the entity. Terms that disclose too much are generalised or
redacted (Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization", 2016).
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_distinct,
    array_union,
    bit_xor,
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    forall,
    format_string,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from dwellflow.llm.frames import (
    skew_aware_lookup,
    text_digest,
    unique_column_name,
    text_or_empty,
)
from dwellflow.llm.spans import find_spans, let, empty_spans, replace_spans, with_values
from dwellflow.operators import sizing
from dwellflow.operators.lineage import materialize, measure

ENTITY_KINDS = ("email", "ip", "card", "phone")
TERM_KIND = "term"
REDACTION_MASK = "[REDACTED]"

# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows without changing the matches.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]++"


def to_stem(term: Column) -> Column:
    """Generalise a word or number to its first three characters plus ``*``; null if it has fewer than five."""
    return when(length(term) > 4, concat(substring(term, 1, 3), lit("*")))


@dataclass(frozen=True)
class DisclosureSettings:
    """Settings for detecting and replacing terms that disclose an entity."""

    max_share: float = 0.9
    """Terms that reveal at least this fraction of an entity's information content are replaced."""
    min_texts: int = 3
    """Minimum distinct texts containing both term and entity. With a single text, any rare word would be flagged."""
    generalise: Callable[[Column], Column] = to_stem
    """Maps a lowercase word to a broader term or null, for example through a taxonomy lookup."""


def find_personal_data(
    docs: DataFrame, settings: DisclosureSettings = DisclosureSettings()
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (``kind``, ``start``, ``end`` and the replacement ``value``) for each row.

    The protected entities are email addresses, IPv4 addresses, card numbers that pass the Luhn check, and phone
    numbers with a country code. Spans of kind ``term`` mark words that disclose an entity in the same document. Such a
    word is replaced by its generalisation if that discloses none of the document's entities, and is redacted
    otherwise. Documents without entities have no spans.

    Spans are ordered by kind and start, with offsets in code points. Null and empty texts have no spans, and long
    texts are searched in full. Duplicate rows all count towards frequencies, but only once towards `min_texts`.
    """
    spans_df = docs.select("doc_id", "text", _entity_mask_spans().alias("spans"))
    # Only texts with an entity are scanned again, so null out the others before the join.
    pruned_df = spans_df.withColumn("text", when(size("spans") > 0, col("text")))
    return _add_term_spans(
        pruned_df, "spans", _compute_term_replacements(docs, settings)
    ).select("doc_id", "spans")


def redact_personal_data(
    docs: DataFrame, settings: DisclosureSettings = DisclosureSettings()
) -> DataFrame:
    """Replace the spans detected by `find_personal_data` in the ``text`` column. Null texts stay null."""
    spans_col = unique_column_name(docs, "spans")
    spans_df = _add_term_spans(
        docs.withColumn(spans_col, _entity_mask_spans()),
        spans_col,
        _compute_term_replacements(docs, settings),
    )
    return spans_df.withColumn("text", replace_spans(col("text"), col(spans_col))).drop(
        spans_col
    )


def find_entity_spans(text: Column) -> Column:
    """Return the spans of protected entities in a non-null text, ordered by kind and start."""
    ips = F.filter(
        find_spans(text, "ip", _IP_PATTERN),
        lambda span: forall(
            split(span.value, r"\."), lambda octet: octet.cast("double") <= 255
        ),
    )
    cards = F.filter(
        find_spans(text, "card", _CARD_PATTERN),
        lambda span: let(_extract_digits(span.value), _is_card_number),
    )
    phones = F.filter(
        find_spans(text, "phone", _PHONE_PATTERN),
        lambda span: length(_extract_digits(span.value)).between(8, 15),
    )
    return concat(
        when(text.contains("@"), find_spans(text, "email", _EMAIL_PATTERN)).otherwise(
            empty_spans()
        ),
        when(text.rlike("[0-9]"), concat(ips, cards, phones)).otherwise(empty_spans()),
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(digits: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    luhn_values = transform(split(reverse(digits), ""), to_luhn_value)
    luhn_sum = aggregate(luhn_values, lit(0), lambda acc, x: acc + x)
    return when(length(digits).between(16, 19), luhn_sum % 10 == 0).otherwise(False)


def _entity_mask_spans() -> Column:
    return with_values(
        find_entity_spans(text_or_empty()),
        lambda span: format_string("[%s]", upper(span.kind)),
    )


def _add_term_spans(
    spans_df: DataFrame, spans_col: str, replacements_df: DataFrame
) -> DataFrame:
    """Append spans for disclosing terms to `spans_col`, which already holds the entity mask spans."""
    edits_col = unique_column_name(spans_df, "edits")
    join_key = when(size(spans_col) > 0, text_digest())
    edits = col(edits_col)

    def find_term_spans(replacements: Column) -> Column:
        word_spans = with_values(
            find_spans(text_or_empty(), TERM_KIND, _WORD_PATTERN),
            lambda span: replacements[lower(span.value)],
        )
        return F.filter(word_spans, lambda span: span.value.isNotNull())

    term_spans = when(
        edits.isNotNull(), let(map_from_entries(edits.stand_ins), find_term_spans)
    ).otherwise(empty_spans())
    joined_df = skew_aware_lookup(
        spans_df, join_key, replacements_df, edits_col, only="size(stand_ins) > 0"
    )
    return joined_df.withColumn(spans_col, concat(spans_col, term_spans)).drop(
        edits_col
    )


def _extract_terms(text: Column) -> Column:
    words = array_distinct(regexp_extract_all(text, lit(_WORD_PATTERN), 0))
    return array_distinct(transform(words, lambda word: lower(word)))


def _with_broader_terms(terms: Column, settings: DisclosureSettings) -> Column:
    def generalise_terms(base_terms: Column) -> Column:
        return array_compact(
            transform(base_terms, lambda term: settings.generalise(term))
        )

    return let(
        terms, lambda base_terms: array_union(base_terms, generalise_terms(base_terms))
    )


def _distinct_texts_with_entities(docs: DataFrame) -> DataFrame:
    """Deduplicate texts that contain entities and return each one's digest, row count, entities and other terms."""

    def normalise_entity(span: Column) -> Column:
        is_number = span.kind.isin("card", "phone")
        return concat_ws(
            ":",
            span.kind,
            when(is_number, _extract_digits(span.value)).otherwise(lower(span.value)),
        )

    entity_docs = docs.filter(size(find_entity_spans(text_or_empty())) > 0)
    texts_df = (
        entity_docs.groupBy("text")
        .agg(count("*").alias("n_rows"))
        .withColumn("spans", find_entity_spans(col("text")))
    )
    remaining_text = replace_spans(
        col("text"), with_values(col("spans"), lambda _: lit(" "))
    )
    entities = array_distinct(transform("spans", normalise_entity)).alias("entities")
    return materialize(
        texts_df.select(
            text_digest().alias("key"),
            "n_rows",
            entities,
            _extract_terms(remaining_text).alias("terms"),
        )
    )


def _find_subjects(texts_df: DataFrame, settings: DisclosureSettings) -> DataFrame:
    """Return the text ``key``, ``subject`` and subject row count for entities in at least `min_texts` texts.

    Entities that occur in exactly the same texts have identical statistics and are merged into one subject. This
    avoids a cross product of entities and terms for entity-dense texts such as address books.
    """
    mentions_df = texts_df.select("key", "n_rows", explode("entities").alias("entity"))
    entity_stats_df = mentions_df.groupBy("entity").agg(
        count("*"), F.sum("n_rows"), bit_xor(xxhash64("key"))
    )
    frequent_df = entity_stats_df.toDF(
        "key", "n_rows", "subject_rows", "subject"
    ).filter(col("n_rows") >= settings.min_texts)
    matched_df = skew_aware_lookup(
        mentions_df, col("entity"), frequent_df, "known"
    ).filter("known IS NOT NULL")
    return matched_df.select("key", "known.subject", "known.subject_rows").distinct()


def _with_document_frequencies(
    docs: DataFrame, candidates_df: DataFrame, settings: DisclosureSettings
) -> DataFrame:
    """Add ``term_rows``, the corpus-wide document frequency, to each ``term`` in `candidates_df`.

    If the candidates are too large to broadcast, all terms are counted so that only partial aggregates are shuffled.
    """
    candidates_df, stats = measure(candidates_df)
    terms_df = docs.select(
        explode_outer(
            _with_broader_terms(_extract_terms(text_or_empty()), settings)
        ).alias("term")
    )
    if stats["bytes"] <= sizing.BROADCAST_BYTES:
        terms_df = terms_df.join(broadcast(candidates_df), "term", "left_semi")
    return candidates_df.join(
        terms_df.groupBy("term").agg(count("*").alias("term_rows")), "term"
    )


def _evaluate_subject_term_pairs(
    docs: DataFrame, cooccurrences_df: DataFrame, settings: DisclosureSettings
) -> DataFrame:
    """Return ``key`` (subject, term), ``n_rows`` (text count) and ``discloses`` for pairs that meet `min_texts`."""
    pair_counts_df = materialize(
        cooccurrences_df.groupBy("subject", "subject_rows", "term")
        .agg(F.sum("n_rows").alias("joint_rows"), count("*").alias("texts"))
        .filter(col("texts") >= settings.min_texts)
    )
    frequencies_df = _with_document_frequencies(
        docs, pair_counts_df.groupBy("term").agg(count("*").alias("n_rows")), settings
    )
    information_content = log(float(docs.count()) / col("subject_rows"))
    pmi = information_content + log(col("joint_rows") / col("overall.term_rows"))
    return skew_aware_lookup(
        pair_counts_df,
        col("term"),
        frequencies_df.withColumnRenamed("term", "key"),
        "overall",
    ).select(
        struct("subject", "term").alias("key"),
        col("texts").alias("n_rows"),
        (
            (information_content > 0)
            & (pmi >= settings.max_share * information_content)
        ).alias("discloses"),
    )


def _compute_term_replacements(
    docs: DataFrame, settings: DisclosureSettings
) -> DataFrame:
    """Return ``key``, ``n_rows`` and ``stand_ins`` for texts with entities that have duplicates or disclosing terms."""
    texts_df = _distinct_texts_with_entities(docs)
    text_subjects_df = materialize(
        texts_df.drop("entities").join(_find_subjects(texts_df, settings), "key")
    )
    cooccurrences_df = text_subjects_df.withColumn(
        "term", explode(_with_broader_terms(col("terms"), settings))
    )
    pairs_df = _evaluate_subject_term_pairs(docs, cooccurrences_df, settings)
    disclosing_terms_df = (
        skew_aware_lookup(
            cooccurrences_df,
            struct("subject", "term"),
            pairs_df,
            "pair",
            only="discloses",
        )
        .filter("pair IS NOT NULL")
        .select("key", "n_rows", "term")
        .unionByName(
            texts_df.filter("n_rows > 1").select("key", "n_rows"),
            allowMissingColumns=True,
        )
        .groupBy("key", "n_rows")
        .agg(collect_set("term").alias("terms"))
    )

    def build_replacement(term: Column) -> Column:
        broader_term = settings.generalise(term)
        replacement = when(
            ~array_contains("terms", broader_term), broader_term
        ).otherwise(REDACTION_MASK)
        return struct(term.alias("term"), replacement.alias("by"))

    return disclosing_terms_df.select(
        "key", "n_rows", transform("terms", build_replacement).alias("stand_ins")
    )
