"""Redact PII and the terms that could re-identify it (Sánchez and Batet, 2016).

Every e-mail address, IP address, card number and phone number in the corpus is a protected entity.
Masking it is not enough if a co-occurring name or account number identifies it just as well.
The *disclosure* of a term is its pointwise mutual information with an entity, normalised by the
entity's information content: 0 if the term is independent of the entity and 1 if it determines it.
All probabilities are relative document frequencies. Only built-in DataFrame functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.columns import prevent_filter_pushdown, alias_columns
from gustline.llm.arrays import (
    SubstringFn,
    let,
    find_regex_matches,
    prefix_scan,
    with_fast_substring,
)
from gustline.llm.frames import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    join_lookup,
    text_or_empty,
    unique_column_name,
)
from gustline.llm.personal_data import PII_TYPES, find_pii_spans, span
from gustline.toolkit.joins import attach
from gustline.toolkit.scratch import materialize

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
TERM_KIND = "term"

_NUMBER, _NAME = r"\p{N}", r"^\p{Lu}"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds that determine when a term is generalised or removed.

    Attributes:
        min_texts: Minimum number of distinct texts in which an ordinary word must co-occur with an
            entity. Most people appear in a single text, so one is enough for a capitalised term or
            one with a digit. In that case duplicates of the text count once, and the estimate is
            smoothed by assuming that the term occurs in one additional, unrelated document.
        generalise_at: Minimum disclosure at which a term is replaced by its class.
        remove_at: Minimum disclosure at which a term is removed without revealing its class.
        min_wordings: Minimum number of distinct contexts (adjacent terms) in which a term must
            co-occur with the entity to also be sanitised in documents without PII. The contexts
            must not be mostly repeats. This distinguishes a name from an incidental word on a
            heavily duplicated page.
    """

    min_texts: int = 2
    generalise_at: float = 0.85
    remove_at: float = 0.95
    min_wordings: int = 3


def _term_hashes(text: Column) -> Column:
    """Return the hashes of the text's lower-cased terms, in order."""
    return F.transform(
        F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0),
        lambda t: F.xxhash64(t),
    )


def _identifier_hashes(text: Column) -> Column:
    """Return the hashes of the terms that look like a name or a number."""
    terms = F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0)
    identifiers = F.filter(terms, lambda term: term.rlike(f"{_NAME}|{_NUMBER}"))
    return F.transform(identifiers, lambda term: F.xxhash64(F.lower(term)))


def _row_key() -> Column:
    return F.xxhash64("doc_id", text_or_empty())


def _document_terms(documents: DataFrame) -> DataFrame:
    """Return one ``(key, term)`` row per distinct term of each document."""
    terms = F.explode(F.array_distinct(_term_hashes(F.col("text"))))
    return documents.select(_row_key().alias("key"), "text").select(
        "key", terms.alias("term")
    )


def _entity_key(pii_span: Column) -> Column:
    """Hash a span's kind and value, ignoring case and separators in card and phone numbers."""
    is_number = pii_span["kind"].isin("card", "phone")
    value = F.when(is_number, F.regexp_replace(pii_span["value"], "[^0-9]", ""))
    return F.xxhash64(pii_span["kind"], value.otherwise(F.lower(pii_span["value"])))


def _text_entities(texts: DataFrame) -> DataFrame:
    """Return one row per text and ``entity``, with the entity's document frequency.

    Entities that occur in exactly the same texts give every term the same disclosure, so they are
    deduplicated to one representative.
    """
    entities = F.explode(F.array_distinct(F.transform("spans", _entity_key))).alias(
        "entity"
    )
    text_entities = texts.select("text_id", "copies", entities)
    entity_counts = (
        text_entities.groupBy("entity")
        .agg(
            *alias_columns(
                n_entity="sum(copies)", first="min(text_id)", roster="bit_xor(text_id)"
            )
        )
        .groupBy("n_entity", "first", "roster")
        .agg(F.min("entity").alias("entity"))
        .select("entity", "n_entity")
    )
    return attach(text_entities.drop("copies"), entity_counts, ["entity"], "inner")


def _text_terms(texts: DataFrame) -> DataFrame:
    """Return one row per distinct ``term`` of each text.

    ``identifies`` flags terms that look like a name or a number. ``wording`` is a hash of the
    adjacent terms, and is null for a term that occurs only inside PII spans.
    """
    text = F.col("text")
    null_context = F.lit(None).cast("long")

    def make_occurrence(
        term: Column, context: Column, is_identifier: bool | None
    ) -> Column:
        flag = F.lit(is_identifier).cast("boolean")
        return F.struct(
            term.alias("term"), context.alias("wording"), flag.alias("identifies")
        )

    def add_context(terms: Column) -> Column:
        def hash_context(index: Column) -> Column:
            return F.xxhash64(
                *(F.zeroifnull(F.get(terms, index + offset)) for offset in (-1, 1))
            )

        return F.transform(
            terms, lambda term, index: make_occurrence(term, hash_context(index), None)
        )

    blank_spans = F.transform(
        "spans", lambda pii_span: pii_span.withField("replacement", F.lit(" "))
    )
    occurrences = F.concat(
        F.transform(
            F.array_distinct(_term_hashes(text)),
            lambda term: make_occurrence(term, null_context, False),
        ),
        F.transform(
            _identifier_hashes(text),
            lambda term: make_occurrence(term, null_context, True),
        ),
        let(
            _term_hashes(let(blank_spans, lambda spans: _replace_spans(text, spans))),
            add_context,
        ),
    )
    return (
        texts.select("text_id", "copies", F.inline(occurrences))
        .groupBy("text_id", "copies", "term")
        .agg(*alias_columns(wording="min(wording)", identifies="bool_or(identifies)"))
        # Drop fragments left by spans that end mid-term; they are not terms of the original text.
        .filter("identifies is not null")
    )


def _term_counts(documents: DataFrame, text_terms: DataFrame) -> DataFrame:
    """Count the documents that contain each term: ``n_held`` with PII and ``n_term`` in total."""
    pii_doc_counts = materialize(
        text_terms.groupBy("term").agg(F.sum("copies").alias("n_held"))
    )
    terms = _document_terms(documents)
    if pii_doc_counts.count() <= MAX_BROADCAST_ROWS:
        terms = terms.join(
            F.broadcast(pii_doc_counts.select("term")), "term", "left_semi"
        )
    return (
        terms.groupBy("term")
        .agg(F.count("*").alias("n_term"))
        .join(pii_doc_counts, "term")
    )


def _disclosure_score(share: Column, n_entity: Column, n_documents: int) -> Column:
    """Compute a term's disclosure from the ``share`` of its documents that contain the entity."""
    information_content = F.log(F.lit(float(n_documents)) / n_entity)
    return F.try_divide(information_content + F.log(share), information_content)


def _find_risky_terms(
    documents: DataFrame, pii_docs: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return each risky ``term`` with its maximum ``disclosure``.

    ``anywhere`` is the maximum disclosure that also applies to documents without PII, or null.
    """
    n_documents = documents.count()
    n_entity = F.col("n_entity")

    def can_reach_threshold(n_entity: Column) -> Column:
        """Check whether a term would reach the disclosure threshold at maximum co-occurrence."""
        max_share = F.least(n_entity, F.col("n_held")) / F.col("n_term")
        return (
            _disclosure_score(max_share, n_entity, n_documents) >= policy.generalise_at
        )

    texts = materialize(
        pii_docs.groupBy(F.xxhash64("text").alias("text_id")).agg(
            *alias_columns(copies="count(*)", text="first(text)", spans="first(spans)")
        )
    )
    terms = materialize(_text_terms(texts))
    # Disclosure peaks when term and entity occur in the same documents, unless that is all of them.
    worst_case_n_entity = F.least(F.col("n_held"), F.lit(max(n_documents - 1, 1)))
    candidates = materialize(
        _term_counts(documents, terms).filter(can_reach_threshold(worst_case_n_entity))
    )
    pairs = (
        attach(terms, broadcast_if_small(candidates), ["term"], "inner")
        .join(_text_entities(texts), "text_id")
        .filter(can_reach_threshold(n_entity))
        .groupBy("entity", "n_entity", "term", "n_term")
        .agg(
            *alias_columns(
                n_together="sum(copies)",
                n_texts="count(*)",
                n_worded="count(wording)",
                n_wordings="count(distinct wording)",
                identifies="bool_or(identifies)",
            )
        )
    )
    smoothed_share = F.expr(
        "n_texts / (n_texts + greatest(n_term - n_together, 0) + 1)"
    )
    has_min_support = F.col("n_texts") >= policy.min_texts
    share = F.when(has_min_support, F.col("n_together") / F.col("n_term")).otherwise(
        smoothed_share
    )
    has_varied_contexts = F.col("n_wordings") >= F.greatest(
        F.lit(policy.min_wordings), F.col("n_worded") / 2
    )
    return (
        pairs.filter(has_min_support | F.col("identifies"))
        .withColumn("disclosure", _disclosure_score(share, n_entity, n_documents))
        .filter(F.col("disclosure") >= policy.generalise_at)
        .groupBy("term")
        .agg(
            F.max("disclosure").alias("disclosure"),
            F.max(F.when(has_varied_contexts, F.col("disclosure"))).alias("anywhere"),
        )
    )


def _risks_by_document(documents: DataFrame, risky_terms: DataFrame) -> DataFrame:
    """Return the ``key`` and a term-to-disclosure map for each document with risky terms."""
    risks = materialize(
        _document_terms(documents)
        .join(broadcast_if_small(risky_terms), "term")
        .distinct()
        .groupBy("key")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("term", "disclosure"))).alias(
                "risks"
            )
        )
    )
    n_entries = risks.selectExpr("zeroifnull(sum(size(risks)))").first()[0]
    return F.broadcast(risks) if n_entries <= MAX_BROADCAST_ROWS else risks


def _term_spans(text: Column, risks: Column, policy: DisclosurePolicy) -> Column:
    def get_disclosure(match: Column) -> Column:
        return F.try_element_at(risks, F.xxhash64(F.lower(match["value"])))

    def get_replacement(match: Column) -> Column:
        return (
            F.when(get_disclosure(match) >= policy.remove_at, "[REMOVED]")
            .when(match["value"].rlike(_NUMBER), "[NUMBER]")
            .when(match["value"].rlike(_NAME), "[NAME]")
            .otherwise("[WORD]")
        )

    risky_matches = F.filter(
        find_regex_matches(text, TERM_PATTERN),
        lambda match: get_disclosure(match).isNotNull(),
    )
    return F.transform(
        risky_matches,
        lambda match: span(match, len(PII_TYPES), TERM_KIND, get_replacement(match)),
    )


def _running_max_ends(spans: Column) -> Column:
    """Return the maximum end offset before each span, followed by the overall maximum."""
    return F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)


def _drop_covered_terms(spans: Column) -> Column:
    def drop_covered(max_ends: Column) -> Column:
        return F.filter(
            spans, lambda s, i: (s["kind"] != TERM_KIND) | (s["end"] > max_ends[i])
        )

    return let(_running_max_ends(spans), drop_covered)


def _replace_spans(text: Column, spans: Column) -> Column:
    def rewrite(substring: SubstringFn) -> Column:
        def concat_segments(max_ends: Column) -> Column:
            def build_segment(current_span: Column, index: Column) -> Column:
                gap = substring(
                    max_ends[index], F.greatest(max_ends[index], current_span["start"])
                )
                return F.when(
                    current_span["end"] > max_ends[index],
                    F.concat(gap, current_span["replacement"]),
                )

            tail = substring(max_ends[F.size(spans)], F.length(text))
            return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

        return let(_running_max_ends(spans), concat_segments)

    return F.when(F.size(spans) > 0, with_fast_substring(text, rewrite)).otherwise(text)


def sanitise(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Add each document's sensitive ``spans`` and its ``sanitised`` text with them replaced.

    Spans have a ``kind`` (email, ip, card, phone or term), a ``start`` and an ``end`` in code
    points, and a ``replacement``; they are sorted by start and then by kind in that order. A null
    or empty text has no spans and is left unchanged. Duplicate rows count as copies of one text. An
    entity that occurs in every document carries no information, so no term can disclose it.

    Documents that contain PII are materialized first. The rest of the corpus is joined only against
    the terms that are risky corpus-wide.
    """
    risks_col, pii_col, spans_col = (
        unique_column_name(documents, name) for name in ("risks", "base", "spans")
    )
    text = text_or_empty()
    scanned_docs = documents.withColumn(
        pii_col, prevent_filter_pushdown(find_pii_spans(text))
    )
    pii_docs = materialize(scanned_docs.filter(F.size(pii_col) > 0))
    non_pii_docs = scanned_docs.filter(F.size(pii_col) == 0)

    pii_texts = pii_docs.select("doc_id", "text", F.col(pii_col).alias("spans"))
    risky_terms = materialize(_find_risky_terms(documents, pii_texts, policy))
    pii_doc_risks = _risks_by_document(pii_docs, risky_terms.drop("anywhere"))
    global_terms = risky_terms.selectExpr("term", "anywhere as disclosure").dropna()
    if not global_terms.isEmpty():
        non_pii_docs = join_lookup(
            non_pii_docs,
            _row_key(),
            _risks_by_document(documents, global_terms),
            risks_col,
        )

    combined_spans = F.sort_array(
        F.concat(pii_col, _term_spans(text, F.col(risks_col), policy))
    )
    all_spans = F.when(F.col(risks_col).isNull(), F.col(pii_col)).otherwise(
        let(combined_spans, _drop_covered_terms)
    )
    return (
        join_lookup(pii_docs, _row_key(), pii_doc_risks, risks_col)
        .unionByName(non_pii_docs, allowMissingColumns=True)
        .withColumn(spans_col, prevent_filter_pushdown(all_spans))
        .withColumn("sanitised", _replace_spans(F.col("text"), F.col(spans_col)))
        .withColumn(
            "spans", F.transform(spans_col, lambda s: s.dropFields("rank", "value"))
        )
        .drop(risks_col, pii_col, spans_col)
    )
