"""Masking personal data and the words that give it away (Sánchez and Batet, 2016), in SQL functions only.

Taking an email address out of a text helps little if the surname beside it occurs nowhere else. So each address or
number that is found becomes a protected entity c, which holds IC(c) = -log2 p(c) bits, and a term t tells
PMI(c; t) = log2 p(c, t) / (p(c) p(t)) of them, with all probabilities counted over the documents of the whole corpus.
A term that tells at least IC(c) / strictness bits is masked. It is generalised to its first letters if those stay below
the threshold themselves, and removed otherwise.

Every entity is protected, however rare. Counts alone cannot tell a surname from any other rare word of the same text,
so a term must also be tied to the entity: by standing near it once, or by meeting it in several texts at any distance.
Every entity has some uncommon words near it by chance. One meeting is therefore enough only for a word that is spelled
like a name, or that occurs nowhere without the entity. Near copies of a text repeat the same chance, and count as one.
"""

from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_zip,
    avg,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log2,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tillscope.llm.documents import text_key, make_temp_column_name, join_findings
from tillscope.llm.expressions import let, running, text_or_empty
from tillscope.llm.personal_data import (
    PII_KINDS,
    PATTERNS,
    SPANS_SCHEMA,
    assigned_secrets,
    normalise_entity,
    mask_spans,
    find_match_spans,
    empty_spans,
    personal_spans,
    running_max_ends,
    run_on_numbers,
)
from tillscope.scaling.joins import (
    BROADCAST_LIMIT_BYTES,
    lookup_table,
    shuffle_join,
    split_by_bloom_filter,
    skew_join,
    sparse_join,
)
from tillscope.scaling.scratch import materialize, materialize_as_table

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]*+"
# Up to 32 words with all that lies around them, so a text's stretches cover it completely.
CHUNK_PATTERN = rf"{SEPARATOR_PATTERN}(?:{WORD_PATTERN}+{SEPARATOR_PATTERN}){{0,32}}"
STEM_LETTERS = 3
STEM_MARK = "*"
REDACTION_PLACEHOLDER = "[REDACTED]"
# About a line of text.
NEAR_CHARS = 80
# Few words are spelled like a name, so these can count as near from further away without many others being masked.
NAME_PATTERN = r"\A\p{Lu}\p{Ll}"
NAME_DISTANCE_FACTOR = 3
# For training corpora, where a name should go even if a few other texts have it: two thirds of the bits are too many.
CORPUS_STRICTNESS = 1.5


def _extract_words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(WORD_PATTERN), 0)


def _stem(word: Column) -> Column:
    return concat(substring(word, 1, STEM_LETTERS), lit(STEM_MARK))


def _explode_terms() -> Column:
    """One row for each distinct word of the text, and for each distinct generalisation of them."""
    both = let(
        array_distinct(_extract_words()),
        lambda words: concat(words, array_distinct(transform(words, _stem))),
    )
    return explode(both).alias("term")


def _find_texts_with_pii(docs: DataFrame) -> DataFrame:
    """Each distinct text that holds personal data, with its located `entities` and its number of `copies`."""

    def located(span: Column) -> Column:
        return struct(
            normalise_entity(span).alias("entity"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        )

    texts = docs.select(text_or_empty().alias("text")).filter(
        size(personal_spans(col("text"))) > 0
    )
    entities = transform(personal_spans(col("text")), located)
    distinct = texts.groupBy("text").agg(count("*").alias("copies"))
    return materialize_as_table(
        distinct.select("*", text_key(), entities.alias("entities"))
    )


def _find_entity_mentions(carriers: DataFrame) -> DataFrame:
    """The text, `start` and `end` of each mention of an entity, with the entity's numbers of documents and of texts.

    Entities that occur in just the same texts have the same counts with every term, so they go by one name,
    `which_texts`. That keeps a long address list from being multiplied with its own words.
    """
    per_text = carriers.select(
        "text_key", "copies", explode(array_distinct("entities.entity")).alias("entity")
    )
    entities = per_text.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"),
        count("*").alias("texts"),
        bit_xor(xxhash64("text_key")).alias("which_texts"),
    )
    mentions = carriers.select("text_key", inline("entities"))
    return materialize_as_table(skew_join(mentions, entities, "entity").drop("entity"))


def _find_nearby_terms(
    carriers: DataFrame, mentions: DataFrame, near_chars: int
) -> DataFrame:
    """The words that start within `near_chars` of a mention, and their generalisations, each with that entity.

    For a word that `is_name` by its spelling, the distance is `NAME_REACH` times as great. Words and mentions meet by
    blocks of the text, so the work is in proportion to its length.
    """

    def block_of(offset: Column) -> Column:
        return floor(offset / max(farthest, 1))

    farthest = NAME_DISTANCE_FACTOR * near_chars
    at = col("at")
    blocks = sequence(
        block_of(col("start") - farthest), block_of(col("end") + farthest)
    )
    surroundings = mentions.withColumn("block", explode(blocks))
    located = arrays_zip(
        _extract_words().alias("word"),
        find_match_spans(text_or_empty(), WORD_PATTERN, "term").alias("spelled"),
    )
    reach = when(col("is_name"), farthest).otherwise(near_chars)
    is_near = at.between(col("start") - reach, col("end") + reach)
    # Words that are out of reach of all the text's mentions taken together are dropped before they are shuffled.
    words = (
        carriers.withColumns(
            {"start": array_min("entities.start"), "end": array_max("entities.end")}
        )
        .select("text_key", "start", "end", inline(located))
        .withColumns(
            {
                "at": col("spelled.start"),
                "is_name": col("spelled.value").rlike(NAME_PATTERN),
            }
        )
        .filter(is_near)
        .select("text_key", "word", "at", "is_name", block_of(at).alias("block"))
    )
    near = skew_join(words, surroundings, ["text_key", "block"]).filter(is_near)
    term = explode(array("word", _stem(col("word")))).alias("term")
    return near.select("which_texts", "with_entity", "is_name", term)


def _find_cooccurring_terms(
    carriers: DataFrame, mentions: DataFrame, suspects: DataFrame
) -> DataFrame:
    """Like `_neighbours`, but for all the `suspects` in a mention's text, however far from it they stand."""
    spellings = array_distinct(
        regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0)
    )
    words = carriers.select("text_key", explode(spellings).alias("spelled")).select(
        "text_key",
        lower("spelled").alias("word"),
        col("spelled").rlike(NAME_PATTERN).alias("is_name"),
    )
    terms = words.select(
        "text_key", "is_name", explode(array("word", _stem(col("word")))).alias("term")
    )
    entities = mentions.select("text_key", "which_texts", "with_entity").distinct()
    return skew_join(sparse_join(terms, suspects, "term"), entities, "text_key").drop(
        "text_key"
    )


def _discount_near_duplicates(pairs: DataFrame) -> DataFrame:
    """Reduce the `texts` in which a term meets an entity to the number of them that are independent.

    Near copies share nearly all their rare words, and unrelated texts hardly any. So the number of texts in which the
    entity meets its average rare word says how many of them amount to one.
    """
    pairs = materialize_as_table(pairs)
    texts = col("texts")
    words = pairs.filter((texts > 0) & ~col("term").endswith(STEM_MARK))
    per_entity = words.groupBy("which_texts").agg(avg(texts).alias("versions"))
    independent = least(texts, greatest(F.round(texts / col("versions")), lit(1)))
    return (
        skew_join(pairs, per_entity, "which_texts", "left")
        .withColumn("texts", independent)
        .drop("versions")
    )


def _compute_revealing_terms(
    docs: DataFrame,
    carriers: DataFrame,
    strictness: float,
    min_texts: int,
    near_chars: int | None,
) -> DataFrame:
    if strictness < 1:
        raise ValueError(
            "No term can tell more than all there is to know: strictness must be at least 1"
        )
    n_docs = max(docs.count(), 1)

    def discloses(together: Column, with_entity: Column) -> Column:
        """PMI >= IC / strictness, without the logarithms, whose rounding would decide the case of certainty."""
        return together >= col("with_term") * F.pow(
            with_entity / n_docs, 1 - 1 / strictness
        )

    # A term that is too rarely beside any entity cannot pass for a single one, and need not be paired with them.
    beside = carriers.select("text_key", "copies", _explode_terms())
    counts = docs.select(
        _explode_terms(), lit(None).cast("long").alias("copies")
    ).union(beside.select("term", "copies"))
    totals = counts.groupBy("term").agg(
        count_if(isnull("copies")).alias("with_term"),
        F.sum("copies").alias("with_any"),
        F.max("copies").alias("most_copies"),
    )
    suspects = materialize_as_table(
        totals.filter(discloses(col("with_any"), lit(1))).drop("with_any")
    )

    # An entity with a single text meets each of its neighbours in all its documents, so there is nothing to count.
    mentions = _find_entity_mentions(carriers)
    counted = mentions.filter(col("texts") >= min(min_texts, 2)).select(
        "text_key", "which_texts", "with_entity"
    )
    their_texts = sparse_join(
        carriers, counted.select("text_key").distinct(), "text_key"
    )
    their_terms = shuffle_join(
        their_texts.select("text_key", "copies", _explode_terms()), suspects, "term"
    )
    meetings = skew_join(their_terms, counted.distinct(), "text_key")
    meetings = materialize_as_table(meetings.drop("text_key", "most_copies"))

    # Most neighbours are too common to disclose an entity even if they are in all its documents, and are not shuffled.
    could_disclose = discloses(col("with_entity"), col("with_entity"))
    in_one_text = suspects.withColumnRenamed("most_copies", "with_entity")
    at_best = in_one_text.union(meetings.select(*in_one_text.columns))
    rare = at_best.filter(could_disclose).select("term", "with_term").distinct()
    if near_chars is None:
        neighbours = _find_cooccurring_terms(carriers, mentions, rare)
    else:
        neighbours = sparse_join(
            _find_nearby_terms(carriers, mentions, near_chars), rare, "term"
        )
    pairs = (
        meetings.unionByName(
            neighbours.filter(could_disclose), allowMissingColumns=True
        )
        .groupBy("term", "with_term", "which_texts", "with_entity")
        .agg(
            F.sum("copies").alias("together"),
            count("copies").alias("texts"),
            F.max("is_name").alias("is_name"),
        )
        .withColumn("together", coalesce("together", "with_entity"))
        .withColumn(
            "bits",
            log2(col("together") / col("with_term") * n_docs / col("with_entity")),
        )
    )
    pairs = _discount_near_duplicates(pairs.withColumn("meets_again", col("texts") > 1))
    recurs = (col("texts") >= min_texts) & (
        col("texts") * col("bits") > log2(lit(n_docs)) - 1
    )
    is_near = col("is_name").isNotNull()
    is_stem = col("term").endswith(STEM_MARK)
    # A stem matters only in the place of a word that is masked, so it gets no benefit of the doubt.
    stands_out = (
        col("is_name")
        | is_stem
        | col("meets_again")
        | (col("together") >= col("with_term"))
    )
    is_no_accident = (is_near & stands_out) | recurs
    risky = pairs.filter(
        discloses(col("together"), col("with_entity"))
        & (col("bits") > 0)
        & is_no_accident
    )
    risky = materialize(risky.groupBy("term").agg(F.max("bits").alias("bits")))

    risky_stems = risky.filter(is_stem).select(
        col("term").alias("stem"), lit(True).alias("is_risky")
    )
    words = skew_join(
        risky.filter(~is_stem).withColumn("stem", _stem(col("term"))),
        risky_stems,
        "stem",
        "left",
    )
    can_generalise = isnull("is_risky") & (F.length("term") > STEM_LETTERS)
    return words.select(
        "term",
        "bits",
        when(can_generalise, col("stem"))
        .otherwise(REDACTION_PLACEHOLDER)
        .alias("replacement"),
    )


def find_revealing_terms(
    docs: DataFrame,
    strictness: float = 1.0,
    min_texts: int = 2,
    near_chars: int | None = NEAR_CHARS,
) -> DataFrame:
    """Each lower-case `term` that gives some entity away, with the most `bits` that it tells and its `replacement`.

    Args:
        strictness: At 1, a term must make an entity certain, so texts without personal data are never touched. At 2,
            half of an entity's bits are too many.
        min_texts: In how many texts a term must meet the entity if it never stands near it; exact and near copies
            prove nothing. Their bits together must also exceed what one meeting by chance could give in this corpus.
        near_chars: A term that starts at most this far before or after the entity needs to meet it in two texts, or in
            one if it occurs nowhere else. One that is spelled like a name may be `NAME_REACH` times as far, and one
            text is always enough. With None, the whole text counts as near.
    """
    return _compute_revealing_terms(
        docs, _find_texts_with_pii(docs), strictness, min_texts, near_chars
    )


def _find_term_occurrences(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """The `text_key`, `start`, `value` as spelled and `replacement` of every word that is one of the `terms`.

    Only words that may be terms are located, each from the start of its `STRETCH`. Those are all that is shuffled.
    """

    def every(pattern: str, text: Column | str) -> Column:
        return regexp_extract_all(text, lit(pattern), 0)

    def with_offsets(spelled: Column) -> Column:
        lowered = every(CHUNK_PATTERN, lower(text_or_empty()))
        offsets = running(transform(spelled, F.length), add)
        return arrays_zip(
            spelled.alias("spelled"), lowered.alias("lowered"), offsets.alias("offset")
        )

    words = (
        texts.select(text_key(), "text")
        .select(
            "text_key", inline(let(every(CHUNK_PATTERN, text_or_empty()), with_offsets))
        )
        .select(
            "text_key",
            "spelled",
            "offset",
            posexplode(every(WORD_PATTERN, "lowered")).alias("place", "term"),
        )
    )
    terms = materialize_as_table(terms)
    place = col("place")
    value = get(every(WORD_PATTERN, "spelled"), place)
    up_to_its_end = array_join(
        F.slice(
            every(rf"\G{SEPARATOR_PATTERN}{WORD_PATTERN}", "spelled"), 1, place + 1
        ),
        "",
    )
    start = col("offset") + F.length(up_to_its_end) - F.length(value)
    likely = split_by_bloom_filter(words, terms, ["term"], BROADCAST_LIMIT_BYTES)[0]
    located = likely.select(
        "text_key", "term", start.alias("start"), value.alias("value")
    )
    return skew_join(located, lookup_table(terms), "term").drop("term")


def _term_spans(occurrences: Column) -> Column:
    """A span for each entry in a text's list of `_occurrences`, which may be null."""

    def span(word: Column) -> Column:
        start = word["start"]
        end = word["start"] + F.length(word["value"])
        return struct(
            start,
            lit(PII_KINDS.index("term")),
            end,
            lit("term"),
            word["value"],
            word["replacement"],
        )

    return coalesce(transform(occurrences, span).cast(SPANS_SCHEMA), empty_spans())


def _drop_redundant_spans(spans: Column) -> Column:
    """Leave out those sorted spans that were added to the four basic kinds, but cover nothing new."""

    def needed(reach: Column) -> Column:
        return F.filter(
            spans,
            lambda span, n: span["kind"].isin(*PATTERNS) | (span["end"] > reach[n]),
        )

    return when(size(spans) > 1, let(running_max_ends(spans), needed)).otherwise(spans)


def _redact_overlapping_stems(spans: Column) -> Column:
    """Replace a term that runs into the next sorted span like that one, as its stem could show part of it."""

    def replaced(span: Column, n: Column) -> Column:
        following = get(spans, n + 1)
        runs_on = (span["kind"] == "term") & (following["start"] < span["end"])
        return when(
            runs_on, span.withField("replacement", following["replacement"])
        ).otherwise(span)

    return transform(spans, replaced)


def with_spans(
    docs: DataFrame,
    name: str = "spans",
    strictness: float = 1.0,
    min_texts: int = 2,
    near_chars: int | None = NEAR_CHARS,
    everywhere: bool = True,
) -> DataFrame:
    """Add, as the column `name`, the sorted spans of personal data, secrets and revealing terms in each whole `text`.

    A null or empty text has none. Only the text is read, so ids may be null and rows may repeat. Other columns are
    kept, and an empty table stays empty. See `revealing_terms` for the thresholds. Terms are marked `everywhere`, or
    else only in the texts that hold personal data.
    """
    carriers = _find_texts_with_pii(docs)
    terms = _compute_revealing_terms(
        docs, carriers, strictness, min_texts, near_chars
    ).drop("bits")
    # A term that makes an entity certain occurs only beside it.
    searched = docs if everywhere and strictness > 1 else carriers
    listed = collect_set(struct("start", "value", "replacement")).alias("finding")
    findings = _find_term_occurrences(searched, terms).groupBy("text_key").agg(listed)
    # Nothing behind the join reads the text, so it is not shuffled for a caller who wants only the spans.
    matched = (
        find(text_or_empty())
        for find in (personal_spans, run_on_numbers, assigned_secrets)
    )
    found = make_temp_column_name()
    joined = join_findings(docs.withColumn(found, concat(*matched)), findings, name)
    needed = let(
        sort_array(concat(found, _term_spans(col(name)))), _drop_redundant_spans
    )
    return joined.withColumn(name, let(needed, _redact_overlapping_stems)).drop(found)


def sanitise(
    docs: DataFrame,
    strictness: float = 1.0,
    min_texts: int = 2,
    near_chars: int | None = NEAR_CHARS,
    everywhere: bool = True,
) -> DataFrame:
    """The same rows and columns, with the spans of `with_spans` replaced in `text`, and any `n_chars` kept true.

    Texts without spans, null ones included, stay as they are.
    """
    name = make_temp_column_name()
    found = with_spans(docs, name, strictness, min_texts, near_chars, everywhere)
    cleaned = found.withColumn("text", mask_spans(col("text"), col(name)))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn(
            "n_chars", when(size(name) > 0, length).otherwise(col("n_chars"))
        )
    return cleaned.drop(name)
