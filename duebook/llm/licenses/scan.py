"""Match license templates by diagonal voting, using only built-in Spark functions.

Every word n-gram in a text is joined on its hash to the template n-grams. Each match votes for a diagonal: its
position in the text minus its position in the template. All matches from a verbatim copy fall on one diagonal.
An inserted or deleted word shifts later matches to an adjacent diagonal, so nearby diagonals are merged into a
span. A span is accepted if its matched words cover enough of both the span and the template.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.llm.common.frames import ascii_lower, text_or_empty
from duebook.llm.licenses.templates import TEMPLATES, Template

# A word is a sequence of ASCII alphanumerics and non-ASCII characters. Java matches named character classes with a
# table lookup, but checks explicit ranges one by one for every character, which is several times slower.
_WORD = r"[\p{Alnum}\P{ASCII}]+"
# Words per n-gram; a shorter template is a single n-gram. The hash covers the first two words, which every n-gram has.
_NGRAM_SIZE = 3
_DOCUMENT_COLUMNS = ("doc_id", "text_hash", "n_words")


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.7,
    max_gap: int = 4,
) -> DataFrame:
    """Scan each document's full text for ``templates`` and return its ``doc_id``, ``n_words`` and matching ``spans``.

    A span has zero-based ``first_word`` and ``last_word`` positions, the ``template`` index, its ``label``, and a
    ``score``: the matched word count divided by the length of the span or the template, whichever is longer. Exact
    templates require a score of 1 and produce one span per occurrence, including overlaps. Fuzzy templates require
    ``min_score`` and allow insertions or deletions of up to ``max_gap`` words at a time. Matching ignores ASCII case
    and punctuation.

    Null text is treated as empty. Rows are deduplicated by id and text. Templates with fewer than two words never
    match. Only matches and one placeholder row per document are shuffled, after map-side aggregation.
    """
    diagonals = (
        _match_ngrams(documents, templates)
        .groupBy(*_DOCUMENT_COLUMNS, "template", "diagonal")
        .agg(
            F.min("place").alias("first_word"),
            F.max(F.expr("place + run_length - 1")).alias("last_word"),
            F.flatten(
                F.collect_set(
                    F.expr("sequence(template_place, template_place + run_length - 1)")
                )
            ).alias("matched"),
        )
    )
    spans = _merge_nearby_diagonals(diagonals.repartition(*_DOCUMENT_COLUMNS), max_gap)
    score = F.size("matched") / F.greatest(
        "template.length", F.expr("last_word - first_word + 1")
    )
    valid_span = F.when(
        score >= F.when(F.col("template.exact"), 1.0).otherwise(min_score),
        F.struct(
            "first_word",
            "last_word",
            F.col("template.index").alias("template"),
            "template.label",
            score.alias("score"),
        ),
    )
    return (
        spans.groupBy(*_DOCUMENT_COLUMNS)
        .agg(F.sort_array(F.collect_list(valid_span)).alias("spans"))
        .drop("text_hash")
    )


def _words(lowercase_text: Column) -> Column:
    return F.regexp_extract_all(lowercase_text, F.lit(_WORD), 0)


def _normalise_case(templates: Sequence[Template], text: Column) -> Column:
    """Lowercase ``text`` for ASCII case-insensitive matching against ``templates``.

    Spark's built-in ``lower`` is much faster than ``ascii_lower``. It also changes non-ASCII letters, which is safe
    for ASCII templates as long as the Kelvin sign is masked so it cannot become "k". The explicit collation makes
    the result independent of the system locale.
    """
    if not all(template.text.isascii() for template in templates):
        return ascii_lower(text)
    masked = F.replace(
        text, F.lit("\N{KELVIN SIGN}"), F.lit("\N{REPLACEMENT CHARACTER}")
    )
    return F.collate(F.lower(F.collate(masked, "UNICODE")), "UTF8_BINARY")


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    """Return one row per template n-gram, with its hash and position."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in entry._asdict().items()])
        for entry in templates
    ]
    template_rows = spark.range(1, numPartitions=1).select(
        F.posexplode(F.array(*structs)).alias("index", "entry")
    )
    words = _words(ascii_lower(F.col("entry.text")))
    tokenised = template_rows.select("index", "entry.*", words.alias("words")).filter(
        "size(words) >= 2"
    )
    positions = tokenised.selectExpr(
        "struct(index, label, exact, size(words) AS length) AS template",
        "words",
        f"least(size(words), {_NGRAM_SIZE}) AS run_length",
        f"explode(sequence(0, size(words) - least(size(words), {_NGRAM_SIZE}))) AS template_place",
    )
    ngrams = positions.withColumn(
        "run", F.expr("slice(words, template_place + 1, run_length)")
    ).drop("words")
    return ngrams.withColumn("run_hash", F.expr("xxhash64(run[0], run[1])"))


def _match_ngrams(documents: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Return every n-gram match with its ``diagonal``, plus null-template rows so that no document is dropped."""
    words = _words(_normalise_case(templates, text_or_empty("text")))
    tokenised = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), words.alias("words")
    )
    positions = tokenised.select(
        "*", F.posexplode_outer("words").alias("place", "word")
    )
    # Compare the words too, to rule out hash collisions. The CASE keeps this comparison out of the join key.
    join_condition = F.expr("""
        xxhash64(word, get(words, place + 1)) = run_hash
        AND CASE WHEN word = run[0] AND get(words, place + 1) = run[1]
                 THEN run_length = 2 OR get(words, place + 2) = get(run, 2) END
    """)
    # Safe to broadcast: the templates are literals in the query plan, so their size is independent of the documents.
    matches = positions.join(
        F.broadcast(_build_template_ngrams(documents.sparkSession, templates)),
        join_condition,
        "left",
    )
    return matches.filter("template IS NOT NULL OR coalesce(place, 0) = 0").withColumns(
        {
            "n_words": F.size("words").cast("bigint"),
            "diagonal": F.expr("place - template_place"),
        }
    )


def _merge_nearby_diagonals(diagonals: DataFrame, max_gap: int) -> DataFrame:
    """Merge consecutive diagonals at most ``max_gap`` apart into one span, except for exact templates."""
    window = Window.partitionBy(*_DOCUMENT_COLUMNS, "template").orderBy("diagonal")
    continues_span = ~F.col("template.exact") & (
        F.col("diagonal") - F.lag("diagonal").over(window) <= max_gap
    )
    with_span_starts = diagonals.withColumn(
        "opens", F.when(continues_span, 0).otherwise(1)
    )
    with_span_ids = with_span_starts.withColumn("chain", F.sum("opens").over(window))
    return with_span_ids.groupBy(*_DOCUMENT_COLUMNS, "template", "chain").agg(
        F.min("first_word").cast("bigint").alias("first_word"),
        F.max("last_word").cast("bigint").alias("last_word"),
        F.array_distinct(F.flatten(F.collect_set("matched"))).alias("matched"),
    )
